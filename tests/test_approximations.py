"""Approximate jobs stay within their stated error bounds of the exact answers."""

import bisect
import re
from collections import Counter

import pytest

from postlab.plans import corpus, scoring
from postlab.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_users_within_two_percent(spark, scale):
    from tests.conftest import scale_dir

    base = scale_dir(scale)
    got = {r["target"]: (r["n_rows"], r["n_users"]) for r in corpus.approx_distinct_users(spark, base).collect()}
    rows = [(r["target"], r["user"]) for r in tables.tweets(spark, base).where("user IS NOT NULL").collect()]
    for target in (0, 4, None):
        subset = [u for t, u in rows if target is None or t == target]
        n_rows, n_users = got[target]
        assert n_rows == len(subset)
        assert abs(n_users - len(set(subset))) <= 0.02 * len(set(subset))


def test_length_quantiles_rank_error(spark, odd_dir):
    lengths = sorted(len(r["text"]) for r in tables.tweets(spark, odd_dir).where("text IS NOT NULL").collect())
    n = len(lengths)
    for r in corpus.approx_text_length_quantiles(spark, odd_dir).collect():
        lo = bisect.bisect_left(lengths, r["length_at_q"])
        hi = bisect.bisect_right(lengths, r["length_at_q"])
        assert lo - 0.001 * n <= r["q"] * n <= hi + 0.001 * n


@pytest.mark.parametrize("tracked", [corpus.TRACKED_TERMS, 8000])
def test_frequent_terms_within_half_the_support(spark, odd_dir, tracked):
    texts = [r["text"] for r in tables.tweets(spark, odd_dir).where("text IS NOT NULL").collect()]
    true = Counter(t for text in texts for t in re.split(r"[ \t\n\r\f\v]", text.lower()) if t)
    total = sum(true.values())
    got = {r["term"]: r["approx_count"] for r in corpus.heavy_hitter_terms(spark, odd_dir, tracked=tracked).collect()}
    assert len(true) > 8000 and {t for t, n in true.items() if n > 0.001 * total} <= set(got)
    assert all(abs(n - true[t]) <= 0.0005 * total <= true[t] for t, n in got.items())


def test_binned_auc_close_to_exact(spark, odd_dir):
    exact = scoring.roc_auc(spark, odd_dir).first()
    binned = scoring.approx_roc_auc(spark, odd_dir).first()
    assert (binned["n_pos"], binned["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(binned["roc_auc"] - exact["roc_auc"]) <= 0.005
