"""Common lines and periodic runs against plain versions, on small rows that include odd ones. All texts are made up."""

import re
from collections import Counter

import numpy as np
import pytest

from postlab.llm.repeated_lines import remove_common_lines
from postlab.llm.word_runs import collapse_runs, repeated_runs

SPACE = " \t\n\x0b\x0c\r"
#: Columns of the input that carry names the operators use inside or return.
SCHEMA = ("doc_id long, text string, id int, mark int, row int, at int, key int, one int, other int, lines int, dropped int, "
          "n_lines int, n_dropped int, n_words int, runs int, start int")


def frame(spark, texts):
    return spark.createDataFrame([(None if i == 3 else i, t, *range(14)) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def lined(spark):
    rng = np.random.default_rng(3)
    pool = ["Menu", " menu\t", "MENU", "É", "é", "", "  ", "Terms apply.", "terms apply.\r", "one\x0b", "Ünique", "ΑΣ", "ας", *(f"line {i}" for i in range(25))]
    texts = ["\n".join(rng.choice(pool, int(rng.integers(1, 15)))) for _ in range(60)]
    return frame(spark, [None, "", "\n", "menu", *texts, texts[0], texts[0], "menu\n" * 3000 + "end", "Menu\n\nmenu"])


@pytest.mark.parametrize("least_documents, least_chars", [(10, 1), (4, 6), (1, 0)])
def test_common_lines_match_a_plain_count(lined, least_documents, least_chars):
    def key(line):
        return re.sub("[A-Z]", lambda x: x[0].lower(), line).strip(SPACE)

    texts = [r["text"] or "" for r in lined.collect()]
    found = Counter(k for t in texts for k in {key(line) for line in t.split("\n")} if len(k) >= least_chars)
    want = []
    for text in texts:
        lines = text.split("\n")
        kept = [line for line in lines if found[key(line)] < least_documents]
        want.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    got = remove_common_lines(lined, least_documents, least_chars)
    assert set(got.columns) == set(lined.columns) and got.schema["row"].dataType.typeName() == "integer"
    assert sorted((r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()) == sorted(want)


def plain_runs(words, least):
    """Every maximal stretch with a period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_words(rng):
    words = []
    for _ in range(int(rng.integers(0, 6))):
        part = [f"w{x}" for x in rng.integers(0, int(rng.choice([1, 2, 3, 60])), int(rng.integers(1, 70)))]
        if rng.random() < 0.3:
            part = part[:3] * int(rng.integers(1, 15)) + ["x"]
        words += part * int(rng.choice([1, 2, 3, 5])) + part[:len(part) // 2]
    return words


def test_runs_match_a_search_of_all_periods(spark):
    rng = np.random.default_rng(8)
    lists = [[], ["a"], ["a"] * 23, ["a"] * 24, *(made_words(rng) for _ in range(150)), ["é", "b"] * 4000, ([*"ab"] * 50 + ["c"]) * 4]
    got = collapse_runs(frame(spark, [None, " \n", *map(" \t".join, lists)]), 24).collect()
    assert len(got) == len(lists) + 2 and {r["n_words"] for r in got[:2]} == {0} and {r["text"] for r in got[:2]} == {""}
    for words, row in zip(lists, got[2:]):
        want = plain_runs(words, 24)
        assert [tuple(x) for x in row["runs"]] == want and row["n_words"] == len(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_stay_inside_their_text():
    words = np.array([5, 5, -1, 5, 5, -2, 5, -3])
    assert not len(repeated_runs(words, np.array([3, 3, 2])))


def test_empty_tables_stay_empty(lined):
    none = lined.where("false")
    assert remove_common_lines(none).count() == collapse_runs(none).count() == 0
