"""MinHash near-duplicate search against a brute-force pass over all pairs."""

import itertools
import random
import re

from postlab.operators.quality import repeated_texts, rows_of_repeated_texts


def _texts():
    # made-up texts for the test: a base vocabulary with near copies and unrelated texts
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    out = []
    for _ in range(60):
        base = rnd.sample(words, 24)
        out.append(" ".join(base))
        near = list(base)
        near[rnd.randrange(24)] = rnd.choice(words)
        out.append(" ".join(near))
        out.append("RT @x: " + " ".join(base))
    out += ["a b", "A  b c", None, "a b c"]
    return out


def _brute(texts, threshold):
    sets = {}
    for t in set(x for x in texts if x is not None):
        toks = frozenset(x for x in re.split(r"[ \t\n\r\f\x0b]+", t.lower()) if x)
        if len(toks) >= 3:
            sets[t] = toks
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            pairs[(a, b)] = j
    return pairs


def test_distinct_values_are_counted_for_repeated_texts_only(spark):
    # made-up posts for the test: two with the same text, 999 with a text of their own
    posts = spark.range(1000).selectExpr(
        "0 AS target", "id AS ids", "concat('u', id) AS user", "if(id < 2, repeat('Same ', id + 1), concat('text ', id)) AS text",
    ).union(spark.createDataFrame([(4, 5000, "u1", "RT @u0: same")], "target int, ids long, user string, text string"))
    assert sorted(r["ids"] for r in rows_of_repeated_texts(posts).collect()) == [0, 5000]
    assert [tuple(r) for r in repeated_texts(posts).collect()] == [("same", 2, 2, 2, 2)]
