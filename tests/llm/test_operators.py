"""Training-data operators against plain versions, on small rows that include odd ones. All texts are made up."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlab.llm import cotraining, mixing, packing, quality, repeated_passages, sharding, suffixes, toxicity
from postlab.llm.near_duplicates import near_duplicates
from postlab.llm.repeated_passages import remove_repeats
from postlab.llm.similar_vectors import similar_vectors
from postlab.llm.tool_calls import call_depths, format_tool_calls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The last columns carry names that operators use inside or return.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, shard string, kept int, target string, "
          "spans string, mark string, row string, key string, size string, words string")


def made_texts():
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in (1, 3, 5, 60, 120, 200, 400, 3000)]
    near = texts[5].split()
    near[7] = "other"
    passage = texts[6][:900]
    return [None, "", " \n ", *texts, texts[4], texts[4], " ".join(near), "one " + passage, passage + " two", "same line\n" * 80, "ab " * 400]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "b", "a", "Z"][i % 4], None if t is None else len(t), "x", 1, "y", *"abcdef")
            for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 2), int(i % 3 == 0)) for i in range(3, 20)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")


def test_shards_have_exact_sizes_and_dense_slots(documents):
    got = sharding.shuffle_into_shards(documents, 5, seed=3).collect()
    assert sorted(str(r["text"]) for r in got) == sorted(str(r["text"]) for r in documents.collect())
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))


def test_communication_matrix_keeps_both_sums_and_its_mean():
    sizes = sharding.shard_sizes(1003, 4)
    drawn = [sharding.communication_matrix([500, 3, 0, 500], sizes, seed) for seed in range(200)]
    assert all((m.sum(axis=1) == [500, 3, 0, 500]).all() and (m.sum(axis=0) == sizes).all() for m in drawn)
    assert abs(np.mean([m[0, 0] for m in drawn]) - 500 * sizes[0] / 1003) < 3
    assert sorted(sharding.permute(np.arange(1000), 1000, 9)) == list(range(1000))


@pytest.mark.parametrize("good, bad, picks", [(7, 5, 6), (3, 40, 10), (30, 2, 31), (0, 9, 4), (9, 0, 4), (600, 500, 300)])
def test_draws_beyond_numpys_population_follow_the_same_law(monkeypatch, good, bad, picks):
    monkeypatch.setattr(sharding, "NUMPY_POPULATION", 0)
    rng, n = np.random.default_rng(6), 20_000
    drawn = Counter(sharding._draw(rng, good, bad, picks) for _ in range(n))
    for k in range(-1, picks + 2):
        share = math.comb(good, k) * math.comb(bad, picks - k) / math.comb(good + bad, picks) if 0 <= k <= picks else 0.0
        assert abs(drawn[k] / n - share) <= 5 * math.sqrt(share * (1 - share) / n)


def test_draws_from_very_large_populations():
    drawn = [sharding._draw(np.random.default_rng(i), 4 * 10**11, 6 * 10**11, 10**8) for i in range(300)]
    assert abs(np.mean(drawn) - 4e7) < 5 * 4899 / math.sqrt(300) and 4300 < np.std(drawn) < 5500


def plain_counts(text):
    words, lines, seen = WORD.findall(text or ""), 0, set()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(covered)


def test_quality_counts_match_a_plain_count(documents, labels):
    for row in quality.quality_rules(documents, labels.where("quality = 1").select("doc_id")).collect():
        want = plain_counts(row["text"])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row["kept"] and row["base_failed"])


def test_every_trusted_document_is_counted(spark):
    made = spark.range(30_000).selectExpr("id as doc_id", "concat('w', id % 500) as text")
    assert set(spark.range(1).select(quality.log_ratios(made, made)).first()[0]) == {0.0}


def test_texts_without_a_trusted_document_are_dropped_before_they_move(spark, tmp_path, monkeypatch):
    # made-up texts, with missing and repeated identifiers on both sides
    ids = F.when(F.col("id") % 7 > 0, F.col("id") % 200)
    spark.range(400).select(ids.alias("doc_id"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("w"), F.col("id") % 9)).alias("text")).write.parquet(f"{tmp_path}/d")
    spark.range(90).select(F.when(F.col("id") % 8 > 0, F.col("id") % 60).alias("doc_id"), (F.col("id") % 3).alias("quality")).write.parquet(f"{tmp_path}/l")
    made, trusted = spark.read.parquet(f"{tmp_path}/d"), spark.read.parquet(f"{tmp_path}/l").where("quality = 1").select("doc_id")
    first, plans = type(made).first, []

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return first(df)

    monkeypatch.setattr(type(made), "first", watched)
    before = dict(spark.conf.getAll)
    ratios = quality.log_ratios(made, trusted)
    assert dict(spark.conf.getAll) == before
    texts = plans[0][plans[0].index("LeftSemi"):]
    assert "might_contain" in texts[texts.index("Exchange"):]
    filtered = spark.range(1).select(ratios).first()[0]
    monkeypatch.setattr(quality, "JOIN_FILTER", {})
    assert len(set(filtered)) > 2 and filtered == spark.range(1).select(quality.log_ratios(made, trusted)).first()[0]


def plain_components(links, nodes):
    parent = {i: i for i in nodes}
    for _ in nodes:
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return parent


def test_near_duplicates_match_all_pairs(documents):
    sets = {}
    for row in documents.collect():
        w = [x.lower() for x in WORD.findall(row["text"] or "")]
        sets[row["doc_id"]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = plain_components(links, sets)
    got = near_duplicates(documents, 85).collect()
    assert len(got) == documents.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), want[i]) for i, s in sets.items()}


def test_pairs_right_at_the_wanted_similarity_are_found(spark):
    rows = []
    for i in range(2000):
        common = " ".join(f"w{i}x{k}" for k in range(84))
        rows += [(2 * i + j, common + "".join(f" {end}{i}x{k}" for k in range(10))) for j, end in enumerate("ab")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates(made, 80).where("kept").count() == 2000


def test_large_groups_are_linked_block_by_block(spark, monkeypatch):
    monkeypatch.setattr("postlab.llm.components.BLOCK", 7)
    base = ["w%d" % i for i in range(150)]
    rows = [(i, " ".join(base[:i * 3] + ["new%d" % i] + base[i * 3 + 1:])) for i in range(45)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r["component_id"] for r in got} == {0}


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in base[i % 12] + rng.normal(size=16) * 0.03 * (i % 4)], i % 12 % 2) for i in range(90)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 0), (93, [1.0, None] * 8, 0), (94, rows[0][1], None), (95, [], 0), (96, [1.0], 0)]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    links = [(a, b) for a in range(90) for b in range(90) if a < b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    count, want = Counter(x for link in links for x in link), plain_components(links, range(97))
    assert {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == {i: (count[i], want[i]) for i in range(97)}


@pytest.mark.parametrize("memory", [2, 1 << 24])
def test_sorted_suffixes_match_plain_sorting(monkeypatch, memory):
    monkeypatch.setattr(suffixes, "IN_MEMORY", memory)
    monkeypatch.setattr(suffixes, "HELD", memory)
    rng = np.random.default_rng(1)
    for _ in range(150):
        text = np.append(rng.integers(1, 4, size=int(rng.integers(0, 50))), 0)
        got = [(int(p), int(c)) for part in suffixes.sorted_suffixes(text, 4, 64) for p, c in zip(*part)]
        assert [p for p, _ in got] == sorted(range(len(text) - 1), key=lambda i: text[i:].tolist(), reverse=True)
        for (a, _), (b, common) in zip(got, got[1:]):
            assert text[a:a + common].tolist() == text[b:b + common].tolist() and text[a + common] != text[b + common]


@pytest.mark.parametrize("shard_bytes", [repeated_passages.SHARD_BYTES, 1000])
def test_repeated_passages_match_a_plain_search(documents, monkeypatch, shard_bytes):
    sort, sizes = repeated_passages._sort_shards, []

    def watched(cut, least):
        sizes.extend(r[0] for r in cut.groupBy("key").agg(F.sum(F.length("bytes"))).select("sum(length(bytes))").collect())
        return sort(cut, least)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_passages, "_sort_shards", watched)
    rows = documents.select("doc_id", "text").collect()
    windows = Counter(t[i:i + 400] for t in ((r["text"] or "").encode() for r in rows) for i in range(len(t) - 399))
    want = []
    for row in rows:
        data = (row["text"] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 399):
            if windows[data[i:i + 400]] > 1:
                gone[i:i + 400] = True
        want.append((row["doc_id"], hashlib.sha256(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()).hexdigest()))
    got = [(r["doc_id"], hashlib.sha256(r["kept"]).hexdigest()) for r in remove_repeats(documents, 400).collect()]
    assert sorted(got) == sorted(want)
    assert sizes and max(sizes) <= shard_bytes


def test_packed_pieces_hold_the_tokenizers_ids(documents):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack_documents(documents, 256).collect()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for row in got:
        ids = (tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0])[row["start"]:row["start"] + 256]
        assert row["ids"] == ids and row["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
    ends = {}
    for row in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 256 and len(ends) <= sum(ends.values()) / 256 * 1.2 + 1


def test_words_are_encoded_together_and_like_whole_texts(monkeypatch):
    import os

    import pyarrow as pa

    # made-up texts with odd marks, blanks and letters
    ends = ["", ".", "!?", "',", "'s", "'s.", "***", ").", "\u0301", "…", "7", "<|endoftext|>", "-x"]
    rng = np.random.default_rng(8)
    words = [a + b for a in ("Rain", "ΟΔΟΣ", "straße", "don't", "İx", "", "42", "(cat") for b in ends]
    texts = ["".join(w + blank for w, blank in zip(rng.choice(words, 40), rng.choice(list(" \n\t\r\x0b\x0c\x1f\x85\xa0"), 40))) for _ in range(60)]
    texts = ["first", None, "", " \n ", *texts]
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, starts = encoder.encode(pa.array(texts)[1:])
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want
    one, alone = encoder._one, []
    monkeypatch.setattr(encoder, "_one", lambda word: alone.append(word) or one(word))
    encoder.kept.clear()
    encoder.encode(pa.array([f"{a}{b}! {b}{a}; {a}{b}{a}?)" for a in "abcdefgh" for b in "stuvwxyz"]))
    assert sorted(alone) == ["!", ";", "?)"]


def test_mix_reaches_its_targets(documents):
    got = mixing.mix_sources(documents).collect()
    assert len(got) == documents.count()
    assert all(r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6 for r in got)
    targets = {(r["source_size"], r["target"]) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(sum(r["size"] for r in got))
    for size, target in targets:
        assert abs(sum(r["taken"] for r in got if r["source_size"] == size) - target) <= 4 * mixing.BLOCK_WORDS
    assert sorted(map(tuple, mixing.mix_sources(documents).collect())) == sorted(map(tuple, got))


def test_classifiers_learn_made_up_signals_and_take_odd_rows(spark, documents, labels):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        words = ["w%d" % x for x in rng.integers(0, 80, 40)]
        if i % 2:
            words[int(rng.integers(0, 40))] = "badword"
        rows.append((i, " ".join(words), "en", "s", 10))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    marks = made.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"))
    known = marks.where("doc_id < 300")
    model = toxicity.fit_toxicity(made, known)
    held = toxicity.score_toxicity(made.where("doc_id >= 300"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == r["doc_id"] % 2 for r in held]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(documents, model).collect())
    good = cotraining.score_quality(made.where("doc_id >= 300"), cotraining.fit_quality(made, known)).collect()
    assert np.mean([r["kept"] == r["doc_id"] % 2 for r in good]) > 0.8
    assert len(cotraining.score_quality(documents, cotraining.fit_quality(documents, labels)).collect()) == documents.count()


@pytest.fixture(scope="module")
def one_in_ten(spark):
    """Equal texts, so that only the shares of the labels can tell how likely each class is."""
    made = spark.range(2000).selectExpr("id as doc_id", "'same words here' as text", "'en' as lang", "'a' as source", "15L as n_chars")
    return made, made.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic", "int(doc_id % 10 > 0) as quality")


def test_toxicity_scores_follow_all_labels_when_the_sample_is_full(one_in_ten):
    made, marks = one_in_ten
    row = toxicity.score_toxicity(made, toxicity.fit_toxicity(made, marks, per_task=150)).first()
    assert 0.05 < row["score"] < 0.2


def test_toxicity_learns_words_from_all_labelled_texts(spark):
    # made-up texts: each of 750 words is in twelve of them
    made = spark.range(9000).selectExpr("id as doc_id", "concat('word', id div 12) as text", "'en' as lang")
    model = toxicity.fit_toxicity(made, made.selectExpr("doc_id", "int(doc_id % 2) as toxic"))
    assert np.count_nonzero(model.rows) == 750


def test_labelled_texts_are_shuffled_once(one_in_ten, capsys):
    made, marks = one_in_ten
    words = toxicity.labelled_words(made, marks.select("doc_id", "toxic"), 3)
    capsys.readouterr()
    words.explain()
    hashing, before = capsys.readouterr().out.split("MapInArrow")
    assert "Exchange" not in hashing and 1 <= before.count("Exchange hashpartitioning") <= 2
    assert words.count() == 2000 and words.rdd.getNumPartitions() == 3


def test_quality_scores_follow_all_labels_when_the_sample_is_full(one_in_ten):
    made, marks = one_in_ten
    row = cotraining.score_quality(made, cotraining.fit_quality(made, marks, sample=150)).first()
    assert 0.8 < row["score"] < 0.95 and row["kept"]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    rows = [(1, 0, "user", "hi", None, None, None, None), (1, 1, "result", "r", "b", None, None, None),
            (1, 1, "call", None, "b", "find", '{"n": 2, "a": "x"}', ["a"]), (1, 1, "call", None, "a", "find", '{"a": "y"}', []),
            (1, 1, "result", "s", "a", None, None, None), (1, 2, "call", None, "c", "find", '{"a": 5}', None),
            (1, 2, "call", None, "d", "none", "{}", None), (1, 2, "result", "t", "zz", None, None, None),
            (1, 3, "call", None, "e", "find", '{"a": "z"}', ["f"]), (1, 3, "call", None, "f", "find", '{"a": "z"}', ["e"]),
            (None, None, None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, needs array<string>")
    got = {(r["role"], r["call_id"]): r for r in format_tool_calls(messages, {"find": {"a": ("STRING", True), "n": ("BIGINT", False)}}).collect()}
    assert got["call", "b"]["json"] == '{"arguments":{"a":"x","n":2},"id":"b","name":"find","role":"call"}'
    assert [got[k]["depth"] for k in (("call", "a"), ("result", "a"), ("call", "b"), ("result", "b"))] == [0, 0, 1, 1]
    assert all(got[k]["problem"] is None for k in (("call", "a"), ("call", "b"), ("result", "b"), ("user", None)))
    assert [got["call", k]["problem"].split()[0] for k in "cdef"] == ["arguments", "unknown", "needs", "needs"]
    assert got["result", "zz"]["problem"] == "result without call"


def test_depths_match_a_plain_order(spark):
    rng = np.random.default_rng(12)
    needs = {i: sorted({int(x) for x in rng.integers(0, i + 1, int(rng.integers(0, 4)))} - {i}) for i in range(40)}
    needs |= {100: [101], 101: [100], 102: [101], 103: [999], 104: [3, 103], 105: [105]}

    def depth(i, above=()):
        if i in above or i not in needs:
            return None
        below = [depth(x, (*above, i)) for x in needs[i]]
        return None if None in below else 1 + max(below, default=-1)

    got = call_depths(spark.createDataFrame([(str(i), [str(x) for x in n]) for i, n in needs.items()], "key string, needs array<string>"))
    assert {int(r["key"]): r["depth"] for r in got.collect()} == {i: depth(i) for i in needs if depth(i) is not None}


def test_empty_tables_give_empty_results(documents, labels):
    none = documents.where("doc_id < 0")
    vectors = documents.sparkSession.createDataFrame([], "vec_id long, embedding array<float>, label int")
    messages = documents.sparkSession.createDataFrame(
        [], "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, needs array<string>")
    assert similar_vectors(vectors).count() == format_tool_calls(messages, {"find": {"a": ("STRING", True)}}).count() == 0
    for out in (sharding.shuffle_into_shards(none, 3), quality.quality_rules(none, labels.select("doc_id")), near_duplicates(none),
                remove_repeats(none), packing.pack_documents(none, 64), mixing.mix_sources(none), mixing.repeat_documents(none),
                toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
                cotraining.score_quality(none, cotraining.fit_quality(none, labels))):
        assert out.count() == 0
