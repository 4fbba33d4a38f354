"""Stages of the corpus pipeline on rows with missing and repeated identifiers. All texts are made up."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_documents(spark):
    one, two, three = (" ".join(f"{letter}{i}" for i in range(200)) for letter in "xyz")
    texts = [(1, one), (1, one), (1, two), (None, three), (None, three + " end"), (None, one), (7, None), (8, "")]
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in texts], SCHEMA)


def test_one_document_of_each_group_stays(spark, odd_documents):
    kept = corpus_pipeline.keep_one_of_each(spark, odd_documents, "")
    assert kept.columns == odd_documents.columns
    starts = sorted((r["text"] or "-")[:2] for r in kept.collect())
    assert starts == ["-", "-", "x0", "y0", "z0"]


def test_cutting_repeats_keeps_every_row(spark, odd_documents):
    cut = corpus_pipeline.cut_repeats(spark, odd_documents, "")
    assert cut.columns == odd_documents.columns
    rows = [(r["doc_id"], r["text"], r["n_chars"]) for r in cut.collect()]
    assert len(rows) == odd_documents.count()
    assert all(n == len(t) for _, t, n in rows)
    assert sorted(n for _, _, n in rows) == sorted([0] * 6 + [4, len(" ".join(f"y{i}" for i in range(200)))])


@pytest.fixture(scope="module")
def tables_dir(spark, odd_documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    odd_documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (None, 1, 0), (7, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_good_rows_stay_and_rows_without_words_go(spark, odd_documents, tables_dir):
    kept = corpus_pipeline.keep_good(spark, odd_documents, tables_dir)
    assert kept.columns == odd_documents.columns
    assert sorted((r["text"] or "-")[:2] for r in kept.collect()) == ["x0", "x0", "x0", "y0", "z0", "z0"]


def test_mixing_one_source_keeps_every_row(spark, odd_documents, tables_dir):
    mixed = corpus_pipeline.mix(spark, odd_documents, tables_dir)
    assert mixed.columns == odd_documents.columns and mixed.count() == odd_documents.count()


def test_packing_takes_rows_without_text(spark, odd_documents, tables_dir):
    packed = corpus_pipeline.pack(spark, odd_documents, tables_dir).collect()
    assert len(packed) == odd_documents.count() and min(r["length"] for r in packed) == 1


def test_the_whole_pipeline_runs_over_odd_and_empty_tables(spark, odd_documents, tables_dir, tmp_path):
    packed = corpus_pipeline.run(spark, tables_dir).collect()
    assert len(packed) == 3 and len({r["sequence_id"] for r in packed}) == 2
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
