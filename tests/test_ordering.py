"""Global positions, shuffles, holdouts and hash splits: dense, complete, layout-independent."""

from pyspark.sql import functions as F

from postlab.operators import ordering
from postlab.sources import tables


def _posts(spark):
    # made-up posts for the test, including exact copies and null keys
    rows = [(4, i % 7 if i % 5 else None, f"d{i % 3}", "Q", f"u{i % 4}", f"text {i % 11}") for i in range(200)]
    rows += [(0, 1, "d", "Q", "u", "same")] * 30
    return spark.createDataFrame(rows, "target tinyint, ids bigint, date string, flag string, user string, text string")


def test_row_index_is_dense_and_ordered(spark):
    df = _posts(spark)
    out = ordering.row_index(df).orderBy("row_index").collect()
    assert [r["row_index"] for r in out] == list(range(df.count()))
    keys = [(r["ids"] is None, r["ids"] if r["ids"] is not None else 0) for r in out]
    assert keys == sorted(keys)


def test_positions_do_not_depend_on_partitioning(spark):
    df = _posts(spark)
    a = ordering.shuffle_rows(df).select("position", "ids", "text").collect()
    b = ordering.shuffle_rows(df.repartition(13)).select("position", "ids", "text").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_holdout_takes_exactly_n_rows(spark):
    df = _posts(spark)
    out = ordering.holdout_split(df, 57)
    counts = {r["part"]: r["count"] for r in out.groupBy("part").count().collect()}
    assert counts == {"incoming": 57, "pool": df.count() - 57}
    small = ordering.holdout_split(df.limit(10), 57)
    assert small.where(F.col("part") == "incoming").count() == 10


def test_holdout_is_the_head_of_the_shuffle(spark):
    df = _posts(spark)
    for n in (0, 20, 57, 100):
        head = ordering.shuffle_rows(df, "holdout").where(F.col("position") < n).select(df.columns)
        held = ordering.holdout_split(df, n).where(F.col("part") == "incoming").select(df.columns)
        assert sorted(map(tuple, held.collect()), key=repr) == sorted(map(tuple, head.collect()), key=repr)


def test_weighted_split_is_disjoint_complete_and_stable(spark, small_dir):
    df = tables.tweets(spark, small_dir).where("ids IS NOT NULL")
    a = ordering.weighted_split(df)
    b = ordering.weighted_split(df.repartition(7))
    assert a.count() == df.count()
    assert sorted(map(tuple, a.select("ids", "split").collect())) == sorted(map(tuple, b.select("ids", "split").collect()))
    per_id = a.groupBy("ids").agg(F.count_distinct("split").alias("n")).where("n > 1")
    assert per_id.count() == 0


def test_stratified_sample_grows_with_fraction(spark, small_dir):
    df = tables.tweets(spark, small_dir).where("ids IS NOT NULL")
    small = ordering.stratified_sample(df, {0: 0.1, 4: 0.05})
    large = ordering.stratified_sample(df, {0: 0.3, 4: 0.05})
    assert small.subtract(large).count() == 0
    assert large.count() >= small.count()
