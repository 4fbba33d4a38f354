"""Global order, dense positions and seeded splits at any size.

A window with no partition key sends every row to one task.  Instead, rows
are range-partitioned on the order key plus a random tie-breaker (which splits
a large group of identical rows across tasks), sorted within partitions, and
frozen with ``checkpoint`` so that per-partition sizes and row positions come
from the same physical layout.  The per-partition sizes (one row per
partition) become broadcast offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlab.functions.hashing import unit_hash
from postlab.session import checkpoint_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position in the given total order.

    Rows equal on the whole order key take consecutive positions in an
    arbitrary order among themselves.
    """
    checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    keyed = df.withColumn("_tie", F.rand(20091))
    ranged = (
        keyed.repartitionByRange(n, *order, F.col("_tie"))
        .sortWithinPartitions(*order, F.col("_tie"))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    frozen = ranged.checkpoint(eager=True)
    sizes = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        frozen.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.col("_seq") - F.col("_first"))
        .drop("_tie", "_part", "_seq", "_first", "_before")
    )


def post_order(*first: Column) -> list[Column]:
    """The six post columns ascending with nulls first, after the given keys."""
    return list(first) + [F.col(c).asc_nulls_first() for c in ("ids", "target", "date", "flag", "user", "text")]


def shuffle_rows(df: DataFrame, seed: str = "shuffle") -> DataFrame:
    """Seeded pseudo-random order that ignores file layout and partitioning."""
    keyed = df.withColumn("_u", unit_hash(seed, "ids"))
    order = [F.col("_u").asc()] + post_order()
    return with_position(keyed, order, "position").drop("_u")


def row_index(df: DataFrame) -> DataFrame:
    """Number rows 0..N-1 by ids (nulls last) then the other columns (nulls first)."""
    order = [F.col("ids").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("target", "date", "flag", "user", "text")
    ]
    return with_position(df, order, "row_index")


#: Equal ranges of the hash that a holdout counts to find its edge.
HOLDOUT_RANGES = 1 << 16


def holdout_split(df: DataFrame, n: int, seed: str = "holdout", hashed: str | None = None) -> DataFrame:
    """Tag the first min(n, N) rows of a seeded shuffle 'incoming', the rest 'pool'.

    Row counts per hash range tell which range holds the n-th row.  Only that
    range is put in order; all other rows are tagged where they lie.  ``df`` is
    read four times for it: persist a large one, with its ``unit_hash(seed, "ids")``
    in a column that ``hashed`` names.
    """
    keyed = df.withColumn("_u", F.col(hashed) if hashed else unit_hash(seed, "ids")).withColumn("_range", F.floor(F.col("_u") * HOLDOUT_RANGES))
    so_far = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    edge = sizes.withColumn("_upto", F.sum("_n").over(so_far)).where(F.col("_upto") > n).orderBy("_range").first()
    if edge is None:
        return df.withColumn("part", F.lit("incoming"))
    left = n - (edge["_upto"] - edge["_n"])
    whole = keyed.where(F.col("_range") != edge["_range"]).withColumn(
        "part", F.when(F.col("_range") < edge["_range"], F.lit("incoming")).otherwise(F.lit("pool"))
    )
    ordered = with_position(keyed.where(F.col("_range") == edge["_range"]), post_order(F.col("_u").asc()), "_pos")
    cut = ordered.withColumn("part", F.when(F.col("_pos") < left, F.lit("incoming")).otherwise(F.lit("pool")))
    return whole.unionByName(cut.drop("_pos")).drop("_u", "_range")


def split_column(key: Column | str, weights: list[float], names: list[str], seed: str) -> Column:
    """Side of a seeded hash split with cumulative, normalised weights."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = unit_hash(seed, key)
    expr = None
    bound = 0.0
    for w, nm in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), F.lit(nm)) if expr is None else expr.when(u < F.lit(bound), F.lit(nm))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


TRAIN_SPLIT = ([0.95, 0.025, 0.025], ["train", "validation", "test"], "2000")


def weighted_split(df: DataFrame, weights: list[float] | None = None, names: list[str] | None = None,
                   seed: str | None = None, key: str = "ids", method: str = "hash") -> DataFrame:
    """Add a ``split`` column.

    ``method='hash'`` (default) uses the seeded md5 of the key: rows sharing
    the key fall on the same side and membership never depends on
    partitioning.  ``method='random'`` uses ``DataFrame.randomSplit`` with an
    integer seed, whose membership does depend on the input partitioning.
    """
    w, nm, sd = TRAIN_SPLIT
    weights, names, seed = weights or w, names or nm, seed or sd
    if method == "hash":
        return df.withColumn("split", split_column(key, weights, names, seed))
    if method != "random":
        raise ValueError(f"unknown split method {method!r}")
    parts = df.randomSplit(weights, seed=int(seed) if str(seed).isdigit() else abs(hash(seed)) % (2**31))
    out = None
    for part, name in zip(parts, names):
        tagged = part.withColumn("split", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def stratified_sample(df: DataFrame, fractions: dict[int, float], seed: str = "sample",
                      key: str = "ids") -> DataFrame:
    """Keep a row when its seeded hash is below its class fraction (0 for others)."""
    frac = F.lit(0.0)
    for code, f in sorted(fractions.items()):
        frac = F.when(F.col("target") == F.lit(code), F.lit(float(f))).otherwise(frac)
    return df.where(unit_hash(seed, key) < frac)
