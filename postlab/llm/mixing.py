"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal numbers of words.  Slot i belongs to
the source whose share of [0, 1) holds the i-th point of the golden-ratio
sequence, so every stretch of the mix is close to the target weights.  The
k-th slot of a source takes the k-th block of its shuffled words, starting
over when the source runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlab.llm.staging import stage

#: Words in a slot and in a block.
BLOCK_WORDS = 32

#: No source, and so no document, is taken more often than this.
MOST_PASSES = 3

#: The golden-ratio sequence in whole numbers: i * STEP mod PERIOD, STEP odd and near PERIOD / 1.618.
PERIOD, STEP = 2**31, 1327217885

#: Equal cells of [0, 1) through which points find their source by an equality join.
CELLS = 1024

#: Rows ordered in one window when positions or ranks are computed.
WINDOW_ROWS = 1 << 15


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source (``key``): ``source_size``, ``weight`` and ``target`` words.

    Sources in code point order, null last, weigh 1, 2, 3, repeating.  A target
    above ``MOST_PASSES`` times its source's size stops there, and the rest is
    shared by weight among the others.  With sources in order of size over
    weight, those that stop are the first ones, so running sums find them.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full = F.col("source_size") * F.lit(float(MOST_PASSES))
    by_room = Window.orderBy(F.col("room"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    ranked = (
        sources.withColumn("weight", (1 + (F.row_number().over(by_name) - 1) % 3).cast("double"))
        .withColumn("full", full)
        .withColumn("room", F.col("full") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(whole))
        .withColumn("full_before", F.sum("full").over(by_room) - F.col("full"))
        .withColumn("weight_from", F.sum("weight").over(whole) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("stops", F.col("room") * F.col("weight_from") <= F.col("total") - F.col("full_before"))
    )
    open_weight = F.sum(F.when(~F.col("stops"), F.col("weight"))).over(whole)
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("full"))).over(whole), F.lit(0.0))
    return ranked.select(
        "source", "source_size",
        F.when(F.col("stops"), F.col("full")).otherwise(rest * F.col("weight") / open_weight).alias("target"),
    )


def _positions(sized: DataFrame, rows: int) -> DataFrame:
    """Add ``start``: the words before each document in its source's shuffled order."""
    bins = 1 + rows // WINDOW_ROWS
    place = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "size"), F.lit(PERIOD))
    keyed = sized.withColumn("place", place).withColumn("bin", F.floor(F.col("place") * bins / PERIOD))
    inside = Window.partitionBy("key", "bin").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bases = keyed.groupBy("key", "bin").agg(F.sum("size").alias("words")).select(
        "key", "bin", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    return (keyed.withColumn("start", F.sum("size").over(inside) - F.col("size"))
            .join(bases, ["key", "bin"]).withColumn("start", F.col("start") + F.col("base"))
            .drop("place", "bin", "base"))


def slot_schedule(sources: DataFrame, total: int) -> DataFrame:
    """The mix: one row per ``slot`` with its source's ``key`` and the ``block`` it takes."""
    to = F.sum("target").over(Window.orderBy("key")) / F.lit(float(max(1, total)))
    shares = (
        sources.where("target > 0").select("key", "source_size", "target", to.alias("to"))
        .withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("key")), F.lit(0.0)))
        .withColumn("to", F.when(F.lead("key").over(Window.orderBy("key")).isNull(), F.lit(2.0)).otherwise(F.col("to")))
        .withColumn("cell", F.explode(F.sequence(
            F.floor(F.col("from") * CELLS), F.least(F.floor(F.col("to") * CELLS), F.lit(CELLS - 1)))))
    )
    n = -(-total // BLOCK_WORDS)
    slots = sources.sparkSession.range(n).select(
        F.col("id").alias("slot"), (F.col("id") % PERIOD * STEP % PERIOD / F.lit(float(PERIOD))).alias("point")
    ).withColumn("cell", F.floor(F.col("point") * CELLS))
    dealt = slots.join(shares, "cell").where("point >= from and point < to").select(
        "slot", "key", "source_size", F.floor(F.col("slot") / WINDOW_ROWS).alias("run"))
    before = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("key", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "key", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rank = F.col("base") + F.row_number().over(Window.partitionBy("key", "run").orderBy("slot")) - 1
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return (dealt.join(bases, ["key", "run"]).withColumn("rank", rank)
            .where(F.col("rank") < blocks * MOST_PASSES)
            .select("slot", "key", (F.col("rank") % blocks).alias("block")))


def mix_sources(documents: DataFrame) -> DataFrame:
    """Words that the mix takes of every document (``doc_id``, ``text``, ``source``).

    Returns ``doc_id, size, source_size, target, taken``, one row per input row.
    The mix is as long as all documents together.  Null and empty texts have
    size 0 and nothing is taken of them; a null source is a source of its own;
    equal rows share the mix like different ones; an empty table gives an empty
    result.  Other columns are ignored.  Reruns give the same mix.
    """
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), "source"))
    sized = stage(documents.select("doc_id", "source", key.alias("key"), n_words(F.col("text")).alias("size")), "sizes")
    rows, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    sources = source_targets(sized).withColumn("key", key).drop("source")
    uses = slot_schedule(sources, total).groupBy("key", "block").agg(F.count(F.lit(1)).alias("uses"))
    end = F.col("start") + F.col("size")
    parts = (
        _positions(sized.where("size > 0").drop("source"), rows)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                                                  F.floor((end - 1) / BLOCK_WORDS))))
        .withColumn("words", F.least(end, (F.col("block") + 1) * BLOCK_WORDS)
                    - F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS))
    )
    taken = (parts.join(uses, ["key", "block"], "left").groupBy("doc_id", "key", "start", "size")
             .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken")))
    empty = sized.where("size = 0").select("doc_id", "key", "size", F.lit(0).cast("long").alias("taken"))
    return taken.drop("start").unionByName(empty).join(sources, "key").select(
        "doc_id", "size", "source_size", "target", "taken")


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mix as rows: each document as often as the mix takes all its words.

    A block may end inside a document; the last copy then counts if the mix
    takes at least half of it.  Documents without words are not repeated and
    stay once.  Rows that share a ``doc_id`` are all repeated as often as the one
    taken most.  Columns are those of ``documents``.
    """
    mixed = mix_sources(documents).select("doc_id", "size", "taken").distinct()
    times = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    copies = mixed.groupBy("doc_id").agg(F.max(times).alias("_times"))
    return (documents.join(copies, documents["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).drop("_times", "_copy"))
