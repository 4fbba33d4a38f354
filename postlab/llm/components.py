"""Links inside groups of rows, and connected components of links, at any size of group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlab.llm.staging import shuffle_partitions, stage

#: Members of a group that one step compares with each other.
BLOCK = 4096

#: For the group's frame and the position of one member: which of the given positions it links with.
Linker = Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``) but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Alternating star
    contraction: every node points its larger neighbours at the smallest one
    near, then its smaller ones, until nothing changes.  Each round is written,
    so a lost executor costs one round at most.
    """
    now = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stage(small.union(least).distinct(), "links")


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of one group each, from batches of rows sorted by ``keys``."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        changed = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
        changed[0] = bool(held) and bool((held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any())
        cuts = np.flatnonzero(changed)
        at = 0
        for cut in cuts:
            held.append(frame.iloc[at:cut])
            yield pd.concat([x for x in held if len(x)], ignore_index=True)
            held, at = [], cut
        held.append(frame.iloc[at:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _forest(rows: DataFrame, linker: Linker) -> DataFrame:
    """Links that connect what the linker connects within each group and block, one per member at most."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, ["group", "block"]):
            if len(group) < 2:
                continue
            ids, links = group["id"].to_numpy(), linker(group)
            home = group["home"].to_numpy()
            rest, queue, found = np.flatnonzero(~home), np.flatnonzero(home).tolist(), []
            while len(rest):
                if not queue:
                    queue, rest = [int(rest[0])], rest[1:]
                    continue
                one = queue.pop()
                linked = links(one, rest)
                if linked.any():
                    new = rest[linked]
                    found.append(pd.DataFrame({"a": ids[one], "b": ids[new]}))
                    queue.extend(new.tolist())
                    rest = rest[~linked]
            if found:
                yield pd.concat(found)

    parts = rows.repartition(shuffle_partitions(rows), "group", "block").sortWithinPartitions("group", "block", "id")
    return parts.mapInPandas(run, "a long, b long")


def link_groups(rows: DataFrame, linker: Linker) -> DataFrame:
    """Links (``a, b``) that connect within each ``group`` all ``id`` that the linker connects.

    No pair that would join two components is left out.  Groups of more than
    ``BLOCK`` members are dealt into blocks that are searched first.  After
    that, only members outside the group's largest component are still compared
    with every block, so a large group of near copies is read about twice.
    """
    sizes = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = stage(rows.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
                  .withColumn("home", F.lit(False)), "groups")
    first = stage(_forest(dealt, linker), "links")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return first
    labels = connected_components(first)
    known = large.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    most = (known.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
    split = known.join(most, "group").withColumn("home", F.col("component") == F.col("largest"))
    blocks = F.when(F.col("home"), F.array("block")).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    again = split.withColumn("block", F.explode(blocks)).select(*dealt.columns)
    return first.union(_forest(again, linker))
