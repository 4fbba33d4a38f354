"""Author, time and text-shape aggregates for dashboards.

All of these are grouped aggregates with map-side partial aggregation.  The
two ordered computations -- sessions and exact percentiles -- first reduce the
data to small per-group summaries (30-minute buckets per author, or value
counts per group) so no task ever sorts a whole hot group of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlab.functions.text import hashtags, mentions, nonempty_tokens, token_count, trim_wide
from postlab.functions.times import (
    epoch_seconds,
    parse_post_time,
    seconds_between,
    truncate_to_minute,
    utc_date,
    utc_hour,
)


def with_post_time(df: DataFrame, name: str = "post_time") -> DataFrame:
    return df.withColumn(name, parse_post_time("date"))


def normalised_user(user: str = "user"):
    return F.lower(trim_wide(user))


def lower_quantiles(df: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact lower quantiles per group: the smallest v with at least q of rows <= v.

    Rows are reduced to (group, value) counts first; the cumulative window runs
    over distinct values per group, not over rows.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*groups)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(total))
    aggs = [
        F.min(F.when(F.col("_cum") >= F.col("_n") * F.lit(q), F.col(value))).alias(name)
        for name, q in qs.items()
    ]
    return cum.groupBy(*groups).agg(*aggs)


def text_length_stats(df: DataFrame) -> DataFrame:
    """Per target group: count, mean/min/median/p99/max length in code points, mean tokens."""
    rows = df.where(F.col("text").isNotNull()).select(
        "target", F.char_length("text").alias("length"), token_count("text").alias("n_tokens")
    )
    basic = rows.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("length").alias("mean_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.avg("n_tokens").alias("mean_tokens"),
    )
    q = lower_quantiles(rows, ["target"], "length", {"median_length": 0.5, "p99_length": 0.99})
    return basic.join(q, basic["target"].eqNullSafe(q["target"])).select(
        basic["target"], "n_rows", "mean_length", "min_length",
        F.col("median_length").cast("int").alias("median_length"),
        F.col("p99_length").cast("int").alias("p99_length"), "max_length", "mean_tokens",
    )


def approx_length_quantiles(df: DataFrame, qs: list[float] = (0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 100000) -> DataFrame:
    """Approximate length quantiles from a bounded-memory sketch (rank error ~1/accuracy)."""
    vals = df.where(F.col("text").isNotNull()).agg(
        F.percentile_approx(F.char_length("text"), list(qs), accuracy).alias("v")
    )
    return vals.select(F.posexplode("v").alias("i", "length_at_q")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length_at_q").cast("int"),
    )


def approx_distinct_users(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows and estimated distinct users for target 0, target 4 and all rows (target null)."""
    rows = df.where(F.col("user").isNotNull())
    per = rows.where(F.col("target").isin(0, 4)).groupBy("target").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("user", rsd).alias("n_users")
    )
    total = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("user", rsd).alias("n_users")).select(
        F.lit(None).cast("tinyint").alias("target"), "n_rows", "n_users"
    )
    return per.select("target", "n_rows", "n_users").unionByName(total)


def top_users(df: DataFrame, k: int = 100) -> DataFrame:
    """Authors ranked by posts (ties by name) with labelled counts and positive share."""
    per = df.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("target").isin(0, 4)).alias("n_labelled"),
        F.count_if(F.col("target") == 4).alias("_pos"),
    )
    top = per.orderBy(F.col("n_posts").desc(), F.col("user").asc()).limit(k)
    rank = Window.orderBy(F.col("n_posts").desc(), F.col("user").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank"), "user", "n_posts", "n_labelled",
        F.when(F.col("n_labelled") > 0, F.col("_pos") / F.col("n_labelled")).alias("positive_share"),
    )


def user_profiles(df: DataFrame) -> DataFrame:
    """Per normalised author: posts, negative and positive posts, first and last post time."""
    rows = with_post_time(df.where(F.col("user").isNotNull()))
    return rows.groupBy(normalised_user().alias("user")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("target") == 0).alias("n_negative"),
        F.count_if(F.col("target") == 4).alias("n_positive"),
        F.min("post_time").alias("first_post"),
        F.max("post_time").alias("last_post"),
    )


def hashtag_sentiment(df: DataFrame, min_rows: int = 3) -> DataFrame:
    rows = df.where(F.col("target").isin(0, 4) & F.col("text").isNotNull())
    return (
        rows.select("target", F.explode(hashtags("text")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("target") == 4).alias("n_positive"))
        .where(F.col("n_rows") >= min_rows)
        .withColumn("positive_share", F.col("n_positive") / F.col("n_rows"))
    )


def mention_edges(df: DataFrame) -> DataFrame:
    rows = df.where(F.col("user").isNotNull() & F.col("text").isNotNull())
    return (
        rows.select(normalised_user().alias("author"), "target", F.explode(mentions("text")).alias("mentioned"))
        .groupBy("author", "mentioned")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("target") == 4).alias("n_positive"))
    )


SESSION_GAP_SECONDS = 1800


def user_sessions(df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per author: consecutive posts at most ``gap_seconds`` apart.

    Posts in one gap-wide time bucket are always in one session, so each
    author's posts are first reduced to per-bucket summaries (partial
    aggregation handles a prolific author).  Sessions are then found over the
    buckets of each author, whose number is bounded by the time span.
    """
    rows = with_post_time(df.where(F.col("user").isNotNull())).where(F.col("post_time").isNotNull())
    buckets = rows.groupBy("user", F.floor(epoch_seconds("post_time") / gap_seconds).alias("bucket")).agg(
        F.min("post_time").alias("lo"), F.max("post_time").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 4).alias("pos"),
    )
    w = Window.partitionBy("user").orderBy("bucket")
    gap = seconds_between(F.lag("hi").over(w), F.col("lo"))
    starts = buckets.withColumn("_new", F.coalesce((gap > gap_seconds).cast("int"), F.lit(1))).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return starts.groupBy("user", "_sid").agg(
        F.min("lo").alias("session_start"),
        F.max("hi").alias("session_end"),
        F.sum("n").cast("long").alias("n_posts"),
        F.sum("pos").cast("long").alias("n_positive"),
    ).drop("_sid")


def posting_rate_by_minute(df: DataFrame) -> DataFrame:
    rows = with_post_time(df).where(F.col("post_time").isNotNull())
    return rows.groupBy(truncate_to_minute("post_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("user").alias("n_users"),
        F.count_if(F.col("target") == 4).alias("n_positive"),
    )


def sentiment_rollup(df: DataFrame) -> DataFrame:
    """Labelled posts by UTC day and hour, with day subtotals and a grand total."""
    rows = with_post_time(df.where(F.col("target").isin(0, 4))).where(F.col("post_time").isNotNull())
    rows = rows.select(utc_date("post_time").alias("day"), utc_hour("post_time").alias("hour"), "target")
    return rows.rollup("day", "hour").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("target") == 4).alias("n_positive")
    ).withColumn("positive_share", F.col("n_positive") / F.col("n_posts"))


def feed_latency_by_day(df: DataFrame) -> DataFrame:
    """Delay from post time to arrival per UTC arrival day, with exact percentiles."""
    rows = with_post_time(df).where(F.col("post_time").isNotNull()).select(
        utc_date("arrived_at").alias("day"),
        seconds_between("post_time", "arrived_at").alias("delay"),
    )
    basic = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > 3600).alias("n_over_1h"),
    )
    q = lower_quantiles(rows, ["day"], "delay", {"p50_delay": 0.5, "p99_delay": 0.99})
    return basic.join(q, "day").select("day", "n_rows", "p50_delay", "p99_delay", "max_delay", "n_over_1h")


def _week_before(*partition: str):
    """The seven calendar days before each row's ``day``, whichever of them have rows."""
    return Window.partitionBy(*partition).orderBy(F.datediff("day", F.lit("1970-01-01"))).rangeBetween(-7, -1)


def trending_terms(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms per day whose share of posts rose most against the seven days before.

    Equal (ids, text) are one post, at its earliest arrival; a post counts once
    per distinct non-empty term.  Days without posts in the week before give no
    rows.  Shares are compared as whole numbers, so ties are exact; they go to
    the term that is first in code-point order.  Windows run over days, one row
    each per term, never over posts.
    """
    posts = df.where("ids IS NOT NULL AND text IS NOT NULL").groupBy("ids", "text").agg(utc_date(F.min("arrived_at")).alias("day"))
    days = posts.groupBy("day").agg(F.count(F.lit(1)).alias("all")).withColumn("all_before", F.sum("all").over(_week_before()))
    terms = (
        posts.select("day", F.explode(F.array_distinct(nonempty_tokens("text"))).alias("term"))
        .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n_posts"))
        .withColumn("before", F.coalesce(F.sum("n_posts").over(_week_before("term")), F.lit(0)))
    )
    whole = "decimal(19,0)"
    rise = F.col("n_posts").cast(whole) * F.col("all_before").cast(whole) - F.col("before").cast(whole) * F.col("all").cast(whole)
    risen = terms.join(days.where("all_before > 0"), "day").withColumn("rise", rise).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("term")))
    return risen.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "term", "n_posts", (F.col("n_posts") / F.col("all")).alias("share"),
        (F.col("before") / F.col("all_before")).alias("usual_share"))
