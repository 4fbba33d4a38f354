"""Tool calls of conversations: linked to results, ordered, checked and written as canonical JSON.

Everything runs as Spark expressions and joins; each message stays a row of its
own, so a conversation of any length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlab.llm.staging import stage

#: Tool name -> argument name -> (type as ``schema_of_variant`` names it, whether it is required).
Schemas = dict[str, dict[str, tuple[str, bool]]]


def fits_schema(tool: Column, arguments: Column, schemas: Schemas) -> Column:
    """Whether ``arguments`` (JSON text) is an object that fits the tool's schema; false for unknown tools and bad JSON."""
    value = F.try_parse_json(arguments)
    fits = F.lit(False)
    for name, fields in schemas.items():
        keys = F.json_object_keys(arguments)
        good = F.size(F.array_except(keys, F.array(*map(F.lit, fields)).cast("array<string>"))) == 0
        for field, (kind, required) in fields.items():
            found = F.schema_of_variant(F.try_variant_get(value, f"$.{field}", "variant"))
            good &= F.coalesce(found == kind, F.lit(False)) | (F.lit(not required) & ~F.array_contains(keys, field))
        fits = F.when(tool == name, good).otherwise(fits)
    return F.coalesce(value.isNotNull() & fits, F.lit(False))


def call_depths(calls: DataFrame) -> DataFrame:
    """``key, depth`` of calls (``key``, ``needs``: keys of other calls) in topological order.

    Calls that need nothing have depth 0, others one more than the deepest they
    need.  Calls in a circle, or after one that is missing, are left out.  Each step
    looks only at calls that need one placed in the step before, and remembers how
    many needs of theirs are met.
    """
    edges = stage(calls.select("key", F.explode(F.array_distinct("needs")).alias("need")), "needs")
    total = edges.groupBy("key").agg(F.count(F.lit(1)).alias("total"))
    known = stage(calls.select("key").distinct().join(total, "key", "left_anti").withColumn("depth", F.lit(0)), "depths")
    newest, waiting = known, None
    while not newest.isEmpty():
        met = edges.join(newest.withColumnRenamed("key", "need"), "need").select("key", F.lit(1).cast("long").alias("met"), F.col("depth") + 1)
        met = (met if waiting is None else met.union(waiting)).toDF("key", "met", "depth").groupBy("key").agg(
            F.sum("met").alias("met"), F.max("depth").alias("depth"))
        met = stage(met.join(total, "key"), "depths")
        newest, waiting = met.where("met = total").select("key", "depth"), met.where("met < total").select("key", "met", "depth")
        known = known.union(newest)
    return known


def format_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per message with its place in the conversation, its canonical JSON and what is wrong with it.

    ``messages`` has ``conv_id, turn, role, text, call_id, tool, arguments,
    needs``; the role is ``call`` for a tool call and ``result`` for its result.
    Returns ``conv_id, turn, depth, role, call_id, json, problem``.  Sorted by
    turn, depth and role, every call follows those it needs and precedes its
    result.  Keys of the JSON are sorted and nulls left out.  ``problem`` is null
    for a sound message; calls without an identifier, with one used twice, of
    unknown tools or with arguments that do not fit have one, like results
    without a call.  Repeated rows and an empty table are fine; other columns are
    ignored.
    """
    def key(call_id: Column) -> Column:
        return F.when(call_id.isNotNull(), F.to_json(F.struct(F.col("conv_id").alias("a"), call_id.alias("b"))))

    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "needs").withColumn("key", key(F.col("call_id")))
    calls = rows.where("role = 'call' and key is not null")
    needs = F.transform(F.coalesce("needs", F.array().cast("array<string>")), lambda x: key(x))
    depths = call_depths(calls.select("key", needs.alias("needs")))
    linked = calls.groupBy("key").agg(F.count(F.lit(1)).alias("n_calls"), F.min("turn").alias("call_turn"))
    results = rows.where("role = 'result' and key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n_results"))
    known = linked.join(results, "key", "left").join(depths, "key", "left")
    is_call, is_result = F.col("role") == "call", F.col("role") == "result"
    problem = (
        F.when(is_call & F.col("key").isNull(), "call without identifier")
        .when(is_call & (F.col("n_calls") > 1), "identifier used by several calls")
        .when(is_call & ~F.coalesce(F.col("tool").isin(*schemas), F.lit(False)), "unknown tool")
        .when(is_call & ~fits_schema(F.col("tool"), F.col("arguments"), schemas), "arguments do not fit")
        .when(is_call & F.col("depth").isNull(), "needs a call that is missing or needs this one")
        .when(is_call & F.col("n_results").isNull(), "call without result")
        .when(is_result & F.col("n_calls").isNull(), "result without call")
        .when(is_result & (F.col("n_results") > 1), "several results for one call")
    )
    call = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"),
                              F.col("tool").alias("name"), F.lit("call").alias("role")))
    other = F.to_json(F.struct(F.col("text").alias("content"), F.when(is_result, F.col("call_id")).alias("id"), "role"))
    turn = F.when(is_call | is_result, F.coalesce("call_turn", "turn")).otherwise(F.col("turn"))
    # Messages without a key stay out of the join, where they would all meet in one task.
    joined = rows.where("key is not null").join(known, "key", "left").unionByName(rows.where("key is null"), allowMissingColumns=True)
    return joined.select(
        "conv_id", turn.alias("turn"), F.when(is_call | is_result, F.coalesce("depth", F.lit(0))).otherwise(-1).alias("depth"),
        "role", "call_id", F.when(is_call, call).otherwise(other).alias("json"), problem.alias("problem"))
