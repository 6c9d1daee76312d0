"""Chat turns with tool calls, linked, ordered and written as canonical JSON.

Calls and results meet by identifier in a join. A call may use earlier
results in its arguments, so calls are placed in rounds: each round takes
those whose results are all placed. Every line is written for itself with a
sort key, so a conversation of any length needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eodlens.llm.tables import stored

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
USES_RESULT = r'"\$result":"([^"\\]+)"'  # {"$result": "<call id>"} stands for that call's result
KINDS = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no spaces; null if it is not valid JSON."""
    return F.to_json(F.try_parse_json(json))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with canonical arguments under map<parameter, struct<type, required>>."""
    given = F.try_parse_json(arguments).cast("map<string,variant>")

    def fits(name: Column, value: Column) -> Column:
        kind, wanted = F.schema_of_variant(value), parameters[name]["type"]
        number = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE")
        right = F.when(wanted == "number", number)
        for name_, prefix in KINDS.items():
            right = right.when(wanted == name_, kind.startswith(prefix))
        return right.otherwise(True) | kind.contains("$result")

    unknown = F.transform(F.filter(F.map_keys(given), lambda k: ~F.map_contains_key(parameters, k)),
                          lambda k: F.concat(F.lit("unknown "), k))
    wrong = F.transform(F.filter(F.map_entries(given), lambda e: F.map_contains_key(parameters, e["key"])
                                 & ~fits(e["key"], e["value"])), lambda e: F.concat(F.lit("type of "), e["key"]))
    missing = F.transform(F.filter(F.map_entries(parameters), lambda e: e["value"]["required"]
                                   & ~F.map_contains_key(given, e["key"])), lambda e: F.concat(F.lit("missing "), e["key"]))
    return (F.when(arguments.isNull() | ~arguments.startswith("{"), F.array(F.lit("arguments are no JSON object")))
            .when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.array_sort(F.concat(unknown, wrong, missing))))


def place_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``conv_id, call_id, place, depth``: a turn and a rank in it, after all results that a call uses.

    Calls that use a missing result, or each other's, are left out.
    """
    ends = results.groupBy("conv_id", "call_id").agg(F.min("turn").alias("result_turn"))
    known = (calls.select("conv_id", "call_id", "turn", "uses").join(ends, ["conv_id", "call_id"], "left"))
    known = stored(known, "calls")
    done = stored(known.where("size(uses) = 0").select(
        "conv_id", "call_id", F.col("turn").alias("place"), F.lit(0).alias("depth"),
        F.greatest("turn", "result_turn").alias("end")), "placed")
    newest = done
    waiting = known.where("size(uses) > 0").withColumn("use", F.explode("uses"))
    while not newest.isEmpty():
        met = (waiting.join(done.select("conv_id", F.col("call_id").alias("use"), "end", "depth"), ["conv_id", "use"])
               .groupBy("conv_id", "call_id").agg(
                   F.count("*").alias("met"), F.max("end").alias("after"), F.max("depth").alias("depth"),
                   F.first("turn").alias("turn"), F.first("result_turn").alias("result_turn"),
                   F.size(F.first("uses")).alias("needed"))
               .where("met = needed").join(done, ["conv_id", "call_id"], "left_anti"))
        newest = stored(met.select(
            "conv_id", "call_id", F.greatest("turn", "after").alias("place"), (F.col("depth") + 1).alias("depth"),
            F.greatest("turn", "after", "result_turn").alias("end")), "placed")
        done = done.union(newest)
    return done


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line per message, tool call and tool result.

    ``messages`` has ``conv_id, turn, role, text``; the text of an assistant's
    turn may be ``{"tool_calls": [{"id", "name", "arguments"}, ...]}``, and
    that of a `tool` turn is ``{"tool_call_id", "content"}``. ``tools`` has a
    row per tool parameter: ``name, parameter, type, required``, with type
    string, integer, number, boolean, array or object. Other columns are
    ignored.

    Returns ``conv_id, place, depth, turn, item, kind, call_id, linked,
    errors, line``. Sorted by the first five, a conversation's lines are in
    topological order: results follow their calls, and calls the results that
    they use. ``errors`` lists arguments that break the tool's schema, a
    repeated or missing call id, a result without call and a call that uses a
    result which never comes. Calls without an id stay in their turn, and no
    result belongs to them. Other texts, null ones and broken JSON included, are
    plain messages. Repeated rows of plain messages are all written.
    """
    rows = messages.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("int"),
                           F.col("role").cast("string"), F.col("text").cast("string"))
    parsed = stored(rows.withColumn("calls", F.when(F.col("role") == "assistant", F.from_json("text", CALLS)["tool_calls"]))
                    .withColumn("result", F.when(F.col("role") == "tool", F.from_json("text", RESULT)))
                    .withColumn("kind", F.when(F.size(F.coalesce("calls", F.array())) > 0, "call")
                                .when(F.col("result.tool_call_id").isNotNull(), "result").otherwise("message")), "turns")
    same = Window.partitionBy("conv_id", "call_id").orderBy("turn", "item", "name", "arguments")
    calls = (parsed.where("kind = 'call'").select("conv_id", "turn", F.posexplode("calls").alias("item", "call"))
             .select("conv_id", "turn", "item", F.coalesce("call.id", F.lit("")).alias("call_id"), "call.name",
                     canonical(F.coalesce("call.arguments", F.lit("{}"))).alias("arguments"))
             .withColumn("repeat", (F.col("call_id") == "") | (F.row_number().over(same) > 1))
             .withColumn("uses", F.array_distinct(F.regexp_extract_all(
                 F.coalesce("arguments", F.lit("")), F.lit(USES_RESULT), F.lit(1)))))
    calls = stored(calls, "calls")
    results = parsed.where("kind = 'result'").select(
        "conv_id", "turn", F.col("result.tool_call_id").alias("call_id"), F.col("result.content").alias("content"))
    placed = place_calls(calls.where("NOT repeat"), results).drop("end")

    parameters = (tools.where("parameter IS NOT NULL").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct(
        "parameter", F.struct("type", F.coalesce("required", F.lit(False)).alias("required"))))).alias("parameters")))
    answered = results.select("conv_id", "call_id").distinct().withColumn("linked", F.lit(True))
    call_lines = (
        calls.join(parameters, "name", "left").join(answered, ["conv_id", "call_id"], "left")
        .join(placed, ["conv_id", "call_id"], "left")
        .select("conv_id", F.when(F.col("repeat"), F.col("turn")).otherwise(F.coalesce("place", "turn")).alias("place"),
                F.coalesce(F.when(~F.col("repeat"), F.col("depth") * 2), F.lit(0)).alias("depth"), "turn", "item",
                F.lit("call").alias("kind"), "call_id",
                (F.coalesce("linked", F.lit(False)) & ~F.col("repeat")).alias("linked"),
                F.concat(argument_errors(F.col("arguments"), F.col("parameters")), F.array_compact(F.array(
                    F.when(F.col("call_id") == "", "no id").when(F.col("repeat"), "repeated id"),
                    F.when(F.col("place").isNull() & (F.col("call_id") != ""), "uses a result that never comes")))).alias("errors"),
                F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"),
                                   "name", F.lit("assistant").alias("role"))).alias("line")))
    known = calls.where("NOT repeat").select("conv_id", "call_id", F.col("turn").alias("call_turn"))
    result_lines = (
        results.join(known, ["conv_id", "call_id"], "left").join(placed, ["conv_id", "call_id"], "left")
        .select("conv_id", F.greatest("turn", F.coalesce("place", "call_turn")).alias("place"),
                F.coalesce(F.col("depth") * 2 + 1, F.lit(1)).alias("depth"), "turn", F.lit(0).alias("item"),
                F.lit("result").alias("kind"), "call_id", F.col("call_turn").isNotNull().alias("linked"),
                F.array_compact(F.array(F.when(F.col("call_turn").isNull(), "no such call"))).alias("errors"),
                F.to_json(F.struct("content", F.lit("tool").alias("role"),
                                   F.col("call_id").alias("tool_call_id"))).alias("line")))
    plain = parsed.where("kind = 'message'").select(
        "conv_id", F.col("turn").alias("place"), F.lit(0).alias("depth"), "turn", F.lit(0).alias("item"), "kind",
        F.lit(None).cast("string").alias("call_id"), F.lit(False).alias("linked"),
        F.array().cast("array<string>").alias("errors"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("line"))
    return plain.unionByName(call_lines).unionByName(result_lines)
