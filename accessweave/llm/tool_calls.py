"""Tool calls of conversations, linked to their results, ordered, validated and written as canonical JSON.

Calls and results are joined by conversation and identifier, where it is unique.  An argument of the
form ``{"$result_of": "<call id>"}`` uses the result of another call; such calls
come after the ones they use.  Arguments are checked against the tools' schemas.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessweave.workspace import Scratch

KEYS = ["conv_id", "call_id"]


def _depths(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that use no result, else one more than the last step they use.

    Rounds follow the longest chain of uses.  Calls in or behind a cycle, or
    behind a call that doesn't exist, get no row.
    """
    scratch = Scratch(calls.sparkSession, "call-steps")
    uses = scratch.write(uses.distinct())
    steps = scratch.write(calls.select(*KEYS).distinct().join(uses, on=KEYS, how="left_anti").withColumn("step", F.lit(0)))
    done = steps
    newest = steps
    while not newest.isEmpty():
        touched = uses.join(newest.select("conv_id", F.col("call_id").alias("used_id")), on=["conv_id", "used_id"], how="left_semi").select(*KEYS).distinct()
        known = uses.join(touched, on=KEYS, how="left_semi").join(
            done.select("conv_id", F.col("call_id").alias("used_id"), "step"), on=["conv_id", "used_id"], how="left"
        )
        ready = known.groupBy(*KEYS).agg(F.max("step").alias("_last"), F.max(F.col("step").isNull()).alias("_open"))
        newest = scratch.write(ready.filter(~F.col("_open")).select(*KEYS, (F.col("_last") + 1).alias("step")))
        done = done.unionByName(newest)
    return done


def _checked(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with the ids whose results each one uses and its problems."""
    tools = schemas.filter(F.col("name").isNotNull()).groupBy("name").agg(F.collect_set(F.struct("field", "type", "required")).alias("_rules"))
    entries = F.map_entries(F.expr("try_variant_get(try_parse_json(arguments), '$', 'map<string,variant>')"))
    fields = F.transform(entries, lambda e: F.struct(
        e["key"].alias("field"), F.schema_of_variant(e["value"]).alias("kind"), F.try_variant_get(e["value"], '$["$result_of"]', "string").alias("used_id")
    ))
    given = calls.withColumn("_fields", fields)
    known = given.join(F.broadcast(tools), on="name", how="left")

    rules = F.coalesce("_rules", F.array().cast(tools.schema["_rules"].dataType))
    kind = lambda f: (
        F.when(f["kind"].startswith("OBJECT"), "object").when(f["kind"].startswith("ARRAY"), "array").when(f["kind"] == "BIGINT", "integer")
        .when(f["kind"].rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number").when(f["kind"] == "VOID", "null").otherwise(F.lower(f["kind"]))
    )
    fits = lambda f, r: f["used_id"].isNotNull() | (kind(f) == r["type"]) | ((kind(f) == "integer") & (r["type"] == "number"))
    unknown = F.filter("_fields", lambda f: ~F.exists(rules, lambda r: F.coalesce(r["field"] == f["field"], F.lit(False))))
    wrong = F.filter("_fields", lambda f: F.exists(rules, lambda r: F.coalesce(r["field"] == f["field"], F.lit(False)))
                     & ~F.exists(rules, lambda r: F.coalesce((r["field"] == f["field"]) & fits(f, r), F.lit(False))))
    missing = F.filter(rules, lambda r: F.coalesce(r["required"], F.lit(False)) & ~F.exists("_fields", lambda f: f["field"] == r["field"]))
    named = lambda what, found: F.transform(found, lambda x: F.concat(F.lit(what), x["field"]))
    none = F.array().cast("array<string>")
    problems = F.concat(
        F.when(F.col("_fields").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(
            F.concat(named("unknown ", unknown), named("wrong type ", wrong), named("missing ", missing))
        ),
        F.when(F.col("_rules").isNull(), F.array(F.lit("unknown tool"))).otherwise(none),
    )
    uses = F.array_compact(F.transform(F.coalesce("_fields", F.array().cast(given.schema["_fields"].dataType)), lambda f: f["used_id"]))
    return known.select(*KEYS, "turn", "name", "arguments", uses.alias("uses"), F.array_sort(F.array_distinct(problems)).alias("problems"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, call_id, turn, step, status, problems, linked) of every call and of every result without a call.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text),
    ``results`` conv_id, call_id and content, ``schemas`` one row (name, field,
    type, required) for each argument, with a JSON type name.  ``step`` orders a
    conversation's calls: (step, turn, call_id).  ``linked`` is the call with its
    result as JSON, keys sorted and without spaces; arguments that are no JSON
    stand there as a string.

    A call and a result are linked when no other call and no other result of the
    conversation has their id; all others keep rows of their own.  ``status`` is
    the first that holds, for a call of ``missing_id``, ``repeated_id``,
    ``invalid``, ``unordered`` (a cycle, or it uses a call that is missing or
    has a repeated id), ``repeated_result``, ``no_result`` and ``ok``; for a
    result without a call of ``result_without_id``, ``orphan_result`` and
    ``ambiguous_result`` (several calls or results have its id).

    Ids are counted and ordered without texts, so arguments and contents are
    shuffled only to be linked.
    """
    scratch = Scratch(calls.sparkSession, "call-checks")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    checked = _checked(calls, schemas)
    asked, answers = checked.filter(named), results.select(*KEYS, "content").filter(named)
    seen = asked.select(*KEYS, F.lit(1).alias("call"), F.lit(0).alias("result"), "uses").unionByName(
        answers.select(*KEYS, F.lit(0).alias("call"), F.lit(1).alias("result")), allowMissingColumns=True
    )
    ids = scratch.write(seen.groupBy(*KEYS).agg(F.sum("call").alias("_calls"), F.sum("result").alias("_results"), F.max("uses").alias("uses")))
    single = ids.filter(F.col("_calls") == 1)
    steps = _depths(single, single.select(*KEYS, F.explode("uses").alias("used_id")))
    facts = scratch.write(ids.drop("uses").join(steps, on=KEYS, how="left"))

    pair = (F.col("_calls") == 1) & (F.col("_results") == 1)
    answers = answers.join(facts.drop("step"), on=KEYS)
    of_call = (
        F.when(F.col("_calls") > 1, "repeated_id").when(F.size("problems") > 0, "invalid").when(F.col("step").isNull(), "unordered")
        .when(F.col("_results") > 1, "repeated_result").when(F.col("_results") == 0, "no_result").otherwise("ok")
    )
    rows = asked.join(facts, on=KEYS).join(answers.filter(pair).select(*KEYS, "content"), on=KEYS, how="left").withColumn("status", of_call)
    alone = answers.filter(~pair).withColumn("status", F.when(F.col("_calls") == 0, "orphan_result").otherwise("ambiguous_result"))
    columns = [*KEYS, "turn", "name", "arguments", "problems", "step", "content", "status"]
    every = rows.select(*columns)
    for more in (
        alone.select(*KEYS, "content", "status"),
        checked.filter(~named).drop("uses").withColumn("status", F.lit("missing_id")),
        results.filter(~named).select(*KEYS, "content", F.lit("result_without_id").alias("status")),
    ):
        every = every.unionByName(more, allowMissingColumns=True)
    # Variant objects keep their keys sorted, so nested objects come out in one order too.
    as_text = F.to_json(F.array("arguments"))
    as_text = F.when(F.col("arguments").isNotNull(), F.substring(as_text, F.lit(2), F.length(as_text) - 2))
    given = F.coalesce(F.to_json(F.try_parse_json("arguments")), as_text, F.lit("null"))
    text = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("name"), F.col("content").alias("result")))
    linked = F.concat(F.lit('{"arguments":'), given, F.when(text == "{}", "}").otherwise(F.concat(F.lit(","), F.substring(text, F.lit(2), F.length(text)))))
    return every.select(*KEYS, "turn", "step", "status", F.coalesce("problems", F.array().cast("array<string>")).alias("problems"), linked.alias("linked"))
