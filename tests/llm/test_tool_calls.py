from accessweave.llm.tool_calls import link_calls


def test_made_up_calls(spark):
    # All calls, results and schemas here are made up for the test.
    calls = spark.createDataFrame([
        (1, 0, "a", "find", '{"text": "x", "limit": 3, "deep": {"b": 1, "a": [2]}}'),
        (1, 1, "b", "add", '{"y": {"$result_of": "a"}, "x": 2}'),
        (1, 1, "c", "add", '{"x": {"$result_of": "b"}, "y": {"$result_of": "a"}}'),
        (1, 2, "d", "add", '{"x": "two"}'),
        (1, 3, "e", "add", '{"x": {"$result_of": "f"}, "y": 1}'),
        (1, 3, "f", "add", '{"x": {"$result_of": "e"}, "y": 1}'),
        (2, 0, "a", "gone", 'no "json'), (2, 1, None, "add", None), (2, 2, "g", "add", '{"x":1,"y":1.5}'), (2, 3, "h", "add", '{"x":1,"y":1}'), (2, 4, "h", "add", '{"x":1,"y":1}'),
    ], "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "7"), (1, "b", "9"), (1, "c", 'say "hi"'), (2, "z", "lost")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("find", "text", "string", True), ("find", "limit", "integer", False), ("find", "deep", "object", False), ("add", "x", "number", True), ("add", "y", "number", True)],
                                    "name string, field string, type string, required boolean")
    found = {(r.conv_id, r.call_id): r for r in link_calls(calls, results, schemas).collect()}
    assert len(found) == 11 - 1 + 1
    assert [(found[1, k].step, found[1, k].status) for k in "abc"] == [(0, "ok"), (1, "ok"), (2, "ok")]
    assert found[1, "a"].linked == '{"arguments":{"deep":{"a":[2],"b":1},"limit":3,"text":"x"},"id":"a","name":"find","result":"7"}'
    assert found[1, "c"].linked.endswith('"result":"say \\"hi\\""}')
    assert found[1, "d"].problems == ["missing y", "wrong type x"] and found[1, "d"].status == "invalid"
    assert found[1, "e"].status == found[1, "f"].status == "unordered"
    assert found[2, "a"].linked == '{"arguments":"no \\"json","id":"a","name":"gone"}'
    assert found[2, "a"].status == "invalid" and found[2, "g"].status == "no_result" and found[2, "h"].status == "repeated_id"
    assert found[2, "z"].status == "orphan_result" and (2, None) in found
    assert link_calls(calls.limit(0), results.limit(0), schemas.limit(0)).count() == 0


def test_every_call_and_result_keeps_a_row(spark):
    # All calls and results here are made up for the test.
    calls = spark.createDataFrame([(1, 0, None, "f", '{"x":1}'), (1, 0, None, "f", '{"x":2}'), (1, 1, "a", "f", '{"x":3}'), (1, 1, "a", "f", '{"x":4}'), (1, 2, "b", "f", '{"x":5}'), (1, 3, "c", "f", '{"x":6}')],
                                  "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "r1"), (1, "b", "r2"), (1, "b", "r3"), (1, "c", "r4"), (1, None, "r5"), (1, None, "r6"), (1, "z", "r7")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("f", "x", "integer", True)], "name string, field string, type string, required boolean")
    rows = link_calls(calls, results, schemas).collect()
    assert sorted((r.call_id or "", r.status) for r in rows) == [
        ("", "missing_id"), ("", "missing_id"), ("", "result_without_id"), ("", "result_without_id"), ("a", "ambiguous_result"), ("a", "repeated_id"), ("a", "repeated_id"),
        ("b", "ambiguous_result"), ("b", "ambiguous_result"), ("b", "repeated_result"), ("c", "ok"), ("z", "orphan_result"),
    ]
    texts = " ".join(r.linked for r in rows)
    assert all(texts.count(f'"x":{i}') == 1 for i in range(1, 7)) and all(texts.count(f'"r{i}"') == 1 for i in range(1, 8))
