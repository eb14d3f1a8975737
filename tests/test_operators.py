"""Generic operators and sources on small made-up frames."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from helpers import plan_text
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.payloads import get_ignoring_case, normalize_json, override_fields, payload_map
from tessera.operators.metrics import average_by, count_rows, distinct_count, frequency
from tessera.operators.ranking import bottom_k, extremes, top_k
from tessera.operators.relations import attach_events, latest_by_key
from tessera.operators.reshape import flatten, json_object_keys, promote_json_keys
from tessera.sources.json_files import read_json_array
from tessera.sources.messages import as_text, read_topic, write_topic


def test_top_k_ties_break_the_same_on_any_partitioning(spark):
    rows = [("b", 3), ("a", 3), ("c", 3), (None, 3), ("d", 1)]
    df = spark.createDataFrame(rows, "name string, n int")
    for parts in (1, 3, 5):
        shuffled = df.repartition(parts)
        assert [r["name"] for r in top_k(shuffled, "n", 3, ["name"]).collect()] == ["a", "b", "c"]
        assert [r["name"] for r in bottom_k(shuffled, "n", 2, ["name"]).collect()] == ["d", "a"]


def test_extremes_keep_all_ties_and_ignore_nulls(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 1), ("d", None)], "k string, v int")
    assert sorted(r["k"] for r in extremes(df, "v").collect()) == ["a", "b"]
    assert [r["k"] for r in extremes(df, "v", highest=False).collect()] == ["c"]
    empty = df.where("v > 100")
    assert extremes(empty, "v").count() == 0


def test_counts_and_means(spark):
    df = spark.createDataFrame([("x", 200), ("x", 1), ("y", None)], "k string, v int")
    assert count_rows(df.where("v > 1000")).first()[0] == 0
    assert distinct_count(df, "k", "v").first()[0] == 2
    assert {r["k"]: r["frequency"] for r in frequency(df, ["k"], of="v").collect()} == {"x": 2, "y": 0}
    means = {r["k"]: r["average"] for r in average_by(df, ["k"], "v").collect()}
    assert means == {"x": 100.5, "y": None}
    halves = spark.createDataFrame([("z", 201)] + [("z", 0)] * 199, "k string, v int")
    assert average_by(halves, ["k"], "v").first()["average"] == 1.01


def test_latest_by_key_prefers_time_then_offset(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("k", t, 1, "old"), ("k", t, 2, "new"), ("j", t, 9, "only")],
                               "key string, ts timestamp, off long, v string")
    got = {r["key"]: r["v"] for r in latest_by_key(df, ["key"], ("ts", "off")).collect()}
    assert got == {"k": "new", "j": "only"}


def test_attach_events_equals_plain_left_join(spark):
    entities = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "id string")
    events = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 99), ("z", 1), (None, 2)],
                                   "who string, n long")
    want = entities.join(events, F.col("id") == F.col("who"), "left").collect()
    got = attach_events(entities, events, "id", "who").select("id", "who", "n").collect()
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_flatten_names_leaves_and_rejects_clashes(spark):
    schema = "a string, s struct<b: int, t: struct<c: string>>"
    df = spark.createDataFrame([("x", (1, ("y",)))], schema)
    assert flatten(df).columns == ["a", "b", "c"]
    assert flatten(df, exclude=["s.t"]).columns == ["a", "b"]
    clash = spark.createDataFrame([("x", ("y",))], "c string, s struct<c: string>")
    with pytest.raises(ValueError, match="'c'"):
        flatten(clash)


def test_payload_helpers(spark):
    # Made-up payloads with mixed-case keys and non-ASCII text.
    df = spark.createDataFrame([('{"Host": "h", "n": 1, "ü": "é"}',), ("[1]",), ("{bad",)], "s string")
    rows = df.select(get_ignoring_case(payload_map("s"), "HOST").alias("h"),
                     normalize_json("s").alias("norm"),
                     override_fields("s", {"n": "2", "new": "x"}).alias("o")).collect()
    assert rows[0]["h"] == "h" and rows[1]["h"] is None
    assert json.loads(rows[0]["norm"]) == {"Host": "h", "n": 1, "ü": "é"}
    assert rows[1]["norm"] == "[1]" and rows[2]["norm"] is None
    assert json.loads(rows[0]["o"]) == {"Host": "h", "n": "2", "ü": "é", "new": "x"}
    assert rows[1]["o"] is None


def test_promote_keys_shares_case_variants_and_refuses_clashes(spark):
    df = spark.createDataFrame([('{"Host": "a"}', 1), ('{"host": "b", "X": "1"}', 2)], "raw string, n int")
    out = promote_json_keys(df, "raw", ["host", "x"], keep=["n"])
    assert out.columns == ["host", "x", "n"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", None, 1), ("b", "1", 2)]
    with pytest.raises(ValueError):
        promote_json_keys(df, "raw", ["N"], keep=["n"])


def test_topic_round_trip_and_text_decoding(spark, scratch):
    sink = scratch + "/topic_round_trip"
    df = spark.createDataFrame([("a", '{"k": 1}'), ("b", '{"k": 2}')], "name string, body string")
    write_topic(df, sink, payload=F.col("body"), topic=F.concat(F.lit("t_"), F.col("name")))
    write_topic(df, sink, payload=F.col("body"), topic="fixed")
    back = read_topic(spark, sink, ["t_a", "fixed"])
    assert sorted((r["topic"], bytes(r["value"]).decode()) for r in back.collect()) == [
        ("fixed", '{"k": 1}'), ("fixed", '{"k": 2}'), ("t_a", '{"k": 1}')]
    assert back.where(F.col("key").isNotNull()).count() == 0
    # Deliberately invalid UTF-8 bytes, made up for the test.
    bad = spark.createDataFrame([(bytearray(b"\xff\xfe"),), (bytearray(b"ok"),)], "v binary")
    assert [r[0] for r in bad.select(as_text("v")).collect()] == [None, "ok"]


def test_one_large_json_array_is_read_by_several_tasks(spark, tmp_path):
    """The texts are made up to mislead a reader that looks at single pieces of a file."""
    tricky = ["}", "{", '"', "\\", '\\"}', "]", "}{", "\n", "é}"]
    records = [{"n": i, "text": tricky[i % len(tricky)] * (i % 4), "inner": [{"a": {"b": tricky[-1 - i % 9]}}, []]} for i in range(3000)]
    (tmp_path / "a.json").write_text(json.dumps(records, indent=1), encoding="utf-8")
    (tmp_path / "b.json").write_text(json.dumps([*records[:3], 5, "x", None], ensure_ascii=False), encoding="utf-8")
    (tmp_path / "c.json").write_text("[ ]", encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.option("lineSep", "}").text(str(tmp_path)).rdd.getNumPartitions() > 5
        got = [json.loads(r.value) for r in read_json_array(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(got, key=lambda r: r["n"]) == sorted(records + records[:3], key=lambda r: r["n"])


def test_json_array_files_are_read_once(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"a": "}"}, {"a": {"b": 1}}]')
    (tmp_path / "empty.json").write_text("")
    elements = read_json_array(spark, str(tmp_path))
    assert sorted(r.value for r in elements.collect()) == ['{"a": "}"}', '{"a": {"b": 1}}']
    ran = plan_text(elements).partition("Initial Plan")[0]
    assert len(re.findall("- Scan text", ran)) == 1


def test_too_many_payload_keys_are_an_error(spark):
    df = spark.createDataFrame([("t", '{"a": 1, "B": 2}'), ("t", '{"b": 3}')], "topic string, s string")
    assert json_object_keys(df, "s", "topic", most=2) == {"t": ["a", "b"]}
    with pytest.raises(ValueError, match="more than 1 different keys"):
        json_object_keys(df, "s", "topic", most=1)


def test_normalize_payload_default_and_custom(spark):
    from tessera.functions.payloads import normalize_payload
    df = spark.createDataFrame([('{"b": 1,  "a": "x"}',), (None,)], "s string")
    default = [r["munged"] for r in normalize_payload(df, "s").collect()]
    assert json.loads(default[0]) == {"b": 1, "a": "x"} and default[1] is None
    custom = [r["munged"] for r in normalize_payload(df, "s", fn=lambda t: json.dumps(json.loads(t),
                                                                                      sort_keys=True)).collect()]
    assert custom == ['{"a": "x", "b": 1}', None]


def test_total_by_rank_within_and_message_decoding(spark):
    from tessera.functions.payloads import is_json_object
    from tessera.operators.metrics import total_by
    from tessera.operators.ranking import rank_within
    from tessera.sources.messages import decode_messages
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "w", None)],
                               "g string, k string, v int")
    assert {r["g"]: r["total"] for r in total_by(df, ["g"], "v").collect()} == {"a": 7, "b": None}
    ranks = {r["k"]: r["rank"] for r in rank_within(df.where("v is not null"), ["g"], "v").collect()}
    assert ranks == {"x": 1, "y": 1, "z": 3}
    envelopes = spark.createDataFrame([("t", 0, 1, None, 0, None, bytearray(b'{"a": 1}'))],
                                      "topic string, partition int, offset long, timestamp timestamp, "
                                      "timestampType int, key binary, value binary")
    decoded = decode_messages(envelopes).first()
    assert decoded["raw"] == '{"a": 1}' and decoded["topic"] == "t"
    texts = spark.createDataFrame([('{"a": 1}',), ("[1]",), ("x",)], "s string")
    assert [r[0] for r in texts.select(is_json_object("s")).collect()] == [True, False, False]
