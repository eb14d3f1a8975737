"""Odd input that must neither pass for valid data nor take valid data with it.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import shutil
from functools import reduce

from helpers import data_dir
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.payloads import is_json_object, normalize_json, override_fields, utc_text
from tessera.jobs import game as game_jobs
from tessera.jobs import streams
from tessera.operators.metrics import mean_half_up
from tessera.plans import exams, game
from tessera.sources.tables import MESSAGE_SCHEMA


def messages(spark, topic, texts):
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(topic, 0, i, when, 0, None, bytearray(t.encode())) for i, t in enumerate(texts)], MESSAGE_SCHEMA)


def test_only_one_whole_json_object_counts(spark):
    good = ['{"a":"b"}', ' {"a": {"b": [1, null]}} ', "{}", '{"a":1,"a":2}']
    bad = ['{"a":"b"} tail', '{"a":1}{"a":2}', "{'a':1}", '{"a":NaN}', '{"a":1', "[1]", "3", "", '{"a":1},"x"', '{"a":1}] ["x"']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_json_object("t")).collect()] == [True] * len(good) + [False] * len(bad)
    assert rows.where(F.col("t") == good[3]).select(normalize_json("t")).first()[0] == '{"a":1,"a":2}'
    found = game.bad_messages(messages(spark, "swords", good + bad))
    assert sorted(r["offset"] for r in found.collect()) == list(range(len(good), len(good + bad)))


def test_an_odd_nested_value_keeps_the_attempt(spark):
    texts = ['{"exam_name":"a","sequences":"x"}', '{"exam_name":"b","sequences":[]}', '{"exam_name":"c","sequences":{"counts":[]}}',
             '{"exam_name":"d","sequences":{"counts":{"total":3.7,"correct":2.0},"questions":[5,{"id":"q"}]}}']
    rows = exams.parse_attempts(messages(spark, "exams", texts)).orderBy("offset").collect()
    assert [(r.valid, r.attempt.exam_name) for r in rows] == [(True, n) for n in "abcd"]
    last = rows[3].attempt.sequences
    assert (last.counts.total, last.counts.correct) == (None, 2)
    assert [q and q.id for q in last.questions] == [None, "q"]


def test_root_hits_leave_the_sword_ledger_only_but_are_never_billed(spark):
    hits = ['{"event_type":"default","Host":"p"}', '{"event_type":"blade","Host":"p"}']
    events = reduce(DataFrame.union, [messages(spark, topic, hits) for topic in game.PURCHASE_TOPICS])
    everything = events.union(messages(spark, "players", ['{"Player_ID":"p"}']))
    catalog = messages(spark, "shields_md", ['{"Shield_Name":"wall","Price":"7"}'])
    sold = {topic: game.priced(everything, catalog, topic).count() for topic in game.PURCHASE_TOPICS}
    assert sold == {"swords": 1, "shields": 2, "potions": 2}
    assert game.item_details(everything, catalog, "shields").count() == 2
    assert game.all_prices(everything, catalog).count() == 5
    assert game.billings(everything, catalog).count() == game.billing_row_count(everything, catalog).first().all_events == 3


def test_text_that_looks_like_json_stays_text(spark):
    texts = ['{"sequences":"{\\"attempt\\":3}"}', '{"sequences":{"attempt":3,"counts":"{\\"total\\":1}"}}']
    rows = exams.parse_attempts(messages(spark, "exams", texts)).orderBy("offset").collect()
    assert rows[0].attempt.sequences is None
    assert (rows[1].attempt.sequences.attempt, rows[1].attempt.sequences.counts) == (3, None)


def test_payloads_keep_every_digit_and_the_last_of_repeated_keys(spark):
    long = "1" * 50
    text = f'{{"a": {long}, "b": "x", "b": "y \\"q\\"", "c": {{"d": [1.50, null]}}, "e": null, "f": true}}'
    row = spark.createDataFrame([(text,)], "t string").select(normalize_json("t").alias("n"), override_fields("t", {"f": "é"}).alias("o")).first()
    assert json.loads(row.n) == json.loads(text)
    assert json.loads(row.o) == json.loads(text) | {"f": "é"} and long in row.o and row.o.count('"b"') == 1


def test_key_paths_come_from_valid_payloads_alone(spark):
    found = exams.payload_structure(messages(spark, "exams", ['{"a":1}', '{"b":NaN}', '{"c":1} x', '{"d":[{"e":null}]}'])).collect()
    assert {r.path: r.kinds for r in found} == {"a": ["number"], "d": ["array"], "d[].e": ["null"]}


def test_payloads_are_parsed_once(spark):
    """Every JSON parse in the optimised plan is one per message and topic branch."""
    game_messages, exam_messages = (spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data_dir('odd')}/{n}_messages.parquet") for n in ("game", "exam"))
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
    for report in (exams.distinct_pairs, exams.scores, exams.most_taken, exams.outcomes, exams.flat_distinct_attempts):
        assert parses(report(exam_messages)) == 1
    assert parses(game.guild_joins(game_messages)) == parses(game.sword_purchases(game_messages)) == 1
    assert parses(game.bill_by_player(game_messages, game_messages)) == 3


def test_averages_are_rounded_once(spark):
    rows = spark.createDataFrame([(30053, 10001), (201, 200), (-201, 200), (1, 0)], "total long, n long")
    assert [r[0] for r in rows.select(mean_half_up(F.col("total"), F.col("n"))).collect()] == [3.0, 1.01, -1.01, None]


def test_utc_text_across_the_autumn_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        seconds = [int(dt.datetime(2016, 11, 6, h, 30, tzinfo=dt.timezone.utc).timestamp()) for h in (8, 9)]
        rows = spark.createDataFrame([(s,) for s in seconds], "s long").select(utc_text(F.timestamp_seconds("s")))
        assert [r[0] for r in rows.collect()] == ["2016-11-06 08:30:00", "2016-11-06 09:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_follow_folder_exports_and_replaced_files(spark, tmp_path):
    whole = spark.read.parquet(f"{data_dir('sf0.001')}/game_messages.parquet")
    want = streams.game_stream_landing(spark, data_dir("sf0.001")).count()
    whole.repartition(3).write.parquet(str(tmp_path / "folder" / "game_messages.parquet"))
    assert streams.game_stream_landing(spark, str(tmp_path / "folder")).count() == want
    file = tmp_path / "file" / "game_messages.parquet"
    file.parent.mkdir()
    shutil.copyfile(f"{data_dir('odd')}/game_messages.parquet", file)
    streams.game_stream_landing(spark, str(file.parent))
    shutil.copyfile(f"{data_dir('sf0.001')}/game_messages.parquet", file)
    assert streams.game_stream_landing(spark, str(file.parent)).count() == want


def test_inputs_do_not_replace_each_others_results(spark):
    first = game_jobs.game_default_hits(spark, data_dir("sf0.001"))
    n = first.count()
    game_jobs.game_default_hits(spark, data_dir("odd"))
    assert first.count() == n
