"""Streams equal their batch counterparts, and restarts add nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck, duck_rows, spark_rows
from tessera.jobs import streams
from tessera.sources.messages import stream_topic
from tessera.sources.tables import MESSAGE_SCHEMA
from tessera.streaming.landing import land_purchases
from tessera.streaming.sales import maintain_item_sales

CASES = [
    ("game_stream_landing", streams.GAME_STREAM_LANDING_SQL),
    ("game_stream_item_sales", streams.GAME_STREAM_ITEM_SALES_SQL),
    ("exam_stream_landing", streams.EXAM_STREAM_LANDING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_and_rerun_adds_nothing(spark, name, sql):
    source = data_dir("odd")
    want = duck_rows(duck(source), sql)
    assert_same(spark_rows(getattr(streams, name)(spark, source)), want)
    assert_same(spark_rows(getattr(streams, name)(spark, source)), want)


def test_restart_with_new_files_neither_loses_nor_repeats(spark, scratch):
    # Split the export into two files: the stream sees the first, stops, then the second.
    source = data_dir("odd")
    inbox = tempfile.mkdtemp(prefix="inbox-", dir=scratch)
    messages = spark.read.parquet(source + "/game_messages.parquet")
    first, second = messages.randomSplit([0.5, 0.5], seed=7)
    # A replay of some first-half messages also arrives with the second half.
    first.write.parquet(inbox + "/part1")
    second.unionByName(first.limit(50)).write.parquet(inbox + "/part2")
    staged = tempfile.mkdtemp(prefix="staged-", dir=scratch)
    out, ckpt = scratch + "/landed", scratch + "/landed_ckpt"
    sales, sales_ckpt = scratch + "/sales", scratch + "/sales_ckpt"
    for part in ("part1", "part2"):
        for f in os.listdir(os.path.join(inbox, part)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(inbox, part, f), os.path.join(staged, f"{part}-{f}"))
        land_purchases(stream_topic(spark, staged), out, ckpt).awaitTermination()
        maintain_item_sales(stream_topic(spark, staged), sales, sales_ckpt).awaitTermination()
    want = duck_rows(duck(source), streams.GAME_STREAM_LANDING_SQL)
    assert_same(spark_rows(spark.read.parquet(out)), want)
    want_sales = duck_rows(duck(source), streams.GAME_STREAM_ITEM_SALES_SQL)
    assert_same(spark_rows(spark.read.parquet(sales)), want_sales)


def test_exam_stream_resumes_across_new_files(spark, scratch):
    # Split the exam export into two files: the stream sees the first, stops, then the second.
    from tessera.streaming.landing import land_exam_attempts
    source = data_dir("odd")
    staged = tempfile.mkdtemp(prefix="exam-staged-", dir=scratch)
    messages = spark.read.parquet(source + "/exam_messages.parquet")
    first, second = messages.randomSplit([0.5, 0.5], seed=11)
    out, ckpt = scratch + "/exam_landed", scratch + "/exam_landed_ckpt"
    for part, df in (("part1", first), ("part2", second)):
        tmp = tempfile.mkdtemp(prefix=part, dir=scratch)
        df.write.mode("overwrite").parquet(tmp + "/data")
        for f in os.listdir(tmp + "/data"):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(tmp, "data", f), os.path.join(staged, f"{part}-{f}"))
        land_exam_attempts(stream_topic(spark, staged), out, ckpt).awaitTermination()
    landed = spark.read.parquet(out)
    assert landed.count() == landed.select("offset").distinct().count()
    assert_same(spark_rows(landed), duck_rows(duck(source), streams.EXAM_STREAM_LANDING_SQL))


def test_late_replay_is_dropped_and_late_message_kept_after_restart(spark, scratch):
    # Made-up purchases: the second batch repeats an old message and brings one that is older still.
    inbox = tempfile.mkdtemp(prefix="late-", dir=scratch)
    out, ckpt = scratch + "/late_landed", scratch + "/late_ckpt"
    autumn = dt.datetime(2025, 11, 2, 9, 30, tzinfo=dt.timezone.utc)
    payload = b'{"event_type": "blade", "Host": "h"}'
    for offsets in ([5, 70_000, 5], [70_000, 5, 2, 140_000]):
        rows = [("swords", 0, n, autumn + dt.timedelta(days=n // 1000), 0, None, payload) for n in offsets]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(inbox)
        land_purchases(stream_topic(spark, inbox), out, ckpt).awaitTermination()
    landed = spark.read.parquet(out)
    assert sorted(r["offset"] for r in landed.collect()) == [2, 5, 70_000, 140_000]
    assert landed.where("offset = 5").select(F.unix_timestamp("timestamp")).first()[0] == autumn.timestamp()


def test_landing_with_rocksdb_state(spark, scratch):
    from tessera.session import ROCKSDB_STATE
    key, provider = next(iter(ROCKSDB_STATE.items()))
    before = spark.conf.get(key, None)
    spark.conf.set(key, provider)
    try:
        out, ckpt = scratch + "/rocks_landed", scratch + "/rocks_ckpt"
        land_purchases(stream_topic(spark, data_dir("odd"), file_glob="game_messages.parquet"),
                       out, ckpt).awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    landed = spark.read.parquet(out)
    assert landed.count() == len(duck_rows(duck(data_dir("odd")), streams.GAME_STREAM_LANDING_SQL))
