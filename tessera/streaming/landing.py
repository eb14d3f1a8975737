"""Incremental landing of topic messages as queryable Parquet.

Each stream reads envelopes from a topic (Kafka, or a folder of exported
envelope files), keeps the selected events and appends typed rows to a
Parquet folder.  The file sink records every committed batch in its own log
and the checkpoint records the source position, so a stopped and restarted
stream resumes where it left off without losing or repeating rows.

Malformed payloads parse to NULL and are filtered out; they never stop the
stream.  Game exports can repeat a message (same topic, partition and
offset): the purchase stream drops repeats with a keyed de-duplication whose
state lives in the checkpoint, so a repeat arriving in a later batch is still
recognised after a restart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans import exams, game

#: Consecutive offsets of a partition that share one entry of the de-duplication state.
SPAN = 1 << 16

PURCHASE_COLUMNS = ["topic", "partition", "offset", "timestamp", "event_type", "host",
                    "user_agent", "accept"]


def purchase_events(stream: DataFrame) -> DataFrame:
    """Typed purchases from an envelope stream (or batch); repeats still present.

    A purchase has a non-null ``event_type`` other than the root-page hit.
    """
    event_type = F.col("event_type")
    df = game.valid_events(stream, game.PURCHASE_TOPICS).where(
        event_type.isNotNull() & (event_type != game.ROOT_EVENT))
    return df.select("topic", "partition", "offset", "timestamp", "event_type", "host",
                     F.col("payload")["User-Agent"].alias("user_agent"),
                     F.col("payload")["Accept"].alias("accept"))


def flat_exam_rows(stream: DataFrame) -> DataFrame:
    """``offset`` plus the flat attempt columns for every valid exam message."""
    parsed = exams.parse_attempts(stream).where("valid")
    flat = exams.flatten(parsed.select("offset", "attempt.*"), exclude=exams.NESTED_ONLY)
    return flat.select("offset", *exams.FLAT_COLUMNS)


def start_parquet_sink(rows: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append ``rows`` to Parquet at ``path``; ``available_now`` drains what exists, then stops."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _first_copies(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = np.zeros(SPAN, dtype=np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), dtype=np.uint8))
    for rows in batches:
        rows = rows.drop_duplicates("_place")
        new = rows[seen[rows["_place"].to_numpy()] == 0]
        seen[new["_place"].to_numpy()] = 1
        yield new.drop(columns=["_span", "_place"])
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def drop_replays(rows: DataFrame) -> DataFrame:
    """Drop repeated messages (same topic, partition and offset) from a stream.

    A message is recognised however late its replay comes.  The state has one
    entry for every 65,536 offsets of a partition, with one compressed bit for
    each offset: a few bytes where all or none of them were seen, 8 KB at most.
    """
    # As a number, the time never passes through local time, which repeats an hour each autumn.
    plain = rows.withColumn("timestamp", F.unix_micros("timestamp"))
    placed = (plain.withColumn("_span", F.coalesce(F.floor(F.col("offset") / SPAN), F.lit(-1)))
              .withColumn("_place", F.coalesce(F.pmod("offset", F.lit(SPAN)), F.lit(0)).cast("int")))
    first = placed.groupBy("topic", "partition", "_span").applyInPandasWithState(
        _first_copies, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return first.withColumn("timestamp", F.timestamp_micros("timestamp"))


def land_purchases(stream: DataFrame, path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Land purchase events from a game-topic stream, each message once."""
    return start_parquet_sink(drop_replays(purchase_events(stream)), path, checkpoint, available_now)


def land_exam_attempts(stream: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Land flattened exam attempts from an exam-topic stream."""
    return start_parquet_sink(flat_exam_rows(stream), path, checkpoint, available_now)
