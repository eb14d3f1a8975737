"""Game ingest: check, archive, quarantine, parse and publish the eight topics.

Order of work, all from one scan of the messages:

1. Count messages per topic (one aggregate; only the per-topic counts reach
   the Spark driver).  If an expected topic is empty the job stops, naming
   it, before anything is written.
2. Write the raw archive -- every distinct message with its text, UTC time and
   parsed payload -- partitioned by topic.  Later steps read the archive, so
   the source is scanned and parsed once and each table prunes to its topic.
3. Write the quarantine: messages whose value is null or not a JSON object.
4. Discover the payload keys of each topic (collected as a schema: distinct
   key names only) and publish one external Parquet table per topic, with the
   keys in lower case plus the message ``timestamp``.  Spellings that differ
   only in case share a column, taking the non-null value.

Reruns overwrite every output with the same content.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reshape import json_object_keys, promote_json_keys
from tessera.operators.relations import latest_by_key, union_all
from tessera.plans.game import ALL_TOPICS, LEAVE_EVENT, ROOT_EVENT, raw_archive
from tessera.sources.tables import publish_table, read_parquet

# Published table -> (topic, event type left out or None, latest-record key or None).
# Tables with an excluded event type also require event_type to be present.
TABLES: dict[str, tuple[str, str | None, str | None]] = {
    "swords_events": ("swords", ROOT_EVENT, None),
    "shield_events": ("shields", None, None),
    "potion_events": ("potions", None, None),
    "guild_join_events": ("guilds", LEAVE_EVENT, None),
    "players_events": ("players", None, "Player_ID"),
    "swords_md": ("swords_md", None, "Sword_Name"),
    "shields_md": ("shields_md", None, "Shield_Name"),
    "potions_md": ("potions_md", None, "Potion_Name"),
}


# Table writes submitted at once by one ingest run.
PUBLISH_THREADS = 4


class EmptyTopicError(RuntimeError):
    """An expected topic holds no messages; nothing was written."""


def check_topics(messages: DataFrame, expected: Sequence[str] = ALL_TOPICS) -> None:
    """Raise :class:`EmptyTopicError` naming every expected topic without messages.

    Emptiness needs no de-duplication: a partial count per topic over the
    topic column alone, so only one small row per topic reaches the Spark driver.
    """
    present = {r["topic"] for r in messages.groupBy("topic").count().select("topic").collect()}
    empty = sorted(t for t in expected if t not in present)
    if empty:
        raise EmptyTopicError(f"no messages on topic(s): {', '.join(empty)}")


def topic_keys(archive: DataFrame, topics: Sequence[str]) -> dict[str, list[str]]:
    """Lower-cased payload keys per topic, sorted (a schema, not data)."""
    found = json_object_keys(archive.where(F.col("topic").isin(*topics)), "payload", by="topic")
    return {t: found.get(t, []) for t in topics}


def parsed_table(archive: DataFrame, topic: str, keys: list[str], excluded: str | None,
                 latest_key: str | None) -> DataFrame:
    """One topic's valid payloads as lower-case columns plus ``timestamp``.

    A payload key spelled ``timestamp`` in any case clashes with the message
    time and is reported as an error.
    """
    df = (archive.where(F.col("topic") == topic)
          .select("offset", "message_time", "payload").where(F.col("payload").isNotNull()))
    if excluded is not None:
        event_type = F.col("payload")["event_type"]
        df = df.where(event_type.isNotNull() & (event_type != excluded))
    if latest_key is not None:
        df = df.withColumn("_key", F.col("payload")[latest_key]).where(F.col("_key").isNotNull())
        df = latest_by_key(df.select("_key", "message_time", "offset", "payload"), ["_key"],
                           ("message_time", "offset"))
    try:
        return promote_json_keys(df.withColumnRenamed("message_time", "timestamp"), "payload", keys,
                                 keep=["timestamp"])
    except ValueError as err:
        raise ValueError(f"topic {topic!r}: {err}") from None


def ingest_game(spark: SparkSession, messages: DataFrame, out_dir: str,
                expected: Sequence[str] = ALL_TOPICS, database: str = "default") -> DataFrame:
    """Run the ingest into ``out_dir``; returns ``table_name, row_count`` per table of ``database``."""
    check_topics(messages, expected)
    archive_path = f"{out_dir}/raw"
    # Rebalancing by topic lets adaptive execution size the files of each
    # topic folder, splitting a large topic and merging small ones.
    (raw_archive(messages, typed=True).hint("rebalance", "topic")
     .write.mode("overwrite").partitionBy("topic").parquet(archive_path))
    archived = read_parquet(spark, archive_path)

    quarantine = archived.where(F.col("payload").isNull())
    (quarantine.select("topic", "partition", "offset", F.col("message_time").alias("timestamp"), "raw")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))

    keys = topic_keys(archived, [spec[0] for spec in TABLES.values()])
    tables = {table: parsed_table(archived, topic, keys[topic], excluded, latest_key)
              for table, (topic, excluded, latest_key) in TABLES.items()}
    # The eight writes are independent jobs over different archive partitions;
    # submitting them together lets the scheduler fill the cluster with all of
    # them instead of running eight short jobs one after another.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        list(pool.map(lambda item: publish_table(item[1], f"{database}.{item[0]}", f"{out_dir}/tables/{item[0]}"),
                      tables.items()))
    return row_counts(spark, list(TABLES), "table_name", database)


def row_counts(spark: SparkSession, names: Sequence[str], label: str, database: str) -> DataFrame:
    """``<label>, row_count`` of a database's tables or views, counted in one job."""
    counts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias(label), "row_count") for n in names]
    return union_all(*counts)
