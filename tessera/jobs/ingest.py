"""Ingest, publishing and routing jobs over the game exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs.game import load_catalog, load_game
from tessera.plans.catalog import publish_views
from tessera.plans.ingest import ingest_game
from tessera.plans.report import analytics_report
from tessera.plans.routing import route_requests
from tessera.session import ensure_checkpoint_dir, output_path, source_key
from tessera.sources.messages import write_topic
from tessera.sources.tables import read_table


def ingest_database(source_dir: str) -> str:
    """Database that holds the tables and views of one input."""
    return f"game_{source_key(source_dir)}"


def game_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check, archive and parse the eight topics; publish one table per topic."""
    messages = load_game(spark, source_dir).unionByName(load_catalog(spark, source_dir))
    key = source_key(source_dir)
    return ingest_game(spark, messages, output_path(spark, "game_ingest", key), database=ingest_database(source_dir))


def game_catalog_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the tables, then the billing and popularity views; their row counts."""
    game_ingest(spark, source_dir)
    return publish_views(spark, ingest_database(source_dir))


def routed_sink(spark: SparkSession, source_dir: str) -> str:
    """Topic folder the routed events of one request log are appended to.

    A rerun appends the same messages again; with the same topic, partition
    and offset they are replays, which every reader drops.
    """
    return output_path(spark, "routed_events", "v1", source_key(source_dir))


def request_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route the request log into topic events; append them as keyless JSON messages.

    A broker numbers messages itself; the Parquet topic folder numbers them by
    request id (partition 0), so the appended messages stay distinct when read
    back as a topic.
    """
    ensure_checkpoint_dir(spark)
    # Both the topic and the caller read the checkpoint, so requests are routed once.
    events = route_requests(read_table(spark, source_dir, "web_requests"),
                            read_table(spark, source_dir, "game_routes")).checkpoint()
    sink = routed_sink(spark, source_dir)
    messages = events.select("topic", F.lit(0).alias("partition"), F.col("request_id").alias("offset"),
                             F.col("received_at").alias("timestamp"), "payload")
    write_topic(messages, sink, payload=F.col("payload"))
    return events


def game_analytics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the tables, then every game report from them, one row per line."""
    game_ingest(spark, source_dir)
    return analytics_report(spark, ingest_database(source_dir))
