"""Streaming jobs: follow the exported topics to the end and return what was landed.

Each job keeps its output and checkpoint under the shared folder, keyed by
the input folder, so running it again resumes from the checkpoint and adds
nothing for input already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs.exams import FLAT_SELECT, VALID_CTE
from tessera.jobs.game import GAME_CTE
from tessera.session import output_path
from tessera.sources.messages import follow_export
from tessera.streaming.landing import land_exam_attempts, land_purchases
from tessera.streaming.sales import maintain_item_sales


# Bumped whenever a stream's state or output layout changes, so a new layout
# never resumes from a checkpoint written by an older one.
STREAM_LAYOUT = "v3"


def _locations(spark: SparkSession, name: str, state: str) -> tuple[str, str]:
    root = output_path(spark, "streams", STREAM_LAYOUT, name, state)
    return f"{root}/data", f"{root}/checkpoint"


def game_stream_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land typed purchase events from the game topics, incrementally."""
    stream, state = follow_export(spark, source_dir, "game_messages")
    data, checkpoint = _locations(spark, "purchases", state)
    land_purchases(stream, data, checkpoint).awaitTermination()
    return spark.read.parquet(data)


GAME_STREAM_LANDING_SQL = GAME_CTE + (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", event_type, host, "
    "json_extract_string(raw, '$.\"User-Agent\"') AS user_agent, "
    "json_extract_string(raw, '$.\"Accept\"') AS accept FROM ge "
    "WHERE topic IN ('swords', 'shields', 'potions') AND event_type IS NOT NULL "
    "AND event_type <> 'default'")


def game_stream_item_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running purchase counts per topic and item, from the game-topic stream."""
    stream, state = follow_export(spark, source_dir, "game_messages")
    data, checkpoint = _locations(spark, "item_sales", state)
    maintain_item_sales(stream, data, checkpoint).awaitTermination()
    return spark.read.parquet(data)


GAME_STREAM_ITEM_SALES_SQL = GAME_CTE + (
    "SELECT topic, event_type, CAST(count(*) AS BIGINT) AS purchases FROM ge "
    "WHERE topic IN ('swords', 'shields', 'potions') AND event_type IS NOT NULL "
    "AND event_type <> 'default' GROUP BY 1, 2")


def exam_stream_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land flattened exam attempts from the exam-topic stream, incrementally."""
    stream, state = follow_export(spark, source_dir, "exam_messages")
    data, checkpoint = _locations(spark, "exam_attempts", state)
    land_exam_attempts(stream, data, checkpoint).awaitTermination()
    return spark.read.parquet(data)


EXAM_STREAM_LANDING_SQL = f"WITH {VALID_CTE} SELECT \"offset\", {FLAT_SELECT} FROM valid"
