"""From raw documents to a training mixture, one written table per stage.

    from corpus_pipeline import run
    mixture = run(spark, "/data/export")

Each stage takes what the one before kept.  Stages write under the folder in
spark.checkpoint.dir, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.jaccard_join import one_per_group
from tessera.llm.language_id import keep_recognised
from tessera.llm.mixing import mix_sources
from tessera.llm.secret_scan import redact, scan_secrets
from tessera.llm.storage import materialise
from tessera.sources.tables import read_table


def recognised_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages."""
    return keep_recognised(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put a mark in place of every secret; the documents stay."""
    clean = scan_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language identification", recognised_languages),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("secrets", without_secrets),
    ("mixture", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
