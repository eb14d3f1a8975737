"""Exam jobs over ``exam_messages`` and their reference SQL.

The reference SQL reads the JSON payload text with the SQL engine's JSON
functions: only values that are JSON objects count, and resent attempts
(same ``user_exam_id``) count once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import exams as plan
from tessera.session import output_path
from tessera.sources.messages import read_topic
from tessera.sources.tables import table_path


def load(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_topic(spark, table_path(source_dir, "exam_messages"), ["exams"])


# Valid payloads, then one per user_exam_id (or per payload text without one).
VALID_CTE = """valid AS (
  SELECT "partition", "offset", raw FROM (
    SELECT "partition", "offset", decode(value) AS raw FROM exam_messages
    WHERE topic = 'exams' AND value IS NOT NULL) m
  WHERE json_valid(raw) AND json_type(raw) = 'OBJECT')"""
_DISTINCT = """distinct_attempts AS (
  SELECT raw FROM (
    SELECT raw, row_number() OVER (
      PARTITION BY coalesce(json_extract_string(raw, '$.user_exam_id'), raw) ORDER BY raw) AS rn
    FROM valid) r
  WHERE rn = 1)"""
ATTEMPTS_CTE = f"WITH {VALID_CTE},\n{_DISTINCT}\n"


def _s(path: str) -> str:
    return f"json_extract_string(raw, '$.{path}')"


def _i(path: str) -> str:
    return f"CAST(TRY_CAST({_s(path)} AS DOUBLE) AS INTEGER)"


_COUNTS = ["incomplete", "submitted", "incorrect", "all_correct", "correct", "total", "unanswered"]
FLAT_SELECT = ", ".join(
    [f"{_s(c)} AS {c}" for c in plan.SCALAR_FIELDS]
    + [f"{_i('sequences.attempt')} AS attempt"]
    + [(f"{_s('sequences.counts.' + c)} AS {c}" if c == "all_correct"
        else f"{_i('sequences.counts.' + c)} AS {c}") for c in _COUNTS]
    + [f"{_s(c)} AS {c}" for c in plan.TAIL_FIELDS])


def exams_questions_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen attempts (smallest ids) with their question ids."""
    return plan.questions_preview(load(spark, source_dir))


EXAMS_QUESTIONS_PREVIEW_SQL = ATTEMPTS_CTE + (
    f"SELECT {_s('user_exam_id')} AS user_exam_id, {_s('base_exam_id')} AS base_exam_id, "
    f"{_s('exam_name')} AS exam_name, {_s('started_at')} AS started_at, "
    "CASE WHEN json_type(raw, '$.sequences.questions') = 'ARRAY' "
    "THEN json_extract_string(raw, '$.sequences.questions[*].id') END AS question_ids "
    "FROM distinct_attempts ORDER BY user_exam_id NULLS LAST LIMIT 15")


def exams_counts_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifteen attempts (smallest ids) with their answer counts."""
    return plan.counts_preview(load(spark, source_dir))


EXAMS_COUNTS_PREVIEW_SQL = ATTEMPTS_CTE + (
    f"SELECT {_s('user_exam_id')} AS user_exam_id, {_s('base_exam_id')} AS base_exam_id, "
    f"{_s('exam_name')} AS exam_name, {_s('max_attempts')} AS max_attempts, "
    "CASE WHEN json_type(raw, '$.sequences.questions') = 'ARRAY' "
    "THEN CAST(json_array_length(raw, '$.sequences.questions') AS INTEGER) END AS question_count, "
    "CASE WHEN json_type(raw, '$.sequences.counts') = 'OBJECT' THEN struct_pack("
    + ", ".join(f"{c} := " + (_s('sequences.counts.' + c) if c == "all_correct"
                              else _i('sequences.counts.' + c)) for c in _COUNTS)
    + ") END AS counts FROM distinct_attempts ORDER BY user_exam_id NULLS LAST LIMIT 15")


def exams_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score breakdown of every attempt."""
    return plan.scores(load(spark, source_dir))


EXAMS_SCORES_SQL = ATTEMPTS_CTE + (
    f"SELECT {_s('user_exam_id')} AS user_exam_id, {_s('exam_name')} AS exam_name, "
    f"{_i('sequences.attempt')} AS attempt, "
    + ", ".join((f"{_s('sequences.counts.' + c)} AS {c}" if c == "all_correct"
                 else f"{_i('sequences.counts.' + c)} AS {c}") for c in _COUNTS)
    + " FROM distinct_attempts")


def exams_distinct_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct exam names."""
    return plan.distinct_names(load(spark, source_dir))


EXAMS_DISTINCT_NAMES_SQL = (f"WITH {VALID_CTE} SELECT CAST(count(DISTINCT {_s('exam_name')}) AS BIGINT) AS n "
                            "FROM valid")


def exams_distinct_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct exam ids."""
    return plan.distinct_ids(load(spark, source_dir))


EXAMS_DISTINCT_IDS_SQL = (f"WITH {VALID_CTE} SELECT CAST(count(DISTINCT {_s('base_exam_id')}) AS BIGINT) AS n "
                          "FROM valid")


def exams_distinct_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct (exam name, exam id) pairs."""
    return plan.distinct_pairs(load(spark, source_dir))


EXAMS_DISTINCT_PAIRS_SQL = (
    f"WITH {VALID_CTE} SELECT CAST(count(*) AS BIGINT) AS n FROM ("
    f"SELECT DISTINCT {_s('exam_name')} AS a, {_s('base_exam_id')} AS b FROM valid) p "
    "WHERE a IS NOT NULL AND b IS NOT NULL")


def exams_most_taken(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts per exam name, most taken first."""
    return plan.most_taken(load(spark, source_dir))


EXAMS_MOST_TAKEN_SQL = ATTEMPTS_CTE + (
    f"SELECT {_s('exam_name')} AS exam_name, CAST(count({_s('exam_name')}) AS BIGINT) AS total_count "
    "FROM distinct_attempts GROUP BY 1 ORDER BY total_count DESC, exam_name NULLS LAST")


def exams_least_taken(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exam names tied for the fewest attempts."""
    return plan.least_taken(load(spark, source_dir))


EXAMS_LEAST_TAKEN_SQL = ATTEMPTS_CTE + (
    f", per AS (SELECT {_s('exam_name')} AS exam_name, CAST(count(*) AS BIGINT) AS total_count "
    f"FROM distinct_attempts WHERE {_s('exam_name')} IS NOT NULL GROUP BY 1) "
    "SELECT exam_name, total_count FROM per WHERE total_count = (SELECT min(total_count) FROM per)")


def exams_attempts_for(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts at one named exam."""
    return plan.attempts_for(load(spark, source_dir), plan.DEFAULT_EXAM)


EXAMS_ATTEMPTS_FOR_SQL = ATTEMPTS_CTE + (
    "SELECT CAST(count(*) AS BIGINT) AS total_count FROM distinct_attempts "
    f"WHERE {_s('exam_name')} = '{plan.DEFAULT_EXAM}'")


def exams_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully flattened table of all attempts."""
    return plan.flat_distinct_attempts(load(spark, source_dir))


EXAMS_FLAT_SQL = ATTEMPTS_CTE + f"SELECT {FLAT_SELECT} FROM distinct_attempts"


def exams_inferred_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key path in the attempt payloads, with its JSON kinds and payload count."""
    return plan.payload_structure(load(spark, source_dir))


def exam_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land nested, flat and quarantine datasets in a fresh folder; return the flat rows."""
    out_dir = output_path(spark, "exam_ingest", uuid.uuid4().hex)
    return plan.ingest(spark, load(spark, source_dir), out_dir)


EXAM_INGEST_SQL = f"WITH {VALID_CTE} SELECT {FLAT_SELECT} FROM valid"


def exams_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts, all-correct attempts and share of correct answers per exam name."""
    return plan.outcomes(load(spark, source_dir))


EXAMS_OUTCOMES_SQL = ATTEMPTS_CTE + (
    f"SELECT {_s('exam_name')} AS exam_name, CAST(count(*) AS BIGINT) AS attempts, "
    f"CAST(count(*) FILTER (WHERE {_s('sequences.counts.all_correct')} = 'true') AS BIGINT) AS all_correct, "
    f"CAST(sum({_i('sequences.counts.correct')}) AS BIGINT) AS correct, "
    f"CAST(sum({_i('sequences.counts.total')}) AS BIGINT) AS total, "
    f"CASE WHEN sum({_i('sequences.counts.total')}) = 0 THEN NULL ELSE "
    f"100.0 * sum({_i('sequences.counts.correct')}) / sum({_i('sequences.counts.total')}) END AS pct_correct "
    "FROM distinct_attempts GROUP BY 1 ORDER BY attempts DESC, exam_name NULLS LAST")


def exam_question_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land one row per question of every attempt in a fresh folder and return the rows read back."""
    return plan.land_questions(spark, load(spark, source_dir), output_path(spark, "exam_questions", uuid.uuid4().hex))


def _flag(key: str) -> str:
    return f"CASE CAST(json_extract(q, '$.{key}') AS VARCHAR) WHEN 'true' THEN true WHEN 'false' THEN false END AS {key}"


EXAM_QUESTION_LOAD_SQL = ATTEMPTS_CTE + f""", asked AS (
  SELECT raw, unnest(questions) AS q, generate_subscripts(questions, 1) AS no
  FROM (SELECT raw, json_extract(raw, '$.sequences.questions[*]') AS questions FROM distinct_attempts
        WHERE json_type(raw, '$.sequences.questions') = 'ARRAY') a)
SELECT {_s('user_exam_id')} AS user_exam_id, CAST(no AS INTEGER) AS question_no, {_s('base_exam_id')} AS base_exam_id, {_s('exam_name')} AS exam_name,
       json_extract_string(q, '$.id') AS question_id, json_extract_string(q, '$.user_result') AS user_result,
       {_flag('user_correct')}, {_flag('user_incomplete')}, {_flag('user_submitted')},
       CASE WHEN json_type(q, '$.options') = 'ARRAY' THEN CAST(json_array_length(q, '$.options') AS INTEGER) END AS option_count,
       CASE WHEN json_type(q, '$.options') = 'ARRAY' THEN list_transform(
         list_filter(json_extract(q, '$.options[*]'), lambda o: CAST(json_extract(o, '$.checked') AS VARCHAR) = 'true'),
         lambda o: json_extract_string(o, '$.id')) END AS checked_option_ids
FROM asked"""
