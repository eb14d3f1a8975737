"""Assessment attempts published as JSON messages on an exam topic.

One message carries one attempt: nine scalar fields and ``sequences`` =
``{attempt, id, questions[...], counts{incomplete, submitted, incorrect,
all_correct, correct, total, unanswered}}``.

Parsing is done in the JVM, once per message and only for the parts that a
report asks for.  Every leaf is read as its JSON text and cast afterwards: a
typed field whose JSON does not fit (``1.0`` for an int) would otherwise be
lost.  A value of another type than expected is NULL and costs no other field.
The typed attempt then has integer counts, ``all_correct`` as
``'true'``/``'false'`` and ``questions`` as an array of structs.

A message whose value is not a JSON object is quarantined.  Resent attempts
(same ``user_exam_id``, identical payload) count once in the reports.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.payloads import json_objects
from tessera.operators.metrics import count_rows, distinct_count, percent
from tessera.operators.ranking import extremes, order_by
from tessera.operators.reshape import flatten, json_key_paths
from tessera.sources import json_files
from tessera.sources.messages import MESSAGE_KEY, as_text
from tessera.sources.tables import write_parquet

COUNT_FIELDS = ["incomplete", "submitted", "incorrect", "all_correct", "correct", "total",
                "unanswered"]
SCALAR_FIELDS = ["base_exam_id", "certification", "exam_name", "keen_created_at", "keen_id",
                 "keen_timestamp", "max_attempts"]
TAIL_FIELDS = ["started_at", "user_exam_id"]
DEFAULT_EXAM = "Hands-on Unit Testing Fundamentals"


def _text(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


# What the parser reads of the nested record; reports name the parts they need.
SEQUENCE_PARTS = {
    "attempt": "string",
    "counts": f"struct<{', '.join(f'{n} string' for n in COUNT_FIELDS)}>",
    "id": "string",
    "questions": "array<struct<id string, user_result string, user_correct string, user_incomplete string, user_submitted string, "
                 "options array<struct<id string, checked string, at string, submitted string, correct string>>>>",
}
# An array that holds an odd element is NULL when read as above, and is read again with these.
ANY_QUESTIONS = "sequences struct<questions array<variant>>"

OPTION_SCHEMA = T.StructType([_text(n) for n in ("id", "checked", "at", "submitted", "correct")])
QUESTION_SCHEMA = T.StructType(
    [_text(n) for n in ("id", "user_result", "user_correct", "user_incomplete", "user_submitted")]
    + [T.StructField("options", T.ArrayType(OPTION_SCHEMA))])

COUNTS_TYPE = T.StructType([
    T.StructField(n, T.StringType() if n == "all_correct" else T.IntegerType())
    for n in COUNT_FIELDS])

# The typed attempt, in the order that the flat table follows.
ATTEMPT_SCHEMA = T.StructType(
    [_text(n) for n in SCALAR_FIELDS]
    + [T.StructField("sequences", T.StructType([
        T.StructField("attempt", T.IntegerType()),
        T.StructField("counts", COUNTS_TYPE),
        _text("id"),
        T.StructField("questions", T.ArrayType(QUESTION_SCHEMA)),
    ]))]
    + [_text(n) for n in TAIL_FIELDS])

FLAT_COLUMNS = [*SCALAR_FIELDS, "attempt", *COUNT_FIELDS, *TAIL_FIELDS]
NESTED_ONLY = ("sequences.id", "sequences.questions")


def as_int(text: Column) -> Column:
    """JSON number text to int: ``3`` and ``3.0`` give 3, anything else NULL."""
    number = text.try_cast("double")
    return F.when(number == F.floor(number), number.try_cast("int"))


def record_fields(parts: Iterable[str]) -> str:
    """The payload's scalar fields and the given parts of ``sequences``, for the JSON parser."""
    nested = ", ".join(f"{part} {SEQUENCE_PARTS[part]}" for part in parts)
    return ", ".join([*(f"{n} string" for n in [*SCALAR_FIELDS, *TAIL_FIELDS]), *([f"sequences struct<{nested}>"] if nested else [])])


def is_object(value: Column) -> Column:
    """True for a variant that holds a JSON object."""
    return F.schema_of_variant(value).startswith("OBJECT")


def _texts(value: Column, schema: T.StructType) -> list[Column]:
    return [F.try_variant_get(value, f"$.{f.name}", "string").alias(f.name) for f in schema.fields if f.dataType == T.StringType()]


def _question(q: Column) -> Column:
    options = F.transform(F.try_variant_get(q, "$.options", "array<variant>"),
                          lambda o: F.when(is_object(o), F.struct(*_texts(o, OPTION_SCHEMA))))
    return F.when(is_object(q), F.struct(*_texts(q, QUESTION_SCHEMA), options.alias("options")))


def _typed(parsed: Column, parts: Collection[str]) -> Column:
    """The parsed record in the shape of ``ATTEMPT_SCHEMA``; parts that were not read are NULL."""
    seq = parsed["sequences"] if parts else None
    read = {
        "attempt": lambda: as_int(seq["attempt"]),
        "counts": lambda: F.when(seq["counts"].isNotNull(), F.struct(*[
            (seq["counts"][n] if n == "all_correct" else as_int(seq["counts"][n])).alias(n) for n in COUNT_FIELDS])),
        "id": lambda: seq["id"],
        "questions": lambda: F.coalesce(seq["questions"], F.when(F.col("raw").contains('"questions"'), F.transform(
            F.get(json_objects("raw", ANY_QUESTIONS), 0)["sequences"]["questions"], _question))),
    }
    kinds = ATTEMPT_SCHEMA["sequences"].dataType
    fields = [(read[f.name]() if f.name in parts else F.lit(None).cast(f.dataType)).alias(f.name) for f in kinds.fields]
    typed_seq = F.when(seq.isNotNull(), F.struct(*fields)) if parts else F.lit(None).cast(kinds)
    return F.struct(*[parsed[n].alias(n) for n in SCALAR_FIELDS], typed_seq.alias("sequences"),
                    *[parsed[n].alias(n) for n in TAIL_FIELDS])


def parse_attempts(messages: DataFrame, text: Column | None = None, parts: Collection[str] = tuple(SEQUENCE_PARTS)) -> DataFrame:
    """Envelope rows to ``topic, partition, offset, timestamp, raw, valid, attempt``.

    ``valid`` is true when the value is a JSON object; ``attempt`` is the typed
    struct (NULL for invalid rows).  Works on batch and streaming input.
    """
    raw = as_text("value") if text is None else text
    keep = [c for c in [*MESSAGE_KEY, "timestamp"] if c in messages.columns]
    parsed = messages.select(*keep, raw.alias("raw")).select("*", F.explode_outer(json_objects("raw", record_fields(parts))).alias("_j"))
    found = F.col("_j").isNotNull()
    return parsed.select(*keep, "raw", found.alias("valid"), F.when(found, _typed(F.col("_j"), parts)).alias("attempt"))


def is_landed(attempt_source: DataFrame) -> bool:
    """True for the nested dataset that :func:`ingest` lands (typed columns, no payload bytes)."""
    return "value" not in attempt_source.columns and "sequences" in attempt_source.columns


def attempts(messages: DataFrame, *parts: str) -> DataFrame:
    """Valid attempts, one typed struct column ``a`` per message (resends kept).

    Of ``sequences`` only the given ``parts`` are read, the others are NULL.
    Accepts exam-topic envelopes (parsed here) or the landed nested dataset,
    which is already typed: reports then read Parquet columns and parse no
    JSON at all.
    """
    if is_landed(messages):
        fields = [F.col(f.name) for f in ATTEMPT_SCHEMA.fields]
        typed = F.struct(*fields)
        return messages.select(F.to_json(typed).alias("raw"), typed.alias("a"))
    return (parse_attempts(messages, parts=parts).where("valid")
            .select(*[c for c in [*MESSAGE_KEY, "timestamp"] if c in messages.columns],
                    "raw", F.col("attempt").alias("a")))


def distinct_attempts(messages: DataFrame, *fields: Column, parts: Collection[str] = tuple(SEQUENCE_PARTS)) -> DataFrame:
    """Valid attempts with resends removed, as the given ``fields`` (default: ``a``).

    A resend repeats the payload under the same ``user_exam_id``, so the
    selected fields plus a key -- the id, or a digest of the payload for an
    attempt without one -- are ``distinct()``: a hash aggregate over just
    those columns.  The exchange hashes the key, so a popular exam does not
    concentrate rows.
    """
    fields = fields or (F.col("a"),)
    return attempts(messages, *parts).select(_attempt_key(), *fields).distinct().drop("_attempt_key")


def _attempt_key() -> Column:
    return F.coalesce(F.col("a.user_exam_id"), F.sha2(F.col("raw"), 256)).alias("_attempt_key")


def flat_distinct_attempts(messages: DataFrame) -> DataFrame:
    """The flat table with resends removed; flattened before the de-duplication
    so that only the 17 scalar columns travel through the exchange."""
    keyed = attempts(messages, "attempt", "counts").select(_attempt_key(), "a.*")
    return flatten(keyed, exclude=NESTED_ONLY).distinct().drop("_attempt_key")


def nested_attempts(attempt_rows: DataFrame) -> DataFrame:
    """The nested dataset: the typed attempt's fields as top-level columns."""
    return attempt_rows.select("a.*")


def flat_attempts(attempt_rows: DataFrame) -> DataFrame:
    """The 17-column flat table; ``questions`` and ``sequences.id`` stay nested only."""
    return flatten(nested_attempts(attempt_rows), exclude=NESTED_ONLY)


def questions_preview(messages: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` attempts with the smallest ``user_exam_id`` and their question ids."""
    df = distinct_attempts(
        messages,
        F.col("a.user_exam_id").alias("user_exam_id"), F.col("a.base_exam_id").alias("base_exam_id"),
        F.col("a.exam_name").alias("exam_name"), F.col("a.started_at").alias("started_at"),
        F.transform(F.col("a.sequences.questions"), lambda q: q["id"]).alias("question_ids"), parts=["questions"])
    return order_by(df, "user_exam_id").limit(n)


def counts_preview(messages: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` attempts with the smallest ``user_exam_id`` and their answer counts."""
    questions = F.col("a.sequences.questions")
    df = distinct_attempts(
        messages,
        F.col("a.user_exam_id").alias("user_exam_id"), F.col("a.base_exam_id").alias("base_exam_id"),
        F.col("a.exam_name").alias("exam_name"), F.col("a.max_attempts").alias("max_attempts"),
        F.when(questions.isNotNull(), F.size(questions)).cast("int").alias("question_count"),
        F.col("a.sequences.counts").alias("counts"), parts=["counts", "questions"])
    return order_by(df, "user_exam_id").limit(n)


def scores(messages: DataFrame) -> DataFrame:
    """Score breakdown of every attempt: id, name, attempt number and the seven counts."""
    return distinct_attempts(
        messages,
        F.col("a.user_exam_id").alias("user_exam_id"), F.col("a.exam_name").alias("exam_name"),
        F.col("a.sequences.attempt").alias("attempt"),
        *[F.col(f"a.sequences.counts.{c}").alias(c) for c in COUNT_FIELDS], parts=["attempt", "counts"])


def distinct_names(messages: DataFrame) -> DataFrame:
    """``n``: distinct non-null exam names."""
    return distinct_count(attempts(messages).select(F.col("a.exam_name").alias("exam_name")),
                          "exam_name")


def distinct_ids(messages: DataFrame) -> DataFrame:
    """``n``: distinct non-null exam ids."""
    return distinct_count(attempts(messages).select(F.col("a.base_exam_id").alias("base_exam_id")),
                          "base_exam_id")


def distinct_pairs(messages: DataFrame) -> DataFrame:
    """``n``: distinct (name, id) pairs where both are present."""
    df = attempts(messages).select(F.col("a.exam_name").alias("exam_name"),
                                   F.col("a.base_exam_id").alias("base_exam_id"))
    return distinct_count(df, "exam_name", "base_exam_id")


def attempts_per_exam(messages: DataFrame) -> DataFrame:
    """``exam_name, total_count``; attempts without a name form a NULL row counting 0."""
    df = distinct_attempts(messages, F.col("a.exam_name").alias("exam_name"), parts=[])
    return df.groupBy("exam_name").agg(F.count("exam_name").alias("total_count"))


def most_taken(messages: DataFrame) -> DataFrame:
    """Attempts per exam name, most taken first, then by name with NULL last."""
    return order_by(attempts_per_exam(messages), F.col("total_count").desc(), "exam_name")


def least_taken(messages: DataFrame) -> DataFrame:
    """Every named exam tied for the fewest attempts."""
    named = attempts_per_exam(messages).where(F.col("exam_name").isNotNull())
    return extremes(named, "total_count", highest=False)


def attempts_for(messages: DataFrame, name: str = DEFAULT_EXAM) -> DataFrame:
    """``total_count``: attempts at one exam (0 when none)."""
    df = distinct_attempts(messages, F.col("a.exam_name").alias("exam_name"), parts=[])
    return count_rows(df, F.col("exam_name") == name, name="total_count")


def outcomes(messages: DataFrame) -> DataFrame:
    """``exam_name, attempts, all_correct, correct, total, pct_correct`` per exam name.

    Over distinct attempts: how many attempts, how many had every answer
    right, the summed correct and total answer counts, and
    ``100 * correct / total`` (NULL when no answer counts are known).
    Attempts without a name form the NULL row.
    """
    counts = F.col("a.sequences.counts")
    df = distinct_attempts(messages, F.col("a.exam_name").alias("exam_name"),
                           (counts["all_correct"] == "true").alias("_all"),
                           counts["correct"].alias("_correct"), counts["total"].alias("_total"), parts=["counts"])
    summary = df.groupBy("exam_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("_all")).cast("bigint").alias("all_correct"),
        F.sum("_correct").cast("bigint").alias("correct"),
        F.sum("_total").cast("bigint").alias("total"))
    return (summary.withColumn("pct_correct", percent(F.col("correct"), F.col("total")))
            .orderBy(F.col("attempts").desc(), F.col("exam_name").asc_nulls_last()))


def question_rows(messages: DataFrame) -> DataFrame:
    """One row per question of every attempt, in the order asked; a resent attempt counts once.

    Columns ``user_exam_id, question_no, base_exam_id, exam_name, question_id,
    user_result, user_correct, user_incomplete, user_submitted, option_count,
    checked_option_ids``.  A value of another type than expected is NULL and
    costs neither its row nor another column; an element that is no object at
    all keeps its row and number.
    """
    text = lambda value, key: F.try_variant_get(value, f"$.{key}", "string")
    # As JSON text, true differs from the text "true".
    is_true = lambda value, key: F.to_json(F.try_variant_get(value, f"$.{key}", "variant")) == "true"
    flag = lambda key: F.when(is_true("question", key), True).when(
        F.to_json(F.try_variant_get("question", f"$.{key}", "variant")) == "false", False).alias(key)
    options = F.try_variant_get("question", "$.options", "array<variant>")
    records = (messages.select(as_text("value").alias("raw"))
               .select("raw", F.explode(json_objects("raw", f"{record_fields([])}, {ANY_QUESTIONS}")).alias("a")))
    asked = records.select(_attempt_key(), "a.user_exam_id", "a.base_exam_id", "a.exam_name", F.posexplode("a.sequences.questions").alias("no", "question"))
    asked = asked.withColumn("options", options)
    rows = asked.select(
        "_attempt_key", "user_exam_id", (F.col("no") + 1).alias("question_no"), "base_exam_id", "exam_name", text("question", "id").alias("question_id"),
        text("question", "user_result").alias("user_result"), flag("user_correct"), flag("user_incomplete"), flag("user_submitted"),
        F.when(F.col("options").isNotNull(), F.size("options")).alias("option_count"),
        F.transform(F.filter("options", lambda o: is_true(o, "checked")), lambda o: text(o, "id")).alias("checked_option_ids"))
    return rows.distinct().drop("_attempt_key")


def land_questions(spark, messages: DataFrame, path: str) -> DataFrame:
    """Write the question rows to a new Parquet dataset and return them read back."""
    write_parquet(question_rows(messages), path)
    return spark.read.parquet(path)


def payload_structure(messages: DataFrame) -> DataFrame:
    """``path, kinds, payloads`` for every key path found in any attempt payload."""
    return json_key_paths(messages.select(as_text("value").alias("raw")), "raw")


def read_json_records(spark, path: str) -> DataFrame:
    """Attempts from JSON-array files, one record per array element.

    Returns rows shaped like :func:`attempts` (typed struct ``a``).
    """
    texts = json_files.read_json_array(spark, path)
    return parse_attempts(texts, F.col("value")).where("valid").select(F.col("attempt").alias("a"))


def ingest(spark, messages: DataFrame, out_dir: str) -> DataFrame:
    """Land the exam topic as nested and flat Parquet and return the flat rows read back.

    * ``nested``: the typed attempt (declared fields plus ``questions``), one
      row per valid message -- a resent attempt gives two identical rows;
    * ``flat``: every nested row flattened, no preview limit;
    * ``quarantine``: messages whose value is not a JSON object.

    Outputs are never overwritten: writing into an existing folder fails
    before anything is written, the nested dataset being written first.
    The reports in this module also run on the nested dataset read back
    (``spark.read.parquet(f"{out_dir}/nested")``) without parsing any JSON.
    """
    parsed = parse_attempts(messages)
    nested_path, flat_path = f"{out_dir}/nested", f"{out_dir}/flat"
    write_parquet(parsed.where("valid").select("attempt.*"), nested_path)
    write_parquet(parsed.where(~F.col("valid")).select(*MESSAGE_KEY, "timestamp", "raw"),
                  f"{out_dir}/quarantine")
    nested = spark.read.parquet(nested_path)
    write_parquet(flatten(nested, exclude=NESTED_ONLY), flat_path)
    return spark.read.parquet(flat_path)
