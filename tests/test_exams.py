"""Exam jobs against reference SQL, plus parsing, flattening and structure discovery."""

from __future__ import annotations

import json

import pytest

from helpers import assert_same, data_dir, duck, duck_rows, plan_text, spark_rows
from tessera.jobs import exams as jobs
from tessera.plans import exams as plan
from tessera.sources.tables import MESSAGE_SCHEMA

CASES = [
    ("exams_questions_preview", jobs.EXAMS_QUESTIONS_PREVIEW_SQL, True),
    ("exams_counts_preview", jobs.EXAMS_COUNTS_PREVIEW_SQL, True),
    ("exams_scores", jobs.EXAMS_SCORES_SQL, False),
    ("exams_distinct_names", jobs.EXAMS_DISTINCT_NAMES_SQL, False),
    ("exams_distinct_ids", jobs.EXAMS_DISTINCT_IDS_SQL, False),
    ("exams_distinct_pairs", jobs.EXAMS_DISTINCT_PAIRS_SQL, False),
    ("exams_most_taken", jobs.EXAMS_MOST_TAKEN_SQL, True),
    ("exams_least_taken", jobs.EXAMS_LEAST_TAKEN_SQL, False),
    ("exams_attempts_for", jobs.EXAMS_ATTEMPTS_FOR_SQL, False),
    ("exams_flat", jobs.EXAMS_FLAT_SQL, False),
    ("exam_ingest", jobs.EXAM_INGEST_SQL, False),
    ("exams_outcomes", jobs.EXAMS_OUTCOMES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    source = data_dir(folder)
    got = spark_rows(getattr(jobs, name)(spark, source))
    want = duck_rows(duck(source), sql)
    assert_same(got, want, ordered)


def _messages(spark, payloads):
    rows = [("exams", 0, i, None, 0, None, None if p is None else p.encode("utf-8"))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _attempt(i, counts=True, **extra):
    seq = {"attempt": 1, "id": f"s{i}", "questions": [{"id": f"q{i}", "options": []}]}
    if counts:
        seq["counts"] = {"incomplete": 0, "submitted": 2, "incorrect": 1, "all_correct": False,
                         "correct": 1, "total": 2, "unanswered": 0}
    return json.dumps({"exam_name": "E", "base_exam_id": "b", "user_exam_id": f"u{i}",
                       "sequences": seq, **extra})


def test_flatten_keeps_every_row_and_nulls_missing_counts(spark):
    payloads = [_attempt(i) for i in range(15)] + [_attempt(15, counts=False)]
    flat = plan.flat_attempts(plan.distinct_attempts(_messages(spark, payloads)))
    assert flat.columns == plan.FLAT_COLUMNS
    rows = flat.collect()
    assert len(rows) == 16
    missing = [r for r in rows if r["user_exam_id"] == "u15"][0]
    assert missing["total"] is None and missing["attempt"] == 1
    assert {r["all_correct"] for r in rows if r["user_exam_id"] != "u15"} == {"false"}


def test_bad_payloads_are_quarantined_not_fatal(spark):
    # Made-up payloads: one truncated, one array, one null value, one well formed.
    df = plan.parse_attempts(_messages(spark, ['{"exam_name": "E"', "[1, 2]", None, _attempt(1)]))
    assert [r["valid"] for r in df.orderBy("offset").collect()] == [False, False, False, True]


def test_number_text_in_float_form_still_counts(spark):
    payload = json.dumps({"user_exam_id": "u", "sequences": {"attempt": 2.0, "counts": {"total": 3.0}}})
    row = plan.scores(_messages(spark, [payload])).first()
    assert (row["attempt"], row["total"]) == (2, 3)


def _walk(value, path, found):
    if isinstance(value, dict):
        for key, child in value.items():
            child_path = key if not path else f"{path}.{key}"
            found.append((child_path, _json_kind(child)))
            _walk(child, child_path, found)
    elif isinstance(value, list):
        for child in value:
            _walk(child, f"{path}[]", found)


def _json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _brute_force_structure(payloads):
    kinds, counts = {}, {}
    for text in payloads:
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            continue
        if not isinstance(value, dict):
            continue
        found = []
        _walk(value, "", found)
        for path, kind in found:
            kinds.setdefault(path, set()).add(kind)
        for path in {p for p, _ in found}:
            counts[path] = counts.get(path, 0) + 1
    return sorted((p, tuple(sorted(kinds[p])), counts[p]) for p in kinds)


def test_structure_discovery_matches_brute_force(spark):
    # Made-up payloads with keys present in only some records and mixed kinds.
    payloads = [_attempt(1), _attempt(2, counts=False, extra_key=None),
                json.dumps({"a": [[1, {"b": True}], "x"], "c": {"d": None}}),
                json.dumps({"a": {"b": 1}}), '{"broken": ', "[1]"]
    got = sorted((r["path"], tuple(r["kinds"]), r["payloads"])
                 for r in plan.payload_structure(_messages(spark, payloads)).collect())
    assert got == _brute_force_structure(payloads)


def test_structure_discovery_on_export(spark):
    source = data_dir("odd")
    got = sorted((r["path"], tuple(r["kinds"]), r["payloads"])
                 for r in jobs.exams_inferred_schema(spark, source).collect())
    texts = [bytes(v).decode("utf-8") for (v,) in
             spark.read.parquet(source + "/exam_messages.parquet").select("value").collect()]
    assert got == _brute_force_structure(texts)


def test_ingest_refuses_to_overwrite(spark, scratch):
    messages = _messages(spark, [_attempt(1), _attempt(1), "not json"])
    out = scratch + "/exam_ingest_once"
    flat = plan.ingest(spark, messages, out)
    assert flat.count() == 2
    assert spark.read.parquet(out + "/quarantine").count() == 1
    nested = spark.read.parquet(out + "/nested")
    assert "questions" in nested.schema["sequences"].dataType.fieldNames()
    with pytest.raises(Exception):
        plan.ingest(spark, messages, out)


def test_object_after_leading_whitespace_is_valid(spark):
    # Made-up payloads: an object after a newline and tab, and blank text.
    df = plan.parse_attempts(_messages(spark, ["\n\t" + _attempt(1), "  \n", "\t[1]"]))
    assert [r["valid"] for r in df.orderBy("offset").collect()] == [True, False, False]


def test_reports_run_on_the_landed_nested_dataset(spark, scratch):
    source = data_dir("odd")
    messages = jobs.load(spark, source)
    out = scratch + "/exam_landed_reports"
    plan.ingest(spark, messages, out)
    nested = spark.read.parquet(out + "/nested")
    assert plan.is_landed(nested) and not plan.is_landed(messages)
    for report in (plan.most_taken, plan.scores, plan.counts_preview, plan.least_taken,
                   plan.distinct_pairs, plan.outcomes, plan.flat_distinct_attempts):
        assert_same(spark_rows(report(nested)), spark_rows(report(messages)))
    assert "from_json" not in plan_text(plan.most_taken(nested))
