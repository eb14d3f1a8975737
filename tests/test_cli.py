"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from helpers import data_dir

from tessera.__main__ import available_jobs, main


def test_lists_jobs_of_each_workload():
    jobs = available_jobs()
    for name in ("trips_commuter_top_routes", "exams_flat", "game_bill_by_player", "game_ingest",
                 "request_routing", "game_stream_landing", "trip_load"):
        assert name in jobs
    assert "routed_sink" not in jobs and "load_game" not in jobs


def test_runs_a_job_to_parquet(spark, scratch):
    out = scratch + "/cli_trips_by_day"
    main(["trips_by_day", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 7
