"""Run one job from the command line.

    python -m tessera JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

JOB is a job name such as ``trips_commuter_top_routes`` (``--list`` prints
them all).  The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tessera.jobs import exams, game, ingest, streams, trips
from tessera.session import build_session


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, source_dir)`` job in the job modules, by name."""
    found = {}
    for module in (trips, exams, game, ingest, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("load"):
                continue
            signature = inspect.signature(fn)
            if (list(signature.parameters) == ["spark", "source_dir"]
                    and signature.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR; see --list")
    spark = build_session(f"tessera-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
