"""Run one job from the command line, e.g. under spark-submit:

    spark-submit obslake/cli.py layers.build_gold --tables /data/tables --out /data/out/gold
    python -m obslake.cli reports.rain_episodes --tables /data/tables --show 20

The job is named as ``<module>.<function>`` of ``obslake.plans`` (a function of ``(spark, tables_dir)``).
Its result is written as Parquet to ``--out`` (replacing what is there), or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import os
import sys

if not __package__:  # started as a file: the package's folder is not on the path yet
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from obslake.session import build_session


def resolve(job: str):
    module, _, function = job.rpartition(".")
    if not module or not function:
        raise SystemExit(f"name a job as <module>.<function>, got {job!r}")
    try:
        plans = importlib.import_module(f"obslake.plans.{module}")
    except ModuleNotFoundError:
        raise SystemExit(f"no module {module!r} in obslake.plans") from None
    fn = getattr(plans, function, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r} in obslake.plans")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one obslake job.")
    parser.add_argument("job", help="<module>.<function> of obslake.plans, e.g. layers.build_gold")
    parser.add_argument("--tables", required=True, help="folder holding payloads/fetch_attempts/places.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(app_name=f"obslake {args.job}", master=args.master)
    result = resolve(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
