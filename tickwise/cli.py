"""Run one job from the command line and write or show its result.

    python -m tickwise list
    python -m tickwise run asset_board /data/landed --out /data/reports/asset_board
    spark-submit --py-files tickwise.zip -m tickwise run late_tick_audit /data/landed --show 20

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
passed to ``spark-submit`` (master, ``spark.checkpoint.dir``, shuffle
partitions) apply.  The session time zone is set to UTC unless it is set.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickwise.plans import dashboard, producer, stores, streams, topics

JOB_MODULES = (producer, topics, streams, stores, dashboard)


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--mode", default="errorifexists", help="save mode for --out")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'tickwise list'")
    spark = SparkSession.builder.appName(f"tickwise-{args.job}").getOrCreate()
    if spark.conf.get("spark.sql.session.timeZone", None) in (None, ""):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
