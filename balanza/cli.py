"""Run one job from the command line and write its result.

    spark-submit balanza/cli.py kpi_delinquency --input /data/balances --output /data/reports/kpi
    python -m balanza.cli --list

The session comes from ``spark-submit`` (or a local one); ``spark.checkpoint.dir`` must name a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from balanza.plans import activity, controls, incremental, jobs, loads, reports, second_build
from balanza.session import build_session

JOB_MODULES = (jobs, loads, reports, activity, controls, incremental, second_build)


def available_jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(fn.__code__.co_varnames[:fn.__code__.co_argcount])
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--input", help="folder holding the input tables")
    parser.add_argument("--output", help="where to write the result (Parquet); prints it when absent")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.input:
        parser.error("give a known job and --input")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.input)
    if args.output:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
