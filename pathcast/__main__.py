"""Run one job from the command line.

    python -m pathcast list
    python -m pathcast <job> <source_dir> [--out <path>] [--master <url>] [--show N]

The job's result is written as Parquet to ``--out`` (or its first rows are
printed with ``--show``). Jobs are the public functions of ``pathcast.plans``
modules that take ``(spark, source_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pathcast.plans import catalog, classify, forecast, reads, series, streams, workload

MODULES = (workload, catalog, reads, series, forecast, classify, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pathcast", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    from pathcast.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
