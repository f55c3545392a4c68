"""Run one task from the command line.

    spark-submit --py-files paystar.zip -m paystar payroll_aggregate /data/landed \\
        --result /reports/payroll_aggregate --format parquet

    python -m paystar --list

``base`` is the folder holding the landed tables. ``--out`` is where tasks
that build tables write them (a fresh folder under ``spark.checkpoint.dir``
when omitted). The task's result is written to ``--result`` if given,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paystar import tasks
from paystar.session import build_session
from paystar.sinks.csv import write_csv


def available_tasks() -> dict:
    return {name: fn for name, fn in vars(tasks).items()
            if inspect.isfunction(fn) and fn.__module__ == tasks.__name__
            and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paystar", description=__doc__.splitlines()[0])
    parser.add_argument("task", nargs="?", help="task name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="folder for tables the task builds")
    parser.add_argument("--result", help="write the task's result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --result")
    parser.add_argument("--list", action="store_true", help="list the tasks and exit")
    args = parser.parse_args(argv)

    found = available_tasks()
    if args.list:
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.task or not args.base:
        parser.error("task and base are required")
    if args.task not in found:
        parser.error(f"unknown task {args.task!r}; see --list")

    spark = build_session(args.master, app_name=f"paystar-{args.task}")
    fn = found[args.task]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.base, **kwargs)
    if args.result and args.format == "csv":
        write_csv(result, args.result)
    elif args.result:
        result.write.mode("overwrite").parquet(args.result)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
