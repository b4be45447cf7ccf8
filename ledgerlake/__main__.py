"""Run a job from the command line.

    python -m ledgerlake list
    python -m ledgerlake run <job> <tables folder> [--out <folder>] [--show N] [--state <folder>]

A job's result is written as Parquet to ``--out`` when given, otherwise shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("reports", "identity", "workflow", "invoices", "registers", "migrate", "catalog", "quality")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"ledgerlake.jobs.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            extra_have_defaults = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and extra_have_defaults
                    and not fname.startswith("_")):
                jobs[fname] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--state", help="a lasting folder: a stream's checkpoint and outputs, the escalation state, or an export to append to")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from ledgerlake.session import build_session
    spark = build_session(f"ledgerlake-{args.job}")
    job = jobs[args.job]
    extra = list(inspect.signature(job).parameters)[2:]
    result = job(spark, args.root, args.state) if args.state and extra else job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
