"""Run one job from the command line and show or save its result.

    python -m lethe JOB ROOT [--param NAME=VALUE ...] [--out PATH] [--master URL] [--rows N]

``JOB`` is a job of ``lethe.jobs`` (for example ``purge_impact`` or ``release_codes``), ``ROOT``
the folder holding the tables. Parameters are passed as keyword arguments; values are read as
integers, dates (YYYY-MM-DD), timestamps (YYYY-MM-DD HH:MM:SS) or text. With ``--out`` the
result is written there as Parquet (the folder must not exist); otherwise it is printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from datetime import date, datetime

from lethe.session import build_session

JOB_MODULES = ("tables", "keys", "deletes", "purge", "codes", "audits", "requests", "graph",
               "sketches", "streams", "archive", "references", "document_sets")


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"lethe.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and name.upper() != name:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def parse_value(text: str):
    for parse in (int, lambda t: datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), date.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lethe", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = parse_value(value)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
