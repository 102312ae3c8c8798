"""Command line: list jobs, run one into a new output folder, or run a migration.

    python -m tunekeep list
    python -m tunekeep run JOB CATALOG_DIR OUTPUT [--format parquet|csv|json]
                               [--run-id ID] [--as-of DAY] [--cutoff TS] [--owner ID ...]
    python -m tunekeep migrate CATALOG_DIR TABLES_DIR --run-id RUN_ID [--cutoff TS] [--owner ID ...]
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from dataclasses import fields

from tunekeep.config import CurationParams, MigrationParams
from tunekeep.jobs import JOBS
from tunekeep.session import build_session
from tunekeep.sinks.files import write_report


def job_params(job: Callable, given: dict) -> dict:
    """The keyword argument that passes the given settings to a job; fails if it has no such setting."""
    given = {name: value for name, value in given.items() if value is not None}
    if not given:
        return {}
    wanted = inspect.signature(job).parameters.get("params")
    for kind in (CurationParams, MigrationParams):
        if wanted and kind.__name__ in str(wanted.annotation) and set(given) <= {f.name for f in fields(kind)}:
            return {"params": kind(**given)}
    raise ValueError(f"{job.__name__} does not take {', '.join(sorted(given))}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunekeep")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("catalog")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--run-id")
    run.add_argument("--as-of", help="report day")
    run.add_argument("--cutoff")
    run.add_argument("--owner", type=int, action="append", help="playlist owner; may be repeated")
    mig = sub.add_parser("migrate", help="run or resume a playlist migration")
    mig.add_argument("catalog")
    mig.add_argument("tables")
    mig.add_argument("--run-id", required=True)
    mig.add_argument("--cutoff", default=MigrationParams.cutoff)
    mig.add_argument("--owner", type=int, action="append", help="playlist owner; may be repeated")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    owners = tuple(args.owner) if args.owner else None
    spark = build_session("tunekeep-" + args.command)
    if args.command == "run":
        params = job_params(JOBS[args.job], {"run_id": args.run_id, "as_of": args.as_of,
                                             "cutoff": args.cutoff, "owner_ids": owners})
        write_report(JOBS[args.job](spark, args.catalog, **params), args.output, args.format)
    else:
        from tunekeep.plans.run import migrate
        links = migrate(spark, args.catalog, args.tables, args.run_id,
                        MigrationParams(cutoff=args.cutoff, owner_ids=owners))
        print(f"links written: {links.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
