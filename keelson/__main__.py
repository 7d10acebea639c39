"""Command line: ``python -m keelson list``, ``python -m keelson run JOB TABLES_DIR [OUT_DIR]``
and ``python -m keelson validate TABLES_DIR OUT_DIR`` (exit status 1 when a check fails)."""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keelson")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet, or show it")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out_dir", nargs="?")
    val = sub.add_parser("validate", help="build and check the feature tables, write results and report")
    val.add_argument("tables_dir")
    val.add_argument("out_dir")
    args = parser.parse_args(argv)

    from keelson.plans.catalog import JOBS
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:28} {(job.__doc__ or '').strip().splitlines()[0] if job.__doc__ else ''}")
        return 0

    from keelson.session import build_session
    spark = build_session()
    if args.command == "validate":
        from keelson.plans.validation import ValidationFailed, validate
        try:
            validate(spark, args.tables_dir, args.out_dir, raise_on_failure=True)
        except ValidationFailed as failure:
            print(failure, file=sys.stderr)
            return 1
        return 0
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out_dir:
        result.write.mode("errorifexists").parquet(args.out_dir)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
