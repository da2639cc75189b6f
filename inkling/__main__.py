"""Run the incremental word count from the command line.

    spark-submit --py-files inkling.zip inkling/__main__.py \\
        --input-glob 's3a://landing/in/**' --success-prefix 's3a://reports/' --failure-prefix 's3a://errors/'

or ``python -m inkling ...`` for a local session. All three options are
required; prefixes are used as given (add the trailing '/' yourself).
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from inkling.plans.word_count_job import run_word_count
from inkling.session import build_session


def parse_args(argv=None):
    """The job's options: the three required ones and a few for local runs."""
    p = argparse.ArgumentParser(prog="inkling", description="Count the words of new files, write a report and an error log, archive the files.")
    p.add_argument("--input-glob", required=True, help="files to ingest; '**' crosses folders, '*' does not")
    p.add_argument("--success-prefix", required=True, help="prefix of the report file name")
    p.add_argument("--failure-prefix", required=True, help="prefix of the error log name")
    p.add_argument("--run-time", help="run time in UTC as yyyyMMddHHmmss (default: now)")
    p.add_argument("--skip-hidden", action="store_true", help="leave names starting with '_' or '.' alone")
    p.add_argument("--report-shards", type=int, default=1, help="split the report into this many files (default 1)")
    p.add_argument("--hold-back-damaged", action="store_true", help="log files that cannot be unpacked and leave them, instead of failing the run")
    p.add_argument("--journal", help="folder that keeps intended moves, so that the next run finishes those of a stopped one")
    p.add_argument("--master", help="Spark master for a session started here (default: from spark-submit)")
    return p.parse_args(argv)


def main(argv=None) -> None:
    """Run the job once and print where its outputs went."""
    args = parse_args(argv)
    run_time = datetime.strptime(args.run_time, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc) if args.run_time else None
    spark = build_session(args.master)
    result = run_word_count(spark, args.input_glob, args.success_prefix, args.failure_prefix, run_time, include_hidden=not args.skip_hidden, report_shards=args.report_shards, hold_back=args.hold_back_damaged, journal=args.journal)
    print(json.dumps({"report": result.report_path, "error_log": result.error_log_path, "files": result.files, "moved": result.moved, "held_back": result.held_back}))


if __name__ == "__main__":
    main()
