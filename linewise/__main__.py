"""Command line: run a job over a folder of line tables and write its rows as text.

    python -m linewise list
    python -m linewise run JOB --tables DIR --output DIR [--keep-existing] [--parquet]
    python -m linewise text JOB --input TEXT_DIR --output DIR [--keep-existing] [--parquet]

Both write each row as TAB-separated fields (arrays joined by commas).  Earlier output
is replaced (renamed, not deleted) unless ``--keep-existing`` is given, in which case
an existing output folder makes the job fail without writing.  Jobs that
deliver ordered rows keep that order across the output files.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from linewise.catalog import JOBS, LINE_JOBS
from linewise.session import RECOMMENDED_CONF
from linewise.sources.lines import read_directory, replace_output, write_tsv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over line tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet line tables")
    over_text = sub.add_parser("text", help="run a job over every text file in a folder")
    over_text.add_argument("job", choices=sorted(LINE_JOBS))
    over_text.add_argument("--input", required=True, help="folder of text files, searched with its sub-folders")
    for command in (run, over_text):
        command.add_argument("--output", required=True)
        command.add_argument("--keep-existing", action="store_true", help="fail instead of replacing output")
        command.add_argument("--parquet", action="store_true", help="write a typed Parquet table instead of text")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:34s} {doc}")
        return 0

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"linewise-{args.command}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.command == "text":
        source, result = args.input, LINE_JOBS[args.job](read_directory(spark, args.input))
    else:
        source, result = args.tables, JOBS[args.job](spark, args.tables)
    mode = "errorifexists" if args.keep_existing else "overwrite"
    if args.parquet and args.keep_existing:
        result.write.mode(mode).parquet(args.output)
        return 0
    if args.parquet:
        replace_output(result, args.output, "parquet", [source])
        return 0
    columns = [
        F.array_join(F.col(f.name), ",") if isinstance(f.dataType, ArrayType) else F.col(f.name)
        for f in result.schema.fields
    ]
    write_tsv(result, args.output, columns, mode, [source])
    return 0


if __name__ == "__main__":
    sys.exit(main())
