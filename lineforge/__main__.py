"""Command line: ``python -m lineforge <command> ...`` (or through ``spark-submit``).

Commands:

* ``sort SRC DST [--layout range|single|bucketed] [--files N] [--quarantine DIR]``
* ``validate SRC DST``: write every invalid line with file and byte offset as Parquet
* ``check-sorted DIR``: print per-file order statistics of a written sort output
* ``first-column TABLE DST``: write a catalog table's first column as integer lines
* ``ingest SRC DST``: files under SRC into a Parquet bytes table at DST
* ``export TABLE DST``: rows of a bytes table back to files under DST
* ``upload SRC DST``: copy the tree under SRC into DST
"""

from __future__ import annotations

import argparse
import sys

from lineforge.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lineforge")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit or local)")
    parser.add_argument("--hive", action="store_true", help="use the Hive metastore as catalog")
    sub = parser.add_subparsers(dest="command", required=True)
    sort = sub.add_parser("sort", help="parse, sort and write key<TAB>value text")
    sort.add_argument("source")
    sort.add_argument("target")
    sort.add_argument("--layout", choices=["range", "single", "bucketed"], default="range")
    sort.add_argument("--files", type=int, default=None)
    sort.add_argument("--quarantine", default=None)
    helps = {
        "validate": "write every invalid input line with file and byte offset (Parquet)",
        "ingest": "files under SOURCE into a Parquet bytes table at TARGET",
        "export": "rows of a bytes table at SOURCE back to files under TARGET",
        "upload": "copy the tree under SOURCE into TARGET",
        "first-column": "write catalog table SOURCE's first column as integer lines",
    }
    for name, text in helps.items():
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("source")
        cmd.add_argument("target")
    check = sub.add_parser("check-sorted", help="per-file order statistics of a written sort output")
    check.add_argument("source")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, hive=args.hive)
    if args.command == "sort":
        from lineforge.plans.sort_job import sort_job

        sort_job(spark, args.source, args.target, layout=args.layout, num_files=args.files,
                 quarantine=args.quarantine)
    elif args.command == "validate":
        from lineforge.plans.validation import invalid_pair_lines
        from lineforge.sources.paths import check_disjoint

        check_disjoint(spark, args.source, args.target)
        invalid_pair_lines(spark, args.source).write.mode("overwrite").parquet(args.target)
    elif args.command == "check-sorted":
        from lineforge.plans.verify import check_sorted_output

        rows = check_sorted_output(spark, args.source).orderBy("file_index").collect()
        for row in rows:
            print("\t".join(str(v) for v in row))
        return 1 if any(row.out_of_order for row in rows) else 0
    elif args.command == "first-column":
        from lineforge.plans.warehouse import warehouse_first_column_job

        warehouse_first_column_job(spark, args.source, args.target)
    elif args.command == "ingest":
        from lineforge.plans.transfer import ingest_files

        ingest_files(spark, args.source, args.target)
    elif args.command == "export":
        from lineforge.plans.transfer import export_files, read_ingested
        from lineforge.sources.paths import check_disjoint

        check_disjoint(spark, args.source, args.target)
        export_files(read_ingested(spark, args.source), args.target)
    elif args.command == "upload":
        from lineforge.plans.transfer import upload_files

        upload_files(spark, args.source, args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
