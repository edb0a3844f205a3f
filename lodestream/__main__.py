"""Run a batch job from the command line.

    python -m lodestream --list
    python -m lodestream high_earners --tables /data/hr --out /data/reports/high_earners
    python -m lodestream word_count --tables /data/ingest --show 20

``--tables`` is a folder holding one Parquet table per name (``employees.parquet`` ...).
With ``--out`` the result is written (Parquet by default, ``--mode`` errorifexists);
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from lodestream.plans import audit, hr, ingest, reports, staff, streams_batch
from lodestream.session import build_session

JOBS = {
    "high_earners": hr.run_high_earners,
    "employee_titles": hr.run_employee_titles,
    "dept_headcount": hr.run_dept_headcount,
    "manager_headcount": hr.run_manager_headcount,
    "sql_view": hr.run_sql_view,
    "full_name": hr.run_full_name,
    "cast_columns": hr.run_cast_columns,
    "stringify_fill": hr.run_stringify_fill,
    "limit_rows": hr.run_limit_rows,
    "udf_column": hr.run_udf_column,
    "udf_sql": hr.run_udf_sql,
    "staff_directory": staff.run_staff_directory,
    "dept_pay_trend": staff.run_dept_pay_trend,
    "career_timeline": staff.run_career_timeline,
    "employee_history": audit.run_employee_history,
    "reconcile_employees": audit.run_reconcile_employees,
    "transaction_totals": reports.run_transaction_totals,
    "phrase_trends": reports.run_phrase_trends,
    "customer_spending": reports.run_customer_spending,
    "mention_rank": reports.run_mention_rank,
    "files_to_keyed": ingest.run_files_to_keyed,
    "files_to_keyed_bounded": ingest.run_files_to_keyed_bounded,
    "keyed_read_strings": ingest.run_keyed_read_strings,
    "files_to_table": ingest.run_files_to_table,
    "validate_employee_records": ingest.run_validate_employee_records,
    "parse_date": ingest.run_parse_date,
    "parse_date_lenient": ingest.run_parse_date_lenient,
    "parse_vmstat": streams_batch.run_parse_vmstat,
    "vmstat_rejects": streams_batch.run_vmstat_rejects,
    "drop_headers": streams_batch.run_drop_headers,
    "preview": streams_batch.run_preview,
    "track_keywords": streams_batch.run_track_keywords,
    "project_posts": streams_batch.run_project_posts,
    "format_created_at": streams_batch.run_format_created_at,
    "tokenize": streams_batch.run_tokenize,
    "filter_contains": streams_batch.run_filter_contains,
    "word_count": streams_batch.run_word_count,
    "row_count": streams_batch.run_row_count,
    "split_fields": streams_batch.run_split_fields,
    "strip_quotes": streams_batch.run_strip_quotes,
    "convert_numbers": streams_batch.run_convert_numbers,
    "decode_body": streams_batch.run_decode_body,
    "round_event_time": streams_batch.run_round_event_time,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodestream", description="Run a lodestream batch job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), help="job to run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder with one Parquet table per name")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.tables:
        parser.error("--tables is required")
    spark = build_session(f"lodestream-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
