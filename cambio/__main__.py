"""Command line for the folder-to-folder jobs.

    python -m cambio load     IN OUT            typed tables, one row per id
    python -m cambio text     IN OUT            the same from CSV text
    python -m cambio accounts IN OUT            one account per client and currency
    python -m cambio validate IN OUT [--strict] violations, clean and quarantined rows
    python -m cambio replay   IN OUT [--strict] balances, histories, decisions, postings
    python -m cambio batch    PREVIOUS IN OUT   apply later rows on top of a previous replay

The checkpoint folder comes from spark.checkpoint.dir (spark-submit --conf).
"""

from __future__ import annotations

import argparse

from cambio.plans import jobs
from cambio.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cambio")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("load", "text", "accounts", "validate", "replay"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--strict", action="store_true")
    p = sub.add_parser("batch")
    p.add_argument("previous")
    p.add_argument("input")
    p.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"cambio-{args.job}")
    if args.job == "load":
        jobs.load_raw_tables(spark, args.input, args.output).show(truncate=False)
    elif args.job == "text":
        jobs.load_text_tables(spark, args.input, args.output).summary("count").show()
    elif args.job == "accounts":
        jobs.repair_accounts_job(spark, args.input, args.output).groupBy("change").count().show()
    elif args.job == "validate":
        jobs.validate_job(spark, args.input, args.output, args.strict).groupBy("table_name", "rule").count().show(
            200, truncate=False)
    elif args.job == "replay":
        jobs.replay_job(spark, args.input, args.output, args.strict).summary("count").show()
    else:
        jobs.apply_batch_job(spark, args.previous, args.input, args.output).summary("count").show()


if __name__ == "__main__":
    main()
