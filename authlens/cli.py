"""Command-line jobs.

    python -m authlens.cli extract    --folder LOGS --out OUT   # classified event table
    python -m authlens.cli parse-csv  --folder LOGS --out OUT   # six parsed columns as one CSV
    python -m authlens.cli detect     --folder LOGS --out OUT   # brute-force alerts (+ CSV)
    python -m authlens.cli anomalies  --folder LOGS --out OUT   # flagged addresses, last 2 hours
    python -m authlens.cli report     --folder LOGS --prefixes GEO --out OUT
    python -m authlens.cli dashboard  --folder LOGS --prefixes GEO --out OUT

LOGS is a folder of .xml / .evtx (decoded text) files, or with ``--table`` a
Parquet table shaped like the log-folder table (path, content, ...).
"""

from __future__ import annotations

import argparse

from authlens.plans import jobs
from authlens.session import build_session
from authlens.sources import event_store
from authlens.sources.log_folder import read_log_folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="authlens")
    parser.add_argument("job", choices=["extract", "parse-csv", "detect", "anomalies", "report", "dashboard"])
    parser.add_argument("--folder", required=True)
    parser.add_argument("--table", action="store_true", help="--folder is a Parquet log-folder table")
    parser.add_argument("--prefixes", help="Parquet address-prefix location table")
    parser.add_argument("--out", required=True)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    files = spark.read.parquet(args.folder) if args.table else read_log_folder(spark, args.folder)
    out = args.out.rstrip("/")
    if args.job == "extract":
        result = event_store.extract_and_store(files, f"{out}/events")
    elif args.job == "parse-csv":
        result = jobs.parsed_events_csv_to(files, f"{out}/events_csv")
    elif args.job == "detect":
        result = jobs.bruteforce_detection_to(files, out)
    elif args.job == "anomalies":
        result = jobs.anomaly_detection_to(files, out)
        result.write.mode("overwrite").parquet(f"{out}/flagged")
    else:
        if not args.prefixes:
            parser.error("--prefixes is required for report and dashboard")
        prefixes = spark.read.parquet(args.prefixes)
        fn = jobs.refresh_report_tables_to if args.job == "report" else jobs.dashboard_tables_refresh_to
        result = fn(files, prefixes, out)
    result.show(20, truncate=80)


if __name__ == "__main__":
    main()
