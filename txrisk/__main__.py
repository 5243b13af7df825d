"""Command line: ``python -m txrisk {score,report,run,stream} ...``.

Meant for ``spark-submit``; the session comes from the submitting cluster's
settings.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="txrisk", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("score", help="store enriched transactions, velocity and risk assessment")
    s.add_argument("--data", required=True, help="folder holding account_txns.parquet")
    s.add_argument("--out", required=True, help="folder for the derived tables")
    r = sub.add_parser("report", help="write the summary report and explained alerts")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    e = sub.add_parser("run", help="delivered records to report in one run")
    e.add_argument("--data", required=True, help="folder holding txn_feed.parquet")
    e.add_argument("--out", required=True)
    e.add_argument("--mode", choices=("overwrite", "ignore"), default="overwrite")
    c = sub.add_parser("load-csv", help="load transactions CSV files of another program")
    c.add_argument("--csv", required=True, help="CSV file or folder, with a header")
    c.add_argument("--out", required=True, help="folder of the transactions table, which is replaced")
    c.add_argument("--multi-line", action="store_true", help="text may hold line breaks; one task per file")
    st = sub.add_parser("stream", help="process the delivery folder continuously")
    st.add_argument("--deliveries", required=True, help="folder the feed files arrive in")
    st.add_argument("--state", required=True, help="folder for the checkpoint and sinks")
    st.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    st.add_argument("--continuous", action="store_true", help="keep watching instead of stopping when done")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"txrisk-{args.command}").getOrCreate()
    if args.command == "score":
        from txrisk.plans.analysis import run_risk_analysis
        from txrisk.sources.tables import transactions

        tables = run_risk_analysis(spark, transactions(spark, args.data), args.out)
        print(json.dumps(tables.__dict__))
    elif args.command == "report":
        from txrisk.jobs.reporting import risk_report

        risk_report(spark, args.data, args.out).write.mode("overwrite").parquet(f"{args.out}/summary")
    elif args.command == "run":
        from txrisk.plans.end_to_end import run
        from txrisk.sources.tables import feed

        result = run(feed(spark, args.data), args.out, mode=args.mode)
        print(json.dumps({"outputs": result.outputs, "duration_seconds": result.duration_seconds}))
    elif args.command == "load-csv":
        from txrisk.jobs.feed import load_outside_csv

        load_outside_csv(spark, args.csv, args.out, args.multi_line)
    elif args.command == "stream":
        from txrisk.streaming import feed_stream as FS

        q = FS.start(
            spark,
            args.deliveries,
            FS.StreamLayout(args.state),
            available_now=not args.continuous,
            file_format=args.format,
        )
        q.awaitTermination()


if __name__ == "__main__":
    main()
