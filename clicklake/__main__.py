"""Command line for the lake jobs, through spark-submit or ``python -m clicklake``.

    spark-submit --py-files clicklake.zip clicklake/__main__.py JOB [options]

    python -m clicklake lake    --landing PATH --lake PATH [--label baseline]
    python -m clicklake bronze  --landing PATH --bronze PATH
    python -m clicklake silver  --bronze PATH --silver PATH [--run-log PATH] [--label L]
    python -m clicklake landing --landing PATH --day YYYY-MM-DD --silver PATH --state PATH [--gold PATH]
    python -m clicklake quarantine --bronze PATH --out PATH
    python -m clicklake gold    --silver PATH --gold PATH [--no-register]
    python -m clicklake compare --run-log PATH [--base baseline] [--candidate optimized]
    python -m clicklake sales   --sales PATH --checkpoint PATH (--kafka-servers S --topic T | --messages PATH)

Each job prints one summary line per written table; the session comes from
the surrounding ``spark-submit`` configuration.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicklake", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    lake = jobs.add_parser("lake", help="bronze, silver and gold in one run")
    lake.add_argument("--landing", required=True)
    lake.add_argument("--lake", required=True)
    lake.add_argument("--label", default="baseline")
    bronze = jobs.add_parser("bronze", help="copy landing CSV files to bronze")
    bronze.add_argument("--landing", required=True)
    bronze.add_argument("--bronze", required=True)
    silver = jobs.add_parser("silver", help="refine bronze into day-partitioned silver")
    silver.add_argument("--bronze", required=True)
    silver.add_argument("--silver", required=True)
    silver.add_argument("--run-log")
    silver.add_argument("--label", default="baseline")
    landing = jobs.add_parser("landing", help="bring silver and gold up to date with one day's landing files")
    landing.add_argument("--landing", required=True)
    landing.add_argument("--day", required=True, type=date.fromisoformat)
    landing.add_argument("--silver", required=True)
    landing.add_argument("--state", required=True)
    landing.add_argument("--gold")
    quarantine = jobs.add_parser("quarantine", help="set aside the bronze rows that silver drops")
    quarantine.add_argument("--bronze", required=True)
    quarantine.add_argument("--out", required=True)
    gold = jobs.add_parser("gold", help="publish the gold tables from silver")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--no-register", action="store_true")
    compare = jobs.add_parser("compare", help="compare two labels in the run log")
    compare.add_argument("--run-log", required=True)
    compare.add_argument("--base", default="baseline")
    compare.add_argument("--candidate", default="optimized")
    sales = jobs.add_parser("sales", help="run the windowed sales stream")
    sales.add_argument("--sales", required=True)
    sales.add_argument("--checkpoint", required=True)
    sales.add_argument("--kafka-servers")
    sales.add_argument("--topic")
    sales.add_argument("--messages")
    sales.add_argument("--available-now", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clicklake-{args.job}").getOrCreate()
    from clicklake.workspace import use_utc

    use_utc(spark)
    if args.job == "lake":
        from clicklake.plans.medallion import run

        run(spark, args.landing, args.lake, label=args.label).show(truncate=False)
    elif args.job == "bronze":
        from clicklake.plans.bronze import ingest

        print(f"bronze_events\t{ingest(spark, args.landing, args.bronze)}")
    elif args.job == "silver":
        from clicklake.plans.bronze import read_bronze
        from clicklake.plans.silver import run_silver

        run_silver(spark, read_bronze(spark, args.bronze), args.silver, run_log=args.run_log,
                   label=args.label)
        print(f"silver_events\t{args.silver}")
    elif args.job == "landing":
        from clicklake.plans.gold_increments import refresh_gold
        from clicklake.plans.increments import add_landing
        from clicklake.sources.csv import read_raw_csv

        days = add_landing(spark, read_raw_csv(spark, args.landing), args.day, args.silver, args.state)
        print(f"silver_days_rewritten\t{len(days)}")
        if args.gold:
            for name, path in refresh_gold(spark, args.silver, args.state, args.gold, args.day).items():
                print(f"{name}\t{path}")
    elif args.job == "quarantine":
        from clicklake.plans.bronze import read_bronze
        from clicklake.plans.quarantine import set_aside

        for name, rows in set_aside(spark, read_bronze(spark, args.bronze), args.out).items():
            print(f"{name}\t{rows}")
    elif args.job == "gold":
        from clicklake.plans.gold import publish
        from clicklake.plans.silver import read_silver

        publish(spark, read_silver(spark, args.silver), args.gold,
                register=not args.no_register).show(truncate=False)
    elif args.job == "compare":
        from clicklake.plans.runs import compare, read_run_log

        compare(read_run_log(spark, args.run_log), args.base, args.candidate) \
            .orderBy("position").show(1000, truncate=False)
    elif args.job == "sales":
        from clicklake.plans.sales_stream import start_sales_stream

        if args.messages:
            query = start_sales_stream(spark, args.sales, args.checkpoint, fmt="parquet",
                                       source_path=args.messages,
                                       available_now=args.available_now)
        else:
            options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}
            query = start_sales_stream(spark, args.sales, args.checkpoint, options=options,
                                       available_now=args.available_now)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
