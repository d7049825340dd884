"""Run one job over a folder of tables and write its result.

    python -m marketstream trade_flow /data/market /data/out/trade_flow --format json
    spark-submit --py-files marketstream.zip marketstream/__main__.py trade_flow /data/market /data/out/trade_flow

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir`` for jobs that write) come from the
submitting environment.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketstream import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketstream", description="Run a marketstream job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding ws_frames.parquet, topic_records.parquet, pairs.parquet, watchlist.parquet")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketstream-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
