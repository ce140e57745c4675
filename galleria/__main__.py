"""Command line: run the catalogue jobs with spark-submit or plain python.

    python -m galleria report  <source> <target>   load, clean, analyse, write all
    python -m galleria load    <source> <target>   typed copy of the raw tables
    python -m galleria clean   <source> <target>   write and publish the clean snapshot
    python -m galleria query   <name> <source> [<target>]
                                                   run one query; show it or write it
    python -m galleria stream  <table> <source> <target> <checkpoint> [--interval "1 minute"]
                                                   clean arriving files of works, product_size,
                                                   subject (counts) or museum_hours; run it again
                                                   with the same checkpoint to go on

``source`` holds the raw tables as ``<table>.parquet``; ``--format`` reads CSV
or JSON exports instead for load and report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from galleria import jobs
from galleria.plans import report
from galleria.sources.files import write_table
from galleria.streaming import jobs as stream_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="galleria", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["report", "load", "clean", "query", "stream"])
    parser.add_argument("args", nargs="+")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--interval", help="keep a stream running and look for new files this often")
    opts = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"galleria-{opts.command}").getOrCreate()
    if opts.command == "query":
        name, source, *rest = opts.args
        result = (getattr(jobs, name, None) or getattr(stream_jobs, name))(spark, source)
        if rest:
            write_table(result, rest[0], name)
        else:
            result.show(50, truncate=False)
        return
    if opts.command == "stream":
        stream_jobs.run_stream(spark, *opts.args, interval=opts.interval)
        return
    source, target = opts.args
    run = {"report": report.catalogue_report, "load": report.load_catalogue, "clean": report.clean_catalogue}[opts.command]
    run(spark, source, target, opts.format).show(50, truncate=False)


if __name__ == "__main__":
    main()
