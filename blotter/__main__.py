"""Run one job over a folder of raw tables and write its result as Parquet.

    spark-submit --py-files blotter.zip --conf spark.checkpoint.dir=<shared folder> \\
        blotter/__main__.py JOB RAW_FOLDER OUTPUT_FOLDER

``python -m blotter --list`` prints the job names. Arrival-file streams with a
watermark take extra paths and are run from Python
(``blotter.jobs.streams.stops_stream_windowed_watermark``).
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "errorifexists"])
    args = parser.parse_args(argv)

    from blotter.jobs import catalog

    jobs = catalog()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.raw_folder and args.output) or args.job not in jobs:
        parser.error("give a known JOB, RAW_FOLDER and OUTPUT_FOLDER (see --list)")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"blotter {args.job}").getOrCreate()
    jobs[args.job](spark, args.raw_folder).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
