"""Run one corpus report on a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from freightlake.llm.queries import REPORTS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report in a session configured by ``spark-submit`` or Spark's defaults."""
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(prog="freightlake.llm", description=__doc__)
    parser.add_argument("name", choices=reports)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("freightlake.llm").getOrCreate()
    reports[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
