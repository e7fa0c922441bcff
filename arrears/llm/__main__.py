"""Run a corpus job on a directory of Parquet tables and write its output."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from arrears.llm import queries
from arrears.sources.tables import store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in a Spark session configured by ``spark-submit`` or the defaults."""
    parser = argparse.ArgumentParser(prog="arrears.llm", description=__doc__)
    parser.add_argument("job", choices=queries.__all__)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output-dir",
        required=True,
        help="receives the table 'result', and any archive",
    )
    options = parser.parse_args(argv)

    spark = SparkSession.builder.appName("arrears.llm").getOrCreate()
    job = getattr(queries, options.job)
    extra_args = (
        [f"{options.output_dir}/archive"] if job is queries.archived_pages else []
    )
    store(
        job(spark, options.data_dir, *extra_args), f"{options.output_dir}/result"
    ).show()


if __name__ == "__main__":
    main()
