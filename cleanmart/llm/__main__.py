"""Command-line interface for the corpus jobs: ``python -m cleanmart.llm JOB INPUTS OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cleanmart.jobs import discover_jobs, get_job_summary
from cleanmart.llm import queries
from cleanmart.session import get_cli_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job on a directory of input tables, and write the full result as Parquet."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(
        "cleanmart.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name:18} {get_job_summary(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("inputs", help="folder of the Parquet input tables")
    parser.add_argument("output", help="a new folder to write the result to")
    args = parser.parse_args(argv)
    jobs[args.job](spark or get_cli_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
