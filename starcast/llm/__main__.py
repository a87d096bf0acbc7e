"""Run a corpus job on a data directory and publish the result as Parquet."""

import argparse
from collections.abc import Sequence

from starcast.llm.jobs import JOBS
from starcast.session import build_session
from starcast.sources.outputs import check_replaceable, publish_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m starcast.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    check_replaceable(spark, args.output)
    publish_table(jobs[args.job](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
