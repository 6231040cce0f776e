"""Run a training data job on a directory of tables and write the result to a new directory as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.llm import queries
from tallyworks.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyworks.llm",
        description=__doc__,
        epilog="\n".join(f"{name:26}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.source_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
