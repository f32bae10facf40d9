"""Run a ready-made job over a corpus, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__)
        job_parser.add_argument(
            "corpus", help="folder that holds the tables as <name>.parquet"
        )
        job_parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
