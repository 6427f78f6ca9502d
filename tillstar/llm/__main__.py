"""Run a corpus job over a folder of tables, and show or save its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillstar.llm.jobs import JOBS
from tillstar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m tillstar.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("folder")
        job_parser.add_argument(
            "--output", help="save the whole result in this new Parquet folder"
        )
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
