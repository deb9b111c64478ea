"""Command-line interface for running a corpus job on a directory of input tables."""

import argparse
import inspect
from collections.abc import Sequence

from ledgersift.llm import jobs
from ledgersift.session import get_session

_JOBS = (
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.languages,
    jobs.without_repeated_lines,
    jobs.without_repeated_passages,
    jobs.near_duplicates,
    jobs.contamination,
    jobs.fluency_scores,
    jobs.token_trees,
    jobs.token_digests,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersift.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; by default its first rows are shown",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.job(get_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)
