"""Command-line interface for the corpus jobs: ``python -m routeloom.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from routeloom.llm import jobs
from routeloom.session import get_session

JOBS = (
    jobs.personal_data_report,
    jobs.secrets_report,
    jobs.language_report,
    jobs.quality_scores,
    jobs.near_duplicate_groups,
    jobs.contamination_report,
    jobs.best_matching_vectors,
    jobs.encode_documents,
    jobs.pack_sequences,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    report_path = options.pop("report")
    job(get_session(), **options).write.parquet(report_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routeloom.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument("report", help="a new folder for the result, as Parquet")
        for name, parameter in inspect.signature(job).parameters.items():
            if (default := parameter.default) is not parameter.empty:
                arg_type = str if default is None else type(default)
                subparser.add_argument(
                    f"--{name}",
                    type=arg_type,
                    default=default,
                    help=f"default {default}",
                )
    return parser
