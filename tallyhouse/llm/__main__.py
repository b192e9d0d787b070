"""Run one operator on the tables in a data directory: ``python -m tallyhouse.llm NAME DATA_DIR OUTPUT_DIR``."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session

JOBS = (
    queries.document_languages,
    queries.archived_pages,
    queries.encoded_documents,
    queries.document_licenses,
    queries.deduplicated_passages,
    queries.document_toxicity,
    queries.near_copy_groups,
    queries.benchmark_contamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description="Operators for text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        job_parser.add_argument("output_dir", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
