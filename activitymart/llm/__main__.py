"""Run a corpus job on a data folder: ``python -m activitymart.llm JOB FOLDER OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from activitymart.catalog import get_summary
from activitymart.llm.bpe import encoded_documents
from activitymart.llm.chat import chat_examples
from activitymart.llm.lines import documents_without_boilerplate
from activitymart.llm.near_duplicates import near_duplicate_documents
from activitymart.llm.neighbours import nearest_embeddings
from activitymart.llm.packing import packed_documents
from activitymart.llm.personal_data import personal_data_spans
from activitymart.llm.quality import document_quality
from activitymart.llm.token_counts import document_token_counts
from activitymart.llm.warc_reader import archived_pages
from activitymart.session import build_session

JOBS = (
    archived_pages,
    document_quality,
    documents_without_boilerplate,
    near_duplicate_documents,
    personal_data_spans,
    document_token_counts,
    encoded_documents,
    packed_documents,
    chat_examples,
    nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, creating a Spark session if none is provided."""
    parser = ArgumentParser(
        prog="python -m activitymart.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=get_summary(job).replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="holds the tables as NAME.parquet")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"activitymart {args.job.__name__}")
    args.job(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
