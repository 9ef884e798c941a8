"""Corpus table schemas, and helpers to read the tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, including any extra columns stored with it."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver; its contents are serialised with the tasks.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
