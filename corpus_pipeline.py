"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data folder. All stages except
the last preserve the document schema and keep ``n_chars`` consistent with the text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.lines import remove_boilerplate
from activitymart.llm.near_duplicates import drop_near_duplicates
from activitymart.llm.packing import pack_texts
from activitymart.llm.personal_data import sanitise
from activitymart.llm.quality import assess_quality
from activitymart.llm.tables import read_corpus, tokenizer_file
from activitymart.llm.text import WORD
from activitymart.llm.token_counts import DEFAULT_TOKENIZER
from activitymart.sources.scratch import IterationTable

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return assess_quality(docs.select(*_COLUMNS)).filter("kept").select(*_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but the first document that contains them.

    A document is dropped only if this removes all its words. Null and empty texts are unchanged.
    """
    cleaned_df = remove_boilerplate(docs.select(*_COLUMNS), spare_first=True)
    return _recompute_n_chars(
        cleaned_df.filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs.select(*_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers (PII) and the terms that disclose them. No rows are dropped."""
    return _recompute_n_chars(sanitise(docs.select(*_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. Documents with no tokens get a null bin."""
    return pack_texts(docs, tokenizer_file(DEFAULT_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    A stage's input and intermediate tables are deleted from scratch space once its output is saved.
    """
    docs = read_corpus(spark, sf_dir)
    stage_output = IterationTable()
    for _, stage in STAGES:
        docs = stage_output.replace_by(partial(stage, spark, docs, sf_dir))
    return docs
