"""Count tokens without producing token ids, encoding each distinct pre-token only once."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.batches import list_offsets, map_column, map_rows
from activitymart.llm.tables import read_corpus, tokenizer_file
from activitymart.llm.text import normalise_text, unpack_row
from activitymart.llm.vocabularies import Vocabulary, read_vocabulary
from activitymart.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_COMMON_BYTES = 64
_TOKEN_COUNTS_SCHEMA = (
    "common_pieces long, rare array<struct<pre_token: string, times: long>>"
)


def _count_pre_tokens(vocabulary: Vocabulary, rows: pa.RecordBatch) -> pa.RecordBatch:
    _, pre_tokens = vocabulary.split(rows["text"])
    return pa.record_batch(
        pc.value_counts(pre_tokens).flatten(), names=["pre_token", "times"]
    )


def _get_common_pre_tokens(pre_token_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens, with their piece counts."""
    short_df = pre_token_counts.filter(F.octet_length("pre_token") <= _MAX_COMMON_BYTES)
    binned_df = short_df.withColumn("grade", F.floor(4 * F.log2("times")))
    bin_sizes = sorted(binned_df.groupBy("grade").count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in bin_sizes])
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(bin_sizes, running_totals)
        if total <= limit
    ]
    return (
        binned_df.filter(F.col("grade").isin(top_bins))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_tokens_per_text(
    vocabulary: Vocabulary, common: Broadcast, texts: pa.Array
) -> pa.Array:
    """For each text, sum the pieces of common pre-tokens and list the frequencies of rare ones."""
    text_indices, pre_tokens = vocabulary.split(texts)
    encoded = pre_tokens.dictionary_encode()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    text_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    lookup_indices = pc.index_in(encoded.dictionary, common.value["pre_token"])
    n_pieces = (
        common.value["pieces"].take(lookup_indices).fill_null(0).to_numpy()[codes]
    )

    is_rare = n_pieces == 0
    rare_counts = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[is_rare]), counts[is_rare]],
        ["pre_token", "times"],
    )
    offsets = list_offsets(np.bincount(text_indices[is_rare], minlength=len(texts)))
    common_totals = np.bincount(text_indices, counts * n_pieces, len(texts)).astype(
        np.int64
    )
    return pa.StructArray.from_arrays(
        [common_totals, pa.ListArray.from_arrays(offsets, rare_counts)],
        ["common_pieces", "rare"],
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, most_common: int = 2**18
) -> DataFrame:
    """Replace each document's ``text`` with ``n_bytes`` and ``n_tokens`` columns.

    Counts match ``tokenizers`` for a byte-level ``.json`` file, where a special token in the text
    counts as one token, or ``sentencepiece`` for a ``.model`` file, where it is treated as plain
    text. No BOS or EOS tokens are added.

    Piece counts are computed once per distinct pre-token and joined to the per-document pre-token
    frequencies. Up to ``most_common`` frequent pre-tokens, which would be hot keys in that join, are
    broadcast (at most 76 bytes each). The rest use a shuffle join, so this limit does not affect the
    results. Document text is never shuffled.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty text has zero tokens. Other columns pass through, but existing ``n_bytes`` and ``n_tokens``
    columns are overwritten.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    texts = docs.select(normalise_text().alias("text"))
    n_pieces = map_column(F.col("pre_token"), vocabulary.count_pieces, "long")
    pre_token_counts = materialize(
        map_rows(
            texts,
            partial(_count_pre_tokens, vocabulary),
            "pre_token string, times long",
        )
        .groupBy("pre_token")
        .agg(F.sum("times").alias("times"))
        .withColumn("pieces", n_pieces)
    )

    common = docs.sparkSession.sparkContext.broadcast(
        _get_common_pre_tokens(pre_token_counts, most_common)
    )
    row = F.struct("*").withField(
        "n_bytes", F.octet_length(normalise_text()).cast("long")
    )
    # Generated row ids are non-deterministic, so materialize them to get a stable join key.
    doc_counts = materialize(
        docs.select(
            row.dropFields("text").alias("row"),
            map_column(
                normalise_text(),
                partial(_count_tokens_per_text, vocabulary, common),
                _TOKEN_COUNTS_SCHEMA,
            ).alias("tally"),
        ).select("row", "tally.*", F.monotonically_increasing_id().alias("number"))
    )
    rare_totals = (
        doc_counts.select("number", F.inline("rare"))
        .join(pre_token_counts.select("pre_token", "pieces"), "pre_token")
        .groupBy("number")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_pieces"))
    )
    return unpack_row(
        doc_counts.join(rare_totals, "number", "left"),
        n_tokens=F.col("common_pieces") + F.zeroifnull("rare_pieces"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 512
) -> DataFrame:
    """Return byte and token counts per document, flagging those over the context ``limit``."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    token_counts = count_tokens(docs, tokenizer_file(DEFAULT_TOKENIZER))
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)
