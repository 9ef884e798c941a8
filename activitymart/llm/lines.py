"""Boilerplate removal: drop lines that appear on many distinct sites."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.tables import read_corpus
from activitymart.llm.text import (
    WHITESPACE,
    digest,
    key_by_text_digest,
    let,
    normalise_text,
    unpack_row,
)
from activitymart.operators.bloom import sparse_left_join
from activitymart.sources.scratch import materialize

# 4,096 HyperLogLog registers give a 1.6% standard error, so the margin is twelve standard errors.
_SKETCH_BITS = 12
_MARGIN = 0.2


def _line_rows(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the hash and ``position`` of every non-blank line, with its document and site."""
    texts = docs.select(
        "doc_id",
        F.col(site_col).cast("string").alias("site"),
        normalise_text().alias("text"),
    ).withColumn("digest", digest(F.col("text")))
    exploded = F.posexplode(F.split("text", "\n")).alias("position", "line")
    trimmed = F.btrim("line", F.lit(WHITESPACE))
    lines = texts.select("doc_id", "site", "digest", exploded).filter(trimmed != "")
    return lines.withColumn("line", digest(trimmed))


def find_common_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` that appears on at least ``min_sites`` distinct sites.

    ``lines`` should already be materialized. HyperLogLog sketches of the sites are merged map-side,
    so a line that appears on every page costs one small row per task. Exact distinct counts are
    computed only for lines whose estimate is near the threshold.
    """
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("site"), F.xxhash64("site")), _SKETCH_BITS
    )
    estimates = lines.groupBy("line").agg(F.hll_sketch_estimate(sketch).alias("sites"))
    margin = max(1, _MARGIN * min_sites)
    candidates = materialize(estimates.filter(F.col("sites") >= min_sites - margin))
    is_above_margin = F.col("sites") >= min_sites + margin
    confirmed = (
        lines.join(candidates.filter(~is_above_margin), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(confirmed).select("line")


def _drop_lines_at(positions: Column, lines: Column) -> Column:
    keep_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(F.transform(keep_positions, lambda pos: lines[pos]), "\n")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    spare_first: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from each document.

    Lines are split on ``\\n`` and trimmed for comparison. Blank lines are kept, as are lines on
    fewer sites, however often they repeat. With ``spare_first``, a line is also kept in the text
    with the smallest ``doc_id`` that contains it, so that a widely syndicated article is not
    removed from the corpus entirely.

    Returns one row per input row, with ``n_lines`` and ``n_removed_lines`` added or replaced.
    Identical texts get the same result. Null sites do not count towards the threshold, but their
    documents are still cleaned. Null text stays null and, like empty text, has zero lines. A text
    may be empty after cleaning.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to be boilerplate.")
    lines = materialize(_line_rows(docs, site_col))
    to_drop = lines.join(
        materialize(find_common_lines(lines, min_sites)), "line", "left_semi"
    )
    if spare_first:
        to_drop = materialize(to_drop)
        first_digest = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))["digest"]
        first_occurrences = materialize(
            to_drop.groupBy("line").agg(first_digest.alias("first"))
        )
        to_drop = to_drop.join(first_occurrences, "line").filter("digest <> first")
    removals = materialize(
        to_drop.groupBy("digest").agg(F.collect_set("position").alias("gone"))
    )

    text = normalise_text("row.text")
    drop_positions = F.col("gone")
    cleaned = let(
        F.split(text, "\n"), lambda all_lines: _drop_lines_at(drop_positions, all_lines)
    )
    n_lines = F.when(text == "", 0).otherwise(F.regexp_count(text, F.lit("\n")) + 1)
    return unpack_row(
        sparse_left_join(key_by_text_digest(docs), removals, ["digest"]),
        text=F.when(drop_positions.isNull(), F.col("row.text")).otherwise(cleaned),
        n_lines=n_lines.cast("long"),
        n_removed_lines=F.zeroifnull(F.array_size(drop_positions)).cast("long"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove cross-site boilerplate from every document and count the removed lines."""
    docs = read_corpus(spark, folder).select("doc_id", "text", "source")
    return remove_boilerplate(docs).drop("source")
