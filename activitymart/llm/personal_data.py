"""Sanitise personal data: mask identifiers and the terms that could re-identify them.

Implements the C-sanitisation model (Sánchez and Batet, 2016), using the corpus itself as the
attacker's background knowledge. An entity c has information content IC(c) = -log p(c), of which a
term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)). Probabilities are relative document
frequencies.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.batches import map_column, map_rows
from activitymart.llm.identifiers import KINDS, Span, find_adjoining, find_identifiers
from activitymart.llm.tables import read_corpus
from activitymart.llm.text import digest, key_by_text_digest, normalise_text, unpack_row
from activitymart.operators.bloom import sparse_left_join, prefilter_by_keys
from activitymart.sources.scratch import materialize

_TERM = re.compile(r"[^\W_]+")
_STEM_CHARS = 3
_STRINGS = pa.list_(pa.string())
_ENTITY_DOC_SCHEMA = pa.schema(
    {"digest": pa.binary(), "entities": _STRINGS, "terms": _STRINGS}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
# Maximum number of keys to prefilter by. Caps the broadcast Bloom filter at about 16 MB of rows.
_MAX_FILTER_KEYS = 2**22


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities to protect and how much a term may disclose about them.

    A term is sanitised if it discloses at least ``1 / strictness`` of an entity's information
    content and co-occurs with it in at least ``min_texts`` distinct texts. A strictness of 1 selects
    only terms that never occur without the entity. ``protected`` lists lower-case words to treat as
    entities in addition to the detected identifiers.

    By default, terms are sanitised only in documents that mention the entity. Set ``everywhere`` to
    sanitise them in all documents, which suits entities that can be inferred without being
    mentioned, such as an illness.
    """

    strictness: float = 1.1
    min_texts: int = 2
    protected: frozenset[str] = frozenset()
    everywhere: bool = False


def _stem(term: str) -> str:
    """Generalise a term to a wildcard prefix. Short terms are returned unchanged."""
    return term if len(term) <= _STEM_CHARS else f"{term[:_STEM_CHARS]}*"


def _extract_terms(text: str) -> set[str]:
    """Return the distinct lower-cased terms in a text, together with their stems."""
    terms = set(map(str.lower, _TERM.findall(text)))
    return terms.union(map(_stem, terms))


def _find_entities(policy: SanitisationPolicy, text: str) -> list[Span]:
    matches = _TERM.finditer(text) if policy.protected else ()
    protected = (match for match in matches if match[0].lower() in policy.protected)
    return find_identifiers(text) + [
        Span("protected", *match.span()) for match in protected
    ]


def _extract_entity_docs(
    policy: SanitisationPolicy, rows: pa.RecordBatch
) -> pa.RecordBatch:
    entity_docs = []
    for key, text in zip(rows["digest"].to_pylist(), rows["text"].to_pylist()):
        if entities := {
            text[start:end].lower() for _, start, end in _find_entities(policy, text)
        }:
            entity_docs.append(
                {"digest": key, "entities": entities, "terms": _extract_terms(text)}
            )
    return pa.RecordBatch.from_pylist(entity_docs, _ENTITY_DOC_SCHEMA)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    return pa.array(map(_extract_terms, texts.to_pylist()), _STRINGS)


def _count_docs_per_term(rows: pa.RecordBatch) -> pa.RecordBatch:
    counts = Counter()
    for text in rows["text"].to_pylist():
        counts.update(_extract_terms(text))
    columns = [
        pa.array(list(counts), pa.string()),
        pa.array(list(counts.values()), pa.int64()),
    ]
    return pa.record_batch(columns, names=["term", "term_docs"])


def _prefilter_if_few_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Apply ``prefilter_by_keys``, unless there are too many keys for a small Bloom filter."""
    return (
        prefilter_by_keys(rows, keys_df)
        if keys_df.count() <= _MAX_FILTER_KEYS
        else rows
    )


def _find_entity_docs(keyed_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``digest``, ``entities``, ``terms`` and ``n_terms`` for documents with an entity."""
    schema = "digest binary, entities array<string>, terms array<string>"
    entity_docs = map_rows(keyed_df, partial(_extract_entity_docs, policy), schema)
    return materialize(entity_docs.withColumn("n_terms", F.size("terms")))


def _deduplicate_entity_docs(holders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``digest``, keeping the given columns and the row count as ``copies``."""
    first_values = (F.first(name).alias(name) for name in columns)
    return holders.groupBy("digest").agg(F.count("*").alias("copies"), *first_values)


def _build_entity_groups(holders: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per entity group and text ``digest``, for groups that meet ``min_texts``.

    Entities that occur in exactly the same texts have identical statistics and form one group,
    keyed by ``circle``, so a mirrored address list costs no more than a single address. When
    ``min_texts`` exceeds 1, the text with the most terms is flagged ``is_spared`` to exclude it from
    pair generation, and ``spared_docs`` holds its number of copies.
    """
    mentions = holders.select(
        "digest", "copies", "n_terms", F.explode("entities").alias("entity")
    )
    longest_text = F.max(F.struct("n_terms", "digest", "copies"))
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("entity_docs"),
        F.bit_xor(F.xxhash64("digest")).alias("circle"),
        F.when(F.lit(policy.min_texts > 1), longest_text).alias("spared"),
    )
    frequent_entities = materialize(
        entity_stats.filter(F.col("texts") >= policy.min_texts)
    )
    groups = mentions.join(frequent_entities, "entity").select(
        "digest",
        "circle",
        "entity_docs",
        F.zeroifnull("spared.copies").alias("spared_docs"),
        F.col("digest").eqNullSafe(F.col("spared.digest")).alias("is_spared"),
    )
    return materialize(groups.distinct())


def _get_group_members(circles: DataFrame, holders: DataFrame) -> DataFrame:
    """Return the distinct texts in any entity group, with their ``copies`` and ``terms``.

    Term lists are about as large as their texts, so non-members are prefiltered before the shuffle.
    """
    digests = circles.select("digest")
    candidates = _deduplicate_entity_docs(
        _prefilter_if_few_keys(holders, digests), "terms"
    )
    return materialize(candidates.join(digests.distinct(), "digest", "left_semi"))


def _member_frequencies(members: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return a lower bound on ``term_docs`` for terms in at least ``min_texts`` group members."""
    terms = members.select("copies", F.explode("terms").alias("term"))
    counts = terms.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("term_docs")
    )
    return materialize(counts.filter(F.col("texts") >= policy.min_texts).drop("texts"))


def _corpus_frequencies(
    texts: DataFrame, terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return corpus-wide ``term_docs`` for the ``terms`` found in at least ``min_texts`` documents.

    The prefilter is approximate and may be skipped, so the result can include other terms.
    """
    counts = _prefilter_if_few_keys(
        map_rows(texts, _count_docs_per_term, "term string, term_docs long"), terms
    )
    totals = counts.groupBy("term").agg(F.sum("term_docs").alias("term_docs"))
    return materialize(totals.filter(F.col("term_docs") >= policy.min_texts))


def _pairs(circles: DataFrame, holders: DataFrame) -> DataFrame:
    """Return one row per entity group, text and ``term``, skipping each group's excluded text."""
    return (
        circles.filter("not is_spared")
        .join(holders, "digest")
        .select(*circles.columns, "copies", F.explode("terms").alias("term"))
    )


def _discloses(
    policy: SanitisationPolicy, n_docs: int, texts: Column, joint_docs: Column
) -> Column:
    """Return whether a term discloses an entity group, given their co-occurrence counts."""
    information_content = F.log(n_docs / F.col("entity_docs"))
    pmi = information_content + F.log(joint_docs / F.col("term_docs"))
    meets_threshold = (information_content > 0) & (
        pmi >= information_content / policy.strictness
    )
    return (texts >= policy.min_texts) & meets_threshold


def _find_candidates_in_excluded_texts(
    candidates: DataFrame, circles: DataFrame, holders: DataFrame
) -> DataFrame:
    """Return candidates whose ``term`` occurs in their group's excluded text, with its ``digest``."""
    lookups = candidates.join(
        circles.filter("is_spared").select("circle", "digest"), "circle"
    )
    excluded_texts = holders.join(lookups.select("digest").distinct(), "digest")
    text_terms = excluded_texts.select("digest", F.explode("terms").alias("term"))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise
    # broadcast the terms.
    return materialize(
        lookups.join(text_terms.hint("merge"), ["digest", "term"], "left_semi")
    )


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``terms`` that disclose an entity, grouped by the ``digest`` of each affected text.

    A term that co-occurs with an entity in two texts must occur in one that is not the entity's
    longest. The longest text is therefore excluded from pair generation and only checked for the
    few candidate terms. This keeps the cost of an address directory linear rather than quadratic.

    Disclosure decreases as document frequency increases. Terms that are already too common among
    the group members are therefore pruned early, and only the remaining terms' counts are shuffled.
    """
    texts = docs.select(normalise_text().alias("text"))
    keyed_df = texts.withColumn("digest", digest(F.col("text")))
    entity_docs = _find_entity_docs(keyed_df, policy)
    groups = _build_entity_groups(
        materialize(_deduplicate_entity_docs(entity_docs, "entities", "n_terms")),
        policy,
    )
    members = _get_group_members(groups, entity_docs)
    pairs = _pairs(groups, members)
    cooccurrences = pairs.groupBy("circle", "entity_docs", "spared_docs", "term").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("joint_docs")
    )

    discloses = partial(_discloses, policy, docs.count())
    definitely_discloses = discloses(F.col("texts"), F.col("joint_docs"))
    may_disclose = discloses(
        F.col("texts") + 1, F.col("joint_docs") + F.col("spared_docs")
    )

    def prune_candidates(df: DataFrame, frequencies: DataFrame) -> DataFrame:
        return materialize(df.join(frequencies, "term").filter(may_disclose))

    initial_candidates = prune_candidates(
        materialize(cooccurrences), _member_frequencies(members, policy)
    )
    corpus_frequencies = _corpus_frequencies(
        texts, initial_candidates.select("term"), policy
    )
    candidates = prune_candidates(
        initial_candidates.drop("term_docs"), corpus_frequencies
    )
    confirmed = _find_candidates_in_excluded_texts(candidates, groups, members)
    join_keys = ["circle", "term"]
    disclosing_pairs = (
        candidates.filter(definitely_discloses)
        .select(join_keys)
        .union(confirmed.select(join_keys))
    )

    if policy.everywhere:
        terms = F.explode(
            map_column(F.col("text"), _extract_term_lists, "array<string>")
        ).alias("term")
        disclosing_terms = keyed_df.select("digest", terms).join(
            disclosing_pairs, "term", "left_semi"
        )
    else:
        matched_pairs = prefilter_by_keys(pairs, disclosing_pairs).join(
            disclosing_pairs, join_keys, "left_semi"
        )
        disclosing_terms = matched_pairs.select("digest", "term").union(
            confirmed.select("digest", "term")
        )
    return disclosing_terms.groupBy("digest").agg(F.collect_set("term").alias("terms"))


def _find_sensitive_spans(
    policy: SanitisationPolicy, text: str, disclosing_terms: set[str]
) -> list[Span]:
    spans = _find_entities(policy, text)
    spans += find_adjoining(text, spans)
    if not disclosing_terms:
        return spans
    masked_offsets = {
        offset for span in spans for offset in range(span.start, span.end)
    }
    term_spans = [
        Span(
            "removed" if _stem(match[0].lower()) in disclosing_terms else "generalised",
            *match.span(),
        )
        for match in _TERM.finditer(text)
        if match[0].lower() in disclosing_terms
        and masked_offsets.isdisjoint(range(*match.span()))
    ]
    return spans + sorted(term_spans)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            replacement = (
                _stem(text[start:end]) if kind == "generalised" else f"[{kind.upper()}]"
            )
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _sanitise_batch(policy: SanitisationPolicy, rows: pa.StructArray) -> pa.Array:
    results = []
    for text, terms in zip(*(column.to_pylist() for column in rows.flatten())):
        spans = _find_sensitive_spans(policy, text, set(terms or ()))
        results.append((_redact_spans(text, spans) if spans else None, spans))
    return pa.array(results, _RESULT_TYPE)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise each document's ``text`` and add the redacted ``spans`` of the original text.

    Entities are replaced with ``[EMAIL]``, ``[IP]`` and so on; overlapping entities share one
    placeholder. A term that discloses an entity in its document is generalised to its first three
    characters plus ``*``, or replaced with ``[REMOVED]`` if that prefix still discloses too much.
    Spans are ordered by kind, identifiers first, and then by start offset.

    By default, documents without entities are unchanged, including null and empty ones. Each input
    row produces one output row, and identical texts get identical results; duplicates do not count
    towards ``min_texts``. Other columns pass through, but an existing ``spans`` is overwritten.
    """
    joined_df = sparse_left_join(
        key_by_text_digest(docs),
        materialize(find_disclosing_terms(docs, policy)),
        ["digest"],
    )
    inputs = F.struct(normalise_text("row.text").alias("text"), "terms")
    result = map_column(inputs, partial(_sanitise_batch, policy), _RESULT_SCHEMA)
    return unpack_row(
        joined_df.select("row", result.alias("result")),
        text=F.coalesce("result.text", "row.text"),
        spans=F.col("result.spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts, identifier span hash and sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read_corpus(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
