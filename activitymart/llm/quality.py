"""Threshold-based document quality rules, compiled into one projection of built-in functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitymart.llm.tables import read_corpus
from activitymart.llm.text import WORD, let, normalise_text

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"\A\s*[-*•‣◦·]\s"
_ELLIPSIS_LINE = r"(?s)\A(?>.*\S)(?<=\.\.\.|…)"
_WINDOW_WORDS = 8

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on or that the this to was with",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au dans de des du en est et il la le les ne par pas pour que qui sur un une à",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a measure. A document passes if the measure is in range or undefined."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


# Base rules always apply, regardless of which other rules are configured.
BASE_RULES = (Rule("n_words", at_least=20), Rule("repeat_word_ratio", at_most=0.3))
DEFAULT_RULES = (
    Rule("mean_word_length", at_least=2, at_most=15),
    Rule("symbol_ratio", at_most=0.25),
    Rule("stop_word_ratio", at_least=0.04),
    Rule("stutter_ratio", at_most=0.3),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.5),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Ratios available to rules, mapped to their (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent, and coverage is computed from their start positions.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous, following = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].eqNullSafe(previous) | entry["window"].eqNullSafe(
                following
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, n_words: acc + n_words)

    entries = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    return let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)


def _word_windows(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Build sliding eight-word windows by combining words into 2-grams, 4-grams, then 8-grams."""

    def double_ngrams(ngrams: Column, width: int) -> Column:
        right_ngrams = F.slice(ngrams, width + 1, F.size(ngrams))
        return F.transform(right_ngrams, lambda right, i: combine(ngrams[i], right))

    bigrams = double_ngrams(words, 1)
    return let(
        let(bigrams, lambda ngrams: double_ngrams(ngrams, 2)),
        lambda ngrams: double_ngrams(ngrams, 4),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words in repeated windows.

    A cheap hash check rules out most texts, so only the rest need an exact string comparison.
    """
    n_distinct_hashes = F.size(F.array_distinct(_word_windows(words, F.xxhash64)))
    may_repeat = n_distinct_hashes < F.size(words) - _WINDOW_WORDS + 1
    text_windows = _word_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.when(may_repeat, _count_words_in_repeated_windows(text_windows)).otherwise(
        0
    )


def _compute_counts(
    text: Column, language: Column, stop_words: Mapping[str, str]
) -> Column:
    all_stop_words = " ".join(stop_words.values()).split()
    stop_word_variants = sorted({*all_stop_words, *map(str.capitalize, all_stop_words)})

    def build_counts(words: Column, lines: Column) -> Column:
        n_stop_words = F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_repeat_words": _count_repeat_words(words),
            "n_stop_words": F.when(language.isin(*stop_words), n_stop_words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _find_violated_rules(rules: Sequence[Rule], counts: Column) -> Column:
    """Return an array with the measure name of each violated rule."""
    violations = []
    for rule in rules:
        if rule.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[rule.measure]))
        elif rule.measure in COUNTS:
            value = counts[rule.measure]
        else:
            raise ValueError(
                f"Unknown measure {rule.measure}; choose from {[*COUNTS, *RATIOS]}."
            )
        violations.append(
            F.when(~value.between(rule.at_least, rule.at_most), rule.measure)
        )
    return F.array_compact(F.array(*violations).cast("array<string>"))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` columns, ``base_failed``, ``kept`` and ``broken_rules`` to each document.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts the words in eight-word windows that occur more
    than once. ``stutter_ratio`` is the fraction of words equal to the previous word. ``kept`` is true
    if a document passes both ``BASE_RULES`` and ``rules``. The stop word check only applies if the
    document's ``lang`` has a stop word list. Words from all lists count, so it tolerates a
    mislabelled language.

    Rows are evaluated independently, regardless of length or duplicates, and without a shuffle.
    Null text is treated as empty and fails. Other columns pass through, unless an output column of
    the same name overwrites them.
    """

    def add_quality_fields(counts: Column) -> Column:
        violations = _find_violated_rules([*BASE_RULES, *rules], counts)
        row = F.col("row")
        for name in COUNTS:
            row = row.withField(name, counts[name])
        return (
            row.withField(
                "base_failed", F.size(_find_violated_rules(BASE_RULES, counts)) > 0
            )
            .withField("kept", F.size(violations) == 0)
            .withField("broken_rules", violations)
        )

    language = (
        F.col("row.lang") if "lang" in docs.columns else F.lit(None).cast("string")
    )
    counts = let(
        normalise_text("row.text"),
        lambda text: _compute_counts(text, language, stop_words),
    )
    # Use a generator (inline) so that downstream filters do not recompute the quality fields.
    rows = docs.select(F.struct("*").alias("row"))
    return rows.select(F.inline(F.transform(F.array(counts), add_quality_fields)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts, pass/fail flags and violated rules."""
    quality_df = assess_quality(
        read_corpus(spark, folder).select("doc_id", "text", "lang")
    )
    return quality_df.drop("text", "lang")
