"""Chat formatting: one training example per assistant turn, using only built-in Spark functions.

A turn is formatted as ``<role>user</role><turn>Hello</turn>`` followed by a newline. If a role or
text contains one of the four tags, it is escaped with a backslash after the ``<``. Tags that are
already escaped get one more backslash, so escaping is reversible. All other text is unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activitymart.llm.tables import read_corpus
from activitymart.llm.text import let, normalise_text
from activitymart.operators.joins import shuffle_partitions

_OPEN = "<role>"
_BETWEEN = "</role><turn>"
_CLOSE = "</turn>\n"
_TAG_SUFFIX = r"(\\*/?(?:role|turn)>)"


def escape(text: Column) -> Column:
    """Escape any chat template tags in the text."""
    return F.regexp_replace(text, f"<{_TAG_SUFFIX}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, rf"<\\{_TAG_SUFFIX}", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, _BETWEEN, 1), F.lit(len(_OPEN) + 1))
        text = F.substring_index(turn, _BETWEEN, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def _format_transcripts(turns: DataFrame, target_role: str) -> DataFrame:
    """Format each conversation once and record the offsets of its examples in ``targets``."""
    normalised = turns.select(
        "conv_id",
        "turn",
        normalise_text("role").alias("role"),
        normalise_text().alias("text"),
    )
    header = F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_BETWEEN))
    formatted = normalised.withColumn("body", escape(F.col("text"))).withColumn(
        "written", F.concat(header, "body", F.lit(_CLOSE))
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = formatted.withColumns(
        {
            "n_turns": F.count("*").over(cumulative_window),
            "end": F.sum(F.length("written")).over(cumulative_window),
            "is_last": F.lead("role").over(turn_window).isNull(),
        }
    )
    is_reply = F.col("role") == target_role
    loss_end = F.col("end") - len(_CLOSE)
    loss_start = loss_end - F.when(is_reply, F.length("body")).otherwise(0)
    target = F.struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["written"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_reply | F.col("is_last"), target))).alias(
            "targets"
        ),
    )


def _repartition_targets(transcripts: DataFrame, task_chars: int) -> DataFrame:
    """Split the targets of long conversations across tasks, as their output grows quadratically."""
    chunk_size = F.greatest(
        F.floor(task_chars / F.length("transcript")), F.lit(1)
    ).cast("int")
    is_long = F.size("targets") > chunk_size
    chunks = (
        transcripts.filter(is_long)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("targets"), chunk_size))
        )
        .select(
            "conv_id",
            "transcript",
            F.slice("targets", "first", chunk_size).alias("targets"),
        )
    )
    repartitioned = chunks.repartition(shuffle_partitions(transcripts))
    return transcripts.filter(~is_long).unionByName(repartitioned)


def expand_conversations(
    turns: DataFrame, target_role: str = "assistant", task_chars: int = 2**28
) -> DataFrame:
    """Build one example per reply, with all turns up to it as ``text`` and loss on that reply only.

    The loss mask covers the code points in ``[loss_start, loss_end)``. ``n_turns`` counts the turns
    in the example, and ``is_last`` marks the example containing the full conversation. If that one
    does not end with a reply, its mask is empty; filter out empty masks before training.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored. A conversation must fit in one row, because its
    last example contains all of it. A task writes at most about ``task_chars`` characters of a
    conversation's examples.
    """
    # Repartition before formatting so each text is shuffled once instead of three times.
    partitioned = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    transcripts = _repartition_targets(
        _format_transcripts(partitioned, target_role), task_chars
    )
    return transcripts.select("conv_id", "transcript", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", F.col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        "is_last",
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples and return digests and counts for validation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text covered by the loss masks, in order.
    ``formatted_chars`` is the total length of all examples.
    """

    def summarise_turns(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        )
        sha256 = F.sha2(F.array_join(lines, ""), 256)
        return F.struct(
            F.size(turns).cast("long").alias("n_turns"), sha256.alias("turns_sha256")
        )

    loss_text = F.expr("substr(text, int(loss_start) + 1, int(loss_end - loss_start))")
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", unescape(loss_text).alias("text")).alias("reply"),
        F.when(
            F.col("is_last"), let(parse_turns(F.col("text")), summarise_turns)
        ).alias("whole"),
        F.length("text").alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "whole.*",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training examples for every conversation."""
    return expand_conversations(read_corpus(spark, folder, "conversations"))
