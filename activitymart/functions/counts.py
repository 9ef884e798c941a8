"""Counts of reactions, array elements and overall engagement."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from activitymart.schema import REACTION_COLUMNS, REACTION_KINDS


def list_length(items: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.zeroifnull(F.array_size(items))


def reaction_count(reactions: Column | str, kind: str) -> Column:
    """Return the count for ``kind`` from a reactions map, or null if the key is missing."""
    return F.try_element_at(reactions, F.lit(kind)).cast("long")


def total_exported_reactions(reactions: Column | str) -> Column:
    """Sum a reactions map over the kinds tracked in the fact table."""
    return reduce(
        add, (F.zeroifnull(reaction_count(reactions, kind)) for kind in REACTION_KINDS)
    )


def fact_reactions() -> Column:
    """Sum a fact row's reaction counts."""
    return F.expr(" + ".join(REACTION_COLUMNS))


def fact_engagement() -> Column:
    """Sum a fact row's reactions, shares and comments."""
    return fact_reactions() + F.col("no_post_shares") + F.col("comments_count")
