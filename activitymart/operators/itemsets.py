"""Level-wise frequent itemset mining (Apriori) with a maximum itemset size.

MLlib's FP-growth has no size limit: three baskets with the same fifty items would make it
enumerate 2^50 itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitymart.operators.joins import lookup_join, union_all
from activitymart.sources.scratch import materialize


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing a row for each later item in its basket."""
    return itemsets.selectExpr("*", "posexplode(later) as (position, item)").selectExpr(
        "array_append(items, item) as items",
        "slice(later, position + 2, size(later)) as later",
        "baskets",
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return itemsets of size 2 to ``max_size`` that occur in at least ``min_support`` baskets.

    ``basket_items`` has one row per ``basket`` and ``item``. The result has the sorted ``items``
    and their support count, ``baskets``. Infrequent items are pruned first, so basket length is
    bounded by the support threshold, and identical baskets are processed once. An itemset is
    extended only if it is frequent, and counted only if it is also frequent without its first item.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
        .select("item")
    )
    baskets = materialize(
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("later"))
        .filter("size(later) > 1")
        .groupBy("later")
        .agg(F.count("*").alias("baskets"))
    )

    levels = []
    prefixes = _extend_itemsets(baskets.withColumn("items", F.slice("later", 1, 0)))
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(prefixes)
        if levels:
            frequent_tails = levels[-1].select(F.col("items").alias("tail"))
            with_tail = candidates.withColumn("tail", F.slice("items", 2, size - 1))
            candidates = lookup_join(with_tail, frequent_tails, ["tail"], "left_semi")
        support_counts = candidates.groupBy("items").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_support))
        )
        prefixes = lookup_join(
            candidates, levels[-1].select("items"), ["items"], "left_semi"
        )
    return union_all(levels)
