"""Test skew-aware operators against brute-force results, with a hot key on a third of the rows."""

import re
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from activitymart.operators import bloom
from activitymart.operators.concurrency import run_concurrently
from activitymart.operators.copies import replicate_rows, deduplicate_by_key
from activitymart.operators.incremental import append_rows, load_new_rows
from activitymart.operators.itemsets import find_frequent_itemsets
from activitymart.operators.joins import find_hot_keys, lookup_join
from activitymart.operators.ordered import scan_in_order
from activitymart.operators.overlap import find_top_neighbors
from activitymart.sources.parquet_table import ParquetTable
from activitymart.sources.scratch import (
    IterationTable,
    materialize,
    materialized,
    scratch_folder,
)
from tests.support import assert_rows, executed_plan, collect_sorted_rows


def keys(spark, start: int, end: int):
    return materialize(
        spark.range(start, end, numPartitions=2).selectExpr("md5(string(id)) key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, as_if_large, how):
    key_expr = "case id % 3 when 0 then 7 when 1 then id end as key"
    df = spark.range(600).selectExpr(key_expr, "id % 5 as value")
    lookup_df = spark.range(0, 600, 7).selectExpr(
        "nullif(id, 0) as key", "-id as found"
    )
    assert len(find_hot_keys(df, ["key"])) == 2
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_scan_in_order_matches_window_functions(spark, as_if_large):
    df = spark.range(-150, 150).selectExpr(
        "if(id % 3 = 0, 0, id % 40) as key",
        "id as time",
        "if(id % 7 < 3, id, null) as value",
    )
    window = Window.partitionBy("key").orderBy("time")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding)),
        F.last("value", ignorenulls=True).over(preceding),
        F.first("value", ignorenulls=True).over(following),
    )
    assert len(find_hot_keys(df, ["key"])) == 1
    column_mappings = ({name: "value"} for name in ("total", "before", "after"))
    actual_df = scan_in_order(
        df, ["key"], ["time"], F.floor(df.time / 8), *column_mappings
    )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("by_similarity", [False, True])
@pytest.mark.parametrize("hub_size, busy_groups", [(3, 0), (12, 35), (1000, 0)])
def test_top_neighbors_match_all_pairs_comparison(
    spark, by_similarity, hub_size, busy_groups
):
    rng = Random(hub_size)
    sizes = [90, 80, 70, 60, 50, 40, 30, *(rng.randint(1, 6) for _ in range(80))]
    sizes += [15] * busy_groups
    memberships = [
        (item, n)
        for n, size in enumerate(sizes)
        for item in rng.sample(range(90), size)
    ]
    memberships += product(range(100, 100 + busy_groups), [0, 5, 6])
    groups_by_item = defaultdict(set)
    for item, group in memberships:
        groups_by_item[item].add(group)

    expected = []
    for item, groups in groups_by_item.items():
        scored = [
            (
                -len(groups & other_groups)
                / (len(groups | other_groups) if by_similarity else 1),
                neighbor,
            )
            for neighbor, other_groups in groups_by_item.items()
            if neighbor != item and len(groups & other_groups) >= 2
        ]
        for rank, (_, neighbor) in enumerate(sorted(scored)[:4], start=1):
            expected.append(
                (item, rank, neighbor, len(groups & groups_by_item[neighbor]))
            )

    df = spark.createDataFrame(memberships, "item long, group long")
    actual_df = find_top_neighbors(
        df, 4, by_similarity=by_similarity, hub_size=hub_size
    )
    assert_rows(actual_df.select("item", "place", "partner", "shared"), expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(0)
    baskets = [rng.sample("abcdefghij", rng.randint(0, 5)) for _ in range(60)]
    baskets += [list("klmnopqrstuv")] * 3
    support_counts = Counter()
    for basket, size in product(baskets, (2, 3, 4)):
        support_counts.update(combinations(sorted(basket), size))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_itemsets(
        spark.createDataFrame(basket_items, "basket int, item string"), 3, 4
    )
    assert_rows(actual_df, [entry for entry in support_counts.items() if entry[1] >= 3])


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    target_keys_df = keys(spark, 19_000, 21_000)
    candidate_keys = set(
        collect_sorted_rows(bloom.try_prefilter(keys(spark, 0, 20_000), target_keys_df))
    )
    assert len(candidate_keys & set(collect_sorted_rows(target_keys_df))) == 1000
    assert len(candidate_keys) < 1000 + 0.02 * 19_000


@pytest.mark.parametrize("filter_words", [2**23, 4])
def test_sparse_left_join_matches_plain_left_join(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "_MAX_BROADCAST_WORDS", filter_words)
    left_df = spark.range(3000).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id end as key", "id"
    )
    right_df = materialize(
        spark.range(0, 3000, 7).selectExpr("id as key", "-id as found")
    )
    assert_rows(
        bloom.sparse_left_join(left_df, right_df, ["key"]),
        collect_sorted_rows(left_df.join(right_df, "key", "left")),
    )


def test_deduplicate_by_key_shuffles_only_duplicate_keys(spark, as_if_large):
    df = spark.range(5000).selectExpr("if(id % 100 = 0, 1, id) as key")
    deduped_df = deduplicate_by_key(
        materialize(df.withColumn("payload", F.md5(F.hex("key")))), "key"
    )
    assert sorted(key for key, _ in deduped_df.collect()) == [
        key for key in range(5000) if key % 100
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", executed_plan(deduped_df)
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 100


def test_replicate_rows_spreads_large_counts_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("a", 1000), ("b", 1), ("c", 0)], "key string, copy long"
    )
    replicated_df = replicate_rows(counts_df, "copy", chunk=30)
    assert_rows(replicated_df, [*(("a", i) for i in range(1000)), ("b", 0)])
    assert (
        max(
            size
            for _, size in replicated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 200
    )


def test_oversized_bloom_filter_is_not_broadcast(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(bloom, "_MAX_BROADCAST_WORDS", 4)
    df = keys(spark, 0, 20_000)
    assert bloom.try_prefilter(df, keys(spark, 0, 50)) is not None
    assert bloom.try_prefilter(df, keys(spark, 0, 200)) is None


def test_small_batch_loads_only_new_keys_into_large_table(spark, as_if_large, tmp_path):
    existing_df = keys(spark, 0, 20_000)
    batch_df = keys(spark, 19_900, 20_100)
    table = ParquetTable(spark, str(tmp_path), existing_df.schema)
    append_rows(existing_df, table)
    assert bloom.try_prefilter(table.read(), batch_df) is not None
    load_new_rows(batch_df, table, ["key"], "small")
    assert_rows(
        table.read_batch("small"), collect_sorted_rows(keys(spark, 20_000, 20_100))
    )


def test_scratch_tables_are_stored_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch_folder(spark, "example")).is_relative_to(checkpoint_dir)
    with materialized(spark.range(3, numPartitions=1)) as df:
        (data_file,) = (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
        assert data_file.is_relative_to(checkpoint_dir) and data_file.exists()
    assert not data_file.exists() and checkpoint_dir.exists()


def test_iteration_table_keeps_only_latest_version(spark):
    table, df, data_files = IterationTable(), spark.range(1, numPartitions=1), []
    for _ in range(3):
        df, _ = table.replace(df.selectExpr("id + 1 as id"))
        data_files += (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
    assert [path.exists() for path in data_files] == [False, False, True]
    assert_rows(df, [(3,)])


def test_iteration_step_cleans_up_intermediate_tables(spark):
    dfs = [materialize(spark.range(1, numPartitions=1))]

    def run_step():
        dfs.append(materialize(dfs[0]))
        return dfs[1]

    dfs.append(IterationTable().replace_by(run_step))
    data_files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    assert [path.exists() for path in data_files] == [True, False, True]


def test_run_concurrently_raises_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
