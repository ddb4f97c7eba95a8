"""Test operators that shuffle by key for correctness against brute force and for skew handling."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_frame, collect_rows
from tidymill.operators import components, dedup, joins, merge, sequence
from tidymill.operators.spelling import cluster_spellings
from tidymill.session import session_settings


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def collect_components(node_labels) -> set[frozenset]:
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_dedup_ignores_case_and_accents_but_not_spaces(spark):
    names = ["Café", "cafe", "CAFE", "cafe", "cafe ", None, None, ""]
    df = make_frame(spark, "name string, n double", zip(names, [0.0, -0.0] * 4))
    for input_df in (df, df.repartition(5)):
        assert_same_rows(
            dedup.dedup_rows(input_df).drop("n"), zip(["CAFE", "cafe ", None, ""])
        )
        expected_duplicates = [("Café", 2), ("cafe", 3), ("cafe", 4), (None, 2)]
        assert_same_rows(dedup.list_duplicates(input_df).drop("n"), expected_duplicates)


def test_number_duplicates_supports_column_subset(spark):
    df = make_frame(
        spark, "name string, n int", [("a", 2), ("A", 3), ("A", 1), ("b", 1)]
    )
    expected = [("A", 1, 1), ("A", 3, 2), ("a", 2, 3), ("b", 1, 1)]
    assert_same_rows(dedup.number_duplicates(df, ["name"]), expected)


def test_number_duplicates_avoids_skew_on_hot_key(spark, as_if_large):
    name_col = F.when(F.col("id") % 2 == 0, "hot").otherwise("HOT").alias("name")
    numbered_df = dedup.number_duplicates(spark.range(400_000).select(name_col))
    ranges_df = numbered_df.groupBy("name").agg(
        F.min("row_num"), F.max("row_num"), F.count_distinct("row_num")
    )
    assert_same_rows(
        ranges_df, [("HOT", 1, 200_000, 200_000), ("hot", 200_001, 400_000, 200_000)]
    )
    assert largest_task_share(numbered_df) < 0.25


def test_number_duplicates_avoids_skew_with_many_case_variants(spark, as_if_large):
    letters = [
        F.when(F.getbit("id", F.lit(bit)) == 1, "a").otherwise("A") for bit in range(15)
    ]
    variants_df = spark.range(2**15).select(F.concat(*reversed(letters)).alias("name"))
    numbered_df = dedup.number_duplicates(variants_df.union(variants_df))
    variant_index = F.conv(F.translate("name", "Aa", "01"), 2, 10).cast("bigint")
    offsets_df = numbered_df.groupBy(F.col("row_num") - 2 * variant_index).count()
    assert_same_rows(offsets_df, [(1, 2**15), (2, 2**15)])
    assert largest_task_share(numbered_df) < 0.5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how):
    join_key = (
        F.when(F.col("id") % 3 == 0, 7)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .alias("key")
    )
    df = spark.range(3000, numPartitions=12).select("id", join_key)
    lookup_df = make_frame(
        spark, "key bigint, value int", [(7, 1), (None, 2), (10, 3), (-1, 4)]
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = df.join(
        renamed_df, F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    assert_same_rows(joins.lookup_join(df, lookup_df, ["key"], how), expected_df)


def test_lookup_join_avoids_skew_on_hot_key(spark, as_if_large):
    join_key = F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(40_000, numPartitions=32).select(join_key)
    lookup_df = spark.range(-1, 50).toDF("key")
    assert largest_task_share(joins.lookup_join(df, lookup_df, ["key"])) < 0.35


def test_lookup_join_avoids_skew_on_hot_key_in_single_partition(spark, as_if_large):
    first_half_df = spark.range(40_000, numPartitions=2).filter("id < 20000")
    df = first_half_df.selectExpr("id", "id div 30000 AS key")
    lookup_df = spark.range(50).toDF("key")
    assert largest_task_share(joins.lookup_join(df, lookup_df, ["key"])) < 0.35


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        joins.lookup_join(spark.range(1), make_frame(spark, "id int", [(0,)]), ["id"])


def test_join_parent_does_not_match_null_keys(spark):
    child_df = make_frame(spark, "id int", [(1,), (2,), (None,)])
    parent_df = make_frame(spark, "id int, name string", [(1, "one"), (None, "nobody")])
    assert collect_rows(joins.join_parent(child_df, parent_df, "id")) == [(1, "one")]


def test_upsert_replaces_all_rows_for_matching_keys(spark):
    schema, keys = "key string, side string", ["key"]
    target_df = make_frame(
        spark, schema, [(key, "old") for key in ("a", "a", "b", None)]
    )
    batch_df = make_frame(
        spark, schema, [(key, "new") for key in ("a", "c", "c", None)]
    )
    merged_df = merge.upsert(target_df, batch_df, keys)
    assert_same_rows(merged_df, [("b", "old"), *collect_rows(batch_df)])
    assert_same_rows(merge.upsert(merged_df, batch_df, keys), merged_df)
    assert_same_rows(
        merge.rows_to_update(batch_df, target_df, keys), [("a", "new"), (None, "new")]
    )
    assert_same_rows(
        merge.rows_to_insert(batch_df, target_df, keys), [("c", "new")] * 2
    )
    assert_same_rows(merge.intersect_keys(target_df, batch_df, keys), [("a",), (None,)])
    assert collect_rows(merge.compute_upsert_counts(target_df, batch_df, keys)) == [
        (4, 4, 2, 2, 1, 5)
    ]


def test_upsert_in_order_matches_sequential_upserts(spark):
    rng = random.Random(3)
    schema = "key int, version int"
    rows = [(rng.choice([None, *range(40)]), rng.randrange(5)) for _ in range(120)]
    expected = []
    for version in range(5):
        batch = [row for row in rows if row[1] == version]
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
    df = make_frame(spark, schema, rows)
    target_df = df.filter("version = 0")
    batches_df = df.filter("version > 0")
    assert_same_rows(
        merge.upsert_in_order(target_df, batches_df, ["key"], "version"), expected
    )


def test_batch_date_range_is_null_when_all_dates_are_null(spark):
    def get_date_ranges(days):
        batch_df = make_frame(spark, "day date", zip(days))
        return {
            row.export_date
            for row in merge.add_batch_metadata(
                batch_df, "day", datetime.now()
            ).collect()
        }

    assert get_date_ranges([date(2024, 12, 31), None, date(2024, 1, 1)]) == {
        "2024-01-01 to 2024-12-31"
    }
    assert get_date_ranges([None]) == {None}


@pytest.mark.parametrize(
    "spread", [2**12, 2**20, 2**44, 2**63], ids=lambda n: f"{n.bit_length()}-bit"
)
def test_blockwise_lag_and_previous_non_null_match_single_window(spark, spread):
    rng = random.Random(spread)
    positions = {rng.randrange(-spread, spread) for _ in range(600)}
    rows = [
        (rng.choice([None, 1, 2]), pos, rng.choice([None] * 20 + [pos]))
        for pos in positions
    ]
    df = make_frame(spark, "key int, at bigint, value bigint", rows)
    window = Window.partitionBy("key").orderBy("at")
    previous_non_null = F.last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    args = (df, ["key"], "at", F.col("value"), "found")
    assert_same_rows(
        sequence.with_previous_non_null(*args), df.select("*", previous_non_null)
    )
    assert_same_rows(
        sequence.with_lag(*args), df.select("*", F.lag("value").over(window))
    )


def test_forward_fill_avoids_skew_on_single_large_file(spark, as_if_large):
    heading = F.when(F.col("id") == 0, "only heading").alias("label")
    lines_df = spark.range(0, 2**23, 64).select("id", F.lit(1).alias("file"), heading)
    filled_df = sequence.forward_fill(lines_df, ["file"], "id", "label").filter(
        "label_filled"
    )
    assert filled_df.count() == 2**17 - 1
    assert largest_task_share(filled_df) < 0.25


GRAPHS = {
    "long chain": [(node, node + 1) for node in range(1500)],
    "hub": [(0, node) for node in range(1, 800)] + [(900, 901), (902, 902)],
    "sparse": [tuple(random.Random(seed).sample(range(900), 2)) for seed in range(500)],
    "empty": [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force_with_distributed_edges(
    spark, as_if_large, monkeypatch, shape
):
    monkeypatch.setattr(components, "CHUNK_BATCHES", 2)
    edges = GRAPHS[shape]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        node_labels = collect_rows(
            components.connected_components(make_frame(spark, "a int, b int", edges))
        )
    nodes = {node for edge in edges for node in edge}
    assert len(node_labels) == len(nodes)
    assert collect_components(node_labels) == brute_force_components(nodes, edges)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_cluster_spellings_matches_pairwise_comparison(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("ab星🎉", k=rng.randrange(5, 9))) for _ in range(700)]
    names += ["x" * 400 + suffix for suffix in ("", "y", "yy", "zzzz")] + names[:100]
    names += ["w" * length for length in (62, 63, 64, 65, 67)]
    name_counts = Counter(names)
    eligible_names = [name for name in name_counts if len(name) >= 6]
    edges = [
        pair for pair in combinations(eligible_names, 2) if is_one_edit_apart(*pair)
    ]
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda n: (-name_counts[n], n)),
            len(cluster),
        )
        for cluster in brute_force_components(name_counts, edges)
        for name in cluster
    ]
    raw_names = [f" {name.upper().replace('A', 'Á')}\t" for name in names] + [None, " "]
    assert len(edges) > 100
    assert_same_rows(
        cluster_spellings(make_frame(spark, "firm string", zip(raw_names)), "firm"),
        expected,
    )
