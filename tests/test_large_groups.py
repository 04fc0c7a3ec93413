"""Tests comparing operators that distribute large groups across tasks with simple reference implementations."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.frames import row_multiset, create_df
from tillhouse.operators.components import connected_components
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.ranking import running_totals


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    records = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), step, rng.randint(-5, 9))
        for step in range(300)
    ]
    expected = Counter()
    for group in ("hot", "cold", None):
        group_records = [record for record in reversed(records) if record[0] == group]
        cumulative_sums = list(accumulate(amount for _, _, amount in group_records))
        expected.update(
            (*row, running_total, cumulative_sums[-1])
            for row, running_total in zip(group_records, cumulative_sums, strict=True)
        )

    df = create_df(spark, "name string, step int, amount int", *records)
    assert (
        row_multiset(
            running_totals(df, ["name"], [F.desc("step")], {"so_far": F.col("amount")})
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(2)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (500, 500),
        (None, 1),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]

    component_by_node = {}
    for edge in (edge for edge in edges if None not in edge):
        merged_component = set(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged_component, merged_component)
    expected = Counter(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )

    assert (
        row_multiset(connected_components(create_df(spark, "a int, b int", *edges)))
        == expected
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 128), (3, 4), (1, 4), (2, 1)]
)
def test_pair_counts_are_independent_of_tile_size(spark, min_baskets, tile_size):
    rng = Random(3)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in (30, 22, 22, 15, 9, *[1, 2, 3, 4] * 10)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = Counter(
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert (
        row_multiset(
            frequent_pairs(
                create_df(spark, "basket int, item int", *basket_items * 2),
                min_baskets,
                tile_size,
            )
        )
        == expected
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("0 AS basket", "int(id) AS item")
    small_baskets_df = create_df(
        spark, "basket int, item int", (1, 5), (1, 6), (2, 5), (2, 6), (2, 7)
    )
    assert row_multiset(frequent_pairs(large_basket_df.union(small_baskets_df), 3)) == {
        (5, 6, 3, 3, 3, 1.0): 1
    }
