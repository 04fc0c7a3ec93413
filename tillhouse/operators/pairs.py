"""Exact co-occurrence counts of item pairs for market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.union import union_all
from tillhouse.scratch import Workspace, cut_lineage

TILE_SIZE = 128

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    line_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find all item pairs that co-occur in at least ``min_baskets`` baskets, given ``basket`` and ``item`` columns.

    Returns ``item_a`` < ``item_b``, ``baskets_both``, ``baskets_a``, ``baskets_b`` and ``lift``.

    Baskets of up to ``tile_size`` items produce a bounded number of pairs, which are counted in the task that
    generates them. Larger baskets are also counted exactly, but are never collected or expanded as a whole: see
    ``_count_with_large_baskets``. ``tile_size`` affects only how the work is partitioned, not the result.
    """
    with Workspace(line_items.sparkSession) as workspace:
        return cut_lineage(
            _frequent_pairs(line_items, min_baskets, tile_size, workspace)
        )


def _frequent_pairs(
    line_items: DataFrame, min_baskets: int, tile_size: int, workspace: Workspace
) -> DataFrame:
    basket_items = workspace.keep(line_items.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    basket_count, large_count = basket_sizes.agg(
        F.count("*"), F.count_if(F.col("size") > tile_size)
    ).first()
    support = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    support = workspace.keep(support.filter(F.col("baskets") >= min_baskets))

    if large_count:
        large_sizes = workspace.keep(basket_sizes.filter(F.col("size") > tile_size))
        frequent_items = lookup(
            basket_items, {"item": support, "basket": large_sizes}
        ).filter("baskets IS NOT NULL")
        small_basket_pairs = _pairs_in_small_baskets(
            frequent_items.filter("size IS NULL")
        )
        large_baskets = workspace.keep(
            frequent_items.filter("size IS NOT NULL").drop("baskets")
        )
        pair_counts = _count_with_large_baskets(
            small_basket_pairs, large_baskets, min_baskets, tile_size, workspace
        )
    else:
        pair_counts = _count_pairs(
            _pairs_in_small_baskets(lookup(basket_items, {"item": support}, "semi"))
        )

    support_tables = {
        f"item_{side}": support.toDF(f"item_{side}", f"baskets_{side}")
        for side in ("a", "b")
    }
    pairs = lookup(
        workspace.keep(pair_counts.filter(F.col("baskets_both") >= min_baskets)),
        support_tables,
    )
    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets_both").cast("double") * basket_count / support_product
    return pairs.select(
        *_PAIR_COLUMNS, "baskets_both", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets_both"))


def _pairs_in_small_baskets(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (position, item_a)")
        .selectExpr(
            "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
        )
    )


def _count_with_large_baskets(
    small_basket_pairs: DataFrame,
    large_baskets: DataFrame,
    min_baskets: int,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Count pairs by prefix filtering (Chaudhuri et al., ICDE 2006).

    Each item's ``min_baskets - 1`` largest baskets are excluded from candidate generation. A frequent pair must still
    co-occur in some other basket, so the excluded baskets only need to be probed for the candidate pairs.
    """
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked_df = large_baskets.withColumn("rank", F.row_number().over(largest_first))
    excluded_df = workspace.keep(
        ranked_df.filter(F.col("rank") < min_baskets).select("basket", "item")
    )
    prefix_df = large_baskets.join(excluded_df, ["basket", "item"], "anti")
    candidates = workspace.keep(
        _count_pairs(
            small_basket_pairs.unionByName(_pairs_by_tile(prefix_df, tile_size))
        )
    )

    def probe_excluded(item_column: str, other_column: str) -> DataFrame:
        probes = lookup(
            candidates.select(*_PAIR_COLUMNS),
            {item_column: excluded_df.withColumnRenamed("item", item_column)},
            "inner",
        )
        return probes.join(
            large_baskets.withColumnRenamed("item", other_column),
            ["basket", other_column],
            "semi",
        )

    matches = union_all(
        [probe_excluded("item_a", "item_b"), probe_excluded("item_b", "item_a")]
    ).distinct()
    return (
        candidates.unionByName(_count_pairs(matches))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets_both").alias("baskets_both"))
    )


def _pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs with a tiled self-join, limiting each join key to roughly ``tile_size`` items per side."""
    tile_count = F.ceil(F.col("size") / tile_size)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return basket_items.repartition("basket", "item").select(
            "basket",
            F.col("item").alias(f"item_{side}"),
            F.pmod(F.xxhash64("item"), tile_count).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), tile_count - 1)).alias(f"tile_{other_side}"),
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["basket", "tile_a", "tile_b"])
        .filter("item_a < item_b")
        .select(*_PAIR_COLUMNS)
    )
