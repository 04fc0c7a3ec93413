"""Recommend products that a customer has not purchased yet."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import COMPANIES, Company
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.scratch import cut_lineage

# Walk-in accounts buy nearly the whole catalogue, so candidate ranks are split into chunks of this size to avoid skew.
RANKS_PER_CHUNK = 10_000


def recommend_products(
    sales: DataFrame,
    cut_off: date,
    count: int = 5,
    companies: Sequence[Company] = COMPANIES,
) -> DataFrame:
    """Return the top ``count`` new products per customer who bought before ``cut_off``, with a ``bought_later`` flag.

    Where a customer shops is the strongest predictor of their next purchase. The combined catalogue is therefore
    ranked once per company, by buyer count at that company and then overall, and each customer is given the ranking
    of their primary company.

    A customer who has bought n products has ``count`` new ones within the top n + ``count`` ranks. Limiting candidates
    to those ranks is exact, and scales with the number of purchases rather than with customers times products.
    """
    before_cut_off = F.col("transaction_date") < F.lit(cut_off)
    flag_cols = {company.name: f"at_{company.name}" for company in companies}
    purchases = cut_lineage(
        sales.groupBy("customer_id", "product_id").agg(
            F.bool_or(before_cut_off).alias("owned"),
            F.bool_or(~before_cut_off).alias("bought_later"),
            *(
                F.bool_or(before_cut_off & (F.col("source_system") == name)).alias(flag)
                for name, flag in flag_cols.items()
            ),
        )
    )
    prior_purchases = purchases.filter("owned")
    company_counts = F.array(
        *(
            F.struct(F.count_if(flag).alias("there"), F.lit(name).alias("company"))
            for name, flag in flag_cols.items()
        )
    )

    popularity = prior_purchases.groupBy("product_id").agg(
        F.count("*").alias("anywhere"), F.inline(company_counts)
    )
    popularity_order = [F.desc("there"), F.desc("anywhere"), F.asc("product_id")]
    ranking = running_totals(
        popularity, ["company"], popularity_order, {"rank": F.lit(1)}
    )

    buyers = prior_purchases.groupBy("customer_id").agg(
        (F.count("*") + count).alias("last_rank"),
        F.array_max(company_counts)["company"].alias("company"),
    )
    rank_key = F.struct("company", "rank").alias("place")
    candidates = _explode_candidate_ranks(cut_lineage(buyers)).select(
        "customer_id", rank_key
    )
    return (
        lookup(
            candidates,
            {"place": cut_lineage(ranking.select(rank_key, "product_id"))},
            "inner",
        )
        .join(purchases, ["customer_id", "product_id"], "left")
        .filter("owned IS NOT TRUE")
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("customer_id").orderBy("place.rank")
            ),
        )
        .filter(F.col("position") <= count)
        .selectExpr(
            "customer_id",
            "position",
            "product_id",
            "bought_later IS TRUE AS bought_later",
        )
    )


def _explode_candidate_ranks(buyers: DataFrame) -> DataFrame:
    """Explode each buyer into one row per ``rank`` from 1 to their ``last_rank``."""
    chunks = buyers.selectExpr(
        "*", f"explode(sequence(1, last_rank, {RANKS_PER_CHUNK})) AS first_rank"
    )
    ranks_expr = (
        f"sequence(first_rank, least(first_rank + {RANKS_PER_CHUNK} - 1, last_rank))"
    )
    return chunks.repartition("customer_id", "first_rank").selectExpr(
        "*", f"explode({ranks_expr}) AS rank"
    )
