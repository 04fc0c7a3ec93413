"""Identity resolution: match customer accounts that belong to the same person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import order_count, revenue
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Workspace, cut_lineage

_NAME_PARTS = ("city", "first_name", "last_name")


def assign_person_ids(customers: DataFrame) -> DataFrame:
    """Return each account with its source system and ``person_id``, the person's smallest ``customer_id``.

    Accounts match if city and first name are equal and the last names are within edit distance 1, ignoring case
    and surrounding spaces. Matching is transitive. Exact matches are deduplicated first, so a placeholder name
    shared by millions of accounts becomes a single graph node.
    """
    normalized_cols = [F.lower(F.trim(part)).alias(part) for part in _NAME_PARTS]
    is_complete = F.expr(" AND ".join(f"trim({part}) <> ''" for part in _NAME_PARTS))
    with Workspace(customers.sparkSession) as ws:
        name = F.when(is_complete, F.struct(*normalized_cols)).alias("name")
        accounts = ws.keep(customers.select("customer_id", "source_system", name))
        nodes = ws.keep(
            accounts.filter("name IS NOT NULL")
            .groupBy("name")
            .agg(F.min("customer_id").alias("node"))
        )
        components = nodes.join(
            connected_components(_fuzzy_name_edges(nodes), ws), "node", "left"
        )
        resolved = lookup(
            accounts,
            {
                "name": ws.keep(
                    components.selectExpr("name", "coalesce(root, node) AS person")
                )
            },
        )
        person_id = F.coalesce("person", "customer_id").alias("person_id")
        return cut_lineage(resolved.select("customer_id", "source_system", person_id))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each account with its ``person_id``, that person's account count and a cross-company flag."""
    accounts = assign_person_ids(customers)
    clusters = accounts.groupBy("person_id").agg(
        F.count("*").alias("accounts"),
        (F.min("source_system") != F.max("source_system")).alias("in_both_companies"),
    )
    return lookup(accounts, {"person_id": clusters}).select(
        "customer_id", *clusters.columns
    )


def shared_customer_overlap(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate people, accounts, orders and revenue by whether a person buys from one company or both."""
    account_totals = sales.groupBy("customer_id", "source_system").agg(
        order_count().alias("orders"), revenue().alias("spent")
    )
    is_single_company = F.min("source_system") == F.max("source_system")
    person_totals = (
        account_totals.join(
            assign_person_ids(customers).drop("source_system"), "customer_id", "left"
        )
        .groupBy("person_id")
        .agg(
            F.when(is_single_company, F.min("source_system"))
            .otherwise("both")
            .alias("shops_at"),
            F.count_distinct("customer_id").alias("accounts"),
            F.sum("orders").alias("orders"),
            revenue("spent").alias("spent"),
        )
    )
    return person_totals.groupBy("shops_at").agg(
        F.count("*").alias("people"),
        F.sum("accounts").alias("accounts"),
        F.sum("orders").alias("order_count"),
        revenue("spent").alias("revenue"),
    )


def _fuzzy_name_edges(nodes: DataFrame) -> DataFrame:
    """Build edges that connect names at edit distance 1, without pairwise comparison.

    Each last name is expanded into patterns with one wildcard substituted or inserted: ``ab`` gives ``?b``,
    ``a?``, ``?ab``, ``a?b`` and ``ab?``. Two distinct names share a pattern if and only if they are one edit
    apart, so each node is linked to the smallest node for each of its patterns. A pattern matches at most one
    name per letter of the alphabet. Patterns are hashed to 128 bits to keep the shuffle small for long names.
    """
    patterns = (
        nodes.selectExpr("node", "name.*")
        .selectExpr("*", "explode(sequence(0, 2 * length(last_name))) AS step")
        .selectExpr(
            "node",
            "struct(city, first_name, left(last_name, step DIV 2), substr(last_name, (step + 1) DIV 2 + 1)) AS pattern",
        )
        .selectExpr(
            "node", "xxhash64(0, pattern) AS low", "xxhash64(1, pattern) AS high"
        )
    )
    return patterns.select(
        "node", F.min("node").over(Window.partitionBy("low", "high"))
    )
