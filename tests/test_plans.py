"""Tests for the physical plan properties needed to scale to large inputs."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests.frames import get_physical_plan
from tillhouse.operators.lookup import lookup
from tillhouse.plans.calendar import build_calendar
from tillhouse.plans.dimensions import CUSTOMER, Dimensions
from tillhouse.plans.sales import (
    get_latest_versions,
    screen_sales,
    valid_sales,
    with_reason,
)
from tillhouse.queries import dashboard
from tillhouse.queries.inputs import build_preview

NOTHING_IS_SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def test_small_lookup_table_is_broadcast_unsalted_even_if_left_side_is_smaller(spark):
    plan = get_physical_plan(
        lookup(
            spark.range(10).selectExpr("id % 2 AS id"),
            {"id": spark.range(1000)},
            "inner",
        )
    )
    assert "BuildRight" in plan and "_salt" not in plan


@pytest.mark.parametrize("check", [valid_sales, with_reason])
@pytest.mark.parametrize("hot_id", ["'C0'", "NULL"])
def test_duplicate_sales_do_not_skew_partitions_with_aqe_disabled(
    spark, configure, check, hot_id
):
    configure(
        NOTHING_IS_SMALL
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    sales_df = spark.range(60_000, numPartitions=32).selectExpr(
        "'T1' AS transaction_id",
        f"if(id % 3 = 0, {hot_id}, concat('C', id % 5000)) AS customer_id",
    )
    other_key_cols = dict.fromkeys(("product_id", "store_id"), F.lit("any"))
    customers_df = spark.range(5000).selectExpr("concat('C', id) AS customer_id")
    customers_df = customers_df.withColumns(
        dict.fromkeys(CUSTOMER.attributes.values(), F.lit("any"))
    )

    validated_df = check(
        sales_df.withColumns(other_key_cols),
        Dimensions({CUSTOMER: customers_df}, build_calendar(spark)),
    )
    partition_sizes = [
        size
        for _, size in validated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_sale_versions_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(get_latest_versions(build_preview(spark, odd_dir).history))
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id.*\n.*WindowGroupLimit .* Partial",
        plan,
    )


def test_screen_sales_scans_and_shuffles_once_for_both_outputs(
    spark, odd_dir, configure
):
    configure(NOTHING_IS_SMALL)
    preview = build_preview(spark, odd_dir)
    assert (
        get_final_plan(screen_sales(preview.history, preview.dimensions)).count(
            "big_sales_historical"
        )
        == 1
    )


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total shuffle records written by the stages of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(job_group)
    status_store = jvm_sc.statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages first. The task count check confirms no executed stage is missing.
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert sum(stage.numCompleteTasks() for stage in stages) == sum(
        status_store.job(job_id).numCompletedTasks() for job_id in job_ids
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.mark.parametrize("settings", [{}, NOTHING_IS_SMALL])
def test_preview_prunes_columns_unused_by_report(spark, odd_dir, configure, settings):
    configure(settings)
    columns_read = " ".join(
        re.findall(
            r"ReadSchema: (\S+)",
            get_physical_plan(dashboard.revenue_by_category(spark, odd_dir)),
        )
    )
    assert "category" in columns_read
    assert not re.search("first_name|store_type|till_note", columns_read)
