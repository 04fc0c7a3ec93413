"""Tests for the union, deduplication, lookup, watermark and upsert operators."""

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.frames import row_multiset, create_df, get_physical_plan
from tillhouse.functions.ordering import descending_time_sql
from tillhouse.operators.dedup import dedup_by_key, first_by_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.marks import high_water_mark, filter_after_watermark
from tillhouse.operators.merge import scd1_upsert, versioned_upsert
from tillhouse.operators.union import union_sources

VERSIONS = st.dictionaries(st.integers(0, 8), st.none() | st.integers(0, 2))


def test_union_aligns_columns_by_name(spark):
    source_dfs = {
        "north": create_df(spark, "id string, n int", ("a", 1), ("a", 1)),
        "south": create_df(
            spark,
            "note string, n string, code string",
            ("dropped", "2", "b"),
            (None, "two", "c"),
        ),
    }
    union_df = union_sources(
        source_dfs, {"id": "string", "n": "int"}, {"south": {"code": "id"}}
    )
    assert row_multiset(union_df) == {
        ("a", 1, "north", 0): 2,
        ("b", 2, "south", 1): 1,
        ("c", None, "south", 1): 1,
    }


def test_union_rejects_source_with_missing_column(spark):
    with pytest.raises(AnalysisException):
        union_sources(
            {"north": create_df(spark, "id string")}, {"id": "string", "n": "int"}
        )


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_is_independent_of_row_order(spark, step):
    old_date = date(2024, 1, 1)
    new_date = date(2024, 1, 2)
    records = [
        ("k", old_date, "A"),
        ("k", new_date, "b"),
        ("k", new_date, "B"),
        ("k", new_date, None),
        ("k", None, "A"),
        (None, old_date, "x"),
    ]
    df = create_df(
        spark, "id string, day date, text string", *(records * 2)[::step]
    ).repartition(3)
    expected = Counter([("k", new_date, "B"), (None, old_date, "x")])
    assert (
        row_multiset(dedup_by_key(df, ["id"], [descending_time_sql("day")])) == expected
    )
    assert (
        row_multiset(first_by_key(df, ["id"], [descending_time_sql("day"), "text"]))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("key", ["id", "struct(id)"])
def test_salted_lookup_matches_plain_join(spark, configure, how, key):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = create_df(
        spark,
        "id string, n int",
        *[("hot", 1), ("HOT", 2), (None, 3)] * 9,
        ("", 4),
        ("rare", 5),
    )
    lookup_df = create_df(
        spark,
        "id string, name string",
        ("hot", "one"),
        ("hot", "two"),
        ("", "blank"),
        (None, "null"),
    )
    df, lookup_df = (
        input_df.withColumn("id", F.expr(key)) for input_df in (df, lookup_df)
    )
    salted_df = lookup(df, {"id": lookup_df}, how)
    assert "_salt" in get_physical_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(df.join(lookup_df, "id", how))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_lookup_joins_int_and_bigint_keys_with_or_without_broadcast(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.range(100, numPartitions=4).selectExpr("int(id % 2) AS id")
    assert row_multiset(lookup(df, {"id": spark.range(1, 9)}, "inner")) == {(1,): 50}


def test_lookup_salts_every_key_that_would_fill_half_a_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20000",
        }
    )
    configure({"spark.sql.debug.maxToStringFields": "5000"})
    salted_df = lookup(
        spark.range(30_000).selectExpr("id % 1500 AS id"), {"id": spark.range(1500)}
    )
    assert (
        len(re.search(r"INSET ([-\d, ]+)", get_physical_plan(salted_df))[1].split(","))
        == 1500
    )


def test_filter_keeps_only_rows_strictly_after_watermark(spark):
    schema = "source string, version int"
    stored_df = create_df(spark, schema, ("a", 5), ("b", 2), ("c", None))
    incoming_df = create_df(
        spark, schema, ("a", 5), ("a", 6), ("a", None), ("b", 3), ("c", None), ("d", 1)
    )

    def get_new_rows(target_df, *group_cols):
        return set(
            row_multiset(
                filter_after_watermark(
                    incoming_df,
                    high_water_mark(target_df, "version", group_cols),
                    "version",
                )
            )
        )

    assert get_new_rows(stored_df) == {("a", 6)}
    assert get_new_rows(stored_df, "source") == {
        ("a", 6),
        ("b", 3),
        ("c", None),
        ("d", 1),
    }
    assert (
        get_new_rows(stored_df.limit(0))
        == get_new_rows(stored_df.limit(0), "source")
        == set(row_multiset(incoming_df))
    )


def test_scd1_overwrites_even_with_null_and_keeps_unmatched_target_rows(spark):
    target_df = create_df(
        spark, "id int, city string", (1, "old"), (2, "old"), (3, "stays")
    )
    source_df = create_df(
        spark, "city string, id int", ("new", 1), (None, 2), ("added", 4)
    )
    assert row_multiset(scd1_upsert(target_df, source_df, ["id"])) == Counter(
        [(1, "new"), (2, None), (3, "stays"), (4, "added")]
    )
    assert row_multiset(scd1_upsert(None, source_df, ["id"])) == row_multiset(source_df)


def test_scd1_does_not_update_preserved_or_target_only_columns(spark):
    target_df = create_df(
        spark,
        "id int, city string, since int, note string",
        (1, "old", 2020, "x"),
        (2, "old", None, None),
    )
    source_df = create_df(
        spark,
        "id int, city string, since int",
        (1, "new", 2024),
        (2, "new", 2024),
        (3, "new", 2024),
    )
    merged_df = scd1_upsert(target_df, source_df, ["id"], preserve=["since"])
    assert row_multiset(merged_df) == Counter(
        [(1, "new", 2020, "x"), (2, "new", None, None), (3, "new", 2024, None)]
    )


def test_scd1_rejects_unknown_preserve_column(spark):
    df = create_df(spark, "id int")
    with pytest.raises(ValueError, match="sinse"):
        scd1_upsert(df, df, ["id"], preserve=["sinse"])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(VERSIONS, VERSIONS)
@example(
    {0: 1, 1: 1, 2: 1, 3: 1, 4: None, 5: 1}, {0: 2, 1: 1, 2: 0, 3: None, 4: 2, 6: None}
)
def test_versioned_upsert_updates_only_on_newer_version_and_is_idempotent(
    spark, stored, incoming
):
    expected = {
        key: (key, version, "stored", "kept") for key, version in stored.items()
    }
    for key, version in incoming.items():
        if key not in stored:
            expected[key] = (key, version, "incoming", "inserted")
        elif None not in (version, stored[key]) and version > stored[key]:
            expected[key] = (key, version, "incoming", "updated")

    schema = "id int, version int, origin string"
    target_df = create_df(spark, schema, *((*row, "stored") for row in stored.items()))
    source_df = create_df(
        spark, schema, *((*row, "incoming") for row in incoming.items())
    )
    merged_df = versioned_upsert(target_df, source_df, ["id"], "version")
    rerun_df = versioned_upsert(
        merged_df.drop("merge_action"), source_df, ["id"], "version"
    )
    assert row_multiset(merged_df) == Counter(expected.values())
    assert row_multiset(rerun_df) == Counter(
        (*row[:3], "kept") for row in expected.values()
    )
