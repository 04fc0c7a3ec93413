"""Tests that CSV export lines are never silently dropped. The malformed lines are synthetic test data."""

import json
from collections import Counter
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.frames import row_multiset
from tillhouse.feeds import SALES_HISTORICAL, Company
from tillhouse.operators.quality import DataQualityError
from tillhouse.plans.bronze import bronze_table, bronze_quarantine_table, ingest_exports
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.exports import stream_exports

HEADER = ",".join([*SALES_HISTORICAL.columns, "till_note"])
SINGLE_LINE_COMPANY = Company("north", headers={"sales_historical": HEADER})
MULTILINE_COMPANY = replace(SINGLE_LINE_COMPANY, line_breaks=["sales_historical"])
BRONZE = bronze_table(SINGLE_LINE_COMPANY, SALES_HISTORICAL)
FAULTS = bronze_quarantine_table(SINGLE_LINE_COMPANY, SALES_HISTORICAL)


def make_csv_line(sale_id, customer="C1", amount="2.50", note=""):
    return f"{sale_id},{customer},P1,S1,1,2.50,{amount},2024-05-01 12:00:00,Card,2024-05-01 12:00:00,{note}"


UNCLOSED_QUOTE_IN_NOTE = make_csv_line("open", note='"damaged box')
UNCLOSED_QUOTE_IN_CUSTOMER = make_csv_line("early", customer='"C1')
EXTRA_FIELD = make_csv_line("extra", customer="Smith, John")
MISSING_FIELDS = "short,C1"
BAD_NUMBER = make_csv_line("number", amount='"1,299.00"')


def write_export(landing_dir, *extra_lines):
    """Write a CSV export of 1,000 valid sales, inserting ``extra_lines`` after the tenth."""
    valid_lines = [make_csv_line(f"T{i}") for i in range(1000)]
    path = landing_dir / SINGLE_LINE_COMPANY.csv_path(SALES_HISTORICAL)
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([HEADER, *valid_lines[:10], *extra_lines, *valid_lines[10:]])
    )
    return str(landing_dir)


def run_sales_stream(spark, landing_dir, company):
    sales = []
    stream_df = stream_exports(
        spark, f"{landing_dir}/north", [company], file_format="csv"
    ).stacked(SALES_HISTORICAL)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: sales.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{landing_dir}/checkpoint"
    ).awaitTermination()
    return sales


@pytest.mark.parametrize("typed", [False, True])
def test_every_line_is_ingested_or_quarantined_once(lake, tmp_path, typed):
    landing_dir = write_export(
        tmp_path,
        UNCLOSED_QUOTE_IN_NOTE,
        UNCLOSED_QUOTE_IN_CUSTOMER,
        EXTRA_FIELD,
        MISSING_FIELDS,
        BAD_NUMBER,
    )
    for _ in range(2):
        ingest_exports(
            lake, landing_dir, [SINGLE_LINE_COMPANY], [SALES_HISTORICAL], typed=typed
        )
    assert lake.read(BRONZE).count() == 1002
    assert row_multiset(lake.read(BRONZE).dropna(subset="till_note"), "till_note") == {
        ("damaged box",): 1
    }
    malformed = [UNCLOSED_QUOTE_IN_CUSTOMER, EXTRA_FIELD, MISSING_FIELDS]
    quarantined = row_multiset(
        lake.read(FAULTS).filter("reason = 'malformed'"), "file_name", "text"
    )
    assert quarantined == Counter(
        ("north_sales_historical.csv", line) for line in malformed
    )


@pytest.mark.parametrize("typed", [False, True])
def test_unparseable_number_is_quarantined_and_fails_strict_ingestion(
    lake, tmp_path, typed
):
    with pytest.raises(DataQualityError, match="1 faulty lines"):
        ingest_exports(
            lake,
            write_export(tmp_path, BAD_NUMBER),
            [SINGLE_LINE_COMPANY],
            [SALES_HISTORICAL],
            typed=typed,
            strict=True,
        )
    (quarantined_row,) = lake.read(FAULTS).collect()
    assert (
        quarantined_row.reason,
        json.loads(quarantined_row.text)["total_amount"],
    ) == ("unreadable_total_amount", "1,299.00")


def test_file_with_unclosed_quote_is_still_splittable(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    df = read_csv(spark, f"{write_export(tmp_path, UNCLOSED_QUOTE_IN_NOTE)}/north")
    partition_sizes = row_multiset(df.selectExpr("spark_partition_id()"))
    assert len(partition_sizes) > 5 and partition_sizes.total() == 1001


def test_multiline_feed_preserves_embedded_newlines(spark, lake, tmp_path):
    landing_dir = write_export(
        tmp_path, make_csv_line("long", note='"one\n""two"", three\n"')
    )
    ingest_exports(
        lake, landing_dir, [MULTILINE_COMPANY], [SALES_HISTORICAL], strict=True
    )
    assert row_multiset(lake.read(BRONZE), "till_note") == {
        (None,): 1000,
        ('one\n"two", three\n',): 1,
    }
    assert len(run_sales_stream(spark, landing_dir, MULTILINE_COMPANY)) == 1001


@pytest.mark.parametrize("strays", [1, 2])
def test_unclosed_quote_in_multiline_feed_fails_and_leaves_bronze_unchanged(
    lake, tmp_path, strays
):
    ingest_exports(
        lake, write_export(tmp_path), [MULTILINE_COMPANY], [SALES_HISTORICAL]
    )
    with pytest.raises(
        (DataQualityError, Py4JJavaError), match="north_sales_historical.csv"
    ):
        ingest_exports(
            lake,
            write_export(tmp_path, *[UNCLOSED_QUOTE_IN_NOTE] * strays),
            [MULTILINE_COMPANY],
            [SALES_HISTORICAL],
        )
    assert lake.read(BRONZE).count() == 1000


def test_unclosed_quote_does_not_drop_stream_rows(spark, tmp_path):
    assert (
        len(
            run_sales_stream(
                spark,
                write_export(tmp_path, UNCLOSED_QUOTE_IN_NOTE),
                SINGLE_LINE_COMPANY,
            )
        )
        == 1001
    )


@pytest.mark.parametrize(
    ("company", "odd"),
    [
        (SINGLE_LINE_COMPANY, EXTRA_FIELD),
        (SINGLE_LINE_COMPANY, BAD_NUMBER),
        (MULTILINE_COMPANY, UNCLOSED_QUOTE_IN_NOTE),
    ],
)
def test_stream_fails_on_malformed_file_and_reports_its_name(
    spark, tmp_path, company, odd
):
    with pytest.raises(StreamingQueryException, match="north_sales_historical.csv"):
        run_sales_stream(spark, write_export(tmp_path, odd), company)
