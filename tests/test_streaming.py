"""Tests that streaming results match batch results regardless of batch boundaries, input order and restarts."""

from contextlib import contextmanager
from functools import partial
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.crashes import Crash
from tests.exports import to_export_table, write_csv
from tests.frames import assert_matches_sql
from tests.odd_exports import EDGE_CASE_COMPANIES, generate_edge_case_tables
from tillhouse.feeds import COMPANIES, CUSTOMERS
from tillhouse.plans.deliveries import summarize_ingested_files
from tillhouse.plans.dimensions import CUSTOMER
from tillhouse.queries.expected import get_expected_sql
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.sources.exports import stream_exports
from tillhouse.streaming.deliveries import stream_deliveries
from tillhouse.streaming.dimensions import stream_dimension
from tillhouse.streaming.monitor import HOURLY_VIOLATIONS, stream_quality_monitor
from tillhouse.tables import RECORD_METADATA_COLUMNS


@contextmanager
def crash_before_checkpointing():
    """Make streams fail after processing a micro-batch but before committing it, so it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def process_then_crash(handler, batch_df, batch_id):
        handler(batch_df, batch_id)
        raise Crash

    def crashing_foreach_batch(writer, handler):
        return original_foreach_batch(writer, partial(process_then_crash, handler))

    with patch.object(DataStreamWriter, "foreachBatch", crashing_foreach_batch):
        yield


def read_csv_stream(spark, folder):
    return stream_exports(spark, str(folder), EDGE_CASE_COMPANIES, file_format="csv")


def deliver_half(folder, feed, half):
    for company in COMPANIES:
        name = company.export_name(feed)
        rows = generate_edge_case_tables()[name]
        Random(4).shuffle(rows)
        write_csv(folder / f"{name}_{half}.csv", to_export_table(name, rows[half::2]))


def run_with_crash_recovery(start_query, write_input, crash_context):
    """Process the first half of the input, crash on the second half, then restart the stream."""
    write_input(0)
    start_query().awaitTermination()
    write_input(1)
    with pytest.raises(StreamingQueryException, match="Crash"), crash_context:
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_older_export_does_not_overwrite_newer_record(spark, lake, odd_dir, tmp_path):
    start_query = partial(
        stream_dimension, lake, CUSTOMER, read_csv_stream(spark, tmp_path)
    )
    run_with_crash_recovery(
        start_query,
        partial(deliver_half, tmp_path, CUSTOMERS),
        crash_before_checkpointing(),
    )
    actual_df = lake.read(CUSTOMER.table).drop("updated_at", *RECORD_METADATA_COLUMNS)
    assert_matches_sql(actual_df, odd_dir, get_expected_sql("dim_customer_stream"))


def test_each_file_is_ingested_exactly_once(spark, lake, odd_dir, tmp_path):
    def write_input(half):
        for delivery in generate_edge_case_tables()["landing_files"][half::2]:
            (tmp_path / delivery["source_system"]).mkdir(exist_ok=True)
            (tmp_path / delivery["source_system"] / delivery["file_name"]).write_bytes(
                delivery["content"].encode()
            )

    def start_query():
        return stream_deliveries(
            lake,
            read_deliveries(spark, str(tmp_path), streaming=True, files_per_batch=3),
        )

    run_with_crash_recovery(start_query, write_input, crash_before_checkpointing())
    assert_matches_sql(
        summarize_ingested_files(lake), odd_dir, get_expected_sql("bronze_file_stream")
    )
