import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tabledoc.jobs import streams
from tabledoc.streaming.arrivals import MAX_SUMMARY_PARTITIONS, StreamConfig
from tests.awkward_tables import TABLES
from tests.helpers import to_multiset, session_settings, tuples, write_table
from tests.test_loads import expected_accepted_rows

STREAMED_TABLES = {
    streams.stream_json_user_roles: "user_documents",
    streams.stream_xml_ingest: "products_xml",
    streams.stream_feed_upsert: "employee_feed",
    streams.stream_daily_stats: "wide_records",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, job
):
    table_name = STREAMED_TABLES[job]
    source_dir = tmp_path / "arrivals"
    reversed_rows = TABLES[table_name][::-1]
    write_table(source_dir, "employees", TABLES["employees"])
    for file_no, config in enumerate(
        [None, StreamConfig(files_per_batch=1), None, StreamConfig()]
    ):
        write_table(source_dir, table_name, reversed_rows[file_no::4])
        if config:
            result_df = job(spark, source_dir, tmp_path / "database", config)
    assert to_multiset(result_df) == to_multiset(job(spark, awkward_dir))


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    for rows in (TABLES["wide_records"][:5], TABLES["wide_records"][5:8]):
        existing_files = set(Path(tmp_path, "wide_records.parquet").glob("*"))
        write_table(tmp_path, "wide_records", rows)
        if existing_files:
            (late_file,) = (
                set(Path(tmp_path, "wide_records.parquet").glob("*")) - existing_files
            )
            os.utime(late_file, (1e9, 1e9))
        stats_df = streams.stream_daily_stats(spark, tmp_path, tmp_path / "database")
    assert sum(row.record_count for row in stats_df.collect()) == 8


def test_streaming_aggregation_caps_state_partitions_and_preserves_session_conf(
    spark, awkward_dir, database
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        streams.stream_daily_stats(spark, awkward_dir, database.path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_dir = Path(database.path, "_checkpoints", "daily_statistics", "state", "0")
    assert (
        sum(path.name.isdigit() for path in state_dir.iterdir())
        == MAX_SUMMARY_PARTITIONS
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, tmp_path, database
):
    def count_stored_rows() -> int:
        table = database.open("arrived_texts")
        return table.read().count() if table.exists else 0

    config = StreamConfig(interval="1 second")
    write_table(tmp_path, "text_entries", [])
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            streams.stream_identity_append, spark, tmp_path, database.path, config
        )
        try:
            for entry_no in (1, 2):
                write_table(tmp_path, "text_entries", [(entry_no, "a", "x")])
                deadline = time.monotonic() + 120
                while count_stored_rows() < entry_no:
                    assert time.monotonic() < deadline and not stream_future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 2


def test_stream_identity_append_stores_valid_rows_with_consecutive_ids(spark, data_dir):
    stored = tuples(streams.stream_identity_append(spark, data_dir))
    assert sorted(row[0] for row in stored) == list(range(1, len(stored) + 1))
    assert to_multiset(row[1:] for row in stored) == to_multiset(
        expected_accepted_rows(data_dir)
    )


def test_ids_increase_across_batches_and_existing_ids_are_unchanged(spark, tmp_path):
    stored = []
    for entries in ([(1, "a", "x")] * 3, [(2, None, "refused")], [(3, "b", "y")] * 2):
        write_table(tmp_path, "text_entries", entries)
        previous, stored = stored, sorted(
            tuples(
                streams.stream_identity_append(spark, tmp_path, tmp_path / "database")
            )
        )
        assert stored[: len(previous)] == previous
    assert [row[:2] for row in stored] == [(1, 1), (2, 1), (3, 1), (4, 3), (5, 3)]
