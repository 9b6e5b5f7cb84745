"""Read a directory as a file stream and pass each micro-batch to a writer."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabledoc.sources import files
from tabledoc.tables.spec import TableSpec
from tabledoc.tables.stored import BatchId, Database, StoredTable


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and rate limit settings for a stream.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``. With an ``interval``
    such as ``"1 minute"`` the stream keeps polling for files; without one it processes the available data and stops.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 2**40
    interval: str | None = None


AVAILABLE_NOW = StreamConfig()
MAX_SUMMARY_PARTITIONS = 32

# By default Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

log = logging.getLogger(__name__)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    config: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema.

    Spark rereads the whole batch for each file whose path contains a glob character such as ``[``. A directory with
    such a path is therefore read one file per batch, and incoming file names must not contain glob characters.
    """
    pattern = files.literal_path(path)
    files_per_batch = config.files_per_batch if pattern == path else 1
    if files_per_batch != config.files_per_batch:
        log.warning(
            "%s holds a pattern character, so it is read one file per batch.", path
        )
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": config.bytes_per_batch}
    )
    if files.is_file(spark, path):
        # A streaming source path must be a directory or a glob, so match a single file with a glob.
        parent_dir, _, file_name = pattern.rpartition("/")
        pattern = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**limit, maxFileAge=_MAX_FILE_AGE)
        .parquet(pattern)
    )


def run_stream(
    df: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[DataFrame, BatchId], None],
    config: StreamConfig = AVAILABLE_NOW,
) -> None:
    """Pass each micro-batch to ``write_batch``, resuming from the database's checkpoint for ``name``.

    After a restart Spark replays the last batch with the same ID. ``write_batch`` must pass its ``BatchId`` to every
    table it modifies. Tables skip batches they have already committed, so no row is lost or duplicated. The
    checkpoint and the tables must therefore stay in sync: to reprocess from scratch, use a new database.
    """
    _await_termination(
        _create_stream_writer(df, database, name, write_batch, config).start()
    )


def create_summary_session(spark: SparkSession) -> SparkSession:
    """Clone the session and cap its shuffle partitions, as aggregations write a state file per partition per batch."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    config_key = "spark.sql.shuffle.partitions"
    session.conf.set(
        config_key, min(int(spark.conf.get(config_key)), MAX_SUMMARY_PARTITIONS)
    )
    return session


def maintain_summary_table(
    summary_df: DataFrame,
    database: Database,
    name: str,
    config: StreamConfig = AVAILABLE_NOW,
) -> StoredTable:
    """Keep the named table in sync with a low-cardinality streaming aggregation, and return the table."""
    table = database.table(name, TableSpec.like(summary_df))

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if table.has_taken(batch):
            # Force evaluation: Spark commits the state of a replayed batch only if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        table.replace(batch_df, check=False, batch=batch)

    _await_termination(
        _create_stream_writer(summary_df, database, name, write_batch, config)
        .outputMode("complete")
        .start()
    )
    return table


def _create_stream_writer(
    df: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[DataFrame, BatchId], None],
    config: StreamConfig,
) -> DataStreamWriter:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.option(
            "checkpointLocation", f"{database.path}/_checkpoints/{name}"
        )
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, BatchId(name, batch_id))
        )
        .trigger(**trigger)
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
