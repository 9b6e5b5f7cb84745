"""Temporary tables that are materialized once, queried repeatedly and then dropped."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tabledoc.sources.scratch import materialize, temporary_folder


class TemporaryTable:
    """A table in a scratch directory, exposed as the DataFrame ``rows`` and the SQL view ``view_name``."""

    def __init__(self, rows: DataFrame, staging_dir: str, name: str, shared: bool):
        self._folder = staging_dir
        self._name = name
        self._shared = shared
        global_temp_db = rows.sparkSession.conf.get("spark.sql.globalTempDatabase")
        self.view_name = f"{global_temp_db}.{name}" if shared else name
        self._show(self._store(rows))

    def append(self, rows: DataFrame) -> None:
        self._show(self.rows.unionByName(self._store(rows)))

    def _store(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def _show(self, rows: DataFrame) -> None:
        self.rows = rows
        (
            rows.createOrReplaceGlobalTempView
            if self._shared
            else rows.createOrReplaceTempView
        )(self._name)


@contextmanager
def temporary_table(
    rows: DataFrame, *, shared: bool = False
) -> Iterator[TemporaryTable]:
    """Stage rows in a temporary table, dropping its view and files on exit even if an exception is raised.

    The rows are written to shared storage rather than cached, so they survive executor loss, use no memory and
    benefit from column pruning. A ``shared`` table is a global temp view, visible to the application's other sessions.
    """
    spark = rows.sparkSession
    name = f"staged_{uuid.uuid4().hex}"
    with temporary_folder(spark, "staged") as staging_dir:
        try:
            yield TemporaryTable(rows, staging_dir, name, shared)
        finally:
            (
                spark.catalog.dropGlobalTempView
                if shared
                else spark.catalog.dropTempView
            )(name)
