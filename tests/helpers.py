import itertools
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabledoc.sources import files
from tabledoc.sources.inputs import SCHEMAS

# Force large-table query plans on small inputs: no broadcast joins, and many partitions and files.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_file_numbers = itertools.count()


def write_table(folder, name: str, rows) -> None:
    """Append one Parquet file to an input table. Modification times increase, so streams read files in write order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    file_number = next(_file_numbers)
    temp_path = Path(folder, f"{name}.parquet", "_arriving")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        temp_path,
    )
    os.utime(temp_path, (1.7e9 + file_number, 1.7e9 + file_number))
    temp_path.rename(temp_path.with_name(f"{file_number}.parquet"))


def read_input_rows(data_dir: str, name: str) -> list[tuple]:
    return tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset. Rows are compared by ``repr``, so NaN equals NaN and 1.0 differs from 1.00."""
    return Counter(
        map(
            repr,
            (
                tuples(rows)
                if isinstance(rows, (DataFrame, pa.Table))
                else map(tuple, rows)
            ),
        )
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB after loading the input tables it references."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in query:
                connection.from_arrow(
                    pq.read_table(f"{data_dir}/{name}.parquet")
                ).create(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_after(steps: int | dict[Path, int]):
    """Simulate a crash by raising immediately after ``steps`` commits and on every later commit attempt.

    ``steps`` is either a global commit limit or a limit for each database folder.
    """
    limits = (
        {"": steps}
        if isinstance(steps, int)
        else {f"{folder}/": limit for folder, limit in steps.items()}
    )
    create_text = files.create_text
    counters = {prefix: itertools.count(1) for prefix in limits}

    def commit_or_fail(spark, path, text):
        (prefix,) = filter(path.startswith, limits)
        attempt = next(counters[prefix])
        if attempt <= limits[prefix]:
            create_text(spark, path, text)
        if attempt >= limits[prefix]:
            raise InterruptedError("stopped for the test")

    with mock.patch.object(files, "create_text", commit_or_fail):
        yield
