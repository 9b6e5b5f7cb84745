"""Parquet tables with a table spec and atomic commits."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from tabledoc.functions.columns import quote_identifier
from tabledoc.session import run_concurrently
from tabledoc.sources import files
from tabledoc.sources.scratch import new_scratch_path
from tabledoc.tables.constraints import enforce_constraints
from tabledoc.tables.spec import TableSpec
from tabledoc.tables.versions import (
    read_latest_version,
    new_data_folder,
    commit_version,
)

COMPACTION_THRESHOLD = 16


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing for each writer."""

    writer: str
    number: int = 0


class StoredTable:
    """A snapshot of a table, as of when it was opened or last modified through this object.

    A table consists of parts, each a Parquet folder or file. Commits use optimistic concurrency control: they raise
    ``ConcurrentWriteError`` if another writer has committed since, so changes based on a stale read are never applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version, self._record = read_latest_version(spark, path)

    @property
    def exists(self) -> bool:
        return "spec" in self._record

    @property
    def spec(self) -> TableSpec:
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return TableSpec.from_dict(self._record["spec"])

    @property
    def parts(self) -> list[str]:
        return list(self._record.get("parts", []))

    @property
    def notes(self) -> dict:
        """Metadata stored with the latest commit. The next data change discards it, so it is never stale."""
        return self._record.get("notes", {})

    def has_taken(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return batch is not None and batch.number <= self._record.get(
            "batches", {}
        ).get(batch.writer, -1)

    def read(self) -> DataFrame:
        """Read the snapshot with collations applied. Later commits don't affect the result."""
        return self.spec.collate(self.read_parts(self.parts))

    def is_empty(self) -> bool:
        return not self.parts or self.read().isEmpty()

    def append(
        self, df: DataFrame, *, check: bool = True, batch: BatchId | None = None
    ) -> None:
        """Append rows atomically, or raise ``ConstraintViolation`` and leave the table unchanged.

        Validation evaluates ``df`` an extra time, so stage expensive or non-deterministic input first. Pass
        ``check=False`` only for rows that are known to satisfy the constraints.
        """
        if self.has_taken(batch):
            return
        if check:
            enforce_constraints(df, self.spec, self.read() if self.parts else None)
        self.publish([*self.parts, self.write_part(df)], batch=batch)
        self.merge_small_parts()

    def replace(
        self, df: DataFrame, *, check: bool = True, batch: BatchId | None = None
    ) -> None:
        """Overwrite the table, with the same options as ``append``. ``df`` may be derived from the table itself."""
        if self.has_taken(batch):
            return
        if check:
            enforce_constraints(df, self.spec)
        self.publish([self.write_part(df)], batch=batch)

    def compact(self) -> None:
        """Rewrite the table as one part of evenly sized files, replacing the small parts left by frequent appends."""
        self.publish([self.write_part(self.read().hint("rebalance"))], notes=self.notes)

    def merge_small_parts(self) -> None:
        """Run size-tiered compaction to keep the part count low regardless of the number of appends.

        Any part no larger than all smaller parts combined is merged with them. The remaining part sizes grow
        exponentially, and a row is rewritten only when its part at least doubles in size.
        """
        if len(self.parts) <= COMPACTION_THRESHOLD:
            return
        sizes = self.part_sizes()
        sorted_parts = sorted(sizes, key=sizes.get)
        prefix_sums = accumulate(map(sizes.get, sorted_parts), initial=0)
        merge_count = max(
            (
                n
                for n, (part, prefix_sum) in enumerate(
                    zip(sorted_parts, prefix_sums), 1
                )
                if sizes[part] <= prefix_sum
            ),
            default=0,
        )
        if merge_count > 1:
            merged_part = self.write_part(
                self.read_parts(sorted_parts[:merge_count]).hint("rebalance")
            )
            self.publish([*sorted_parts[merge_count:], merged_part], notes=self.notes)

    def part_sizes(self) -> dict[str, int]:
        """Return the size of each part in bytes."""
        return {
            part: files.total_bytes(self.spark, f"{self.path}/{part}")
            for part in self.parts
        }

    def truncate(self) -> None:
        """Remove all rows, keeping the table spec."""
        self.publish([])

    def drop(self) -> None:
        """Drop the table without deleting its files, which ``find_unreferenced_folders`` then lists."""
        self._publish({"parts": []})

    def write_part(self, df: DataFrame, spec: TableSpec | None = None) -> str:
        """Write a new part and return its relative path. It is not visible until committed with ``publish``."""
        part = new_data_folder()
        (spec or self.spec).conform(df).write.parquet(f"{self.path}/{part}")
        return part

    def adopt_part(self, folder: str) -> str:
        """Move a newly written Parquet folder into the table as an uncommitted part and return its relative path."""
        part = new_data_folder()
        files.move(self.spark, folder, f"{self.path}/{part}")
        return part

    def read_parts(
        self, parts: Collection[str], spec: TableSpec | None = None
    ) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        paths = [files.literal_path(f"{self.path}/{part}") for part in parts]
        return self.spark.read.schema((spec or self.spec).schema).parquet(*paths)

    def publish(
        self,
        parts: Sequence[str],
        *,
        spec: TableSpec | None = None,
        batch: BatchId | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Commit a version consisting of exactly these parts, with a new table spec if one is given."""
        batches = self._record.get("batches", {}) | (
            {batch.writer: batch.number} if batch else {}
        )
        spec_dict = (spec or self.spec).to_dict()
        self._publish(
            {
                "spec": spec_dict,
                "parts": list(parts),
                "batches": batches,
                "notes": dict(notes or {}),
            }
        )

    def _publish(self, record: dict) -> None:
        commit_version(self.spark, self.path, self.version + 1, record)
        self.version, self._record = self.version + 1, record


class Database:
    """A folder of tables and exports, created if missing. Defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "database")
        )
        files.make_folder(spark, self.path)

    def path_of(self, name: str) -> str:
        """Return the path of a table or export. Any name is valid, as special characters are percent-encoded."""
        folder = quote(name, safe="").replace(".", "%2E")
        return f"{self.path}/{'%5F' + folder[1:] if folder.startswith('_') else folder}"

    def open(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist."""
        return StoredTable(self.spark, self.path_of(name))

    def table(self, name: str, spec: TableSpec) -> StoredTable:
        """Open a table, creating an empty one with ``spec`` if it does not exist."""
        table = self.open(name)
        if not table.exists:
            table.publish([], spec=spec)
        return table

    def table_from(self, name: str, spec: TableSpec, df: DataFrame) -> StoredTable:
        """Open a table, creating it from ``df`` if it does not exist. Constraints are enforced only on later loads."""
        table = self.open(name)
        if not table.exists:
            table.publish([table.write_part(df, spec)], spec=spec)
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table with ``df`` and return the stored data."""
        table, spec = self.open(name), TableSpec.like(df)
        table.publish([table.write_part(df, spec)], spec=spec)
        return table.read()

    def save_all(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run ``save`` for several DataFrames concurrently."""
        save_tasks = [partial(self.save, name, df) for name, df in results.items()]
        return dict(zip(results, run_concurrently(self.spark, *save_tasks)))

    def table_names(self) -> list[str]:
        names = map(unquote, files.list_names(self.spark, self.path))
        return [name for name in names if self.open(name).exists]

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name in self.table_names():
            self.open(name).read().createOrReplaceTempView(quote_identifier(name))
