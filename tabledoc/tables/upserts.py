"""A merge-on-read table for frequent small upserts, whose cost scales with batch size rather than table size."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tabledoc.functions.columns import ColumnOrName
from tabledoc.operators.ranking import first_per_group
from tabledoc.tables.loads import merge_latest, merge_latest_records
from tabledoc.tables.stored import BatchId, Database

# Compact once the change log exceeds this fraction of the base table's size, which bounds write amplification.
COMPACTION_RATIO = 0.25


class UpsertTable:
    """The base table ``name`` and its change log ``name_changes``, which holds changes not yet compacted.

    Scattered updates would rewrite every file, so they are appended and reads select the latest record per key.
    """

    def __init__(
        self, database: Database, name: str, newest_first: Sequence[ColumnOrName]
    ):
        self.folded = database.open(name)
        self.newest_first = newest_first
        self.changes = database.table(
            f"{name}_changes", replace(self.folded.spec, key=())
        )

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        if not self.changes.parts:
            return self.folded.read()
        return merge_latest_records(
            self.folded.read(),
            self.changes.read(),
            list(self.folded.spec.key),
            self.newest_first,
        )

    def upsert(self, df: DataFrame, *, batch: BatchId | None = None) -> None:
        """Upsert rows that are already validated. A row older than the stored record for its key has no effect."""
        if self.changes.has_taken(batch):
            return
        if sum(self.changes.part_sizes().values()) > COMPACTION_RATIO * sum(
            self.folded.part_sizes().values()
        ):
            self.fold()
        spec = self.folded.spec
        latest_df = first_per_group(
            spec.collate(spec.conform(df)), spec.key, self.newest_first
        )
        self.changes.append(latest_df, check=False, batch=batch)

    def fold(self) -> None:
        """Compact the change log into the base table. The merge is idempotent, so it is safe to retry after a crash."""
        merge_latest(self.folded, self.changes.read(), self.newest_first)
        self.changes.truncate()
