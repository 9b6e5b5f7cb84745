"""Table specifications: the types, limits, defaults and keys that Parquet itself does not store."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import as_column, quote_identifier
from tabledoc.functions.temporal import round_time


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition.

    ``data_type`` is a Spark type in ``DataFrame.dtypes`` format and ``default`` is a Spark SQL expression.
    ``max_length`` limits string length in code points, and ``second_digits`` is the fractional-second precision
    that time values are rounded to.
    """

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    second_digits: int | None = None
    collation: str | None = None
    default: str | None = None

    def convert(self, value: Column, source_type: str) -> Column:
        """Cast a value to this column's type and precision, returning null if the cast fails."""
        if source_type != self.data_type:
            value = value.try_cast(self.data_type)
        return (
            value
            if self.second_digits is None
            else round_time(value, self.second_digits)
        )


@dataclass(frozen=True)
class Identity:
    """An identity column with auto-generated values ``first``, ``first + step`` and so on."""

    column: str
    first: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.step == 0:
            raise ValueError("an identity's step can't be 0")


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its columns, unique key and identity column."""

    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    identity: Identity | None = None

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.names}) < len(self.columns):
            raise ValueError(
                f"column names must differ by more than case: {self.names}"
            )
        for name in (*self.key, *([self.identity.column] if self.identity else [])):
            if not self[name].required:
                raise ValueError(f"key or identity column {name!r} must be required")

    @classmethod
    def like(cls, df: DataFrame, key: tuple[str, ...] = ()) -> Self:
        """Create a spec from a DataFrame's schema, with no constraints other than the key."""
        return cls(
            tuple(
                ColumnSpec(name, data_type, required=name in key)
                for name, data_type in df.dtypes
            ),
            key,
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> Self:
        identity = Identity(**data["identity"]) if data["identity"] else None
        return cls(
            tuple(ColumnSpec(**column) for column in data["columns"]),
            tuple(data["key"]),
            identity,
        )

    def to_dict(self) -> dict:
        return asdict(self)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(
            f"{quote_identifier(column.name)} {column.data_type}"
            for column in self.columns
        )

    def __getitem__(self, name: str) -> ColumnSpec:
        return dict(zip(self.names, self.columns))[name]

    def alter(self, name: str, **changes) -> Self:
        """Return a copy of this spec with the given attributes of one column updated."""
        updated = replace(self[name], **changes)
        return replace(
            self,
            columns=tuple(
                updated if column.name == name else column for column in self.columns
            ),
        )

    def add(self, *columns: ColumnSpec) -> Self:
        return replace(self, columns=self.columns + columns)

    def drop(self, name: str) -> Self:
        dropped = self[name]
        return replace(
            self, columns=tuple(column for column in self.columns if column != dropped)
        )

    def fill_defaults(
        self, df: DataFrame, supplied_when: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Fill omitted columns with their default, or null if they have none. Explicit nulls are preserved.

        A column is omitted if it is missing from ``df``, or on rows where its ``supplied_when`` condition is not true.
        """
        input_cols, filled_cols = set(df.columns), {}
        for column in self.columns:
            if column.name not in input_cols:
                filled_cols[column.name] = self._default(column)
            elif column.name in (supplied_when or {}):
                supplied_value = F.when(
                    supplied_when[column.name], as_column(column.name)
                )
                filled_cols[column.name] = supplied_value.otherwise(
                    self._default(column)
                )
        return df.withColumns(filled_cols) if filled_cols else df

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. A value that cannot be cast fails the job."""
        df = self.fill_defaults(df)
        dtypes = dict(df.dtypes)

        def cast_column(column: ColumnSpec) -> Column | str:
            if dtypes[column.name] == column.data_type and column.second_digits is None:
                return quote_identifier(column.name)
            value = as_column(column.name)
            cast_error = F.when(
                value.isNotNull(),
                F.raise_error(f"a value of {column.name} is no {column.data_type}"),
            )
            return F.coalesce(
                column.convert(value, dtypes[column.name]), cast_error
            ).alias(column.name)

        return df.select(*map(cast_column, self.columns))

    def collate(self, df: DataFrame) -> DataFrame:
        """Apply the declared column collations to ``df``."""
        collated_cols = {
            c.name: F.collate(as_column(c.name), c.collation)
            for c in self.columns
            if c.collation
        }
        return df.withColumns(collated_cols) if collated_cols else df

    @staticmethod
    def _default(column: ColumnSpec) -> Column:
        return F.expr(f"CAST({column.default or 'NULL'} AS {column.data_type})")
