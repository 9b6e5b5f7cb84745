"""Combine row-level XML without aggregating an entire table or group into a single value."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.functions.columns import ColumnOrName, as_column
from tabledoc.functions.xml_text import Layout, xml_text
from tabledoc.operators.numbering import (
    sort_globally,
    number_rows,
    pad_file_numbers,
    read_numbered,
)
from tabledoc.operators.ranking import top_rows_per_group
from tabledoc.sources.inputs import read_files
from tabledoc.sources.scratch import new_scratch_path
from tabledoc.sources.xml_files import write_in_file_order, write_xml


@dataclass(frozen=True)
class XmlFragments:
    """An XML document or sequence of fragments, represented as one fragment per row.

    Rows are sorted by ``order`` if given and otherwise keep their existing order. ``text`` renders each fragment
    only after ``rows`` is sorted, so the shuffle moves plain columns instead of XML.
    """

    rows: DataFrame
    text: Column
    order: Sequence[str] = ()

    def publish(self, path: str) -> DataFrame:
        """Write the fragments to ``path`` and return a DataFrame of ``piece_no`` and ``xml_text``.

        Concatenating the files in name order reproduces the fragments exactly. The rows are sorted once and staged
        in the shared scratch directory, which feeds both the output files and the returned DataFrame.
        """
        spark = self.rows.sparkSession
        schema = self.rows.schema
        staging_path = new_scratch_path(spark, "pieces")
        self._ordered().write.parquet(staging_path)
        pad_file_numbers(spark, staging_path)
        write_in_file_order(read_files(spark, staging_path, schema), self.text, path)
        return read_numbered(spark, staging_path, schema, "piece_no").select(
            "piece_no", self.text.alias("xml_text")
        )

    def write_lines(self, path: str) -> None:
        """Write one fragment per line. Concatenating the files in name order gives the complete output."""
        write_xml(self._ordered(), self.text, path)
        pad_file_numbers(self.rows.sparkSession, path)

    def _ordered(self) -> DataFrame:
        return sort_globally(self.rows, self.order) if self.order else self.rows


def wrap_in_root(
    df: DataFrame, element: Column, root: str, order: Sequence[str] = ()
) -> XmlFragments:
    """Build a document that nests each row's element under a single root element."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    start_df, end_df = (
        single_row_df.select(F.lit(tag).alias("_markup"))
        for tag in (f"<{root}>", f"</{root}>")
    )
    sections = [
        section.withColumn("_section", F.lit(index))
        for index, section in enumerate((start_df, df, end_df))
    ]
    fragments_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sections
    )
    return XmlFragments(
        fragments_df,
        F.coalesce("_markup", element),
        ["_section", *order] if order else (),
    )


def concat_in_order(position_col: str, text: Column) -> Column:
    """Return an aggregate that concatenates ``text`` in ``position_col`` order. The caller must bound group sizes."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(position_col, text.alias("text"))))[
            "text"
        ],
        "",
    )


def top_members_xml(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    member: Column,
    output_col: str,
) -> DataFrame:
    """Return one row per group, with the concatenated XML of its first ``limit`` rows in ``output_col``."""
    top_df = top_rows_per_group(df, keys, order, limit, "_place")
    return top_df.groupBy(*map(as_column, keys)).agg(
        concat_in_order("_place", member).alias(output_col)
    )


def xml_pages(
    df: DataFrame, order: Sequence[ColumnOrName], fragment: Column, page_size: int
) -> DataFrame:
    """Concatenate the ordered fragments into pages, returning ``page_no``, ``row_count`` and ``xml_data``."""
    numbered_df = number_rows(df, "_position", order)
    return numbered_df.groupBy(
        F.expr(f"(_position - 1) div {page_size:d} + 1 AS page_no")
    ).agg(
        F.count("*").cast("int").alias("row_count"),
        concat_in_order("_position", fragment).alias("xml_data"),
    )


def build_document_fragments(
    df: DataFrame,
    groups_df: DataFrame,
    *,
    head: Column,
    tail: Column,
    group_by: str,
    group_tag: str,
    group_attributes: Layout,
    member: Column,
    member_order: str,
) -> XmlFragments:
    """Build a document from ``head``, one element per group containing its members, and ``tail``.

    Start tags, members and end tags are separate rows, so a group of any size can be distributed across tasks.
    ``groups_df`` has one row per ``group_by`` value, with the columns referenced by ``group_attributes``.
    """
    start_tag = F.regexp_replace(
        xml_text(groups_df, group_attributes, group_tag), r"/>\z", ">"
    )
    group_keys = [F.lit(1).alias("_section"), as_column(group_by).alias("_group")]

    def stack_boundaries(opening: Column, closing: Column, position_col: str) -> Column:
        return F.stack(F.lit(2), F.lit(0), opening, F.lit(2), closing).alias(
            position_col, "_markup"
        )

    envelope_df = df.sparkSession.range(1, numPartitions=1).select(
        stack_boundaries(head, tail, "_section")
    )
    tags_df = groups_df.select(
        *group_keys, stack_boundaries(start_tag, F.lit(f"</{group_tag}>"), "_part")
    )
    members_df = df.select(
        "*",
        *group_keys,
        F.lit(1).alias("_part"),
        as_column(member_order).alias("_member"),
    )
    fragments_df = members_df.unionByName(
        tags_df, allowMissingColumns=True
    ).unionByName(envelope_df, allowMissingColumns=True)
    return XmlFragments(
        fragments_df,
        F.coalesce("_markup", member),
        ["_section", "_group", "_part", "_member"],
    )
