"""Reports on a database's catalog of schemas, objects and columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.text import fill_template
from tabledoc.operators.hierarchy import find_roots
from tabledoc.operators.joins import lookup_join, nest_children, paginate_children
from tabledoc.operators.products import (
    tiled_cross_join,
    prefix_columns,
    preview_cross_join,
)
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.inputs import (
    limit_scan_files,
    literal_rows,
    read_table,
    read_tables,
)
from tabledoc.tables.stored import Database

# Maps each object type code to its object class.
OBJECT_CLASSES = {
    "U": "table",
    "IT": "table",
    "V": "view",
    "P": "routine",
    "FN": "routine",
    "TR": "routine",
    "PK": "constraint",
    "F": "constraint",
    "D": "constraint",
}
NO_PARENT = 0


def with_schema_names(objects: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``schema_name`` to each object, dropping objects with no matching schema."""
    return lookup_join(objects, schemas, ["schema_id"], spread_by="object_id").select(
        *objects.columns, "schema_name"
    )


def with_owner_names(
    columns: DataFrame, objects: DataFrame, schemas: DataFrame
) -> DataFrame:
    """Add ``object_name`` and ``schema_name`` to each catalog column, dropping unmatched rows."""
    owners = objects.select("object_id", "object_name", "schema_id")
    joined = lookup_join(columns, owners, ["object_id"], spread_by="column_no")
    return lookup_join(
        joined,
        schemas,
        ["schema_id"],
        spread_by=F.struct("object_id", "column_no"),
        costly_rows=True,
    )


def catalog_object_report(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save a report of all objects with their schema and unquoted qualified name, ordered by ID."""
    objects = with_schema_names(
        *read_tables(spark, data_dir, "catalog_objects", "catalog_schemas")
    )
    report = objects.withColumn(
        "full_name", fill_template("{schema_name}.{object_name}")
    )
    return Database(spark, database_dir).save(
        "object_report", report.orderBy("object_id")
    )


CATALOG_OBJECT_REPORT_SQL = """
SELECT o.*, schema_name, schema_name || '.' || object_name AS full_name
FROM catalog_objects o JOIN catalog_schemas USING (schema_id)
"""


def values_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects by schema and class using an inline lookup table, excluding unmapped object types."""
    classes = literal_rows(
        spark, OBJECT_CLASSES.items(), "object_type string, object_class string"
    )
    return (
        read_table(spark, data_dir, "catalog_objects")
        .join(F.broadcast(classes), "object_type")
        .groupBy("schema_id", "object_class")
        .agg(
            F.count("*").alias("object_count"),
            F.max("modify_date").alias("last_modified"),
        )
    )


VALUES_SOURCE_SQL = """
SELECT schema_id, object_class, count(*) AS object_count, max(modify_date) AS last_modified
FROM catalog_objects
JOIN (VALUES ('U', 'table'), ('IT', 'table'), ('V', 'view'), ('P', 'routine'), ('FN', 'routine'), ('TR', 'routine'),
             ('PK', 'constraint'), ('F', 'constraint'), ('D', 'constraint')) classes(object_type, object_class)
USING (object_type)
GROUP BY ALL
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column with its fully qualified ``schema.object.column`` name."""
    columns = with_owner_names(
        *read_tables(
            spark, data_dir, "catalog_columns", "catalog_objects", "catalog_schemas"
        )
    )
    full_name = fill_template("{schema_name}.{object_name}.{column_name}")
    return columns.select(
        "object_id", "column_no", full_name.alias("full_name"), "type_name"
    )


JOIN_INNER_SQL = """
SELECT object_id, column_no, schema_name || '.' || object_name || '.' || column_name AS full_name, type_name
FROM catalog_columns JOIN catalog_objects USING (object_id) JOIN catalog_schemas USING (schema_id)
"""


def join_nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each object's columns into an ordered array, which is empty for objects with no columns."""
    objects = read_table(spark, data_dir, "catalog_objects").select(
        "object_id", "object_name"
    )
    columns = read_table(spark, data_dir, "catalog_columns")
    column_details = columns.select(
        "object_id", "column_no", "column_name", "type_name"
    )
    nested = nest_children(objects, column_details, ["object_id"], "column_list")
    return nested.selectExpr(
        "object_id", "object_name", "size(column_list) AS column_count", "column_list"
    )


JOIN_NEST_CHILDREN_SQL = """
SELECT object_id, object_name, CAST(count(column_no) AS INT) AS column_count,
       coalesce(list(struct_pack(column_no, column_name, type_name) ORDER BY column_no)
                FILTER (column_no IS NOT NULL), []) AS column_list
FROM catalog_objects LEFT JOIN catalog_columns USING (object_id)
GROUP BY object_id, object_name
"""


def join_nest_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each object's ordered columns so that array size stays bounded regardless of column count."""
    objects = read_table(spark, data_dir, "catalog_objects").select(
        "object_id", "object_name"
    )
    columns = read_table(spark, data_dir, "catalog_columns")
    column_details = columns.select(
        "object_id", "column_no", "column_name", "type_name"
    )
    return paginate_children(
        objects, column_details, ["object_id"], "column_list", page_size
    )


JOIN_NEST_PAGES_SQL = """
SELECT object_id, object_name, page_no,
       coalesce(list(struct_pack(column_no, column_name, type_name) ORDER BY column_no)
                FILTER (column_no IS NOT NULL), []) AS column_list
FROM (
    SELECT *, (row_number() OVER (PARTITION BY object_id ORDER BY column_no) + 99) // 100 AS page_no
    FROM catalog_objects LEFT JOIN catalog_columns USING (object_id)
)
GROUP BY object_id, object_name, page_no
"""


def join_cross(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save the cross join of objects and schemas, prefixing columns to avoid name collisions."""
    objects = read_table(spark, data_dir, "catalog_objects").select(
        "object_id", "object_name", "schema_id"
    )
    pairs = tiled_cross_join(
        prefix_columns(repartition_if_small(objects), "o_"),
        prefix_columns(read_table(spark, data_dir, "catalog_schemas"), "s_"),
    )
    return Database(spark, database_dir).save("object_schema_pairs", pairs)


JOIN_CROSS_SQL = """
SELECT o.object_id AS o_object_id, o.object_name AS o_object_name, o.schema_id AS o_schema_id,
       s.schema_id AS s_schema_id, s.schema_name AS s_schema_name
FROM catalog_objects o, catalog_schemas s
"""


def join_cross_bounded(
    spark: SparkSession, data_dir: str, limit: int = 1_000
) -> DataFrame:
    """Preview ``limit`` distinct rows of a three-way cross join of objects that is too large to compute in full."""
    objects = limit_scan_files(
        read_table(spark, data_dir, "catalog_objects"), limit
    ).select("object_id", "object_name")
    return preview_cross_join({"o1_": objects, "o2_": objects, "o3_": objects}, limit)


def catalog_object_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each object's root ancestor and the size of its hierarchy, to show the impact of dropping a table.

    Objects whose parent chain reaches a cycle get nulls.
    """
    objects = read_table(spark, data_dir, "catalog_objects")
    ancestry = find_roots(
        objects, "object_id", F.nullif("parent_object_id", F.lit(NO_PARENT))
    )
    family_sizes = ancestry.groupBy("root").agg(F.count("*").alias("family_size"))
    return lookup_join(
        ancestry, family_sizes, ["root"], spread_by="node", how="left"
    ).selectExpr(
        "node AS object_id",
        "root AS root_object_id",
        "CAST(links AS int) AS chain_length",
        "family_size",
    )


CATALOG_OBJECT_ANCESTRY_SQL = """
WITH RECURSIVE traced(object_id, root_object_id, chain_length) AS (
    SELECT object_id, object_id, 0 FROM catalog_objects
    WHERE parent_object_id = 0 OR parent_object_id NOT IN (SELECT object_id FROM catalog_objects)
    UNION ALL
    SELECT child.object_id, root_object_id, chain_length + 1
    FROM catalog_objects child JOIN traced ON child.parent_object_id = traced.object_id AND child.parent_object_id != 0
)
SELECT object_id, root_object_id, chain_length, family_size
FROM catalog_objects
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_object_id) AS family_size FROM traced) USING (object_id)
"""
