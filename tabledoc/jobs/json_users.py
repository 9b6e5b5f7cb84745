"""Jobs for JSON exports of user accounts. Exports are deduplicated, and invalid exports yield no users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.json_fields import (
    elements,
    fragment,
    kind,
    scalar,
    size,
    string,
)
from tabledoc.functions.shapes import Shape
from tabledoc.functions.temporal import parse_iso_timestamp
from tabledoc.jobs import sql_parts
from tabledoc.jobs.sql_parts import json_array, json_at, json_scalar, json_string
from tabledoc.operators.copies import deduplicate_by_id
from tabledoc.operators.documents import shred_json, unnest
from tabledoc.operators.matching import count_matches
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.inputs import read_table
from tabledoc.tables.staging import temporary_table
from tabledoc.tables.stored import Database

USER_IDENTITY_FIELDS = {"user_id": scalar("$.id"), "user_name": scalar("$.name")}
USER_FIELDS = {
    **USER_IDENTITY_FIELDS,
    "email": scalar("$.email"),
    "is_active": scalar("$.active"),
}
ROLE_FIELDS = {"role_list": elements("$.roles", {"role_name": scalar("$")})}
GRANT_FIELDS = {
    "is_active": scalar("$.active"),
    "role_list": elements("$.roles", {"role_name": string("$")}),
}
METADATA_FIELDS = {
    "timestamp_text": scalar("$.metadata.timestamp"),
    "doc_version": scalar("$.metadata.version"),
}

PARSED_EXPORTS = f"""(
    SELECT document_id, {sql_parts.json_document("json_data")} AS document FROM (SELECT DISTINCT * FROM user_documents)
)"""
USER_ENTRIES = f"""(
    SELECT *, {json_scalar("entry", "id")} AS user_id, {json_scalar("entry", "name")} AS user_name,
           {json_scalar("entry", "email")} AS email, {json_scalar("entry", "active")} AS is_active
    FROM (
        SELECT document_id, timestamp_text, CAST(generate_subscripts(users, 1) - 1 AS INT) AS user_pos,
               unnest(users) AS entry
        FROM (SELECT document_id, {json_array("document", "users")} AS users,
                     {json_scalar("document", "metadata", "timestamp")} AS timestamp_text FROM {PARSED_EXPORTS})
    )
)"""
ROLE_ENTRIES = f"""(
    SELECT *, CAST(generate_subscripts(roles, 1) - 1 AS INT) AS role_pos, unnest(roles) AS role
    FROM (SELECT *, {json_array("entry", "roles")} AS roles FROM {USER_ENTRIES})
)"""


def json_open_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each export's ``users`` array into one row per element, of any JSON type, with its type and value.

    Scalars are returned as text, and objects and arrays as JSON strings.
    """
    shape = {
        "value_kind": kind("$"),
        "user_id": scalar("$.id"),
        "value": scalar("$"),
        "json": fragment("$"),
    }
    return (
        _read_user_entries(spark, data_dir, shape)
        .withColumn("value", F.coalesce("value", "json"))
        .drop("json")
    )


def json_open_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested ``users`` and ``roles`` arrays into one row per user and role."""
    return _explode_user_roles(
        _read_user_entries(spark, data_dir, {**USER_IDENTITY_FIELDS, **ROLE_FIELDS})
    )


JSON_OPEN_NESTED_SQL = f"""
SELECT document_id, user_pos, role_pos, user_id, user_name, {json_scalar("role")} AS role_name FROM {ROLE_ENTRIES}
"""


def json_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose ``active`` field is the boolean ``true`` or the string ``"true"``."""
    return _filter_active_users(_read_user_entries(spark, data_dir, USER_FIELDS))


JSON_ACTIVE_USERS_SQL = f"""
SELECT document_id, user_pos, user_id, user_name, email FROM {USER_ENTRIES} WHERE is_active = 'true'
"""


def json_user_directory(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Parse the exports once, save tables of users, user roles, metadata and active users, and return the users."""
    shape = {
        "users": elements(
            "$.users", {**USER_FIELDS, "roles": fragment("$.roles"), **ROLE_FIELDS}
        ),
        **METADATA_FIELDS,
    }
    with temporary_table(_shred_exports(spark, data_dir, shape)) as staged:
        users = unnest(staged.rows.drop(*METADATA_FIELDS), "users", "user_pos")
        outputs = {
            "users": users.drop(*ROLE_FIELDS),
            "user_roles": _explode_user_roles(users),
            "export_metadata": staged.rows.drop("users"),
            "active_users": _filter_active_users(users),
        }
        return Database(spark, database_dir).save_all(outputs)["users"]


def json_metadata_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each export's metadata and user count, and parse its timestamp, rounded to the nearest second.

    Exports are deduplicated after parsing, when the rows are narrow, to avoid shuffling the raw documents.
    """
    shape = {
        **METADATA_FIELDS,
        "users_kind": kind("$.users"),
        "users_size": size("$.users"),
    }
    exports = shred_json(
        repartition_if_small(read_table(spark, data_dir, "user_documents")),
        "json_data",
        shape,
    )
    return exports.select(
        "document_id",
        *METADATA_FIELDS,
        parse_iso_timestamp("timestamp_text").alias("exported_at"),
        F.expr("if(users_kind = 'array', users_size, NULL) AS user_count"),
    ).distinct()


JSON_METADATA_TIMES_SQL = f"""
SELECT document_id, {json_scalar("document", "metadata", "timestamp")} AS timestamp_text,
       {json_scalar("document", "metadata", "version")} AS doc_version,
       nullif({sql_parts.iso_second("timestamp_text")} + to_seconds(regexp_matches(timestamp_text, '[.][5-9]')::INT),
              TIMESTAMP '10000-01-01') AS exported_at,
       CAST(CASE WHEN json_type({json_at("document", "users")}) = 'ARRAY'
                 THEN len({json_array("document", "users")}) END AS INT) AS user_count
FROM {PARSED_EXPORTS}
"""


def latest_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user across overlapping, late-arriving and duplicate exports.

    Records are ordered by export timestamp; exports without a valid one count as oldest. Ties go to the highest
    document ID, then to the last entry. Partial aggregation leaves one row per user per task before the shuffle.
    """
    shape = {
        "users": elements("$.users", USER_FIELDS),
        "exported_at": METADATA_FIELDS["timestamp_text"],
    }
    exports = _shred_exports(spark, data_dir, shape)
    timestamped_exports = exports.withColumn(
        "exported_at", parse_iso_timestamp("exported_at", rounded=False)
    )
    latest_record = F.max(
        F.struct(
            "exported_at", "document_id", "user_pos", "user_name", "email", "is_active"
        )
    )
    return (
        unnest(timestamped_exports, "users", "user_pos")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(latest_record.alias("latest"), F.count("*").alias("entry_count"))
        .select(
            "user_id",
            "latest.user_name",
            "latest.email",
            "latest.is_active",
            "latest.document_id",
            "entry_count",
        )
    )


LATEST_USER_STATE_SQL = f"""
SELECT user_id, user_name, email, is_active, document_id, count(*) OVER (PARTITION BY user_id) AS entry_count
FROM {USER_ENTRIES} WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY {sql_parts.iso_second("timestamp_text")} DESC NULLS LAST, document_id DESC, user_pos DESC
) = 1
"""


def extract_role_grants(
    exports: DataFrame, user_shape: Shape | None = None
) -> DataFrame:
    """Return ``document_id``, ``is_active``, ``role_name`` and ``user_shape`` fields per string-valued user role."""
    shape = {"users": elements("$.users", {**GRANT_FIELDS, **(user_shape or {})})}
    users = unnest(shred_json(exports, "json_data", shape).drop("json_data"), "users")
    return unnest(users, "role_list").filter("role_name IS NOT NULL")


def role_counts_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit access by joining active users to employees on email and counting employees per department and role.

    Email addresses are trimmed and lowercased before joining. Also counts the exports in which the role appears.
    """
    normalised_email = F.expr("lower(trim(email)) AS address")
    employees = read_table(spark, data_dir, "employees").select(
        normalised_email, "department"
    )
    grants = (
        extract_role_grants(
            repartition_if_small(read_table(spark, data_dir, "user_documents")),
            {"email": string("$.email")},
        )
        .filter("is_active = 'true' AND email IS NOT NULL")
        .select(normalised_email, "role_name", "document_id")
    )
    counts = count_matches(
        employees,
        grants,
        on="address",
        group="department",
        label="role_name",
        item="document_id",
    )
    return counts.withColumnsRenamed(
        {"member_count": "employee_count", "item_count": "document_count"}
    )


ROLE_COUNTS_BY_DEPARTMENT_SQL = f"""
SELECT department, {json_string("role")} AS role_name,
       count(DISTINCT employee_id) AS employee_count, count(DISTINCT document_id) AS document_count
FROM {ROLE_ENTRIES} JOIN employees e ON lower(trim({json_string("entry", "email")}, ' ')) = lower(trim(e.email, ' '))
WHERE is_active = 'true' AND role_name IS NOT NULL
GROUP BY ALL
"""


def _shred_exports(spark: SparkSession, data_dir: str, shape: Shape) -> DataFrame:
    exports = deduplicate_by_id(
        read_table(spark, data_dir, "user_documents"), "document_id"
    )
    return shred_json(exports, "json_data", shape).drop("json_data")


def _read_user_entries(
    spark: SparkSession, data_dir: str, user_shape: Shape
) -> DataFrame:
    return unnest(
        _shred_exports(spark, data_dir, {"users": elements("$.users", user_shape)}),
        "users",
        "user_pos",
    )


def _explode_user_roles(users: DataFrame) -> DataFrame:
    roles = unnest(users, "role_list", "role_pos")
    return roles.select(
        "document_id", "user_pos", "role_pos", *USER_IDENTITY_FIELDS, "role_name"
    )


def _filter_active_users(users: DataFrame) -> DataFrame:
    return users.filter("is_active = 'true'").select(
        "document_id", "user_pos", *USER_IDENTITY_FIELDS, "email"
    )
