"""Jobs for events with JSON properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions import json_fields
from tabledoc.functions.numeric import integer_average, parse_int
from tabledoc.jobs import sql_parts
from tabledoc.operators.documents import shred_json
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.inputs import read_table


def event_props_summary(
    spark: SparkSession, data_dir: str, threshold: int = 50
) -> DataFrame:
    """Filter to events whose property ``k`` is an integer above ``threshold`` and aggregate by event type."""
    events = repartition_if_small(
        read_table(spark, data_dir, "events").select("event_type", "value", "props")
    )
    return (
        shred_json(events, "props", {"k": json_fields.scalar("$.k")})
        .withColumn("k", parse_int("k"))
        .filter(F.col("k") > threshold)
        .groupBy("event_type")
        .agg(
            F.count("*").alias("event_count"),
            integer_average("k").alias("avg_k"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


EVENT_PROPS_SUMMARY_SQL = f"""
WITH parsed AS (SELECT *, {sql_parts.json_document("props")} AS document FROM events),
     texts AS (SELECT *, {sql_parts.json_scalar("document", "k")} AS k_text FROM parsed)
SELECT event_type, count(*) AS event_count, {sql_parts.integer_average("k")} AS avg_k,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, TRY_CAST(k_text AS INT) AS k FROM texts WHERE regexp_full_match(k_text, '-?[0-9]+'))
WHERE k > 50 GROUP BY event_type
"""
