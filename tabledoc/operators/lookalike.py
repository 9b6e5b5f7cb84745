"""Fit a model of a table's distributions and generate synthetic rows from the model alone.

Columns are modelled in groups. Each group is stratified by its leading column, and the model stores each stratum's
row count along with the quantiles and null rate of the group's numeric columns. This preserves skew, nulls and
dependencies within a group without assuming a particular distribution. Every value of a non-numeric leading column
is its own stratum, so the model is itself a distributed table.

Numeric columns are integers or decimals of up to 18 digits, and are modelled as unscaled integers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField, StructType

from tabledoc.functions.columns import as_column, quote_identifier
from tabledoc.functions.draws import DeterministicRandom
from tabledoc.operators.generate import DEFAULT_SEED, series
from tabledoc.sources.scratch import materialize

NUMBER_STRATA = 16
QUANTILE_STEPS = 256
QUANTILE_ACCURACY = 10_000
# A stratum gets one sampling slot per source row. Slot offsets are computed by shard and looked up by block.
SLOT_SHARDS = 4_096
SLOTS_PER_BLOCK = 256


@dataclass(frozen=True)
class ColumnGroup:
    """A leading column of any type, and the numeric columns that depend on it."""

    leader: str
    followers: tuple[str, ...] = ()

    def numbers(self, schema: StructType) -> list[str]:
        """Return the names of the numeric columns, which are sampled from quantiles."""
        is_numeric = isinstance(
            schema[self.leader].dataType, (IntegralType, DecimalType)
        )
        return [self.leader, *self.followers] if is_numeric else list(self.followers)


def fit_strata_model(df: DataFrame, groups: Sequence[ColumnGroup]) -> DataFrame:
    """Fit a model with one row per group and stratum, each covering the slot range ``[first_slot, end_slot)``."""
    numeric_fields = {
        name: df.schema[name] for group in groups for name in group.numbers(df.schema)
    }
    unscaled_df = df.withColumns(
        {name: _to_units(field) for name, field in numeric_fields.items()}
    )

    def fit_group(group: ColumnGroup) -> DataFrame:
        stratum = (
            _number_stratum(unscaled_df, group)
            if group.leader in numeric_fields
            else as_column(group.leader)
        )
        stats_df = _describe_strata(unscaled_df, stratum, group.numbers(df.schema))
        return stats_df.select(F.lit(group.leader).alias("leader"), "*")

    return _assign_slot_ranges(
        materialize(reduce(DataFrame.union, map(fit_group, groups)))
    )


def generate(
    model_df: DataFrame,
    groups: Sequence[ColumnGroup],
    schema: StructType,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``size`` rows, numbered in ``id``, with the groups' columns cast to their types in ``schema``.

    Each row samples a slot and finds its stratum by joining on the slot's block. Blocks are equally likely, so the
    join stays balanced however skewed the strata are.
    """
    df, rng, columns = (
        series(model_df.sparkSession, size),
        DeterministicRandom(F.col("id"), seed),
        {},
    )
    slot_count = model_df.agg(F.max("end_slot")).first()[0] or 1
    blocks = F.expr(
        f"explode(sequence(first_slot div {SLOTS_PER_BLOCK}, (end_slot - 1) div {SLOTS_PER_BLOCK}))"
    )
    for index, group in enumerate(groups):
        strata_df = model_df.filter(F.col("leader") == group.leader).withColumn(
            "block", blocks
        )
        slots_df = df.withColumn(
            "slot", rng.below(f"{group.leader}/stratum", slot_count)
        )
        joined_df = slots_df.withColumn(
            "block", F.expr(f"slot div {SLOTS_PER_BLOCK}")
        ).join(strata_df, "block")
        sampled_cols = {
            group.leader: F.col("stratum").cast(schema[group.leader].dataType)
        }
        for position, name in enumerate(group.numbers(schema)):
            sampled_cols[name] = _sample_number(
                F.col("numbers")[position], schema[name], rng
            )
        group_struct = F.struct(
            *(value.alias(name) for name, value in sampled_cols.items())
        ).alias(f"group{index}")
        df = joined_df.filter("first_slot <= slot AND slot < end_slot").select(
            *df.columns, group_struct
        )
        columns |= {name: F.col(f"group{index}")[name] for name in sampled_cols}
    return df.select(
        "id", *(columns[name].alias(name) for name in schema.names if name in columns)
    )


def _scale(field: StructField) -> int:
    return field.dataType.scale if isinstance(field.dataType, DecimalType) else 0


def _to_units(field: StructField) -> Column:
    return (as_column(field.name) * 10 ** _scale(field)).cast("bigint")


def _quantiles(name: str, probabilities: Sequence[float]) -> Column:
    literals = ", ".join(f"{probability}D" for probability in probabilities)
    return F.percentile_approx(
        as_column(name), F.expr(f"array({literals})"), QUANTILE_ACCURACY
    )


def _number_stratum(df: DataFrame, group: ColumnGroup) -> Column:
    """Bucket the leading column by quantile per null pattern, so a sparse dependent column gets all the buckets."""
    pattern = F.concat_ws(
        ",",
        *(
            as_column(name).isNull().cast("string")
            for name in (group.leader, *group.followers)
        ),
    )
    probabilities = [step / NUMBER_STRATA for step in range(1, NUMBER_STRATA)]
    pattern_bounds = (
        df.groupBy(pattern).agg(_quantiles(group.leader, probabilities)).collect()
    )
    buckets = [
        F.when(pattern == nulls, _bucket_index(group.leader, bounds or []))
        for nulls, bounds in pattern_bounds
    ]
    return F.concat_ws(":", pattern, *buckets)


def _bucket_index(name: str, bounds: Sequence[int]) -> Column:
    """Return a value's bucket index. Each bound gets its own bucket, because duplicate values cluster there."""
    value = quote_identifier(name)
    branches = [
        f"WHEN {value} <= {bound} THEN {2 * n} + int({value} = {bound})"
        for n, bound in enumerate(bounds)
    ]
    return F.expr(
        f"CASE {' '.join(branches)} WHEN {value} IS NOT NULL THEN {2 * len(bounds)} END"
    )


def _describe_strata(
    df: DataFrame, stratum: Column, numeric_cols: Sequence[str]
) -> DataFrame:
    """Summarize each stratum. Quantiles span the exact min to max, with cosine spacing that is densest in the tails."""
    probabilities = [
        (1 - math.cos(math.pi * step / QUANTILE_STEPS)) / 2
        for step in range(1, QUANTILE_STEPS)
    ]

    def describe_column(name: str) -> Column:
        value = as_column(name)
        quantiles = F.concat(
            F.array(F.min(value)),
            _quantiles(name, probabilities),
            F.array(F.max(value)),
        )
        return F.struct(F.count(value) / F.count("*"), quantiles)

    stats_type = "array<struct<filled_share: double, steps: array<bigint>>>"
    return (
        df.groupBy(stratum.alias("stratum"))
        .agg(
            F.count("*").alias("size"),
            F.array(*map(describe_column, numeric_cols))
            .cast(stats_type)
            .alias("numbers"),
        )
        .withColumn("stratum", F.col("stratum").cast("string"))
    )


def _assign_slot_ranges(strata_df: DataFrame) -> DataFrame:
    """Assign each group's slot ranges by a cumulative sum of stratum sizes: within shards, then over shard totals."""
    sharded_df = strata_df.withColumn(
        "shard", F.pmod(F.hash("stratum"), F.lit(SLOT_SHARDS))
    )
    shard_totals_df = sharded_df.groupBy("leader", "shard").agg(
        F.sum("size").alias("total")
    )
    shard_offset = F.sum("total").over(
        Window.partitionBy("leader").orderBy("shard")
    ) - F.col("total")
    running_total = F.sum("size").over(
        Window.partitionBy("leader", "shard").orderBy("stratum")
    )
    return (
        sharded_df.join(
            shard_totals_df.select("leader", "shard", shard_offset.alias("before")),
            ["leader", "shard"],
        )
        .withColumn("end_slot", F.col("before") + running_total)
        .selectExpr(
            "leader", "stratum", "end_slot - size AS first_slot", "end_slot", "numbers"
        )
    )


def _sample_number(
    stats: Column, field: StructField, rng: DeterministicRandom
) -> Column:
    """Sample a value between two adjacent quantiles of the row's stratum, or null at the stratum's null rate."""
    quantiles = stats["steps"]
    step = (
        F.acos(1 - 2 * rng.fraction(f"{field.name}/step")) * (QUANTILE_STEPS / math.pi)
    ).cast("int")
    low, high = (F.get(quantiles, index).cast("double") for index in (step, step + 1))
    interpolated = F.rint(
        low + (high - low) * rng.fraction(f"{field.name}/within")
    ).try_cast("bigint")
    # Clamp, because floating-point error may overshoot the exact min and max.
    unscaled = F.least(
        F.greatest(interpolated, F.get(quantiles, 0)), F.get(quantiles, QUANTILE_STEPS)
    )
    value = (
        unscaled * F.lit(Decimal(1).scaleb(-_scale(field)))
        if _scale(field)
        else unscaled
    )
    return F.when(
        rng.fraction(f"{field.name}/filled") < stats["filled_share"],
        value.cast(field.dataType),
    )
