from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from tabledoc.jobs import profiles
from tabledoc.operators import profiling
from tabledoc.sources.inputs import read_table
from tests.helpers import tuples


def values_by_column(df) -> dict[str, list]:
    return {
        name: [v for v in column if v is not None]
        for name, column in df.toArrow().to_pydict().items()
    }


def assert_distinct_estimates(estimates, df):
    columns = values_by_column(df)
    assert [name for name, *_ in estimates] == list(columns)
    for name, value_count, estimate in estimates:
        distinct_count = len(set(columns[name]))
        assert estimate <= value_count == len(columns[name])
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count


def assert_frequent_values(actual, df, column_names):
    columns = values_by_column(df)
    tolerance = 0.001 * df.count()
    for name in column_names:
        counts, top_values = Counter(columns[name]), sorted(
            row[1:] for row in actual if row[0] == name
        )
        estimates = {value: estimate for _, value, estimate in top_values}
        assert [rank for rank, *_ in top_values] == list(
            range(1, min(10, len(counts)) + 1)
        )
        assert [estimate for *_, estimate in top_values] == sorted(
            estimates.values(), reverse=True
        )
        assert all(
            counts[value] and abs(counts[value] - estimate) <= tolerance
            for value, estimate in estimates.items()
        )
        max_omitted_count = max(
            (count for value, count in counts.items() if value not in estimates),
            default=0,
        )
        assert all(
            max_omitted_count <= counts[value] + 2 * tolerance for value in estimates
        )


def test_table_inventory(spark, data_dir):
    inventory = profiles.table_inventory(spark, data_dir).collect()
    assert sorted(row.table_name for row in inventory) == sorted(
        profiles.INVENTORIED_TABLES
    )
    assert len(inventory) == 12
    for row in inventory:
        path = Path(data_dir, f"{row.table_name}.parquet")
        stats = [file.stat() for file in (path.iterdir() if path.is_dir() else [path])]
        assert (row.table_namespace, row.table_type) == (data_dir, "BASE TABLE")
        assert (row.row_count, row.column_count) == pq.read_table(path).shape
        assert (row.file_count, row.size_bytes) == (
            len(stats),
            sum(stat.st_size for stat in stats),
        )
        assert (
            abs(row.modified_at.timestamp() - max(stat.st_mtime for stat in stats)) < 1
        )


def test_distinct_estimates(spark, data_dir):
    records_df = read_table(spark, data_dir, "wide_records")
    assert_distinct_estimates(
        tuples(profiles.approx_column_distincts(spark, data_dir)), records_df
    )


def test_frequent_values(spark, data_dir):
    actual = tuples(profiles.approx_frequent_values(spark, data_dir))
    assert_frequent_values(
        actual,
        read_table(spark, data_dir, "wide_records"),
        ["column2", "column7", "column10"],
    )


def test_sketches_stay_within_error_bounds_when_capacity_is_exceeded(spark):
    df = spark.range(400_000).selectExpr(
        "string(id) AS unique",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 = 1 THEN '' ELSE id || '' END AS skewed",
    )
    assert_frequent_values(
        tuples(profiling.frequent_values(df, df.columns)), df, df.columns
    )
    assert_distinct_estimates(tuples(profiling.distinct_estimates(df)), df)


def test_length_quantiles(spark, data_dir):
    quantiles = tuples(profiles.approx_text_length_quantiles(spark, data_dir))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 15
    for source, percentile, value_count, max_length, estimate in quantiles:
        table, column = source.split(".")
        lengths = sorted(
            map(
                len,
                pq.read_table(f"{data_dir}/{table}.parquet")[column]
                .drop_null()
                .to_pylist(),
            )
        )
        assert (value_count, max_length) == (len(lengths), max(lengths, default=None))
        if not lengths:
            assert estimate is None
            continue
        target_rank = len(lengths) * percentile / 100
        tolerance = 0.002 * len(lengths) + 1
        assert estimate in lengths
        assert (
            bisect_left(lengths, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(lengths, estimate) + tolerance
        )
