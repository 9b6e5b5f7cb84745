import json
import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabledoc.jobs import generators
from tabledoc.operators import generate, lookalike
from tabledoc.operators.lookalike import ColumnGroup
from tabledoc.sources.inputs import read_table
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    get_physical_plan,
    session_settings,
    tuples,
)
from tests.test_functions import GUID_PATTERN


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_uniform_and_independent(samples: dict[str, tuple[pd.Series, int]]):
    values = pd.DataFrame(
        {name: column.astype("int64") for name, (column, _) in samples.items()}
    )
    sampling_error = len(values) ** -0.5
    for name, (_, bound) in samples.items():
        empirical_cdf = np.bincount(values[name], minlength=bound).cumsum() / len(
            values
        )
        assert (
            np.abs(empirical_cdf - np.arange(1, bound + 1) / bound).max()
            < 3 * sampling_error
        ), name
    assert (
        np.abs(values.corr().to_numpy() - np.eye(len(samples))).max()
        < 5 * sampling_error
    )


@pytest.mark.parametrize("size", [1_000, 10_000, 100_000])
def test_random_wide_rows(spark, size):
    pdf = to_pandas(generate.random_wide(spark, size))
    assert list(pdf.row_id) == list(range(1, size + 1))
    assert pdf.column6.is_unique and pdf.column6.map(GUID_PATTERN.fullmatch).all()
    assert_uniform_and_independent(
        {
            "column1": (pdf.column1, 10_000),
            "column2": (pdf.column2.str.removeprefix("Value_"), 1_000),
            "column3": (pdf.column3 * 100, 100_000),
            "column4": (
                (datetime(2026, 1, 1) - pdf.column4) / pd.Timedelta(days=1),
                3_650,
            ),
            "column5": (pdf.column5, 2),
            "column7": (pdf.column7.str.removeprefix("Description_"), 5_000),
            "column8": (pdf.column8, 50_000),
            "column9": (pdf.column9 * 100, 1_000_000),
            "column10": (pdf.column10.str.removeprefix("LongText_").str.count("X"), 50),
        }
    )


@pytest.mark.parametrize("size", [500, 5_000, 50_000])
def test_json_payloads(spark, size):
    payloads = to_pandas(generate.json_payloads(spark, size)).payload
    payload_pattern = re.compile(
        rf'\{{ "id": (0|[1-9]\d*), "value": "{GUID_PATTERN.pattern}", "flag": [01] \}}'
    )
    assert payloads.map(payload_pattern.fullmatch).all()
    parsed = pd.DataFrame(map(json.loads, payloads))
    assert parsed.value.is_unique
    assert_uniform_and_independent({"id": (parsed.id, 1_000), "flag": (parsed.flag, 2)})


@pytest.mark.parametrize(
    "job", [generators.gen_random_wide, generators.gen_json_payloads]
)
def test_output_depends_on_seed_not_partitioning(spark, awkward_dir, job, monkeypatch):
    single_task_rows = to_multiset(job(spark, awkward_dir))
    monkeypatch.setattr(generate, "MOST_ROWS_PER_TASK", 7)
    assert to_multiset(job(spark, awkward_dir)) == single_task_rows
    assert not to_multiset(job(spark, awkward_dir, seed=43)) & single_task_rows


def test_generated_timestamps_follow_row_number_and_wrap_daily(spark):
    df = generate.timed_rows(spark, 1_000_000, after_key=10).where(
        "row_id IN (86409, 86410, 1000010)"
    )
    assert tuples(df) == [
        (86_409, "Dummy 86409", datetime(2024, 1, 1, 23, 59, 59)),
        (86_410, "Dummy 86410", datetime(2024, 1, 1)),
        (1_000_010, "Dummy 1000010", datetime(2024, 1, 1, 13, 46, 40)),
    ]


def assert_similar_distributions(
    source: pd.DataFrame,
    synthetic: pd.DataFrame,
    categorical_cols,
    numeric_cols,
    column_pairs,
):
    tolerance = 0.02 + 3 * len(source) ** -0.5
    for name in [*categorical_cols, *numeric_cols]:
        assert (
            abs(source[name].isna().mean() - synthetic[name].isna().mean()) <= tolerance
        ), name
    for name in categorical_cols:
        assert set(synthetic[name].dropna()) <= set(source[name])
        count_diff = (
            source[name]
            .value_counts()
            .sub(synthetic[name].value_counts(), fill_value=0)
        )
        assert count_diff.abs().max() / len(source) <= tolerance, name
    for name in numeric_cols:
        assert (
            source[name].dropna().min()
            <= synthetic[name].dropna().min()
            <= synthetic[name].dropna().max()
        )
        assert synthetic[name].dropna().max() <= source[name].dropna().max()
        samples = [
            np.sort(pdf[name].dropna().astype(float)) for pdf in (source, synthetic)
        ]
        source_cdf, synthetic_cdf = (
            np.searchsorted(sample, np.concatenate(samples)) / len(sample)
            for sample in samples
        )
        assert np.abs(source_cdf - synthetic_cdf).max() <= tolerance, name
    for pair in column_pairs:
        source_rho, synthetic_rho = (
            pdf[pair].dropna().astype(float).rank().corr().iloc[0, 1]
            for pdf in (source, synthetic)
        )
        assert abs(source_rho - synthetic_rho) <= 0.05 + 2 * tolerance, pair


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_fitted_rows_match_source_distribution(spark, data_dir):
    source = to_pandas(read_table(spark, data_dir, "wide_records"))
    synthetic = to_pandas(generators.gen_fitted_wide(spark, data_dir))
    assert sorted(synthetic.row_id) == list(range(1, len(source) + 1))
    column_pairs = [["column1", "column9"], ["column3", "column5"]]
    assert_similar_distributions(
        source,
        synthetic,
        ["column2", "column5"],
        ["column1", "column3", "column9"],
        column_pairs,
    )


def test_model_preserves_ties_rare_values_and_negative_correlation(spark):
    source_df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS code",
        "int(if(id % 3 = 1, 500, id % 1000)) AS x",
        "-x * x AS y",
    )
    groups = [ColumnGroup("code"), ColumnGroup("x", ("y",))]
    model = lookalike.fit_strata_model(source_df, groups)
    code_counts_df = model.where("leader = 'code'").selectExpr(
        "stratum", "end_slot - first_slot"
    )
    assert to_multiset(code_counts_df) == to_multiset(source_df.groupBy("code").count())
    with session_settings(spark, LARGE_DATA_CONF):
        synthetic = lookalike.generate(model, groups, source_df.schema, 150_000)
        assert "Broadcast" not in get_physical_plan(synthetic)
        synthetic = to_pandas(synthetic)
    assert len(synthetic) == 150_000 and synthetic.code.nunique() > 60_000
    assert_similar_distributions(
        to_pandas(source_df), synthetic, ["code"], ["x", "y"], [["x", "y"]]
    )


def test_model_preserves_long_tails_and_sparse_column_correlation(spark):
    source_df = spark.range(100_000).selectExpr(
        "id AS x", "if(id >= 95000, id, NULL) AS y", "1e12BD div (id + 1) AS z"
    )
    groups = [ColumnGroup("x", ("y",)), ColumnGroup("z")]
    synthetic = to_pandas(
        lookalike.generate(
            lookalike.fit_strata_model(source_df, groups),
            groups,
            source_df.schema,
            100_000,
        )
    )
    assert_similar_distributions(
        to_pandas(source_df), synthetic, [], ["x", "y", "z"], [["x", "y"]]
    )
    assert 60 < (synthetic.z > 1e10).sum() < 140


def test_rows_are_reproducible_from_saved_model_and_seed(spark, sample_dir, database):
    synthetic_df = generators.gen_fitted_wide(
        spark, sample_dir, database.path, size=300, seed=7
    )
    source_df = read_table(spark, sample_dir, "wide_records")
    model = database.open("wide_record_model").read()
    assert to_multiset(
        lookalike.generate(
            model, generators.RECORD_GROUPS, source_df.schema, 300, seed=7
        )
    ) == to_multiset(synthetic_df)
    assert (
        synthetic_df.drop("row_id").join(source_df, synthetic_df.columns[1:]).isEmpty()
    )
    assert model.agg(F.count("*")).first()[0] < source_df.count() / 4


@pytest.mark.parametrize(
    "job",
    [
        generators.gen_random_wide,
        generators.gen_json_payloads,
        generators.gen_fitted_wide,
    ],
)
def test_empty_input_generates_empty_output(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
