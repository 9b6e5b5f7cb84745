import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tabledoc import cli
from tabledoc.llm import frames, jobs
from tabledoc.llm.words import split_words
from tests.helpers import to_multiset, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, words_of


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text("ab\0é🌵 \n\xa0", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["left out", *texts], pa.string()).slice(1))
    tokens = words.spellings().cast(pa.string()).to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_chunks_keep_texts_intact_and_exceed_size_limit_by_at_most_one_text():
    texts = [
        "x" * length
        for length in np.random.default_rng(0).choice([0, 10, 300, 5_000], 200)
    ]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in frames.iter_chunks(pa.record_batch({"text": texts}), 1_000)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[1:])) < 1_000 for chunk in chunks)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_df, second_df = (
        frames.bounded_sample(spark.range(10_000, numPartitions=n), 100, "id")
        for n in (1, 7)
    )
    assert to_multiset(first_df) == to_multiset(second_df) and first_df.count() == 100


def test_quantile_by_uses_all_rows_in_each_group(spark):
    df = spark.range(1, 2_001).selectExpr(
        "nullif(id % 2, 0) AS parity", "if(id <= 1000, id / 10, NULL) AS value"
    )
    assert dict(tuples(frames.quantile_by(df, ["parity"], F.col("value"), 0.9))) == {
        None: 90.0,
        1: 89.9,
    }


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="language codes"):
        frames.count_documents_by_language(
            spark.range(frames.MAX_LANGUAGES + 1).toDF("lang")
        )


def test_jobs_run_from_cli(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_ROWS[:5]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    available_jobs = cli.get_module_jobs(jobs)
    cli.main(
        [
            "token_counts",
            str(tmp_path),
            "--limit",
            "0",
            "--output",
            f"{tmp_path}/counts",
        ],
        available_jobs,
    )
    assert (
        len(available_jobs) == 10
        and spark.read.parquet(f"{tmp_path}/counts").filter("over_limit").count() == 3
    )
