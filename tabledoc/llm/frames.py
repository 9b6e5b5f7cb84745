"""DataFrame utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabledoc.llm.ragged import row_indices, run_offsets
from tabledoc.llm.words import Words
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.files import literal_path
from tabledoc.sources.inputs import table_path
from tabledoc.sources.scratch import materialize, new_scratch_path, temporary_folder

# Bytes of text a task processes at a time. This bounds memory usage and keeps arrays in the CPU cache.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 * CHUNK_BYTES
# Per-row overhead added to the text size, so that empty texts also count towards the chunk size.
ROW_BYTES = 64
# Models have one entry per language and are sent to every task, so the number of languages must be bounded.
MAX_LANGUAGES = 500

Store = Callable[[DataFrame], DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def row_key() -> Column:
    """Hash the ID and text to distinguish documents with a null or duplicate ``doc_id``."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitized_text()).alias("row_key")


def row_identity() -> Column:
    """Combine ``doc_id`` and ``row_key`` into a null-safe join key named ``key``."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), "row_key").alias(
        "key"
    )


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, the full sanitized text and any extra columns, repartitioning if needed to use all cores."""
    return repartition_if_small(
        documents.select(F.col("doc_id").cast("long"), sanitized_text(), *extra_columns)
    )


def filter_by_row_identity(
    documents: DataFrame, keys_df: DataFrame, how: str = "left_semi", once: bool = False
) -> DataFrame:
    """Keep the documents whose ``doc_id`` and ``row_key`` are in ``keys_df``, or drop them with ``left_anti``.

    If ``once`` is set, deduplicate the result by ID and text.
    """
    keyed_df = documents.select(
        "doc_id", row_key(), F.struct("*").alias("document")
    ).select(row_identity(), "document")
    filtered_df = keyed_df.join(keys_df.select(row_identity()), "key", how)
    return (filtered_df.dropDuplicates(["key"]) if once else filtered_df).select(
        "document.*"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    By default a batch can reach 64 MB, and each task holds several copies outside Spark's managed memory. The
    setting doesn't affect results, and is not restored because DataFrames are evaluated lazily.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch with about ``chunk_bytes`` of ``text`` each. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    for start, end in pairwise(run_offsets(cumulative_bytes // chunk_bytes)):
        yield batch.slice(start, end - start)


def map_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk. It must return the columns of ``schema`` keyed by name, with any number of rows."""
    output_schema = arrow_schema(schema)
    limit_arrow_batch_size(texts.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), output_schema)

    return texts.mapInArrow(process_batches, schema)


def estimate_num_parts(texts: DataFrame, part_bytes: int) -> int:
    """Estimate how many parts of size ``part_bytes`` are needed to hold the texts."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0]
    return math.ceil((total_bytes or 1) / part_bytes)


def release_shuffles(spark: SparkSession) -> None:
    """Clean up shuffle files from finished queries. Spark only deletes them once their handle is garbage-collected."""
    # Spark's listeners keep a reference to the latest query until another one runs.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes intermediate DataFrames. Their data and shuffle files are removed on exit."""
    with temporary_folder(spark, "working") as temp_dir:
        yield lambda df: materialize(
            df, new_scratch_path(spark, "rows", inside=temp_dir)
        )
    release_shuffles(spark)


def uniform_draw(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``uniform_draw``, pre-filtering to avoid sorting most rows."""
    draw = uniform_draw(*keys)
    return (
        df.where(draw < (2 * max_rows + 20) / max(df.count(), 1))
        .orderBy(draw)
        .limit(max_rows)
    )


def count_documents_by_language(documents: DataFrame) -> dict[str, int]:
    """Return the document count for each non-null ``lang``, sorted by language."""
    languages = documents.select(F.col("lang").cast("string")).where(
        F.col("lang").isNotNull()
    )
    counts = languages.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; it should hold language codes"
        )
    return dict(counts)


def count_words(
    documents: DataFrame, tokenize: Callable[[pa.Array], Words]
) -> DataFrame:
    """Return the ``count`` for each ``lang`` and ``word`` (binary), skipping documents with a null language."""

    def count_chunk_words(chunk: pa.RecordBatch) -> dict:
        words = tokenize(chunk["text"])
        languages = chunk["lang"].dictionary_encode()
        occurrences = pa.table(
            {
                "lang": languages.indices.take(row_indices(words.offsets)),
                "word": words.spellings(),
            }
        )
        word_counts = occurrences.group_by(
            ["lang", "word"], use_threads=False
        ).aggregate([([], "count_all")])
        lang, word, count = (
            word_counts[name].combine_chunks() for name in ("lang", "word", "count_all")
        )
        return {"lang": languages.dictionary.take(lang), "word": word, "count": count}

    texts = repartition_if_small(
        documents.select(F.col("lang").cast("string"), sanitized_text()).where(
            F.col("lang").isNotNull()
        )
    )
    partial_counts = map_chunks(
        texts,
        count_chunk_words,
        "lang string, word binary, count long",
        4 * CHUNK_BYTES,
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def quantile_by(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probability: float,
    digits: int = 3,
) -> DataFrame:
    """Compute each group's ``quantile`` of a bounded value, rounded to ``digits`` decimal places and ignoring nulls.

    The quantile comes from a histogram of all rows, so it is deterministic and scales to groups of any size.
    """
    histogram = (
        df.groupBy(*keys, F.round(value, digits).alias("bin"))
        .count()
        .where(F.col("bin").isNotNull())
    )
    window = Window.partitionBy(*keys)
    reaches_quantile = F.sum("count").over(
        window.orderBy("bin")
    ) >= probability * F.sum("count").over(window)
    return (
        histogram.withColumn("reached", reaches_quantile)
        .where("reached")
        .groupBy(*keys)
        .agg(F.min("bin").alias("quantile"))
    )
