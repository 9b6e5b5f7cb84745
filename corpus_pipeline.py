"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes a SparkSession, the previous stage's output, and the directory of the input tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.llm.decontamination import decontaminate
from tabledoc.llm.frames import read_corpus_table, filter_by_row_identity
from tabledoc.llm.mixing import mix_sources
from tabledoc.llm.near_duplicates import drop_near_duplicates
from tabledoc.llm.perplexity import (
    apply_perplexity_thresholds,
    score_perplexity,
    train_ngram_model,
    select_trusted_documents,
)
from tabledoc.llm.personal_data import bootstrap_tagger, redact_personal_data
from tabledoc.session import start_session
from tabledoc.sources.scratch import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop high-perplexity documents, scored by an n-gram model trained on documents labelled good."""
    model = train_ngram_model(
        select_trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return filter_by_row_identity(
        docs,
        apply_perplexity_thresholds(score_perplexity(docs, model)).filter("NOT kept"),
        "left_anti",
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs, bootstrap_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, numbering the copies in ``copy_no``."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the mix as Parquet")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output_dir)
