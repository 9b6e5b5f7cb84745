"""Predefined jobs that apply each corpus operator to a directory of tables.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text). Vocabulary files are loaded from ``tokenizer_dir``, falling back to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.llm.decontamination import find_leaks
from tabledoc.llm.frames import read_corpus_table
from tabledoc.llm.language_id import (
    identify_languages,
    load_vocabulary,
    train_language_model,
)
from tabledoc.llm.mixing import plan_mix
from tabledoc.llm.near_duplicates import CirculantMinHash, group_near_duplicates
from tabledoc.llm.perplexity import (
    apply_perplexity_thresholds,
    score_perplexity,
    train_ngram_model,
    select_trusted_documents,
)
from tabledoc.llm.personal_data import KINDS, bootstrap_tagger, find_personal_data
from tabledoc.llm.quality_rules import check_quality, fit_profiles
from tabledoc.llm.repeated_passages import remove_repeated_passages
from tabledoc.llm.token_counts import count_tokens, load_encoding
from tabledoc.llm.toxicity import score_toxicity, train_toxicity


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and keep documents that pass the length, repetition and language profile checks."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return check_quality(documents, fit_profiles(documents))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact or near duplicate in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document.

    The per-kind counts and ``base_sha256`` cover strict pattern matches only. ``n_tagged`` counts the additional
    spans found by the tagger.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    detections = find_personal_data(documents, bootstrap_tagger(documents))
    kinds = F.col("base_spans.kind")
    return detections.select(
        "doc_id",
        *(
            (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(_format_structs("base_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs("spans", "kind", "start", "end").alias("spans"),
        (F.size("spans") - F.size("base_spans")).cast("long").alias("n_tagged"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity and mark the lowest ID per group as kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, CirculantMinHash(min_percent)).drop(
        "row_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mix 1.5 times the corpus size."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, training on two thirds of the labels and holding out the rest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents and holding out the rest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    vocabulary = load_vocabulary(
        _tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    model = train_language_model(documents.filter(~held_out), vocabulary)
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a context window of ``limit`` tokens."""
    encoding = load_encoding(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), encoding)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say of every document whether it holds benchmark items; ``leaks`` lists item:first word:end word:edits."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    fields = "item_id", "first_word", "end_word", "edits"
    leaks = F.sort_array(F.collect_set(F.struct(*fields))).alias("found")
    leaks_by_doc = (
        find_leaks(documents, benchmark)
        .groupBy(F.col("doc_id").alias("leaking_id"))
        .agg(leaks)
    )
    joined = documents.select("doc_id").join(
        leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    )
    return joined.select(
        "doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("found"), F.lit(0)).alias("n_items"),
        F.coalesce(_format_structs("found", *fields), F.lit("")).alias("leaks"),
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on documents labelled good, then apply per-language thresholds."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_ngram_model(select_trusted_documents(documents, labels))
    return apply_perplexity_thresholds(score_perplexity(documents, model)).drop(
        "row_key"
    )


def _format_structs(array_col: str, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return F.array_join(
        F.transform(
            array_col, lambda item: F.concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC32 of its ID. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to name the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)
