"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.frames import row_key, uniform_draw, sanitized_text
from tabledoc.llm.words import WORD_PATTERN
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.numbering import number_rows
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted source mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code point order, nulls last. A total of ``budget`` times the corpus word count is allocated
    by weight. Each source is capped at ``max_repeats`` times its own word count, and any excess is redistributed
    among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_repeats: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its amounts may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target``, ``rate`` and ``copies`` per row.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate) copies, plus one if a
    hash of its ID, its text and the seed falls below the fractional part of the rate. This keeps sampling
    deterministic across reruns and task retries.

    Null texts have size 0, null sources form their own group, and sources with no words have rate 0. Null IDs are
    allowed. Duplicate rows are counted separately and get the same number of copies. Empty input gives empty output.
    """
    doc_sizes = materialize(_document_sizes(documents))
    plan = _with_copy_counts(doc_sizes, _source_rates(doc_sizes, config), config)
    return plan.select(
        "doc_id", "size", "origin.source", "source_size", "target", "rate", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample documents according to ``plan_mix``, preserving all columns and setting a 1-based ``copy_no``."""
    packed = documents.select(_origin(), row_key(), F.struct("*").alias("document"))
    sampled = _with_copy_counts(
        packed, _source_rates(_document_sizes(documents), config), config
    ).filter("copies > 0")
    exploded = sampled.select(
        "document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    )
    return exploded.select(
        F.col("document").withField("copy_no", F.col("copy_no")).alias("row")
    ).select("row.*")


def _origin() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _document_sizes(documents: DataFrame) -> DataFrame:
    word_count = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    projected = repartition_if_small(
        documents.select(F.col("doc_id").cast("long"), "source", "text")
    )
    return projected.select("doc_id", _origin(), row_key(), word_count)


def _with_copy_counts(df: DataFrame, rates: DataFrame, config: MixConfig) -> DataFrame:
    has_extra_copy = uniform_draw("row_key", F.lit(config.seed)) < F.col(
        "rate"
    ) - F.floor("rate")
    with_rates = lookup_join(df, rates, ["origin"], spread_by="row_key")
    return with_rates.withColumn(
        "copies", F.floor("rate") + has_extra_copy.cast("long")
    )


def _source_rates(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute per-source sampling rates in Spark, as sources (e.g. web domains) may be too numerous to collect."""
    sources = _with_weights(
        materialize(
            doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        ),
        config.weights,
    )
    max_words = F.col("source_size") * float(config.max_repeats)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, max_words, config.budget),
        max_words,
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return materialize(
        sources.select(
            "origin", "source_size", target.alias("target"), rate.alias("rate")
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    numbered = number_rows(sources, "place", [source.asc_nulls_last()])
    return numbered.withColumn(
        "weight", weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Solve for words per unit weight by water-filling, reallocating excess from capped to uncapped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * budget
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight
