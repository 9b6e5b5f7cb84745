"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Group each document's passages into compact windows per hash function, then interval-join the windows within
   each band, so that each resulting window represents passages that share several min-hashes.
2. Match each window to the earliest window in the corpus with the same signature. A passage shared by a million
   documents therefore produces a million candidates rather than one per pair of documents.
3. Verify every candidate passage by computing its exact Jaccard similarity with the aligned source passage.
4. The earliest window may be a false positive that masks a match between two true duplicates. All passages that
   differ from their source are therefore searched again by shingle: first against the earliest source of each
   shingle and then, where more words could still be removed, against the earliest source of every distinct passage
   that shares a prefix shingle (one of its rarest).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.compact_windows import Windows, compact_windows, join_intervals
from tabledoc.llm.frames import (
    Store,
    arrow_schema,
    iter_chunks,
    limit_arrow_batch_size,
    map_chunks,
    estimate_num_parts,
    release_shuffles,
    row_identity,
    row_key,
    uniform_draw,
    sanitized_text,
    working_tables,
)
from tabledoc.llm.passage_sets import PassageSets, Prefixes
from tabledoc.llm.ragged import (
    as_lists,
    merge_intervals,
    offsets_of,
    row_indices,
    concat_ranges,
    duplicate_mask,
    run_offsets,
)
from tabledoc.llm.words import Words, mix64, shingles, split_words, to_utf8_bytes
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.scratch import materialize

# Bytes of corpus text per shard. One task finds the earliest windows for each shard.
SHARD_TEXT_BYTES = 4 << 20
# Texts are verified in blocks to avoid copying an entire long text for a single passage.
BLOCK_ANCHORS = 256
# A pending passage is compared with about this many sources per shingle in the first round (wave).
# Each subsequent round grows by the same factor.
WAVE_GROWTH = 32

_PLACE = ("doc_id", "first", "last", "anchor")
# Status of a window among the windows with the same key in its batch.
_ONLY, _EARLIEST, _LATER = range(3)
_SLAB = 8_192
_SPANS = "array<struct<start: int, end: int>>"
_PREFIXES = "array<struct<key: long, size: long, room: long, fingerprint: long>>"
_STRETCH = dict(
    doc_id="long",
    row_key="long",
    stretch="long",
    origin="int",
    text="string",
    staying="binary",
)
# Per-shingle statistics: occurrence count, location of the first occurrence, and largest id containing it.
_TALLY = dict(
    key="long", count="long", doc_id="long", first="int", stretch="long", last_id="long"
)


@dataclass(frozen=True)
class PassageSearch:
    """Settings for near-duplicate passage detection.

    Passages of ``passage_words`` words match if their shingle sets have at least ``min_percent`` Jaccard similarity.
    They become candidates when all ``band_size`` min-hashes agree in one of the ``bands``. With the defaults, a single
    passage at similarity 0.8 becomes a candidate with probability 0.98; a longer duplicate has many chances to.
    """

    passage_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 4
    band_size: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A join repeats a text for every matching row, so dictionary-encode to tokenize each text only once.
        encoded = texts.dictionary_encode()
        words = split_words(pc.ascii_lower(encoded.dictionary))
        indices = encoded.indices.to_numpy()
        tokens, offsets = shingles(words.hashes(), words.offsets, self.shingle_words)
        if len(encoded.dictionary) == len(texts):
            return tokens, offsets
        lengths = np.diff(offsets)[indices]
        return tokens[concat_ranges(offsets[indices], lengths)], offsets_of(lengths)

    def sets(self, texts: pa.Array) -> PassageSets:
        return PassageSets(*self.shingles(texts), self.width, self.min_percent)


def find_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``row_key``, ``start``, ``end`` and ``source_id``. Spans may overlap.

    The document's words in ``[start, end)`` duplicate words in ``source_id``, which is always a smaller id.
    Whole texts are searched, with A-Z lower-cased. Duplicates within one document, or among rows with the same id,
    are ignored. Null, empty and short texts have no passages, and rows with a null id are excluded.
    """
    spark = documents.sparkSession
    valid_docs = documents.where(F.col("doc_id").isNotNull())
    texts = valid_docs.select(F.col("doc_id").cast("long"), sanitized_text())
    num_shards = estimate_num_parts(texts, SHARD_TEXT_BYTES)
    if (repartitioned := repartition_if_small(texts)) is not texts:
        # A window's shard depends on its batch, so row order must be deterministic across task retries.
        texts = repartitioned.sortWithinPartitions("doc_id", "text")

    def compute_windows(batch: pa.RecordBatch) -> pa.Table:
        return pa.concat_tables(
            _compute_window_signatures(chunk, search) for chunk in iter_chunks(batch)
        )

    with working_tables(spark) as store:
        with working_tables(spark) as store_temp:
            candidates = store(
                _merge_matches_by_block(
                    _match_earliest_windows(
                        texts, compute_windows, num_shards, store_temp
                    )
                )
            )
        with working_tables(spark) as store_temp:
            blocks = store_temp(
                _extract_candidate_blocks(candidates, valid_docs, search)
            )
            release_shuffles(spark)
            verified = store(_verify_candidates(candidates, blocks, search))
            segments = store(_extract_unresolved_segments(verified, blocks, search))
        segment_matches = _search_segments(segments, search, store).drop("stretch")
        matches = verified.select(segment_matches.columns).union(segment_matches)
        return materialize(
            matches.select(
                "doc_id", "row_key", F.inline("spans"), "source_id"
            ).distinct()
        )


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from each ``text``, keeping the earliest document's copy.

    The other columns are ``doc_id``, ``n_words``, ``n_removed_words``, the merged ``spans`` of removed words and the
    ``source_ids`` they duplicate. A null text becomes an empty string. Null ids and duplicate rows pass through.
    """
    key = row_identity()
    spans_by_row = (
        find_repeated_passages(documents, search)
        .groupBy(key)
        .agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.collect_set("source_id").alias("source_ids"),
        )
    )
    joined = (
        documents.select("doc_id", row_key(), sanitized_text())
        .select(key, "text")
        .join(spans_by_row, "key", "left")
    )

    def remove_passages(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        texts = chunk["text"].to_pylist()
        removed_counts = np.zeros(len(chunk), np.int64)
        spans = [[] for _ in texts]
        for row in np.flatnonzero(chunk["spans"].is_valid()):
            starts, ends = merge_intervals(
                *(field.to_numpy() for field in chunk["spans"][row].values.flatten())
            )
            removed_counts[row], spans[row] = (ends - starts).sum(), list(
                zip(starts, ends)
            )
            texts[row] = _remove_spans(
                split_words(chunk["text"].slice(row, 1)), starts, ends
            )
        passthrough = {name: chunk[name] for name in ("doc_id", "source_ids")}
        return passthrough | {
            "n_words": words.counts,
            "n_removed_words": removed_counts,
            "spans": spans,
            "text": texts,
        }

    source_ids = F.coalesce(F.sort_array("source_ids"), F.array()).alias("source_ids")
    schema = (
        "doc_id long, n_words long, n_removed_words long, source_ids array<long>, "
        "spans array<struct<start: int, end: int>>, text string"
    )
    return map_chunks(
        joined.select("key.doc_id", "text", "spans", source_ids),
        remove_passages,
        schema,
    )


def _compute_window_signatures(
    chunk: pa.RecordBatch, search: PassageSearch
) -> pa.Table:
    tokens, offsets = search.shingles(chunk["text"])
    hash_ids = (
        np.arange(search.bands * search.band_size).reshape(search.bands, -1).tolist()
    )
    bands = [
        join_intervals(
            [compact_windows(tokens, offsets, search.width, n) for n in band]
        )
        for band in hash_ids
    ]
    key, *positions = Windows(*map(np.concatenate, zip(*bands)))
    row = np.searchsorted(offsets, positions[0], "right") - 1
    relative_positions = [
        (position - offsets[row]).astype(np.int32) for position in positions
    ]
    return pa.table(
        [key.view(np.int64), chunk["doc_id"].take(row), *relative_positions],
        ["key", *_PLACE],
    )


def _match_earliest_windows(
    texts: DataFrame,
    compute_windows: Callable[[pa.RecordBatch], pa.Table],
    num_shards: int,
    store: Store,
) -> DataFrame:
    """Match each window to the earliest window with the same key, omitting the earliest itself.

    The earliest window is identified by ``source_id``, ``source_first`` and ``source_anchor``.

    Nearly all keys are unique, so windows are shuffled as arrays rather than individual rows. Within a batch, only
    the earliest window per key is sent to that key's shard. The rest are spread across shards and get their source
    from a salted join, so a common passage does not cause skew.
    """
    columns = {
        "key": "long",
        "doc_id": "long",
        "first": "int",
        "last": "int",
        "anchor": "long",
        "standing": "byte",
    }
    source_columns = {
        "source_id": "doc_id",
        "source_first": "first",
        "source_anchor": "anchor",
    }

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in map(compute_windows, filter(len, batches)):
            duplicates, earliest = _find_duplicate_windows(windows)
            status = np.full(len(windows), _ONLY, np.int8)
            shard_key = windows["key"].to_numpy().astype(np.uint64)
            status[earliest], status[duplicates] = _EARLIEST, _LATER
            shard_key[duplicates] += mix64(duplicates.astype(np.uint64))
            shard = (shard_key % num_shards).astype(np.min_scalar_type(num_shards))
            order = np.argsort(shard, kind="stable")
            offsets = run_offsets(shard[order])
            windows = windows.append_column("standing", [status])
            windows = windows.set_column(
                4, "anchor", windows["anchor"].cast(pa.int64())
            )
            packed = {
                name: as_lists(windows[name].to_numpy()[order], offsets)
                for name in columns
            }
            yield pa.record_batch(
                {"shard": shard[order[offsets[:-1]]].astype(np.int32), **packed}
            )

    def resolve_sources(shard: pa.Table) -> pa.Table:
        windows = pa.table({name: pc.list_flatten(shard[name]) for name in columns})
        status = windows["standing"].to_numpy()
        eligible_rows = np.flatnonzero(status != _LATER)
        source_rows = np.arange(len(windows))
        duplicates, earliest = _find_duplicate_windows(windows.take(eligible_rows))
        source_rows[eligible_rows[duplicates]] = eligible_rows[earliest]
        output_rows = np.flatnonzero(
            (status != _ONLY) | (source_rows != np.arange(len(windows)))
        )
        sources = windows.take(source_rows[output_rows])
        matched = windows.take(output_rows)
        return pa.table(
            [*matched.columns, *(sources[name] for name in source_columns.values())],
            [*columns, *source_columns],
        )

    limit_arrow_batch_size(texts.sparkSession)
    packed = texts.mapInArrow(
        partition_windows,
        "shard int, "
        + ", ".join(f"{name} array<{dtype}>" for name, dtype in columns.items()),
    )
    schema = (
        ", ".join(map(" ".join, columns.items()))
        + ", source_id long, source_first int, source_anchor long"
    )
    resolved = store(packed.groupBy("shard").applyInArrow(resolve_sources, schema))
    sources = (
        resolved.where(F.col("standing") == _EARLIEST)
        .select("key", *source_columns)
        .distinct()
    )
    batch_duplicates = resolved.where(F.col("standing") == _LATER).drop(*source_columns)
    resolved_duplicates = lookup_join(
        batch_duplicates, sources, ["key"], spread_by=F.hash("doc_id", "first")
    )
    is_later = "source_id < doc_id OR source_first < first OR source_anchor != anchor"
    return (
        resolved.where(F.col("standing") != _LATER)
        .unionByName(resolved_duplicates)
        .where(is_later)
    )


def _find_duplicate_windows(windows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows that repeat an earlier key and, for each, the index of the earliest window."""
    key, doc_id, first = (
        windows[name].to_numpy() for name in ("key", "doc_id", "first")
    )
    rows = np.flatnonzero(duplicate_mask(key))
    rows = rows[np.lexsort((first[rows], doc_id[rows], key[rows]))]
    runs = run_offsets(key[rows])
    earliest = np.repeat(rows[runs[:-1]], np.diff(runs))
    return rows[rows != earliest], earliest[rows != earliest]


def _merge_matches_by_block(matched: DataFrame) -> DataFrame:
    """Merge matched windows with the same block pair and alignment ``shift``, across all bands."""
    block, source_block = (
        F.expr(f"int({side}anchor div {BLOCK_ANCHORS}) AS {side}block")
        for side in ("", "source_")
    )
    pairs = matched.groupBy(
        "doc_id",
        block,
        "source_id",
        source_block,
        F.expr("source_anchor - anchor AS shift"),
    )
    return pairs.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _block_starts(blocks: pa.Array, search: PassageSearch) -> np.ndarray:
    """Return each block's first word index. Blocks overlap so that each contains every passage around its anchors."""
    return np.maximum(
        blocks.to_numpy().astype(np.int64) * BLOCK_ANCHORS - search.width, 0
    )


def _extract_candidate_blocks(
    candidates: DataFrame, documents: DataFrame, search: PassageSearch
) -> DataFrame:
    """Extract the ``text`` of every block referenced by either side of a candidate."""
    referenced_blocks = candidates.select("doc_id", "block").union(
        candidates.select("source_id", "source_block")
    )
    blocks_by_doc = (
        referenced_blocks.distinct()
        .groupBy("doc_id")
        .agg(F.collect_list("block").alias("blocks"))
    )

    def extract_blocks(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        block = chunk["blocks"].flatten()
        row = row_indices(offsets_of(chunk["blocks"].value_lengths().to_numpy()))
        first = words.offsets[row] + _block_starts(block, search)
        anchor_end = (block.to_numpy() + 1) * BLOCK_ANCHORS
        end = np.minimum(
            words.offsets[row] + anchor_end + search.passage_words,
            words.offsets[row + 1],
        )
        has_passage = end - first >= search.passage_words
        texts = [
            words.data[a:b].tobytes()
            for a, b in zip(
                words.starts[first[has_passage]], words.ends[end[has_passage] - 1]
            )
        ]
        passthrough = {
            name: chunk[name].take(row[has_passage]) for name in ("doc_id", "row_key")
        }
        return passthrough | {"block": block.filter(has_passage), "text": texts}

    texts = documents.select(
        F.col("doc_id").cast("long"), row_key(), sanitized_text()
    ).join(blocks_by_doc, "doc_id")
    return map_chunks(
        texts, extract_blocks, "doc_id long, row_key long, block int, text string"
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, blocks: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return each candidate's matching word ``spans`` and, in ``unsettled``, the starts of non-identical passages."""

    def verify_chunk(chunk: pa.RecordBatch) -> dict:
        tokens, offsets = search.shingles(chunk["text"])
        source_tokens, source_offsets = search.shingles(chunk["source_text"])
        origin = _block_starts(chunk["block"], search)
        source_origin = _block_starts(chunk["source_block"], search)
        first, last, shift = (
            chunk[name].to_numpy() for name in ("first", "last", "shift")
        )
        counts = np.maximum(
            np.minimum(last, origin + np.diff(offsets) - search.width) + 1 - first, 0
        )

        start = concat_ranges(first, counts)
        row = row_indices(offsets_of(counts))
        positions = start + (offsets[:-1] - origin)[row]
        source_positions = start + (source_offsets[:-1] - source_origin + shift)[row]
        # Clamp out-of-bounds alignments to the nearest source passage.
        source_positions = source_positions.clip(
            source_offsets[row], source_offsets[row + 1] - search.width
        )
        is_equal, is_match, span_start, span_end = _compare_passages(
            tokens, positions, source_tokens, source_positions, search
        )
        # Keep passages whose source is in the same document. They may still be the source of a later duplicate.
        is_match &= (chunk["source_id"].to_numpy() < chunk["doc_id"].to_numpy())[row]
        spans = _merge_spans(
            row[is_match],
            (start + span_start)[is_match],
            (start + span_end)[is_match],
            len(chunk),
        )
        # Exact duplicates need no further search because their source represents them.
        unresolved = _merge_spans(
            row[~is_equal], start[~is_equal], start[~is_equal] + 1, len(chunk)
        )
        # Include nearby source positions, since insertions and deletions allow alignments other than the one tested.
        row = row[~is_equal]
        slack = search.width * (100 - search.min_percent) // 100
        source_positions = (
            source_positions[~is_equal] + (source_origin - source_offsets[:-1])[row]
        )
        source_unresolved = _merge_spans(
            row,
            np.maximum(source_positions - slack, 0),
            source_positions + slack + 1,
            len(chunk),
        )
        passthrough = {
            side + name: chunk[side + name]
            for side in ("", "source_")
            for name in ("row_key", "block")
        }
        ids = {name: chunk[name] for name in ("doc_id", "source_id")}
        return (
            ids
            | passthrough
            | {
                "spans": spans,
                "unsettled": unresolved,
                "source_unsettled": source_unresolved,
            }
        )

    sources = blocks.toDF("source_id", "source_row_key", "source_block", "source_text")
    with_sources = lookup_join(
        candidates, sources, ["source_id", "source_block"], spread_by="doc_id"
    )
    schema = (
        "doc_id long, row_key long, block int, source_id long, source_row_key long, source_block int, "
        f"spans {_SPANS}, unsettled {_SPANS}, source_unsettled {_SPANS}"
    )
    return map_chunks(
        with_sources.join(blocks, ["doc_id", "block"]), verify_chunk, schema
    )


def _extract_unresolved_segments(
    verified: DataFrame, blocks: DataFrame, search: PassageSearch
) -> DataFrame:
    """Extract each run of unresolved passages as a ``text`` segment with id ``stretch``, starting at word ``origin``.

    ``staying`` is a mask with one byte per word, set to 1 if no matched span covers the word yet.
    """

    def extract_segments(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        doc_offsets = words.offsets[:-1] - _block_starts(chunk["block"], search)
        row, *bounds = _flatten_struct_lists(chunk["spans"])
        start, end = merge_intervals(
            *(doc_offsets[row] + bounds).clip(
                words.offsets[row], words.offsets[row + 1]
            )
        )
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[concat_ranges(start, end - start)] = False

        row, *bounds = _flatten_struct_lists(chunk["unsettled"])
        start_limit = words.offsets[row + 1] - search.passage_words + 1
        first, end = merge_intervals(
            *(doc_offsets[row] + bounds).clip(words.offsets[row], start_limit)
        )
        row, lengths = (
            np.searchsorted(words.offsets, first, "right") - 1,
            end - first + search.passage_words - 1,
        )
        byte_ranges = zip(words.starts[first], words.ends[first + lengths - 1])
        return {name: chunk[name].take(row) for name in ("doc_id", "row_key")} | {
            "origin": first - doc_offsets[row],
            "text": [words.data[a:b].tobytes() for a, b in byte_ranges],
            "staying": [
                keep_mask[a:b].tobytes() for a, b in zip(first, first + lengths)
            ],
        }

    def collect_by_block(intervals: DataFrame, name: str) -> DataFrame:
        exploded = intervals.toDF(*block_keys, name).select(
            *block_keys, F.explode(name).alias(name)
        )
        return exploded.groupBy(block_keys).agg(F.collect_set(name).alias(name))

    block_keys = ["doc_id", "row_key", "block"]
    nearby_blocks = F.expr("explode(sequence(block - 1, block + 1))")
    source_unresolved = verified.select(
        "source_id", "source_row_key", "source_block", "source_unsettled"
    )
    unresolved = collect_by_block(
        verified.select(*block_keys, "unsettled").union(source_unresolved), "unsettled"
    )
    spans = collect_by_block(
        verified.select("doc_id", "row_key", nearby_blocks, "spans"), "spans"
    )
    joined = blocks.join(unresolved, block_keys).join(spans, block_keys, "left")
    schema = "doc_id long, row_key long, origin int, text string, staying binary"
    return map_chunks(joined, extract_segments, schema).withColumn(
        "stretch", F.monotonically_increasing_id()
    )


def _search_segments(
    stretches: DataFrame, search: PassageSearch, store: Store
) -> DataFrame:
    """Find the ``spans`` in which segments duplicate segments from documents with smaller ids.

    Most passages are resolved against the earliest sources of their shingles. The rest are joined on their prefixes
    in rounds of increasing size until all sources are covered, so a passage with many matches is removed before it
    has to be compared with all of them.
    """
    stretches = store(_analyze_segments(stretches, search))
    release_shuffles(stretches.sparkSession)
    pending = stretches.where("size(open) > 0")
    pairs = pending.select(
        "stretch", F.explode(F.array_distinct("earliest")).alias("source")
    )
    matches = latest_matches = store(
        _verify_stretches(pairs, pending, stretches, search)
    )

    pending = store(_filter_pending_segments(pending, latest_matches, search))
    if pending.isEmpty():
        return matches
    sources = store(_assign_source_rounds(stretches, pending, store))
    for round_id in sorted(
        row.wave for row in sources.select("wave").distinct().collect()
    ):
        if round_id:
            remaining_keys = (
                sources.where(F.col("wave") >= round_id).select("key").distinct()
            )
            active_probes = lookup_join(
                _explode_probes(pending),
                remaining_keys,
                ["key"],
                spread_by="stretch",
                how="left_semi",
            )
            pending = store(
                _filter_pending_segments(
                    pending.join(
                        active_probes.select("stretch"), "stretch", "left_semi"
                    ),
                    latest_matches,
                    search,
                )
            )
            if pending.isEmpty():
                break
        pairs = lookup_join(
            _explode_probes(pending),
            sources.where(F.col("wave") == round_id),
            ["key"],
            spread_by="stretch",
        )
        pairs = pairs.where(
            "source_id < doc_id AND source_size <= room AND size <= source_room"
        )
        pairs = store(pairs.select("stretch", "source").distinct())
        latest_matches = store(_verify_stretches(pairs, pending, stretches, search))
        matches = matches.union(latest_matches)
    return matches


def _explode_probes(asking: DataFrame) -> DataFrame:
    return asking.select("doc_id", "stretch", F.inline("probes")).drop("fingerprint")


def _assign_source_rounds(
    stretches: DataFrame, asking: DataFrame, store: Store
) -> DataFrame:
    """Assign a comparison round (``wave``) to each source with a probed ``key`` in its prefixes.

    Sources with the same passages are deduplicated to the earliest, which removes every word that a later one would.
    """
    prefixes = stretches.select(
        F.struct("doc_id", "origin", "stretch").alias("holder"), F.inline("offers")
    )
    sources = prefixes.groupBy("key", "fingerprint", "size", "room").agg(
        F.min("holder").alias("holder")
    )
    sources = sources.select("key", "size", "room", "holder.doc_id", "holder.stretch")
    sources = sources.toDF("key", "source_size", "source_room", "source_id", "source")
    sources = store(
        sources.join(
            _explode_probes(asking).select("key").distinct(), "key", "left_semi"
        )
    )
    hot_keys = store(sources.groupBy("key").count().where(F.col("count") > WAVE_GROWTH))
    approx_rank = F.greatest(uniform_draw("source_id") * F.col("count"), F.lit(1))
    with_counts = lookup_join(
        sources, hot_keys, ["key"], spread_by="source", how="left"
    )
    return with_counts.select(
        *sources.columns, F.floor(F.log(float(WAVE_GROWTH), approx_rank)).alias("wave")
    )


def _aggregate_shared_shingles(
    segments: DataFrame, num_shards: int, search: PassageSearch
) -> DataFrame:
    """For each ``part`` of the segments, return global statistics for its shingles that occur in multiple documents.

    Statistics are packed into arrays for both shuffles and pre-aggregated, so a shingle is shuffled once per part
    regardless of its frequency.
    """

    def aggregate_part(part: pa.Table) -> pa.Table:
        occurrences = []
        for chunk in _iter_table_chunks(part):
            tokens, offsets = search.shingles(chunk["text"])
            doc_id, segment_id = (
                np.repeat(chunk[name].to_numpy(), np.diff(offsets))
                for name in ("doc_id", "stretch")
            )
            key = tokens.view(np.int64)
            first = concat_ranges(0, np.diff(offsets)).astype(np.int32)
            occurrences.append(
                pa.table(
                    [key, np.ones_like(key), doc_id, first, segment_id, doc_id],
                    list(_TALLY),
                )
            )
        stats, _ = _merge_counts_by_key(pa.concat_tables(occurrences))
        packed = _pack_by_partition(
            stats, "shard", stats["key"].to_numpy() % num_shards
        )
        return packed.append_column("part", pa.repeat(part["part"][0], len(packed)))

    def merge_shard(shard: pa.Table) -> pa.Table:
        stats, group_ids = _merge_counts_by_key(
            pa.table({name: pc.list_flatten(shard[name]) for name in _TALLY})
        )
        part = np.repeat(
            shard["part"].to_numpy(), pc.list_value_length(shard["key"]).to_numpy()
        )
        is_shared = (stats["doc_id"].to_numpy() < stats["last_id"].to_numpy())[
            group_ids
        ]
        return _pack_by_partition(
            stats.take(group_ids[is_shared]), "part", part[is_shared]
        )

    array_fields = ", ".join(f"{name} array<{dtype}>" for name, dtype in _TALLY.items())
    partial_stats = segments.groupBy("part").applyInArrow(
        aggregate_part, f"shard int, {array_fields}, part int"
    )
    return partial_stats.groupBy("shard").applyInArrow(
        merge_shard, f"part int, {array_fields}"
    )


def _merge_counts_by_key(stats: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Aggregate shingle statistics by key, returning the result and the output row index of each input row."""
    key, count, doc_id, first, segment_id, last_id = (
        stats[name].to_numpy() for name in _TALLY
    )
    group_ids, keys = pd.factorize(key)

    def reduce_by_key(
        operation: np.ufunc,
        values: np.ndarray,
        initial: int,
        rows: np.ndarray | slice = slice(None),
    ):
        result = np.full(len(keys), initial, values.dtype)
        operation.at(result, group_ids[rows], values[rows])
        return result

    earliest, tied_rows = [], np.arange(len(key))
    for values in (doc_id, first, segment_id):
        earliest.append(
            reduce_by_key(np.minimum, values, np.iinfo(values.dtype).max, tied_rows)
        )
        tied_rows = tied_rows[values[tied_rows] == earliest[-1][group_ids[tied_rows]]]
    latest = reduce_by_key(np.maximum, last_id, np.iinfo(np.int64).min)
    return (
        pa.table(
            [keys, reduce_by_key(np.add, count, 0), *earliest, latest], list(_TALLY)
        ),
        group_ids,
    )


def _pack_by_partition(
    table: pa.Table, name: str, partition_ids: np.ndarray
) -> pa.Table:
    """Pack the table into one row of arrays per partition, with the partition id in the column ``name``."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    offsets = run_offsets(partition_ids[order])
    arrays = {
        column: as_lists(table[column].to_numpy()[order], offsets)
        for column in table.column_names
    }
    return pa.table(
        {name: partition_ids[order[offsets[:-1]]].astype(np.int32), **arrays}
    )


def _iter_table_chunks(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return (chunk for batch in table.to_batches() for chunk in iter_chunks(batch))


def _analyze_segments(stretches: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the segments that have pending passages (``open``) or could be the source of a later duplicate.

    ``offers`` holds the prefixes of passages that a later passage may match. ``earliest`` lists the earliest segments
    containing the pending passages' shingles. ``seen`` holds the occurrence count of each shingle in a pending
    segment, or 0 if no earlier document contains it.
    """
    added_columns = {
        "open": "array<int>",
        "earliest": "array<long>",
        "seen": "array<long>",
        "offers": _PREFIXES,
    }
    schema = ", ".join(map(" ".join, (_STRETCH | added_columns).items()))
    output_schema = arrow_schema(schema)

    def analyze_chunk(
        chunk: pa.RecordBatch, keys: pd.Index, stats: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        sets = search.sets(chunk["text"])
        stat_rows = keys.get_indexer(sets.tokens.view(np.int64))
        doc_id = chunk["doc_id"].to_numpy()[sets.row]
        count = stats["count"][stat_rows]
        seen_earlier = count * (stats["doc_id"][stat_rows] < doc_id)
        seen_later = count * (stats["last_id"][stat_rows] > doc_id)
        starts, _ = _find_pending_passages(
            sets, seen_earlier > 0, to_utf8_bytes(chunk["staying"])[0], search
        )
        span_start, span_end = merge_intervals(starts, starts + search.width)
        covered = concat_ranges(span_start, span_end - span_start)
        covered = covered[seen_earlier[covered] > 0]
        prefixes = sets.prefixes(sets.mostly(seen_later > 0), seen_later)
        is_pending, is_source = (
            np.bincount(row, minlength=len(chunk)) > 0
            for row in (sets.row[starts], prefixes.row)
        )
        new_columns = {
            "open": _group_starts_by_row(sets, starts),
            "earliest": _group_by_row(
                sets.row[covered], stats["stretch"][stat_rows[covered]], len(chunk)
            ),
            "seen": as_lists(
                seen_earlier[is_pending[sets.row]],
                offsets_of(np.diff(sets.offsets) * is_pending),
            ),
            "offers": _group_prefixes_by_row(prefixes, len(chunk)),
        }
        batch = pa.RecordBatch.from_pydict(
            {name: chunk[name] for name in _STRETCH} | new_columns, output_schema
        )
        return batch.filter(is_pending | is_source)

    def analyze_part(part: pa.Table, shared_stats: pa.Table) -> pa.Table:
        # Append a zero-count sentinel for shingles that occur in only one document (lookup index -1).
        stats = {
            name: np.append(pc.list_flatten(shared_stats[name]).to_numpy(), 0)
            for name in _TALLY
        }
        keys = pd.Index(stats["key"][:-1])
        return pa.Table.from_batches(
            [analyze_chunk(chunk, keys, stats) for chunk in _iter_table_chunks(part)],
            output_schema,
        )

    num_parts = estimate_num_parts(stretches, SHARD_TEXT_BYTES)
    partitioned = stretches.withColumn(
        "part", F.pmod(F.xxhash64("stretch"), F.lit(num_parts)).cast("int")
    )
    shared_stats = _aggregate_shared_shingles(partitioned, num_parts, search)
    return (
        partitioned.groupBy("part")
        .cogroup(shared_stats.groupBy("part"))
        .applyInArrow(analyze_part, schema)
    )


def _find_pending_passages(
    sets: PassageSets, seen: np.ndarray, staying: np.ndarray, search: PassageSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of pending passages and the positions a match must reach to remove more of their words.

    A passage is pending if enough of its shingles occur in earlier documents and at least one word between the first
    and last of those shingles has not been removed yet.
    """
    starts = sets.mostly(seen)
    seen_positions = np.flatnonzero(seen)
    seen_cumsum = offsets_of(seen)
    shift = sets.row[starts] * (search.shingle_words - 1)
    retained_cumsum = offsets_of(staying)
    retained_start = retained_cumsum[seen_positions[seen_cumsum[starts]] + shift]
    retained_end = retained_cumsum[
        seen_positions[seen_cumsum[starts + search.width] - 1]
        + shift
        + search.shingle_words
    ]
    is_pending = retained_start < retained_end
    retained_words = np.flatnonzero(staying)
    bounds = np.array(
        [
            retained_words[retained_start[is_pending]] - search.shingle_words + 1,
            retained_words[retained_end[is_pending] - 1],
        ]
    )
    return starts[is_pending], bounds - shift[is_pending]


def _filter_pending_segments(
    asking: DataFrame, found: DataFrame, search: PassageSearch
) -> DataFrame:
    """Apply the ``found`` spans and return the segments still pending, with their pending prefixes as ``probes``."""

    def filter_chunk(chunk: pa.RecordBatch) -> dict:
        sets = search.sets(chunk["text"])
        seen = chunk["seen"].flatten().to_numpy()
        keep_mask, word_offsets = map(np.array, to_utf8_bytes(chunk["staying"]))
        row, start, end = _flatten_struct_lists(chunk["spans"])
        keep_mask[
            concat_ranges(
                word_offsets[row] + start - chunk["origin"].to_numpy()[row], end - start
            )
        ] = 0
        starts, bounds = _find_pending_passages(sets, seen > 0, keep_mask, search)
        probes = _group_prefixes_by_row(sets.prefixes(starts, seen, bounds), len(chunk))
        columns = {name: chunk[name] for name in passthrough} | {
            "open": _group_starts_by_row(sets, starts),
            "probes": probes,
        }
        pending_rows = np.unique(sets.row[starts])
        updated_masks = [
            keep_mask[a:b].tobytes()
            for a, b in zip(word_offsets[pending_rows], word_offsets[pending_rows + 1])
        ]
        return {name: values.take(pending_rows) for name, values in columns.items()} | {
            "staying": updated_masks
        }

    passthrough = _STRETCH | {"seen": "array<long>"}
    removed_spans = found.groupBy("stretch").agg(
        F.flatten(F.collect_set("spans")).alias("spans")
    )
    schema = (
        ", ".join(map(" ".join, passthrough.items()))
        + f", open array<int>, probes {_PREFIXES}"
    )
    return map_chunks(
        asking.select(*passthrough).join(removed_spans, "stretch", "left"),
        filter_chunk,
        schema,
    )


def _verify_stretches(
    pairs: DataFrame, asking: DataFrame, stretches: DataFrame, search: PassageSearch
) -> DataFrame:
    """For each (``stretch``, ``source``) pair, return the ``spans`` of pending passages matching any source passage."""

    def verify_chunk(chunk: pa.RecordBatch) -> dict:
        sets = search.sets(chunk["text"])
        starts = chunk["open"]
        starts = (
            np.repeat(sets.offsets[:-1], starts.value_lengths().to_numpy())
            + starts.flatten().to_numpy()
        )
        span_start, span_end = sets.matches(starts, search.sets(chunk["source_text"]))
        row = sets.row[span_start]
        shift = (chunk["origin"].to_numpy() - sets.offsets[:-1])[row]
        spans = _merge_spans(
            row,
            span_start + shift,
            span_end + shift + search.shingle_words - 1,
            len(chunk),
        )
        return {
            name: chunk[name] for name in ("doc_id", "row_key", "stretch", "source_id")
        } | {"spans": spans}

    sources = stretches.where("size(offers.key) > 0").select(
        "stretch", "doc_id", "text"
    )
    with_sources = lookup_join(
        pairs,
        sources.toDF("source", "source_id", "source_text"),
        ["source"],
        spread_by="stretch",
    )
    joined = with_sources.join(asking.select(*_STRETCH, "open"), "stretch")
    schema = f"doc_id long, row_key long, stretch long, source_id long, spans {_SPANS}"
    return map_chunks(joined, verify_chunk, schema).where("size(spans) > 0")


def _group_starts_by_row(sets: PassageSets, starts: np.ndarray) -> pa.ListArray:
    row = sets.row[starts]
    return _group_by_row(
        row, (starts - sets.offsets[row]).astype(np.int32), len(sets.offsets) - 1
    )


def _group_prefixes_by_row(prefixes: Prefixes, num_rows: int) -> pa.ListArray:
    return _group_by_row(
        prefixes.row,
        pa.StructArray.from_arrays(prefixes[1:], prefixes._fields[1:]),
        num_rows,
    )


def _group_by_row(
    row: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists, one per row. The values must already be sorted by ``row``."""
    return as_lists(values, np.searchsorted(row, np.arange(num_rows + 1)))


def _compare_passages(
    tokens: np.ndarray,
    positions: np.ndarray,
    source_tokens: np.ndarray,
    source_positions: np.ndarray,
    search: PassageSearch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare the passages at ``positions`` and ``source_positions`` pairwise.

    Return whether each pair is identical, whether it meets the similarity threshold, and the start and end of the
    word span from the first shared shingle to the last. Trimming the span avoids removing text next to a duplicate.
    """
    is_equal, is_match = np.ones((2, len(positions)), bool)
    span_start = np.zeros_like(positions)
    span_end = np.full_like(positions, search.passage_words)
    for offset in range(0, len(positions), _SLAB):
        passages = sliding_window_view(tokens, search.width)[
            positions[offset : offset + _SLAB]
        ]
        source_passages = sliding_window_view(source_tokens, search.width)[
            source_positions[offset : offset + _SLAB]
        ]
        unequal_rows = np.flatnonzero((passages != source_passages).any(1))
        passages = passages[unequal_rows]
        source_passages = source_passages[unequal_rows]
        union_sizes = _set_sizes(np.hstack([passages, source_passages]))
        is_similar = (
            100 * (_set_sizes(passages) + _set_sizes(source_passages) - union_sizes)
            >= search.min_percent * union_sizes
        )
        is_shared = (
            passages[is_similar, :, None] == source_passages[is_similar, None, :]
        ).any(2)
        is_equal[offset + unequal_rows], is_match[offset + unequal_rows] = (
            False,
            is_similar,
        )
        span_start[offset + unequal_rows[is_similar]] += is_shared.argmax(1)
        span_end[offset + unequal_rows[is_similar]] -= is_shared[:, ::-1].argmax(1)
    return is_equal, is_match, span_start, span_end


def _set_sizes(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)


def _merge_spans(
    row: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Merge the intervals within each row, returning ``num_rows`` lists of spans."""
    starts, ends = merge_intervals((row << 32) + starts, (row << 32) + ends)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return as_lists(spans, np.searchsorted(starts >> 32, np.arange(num_rows + 1)))


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into row indices followed by one array per field. Null lists are treated as empty."""
    row = row_indices(offsets_of(lists.value_lengths().fill_null(0).to_numpy()))
    return [row, *(field.to_numpy() for field in lists.flatten().flatten())]


def _remove_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given sorted word spans, and the whitespace after each, from a single text."""
    byte_offsets = np.append(words.starts, len(words.data))
    retained_ranges = zip(
        [0, *byte_offsets[ends]], [*byte_offsets[starts], len(words.data)]
    )
    return b"".join(words.data[start:end].tobytes() for start, end in retained_ranges)
