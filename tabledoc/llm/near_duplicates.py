"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard similarity.

1. Deduplicate documents with identical shingle sets into a single node.
2. Hash each band of a node's signature to a bucket. The member with the most collisions across all its buckets is
   the bucket's leader. Every other member (a follower) is compared with the leader using the full shingle sets.
3. Two followers may match each other without matching the leader. ``_find_follower_links`` recovers these links
   exactly, so no connection is lost however large the bucket is, and follower pairs are never materialized as rows.
4. Compute connected components over the links.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabledoc.llm.components import connected_components
from tabledoc.llm.frames import (
    Store,
    map_chunks,
    row_identity,
    row_key,
    filter_by_row_identity,
    select_texts,
    sanitized_text,
    working_tables,
)
from tabledoc.llm.ragged import as_lists, distinct, offsets_of, duplicate_mask
from tabledoc.llm.words import mix64, shingles, split_words
from tabledoc.operators.joins import lookup_join
from tabledoc.sources.scratch import materialize

UNIVERSE = 1 << 20
# Each task compares two blocks of a leader's followers. Approximate limits on members and differing shingles per block:
BLOCK_MEMBERS = 1_000
BLOCK_SHINGLES = 500_000
_SLAB = 2_048


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022) over word shingles, with a Jaccard similarity threshold of ``min_percent``.

    The first permutation randomizes a set's positions in the universe. The second, circularly shifted by k, serves
    as hash function k. With the default bands, the probability that a pair shares no bucket (a false negative) is
    6e-5 at similarity 0.8 and 3e-7 at 0.85.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes after ASCII lowercasing.

        Texts that contain words but are shorter than a shingle are padded to form one shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        pad_counts = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
        hashes, offsets = shingles(
            padded, offsets_of(words.counts + pad_counts), self.shingle_words
        )
        return [
            distinct(hashes[start:end].view(np.int64))
            for start, end in pairwise(offsets)
        ]

    def signature(self, shingle_set: np.ndarray) -> np.ndarray:
        initial_perm, shifted = self._permutations
        indices = initial_perm[shingle_set % UNIVERSE]
        return np.min(
            [
                shifted[indices[i : i + _SLAB]].min(0)
                for i in range(0, len(indices), _SLAB)
            ],
            axis=0,
        )

    def buckets(self, sets: list[np.ndarray]) -> pa.ListArray:
        """Return one LSH bucket hash per signature band for each set. Empty sets have no buckets."""
        n_hashes = self.bands * self.band_size
        signatures = np.array(
            [*map(self.signature, filter(len, sets))], np.uint64
        ).reshape(-1, n_hashes)
        element_hashes = mix64(
            signatures + np.arange(n_hashes, dtype=np.uint64) * np.uint64(UNIVERSE)
        )
        band_hashes = element_hashes.reshape(-1, self.band_size).sum(1).view(np.int64)
        return as_lists(
            band_hashes,
            offsets_of([self.bands if len(shingle_set) else 0 for shingle_set in sets]),
        )

    def are_linked(self, size, other_size, diff_size):
        """Test the exact Jaccard threshold from the set and symmetric difference sizes. Accepts arrays or columns."""
        return 100 * (size + other_size - diff_size) >= self.min_percent * (
            size + other_size + diff_size
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and a view of the circulant permutation with one column per shift."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(UNIVERSE).astype(np.uint32) for _ in range(2)
        )
        n_hashes = self.bands * self.band_size
        return initial_perm, sliding_window_view(
            np.r_[circulant_perm[-n_hashes:], circulant_perm[:-1]], n_hashes
        )


def group_near_duplicates(
    documents: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and that document is marked as kept. Texts
    that are null or have no words never match. Long texts are not truncated. Rows with duplicate IDs are each
    evaluated on their own text, and a row with a null ID is kept only if every ID in its group is null.
    """
    with working_tables(documents.sparkSession) as store:
        signatures = store(
            _compute_signatures(documents, minhash).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        non_empty = signatures.filter("n_shingles > 0")
        sets = store(
            non_empty.groupBy("digest").agg(
                F.min("row").alias("node"), F.min("doc_id").alias("first_id")
            )
        )
        nodes = non_empty.withColumnRenamed("row", "node").join(
            sets, "node", "left_semi"
        )

        followers = _compare_with_leaders(
            _assign_bucket_leaders(nodes, store), non_empty, documents, minhash, store
        )
        links = (
            followers.filter("linked")
            .select("node", "leader")
            .union(_find_follower_links(followers, minhash, store))
        )
        with_roots = sets.join(connected_components(links, store), "node", "left")
        with_roots = store(with_roots.withColumn("root", F.coalesce("root", "node")))
        component_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        components = lookup_join(
            with_roots, component_ids, ["root"], spread_by="node"
        ).select("digest", "component_id")

        grouped = lookup_join(
            non_empty.drop("buckets"), components, ["digest"], spread_by="row"
        )
        empty_docs = (
            signatures.filter("n_shingles = 0")
            .drop("buckets")
            .withColumn("component_id", F.col("doc_id"))
        )
        result = grouped.unionByName(empty_docs).withColumn(
            "kept", F.expr("doc_id <=> component_id")
        )
        return materialize(
            result.select("doc_id", "n_shingles", "component_id", "kept", "row_key")
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Deduplicate to the single row per group kept by ``group_near_duplicates``, preserving all columns."""
    return filter_by_row_identity(
        documents, group_near_duplicates(documents, minhash).filter("kept"), once=True
    )


def _compute_signatures(documents: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    """Compute the size, ``digest`` and LSH ``buckets`` of each row's shingle set."""

    def hash_chunk(chunk: pa.RecordBatch) -> dict:
        sets = minhash.shingle_sets(chunk["text"])
        digests = [
            hashlib.blake2b(shingle_set.tobytes(), digest_size=16).hexdigest()
            for shingle_set in sets
        ]
        key_cols = {name: chunk[name] for name in ("doc_id", "row_key")}
        return key_cols | {
            "n_shingles": list(map(len, sets)),
            "digest": digests,
            "buckets": minhash.buckets(sets),
        }

    schema = (
        "doc_id long, row_key long, n_shingles long, digest string, buckets array<long>"
    )
    return map_chunks(select_texts(documents, row_key()), hash_chunk, schema)


def _assign_bucket_leaders(nodes: DataFrame, store: Store) -> DataFrame:
    """Pair each ``node`` with every distinct ``leader`` of its buckets, including the leader's ``centrality``."""
    members = store(nodes.select("node", F.explode("buckets").alias("bucket")))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    collisions = lookup_join(members, shared_buckets, ["bucket"], spread_by="node")
    collisions = store(
        collisions.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    most_central = F.max(F.struct("centrality", F.col("node").alias("leader"))).alias(
        "best"
    )
    leaders = collisions.groupBy("bucket").agg(most_central).select("bucket", "best.*")
    pairs = lookup_join(
        collisions.select("bucket", "node"), leaders, ["bucket"], spread_by="node"
    )
    return store(pairs.filter("node != leader").drop("bucket").distinct())


def _compare_with_leaders(
    pairs: DataFrame,
    signatures: DataFrame,
    documents: DataFrame,
    minhash: CirculantMinHash,
    store: Store,
) -> DataFrame:
    """Compare the shingle sets of each node-leader pair.

    Returns the node's set ``size``, its ``added`` and ``missing`` shingles relative to the leader, and whether the
    pair is ``linked``. ``home`` is the highest-centrality leader that the node is linked to.
    """

    def compare_chunk(chunk: pa.RecordBatch) -> dict:
        node_sets = minhash.shingle_sets(chunk["text"])
        leader_sets = minhash.shingle_sets(chunk["leader_text"])
        return {name: chunk[name] for name in ("node", "leader", "centrality")} | {
            "size": list(map(len, node_sets)),
            "leader_size": list(map(len, leader_sets)),
            "added": [
                np.setdiff1d(node, leader, assume_unique=True)
                for node, leader in zip(node_sets, leader_sets)
            ],
            "missing": [
                np.setdiff1d(leader, node, assume_unique=True)
                for node, leader in zip(node_sets, leader_sets)
            ],
        }

    candidate_ids = pairs.select(
        F.explode(F.array("node", "leader")).alias("row")
    ).distinct()
    candidate_keys = signatures.join(candidate_ids, "row").select(
        F.col("row").alias("node"), row_identity()
    )
    keyed_texts = documents.select("doc_id", row_key(), sanitized_text()).select(
        row_identity(), "text"
    )
    texts = store(
        keyed_texts.join(candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    joined = lookup_join(
        pairs, texts.toDF("leader", "leader_text"), ["leader"], spread_by="node"
    ).join(texts, "node")

    schema = "node long, leader long, centrality long, size long, leader_size long, added array<long>, missing array<long>"
    is_linked = minhash.are_linked(
        F.col("size"), F.col("leader_size"), F.size("added") + F.size("missing")
    )
    primary_leader = F.max(
        F.when(F.col("linked"), F.struct("centrality", "leader"))
    ).over(Window.partitionBy("node"))
    comparisons = map_chunks(joined, compare_chunk, schema).withColumn(
        "linked", is_linked
    )
    return store(comparisons.withColumn("home", primary_leader["leader"]))


def _find_follower_links(
    followers: DataFrame, minhash: CirculantMinHash, store: Store
) -> DataFrame:
    """Find enough links to connect all similar followers of each leader.

    Followers that share their group's most common primary leader (``home``) are already connected, so only pairs
    involving another follower (an ``outsider``) need comparing. Most outsiders are pruned first because too many of
    their shingles occur in no other follower. The remaining candidates are compared block by block, in bounded-size
    tasks that each return a spanning forest.
    """
    agg_exprs = (
        F.count("*").alias("crowd"),
        F.min("size").alias("smallest"),
        F.mode("home", True).alias("usual_home"),
    )
    groups = followers.groupBy("leader").agg(*agg_exprs).filter("crowd > 1")
    added = followers.select("leader", "node", F.explode("added").alias("shingle"))
    frequencies = added.groupBy("leader", "shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        frequencies.filter("holders = 1")
        .groupBy("leader", "node")
        .agg(F.count("*").alias("private"))
    )

    n_unique = F.coalesce("private", F.lit(0))
    can_link = 100 * (F.col("size") - n_unique) >= minhash.min_percent * F.greatest(
        "size", F.col("smallest") + n_unique
    )
    is_outsider = ~(F.col("home") == F.col("usual_home")).eqNullSafe(True)
    members = lookup_join(followers, groups, ["leader"], spread_by="node").join(
        unique_counts, ["leader", "node"], "left"
    )
    differences = F.concat("added", "missing").alias("differences")
    members = members.filter(can_link).select(
        "leader", "node", "size", differences, is_outsider.alias("outsider")
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = _find_component_roots(_tile_adjacency_matrix(tile, minhash))
        return pa.table({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    return (
        _assign_tiles(store(members))
        .groupBy("leader", "tile")
        .applyInArrow(link_tile, "node long, root long")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks and replicate each block to every ``tile`` it belongs to.

    Outsider blocks are numbered first. A tile pairs an outsider block with one other block. A group with only one
    block forms a single tile.
    """
    load = F.greatest(
        F.lit(1 / BLOCK_MEMBERS), F.size("differences") / BLOCK_SHINGLES
    ).cast("decimal(18,9)")
    n_outer, n_inner = (
        F.ceil(F.sum(F.when(F.col("outsider") == flag, load).otherwise(0)))
        for flag in (True, False)
    )
    counts = members.groupBy("leader").agg(
        n_outer.alias("outer"), n_inner.alias("inner"), F.count("*").alias("crowd")
    )
    counts = counts.filter("outer > 0 AND crowd > 1").selectExpr(
        "leader", "int(outer)", "int(inner)"
    )

    n_outer = F.col("outer")
    n_inner = F.col("inner")
    node_hash = F.hash("node")
    block_id = F.when(F.col("outsider"), F.pmod(node_hash, n_outer)).otherwise(
        n_outer + F.pmod(node_hash, n_inner)
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(F.col("outsider"), n_outer + n_inner).otherwise(n_outer) - 1
    )
    exploded = lookup_join(members, counts, ["leader"], spread_by="node").withColumn(
        "partner", F.explode(partner_ids)
    )
    tile_members = exploded.filter(
        (block_id != F.col("partner")) | (n_outer + n_inner == 1)
    )
    tile_id = F.least(block_id, "partner").cast("long") * (
        n_outer + n_inner
    ) + F.greatest(block_id, "partner")
    return tile_members.select(
        "leader", tile_id.alias("tile"), "node", "size", "differences"
    )


def _tile_adjacency_matrix(tile: pa.Table, minhash: CirculantMinHash) -> np.ndarray:
    """Build the adjacency matrix of a tile's members.

    A shingle is in the symmetric difference of two sets if and only if exactly one differs from the leader on it.
    """
    differences = tile["differences"].combine_chunks()
    sizes = tile["size"].to_numpy()
    lengths = differences.value_lengths().to_numpy()
    diff_sizes = lengths[:, None] + lengths
    for incidence in _iter_shared_incidence_blocks(differences):
        diff_sizes -= 2 * (incidence @ incidence.T).astype(np.int32)
    return np.array(
        [minhash.are_linked(size, sizes, row) for size, row in zip(sizes, diff_sizes)]
    )


def _iter_shared_incidence_blocks(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield column blocks of the list-by-value incidence matrix, restricted to values found in multiple lists."""
    values = lists.flatten().to_numpy()
    rows = pc.list_parent_indices(lists).to_numpy()
    is_shared = duplicate_mask(values)
    rows, (values, columns) = rows[is_shared], np.unique(
        values[is_shared], return_inverse=True
    )
    for start in range(0, len(values), _SLAB):
        incidence = np.zeros((len(lists), min(_SLAB, len(values) - start)), np.float32)
        in_block = (start <= columns) & (columns < start + _SLAB)
        incidence[rows[in_block], columns[in_block] - start] = 1
        yield incidence


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest vertex index in each vertex's component, using breadth-first search on an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    return roots
