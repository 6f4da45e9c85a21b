"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Only connected components are reported, so buckets never need to be expanded into all pairs. Each
member is first compared with its bucket's center. If a bucket still spans several components, an exact
upper bound prunes most candidates, and the rest are compared across components in bounded-size blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    size,
    struct,
    when,
)

from zonecast.llm.components import connected_components
from zonecast.llm.execution import (
    Columns,
    map_groups,
    map_texts,
    get_or_build_cached,
    bloom_prefilter,
    stage,
    select_texts,
)
from zonecast.llm.tiles import replicate_to_tiles
from zonecast.llm.words import TokenizedTexts, chain, counts_to_offsets
from zonecast.operators.lookup import HotKeys, find_hot_keys, skew_join
from zonecast.operators.ordering import latest_per_key

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if the Jaccard similarity of their shingles is at least ``min_percent``.

    With the default bands, the LSH false negative rate for a pair at exactly 80% is three in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    universe_bits: int = 22
    block_shingles: int = 100_000
    seed: int = 0


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022): permute the set once, then hash with circular shifts of a second permutation.

    The shifted values of an element are contiguous in memory, so a full signature costs one table
    lookup per shingle. Every worker derives the same two permutation tables from the seed.
    """

    def __init__(self, similarity: SimilarityConfig):
        self._shape = similarity.bands, similarity.band_rows
        universe_size = 1 << similarity.universe_bits
        n_hashes = similarity.bands * similarity.band_rows
        rng = np.random.RandomState(similarity.seed)
        self.scatter, self.circulant = (
            rng.permutation(np.arange(universe_size, dtype=np.int32)) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.concatenate([self.circulant, self.circulant[: n_hashes - 1]]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature: entry k is the minimum of the k-shifted circulant permutation over the permuted set."""
        positions = self.scatter[shingles & (len(self.scatter) - 1)]
        min_hashes = np.full(self._shifts.shape[1], len(self.scatter), np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                self._shifts[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the LSH bucket keys of each set by hashing each band's index and signature values."""
        bands = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        ).reshape(-1, *self._shape)
        return reduce(
            chain, bands.transpose(2, 0, 1), np.arange(self._shape[0], dtype=np.uint64)
        )


def _shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return TokenizedTexts(pc.ascii_lower(batch["text"])).shingle_sets(
        similarity.shingle_words
    )


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(row) for row in rows]),
        np.concatenate(rows).view(np.int64),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = _shingle_sets(batch, similarity)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        buckets = get_or_build_cached(CirculantMinHash, similarity).buckets(
            shingle_sets
        )
        return (
            batch["doc_id"],
            list(map(len, shingle_sets)),
            digests,
            _to_list_array(buckets),
        )

    return map_texts(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _compute_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _to_list_array(_shingle_sets(batch, similarity))

    texts = (
        bloom_prefilter(texts, candidates, "doc_id")
        .join(candidates, "doc_id", "semi")
        .distinct()
    )
    return map_texts(texts, shingle_batch, "doc_id long, shingles array<long>")


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", explode("buckets")).drop("buckets")


def _link_to_bucket_centers(
    members: DataFrame,
    shingle_sets: DataFrame,
    hot_keys: HotKeys,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return Jaccard-verified edges to each bucket's center, the member with the largest total size of shared buckets."""
    memberships = _explode_buckets(members)
    centers = memberships.groupBy("bucket").agg(
        F.min(struct(-col("centrality"), "doc_id"))["doc_id"].alias("centre")
    )
    pairs = (
        skew_join(memberships, centers, ["bucket"], hot=hot_keys)
        .filter("doc_id != centre")
        .select("doc_id", "centre")
        .distinct()
    )
    # The join on centers can only be skewed if there are hot buckets.
    pairs = skew_join(
        pairs.join(shingle_sets, "doc_id"),
        shingle_sets.toDF("centre", "others"),
        ["centre"],
        hot=None if hot_keys else [],
    )
    overlap = size(array_intersect("shingles", "others"))
    total_size = size("shingles") + size("others")
    is_similar = (100 + similarity.min_percent) * overlap.cast(
        "long"
    ) >= similarity.min_percent * total_size.cast("long")
    return pairs.filter(is_similar).select("doc_id", "centre")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return members of buckets that span several components, with each bucket's largest component in ``leaders``.

    Buckets with the same leader overlap heavily, so they are processed together. Buckets with only
    two documents are skipped because that pair has already been compared.
    """
    memberships = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    memberships = _explode_buckets(
        memberships.select(
            "doc_id", coalesce("root", "doc_id").alias("group"), "buckets"
        )
    )
    leaders = (
        memberships.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("size > largest.count AND size > 2")
        .select("bucket", col("largest.group").alias("leader"))
    )
    memberships = skew_join(memberships, leaders, ["bucket"], hot=hot_keys)
    return memberships.groupBy("doc_id").agg(
        F.min("group").alias("group"), collect_set("leader").alias("leaders")
    )


def _prune_candidates(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop documents whose component shares too few shingles with all others combined to reach the threshold.

    This avoids a quadratic number of comparisons when many documents quote the same passage.
    """
    shingles = candidates.select(
        "group", explode("shingles").alias("shingle")
    ).distinct()
    exclusive = (
        shingles.groupBy("shingle")
        .agg(F.min("group").alias("group"), count("*").alias("n"))
        .filter("n = 1")
    )
    terms = shingles.selectExpr("group", "1 AS term").unionByName(
        exclusive.selectExpr("group", "-1 AS term")
    )
    with_bounds = skew_join(
        candidates,
        stage(terms.groupBy("group").agg(F.sum("term").alias("shared"))),
        ["group"],
    )
    return with_bounds.filter(
        100 * col("shared") >= similarity.min_percent * size("shingles").cast("long")
    )


def _tile_links(tile: pa.Table, min_percent: int) -> Columns:
    """Return enough edges to connect all matching components across a tile's two blocks, or within its single block."""
    shingles = tile["shingles"].combine_chunks()
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["group"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    encoded = shingles.flatten().dictionary_encode()
    offsets = counts_to_offsets(sizes)
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)
    is_target = blocks == tile["high"][0].as_py()
    edges = []
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_target[row] = False
        if not (is_candidate := is_target & (components != components[row])).any():
            continue
        shingle_mask = np.zeros(len(encoded.dictionary), np.int32)
        shingle_mask[shingle_ids[offsets[row] : offsets[row + 1]]] = 1
        overlap = np.add.reduceat(
            shingle_mask.take(shingle_ids), offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        matches = np.flatnonzero(
            is_candidate
            & (100 * overlap >= min_percent * (sizes + sizes[row] - overlap))
        )
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [
            (doc_ids[row], other_id) for other_id in doc_ids[matches[first_indices]]
        ]
        components[np.isin(components, matched_components)] = components[row]
    return list(np.array(edges, np.int64).reshape(-1, 2).T)


def _remaining_links(unresolved: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """For each leader, compare blocks from other components with each other and with the leader's own blocks."""
    candidates = stage(_prune_candidates(unresolved, similarity))
    candidates = candidates.select(
        "doc_id", "group", "shingles", explode("leaders").alias("leader")
    )
    is_non_leader = col("group") != col("leader")
    block_fraction = size("shingles") / similarity.block_shingles
    n_blocks = candidates.groupBy("leader").agg(
        ceil(F.sum(when(is_non_leader, block_fraction).otherwise(0))).alias("outer"),
        ceil(F.sum(when(is_non_leader, 0).otherwise(block_fraction))).alias("inner"),
    )
    tiles = replicate_to_tiles(
        skew_join(candidates, stage(n_blocks), ["leader"]), "doc_id", is_non_leader
    )
    compare_tile = partial(_tile_links, min_percent=similarity.min_percent)
    return map_groups(
        tiles, ["leader", "low", "high"], compare_tile, "node long, root long"
    )


def _groups_of_distinct_sets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    memberships = _explode_buckets(distinct_sets.select("doc_id", "buckets"))
    shared_buckets = stage(memberships.groupBy("bucket").count().filter("count > 1"))
    hot_keys = find_hot_keys(shared_buckets, ["bucket"])
    members = skew_join(memberships, shared_buckets, ["bucket"], hot=hot_keys).groupBy(
        "doc_id"
    )
    members = stage(
        members.agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    shingle_sets = stage(_compute_full_shingle_sets(texts, members, similarity))
    components = connected_components(
        _link_to_bucket_centers(members, shingle_sets, hot_keys, similarity)
    )
    unresolved = stage(
        _find_unresolved_members(members, components, hot_keys).join(
            shingle_sets, "doc_id"
        )
    )
    if (
        unresolved.isEmpty()
        or (edges := stage(_remaining_links(unresolved, similarity))).isEmpty()
    ):
        return components
    return connected_components(components.unionByName(edges))


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size yields
    one shingle. Shingles are compared by 64-bit fingerprint, and every edge is verified on the full sets.
    Documents with identical shingle sets are deduplicated before the search.

    A text that is null or has no words matches nothing. Rows with a null ``doc_id`` are dropped.
    Duplicate rows get the same result; if different texts share an id, a match on either applies to that id.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    sketches = stage(_compute_sketches(texts, similarity))
    non_empty = sketches.filter("n_shingles > 0")
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        count("*").alias("count"),
        first("buckets").alias("buckets"),
    )
    distinct_sets = stage(non_empty.groupBy("digest").agg(*agg_exprs))
    components = _groups_of_distinct_sets(distinct_sets, texts, similarity).toDF(
        "doc_id", "root"
    )
    roots = distinct_sets.join(components, "doc_id", "left").select(
        "digest", coalesce("root", "doc_id").alias("component_id")
    )
    clustered = skew_join(
        non_empty, roots, ["digest"], hot=find_hot_keys(distinct_sets, ["digest"])
    )
    empty_docs = sketches.filter("n_shingles = 0").withColumn(
        "component_id", col("doc_id")
    )
    return clustered.unionByName(empty_docs).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id per component, breaking ties by greatest text. All columns are preserved."""
    canonical_ids = stage(
        near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    canonical_docs = docs.select(
        col("doc_id").cast("long"), struct("*").alias("row")
    ).join(canonical_ids, "doc_id", "semi")
    return latest_per_key(canonical_docs, ["doc_id"], "row.text").select("row.*")
