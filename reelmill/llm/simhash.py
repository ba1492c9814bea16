"""SimHash near-duplicate detection using an inverted index of positional bytes and a count filter.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. The index has one
posting list per (position, byte), and only pairs that share the minimum number of posting lists are verified
as candidates.

A single index would have just 256 posting lists per position, each growing with the corpus, so it is sharded by
anchors: sets of byte positions chosen so that every near-duplicate pair fully matches on at least one. Oversized
shards are split again by anchors of ``8 - d`` positions, which bounds the shard size at ``256 ** d``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from reelmill.llm.batches import split_by_size, concat_ranges
from reelmill.llm.corpus import (
    document_id,
    limit_arrow_batches,
    text_hash,
    text_or_empty,
)
from reelmill.operators.components import connected_components
from reelmill.operators.joins import HotKeys, broadcast_if_small
from reelmill.sources.workspace import stage_as_parquet

HASH_SEED = 42
BYTE_POSITIONS = range(8)

# A shard with more fingerprints than this is split by longer anchors.
CROWDED_SHARD = 256

# Number of edges that one task holds in memory and merges into connected components.
LINKS_PER_TASK = 1_000_000

# Block sizes for counting bit votes (in shingles) and posting list matches (in pairs).
_VOTE_BLOCK_SIZE = 1 << 15
_TALLY_BLOCK = 1 << 21


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns, for every row: ``doc_id``, the 64-bit ``fingerprint``, the smallest id in its component as
    ``component_id``, ``kept`` (true for the row with that id), and ``text_hash``. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Null ids sort last. Ties on the smallest id are broken by the
    lowest ``text_hash``; duplicate rows get the same result. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    limit_arrow_batches(documents.sparkSession)
    hashed_df = documents.select(
        document_id(),
        simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        text_hash(),
    )
    hashed_df = stage_as_parquet(
        hashed_df.withColumn("row", monotonically_increasing_id()), "simhashes"
    )
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    distinct_df = stage_as_parquet(distinct_df, "distinct-simhashes")

    # Stage the edges, because a task that ran both Python steps would hold two Python workers.
    edges_df = stage_as_parquet(
        find_near_duplicate_pairs(distinct_df.select("fingerprint"), max_distance),
        "links",
    )
    edges_df = edges_df.select(array("low", "high").alias("members")).repartition(
        edges_df.count() // LINKS_PER_TASK + 1
    )
    members_df = connected_components(edges_df)
    members_df = stage_as_parquet(
        members_df.withColumnRenamed("member", "fingerprint").join(
            distinct_df, "fingerprint"
        ),
        "members",
    )
    components_df = members_df.groupBy("component").agg(
        F.min("first").alias("keeper"), count("*").alias("size")
    )
    canonical_df = HotKeys.among(components_df, "component", "size").join(
        members_df, components_df, spread_by="fingerprint"
    )
    canonical_df = distinct_df.join(
        canonical_df.select("fingerprint", "keeper"), "fingerprint", "left"
    )
    canonical_df = stage_as_parquet(
        canonical_df.select("fingerprint", coalesce("keeper", "first").alias("keeper")),
        "keepers",
    )

    clustered_df = HotKeys.among(distinct_df, "fingerprint", "rows").join(
        hashed_df, canonical_df, spread_by="row"
    )
    is_canonical = (sort_key == col("keeper")).alias("kept")
    return clustered_df.select(
        "doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        is_canonical,
        "text_hash",
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count once per occurrence, and a
    text shorter than a shingle is treated as one shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text_bytes.as_py(), shingle_words)
                for text_bytes in texts
            ],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all pairs (``low``, ``high``) of distinct fingerprints within ``max_distance`` bits. Pairs may repeat."""
    if not 0 <= max_distance < len(BYTE_POSITIONS):
        raise ValueError(
            "count filtering needs a shared byte, so the distance must be from 0 to 7 bits"
        )
    min_matches = len(BYTE_POSITIONS) - max_distance
    num_bands = min(max_distance + 2, len(BYTE_POSITIONS))
    band_combinations = combinations(
        [BYTE_POSITIONS[offset::num_bands] for offset in range(num_bands)],
        num_bands - max_distance,
    )
    short_masks = [_byte_mask(chain(*bands)) for bands in band_combinations]
    long_masks = [
        _byte_mask(positions) for positions in combinations(BYTE_POSITIONS, min_matches)
    ]

    postings_df = _shard_fingerprints(fingerprints_df, _mask_array(short_masks))
    oversized_df = (
        postings_df.groupBy("shard").count().filter(col("count") > CROWDED_SHARD)
    )
    oversized_df = broadcast_if_small(stage_as_parquet(oversized_df, "crowded-shards"))
    short_to_long = map_from_arrays(
        _mask_array(short_masks),
        array(*[_mask_array(m for m in long_masks if m & s == s) for s in short_masks]),
    )
    anchors = when(col("count").isNull(), array("shard.anchor")).otherwise(
        short_to_long[col("shard.anchor")]
    )
    shards_df = _shard_fingerprints(
        postings_df.join(oversized_df, "shard", "left"), anchors
    ).groupBy("shard")
    shards_df = shards_df.agg(
        sort_array(collect_set("fingerprint")).alias("members")
    ).filter(size("members") > 1)
    search_fn = partial(_search_shards, max_distance=max_distance)
    return shards_df.select("shard.anchor", "members").mapInArrow(
        search_fn, "low bigint, high bigint"
    )


def _compute_fingerprint(text_bytes: bytes, shingle_words: int) -> int:
    words = text_bytes.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BLOCK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _VOTE_BLOCK_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _byte_mask(positions: Iterable[int]) -> int:
    return (
        np.uint64(sum(0xFF << 8 * position for position in positions))
        .view(np.int64)
        .item()
    )


def _mask_array(masks: Iterable[int]) -> Column:
    return lit(list(masks)).cast("array<bigint>")


def _shard_fingerprints(fingerprints_df: DataFrame, anchors: Column) -> DataFrame:
    """Emit one row per fingerprint and anchor, with the anchor and the masked bytes as the shard key."""
    shard_key = struct(
        "anchor", col("fingerprint").bitwiseAND(col("anchor")).alias("bytes")
    )
    return fingerprints_df.withColumn("anchor", explode(anchors)).select(
        shard_key.alias("shard"), "fingerprint"
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    min_matches = len(BYTE_POSITIONS) - max_distance
    for batch in batches:
        for anchor in pc.unique(batch["anchor"]).to_pylist():
            members = batch["members"].filter(pc.equal(batch["anchor"], anchor))
            fingerprints, shard_ids = (
                members.flatten().to_numpy(),
                pc.list_parent_indices(members).to_numpy(),
            )
            # Anchor bytes always match and need no lookup, but a pair must share a posting list to be found.
            skipped_positions = [
                position for position in BYTE_POSITIONS if anchor >> 8 * position & 1
            ][: min_matches - 1]
            indexed_positions = [
                position
                for position in BYTE_POSITIONS
                if position not in skipped_positions
            ]
            posting_keys = [
                shard_ids * 256 + (fingerprints >> 8 * position & 0xFF)
                for position in indexed_positions
            ]
            for left_idx, right_idx in _find_candidate_pairs(
                posting_keys, min_matches - len(skipped_positions)
            ):
                low = fingerprints[left_idx]
                high = fingerprints[right_idx]
                is_near = np.bitwise_count((low ^ high).view(np.uint64)) <= max_distance
                yield pa.RecordBatch.from_pydict(
                    {"low": low[is_near], "high": high[is_near]}
                )


def _find_candidate_pairs(
    posting_keys: list[np.ndarray], min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply the count filter: yield pairs of entries that share a posting key at ``min_matches`` or more positions."""
    entry_ids = np.arange(len(posting_keys[0]))
    inverted_index = []
    for keys in posting_keys:
        postings = np.argsort(keys, kind="stable")
        next_offsets = np.argsort(postings) + 1
        inverted_index.append(
            (
                postings,
                next_offsets,
                np.searchsorted(keys[postings], keys, "right") - next_offsets,
            )
        )
    for start, end in split_by_size(
        sum(tail_sizes for _, _, tail_sizes in inverted_index), _TALLY_BLOCK
    ):
        probes = entry_ids[start:end]
        encoded_pairs = [
            np.repeat(probes, tail_sizes[probes]) * len(entry_ids)
            + postings[concat_ranges(next_offsets[probes], tail_sizes[probes])]
            for postings, next_offsets, tail_sizes in inverted_index
        ]
        pairs, match_counts = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        yield np.divmod(pairs[match_counts >= min_matches], len(entry_ids))
