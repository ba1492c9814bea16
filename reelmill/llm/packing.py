"""Pack documents into fixed-length token sequences, preserving their order.

Dynamic programming chooses the sequence boundaries, minimising padding plus a penalty for every cut inside a
document. Spark splits the ordered documents into consecutive shards, and each shard is packed in chunks of a few
megabytes. Shards and chunks depend only on the data, so the output is independent of the cluster and partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    regexp_extract,
    rpad,
    shiftleft,
    substring,
    when,
    xxhash64,
)

from reelmill.llm.batches import concat_ranges
from reelmill.llm.corpus import (
    document_id,
    limit_arrow_batches,
    get_shuffle_partitions,
    text_or_empty,
)
from reelmill.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TokenizedBatch,
    WordwiseEncoder,
    read_vocabulary,
)
from reelmill.llm.twins import number_hot_key_duplicates
from reelmill.operators.ranking import with_global_row_number

# Rows per shard. Shards grow beyond this if there would otherwise be too many shard boundaries to broadcast.
SHARD_ROWS = 1_024
MAX_SHARDS = 1 << 20

# Bytes of text packed per chunk. Only a chunk's last sequence, about one in 1,500, gets unnecessary padding.
STRETCH_BYTES = 4 << 20

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECE_SCHEMA = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
_SEQUENCE_SCHEMA = (
    f"sequence_id bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens.

    ``end_id`` is appended to every document and is also the padding token. ``sentence_penalty`` is the cost of a
    cut between two sentences of a document. ``token_penalty`` is the cost of a cut inside a sentence, which is
    only allowed in sentences longer than ``window``. Sequences whose length is a power of two are left unpadded
    if ``keep_powers_of_two`` is set, for trainers that batch by length.
    """

    window: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    token_penalty: int = 32
    keep_powers_of_two: bool = False


def pack_documents(
    documents: DataFrame,
    position: Column | None = None,
    rules: PackingConfig = PackingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenise and pack all ``documents``, ordered by the integer ``position`` (``doc_id`` by default).

    Returns one row per sequence: an increasing but non-consecutive ``sequence_id``, its ``length``, the padded
    ``ids`` as little-endian unsigned 32-bit integers, and its ``pieces``. A piece is a slice of ``length`` tokens
    from document ``doc_id``, which has ``doc_tokens`` in total. It begins at ``start`` in the document and at
    ``offset`` in the sequence.

    Null and empty texts produce only the end token, and long texts span as many sequences as needed. Null
    positions sort last. Rows with the same position are distributed by hash if they fill several shards, then
    ordered by id and text. Duplicate rows are each packed. Other columns are ignored, and empty input produces
    empty output. ``vocabulary`` is a file path passed to ``read_vocabulary``.
    """
    limit_arrow_batches(documents.sparkSession)
    position = (col("doc_id") if position is None else position).cast("bigint")
    position = coalesce(position, lit(np.iinfo(np.int64).max)).alias("position")
    rows = documents.select(
        position, document_id(), text_or_empty().cast("binary").alias("text")
    )
    num_partitions = get_shuffle_partitions(rows)
    sharded = (
        number_hot_key_duplicates(rows)
        .withColumn("shard", _assign_shard(rows.select("position")))
        .drop("twin")
    )
    sharded = sharded.repartitionById(num_partitions, col("shard") % num_partitions)
    ordered = sharded.sortWithinPartitions(
        "shard", "position", asc_nulls_last("doc_id"), "text"
    ).drop("position")

    shared = rows.sparkSession.sparkContext.broadcast(
        {"vocabulary": read_vocabulary(vocabulary)}
    )
    sequences = ordered.mapInArrow(
        partial(_pack_shards, shared=shared, rules=rules), _SEQUENCE_SCHEMA
    )
    length = (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    padded = rpad(
        "ids",
        rules.window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(rules.end_id, TOKEN_ID_DTYPE).tobytes()),
    )
    ids = when(
        (bit_count(length) == 1) & rules.keep_powers_of_two, col("ids")
    ).otherwise(padded)
    return sequences.select(
        "sequence_id", length.alias("length"), ids.alias("ids"), "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its token ``ids`` and their CRC-32."""
    ids = substring(
        "ids",
        col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_storage_position(documents: DataFrame) -> Column | None:
    """Return a sort key for the order in which Spark wrote the rows, or ``None`` if they are not read from Parquet."""
    try:
        file_metadata = documents.metadataColumn("_metadata")
        documents.select(file_metadata["row_index"])
    except AnalysisException:
        return None
    task_index, file_index = [
        coalesce(
            regexp_extract(file_metadata["file_name"], pattern, 1).try_cast("bigint"),
            lit(0),
        )
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    ]
    return (
        shiftleft(task_index, 42)
        + shiftleft(file_index, 30)
        + file_metadata["row_index"]
    )


def choose_cuts(
    candidates: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last of the ascending ``candidates``, at most ``window`` apart.

    Total padding is one window per sequence minus the total token count, so each cut costs a window plus its
    penalty, regardless of the previous cut. The best predecessor is therefore the cheapest cut within ``window``,
    which a monotonic queue finds in amortised constant time.
    """
    queue, predecessors = deque([(0, 0)]), {}
    for offset, penalty in zip(candidates, penalties):
        while queue[0][1] < offset - window:
            queue.popleft()
        cost, predecessors[offset] = queue[0]
        cost += window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, offset))
    cuts = [candidates[-1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _assign_shard(positions: DataFrame) -> Column:
    """Return each row's shard id. Rows whose ``position`` starts several shards are distributed across them by hash."""
    shard_rows = max(SHARD_ROWS, -(-positions.count() // MAX_SHARDS))
    shard_starts = with_global_row_number(positions, "ordinal", ["position"]).filter(
        (col("ordinal") - 1) % shard_rows == 0
    )
    shard_starts = positions.sparkSession.sparkContext.broadcast(
        np.sort(shard_starts.toArrow()["position"].to_numpy())
    )

    def lookup_shards(values: pa.Array, hashes: pa.Array) -> pa.Array:
        left, right = (
            np.searchsorted(shard_starts.value, values.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(
            right - 1 - hashes.to_numpy() % np.maximum(right - left, 1), pa.int32()
        )

    return arrow_udf(lookup_shards, "int")(
        "position", xxhash64("doc_id", "text", "twin")
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, rules: PackingConfig
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so caching the encoder there loads the vocabulary once per worker.
    if "encoder" not in shared.value:
        shared.value["encoder"] = WordwiseEncoder(shared.value["vocabulary"])
    next_id = 0
    for chunk in _iter_document_chunks(batches):
        doc_ids, texts, shards = zip(*chunk)
        next_id = max(next_id, shards[0] << 32)
        sequences = _pack_chunk(
            pa.array(doc_ids, pa.int64()),
            shared.value["encoder"].encode(texts),
            next_id,
            rules,
        )
        next_id += len(sequences)
        yield sequences


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int | None, bytes, int]]]:
    chunk, chunk_bytes = [], 0
    for batch in batches:
        for doc_id, text, shard in zip(
            batch["doc_id"].to_pylist(), batch["text"], batch["shard"].to_pylist()
        ):
            if chunk and (shard != chunk[0][2] or chunk_bytes >= STRETCH_BYTES):
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append((doc_id, text.as_py(), shard))
            chunk_bytes += len(chunk[-1][1]) + TOKEN_ID_DTYPE.itemsize
    if chunk:
        yield chunk


def _pack_chunk(
    doc_ids: pa.Array, tokens: TokenizedBatch, first_id: int, rules: PackingConfig
) -> pa.RecordBatch:
    ids = np.insert(tokens.ids, tokens.text_ends, rules.end_id)
    doc_bounds = np.append(0, tokens.text_ends + np.arange(1, len(doc_ids) + 1))
    inner_sentence_ends = tokens.sentence_ends[
        ~np.isin(tokens.sentence_ends, tokens.text_ends)
    ]

    penalties = np.full(len(ids) + 1, -1, np.int32)
    penalties[
        inner_sentence_ends + np.searchsorted(tokens.text_ends, inner_sentence_ends)
    ] = rules.sentence_penalty
    penalties[doc_bounds] = 0
    candidates = np.flatnonzero(penalties >= 0)
    too_long = np.flatnonzero(np.diff(candidates) > rules.window)
    penalties[
        concat_ranges(candidates[too_long] + 1, np.diff(candidates)[too_long] - 1)
    ] = rules.token_penalty
    candidates = np.flatnonzero(penalties >= 0)[1:]
    cuts = np.array(
        choose_cuts(candidates.tolist(), penalties[candidates].tolist(), rules.window)
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_index = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_index = np.searchsorted(cuts, starts, "right") - 1
    fields = [
        doc_ids.take(doc_index),
        starts - doc_bounds[doc_index],
        np.diff(piece_bounds),
        np.diff(doc_bounds)[doc_index],
        starts - cuts[sequence_index],
    ]
    pieces = pa.ListArray.from_arrays(
        np.searchsorted(piece_bounds, cuts),
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS),
    )
    sequences = pa.array(
        [sequence.tobytes() for sequence in np.split(ids, cuts[1:-1])], pa.binary()
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "ids": sequences,
            "pieces": pieces,
        }
    )
