import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from reelmill.llm import packing, queries
from reelmill.llm.packing import (
    PackingConfig,
    choose_cuts,
    pack_documents,
    get_storage_position,
)
from reelmill.llm.tokenizing import WordwiseEncoder, read_vocabulary
from tests.llm.support import (
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support.compare import collect_rows

TOKENIZER = Tokenizer.from_str(read_vocabulary())
ENCODER = WordwiseEncoder(read_vocabulary())
FRAGMENTS = [*" \n\r\t\x0b\x1c\x85  　.!aZ7éà日😀'", "  ", "'s", "the", "<|endoftext|>"]


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]


def strip_padding(sequences):
    return [
        np.frombuffer(row["ids"], "<u4")[: row["length"]].tolist() for row in sequences
    ]


def collect_sorted_sequences(sequences_df):
    return sorted(collect_rows(sequences_df), key=lambda row: row["sequence_id"])


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(texts):
    tokens = ENCODER.encode([text.encode() for text in texts])
    assert [[*ids, 0] for ids in np.split(tokens.ids, tokens.text_ends[:-1])] == [
        encode_text(text) for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_choose_cuts_minimizes_cost(segments):
    positions = list(accumulate(length for length, _ in segments))
    penalties = dict(zip(positions, (penalty for _, penalty in segments)))

    def compute_cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else np.inf
            for start, end in pairwise(cuts)
        )

    candidates = [
        (0, *inner_cuts, positions[-1])
        for size in range(len(positions))
        for inner_cuts in combinations(positions[:-1], size)
    ]
    assert compute_cost(choose_cuts(positions, list(penalties.values()), 10)) == min(
        map(compute_cost, candidates)
    )


def test_pieces_cover_every_token_once_with_little_padding(spark, sample_dir):
    tokens_by_doc = {
        row["doc_id"]: encode_text(row["text"]) for row in read_stored_rows(sample_dir)
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in collect_rows(
        queries.packed_pieces(spark, sample_dir).orderBy("doc_id", "start")
    ):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["offset"]) == (
            doc_lengths[piece["doc_id"]],
            sequence_lengths[piece["sequence_id"]],
        )
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4").tobytes()
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 1024
    assert sequence_lengths.total() / (1024 * len(sequence_lengths)) > 0.95


@pytest.mark.parametrize(
    "penalty, expected",
    [(1, [[(0, 7), (1, 3)], [(1, 4), (2, 7)]]), (20, [[(0, 7)], [(1, 7)], [(2, 7)]])],
)
def test_splits_at_sentence_boundary_only_if_saved_padding_exceeds_penalty(
    spark, penalty, expected
):
    rows = [make_document(i, "It works. It does.") for i in range(3)]
    sequences = collect_sorted_sequences(
        pack_documents(
            create_df(spark, rows),
            rules=PackingConfig(window=11, sentence_penalty=penalty),
        )
    )
    assert [
        [(piece["doc_id"], piece["length"]) for piece in row["pieces"]]
        for row in sequences
    ] == expected


@pytest.mark.parametrize(
    "keep, expected", [(False, [64, 275, 269, 9, 9, 9]), (True, [64, 275, 269, 9])]
)
def test_sequences_are_padded_with_eos_token(spark, keep, expected):
    config = PackingConfig(window=6, end_id=9, keep_powers_of_two=keep)
    [sequence] = collect_rows(
        pack_documents(create_df(spark, [make_document(1, "a b c")]), rules=config)
    )
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == expected


def test_order_is_preserved_across_shards_and_chunks_regardless_of_partitioning(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(packing, "SHARD_ROWS", 7)
    monkeypatch.setattr(packing, "STRETCH_BYTES", 1_000)
    rows = [make_document(i**5, prose(i)) for i in range(100)]
    sequences = collect_sorted_sequences(
        pack_documents(
            create_df(spark, rows, partitions=1), rules=PackingConfig(window=128)
        )
    )
    assert sequences == collect_sorted_sequences(
        pack_documents(
            create_df(spark, rows[::-1], partitions=5), rules=PackingConfig(window=128)
        )
    )
    assert sum(strip_padding(sequences), []) == [
        token for row in rows for token in encode_text(row["text"])
    ]
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)


def test_rows_with_same_sort_key_are_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 10)
    rows = [make_document(i if i < 5 else None, prose(i, 3)) for i in range(200)]
    shards = [
        [piece["doc_id"] for piece in row["pieces"]]
        for row in collect_sorted_sequences(pack_documents(create_df(spark, rows)))
    ]
    assert sum(shards, []) == [row["doc_id"] for row in rows]
    assert max(map(len, shards)) < 25


def test_many_identical_rows_are_split_across_shards(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(packing, "SHARD_ROWS", 10)
    rows = [make_document(1, "Once more.")] * 200
    sequences = collect_sorted_sequences(pack_documents(create_df(spark, rows)))
    assert sum(strip_padding(sequences), []) == encode_text("Once more.") * 200
    assert max(len(row["pieces"]) for row in sequences) < 25


def test_stored_table_is_packed_in_write_order(spark, tmp_path):
    df = create_df(spark, [make_document(i, prose(i, 5)) for i in range(40)])
    assert get_storage_position(df) is None
    descending_df = df.repartitionByRange(4, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    )
    descending_df.write.option("maxRecordsPerFile", 4).parquet(str(tmp_path / "table"))
    stored_df = spark.read.parquet(str(tmp_path / "table"))
    sequences = collect_sorted_sequences(
        pack_documents(stored_df, get_storage_position(stored_df))
    )
    assert [piece["doc_id"] for row in sequences for piece in row["pieces"]] == list(
        range(39, -1, -1)
    )


def test_edge_case_rows_can_be_reconstructed_from_pieces(odd):
    sequences = collect_sorted_sequences(pack_documents(odd))
    reconstructed, row_number = defaultdict(list), 0
    for row, ids in zip(sequences, strip_padding(sequences)):
        assert row["length"] <= 1024
        for piece in row["pieces"]:
            row_number += piece["start"] == 0
            reconstructed[row_number, piece["doc_id"]] += ids[piece["offset"] :][
                : piece["length"]
            ]
    sorted_rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0, row["text"] or ""),
    )
    assert [(key[1], ids) for key, ids in reconstructed.items()] == [
        (row["doc_id"], encode_text(row["text"])) for row in sorted_rows
    ]


def test_empty_input_returns_no_sequences_and_empty_texts_yield_only_eos(
    spark, no_documents
):
    assert pack_documents(no_documents).count() == 0
    assert strip_padding(
        collect_rows(
            pack_documents(
                create_df(spark, [make_document(1, None), make_document(2, "")])
            )
        )
    ) == [[0, 0]]


def test_rejects_tokenizer_incompatible_with_wordwise_encoding():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
