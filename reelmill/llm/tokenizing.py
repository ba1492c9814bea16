"""Batch tokenisation with a byte-level BPE vocabulary, encoding each distinct word once.

A byte-level BPE tokenizer never merges a visible character with the whitespace that follows it. Texts can
therefore be split at those boundaries, and the concatenated ids of the pieces equal the ids of the full text.

Token ids match those of the ``tokenizers`` library. Latin, Greek and Cyrillic words use ``tiktoken``, which applies
the same merges several times faster. Added tokens, and scripts for which the two libraries' Unicode tables
might differ, fall back to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level pre-tokenisation regex, and the bytes that map to themselves in the vocabulary.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TokenizedBatch(NamedTuple):
    """The concatenated token ``ids`` of a batch of texts, with the exclusive end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


def read_vocabulary(path: str | None = None) -> str:
    """Read and validate a byte-level tokenizer's JSON, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        token["rstrip"] or len(token["content"].split()) != 1
        for token in config["added_tokens"]
    )
    if (
        not splits_words
        or has_cross_word_tokens
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(
            "only byte-level tokenizers that split at words and add or normalise nothing are supported"
        )
    merged_ids = [
        config["model"]["vocab"]["".join(pair).replace(" ", "")]
        for pair in config["model"]["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            "only vocabularies that number their tokens in the order of merging are supported"
        )
    return tokenizer_json


class WordwiseEncoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added_tokens = {
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        }
        # The vocabulary maps non-printable bytes to code points starting at U+0100.
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
        )
        base_vocab = (
            item
            for item in self.tokenizer.get_vocab().items()
            if item[0] not in self.added_tokens
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in base_vocab
        }
        self.merger = Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: Sequence[bytes]) -> TokenizedBatch:
        """Tokenise UTF-8 texts. A sentence ends before a line break, and at ``.``, ``!`` or ``?`` before a space."""
        joined = b"".join(texts)
        padded = np.frombuffer(b"  " + joined + b" ", np.uint8)
        lead_byte = padded[:-2]
        prev_byte = padded[1:-1]
        next_byte = padded[2:]
        # Two-byte characters from U+00C0 up are never whitespace. Not splitting after longer ones is always safe.
        follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        is_line_break = (next_byte == ord("\n")) | (next_byte == ord("\r"))
        is_boundary = follows_visible & ((next_byte == ord(" ")) | is_line_break)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary[0] = is_boundary[text_ends] = True

        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
        )
        words = words.dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy().astype(TOKEN_ID_DTYPE)
        token_offsets = encoded.offsets.to_numpy().astype(np.int64)
        is_sentence_end = is_line_break[boundaries] | np.isin(
            prev_byte[boundaries], list(b".!?")
        )
        return TokenizedBatch(
            ids,
            token_offsets[np.searchsorted(boundaries, text_ends)],
            token_offsets[is_sentence_end],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        fast_path_mask = pc.invert(pc.match_substring_regex(words, r"[^\x00-\x{052F}]"))
        for token in self.added_tokens:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(words, token)
            )
        encoded = (
            (
                self.merger.encode_ordinary(word)
                if use_fast_path
                else self.tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word, use_fast_path in zip(
                words.to_numpy(False), fast_path_mask.to_numpy(False)
            )
        )
        return pa.array(encoded, pa.list_(pa.uint32()), size=len(words))
