"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), computed entirely in the JVM.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes. Sketches are mergeable, so a text is
sketched chunk by chunk, and a source's sketch is built from those of its documents.
Every estimate is exact when the sets involved have fewer than ``k`` shingles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelmill.functions.evaluation import let
from reelmill.llm.corpus import WORD_PATTERN, document_id, text_or_empty
from reelmill.operators.ranking import top_n_per_group

# Number of shingles hashed at a time before being merged into the text's sketch.
SHINGLES_PER_CHUNK = 512

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches. Jaccard similarity estimates have a standard error of at most ``0.5 / sqrt(k)``."""

    k: int = 128
    shingle_words: int = 5

    def of_documents(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``sketch`` of the full text, and the estimated ``distinct_shingles`` for every row.

        Null, empty and blank texts get an empty sketch, and duplicate rows get identical sketches. Other columns
        are ignored, and empty input returns an empty DataFrame.
        """
        sketches_df = documents.select(
            document_id(), self.of_text(text_or_empty()).alias("sketch")
        )
        return sketches_df.withColumn(
            "distinct_shingles", self.distinct_shingles(col("sketch"))
        )

    def of_text(self, text: Column) -> Column:
        """Build the sketch of a text. Words are not normalised, and a text shorter than a shingle is one shingle."""

        def sketch_words(words: Column) -> Column:
            last_start = greatest(size(words) - self.shingle_words, lit(0))

            def hash_shingle(start: Column) -> Column:
                return xxhash64(
                    *[
                        get(words, start + offset)
                        for offset in range(self.shingle_words)
                    ]
                )

            def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
                hashes = transform(
                    sequence(
                        chunk_start,
                        least(chunk_start + SHINGLES_PER_CHUNK - 1, last_start),
                    ),
                    hash_shingle,
                )
                return self.merge(
                    sketch, _filter_hashes_up_to(hashes, self._reach(sketch))
                )

            empty_sketch = array().cast("array<bigint>")
            chunk_starts = sequence(lit(0), last_start, lit(SHINGLES_PER_CHUNK))
            return when(
                size(words) > 0, aggregate(chunk_starts, empty_sketch, merge_chunk)
            ).otherwise(empty_sketch)

        return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), sketch_words)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(self, sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the ``sketch`` column per group. Each task sends at most ``k`` hashes per group to the final merge."""
        hashes_df = sketches_df.select(
            struct(*keys).alias("keys"), explode_outer("sketch").alias("hash")
        ).distinct()
        bottom_k = top_n_per_group(
            hashes_df, ["keys"], [asc_nulls_last("hash")], self.k
        ).groupBy("keys")
        return bottom_k.agg(sort_array(collect_list("hash")).alias("sketch")).select(
            "keys.*", "sketch"
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        union_sketch = self.merge(left, right)
        intersection = array_intersect(left, right)
        jaccard = let(
            union_sketch,
            lambda union: try_divide(
                size(array_intersect(intersection, union)), size(union)
            ),
        )
        return coalesce(jaccard, lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that are also in ``reference``; 1 if ``query`` is empty.

        Returns null if ``reference`` is so much larger that its hash threshold is below every hash in ``query``.
        """
        sample = _filter_hashes_up_to(query, self._reach(reference))
        fraction = try_divide(size(array_intersect(query, reference)), size(sample))
        return when(size(query) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash range that the sketch covers."""
        covered_fraction = self._reach(sketch) / 2.0**64 + 0.5
        return when(size(sketch) < self.k, size(sketch)).otherwise(
            (self.k - 1) / covered_fraction
        )

    def _reach(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch contains every hash in its set."""
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _filter_hashes_up_to(hashes: Column, threshold: Column) -> Column:
    return let(
        threshold, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
    )
