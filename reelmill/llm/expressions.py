"""Where a regular expression matches, in the JVM and at a cost in proportion to the length of the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    zip_with,
)

from reelmill.functions.evaluation import let

_PREFIX_SUM_BLOCK_SIZE = 256


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches: ``value``, ``start``, ``end`` and the text ``before`` and ``after``."""

    def located(values: Column, gaps: Column) -> Column:
        ends = _prefix_sums(
            transform(values, lambda value, at: length(gaps[at]) + length(value))
        )
        return transform(
            ends,
            lambda end, at: struct(
                values[at].alias("value"),
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                gaps[at].alias("before"),
                gaps[at + 1].alias("after"),
            ),
        )

    both = let(
        text,
        lambda whole: array(
            regexp_extract_all(whole, lit(pattern), 0), split(whole, pattern)
        ),
    )
    return let(both, lambda parts: located(parts[0], parts[1]))


def _prefix_sums(numbers: Column) -> Column:
    """The sum up to and including each element. Appending copies an array, so it is done in short blocks."""

    def from_start(values: Column, start: Column) -> Column:
        return aggregate(
            values,
            array(start),
            lambda sums, n: array_append(sums, element_at(sums, -1) + n),
        )

    def in_blocks(values: Column) -> Column:
        firsts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return transform(
            firsts, lambda first: F.slice(values, first, _PREFIX_SUM_BLOCK_SIZE)
        )

    def summed(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda total, n: total + n)
        )
        starts = F.slice(from_start(totals, lit(0)), 1, size(blocks))
        sums = zip_with(
            blocks,
            starts,
            lambda block, start: F.slice(
                from_start(block, start), 2, _PREFIX_SUM_BLOCK_SIZE
            ),
        )
        return flatten(sums)

    return let(let(numbers, in_blocks), summed)
