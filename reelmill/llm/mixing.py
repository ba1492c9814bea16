"""Mix sources according to target weights that vary over the course of training.

A schedule lists a source's weight at evenly spaced points from the start of training (position 0) to its
end (position 1), with linear interpolation in between. Its integral is the source's overall weight and sets
the source's word budget. Its integral up to a position is the cumulative demand; inverting that function
maps each word in the source's shuffled document stream to a training position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    min_by,
    regexp_count,
    shiftright,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelmill.functions.evaluation import let
from reelmill.llm.corpus import (
    WORD_PATTERN,
    document_id,
    add_row_key,
    text_hash,
    text_or_empty,
)
from reelmill.llm.twins import number_duplicates
from reelmill.operators.joins import HotKeys
from reelmill.operators.ranking import with_global_row_number
from reelmill.sources.workspace import stage_as_parquet

Schedule = Sequence[float]

# Cumulative sums run over 2 ** LANE_BITS consecutive buckets (lanes) per source, so no task processes a whole source.
LANE_BITS = 12


def plan_mix(
    documents: DataFrame,
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which training positions, each row of ``documents`` is sampled.

    ``schedules`` maps each source to its schedule; sources without one are not sampled. A plain list is assigned
    round-robin to the sources in code point order, nulls last. The total word budget is ``budget`` times the
    corpus word count. Each source is capped at ``max_epochs`` times its own word count, and the shortfall is
    redistributed by weight to the other sources, up to their caps.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the words ``taken``,
    ``copies``, ``positions`` (one per copy), ``source`` and ``text_hash``. Documents are sampled whole, so a
    source misses its target by at most half a document. A null source is treated as a source of its own. Null
    and empty texts have size 0 and are never sampled. Duplicate rows count separately. The result depends on
    ``seed`` but not on partitioning. Other columns are ignored, and empty input produces empty output.
    """
    shuffle_key = xxhash64("doc_id", "text_hash", "twin", lit(seed))
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = documents.select(
        document_id(),
        text_hash(),
        struct(_source_column()).alias("origin"),
        word_count.alias("size"),
    )
    doc_sizes = stage_as_parquet(number_duplicates(doc_sizes), "sizes").withColumn(
        "lane", shiftright(shuffle_key, 64 - LANE_BITS)
    )

    buckets = doc_sizes.groupBy("origin", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "origin",
        "lane",
        _cumulative_size_before(["origin"], ["lane"]).alias("lane_start"),
    )
    buckets = buckets.join(
        _compute_source_targets(doc_sizes, schedules, budget, max_epochs), "origin"
    )
    start_offset = col("lane_start") + _cumulative_size_before(
        ["origin", "lane"], [shuffle_key, "doc_id", "twin"]
    )
    doc_offsets = doc_sizes.join(buckets, ["origin", "lane"]).withColumn(
        "middle", start_offset + col("size") / 2
    )

    # The stream repeats every epoch, and a copy is sampled if its midpoint falls within the target.
    epochs = ceil((col("target") - col("middle")) / col("source_size"))
    sampled = doc_offsets.withColumn(
        "copies", when(col("size") > 0, epochs).otherwise(0).cast("int")
    )
    positions = transform(
        array_repeat("middle", col("copies")),
        lambda midpoint, epoch: _position_for_demand(
            (midpoint + epoch * col("source_size")) / col("target") * col("weight")
        ),
    )
    return sampled.withColumns(
        {"taken": col("copies") * col("size"), "positions": positions}
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "positions",
        "origin.source",
        "text_hash",
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``documents`` with all columns, one row per sample in ``plan``, range-partitioned and sorted by position.

    Rows with the same id, text and source are deduplicated, and the remaining row is used for all their samples.
    """
    row_key = struct("doc_id", "text_hash", "source").alias("row")
    staged_plan = stage_as_parquet(plan.select(row_key, "positions"), "draws")
    join_key = xxhash64("row").alias("key")
    duplicate_keys = stage_as_parquet(
        staged_plan.groupBy(join_key).count().filter("count > 1"), "repeated"
    )
    keyed_docs = add_row_key(documents, _source_column())
    if not duplicate_keys.isEmpty():
        keyed_docs = keyed_docs.groupBy("row").agg(
            min_by("document", to_json("document")).alias("document")
        )
    samples = staged_plan.select(
        "row", join_key, explode("positions").alias("position")
    )
    mixed = HotKeys.among(duplicate_keys, "key", "count").join(
        samples, keyed_docs.select("*", join_key), "position", also_on=["row"]
    )
    return (
        mixed.repartitionByRange("position", "row")
        .sortWithinPartitions("position", "row")
        .select("document.*")
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _cumulative_size_before(
    partition_by: list[str], order_by: list[Column | str]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - col("size")


def _compute_source_targets(
    doc_sizes: DataFrame,
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
    budget: float,
    max_epochs: int,
) -> DataFrame:
    """Return each source's size, integrated schedule and ``target`` word count."""
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = with_global_row_number(sources, "turn", [asc_nulls_last("origin.source")])
    if isinstance(schedules, Mapping):
        cases = [
            when(col("origin.source").eqNullSafe(name), _integrate_schedule(weights))
            for name, weights in schedules.items()
        ]
        schedule = coalesce(*cases, _integrate_schedule([0]))
    else:
        schedule = array(*map(_integrate_schedule, schedules))[
            (col("turn") - 1) % len(schedules)
        ]
    sources = sources.withColumn("schedule", schedule).select(
        "origin", "source_size", "schedule.*"
    )

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _integrate_schedule(schedule: Schedule) -> Column:
    """Return a schedule's overall ``weight`` and its linear ``segments``, each with the cumulative demand at its start."""
    if not schedule or min(schedule) < 0:
        raise ValueError(
            f"a schedule is one or more weights, none negative, not {schedule!r}"
        )
    endpoints = list(
        pairwise(map(float, schedule if len(schedule) > 1 else [*schedule] * 2))
    )
    demands = list(
        accumulate(
            ((left + right) / 2 / len(endpoints) for left, right in endpoints),
            initial=0.0,
        )
    )
    segments = [
        {
            "start": index / len(endpoints),
            "rate": left,
            "slope": (right - left) * len(endpoints),
            "demand": demands[index],
        }
        for index, (left, right) in enumerate(endpoints)
    ]
    structs = [
        struct(*[lit(value).alias(name) for name, value in segment.items()])
        for segment in segments
    ]
    return struct(lit(demands[-1]).alias("weight"), array(*structs).alias("segments"))


def _position_for_demand(demand: Column) -> Column:
    """Return the position at which the integral of the row's schedule reaches ``demand``, by solving a quadratic."""

    def solve_in_segment(segment: Column) -> Column:
        remaining = demand - segment["demand"]
        final_rate = sqrt(
            greatest(segment["rate"] ** 2 + 2 * segment["slope"] * remaining, lit(0.0))
        )
        return segment["start"] + 2 * remaining / (segment["rate"] + final_rate)

    return let(
        element_at(
            F.filter("segments", lambda segment: segment["demand"] < demand), -1
        ),
        solve_in_segment,
    )
