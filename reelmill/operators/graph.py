"""Breadth-first search and PageRank over groups, where all members of a group are mutually connected.

Pairwise edges are never generated, so the cost is linear in the number of memberships rather than quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, explode, lit

from reelmill.operators.joins import HotKeys, broadcast_if_small, fits_broadcast
from reelmill.sources.workspace import materialize

# Maximum number of PageRank iterations to recompute after losing an executor.
ITERATIONS_PER_CHECKPOINT = 5

# When a BFS step visits more than this fraction of the remaining groups, prune them so later steps scan less data.
PRUNE_FRACTION = 0.25


@dataclass(frozen=True)
class MembershipGraph:
    """A bipartite graph of groups and their members.

    ``groups`` has a unique ``group`` id and its distinct ``members``; ``members`` has each member's ``degree``.
    """

    groups: DataFrame
    members: DataFrame
    hubs: HotKeys

    @classmethod
    def of(cls, groups: DataFrame) -> MembershipGraph:
        groups = materialize(groups)
        members = materialize(
            _explode_memberships(groups)
            .groupBy("member")
            .agg(count("*").alias("degree"))
        )
        return cls(groups, members, HotKeys.among(members, "member", "degree"))

    def distances(self, sources: DataFrame) -> DataFrame:
        """Return the shortest path length (``hops``) from any ``member`` of ``sources`` to each reachable member.

        Runs a breadth-first search that alternates between members and groups. A frontier's neighbours are
        either unvisited or in the previous frontier, so only that frontier is excluded and no visited set is
        needed. Small frontiers are broadcast to avoid shuffling the graph.
        """
        groups = self.groups
        frontiers = [materialize(sources.select("member"))]
        remaining_group_count = groups.count()
        while frontier_size := frontiers[-1].count():
            frontier = broadcast_if_small(frontiers[-1], frontier_size)
            if "member" in frontier.columns:
                hot_keys = (
                    HotKeys("member") if fits_broadcast(frontier_size) else self.hubs
                )
                neighbours = hot_keys.join(
                    _explode_memberships(groups),
                    frontier,
                    spread_by="group",
                    how="left_semi",
                ).select("group")
            else:
                neighbours = _explode_memberships(
                    groups.join(frontier, "group", "left_semi")
                ).select("member")
                if frontier_size > PRUNE_FRACTION * remaining_group_count:
                    groups = materialize(groups.join(frontier, "group", "left_anti"))
                    remaining_group_count = remaining_group_count - frontier_size
            frontiers.append(
                materialize(
                    neighbours.distinct()
                    if len(frontiers) == 1
                    else _distinct_except(neighbours, frontiers[-2])
                )
            )
        return reduce(
            DataFrame.union,
            [
                level.withColumn("hops", lit(hops))
                for hops, level in enumerate(frontiers[::2])
            ],
        )

    def walk_scores(self, iterations: int, damping: float) -> DataFrame:
        """Compute PageRank for a random walk from a member to one of its groups, then to a member of that group.

        Returns ``member``, ``degree`` and ``score``; scores sum to 1. The iterations between checkpoints
        form a single query plan, in which Spark shuffles the graph once and reuses the exchange.
        """
        uniform_score = 1 / max(self.members.count(), 1)
        memberships = _explode_memberships(self.groups)
        scores = self.members.withColumn("score", lit(uniform_score))
        new_score = (1 - damping) * uniform_score + damping * F.sum("received")
        for iteration in range(1, iterations + 1):
            contributions = scores.select(
                "member", (col("score") / col("degree")).alias("share")
            )
            contributions_by_group = self.hubs.join(
                memberships, contributions, spread_by="group"
            ).groupBy("group")
            scores = (
                self.groups.join(
                    contributions_by_group.agg(avg("share").alias("received")), "group"
                )
                .select(explode("members").alias("member"), "received")
                .groupBy("member")
                .agg(count("*").alias("degree"), new_score.alias("score"))
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                scores = materialize(scores)
        return scores


def _explode_memberships(groups: DataFrame) -> DataFrame:
    return groups.select("group", explode("members").alias("member"))


def _distinct_except(ids: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Implement ``subtract`` as a single aggregation, so hot keys are deduplicated map-side before the shuffle."""
    flagged = ids.withColumn("wanted", lit(True)).union(
        excluded_ids.withColumn("wanted", lit(False))
    )
    return (
        flagged.groupBy(*ids.columns)
        .agg(bool_and("wanted").alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )
