"""Analyze the collaboration graph, in which two people are connected if the same document credits both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, desc

from reelmill.functions.fields import distinct_person_ids
from reelmill.operators.components import connected_components
from reelmill.operators.graph import MembershipGraph
from reelmill.sources.tables import read_films


def get_film_crews(films: DataFrame) -> DataFrame:
    """Return one row per document with credits: its id as ``group`` and its distinct person ids as ``members``."""
    films_with_credits = films.filter(array_max("persons.personId").isNotNull())
    return films_with_credits.select(
        col("_id").alias("group"), distinct_person_ids().alias("members")
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph, each labeled with its lowest person id."""
    return connected_components(get_film_crews(read_films(spark, data_dir))).toDF(
        "person_id", "component", "people"
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's shortest-path distance from the person with the most films, or null if unreachable."""
    graph = MembershipGraph.of(get_film_crews(read_films(spark, data_dir)))
    source = graph.members.orderBy(desc("degree"), "member").limit(1).select("member")
    return graph.members.join(graph.distances(source), "member", "left").select(
        col("member").alias("person_id"), source.scalar().alias("source_id"), "hops"
    )


def person_influence(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each person's centrality with PageRank, using a random walk from people to their films and back."""
    graph = MembershipGraph.of(get_film_crews(read_films(spark, data_dir)))
    return graph.walk_scores(iterations, damping).toDF("person_id", "films", "score")
