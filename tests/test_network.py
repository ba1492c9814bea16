"""Test connected components and hop distances against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from reelmill.plans import network
from tests.support.build import make_credit, make_film, read_stored_rows, write_tables
from tests.support.compare import collect_sorted_tuples


def make_films_from_crews(crews):
    return [
        make_film(film_id, persons=[make_credit(person_id) for person_id in crew])
        for film_id, crew in enumerate(crews)
    ]


def load_crews_by_person(data_dir):
    crews_by_person = defaultdict(list)
    for document in read_stored_rows(data_dir, "films"):
        crew = {
            credit["personId"] for credit in document["persons"] or [] if credit
        } - {None}
        for person_id in crew:
            crews_by_person[person_id].append(crew)
    return crews_by_person


def compute_hop_distances(source_id, crews_by_person):
    distances, queue = {source_id: 0}, [source_id]
    for person_id in queue:
        for neighbor_id in (
            set().union(*crews_by_person[person_id]).difference(distances)
        ):
            distances[neighbor_id] = distances[person_id] + 1
            queue.append(neighbor_id)
    return distances


def expected_components(data_dir):
    crews_by_person = load_crews_by_person(data_dir)
    rows_by_person = {}
    for person_id in sorted(crews_by_person):
        if person_id not in rows_by_person:
            component = compute_hop_distances(person_id, crews_by_person)
            rows_by_person |= {
                member_id: (member_id, person_id, len(component))
                for member_id in component
            }
    return sorted(rows_by_person.values(), key=repr)


def expected_distances(data_dir):
    crews_by_person = load_crews_by_person(data_dir)
    source_id = min(
        crews_by_person,
        key=lambda person_id: (-len(crews_by_person[person_id]), person_id),
        default=None,
    )
    distances = (
        compute_hop_distances(source_id, crews_by_person) if crews_by_person else {}
    )
    return sorted(
        (
            (person_id, source_id, distances.get(person_id))
            for person_id in crews_by_person
        ),
        key=repr,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_components_and_distances_match_bfs(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_tuples(
        network.collaboration_components(spark, data_dir)
    ) == expected_components(data_dir)
    assert collect_sorted_tuples(
        network.collaboration_distance(spark, data_dir)
    ) == expected_distances(data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_components_handle_long_chain_and_hub_across_partitions(spark, tmp_path):
    rng = random.Random(4)
    person_ids = rng.sample(range(-(2**61), 2**61), 6000)
    chain_ids = person_ids[:3000]
    star_ids = person_ids[3000:4500]
    other_ids = person_ids[4500:]
    crews = [
        *zip(chain_ids, chain_ids[1:]),
        *((star_ids[0], person_id) for person_id in star_ids),
    ]
    crews += [rng.sample(other_ids, rng.randint(1, 3)) for _ in range(500)]
    data_dir = write_tables(tmp_path, files=8, films=make_films_from_crews(crews))
    assert collect_sorted_tuples(
        network.collaboration_components(spark, data_dir)
    ) == expected_components(data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_distances_have_no_depth_limit(spark, data_dir_of):
    crews = [(person_id, person_id + 1) for person_id in range(25)] + [
        (0, 100),
        (0, 100, 101),
        (3, 4, 5),
        (200, 201),
    ]
    data_dir = data_dir_of(films=make_films_from_crews(crews))
    assert collect_sorted_tuples(
        network.collaboration_distance(spark, data_dir)
    ) == expected_distances(data_dir)


def test_influence_scores_sum_to_one(spark, sample_dir):
    assert network.person_influence(spark, sample_dir).groupBy().sum("score").first()[
        0
    ] == pytest.approx(1, abs=1e-12)
