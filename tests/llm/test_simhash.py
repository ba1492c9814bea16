import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from reelmill.llm import queries, simhash
from reelmill.llm.corpus import kept_documents
from tests.llm.support import (
    make_document,
    create_df,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    split_words,
)
from tests.support.compare import collect_rows, collect_sorted_tuples


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def brute_force_clusters(rows):
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [
        (row["doc_id"], fingerprint) for row, fingerprint in zip(rows, fingerprints)
    ]
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in clusters[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def answers(clusters_df):
    return Counter(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in collect_rows(clusters_df)
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_clusters(
            read_stored_rows(sample_dir)
        )
    ]
    assert Counter(
        collect_sorted_tuples(queries.simhash_groups(spark, sample_dir))
    ) == Counter(expected)


@pytest.mark.parametrize("distance, crowded", [(1, 256), (2, 256), (2, 3), (3, 20)])
def test_finds_all_pairs_in_dense_clusters(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED_SHARD", crowded)
    monkeypatch.setattr(simhash, "_TALLY_BLOCK", 500)
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(900)
    ]
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    pairs_df = simhash.find_near_duplicate_pairs(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        distance,
    )
    expected = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(collect_sorted_tuples(pairs_df)) == expected != set()


def test_large_clusters_of_exact_and_near_duplicates_match_brute_force(
    spark, as_if_large
):
    base_text = prose(0, 400)
    rows = [
        make_document(i, f"{base_text} {prose(i, i % 4)}".upper()) for i in range(150)
    ]
    expected = brute_force_clusters(rows)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 0
            }
        )
        > 10
    )
    assert answers(simhash.find_near_duplicates(create_df(spark, rows))) == expected


def test_edge_case_rows_are_deduplicated_to_one_per_cluster(odd):
    clusters_df = simhash.find_near_duplicates(odd)
    assert answers(clusters_df) == brute_force_clusters(make_edge_case_documents())
    kept_ids = Counter(
        row["doc_id"] for row in collect_rows(kept_documents(odd, clusters_df))
    )
    assert kept_ids == Counter([1, 4, None, 6, 7, 7, -(2**63), 2**63 - 1, 11])


def test_empty_input_returns_no_clusters(no_documents):
    assert simhash.find_near_duplicates(no_documents).count() == 0


def test_rejects_hamming_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        simhash.find_near_duplicate_pairs(spark.range(1).toDF("fingerprint"), 8)
