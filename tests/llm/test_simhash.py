import random

import numpy as np
import pytest

from reelmart.llm import bktree, simhash
from reelmart.llm.queries import read_documents, simhash_groups
from tests.catalogue import create_dataframe
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_DOCUMENTS


def flip_random_bits(rng: random.Random, fingerprint: int, num_bits: int) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def to_signed_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_bktree_finds_all_close_pairs_without_visiting_all_nodes(monkeypatch):
    rng = random.Random(1)
    fingerprints = [
        flip_random_bits(rng, centre, 3)
        for centre in (rng.getrandbits(64) for _ in range(100))
        for _ in range(8)
    ]
    keys = np.zeros(len(fingerprints), np.int64)
    forest = bktree.Forest.grow(keys, to_signed_int64(fingerprints))
    visit_counts = []
    original_distance = bktree._distance
    monkeypatch.setattr(
        bktree,
        "_distance",
        lambda a, b: visit_counts.append(len(a)) or original_distance(a, b),
    )
    node_fingerprints = forest.fingerprints.view(np.uint64).tolist()
    matched_pairs = {
        (fingerprints[probe], node_fingerprints[node])
        for level in forest.search(keys, to_signed_int64(fingerprints), 4)
        for probe, node in zip(*level)
    }
    assert matched_pairs == {
        (a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 4
    }
    assert sum(visit_counts) < len(fingerprints) ** 2 / 3


@pytest.mark.parametrize("count", [10, 10**7, 10**13])
def test_close_fingerprints_match_under_at_least_one_block_mask(count):
    rng = random.Random(2)
    masks = simhash.block_masks(4, count)
    for flipped_bits in (flip_random_bits(rng, 0, 4) for _ in range(500)):
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_components_match_brute_force_for_sharded_dense_cluster_and_chain(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "SHARD_NODES", 32)
    rng, chain = random.Random(3), [2**64 - 1]
    for step in range(30):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 10 == 9 else 4))
    unsigned_fingerprints = [
        *chain,
        *(flip_random_bits(rng, 12345, rng.randrange(7)) for _ in range(200)),
        *[0] * 50,
    ]
    fingerprints = dict(
        zip(
            rng.sample(range(1000), len(unsigned_fingerprints)),
            to_signed_int64(unsigned_fingerprints).tolist(),
        )
    )
    components_df = simhash.group_fingerprints(
        create_dataframe(
            spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
        )
    )
    assert dict(
        components_df.select("doc_id", "component_id").collect()
    ) == brute_force.cluster_by_hamming_distance(fingerprints, 4)


def test_groups_and_deduplicates_edge_case_documents(odd_documents):
    fingerprints = to_signed_int64(
        [brute_force.simhash(text) for _, text in EDGE_CASE_DOCUMENTS]
    ).tolist()
    expected = zip(
        (doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS),
        fingerprints,
        [1, 1, 1, 4, 5, 5, -7, -7, 2**62],
    )
    assert collect_sorted_rows(
        simhash.near_duplicate_groups(odd_documents)
    ) == sort_rows(expected)
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        1,
        4,
        5,
        2**62,
    ]


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: brute_force.simhash(row.text)
        for row in read_documents(spark, small_dir).collect()
    }
    groups = brute_force.cluster_by_hamming_distance(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(groups)
    ]
    assert collect_sorted_rows(simhash_groups(spark, small_dir)) == expected
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("plans", [None, "as_if_large"])
def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, request, plans):
    if plans:
        request.getfixturevalue(plans)
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
        (3, "d"),
        (None, "a"),
        (None, "e"),
        (None, "e"),
    ]
    documents_df = create_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).selectExpr("*", "map('k', 1) AS identity")
    deduplicated_df = simhash.drop_near_duplicates(documents_df).drop("identity")
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e")]
    )


def test_deduplication_and_join_share_one_shuffle(odd_documents, as_if_large, capsys):
    simhash.drop_near_duplicates(odd_documents).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning(identity") == 2
        and plan.count("Exchange") == 3
    ), plan
