import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from reelmart.llm import buckets, substrings
from reelmart.llm.queries import substring_dedup
from reelmart.llm.statements import statement
from tests.catalogue import create_dataframe
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.brute_force import remove_duplicate_passages, words
from tests.llm.conftest import LONG_TEXT

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def make_numbered_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(count)]


@pytest.mark.parametrize("window, hops", [(4, 1), (13, 1), (13, 2)])
def test_removed_words_match_brute_force(spark, monkeypatch, window, hops):
    """Texts mix slices of earlier texts with a tiny vocabulary, so blocks recur often and repeats vary in length."""
    if hops == 2:
        monkeypatch.setattr(buckets, "BUCKET_RECORDS", 100)
        monkeypatch.setattr(buckets, "MAX_DIRECT_BUCKETS", 4)
    rng = random.Random(window)
    word_lists = [make_numbered_words("w", 200)]
    for _ in range(80):
        doc_words = []
        for _ in range(rng.randrange(5)):
            source_words = rng.choice(word_lists)
            start = rng.randrange(len(source_words) + 1)
            doc_words += source_words[
                start : start + rng.choice([window - 1, window, window + 1, 150])
            ]
            doc_words += rng.choices(
                rng.choice(["ab", "a", "abcdefgh"]), k=rng.randrange(30)
            )
        word_lists.append(doc_words)
    rows = [
        (rng.randrange(200), rng.choice([" ", "\n", " \t"]).join(doc_words))
        for doc_words in word_lists
    ]
    actual = substrings.remove_repeats(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(5), window
    ).collect()
    reference_results = zip(rows, remove_duplicate_passages(rows, window))
    expected = [
        (doc_id, retained_words, len(words(text)) - len(retained_words))
        for (doc_id, text), retained_words in reference_results
    ]
    assert sort_rows(
        (doc_id, words(text), n_removed) for doc_id, text, n_removed in actual
    ) == sort_rows(expected)


def test_match_is_extended_to_full_repeat_and_reports_its_source(spark):
    passage = make_numbered_words("p", 200)
    rows = [
        (9, " ".join(make_numbered_words("a", 3) + passage + ["z"])),
        (4, " ".join(make_numbered_words("b", 71) + passage + ["y"])),
    ]
    assert collect_sorted_rows(
        substrings.find_repeats(create_dataframe(spark, rows, DOCUMENTS_SCHEMA)).drop(
            "text_hash"
        )
    ) == [(9, 3, 203, 4, 71)]


def test_passage_shared_by_entire_batch_shuffles_two_probes_per_block():
    batch = pa.record_batch(
        {"doc_id": range(500), "text": [" ".join(make_numbered_words("p", 16))] * 500}
    )
    _, shuffled_probes, resolved_probes = substrings._partition_probes(batch, block=7)
    assert (len(shuffled_probes), len(resolved_probes)) == (2 * 10, 500 * 10)


def test_hot_passage_comparisons_are_spread_across_partitions(
    spark, as_if_large, uncoalesced, monkeypatch
):
    partition_sizes = []
    original_extend = substrings._extend

    def extend_spy(candidate_pairs_df, window):
        partition_sizes.extend(
            size
            for _, size in candidate_pairs_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return original_extend(candidate_pairs_df, window)

    monkeypatch.setattr(substrings, "_extend", extend_spy)
    rows = [(doc_id, " ".join(make_numbered_words("p", 20))) for doc_id in range(400)]
    repeats_df = substrings.find_repeats(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).select("doc_id", "start", "end")
    assert collect_sorted_rows(repeats_df) == [
        (doc_id, 0, 20) for doc_id in range(1, 400)
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_preserves_edge_case_documents_and_whitespace(spark, odd_documents):
    duplicates_df = create_dataframe(
        spark, [(2**62 + 1, f"\n Own\twords {LONG_TEXT}\nend \n")] * 2, DOCUMENTS_SCHEMA
    )
    deduplicated_df = substrings.remove_repeats(
        odd_documents.unionByName(duplicates_df, allowMissingColumns=True)
    )
    *edge_case_rows, first_copy, second_copy = collect_sorted_rows(deduplicated_df)
    assert edge_case_rows == [(*row, 0) for row in collect_sorted_rows(odd_documents)]
    assert first_copy == second_copy and (first_copy[1], first_copy[-1]) == (
        "\n Own\twords end \n",
        30_000,
    )


def test_substring_dedup_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        substring_dedup(spark, small_dir), statement("substring_dedup"), small_dir
    )
