import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmart.llm import packing
from reelmart.llm.queries import PACKING_TOKENIZER, read_documents, sequence_packing
from reelmart.llm.tokenizing import tokenize
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import pack_token_ids
from tests.llm.conftest import EDGE_CASE_DOCUMENTS
from tests.llm.test_bpe import generate_edge_case_texts

ATTENTION_COST = packing.AttentionCost(hidden_size=8)


def test_assigns_items_longest_first_to_lowest_cost_sequence_with_capacity():
    placements = packing.pack_balanced([3, 7, 3, 2, 3, 2], 10, ATTENTION_COST)
    assert [
        (placement.item, placement.start, placement.length, placement.sequence)
        for placement in placements
    ] == [
        (1, 0, 7, 0),
        (0, 0, 3, 1),
        (2, 0, 3, 1),
        (4, 0, 3, 1),
        (3, 0, 2, 0),
        (5, 0, 1, 0),
        (5, 1, 1, 1),
    ]


def test_balanced_packing_has_lower_max_cost_than_sequential_packing():
    lengths = (
        np.random.default_rng(1).lognormal(4, 1, 2000).clip(1, 600).astype(int).tolist()
    )
    balanced_costs = Counter()
    sequential_costs = Counter()
    position = 0
    for placement in packing.pack_balanced(lengths, 1024, ATTENTION_COST):
        balanced_costs[placement.sequence] += ATTENTION_COST(placement.length)
    for length in lengths:
        head_length = min(length, 1024 - position % 1024)
        sequential_costs.update(
            {
                position // 1024: ATTENTION_COST(head_length),
                position // 1024 + 1: ATTENTION_COST(length - head_length),
            }
        )
        position += length
    assert len(balanced_costs) == -(-sum(lengths) // 1024)
    assert max(balanced_costs.values()) < 0.9 * max(sequential_costs.values())


def test_packs_every_token_exactly_once_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 10)
    rng = random.Random(2)
    token_ids_by_doc = [
        [rng.randrange(1, 2**32) for _ in range(rng.choice([0, 1, 5, 16, 17, 99]))]
        for _ in range(60)
    ]
    rows = [
        *enumerate(map(pack_token_ids, token_ids_by_doc)),
        (None, pack_token_ids([7])),
        (3, pack_token_ids(token_ids_by_doc[3])),
        (99, None),
    ]
    documents_df = create_dataframe(spark, rows, "doc_id bigint, token_ids binary")
    pieces_df = packing.pack(documents_df, capacity=16)
    sequences = [
        np.frombuffer(row.token_ids, "<u4")
        for row in packing.assemble_sequences(pieces_df, 0, 16).collect()
    ]
    token_counts = Counter(np.stack(sequences).ravel().tolist())
    assert token_counts.pop(0) < 0.1 * 16 * len(sequences)
    assert token_counts == Counter(
        [
            7,
            *token_ids_by_doc[3],
            *(token_id for token_ids in token_ids_by_doc for token_id in token_ids),
        ]
    )
    assert collect_sorted_rows(
        packing.pack(documents_df.repartition(3), capacity=16)
    ) == collect_sorted_rows(pieces_df)


@pytest.mark.parametrize(
    "name", [PACKING_TOKENIZER, "byte_bpe_50k.json", "across_words.json"]
)
def test_per_word_tokenization_matches_full_text_tokenization(
    spark, tokenizer_dir, tmp_path, name
):
    line_tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 1}, unk_token="?"))
    line_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
    line_tokenizer.save(f"{tmp_path}/across_words.json")
    tokenizer_path = (
        f"{tmp_path if (tmp_path / name).exists() else tokenizer_dir}/{name}"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for text, token_ids in tokenize(
        create_dataframe(
            spark, zip(["a b", *generate_edge_case_texts()]), "text string"
        ),
        tokenizer_path,
    ).collect():
        assert token_ids == pack_token_ids(
            tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)


def test_packs_edge_case_documents(odd_documents, tokenizer_dir):
    pieces = packing.pack_texts(
        odd_documents, f"{tokenizer_dir}/{PACKING_TOKENIZER}", end_id=2
    ).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert [piece.token_ids for piece in pieces if piece.doc_id in (1, 2, 3)] == [
        pack_token_ids([2])
    ] * 3


@pytest.mark.parametrize("end_id", [2, 65_535, 65_536])
def test_short_id_encoding_does_not_change_output(
    odd_documents, tokenizer_dir, monkeypatch, end_id
):
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 4)
    tokenizer_path = f"{tokenizer_dir}/{PACKING_TOKENIZER}"
    pieces = collect_sorted_rows(
        packing.pack_texts(odd_documents, tokenizer_path, end_id, capacity=64)
    )
    original_pack = packing.pack
    monkeypatch.setattr(
        packing,
        "pack",
        lambda *args, short_ids, **kwargs: original_pack(*args, **kwargs),
    )
    assert pieces == collect_sorted_rows(
        packing.pack_texts(odd_documents, tokenizer_path, end_id, capacity=64)
    )


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_packs_token_ids_that_overflow_smallint_alongside_short_ids(
    spark, configure, tmp_path, large_types
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    numeric_tokenizer = Tokenizer(
        models.WordLevel(
            {str(token_id): token_id for token_id in range(65_537)}, unk_token="0"
        )
    )
    numeric_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    numeric_tokenizer.save(tokenizer_path := f"{tmp_path}/numbers.json")
    token_ids_by_doc = [[0, 32_767, 32_768, 65_535], [1, 65_536], []]
    documents_df = create_dataframe(
        spark,
        enumerate(" ".join(map(str, token_ids)) for token_ids in token_ids_by_doc),
        "doc_id bigint, text string",
    )
    lengths_df = tokenize(documents_df, tokenizer_path, short_ids="short").selectExpr(
        "doc_id", "array_size(short)"
    )
    assert collect_sorted_rows(lengths_df) == [(0, 4), (1, None), (2, 0)]
    pieces_df = packing.pack_texts(documents_df, tokenizer_path, end_id=2).select(
        "doc_id", "token_ids"
    )
    assert collect_sorted_rows(pieces_df) == [
        (doc_id, pack_token_ids([*token_ids, 2]))
        for doc_id, token_ids in enumerate(token_ids_by_doc)
    ]


def test_token_ids_are_shuffled_once_with_full_width_only_as_fallback(
    odd_documents, tokenizer_dir, capsys
):
    packing.pack_texts(
        odd_documents, f"{tokenizer_dir}/{PACKING_TOKENIZER}", end_id=2
    ).explain()
    (shuffle_input,) = re.findall(r"Exchange .*\n(.*)", capsys.readouterr().out)
    assert re.search(
        r"if \(isnull\(short#\d+\)\) .* else null AS token_ids", shuffle_input
    )


def test_sequence_packing_query_packs_all_tokens_into_fewest_sequences(
    spark, small_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    documents = read_documents(spark, small_dir).select("doc_id", "text").collect()
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in documents
    }
    positions_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence,
        offset,
    ) in collect_sorted_rows(sequence_packing(spark, small_dir)):
        assert (checksum, doc_tokens) == (
            zlib.crc32(
                pack_token_ids(token_ids_by_doc[doc_id][start : start + length])
            ),
            len(token_ids_by_doc[doc_id]),
        )
        positions_by_doc[doc_id] += range(start, start + length)
        positions_by_sequence[sequence] += range(offset, offset + length)
    assert positions_by_doc == {
        doc_id: list(range(len(token_ids)))
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 4096
        for positions in positions_by_sequence.values()
    )
    assert len(positions_by_sequence) == -(
        -sum(map(len, token_ids_by_doc.values())) // 4096
    )
