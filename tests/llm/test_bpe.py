import random
from pathlib import Path

import pytest
import tiktoken

from reelmart.llm import bpe, transducer
from reelmart.llm.queries import BYTE_RANKS, byte_bpe, read_documents
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import sha256_hex, pack_token_ids
from tests.llm.conftest import EDGE_CASE_DOCUMENTS

FRAGMENTS = [
    *"aAeß'é×東🎬1٣²,.=~_ \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\u200dΣİ",
    *("  ", "'s", "'ll", "the", "ing", " Pakistani", "<|endoftext|>"),
]


def generate_edge_case_texts() -> list[str | None]:
    """Generate synthetic texts from characters on which pre-tokenization rules differ."""
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    return [
        *random_texts,
        *(text for _, text in EDGE_CASE_DOCUMENTS),
        "a" * 50_000,
        " " * 3000 + "x",
        "=" * 999,
        "ha" * 5000,
    ]


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.parse_ranks(Path(tokenizer_dir, BYTE_RANKS).read_bytes())


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer_dir, name):
    ranks_path = f"{tokenizer_dir}/{name}"
    reference = build_reference_encoding(bpe.parse_ranks(Path(ranks_path).read_bytes()))
    texts_df = create_dataframe(
        spark, zip(generate_edge_case_texts()), "text string"
    ).selectExpr("text AS source", "text", "0 AS token_ids")
    for source, text, ids in bpe.decode(
        bpe.encode(texts_df, ranks_path), ranks_path
    ).collect():
        assert (text, ids) == (
            source or "",
            pack_token_ids(reference.encode_ordinary(source or "")),
        ), repr(source)
    assert bpe.decode(bpe.encode(texts_df.limit(0), ranks_path), ranks_path).isEmpty()


@pytest.mark.parametrize("seed", range(10))
def test_transducer_matches_tiktoken_for_random_merges_with_cache_eviction(
    seed, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_ARCS", 50)
    rng, tokens = random.Random(seed), [b"a", b"b"]
    for _ in range(25):
        tokens.append(rng.choice(tokens[:8]) + rng.choice(tokens))
    random_ranks = {
        token: rank
        for rank, token in enumerate(
            dict.fromkeys([*(bytes([n]) for n in range(256)), *tokens])
        )
    }
    encoder = transducer.MergeTransducer(random_ranks)
    reference = build_reference_encoding(random_ranks)
    for text in (
        "".join(rng.choices("ab", k=rng.randrange(1, 60))) for _ in range(100)
    ):
        assert encoder.encode(text.encode()) == pack_token_ids(
            reference.encode_ordinary(text)
        )


def test_lookahead_is_bounded_for_very_long_word(ranks):
    encoder = transducer.MergeTransducer(ranks)
    encoder.encode(
        "".join(random.Random(5).choices("etaoinshr", k=20_000)).encode() + b"a" * 5000
    )
    assert max(map(len, encoder.lookahead)) < 20


def test_streaming_decoder_buffers_incomplete_utf8_sequences():
    decoder = transducer.StreamingDecoder({byte: bytes([byte]) for byte in range(256)})
    assert [decoder.feed([byte]) for byte in "é🎬a".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "🎬",
        "a",
    ]
    rng = random.Random(6)
    for data in (
        bytes(rng.choices(b"a\xc3\xa9\xe6\x9d\xf0\x9f\xed\xff", k=8))
        for _ in range(2000)
    ):
        assert "".join(
            decoder.feed([byte]) for byte in data
        ) + decoder.finish() == data.decode(errors="replace")


def test_byte_bpe_matches_tiktoken_on_full_table(spark, small_dir, ranks):
    encode = build_reference_encoding(ranks).encode_ordinary
    texts_df = read_documents(spark, small_dir).select("doc_id", "text")
    assert collect_sorted_rows(byte_bpe(spark, small_dir)) == [
        (
            doc_id,
            len(encode(text)),
            sha256_hex(pack_token_ids(encode(text))),
            sha256_hex(text),
        )
        for doc_id, text in collect_sorted_rows(texts_df)
    ]
