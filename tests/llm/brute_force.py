"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from itertools import combinations

import numpy as np
import xxhash

from tests.brute_force import find_connected_components


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def pack_token_ids(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def compute_quality_signals(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(tokens, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text: str | None, width: int = 4) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = windows(tokens, min(width, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    components = find_connected_components(
        fingerprints, [(pair, doc_id) for pair in similar_pairs for doc_id in pair]
    )
    return {doc_id: min(component) for doc_id, component in components.items()}


def remove_duplicate_passages(
    rows: list[tuple[int | None, str | None]], width: int
) -> list[list[str]]:
    """Return each row's words, excluding those in an n-gram that also occurs in a document with a smaller id."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(windows(words(text), width), doc_id))
    deduplicated = []
    for doc_id, text in rows:
        tokens = words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(windows(tokens, width))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated.append(
            [
                token
                for position, token in enumerate(tokens)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def find_basic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, count: int
) -> list[tuple[int, float]]:
    """Return (id, inner product) for the top ``count`` vectors other than the query, summing in component order."""
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = np.cumsum(
        np.array([vectors[vec_id] for vec_id in ids]) * vectors[query_id], axis=1
    )[:, -1]
    return sorted(zip(ids, scores.tolist()), key=lambda pair: (-pair[1], pair[0]))[
        :count
    ]
