"""Tests for secret scanning. All credentials are fake and grant no access."""

import random

from reelmart.llm.credentials import scan
from reelmart.llm.queries import secret_scan
from tests.catalogue import create_dataframe
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.brute_force import find_basic_secrets, sha256_hex, format_spans

FILES_SCHEMA = "doc_id bigint, repository string, owner string, text string"


def generate_fake_secret(seed: str, length: int) -> str:
    return "".join(random.Random(seed).choices("GHJKLMNPQRSTUVWXYZ23456789", k=length))


def test_owner_count_distinguishes_copied_examples_from_leaks(spark, as_if_large):
    tutorial, leak = (
        f"password = {generate_fake_secret(seed, 16)}" for seed in ("tutorial", "leak")
    )
    rows = [(n, f"repo{n}", f"owner{n % 30}", tutorial) for n in range(90)]
    rows += [(100 + n, f"own{n % 25}", "one team", leak) for n in range(50)]
    rows += [(200, None, None, "api_key: changeme-please")] * 2 + [
        (201, "r", "o", "secret=aaaaaaaaaaab")
    ]
    result_df = scan(create_dataframe(spark, rows, FILES_SCHEMA), "repository", "owner")
    assert collect_sorted_rows(
        result_df.groupBy("verdict", "n_owners", "n_repositories").count()
    ) == [
        ("example", 30, 90, 90),
        ("live", 1, 25, 50),
        ("placeholder", 1, 1, 2),
    ]


def test_detects_each_secret_format_and_returns_only_its_hash(spark):
    formats = {
        "assign": ('"API_KEY": "', generate_fake_secret("a", 12), '"'),
        "access": ("id ", "AKIA" + generate_fake_secret("b", 16), "."),
        "hex": ("🎬 ", sha256_hex("c")[:24], " "),
        "github": ("", "ghp_" + generate_fake_secret("d", 36), ""),
        "slack": ("", "xoxb-" + generate_fake_secret("e", 20), ""),
        "stripe": ("", "sk_live_" + generate_fake_secret("f", 20), ""),
        "google": ("", "AIza" + generate_fake_secret("g", 35), ""),
        "jwt": (
            "",
            f"eyJ{generate_fake_secret('h', 10)}.eyJ{generate_fake_secret('i', 10)}.{generate_fake_secret('j', 20)}",
            "",
        ),
        "bearer": ("Authorization: Bearer ", generate_fake_secret("k", 24), "\n"),
        "url_password": (
            "postgres://app:",
            generate_fake_secret("l", 10),
            "@db.invalid/x",
        ),
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----",
            f"\n{generate_fake_secret('m', 80)}\n",
            "-----END",
        ),
        "opaque": ("login with ", "q7" + generate_fake_secret("n", 40), " now"),
    }
    rows = [
        (n, kind, "owner", "".join(parts))
        for n, (kind, parts) in enumerate(formats.items())
    ]
    result_df = scan(create_dataframe(spark, rows, FILES_SCHEMA), "repository", "owner")
    assert collect_sorted_rows(
        result_df.select("kind", "secret_start", "end", "secret_hash", "verdict")
    ) == sorted(
        (kind, len(prefix), len(prefix + secret), sha256_hex(secret), "live")
        for kind, (prefix, secret, _) in formats.items()
    )


def test_reports_opaque_string_only_if_it_has_few_owners(spark, tmp_path):
    rows = [
        (n, "q7" + generate_fake_secret("public" if n else "private", 40), f"owner{n}")
        for n in range(4)
    ]
    create_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = secret_scan(spark, str(tmp_path)).select(
        "doc_id", "spans", "n_copied_examples"
    )
    assert collect_sorted_rows(result_df) == [
        (0, "opaque:0:42", 0),
        (1, "", 1),
        (2, "", 1),
        (3, "", 1),
    ]


def test_rows_with_duplicate_or_null_ids_keep_their_own_spans(spark, tmp_path):
    access_key = "AKIA" + generate_fake_secret("key", 16)
    assignment = f"token={generate_fake_secret('word', 10)}"
    rows = [
        (None, access_key, "a"),
        (None, None, "a"),
        (1, access_key, "a"),
        (1, assignment, "a"),
        (2, assignment, "a"),
        (2, assignment, "b"),
    ]
    create_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = secret_scan(spark, str(tmp_path)).select("doc_id", "spans")
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, format_spans(find_basic_secrets(text))) for doc_id, text, _ in rows
    )


def test_finds_no_secrets_in_edge_case_or_empty_input(odd_documents):
    assert (
        scan(odd_documents, "start", "lang").isEmpty()
        and scan(odd_documents.limit(0), "key", "key").isEmpty()
    )


def test_basic_secret_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"=: \"'é-",
        "Token",
        "PASSWD",
        "apikey",
        "api_key",
        "AKIA",
        "0123456789",
        "deadbeef" * 2,
        "ZZZZZZZZ",
    ]
    texts = [
        None,
        "",
        "f" * 300_000,
        *("".join(rng.choices(fragments, k=20)) for _ in range(1000)),
    ]
    rows = [
        (doc_id, text, rng.choice([None, "a", "b"]))
        for doc_id, text in enumerate(texts)
    ]
    create_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted_rows(secret_scan(spark, str(tmp_path))), texts, strict=True
    ):
        expected_spans = format_spans(find_basic_secrets(text))
        assert row[1:5] == (
            *(expected_spans.count(kind) for kind in ("assign", "access", "hex")),
            sha256_hex(expected_spans),
        )
        assert (
            ",".join(
                span for span in row[5].split(",") if not span.startswith("opaque")
            )
            == expected_spans
        )
