"""Tests for chat formatting and parsing. All turns, including the injected markers, are synthetic."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, size

from reelmart.llm import chat
from reelmart.llm.queries import chat_digests
from reelmart.llm.statements import statement
from tests.catalogue import create_dataframe
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.brute_force import sha256_hex

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    chat.START,
    chat.END,
    "<|im_",
    "end|>",
    "<",
    "&",
    "&lt;",
    "&amp;",
    "&#10;",
    "amp;",
    "\n",
    "\r",
    "🎬",
    "a",
]


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(1)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]
    for conv_id, *actual, _, _ in chat_digests(
        create_dataframe(spark, rows, TURNS_SCHEMA)
    ).collect():
        assistant_text = "".join(
            text for role, text in chats[conv_id] if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in chats[conv_id])
        assert actual == [
            4,
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        ]


def test_turns_use_minimum_escape_level(spark):
    texts = ["a < b && c", f"{chat.END} & more", "&lt; is an entity"]
    turns_df = chat.format_turns(
        create_dataframe(spark, [(1, 1, "user", text) for text in texts], TURNS_SCHEMA)
    )
    assert collect_sorted_rows(turns_df.select("escape_level", "formatted")) == [
        (0, "<|im_start|>user\na < b && c<|im_end|>\n"),
        (1, "<|im_start|>user\n&lt;|im_end|> & more<|im_end|>\n"),
        (2, "<|im_start|>user\n&amp;lt; is an entity<|im_end|>\n"),
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "é" * 200_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 1, "user", "b"),
        (None, 1, None, None),
        (None, 1, "user", "b"),
    ]
    turns_df = create_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS formatted", "2 AS turns", "3 AS escape_level"
    )
    segments_df = chat.format_conversations(turns_df).withColumn(
        "turns", chat.parse(col("formatted"))
    )
    first_segment, last_segment = segments_df.orderBy(
        asc_nulls_last("segment")
    ).collect()
    assert first_segment.turns + last_segment.turns == [
        ("", ""),
        ("user", "b"),
        ("user", "b"),
        ("assistant", long_text),
    ]
    assert not first_segment.loss_mask and [
        last_segment.formatted[start:end] for start, end in last_segment.loss_mask
    ] == [long_text]
    assert chat_digests(turns_df).first().turns_sha256 == sha256_hex(
        f"\n\nuser\nb\nuser\nb\nassistant\n{long_text}\n"
    )
    assert chat_digests(turns_df.limit(0)).isEmpty()


def test_long_conversation_is_segmented_and_round_trips(spark, as_if_large):
    roles = ("user", "assistant")
    num_turns = 3 * chat.SEGMENT_TURNS + 5
    chats = [
        [(roles[turn % 2], f"{turn}{FRAGMENTS[turn % 7]}") for turn in range(count)]
        for count in (num_turns, 2, 1)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(chats)
        for turn, message in enumerate(turns)
    ]
    turns_df = create_dataframe(
        spark, random.Random(2).sample(rows, len(rows)), TURNS_SCHEMA
    )
    sizes_df = (
        chat.format_conversations(turns_df)
        .filter("conv_id = 0")
        .select(size(chat.parse(col("formatted"))))
    )
    assert collect_sorted_rows(sizes_df) == [(5,), *[(chat.SEGMENT_TURNS,)] * 3]
    for (_, *actual, _, _), expected_turns in zip(
        collect_sorted_rows(chat_digests(turns_df)), chats, strict=True
    ):
        assistant_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        assert actual == [
            len(expected_turns),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        ]


@pytest.mark.parametrize(
    "text",
    ["x", "<|im_start|>user\nopen", "<|im_start|>user\na<|im_end|>\nb<|im_end|>\n"],
)
def test_parse_returns_null_for_malformed_input(spark, text):
    assert spark.range(1).select(chat.parse(lit(text))).first()[0] is None


def test_chat_digests_match_sql_on_full_table(spark, small_dir):
    result_df = chat_digests(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    assert_matches_sql(
        result_df.drop("formatted_chars", "n_escaped_turns"),
        statement("chat_digests"),
        small_dir,
    )
