"""Queries that run each operator on a full table in a data directory, with digests for comparing runs.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``embeddings.parquet`` (vec_id,
embedding). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelmart.llm import (
    bpe,
    chat,
    credentials,
    language,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    substrings,
)
from reelmart.llm.chunks import TOKEN_ID_DTYPE
from reelmart.llm.expressions import extract_spans, or_empty, words
from reelmart.llm.pii_candidates import KINDS
from reelmart.operators.skew import find_hot_keys, is_hot

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-mask text parsed back from the output.

    Each conversation is shuffled once unless it is a hot key. Segments of hot conversations are formatted and parsed
    across many tasks. Only the parsed text is collected into one row, because partial SHA-256 digests cannot be merged.
    """
    hot_keys = find_hot_keys(turns, "conv_id")
    if not hot_keys:
        return _compute_round_trip_digests(turns.repartition("conv_id"))
    regular_df = turns.filter(~is_hot("conv_id", hot_keys))
    hot_df = turns.filter(is_hot("conv_id", hot_keys))
    return _compute_round_trip_digests(regular_df.repartition("conv_id")).unionByName(
        _compute_round_trip_digests(hot_df)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, whether it is too short or repetitive, and whether all rules pass."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality.evaluate_rules(read_documents(spark, data_dir), report=signals)
    base_failed = quality.violates(quality.TOO_SHORT, signals) | quality.violates(
        quality.REPETITIVE, signals
    )
    return results.select(
        "doc_id",
        *signals,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), count=20
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(binary(string(doc_id))) % 5 = 0")
    )
    model = language.fit_model(documents.filter("NOT held_out"))
    return language.identify(documents, model).selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "size(language.segments) AS n_segments",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word substrings and return each document's removed word count and a digest of the rest."""
    deduplicated = substrings.remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", words(or_empty("text"))).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with its ``token_ids`` and their checksum."""
    pieces = packing.pack_texts(
        documents,
        _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of rule-confirmed (``is_certain``) PII and all spans that would be masked."""

    def sort_key(span: Column) -> list[Column]:
        return [array_position(lit(KINDS), span["kind"]), span["start"]]

    spans_df = pii.detect_pii(read_documents(spark, data_dir), pii.default_model(spark))
    spans_df = spans_df.select(
        "doc_id",
        col("pii").alias("spans"),
        expr("filter(pii, span -> span.is_certain) AS base"),
    )
    return _span_report(spans_df, ["email", "ip", "card", "phone"], sort_key)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report basic detector matches, live credentials from other detectors and ownership-based verdicts per document.

    Each document is treated as a repository, with its source as the owner. Every row gets the spans of its own text,
    including duplicate rows and rows with a duplicate or null id.
    """
    kinds = [detector.kind for detector in credentials.DETECTORS]
    basic_kinds = [detector.kind for detector in credentials.BASIC_DETECTORS]

    def sort_key(span: Column) -> list[Column]:
        return [span["start"], array_position(lit(kinds), span["kind"])]

    documents = read_documents(spark, data_dir)
    is_basic = col("kind").isin(basic_kinds)
    is_live, is_example = (
        col("verdict") == verdict for verdict in (credentials.LIVE, credentials.EXAMPLE)
    )
    span = struct("kind", "start", "end")
    matches = credentials.scan(documents, repository="doc_id", owner="source")
    findings = matches.groupBy(struct("doc_id", "text_hash").alias("identity")).agg(
        collect_set(when(is_basic, span)).alias("base"),
        collect_set(when(is_basic | is_live, span)).alias("spans"),
        _format_spans(collect_set(when(is_live, span)), sort_key).alias("live_spans"),
        size(collect_set(when(is_live, span))).cast("bigint").alias("n_live"),
        size(collect_set(when(is_example, span)))
        .cast("bigint")
        .alias("n_copied_examples"),
    )
    document_keys = documents.selectExpr(
        "doc_id", "struct(doc_id, xxhash64(text) AS text_hash) AS identity"
    )
    spans_df = document_keys.join(findings, "identity", "left").drop("identity")
    spans_df = spans_df.fillna({"live_spans": "", "n_live": 0, "n_copied_examples": 0})
    spans_df = spans_df.withColumns(
        {name: coalesce(name, array()) for name in ("base", "spans")}
    )
    return _span_report(spans_df, basic_kinds, sort_key)


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir),
        _resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir),
    ).selectExpr(
        "doc_id",
        f"length(token_ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _compute_round_trip_digests(turns: DataFrame) -> DataFrame:
    formatted = col("formatted")
    loss_text = array_join(
        transform(
            extract_spans(formatted, col("loss_mask")), lambda text: chat.unescape(text)
        ),
        "",
    )
    segments = chat.format_conversations(turns).withColumns(
        {"turns": chat.parse(formatted), "learned": loss_text}
    )
    transcript = expr(
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS spoken"
    )
    conversations = segments.groupBy("conv_id").agg(
        sort_array(
            collect_list(struct(isnull("segment"), "segment", transcript, "learned"))
        ).alias("segments"),
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("learned")).alias("loss_chars"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum("n_escaped_turns").alias("n_escaped_turns"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(segments.spoken, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(segments.learned, ''), 256) AS loss_sha256",
        "formatted_chars",
        "n_escaped_turns",
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def _span_report(
    spans_df: DataFrame,
    kinds: Sequence[str],
    sort_key: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return per-kind counts and a digest of the ``base`` spans, ``spans`` as a string, then any remaining columns."""
    return spans_df.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        sha2(_format_spans(col("base"), sort_key), 256).alias("base_sha256"),
        _format_spans(col("spans"), sort_key).alias("spans"),
        *(name for name in spans_df.columns if name not in ("doc_id", "base", "spans")),
    )


def _format_spans(spans: Column, sort_key: Callable[[Column], list[Column]]) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by ``sort_key``."""

    def to_sortable_entry(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            array(*sort_key(span), span["end"]).alias("place"), formatted.alias("shown")
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["shown"], ",")
