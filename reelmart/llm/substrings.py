"""Substring deduplication: remove passages that repeat an earlier document, using fixed-size blocks as anchors.

Every document is split into non-overlapping blocks of half a window, so any repeated window contains a complete block
of its source document.

1. *Probe.* Index the blocks, and probe the index with a sliding window at every word of every document.
2. *Pair.* A frequent block has thousands of anchors, most of which would not extend far enough. The context around
   a hit is therefore used to select one earlier anchor for each way the hit can extend to a full window.
3. *Extend.* Compare the passages of a hit and its anchor word by word in both directions, and merge the matches into
   maximal repeats. Hashes only generate candidates; nothing is removed unless the words match exactly.

Blocks and windows shared by several documents in a batch are resolved within that batch, so even a passage found in
a third of all documents shuffles only a few records per batch to its bucket. All its copies are then compared with
the same earliest occurrence, using a salted join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.buckets import match_in_buckets, make_records
from reelmart.llm.expressions import (
    SPACE,
    WORD,
    find_all,
    gaps_between,
    let,
    total,
    words,
)
from reelmart.llm.ragged import EncodedWords, expand_ranges
from reelmart.llm.runtime import (
    bounded_slices,
    materialize_and_clean_shuffle,
    total_text_bytes,
)
from reelmart.operators.skew import find_hot_keys, salted_join

# Documents are compared in passages with this many window start positions, which fit in one bigint bitmask.
STRIDE = 60

_BYTES_PER_WORD = 6
_EXTENSION_BATCH_BYTES = 1 << 18

# The bucket encodes the low bits of a block's hash, and ``key`` stores the high bits.
_PROBE_DTYPE = np.dtype(
    [("key", "u4"), ("doc_id", "i8"), ("position", "i4"), ("is_anchor", "?")]
)
_HIT_DTYPE = np.dtype([("doc_id", "i8"), ("position", "i4")])
_WINDOW_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("position", "i4")])
_PAIR_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("passage", "i4"),
        ("source_id", "i8"),
        ("source_passage", "i4"),
        ("shift", "i1"),
    ]
)


def find_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Find runs of ``window`` or more words that also occur in a document with a smaller ``doc_id``.

    Returns (doc_id, text_hash, start, end, source_id, source_start), with positions as word offsets. Together the
    runs cover exactly the repeated windows. They may overlap, and if several earlier documents contain a run, any of
    them may be its source. Rows with a null ``doc_id`` are ignored. Rows with the same id are not compared with each
    other, and are distinguished by ``text_hash``, the ``xxhash64`` of the text.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    block = (window + 1) // 2
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna()
    hits = materialize_and_clean_shuffle(
        _windows_by_passage(_find_anchor_hits(texts, block), window - block)
    )
    passages = materialize_and_clean_shuffle(_extract_passages(texts, hits, window))
    pairs = materialize_and_clean_shuffle(_align_passages(passages, window))
    return materialize_and_clean_shuffle(
        _merge_adjacent_runs(_extend(_join_passage_texts(pairs, passages), window))
    )


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove the words covered by ``find_repeats`` from ``documents`` and add their count as ``n_removed``.

    Each word is removed along with its trailing whitespace. All rows are kept, even if their text ends up empty.
    Null texts and texts without repeats are unchanged.
    """
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    repeats = find_repeats(documents, window).groupBy("doc_id", "text_hash").agg(spans)
    text = documents["text"]
    join_condition = (documents["doc_id"] == repeats["doc_id"]) & (
        xxhash64(text) == repeats["text_hash"]
    )
    updated_columns = {
        "text": when(repeats["spans"].isNull(), text).otherwise(
            _remove_word_spans(text, repeats["spans"])
        ),
        "n_removed": coalesce(_count_covered_words(repeats["spans"]), lit(0)),
    }
    columns = {
        name: documents[f"`{name}`"] for name in documents.columns
    } | updated_columns
    return documents.join(repeats, join_condition, "left").select(
        *(value.alias(name) for name, value in columns.items())
    )


def _find_anchor_hits(texts: DataFrame, block: int) -> DataFrame:
    """Return (doc_id, position) for each window that matches an earlier document's anchor, and for those anchors."""
    # Sort so that a retried task produces the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    estimated_records = total_text_bytes(texts) // _BYTES_PER_WORD
    return match_in_buckets(
        sorted_texts,
        partial(_partition_probes, block=block),
        _match_probes,
        _PROBE_DTYPE,
        _HIT_DTYPE,
        estimated_records,
    )


def _partition_probes(
    batch: pa.RecordBatch, block: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, position, hashes = EncodedWords(batch["text"]).windows(block)
    doc_id = batch["doc_id"].to_numpy()[row]
    group, _ = pd.factorize(hashes)
    index = np.arange(len(group))
    first = _reduce_by_group(np.minimum, group, index)
    last = _reduce_by_group(np.maximum, group, index)
    is_anchor = (
        np.bincount(group[position % block == 0], minlength=len(first))[group] > 0
    )
    # A block shared by documents in this batch counts as a hit. Only its first and last occurrences are shuffled.
    is_shared = (doc_id[first] != doc_id[last])[group]
    should_shuffle = ~is_shared
    should_shuffle[first] = should_shuffle[last] = True
    probes = make_records(
        _PROBE_DTYPE,
        hashes[should_shuffle] >> 32,
        doc_id[should_shuffle],
        position[should_shuffle],
        is_anchor[should_shuffle],
    )
    return (
        hashes[should_shuffle],
        probes,
        make_records(_HIT_DTYPE, doc_id[is_shared], position[is_shared]),
    )


def _match_probes(probes: np.ndarray) -> np.ndarray:
    anchors = probes[probes["is_anchor"]]
    anchor_group, anchor_keys = pd.factorize(anchors["key"])
    probe_group = pd.Index(anchor_keys).get_indexer(probes["key"])
    probes = probes[probe_group >= 0]
    probe_group = probe_group[probe_group >= 0]
    doc_id = probes["doc_id"].copy()
    has_earlier_anchor = (
        doc_id
        > _reduce_by_group(np.minimum, anchor_group, anchors["doc_id"].copy())[
            probe_group
        ]
    )
    has_later_probe = (
        doc_id < _reduce_by_group(np.maximum, probe_group, doc_id)[probe_group]
    )
    hits = probes[has_earlier_anchor | probes["is_anchor"] & has_later_probe]
    return make_records(_HIT_DTYPE, hits["doc_id"], hits["position"])


def _windows_by_passage(hits: DataFrame, lookback: int) -> DataFrame:
    """Return (doc_id, passage, starts), where ``starts`` is a bitmask of the passage's windows that contain a hit."""
    passages = expr(
        f"explode(sequence(greatest(position - {lookback}, 0) div {STRIDE}, position div {STRIDE}))"
    )
    passage_hits = hits.withColumn("passage", passages).withColumn(
        "offset", expr(f"int(position - passage * {STRIDE})")
    )
    bitmask = expr(
        f"shiftleft(1L, least(offset + 1, {STRIDE})) - shiftleft(1L, greatest(offset - {lookback}, 0))"
    )
    return passage_hits.groupBy(
        "doc_id", col("passage").cast("int").alias("passage")
    ).agg(bit_or(bitmask).alias("starts"))


def _extract_passages(texts: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """Return (doc_id, text_hash, passage, starts, text) for passages with hits. Later steps read only this text."""

    def with_passage_text(all_words: Column, hit: Column) -> Column:
        passage_words = F.slice(
            all_words, hit["passage"] * STRIDE + 1, STRIDE + window - 1
        )
        return hit.withField("text", array_join(passage_words, " "))

    hits_by_doc = hits.groupBy("doc_id").agg(
        collect_list(struct("passage", "starts")).alias("hits")
    )
    passages = let(
        words(col("text")),
        lambda all_words: transform(
            "hits", lambda hit: with_passage_text(all_words, hit)
        ),
    )
    return texts.join(hits_by_doc, "doc_id").select(
        "doc_id", xxhash64("text").alias("text_hash"), inline(passages)
    )


def _align_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return the candidate alignments (doc_id, passage, source_id, source_passage, shift) used to extend hits."""
    estimated_records = passages.count() * STRIDE
    return match_in_buckets(
        passages,
        partial(_partition_hit_windows, window=window),
        _build_pairs,
        _WINDOW_DTYPE,
        _PAIR_DTYPE,
        estimated_records,
    )


def _partition_hit_windows(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, offset, hashes = EncodedWords(batch["text"]).windows(window)
    position = batch["passage"].to_numpy()[row] * STRIDE + offset
    windows = make_records(
        _WINDOW_DTYPE, hashes, batch["doc_id"].to_numpy()[row], position
    )
    windows = windows[(batch["starts"].to_numpy()[row] >> offset) % 2 == 1]
    source = _find_first_occurrences(windows)
    unmatched = windows[windows["doc_id"] == source["doc_id"]]
    return unmatched["key"], unmatched, _build_pairs(windows, source)


def _build_pairs(windows: np.ndarray, source: np.ndarray | None = None) -> np.ndarray:
    """Pair each window with its match in an earlier document, if it has one."""
    source = _find_first_occurrences(windows) if source is None else source
    has_earlier_match = windows["doc_id"] > source["doc_id"]
    windows = windows[has_earlier_match]
    source = source[has_earlier_match]
    passage, offset = np.divmod(windows["position"], STRIDE)
    source_passage, source_offset = np.divmod(source["position"], STRIDE)
    pairs = make_records(
        _PAIR_DTYPE,
        windows["doc_id"],
        passage,
        source["doc_id"],
        source_passage,
        source_offset - offset,
    )
    return np.concatenate([pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]])


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """For each window, return the first occurrence of its hash in the earliest document that contains it."""
    group, _ = pd.factorize(windows["key"])
    doc_id = windows["doc_id"].copy()
    is_earliest = doc_id == _reduce_by_group(np.minimum, group, doc_id)[group]
    return windows[
        _reduce_by_group(np.minimum, group[is_earliest], np.flatnonzero(is_earliest))[
            group
        ]
    ]


def _reduce_by_group(
    reducer: np.ufunc, group: np.ndarray, values: np.ndarray
) -> np.ndarray:
    result = np.empty(group.max(initial=-1) + 1, values.dtype)
    result[group] = values
    reducer.at(result, group, values)
    return result


def _join_passage_texts(pairs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return one row per passage pair, with its ``shifts``, ``text`` and ``source_text``."""
    target_keys = ["doc_id", "passage"]
    source_keys = ["source_id", "source_passage"]
    # Deduplicate so that duplicate rows on both sides do not fan out in the joins.
    texts = passages.drop("starts").repartition(*target_keys).distinct()
    sources = texts.selectExpr(
        "doc_id AS source_id", "passage AS source_passage", "text AS source_text"
    )
    shifts = (
        pairs.repartition(*target_keys)
        .groupBy(*target_keys, *source_keys)
        .agg(collect_list("shift").alias("shifts"))
    )
    targets = shifts.join(texts, target_keys)
    source_hash = {"origin": xxhash64(*source_keys)}
    if hot_keys := find_hot_keys(pairs.withColumns(source_hash), "origin"):
        return salted_join(
            targets.withColumns(source_hash),
            sources.withColumns(source_hash),
            ["origin", *source_keys],
            hot=hot_keys,
        )
    return targets.join(sources, source_keys)


def _extend(passage_pairs: DataFrame, window: int) -> DataFrame:
    def extend_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in bounded_slices(batch["text"], _EXTENSION_BATCH_BYTES):
                yield _find_matching_runs(batch[batch_slice], window)

    return passage_pairs.mapInArrow(
        extend_matches,
        "doc_id bigint, text_hash bigint, source_id bigint, start int, end int, source_start int",
    )


def _find_matching_runs(pairs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find the maximal runs of at least ``window`` matching words for each shift of each passage pair."""
    encoded = EncodedWords(pa.concat_arrays([pairs["text"], pairs["source_text"]]))
    row = pc.list_parent_indices(pairs["shifts"]).to_numpy()
    source_row = row + len(pairs)
    shift = pairs["shifts"].flatten().to_numpy().astype(np.int64)
    overlap_start = np.maximum(-shift, 0)
    overlap_length = np.maximum(
        np.minimum(encoded.lengths[row], encoded.lengths[source_row] - shift)
        - overlap_start,
        0,
    )
    alignment, offset = expand_ranges(overlap_start, overlap_length)
    target_idx = encoded.starts[row][alignment] + offset
    source_idx = (encoded.starts[source_row] + shift)[alignment] + offset
    matches = np.flatnonzero(encoded.codes[target_idx] == encoded.codes[source_idx])
    # Adding the alignment index leaves a gap between consecutive alignments, so a run cannot span two of them.
    run_boundaries = np.flatnonzero(
        np.diff(matches + alignment[matches], prepend=-2) > 1
    )
    run_lengths = np.diff(run_boundaries, append=len(matches))
    run_starts = matches[run_boundaries[run_lengths >= window]]
    run_lengths = run_lengths[run_lengths >= window]
    matched_pairs = pairs.select(
        ["doc_id", "text_hash", "source_id", "passage", "source_passage"]
    ).take(row[alignment[run_starts]])
    start = matched_pairs["passage"].to_numpy() * STRIDE + offset[run_starts]
    source_start = (
        matched_pairs["source_passage"].to_numpy() * STRIDE
        + offset[run_starts]
        + shift[alignment[run_starts]]
    )
    positions = {
        "start": start,
        "end": start + run_lengths,
        "source_start": source_start,
    }
    return pa.record_batch(
        {name: matched_pairs[name] for name in ("doc_id", "text_hash", "source_id")}
        | {name: values.astype(np.int32) for name, values in positions.items()}
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge runs from adjacent passages that belong to the same repeat."""
    partition_cols = ["doc_id", "text_hash", "source_id", "shift"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("shift", expr("source_start - start"))
        .withColumn("is_new", col("start") > max_previous_end)
        .withColumn("repeat", count_if("is_new").over(window_spec))
        .groupBy(*partition_cols, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            "doc_id",
            "text_hash",
            "start",
            "end",
            "source_id",
            "start + shift AS source_start",
        )
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def drop_covered_tokens(tokens: Column) -> Column:
        nonempty_gaps = F.filter(
            gaps_between(spans, size(tokens)), lambda gap: gap["start"] < gap["end"]
        )
        return flatten(
            transform(
                nonempty_gaps,
                lambda gap: F.slice(
                    tokens, gap["start"] + 1, gap["end"] - gap["start"]
                ),
            )
        )

    leading_whitespace = regexp_extract(text, f"^{SPACE}*", 0)
    return concat(
        leading_whitespace,
        array_join(let(find_all(text, f"{WORD}{SPACE}*"), drop_covered_tokens), ""),
    )


def _count_covered_words(spans: Column) -> Column:
    max_end = array_max(spans["end"])
    gaps = gaps_between(spans, max_end)
    return max_end - total(
        transform(gaps, lambda gap: greatest(gap["end"] - gap["start"], lit(0)))
    )
