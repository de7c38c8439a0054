"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, character n-grams and membership in each language's lexicon. Learned
transitions propagate evidence to adjacent ambiguous words while still allowing a text to switch language.

Corpora are labelled per document rather than per word, so training samples short word spans from labelled documents
with Spark and concatenates them into synthetic code-switched sequences with known word labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    transform,
    xxhash64,
)

from reelmart.llm.crf import forward_backward
from reelmart.llm.expressions import words
from reelmart.llm.ragged import (
    HASH_MULTIPLIER,
    EncodedWords,
    to_byte_buffers,
    lengths_to_offsets,
    expand_ranges,
)
from reelmart.llm.runtime import BATCH_BYTES, map_text_batches
from reelmart.operators.ordering import top_n_per_group
from reelmart.operators.sizes import with_size_stats
from reelmart.storage.scratch import materialize

UNDETERMINED = "und"

_NOT_LETTERS = r"[^\p{L}\p{M}]+"
_HASH_BITS = 17
_NGRAM_LETTERS, _AFFIX_LETTERS = 3, 5
# Limits on training data per sampled document. The character limit covers scripts written without spaces.
_RUNS_PER_DOCUMENT = 3
_RUN_WORDS = 24
_RUN_CHARACTERS = 500
_RUNS_PER_SEQUENCE, _RUNS_PER_UPDATE = 3, 192
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5
_MIN_UPDATES = 60

_LANGUAGE_SCHEMA = "struct<lang: string, score: double, segments: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights[label]`` has one entry per affix/n-gram hash bucket, followed by one per lexicon."""

    languages: list[str]
    lexicons: list[list[str]]
    weights: np.ndarray
    transitions: np.ndarray


def fit_model(
    labelled: DataFrame,
    documents_per_language: int = 1000,
    lexicon_size: int = 500,
    epochs: int = 2,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``documents_per_language`` documents per language.

    Rows with no language or no letters are ignored, and duplicates count once. Documents are sampled by text hash,
    so the model does not depend on row order or partitioning.
    """
    sample = materialize(_sample_per_language(labelled, documents_per_language))
    lexicons = _build_lexicons(sample, lexicon_size)
    num_labels = len(lexicons)
    weights = np.zeros((num_labels, (1 << _HASH_BITS) + num_labels))
    transitions = np.zeros((num_labels, num_labels))
    model = LanguageModel(list(lexicons), list(lexicons.values()), weights, transitions)
    if num_labels:
        _train(model, _sample_word_spans(sample), epochs)
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct with the primary ``lang``, its ``score`` and (start, end, lang) ``segments``.

    Segment offsets are in words. The score is the expected fraction of the text's letters in the primary language.
    The result is UNDETERMINED, with score 0 and no segments, if the text is null or has no letters, or if the model
    has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    # Every word has one score per language, so reduce the batch size as the number of languages grows.
    batch_bytes = BATCH_BYTES // (len(model.languages) // 5 + 1)
    prediction = map_text_batches(
        documents.sparkSession,
        lambda texts: _predict_languages(texts, broadcast_model.value),
        _LANGUAGE_SCHEMA,
        batch_bytes,
    )
    return documents.withColumn("language", prediction)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return (lang, draw, words) for each language's lowest-hash distinct texts. Only sampled texts are shuffled."""
    texts = labelled.select("lang", "text", xxhash64("text").alias("draw"))
    texts = texts.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    fractions = with_size_stats(
        texts.groupBy("lang").agg(
            (sample_size / approx_count_distinct("draw")).alias("share")
        )
    )
    candidates = texts.join(fractions, "lang").filter(
        col("draw") / 2.0**64 + 0.5 <= col("share")
    )
    sample = top_n_per_group(
        candidates.dropDuplicates(["lang", "draw"]),
        "place",
        ["draw"],
        ["lang"],
        sample_size,
    )
    return sample.select("lang", "draw", words(col("text")).alias("words"))


def _build_lexicons(sample: DataFrame, lexicon_size: int) -> dict[str, list[str]]:
    """Return the words with the highest document frequency for each language, sorted by language."""
    forms = array_distinct(
        transform("words", lambda word: lower(regexp_replace(word, _NOT_LETTERS, "")))
    )
    counts = (
        sample.select("lang", explode(forms).alias("form"))
        .groupBy("lang", "form")
        .count()
    )
    counts = counts.filter(F.length("form").between(1, _RUN_CHARACTERS))
    top_forms = top_n_per_group(
        counts, "place", [desc("count"), "form"], ["lang"], lexicon_size
    )
    return dict(
        sorted(
            top_forms.groupBy("lang").agg(sort_array(collect_list("form"))).collect()
        )
    )


def _sample_word_spans(sample: DataFrame) -> pa.Table:
    """Sample a few (lang, text) word spans from each document and return them in pseudorandom order."""
    spans = sample.select(
        "*", explode(lit(list(range(_RUNS_PER_DOCUMENT)))).alias("run")
    )
    start = "pmod(xxhash64(draw, run, 1), size(words)) + 1"
    length = f"pmod(xxhash64(draw, run, 2), {_RUN_WORDS}) + 1"
    text_expr = f"left(array_join(slice(words, int({start}), int({length})), ' '), {_RUN_CHARACTERS}) AS text"
    shuffled = (
        spans.selectExpr("lang", text_expr, "xxhash64(draw, run, lang) AS place")
        .toArrow()
        .sort_by("place")
    )
    return shuffled.combine_chunks()


class _Features:
    """Sparse features for each distinct word in a batch of texts. Words without letters have no features."""

    def __init__(self, texts: pa.Array, lexicons: Sequence[list[str]]):
        self.words = EncodedWords(texts)
        forms = pc.utf8_lower(
            pc.replace_substring_regex(self.words.vocabulary, _NOT_LETTERS, "")
        )
        self.letters = pc.utf8_length(forms).to_numpy()
        code_points = np.frombuffer(
            to_byte_buffers(forms)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_idx, position = expand_ranges(0, self.letters)
        remaining = self.letters[word_idx] - position
        word_ids, feature_ids = [], []
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for n in range(1, _AFFIX_LETTERS + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, 1 - n)
            ) * HASH_MULTIPLIER
            is_prefix = (position == 0) & (remaining >= n)
            is_suffix = remaining == n
            for template, mask in enumerate(
                [is_prefix, is_suffix, (remaining >= n) & (n <= _NGRAM_LETTERS)]
            ):
                word_ids.append(word_idx[mask])
                feature_ids.append(
                    (
                        (ngram_hashes[mask] + np.uint64(template)) * HASH_MULTIPLIER
                        >> 64 - _HASH_BITS
                    ).view(np.int64)
                )
        for feature_id, lexicon in enumerate(lexicons, start=1 << _HASH_BITS):
            word_ids.append(
                np.flatnonzero(pc.is_in(forms, pa.array(lexicon, pa.string())))
            )
            feature_ids.append(np.full(len(word_ids[-1]), feature_id))
        self._owners = np.concatenate(word_ids)
        self._slots = np.concatenate(feature_ids)

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        scores = [
            np.bincount(self._owners, label_weights[self._slots], len(self.letters))
            for label_weights in weights
        ]
        return np.stack(scores, axis=1).take(self.words.codes, axis=0)

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        word_errors = (
            np.bincount(self.words.codes, label_errors, len(self.letters))
            for label_errors in errors.T
        )
        return np.stack(
            [
                np.bincount(self._slots, label_errors[self._owners], num_features)
                for label_errors in word_errors
            ]
        )


def _train(model: LanguageModel, spans: pa.Table, epochs: int) -> None:
    """Maximise the conditional likelihood of the synthetic sequences with AdaGrad, updating the model in place."""
    batches = spans.to_batches(_RUNS_PER_UPDATE)
    param_groups = (model.weights, _LEARNING_RATE), (
        model.transitions,
        _TRANSITION_RATE,
    )
    squared_grad_sums = [np.full_like(params, 1e-2) for params, _ in param_groups]
    for step in range(max(epochs * len(batches), _MIN_UPDATES)):
        gradients = _gradients(model, batches[step % len(batches)])
        for (params, learning_rate), squared_grad_sum, gradient in zip(
            param_groups, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_grad_sum)


def _gradients(
    model: LanguageModel, spans: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for word features and transitions."""
    features = _Features(spans["text"], model.lexicons)
    span_lengths = features.words.lengths
    lengths = np.add.reduceat(
        span_lengths, np.arange(0, len(spans), _RUNS_PER_SEQUENCE)
    )
    labels = np.repeat(
        pc.index_in(spans["lang"], pa.array(model.languages)).to_numpy(), span_lengths
    )
    one_hot = np.eye(len(model.languages))[labels]
    posteriors, expected_transitions = forward_backward(
        features.emissions(model.weights), lengths, model.transitions
    )
    _, predecessor_indices = expand_ranges(
        lengths_to_offsets(lengths)[:-1], lengths - 1
    )
    observed_transitions = (
        one_hot[predecessor_indices].T @ one_hot[predecessor_indices + 1]
    )
    return (
        features.gradient(one_hot - posteriors, model.weights.shape[1]),
        observed_transitions - expected_transitions,
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    features = _Features(texts, model.lexicons)
    lengths = features.words.lengths
    row_idx, position = expand_ranges(0, lengths)
    is_identifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)
    posteriors = np.ones((len(row_idx), 1))
    if model.languages:
        posteriors, _ = forward_backward(
            features.emissions(model.weights), lengths, model.transitions
        )
    letter_counts = features.letters[features.words.codes]
    expected_letters = np.stack(
        [
            np.bincount(row_idx, label_probs * letter_counts, len(texts))
            for label_probs in posteriors.T
        ]
    )
    label_names = pa.array([UNDETERMINED, *model.languages])
    primary_lang = label_names.take(
        np.where(is_identifiable, expected_letters.argmax(axis=0) + 1, 0)
    )
    score = np.where(
        is_identifiable,
        expected_letters.max(axis=0) / np.maximum(expected_letters.sum(axis=0), 1),
        0.0,
    ).round(6)

    labels = posteriors.argmax(axis=1)
    start_idx = np.flatnonzero((position == 0) | (labels != np.roll(labels, 1)))
    ends = position[start_idx] + np.diff(start_idx, append=len(row_idx))
    start_idx, ends = (
        start_idx[is_identifiable[row_idx[start_idx]]],
        ends[is_identifiable[row_idx[start_idx]]],
    )
    fields = [
        position[start_idx].astype(np.int32),
        ends.astype(np.int32),
        label_names.take(labels[start_idx] + 1),
    ]
    offsets = lengths_to_offsets(
        np.bincount(row_idx[start_idx], minlength=len(texts))
    ).astype(np.int32)
    segments = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
    return pa.StructArray.from_arrays(
        [primary_lang, score, segments], ["lang", "score", "segments"]
    )
