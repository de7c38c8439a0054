from itertools import pairwise, product

import numpy as np
import pytest

from reelmart.llm import language
from reelmart.llm.crf import forward_backward
from reelmart.llm.queries import language_id, read_documents
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return language.fit_model(read_documents(spark, small_dir).filter("doc_id % 2 = 0"))


def test_forward_backward_equals_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1, 4])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(11), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                emissions[positions, p].sum()
                + sum(transitions[state_pair] for state_pair in pairwise(p))
                for p in paths
            ]
        )
        for path, path_probability in zip(paths, weights / weights.sum()):
            posteriors[positions, path] += path_probability
            for state_pair in pairwise(path):
                transition_counts[state_pair] += path_probability
    actual = forward_backward(emissions, lengths, transitions)
    assert np.allclose(actual[0], posteriors) and np.allclose(
        actual[1], transition_counts
    )


def test_identifies_word_level_language_in_held_out_code_switched_texts(
    spark, small_dir, model
):
    held_out_rows = (
        read_documents(spark, small_dir)
        .filter("doc_id % 2 = 1 AND n_chars > 500")
        .collect()
    )
    # Synthetic code-switching: twenty words from one document, then twenty from the next.
    mixed_rows = [
        (" ".join(a.text.split()[:20] + b.text.split()[:20]), a.lang, b.lang)
        for a, b in pairwise(held_out_rows)
    ]
    is_correct = []
    for row in language.identify(
        create_dataframe(spark, mixed_rows, "text string, first string, second string"),
        model,
    ).collect():
        labels = [
            lang
            for start, end, lang in row.language.segments
            for _ in range(start, end)
        ]
        is_correct += [
            label == expected
            for label, expected in zip(
                labels, [row.first] * 20 + [row.second] * 20, strict=True
            )
        ]
    assert np.mean(is_correct) > 0.97
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_identify_handles_edge_case_and_empty_input(odd_documents, model):
    results = language.identify(odd_documents, model).collect()
    assert len(results) == odd_documents.count()
    for row in results:
        if row.doc_id in (1, 2, 3):
            assert row.language == (language.UNDETERMINED, 0, [])
        else:
            assert row.language.lang in model.languages and 0 < row.language.score <= 1
    assert language.identify(odd_documents.limit(0), model).isEmpty()


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("xx", "xx")])
def test_fit_model_with_zero_or_one_labelled_word(spark, lang, expected):
    df = create_dataframe(
        spark,
        [("word", lang), ("12 34", "yy"), (None, "zz")],
        "text string, lang string",
    )
    result_df = language.identify(df, language.fit_model(df)).select(
        "text", "language.lang"
    )
    assert collect_sorted_rows(result_df) == [
        (None, "und"),
        ("12 34", "und"),
        ("word", expected),
    ]


def test_held_out_accuracy_on_full_table(spark, small_dir):
    results = (
        language_id(spark, small_dir)
        .join(read_documents(spark, small_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(results) > 20
        and np.mean([row.lang_pred == row.lang for row in results]) >= 0.97
    )
