"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

import pytest

from reelmart.llm import pii
from reelmart.llm.pii_examples import generate_synthetic_examples
from reelmart.llm.queries import personal_data, read_documents
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import find_high_confidence_pii, sha256_hex, format_spans

MASKING_CASES = {
    "é🎬 ann.lee@mail.example.org, 10.0.0.255!": "é🎬 [EMAIL], [IP]!",
    "Reach me: kim [at] example [dot] org": "Reach me: [EMAIL]",
    "Our office has (212) 555-0187 as its line": "Our office has [PHONE] as its line",
    "mobile 2125550187": "mobile [PHONE]",
    "seen 97.51.17.173 4111111111111111 there": "seen [IP] [CARD] there",
    "since 2019 5123 4567 8901 2340.": "since [CARD].",
    "The applicant's SSN is 123-45-6789.": "The applicant's SSN is [SSN].",
    "They were born 1984-03-12 in Lyon": "They were born [BIRTH_DATE] in Lyon",
    "Konto DE89 3704 0044 0532 0130 00 bitte": "Konto [IBAN] bitte",
}
NON_PII_TEXTS = [
    "The film opened on 1984-03-12 at 20:15:00.",
    "It grossed 2125550187 dollars",
    "Tracking 4111111111111112 is on its way",
    "Build 999.1.200.3 under the Apache License, Version 2.0.",
    "Keys CA71F0E93DD2A418BE60 and 7FE25B8B31BC0E4471D2",
    "Pi is 3.14159265358979323846 or so",
    'token = "abe2125550187fcdae4f03e1e339fcaa4c5bb6c8"',
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_model(spark)


def test_uses_context_to_distinguish_pii_from_lookalikes(spark, model):
    texts_df = create_dataframe(
        spark, zip([*MASKING_CASES, *NON_PII_TEXTS]), "text string"
    ).selectExpr("text AS source", "text")
    assert dict(
        pii.redact(texts_df, model).select("source", "text").collect()
    ) == MASKING_CASES | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_precision_and_recall_on_holdout_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, variations=8).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = pii.detect_pii(holdout_df, model).collect()
    true_spans, detected_spans = (
        {(row.text, *span[:3]) for row in rows for span in row[column]}
        for column in ("spans", "pii")
    )
    assert len(true_spans & detected_spans) > 0.97 * len(true_spans)
    # High-confidence spans are masked regardless of context, so measure precision only on spans the tree model adds.
    model_spans = {
        (row.text, *span[:3]) for row in rows for span in row.pii if not span.is_certain
    }
    assert len(model_spans) > 500 and len(true_spans & model_spans) > 0.95 * len(
        model_spans
    )


def test_high_confidence_spans_match_brute_force_and_bypass_model_thresholds(
    spark, model
):
    rng = random.Random(1)
    fragments = [
        *"a@.._-+ ()é0159",
        "25",
        "255",
        "256",
        "007",
        "1.2.3",
        "b@c.d",
        "4111 1111",
        "11111111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    reject_all_model = pii.PiiModel(model.margin, dict.fromkeys(model.thresholds, 1e9))
    detections = pii.detect_pii(
        create_dataframe(spark, zip(texts), "text string"), reject_all_model
    ).collect()
    assert {span.kind for _, spans in detections for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for text, spans in detections:
        assert sorted((span.kind, span.start, span.end) for span in spans) == sorted(
            find_high_confidence_pii(text)
        )


def test_redaction_avoids_quadratic_time_on_long_runs_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + " @(:",
        "7" * 300_000,
        "1-" * 50_000,
        "x@y" + ".z" * 100_000,
        "é a@b.cd" * 10_000,
    ]
    redacted_df = pii.redact(
        create_dataframe(spark, enumerate(texts), "doc_id int, text string"), model
    ).select("doc_id", "text")
    assert [text for _, text in collect_sorted_rows(redacted_df)] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 10_000,
    ]


def test_edge_case_documents_are_unchanged(odd_documents, model):
    assert collect_sorted_rows(pii.redact(odd_documents, model)) == [
        (*row, []) for row in collect_sorted_rows(odd_documents)
    ]


def test_personal_data_query_reports_all_high_confidence_spans(
    spark, small_dir, model, monkeypatch
):
    monkeypatch.setattr(pii, "default_model", lambda _: model)
    for row in (
        personal_data(spark, small_dir)
        .join(read_documents(spark, small_dir), "doc_id")
        .collect()
    ):
        expected_spans = find_high_confidence_pii(row.text)
        assert row.base_sha256 == sha256_hex(format_spans(expected_spans))
        assert row[1:5] == tuple(
            format_spans(expected_spans).count(f"{kind}:")
            for kind in ("email", "ip", "card", "phone")
        )
        assert all(format_spans([span]) in row.spans for span in expected_spans)
