import random
import re

import pytest
from pyspark import TaskContext

import corpus_pipeline
from reelmart.llm import pii, queries, simhash, substrings
from reelmart.storage.scratch import materialize
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_clean_text(seed: int, count: int = 300) -> str:
    """Generate text of random words that passes the quality rules."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(count))


@pytest.fixture
def only_certain_personal_data(monkeypatch):
    monkeypatch.setattr(pii, "default_model", lambda _: pii.PiiModel("-1D", {}))


def test_stages_produce_expected_rows_and_preserve_unrelated_columns(spark):
    texts = {
        1: generate_clean_text(1),
        2: generate_clean_text(1).replace(" ", "\n").title(),
        3: f"{generate_clean_text(3)}\n{generate_clean_text(1, 60)}",
        4: f"{generate_clean_text(4)} made.up@example.org",
        5: generate_clean_text(5).upper(),
        6: None,
        7: generate_clean_text(7),
    }
    rows = [
        (doc_id, text, None, "web", -1)
        for doc_id, text in [
            *texts.items(),
            (7, texts[7]),
            (None, generate_clean_text(8)),
        ]
    ]
    extra_columns = (
        f"'mine' AS `{name}`"
        for name in [
            *CONFLICTING_COLUMN_NAMES,
            "pii",
            "n_removed",
            "fingerprint",
            "length_before",
        ]
    )
    documents_df = input_df = create_dataframe(
        spark, rows, DOCUMENTS_SCHEMA
    ).selectExpr("*", *extra_columns)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, ""))
        assert documents_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for doc_id, *_ in collect_sorted_rows(documents_df)]
        )
    assert doc_ids_by_stage == [[None, 1, 2, 3, 4, 7, 7], *[[None, 1, 3, 4, 7]] * 3]
    assert collect_sorted_rows(documents_df.select("text", "n_chars")) == sorted(
        [
            (generate_clean_text(1), -1),
            (f"{generate_clean_text(3)}\n", 1800),
            (f"{generate_clean_text(4)} [EMAIL]", 1807),
            (generate_clean_text(7), -1),
            (generate_clean_text(8), -1),
        ]
    )
    assert {value for row in documents_df.collect() for value in row[5:]} == {"mine"}
    assert {
        piece.doc_id
        for piece in corpus_pipeline.pack_sequences(spark, documents_df, "").collect()
    } == {None, 1, 3, 4, 7}


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_rules,
        queries.language_id,
        queries.secret_scan,
        queries.byte_bpe,
    ],
)
def test_empty_corpus_returns_empty_result(
    spark, tmp_path, only_certain_personal_data, query
):
    create_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert not query(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("query", [queries.quality_rules, queries.personal_data])
def test_filtering_and_masking_use_no_shuffles_or_python_udfs(
    spark, small_dir, only_certain_personal_data, capsys, query
):
    query(spark, small_dir).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize(
    "operator",
    [simhash.near_duplicate_groups, substrings.remove_repeats, queries.packed_pieces],
)
def test_results_are_deterministic_under_task_retries(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    documents_df = create_dataframe(
        spark,
        [
            (n, f"{generate_clean_text(n % 7, 40)} {generate_clean_text(n % 3, 20)}")
            for n in range(30)
        ],
        "doc_id long, text string",
    )
    assert collect_sorted_rows(
        operator(documents_df.mapInArrow(fail_first_attempt, documents_df.schema))
    ) == collect_sorted_rows(operator(documents_df))


def test_operators_tolerate_invalid_utf8(spark, tmp_path, only_certain_personal_data):
    # Deliberately invalid UTF-8: a lone continuation byte and a truncated multi-byte character.
    text_expr = f"'{generate_clean_text(1, 20)} ' || string(X'80E69D') || ' made.up@example.org' AS text"
    documents_df = spark.range(2).selectExpr(
        "id AS doc_id", text_expr, "'xx' AS lang", "'web' AS source"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    for query in (
        corpus_pipeline.run,
        queries.byte_bpe,
        queries.language_id,
        queries.secret_scan,
    ):
        assert query(spark, str(tmp_path)).collect()
    assert queries.chat_digests(
        documents_df.selectExpr(
            "1 AS conv_id", "1 AS turn", "'assistant' AS role", "text"
        )
    ).collect()
