import re

from pyspark.sql.functions import col

from reelmart.llm.expressions import (
    extract_spans,
    mask_spans,
    find_match_spans,
    running_totals,
)
from tests.catalogue import create_dataframe

SPANS_TYPE = "array<struct<start:int, end:int, kind:string>>"


def test_running_totals_for_varying_array_lengths(spark):
    df = create_dataframe(
        spark, [(list(range(size)),) for size in range(20)], "numbers array<int>"
    )
    for numbers, totals in df.select(
        "numbers", running_totals(col("numbers"))
    ).collect():
        assert totals == [sum(numbers[: end + 1]) for end in range(len(numbers))]


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "none", "1", "🎬12é345", "7 " * 20_000]
    results = (
        create_dataframe(spark, zip(texts), "text string")
        .select("text", find_match_spans(col("text"), "[0-9]+"))
        .collect()
    )
    for text, spans in results:
        assert [span[:3] for span in spans] == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]


def test_extract_spans_preserves_byte_order_mark(spark):
    df = create_dataframe(
        spark,
        [("\ufeff🎬\ufeffb", [(0, 2, ""), (2, 4, ""), (4, 4, "")])],
        f"text string, spans {SPANS_TYPE}",
    )
    assert df.select(extract_spans(col("text"), col("spans"))).first()[0] == [
        "\ufeff🎬",
        "\ufeffb",
        "",
    ]


def test_mask_spans_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [(1, 6, "a"), (2, 3, "b"), (4, 7, "c"), (7, 8, "d")]
    df = create_dataframe(
        spark, [("é123456789", spans)], f"text string, spans {SPANS_TYPE}"
    )
    assert df.select(mask_spans(col("text"), col("spans"))).first()[0] == "é[A][D]89"
