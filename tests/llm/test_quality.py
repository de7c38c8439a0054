import random

from pyspark.sql.functions import aggregate, least, lit, raise_error, sequence

from reelmart.llm import quality
from reelmart.llm.queries import quality_rules
from reelmart.llm.statements import statement
from tests.catalogue import create_dataframe
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.brute_force import compute_quality_signals

SIGNAL_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# This text and the low-quality samples derived from it are synthetic.
CLEAN_TEXT = (
    "The ferry left at dawn and the harbour was quiet for the rest of that long day"
)


def test_signals_match_brute_force_on_edge_case_and_repetitive_texts(
    spark, odd_documents
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "é#\n", "\n", " \r\n"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    documents_df = odd_documents.unionByName(
        create_dataframe(spark, zip(texts), "text string"), allowMissingColumns=True
    )
    evaluated_df = quality.evaluate_rules(
        documents_df.withColumn("n_words", lit("mine")), report=SIGNAL_COLUMNS
    )
    rows = evaluated_df.select("text", "rejected_by", *SIGNAL_COLUMNS).collect()
    assert len(rows) == documents_df.count()
    for text, rejected_by, *signals in rows:
        assert tuple(signals) == compute_quality_signals(text)
        assert rejected_by or (signals[0] >= 10 and 5 * signals[4] <= signals[0])


def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark):
    failing_text_by_rule = {
        "too_short": "Too few words",
        "repetitive": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "symbols": CLEAN_TEXT.replace(" ", " | "),
        "shouting": CLEAN_TEXT.upper(),
        "numbers": " ".join(map(str, range(1000, 1020))),
        "repeated_lines": CLEAN_TEXT.replace(" ", "\nMenu\n"),
        "loose_letters": " ".join("abcdefghijklmnop"),
    }
    documents_df = create_dataframe(
        spark,
        [*failing_text_by_rule.items(), ("prose", CLEAN_TEXT), ("null", None)],
        "name string, text string",
    )
    violations_df = documents_df.select(
        "name", *(quality.violates(rule).alias(rule.name) for rule in quality.RULES)
    )
    assert all(
        row[row.name]
        for row in violations_df.collect()
        if row.name in failing_text_by_rule
    )
    assert collect_sorted_rows(quality.filter_by_rules(documents_df)) == [
        ("prose", CLEAN_TEXT)
    ]
    assert quality.filter_by_rules(documents_df.limit(0)).isEmpty()


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(n_words):
        return (
            aggregate(
                sequence(n_words, lit(200_000)), n_words, lambda acc, x: least(acc, x)
            )
            < 10
        )

    rules = [
        quality.Rule("slow", ("n_words",), expensive_predicate),
        quality.Rule("idle", ("n_words",), lambda n: ~expensive_predicate(n)),
    ]
    estimates = quality.profile_rules(
        spark.range(60).selectExpr("string(id) AS text"), [*rules, quality.TOO_SHORT]
    )
    assert [estimate.rule.name for estimate in estimates] == [
        "too_short",
        "slow",
        "idle",
    ]


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    raising_rule = quality.Rule(
        "trap",
        ("n_words",),
        lambda n_words: raise_error(n_words.cast("string")).cast("boolean"),
    )
    short_texts_df = spark.range(2).selectExpr("string(id) AS text")
    assert (
        collect_sorted_rows(
            short_texts_df.select(
                quality.first_failed_rule([quality.TOO_SHORT, raising_rule])
            )
        )
        == [("too_short",)] * 2
    )


def test_shared_signals_are_computed_once(spark, capsys):
    rules = [
        quality.TOO_SHORT,
        quality.make_ratio_rule("symbols", "n_symbols", "n_words", 25),
    ]
    spark.range(2).selectExpr("string(id) AS text").select(
        quality.first_failed_rule(rules).alias("rejected_by")
    ).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_quality_rules_query_matches_sql_and_labels(spark, small_dir):
    evaluated_df = quality_rules(spark, small_dir)
    assert_matches_sql(evaluated_df, statement("quality_rules"), small_dir)
    labelled_df = evaluated_df.join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    ).filter("NOT base_failed")
    assert all(row.kept == bool(row.quality) for row in labelled_df.collect())
