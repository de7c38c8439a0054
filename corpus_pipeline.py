"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage reads the previous stage's output from Parquet, so losing an executor does not recompute earlier stages.
All stages except the last preserve the input columns and update ``n_chars`` when ``text`` changes.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from reelmart.llm import pii, quality, simhash, substrings
from reelmart.llm.queries import packed_pieces, read_documents
from reelmart.llm.runtime import materialize_and_clean_shuffle
from reelmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Identical rows are deduplicated, and null ids sort last."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that appear in an earlier document. No rows are dropped."""
    return _apply_text_transform(
        docs, lambda df: substrings.remove_repeats(df, window=13)
    )


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, such as ``[EMAIL]``. No rows are dropped."""
    return _apply_text_transform(
        docs, lambda df: pii.redact(df, pii.default_model(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row into 4096-token sequences. Return one row per piece, with its ids."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``, writing each output to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``doc_id`` and ``text``, nesting other columns in a struct so it cannot overwrite them."""
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    passthrough_struct = struct(*(f"`{name}`" for name in passthrough_cols)).alias(
        "others"
    )
    transformed = transform(
        docs.select(
            "doc_id",
            "text",
            F.length("text").alias("length_before"),
            passthrough_struct,
        )
    )
    columns = {
        name: col("others")[name] if name in passthrough_cols else col(name)
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            F.length("text") != col("length_before"), length
        ).otherwise(columns["n_chars"])
    return transformed.select(*(value.alias(name) for name, value in columns.items()))


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate, redact and pack a corpus")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
