"""Enrichment job: fill missing budget and revenue from saved title search results and write numbered CSV batches.

``sources.batches`` reads these batches, so later deliveries can reuse earlier lookups.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, translate

from reelmart.operators.ordering import with_row_number
from reelmart.plans.cleaning import (
    deduplicate,
    fill_release_dates,
    get_top_hits,
    fill_money_from_hits,
    parse_movies_with_defaults,
)
from reelmart.schemas import AMOUNTS, MOVIE_FIELDS
from reelmart.sinks.csv import (
    append_csv_batches,
    list_completed_batches,
    read_written_csv,
)
from reelmart.sources.delivery import Delivery
from reelmart.storage.files import Location
from reelmart.storage.scratch import materialize

BATCH_SIZE = 1000
_BATCH_SCHEMA = "id bigint, title string, release_date date, budget double, revenue double, batch_no bigint"


def enrich_money(
    delivery: Delivery, output_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write any batches missing from ``output_dir``, and return the records from all of this delivery's batches.

    Batch numbering continues from earlier deliveries in the same directory.
    """
    batches = materialize(build_enriched_batches(delivery, batch_size))
    first_batch, last_batch = _reserve_batch_numbers(batches, output_dir)
    append_csv_batches(
        batches.withColumn("batch_no", col("batch_no") + first_batch - 1),
        output_dir,
        order="line_no",
    )
    saved = read_written_csv(delivery.spark, output_dir, _BATCH_SCHEMA).filter(
        col("batch_no").between(first_batch, last_batch)
    )
    return saved.select("id", "batch_no", *MOVIE_FIELDS[1:])


def build_enriched_batches(
    delivery: Delivery, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Enrich movies that have a release date, a zero budget or revenue, and a top search hit with a non-zero amount.

    ``batch_no`` is assigned in file order before filtering on hit amounts, so the filter cannot shift other movies.
    """
    incomplete_movies = deduplicate(parse_movies_with_defaults(delivery.movies)).filter(
        "budget = 0 OR revenue = 0"
    )
    hits = get_top_hits(delivery.search_hits, "release_date", *AMOUNTS)
    candidates = (
        fill_release_dates(incomplete_movies, hits)
        .filter("release_date IS NOT NULL")
        .drop("date_source")
    )
    return (
        with_row_number(candidates, "position", ["line_no"])
        .filter("hit_budget <> 0 OR hit_revenue <> 0")
        .select(
            expr(f"(position - 1) div {batch_size} + 1 AS batch_no"),
            "line_no",
            "id",
            translate("title", "\r\n", "  ").alias("title"),
            "release_date",
            *fill_money_from_hits(),
        )
    )


def _reserve_batch_numbers(batches: DataFrame, output_dir: str) -> tuple[int, int]:
    """Reserve a range of batch numbers in ``output_dir`` and return its inclusive bounds.

    Reservations are keyed by a checksum of the batches, so a restarted job can identify and reuse its own range.
    """
    checksum, num_batches = batches.selectExpr(
        "hex(nvl(bit_xor(xxhash64(*)), 0))", "nvl(max(batch_no), 0)"
    ).first()
    metadata_dir = Location(batches.sparkSession, output_dir).child("_deliveries")
    reservations = {
        name: json.loads(metadata_dir.child(name).read_text())
        for name in metadata_dir.names()
        if name.endswith(".json")
    }
    name = f"{checksum}.json"
    if name not in reservations:
        (max_written,) = (
            list_completed_batches(batches.sparkSession, output_dir)
            .selectExpr("nvl(max(batch_no), 0)")
            .first()
        )
        max_allocated = max(
            [max_written, *(last_batch for _, last_batch in reservations.values())]
        )
        reservations[name] = [max_allocated + 1, max_allocated + num_batches]
        metadata_dir.child(name).create_text(json.dumps(reservations[name]))
    return tuple(reservations[name])
