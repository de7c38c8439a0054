"""Lazy access to a delivery: three raw inputs and the three lookup tables that enrich them."""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.operators.frames import create_empty_df
from reelmart.session import map_concurrently
from reelmart.sources import files
from reelmart.sources.batches import read_batch_lines
from reelmart.sources.languages import load_iso_language_codes
from reelmart.storage.files import Location
from reelmart.storage.scratch import materialize

log = logging.getLogger(__name__)


class Delivery:
    """A delivery stored as Parquet tables at ``<folder>/<table>.parquet``.

    To override an input, assign to its property: ``delivery.search_hits = store.read("search_hits")``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def movies(self) -> DataFrame:
        return self._table("movies_main", schemas.RAW_MOVIES)

    @cached_property
    def details(self) -> DataFrame:
        return self._table("movie_extended", schemas.RAW_DETAILS)

    @cached_property
    def ratings(self) -> DataFrame:
        return self._table("ratings", schemas.RATING_EXPORTS)

    @cached_property
    def batch_lines(self) -> DataFrame:
        return self._table("budget_batches", schemas.BATCH_LINES)

    @cached_property
    def search_hits(self) -> DataFrame:
        return self._table("search_hits", schemas.SEARCH_HITS)

    @cached_property
    def language_codes(self) -> DataFrame:
        return self._table("language_codes", schemas.LANGUAGE_CODES)

    def validate(self) -> None:
        """Raise MissingColumnError if a cleaning input is missing a column, which would otherwise read as null."""
        inputs_by_path = {
            self._path("movies_main"): self.movies,
            self._path("movie_extended"): self.details,
            self._path("ratings"): self.ratings.drop("exported_on"),
            self._path("budget_batches"): self.batch_lines,
            self._path("search_hits"): self.search_hits,
        }
        for path, stored_df in map_concurrently(
            self.spark, lambda path: self.spark.read.parquet(path), inputs_by_path
        ).items():
            files.require_columns(path, stored_df.columns, inputs_by_path[path].columns)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


class FileDelivery(Delivery):
    """A delivery in the supplier's raw CSV and JSON formats.

    ``folder`` contains ``movies_main.csv``, ``movie_extended.csv`` and ``ratings.json``, each a file or a folder
    of part files. The lookups are optional: the ``budget_batches`` folder and the Parquet tables of saved searches
    and languages. Disable ``multiline`` for JSON Lines and CSV without embedded line breaks. Jobs read each
    input several times, so it is parsed once and materialized to scratch storage.
    """

    def __init__(self, spark: SparkSession, folder: str, multiline: bool = True):
        super().__init__(spark, folder)
        self.multiline = multiline

    @cached_property
    def movies(self) -> DataFrame:
        return self._parsed(files.read_movies_csv, "movies_main.csv")

    @cached_property
    def details(self) -> DataFrame:
        return self._parsed(files.read_details_csv, "movie_extended.csv")

    @cached_property
    def ratings(self) -> DataFrame:
        return self._parsed(files.read_ratings_json, "ratings.json")

    @cached_property
    def batch_lines(self) -> DataFrame:
        return read_batch_lines(self.spark, f"{self.folder}/budget_batches")

    @cached_property
    def search_hits(self) -> DataFrame:
        if self._has_table("search_hits"):
            return super().search_hits
        log.warning(
            "%s has no saved title searches, so undated movies will be dropped",
            self.folder,
        )
        return create_empty_df(self.spark, schemas.SEARCH_HITS)

    @cached_property
    def language_codes(self) -> DataFrame:
        return (
            super().language_codes
            if self._has_table("language_codes")
            else load_iso_language_codes(self.spark)
        )

    def validate(self) -> None:
        """Check that the raw inputs have all required columns.

        JSON has no header, so a field counts as missing if it is null in every document of a non-empty input.
        """
        files.read_csv_header(
            self.spark, f"{self.folder}/movies_main.csv", schemas.MOVIE_FIELDS
        )
        files.read_csv_header(
            self.spark, f"{self.folder}/movie_extended.csv", schemas.DETAIL_FIELDS
        )
        ratings_df = self.ratings
        if not ratings_df.isEmpty():
            present_fields = [
                field
                for field in ratings_df.columns
                if not ratings_df.select(field).dropna().isEmpty()
            ]
            files.require_columns(
                f"{self.folder}/ratings.json", present_fields, ratings_df.columns
            )

    def _parsed(
        self, read_fn: Callable[[SparkSession, str, bool], DataFrame], file_name: str
    ) -> DataFrame:
        return materialize(
            read_fn(self.spark, f"{self.folder}/{file_name}", self.multiline)
        )

    def _has_table(self, name: str) -> bool:
        return Location(self.spark, self._path(name)).exists()
