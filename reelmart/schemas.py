"""Schemas for the raw delivery inputs, and schemas and keys for the eleven star schema tables."""

from dataclasses import dataclass, field

MONEY = "decimal(18,2)"

MOVIE_FIELDS = ("id", "title", "release_date", "budget", "revenue")
DETAIL_FIELDS = (
    "id",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
AMOUNTS = ("budget", "revenue")

RAW_MOVIES = "line_no bigint, id string, title string, release_date string, budget string, revenue string"
RAW_DETAILS = (
    "id string, genres string, production_companies string, production_countries string, "
    "spoken_languages string"
)
RATING_DOCUMENTS = (
    "movie_id bigint, ratings_summary struct<avg_rating: double, total_ratings: bigint, std_dev: double>, "
    "last_rated bigint"
)
RATING_EXPORTS = f"{RATING_DOCUMENTS}, exported_on date"
BATCH_LINES = "batch_no bigint, line_no bigint, line_text string"
SEARCH_HITS = "log_no bigint, title string, hit_rank int, release_date string, budget double, revenue double"
LANGUAGE_CODES = "iso_639_1 string, english_name string"

# Maximum lengths, in code points, of the string columns in the relational copy of the warehouse.
NAME_WIDTH = 255
CODE_WIDTH = 3


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a star schema table.

    ``parents`` maps each foreign key column to the table it references. Deduplication keeps the row with the
    highest ``precedence`` values for each key, using the remaining columns as tiebreakers.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    parents: dict[str, "Table"] = field(default_factory=dict)
    precedence: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def values(self) -> tuple[str, ...]:
        """The columns that are not part of the primary key."""
        return tuple(column for column in self.columns if column not in self.key)

    @property
    def depth(self) -> int:
        """Length of the longest foreign key chain from this table. Tables with a lower depth load first."""
        return max((parent.depth + 1 for parent in self.parents.values()), default=0)


DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "week_of_year": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_id",),
)
DIM_GENRE = Table(
    "dim_genre", {"genre_id": "bigint", "genre_name": "string"}, key=("genre_id",)
)
DIM_COMPANY = Table(
    "dim_production_company",
    {"company_id": "bigint", "company_name": "string"},
    key=("company_id",),
)
DIM_COUNTRY = Table(
    "dim_production_countries",
    {"iso_3166_1": "string", "name": "string"},
    key=("iso_3166_1",),
)
DIM_LANGUAGE = Table(
    "dim_spoken_language", {"iso_639_1": "string", "name": "string"}, key=("iso_639_1",)
)
FACT_MOVIES = Table(
    "fact_movies",
    {
        "id": "bigint",
        "title": "string",
        "date_id": "int",
        "budget": MONEY,
        "revenue": MONEY,
    },
    key=("id",),
    parents={"date_id": DIM_DATE},
)
DIM_RATINGS = Table(
    "dim_ratings",
    {
        "id": "bigint",
        "avg_rating": "double",
        "total_ratings": "bigint",
        "std_dev": "double",
        "last_rated": "bigint",
    },
    key=("id",),
    parents={"id": FACT_MOVIES},
    precedence=("last_rated", "total_ratings", "avg_rating", "std_dev"),
)


@dataclass(frozen=True, eq=False)
class Facet:
    """A multivalued movie attribute: its source column in the details input, dimension table and bridge table."""

    kind: str
    source: str
    dimension: Table
    bridge: Table

    @property
    def key(self) -> str:
        return self.dimension.key[0]

    @property
    def label(self) -> str:
        """The dimension's name column."""
        return self.dimension.values[0]


def _make_facet(
    kind: str, source_column: str, dimension: Table, bridge_name: str
) -> Facet:
    (key,) = dimension.key
    bridge = Table(
        bridge_name,
        {"movie_id": "bigint", key: dimension.columns[key]},
        key=("movie_id", key),
        parents={"movie_id": FACT_MOVIES, key: dimension},
    )
    return Facet(kind, source_column, dimension, bridge)


GENRES = _make_facet("genre", "genres", DIM_GENRE, "br_movie_genres")
COMPANIES = _make_facet(
    "company", "production_companies", DIM_COMPANY, "br_movie_companies"
)
COUNTRIES = _make_facet(
    "country", "production_countries", DIM_COUNTRY, "br_movie_countries"
)
LANGUAGES = _make_facet(
    "language", "spoken_languages", DIM_LANGUAGE, "br_movie_languages"
)

# Named facets arrive as comma-separated lists and get surrogate keys; coded facets have natural keys.
NAMED_FACETS = (GENRES, COMPANIES)
CODED_FACETS = (COUNTRIES, LANGUAGES)
FACETS = NAMED_FACETS + CODED_FACETS

STAR_TABLES = (
    DIM_DATE,
    *(facet.dimension for facet in FACETS),
    FACT_MOVIES,
    DIM_RATINGS,
    *(facet.bridge for facet in FACETS),
)
