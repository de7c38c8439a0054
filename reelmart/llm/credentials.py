"""Secret scanning that separates leaks from public examples by ownership, using only native Spark expressions.

A key from a tutorial appears in the repositories of thousands of owners, while a leaked key appears only in its
owner's repositories and perhaps a fork. Candidates are therefore hashed and counted across the corpus by distinct
repository and owner. Only hashes are shuffled and returned, never the plaintext values.
"""

from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    concat,
    exists,
    expr,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.expressions import let, find_match_spans, or_empty
from reelmart.operators.skew import salted_join
from reelmart.storage.scratch import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456|abcdef"
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
# A long mixed-case alphanumeric string. Only ownership counts can distinguish such a key from a public ID.
_GENERIC_TOKEN = r"(?<!\w)(?=\p{Alnum}{32})(?=\p{Alnum}*?[0-9])(?=\p{Alnum}*?[a-z])(?=\p{Alnum}*?[A-Z])(?!AIza)\p{Alnum}++"


@dataclass(frozen=True)
class Detector:
    """A rule matching the regex ``lead`` followed by ``secret``, with ``hints`` as a cheap substring prefilter."""

    kind: str
    hints: tuple[str, ...]
    secret: str
    lead: str = ""
    min_length: int = 1


BASIC_DETECTORS = (
    Detector("assign", ("=", ":"), f"{_VALUE}+", lead=_ASSIGNMENT, min_length=6),
    Detector("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=20),
    Detector("hex", ("",), "[0-9a-f]{24,}"),
)
# Published provider token formats, plus generic contexts in which credentials appear.
DETECTORS = (
    *BASIC_DETECTORS,
    Detector(
        "github", ("_",), "gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"
    ),
    Detector("slack", ("xox",), "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("stripe", ("k_live_",), "[sr]k_live_[A-Za-z0-9]{16,}"),
    Detector("google", ("AIza",), "AIza[A-Za-z0-9_-]{35}"),
    Detector("jwt", (".eyJ",), r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", ("Bearer ",), f"{_VALUE}{{20,}}", lead="Bearer ++"),
    Detector(
        "url_password",
        ("://",),
        r"[^\s:/@]++(?=@)",
        lead=r"://[^\s:/@]++:",
        min_length=6,
    ),
    Detector(
        "private_key",
        ("PRIVATE KEY",),
        r"[A-Za-z0-9+/=\s]{64,}",
        lead="-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Detector("opaque", tuple(digits), _GENERIC_TOKEN),
)


@dataclass(frozen=True)
class OwnershipPolicy:
    """Thresholds for classifying candidate secrets.

    A value is a public example if it has at least ``example_owners`` owners, or if it has multiple owners and
    appears in at least ``example_repositories`` repositories.
    """

    example_owners: int = 3
    example_repositories: int = 20
    # Total Shannon entropy in bits. Values below this are too predictable to be real credentials.
    min_entropy: float = 20.0


def scan(
    documents: DataFrame,
    repository: str,
    owner: str,
    policy: OwnershipPolicy = OwnershipPolicy(),
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """Return one row per candidate secret, with its location, hash, ownership counts and verdict.

    The columns are doc_id, text_hash, kind, start, end, secret_start, secret_hash, n_repositories, n_owners and
    verdict. ``text_hash`` is the ``xxhash64`` of the text and distinguishes documents with duplicate or null IDs.

    ``repository`` and ``owner`` are column names; null counts as a distinct value in each. ``start`` and ``end`` are
    the code point offsets of the match, and the secret itself spans ``secret_start`` to ``end``. The verdict is
    EXAMPLE for a widely copied value, otherwise PLACEHOLDER for a dummy or low-entropy value, otherwise LIVE. Null
    text yields no candidates. Duplicate rows are reported once and do not inflate counts. Other columns are ignored.
    """
    text = or_empty("text")
    candidate_array = concat(
        *(_find_candidates(text, detector, policy) for detector in detectors)
    )
    ownership_cols = col(repository).alias("repository"), col(owner).alias("owner")
    # Hash in a separate select: alongside ``inline``, Spark would rehash the text for every candidate.
    hashed = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), *ownership_cols, "text"
    )
    candidates = materialize(
        hashed.select("*", inline(candidate_array)).drop("text").distinct()
    )
    # Aggregate in three stages to spread a hot key (e.g. one in a third of all repositories) across all tasks.
    ownership_counts = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    is_example = expr(
        f"n_owners >= {policy.example_owners} OR n_owners > 1 AND n_repositories >= {policy.example_repositories}"
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_real"), LIVE).otherwise(PLACEHOLDER)
    )
    classified = salted_join(candidates, ownership_counts, "secret_hash").withColumn(
        "verdict", verdict
    )
    return classified.select(
        "doc_id",
        "text_hash",
        "kind",
        "start",
        "end",
        "secret_start",
        *ownership_counts.columns,
        "verdict",
    )


def _find_candidates(
    text: Column, detector: Detector, policy: OwnershipPolicy
) -> Column:
    def build_candidate(match: Column, secret: Column) -> Column:
        candidate = struct(
            lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            (match["end"] - length(secret)).alias("secret_start"),
            sha2(secret, 256).alias("secret_hash"),
            (
                ~secret.rlike(_PLACEHOLDER) & (_entropy(secret) >= policy.min_entropy)
            ).alias("looks_real"),
        )
        return when(length(secret) >= detector.min_length, candidate)

    def parse_match(match: Column) -> Column:
        secret = regexp_extract(match["value"], rf"(?s)\A{detector.lead}(.+)", 1)
        return let(secret, lambda value: build_candidate(match, value))

    has_hint = exists(lit(list(detector.hints)), lambda hint: text.contains(hint))
    matches = find_match_spans(
        when(has_hint, text).otherwise(""), f"{detector.lead}(?:{detector.secret})"
    )
    return array_compact(transform(matches, parse_match))


def _entropy(value: Column) -> Column:
    def add_char_entropy(acc: Column, char: Column) -> Column:
        count = length(value) - length(replace(value, char))
        return acc + count * log2(length(value) / count)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_char_entropy)
