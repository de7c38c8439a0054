"""Candidate span generation and feature extraction for PII detection.

The regexes use possessive quantifiers and match only from the start of a character run, which prevents catastrophic
backtracking and stack overflows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    length,
    lit,
    regexp_count,
    reverse,
    struct,
    transform,
    when,
)

from reelmart.llm.expressions import (
    count_characters,
    find_all,
    let,
    find_match_spans,
    total,
)

CONTEXT = 32

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_FOUR_GROUPS = (
    r"[0-9](?<![0-9.+-][0-9])[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)

# Preceding keywords that indicate each PII kind, and keywords that indicate a non-PII value in a similar format.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write to|contact|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|logged in|connected",
    "card": "card|visa|mastercard|amex|paid with|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
}
KINDS = list(CONTEXT_KEYWORDS)
_NON_PII_KEYWORDS = "order|invoice|tracking|serial|isbn|sku|part|version|release|build|ticket|total|timestamp|checksum"


def _count_digits(value: Column) -> Column:
    return count_characters(value, "[0-9]")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(reverse(find_all(value, "[0-9]")), luhn_term))
    return _count_digits(value).between(13, 19) & (checksum % 10 == 0)


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates by matching ``pattern`` in texts that pass the much cheaper ``trigger`` prefilter.

    Matches that satisfy ``certain`` are treated as PII regardless of the model score.
    """

    kind: str
    trigger: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


_TRIGGERS = {"at_sign": "@", "digit": "[0-9]", "bracket": r"[\[(]", "colon": ":"}

GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_digits(value).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        "bracket",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", "colon", r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+"
    ),
    # Catch card and phone numbers where the greedy patterns above also consume an adjacent number.
    CandidateGenerator("card", "digit", _FOUR_GROUPS),
    CandidateGenerator("card", "digit", rf"{_FOUR_GROUPS}(?! [0-9]{{4}}\b)"),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone", "digit", r"0(?<![0-9]0)[0-9]{1,4}+(?:[ /.-][0-9]{2,8}+){1,4}+"
    ),
    CandidateGenerator(
        "ssn", "digit", r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3}+)?",
    ),
    CandidateGenerator(
        "birth_date",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}+([./-])[0-9]{1,2}+\1[0-9]{2,4}+",
    ),
)

# Each feature extractor takes a candidate span struct: (kind, value, before, after, is_certain, is_cued).
FEATURES: dict[str, Callable[[Column], Column]] = {
    "kind": lambda span: array_position(lit(KINDS), span["kind"]),
    "is_certain": lambda span: span["is_certain"],
    "length": lambda span: length(span["value"]),
    "digits": lambda span: _count_digits(span["value"]),
    "letters": lambda span: count_characters(span["value"], "[A-Za-z]"),
    "groups": lambda span: regexp_count(span["value"], lit("[A-Za-z0-9]+")),
    "dial_marks": lambda span: count_characters(span["value"], "[+()]"),
    "passes_luhn": lambda span: _is_card(span["value"]),
    "is_glued": lambda span: span["before"].rlike(r"\w[./-]?\z")
    | span["after"].rlike(r"\A(?:\w|[./-][0-9])"),
    "is_among_numbers": lambda span: span["before"].rlike(r"[0-9)] \z")
    | span["after"].rlike(r"\A [0-9]"),
    "is_cued": lambda span: span["is_cued"],
    "is_cued_harmless": lambda span: _has_context_keyword(span, _NON_PII_KEYWORDS),
}


def find_candidates(text: Column) -> Column:
    """Return all candidate spans as (start, end, kind, is_certain, features) structs. Spans may overlap."""
    triggers = struct(
        *(text.rlike(pattern).alias(name) for name, pattern in _TRIGGERS.items())
    )
    candidates = let(
        triggers,
        lambda flags: concat(
            *(_apply_generator(text, flags, gen) for gen in GENERATORS)
        ),
    )

    def extract_features(span: Column) -> Column:
        features = struct(
            *(
                extractor(span).cast("double").alias(name)
                for name, extractor in FEATURES.items()
            )
        )
        return span.dropFields("value", "before", "after", "is_cued").withField(
            "features", features
        )

    return transform(candidates, extract_features)


def _apply_generator(
    text: Column, trigger_flags: Column, generator: CandidateGenerator
) -> Column:
    return transform(
        find_match_spans(
            when(trigger_flags[generator.trigger], text).otherwise(""),
            generator.pattern,
            CONTEXT,
        ),
        lambda span: span.withField("kind", lit(generator.kind))
        .withField("is_certain", generator.certain(span["value"]))
        .withField(
            "is_cued", _has_context_keyword(span, CONTEXT_KEYWORDS[generator.kind])
        ),
    )


def _has_context_keyword(span: Column, keywords: str) -> Column:
    return span["before"].rlike(rf"(?iU)\b(?:{keywords})\b")
