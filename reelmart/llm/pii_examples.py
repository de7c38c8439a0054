"""Synthetic training data for the PII model, for teams without labeled data of their own.

Values are generated from templates in which ``#`` is a digit and ``?`` is a letter. Each template is combined with
prefixes that indicate PII, prefixes that indicate a non-PII value, and neutral prefixes.
"""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Formats labeled as PII unless the prefix indicates otherwise.
_DISTINCTIVE_TEMPLATES = {
    "email": [
        "?????.???@??????.com",
        "???? [at] ????? [dot] org",
        "??????##(at)????.net",
    ],
    "ip": ["1##.##.1##.#", "2001:db8:#a#:f##::#c", "fe80::#b##:a#ff:fe##:#d#"],
    "card": ["4###############", "5### #### #### ####", "####-####-####-####"],
    "phone": [
        "+1 (###) ###-####",
        "+## ### ### ####",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
    ],
    "ssn": ["1##-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "FR#########################",
        "GB##ABCD##############",
    ],
}
# Formats labeled as PII only when the prefix indicates it.
_AMBIGUOUS_TEMPLATES = {
    "card": ["3### ###### #####"],
    "phone": ["##########", "0## #######"],
    "ssn": ["#########"],
    "birth_date": ["19##-0#-1#", "1#/0#/19##", "#.#.19##"],
}
# Negative examples: times, amounts, versions and codes.
_NON_PII_TEMPLATES = [
    "1#:##:##",
    "#:##:##",
    "9##.#.###.#",
    "##.#.#####.####",
    "1############",
    "#.################",
    "0# ##",
    "0#.##",
    "##########################",
    "978-#-###-#####-#",
    "?###########?",
    "??-#########-?",
    "1## ### ### ### ###",
    "0#/1#/20##",
    "FE##B#B##BC#E###AD##",
    "#AB##CD##EF####AB##C#D###E##",
]

_PII_PREFIXES = {
    "email": ["Write to ", "Email: "],
    "ip": ["The client logged in from ", "IP address "],
    "card": ["Paid with Visa ", "My card number is "],
    "phone": ["Call me on ", "Tel. "],
    "ssn": ["SSN: ", "Social security number "],
    "iban": ["Please transfer it to ", "IBAN "],
    "birth_date": ["She was born on ", "Date of birth: "],
}
_NON_PII_PREFIXES = ["Your order number is ", "Serial no. "]
_NEUTRAL_PREFIXES = ["", "and then there was ", "as of 2019 "]
_SUFFIXES = ["", ". That is all.", " and so on", " 12 times"]


def generate_synthetic_examples(spark: SparkSession, variations: int = 6) -> DataFrame:
    """Generate (text, spans) rows, with ``variations`` values for each combination of template and context."""
    templates = from_json(
        lit(json.dumps(list(_iter_example_templates()))),
        "array<struct<before:string, shape:string, after:string, kind:string>>",
    )
    hash_sql = "xxhash64(id, before, shape, after, place)"
    value_sql = (
        "array_join(transform(split(shape, ''), (mark, place) -> CASE mark "
        f"WHEN '#' THEN string(pmod({hash_sql}, 10)) WHEN '?' THEN char(97 + pmod({hash_sql}, 26)) ELSE mark END), '')"
    )
    span_sql = "named_struct('start', length(before), 'end', length(before || shape), 'kind', kind)"
    return (
        spark.range(variations, numPartitions=1)
        .select("id", inline(templates))
        .selectExpr(
            f"before || {value_sql} || after AS text",
            f"if(kind IS NULL, array(), array({span_sql})) AS spans",
        )
    )


def _iter_example_templates() -> Iterator[dict]:
    cases = [
        (prefix, template, None)
        for template in _NON_PII_TEMPLATES
        for prefix in (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES)
    ]
    for kind, pii_prefixes in _PII_PREFIXES.items():
        distinctive, ambiguous = _DISTINCTIVE_TEMPLATES.get(
            kind, []
        ), _AMBIGUOUS_TEMPLATES.get(kind, [])
        for template in (*distinctive, *ambiguous):
            cases += [(prefix, template, kind) for prefix in pii_prefixes]
            cases += [
                (prefix, template, kind if template in distinctive else None)
                for prefix in _NEUTRAL_PREFIXES
            ]
            cases += [
                (prefix, template, kind if kind == "email" else None)
                for prefix in _NON_PII_PREFIXES
            ]
    for prefix, template, kind in cases:
        yield from (
            {"before": prefix, "shape": template, "after": suffix, "kind": kind}
            for suffix in _SUFFIXES
        )
