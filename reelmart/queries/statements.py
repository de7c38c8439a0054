"""What each exact query returns, stated in plain DuckDB SQL. The tests compare the two.

``<query>.sql`` lies beside the code of the query of that name, and ``shared`` holds steps that several need. A
file names the files that it builds on in a line ``-- uses: a, b``, and reads dirty values with the shorthands
below, written as in ``$date(column)``.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).parent

_PARSER_TEMPLATES = {
    "id": "CASE WHEN regexp_full_match(@, '[0-9]+') THEN try_cast(@ AS BIGINT) END",
    # Parquet statistics leave NaN out, and DuckDB concludes from them that isnan is always false.
    "number": "if(@::VARCHAR LIKE '%nan', NULL, @)",
    "money": (
        "CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
        "THEN try_cast(trim(@, ' ') AS DECIMAL(18, 2)) END"
    ),
    "date": (
        "CASE WHEN regexp_full_match(@, '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}') THEN try_strptime(@, '%m/%d/%Y') "
        "WHEN regexp_full_match(@, '[0-9]{1,2}-[0-9]{1,2}-[1-9][0-9]{3}') THEN try_strptime(@, '%d-%m-%Y') "
        "WHEN regexp_full_match(@, '[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(@, '%Y-%m-%d') "
        "END::DATE"
    ),
    # Checks the shape that is left once strings are emptied and white space is removed.
    "is_pair_list": r"""regexp_full_match(
        regexp_replace(regexp_replace(@, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"$$, '""', 'g'), '[\s\v]', '', 'g'),
        '\[(\{("":(""|None),)*("":(""|None))?\},)*(\{("":(""|None),)*("":(""|None))?\})?\]')""",
}


class SqlStatements:
    """The SQL files of this package, and of any ``more`` folders, by name."""

    def __init__(self, *more: Path):
        paths = (path for folder in (SQL_DIR, *more) for path in folder.glob("*/*.sql"))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def complete(self, name: str) -> str:
        """One self-contained statement, with everything that ``name`` builds on as common table expressions."""
        needs, unvisited = {}, [name]
        while unvisited:
            step = unvisited.pop()
            needs[step] = re.findall(
                r"\w+", " ".join(re.findall(r"^-- uses: (.*)", self._texts[step], re.M))
            )
            unvisited += (used for used in needs[step] if used not in needs)
        steps = ",\n".join(
            f"{step} AS (\n{self._texts[step]})"
            for step in TopologicalSorter(needs).static_order()
        )
        statement = f"WITH {steps}\nSELECT * FROM {name}"
        return re.sub(
            r"\$(\w+)\(([\w.]+)\)",
            lambda call: _PARSER_TEMPLATES[call[1]].replace("@", call[2]),
            statement,
        )
