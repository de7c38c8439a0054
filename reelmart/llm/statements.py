"""What some of the queries return, stated in plain DuckDB SQL. The tests compare the two."""

from pathlib import Path


def statement(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
