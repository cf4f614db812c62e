"""Reference DuckDB SQL statements that the tests use to verify the Spark query results."""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        item.name.removesuffix(".sql")
        for item in _SQL_FOLDER.iterdir()
        if item.is_file()
    )


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` and expand its fragments. The statement expects views named after the tables."""
    return expand_fragments((_SQL_FOLDER / f"{name}.sql").read_text("utf-8"))


def expand_fragments(sql: str) -> str:
    """Replace each ``@name`` with the fragment ``sql/shared/<name>.sql``."""
    return re.sub(
        r"@(\w+)", lambda match: load_statement(f"shared/{match[1]}").rstrip(), sql
    )
