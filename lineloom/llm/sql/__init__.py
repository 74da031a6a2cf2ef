"""DuckDB reference queries for validating the corpus plans, or their non-approximate parts."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the SQL in ``NAME.sql``, which expects views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
