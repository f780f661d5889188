"""Small SQL text helpers for the reference queries run on DuckDB."""


def nan_sql(x: str) -> str:
    """True when ``x`` is NaN.  Tested on the text form: some DuckDB builds
    compare NaN read from Parquet as an ordinary number."""
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


def nan_to_null_sql(x: str) -> str:
    return f"(CASE WHEN {nan_sql(x)} THEN NULL ELSE {x} END)"
