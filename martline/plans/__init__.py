"""Jobs: operators wired between sources and sinks.

``warehouse`` holds the layered shop-warehouse loads; ``payments`` the fraud
job, CSV exchange, topic publishing and consuming; ``sensors`` the
temperature reports; ``quality`` the table contracts; ``records`` the
flattening of nested records to CSV; ``synthesis`` the load-test generators. Each job with the signature ``(spark, source_dir)``
reads the input tables ``<source_dir>/<name>.parquet``, writes below the
session's shared checkpoint folder and returns what it wrote, read back.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the rows a job computes, from ``sql/<name>.sql``.

    The SQL runs over the input tables registered as views under their names
    and serves as an independent check of the Spark jobs.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reference SQL files, without the ``.sql`` suffix."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
