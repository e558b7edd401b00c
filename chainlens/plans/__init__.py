"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw ledger tables as ``<name>.parquet``. Jobs that
write (loads, sinks, streams) put their tables under the session's
``spark.checkpoint.dir`` and return a DataFrame over what they wrote.

Next to the jobs are expected-result statements in DuckDB SQL (``<job>.sql``) that
state what a job returns, used by the tests. A statement may begin with a
``-- uses: a, b`` line naming shared fragments (``a.sql``, ``b.sql``) placed
before the statement's own CTEs (every line before its first unindented
``SELECT``), and a ``-- then: c`` line naming fragments placed after them.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def oracle_sql(name: str) -> str:
    """Expected-result SQL for a job, over views named after the raw tables."""
    lines = _read(name).strip().splitlines()
    before: list[str] = []
    after: list[str] = []
    while lines and lines[0].startswith("-- "):
        head = lines.pop(0)
        for tag, target in (("-- uses:", before), ("-- then:", after)):
            if head.startswith(tag):
                target.extend(f.strip() for f in head[len(tag):].split(","))
    final = next(i for i, line in enumerate(lines) if line.startswith("SELECT"))
    parts = [_read("ledger_views").rstrip()]
    parts.extend(_read(f).rstrip() for f in before)
    if lines[:final]:
        parts.append("\n".join(lines[:final]).rstrip())
    parts.extend(_read(f).rstrip() for f in after)
    parts.append("views_end AS (SELECT 1)")
    parts.append("\n".join(lines[final:]))
    return "\n".join(parts) + "\n"


def has_oracle_sql(name: str) -> bool:
    return (_HERE / f"{name}.sql").exists()
