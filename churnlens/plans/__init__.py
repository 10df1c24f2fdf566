"""Jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame; jobs that maintain a table also
write it under the session's output folder (see ``churnlens.session.output_root``).

Reference SQL for DuckDB, where a job's result can be stated in SQL, lives beside the
jobs as ``<job>.sql``; :func:`reference_sql` returns it ready to run over views named
after the tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED = ["parsed_events"]


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of job ``name``.

    Shared subqueries (such as ``parsed_events``) that the text names are prefixed as
    common table expressions.
    """
    body = (_SQL_DIR / f"{name}.sql").read_text()
    ctes = [f"{s} AS (\n{(_SQL_DIR / f'{s}.sql').read_text().strip()}\n)"
            for s in _SHARED if s != name and s in body]
    if ctes and body.startswith("WITH "):
        ctes.append(body.removeprefix("WITH "))
        return "WITH " + ",\n".join(ctes)
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem not in _SHARED)
