"""Shared fixtures: one local Spark session, the table folders, and DuckDB over them.

Table folders come from ``TEST_DATA_DIR``, which holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from churnlens.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(name: str) -> str:
    return str(data_root() / name)


@pytest.fixture(scope="session")
def scratch():
    return Path(tempfile.mkdtemp(prefix="churnlens-test-"))


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        app_name="churnlens-tests", master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.driver.memory": "8g",
        })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def duck_for(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con
