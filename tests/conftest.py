"""Shared fixtures: one local Spark session and helpers to build small tables.

The folder holding the sample tables (sf0.001, sf0.01, sf0.1 and odd) is
taken from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from pyspark.sql import SparkSession

from orderloom.session import SESSION_SETTINGS, ship_package

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderloom-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("orderloom-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small tables under a fresh folder, each with the schema of the sample table of that name."""
    root = str(tmp_path / "tables")

    def write(name: str, rows: list[dict]) -> str:
        schema = spark.read.parquet(os.path.join(SMALL, f"{name}.parquet")).schema
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        return root

    def empty(*names: str) -> None:
        for name in names:
            write(name, [])

    write.root = root
    write.empty = empty
    return write


def rows_of(df, *cols):
    """Collected rows as sorted tuples of the given columns (all columns when none)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
