"""Reading the landing, sheet and catalogue tables.

A table is a Parquet dataset ``{root}/{name}.parquet``. Reads stay lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import clean
from orderloom.session import scratch_root

# Stored spreadsheet tabs (every cell text, blank as '').
SHEETS = ("customer_sheet", "order_sheet", "delivery_sheet")
# Catalogue tabs.
CATALOGUE = ("product_options", "option_skus", "skus")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one named table."""
    return spark.read.parquet(table_path(root, name))


def written(name: str, rows: DataFrame) -> DataFrame:
    """Write rows to a fresh shared folder and return what it holds, for steps that several others read."""
    path = scratch_root(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def source_rows(spark: SparkSession, root: str, name: str) -> int:
    """Row count of a stored table, answered from Parquet footers (no data scan)."""
    return read_table(spark, root, name).count()


def cleaned(df: DataFrame, keep: tuple[str, ...] = ("sheet_row",)) -> DataFrame:
    """Every text column cleaned; the columns in ``keep`` pass through unchanged."""
    cols = []
    for field in df.schema.fields:
        if field.name in keep or field.dataType.typeName() != "string":
            cols.append(F.col(field.name))
        else:
            cols.append(clean(F.col(field.name)).alias(field.name))
    return df.select(*cols)
