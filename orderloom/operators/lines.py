"""Export lines: the rows of a marketplace export that the load jobs use.

A line is one (src_file, src_row); identical copies of a row count once.
Every text cell is cleaned, and lines whose cleaned order number is ''
(missing, blank or a totals footer) are dropped. ``as_of`` is the upload
time to the second: the batch stamp of everything the file produces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import as_of
from orderloom.functions.text import clean
from orderloom.platforms import PLATFORMS, PlatformSpec


class MissingHeaders(ValueError):
    """An export lacks columns its platform's jobs read."""


def required_columns(spec: PlatformSpec) -> list[str]:
    """Export columns the customer, order and delivery jobs read."""
    cols = [spec.order_no, spec.product_id, spec.option_name, spec.mobile, spec.customer_id, spec.customer_name,
            spec.customer_tel, spec.ordered_at, spec.paid_at, spec.quantity, spec.gift, spec.order_status,
            *spec.delivery.values(), *spec.parsed_cells, *spec.copied_cells]
    seen: list[str] = []
    for c in cols:
        if c and c not in seen:
            seen.append(c)
    return seen


def check_headers(raw: DataFrame, spec: PlatformSpec) -> None:
    missing = [c for c in required_columns(spec) if c not in raw.columns]
    if missing:
        raise MissingHeaders(f"{spec.table} lacks {missing}")


def export_lines(raw: DataFrame, spec: PlatformSpec, dedupe: bool = True) -> DataFrame:
    """Cleaned lines of one export with ``platform`` and ``as_of``.

    ``dedupe=False`` keeps identical copies, for callers whose aggregation
    is insensitive to them (saves the shuffle on (src_file, src_row)).
    An export's ``order_status`` is kept where there is one, though not all jobs read it.
    """
    check_headers(raw, spec)
    text = required_columns(spec)
    text += [c for c in ("order_status",) if c in raw.columns and c not in text]
    df = raw.select(
        "src_file", "src_row", "uploaded_at",
        *[clean(F.col(c)).alias(c) for c in text],
    ).where(F.col(spec.order_no) != F.lit(""))
    if dedupe:
        df = df.dropDuplicates(["src_file", "src_row"])
    return df.withColumn("platform", F.lit(spec.tag)).withColumn("as_of", as_of(F.col("uploaded_at")))


def field(spec_col: str | None) -> F.Column:
    """A cleaned export column, or '' where the platform has none."""
    return F.col(spec_col) if spec_col else F.lit("")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def platform_files(raw_by_spec: dict[str, DataFrame]) -> DataFrame:
    """One row per uploaded file over the given exports: src_file, platform, uploaded_at, as_of."""
    frames = []
    for spec in PLATFORMS:
        if spec.name not in raw_by_spec:
            continue
        raw = raw_by_spec[spec.name]
        frames.append(
            raw.groupBy("src_file").agg(F.min("uploaded_at").alias("uploaded_at"))
            .withColumn("platform", F.lit(spec.tag))
        )
    files = union_all(frames)
    return files.withColumn("as_of", as_of(F.col("uploaded_at")))
