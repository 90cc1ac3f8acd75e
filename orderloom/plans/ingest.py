"""Loading export files into the customers, orders, deliveries and manifest tables.

Tables are Parquet datasets partitioned by ``batch`` (the export file a row
came from; stored sheet rows use ``customer_sheet``). Writes overwrite only
the partitions they carry, so re-running a file replaces its batch instead
of adding it twice. A batch that was loaded again and has no rows any more is
emptied, so a table holds exactly what the last load of each file gave.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.text import clean
from orderloom.operators import customers as cu
from orderloom.operators import manifest as mf
from orderloom.operators import orders as od
from orderloom.operators.catalogue import Tables
from orderloom.operators.deliveries import DELIVERY_COLUMNS, platform_deliveries
from orderloom.operators.lines import MissingHeaders, check_headers, platform_files, union_all
from orderloom.platforms import BY_TAG, PLATFORMS, PlatformSpec
from orderloom.plans.exports import raw_exports
from orderloom.sources import workbooks as wbk
from orderloom.sources.tables import written

log = logging.getLogger(__name__)

STORED_BATCH = "customer_sheet"
CUSTOMER_TABLE = ("customer_key string, customer_id string, customer_name string, customer_mobile string, "
                  "customer_tel string, platform string, recorded_at timestamp_ntz, origin string, batch string")
REPORT_COLUMNS = ["src_file", "platform", "uploaded_at", "new_customers", "order_rows", "delivery_rows",
                  "manifest_rows"]


def partition_name(batch: str) -> str:
    """The folder in which Spark keeps a batch."""
    return "batch=" + re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", batch)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table of batches; without rows before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batches(df: DataFrame, path: str, gather: bool = True, loaded: Callable[[str], bool] | None = None) -> DataFrame:
    """Replace the batches present in ``df``, leave other batches as they are, and return the table.

    ``loaded`` tells by its folder name whether a batch belongs to this load. One
    that does and has no rows in ``df`` is emptied; as a rule, few or none are.
    Rows are gathered by batch first, so a batch is a few files however many
    tasks made it; rows read from a table of the same batches need no
    gathering. The table is read with the columns of ``df``, so it can be
    empty.
    """
    spark = df.sparkSession
    before = set(read_batches(spark, path, df.schema).inputFiles()) if loaded else set()
    rows = df.hint("rebalance", "batch") if gather else df
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
    if before:
        untouched = before.intersection(read_batches(spark, path, df.schema).inputFiles())
        for folder in sorted({unquote(file).rpartition("/")[0] for file in untouched}):
            if loaded(folder.rpartition("/")[2]):
                spark.createDataFrame([], df.drop("batch").schema).write.mode("overwrite").parquet(folder)
    return read_batches(spark, path, df.schema)


def write_batch(df: DataFrame, path: str, batch: str) -> DataFrame:
    """Replace one batch of a table and return its rows; an empty ``df`` leaves the batch empty."""
    one = f"{path}/{partition_name(batch)}"
    df.hint("rebalance").write.mode("overwrite").parquet(one)
    return df.sparkSession.read.schema(df.schema).parquet(one)


def line_customers(lines: DataFrame) -> DataFrame:
    """Candidate customer records of whole lines."""
    return lines.select("platform", "uploaded_at", "src_file", "src_row", F.col("recorded_at").alias("as_of"), "customer.*")


def line_deliveries(lines: DataFrame) -> DataFrame:
    """Delivery rows of whole lines."""
    return lines.select("src_file", "src_row", "delivery.*").select(*DELIVERY_COLUMNS)


def file_manifests(t: Tables, lines: DataFrame, details: DataFrame) -> DataFrame:
    """The packing list of each export file, from that file's own whole lines.

    Lines meet by file and address once; every grouping up to the address's
    stock items then finds its rows together. So customers are looked up before.
    """
    delivery = {c: F.col(f"delivery.{c}") for c in mf.DELIVERY_SIDE}
    delivery["dispatch_date"] = F.date_format("delivery.dispatch_date", "yyyy-MM-dd")
    rows = lines.select("src_file", F.col("src_row").alias("delivery_row"), "quantity",
                        *[delivery.get(c, F.col(c)).alias(c) for c in mf.BASE_KEYS])
    rows = mf.with_customers(rows, details).repartition("src_file", "address")
    base = mf.base_groups(rows, ("src_file",), ("customer_name", "customer_mobile", "platform"))
    exploded = mf.explode_skus(base, t.option_links)
    return mf.manifest(mf.consolidate(exploded, ("src_file",)), ("src_file",))


def export_batch_manifest(t: Tables) -> DataFrame:
    raw = raw_exports(t)
    added = cu.new_customers(cu.all_customer_lines(raw), t.stored_mobiles)
    details = cu.registry_details(t.raw("customer_sheet"), added)
    rows = file_manifests(t, od.platform_orders(t, raw, whole=True), details)
    return rows.select("src_file", *mf.MANIFEST_COLUMNS, "position")


def customer_table(t: Tables, out_root: str) -> DataFrame:
    """The customers that loads have added so far; empty before the first one."""
    table = read_batches(t.spark, f"{out_root}/customers", CUSTOMER_TABLE)
    return table.where(F.col("origin") == F.lit("export"))


def known_mobiles(t: Tables, out_root: str, files: list[str]) -> DataFrame:
    """(platform, mobile) of stored customers and of those that files other than ``files`` added."""
    others = customer_table(t, out_root).where(~F.col("batch").isin(files))
    return t.stored_mobiles.unionByName(others.select("platform", F.col("customer_mobile").alias("mobile")))


def load_customer_sheet(t: Tables, out_root: str) -> None:
    """Put the stored customers in the customers table, as a batch of their own."""
    stored = cu.stored_customers(t.raw("customer_sheet")).select(
        *cu.CUSTOMER_COLUMNS, F.lit("stored").alias("origin"), F.lit(STORED_BATCH).alias("batch"))
    write_batches(stored, f"{out_root}/customers", loaded=partition_name(STORED_BATCH).__eq__)


def load_customers(candidates: DataFrame, known: DataFrame, out_root: str,
                   loaded: Callable[[str], bool] | None = None, kept: DataFrame | None = None) -> None:
    """Add the customers that are not known yet to the customers table, each under the file it came with.

    ``kept`` are customers that the same files have added before and that stay.
    """
    added = cu.new_customers(candidates, known).select(
        *cu.CUSTOMER_COLUMNS, F.lit("export").alias("origin"), F.col("src_file").alias("batch"))
    added = added.unionByName(kept) if kept else added
    write_batches(added, f"{out_root}/customers", loaded=loaded)


def backfill_exports(t: Tables, out_root: str) -> DataFrame:
    """Load every export file in upload order; one report row per file."""
    load_customer_sheet(t, out_root)
    return load_exports(t, raw_exports(t), out_root)


def load_exports(t: Tables, raw: dict[str, DataFrame], out_root: str, files: list[str] | None = None,
                 customers_stay: bool = False) -> DataFrame:
    """Load the files of the given export tables into customers, orders, deliveries and packing lists.

    Processing files one after another equals the set form used here: the
    first line of each customer over all files decides which file adds it,
    and every other table is per line. Lines are cleaned and looked up once,
    written to a table of their own, and all others are made from it; the
    report counts the written partitions. ``files`` names the files in ``raw``
    when ``out_root`` holds others too: then only theirs are read, and the
    customers that others added are known. Without it the tables hold these
    files alone afterwards. With ``customers_stay``, so do the customers that an
    earlier version of a file has added, whether its new version names them or not.
    """
    here = F.lit(True) if files is None else F.col("batch").isin(files)
    stored, own = partition_name(STORED_BATCH), set(map(partition_name, files or ()))

    def loaded(folder: str) -> bool:
        return folder != stored if files is None else folder in own

    specs = tuple(s for s in PLATFORMS if s.name in raw)
    batch = F.col("src_file").alias("batch")
    lines = od.platform_orders(t, raw, specs, whole=True).select("*", batch)
    lines = write_batches(lines, f"{out_root}/lines", loaded=loaded).where(here)
    kept = written("kept-customers", customer_table(t, out_root).where(here)) if customers_stay else None
    known = t.stored_mobiles if files is None else known_mobiles(t, out_root, [] if customers_stay else files)
    if kept:  # known as they were before this load replaces their batches
        known = written("known-customers", known)
    load_customers(line_customers(lines), known, out_root, loaded, kept)
    orders = write_batches(lines.select(*od.ORDER_COLUMNS, "batch"), f"{out_root}/orders", gather=False, loaded=loaded)
    deliveries = write_batches(line_deliveries(lines).select("*", batch), f"{out_root}/deliveries", gather=False, loaded=loaded)
    customers = customer_table(t, out_root)
    manifests = file_manifests(t, lines, cu.registry_details(t.raw("customer_sheet"), customers))
    # Positions leave each file's rows together.
    manifests = write_batches(manifests.select("*", batch), f"{out_root}/manifest", gather=False, loaded=loaded)

    report = platform_files(raw).select("src_file", "platform", "uploaded_at")
    for table, name in ((customers, "new_customers"), (orders, "order_rows"), (deliveries, "delivery_rows"),
                        (manifests, "manifest_rows")):
        counts = table.where(here).groupBy(F.col("batch").alias("src_file")).agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "src_file", "left")
    return report.select("src_file", "platform", "uploaded_at",
                         *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in REPORT_COLUMNS[3:]])


def read_workbooks(t: Tables, table: str, out_root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What each workbook of a listing is good for, and the rows of the usable ones as export tables.

    Workbooks that cannot be opened, belong to no known marketplace or lack a
    header are refused with that reason and give no rows. The cells are written
    once and read back, so no workbook is opened twice.
    """
    spark = t.spark
    listing = t.raw(table)
    wbk.scan_with_errors(listing, t.rows(table)).write.mode("overwrite").parquet(f"{out_root}/cells")
    cells = spark.read.schema(wbk.SCAN_SCHEMA).parquet(f"{out_root}/cells")
    path = F.col("src_file")
    broken = cells.where(F.col("error").isNotNull()).select("src_file", F.lit(True).alias("broken"))
    headers = cells.where(F.col("src_row") == wbk.header_row(path)).select("src_file", F.col("cells").alias("header"))
    platform = wbk.platform_tag(path)
    status = (F.when(F.col("broken"), "unreadable").when(platform.isNull(), "unknown_platform")
              .when(F.size("lacking") > 0, "missing_header").otherwise("loaded"))
    files = (listing.select(F.col("path").alias("src_file"), F.col("modified_at").alias("uploaded_at"))
             .join(broken, "src_file", "left").join(headers, "src_file", "left")
             .withColumn("lacking", wbk.missing_headers(path, F.col("header")))
             .select("src_file", platform.alias("platform"), "uploaded_at", status.alias("status"),
                     F.when(F.col("broken"), F.array().cast("array<string>")).otherwise(F.col("lacking")).alias("missing")))

    promoted = wbk.promote_header(cells.where(F.col("error").isNull()))
    raw = {}
    for spec in PLATFORMS:
        rows = wbk.workbook_exports(promoted, listing, spec, full_path=True)
        rows.write.mode("overwrite").parquet(f"{out_root}/exports/{spec.name}")
        raw[spec.name] = spark.read.schema(rows.schema).parquet(f"{out_root}/exports/{spec.name}")
    return files, raw


def ingest_workbooks(t: Tables, out_root: str) -> DataFrame:
    """Load every uploaded workbook that can be used; one report row per workbook.

    A refused workbook loads nothing; what an earlier version of it had loaded
    is gone, as the report says.
    """
    files, raw = read_workbooks(t, "export_workbooks", out_root)
    counts = REPORT_COLUMNS[3:]
    load_customer_sheet(t, out_root)
    loaded = load_exports(t, raw, out_root).select("src_file", *counts)
    return files.join(loaded, "src_file", "left").select(
        *files.columns, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])


def order_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per file in ``after``, the orders that it adds, withdraws or changes against the same file in ``before``.

    Lines are compared by all their cleaned cells, wherever they stand; a line
    that is there twice differs from one that is there once.
    """
    def lines(raw: DataFrame, spec: PlatformSpec, step: int) -> DataFrame:
        cells = raw.select("src_file", *[clean(c).alias(c) for c in spec.columns]).where(F.col(spec.order_no) != "")
        return cells.select("src_file", F.concat(F.col(spec.order_no), F.lit(f"_{spec.tag}")).alias("order_key"),
                            F.to_json(F.struct(*spec.columns)).alias("line"), F.lit(step).alias("step"))

    both = union_all([lines(raw[s.name], s, step) for raw, step in ((before, -1), (after, 1)) for s in PLATFORMS])
    orders = both.groupBy("src_file", "order_key", "line").agg(
        F.sum("step").alias("more"), F.min("step").alias("least"), F.max("step").alias("most")).groupBy(
        "src_file", "order_key").agg(F.min("least").alias("least"), F.max("most").alias("most"),
                                     F.bool_or(F.col("more") != 0).alias("differs"))
    kinds = {"added_orders": "least = 1", "removed_orders": "most = -1", "changed_orders": "least = -1 and most = 1 and differs"}
    return orders.groupBy("src_file").agg(*[
        F.array_sort(F.collect_list(F.when(F.expr(rule), F.col("order_key")))).alias(kind) for kind, rule in kinds.items()])


def apply_resent_workbooks(t: Tables, before: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Replace what earlier versions of resent workbooks have loaded; one row per workbook with the orders that differ.

    ``before`` holds the rows of the earlier versions. A workbook that is refused
    changes nothing: its last good load stays. Customers stay in any case.
    """
    files, after = read_workbooks(t, "resent_workbooks", f"{out_root}/resent")
    files = written("resent-files", files.drop("missing"))
    good = files.where("status = 'loaded'").select("src_file")
    load_exports(t, after, out_root, [row["src_file"] for row in good.collect()], customers_stay=True)
    changes = order_changes(before, after).join(good, "src_file", "left_semi")
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in changes.columns[1:]]
    return files.join(changes, "src_file", "left").select(*files.columns, *lists)


def newest_file(t: Tables) -> tuple[str, str]:
    """(src_file, platform tag) of the most recent upload, by (uploaded_at, src_file)."""
    files = platform_files(raw_exports(t))
    last = files.agg(F.max(F.struct("uploaded_at", "src_file", "platform")).alias("f")).first()["f"]
    return last["src_file"], last["platform"]


def load_earlier_customers(t: Tables, src_file: str, platform_tag: str, out_root: str) -> None:
    """Fill the customers table with those that the marketplace's uploads before ``src_file`` added."""
    spec = BY_TAG[platform_tag]
    raw = t.raw(spec.table)
    uploaded_at = raw.where(F.col("src_file") == F.lit(src_file)).agg(F.min("uploaded_at")).first()[0]
    earlier = raw.where(F.struct("uploaded_at", "src_file") < F.struct(
        F.lit(str(uploaded_at)).cast("timestamp_ntz").alias("uploaded_at"), F.lit(src_file).alias("src_file")))
    load_customers(cu.customer_lines(earlier, spec), t.stored_mobiles, out_root)


def ingest_export_batch(t: Tables, src_file: str, platform_tag: str, out_root: str) -> DataFrame:
    """Load one export file: customers, then orders, then deliveries, then its packing list.

    The stored state before the file is the customer sheet plus the customers
    table under ``out_root``; no other export is read. Each stage's rows replace
    the file's own partition. A stage that fails is logged and stops the later
    ones; the report has a row for each stage that finished.
    """
    spec = BY_TAG[platform_tag]
    one_file = {spec.name: t.raw(spec.table).where(F.col("src_file") == F.lit(src_file))}
    done: dict[str, int] = {}

    def lines() -> DataFrame:
        return od.platform_orders(t, one_file, (spec,), whole=True)

    def customers() -> DataFrame:
        check_headers(one_file[spec.name], spec)
        added = cu.new_customers(cu.customer_lines(one_file[spec.name], spec), known_mobiles(t, out_root, [src_file]))
        return added.select(*cu.CUSTOMER_COLUMNS, F.lit("export").alias("origin"))

    stages = {
        "customers": customers,
        "orders": lambda: lines().select(*od.ORDER_COLUMNS),
        "deliveries": lambda: platform_deliveries(one_file, (spec,)).select(*DELIVERY_COLUMNS),
        "manifest": lambda: file_manifests(
            t, lines(), cu.registry_details(t.raw("customer_sheet"), customer_table(t, out_root))),
    }
    for stage, rows in stages.items():
        try:
            done[stage] = write_batch(rows(), f"{out_root}/{stage}", src_file).count()
        except (MissingHeaders, PySparkException, Py4JJavaError):
            log.exception("loading %s stopped at %s", src_file, stage)
            break
    return t.spark.createDataFrame(list(done.items()), "stage string, rows bigint")


def publish_manifest(manifest: DataFrame, table_path: str, batch_id: str, csv_path: str | None = None) -> DataFrame:
    """Append a packing list (17 text columns and position) to the consolidated table.

    ``batch_id`` is the record time of the upload it was made from. The rows go to
    that batch's own partition: lists of other uploads stay, and publishing one
    again replaces it. An upload without anything to pack adds nothing. Returns
    the whole table, with ``batch``. With ``csv_path`` a quoted text copy of the
    list is written too, newlines kept inside cells.
    """
    ordered = manifest.orderBy("position").select(*mf.MANIFEST_COLUMNS, "position", F.lit(batch_id).alias("batch"))
    table = write_batches(ordered, table_path, gather=False, loaded=partition_name(batch_id).__eq__)
    if csv_path:
        published = table.where(F.col("batch") == batch_id).orderBy("position")
        published.select(*mf.MANIFEST_COLUMNS).write.mode("overwrite").options(
            header=True, quoteAll=True, encoding="UTF-8").csv(csv_path)
    return table
