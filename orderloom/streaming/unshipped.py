"""Live alerts for orders that do not reach the stored orders within an hour of their upload.

The export tables and the stored order sheet are read as streams. What is known
of each order, its uploads and the times at which it was stored, is a streaming
aggregate. Whatever arrives, in whatever order, changes that aggregate alone, and
an alert follows from it, so late or repeated rows lead to the same alerts in the
end. Orders whose hour is not over wait in a table of their own, which every
micro-batch looks through; a clock among the sources starts one also when nothing
arrives. An alert that turns out to be wrong, because a row stored in time arrives
late, is withdrawn.

The stream's checkpoint holds the aggregate and the files read so far. Each
micro-batch writes its own partition of the alert log and of the waiting orders, so
one that is repeated after a failure replaces what it had written.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import clock_seconds, sheet_time
from orderloom.functions.text import clean
from orderloom.operators.catalogue import Tables
from orderloom.operators.lines import export_lines, union_all
from orderloom.platforms import PLATFORMS
from orderloom.plans.ingest import read_batches
from orderloom.sources.tables import table_path

STORED_TABLE = "order_sheet_2026"
HOUR = 3600
# The marketplaces and the seller's sheets give their times as clocks in Korea show them.
ZONE = "Asia/Seoul"
ORDER = ("order_key string, platform string, src_file string, lines long, uploaded_s long, due_s long, stored_s long, "
         "open boolean, due boolean")
# Keeps what is known of the orders on the executors' disks, so that it need not fit into their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arriving(t: Tables, name: str, files: int) -> DataFrame:
    """A table as a stream of the files that are added to it; the pattern also fits a table of one file."""
    return t.spark.readStream.schema(t.raw(name).schema).option("maxFilesPerTrigger", files).option(
        "maxFileAge", "36500d").parquet(f"{table_path(t.root, name)}*")


def order_events(t: Tables, files: int) -> DataFrame:
    """Everything that tells of an order: its export lines (``line``) and the times at which it was stored (``stored``)."""
    line = F.struct(clock_seconds(F.col("as_of")).alias("at"), "src_file", "src_row")
    sold = [export_lines(arriving(t, s.table, files), s, dedupe=False).select(
        F.concat(F.col(s.order_no), F.lit(f"_{s.tag}")).alias("order_key"), F.lit(s.tag).alias("platform"), line.alias("line"),
        F.lit(None).cast("long").alias("stored")) for s in PLATFORMS]
    nothing = F.lit(None)
    stored = arriving(t, STORED_TABLE, files).select(
        clean("order_ref").alias("order_key"), nothing.cast("string").alias("platform"),
        nothing.cast("struct<at:bigint,src_file:string,src_row:bigint>").alias("line"),
        clock_seconds(sheet_time(clean("logged_at"))).alias("stored"))
    return union_all([*sold, stored.where("stored is not null and order_key != ''")])


def ticks(events: DataFrame) -> DataFrame:
    """No events at all, from a source that always has something new and so starts a micro-batch whenever one is due."""
    clock = events.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return clock.where("value < 0").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema])


def order_alerts(events: DataFrame, wait: int) -> DataFrame:
    """What follows for each uploaded order from all that is known of it; ``open`` tells whether it lacks a stored row in time."""
    known = events.groupBy("order_key").agg(
        F.max("platform").alias("platform"), F.collect_set("line").alias("uploads"), F.collect_set("stored").alias("stored"))
    first = known.where("size(uploads) > 0").withColumn("first", F.array_min("uploads")).withColumn("due_s", F.col("first.at") + wait)
    return first.select(
        "order_key", "platform", "first.src_file",
        F.expr("size(array_distinct(transform(filter(uploads, u -> u.src_file = first.src_file), u -> u.src_row)))").cast(
            "long").alias("lines"),
        F.col("first.at").alias("uploaded_s"), "due_s", F.expr("array_min(filter(stored, s -> s > due_s))").alias("stored_s"),
        F.expr("not exists(stored, s -> s between first.at and due_s)").alias("open"))


def start_alerts(t: Tables, out: str, wait: int = HOUR, zone: str = ZONE, files: int = 1000,
                 every: str = "1 minute", once: bool = False) -> StreamingQuery:
    """Start the alert stream, which writes its log, the waiting orders and its checkpoint under ``out``.

    ``wait`` is in seconds. New files and waiting orders are looked after ``every`` so often.
    """
    def write(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        now = datetime.now(ZoneInfo(zone)).replace(tzinfo=ZoneInfo("UTC")).timestamp()
        log, waiting = f"{out}/log/batch={batch}", f"{out}/waiting/batch={batch}"
        due = (F.col("due_s") < now).alias("due")
        rows.select("*", due).write.mode("overwrite").parquet(log)
        changed = spark.read.schema(ORDER).parquet(log)
        before = read_batches(spark, f"{out}/waiting/batch={batch - 1}", ORDER)
        # Of the orders that waited, those that changed are in this micro-batch anew.
        anew = changed.join(before.select("order_key"), "order_key", "left_semi").select("order_key")
        still = before.join(anew, "order_key", "left_anti").drop("due").select("*", due)
        changed.union(still).where("not due").write.mode("overwrite").parquet(waiting)
        still.where("due").write.mode("append").parquet(log)

    events = order_events(t, files)
    alerts = order_alerts(events.union(ticks(events)), wait)
    writer = alerts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = t.spark.conf.get(setting)
    t.spark.conf.set(setting, STATE_STORE)
    try:
        return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)).start()
    finally:
        t.spark.conf.set(setting, before)


def catch_up(t: Tables, out: str) -> DataFrame:
    """Run the stream over what has arrived since it last ran, and return the alerts as they stand."""
    start_alerts(t, out, once=True).awaitTermination()
    return read_alerts(t.spark, out)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts as they stand: the last word on each order whose hour is over, unless it was withdrawn."""
    log = read_batches(spark, f"{out}/log", f"{ORDER}, batch long").where("due")
    last = log.groupBy("order_key").agg(F.max_by(F.struct(*[c for c in log.columns if c != "order_key"]), "batch").alias("a"))

    def clock(c: str) -> F.Column:
        return F.timestamp_seconds(f"a.{c}").cast("string").cast("timestamp_ntz")

    return last.where("a.open").select("order_key", "a.platform", "a.src_file", "a.lines", clock("uploaded_s").alias("uploaded_at"),
                                       clock("due_s").alias("due_at"), clock("stored_s").alias("stored_at"))
