"""Streaming versions of the incremental jobs.

* :func:`stream_current_applications` keeps the current-state table as a
  streaming aggregation whose state store holds one row per app number;
  each micro-batch appends the rows it changed, and bad records go to a
  quarantine as they arrive.
* :func:`stream_records_per_hour` keeps arrival counts per hour and page
  kind; late rows still count in their own hour.
* :func:`stream_new_hits` matches every arriving record against the watch
  lists and records when each hit was first seen.
* :func:`silent_after_rejection` raises an alert when an application shows no
  activity for six months after a rejection.

Micro-batch outputs go to per-batch folders committed with a marker file;
a replayed batch finds its committed folder and skips, so restarts neither
lose nor repeat rows.  Readers resolve the committed batches at read time,
so no batch rewrites what earlier batches wrote.  No watermark drops late data: the hourly counts are
summed from the batch outputs at read time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlens.operators import corpus as C
from patentlens.operators import records as R
from patentlens.operators.events import REJECTION_CODES, dated_events
from patentlens.operators.search import match_targets
from patentlens.session import fresh_dir, intermediates_removed, materialize
from patentlens.sources.raw import read_table
from patentlens.sources.watchlists import read_watch_targets


def record_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """``app_records`` as a file stream, oldest files first: the part files of
    the folder ``app_records.parquet``, or single files of that name."""
    schema = read_table(spark, folder, "app_records").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("latestFirst", "false")
    fs, path, _ = _fs(spark, f"{folder.rstrip('/')}/app_records.parquet")
    if fs.getFileStatus(path).isDirectory():
        return stream.parquet(path.toString())
    return stream.option("pathGlobFilter", "app_records*.parquet").parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed_batches(spark: SparkSession, root: str, batch_id: int | None = None) -> dict[int, str]:
    """Folder per committed batch; with ``batch_id``, only that batch is looked up."""
    batch = "*" if batch_id is None else f"{batch_id:012d}-*"
    fs, markers, _ = _fs(spark, f"{root}/batch={batch}/_COMMITTED")
    out = {}
    for marker in fs.globStatus(markers) or []:
        folder = marker.getPath().getParent()
        out.setdefault(int(folder.getName()[6:].split("-")[0]), folder.toString())
    return out


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless this batch id is already committed."""
    spark = df.sparkSession
    if _committed_batches(spark, root, batch_id):
        return
    folder = f"{root}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    fs, p, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, "_COMMITTED"), True).close()


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    paths = sorted(_committed_batches(spark, root).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------------------

_QUARANTINE_SCHEMA = "record_id bigint, page_id bigint, received_at timestamp, reason string, doc string"
_CURRENT_SCHEMA = ("app_number string, record_id bigint, received_at timestamp, raw_status string, "
                   "category string, filing_date date, owner string, firm string, title string, versions bigint")
_CURRENT_PAYLOAD = ["raw_status", "category", "filing_date", "owner", "firm", "title"]


def _start(query_builder, checkpoint: str):
    return query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_state_updates(records: DataFrame, pages: DataFrame) -> DataFrame:
    """The current-state table as a streaming aggregation over the record
    stream: per app number, the newest wrapper record (latest received_at,
    ties to the larger record_id) and the number of wrapper records.

    The state store keeps one row per app number, so a late record is
    compared with the state, never dropped, and an older record never
    replaces a newer one.  In update mode each micro-batch emits only the
    app numbers it changed.
    """
    wrappers = R.wrapper_records(records, pages)
    return C.newest_per_app(wrappers, _CURRENT_PAYLOAD).select(*C.CURRENT_COLUMNS)


def read_current_state(spark: SparkSession, store: str) -> DataFrame:
    """Resolve the committed updates into the current table: per app number,
    the row of the latest batch that changed it."""
    parts = read_batches(spark, store, _CURRENT_SCHEMA + ", batch_id bigint")
    latest = parts.groupBy("app_number").agg(
        F.max_by(F.struct(*[c for c in C.CURRENT_COLUMNS if c != "app_number"]), "batch_id").alias("_w"))
    return latest.select("app_number", "_w.*")


def stream_current_applications(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Keep the current-state table up to date from the record stream and
    return it once the stream has caught up.

    Two queries read the same stream: one keeps the state and appends each
    batch's changed rows to the store, one writes bad records to the
    quarantine through the exactly-once Parquet file sink.  Both resume from
    their checkpoints after a stop, without loss or repeats.
    """
    work = work_dir or fresh_dir(spark, "stream_current")
    pages = read_table(spark, folder, "search_pages")
    store = f"{work}/store"

    def save(updates: DataFrame, batch_id: int) -> None:
        write_batch_once(updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), store, batch_id)

    state = _start(current_state_updates(record_stream(spark, folder), pages)
                   .writeStream.outputMode("update").foreachBatch(save), f"{work}/checkpoint")
    _, bad = R.ingest(R.parsed_records(record_stream(spark, folder), pages))
    quarantine = _start(bad.writeStream.format("parquet").option("path", f"{work}/quarantine"),
                        f"{work}/checkpoint_quarantine")
    state.awaitTermination()
    quarantine.awaitTermination()
    return read_current_state(spark, store)


def stream_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Bad records quarantined by :func:`stream_current_applications`."""
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(f"{work_dir}/quarantine")


# ---------------------------------------------------------------------------

_HOURLY_SCHEMA = "window_start timestamp, kind string, records bigint, bad bigint"
_HOURLY_APPS_SCHEMA = "window_start timestamp, kind string, app_number string"


def stream_records_per_hour(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Records per (arrival hour, page kind): total, bad, and distinct app
    numbers among the good ones.  Each batch stores its partial counts and
    its distinct (hour, kind, app number) triples; the final numbers are sums
    and distinct counts over all committed batches, so a late row lands in
    its own hour however late it arrives."""
    work = work_dir or fresh_dir(spark, "stream_hourly")
    pages = read_table(spark, folder, "search_pages")

    def apply(batch: DataFrame, batch_id: int) -> None:
        recs = R.parsed_records(batch, pages).select(
            F.date_trunc("hour", "received_at").alias("window_start"), "kind", "valid",
            F.col("t.applicationNumberText").alias("app_number"))
        counts = recs.groupBy("window_start", "kind").agg(
            F.count("*").alias("records"), F.count_if(~F.col("valid")).alias("bad"))
        apps = recs.where(F.col("valid") & F.col("app_number").isNotNull()) \
            .select("window_start", "kind", "app_number").distinct()
        write_batch_once(counts, f"{work}/counts", batch_id)
        write_batch_once(apps, f"{work}/apps", batch_id)

    _run(record_stream(spark, folder).writeStream.foreachBatch(apply), f"{work}/checkpoint")
    counts = read_batches(spark, f"{work}/counts", _HOURLY_SCHEMA).groupBy("window_start", "kind").agg(
        F.sum("records").alias("records"), F.sum("bad").alias("bad"))
    apps = read_batches(spark, f"{work}/apps", _HOURLY_APPS_SCHEMA).groupBy("window_start", "kind").agg(
        F.countDistinct("app_number").alias("apps"))
    return counts.join(apps, ["window_start", "kind"], "left").select(
        "window_start", "kind", "records", "bad", F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps"))


# ---------------------------------------------------------------------------

_MATCH_SCHEMA = "kind string, target string, record_id bigint, app_number string, received_at timestamp"
_NEWEST_SCHEMA = "app_number string, record_id bigint, received_at timestamp"


def _newest_record(records: DataFrame) -> DataFrame:
    """(app_number, record_id, received_at) of each app number's newest record;
    applied per batch and again over all batches, as max_by composes."""
    newest = F.max_by(F.struct("record_id", "received_at"), F.struct("received_at", "record_id"))
    return records.groupBy("app_number").agg(newest.alias("_n")).select("app_number", "_n.*")


def stream_new_hits(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """(kind, target, app_number, first_seen) for every hit of the final
    corpus: when a record of that application first matched the target.

    Each batch matches its own wrapper records against the watch lists and
    logs (target, record, arrival time), and logs the newest record of each
    app number it carries.  At the end, a hit counts only if the
    application's current record (the newest over all batches) is among its
    matches.
    """
    work = work_dir or fresh_dir(spark, "stream_hits")
    pages = read_table(spark, folder, "search_pages")
    targets = read_watch_targets(read_table(spark, folder, "watch_targets"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Parsed once per batch, read by both the matcher and the newest-record log.
        # Stored, as a large batch with its documents does not fit in memory.
        with intermediates_removed(spark):
            recs = materialize(R.wrapper_records(batch, pages).where(F.col("app_number").isNotNull()).select(
                "record_id", "app_number", "received_at", "filing_date", "title", "l1", "l2", "codes", "doc"), "stream_records")
            m = match_targets(recs, targets)
            arrivals = recs.select("record_id", "received_at")
            write_batch_once(m.join(arrivals, "record_id").select("kind", "target", "record_id", "app_number",
                                                                  "received_at"), f"{work}/matches", batch_id)
            write_batch_once(_newest_record(recs), f"{work}/newest", batch_id)

    _run(record_stream(spark, folder).writeStream.foreachBatch(apply), f"{work}/checkpoint")
    matches = read_batches(spark, f"{work}/matches", _MATCH_SCHEMA).dropDuplicates(["kind", "target", "record_id"])
    current = _newest_record(read_batches(spark, f"{work}/newest", _NEWEST_SCHEMA))
    final_pairs = matches.join(current.select("record_id"), "record_id").select("kind", "target", "app_number")
    first = matches.groupBy("kind", "target", "app_number").agg(F.min("received_at").alias("first_seen"))
    return final_pairs.join(first, ["kind", "target", "app_number"])


# ---------------------------------------------------------------------------

_FILE_EVENTS_SCHEMA = "app_number string, day date, received_at timestamp, rejected_at timestamp"
_CLOCK_SCHEMA = "now timestamp"
SILENT_DAYS = 183


def _first_seen(events: DataFrame) -> DataFrame:
    """Per application and day with an event: when a record with one was first
    received, and when a record with a rejection of that day was; applied per
    batch and again over all batches, as minima compose."""
    return events.groupBy("app_number", "day").agg(F.min("received_at").alias("received_at"), F.min("rejected_at").alias("rejected_at"))


def silence_alerts(events: DataFrame, now: DataFrame) -> DataFrame:
    """(app_number, rejected_on, alerted_at) for the rejections whose deadline
    has passed by ``now`` without a later event.

    Whether an answer came in time is decided by when it was received, so an
    alert neither depends on the order of the records nor is withdrawn."""
    later = Window.partitionBy("app_number").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    deadline = F.date_add("day", SILENT_DAYS).cast("timestamp")
    due = events.withColumn("answered_at", F.min("received_at").over(later)).where("rejected_at is not null") \
        .select("app_number", F.col("day").alias("rejected_on"), F.greatest(deadline, "rejected_at").alias("alerted_at"), "answered_at")
    return due.join(F.broadcast(now.agg(F.max("now").alias("now"))), F.col("alerted_at") <= F.col("now")) \
        .where(F.col("answered_at").isNull() | (F.col("answered_at") > F.col("alerted_at"))) \
        .select("app_number", "rejected_on", "alerted_at")


def silent_after_rejection(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Applications without any activity for six months after a rejection.

    The arrival times of the feed are the clock: an alert is due when it has
    moved past the deadline, whichever application's record moved it.  Each
    batch stores the events it carries, once, and the time it reached, so a
    restart neither repeats nor loses an alert."""
    work = work_dir or fresh_dir(spark, "stream_silent")
    pages = read_table(spark, folder, "search_pages")

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = R.wrapper_records(batch, pages).where(F.col("app_number").isNotNull())
        events = records.select("app_number", "received_at", F.explode(dated_events(F.col("doc"))).alias("event")).select(
            "app_number", "event.day", "received_at", F.when(F.col("event.code").isin(REJECTION_CODES), F.col("received_at")).alias("rejected_at"))
        write_batch_once(_first_seen(events), f"{work}/events", batch_id)
        write_batch_once(batch.agg(F.max("received_at").alias("now")), f"{work}/clock", batch_id)

    _run(record_stream(spark, folder).writeStream.foreachBatch(apply), f"{work}/checkpoint")
    return silence_alerts(_first_seen(read_batches(spark, f"{work}/events", _FILE_EVENTS_SCHEMA)),
                          read_batches(spark, f"{work}/clock", _CLOCK_SCHEMA))
