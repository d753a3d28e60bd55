"""Structured Streaming jobs over arriving punch records.

Punches land as Parquet files in a landing folder and are read with the
declared raw schema (``readStream`` never infers).  Each job checkpoints its
progress in ``<out_dir>/_checkpoints/<job>``; stopping a job at any point and
starting it again with the same folders resumes where it stopped, and the
batch-keyed sinks (:mod:`shiftcost.streaming.sinks`) make replayed batches
idempotent.

Jobs run with ``trigger(availableNow=True)``: they process everything that
has landed, in batches of ``max_files`` files, and stop; a scheduler (or a
continuous trigger) keeps them going.

Day closing follows the arrival clock: day D closes at D + 2 days 00:00 of
``received_at``.  Rows of D received before that are on time; later ones
are late and go to a side output.  A day is emitted once the largest
``received_at`` seen reaches its closing time.  Late rows never revise it; only
on-time rows that are delivered afterwards have it emitted again.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcost import schemas
from shiftcost.functions.rounding import half_up_mean
from shiftcost.operators import facts, register, reports, validation, versions
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees
from shiftcost.streaming import sinks, totals

CLOSE_AFTER_DAYS = 2


def timesheet_stream(spark: SparkSession, landing_dir: str, max_files: int = 1) -> DataFrame:
    """Arriving punch records with the declared raw schema."""
    return (
        spark.readStream.schema(schemas.TIMESHEETS_RAW)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing_dir)
    )


def _checkpoint(out_dir: str, job: str) -> str:
    return os.path.join(out_dir, "_checkpoints", job)


def run_foreach(stream: DataFrame, handler, out_dir: str, job: str, output_mode: str = "append") -> None:
    """Run a ``foreachBatch`` job over everything landed so far, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", _checkpoint(out_dir, job))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Stateless and simple stateful jobs
# ---------------------------------------------------------------------------


def validate_stream(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Pass accepted rows to one sink and quarantine malformed ones in another."""
    accepted_dir = os.path.join(out_dir, "accepted")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(validation.load_timesheets_typed(batch), accepted_dir, batch_id)
        sinks.write_batch(validation.timesheet_rejects(batch), quarantine_dir, batch_id)

    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, "validation")
    return sinks.read_batches(spark, accepted_dir, schemas.TIMESHEETS_TYPED).drop(sinks.BATCH_KEY)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine sink of :func:`validate_stream` or :func:`monthly_report_stream`."""
    path = os.path.join(out_dir, "quarantine")
    return sinks.read_batches(spark, path, schemas.TIMESHEET_REJECTS).drop(sinks.BATCH_KEY)


def shift_hours_stream(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Stateless: worked seconds and hours of each complete shift, to a file sink."""
    sink = os.path.join(out_dir, "shift_hours")
    query = (
        validation.shift_duration(timesheet_stream(spark, landing_dir, max_files))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", _checkpoint(out_dir, "shift_hours"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


def drop_repeats_stream(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Drop records identical in every column to one seen before, at any distance.

    Identical records were received at the same moment.  So a batch is compared
    only with stored records from its own span of ``received_at``, which leaves
    out most of the history when records come in order, and no state is kept
    besides the stored records themselves.
    """
    sink = os.path.join(out_dir, "distinct_records")

    def handle(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
        same_time = F.col("received_at").isNull()
        if span["first"] is not None:
            same_time = same_time | F.col("received_at").between(F.lit(span["first"]), F.lit(span["last"]))
        stored = sinks.read_batches(spark, sink, schemas.TIMESHEETS_RAW).where((F.col(sinks.BATCH_KEY) < batch_id) & same_time)
        rows = stored.select(*validation.RAW_COLUMNS, F.lit(True).alias("stored"))
        rows = rows.unionByName(batch.select(*validation.RAW_COLUMNS, F.lit(False).alias("stored")))
        distinct = rows.groupBy(*validation.RAW_COLUMNS).agg(F.max("stored").alias("stored"))
        sinks.write_batch(distinct.where("NOT stored").drop("stored"), sink, batch_id)

    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, "drop_repeats")
    return sinks.read_batches(spark, sink, schemas.TIMESHEETS_RAW).drop(sinks.BATCH_KEY)


STREAM_DROP_REPEATS_SQL = "SELECT DISTINCT * FROM timesheets"


def current_timesheets_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = 1, compact_every: int = 4
) -> DataFrame:
    """Keep the latest version of every shift key as records stream in.

    Each batch upserts its own current versions into a batch-keyed version
    log; every ``compact_every`` batches the log up to that batch is merged
    into the keyed current table, published as a new committed version that
    records the last batch it covers.  The current table as of now is that
    published table merged with the newer log batches.  The merge is an
    associative, idempotent reduction, so batching, order and replays never
    change it.
    """
    log_dir = os.path.join(out_dir, "current_log")
    table_dir = os.path.join(out_dir, "timesheets_current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(versions.current_versions(batch), log_dir, batch_id)
        if (batch_id + 1) % compact_every == 0:
            merged = read_current(spark, out_dir, upto=batch_id)
            store.publish(merged.withColumn("covers_batch", F.lit(batch_id).cast("long")), table_dir)

    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, "current")
    return read_current(spark, out_dir)


def read_current(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The current table: the newest compacted version merged with later log batches."""
    log_dir = os.path.join(out_dir, "current_log")
    table_dir = os.path.join(out_dir, "timesheets_current")
    log = sinks.read_batches(spark, log_dir, schemas.TIMESHEETS_RAW)
    if upto is not None:
        log = log.where(F.col(sinks.BATCH_KEY) <= upto)
    base = None
    if store.path_exists(spark, os.path.join(table_dir, "_commits")):
        published = store.read_published(spark, table_dir)
        covered = published.agg(F.max("covers_batch")).first()[0]
        if covered is not None and (upto is None or covered <= upto):
            base = published.drop("covers_batch")
            log = log.where(F.col(sinks.BATCH_KEY) > covered)
    return versions.merge_current(base, log.drop(sinks.BATCH_KEY))


def arrival_monitor_stream(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Per arrival day: records received, late ones, undated ones and the largest lag.

    A streaming aggregation (state: one row per arrival day) emitted in
    complete mode; each batch stores its snapshot and the newest one is the
    current table.
    """
    snap_dir = os.path.join(out_dir, "arrival_monitor")
    rows = timesheet_stream(spark, landing_dir, max_files).withColumns(
        {
            "arrival_day": F.to_date("received_at"),
            "_lag": F.date_diff(F.to_date("received_at"), F.col("date")),
        }
    )
    agg = rows.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("_lag") >= 2).alias("late"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, snap_dir, batch_id)

    run_foreach(agg, handle, out_dir, "arrival_monitor", output_mode="complete")
    schema = T.StructType(
        [
            T.StructField("arrival_day", T.DateType()),
            T.StructField("received", T.LongType()),
            T.StructField("late", T.LongType()),
            T.StructField("null_date", T.LongType()),
            T.StructField("max_lag_days", T.IntegerType()),
        ]
    )
    snaps = sinks.read_batches(spark, snap_dir, schema)
    latest = snaps.agg(F.max(sinks.BATCH_KEY)).first()[0]
    return snaps.where(F.col(sinks.BATCH_KEY) == F.lit(latest)).drop(sinks.BATCH_KEY)


STREAM_ARRIVAL_MONITOR_SQL = """
WITH r AS (SELECT CAST(received_at AS DATE) AS arrival_day, CAST(received_at AS DATE) - date AS lag, date
           FROM timesheets)
SELECT arrival_day, count(*) AS received, count(*) FILTER (WHERE lag >= 2) AS late,
       count(*) FILTER (WHERE date IS NULL) AS null_date, max(lag) AS max_lag_days
FROM r GROUP BY arrival_day
"""


# ---------------------------------------------------------------------------
# Day closing on the arrival clock
# ---------------------------------------------------------------------------


Span = tuple[dt.date, dt.date]  # first and last day


def merged(spans: list[Span]) -> list[Span]:
    """The same days as spans that neither overlap nor touch, ascending; spans that end before they start are empty."""
    out: list[Span] = []
    for first, last in sorted(span for span in spans if span[0] <= span[1]):
        if out and first <= out[-1][1] + dt.timedelta(days=1):
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


class DayCloser:
    """State of a day-closing job, kept as batch-keyed tables under ``out_dir``.

    * ``buffer``: accepted on-time rows, partitioned by batch and date, so a
      closing day reads only its own partitions; with ``sums``, one row per day
      and batch instead, for jobs that need no single rows;
    * ``late``: accepted rows of a date received at or after its close;
    * ``marks``: the largest ``received_at`` of each batch (the arrival clock);
    * the job's own output tables, written for the days each batch closes.
    """

    def __init__(self, spark: SparkSession, out_dir: str, sums: bool = False):
        self.spark, self.sums = spark, sums
        self.buffer = os.path.join(out_dir, "open_day_sums" if sums else "open_days")
        self.late = os.path.join(out_dir, "late_rows")
        self.marks = os.path.join(out_dir, "arrival_clock")

    _MARK = T.StructType(
        [T.StructField("max_received", T.TimestampNTZType()), T.StructField("min_date", T.DateType())]
    )
    _BUFFER = T.StructType(
        [
            T.StructField("timesheet_id", T.LongType()),
            T.StructField("employee_id", T.LongType()),
            T.StructField("checkin", T.StringType()),
            T.StructField("checkout", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("checkin_secs", T.IntegerType()),
            T.StructField("checkout_secs", T.IntegerType()),
            T.StructField("is_complete", T.BooleanType()),
            T.StructField("_secs", T.IntegerType()),
        ]
    )

    _SUMS = T.StructType([T.StructField(c, T.LongType()) for c in ("total_secs", "complete_rows", "on_time_rows")])

    def record(self, batch: DataFrame, batch_id: int) -> list[Span]:
        """Store the batch; return the days to emit, as spans in ascending order.

        These are the days that the batch closes, and those emitted before of
        which it brings on-time rows: they are emitted again, and readers take
        each day's latest emission.  Days in between are left alone.
        """
        acc = facts.complete_seconds(validation.accepted(batch)).where(F.col("date").isNotNull())
        closes = F.date_add("date", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
        on_time = acc.where(F.col("received_at") < closes)
        late = acc.where(F.col("received_at") >= closes)
        if self.sums:
            on_time = on_time.groupBy("date").agg(
                F.sum("_secs").alias("total_secs"), F.count("_secs").alias("complete_rows"), F.count(F.lit(1)).alias("on_time_rows")
            )
        sinks.write_batch(on_time, self.buffer, batch_id, ["date"])
        sinks.write_batch(late, self.late, batch_id)
        clock_row = batch.agg(
            F.max("received_at").alias("max_received"),
            F.min("date").alias("min_date"),
        )
        sinks.write_batch(clock_row, self.marks, batch_id)
        marks = sinks.read_batches(self.spark, self.marks, self._MARK)
        row = marks.agg(
            F.max(F.when(F.col(sinks.BATCH_KEY) < batch_id, F.col("max_received"))).alias("before"),
            F.max(F.when(F.col(sinks.BATCH_KEY) <= batch_id, F.col("max_received"))).alias("after"),
        ).first()
        if row["after"] is None:
            return []
        last_closed = row["after"].date() - dt.timedelta(days=CLOSE_AFTER_DAYS)
        if row["before"] is None:
            return merged([(self.first_day() or last_closed, last_closed)])
        first_open = row["before"].date() - dt.timedelta(days=CLOSE_AFTER_DAYS - 1)
        own = self._buffered().where(F.col(sinks.BATCH_KEY) == batch_id)
        again = own.where(F.col("date") < F.lit(str(first_open)).cast("date")).select("date").distinct()
        spans = [(day, day) for (day,) in again.collect()]  # one row per calendar day
        return merged([*spans, (first_open, last_closed)])

    def _buffered(self) -> DataFrame:
        schema = self._SUMS if self.sums else self._BUFFER
        return sinks.read_batches(self.spark, self.buffer, schema, [T.StructField("date", T.DateType())])

    def on_time_rows(self, spans: list[Span]) -> DataFrame:
        """What the buffer holds of these days: rows, or sums of them."""
        return self._buffered().where(functools.reduce(operator.or_, (F.col("date").between(*span) for span in spans))).drop(sinks.BATCH_KEY)

    def late_rows(self) -> DataFrame:
        schema = T.StructType([*self._BUFFER.fields, T.StructField("date", T.DateType())])
        return sinks.read_batches(self.spark, self.late, schema).drop(sinks.BATCH_KEY)

    def last_closed(self, batch_id: int) -> dt.date:
        """The last day closed once this batch has arrived."""
        marks = sinks.read_batches(self.spark, self.marks, self._MARK).where(F.col(sinks.BATCH_KEY) <= batch_id)
        return marks.agg(F.max("max_received")).first()[0].date() - dt.timedelta(days=CLOSE_AFTER_DAYS)

    def first_day(self) -> dt.date | None:
        """Smallest shift date seen so far (from the per-batch clock rows)."""
        marks = sinks.read_batches(self.spark, self.marks, self._MARK)
        return marks.agg(F.min("min_date")).first()[0]


def latest_emission(rows: DataFrame, day: str) -> DataFrame:
    """Of each day's rows, those of the last batch that emitted it."""
    last = rows.groupBy(day).agg(F.max(sinks.BATCH_KEY).alias(sinks.BATCH_KEY))  # one row per calendar day
    return rows.join(F.broadcast(last), [day, sinks.BATCH_KEY], "left_semi")


def daily_mean_closed_stream(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Per closed day: the imputation mean of its on-time complete rows.

    Late rows go to the side output and are only counted.  Columns: date,
    avg_work_duration_secs, on_time_rows, late_rows.
    """
    closer = DayCloser(spark, out_dir, sums=True)
    closed_dir = os.path.join(out_dir, "closed_day_means")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spans = closer.record(batch, batch_id)
        if spans:
            sinks.write_batch(_mean_rows(closer.on_time_rows(spans)), closed_dir, batch_id)

    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, "daily_mean_closed")
    means_schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("avg_work_duration_secs", T.DecimalType(12, 2)),
            T.StructField("on_time_rows", T.LongType()),
        ]
    )
    closed = latest_emission(sinks.read_batches(spark, closed_dir, means_schema), "date").drop(sinks.BATCH_KEY)
    late = closer.late_rows().groupBy("date").agg(F.count(F.lit(1)).alias("late_rows"))
    both = closed.join(late, "date", "full_outer")
    return both.select(
        "date",
        "avg_work_duration_secs",
        F.coalesce("on_time_rows", F.lit(0)).cast("bigint").alias("on_time_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


def late_rows_stream(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Accepted rows received after their day closed, as they came, for reconciliation.

    Lateness depends on ``received_at`` alone, so neither batches nor the order
    of delivery change the result.
    """
    late_dir = os.path.join(out_dir, "late_records")

    def handle(batch: DataFrame, batch_id: int) -> None:
        closes = F.date_add("date", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
        late = validation.accepted(batch).where(F.col("received_at") >= closes)
        sinks.write_batch(late.select(validation.RAW_COLUMNS), late_dir, batch_id)

    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, "late_records")
    return sinks.read_batches(spark, late_dir, schemas.TIMESHEETS_RAW).drop(sinks.BATCH_KEY)


def _mean_rows(sums: DataFrame) -> DataFrame:
    days = sums.groupBy("date").agg(*(F.sum(c).alias(c) for c in ("total_secs", "complete_rows", "on_time_rows")))
    return days.select("date", half_up_mean("total_secs", "complete_rows").alias("avg_work_duration_secs"), "on_time_rows")


def daily_fact_closed_stream(
    spark: SparkSession, landing_dir: str, employees_dir: str, out_dir: str, max_files: int = 1, with_mtd: bool = False
) -> DataFrame:
    """Emit each closed day's enriched facts once, from its on-time rows.

    With ``with_mtd`` the month-to-date reports of the run dates following
    the newly closed days are emitted too, over the closed-day fact history.
    Returns the closed-day facts.
    """
    emp = read_employees(spark, employees_dir)
    closer = DayCloser(spark, out_dir)
    facts_dir = os.path.join(out_dir, "closed_day_facts")
    mtd_dir = os.path.join(out_dir, "closed_day_mtd")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spans = closer.record(batch, batch_id)
        if not spans:
            return
        rows = closer.on_time_rows(spans)
        filled = facts.impute(rows, facts.date_means(rows))
        enriched = filled.join(register.all_lines(emp), "employee_id", "left")
        out = enriched.select(
            "timesheet_id", "employee_id", "branch_id", "monthly_salary", "date",
            F.year("date").cast("bigint").alias("year"), F.month("date").cast("bigint").alias("month"),
            "checkin", "checkout", "work_duration_secs", "work_hours",
        )
        sinks.write_batch(out, facts_dir, batch_id, ["date"])
        if with_mtd:
            last_closed = closer.last_closed(batch_id)
            # A day counts in the reports of its month from then on; only these months are read.
            stale = merged([(first, max(last, min(month_end(last), last_closed))) for first, last in spans])
            history = latest_emission(_closed_facts(spark, facts_dir).where(F.col(sinks.BATCH_KEY) <= batch_id), "date")
            one = dt.timedelta(days=1)
            reps = [reports.mtd_reports(history, first + one, last + one) for first, last in stale]
            rep = functools.reduce(DataFrame.unionByName, reps)
            sinks.write_batch(rep, mtd_dir, batch_id)

    job = "daily_fact_closed_mtd" if with_mtd else "daily_fact_closed"
    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, job)
    return latest_emission(_closed_facts(spark, facts_dir), "date").select(schemas.FACT_DAILY_COLUMNS)


def _closed_facts(spark: SparkSession, facts_dir: str) -> DataFrame:
    """All emissions of closed-day facts, partitioned by batch and date."""
    own = T.StructType([field for field in schemas.FACT_DAILY.fields if field.name != "date"])
    return sinks.read_batches(spark, facts_dir, own, [T.StructField("date", T.DateType())])


def month_end(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)


def closed_mtd_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Month-to-date reports emitted by :func:`daily_fact_closed_stream` with ``with_mtd``."""
    mtd_dir = os.path.join(out_dir, "closed_day_mtd")
    return latest_emission(sinks.read_batches(spark, mtd_dir, schemas.MTD_REPORT), "last_update").drop(sinks.BATCH_KEY)


# ---------------------------------------------------------------------------
# Continuously revised monthly report
# ---------------------------------------------------------------------------


def monthly_report_stream(
    spark: SparkSession, landing_dir: str, employees_dir: str, out_dir: str, max_files: int = 1
) -> DataFrame:
    """A monthly branch rate table revised as records arrive, late ones included.

    Each batch quarantines its malformed rows, reduces the others to sums per
    employee and day, and appends these to a log partitioned by batch and month.
    It then adds them to totals per branch and day, computes the months it
    touched from these, and replaces those months in the report.  After the whole
    feed the report equals the full refresh.
    """
    emp = read_employees(spark, employees_dir)
    log_dir = os.path.join(out_dir, "day_sums")
    quarantine_dir = os.path.join(out_dir, "quarantine")
    report_dir = os.path.join(out_dir, "monthly_branch_rate")
    rate_totals = totals.monthly_rate_totals(spark, emp)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(validation.timesheet_rejects(batch), quarantine_dir, batch_id)
        sums = facts.employee_day_sums(batch.where(F.col("date").isNotNull()))
        sinks.write_batch(sums.withColumn("year_month", F.date_format("date", "yyyy-MM")), log_dir, batch_id, ["year_month"])
        log = sinks.read_batches(spark, log_dir, schemas.EMPLOYEE_DAY_SUMS, [totals.MONTH])
        months = {r[0] for r in log.where(F.col(sinks.BATCH_KEY) == batch_id).select("year_month").distinct().collect()}
        if not months:
            return
        rep = totals.monthly_rate(rate_totals.add(log, batch_id, months))
        rep = store.materialize(rep, "revised_months")
        written = rep.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        written.partitionBy("year_month").parquet(report_dir)
        present = {r[0] for r in rep.select("year_month").distinct().collect()}
        for m in (m for m in months if m not in present):
            rep.drop("year_month").limit(0).write.mode("overwrite").parquet(os.path.join(report_dir, f"year_month={m}"))

    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, "monthly_report")
    return read_monthly_report(spark, out_dir)


def read_monthly_report(spark: SparkSession, out_dir: str) -> DataFrame:
    report_dir = os.path.join(out_dir, "monthly_branch_rate")
    if not store.path_exists(spark, report_dir):
        return spark.createDataFrame([], schemas.MONTHLY_RATE)
    fields = [f for f in schemas.MONTHLY_RATE.fields if f.name != "year_month"] + [
        T.StructField("year_month", T.StringType())
    ]
    rep = spark.read.schema(T.StructType(fields)).parquet(report_dir)
    return rep.select(schemas.MONTHLY_RATE_COLUMNS)
