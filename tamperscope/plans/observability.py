"""Jobs over stream progress records, duration observations and gauge updates.

These replace a metrics stack: counters, gauges, summaries and histograms
are derived from stored rows, so there are no scrape-edge effects and a
process restart does not lose counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamperscope.functions.columns import MICROS_PER_SECOND, floor_to, next_tick, utc_day
from tamperscope.operators import history as H
from tamperscope.operators.ordered import counter_increase as counter_increase_op
from tamperscope.operators.ordered import running_count
from tamperscope.session import use_utc
from tamperscope.sources.tables import GAUGES, KPI_HISTORY, LATENCY, PROGRESS, read_table

AS_OF = dt.datetime(2025, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
#: Upper bounds of the duration histogram buckets, in seconds.
HISTOGRAM_BOUNDS = (0.01, 0.05, 0.1, 0.5, 1.0, 5.0, float("inf"))
#: Hourly ticks of the trailing-mean report.
TRAILING_FIRST_TICK = dt.datetime(2025, 3, 3, 1, 0, 0, tzinfo=dt.timezone.utc)
TRAILING_LAST_TICK = dt.datetime(2025, 3, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
#: Sampling grid of gauges and counters: every 15 s over the last 15 minutes.
SAMPLE_STEP_SECONDS = 15
SAMPLE_RANGE = dt.timedelta(minutes=15)
QUANTILES = (0.5, 0.9, 0.99)
#: Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


# -- stream progress ---------------------------------------------------------

def first_runs(progress: DataFrame) -> DataFrame:
    """Per (feed, batch_id), the record of the first run (earliest trigger_at,
    ties to the smaller progress_id). A replay after a restart is dropped."""
    first = F.min_by(F.struct(*progress.columns), F.struct("trigger_at", "progress_id"))
    return (progress.groupBy("feed", "batch_id").agg(first.alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in progress.columns]))


def batch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """One 'window' duration observation per non-empty micro-batch run."""
    rows = _table(spark, folder, PROGRESS).filter(F.col("num_input_rows") > 0)
    return rows.select("feed", "run_id", "batch_id", F.lit("window").alias("metric"),
                       F.col("trigger_at").alias("observed_at"),
                       (F.col("add_batch_ms") / 1000.0).alias("seconds"))


def append_observations(observations: DataFrame, table: str) -> None:
    """Append duration observations to the observations table."""
    observations.select("metric", "observed_at", "seconds").write.mode("append").parquet(table)


def _same(c: str) -> Column:
    """All values equal, two NULLs counting as equal."""
    x = F.col(c)
    nulls = F.count_if(x.isNull())
    return (((nulls == 0) | (nulls == F.count(F.lit(1))))
            & F.coalesce(F.min(x) == F.max(x), F.lit(True)))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches run more than once, and whether the runs read the same offsets."""
    rows = _table(spark, folder, PROGRESS)
    grouped = rows.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("run_id").alias("runs"),
        F.min("trigger_at").alias("first_trigger_at"),
        F.max("trigger_at").alias("last_trigger_at"),
        (_same("start_offset") & _same("end_offset")).alias("same_offsets"),
    )
    return grouped.filter(F.col("records") > 1)


def stream_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Batches and input rows per feed and UTC hour, each micro-batch once."""
    first = first_runs(_table(spark, folder, PROGRESS))
    return (first.groupBy("feed", floor_to("trigger_at", 3600).alias("hour_start"))
            .agg(F.count_if(F.col("num_input_rows") > 0).alias("batches"),
                 F.sum("num_input_rows").alias("input_rows"))
            .withColumn("rows_per_second", F.col("input_rows") / 3600.0))


def feed_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily health per feed: triggers, replays, batches, input rows, mean batch
    time and current stored alerts."""
    progress = _table(spark, folder, PROGRESS)
    order = Window.partitionBy("feed", "batch_id").orderBy("trigger_at", "progress_id")
    marked = progress.withColumn("_first", F.row_number().over(order) == 1)
    daily = marked.groupBy("feed", utc_day("trigger_at").alias("day")).agg(
        F.count(F.lit(1)).alias("triggers"),
        F.count_if(~F.col("_first")).alias("replays"),
        F.count_if(F.col("_first") & (F.col("num_input_rows") > 0)).alias("batches"),
        F.coalesce(F.sum(F.when(F.col("_first"), F.col("num_input_rows"))), F.lit(0)).alias("input_rows"),
        F.avg(F.col("add_batch_ms") / 1000.0).alias("mean_batch_seconds"),
    )
    alerts = H.alerts_by_day(H.current_rows(_table(spark, folder, KPI_HISTORY)))
    return (daily.join(alerts, ["feed", "day"], "left")
            .withColumn("alerts", F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint")))


def volume_progress_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Current volume KPIs that disagree with the first run's input row count."""
    current = H.current_rows(_table(spark, folder, KPI_HISTORY)).filter(F.col("name") == "data_volume")
    first = first_runs(_table(spark, folder, PROGRESS)).select("feed", "batch_id", "num_input_rows")
    joined = current.select("feed", "batch_id", F.col("kpi_value").alias("volume")).join(
        first, ["feed", "batch_id"], "left")
    bad = F.col("num_input_rows").isNull() | (F.col("volume") != F.col("num_input_rows").cast("double"))
    return joined.filter(bad)


# -- duration observations ---------------------------------------------------

def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum of observed durations per metric."""
    obs = _table(spark, folder, LATENCY)
    return obs.groupBy("metric").agg(F.count("seconds").alias("count"),
                                     F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("sum"))


def latency_histogram(spark: SparkSession, folder: str,
                      bounds: tuple[float, ...] = HISTOGRAM_BOUNDS) -> DataFrame:
    """Cumulative count of durations <= each bound, per metric."""
    obs = _table(spark, folder, LATENCY)
    s = F.col("seconds")
    counts = obs.groupBy("metric").agg(*[
        F.count_if(s.isNotNull() & (s <= F.lit(b))).alias(f"_le{i}") for i, b in enumerate(bounds)])
    return counts.select("metric", F.inline(F.array(*[
        F.struct(F.lit(float(b)).alias("le"), F.col(f"_le{i}").cast("bigint").alias("count"))
        for i, b in enumerate(bounds)])))


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile per metric and UTC day."""
    obs = _table(spark, folder, LATENCY).filter(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", list(QUANTILES), QUANTILE_ACCURACY)
    return (obs.groupBy("metric", utc_day("observed_at").alias("day")).agg(q.alias("_q"))
            .select("metric", "day", *[F.col("_q")[i].alias(n)
                                       for i, n in enumerate(("p50", "p90", "p99"))]))


def _tick_grid(spark: SparkSession, first: dt.datetime, last: dt.datetime, step_seconds: int) -> DataFrame:
    """The fixed grid of ticks of a report (a parameter of the report)."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr(f"INTERVAL {step_seconds} SECONDS"))).alias("ts"))


def trailing_mean(spark: SparkSession, folder: str, first: dt.datetime = TRAILING_FIRST_TICK,
                  last: dt.datetime = TRAILING_LAST_TICK, span_seconds: int = 3600) -> DataFrame:
    """Mean duration per metric over (t - 1 hour, t] at every hourly tick.

    Each observation belongs to exactly one tick (the next tick at or after
    it), so it is aggregated once; the tick grid is then generated per
    metric and left-joined, so ticks without observations are kept.
    """
    obs = _table(spark, folder, LATENCY)
    tick = next_tick("observed_at", F.lit(first), span_seconds)
    per_tick = (_observed(obs, first - dt.timedelta(seconds=span_seconds), last)
                .filter(F.col("seconds").isNotNull())
                .withColumn("ts", tick)
                .filter((F.col("ts") >= F.lit(first)) & (F.col("ts") <= F.lit(last)))
                .groupBy("metric", "ts").agg(F.count(F.lit(1)).alias("count"),
                                             F.sum("seconds").alias("_sum")))
    grid = obs.select("metric").distinct().withColumn("ts", F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr(f"INTERVAL {span_seconds} SECONDS"))))
    joined = grid.join(per_tick, ["metric", "ts"], "left")
    return joined.select("metric", "ts", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                         (F.col("_sum") / F.col("count")).alias("mean_seconds"))


def _observed(rows: DataFrame, after: dt.datetime, until: dt.datetime) -> DataFrame:
    """Observations in (after, until], a range the scan can use."""
    return rows.filter((F.col("observed_at") > F.lit(after)) & (F.col("observed_at") <= F.lit(until)))


def _latency_series(spark: SparkSession, folder: str, metric: str, span_seconds: int,
                    as_of: dt.datetime = AS_OF, hours: int = 24) -> DataFrame:
    """Mean duration of ``metric`` over (t - span, t] at hourly ticks of the last day.

    An observation counts for the hourly tick at or after it when it lies
    within ``span_seconds`` of that tick (spans are at most one hour).
    """
    first = as_of - dt.timedelta(hours=hours)
    obs = _observed(_table(spark, folder, LATENCY), first - dt.timedelta(seconds=span_seconds), as_of).filter(
        (F.col("metric") == metric) & F.col("seconds").isNotNull())
    tick = next_tick("observed_at", F.lit(first), 3600)
    near = (F.unix_micros(tick) - F.unix_micros("observed_at")) < F.lit(span_seconds * MICROS_PER_SECOND)
    per_tick = (obs.withColumn("ts", tick).filter(near)
                .groupBy("ts").agg(F.avg("seconds").alias("mean_seconds")))
    grid = _tick_grid(spark, first, as_of, 3600)
    return grid.join(per_tick, "ts", "left").select("ts", "mean_seconds")


def send_latency_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean send duration over the trailing minute at each hourly tick of the last day."""
    return _latency_series(spark, folder, "send", 60)


def window_latency_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean batch duration over the trailing five minutes at each hourly tick of the last day."""
    return _latency_series(spark, folder, "window", 300)


# -- gauges and counters -----------------------------------------------------

def _has_value() -> Column:
    """An update carries a value: neither NULL nor NaN."""
    return F.col("value").isNotNull() & ~F.isnan("value")


def sample_series(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                  span: dt.timedelta = SAMPLE_RANGE, step_seconds: int = SAMPLE_STEP_SECONDS) -> DataFrame:
    """Every gauge and counter sampled on a fixed grid, holding the last value.

    Each update is assigned to the first tick it is visible at (updates
    before the range go to the first tick); per (series, tick) only the last
    update survives, a partial aggregate. The few surviving rows per series
    are then carried forward over the ticks they cover.
    """
    start = as_of - span
    n_ticks = int(span.total_seconds() // step_seconds)
    ups = _table(spark, folder, GAUGES).filter(_has_value() & (F.col("updated_at") <= F.lit(as_of)))
    offset = F.unix_micros(next_tick("updated_at", F.lit(start), step_seconds)) - F.unix_micros(F.lit(start))
    idx = F.greatest(F.lit(0), (offset / F.lit(step_seconds * MICROS_PER_SECOND)).cast("long"))
    last = F.max_by("value", F.struct("updated_at", "value"))
    per_tick = ups.groupBy("series", "label", idx.alias("_i")).agg(last.alias("value"))
    nxt = F.lead("_i").over(Window.partitionBy("series", "label").orderBy("_i"))
    covered = per_tick.withColumn("_to", F.coalesce(nxt - 1, F.lit(n_ticks)))
    ticks = covered.withColumn("_t", F.explode(F.sequence("_i", "_to")))
    return ticks.select("series", "label", F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("_t") * F.lit(step_seconds * MICROS_PER_SECOND)).alias("ts"),
        "value")


def counter_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Total increase of each counter over all time, bridging restarts."""
    ups = _table(spark, folder, GAUGES).filter((F.col("kind") == "counter") & _has_value())
    return counter_increase_op(ups, ["series", "label"])


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of triggers in which a feed delivered nothing, and how long it was silent.

    Every empty trigger is numbered by the deliveries before it, so a run shares its
    number with the delivery before it, and the next number is the delivery after it.
    """
    records = _table(spark, folder, PROGRESS).select("feed", "progress_id", "trigger_at", "num_input_rows")
    empty = F.coalesce(F.col("num_input_rows") == 0, F.lit(False))
    numbered = running_count(records, ~empty, ["feed", "trigger_at", "progress_id"], "k").withColumn("empty", empty)
    runs = numbered.groupBy("feed", "k").agg(
        F.min_by(F.when(F.col("empty"), F.col("progress_id")), F.when(F.col("empty"), F.struct("trigger_at", "progress_id"))).alias("first_empty_id"),
        F.count_if("empty").alias("empty_triggers"),
        F.max(F.when(~F.col("empty"), F.col("trigger_at"))).alias("last_data_at"))
    after = runs.filter("last_data_at is not null").select(
        F.col("feed").alias("same_feed"), (F.col("k") - 1).alias("before"), F.col("last_data_at").alias("data_again_at"))
    silent = (F.unix_micros("data_again_at") - F.unix_micros("last_data_at")) / F.lit(float(MICROS_PER_SECOND))
    return (runs.filter("empty_triggers > 0")
            .join(after, F.col("feed").eqNullSafe(F.col("same_feed")) & (F.col("k") == F.col("before")), "left")
            .select("feed", "first_empty_id", "empty_triggers", "last_data_at", "data_again_at", silent.alias("silent_seconds")))
