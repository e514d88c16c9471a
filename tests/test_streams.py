"""Streams equal the table result, also after a stop, a restart and a replayed batch."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import normalized
from tamperscope.plans import archive_kpis as AK
from tamperscope.plans import messages as PM
from tamperscope.plans import publishing as PB
from tamperscope.sources.tables import ARCHIVE_SCHEMA, MESSAGE_SCHEMA
from tamperscope.streaming import archive_streams as S
from tamperscope.streaming import ingest as I
from tamperscope.streaming import monitor as MON
from tamperscope.streaming.runner import finish

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def split_into_files(table_path, landing, parts, order):
    """Write a table as ``parts`` files, in ``order``, to feed a file stream."""
    os.makedirs(landing, exist_ok=True)
    table = pq.read_table(table_path).sort_by([(order, "ascending")])
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        files.append((path, table.slice(i * step, step)))
    return files


def drop_last_commit(checkpoint):
    """Forget the last committed batch so the restarted query runs it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def stream_of(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing)


def test_drift_gate_totals_and_latest_survive_restart_and_replay(spark, odd, scratch):
    landing = os.path.join(scratch, "archive")
    files = split_into_files(os.path.join(odd, "tx_archive.parquet"), landing, 4, "row_key")
    ck = {n: os.path.join(scratch, f"ck_{n}") for n in ("drift", "gate", "latest")}

    def run():
        finish(S.start_stream_drift(stream_of(spark, landing, ARCHIVE_SCHEMA), f"{scratch}/stats",
                                    f"{scratch}/drift", ck["drift"]))
        finish(S.start_gate_totals(stream_of(spark, landing, ARCHIVE_SCHEMA), f"{scratch}/gate", ck["gate"]))
        finish(S.start_latest_by_user(stream_of(spark, landing, ARCHIVE_SCHEMA), f"{scratch}/latest",
                                      ck["latest"]))

    for path, part in files[:2]:
        pq.write_table(part, path)
    run()
    for path, part in files[2:]:
        pq.write_table(part, path)
    run()
    for c in ck.values():
        drop_last_commit(c)
    run()

    expected_drift = AK.drift_price(spark, odd).select(
        "window_start", F.lit("price").alias("field"), "value", "is_anomaly").unionByName(
        AK.drift_quantity(spark, odd).select(
            "window_start", F.lit("quantity").alias("field"), "value", "is_anomaly"))
    assert rows(spark.read.parquet(f"{scratch}/drift").select(
        "window_start", "field", "value", "is_anomaly")) == rows(expected_drift)
    assert rows(spark.read.parquet(f"{scratch}/gate").select("outcome", "records")) == rows(
        PB.gate_totals(spark, odd))
    assert rows(S.read_latest(spark, f"{scratch}/latest").select(
        "user_id", "event_time", "row_key", "price", "quantity")) == rows(PB.latest_by_user(spark, odd))


def test_ingest_and_event_monitor_survive_restart_and_replay(spark, odd, scratch):
    landing = os.path.join(scratch, "messages")
    files = split_into_files(os.path.join(odd, "tx_messages.parquet"), landing, 3, "msg_timestamp")
    monitor_root, ingest_root = os.path.join(scratch, "monitor"), os.path.join(scratch, "ingest")

    def run():
        finish(I.start_ingest(stream_of(spark, landing, MESSAGE_SCHEMA), f"{ingest_root}/archive",
                              f"{ingest_root}/quarantine", f"{ingest_root}/_checkpoint"))
        finish(MON.start_event_window_monitor(stream_of(spark, landing, MESSAGE_SCHEMA), monitor_root))

    pq.write_table(files[0][1], files[0][0])
    run()
    for path, part in files[1:]:
        pq.write_table(part, path)
    run()
    drop_last_commit(f"{ingest_root}/_checkpoint")
    drop_last_commit(f"{monitor_root}/_checkpoint")
    run()

    archive = spark.read.parquet(f"{ingest_root}/archive").drop("batch_id", "ingested_at")
    accepted = PM.ingest_messages_batch(spark, odd).drop("ingested_at")
    assert archive.count() == archive.select("row_key").distinct().count()
    assert rows(archive) == rows(accepted)

    from tamperscope.operators.windows import HOUR, clean_measures, tumble
    batch_kpis = AK.kpis_of_rows(tumble(clean_measures(accepted.select("event_time", "price", "quantity")), HOUR))
    stream_kpis = spark.read.parquet(f"{monitor_root}/kpis").select(*AK.KPI_COLUMNS)
    assert rows(stream_kpis) == rows(batch_kpis)


def test_dedup_stream_writes_each_message_once(spark, odd, scratch):
    landing = os.path.join(scratch, "messages")
    files = split_into_files(os.path.join(odd, "tx_messages.parquet"), landing, 3, "msg_timestamp")
    for path, part in files:
        pq.write_table(part, path)
    finish(I.start_dedup(stream_of(spark, landing, MESSAGE_SCHEMA), f"{scratch}/out", f"{scratch}/ck"))
    out = spark.read.parquet(f"{scratch}/out").select("topic_partition", "msg_offset", "msg_timestamp", "value")
    expected = spark.read.parquet(os.path.join(odd, "tx_messages.parquet")).dropDuplicates(
        ["topic_partition", "msg_offset"]).select("topic_partition", "msg_offset", "msg_timestamp", "value")
    assert rows(out) == rows(expected)


def test_kpi_table_replaces_rerun_windows(spark, odd, scratch):
    table = os.path.join(scratch, "kpis")
    kpis = AK.integrity_kpis(spark, odd)
    AK.save_kpis(kpis, table)
    first_day = kpis.agg(F.min("window_start")).first()[0]
    # rerun only the first three windows, with changed values
    rerun = kpis.filter(F.col("window_start") < F.lit(first_day) + F.expr("INTERVAL 3 HOURS")).withColumn(
        "kpi_value", F.col("kpi_value") + 1)
    AK.save_kpis(rerun, table)
    stored = spark.read.parquet(table).drop("window_day")
    assert stored.count() == kpis.count()
    changed = stored.join(kpis.withColumnRenamed("kpi_value", "old"), ["window_start", "kpi_name"])
    assert changed.filter(F.col("kpi_value") != F.col("old")).count() == rerun.count()


def test_progress_rows_of_a_query(spark, odd, scratch):
    from tamperscope.streaming.progress import batch_observations, progress_rows
    landing = os.path.join(scratch, "archive")
    for path, part in split_into_files(os.path.join(odd, "tx_archive.parquet"), landing, 3, "row_key"):
        pq.write_table(part, path)
    query = S.start_gate_totals(stream_of(spark, landing, ARCHIVE_SCHEMA), f"{scratch}/gate", f"{scratch}/ck")
    finish(query)
    progress = progress_rows(spark, query, "feed_a")
    assert progress.filter("num_input_rows > 0").count() == 3
    assert progress.agg(F.sum("num_input_rows")).first()[0] == spark.read.parquet(
        os.path.join(odd, "tx_archive.parquet")).count()
    assert batch_observations(progress).count() == 3


def test_recent_batches_reach_back_across_groups(spark, scratch):
    table = os.path.join(scratch, "batch_stats")
    ids = [1, 2, 3, 999, 1000, 2500, 3001]
    for b in ids:
        spark.createDataFrame([(b * 1.0,)], "mean_price double").write.parquet(
            f"{table}/batch_group={b // MON.STATS_GROUP}/batch_id={b}")

    def got(batch_id, count):
        return [r["batch_id"] for r in MON.recent_batches(spark, table, batch_id, count).collect()]

    assert got(3001, 5) == [3001, 2500, 1000, 999, 3]
    assert got(2500, 2) == [2500, 1000]
    # a replay of an earlier batch ignores the batches written after it
    assert got(1000, 3) == [1000, 999, 3]
    assert got(3001, 20) == sorted(ids, reverse=True)
    # group 4 holds nothing yet: the batch reads back into earlier groups
    assert got(4100, 2) == [3001, 2500]


def write_archive_file(path, times):
    """One archive file whose rows carry the given event times (None for NULL)."""
    n = len(times)
    pq.write_table(pa.table({
        "row_key": pa.array(range(n), pa.int64()),
        "tx_id": pa.array([f"TX{i:05d}" for i in range(n)]),
        "user_id": pa.array(["u1"] * n),
        "event_time": pa.array(times, pa.timestamp("us", tz="UTC")),
        "price": pa.array([10.0] * n),
        "quantity": pa.array([1] * n, pa.int32()),
        "category": pa.array(["books"] * n),
        "is_poisoned": pa.array([False] * n),
        "attack_type": pa.array([None] * n, pa.string()),
        "ingested_at": pa.array(times, pa.timestamp("us", tz="UTC")),
    }), path)


def brute_window_counts(batches, width, lateness, late_by_previous, closed_only=True):
    """Counts per window of a file stream read one file per batch.

    The watermark of batch b is the largest event time of the batches before
    it minus ``lateness``. A row is dropped when its window ended at or before
    the watermark used for late rows: that of the previous batch or of its
    own. With ``closed_only`` a window is emitted once the final watermark
    has passed its end; otherwise every window with a counted row is.
    """
    def watermark(b):
        seen = [t for batch in batches[:max(b, 0)] for t in batch if t is not None]
        return max(seen) - lateness if seen else None

    counts = {}
    for b, batch in enumerate(batches):
        cut = watermark(b - 1) if late_by_previous else watermark(b)
        for t in batch:
            if t is None:
                continue
            start = t - dt.timedelta(seconds=(t - EPOCH).total_seconds() % width)
            if cut is not None and start + dt.timedelta(seconds=width) <= cut:
                continue
            counts[start] = counts.get(start, 0) + 1
    final = watermark(len(batches))
    return sorted((s, s + dt.timedelta(seconds=width), n) for s, n in counts.items()
                  if not closed_only or s + dt.timedelta(seconds=width) <= final)


def at(h, m, s):
    return dt.datetime(2025, 3, 1, h, m, s, tzinfo=dt.timezone.utc)


WATERMARK_BATCHES = [
        # a repeated row counts twice; a NULL event time falls in no window
        [at(0, 0, 5), at(0, 0, 50), at(0, 0, 50), at(0, 1, 40), at(0, 3, 0), None],
        [at(1, 0, 0), at(1, 0, 30), at(0, 2, 10)],
        [at(1, 1, 0), at(0, 55, 0)],
        # far behind the watermark: dropped
        [at(0, 0, 30), at(0, 49, 0), at(1, 20, 0)],
        # windows still open when the stream ends are not emitted
        [at(1, 19, 59), at(1, 12, 0)],
]


def counted_windows(spark, table):
    return sorted((r["window_start"].replace(tzinfo=dt.timezone.utc),
                   r["window_end"].replace(tzinfo=dt.timezone.utc), r["n"])
                  for r in spark.read.parquet(table).collect())


def test_window_counts_close_by_watermark_and_drop_late_rows(spark, scratch):
    landing = os.path.join(scratch, "archive")
    os.makedirs(landing)
    batches = WATERMARK_BATCHES
    for i, times in enumerate(batches):
        write_archive_file(os.path.join(landing, f"part-{i:03d}.parquet"), times)
    lateness = dt.timedelta(minutes=10)
    expected = brute_window_counts(batches, 90, lateness, late_by_previous=True)
    # the rows are placed so that either late-row rule gives the same counts
    assert expected == brute_window_counts(batches, 90, lateness, late_by_previous=False)
    out, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    finish(S.start_window_counts(stream_of(spark, landing, ARCHIVE_SCHEMA), out, ck))
    assert counted_windows(spark, out) == expected
    assert [n for _, _, n in expected] == [3, 2, 1, 1, 3]


def test_final_window_counts_keep_open_windows_and_survive_replay(spark, scratch):
    landing = os.path.join(scratch, "archive")
    os.makedirs(landing)
    batches = WATERMARK_BATCHES
    lateness = dt.timedelta(minutes=10)
    expected = brute_window_counts(batches, 90, lateness, True, closed_only=False)
    assert expected == brute_window_counts(batches, 90, lateness, False, closed_only=False)
    out, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")

    def run():
        finish(S.start_window_counts_final(stream_of(spark, landing, ARCHIVE_SCHEMA), out, ck))

    for i, times in enumerate(batches[:3]):
        write_archive_file(os.path.join(landing, f"part-{i:03d}.parquet"), times)
    run()
    for i, times in enumerate(batches[3:], start=3):
        write_archive_file(os.path.join(landing, f"part-{i:03d}.parquet"), times)
    run()
    drop_last_commit(ck)
    run()
    got = counted_windows(spark, out)
    assert got == expected
    # the two windows still open at the end are there
    assert [n for _, _, n in expected] == [3, 2, 1, 1, 3, 1, 2]


def test_batch_monitor_kpis_equal_table_kpis_per_batch(spark, odd, scratch):
    from tamperscope.operators import kpis as K
    from tamperscope.operators.windows import clean_measures

    landing = os.path.join(scratch, "messages")
    files = split_into_files(os.path.join(odd, "tx_messages.parquet"), landing, 4, "msg_timestamp")
    root = os.path.join(scratch, "monitor")

    def run():
        finish(MON.start_batch_monitor(stream_of(spark, landing, MESSAGE_SCHEMA), root))

    for path, part in files[:2]:
        pq.write_table(part, path)
    run()
    for path, part in files[2:]:
        pq.write_table(part, path)
    run()
    drop_last_commit(f"{root}/_checkpoint")
    run()

    archive = spark.read.parquet(f"{root}/archive")
    accepted = PM.ingest_messages_batch(spark, odd)
    assert archive.count() == accepted.count()
    assert archive.select("batch_id").distinct().count() == 4
    expected = K.integrity_kpis(clean_measures(archive.select("batch_id", "price", "quantity")),
                                "batch_id")
    got = spark.read.parquet(f"{root}/kpis").select(
        "batch_id", "kpi_name", "kpi_value", "threshold", "is_anomaly")
    assert got.count() == 6 * 4
    assert rows(got) == rows(expected)


def test_first_deliveries_survive_any_order(spark, sf001, scratch):
    """Partitions read one after the other, newest first: nothing is late."""
    from tamperscope.streaming.ingest import dedup_deliveries, start_dedup
    from tamperscope.streaming.runner import finish
    messages = spark.read.parquet(f"{sf001}/tx_messages.parquet")
    partitions = sorted(r[0] for r in messages.select("topic_partition").distinct().collect())
    for partition in partitions:
        part = messages.filter(messages.topic_partition == partition)
        for newest in (True, False):
            cut = part.approxQuantile("msg_offset", [0.5], 0.01)[0]
            half = part.filter(part.msg_offset > cut) if newest else part.filter(part.msg_offset <= cut)
            half.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            stream = spark.readStream.schema(messages.schema).parquet(f"{scratch}/in")
            finish(start_dedup(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert spark.read.parquet(f"{scratch}/out").count() == dedup_deliveries(messages).count()
