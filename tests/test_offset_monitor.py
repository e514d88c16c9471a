"""The monitor over offset ranges gives the same KPIs however the messages arrive."""

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from test_streams import drop_last_commit, stream_of
from tamperscope.operators import kpis as K
from tamperscope.operators.windows import clean_measures
from tamperscope.sources.tables import MESSAGE_SCHEMA
from tamperscope.streaming import offset_monitor
from tamperscope.streaming.ingest import archive_rows, check, dedup_deliveries
from tamperscope.streaming.runner import finish

COLUMNS = ["batch_id", "kpi_name", "kpi_value", "threshold", "is_anomaly"]


def kpis_of_table(messages):
    """The KPIs of all batches at once."""
    accepted = archive_rows(check(dedup_deliveries(messages)), keep=["msg_offset"])
    rows = accepted.select(F.floor(F.col("msg_offset") / 100).alias("batch_id"), "price", "quantity")
    return K.integrity_kpis(clean_measures(rows), "batch_id").select(*COLUMNS)


@pytest.mark.parametrize("group_batches", [1000, 3])
def test_any_order_restart_and_replay_give_the_same_kpis(spark, odd, scratch, monkeypatch, group_batches):
    monkeypatch.setattr(offset_monitor, "GROUP_BATCHES", group_batches)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{odd}/tx_messages.parquet").cache()
    # Newest offsets first, then a mix with repeats, then the rest: every batch changes later on.
    offset = F.col("msg_offset")
    middle = messages.approxQuantile("msg_offset", [0.5], 0.01)[0]
    parts = [messages.filter((offset > middle) & (offset % 3 != 0)), messages.filter(offset % 5 == 0),
             messages.filter((offset % 3 == 0) | (offset <= middle))]
    for number, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if number == 2:
            drop_last_commit(f"{scratch}/root/_checkpoint")
        finish(offset_monitor.start_offset_monitor(stream_of(spark, f"{scratch}/in", MESSAGE_SCHEMA), f"{scratch}/root"))
    found = offset_monitor.current_kpis(spark, f"{scratch}/root").select(*COLUMNS)
    expected = kpis_of_table(messages)
    assert normalized(map(tuple, found.collect())) == normalized(map(tuple, expected.collect()))
    archive = spark.read.parquet(f"{scratch}/root/archive")
    rejected = spark.read.parquet(f"{scratch}/root/quarantine")
    assert archive.count() == archive.select("row_key").distinct().count()
    assert archive.count() + rejected.count() == messages.select("topic_partition", "msg_offset").distinct().count()
    assert spark.read.parquet(f"{scratch}/root/observations").count() == 3


def test_a_stop_between_two_tables_loses_nothing(spark, odd, scratch, monkeypatch):
    """The first run fails after the archive is written; the next one goes on from there."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{odd}/tx_messages.parquet")
    messages.coalesce(1).write.parquet(f"{scratch}/in")

    def run():
        finish(offset_monitor.start_offset_monitor(stream_of(spark, f"{scratch}/in", MESSAGE_SCHEMA), f"{scratch}/root"))
    with monkeypatch.context() as broken:
        broken.setattr(offset_monitor.K, "with_drift", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    run()
    found = offset_monitor.current_kpis(spark, f"{scratch}/root").select(*COLUMNS)
    assert normalized(map(tuple, found.collect())) == normalized(map(tuple, kpis_of_table(messages).collect()))


def test_the_archive_is_not_read_again_for_each_pass_over_a_batch(spark, odd, scratch, monkeypatch):
    """Both passes of a profile find its rows persisted, also when a batch has earlier rows."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{odd}/tx_messages.parquet")
    profile, files = K.window_profile, []

    def watched(rows, *rest):
        files.append(rows.inputFiles())
        return profile(rows, *rest)
    for half in (0, 1):
        messages.filter(F.col("msg_offset") % 2 == half).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        with monkeypatch.context() as watching:
            watching.setattr(offset_monitor.K, "window_profile", watched)
            finish(offset_monitor.start_offset_monitor(stream_of(spark, f"{scratch}/in", MESSAGE_SCHEMA), f"{scratch}/root"))
    assert files == [[], []]
    found = offset_monitor.current_kpis(spark, f"{scratch}/root").select(*COLUMNS)
    assert normalized(map(tuple, found.collect())) == normalized(map(tuple, kpis_of_table(messages).collect()))
