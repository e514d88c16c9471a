"""Commands that write tables, read back."""

from pyspark.sql import functions as F

from tamperscope.__main__ import main


def test_publishing_writes_messages_rejects_and_durations(spark, odd, scratch):
    assert main(["publish", odd, f"{scratch}/out", "--clean"]) == 0
    read = {name: spark.read.parquet(f"{scratch}/out/{name}") for name in
            ("messages", "rejected", "gate_totals", "observations")}
    totals = {r["outcome"]: r["records"] for r in read["gate_totals"].collect()}
    assert read["messages"].count() == totals.pop("accepted") > 0
    reasons = {r["reject_reason"]: r["count"] for r in read["rejected"].groupBy("reject_reason").count().collect()}
    assert reasons == {k: v for k, v in totals.items() if v}
    assert [r["metric"] for r in read["observations"].collect()] == ["send"]


def test_batch_durations_are_appended(spark, odd, scratch):
    for _ in range(2):
        assert main(["save-durations", odd, f"{scratch}/durations"]) == 0
    expected = spark.read.parquet(f"{odd}/stream_progress.parquet").filter("num_input_rows > 0").count()
    assert spark.read.parquet(f"{scratch}/durations").count() == 2 * expected > 0


def test_following_messages_takes_only_new_ones(spark, odd, scratch):
    for _ in range(2):
        assert main(["follow", "ingest", odd, f"{scratch}/root"]) == 0
    archive = spark.read.parquet(f"{scratch}/root/archive")
    assert archive.count() == archive.select("row_key").distinct().count() > 0
    assert archive.agg(F.countDistinct("batch_id")).first()[0] == 1
    rejected = spark.read.parquet(f"{scratch}/root/quarantine")
    sent = spark.read.parquet(f"{odd}/tx_messages.parquet").select("topic_partition", "msg_offset").distinct()
    assert archive.count() + rejected.count() == sent.count()
