"""Score transaction messages for their chance of being poisoned, as they stream in.

The model sees one transaction at a time, so a score depends neither on arrival order nor
on other messages, and never on the labels a message carries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamperscope.operators.windows import FIELDS, clean_measures
from tamperscope.streaming.ingest import archive_rows, check, dedup_deliveries
from tamperscope.streaming.runner import start

#: Values above this quantile of the clean rows count as large.
USUAL_QUANTILE = 0.99


def _features(usual: dict[str, float]) -> SQLTransformer:
    """How far each field is above its usual range, on a log scale, and whether it is missing."""
    columns = []
    for field in FIELDS:
        known = f"({field} IS NOT NULL AND NOT isnan({field}))"
        excess = f"ln(1 + least(greatest(CAST({field} AS DOUBLE), 0D), 1e12D)) - ln(1 + {max(usual[field], 0.0)!r}D)"
        columns += [f"CASE WHEN {known} THEN greatest({excess}, 0D) ELSE 0D END AS excess_{field}",
                    f"CASE WHEN {known} THEN 0D ELSE 1D END AS missing_{field}",
                    f"CASE WHEN {known} AND {field} <= 0 THEN 1D ELSE 0D END AS low_{field}"]
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def train_message_model(archive: DataFrame, path: str) -> PipelineModel:
    """Learn from the labelled rows of an archive, save the model to ``path`` and load it.

    The model holds its own feature statement, so applying it needs no other settings.
    Without rows of both labels every transaction gets the same score.
    """
    labelled = clean_measures(archive.select("is_poisoned", *FIELDS)).filter("is_poisoned is not null")
    quantiles = labelled.filter("not is_poisoned").agg(
        *[F.percentile_approx(F.col(f).cast("double"), USUAL_QUANTILE).alias(f) for f in FIELDS]).first()
    names = [f"{kind}_{f}" for f in FIELDS for kind in ("excess", "missing", "low")]
    stages = [_features({f: quantiles[f] or 0.0 for f in FIELDS}), VectorAssembler(inputCols=names, outputCol="features"),
              LogisticRegression(labelCol="label", maxIter=50, regParam=0.001)]
    rows = labelled.withColumn("label", F.col("is_poisoned").cast("double")).drop("is_poisoned")
    Pipeline(stages=stages).fit(rows).write().save(path)
    return PipelineModel.load(path)


def score_transactions(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """row_key, event_time and score of each row; works on tables and streams."""
    scored = model.transform(rows.select("row_key", "event_time", *FIELDS))
    return scored.select("row_key", "event_time", vector_to_array("probability")[1].alias("score"))


def start_scoring(messages: DataFrame, model: PipelineModel, out: str, checkpoint: str, trigger: dict | None = None):
    """Append the scores of accepted messages to the table ``out``, once for each message."""
    scored = score_transactions(archive_rows(check(dedup_deliveries(messages))), model)
    return start(scored.writeStream.format("parquet").option("path", out), checkpoint, trigger)
