"""A learned poisoning score from window features and stored labels.

Each row is described by how it sits in its hourly window (z-scores,
distance from the window mean relative to the mean, outlier flags) and by
the window itself (size, outlier share, drift of its means). A logistic
regression from Spark ML is trained on labelled rows of a training split
and scores every row. The split is a hash of the row key, so it is the same
on every run and under any partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamperscope.operators import kpis as K
from tamperscope.operators.windows import FIELDS, window_stats
from tamperscope.sources.tables import in_parts

FEATURES = [
    "z_price", "z_quantity", "rel_price", "rel_quantity", "log_price", "log_quantity",
    "price_outlier_f", "quantity_outlier_f", "missing_price", "missing_quantity",
    "log_n", "window_outlier_share", "drift_price", "drift_quantity",
]
#: Share of rows (by hash of the row key) held out from training.
HOLDOUT_BUCKETS = 5
HOLDOUT_OF = 100 // HOLDOUT_BUCKETS


def row_features(rows: DataFrame, key: str = "window_start") -> DataFrame:
    """Feature columns for rows that carry the window key, row_key and fields
    (NaN already NULL).

    The rows are dealt over tasks of bounded size before they get their features, which
    training reads many times and which are much wider than the stored rows.
    """
    stats = window_stats(rows.select(key, *FIELDS), key)
    profile = K.with_drift(K.window_profile(rows.select(key, *FIELDS), key), key)
    window_cols = profile.select(
        key, (F.col("outliers_price") + F.col("outliers_quantity")).alias("_out"),
        "drift_price", "drift_quantity")
    scored = K.flag_outliers(K.attach_window_stats(in_parts(rows), stats, key))
    scored = K.attach_window_stats(scored, window_cols, key)
    cols = {}
    for f in FIELDS:
        x = F.col(f).cast("double")
        mean = F.col(f"mean_{f}")
        cols[f"z_{f}"] = F.coalesce(F.col(f"z_{f}"), F.lit(0.0))
        cols[f"rel_{f}"] = F.coalesce((x - mean) / F.greatest(F.abs(mean), F.lit(1.0)), F.lit(0.0))
        cols[f"log_{f}"] = F.coalesce(F.signum(x) * F.log1p(F.abs(x)), F.lit(0.0))
        cols[f"{f}_outlier_f"] = F.col(f"{f}_outlier").cast("double")
        cols[f"missing_{f}"] = x.isNull().cast("double")
    cols["log_n"] = F.log1p(F.col("n").cast("double"))
    cols["window_outlier_share"] = F.col("_out") / (F.col("n") * 2.0)
    return scored.withColumns(cols)


def split_column(row_key: str = "row_key") -> F.Column:
    """'test' for about one row in five (by hash of the row key), else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(row_key)), F.lit(100))
    return F.when(bucket < HOLDOUT_OF, F.lit("test")).otherwise(F.lit("train"))


def fit(train: DataFrame, label: str = "is_poisoned") -> PipelineModel:
    """Fit a logistic regression (features standardized inside the fit) on
    labelled training rows."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50,
                               regParam=0.001, standardization=True)
    labelled = train.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, model]).fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``score``: the model's probability that the row is poisoned."""
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability", "prediction")
