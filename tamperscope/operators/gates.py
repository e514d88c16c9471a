"""Repairs and gates applied to transactions before they are published.

Order matters: repair price, repair quantity, then the price gate, then the
category gate. A rejected row carries the first gate that rejected it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamperscope.functions.columns import nan_to_null

#: Categories accepted by the category gate, compared exactly.
ALLOWED_CATEGORIES = ("electronics", "apparel", "grocery", "books", "household")

#: Prices above this cap are rejected; exactly the cap passes.
PRICE_CAP = 5000.0

#: A negative price is repaired to one cent; a quantity below one to one.
REPAIRED_PRICE = 0.01
MIN_QUANTITY = 1

OUTCOMES = ("accepted", "price", "category")


def repair_price(df: DataFrame) -> DataFrame:
    """Negative price -> 0.01; zero and other values unchanged; NaN -> NULL."""
    p = nan_to_null(F.col("price"))
    return df.withColumn("price", F.when(p < 0, F.lit(REPAIRED_PRICE)).otherwise(p))


def repair_quantity(df: DataFrame) -> DataFrame:
    """Quantity below one -> one; NULL stays NULL."""
    q = F.col("quantity")
    return df.withColumn("quantity",
                         F.when(q < MIN_QUANTITY, F.lit(MIN_QUANTITY)).otherwise(q).cast("int"))


def price_reject(cap: float = PRICE_CAP) -> Column:
    return F.col("price") > F.lit(cap)


def category_reject(allowed: Sequence[str] = ALLOWED_CATEGORIES) -> Column:
    return ~F.coalesce(F.col("category").isin(list(allowed)), F.lit(False))


def gate_price(df: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Add reject_reason 'price' for repaired prices above the cap; NULL passes."""
    reason = F.when(F.coalesce(price_reject(cap), F.lit(False)), F.lit("price"))
    return df.withColumn("reject_reason", reason).withColumn(
        "accepted", F.col("reject_reason").isNull())


def gate(df: DataFrame, cap: float = PRICE_CAP,
         allowed: Sequence[str] = ALLOWED_CATEGORIES) -> DataFrame:
    """Add reject_reason ('price', checked first, then 'category') and accepted."""
    reason = (F.when(F.coalesce(price_reject(cap), F.lit(False)), F.lit("price"))
              .when(category_reject(allowed), F.lit("category")))
    return df.withColumn("reject_reason", reason).withColumn(
        "accepted", F.col("reject_reason").isNull())


def repaired_and_gated(df: DataFrame, cap: float = PRICE_CAP,
                       allowed: Sequence[str] = ALLOWED_CATEGORIES) -> DataFrame:
    """Repair price and quantity, then apply both gates."""
    return gate(repair_quantity(repair_price(df)), cap, allowed)


def split(gated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and the rejected side output (with reject_reason)."""
    return (gated.filter("accepted").drop("accepted", "reject_reason"),
            gated.filter(~F.col("accepted")).drop("accepted"))


def gate_totals(gated: DataFrame) -> DataFrame:
    """One row per outcome ('accepted', 'price', 'category'), zero counts included.

    One global aggregate (partial per task) then three rows, so every
    outcome appears even when it has no rows.
    """
    r = F.col("reject_reason")
    counts = gated.agg(
        F.count_if(r.isNull()).alias("accepted"),
        F.count_if(r == "price").alias("price"),
        F.count_if(r == "category").alias("category"),
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("records"))
        for o in OUTCOMES])))


def sent_by_user(accepted: DataFrame) -> DataFrame:
    """Accepted rows per user and label (NULL label its own group)."""
    return accepted.groupBy("user_id", "is_poisoned").agg(F.count(F.lit(1)).alias("records"))


def attacks_by_type(accepted: DataFrame) -> DataFrame:
    """Accepted poisoned rows per attack type (NULL type its own group)."""
    return (accepted.filter(F.col("is_poisoned"))
            .groupBy("attack_type").agg(F.count(F.lit(1)).alias("attacks")))


def latest_by_user(accepted: DataFrame) -> DataFrame:
    """Each user's last accepted row by (event_time, tx_id, row_key).

    ``max_by`` is a partial aggregate, so a user with a large share of rows
    is reduced on the map side before the shuffle.
    """
    last = F.max_by(F.struct("event_time", "row_key", "price", "quantity"),
                    F.struct("event_time", "tx_id", "row_key"))
    return (accepted.groupBy("user_id").agg(last.alias("_last"))
            .select("user_id", "_last.event_time", "_last.row_key", "_last.price",
                    "_last.quantity"))
