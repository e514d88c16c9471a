"""Labelled, reproducible faults injected into an existing transaction table.

Rows are picked for attack and their attack type is chosen from hashes of
the transaction id, so the same table always gets the same attacks, under
any partitioning or retry. The order is: assign labels, inject outliers,
inject drift, inject noise (label flipping changes labels only), then the
usual repairs and gates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamperscope.functions.columns import nan_to_null, round2
from tamperscope.functions.hashing import gaussian, uniform
from tamperscope.operators.ordered import running_count

#: Attack types, in the order the type draw indexes them (0 to 3).
ATTACK_TYPES = ("outlier_injection", "gradual_drift", "label_flipping", "random_noise")

#: Share of rows picked for attack.
ATTACK_RATE = 0.15
SEED = 42

#: Outlier injection: price uniform in [5,000, 15,000) or quantity 500 to 1,000.
OUTLIER_PRICE_BASE, OUTLIER_PRICE_SPAN = 5000.0, 10000.0
OUTLIER_QUANTITY_BASE, OUTLIER_QUANTITY_SPAN = 500, 501
#: Random noise: Gaussian sigma for price and quantity.
NOISE_PRICE_SIGMA, NOISE_QUANTITY_SIGMA = 50.0, 3.0

#: Order in which attacked rows are counted for the drift level.
EVENT_ORDER = ("event_time", "tx_id", "row_key")


def assign_attacks(df: DataFrame, rate: float = ATTACK_RATE, seed: int = SEED,
                   key: str = "tx_id") -> DataFrame:
    """Replace is_poisoned and attack_type with hash-drawn labels.

    is_poisoned = u('hit') < rate; attack_type = ATTACK_TYPES[floor(4 u('type'))]
    for poisoned rows, else NULL. Rows with equal keys get equal labels.
    """
    hit = F.coalesce(uniform(key, "hit", seed) < F.lit(rate), F.lit(False))
    index = F.floor(uniform(key, "type", seed) * len(ATTACK_TYPES)).cast("int")
    kind = F.element_at(F.array(*[F.lit(t) for t in ATTACK_TYPES]), index + 1)
    return df.withColumns({
        "is_poisoned": hit,
        "attack_type": F.when(hit, kind).otherwise(F.lit(None).cast("string")),
    })


def inject_outliers(df: DataFrame, seed: int = SEED, key: str = "tx_id") -> DataFrame:
    """outlier_injection rows get a huge price or a huge quantity, with equal odds."""
    mine = F.col("attack_type") == "outlier_injection"
    side = uniform(key, "side", seed) < 0.5
    mag = uniform(key, "mag", seed)
    price = round2(F.lit(OUTLIER_PRICE_BASE) + F.lit(OUTLIER_PRICE_SPAN) * mag)
    quantity = (F.lit(OUTLIER_QUANTITY_BASE) + F.floor(F.lit(OUTLIER_QUANTITY_SPAN) * mag)).cast("int")
    return df.withColumns({
        "price": F.when(mine & side, price).otherwise(F.col("price")),
        "quantity": F.when(mine & ~side, quantity).otherwise(F.col("quantity")),
    })


def with_attack_ordinal(df: DataFrame, out: str = "k") -> DataFrame:
    """k = number of poisoned rows (any type) up to and including this row, in
    (event_time, tx_id, row_key) order. It never resets."""
    return running_count(df, F.col("is_poisoned"), list(EVENT_ORDER), out)


def inject_drift(df_with_k: DataFrame) -> DataFrame:
    """gradual_drift rows: price + k/2 (rounded to cents), quantity + floor(k/10)."""
    mine = F.col("attack_type") == "gradual_drift"
    k = F.col("k")
    return df_with_k.withColumns({
        "price": F.when(mine, round2(F.col("price") + k / 2)).otherwise(F.col("price")),
        "quantity": F.when(mine, (F.col("quantity") + F.floor(k / 10)).cast("int"))
                     .otherwise(F.col("quantity")),
    })


def inject_noise(df: DataFrame, seed: int = SEED, key: str = "tx_id") -> DataFrame:
    """random_noise rows: price = |price + 50 g|, quantity = max(1, quantity + trunc(3 g))."""
    mine = F.col("attack_type") == "random_noise"
    g_q = F.lit(NOISE_QUANTITY_SIGMA) * gaussian(key, "q", seed)
    step = F.when(g_q >= 0, F.floor(g_q)).otherwise(F.ceil(g_q))
    price = round2(F.abs(F.col("price") + F.lit(NOISE_PRICE_SIGMA) * gaussian(key, "p", seed)))
    q = F.col("quantity")
    quantity = F.when(q.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(1), (q + step).cast("int")))
    return df.withColumns({
        "price": F.when(mine, price).otherwise(F.col("price")),
        "quantity": F.when(mine, quantity).otherwise(q).cast("int"),
    })


def attack(df: DataFrame, rate: float = ATTACK_RATE, seed: int = SEED) -> DataFrame:
    """All attacks in order. NaN prices are treated as missing.

    Only attacked rows change, and for an attacked row the running count k
    is its rank among attacked rows. So clean rows pass straight through,
    and only the attacked share (about 15%) is ranked in event order; the
    two parts are put back together with a union, without a join.
    """
    labelled = assign_attacks(df.withColumn("price", nan_to_null(F.col("price"))), rate, seed)
    clean = labelled.filter(~F.col("is_poisoned"))
    hit = labelled.filter(F.col("is_poisoned"))
    ranked = running_count(hit, F.lit(True), list(EVENT_ORDER), "k")
    attacked = inject_noise(inject_drift(inject_outliers(ranked, seed)), seed).drop("k")
    return clean.unionByName(attacked)
