"""What the monitor sees of attacks: which kinds, how soon, and what is behind an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.functions.columns import nan_to_null
from tamperscope.operators import attacks as A
from tamperscope.operators import gates as G
from tamperscope.operators import kpis as K
from tamperscope.operators.joins import sized_for_broadcast
from tamperscope.operators.ordered import running_count
from tamperscope.operators.runs import adjacent_runs
from tamperscope.operators.windows import FIELDS, HOUR, tumble, window_stats
from tamperscope.plans.archive_kpis import add_window_end, hourly_rows, integrity_kpis, scored_rows
from tamperscope.session import checkpoint_root, use_utc
from tamperscope.sources.tables import ARCHIVE, read_table

#: An hour is attacked when one labelled row in so many, or more, is poisoned.
ATTACKED_ONE_IN = 20
NO_ATTACK, SAME_VALUES = "none", "label_flipping"


def _joined_stats(shared: DataFrame, own: DataFrame, scenarios: list[str]) -> DataFrame:
    """Window statistics of every scenario, from those of the rows that all scenarios have
    in common and those of its own rows."""
    key = ["window_start", "scenario"]
    shared = shared.drop("scenario").withColumn("scenario", F.explode(F.array(*map(F.lit, scenarios))))
    both = shared.alias("a").join(own.alias("b"), key, "full")
    columns = [(F.coalesce("a.n", F.lit(0)) + F.coalesce("b.n", F.lit(0))).alias("n")]
    for f in FIELDS:
        (n1, m1, s1), (n2, m2, s2) = ([F.coalesce(f"{side}.{name}_{f}", F.lit(0)) for name in ("values", "mean", "sd")]
                                      for side in "ab")
        n = n1 + n2
        mean = F.when(n > 0, (n1 * m1 + n2 * m2) / n).otherwise(0.0)
        squares = (F.greatest(n1 - 1, F.lit(0)) * s1 * s1 + F.greatest(n2 - 1, F.lit(0)) * s2 * s2
                   + F.when(n > 0, (m1 - m2) * (m1 - m2) * n1 * n2 / n).otherwise(0.0))
        columns += [mean.alias(f"mean_{f}"), F.when(n > 1, F.sqrt(squares / (n - 1))).otherwise(0.0).alias(f"sd_{f}"),
                    F.greatest(f"a.max_{f}", f"b.max_{f}").alias(f"max_{f}")]
    return both.select(*key, *columns)


def scenario_kpis(rows: DataFrame, scenarios: list[str]) -> DataFrame:
    """The KPIs of each scenario and hour, in long form.

    ``rows`` have window_start, the fields and scenario, which is NULL for rows that
    belong to all scenarios. These are aggregated once. Only the count of outliers looks at
    them once per scenario, as it depends on the scenario's mean.
    """
    key = ["window_start", "scenario"]
    counts = [F.count(f).alias(f"values_{f}") for f in FIELDS]
    stats = sized_for_broadcast(window_stats(rows, key, extra=counts))
    joined = sized_for_broadcast(_joined_stats(
        stats.filter("scenario is null"), stats.filter("scenario is not null"), scenarios))
    mine = rows.withColumnRenamed("scenario", "own").withColumnRenamed("window_start", "at")
    scored = K.flag_outliers(mine.join(joined, (F.col("at") == F.col("window_start"))
                                       & (F.col("own").isNull() | (F.col("own") == F.col("scenario")))))
    outliers = scored.groupBy(*key).agg(*[F.count_if(f"{f}_outlier").alias(f"outliers_{f}") for f in FIELDS])
    profile = K.with_drift(joined.join(outliers, key), "window_start", ["scenario"])
    return K.to_long_form(K.with_kpi_values(profile), ["scenario", "window_start"])


def attack_detectability(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which each KPI alerts when the clean archive suffers one kind of attack.

    About 15% of the clean rows are attacked, always the same ones, and everything is
    repaired and gated before the KPIs. Flipped labels change no values, so that scenario
    has the numbers of the one without an attack.
    """
    use_utc(spark)
    checkpoint_root(spark)
    base = (read_table(spark, folder, ARCHIVE).filter("not is_poisoned")
            .select("row_key", "tx_id", "event_time", "category", nan_to_null("price").alias("price"), "quantity"))
    marked = A.assign_attacks(base)
    hit = running_count(marked.filter("is_poisoned"), F.lit(True), list(A.EVENT_ORDER), "k")
    changing = [kind for kind in A.ATTACK_TYPES if kind != SAME_VALUES]
    scenarios = [NO_ATTACK, *changing]
    hit = hit.drop("attack_type").withColumn("attack_type", F.explode(F.array(*map(F.lit, scenarios))))
    hit = A.inject_noise(A.inject_drift(A.inject_outliers(hit))).withColumn("scenario", F.col("attack_type"))
    untouched = marked.filter("not is_poisoned").withColumn("scenario", F.lit(None).cast("string"))
    accepted, _ = G.split(G.repaired_and_gated(untouched.unionByName(hit.drop("k"))))
    rows = tumble(accepted.select("scenario", "event_time", *FIELDS), HOUR).select("scenario", "window_start", *FIELDS)
    counts = scenario_kpis(rows.checkpoint(eager=True), scenarios).groupBy("scenario", "kpi_name").agg(
        F.count("*").alias("windows"), F.count_if("is_anomaly").alias("alerts"))
    # Scenarios without an accepted row still have their six rows.
    names = [(name, kpi) for name in [*scenarios, SAME_VALUES] for kpi in K.kpi_names()]
    every = spark.createDataFrame(names, "name string, kpi string")
    source = F.when(F.col("name") == SAME_VALUES, NO_ATTACK).otherwise(F.col("name"))
    return every.join(counts, (F.col("scenario") == source) & (F.col("kpi_name") == F.col("kpi")), "left").select(
        F.col("name").alias("scenario"), F.col("kpi").alias("kpi_name"),
        F.coalesce("windows", F.lit(0)).alias("windows"), F.coalesce("alerts", F.lit(0)).alias("alerts"))


def detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long each attack ran before each KPI raised its first alert, NULL if it never did.

    An attack is a run of adjacent hours in each of which at least 5% of the labelled rows
    are poisoned. Row counts don't alert and are left out.
    """
    rows = tumble(read_table(spark, folder, ARCHIVE).select("event_time", "is_poisoned"), HOUR)
    use_utc(spark)
    hours = rows.groupBy("window_start").agg(F.count_if("is_poisoned").alias("poisoned"), F.count("is_poisoned").alias("labelled"))
    attacked = hours.filter((F.col("poisoned") > 0) & (ATTACKED_ONE_IN * F.col("poisoned") >= F.col("labelled")))
    attacked = adjacent_runs(attacked, HOUR, "attack_start")
    kpis = integrity_kpis(spark, folder).filter(F.col("kpi_name") != K.VOLUME_KPI)
    found = (kpis.join(attacked, "window_start").groupBy("attack_start", "kpi_name").agg(
        F.max("window_end").alias("attack_end"), F.sum("poisoned").alias("poisoned_rows"),
        F.min(F.when(F.col("is_anomaly"), F.col("window_start"))).alias("first_alert")))
    delay = (F.unix_seconds("first_alert") - F.unix_seconds("attack_start")) / HOUR
    return found.select("attack_start", "attack_end", "kpi_name", "poisoned_rows", "first_alert",
                        delay.cast("bigint").alias("delay_hours"))


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of alerting hours, with the outlying rows and the users behind them."""
    alerts = (integrity_kpis(spark, folder).filter("is_anomaly")
              .groupBy("window_start").agg(F.count("*").alias("alerts")))
    hours = sized_for_broadcast(adjacent_runs(alerts, HOUR, "incident_start"))
    incidents = add_window_end(hours).groupBy("incident_start").agg(
        F.max("window_end").alias("incident_end"), F.sum("alerts").alias("alerts"))
    outliers = scored_rows(spark, folder, extra=("user_id",)).filter("price_outlier or quantity_outlier")
    # Counted per user first, so a user with very many rows is reduced before any shuffle.
    users = (outliers.join(hours, "window_start").groupBy("incident_start", "user_id").agg(F.count("*").alias("n"))
             .groupBy("incident_start").agg(
                 F.sum("n").alias("outlier_rows"), F.count("*").alias("outlier_users"),
                 F.min_by("user_id", F.struct(-F.col("n"), "user_id")).alias("top_user")))
    return incidents.join(users, "incident_start", "left").select(
        "incident_start", "incident_end", "alerts", F.coalesce("outlier_rows", F.lit(0)).alias("outlier_rows"),
        F.coalesce("outlier_users", F.lit(0)).alias("outlier_users"), "top_user")
