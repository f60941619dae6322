"""Risk that a monitored outlet goes quiet (reports no activity) next month.

A panel has a row for each monitored outlet and month since its first report,
also for months without one: turnover and transactions of the month, the
change against the previous month, whether it and the two before it had rows,
the rollout stage, the number of active device addresses and whether an agent
reports the outlet online. The label of month t is 1 when the outlet has no
summary row in month t+1. A logistic regression (Spark MLlib, trained where
the data lies) is fitted on every closed transition before the run month and
scores the last closed month's features for the run month.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, period_index, period_of_index
from taxlens.operators.sets import union_registries
from taxlens.plans.locations import read_registries
from taxlens.plans.outlets import monitored_outlets
from taxlens.sources.tables import read_table

FEATURES = ["log_trx", "log_omset", "growth", "missing", "prev_missing", "prev2_missing", "stage", "devices", "agent_online"]


def signed_log(value):
    """The logarithm of a size, with its sign; 0 for NULL."""
    number = F.coalesce(value.cast("double"), F.lit(0.0))
    return F.signum(number) * F.log1p(F.abs(number))


def outlet_month_panel(
    outlets: DataFrame, summary: DataFrame, registries: list[DataFrame], agents: DataFrame, last_period: int
) -> DataFrame:
    """One row per monitored outlet and month from its first report to `last_period`, with features and label.

    An outlet without a report up to then has one row, for `last_period`.
    """
    members = monitored_outlets(outlets).where(F.col("nopd").isNotNull()).groupBy("nopd").agg(F.max("status_live").alias("stage"))
    last = period_index(F.lit(last_period))
    reported = (
        summary.where(F.col("nopd").isNotNull() & (F.col("period") <= last_period))
        .distinct()
        .groupBy("nopd", period_index(F.col("period")).alias("idx"))
        .agg(F.sum("sum_trx").alias("trx"), F.sum("sum_omset").alias("omset"), F.lit(0).alias("missing"))
    )
    first = reported.groupBy("nopd").agg(F.min("idx").alias("first"))
    months = members.join(first, "nopd", "left").select(
        "nopd", "stage", F.explode(F.sequence(F.coalesce("first", last), last)).alias("idx")
    )
    by_month = Window.partitionBy("nopd").orderBy("idx")
    monthly = months.join(reported, ["nopd", "idx"], "left").select(
        "*",
        F.lag("omset").over(by_month).alias("prev_omset"),
        F.lag("missing").over(by_month).alias("prev_missing"),
        F.lag("missing", 2).over(by_month).alias("prev2_missing"),
        F.lead("missing").over(by_month).alias("label_present"),
    )
    devices = union_registries(registries).where(F.col("iphost").isNotNull()).groupBy("nopd").agg(
        F.countDistinct("iphost").alias("devices")
    )
    online = agents.where(F.col("nopd").isNotNull()).groupBy("nopd").agg(
        F.max((F.col("status_agent") == 1).cast("int")).alias("agent_online")
    )
    panel = monthly.join(devices, "nopd", "left").join(online, "nopd", "left")
    omset = signed_log(F.col("omset"))
    growth = F.when(F.col("missing").isNotNull() & F.col("prev_omset").isNotNull(), omset - signed_log(F.col("prev_omset"))).otherwise(F.lit(0.0))
    return panel.select(
        "nopd",
        period_of_index(F.col("idx")).alias("period"),
        "idx",
        signed_log(F.col("trx")).alias("log_trx"),
        omset.alias("log_omset"),
        growth.alias("growth"),
        F.coalesce(F.col("missing"), F.lit(1)).cast("double").alias("missing"),
        F.coalesce(F.col("prev_missing"), F.lit(1)).cast("double").alias("prev_missing"),
        F.coalesce(F.col("prev2_missing"), F.lit(1)).cast("double").alias("prev2_missing"),
        F.col("stage").cast("double").alias("stage"),
        F.coalesce(F.col("devices"), F.lit(0)).cast("double").alias("devices"),
        F.coalesce(F.col("agent_online"), F.lit(0)).cast("double").alias("agent_online"),
        F.when(F.col("label_present").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def fit_risk_model(panel: DataFrame, last_label_idx: int) -> PipelineModel:
    """Fit on panel months whose next month is at most `last_label_idx` (labels known)."""
    return risk_pipeline().fit(panel.where(F.col("idx") < last_label_idx))


def evaluate_risk_model(panel: DataFrame, holdout_idx: int) -> dict[str, float]:
    """Train on months before `holdout_idx` and measure on it: AUC and log loss against the base rate."""
    model = fit_risk_model(panel, holdout_idx)
    test = model.transform(panel.where(F.col("idx") == holdout_idx)).withColumn(
        "p", F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    )
    base = panel.where(F.col("idx") < holdout_idx).agg(F.avg("label")).first()[0]
    def log_loss(p):
        return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))
    row = test.agg(log_loss(F.col("p")).alias("model"), log_loss(F.lit(base)).alias("base"), F.count(F.lit(1)).alias("n")).first()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    return {"auc": auc, "log_loss": row["model"], "base_log_loss": row["base"], "rows": row["n"], "base_rate": base}


def offline_risk_scores(
    outlets: DataFrame, summary: DataFrame, registries: list[DataFrame], agents: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Each monitored outlet's probability of reporting nothing in the run month."""
    month = TaxMonth.of(as_of)
    last_closed = month.shift(-1)
    panel = outlet_month_panel(outlets, summary, registries, agents, last_closed.period)
    last_idx = last_closed.year * 12 + last_closed.month - 1
    model = fit_risk_model(panel, last_idx)
    scored = model.transform(panel.where(F.col("idx") == last_idx))
    return scored.select(
        "nopd",
        F.lit(month.period).alias("period"),
        vector_to_array("probability")[1].alias("risk"),
        *FEATURES,
    )


def offline_risk_scores_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return offline_risk_scores(
        read_table(spark, data_dir, "outlets"),
        read_table(spark, data_dir, "outlet_summary"),
        read_registries(spark, data_dir),
        read_table(spark, data_dir, "agents"),
        as_of,
    )
