"""Fraud scoring and behaviour clustering with Spark ML.

The classifier only sees type, amount, the four balances and step, plus
balance-consistency features derived from them (how far each side's
balance change is from the amount). Gradient-boosted trees train and score
in parallel over partitions; the fitted pipeline is saved and reloaded for
scoring, so a scoring job never retrains.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSFER_TYPES = ["PAYMENT", "CASH_OUT", "CASH_IN", "TRANSFER", "DEBIT"]
FEATURES = (["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
             "step_num", "orig_error", "dest_error", "orig_emptied", "dest_untouched"]
            + [f"is_{t.lower()}" for t in TRANSFER_TYPES])


def fraud_features(rows: DataFrame) -> DataFrame:
    """Add the model's numeric feature columns (never ids, names or the source flag)."""
    kind = F.upper(F.col("type"))
    amount = F.col("amount")
    df = rows.withColumn("step_num", F.coalesce(F.col("step").try_cast("double"), F.lit(0.0)))
    df = (df.withColumn("orig_error", F.col("newbalanceOrig") + amount - F.col("oldbalanceOrg"))
            .withColumn("dest_error", F.col("oldbalanceDest") + amount - F.col("newbalanceDest"))
            .withColumn("orig_emptied", ((F.col("newbalanceOrig") == 0) & (F.col("oldbalanceOrg") > 0)).cast("double"))
            .withColumn("dest_untouched", ((F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0)).cast("double")))
    for t in TRANSFER_TYPES:
        df = df.withColumn(f"is_{t.lower()}", F.coalesce((kind == t).cast("double"), F.lit(0.0)))
    clean = {c: F.when(F.isnan(F.col(c)), F.lit(0.0))
             .when(F.abs(F.col(c)) > F.lit(1e30), F.lit(1e30) * F.signum(F.col(c))).otherwise(F.col(c))
             for c in FEATURES}
    return df.withColumns({c: F.coalesce(e.cast("double"), F.lit(0.0)) for c, e in clean.items()})


def train_fraud_model(rows: DataFrame, seed: int = 7, max_iter: int = 25) -> PipelineModel:
    """Fit the fraud pipeline on labelled rows (label ``isFraud``).

    The assembled training set is cached for the boosting rounds and
    released afterwards.
    """
    data = (fraud_features(rows).withColumn("label", F.col("isFraud").cast("double"))
            .select("label", *FEATURES).persist())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=5,
                      seed=seed),
    ])
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Fraud probability in [0, 1] as ``score``, next to the ``keep`` columns."""
    scored = model.transform(fraud_features(rows))
    return scored.select(*keep, vector_to_array("probability")[1].alias("score"))


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def area_under_roc(scored: DataFrame, label: str = "isFraud") -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="_label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("_label", F.col(label).cast("double")))


def account_behaviour(rows: DataFrame) -> DataFrame:
    """Per origin account: volume, amount level and spread, type mix and counterparties."""
    kind = F.upper(F.col("type"))
    agg = [F.count(F.lit(1)).alias("transfers"),
           F.avg(F.log1p(F.abs("amount"))).alias("log_amount_mean"),
           F.coalesce(F.stddev_pop(F.log1p(F.abs("amount"))), F.lit(0.0)).alias("log_amount_sd"),
           F.count_distinct("nameDest").alias("counterparties")]
    agg += [F.avg((kind == t).cast("double")).alias(f"share_{t.lower()}") for t in TRANSFER_TYPES]
    return (rows.filter(F.col("nameOrig").isNotNull()).groupBy(F.col("nameOrig").alias("account")).agg(*agg)
            .withColumn("log_transfers", F.log1p("transfers"))
            .withColumn("log_counterparties", F.log1p("counterparties"))
            .na.fill(0.0))


def behaviour_clusters(rows: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """``(account, cluster, ...)``: k-means over standardised behaviour features."""
    feats = account_behaviour(rows)
    cols = ["log_transfers", "log_amount_mean", "log_amount_sd", "log_counterparties"] + \
        [f"share_{t.lower()}" for t in TRANSFER_TYPES]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(feats)
    return model.transform(feats).select(
        "account", F.col("cluster").cast("int").alias("cluster"), "transfers", "counterparties",
        "log_amount_mean", *[f"share_{t.lower()}" for t in TRANSFER_TYPES])
