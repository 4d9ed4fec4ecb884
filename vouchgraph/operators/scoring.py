"""Ban-risk scores learned from members' confirmation patterns.

Every feature is a per-member aggregate over the edge table; the model is Spark ML's logistic
regression, trained on past decisions on banning with the rare class up-weighted. Training
and scoring run on the executors; nothing is collected to the driver beyond
the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.operators.degrees import with_reciprocity
from vouchgraph.session import materialize

FEATURES = [
    "given", "given_deleted", "given_mutual", "given_to_banned", "given_to_hidden", "given_max_per_day",
    "given_empty_comment", "given_comment_len", "received", "received_deleted", "received_from_banned",
    "received_from_hidden", "self_confirmed", "is_verified", "joined_unknown", "days_member",
]


def _as_int(c):
    return F.coalesce(c, F.lit(False)).cast("int")


def member_features(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """One row per member: user_id and the numeric FEATURES (log-scaled counts)."""
    flags = users.select("user_id", "is_hidden", "is_banned")
    length = F.coalesce(F.length("comment"), F.lit(0))
    e = with_reciprocity(confirmations.select(
        "giver_id", "receiver_id", "confirmed_at", "is_deleted", length.alias("comment_len"),
        (F.coalesce(F.length(F.trim("comment")), F.lit(0)) == 0).alias("no_comment")))
    e = materialize(
        e.join(flags.select(F.col("user_id").alias("receiver_id"), F.col("is_banned").alias("r_banned"),
                            F.col("is_hidden").alias("r_hidden")), "receiver_id", "left")
        .join(flags.select(F.col("user_id").alias("giver_id"), F.col("is_banned").alias("g_banned"),
                           F.col("is_hidden").alias("g_hidden")), "giver_id", "left"), "ban-risk")
    sums = {
        "given": F.lit(1), "given_deleted": _as_int(F.col("is_deleted")), "given_mutual": _as_int(F.col("reciprocated")),
        "given_to_banned": _as_int(F.col("r_banned")), "given_to_hidden": _as_int(F.col("r_hidden")),
        "given_empty_comment": _as_int(F.col("no_comment")), "comment_len": F.col("comment_len"),
        "self_confirmed": _as_int(F.col("giver_id") == F.col("receiver_id"))}
    per_day = e.groupBy(F.col("giver_id").alias("user_id"), F.to_date("confirmed_at").alias("day")).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()))
    given = per_day.groupBy("user_id").agg(
        F.max("given").alias("given_max_per_day"), (F.sum("comment_len") / F.sum("given")).alias("given_comment_len"),
        *(F.sum(name).alias(name) for name in sums if name != "comment_len"))
    received = e.groupBy(F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("received"),
        F.sum(_as_int(F.col("is_deleted"))).alias("received_deleted"),
        F.sum(_as_int(F.col("g_banned"))).alias("received_from_banned"),
        F.sum(_as_int(F.col("g_hidden"))).alias("received_from_hidden"))
    # One scalar (the latest edge's day), read once and used as a literal.
    last_day = e.agg(F.to_date(F.max("confirmed_at"))).first()[0]
    base = users.select("user_id", "joined_at", "verified_at")
    out = (base.join(given, "user_id", "left").join(received, "user_id", "left")
           .withColumn("last_day", F.lit(last_day).cast("date")))
    counts = [c for c in FEATURES if c not in ("given_comment_len", "is_verified", "joined_unknown", "days_member")]
    out = out.fillna(0, subset=counts + ["given_comment_len"])
    return out.select(
        "user_id",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in counts],
        F.log1p(F.col("given_comment_len").cast("double")).alias("given_comment_len"),
        F.col("verified_at").isNotNull().cast("double").alias("is_verified"),
        F.col("joined_at").isNull().cast("double").alias("joined_unknown"),
        F.log1p(F.greatest(F.lit(0), F.coalesce(F.datediff("last_day", F.to_date("joined_at")), F.lit(0)))
                .cast("double")).alias("days_member"))


def _labelled(features: DataFrame, decisions: DataFrame) -> DataFrame:
    """The members decided on, with a label and a weight that balances banned and other members."""
    known = features.join(decisions.select("user_id", F.col("was_banned").cast("double").alias("label")), "user_id")
    # The share of banned members: one scalar, read once.
    p = min(max(known.agg(F.avg("label")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    return known.withColumn("weight", F.when(F.col("label") == 1, 0.5 / p).otherwise(0.5 / (1 - p)))


def fit_ban_model(features: DataFrame, decisions: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Logistic regression on FEATURES, rare class up-weighted.

    ``decisions`` holds ``user_id`` and ``was_banned``, one row per member decided on.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg, elasticNetParam=0.0, maxIter=50, tol=1e-4),
    ])
    return pipeline.fit(_labelled(features, decisions))


def score_members(model: PipelineModel, features: DataFrame) -> DataFrame:
    """user_id and the model's probability of a ban."""
    return model.transform(features).select("user_id", vector_to_array("probability").getItem(1).alias("ban_risk"))


def held_out_auc(features: DataFrame, decisions: DataFrame, holdout_fraction: float = 0.2, reg: float = 0.01) -> float:
    """Area under the ROC curve on decisions held out by a hash of the member's id."""
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(1000)) < int(holdout_fraction * 1000)
    model = fit_ban_model(features, decisions.where(~held_out), reg)
    scored = model.transform(_labelled(features, decisions.where(held_out)))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)


def ban_risk_scores(users: DataFrame, confirmations: DataFrame, decisions: DataFrame, reg: float = 0.01) -> DataFrame:
    """Fit on past decisions on banning and score every member.

    Without any decision there is nothing to learn from, and every score is null.
    """
    if decisions.isEmpty():
        return users.select("user_id", F.lit(None).cast("double").alias("ban_risk"))
    features = materialize(member_features(users, confirmations), "ban-risk")
    return score_members(fit_ban_model(features, decisions, reg), features)
