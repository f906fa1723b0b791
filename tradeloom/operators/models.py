"""Learned scores with Spark ML: fraud risk of bank requests, star rating of reviews.

Features are built with native column expressions and Spark ML
transformers; training and scoring run distributed. The train / held-out
split hashes a stable row key, so it does not depend on partitioning and a
recomputed task puts every row on the same side.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.parsing import parse_digits, parse_money
from tradeloom.functions.tokens import word_tokens
from tradeloom.sources import reviews as review_source

log = logging.getLogger(__name__)

HOLDOUT_PERCENT = 20


def in_holdout(key: Column, seed: int = 17, percent: int = HOLDOUT_PERCENT) -> Column:
    """Deterministic held-out flag from a row key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(100)) < percent


# Fraud risk of money requests.

MONEY_KINDS = ["DEPOSIT", "WITHDRAW", "PAYMENT"]


def fraud_features(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per money request with request-time features and the label when investigated.

    Only request fields and account attributes known at request time are
    used; the ``disputed`` outcome is only the label.
    """
    parsed = requests.where(F.col("kind").isin(*MONEY_KINDS)).select(
        "seq", "kind", "requested_at", "disputed",
        F.upper(F.trim(F.coalesce("method", F.lit("NONE")))).alias("method"),
        parse_digits("account_no_text").alias("account_no"),
        parse_money("amount_text").cast("double").alias("amount"),
    )
    master = accounts.select(
        "account_no", F.col("opening_balance").cast("double").alias("opening"), F.col("opened_at")
    )
    joined = parsed.join(master, "account_no", "left")
    amount = F.coalesce(F.abs("amount"), F.lit(0.0))
    return joined.select(
        "seq",
        F.col("disputed").cast("double").alias("label"),
        "kind",
        "method",
        F.log1p(amount).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("bad_amount"),
        (F.coalesce(F.col("amount"), F.lit(0.0)) <= 0).cast("double").alias("non_positive"),
        F.col("opening").isNull().cast("double").alias("unknown_account"),
        F.log1p(F.greatest(F.coalesce("opening", F.lit(0.0)), F.lit(0.0))).alias("log_opening"),
        F.log1p(amount / F.greatest(F.abs(F.coalesce("opening", F.lit(0.0))), F.lit(1.0))).alias("log_ratio"),
        F.hour("requested_at").cast("double").alias("hour"),
        F.coalesce(F.datediff(F.col("requested_at"), F.col("opened_at")), F.lit(-1)).cast("double").alias("account_age"),
    )


def fraud_risk(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, float]:
    """(seq, fraud_score) for every money request, and the held-out area under the ROC curve."""
    features = fraud_features(requests, accounts)
    labelled = features.where(F.col("label").isNotNull())
    holdout = in_holdout(F.col("seq"))
    train, test = labelled.where(~holdout), labelled.where(holdout)
    numeric = ["log_amount", "bad_amount", "non_positive", "unknown_account", "log_opening", "log_ratio", "hour", "account_age"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["kind", "method"], outputCols=["kind_i", "method_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_i", "method_i"], outputCols=["kind_v", "method_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["kind_v", "method_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    log.info("fraud risk model: held-out area under ROC %.4f", auc)
    scored = model.transform(features).select("seq", vector_to_array("probability")[1].alias("fraud_score"))
    return scored, auc


# Star rating of reviews.

def review_rating(reviews: DataFrame) -> tuple[DataFrame, float]:
    """(line_id, review_id, predicted_rating, positive_score) for usable reviews, and held-out accuracy.

    A multinomial logistic regression over TF-IDF of the review's word
    tokens predicts the star rating; positive_score is the probability of
    4 or 5 stars. Identical texts get identical scores.
    """
    usable = review_source.usable_reviews(review_source.parse_reviews(reviews)).select(
        "line_id", "review_id", word_tokens("review_text").alias("tokens"),
        F.when(F.col("overall").between(1, 5), F.col("overall") - 1).alias("label"),
    )
    labelled = usable.where(F.col("label").isNotNull())
    holdout = in_holdout(F.col("line_id"))
    train, test = labelled.where(~holdout), labelled.where(holdout)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(train)

    def score(df: DataFrame) -> DataFrame:
        probs = vector_to_array("probability")
        return model.transform(df).select(
            "*",
            (F.col("prediction") + 1).cast("int").alias("predicted_rating"),
            (F.coalesce(probs[3], F.lit(0.0)) + F.coalesce(probs[4], F.lit(0.0))).alias("positive_score"),
        )

    calls = score(test).select(((F.col("positive_score") >= 0.5) == (F.col("label") >= 3)).cast("double").alias("hit"))
    accuracy = calls.agg(F.avg("hit")).first()[0] or 0.0
    log.info("review rating model: held-out accuracy of the 4-5 star call %.4f", accuracy)
    return score(usable).select("line_id", "review_id", "predicted_rating", "positive_score"), accuracy
