"""Learned scores meet their held-out quality bars and cover every row they score."""

from pyspark.sql import functions as F

from tradeloom.operators import models
from tradeloom.sources.tables import read_table


def test_fraud_risk_scores_every_money_request(spark, small_dir):
    requests = read_table(spark, small_dir, "bank_requests")
    scores, auc = models.fraud_risk(requests, read_table(spark, small_dir, "bank_accounts"))
    assert auc >= 0.65
    money = requests.where(F.col("kind").isin("DEPOSIT", "WITHDRAW", "PAYMENT"))
    assert scores.count() == money.count() == scores.select("seq").distinct().count()
    bounds = scores.agg(F.min("fraud_score"), F.max("fraud_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_review_rating_meets_accuracy_and_is_stable(spark, small_dir):
    reviews = read_table(spark, small_dir, "reviews")
    scores, accuracy = models.review_rating(reviews)
    assert accuracy >= 0.70
    rows = scores.join(reviews, "line_id").collect()
    assert all(1 <= r["predicted_rating"] <= 5 and 0.0 <= r["positive_score"] <= 1.0 for r in rows)
    by_line = {}
    for r in rows:
        by_line.setdefault(r["line"], set()).add((r["predicted_rating"], round(r["positive_score"], 9)))
    assert all(len(v) == 1 for v in by_line.values())
