"""Acceptance prediction and score calibration for suggestions, trained on the decision service's replies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from pairsync.functions.text import or_empty
from pairsync.ingestion.suggestions import aggregate_replies
from pairsync.models import evidence
from pairsync.models.classifier import Classifier
from pairsync.operators.isotonic import fit_isotonic_rates


def predict_acceptance(
    suggestions: DataFrame, replies: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict ``accept_probability`` for suggestions from ``cutoff_date`` on, training on earlier ones with replies."""
    historical = suggestions.filter(col("load_date") < cutoff_date)
    labelled = historical.join(aggregate_replies(replies), "suggestion_id").withColumn(
        "label", col("accepted").cast("int")
    )
    score = when(col("score").between(0, 1), F.round("score", 2))
    categorical_features = {
        "has_score": score.isNotNull().cast("string"),
        "model": or_empty("model_used"),
        "type": or_empty("match_type"),
        "barcode": evidence.compare_upc(),
        "brand": evidence.compare_text("brand"),
        "size": evidence.compare_quantity("size"),
    }
    model = Classifier(
        categorical_features, measures={"score": coalesce(score, lit(0.5))}, classes=2
    ).fit(labelled)
    scored = model.with_probabilities(
        suggestions.filter(col("load_date") >= cutoff_date)
    )
    return scored.select(
        "suggestion_id",
        "company_code",
        get("probabilities", 1).alias("accept_probability"),
    )


def calibrate_scores(suggestions: DataFrame, replies: DataFrame) -> DataFrame:
    """Count answered and accepted suggestions per model and score, and fit acceptance rates by isotonic regression."""
    scored = suggestions.dropna(subset=["model_used", "score"]).join(
        aggregate_replies(replies), "suggestion_id"
    )
    points = scored.groupBy(
        col("model_used").alias("key"), col("score").alias("position")
    ).agg(count_if("accepted").alias("hits"), count("*").alias("trials"))
    return fit_isotonic_rates(points).selectExpr(
        "key AS model_used",
        "position AS score",
        "trials AS suggestions",
        "hits AS accepted",
        "rate AS calibrated_rate",
    )
