"""Predict a match's type by comparing the attributes of its two sides."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, lit

from pairsync.functions.matches import PUBLISHED_TYPES, is_live, is_verified
from pairsync.models import evidence
from pairsync.models.classifier import Classifier


def predict_match_types(matches: DataFrame) -> DataFrame:
    """Train on verified live matches and return ``predicted_type`` and ``confidence`` for the unverified ones."""
    match_types = lit(list(PUBLISHED_TYPES))
    eligible = matches.filter(is_live() & col("match_type").isin(*PUBLISHED_TYPES))
    labelled = eligible.filter(is_verified()).withColumn(
        "label", array_position(match_types, col("match_type")) - 1
    )
    categorical_features = {
        **{
            name: evidence.compare_text(name)
            for name in ("brand", "uom", "category", "subcategory", "sub_subcategory")
        },
        **{name: evidence.compare_quantity(name) for name in ("size", "pack_size")},
        "part_number": evidence.compare_text("mfr_part_number"),
        "barcode": evidence.compare_upc(),
        "title": evidence.title_overlap(),
    }
    unverified = eligible.filter(~is_verified().eqNullSafe(True))
    confidence = array_max("probabilities")
    model = Classifier(
        categorical_features, measures={}, classes=len(PUBLISHED_TYPES)
    ).fit(labelled)
    return model.with_probabilities(unverified).select(
        "match_id",
        "match_type",
        element_at(
            match_types, array_position("probabilities", confidence).cast("int")
        ).alias("predicted_type"),
        confidence.alias("confidence"),
    )
