"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from pairsync.analytics import queries as analytics
from pairsync.analytics import sketches
from pairsync.analytics.sql import EXACT_LISTING_COUNTS, SORTED_PRICES
from pairsync.ingestion.suggestions import aggregate_replies
from pairsync.models import queries as models
from pairsync.models.categories import predict_categories
from pairsync.models.match_types import predict_match_types
from pairsync.models.suggestions import predict_acceptance
from pairsync.sources.tables import read_tables
from tests.support import (
    TODAY,
    crawl,
    match,
    create_warehouse,
    collect_sorted_rows,
    run_sql,
    snapshot,
    suggestion,
    table,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, samples):
    return f"{samples}/{request.param}"


def test_listing_estimates_are_within_five_percent(spark, data_dir):
    exact = {row[:3]: row[3] for row in run_sql(data_dir, EXACT_LISTING_COUNTS)[1]}
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(analytics.approx_listing_counts(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_merge_across_deliveries_and_redelivery_overwrites_its_sketch(
    spark, tmp_path
):
    warehouse = create_warehouse(spark, tmp_path)
    for delivery in (
        [crawl(1), crawl(2)],
        [crawl(2, feed_day="07"), crawl(3, feed_day="07")],
        [crawl(2, sku="L2")],
    ):
        with warehouse.transaction() as transaction:
            sketches.store_listing_sketches(
                transaction, table(spark, "pricing_feed", delivery)
            )
    assert collect_sorted_rows(
        sketches.estimate_listing_counts(
            warehouse.read(sketches.LISTING_SKETCHES_TABLE)
        )
    )[0] == ("all", "all", 3, 2)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    exact = {row[:2]: row[2] for row in run_sql(data_dir, SORTED_PRICES)[1]}
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            analytics.approx_price_quantiles(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for group, prices in exact.items():
        assert estimated[group][:3] == (len(prices), prices[0], prices[-1])
        for quantile, price in zip(
            sketches.QUANTILES.values(), estimated[group][3:], strict=True
        ):
            assert price in prices
            assert bisect_left(prices, price) / len(prices) <= quantile + 0.01
            assert bisect_right(prices, price) / len(prices) >= quantile - 0.01


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_acceptance_model_outperforms_raw_score_baseline(spark, data_dir):
    suggestions_df, replies_df = read_tables(
        spark, data_dir, "match_suggestions", "ingest_replies"
    )
    predictions_df = models.suggestion_acceptance_model(spark, data_dir).drop(
        "company_code"
    )
    eval_pdf = (
        predictions_df.join(suggestions_df, "suggestion_id")
        .join(aggregate_replies(replies_df), "suggestion_id")
        .toArrow()
        .to_pandas()
    )
    auc = area_under_curve(eval_pdf.accept_probability, eval_pdf.accepted)
    assert auc >= 0.8 and auc > area_under_curve(
        eval_pdf.score.fillna(0.5), eval_pdf.accepted
    )
    assert eval_pdf.accept_probability.mean() == pytest.approx(
        eval_pdf.accepted.mean(), abs=0.08
    )


def test_replies_to_new_suggestions_do_not_leak_into_training(spark):
    train_rows = [
        suggestion(index, TODAY - timedelta(1), score=index / 20) for index in range(20)
    ]
    sparse_row = {
        "suggestion_id": 22,
        "load_date": TODAY,
        "company_code": "acme",
        "score": float("nan"),
    }
    suggestions_df = table(
        spark,
        "match_suggestions",
        [*train_rows, suggestion(20, score=0.1), suggestion(21), sparse_row],
    )
    train_replies = [
        {"suggestion_id": index, "success": index >= 10} for index in range(20)
    ]
    misleading_replies = [
        {"suggestion_id": 20, "success": True},
        {"suggestion_id": 21, "success": False},
    ] * 50
    baseline, with_new_replies = (
        [
            row[2]
            for row in collect_sorted_rows(
                predict_acceptance(
                    suggestions_df, table(spark, "ingest_replies", replies), TODAY
                )
            )
        ]
        for replies in (train_replies, train_replies + misleading_replies)
    )
    assert with_new_replies == pytest.approx(baseline)
    assert 0 <= baseline[0] < 0.5 < baseline[1] <= 1 and 0 <= baseline[2] <= 1


def test_acceptance_model_learns_rare_values_of_high_cardinality_feature(spark):
    model_names = [f"model {index}" for index in range(600) for _ in range(3)]
    train_rows = [
        suggestion(index, TODAY - timedelta(1), model_used=name)
        for index, name in enumerate(model_names)
    ]
    test_rows = [
        suggestion(5000 + index, model_used=f"model {index}") for index in range(600)
    ]
    replies = [
        {"suggestion_id": index, "success": index // 3 % 2 == 0}
        for index in range(len(model_names))
    ]
    tables = table(spark, "match_suggestions", train_rows + test_rows), table(
        spark, "ingest_replies", replies
    )
    predictions = collect_sorted_rows(predict_acceptance(*tables, TODAY))
    assert (
        sum(
            (prob > 0.7) if suggestion_id % 2 == 0 else (prob < 0.3)
            for suggestion_id, _, prob in predictions
        )
        >= 590
    )


def test_match_type_model_outperforms_majority_class_baseline(spark, data_dir):
    eval_pdf = models.match_type_model(spark, data_dir).toArrow().to_pandas()
    assert (
        eval_pdf.predicted_type == eval_pdf.match_type
    ).mean() >= eval_pdf.match_type.value_counts(normalize=True).max() + 0.12
    assert eval_pdf.confidence.between(0, 1).all()


@pytest.mark.parametrize("known", [[], ["similar"], ["similar", "equivalent"]])
def test_predicts_only_match_types_seen_in_training(spark, known):
    verified = [
        match(1, match_type=match_type, customer_review_state="customer_verified")
        for match_type in known
    ]
    ((_, _, predicted, confidence),) = collect_sorted_rows(
        predict_match_types(table(spark, "product_matches", [*verified, match(9)]))
    )
    assert predicted in (known or ["exact"])
    assert confidence == pytest.approx(1 / (len(known) or 4), abs=0.01)


def test_categories_are_predicted_from_titles(spark, data_dir):
    eval_pdf = models.listing_category_model(spark, data_dir).toArrow().to_pandas()
    labeled_pdf = eval_pdf.dropna(subset="stated_category")
    assert (labeled_pdf.predicted_category == labeled_pdf.stated_category).mean() >= 0.8
    assert eval_pdf.predicted_category.notna().all()


def test_unseen_tokens_get_majority_category_and_recent_labels_are_held_out(spark):
    old_date = date(2024, 1, 1)
    listings = [
        snapshot(
            1, capture_date=old_date, product_title="Green tea", category=" Drinks "
        ),
        snapshot(2, capture_date=None, product_title="Black tea", category="drinks"),
        snapshot(
            3, capture_date=old_date, product_title="Green hose", category="Garden"
        ),
        snapshot(4, capture_date=old_date, product_title="HOSE, green", category="n/a"),
        snapshot(5, product_title="限定", category="Toys"),
        snapshot(6, product_title="-", category=None),
    ]
    predictions_df = predict_categories(table(spark, "gpc_snapshots", listings), TODAY)
    assert collect_sorted_rows(
        predictions_df, "sku", "stated_category", "predicted_category"
    ) == [
        ("l4", None, "garden"),
        ("l5", "toys", "drinks"),
    ]
