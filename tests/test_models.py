"""Test that each model beats a naive baseline on held-out data and handles edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest

from forecourt.plans import predictions
from forecourt.plans.shared_sql import SOLD, UNSOLD, trim
from tests.support import collect_by_key, get_data_dir, run_sql, collect_tuples, values


@pytest.fixture
def source() -> str:
    return get_data_dir("sf0.01")


def test_sale_price_model_beats_median_baseline(spark, source):
    scored = (
        predictions.sale_price_model(spark, source).where("row_set = 'test'").toPandas()
    )
    query = f"WITH {SOLD} SELECT median(sale_price) FROM sold WHERE purchase_date < '2025-03-01'"
    ((median,),) = collect_tuples(run_sql(query, source))
    actual = scored.sale_price.astype(float)
    assert (scored.predicted_price - actual).abs().mean() < 0.3 * (
        float(median) - actual
    ).abs().mean()


def test_held_out_sales_do_not_leak_into_price_model(spark, sample):
    sample.sold_vehicles(20, date(2025, 2, 28))
    sample.vehicle(50, "7")
    sample.sale(50, date(2025, 3, 1), "400000")
    sample.vehicle(51, brand="Unseen", mileage=2**31 - 1, model_year=-5)
    scored = predictions.sale_price_model(spark, sample.save())
    assert collect_by_key(scored, "vehicle_id", "row_set", "predicted_price") == {
        50: ("test", pytest.approx(19000)),
        51: ("unsold", pytest.approx(19000)),
    }


def test_models_warn_and_fall_back_to_constant_without_training_data(spark, sample):
    sample.vehicle(1, created_stamp=datetime(2025, 2, 1, tzinfo=UTC))
    with pytest.warns(UserWarning, match="no history"):
        (price,) = values(
            predictions.sale_price_model(spark, sample.save()), "predicted_price"
        )
        (probability,) = values(
            predictions.quick_sale_model(spark, sample.save()), "probability"
        )
    assert 500 < price < 500_000 and probability == pytest.approx(0.5)


@pytest.mark.filterwarnings("ignore:there is no history")
def test_fallback_model_is_flagged_and_never_overwrites_trained_model(
    spark, sample, target
):
    def predict_price(training_end: date) -> float:
        scored = predictions.sale_price_model(
            spark, sample.save(), target.root, training_end
        )
        return collect_by_key(scored, "vehicle_id", "predicted_price")[50]

    sample.sold_vehicles(20, date(2025, 2, 28))
    sample.vehicle(50)
    assert predict_price(date(2020, 1, 1)) != pytest.approx(19000)
    assert target.current().state["fallback_models"] == ["sale_price"]
    assert [
        predict_price(date(2025, 3, 1)),
        predict_price(date(2020, 1, 1)),
    ] == pytest.approx([19000] * 2)
    assert target.current().state["fallback_models"] == []


def test_quick_sale_probability_is_zero_without_positive_labels(spark, sample):
    for vehicle_id, year in enumerate((2023, 2024, 2025)):
        sample.vehicle(vehicle_id, created_stamp=datetime(year, 2, 1, tzinfo=UTC))
    assert values(
        predictions.quick_sale_model(spark, sample.save()), "probability"
    ) == [0]


def test_quick_sale_model_exceeds_auc_threshold(spark, source):
    scored = predictions.quick_sale_model(spark, source).toPandas()
    is_quick_sale = scored.sold_in_30_days
    mean_rank = scored.probability.rank()[is_quick_sale].mean()
    auc = (mean_rank - (is_quick_sale.sum() + 1) / 2) / (~is_quick_sale).sum()
    assert auc > 0.78


def test_segments_have_low_variance_and_centroids_are_written(spark, source, target):
    assigned = predictions.vehicle_segments(spark, source, target.root).toPandas()
    query = f"""
        WITH {UNSOLD}
        SELECT vehicle_id, least(price::DOUBLE, 100000) / 10000, least(mileage, 250000) / 40000,
               least(greatest(model_year, 2000), 2025) / 3 FROM unsold"""
    points = (
        run_sql(query, source)
        .to_pandas()
        .set_index("vehicle_id")
        .loc[assigned.vehicle_id]
    )
    centroids = points.groupby(assigned.segment_no.to_numpy()).transform("mean")
    assert np.sum(
        (points - centroids).to_numpy() ** 2
    ) < 0.25 * points.var().sum() * len(points)

    sizes = collect_by_key(
        target.current().read("segments"), "segment_no", "segment_size"
    )
    assert sorted(sizes) == list(range(1, 9)) and sizes == Counter(assigned.segment_no)
    assert (assigned.segment_size == assigned.segment_no.map(sizes)).all()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, source):
    recs = collect_tuples(predictions.buyer_model_recommendations(spark, source))
    query = f"""
        WITH {SOLD}
        SELECT buyer_id, lower({trim("brand")}), lower({trim("model")}) FROM sold
        WHERE purchase_date"""
    train = collect_tuples(run_sql(f"{query} < '2025-01-01'", source))
    buyers = {buyer for buyer, *_ in train}
    holdout = [
        s
        for s in collect_tuples(run_sql(f"{query} >= '2025-01-01'", source))
        if s[0] in buyers
    ]
    bestsellers = dict(Counter(sale[1:] for sale in train).most_common(5))
    recommended = {(buyer, *item) for buyer, _, *item in recs}

    assert sorted(rec[:2] for rec in recs) == sorted(
        (b, n) for b in buyers for n in range(1, 6)
    )
    assert len(recommended) == len(recs)
    assert sum(s in recommended for s in holdout) > 1.5 * sum(
        s[1:] in bestsellers for s in holdout
    )


def test_forecast_is_close_to_actual_sales(spark):
    forecast = predictions.store_sales_forecast(spark, get_data_dir("sf0.1")).toPandas()
    total_abs_error = (forecast.forecast_sales - forecast.actual_sales).abs().sum()
    assert total_abs_error < 0.16 * forecast.actual_sales.sum()
    assert (forecast.expected_high_performing == (forecast.forecast_sales > 30)).all()


def test_forecast_ignores_outlier_month_and_sales_in_forecast_period(spark, sample):
    sample.store(2)
    for month in range(2, 13):
        sample.sold_vehicles(600 if month == 10 else 20, date(2024, month, 9))
    sample.sold_vehicles(20, date(2025, 1, 9))
    sample.sold_vehicles(90, date(2025, 2, 9), store_id=2)
    forecast = predictions.store_sales_forecast(spark, sample.save())
    february = forecast.where("month(month_start) = 2")
    assert collect_by_key(february, "store_id", "actual_sales", "forecast_sales") == {
        1: (0, pytest.approx(20, rel=0.15)),
        2: (90, 0),
    }


def test_forecast_uses_full_history_weighted_by_recency(spark, sample):
    sample.store(2)
    sample.sold_vehicles(31, date(2023, 7, 9), store_id=2)
    sample.sold_vehicles(31, date(2025, 1, 9))
    march = predictions.store_sales_forecast(spark, sample.save()).where(
        "month(month_start) = 3"
    )
    expected = {1: 31 * 64 / 65, 2: 31 / 65}
    assert collect_by_key(march, "store_id", "forecast_sales") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("job", "column", "low", "high"),
    [
        (predictions.sale_price_model, "predicted_price", 499, 500_001),
        (predictions.quick_sale_model, "probability", 0, 1),
        (predictions.vehicle_segments, "segment_no", 1, 8),
        (predictions.buyer_model_recommendations, "pick_rank", 1, 5),
        (predictions.store_sales_forecast, "forecast_sales", 0, 1000),
    ],
)
def test_predictions_stay_in_range_for_edge_case_rows(
    spark, odd_source, job, column, low, high
):
    predicted = values(job(spark, odd_source), column)
    assert predicted and all(low <= value <= high for value in predicted)
