"""Jobs that train a model on historical data and generate predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.models import forecast, quick_sale, recommendations, segments, valuation
from forecourt.models.quick_sale import QuickSaleModel
from forecourt.models.registry import load_model, save_models
from forecourt.operators.facts import sales_with_vehicles, unsold_vehicles
from forecourt.plans import defaults
from forecourt.sources.snapshots import Target
from forecourt.sources.tables import open_tables


def sale_price_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_end: date = defaults.PRICE_TRAINING_END,
) -> DataFrame:
    """Train and save a sale price model, then score held-out sales and unsold inventory."""
    tables = open_tables(spark, source)
    model_target = Target(spark, target)
    purchase_date = col("purchase_date")
    train_df = sales_with_vehicles(tables).where(purchase_date < training_end)
    trained_model, is_fallback = valuation.train(train_df, "sale_price")
    save_models(model_target, {"sale_price": trained_model}, is_fallback)

    holdout_df = (
        tables.vehicles.join(
            tables.vehicle_sales.drop("created_stamp"), "vehicle_id", "left"
        )
        .where(purchase_date.isNull() | (purchase_date >= training_end))
        .withColumn("row_set", when(purchase_date.isNull(), "unsold").otherwise("test"))
    )
    model = load_model(model_target, "sale_price", LinearRegressionModel)
    predictions_df = valuation.with_predicted_price(
        holdout_df, model, "predicted_price"
    )
    return predictions_df.select(
        "vehicle_id", "row_set", "sale_price", "predicted_price"
    )


def quick_sale_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_end: date = defaults.QUICK_SALE_TRAINING_END,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Train and save a classifier for sales within 30 days of listing, then score later listings.

    Only listings old enough for their outcome to be known are scored.
    """
    listings_df = quick_sale.labelled_listings(open_tables(spark, source))
    model_target = Target(spark, target)
    listed_on = col("listed_on")
    QuickSaleModel.train(listings_df.where(listed_on < training_end)).save(model_target)

    label_cutoff = today - timedelta(days=quick_sale.QUICK_SALE_DAYS)
    holdout_df = listings_df.where(listed_on.between(training_end, label_cutoff))
    predictions_df = QuickSaleModel.load(model_target).with_probability(holdout_df)
    return predictions_df.select("vehicle_id", quick_sale.LABEL, "probability")


def vehicle_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster unsold inventory into market segments and write each segment's centroid and size."""
    assignments_df = segments.assign_segments(
        unsold_vehicles(open_tables(spark, source))
    )
    snapshot = Target(spark, target).publish(
        {"segments": segments.segment_centres(assignments_df)}
    )
    enriched_df = assignments_df.join(snapshot.read("segments"), "segment_no")
    return enriched_df.select("vehicle_id", "segment_no", "segment_size")


def buyer_model_recommendations(
    spark: SparkSession,
    source: str,
    training_end: date = defaults.RECOMMENDATION_TRAINING_END,
) -> DataFrame:
    """Recommend five car models to every past buyer."""
    sales_df = sales_with_vehicles(open_tables(spark, source))
    return recommendations.recommend_models(
        sales_df.where(col("purchase_date") < training_end)
    )


def store_sales_forecast(
    spark: SparkSession,
    source: str,
    training_end: date = defaults.FORECAST_TRAINING_END,
) -> DataFrame:
    """Forecast three months of sales per store and flag predicted high performers."""
    return forecast.forecast_sales(open_tables(spark, source), training_end)
