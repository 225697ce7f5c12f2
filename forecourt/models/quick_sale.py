"""Predict the probability that a newly listed vehicle sells quickly.

A valuation model estimates the typical asking price. A logistic regression then uses the listing's
deviation from that price, along with the vehicle's categorical attributes and wear, as features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, datediff, expr, lit, log

from forecourt.functions.dates import utc_date
from forecourt.functions.numbers import clamp
from forecourt.models import valuation
from forecourt.models.registry import fit, load_model, save_models
from forecourt.operators.facts import vehicles_with_outcome
from forecourt.schema import VEHICLES
from forecourt.sources.snapshots import Target
from forecourt.sources.tables import Tables
from forecourt.workspace import materialize, repartition_small_input

QUICK_SALE_DAYS = 30
LABEL = "sold_in_30_days"

# A larger gap between log asking price and log predicted price indicates a data entry error.
_MAX_PRICE_GAP = 0.5


def labelled_listings(tables: Tables) -> DataFrame:
    """Return vehicles with a known listing date (`listed_on`) and their quick-sale label."""
    sold_quickly = datediff("sold_on", "listed_on") <= QUICK_SALE_DAYS
    return (
        vehicles_with_outcome(tables)
        .dropna(subset="created_stamp")
        .withColumn("listed_on", utc_date("created_stamp"))
        .withColumn(LABEL, coalesce(sold_quickly, lit(False)))
        .drop("sold_on", "proceeds")
    )


@dataclass(frozen=True)
class QuickSaleModel:
    asking_price: LinearRegressionModel
    quick_sale: LogisticRegressionModel
    is_fallback: bool

    @classmethod
    def train(cls, listings: DataFrame) -> QuickSaleModel:
        """Train on rows from `labelled_listings`."""
        train_df = repartition_small_input(
            materialize(listings.select(*valuation.INPUT_COLUMNS, "price", LABEL))
        )
        price_model = valuation.train(train_df, "price").model
        label = col(LABEL).cast("int").alias("label")
        examples = _with_features(train_df, price_model).select("features", label)
        estimator = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4)
        return cls(
            price_model,
            *fit(estimator, examples, len(_feature_columns()), prior_labels=[0, 1]),
        )

    @classmethod
    def load(cls, target: Target) -> QuickSaleModel:
        return cls(
            load_model(target, "asking_price", LinearRegressionModel),
            load_model(target, "quick_sale", LogisticRegressionModel),
            "quick_sale" in target.current().state.get("fallback_models", []),
        )

    def save(self, target: Target) -> None:
        models = {"asking_price": self.asking_price, "quick_sale": self.quick_sale}
        save_models(target, models, self.is_fallback)

    def with_probability(self, vehicles: DataFrame) -> DataFrame:
        scored = self.quick_sale.transform(_with_features(vehicles, self.asking_price))
        probability = vector_to_array("probability")[1]
        return scored.select(*vehicles.columns, probability.alias("probability"))


def _feature_columns() -> list[Column]:
    log_price_gap = valuation.log_price("price") - log("usual_price")
    one_hot_features = [
        expr(f"double({field.name} = '{choice}')")
        for field in VEHICLES.fields
        for choice in field.choices[1:]
    ]
    clamped_gap = clamp(log_price_gap, -_MAX_PRICE_GAP, _MAX_PRICE_GAP)
    return [clamped_gap, *valuation.wear_features().values(), *one_hot_features]


def _with_features(
    vehicles: DataFrame, price_model: LinearRegressionModel
) -> DataFrame:
    priced = valuation.with_predicted_price(vehicles, price_model, "usual_price")
    return priced.withColumn("features", array_to_vector(array(*_feature_columns())))
