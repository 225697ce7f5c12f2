"""Vehicle valuation: ridge regression on log price.

On the log scale, the vehicle model sets the base price, and age, mileage and condition reduce it by
a percentage. Feature hashing maps names to a fixed-size vector, so training takes one pass over the
data regardless of the number of vehicle models, and unseen names do not raise an error.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, exp, log

from forecourt.functions.numbers import clamp
from forecourt.functions.text import trim_and_lower
from forecourt.models.registry import FittedModel, fit

# Values outside these ranges are treated as data entry errors and clamped.
PLAUSIBLE_PRICES = (500, 500_000)
PLAUSIBLE_YEARS = (1995, 2035)
PLAUSIBLE_MILEAGES = (0, 300_000)

CATEGORICAL_COLUMNS = (
    "body_style",
    "fuel_type",
    "vehicle_condition",
    "drivetrain",
    "transmission",
)
# Vehicle columns used as inputs to the regression.
INPUT_COLUMNS = ("brand", "model", "model_year", "mileage", *CATEGORICAL_COLUMNS)

_LOG_PRICE_BOUNDS = tuple(map(math.log, PLAUSIBLE_PRICES))
_NUM_HASHED_FEATURES = 1024
_RIDGE_PENALTY = 1e-3


def log_price(price: Column | str) -> Column:
    return log(clamp(price, *PLAUSIBLE_PRICES))


def wear_features() -> dict[str, Column]:
    """Return model year and mileage features scaled to small, comparable ranges."""
    return {
        "decades": (clamp("model_year", *PLAUSIBLE_YEARS) - sum(PLAUSIBLE_YEARS) / 2)
        / 10,
        "use": clamp("mileage", *PLAUSIBLE_MILEAGES) / 100_000,
    }


def train(vehicles: DataFrame, price_col: str) -> FittedModel:
    """Train a model that predicts the log of `price_col` from vehicle attributes."""
    training_data = _with_features(vehicles).select(
        "features", log_price(price_col).alias("label")
    )
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    return fit(
        estimator,
        training_data,
        _NUM_HASHED_FEATURES,
        prior_labels=[sum(_LOG_PRICE_BOUNDS) / 2],
    )


def with_predicted_price(
    vehicles: DataFrame, model: LinearRegressionModel, output_col: str
) -> DataFrame:
    """Add the predicted price, clamped to the plausible range, as `output_col`."""
    price = exp(clamp("prediction", *_LOG_PRICE_BOUNDS))
    return model.transform(_with_features(vehicles)).select(
        *vehicles.columns, price.alias(output_col)
    )


def _with_features(vehicles: DataFrame) -> DataFrame:
    numeric_features = wear_features()
    inputs = {
        **numeric_features,
        **{
            f"{name}_squared": feature * feature
            for name, feature in numeric_features.items()
        },
        "brand_name": trim_and_lower("brand"),
        # Hash the vehicle model twice, so that two models rarely collide in all their buckets.
        "model_name": trim_and_lower("model"),
        "brand_and_model": concat_ws(
            " ", trim_and_lower("brand"), trim_and_lower("model")
        ),
    }
    hasher = FeatureHasher(
        inputCols=[*inputs, *CATEGORICAL_COLUMNS],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(vehicles.withColumns(inputs))
