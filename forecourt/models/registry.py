"""Model training, and saving and loading of trained models in a target."""

from __future__ import annotations

import functools
import uuid
import warnings
from collections.abc import Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, explode, lit

from forecourt.sources.snapshots import Target
from forecourt.workspace import checkpoint, run_concurrently

M = TypeVar("M", bound=MLReadable)


class FittedModel(NamedTuple):
    """A fitted model, and whether it is a constant fallback due to missing training data."""

    model: Model
    is_fallback: bool


def fit(
    estimator: Estimator,
    training_data: DataFrame,
    num_features: int,
    prior_labels: Sequence[float],
) -> FittedModel:
    """Fit `estimator` on rows with a `features` vector of size `num_features` and a `label`.

    A dealership chain without history still needs scores. If `training_data` is empty, fit on
    `prior_labels` instead, which gives a fallback with the same prediction for every vehicle.
    """
    training_data = checkpoint(training_data)
    if not training_data.isEmpty():
        return FittedModel(estimator.fit(training_data), is_fallback=False)
    warnings.warn(
        "there is no history to train on; the model is a constant", stacklevel=2
    )
    fallback_data = training_data.sparkSession.range(1).select(
        array_to_vector(array_repeat(lit(0.0), num_features)).alias("features"),
        explode(lit(list(prior_labels))).alias("label"),
    )
    return FittedModel(estimator.fit(fallback_data), is_fallback=True)


def save_models(
    target: Target, models: Mapping[str, MLWritable], is_fallback: bool
) -> None:
    """Save `models` and make them current in one commit. Earlier versions keep their own folders.

    Fallbacks are flagged in the target's state and never replace a trained model.
    """
    draft = target.draft()
    current = draft.state.get("models", {})
    fallbacks = set(draft.state.get("fallback_models", []))
    if is_fallback and models.keys() & (current.keys() - fallbacks):
        return
    folder = f"models/{uuid.uuid4().hex}"
    save_tasks = [
        functools.partial(model.save, f"{target.root}/{folder}/{name}")
        for name, model in models.items()
    ]
    run_concurrently(target.spark, save_tasks)
    draft.state["models"] = current | {name: f"{folder}/{name}" for name in models}
    fallbacks = fallbacks | models.keys() if is_fallback else fallbacks - models.keys()
    draft.state["fallback_models"] = sorted(fallbacks)
    draft.commit()


def load_model(target: Target, name: str, model_class: type[M]) -> M:
    return model_class.load(f"{target.root}/{target.current().state['models'][name]}")
