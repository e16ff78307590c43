"""Save and load fitted models. Each is a small numeric dataclass serialised to one JSON file."""

import json
from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from motionlake.common.files import Location

Model = TypeVar("Model")


def save_model(spark: SparkSession, path: str, model: Any) -> None:
    """Write a model to a new file. Models are never overwritten, as a job may be using them."""
    Location(spark, path).write_text(json.dumps(asdict(model), indent=2))


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Read a model of the given class."""
    return model_class(**json.loads(Location(spark, path).read_text()))
