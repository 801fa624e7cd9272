"""Persist fitted models and their evaluation metrics in the lakehouse."""

import logging

from pyspark.ml import PipelineModel

from tillhouse.operators.columns import (
    create_literal_dataframe,
    with_processing_timestamp,
)
from tillhouse.sources.lake import Lakehouse

log = logging.getLogger(__name__)


def save_model(lake: Lakehouse, name: str, model: PipelineModel) -> None:
    """Save a fitted model under `name`, overwriting any existing version."""
    model.write().overwrite().save(str(lake.root / f"models/{name}"))


def load_model(lake: Lakehouse, name: str) -> PipelineModel:
    """Load a saved model for scoring."""
    return PipelineModel.load(str(lake.root / f"models/{name}"))


def report_metrics(lake: Lakehouse, name: str, **metrics: float | None) -> None:
    """Log a model's evaluation metrics and write them to the single-row table `gold.{name}_quality`."""
    log.info(
        "%s: %s",
        name,
        ", ".join(f"{metric} {value}" for metric, value in metrics.items()),
    )
    metrics_df = create_literal_dataframe(
        lake.spark, [tuple(metrics.values())], dict.fromkeys(metrics, "double")
    )
    lake.write(f"gold.{name}_quality", with_processing_timestamp(metrics_df, "gold"))
