"""Forecasts for recent orders, using models trained on orders completed before a cutoff time."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dockclock.defaults import SNAPSHOT_TIME
from dockclock.operators import forecasts
from dockclock.plans.sla.orders import load_evaluated_orders
from dockclock.sources.tables import Dirs, Tables

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = SNAPSHOT_TIME - timedelta(days=3)


def _log_error_and_get_predictions(
    forecast: forecasts.Forecast, metric_name: str
) -> DataFrame:
    logger.info(
        "trained on %d orders; %s %s, against %s for a constant guess",
        forecast.training_orders,
        metric_name,
        forecast.model_error,
        forecast.baseline_error,
    )
    return forecast.predictions


def pick_breach_risk_model(
    spark: SparkSession, data_dir: Dirs, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the delay risk of each pick started since the cutoff, to allow early intervention."""
    tables = Tables(spark, data_dir)
    forecast = forecasts.predict_pick_delay_risk(
        load_evaluated_orders(tables), tables["raw_oeordl"], cut
    )
    return _log_error_and_get_predictions(forecast, "log loss")


def cycle_time_model(
    spark: SparkSession, data_dir: Dirs, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the time to ship for each order created since the cutoff."""
    tables = Tables(spark, data_dir)
    forecast = forecasts.predict_cycle_time(
        load_evaluated_orders(tables), tables["raw_oeordl"], cut
    )
    return _log_error_and_get_predictions(forecast, "mean absolute error in seconds")
