"""Predictive models trained on warehouse data."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import forecasts, imputation
from reelmart.sources.warehouse import Warehouse


def predict_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent movie's revenue with a model trained on older releases."""
    return forecasts.predict_revenue(Warehouse.from_extract(spark, data_dir))


def predict_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent movie's revenue exceeds its budget, training on older releases."""
    return forecasts.predict_success(Warehouse.from_extract(spark, data_dir))


def impute_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie's budget, imputing unknown values."""
    return imputation.impute_budgets(Warehouse.from_extract(spark, data_dir))
