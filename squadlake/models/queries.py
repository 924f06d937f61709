"""Queries that train and apply the models on the Silver history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from squadlake.models import likeness, predictors
from squadlake.models.anomalies import detect_anomalies
from squadlake.models.value_effects import fit_value_effects
from squadlake.sources.datasets import player_snapshots


def transfer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market values, mainly to impute the missing values that Silver sets to zero."""
    return predictors.estimate_values(player_snapshots(spark, data_dir)).predictions


def position_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict position groups to classify players whose group is missing or non-standard."""
    return predictors.classify_groups(player_snapshots(spark, data_dir)).predictions


def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's goals plus assists per game in the following season."""
    return predictors.forecast_rates(player_snapshots(spark, data_dir)).predictions


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current players into six archetypes by age, performance, playing time and value."""
    return likeness.archetypes(player_snapshots(spark, data_dir)).players


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours within the same position group."""
    return likeness.find_similar_players(player_snapshots(spark, data_dir))


def value_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how goals, assists, appearances and age affect market value per position group."""
    return fit_value_effects(player_snapshots(spark, data_dir))


def stat_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag metrics that are outliers for the position or for the player's own history."""
    return detect_anomalies(player_snapshots(spark, data_dir))
