"""Entry points that train the models on a data folder. Default dates hold out the later weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.learning import forecast, propensity, recommend, segments
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse

PROPENSITY_CUTOFF = date(2021, 2, 22)
RECOMMENDATION_CUTOFF = date(2021, 3, 1)
FORECAST_START = date(2021, 3, 15)


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Write and return the top ten unplayed artists for each listener."""
    recommendations_df = recommend.recommend_artists(
        inputs.events(spark, data_dir), cutoff
    )
    return (
        Warehouse.scratch(spark)
        .store(recommend.RECOMMENDATIONS, recommendations_df)
        .read()
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = PROPENSITY_CUTOFF
) -> DataFrame:
    """Predict each recent listener's probability of having no plays in the next four weeks."""
    events_df = inputs.events(spark, data_dir)
    return propensity.predict(
        Warehouse.scratch(spark), events_df, propensity.CHURN, cutoff
    )


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = PROPENSITY_CUTOFF
) -> DataFrame:
    """Predict each recent free-tier listener's probability of upgrading in the next four weeks."""
    events_df = inputs.events(spark, data_dir)
    return propensity.predict(
        Warehouse.scratch(spark), events_df, propensity.UPGRADE, cutoff
    )


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by time-of-day listening pattern."""
    return segments.segment_listeners(inputs.events(spark, data_dir))


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual play counts for each hour of a week."""
    return forecast.forecast_hourly_plays(inputs.events(spark, data_dir), start)
