"""Model entry points. Each trains on ``data_dir``, a directory of raw or stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.models import forecast, grant_lag, sections, segments, topics
from grantbook.sources.parquet import store_parquet
from grantbook.sources.scratch import output_path
from grantbook.tables import open_tables


def predict_technology_section(
    spark: SparkSession, data_dir: str, last_training_year: int = 2022
) -> DataFrame:
    """Predict the main technology section from text for unclassified and post-cutoff patents."""
    return sections.predict_sections(open_tables(spark, data_dir), last_training_year)


def predict_grant_lag(
    spark: SparkSession, data_dir: str, last_training_year: int = 2022
) -> DataFrame:
    """Return actual and predicted filing-to-grant days for patents after the training cutoff."""
    return grant_lag.predict_lags(open_tables(spark, data_dir), last_training_year)


def forecast_country_grants(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2015,
    last_year: int = 2025,
    horizon: int = 3,
) -> DataFrame:
    """Fit a linear trend to each country's annual patent counts and forecast ``horizon`` years."""
    return forecast.forecast_countries(
        open_tables(spark, data_dir), first_year, last_year, horizon
    )


def company_segments(
    spark: SparkSession, data_dir: str, n: int = 8, out_dir: str | None = None
) -> DataFrame:
    """Cluster companies into ``n`` segments by their distribution of CPC sections.

    Also writes segment sizes and mean profiles to ``out_dir``.
    """
    profiles = segments.section_profiles(open_tables(spark, data_dir))
    segmented = segments.assign_segments(profiles, n)
    summary = segments.describe_segments(segmented)
    store_parquet(summary, output_path(spark, out_dir, "segment_profiles"))
    return segmented.drop("profile")


def abstract_topics(
    spark: SparkSession, data_dir: str, n: int = 12, terms_per_topic: int = 8
) -> DataFrame:
    """Extract topics from the abstracts and return their top terms and yearly shares."""
    return topics.topic_shares(
        topics.find_topics(open_tables(spark, data_dir), n, terms_per_topic)
    )
