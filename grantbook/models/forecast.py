"""Linear trend forecasts of annual patent counts by country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, explode, greatest, lit, sequence

from grantbook.analytics.countries import inventor_countries_with_year
from grantbook.tables import PatentTables


def forecast_countries(
    tables: PatentTables, first_year: int, last_year: int, horizon: int
) -> DataFrame:
    """Return each country's least-squares ``slope`` and ``forecast`` for ``horizon`` more years.

    The trend is fitted from ``first_year`` to ``last_year`` inclusive. Years without patents count
    as zero. They contribute nothing to the sums, so missing years need no zero-filled rows.
    """
    if last_year <= first_year or horizon < 1:
        raise ValueError(
            "A forecast needs at least two years to fit and one to predict"
        )
    years = range(first_year, last_year + 1)
    mean_year = (first_year + last_year) / 2
    year_offset = col("year") - mean_year
    slope = F.sum(year_offset * col("patents")) / sum(
        (year - mean_year) ** 2 for year in years
    )
    forecast = greatest(col("mean") + col("slope") * year_offset, lit(0.0))
    return (
        inventor_countries_with_year(tables)
        .where(col("year").between(first_year, last_year))
        .groupBy("country", "year")
        .agg(countDistinct("patent_id").alias("patents"))
        .groupBy("country")
        .agg((F.sum("patents") / len(years)).alias("mean"), slope.alias("slope"))
        .withColumn(
            "year", explode(sequence(lit(last_year + 1), lit(last_year + horizon)))
        )
        .select(
            "country",
            "year",
            F.round("slope", 6).alias("slope"),
            F.round(forecast, 6).alias("forecast"),
        )
    )
