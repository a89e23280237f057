"""Predict the filing-to-grant lag from patent attributes, without using date features."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expm1,
    expr,
    floor,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    log1p,
    log2,
    pmod,
    transform,
    when,
    xxhash64,
)

from grantbook.analytics.facts import grant_lags
from grantbook.functions.text import ascii_lower
from grantbook.models.vectors import sparse_vector_entry, with_sparse_vectors
from grantbook.operators.joins import union_all
from grantbook.tables import PatentTables

# Each feature is hashed into its own index range, so high-cardinality owners cannot collide with
# low-cardinality types and sections. The total bucket count bounds the model's size.
FEATURE_HASH_BUCKETS = {
    "type": 1 << 10,
    "claims": 1 << 11,
    "section": 1 << 10,
    "main_section": 1 << 10,
    "main_subclass": 1 << 14,
    "owner": 1 << 18,
}

# Ridge penalty as a pseudo-count: a feature seen in this many patents is shrunk by about half.
PRIOR_PATENTS = 10


def _feature_index(name: str, value: Column | str) -> Column:
    """Hash a categorical value to an index in the range reserved for feature ``name``."""
    preceding_sizes = list(FEATURE_HASH_BUCKETS.values())[
        : list(FEATURE_HASH_BUCKETS).index(name)
    ]
    return sum(preceding_sizes) + pmod(xxhash64(value), lit(FEATURE_HASH_BUCKETS[name]))


def _categorical_features(df: DataFrame, **features: Column | str) -> DataFrame:
    """Return one row per ``patent_id`` and non-null value, with its feature index as ``trait``."""
    indices = [
        when(isnotnull(value), _feature_index(name, value))
        for name, value in features.items()
    ]
    return df.select("patent_id", explode(array(*indices)).alias("trait")).dropna()


def build_lag_examples(tables: PatentTables) -> DataFrame:
    """Return each patent with a non-null ``lag_days``, its ``year`` and its ``features`` vector."""
    claims = col("num_claims").try_cast("double")
    claims_bucket = when((claims >= 1) & ~isnan(claims), floor(2 * log2(claims)))
    feature_indices = union_all(
        [
            _categorical_features(tables.unscoped("companies"), owner="assignee_id"),
            _categorical_features(
                tables.unscoped("classifications"),
                section="cpc_section",
                main_section=expr("IF(cpc_sequence = '0', cpc_section, NULL)"),
                main_subclass=expr("IF(cpc_sequence = '0', cpc_subclass, NULL)"),
            ),
            _categorical_features(tables.unscoped("claims"), claims=claims_bucket),
        ]
    )
    feature_sets = feature_indices.groupBy("patent_id").agg(
        collect_set("trait").alias("traits")
    )
    type_index = _feature_index("type", ascii_lower("patent_type"))
    examples = (
        grant_lags(tables)
        .where("lag_days IS NOT NULL")
        .join(feature_sets.hint("merge"), "patent_id", "left")
        .withColumn("traits", array_append(coalesce("traits", array()), type_index))
        .withColumn(
            "entries",
            transform("traits", lambda index: sparse_vector_entry(index, lit(1))),
        )
        .select("patent_id", "year", "lag_days", "entries")
    )
    return with_sparse_vectors(examples, "entries", sum(FEATURE_HASH_BUCKETS.values()))


def fit_lag_model(train_df: DataFrame, n_train: int) -> LinearRegressionModel:
    """Fit a ridge regression on ``n_train`` examples. Its ``prediction`` is log(1 + days).

    The log scale models multiplicative effects on the lag, and limits the influence of outliers
    from corrupt dates that are decades apart.
    """
    regression = LinearRegression(
        regParam=PRIOR_PATENTS / n_train,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
    )
    return regression.fit(train_df.withColumn("label", log1p("lag_days")))


def predict_lags(tables: PatentTables, last_training_year: int) -> DataFrame:
    """Train through ``last_training_year`` and return actual and predicted lags for later grants.

    The summed coefficients of a patent with many owners are unbounded, so predictions are clipped
    between zero and the maximum lag in the training set.
    """
    patents = build_lag_examples(tables)
    is_train = col("year") <= last_training_year
    train_df = patents.where(is_train)
    test_df = patents.where(~is_train)
    n_train, max_lag = train_df.agg(count("*"), F.max("lag_days")).first()
    if n_train:
        test_df = fit_lag_model(train_df, n_train).transform(test_df)
        predicted_days = least(expm1(greatest("prediction", lit(0))), lit(max_lag))
    else:
        predicted_days = lit(None).cast("double")
    return test_df.select(
        "patent_id",
        col("lag_days").alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )
