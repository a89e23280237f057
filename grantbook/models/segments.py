"""Cluster companies into segments with similar technology profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from grantbook.analytics.technology import company_class_counts
from grantbook.models.vectors import sparse_vector_entry, with_sparse_vectors
from grantbook.operators.joins import skew_join
from grantbook.operators.sequences import OrderedGroups
from grantbook.session import run_concurrently
from grantbook.sources.scratch import materialize_counted
from grantbook.tables import PatentTables

# k-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 3


def section_profiles(tables: PatentTables) -> DataFrame:
    """Return each company's ``classified_count``, ``profile`` and ``features``.

    A profile lists the company's CPC sections, each with its ``share`` of the summed per-section
    patent counts. ``features`` holds the same shares as a sparse vector.
    """
    counts = company_class_counts(tables, "cpc_section")
    ordered = OrderedGroups.of(
        counts.select("cpc_section").distinct(), [], ["cpc_section"]
    )
    sections, n_sections = materialize_counted(
        ordered.numbered("number").rows, "sections"
    )
    section_counts = sort_array(
        collect_list(struct("number", "cpc_section", "patents"))
    ).alias("held")
    profiles = (
        skew_join(counts, sections, "cpc_section")
        .groupBy("assignee_id", "classified_count")
        .agg(section_counts, F.sum("patents").alias("total"))
        .select(
            "assignee_id",
            "classified_count",
            expr(
                "transform(held, s -> (s.cpc_section, s.patents / total AS share)) AS profile"
            ),
            transform(
                "held",
                lambda s: sparse_vector_entry(s.number - 1, s.patents / col("total")),
            ),
        )
        .toDF("assignee_id", "classified_count", "profile", "entries")
    )
    return with_sparse_vectors(profiles, "entries", n_sections).drop("entries")


def assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Assign each company a zero-based ``segment`` using k-means, weighting companies equally."""
    # Most companies are small and share a few profiles, so deduplicate and weight by count.
    weighted, n_profiles = materialize_counted(
        profiles.groupBy("features").count(), "profiles"
    )
    if not n_profiles:
        return profiles.withColumn("segment", lit(0)).drop("features")

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_segments, seed=seed, weightCol="count", predictionCol="segment"
        )
        return kmeans.fit(weighted)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(KMEANS_RESTARTS))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's ``company_count`` and ``mean_profile``.

    ``mean_profile`` maps each section present in the segment to its mean share.
    """
    segment_sizes = segmented.groupBy("segment").agg(count("*").alias("company_count"))
    mean_share = struct("cpc_section", col("shares") / col("company_count"))
    return (
        segmented.select("segment", inline("profile"))
        .groupBy("segment", "cpc_section")
        .agg(F.sum("share").alias("shares"))
        .join(segment_sizes, "segment")
        .groupBy("segment", "company_count")
        .agg(
            map_from_entries(sort_array(collect_list(mean_share))).alias("mean_profile")
        )
    )
