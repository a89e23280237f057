"""Topic modeling of patent abstracts using spherical k-means on TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    lit,
    log,
    octet_length,
    pmod,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from grantbook.functions.text import words
from grantbook.models.vectors import sparse_vector_entry, with_sparse_vectors
from grantbook.operators.joins import skew_join
from grantbook.operators.portions import in_portions
from grantbook.operators.ranking import descending_sort_keys, top_rows_per_group
from grantbook.sources.scratch import materialize, materialize_counted
from grantbook.tables import PatentTables

# Number of hashed features. Feature hashing avoids holding the vocabulary in memory.
NUM_WORD_FEATURES = 1 << 16

# Minimum document frequency for a word to be included in the vocabulary.
MIN_ABSTRACTS = 5

# A word in more than COMMON_SHARE of the abstracts is kept only if it is bursty: it repeats within
# an abstract at least MIN_BURSTINESS times as often as expected by chance (Church and Gale 1995).
# This removes stop words and patent boilerplate in any language without a stop word list.
COMMON_SHARE = 0.02
MIN_BURSTINESS = 2.0

# Approximate size of a word plus a space. Affects only the number of tasks, not the counts.
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class TopicResult:
    """Topic assignments and the top words of each topic.

    Attributes:
        assignments: ``patent_id``, ``year`` and ``topic`` of every patent with an abstract.
            The topic is null if the abstract has no informative words.
        descriptions: Each ``topic``, numbered from 0, with its ``top_words`` by descending weight.
    """

    assignments: DataFrame
    descriptions: DataFrame


def select_informative_words(word_counts: DataFrame, num_patents: int) -> DataFrame:
    """Return each informative ``word`` with its inverse document frequency ``idf``.

    ``word_counts`` has a ``count`` per patent and word, and the patent's ``length`` in words.
    """
    return (
        word_counts.groupBy("word")
        .agg(
            count("*").alias("abstracts"),
            expr("sum(count / length) AS drawn_once"),
            expr(
                "sum(count / length * (count - 1) / greatest(length - 1, 1)) AS drawn_twice"
            ),
        )
        .where(col("abstracts") >= MIN_ABSTRACTS)
        .where(
            (col("abstracts") <= COMMON_SHARE * num_patents)
            | (
                col("drawn_twice") * num_patents
                >= MIN_BURSTINESS * F.pow("drawn_once", 2)
            )
        )
        .select("word", log((num_patents + 1) / col("abstracts")).alias("idf"))
    )


def find_topics(
    tables: PatentTables, topics: int, described_by: int, seed: int = 1
) -> TopicResult:
    """Cluster patents into at most ``topics`` topics, each with its top ``described_by`` words.

    Multiple distinct abstracts for the same patent are treated as one document.
    """
    word_counts, num_entries = materialize_counted(_word_counts(tables), "word-counts")
    patents, num_patents = materialize_counted(
        word_counts.select("patent_id", "year").distinct(), "abstracts"
    )
    vocabulary, vocab_size = materialize_counted(
        select_informative_words(word_counts.dropna(), num_patents), "words"
    )
    tfidf = skew_join(word_counts, vocabulary, "word").withColumn(
        "weight", expr("count * idf")
    )
    tfidf = in_portions(tfidf, num_entries, "patent_id")
    if vocab_size:
        predictions = materialize(_assign_topics(tfidf, topics, seed), "topics")
    else:
        predictions = patents.selectExpr(
            "patent_id", "CAST(NULL AS int) AS topic", "1 AS norm"
        )
    assignments = patents.join(predictions, "patent_id", "left").select(
        "patent_id", "year", "topic"
    )
    return TopicResult(
        assignments,
        _top_words_per_topic(tfidf.join(predictions, "patent_id"), described_by),
    )


def _word_counts(tables: PatentTables) -> DataFrame:
    """Count each ``word`` per patent, including the patent's ``year`` and ``length`` in words."""
    abstracts = tables.unscoped("abstracts").dropna()
    total_bytes = abstracts.agg(F.sum(octet_length("patent_abstract"))).first()[0] or 0
    return (
        in_portions(
            tables.with_year(abstracts), total_bytes // BYTES_PER_WORD, "patent_id"
        )
        .distinct()
        .withColumn("word", explode_outer(words("patent_abstract")))
        .groupBy("patent_id", "year", "word")
        .count()
        .withColumn("length", F.sum("count").over(Window.partitionBy("patent_id")))
    )


def _assign_topics(tfidf: DataFrame, num_topics: int, seed: int) -> DataFrame:
    """Fit k-means and return each patent's ``topic`` and the L2 ``norm`` of its vector."""
    feature_index = pmod(xxhash64("word"), lit(NUM_WORD_FEATURES)).alias("slot")
    patent_entries = (
        tfidf.groupBy("patent_id", feature_index)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("patent_id")
        .agg(
            collect_list(sparse_vector_entry("slot", "weight")).alias("entries"),
            sqrt(F.sum(F.pow("weight", 2))).alias("norm"),
        )
    )
    vectors = with_sparse_vectors(patent_entries, "entries", NUM_WORD_FEATURES)
    kmeans = KMeans(
        k=num_topics, distanceMeasure="cosine", seed=seed, predictionCol="topic"
    )
    return kmeans.fit(vectors).transform(vectors).select("patent_id", "topic", "norm")


def _top_words_per_topic(topic_words: DataFrame, num_words: int) -> DataFrame:
    """Return the highest-weighted words in the sum of each topic's unit vectors."""
    totals = topic_words.groupBy("topic", "word").agg(
        expr("sum(weight / norm) AS total")
    )
    sorted_words = sort_array(collect_list(struct("position", "word")))["word"]
    return (
        top_rows_per_group(
            totals, ["topic"], num_words, descending_sort_keys("total", "word")
        )
        .groupBy("topic")
        .agg(array_join(sorted_words, ", ").alias("top_words"))
    )


def topic_shares(result: TopicResult) -> DataFrame:
    """Return top words, patent count and percentage of the year's abstracts per topic and year."""
    year_total = F.sum("count").over(Window.partitionBy("year"))
    return (
        result.assignments.groupBy("topic", "year")
        .count()
        .join(result.descriptions, "topic", "left")
        .select(
            "topic",
            "top_words",
            "year",
            col("count").alias("patent_count"),
            (100 * col("count") / year_total).alias("share_pct"),
        )
    )
