"""Predict a patent's technology section from its title and abstract."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from grantbook.functions.text import words
from grantbook.reporting.details import patent_texts
from grantbook.sources.scratch import materialize
from grantbook.tables import PatentTables

# Words are hashed into this many features, so the model's size does not depend on the vocabulary.
NUM_WORD_FEATURES = 1 << 16

# Most hashed features are zero in a small corpus; full Laplace smoothing would dominate the counts.
SMOOTHING = 0.1


def main_sections(tables: PatentTables) -> DataFrame:
    """Return each patent's minimum ``section`` among its primary classifications (sequence 0)."""
    primary_classes = tables.unscoped("classifications").where("cpc_sequence = '0'")
    return primary_classes.groupBy("patent_id").agg(
        F.min("cpc_section").alias("section")
    )


def fit_section_model(train_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model that predicts ``section`` from ``words`` as ``predicted_section``."""
    indexer = StringIndexer(inputCol="section", outputCol="label").fit(train_df)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_section", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def predict_sections(tables: PatentTables, last_training_year: int) -> DataFrame:
    """Train on labelled patents through ``last_training_year`` and classify all other patents."""
    patents = materialize(
        patent_texts(tables).join(main_sections(tables), "patent_id", "left"), "texts"
    ).withColumn("words", words("patent_title", "patent_abstract"))
    is_train = isnotnull("section") & (col("year") <= last_training_year)
    train_df = patents.where(is_train)
    inference_df = patents.where(~is_train)
    if train_df.isEmpty():
        predictions = inference_df.withColumn(
            "predicted_section", lit(None).cast("string")
        )
    else:
        predictions = fit_section_model(train_df).transform(inference_df)
    return predictions.selectExpr(
        "patent_id", "section AS actual_section", "predicted_section"
    )
