"""Classify product types with multinomial naive Bayes trained on hand-labelled titles.

Keyword rules misclassify a phone case as a phone. The model also uses bigrams and the leading
words of the title, since Vietnamese puts the head noun first.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import safe_divide
from shelftrack.functions.text import tokenize_title, word_bigrams
from shelftrack.models.evaluation import is_test_row, report_quality
from shelftrack.operators.joins import join_lookup

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 2**15
_SMOOTHING = 0.1
_LEADING_WORDS = 3


def _with_terms(titles: DataFrame) -> DataFrame:
    words = F.col("_words")
    leading = F.transform(
        F.slice(words, 1, _LEADING_WORDS), lambda word: F.concat(F.lit("^"), word)
    )
    terms = F.concat(words, word_bigrams(words), leading)
    return titles.withColumn("_words", tokenize_title("name")).withColumn(
        "_terms", terms
    )


def train_type_model(labels: DataFrame) -> PipelineModel:
    """Fit a model predicting ``product_type`` from ``name``. It is count-based, so deterministic."""
    stages = [
        StringIndexer(
            inputCol="product_type", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="_terms",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(_with_terms(labels))


def predict_types(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` to a DataFrame with a ``name`` column."""
    indexer, hasher, classifier = model.stages
    scored = classifier.transform(hasher.transform(_with_terms(titles)))
    return scored.select(
        *titles.columns,
        F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def product_type_classifier(
    labels: DataFrame, catalog: DataFrame, out_dir: str
) -> DataFrame:
    """Train a classifier and predict the type of every title in the labels and the catalog.

    A title with a test label is ``held_out`` from training. The model is saved to
    ``<out_dir>/model`` for ``PipelineModel.load``, and its accuracy to ``<out_dir>/quality``.
    A saved model is never overwritten, so each training run needs its own output directory.
    """
    labelled = labels.filter(F.col("product_type").isNotNull())
    test = labelled.filter(is_test_row("label_id"))
    training = join_lookup(
        labelled, test.select("name").distinct(), ["name"], "left_anti"
    )
    titles = (
        labels.select(
            "name", F.col("product_type").isNotNull() & is_test_row("label_id")
        )
        .union(catalog.select("name", F.lit(False)))
        .toDF("name", "tested")
        .groupBy("name")
        .agg(F.bool_or("tested").alias("held_out"))
    )
    if training.isEmpty():
        log.warning("There are no training labels, so no title gets a type")
        null = F.lit(None)
        return titles.withColumns(
            {"predicted_type": null.cast("string"), "confidence": null.cast("double")}
        )

    model = train_type_model(training)
    model.save(f"{out_dir}/model")
    num_correct = F.count_if(F.col("predicted_type") == F.col("product_type"))
    metrics = predict_types(model, test).agg(
        F.count("*").alias("test_labels"),
        safe_divide(num_correct, F.count("*")).alias("accuracy"),
    )
    report_quality("product types", metrics, out_dir)
    return predict_types(model, titles)
