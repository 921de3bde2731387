"""Predict a paper's primary category from its title and abstract.

The model is multinomial naive Bayes over hashed words. Training takes a single aggregation rather than
multiple passes, and the model size depends only on the number of categories.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from paperlake.functions.text import tokenize

_NUM_WORD_FEATURES = 1 << 15


def _with_words(papers: DataFrame) -> DataFrame:
    return papers.withColumn("words", tokenize(concat_ws(" ", "title", "abstract")))


def fit_category_model(papers: DataFrame) -> PipelineModel | None:
    """Fit the classifier on papers that have a ``primary_category``. Return None if there are none."""
    labelled = _with_words(papers.filter(col("primary_category").isNotNull()))
    indexer = StringIndexer(inputCol="primary_category", outputCol="label").fit(
        labelled
    )
    if not indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_WORD_FEATURES,
        binary=True,
    )
    naive_bayes = NaiveBayes(smoothing=0.1, rawPredictionCol="", probabilityCol="")
    model = naive_bayes.fit(hashing_tf.transform(indexer.transform(labelled)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, model, label_decoder])


def predict_categories(papers: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each paper's actual category and ``predicted_category``, which is null if ``model`` is None."""
    if model is None:
        predictions = papers.withColumn("predicted_category", lit(None).cast("string"))
    else:
        predictions = model.transform(_with_words(papers))
    return predictions.select("paper_id", "primary_category", "predicted_category")
