"""Estimate the probability that a paper has a journal record, to find likely gaps in the publication rate.

The model is logistic regression on age, revisions, author count, category and signals from the comment field.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, greatest, lit, log1p, md5, unix_date

from paperlake.functions.papers import has_code, is_published, is_survey
from paperlake.functions.text import empty_if_null

# Phrases in the authors' comment that indicate a publication venue.
_VENUE_WORDS = (
    r"(?i)\b(?:accepted|published|to appear|in press|proceedings|camera.ready)\b"
)
_NUM_CATEGORY_FEATURES = 512
_DAYS_PER_YEAR = 365.25


def is_held_out() -> Column:
    """Return whether a paper is in the evaluation holdout set: 3/16 of papers, selected by id hash."""
    return md5("paper_id").rlike("^[012]")


def _build_features() -> dict[str, Column]:
    def log_count(count: Column | str) -> Column:
        return log1p(greatest(count, lit(0)))

    return {
        "publication_time": unix_date("date_published") / _DAYS_PER_YEAR,
        "revisions": log_count("version"),
        "team_size": log_count(array_size("authors")),
        "names_venue": empty_if_null("comment").rlike(_VENUE_WORDS),
        "links_code": has_code(),
        "reviews_field": is_survey(),
    }


def fit_propensity_model(papers: DataFrame) -> PipelineModel | None:
    """Fit the model on papers outside the holdout set. Return None if there are none."""
    features = _build_features()
    training = papers.filter(~is_held_out()).withColumns(
        {**features, "label": is_published().cast("double")}
    )
    if training.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=["primary_category"],
            outputCol="category_slots",
            numFeatures=_NUM_CATEGORY_FEATURES,
        ),
        VectorAssembler(inputCols=[*features, "category_slots"], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_publication_probability(
    papers: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return each paper's publication status and predicted ``probability``, which is 0.5 if ``model`` is None."""
    if model is None:
        scored = papers.withColumn("probability", lit(0.5))
    else:
        scored = model.transform(papers.withColumns(_build_features()))
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "paper_id",
        is_published().alias("is_published"),
        is_held_out().alias("held_out"),
        "probability",
    )
