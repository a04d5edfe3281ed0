"""Predict the probability that a request is closed from its service, location, source and date."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from civicdesk.functions.status import is_closed
from civicdesk.models.holdout import EvaluationResult, assign_split
from civicdesk.operators.skew import ensure_min_parallelism
from civicdesk.sources.scratch import materialize

log = logging.getLogger(__name__)

N_HASHED_FEATURES = 1 << 15

# Prior standard deviation of a feature's effect on the log-odds. Shrinks rare features' coefficients towards zero.
EFFECT_STDDEV = 0.3


def _build_feature_tokens() -> Column:
    return expr(
        """array(concat('service=', trim(type_service)), concat_ws('=', 'commune', trim(commune)),
                 concat_ws('=', 'source', source_donnees), concat('quarter=', annee, '-', (mois - 1) div 3))"""
    ).alias("traits")


def fit_closure_model(train: DataFrame) -> PipelineModel:
    """Fit an L2-regularized logistic regression on hashed features.

    Requests with the same features and label are aggregated into one weighted row, so the solver iterates
    over far fewer rows than there are requests. Two featureless pseudo-observations, one open and one closed,
    keep the fit well-defined when the training set is small or has only one class.
    """
    counts = train.groupBy(
        _build_feature_tokens(), is_closed().cast("bigint").alias("label")
    ).count()
    prior = train.sparkSession.range(2, numPartitions=1).selectExpr(
        "cast(array() as array<string>)", "id", "1L"
    )
    examples = materialize(counts.union(prior))
    penalty = 1 / (EFFECT_STDDEV**2 * examples.agg(F.sum("count")).first()[0])
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=N_HASHED_FEATURES
        ),
        LogisticRegression(
            weightCol="count", regParam=penalty, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_requests(model: PipelineModel, clean_requests: DataFrame) -> DataFrame:
    """Add the closure probability ``p_closed`` to cleaned requests. Null and unseen feature values have no effect."""
    scored = model.transform(clean_requests.select("*", _build_feature_tokens()))
    return scored.select(
        *clean_requests.columns,
        vector_to_array(col("probability"))[1].alias("p_closed"),
    )


def predict_resolution(
    clean_requests: DataFrame, model_location: str
) -> EvaluationResult:
    """Fit the model on the training split, save it to a new location, and score every request.

    The metric is mean squared error on the test split; the baseline always predicts the training closure rate.
    """
    requests = clean_requests.withColumns(
        {"subset": assign_split("id"), "is_closed": is_closed()}
    )
    model = fit_closure_model(requests.filter("subset = 'train'"))
    model.save(model_location)
    columns = [
        "id",
        "date_demande",
        "type_service",
        "commune",
        "subset",
        "is_closed",
        "p_closed",
    ]
    scored = materialize(
        score_requests(model, ensure_min_parallelism(requests, "id")).select(*columns)
    )
    test_mse, baseline_mse = (
        scored.selectExpr(
            "avg(pow(p_closed - int(is_closed), 2)) filter (where subset = 'test') as error",
            "avg(int(is_closed)) filter (where subset = 'test') as actual",
            "avg(int(is_closed)) filter (where subset = 'train') as guess",
        )
        .selectExpr("error", "actual * (1 - actual) + pow(actual - guess, 2)")
        .first()
    )
    log.info(
        "closure model: test mean squared error %s, against %s for the constant share",
        test_mse,
        baseline_mse,
    )
    return EvaluationResult(scored, test_mse, baseline_mse)
