"""Predict the service type from the comment for documents that cleaning would drop because the type is missing."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IndexToString,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    isnull,
    least,
    lit,
    split,
    struct,
    upper,
    when,
)

from civicdesk.functions.text import fold
from civicdesk.models.holdout import EvaluationResult, assign_split
from civicdesk.operators.harmonize import resolve_field
from civicdesk.operators.skew import ensure_min_parallelism
from civicdesk.sources.scratch import materialize

log = logging.getLogger(__name__)

# The most frequent words each get a dedicated feature. The rest are hashed into a quarter as many buckets.
N_UNHASHED_FEATURES = 1 << 15
MAX_TYPES = 1000


def tokenize_comments(documents: DataFrame) -> DataFrame:
    """Tokenize non-blank comments, returning ``_id, subset, known_type, words``."""
    return (
        ensure_min_parallelism(documents.filter("trim(comment) != ''"), "_id")
        .withColumn("known_type", resolve_field(documents, "type"))
        .select(
            "_id",
            when(isnull("known_type"), "missing")
            .otherwise(assign_split("_id"))
            .alias("subset"),
            "known_type",
            split(fold(upper("comment")), " ").alias("words"),
        )
    )


def _get_top_types(train: DataFrame, max_types: int) -> dict[str, str]:
    """Map each ``folded_type`` to its most frequent spelling, ordered by that spelling's count, descending."""
    spellings = train.groupBy("folded_type", "known_type").agg(
        (-count("*")).alias("rank")
    )
    top_spellings = spellings.groupBy("folded_type").agg(
        F.min(struct("rank", "known_type")).alias("usual")
    )
    types = dict(
        top_spellings.orderBy("usual")
        .select("folded_type", "usual.known_type")
        .take(max_types + 1)
    )
    if len(types) > max_types:
        raise ValueError(
            f"over {max_types} service types: the model holds a weight per type and word"
        )
    return types


def _fit_classifier(
    train: DataFrame, types: dict[str, str], vocab_size: int
) -> PipelineModel:
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="own", vocabSize=vocab_size, binary=True
    ).fit(train)
    stages, feature_columns = [vectorizer], ["own"]
    # Only hash when the vocabulary is full: unused buckets would contribute to smoothing and penalize rare types.
    if len(vocabulary := vectorizer.vocabulary) == vocab_size:
        stages.append(
            StopWordsRemover(
                inputCol="words",
                outputCol="rare",
                stopWords=vocabulary,
                caseSensitive=True,
            )
        )
        stages.append(
            HashingTF(
                inputCol="rare",
                outputCol="shared",
                numFeatures=vocab_size // 4 + 1,
                binary=True,
            )
        )
        feature_columns.append("shared")
    stages += [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        NaiveBayes(),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=list(types.values()),
        ),
    ]
    label = array_position(lit(list(types)), col("folded_type")) - 1
    return Pipeline(stages=stages).fit(train.withColumn("label", label))


def score_comments(model: PipelineModel, tokenized: DataFrame) -> DataFrame:
    """Return the ``predicted_type`` and its ``confidence`` for each row produced by ``tokenize_comments``."""
    confidence = least(array_max(vector_to_array(col("probability"))), lit(1.0))
    scored = model.transform(tokenized)
    return scored.select(
        "_id", "subset", "known_type", "predicted_type", confidence.alias("confidence")
    )


def predict_missing_type(
    documents: DataFrame,
    model_path: str,
    vocab_size: int = N_UNHASHED_FEATURES,
    max_types: int = MAX_TYPES,
) -> EvaluationResult:
    """Train naive Bayes on comment tokens, save it to a new path and score every document that has a comment.

    All training rows and words are used. Spellings with the same normalized form are one type, labelled with its
    most frequent spelling. Raises ``ValueError`` if there are more than ``max_types`` types.
    The score is the test accuracy; the baseline always predicts the most frequent training type.
    """
    tokenized = materialize(
        tokenize_comments(documents).withColumn("folded_type", fold("known_type"))
    )
    train = tokenized.filter("subset = 'train'")
    types = _get_top_types(train, max_types)
    if not types:
        default_exprs = "string(null) as predicted_type", "0D as confidence"
        return EvaluationResult(
            tokenized.selectExpr("_id", "subset", "known_type", *default_exprs),
            None,
            None,
        )

    model = _fit_classifier(train, types, vocab_size)
    model.save(model_path)
    scored = materialize(score_comments(model, tokenized))
    predictions = col("predicted_type"), next(iter(types.values()))
    accuracy_exprs = [
        avg((col("known_type") == prediction).cast("int")) for prediction in predictions
    ]
    accuracy, baseline = scored.filter("subset = 'test'").agg(*accuracy_exprs).first()
    log.info(
        "service type model: test accuracy %s, against %s for the most frequent type",
        accuracy,
        baseline,
    )
    return EvaluationResult(scored, accuracy, baseline)
