"""Tests for the quality classifier on held-out texts, and for its solver against the primal objective."""

import numpy as np
import pytest

from civicdesk.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    preserves_input_columns,
    prose,
)
from tests.support import assert_same_rows, collect_tuples

LABELLED_TEXTS = [(prose(n), 1) for n in range(240)] + [
    (junk(n), 0) for n in range(300, 360)
]


def fit(spark, rows, **options):
    return fit_quality_model(
        make_documents_df(spark, rows, "text string, quality int"), **options
    )


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            collect_tuples(
                make_documents_df(spark, texts).select("doc_id", quality_score(model))
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *LABELLED_TEXTS,
            *LABELLED_TEXTS[:3],
            (None, 0),
            ("", 0),
            (LONG_TEXT, 1),
            (junk(1), None),
            (junk(2), 7),
        ],
    )


def test_filter_keeps_unseen_prose_and_drops_unseen_junk(spark, model):
    prose_rows = [(n, prose(n, n % 7 * 40 + 30)) for n in range(1000, 1060)]
    docs_df = make_documents_df(
        spark,
        [
            *prose_rows,
            prose_rows[0],
            *((n, junk(n, n % 7 * 40 + 30)) for n in range(2000, 2040)),
        ],
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert_same_rows(filtered_df.select("doc_id", "text"), [*prose_rows, prose_rows[0]])
    assert preserves_input_columns(docs_df, filtered_df)


def test_scores_edge_case_texts_without_truncation(spark, model):
    scores = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, f"{LONG_TEXT} {junk(1, 3000)}"]
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] < scores[-2]
    )
    assert score_texts(spark, model, []) == []


def test_sample_limits_affect_weights_but_not_count_ratios(spark):
    full_model = fit(spark, LABELLED_TEXTS)
    sampled_model = fit(
        spark, LABELLED_TEXTS, max_sample_rows=100, max_sample_bytes=25_000
    )
    assert np.array_equal(full_model.ratios, sampled_model.ratios)
    assert (
        0
        < np.count_nonzero(sampled_model.weights)
        < np.count_nonzero(full_model.weights)
    )


def test_fits_single_class_and_empty_training_sets(spark):
    assert (
        min(
            score_texts(
                spark, fit(spark, LABELLED_TEXTS[:30]), [prose(999), junk(5), None]
            )
        )
        > 0.5
    )
    assert score_texts(spark, fit(spark, []), [prose(999), None]) == [0.5, 0.5]


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 4))
    labels = np.sign(points @ [1, -2, 0, 1] + 0.5 + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        [(np.arange(4), point) for point in points], labels, 0.7, tolerance=1e-6
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.7 * np.maximum(0, 1 - labels * (points @ params[:4] + params[4])).sum()
        )

    fitted_params = np.append(weights[:4], bias)
    assert all(
        loss(fitted_params) <= loss(fitted_params + step) + 1e-5
        for step in rng.normal(0, 0.01, (500, 5))
    )
