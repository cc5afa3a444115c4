"""Tests for classification metrics against worked examples and reference implementations."""

import math
from itertools import product

import numpy as np
import pytest

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_score, edge_case_scores, write_dataset
from tickloom.operators import metrics
from tickloom.queries import scores as queries
from tickloom.schemas import SCORES_SCHEMA
from tickloom.session import create_small_dataframe


def valid_logits_and_targets(
    rows: list[dict], model_name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits and targets of a model's deduplicated, labelled rows with finite logits."""
    unique_rows = {
        row["datetime"]: row
        for row in rows
        if row["model_name"] == model_name and row["target"] is not None
    }
    valid_rows = [
        row
        for row in unique_rows.values()
        if np.isfinite(np.array(row["logits"], float)).all()
    ]
    return np.array([row["logits"] for row in valid_rows], "f4").astype(
        float
    ), np.array([row["target"] for row in valid_rows])


def test_class_report_matches_worked_example(spark):
    pairs = enumerate(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 0]))
    score_rows = [
        make_score(index, np.eye(3)[prediction].tolist(), target)
        for index, (target, prediction) in pairs
    ]
    report = metrics.class_report(
        metrics.labelled_scores(
            create_small_dataframe(spark, score_rows * 2, SCORES_SCHEMA)
        ),
        [],
    )
    expected = [
        (0, 2, 1, 0, 0.5, 2 / 3, 0.5),
        (1, 1, 1, 0, 0.5, 0.5, 0.5),
        (2, 1, 0, 0, 0, 0, 0.5),
    ]
    assert_same_rows(
        report.select(
            "label", *metrics.PREDICTED_COLUMNS, "precision", "recall", "accuracy"
        ),
        expected,
    )


def test_confusion_matrix_is_zero_filled_for_model_without_valid_rows(spark, folder):
    score_rows = [make_score(0, [math.nan, 0, 0], 1), make_score(1, [1, 2, 3], None)]
    dataset = write_dataset(folder, scored_rows=score_rows)
    expected = [
        ("m", target, prediction, 0)
        for target, prediction in product(range(3), repeat=2)
    ]
    assert_same_rows(queries.confusion_matrix(spark, dataset), expected)


def test_mean_batch_loss_differs_from_overall_loss(spark):
    probabilities = [[0.5, 0.25, 0.25], [0.5, 0.25, 0.25], [0.25, 0.25, 0.5]]
    score_rows = [
        make_score(target, np.log(row).tolist(), target)
        for target, row in enumerate(probabilities)
    ]
    scored_df = metrics.labelled_scores(
        create_small_dataframe(spark, score_rows, SCORES_SCHEMA)
    )
    losses = metrics.monthly_loss(scored_df, ["model_name"], batch_size=2).first()
    assert losses[-3:] == pytest.approx((2, 1.008214, 0.981959), abs=1e-6)


def test_auc_matches_brute_force_pairwise_comparison(spark):
    expected = []
    for model_name, label in product("mn", range(3)):
        logits, targets = valid_logits_and_targets(edge_case_scores(), model_name)
        scores = plain.softmax(logits)[:, label]
        concordance = (
            np.sign(scores[targets == label, None] - scores[targets != label]) / 2 + 0.5
        )
        expected.append((model_name, label, *concordance.shape, concordance.mean()))
    expected += [
        ("lone", 0, 1, 0, None),
        ("lone", 1, 0, 1, None),
        ("lone", 2, 0, 1, None),
    ]
    score_rows = [*edge_case_scores(), make_score(0, [1, 2, 3], 0, model_name="lone")]
    assert_same_rows(
        metrics.class_auc(create_small_dataframe(spark, score_rows, SCORES_SCHEMA)),
        expected,
    )


def test_fitted_temperature_matches_ternary_search(spark, folder):
    rng = np.random.default_rng(0)
    calibrated_logits = rng.normal(size=(400, 3))
    targets = (
        (calibrated_logits + rng.gumbel(size=calibrated_logits.shape))
        .argmax(axis=1)
        .tolist()
    )
    score_rows = [
        make_score(
            n, (3 * calibrated_logits[n] + 900).tolist(), targets[n], model_name="bold"
        )
        for n in range(400)
    ]
    score_rows += [
        make_score(0, [2, 2, 2], 1, model_name="flat"),
        make_score(0, [0, 0.5, 0], 1, model_name="right"),
    ]
    score_rows += [
        make_score(0, [0, 0.5, 0], 2, model_name="wrong"),
        *edge_case_scores(),
    ]
    rows = collect_rows(
        queries.fit_logit_temperature(
            spark, write_dataset(folder, scored_rows=score_rows)
        )
    )
    fit_by_model = {row["model_name"]: row for row in rows}
    assert [
        fit_by_model[name]["temperature"] for name in ("flat", "right", "wrong")
    ] == [1, 0.05, 20]
    assert all(math.inf > row["loss_before"] >= row["loss_after"] for row in rows)

    def loss(temperature: float) -> float:
        return plain.row_losses(
            plain.softmax(
                valid_logits_and_targets(score_rows, "bold")[0] / temperature
            ),
            targets,
        ).mean()

    low, high = 0.05, 20
    while high - low > 1e-7:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if loss(left) < loss(right) else (left, high)
    assert list(fit_by_model["bold"].values())[1:] == pytest.approx(
        [400, low, loss(1), loss(low)], rel=1e-6
    )
