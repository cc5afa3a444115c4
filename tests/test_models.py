"""Tests for model training, selection and inference, evaluated on held-out data."""

import re
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    MS,
    make_labelled_rows,
    edge_case_ticks,
    make_checkpoint_rows,
    write_dataset,
)
from tickloom.defaults import FEATURES
from tickloom.functions.scores import PROBABILITIES
from tickloom.plans.training_data import export_batches
from tickloom.queries import models as queries
from tickloom.schemas import MODEL_WEIGHTS_SCHEMA
from tickloom.sources.dataset import load, get_table_path

MONTHS = [
    date(2018, 1, 1),
    date(2018, 5, 1),
    date(2019, 3, 1),
    date(2019, 12, 1),
    date(2020, 2, 1),
]
ROWS = sorted(make_labelled_rows(6_000, MONTHS), key=lambda row: row["datetime"])
X = plain.clean_features(ROWS)
TARGETS = np.array([row["target"] for row in ROWS])
SPLITS = np.repeat(
    ["train", "train", "train", "validation", "test"], len(ROWS) // len(MONTHS)
)
# The last two checkpoints duplicate the first two so that their losses tie.
CHECKPOINTS = {
    epoch: make_checkpoint_rows(epoch, seed=epoch % 2) for epoch in (1, 2, 3, 4)
}


@pytest.fixture(scope="module")
def dataset(tmp_path_factory) -> str:
    weights = [row for rows in CHECKPOINTS.values() for row in rows]
    dataset_dir = str(tmp_path_factory.mktemp("dataset"))
    return write_dataset(
        dataset_dir,
        training_rows=ROWS,
        model_weights=weights,
        trade_ticks=edge_case_ticks(),
    )


@pytest.fixture
def training_path(dataset) -> str:
    return get_table_path(dataset, "training_rows")


@pytest.fixture
def model_path(dataset) -> str:
    return get_table_path(dataset, "model_weights")


def collect_columns(df) -> dict[str, np.ndarray]:
    """Collect columns as NumPy arrays in time order, stacking any probability columns into the matrix `p`."""
    table = df.toArrow().sort_by("datetime")
    columns = {name: table[name].to_numpy() for name in table.column_names}
    if PROBABILITIES[0] in columns:
        columns["p"] = np.column_stack([columns[name] for name in PROBABILITIES])
        np.testing.assert_allclose(columns["p"].sum(axis=1), 1)
    return columns


def assert_beats_constant_baseline(
    result: dict[str, np.ndarray], mask: np.ndarray, factor: float = 0.75
) -> None:
    targets = result["target"][mask]
    assert plain.weighted_loss(
        result["p"][mask], targets
    ) < factor * plain.best_constant_loss(targets)


def test_classifier_beats_constant_baseline_on_every_split(spark, dataset):
    result = collect_columns(queries.train_classifier(spark, dataset))
    np.testing.assert_array_equal(result["split"], SPLITS)
    np.testing.assert_array_equal(result["prediction"], result["p"].argmax(axis=1))
    for split in ("train", "validation", "test"):
        assert_beats_constant_baseline(result, SPLITS == split)


def test_classifier_generalizes_to_later_years_of_generated_data(spark, data_dir):
    result = collect_columns(
        queries.train_classifier(spark, str(Path(data_dir).with_name("sf0.1")))
    )
    for split in ("train", "test"):
        assert_beats_constant_baseline(result, result["split"] == split, factor=0.9)
    validation_mask = result["split"] == "validation"
    targets = result["target"][validation_mask]
    predictions = result["prediction"][validation_mask]
    assert (
        np.mean([np.mean(predictions[targets == label] == label) for label in range(3)])
        > 0.4
    )


def test_continued_training_reduces_checkpoint_loss(spark, dataset):
    result = collect_columns(queries.continue_training(spark, dataset))
    loss_before = plain.row_losses(
        plain.softmax(plain.network_logits(CHECKPOINTS[4], X)), TARGETS
    )
    np.testing.assert_allclose(result["loss_before"], loss_before, atol=1e-9)
    for mask in (SPLITS == "train", SPLITS == "test"):
        assert (
            plain.weighted_mean(
                (loss_before - result["loss_after"])[mask], TARGETS[mask]
            )
            > 0
        )


def test_no_checkpoint_is_selected_without_validation_rows(spark, folder):
    dataset = write_dataset(
        folder, training_rows=ROWS[-5:], model_weights=CHECKPOINTS[1]
    )
    assert_same_rows(
        queries.select_best_checkpoint(spark, dataset), [(1, 0, None, False, False)]
    )


def test_linear_baseline_assigns_zero_probability_to_unseen_class(spark, folder):
    rows = [
        row
        for row, split in zip(ROWS, SPLITS)
        if split != "train" or row["target"] != 1
    ]
    result = collect_columns(
        queries.fit_linear_baseline(spark, write_dataset(folder, training_rows=rows))
    )
    assert not result["p_buy"].any()
    assert_beats_constant_baseline(result, result["split"] == "train")


def test_higher_signal_weight_reduces_wait_predictions(spark, dataset):
    report = collect_rows(
        queries.compare_class_weights(spark, dataset).orderBy("signal_weight", "label")
    )
    by_weight = plain.group_by(report, lambda row: row["signal_weight"])
    assert list(by_weight) == [1, 5, 10, 25]
    for rows in by_weight.values():
        assert [row["support"] for row in rows] == np.bincount(
            TARGETS[SPLITS == "validation"]
        ).tolist()
    assert by_weight[25][0]["predicted"] < by_weight[1][0]["predicted"]
    assert np.mean([row["recall"] for row in by_weight[5]]) > 0.6


def test_walk_forward_trains_only_on_labels_known_before_fold_year(spark, folder):
    boundary_rows = [
        ROWS[0] | {"datetime": datetime(2019, 1, 1) - ms * MS} for ms in (5_001, 5_000)
    ]
    dataset = write_dataset(folder, training_rows=ROWS + boundary_rows)
    result = collect_columns(queries.walk_forward_evaluation(spark, dataset))
    assert len(result["target"]) == 3_600
    assert set(zip(result["fold_year"], result["history_rows"])) == {
        (2019, 2_401),
        (2020, 4_802),
    }
    for year in (2019, 2020):
        assert_beats_constant_baseline(result, result["fold_year"] == year)


def test_regime_clusters_are_compact_and_numbered_by_size(spark, dataset):
    regimes = collect_columns(queries.cluster_market_regimes(spark, dataset))["regime"]
    points = (X[:, :4] - X[:, :4].mean(axis=0)) / X[:, :4].std(axis=0)
    distances = np.square(
        points[:, None] - [points[regimes == n].mean(axis=0) for n in range(4)]
    ).sum(axis=2)
    assert (np.diff(np.bincount(regimes)) <= 0).all()
    assert np.mean(distances.argmin(axis=1) == regimes) >= 0.98
    assert distances.min(axis=1).sum() <= 0.75 * np.square(points).sum()


def test_four_distinct_points_form_four_regimes_despite_skew(spark, folder):
    values = [0.0] * 500 + [1.0] * 3 + [2.0] * 2 + [1e9]
    rows = [
        row | dict.fromkeys(FEATURES, np.nan) | {FEATURES[0]: value}
        for row, value in zip(ROWS, values)
    ]
    regimes = collect_columns(
        queries.cluster_market_regimes(spark, write_dataset(folder, training_rows=rows))
    )["regime"]
    assert regimes.tolist() == [0] * 500 + [1] * 3 + [2] * 2 + [3]


def expected_metrics(logits: np.ndarray) -> tuple:
    """Return the row count, number of predictions that differ from the latest checkpoint's, accuracy and loss."""
    changed = logits.argmax(axis=1) != plain.network_logits(CHECKPOINTS[4], X).argmax(
        axis=1
    )
    correct = logits.argmax(axis=1) == TARGETS
    return (
        len(logits),
        changed.sum(),
        correct.mean(),
        plain.weighted_loss(plain.softmax(logits), TARGETS),
    )


def test_feature_ablation_matches_mean_imputation(spark, dataset):
    expected = []
    for group in [
        "nothing",
        "rsi_norm",
        "log_ret_norm",
        "vol_norm",
        "ofi_norm",
        *(f"lag_{lag}" for lag in range(10)),
    ]:
        inputs = np.where([group in name for name in FEATURES], X.mean(axis=0), X)
        expected.append(
            (group, *expected_metrics(plain.network_logits(CHECKPOINTS[4], inputs)))
        )
    assert_same_rows(queries.input_importance(spark, dataset), expected)


def test_fixed_point_metrics_match_quantized_weights(spark, dataset):
    expected = [(None, *expected_metrics(plain.network_logits(CHECKPOINTS[4], X)))]
    for bits in (4, 6, 8, 12, 16):
        quantized_rows = [
            (
                row
                if "running" in row["tensor_name"]
                else row | {"weights": np.rint(row["weights"] * 2**bits) / 2**bits}
            )
            for row in CHECKPOINTS[4]
        ]
        expected.append(
            (bits, *expected_metrics(plain.network_logits(quantized_rows, X)))
        )
    assert_same_rows(queries.fixed_point_agreement(spark, dataset), expected)
