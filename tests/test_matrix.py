"""Tests for the labelled feature matrix, pair sampling and embeddings against NumPy reference results."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

from clickmill.learning import descent, kernels
from clickmill.learning.descent import DescentConfig
from clickmill.operators import matrix, pairs
from clickmill.plans import matrix_embeddings
from clickmill.queries import matrix as matrix_queries
from clickmill.sources import storage
from clickmill.sources.tables import read_table, create_local_df
from tests.support import (
    assert_same_rows,
    auc,
    is_within_binomial_tolerance,
    lines,
    collect_sorted_rows,
)

AUTOENCODER_SHAPES = [(4, 5), (6, 5), (6, 4), (3, 5), (6, 5), (6, 3)]


@pytest.fixture(scope="module")
def standardized(spark, data):
    return _to_pandas_by_line_no(matrix_queries.standardize_matrix(spark, data))


@pytest.fixture(scope="module")
def drawn(spark, data):
    return matrix_queries.pair_cosine_loss(spark, data).toPandas()


def _to_pandas_by_line_no(df):
    return df.toPandas().set_index("line_no").sort_index()


def _compute_pair_losses(pairs_pdf, vectors) -> np.ndarray:
    left = np.stack(vectors[pairs_pdf.left_line_no])
    right = np.stack(vectors[pairs_pdf.right_line_no])
    cosine = (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1) + 1e-8
    )
    return np.maximum(
        np.where(pairs_pdf.same_class == 1, 0.8 - cosine, cosine - 0.2), 0
    )


def test_parse_matrix_drops_malformed_lines(spark):
    # These lines are deliberately malformed for the test.
    invalid_lines = [
        "",
        "id,1,1",
        "id,1,2,3,1",
        "id,?,2,1",
        "id,NaN,2,1",
        "id, 1,2,1",
        "id,1e999,2,1",
        "id,1,2,2",
        "id,1,2,",
    ]
    matrix_df = matrix.parse_matrix(
        lines(spark, [" any id,,-1e2,1\r", ",.5,2.,0", *invalid_lines]), width=2
    )
    assert collect_sorted_rows(matrix_df) == [
        (1, [0.0, -100.0], 1, [0, 1]),
        (2, [0.5, 2.0], 0, [1, 0]),
    ]


def test_standardization_handles_constant_features_and_large_means(spark):
    raw_lines = [f"id,0.1,{10**15 + i % 2 * 2},0" for i in range(1000)]
    matrix_df = matrix.parse_matrix(lines(spark, raw_lines), width=2)
    stats_df = matrix.compute_column_stats(matrix_df)
    assert collect_sorted_rows(stats_df) == [
        (0, 1000, 0.1, 0.0),
        (1, 1000, 1e15 + 1, pytest.approx(1.0, rel=1e-12)),
    ]
    assert matrix.standardize(matrix_df, stats_df).first().z == pytest.approx(
        [0.0, -1.0]
    )


def test_pairs_are_balanced_and_uniformly_sampled(spark, data, standardized, drawn):
    assert collect_sorted_rows(matrix_queries.class_pair_sample(spark, data)) == sorted(
        map(tuple, drawn.values[:, :4])
    )
    positives, negatives = (
        standardized.index[standardized.label == label] for label in (1, 0)
    )
    mixed_pairs, positive_pairs, negative_pairs = (
        drawn[drawn.kind == kind] for kind in ("mixed", "positive", "negative")
    )

    assert (
        Counter(mixed_pairs.right_line_no) == dict.fromkeys(positives, 4)
        and mixed_pairs.left_line_no.isin(negatives).all()
    )
    assert Counter(positive_pairs.left_line_no) == dict.fromkeys(positives, 2)
    assert positive_pairs.right_line_no.isin(positives).all()
    assert len(negative_pairs) == 2 * len(positives) and {
        *negative_pairs.left_line_no,
        *negative_pairs.right_line_no,
    } <= {*negatives}
    assert all(
        count % 2 == 0 for count in Counter(negative_pairs.left_line_no).values()
    )
    assert is_within_binomial_tolerance(
        (mixed_pairs.left_line_no < np.median(negatives)).sum(), len(mixed_pairs), 0.5
    )
    assert drawn.loss.to_numpy() == pytest.approx(
        _compute_pair_losses(drawn, standardized.z)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("labels", "pair_cnt"), [([1, 1], 4), ([0, 0], 0), ([0, *[1] * 30], 240)]
)
def test_pair_sampling_handles_missing_or_rare_class(spark, labels, pair_cnt):
    labels_df = create_local_df(spark, enumerate(labels), "line_no long, label int")
    pairs_df = pairs.sample_class_pairs(labels_df)
    assert pairs_df.dropna().count() == pair_cnt
    assert_same_rows(pairs_df, pairs.sample_class_pairs(labels_df.repartition(3)))


def test_linear_embedding_matches_numpy_pca(spark, data, standardized):
    embeddings_pdf = _to_pandas_by_line_no(matrix_queries.linear_embedding(spark, data))
    z = np.stack(standardized.z)
    components = np.linalg.svd(z, full_matrices=False)[2][:12].T
    assert np.abs(np.stack(embeddings_pdf.embedding)) == pytest.approx(
        np.abs(z @ components), abs=1e-6
    )
    expected_error = ((z - z @ components @ components.T) ** 2).mean(axis=1)
    assert embeddings_pdf.reconstruction_error.to_numpy() == pytest.approx(
        expected_error, abs=1e-6
    )


def test_classifier_minimizes_cross_entropy(spark, data):
    predictions_pdf = _to_pandas_by_line_no(
        matrix_queries.embedding_classifier(spark, data)
    )
    inputs = np.stack(
        _to_pandas_by_line_no(matrix_queries.linear_embedding(spark, data)).embedding
    )
    # The loss is convex, so a zero gradient implies a global minimum.
    gradient = (
        (predictions_pdf.score - predictions_pdf.label).to_numpy()
        @ np.c_[inputs, np.ones(len(inputs))]
        / len(inputs)
    )
    assert np.abs(gradient).max() < 1e-3
    assert (predictions_pdf.predicted == (predictions_pdf.score >= 0.5)).all()


def test_pair_embedding_is_affine_and_reduces_loss_on_resampled_pairs(
    spark, data, standardized
):
    embeddings_pdf = _to_pandas_by_line_no(
        matrix_queries.pair_embedding_train(spark, data)
    )
    assert embeddings_pdf.label.equals(standardized.label)
    eval_pairs = pairs.sample_class_pairs(
        matrix_queries.standardize_matrix(spark, data), seed=99
    ).toPandas()
    assert (
        _compute_pair_losses(eval_pairs, embeddings_pdf.embedding).mean()
        < 0.9 * _compute_pair_losses(eval_pairs, standardized.z).mean()
    )

    inputs = np.c_[np.stack(standardized.z), np.ones(len(embeddings_pdf))]
    outputs = np.stack(embeddings_pdf.embedding)
    assert len(np.unique(outputs, axis=0)) == len(np.unique(inputs, axis=0))
    assert outputs.shape[1] == 12 and outputs.std(axis=0).min() > 0
    assert inputs @ np.linalg.lstsq(inputs, outputs)[0] == pytest.approx(
        outputs, abs=1e-8
    )


def test_variational_embedding_preserves_feature_and_label_information(
    spark, data, standardized
):
    embeddings_pdf = _to_pandas_by_line_no(
        matrix_queries.variational_embedding_train(spark, data)
    )
    latent = np.c_[np.stack(embeddings_pdf.embedding), np.ones(len(embeddings_pdf))]
    z = np.stack(standardized.z)
    assert latent.shape == (len(z), 25) and embeddings_pdf.label.equals(
        standardized.label
    )
    targets = np.c_[z, standardized.label]
    holdout_predictions = latent[1::2] @ np.linalg.lstsq(latent[::2], targets[::2])[0]
    assert ((holdout_predictions[:, :-1] - z[1::2]) ** 2).mean() < 0.5
    assert auc(standardized.label[1::2], holdout_predictions[:, -1]) > 0.7


def test_model_averaging_across_tasks_reduces_loss(spark, large_data, tmp_path):
    lines_df = read_table(spark, large_data, "matrix_lines")
    matrix_embeddings.embed_variational(
        lines_df, str(tmp_path), settings=DescentConfig(epochs=5)
    )
    [losses] = storage.read_json_document(
        spark, f"{tmp_path}/reports/losses.json"
    ).values()
    # A model that ignores the latent vector has a loss of half the total variance: 11.5 for 23 non-constant features.
    assert losses == sorted(losses, reverse=True) and losses[-1] < 11


def test_every_epoch_reports_likelihood_and_kl_losses_over_all_rows(
    spark, data, standardized, tmp_path
):
    lines_df = read_table(spark, data, "matrix_lines").where(
        f"line_no <= {standardized.index[499]}"
    )
    history = (
        matrix_embeddings.record_vae_losses(lines_df, str(tmp_path))
        .toPandas()
        .set_index("epoch_no")
        .sort_index()
    )
    assert list(history.index) == list(range(1, 21)) and set(history.row_cnt) == {500}
    assert np.allclose(
        history.likelihood_loss + history.divergence_loss, history.total_loss
    )
    assert (
        history.total_loss[20] < min(history.total_loss[1], -10)
        and history.divergence_loss[20] > 1
    )
    assert (
        storage.read_json_document(spark, f"{tmp_path}/reports/epoch_0007.json")[
            "total"
        ]
        == history.total_loss[7]
    )
    assert matrix_embeddings.record_vae_losses(
        lines_df.limit(0), str(tmp_path)
    ).isEmpty()


def test_likelihood_and_kl_losses_match_reference_formulas():
    weights = [np.zeros(shape) for shape in AUTOENCODER_SHAPES]
    batch = np.array([[2.0, -1.0, 0.5]] * 2)
    weights[2][-1], weights[5][-1] = [1, -2, 0, -50], [50, -50, 0]
    means = np.array([1, -2])
    stddevs = np.array([np.log(2), 0]) + 1e-6
    decoded = np.array([1 - 1e-8, 1e-8, 0.5])
    likelihood_loss = np.sum(
        -batch[0] * np.log(decoded) - (1 - batch[0]) * np.log(1 - decoded)
    )
    kl_divergence = np.sum(means**2 + stddevs**2 - np.log(1e-8 + stddevs**2) - 1) / 2
    objective = partial(
        kernels.variational_objective, keep=1, likelihood=kernels.bernoulli_loss
    )
    assert objective(weights, batch, np.random.default_rng(0))[0] == pytest.approx(
        [likelihood_loss, kl_divergence]
    )


def test_embedding_is_independent_of_partition_count(
    spark, data, tmp_path, monkeypatch
):
    lines_df = read_table(spark, data, "matrix_lines")
    embedding_dfs = []
    for num_partitions in (1, 4):
        monkeypatch.setattr(
            descent,
            "shuffle_partitions",
            lambda _, num_partitions=num_partitions: num_partitions,
        )
        output_dir = str(tmp_path / str(num_partitions))
        config = DescentConfig(epochs=2, shard_rows=200)
        embedding_dfs.append(
            matrix_embeddings.embed_variational(
                lines_df.repartition(num_partitions), output_dir, settings=config
            )
        )
    assert np.allclose(
        *(np.stack(_to_pandas_by_line_no(df).embedding) for df in embedding_dfs),
        atol=1e-5,
    )


@pytest.mark.parametrize("texts", [[], ["id,1,2,1"]], ids=["no rows", "one row"])
@pytest.mark.parametrize(
    "embed",
    [
        matrix_embeddings.embed_linear,
        matrix_embeddings.embed_by_pairs,
        matrix_embeddings.embed_variational,
    ],
)
def test_embeddings_handle_empty_and_single_row_input(spark, tmp_path, embed, texts):
    embeddings_df = embed(lines(spark, texts), str(tmp_path), width=2)
    predictions = matrix_embeddings.evaluate_linear_probe(
        embeddings_df, str(tmp_path)
    ).collect()
    assert [np.isfinite([*row.embedding, row.score]).all() for row in predictions] == [
        True
    ] * len(texts)


@pytest.mark.parametrize(
    ("objective", "shapes", "width"),
    [
        (kernels.classification_objective, [(4, 2), (3, 1)], 4),
        (
            partial(
                kernels.pair_objective, same_margin=0.8, mixed_margin=0.2, guard=1e-8
            ),
            [(4, 2)],
            7,
        ),
        (partial(kernels.variational_objective, keep=0.9), AUTOENCODER_SHAPES, 3),
        (
            partial(
                kernels.variational_objective,
                keep=0.9,
                likelihood=kernels.bernoulli_loss,
            ),
            AUTOENCODER_SHAPES,
            3,
        ),
    ],
    ids=["classification", "pair", "gaussian", "bernoulli"],
)
def test_gradients_match_finite_differences(objective, shapes, width):
    rng = np.random.default_rng(0)
    weights = [rng.normal(size=shape) / 2 for shape in shapes]
    batch = rng.normal(size=(20, width))
    batch[:, -1] = batch[:, -1] > 0

    def evaluate_objective():
        return objective(weights, batch, np.random.default_rng(1))

    for layer_weights, gradient in zip(weights, evaluate_objective()[1], strict=True):
        for index in np.ndindex(layer_weights.shape):
            layer_weights[index] += 1e-6
            loss_plus = np.sum(evaluate_objective()[0])
            layer_weights[index] -= 2e-6
            loss_minus = np.sum(evaluate_objective()[0])
            layer_weights[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-5
            )
