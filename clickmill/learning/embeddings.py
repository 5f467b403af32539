"""Embeddings of a standardised, labelled feature matrix.

The input has the columns ``line_no``, ``label`` and the array ``z``. It is scanned several times, so materialize it
first.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    concat,
    greatest,
    lit,
    pandas_udf,
)

from clickmill.functions import vectors
from clickmill.learning import kernels
from clickmill.learning.descent import DescentConfig, EpochStats, FitResult, minimize
from clickmill.operators.pairs import sample_class_pairs
from clickmill.operators.sampling import count_classes
from clickmill.sources.storage import materialize

# Dropout keep probability for the variational autoencoder's hidden units during training.
DROPOUT_KEEP_PROB = 0.9


class EmbeddingResult(NamedTuple):
    """The input rows with an ``embedding`` column, and the per-epoch losses of each training stage."""

    rows: DataFrame
    losses: dict[str, list[float]]


def _apply_encoder(encode_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    @pandas_udf("array<double>")
    def embed(z: pd.Series) -> pd.Series:
        return pd.Series(list(encode_fn(np.stack(z))))

    return embed("z")


def _fit_pca(
    df: DataFrame, input_dim: int, embedding_dim: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows projected onto the top ``embedding_dim`` principal components, along with those components."""
    if len(df.take(2)) < 2:
        # A single standardised row is all zeros, so any choice of components is optimal.
        embedded_df = df.withColumn("embedding", F.slice("z", 1, embedding_dim))
        components = np.eye(input_dim, embedding_dim)
    else:
        vector_df = df.withColumn("_vector", array_to_vector("z"))
        pca_model = PCA(
            k=embedding_dim, inputCol="_vector", outputCol="_projected"
        ).fit(vector_df)
        embedded_df = pca_model.transform(vector_df).select(
            *df.columns, vector_to_array("_projected").alias("embedding")
        )
        components = pca_model.pc.toArray()
    # The components are orthonormal, so the squared reconstruction error is the difference of the squared norms.
    squared_error = vectors.squared_norm(col("z")) - vectors.squared_norm(
        col("embedding")
    )
    return (
        embedded_df.withColumn(
            "reconstruction_error", greatest(squared_error, lit(0.0)) / input_dim
        ),
        components,
    )


def pca_embedding(df: DataFrame, input_dim: int, embedding_dim: int) -> DataFrame:
    """Add the first ``embedding_dim`` principal components as ``embedding``, along with ``reconstruction_error``."""
    return _fit_pca(df, input_dim, embedding_dim)[0]


def classify(embedded_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``embedding`` and add the predicted probability of label 1 as ``score``."""
    positives, negatives = count_classes(embedded_df)
    if not (positives and negatives):
        return embedded_df.withColumn("score", lit(float(positives > 0)))
    vector_df = embedded_df.withColumn("_vector", array_to_vector("embedding"))
    scored_df = (
        LogisticRegression(featuresCol="_vector", family="binomial")
        .fit(vector_df)
        .transform(vector_df)
    )
    return scored_df.select(
        *embedded_df.columns, vector_to_array("probability")[1].alias("score")
    )


def contrastive_embedding(
    df: DataFrame, input_dim: int, embedding_dim: int, settings: DescentConfig
) -> EmbeddingResult:
    """Learn an affine encoder that gives rows of the same class a high cosine similarity.

    The encoder is trained in three stages: reconstruction, label classification, and cosine margin loss on
    sampled pairs. The optimal affine encoder for the first stage is the projection onto the principal
    components (Baldi and Hornik, 1989), which takes one pass and no gradient descent.
    """
    projected_df, components = _fit_pca(df, input_dim, embedding_dim)
    reconstruction_loss = projected_df.agg(avg("reconstruction_error")).first()[0]

    labelled_example = array_append("z", col("label").cast("double"))
    encoder = np.vstack([components, np.zeros(embedding_dim)])
    head = np.zeros((embedding_dim + 1, 1))
    supervised_fit = minimize(
        df,
        labelled_example,
        kernels.classification_objective,
        [encoder, head],
        settings,
    )

    pair_example = array_append(
        concat("left_z", "right_z"), col("same_class").cast("double")
    )
    objective = partial(
        kernels.pair_objective,
        same_margin=vectors.SAME_CLASS_MARGIN,
        mixed_margin=vectors.DIFFERENT_CLASS_MARGIN,
        guard=vectors.COSINE_EPSILON,
    )
    pair_fit = minimize(
        materialize(sample_class_pairs(df, ["z"])),
        pair_example,
        objective,
        supervised_fit.weights[:1],
        settings,
    )

    return EmbeddingResult(
        df.withColumn(
            "embedding", _apply_encoder(partial(kernels.project, pair_fit.weights[0]))
        ),
        {
            "reconstruction": [reconstruction_loss],
            "classification": supervised_fit.losses,
            "pair": pair_fit.losses,
        },
    )


def fit_autoencoder(
    df: DataFrame,
    input_dim: int,
    latent_dim: int,
    settings: DescentConfig,
    likelihood: Callable = kernels.gaussian_loss,
    on_epoch: Callable[[EpochStats], None] | None = None,
) -> FitResult:
    """Train a variational autoencoder, using ``likelihood`` as the reconstruction loss.

    The encoder and decoder each have two hidden layers of ``2 * latent_dim`` units. Labels are not training targets.
    """
    rng = np.random.default_rng(settings.seed)
    hidden_dim = 2 * latent_dim
    shapes = [
        *pairwise([input_dim, hidden_dim, hidden_dim, 2 * latent_dim]),
        *pairwise([latent_dim, hidden_dim, hidden_dim, input_dim]),
    ]
    weights = [
        np.vstack(
            [
                rng.standard_normal((fan_in, fan_out)) / np.sqrt(fan_in),
                np.zeros(fan_out),
            ]
        )
        for fan_in, fan_out in shapes
    ]
    objective = partial(
        kernels.variational_objective, keep=DROPOUT_KEEP_PROB, likelihood=likelihood
    )
    return minimize(df, col("z"), objective, weights, settings, on_epoch)


def variational_embedding(
    df: DataFrame, input_dim: int, latent_dim: int, settings: DescentConfig
) -> EmbeddingResult:
    """Embed each row as its posterior mean under the model trained by ``fit_autoencoder``."""
    fit_result = fit_autoencoder(df, input_dim, latent_dim, settings)
    embedding = _apply_encoder(partial(kernels.posterior_mean, fit_result.weights))
    return EmbeddingResult(
        df.withColumn("embedding", embedding),
        {"negative_evidence_bound": fit_result.losses},
    )
