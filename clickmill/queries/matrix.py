"""Standardization, pair sampling and embedding training for a labelled feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import matrix, pairs
from clickmill.plans import matrix_embeddings
from clickmill.sources.storage import materialize, new_folder
from clickmill.sources.tables import read_table


def _read_matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matrix_lines")


def read_dense_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid lines into 24 features and a label, dropping the ID and filling empty cells with 0."""
    return matrix_embeddings.read_matrix(
        _read_matrix_lines(spark, folder), new_folder(spark, "matrix")
    )


def matrix_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and population standard deviation of each feature."""
    return matrix.compute_column_stats(
        matrix.parse_matrix(_read_matrix_lines(spark, folder))
    )


def standardize_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each feature to zero mean and unit variance."""
    return matrix_embeddings.parse_and_standardize(_read_matrix_lines(spark, folder))


def class_pair_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample eight row pairs per positive row, half cross-class and half same-class."""
    return pairs.sample_class_pairs(
        materialize(
            matrix.parse_matrix(_read_matrix_lines(spark, folder)).select(
                "line_no", "label"
            )
        )
    )


def pair_cosine_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity and margin loss for each sampled pair of standardized rows."""
    return matrix_embeddings.evaluate_pair_losses(
        _read_matrix_lines(spark, folder), new_folder(spark, "pairs")
    )


def linear_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's projection onto the first 12 principal components and its reconstruction error."""
    return matrix_embeddings.embed_linear(
        _read_matrix_lines(spark, folder), new_folder(spark, "embedding")
    )


def embedding_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score the PCA embedding with a logistic regression probe to check that it preserves the label signal."""
    predictions = matrix_embeddings.evaluate_linear_probe(
        linear_embedding(spark, folder), new_folder(spark, "classifier")
    )
    return predictions.select("line_no", "label", "score", "predicted")


def pair_embedding_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train a 12-dimensional embedding in which same-class rows have high cosine similarity."""
    return matrix_embeddings.embed_by_pairs(
        _read_matrix_lines(spark, folder), new_folder(spark, "embedding")
    )


def variational_embedding_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train a variational autoencoder on the matrix and return each row's 24-dimensional latent vector."""
    return matrix_embeddings.embed_variational(
        _read_matrix_lines(spark, folder), new_folder(spark, "embedding")
    )


def variational_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the likelihood and KL divergence losses for each of a variational autoencoder's 20 epochs."""
    return matrix_embeddings.record_vae_losses(
        _read_matrix_lines(spark, folder), new_folder(spark, "autoencoder")
    )
