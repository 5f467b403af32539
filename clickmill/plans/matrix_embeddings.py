"""Jobs that build embedding tables from the text lines of a labelled feature matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, log, when

from clickmill.learning import embeddings, kernels
from clickmill.learning.descent import DescentConfig, EpochStats
from clickmill.operators import evaluation, matrix, pairs
from clickmill.sources import storage
from clickmill.sources.tables import create_local_df, write_table

PAIR_TRAINING_CONFIG = DescentConfig(epochs=25)
VAE_TRAINING_CONFIG = DescentConfig(epochs=20)
LOSS_HISTORY_TRAINING_CONFIG = DescentConfig(epochs=20, patience=0)

LOSS_HISTORY_SCHEMA = "epoch_no int, row_cnt bigint, likelihood_loss double, divergence_loss double, total_loss double"

# Avoids log(0) when the classifier assigns zero probability to the true class.
_MIN_PROBABILITY = 1e-15

_EXPORT_COLUMNS = ("line_no", "label", "embedding")


def read_matrix(lines: DataFrame, folder: str, width: int = matrix.WIDTH) -> DataFrame:
    """Parse and materialize the valid lines, and report the number of invalid ones."""
    parsed = storage.materialize(matrix.parse_matrix(lines, width))
    line_count = lines.count()
    storage.report_metrics(
        lines.sparkSession,
        folder,
        "matrix_lines",
        {"read": line_count, "invalid": line_count - parsed.count()},
    )
    return parsed


def parse_and_standardize(lines: DataFrame, width: int = matrix.WIDTH) -> DataFrame:
    """Parse the valid lines once and standardize every feature to zero mean and unit variance."""
    parsed = storage.materialize(
        matrix.parse_matrix(lines, width).drop("label_one_hot")
    )
    return matrix.standardize(parsed, matrix.compute_column_stats(parsed))


def _report_mean(df: DataFrame, column: str, folder: str) -> None:
    storage.report_metrics(
        df.sparkSession, folder, column, {"mean": df.agg(avg(column)).first()[0]}
    )


def evaluate_pair_losses(
    lines: DataFrame, folder: str, width: int = matrix.WIDTH
) -> DataFrame:
    """Write sampled pairs of standardized rows with their cosine similarity and loss, and report the mean loss."""
    pair_losses = write_table(
        pairs.compute_pair_losses(parse_and_standardize(lines, width), "z"),
        f"{folder}/pairs",
    )
    _report_mean(pair_losses, "loss", folder)
    return pair_losses


def embed_linear(
    lines: DataFrame, folder: str, ratio: float = 0.5, width: int = matrix.WIDTH
) -> DataFrame:
    """Write PCA embeddings with ``ratio * width`` components, and report the mean reconstruction error."""
    embedded = embeddings.pca_embedding(
        parse_and_standardize(lines, width), width, int(ratio * width)
    )
    stored = write_table(
        embedded.select(*_EXPORT_COLUMNS, "reconstruction_error"),
        f"{folder}/embeddings",
    )
    _report_mean(stored, "reconstruction_error", folder)
    return stored


def evaluate_linear_probe(embedded: DataFrame, folder: str) -> DataFrame:
    """Score stored embeddings with a linear classifier fitted on them, and report its cross-entropy."""
    scored = evaluation.with_prediction(
        embeddings.classify(embedded), evaluation.DEFAULT_THRESHOLD
    )
    true_class_prob = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    log_loss = -log(greatest(true_class_prob, lit(_MIN_PROBABILITY)))
    _report_mean(
        scored.select(log_loss.alias("cross_entropy")), "cross_entropy", folder
    )
    return scored


def _export_embeddings(result: embeddings.EmbeddingResult, folder: str) -> DataFrame:
    storage.report_metrics(result.rows.sparkSession, folder, "losses", result.losses)
    return write_table(result.rows.select(*_EXPORT_COLUMNS), f"{folder}/embeddings")


def embed_by_pairs(
    lines: DataFrame,
    folder: str,
    ratio: float = 0.5,
    width: int = matrix.WIDTH,
    settings: DescentConfig = PAIR_TRAINING_CONFIG,
) -> DataFrame:
    """Train and write contrastive embeddings based on cosine similarity, and report each stage's losses."""
    return _export_embeddings(
        embeddings.contrastive_embedding(
            parse_and_standardize(lines, width), width, int(ratio * width), settings
        ),
        folder,
    )


def embed_variational(
    lines: DataFrame,
    folder: str,
    ratio: float = 1.0,
    width: int = matrix.WIDTH,
    settings: DescentConfig = VAE_TRAINING_CONFIG,
) -> DataFrame:
    """Train a variational autoencoder, write each row's latent vector, and report the losses."""
    standardized = parse_and_standardize(lines, width)
    return _export_embeddings(
        embeddings.variational_embedding(
            standardized, width, int(ratio * width), settings
        ),
        folder,
    )


def record_vae_losses(
    lines: DataFrame,
    folder: str,
    ratio: float = 1.0,
    width: int = matrix.WIDTH,
    settings: DescentConfig = LOSS_HISTORY_TRAINING_CONFIG,
) -> DataFrame:
    """Train a variational autoencoder with a Bernoulli decoder, and write both loss terms for every epoch.

    Metrics are also reported after each epoch. A KL divergence near 0 indicates posterior collapse: the latent
    vector carries no information about the input row.
    """
    spark, history = lines.sparkSession, []

    def report_epoch(epoch: EpochStats) -> None:
        losses = dict(
            zip(
                ("likelihood", "divergence", "total"),
                (*epoch.terms, sum(epoch.terms)),
                strict=True,
            )
        )
        storage.report_metrics(
            spark, folder, f"epoch_{epoch.number:04}", {"rows": epoch.row_cnt, **losses}
        )
        history.append((epoch.number, epoch.row_cnt, *losses.values()))

    features = parse_and_standardize(lines, width).drop("label")
    embeddings.fit_autoencoder(
        features,
        width,
        int(ratio * width),
        settings,
        kernels.bernoulli_loss,
        report_epoch,
    )
    return write_table(
        create_local_df(spark, history, LOSS_HISTORY_SCHEMA), f"{folder}/loss_history"
    )
