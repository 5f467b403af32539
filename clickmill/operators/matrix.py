"""Parse and standardize a labelled numeric feature matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    forall,
    get,
    lit,
    posexplode,
    split,
    stddev_pop,
    transform,
    try_divide,
)

from clickmill.functions import text
from clickmill.functions.encoders import one_hot
from clickmill.functions.vectors import constant_vector

WIDTH = 24


def parse_matrix(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Parse 'id,feature,...,feature,label' lines, keeping those with ``width`` finite or empty features and a 0/1 label.

    The id is dropped and empty features default to 0.
    """
    line = text.strip(col("line"))
    well_formed = lines.filter(
        line.rlike(rf"\A[^,]*+(?:,(?:{text.DECIMAL_PATTERN})?+){{{width}}},[01]\z")
    )
    values = F.slice(split(line, ","), 2, width).try_cast("array<double>")
    features = transform(values, lambda value: coalesce(value, lit(0.0)))
    parsed = well_formed.select(
        "line_no",
        text.pushdown_barrier(features).alias("features"),
        line.endswith("1").cast("int").alias("label"),
    )
    valid = parsed.filter(forall("features", text.is_finite))
    return valid.withColumn("label_one_hot", one_hot(col("label"), 2))


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each element of ``features``.

    Values are shifted by those of the first row for numerical stability. This avoids losing precision when the
    variance is small relative to the mean, and gives constant features a standard deviation of exactly 0.
    """
    first_row = df.select("features").first()
    offsets = constant_vector(first_row.features if first_row else [])
    exploded = df.select(posexplode("features").alias("feature_idx", "value"))
    offset = get(offsets, col("feature_idx"))
    shifted_value = col("value") - offset
    return exploded.groupBy("feature_idx").agg(
        count("*").alias("row_cnt"),
        (offset + avg(shifted_value)).alias("mean_value"),
        stddev_pop(shifted_value).alias("std_value"),
    )


def standardize(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute the z-scores ``z`` using ``stats`` from ``compute_column_stats``. Constant features map to 0."""
    feature_stats = sorted(stats.collect(), key=lambda row: row.feature_idx)
    means = constant_vector(row.mean_value for row in feature_stats)
    stddevs = constant_vector(row.std_value for row in feature_stats)
    z_scores = transform(
        "features",
        lambda value, i: coalesce(
            try_divide(value - get(means, i), get(stddevs, i)), lit(0.0)
        ),
    )
    return df.select("line_no", "label", z_scores.alias("z"))
