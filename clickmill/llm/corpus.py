"""Corpus table schemas, and helpers for joining operator results back to document rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Composite key that identifies a document in ``with_document_key`` output, even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_key", "text_key"]

_MIN_DOC_ID = -(1 << 63)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which is expected to have at least the columns listed in ``TABLES``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by '' and invalid UTF-8 by the replacement character."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY``, the text ('' for null) and the original row, as a struct to avoid name collisions."""
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MIN_DOC_ID)).alias("doc_key"),
        xxhash64("text").alias("text_key"),
        coalesce("text", lit("")).alias("text"),
        struct("*").alias("row"),
    )


def positional_aliases(names: list[str]) -> dict[str, str]:
    """Map unique positional aliases, which need no quoting, to the original names."""
    return {f"_{idx}": name for idx, name in enumerate(names)}


def unwrap_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and append the result columns, which replace fields of the same name.

    Fields are selected by position, so duplicate names, such as those left by a join, are all preserved.
    """
    fields = positional_aliases(rows.schema["row"].dataType.names)
    names = {
        name.lower() if name.lower() in result_cols else alias: name
        for alias, name in fields.items()
    }
    names |= {name: name for name in result_cols}
    # Select the result columns first so that no struct field can shadow a column they reference.
    return (
        rows.select(*result_cols.values(), "row.*")
        .toDF(*result_cols, *fields)
        .select(*names)
        .toDF(*names.values())
    )


def skew_join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with an aggregate on the same keys, allowing a hot key to be split across many tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    already partitioned by the join keys, so it is rebalanced to give it a shuffle of its own.
    """
    return rows.join(agg_df.hint("rebalance"), keys, how)
