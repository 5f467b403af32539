"""Helpers for building small test corpora and decoding results."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from clickmill.sources.tables import create_local_df

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = "row key bucket batch lines words length item dropped kept n_lines n_words severity component_id".split()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows, with extra columns that could cause name collisions."""
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def words(prefix: str, stop: int, start: int = 0) -> str:
    """Return a space-separated string of distinct, numbered words."""
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def decode_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def unpack_sequences(
    sequences: Iterable[Row],
) -> list[tuple[int | None, int, list[int]]]:
    """Return the document ID, start offset and token IDs of every chunk in the collected training sequences."""
    return [
        (doc_id, start, ids.tolist())
        for row in sequences
        for boundaries in [np.cumsum(row.lengths)]
        for doc_id, start, ids in zip(
            row.doc_ids, row.starts, np.split(np.frombuffer(row.ids, "<u2"), boundaries)
        )
    ]
