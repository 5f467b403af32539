"""Line-level deduplication across documents, using only DataFrame operations.

Texts are split on line feeds. A line's deduplication key is the line with leading and trailing ASCII whitespace
stripped and A-Z lowercased. Lines whose key is shorter than ``min_chars`` code points are never removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.functions.text import pushdown_barrier, lower_ascii, strip
from clickmill.llm.corpus import (
    DOCUMENT_KEY,
    skew_join_aggregate,
    with_document_key,
    unwrap_row,
)
from clickmill.llm.line_runs import LINE_HASH_COLUMNS, LineHashStore
from clickmill.sources.storage import frees_scratch, materialize, create_scratch_folder
from clickmill.sources.tables import write_table


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_docs`` documents, keeping them in the one with the largest id.

    Every ``(doc_id, text, ...)`` row is returned with the remaining lines as its ``text``, plus ``n_lines`` (the
    original count) and ``n_dropped``, which overwrite any columns with those names. The corpus is added to the hash
    store in ``batches`` id ranges, in descending order; the number of batches does not affect the result.

    A null or empty text counts as one empty line and is returned unchanged. A line duplicated within a document
    counts once, and its copies are either all kept or all dropped. Rows that share an id are treated as one document,
    as are all rows with a null id, which sorts lowest. Empty input produces an empty result.
    """
    rows = with_document_key(docs)
    return _remove_lines(rows, _find_repeated_lines(rows, min_chars, min_docs, batches))


def drop_seen_lines(
    batch_df: DataFrame, hash_store: LineHashStore, min_chars: int = 20
) -> DataFrame:
    """Add a new batch of documents to the hash store and remove every line owned by another document.

    This is the incremental variant for a growing corpus: earlier batches are not reread and keep their lines.
    Reprocessing a batch is idempotent. Output columns and edge cases are the same as in ``drop_repeated_lines``.
    """
    rows = with_document_key(batch_df)
    lines = materialize(_line_hashes(rows, min_chars))
    hash_store.add(lines)
    return _remove_lines(
        rows, _collect_dropped_lines(hash_store.repeats_in_batch(lines))
    )


def _line_hashes(rows: DataFrame, min_chars: int) -> DataFrame:
    lines = rows.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "key")
    )
    lines = lines.withColumn("key", pushdown_barrier(strip(lower_ascii(col("key")))))
    hash_cols = (xxhash64(lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS)
    return lines.filter(length("key") >= min_chars).select(
        *DOCUMENT_KEY, "line_no", *hash_cols
    )


@frees_scratch
def _find_repeated_lines(
    rows: DataFrame, min_chars: int, min_docs: int, batches: int
) -> DataFrame:
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(rows.sparkSession)
    boundaries = set(
        rows.approxQuantile(
            "doc_key", [i / batches for i in range(batches)], 0.1 / batches
        )[1:]
    )
    batch_col = sum(
        ((col("doc_key") <= boundary).cast("int") for boundary in boundaries), lit(0)
    )
    lines = write_table(
        _line_hashes(rows, min_chars).withColumn("batch", batch_col),
        f"{scratch_dir}/lines",
        ["batch"],
    )

    hash_store = LineHashStore(spark, scratch_dir)
    for batch_id in range(len(boundaries) + 1):
        hash_store.add(lines.filter(col("batch") == batch_id))

    duplicates = materialize(hash_store.repeats(lines))
    other_doc_counts = duplicates.groupBy(*LINE_HASH_COLUMNS).agg(
        count_distinct("doc_key").alias("others")
    )
    return _collect_dropped_lines(
        skew_join_aggregate(
            duplicates,
            other_doc_counts.filter(col("others") + 1 >= min_docs),
            LINE_HASH_COLUMNS,
            "left_semi",
        )
    )


def _collect_dropped_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("dropped"))


def _remove_lines(rows: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    rows = rows.drop("text").join(
        dropped_lines.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    rows = rows.withColumn(
        "lines", pushdown_barrier(split(coalesce("row.text", lit("")), "\n"))
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    return unwrap_row(
        rows,
        text=when(col("dropped").isNull(), col("row.text")).otherwise(deduped_text),
        n_lines=size("lines").cast("bigint"),
        n_dropped=zeroifnull(array_size("dropped")).cast("bigint"),
    )
