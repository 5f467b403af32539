"""Vocabularies that map bundles, categories, device models and apps to indices for the wide model."""

import json
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    lit,
    map_from_arrays,
    when,
)

from clickmill.functions.labels import is_conversion
from clickmill.operators.joins import join_dimension
from clickmill.operators.ordering import add_row_numbers
from clickmill.sources import storage
from clickmill.sources.tables import StoredTable

# A value is included in the vocabulary if its conversion count exceeds the threshold for its column.
THRESHOLDS = {"media_bundle": 45, "model": 95, "app_id": 20}

COUNTED_KINDS = tuple(THRESHOLDS)
KINDS = ("media_bundle", "category", "model", "app_id")

_ENTRY_SCHEMA = "kind string, idx int, entry string"


def count_conversions(attributed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``click_cnt`` and ``convert_cnt`` per ``kind`` and ``entry``, for all three kinds in one pass."""
    labelled_df = attributed_df.select(
        *extra_keys, *COUNTED_KINDS, is_conversion().alias("converts")
    )
    return (
        labelled_df.unpivot(
            [*extra_keys, "converts"], list(COUNTED_KINDS), "kind", "entry"
        )
        .groupBy("kind", "entry", *extra_keys)
        .agg(count("*").alias("click_cnt"), count_if("converts").alias("convert_cnt"))
    )


def _threshold_for_kind(thresholds: Mapping[str, int]) -> Column:
    return map_from_arrays(lit(list(thresholds)), lit(list(thresholds.values())))[
        col("kind")
    ]


def compute_coverage(
    attributed_df: DataFrame, thresholds: Mapping[str, int] = THRESHOLDS
) -> DataFrame:
    """Count the out-of-vocabulary ('other') clicks, conversions and distinct values per kind and day."""
    daily_df = count_conversions(attributed_df, "ymd")
    # Each window partition has only one row per day, regardless of the entry's click volume.
    total_conversions = F.sum("convert_cnt").over(Window.partitionBy("kind", "entry"))
    oov_flag = col("is_other").cast("int")
    return (
        daily_df.withColumn(
            "is_other", total_conversions <= _threshold_for_kind(thresholds)
        )
        .groupBy("kind", "ymd")
        .agg(
            F.sum("click_cnt").alias("click_cnt"),
            F.sum("convert_cnt").alias("convert_cnt"),
            F.sum(oov_flag * col("click_cnt")).alias("other_click_cnt"),
            F.sum(oov_flag * col("convert_cnt")).alias("other_convert_cnt"),
            F.sum(oov_flag).alias("other_value_cnt"),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of ``kind``, ``idx`` and ``entry``. Each kind's size is also its out-of-vocabulary index."""

    entries: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def build(
        cls,
        counts_df: DataFrame,
        catalog_df: DataFrame,
        thresholds: Mapping[str, int] = THRESHOLDS,
    ) -> "Vocabulary":
        """Index bundles by conversion rate, models and apps by conversion count, and categories by ID."""
        conversions = col("convert_cnt")
        rank_score = when(
            col("kind") == "media_bundle", conversions / col("click_cnt")
        ).otherwise(conversions)
        frequent_df = counts_df.filter(
            conversions > _threshold_for_kind(thresholds)
        ).select("kind", "entry", rank_score.alias("merit"))
        categories_df = catalog_df.select("category_id").dropna().distinct()
        categories_df = categories_df.withColumns(
            {"kind": lit("category"), "entry": col("category_id").cast("string")}
        )
        indexed_df, sizes = add_row_numbers(
            frequent_df.unionByName(categories_df, allowMissingColumns=True),
            [desc("merit"), "category_id", "entry"],
            "idx",
            within=["kind"],
        )
        entries_df = indexed_df.select("kind", col("idx").cast("int"), "entry")
        return cls(entries_df, {kind: sizes[(kind,)] for kind in KINDS})

    def encode(
        self, df: DataFrame, kind: str, input_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the index of ``input_col`` in the ``kind`` vocabulary. The lookup is null-safe."""
        entry = col("entry").try_cast(df.schema[input_col].dataType)
        lookup_df = self.entries.filter(col("kind") == kind).select(
            entry.alias(input_col), col("idx").alias(output_col)
        )
        return join_dimension(df, lookup_df, [input_col], match_nulls=True).fillna(
            {output_col: self.sizes[kind]}
        )

    def save(self, path: str) -> None:
        """Write the four ordered lists as one JSON document, refusing to overwrite a different snapshot.

        The document is streamed one partition at a time. Jobs load the entries from a Parquet copy in the
        sibling ``_entries`` directory. The sizes file is written there last and acts as the commit marker.
        """
        spark = self.entries.sparkSession
        table, sizes_path = _get_entry_storage(spark, path)
        if (saved_sizes := storage.read_json_document(spark, sizes_path)) is not None:
            if (
                saved_sizes != self.sizes
                or not self.entries.exceptAll(table.read()).isEmpty()
            ):
                raise FileExistsError(
                    f"{path} holds another snapshot, which a saved model may depend on"
                )
            return
        table.replace(self.entries)
        storage.write_text_chunks(spark, path, _iter_json_chunks(table.read()))
        storage.write_document(spark, sizes_path, self.sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        table, sizes_path = _get_entry_storage(spark, path)
        return cls(table.read(), storage.read_required_json_document(spark, sizes_path))


def _get_entry_storage(spark: SparkSession, path: str) -> tuple[StoredTable, str]:
    entries_dir = posixpath.join(
        posixpath.dirname(path),
        "_entries",
        posixpath.basename(path).removesuffix(".json"),
    )
    return (
        StoredTable(spark, f"{entries_dir}/table", _ENTRY_SCHEMA),
        f"{entries_dir}/sizes.json",
    )


def _iter_json_chunks(entries_df: DataFrame) -> Iterator[str]:
    """Yield chunks of a JSON object that maps each kind to its ordered list of entries."""
    rows = entries_df.orderBy(
        array_position(lit(list(KINDS)), col("kind")), "idx"
    ).toLocalIterator()
    row = next(rows, None)
    for kind in KINDS:
        yield f'{"{" if kind == KINDS[0] else ","}\n "{kind}": ['
        while row and row.kind == kind:
            yield f"{',' if row.idx else ''}\n  {json.dumps(row.entry, ensure_ascii=False)}"
            row = next(rows, None)
        yield "\n ]"
    yield "\n}\n"
