"""Lookup tables stored as nested JSON, such as {"sau": {"some.app": 3}}, for consumers that cannot read Parquet.

The preferred format is JSON Lines, where the dictionary is the union of the objects on all lines. For consumers
that need a single line, write the file with ``write_one_line`` and read it with ``json_ranges``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    from_json,
    lit,
    map_from_entries,
    size,
    struct,
    substr,
    to_json,
    when,
)

from clickmill.functions.text import to_json_string
from clickmill.operators.joins import lookup_join
from clickmill.sources import storage
from clickmill.sources.sinks import write_text
from clickmill.sources.tables import create_local_df


def read_json_dictionary(
    spark: SparkSession, path: str, keys: Sequence[str], value_type: str
) -> DataFrame:
    """Read a nested JSON dictionary and flatten it into one string column per key level, plus ``value``."""
    nested_type = "map<string, " * len(keys) + value_type + ">" * len(keys)
    rows = spark.read.text(path).select(
        from_json("value", nested_type, {"mode": "FAILFAST"}).alias("value")
    )
    for depth, key in enumerate(keys):
        rows = rows.select(*keys[:depth], explode("value").alias(key, "value"))
    return rows


def _compare_by_key(key: str, left: Column, right: Column) -> Column:
    return (left[key] > right[key]).cast("int") - (left[key] < right[key]).cast("int")


def write_json_dictionary(
    rows: DataFrame, path: str, keys: Sequence[str], line_keys: int | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as JSON nested by the non-null ``keys``, and return the data read back.

    The leaf value is the non-key column, or an object if there are several. One line is written per distinct
    combination of the first ``line_keys`` keys. By default all keys are used, so no key's entries have to be
    collected in a single task.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    value = struct(*value_columns) if len(value_columns) > 1 else col(value_columns[0])
    lines = rows.select(
        *(col(key).cast("string") for key in keys), value.alias("value")
    )
    for depth in reversed(range(len(keys))):
        entry = struct(keys[depth], "value")
        if depth >= (line_keys or len(keys)):
            sorted_map = map_from_entries(
                array_sort(collect_list(entry), partial(_compare_by_key, keys[depth]))
            )
            lines = lines.groupBy(*keys[:depth]).agg(sorted_map.alias("value"))
        else:
            lines = lines.withColumn("value", map_from_entries(array(entry)))
    write_text(lines.select(to_json("value")), path)

    stored_df = read_json_dictionary(
        rows.sparkSession, path, keys, rows.select(value).dtypes[0][1]
    )
    typed_keys = (col(key).cast(rows.schema[key].dataType) for key in keys)
    return stored_df.select(
        *typed_keys, "value.*" if len(value_columns) > 1 else "value"
    ).toDF(*keys, *value_columns)


def write_one_line(rows: DataFrame, path: str) -> None:
    """Overwrite the file at ``path`` with a single-line nested JSON object, which may exceed any task's memory.

    The last column holds each entry's JSON-encoded value; the preceding columns form its non-null, unique key.
    The executors sort and write the entries and braces, and the part files are then concatenated.
    """
    spark = rows.sparkSession
    keys = [f"key_{depth}" for depth in range(len(rows.columns) - 1)]
    # Prefix every key with 'a' so that the 'b' sentinel sorts after all entries of its object.
    sort_key = array(*(concat(lit("a"), col(key).cast("string")) for key in keys))
    end_sentinel = "b"
    with storage.scratch_scope():
        leaves = rows.toDF(*keys, "text").select(
            sort_key.alias("place"), col("text").cast("string")
        )
        entries = leaves = storage.materialize(leaves)
        for depth in range(1, len(keys)):
            entries = entries.union(
                leaves.select(F.slice("place", 1, depth), lit("{")).distinct()
            )
        parent = F.slice("place", 1, size("place") - 1)
        key = element_at("place", -1)
        entries = entries.withColumn("parent", parent)
        objects = storage.materialize(
            entries.groupBy("parent").agg(F.min(key).alias("first_key"))
        )

        comma = when(key == col("first_key"), "").otherwise(",")
        text = concat(comma, to_json_string(substr(key, lit(2))), lit(":"), "text")
        fragments = (
            create_local_df(
                spark,
                [([], "{"), ([end_sentinel], "}")],
                "place array<string>, text string",
            )
            .union(
                lookup_join(entries, objects, ["parent"], "inner").select("place", text)
            )
            .union(
                objects.filter(size("parent") > 0).select(
                    array_append("parent", end_sentinel), lit("}")
                )
            )
        )
        staging_dir = storage.create_scratch_folder(spark)
        fragments.orderBy("place").select("text").write.mode("append").text(
            staging_dir, "none", lineSep=" "
        )
        storage.concatenate_files(spark, staging_dir, path)
