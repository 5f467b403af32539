"""Load text files as DataFrames of numbered lines, the input format of all text jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    parse_url,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from clickmill.operators.ordering import add_running_totals
from clickmill.sources import storage

_SPLIT_KEY = ["path", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder recursively, and number the lines without sorting them.

    ``line_no`` starts at 1 and runs across all files in path order; ``line_in_file`` restarts in each file.
    ``file_name`` is relative to ``path``, so that digits in parent folders are not mistaken for a date. Part
    files written by Spark take the name of their containing folder.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = storage.materialize(
        text_df.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    # Each task reads its file split sequentially, so only the splits need to be sorted.
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    splits_df = add_running_totals(splits_df, [], _SPLIT_KEY, {"through": "size"})
    splits_df = splits_df.withColumn("before_split", col("through") - col("size"))
    files_df = splits_df.groupBy("path").agg(F.min("before_split").alias("before_file"))

    root = storage.absolute_path(spark, path).rstrip("/")
    escaped_path = replace(parse_url("path", lit("PATH")), lit("+"), lit("%2B"))
    logical_path = regexp_replace(url_decode(escaped_path), r"/part-[0-9]+[^/]*\z", "")
    relative_path = nullif(substr(logical_path, lit(len(root) + 2)), lit(""))
    files_df = files_df.withColumn(
        "file_name", coalesce(relative_path, lit(root.rpartition("/")[2]))
    )

    line_no = col("before_split") + col("position") - col("first") + 1
    return lines_df.join(
        storage.materialize(splits_df.join(files_df, "path")), _SPLIT_KEY
    ).select(
        line_no.alias("line_no"),
        "file_name",
        (line_no - col("before_file")).alias("line_in_file"),
        "line",
    )
