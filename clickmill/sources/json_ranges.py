"""Parallel reader for large single-line JSON files, with one task per byte range.

Spark's text reader can split such a file when the comma is used as the line separator. A split after a comma never
falls inside a number or an escape sequence, so the only context a range needs is whether it starts inside a string
and its starting JSON path. The file is read in three passes:

1. Count the quotes in each range to determine which ranges start inside a string.
2. Record the brackets each range closes and leaves open to determine each range's starting path.
3. Emit the values in each range with their full paths.

The driver collects only a small summary per range, and each task holds one batch in memory at a time.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from clickmill.arrays import run_start_mask
from clickmill.session import with_settings
from clickmill.sources.storage import materialize
from clickmill.sources.tables import to_struct_type

VALUES_SCHEMA = "file string, path array<string>, kind string, value string"

_TOKEN_PATTERN = re.compile(
    r"""\s*+ (?: ("(?:[^"\\]++|\\.)*+") (\s*+:)?      # a string, which is a key if a colon follows
               | (-?[0-9][0-9.eE+-]*+)
               | (true | false | null | \{\s*+\} | \[\s*+\])
               | ([][{},])
               | (.+) )                               # a string that goes on in the next piece of text
    """,
    re.VERBOSE | re.DOTALL,
)

# Object keys and array indices leading to a value. The first element represents the document root.
Path = list[str | int]


def read_json_values(
    spark: SparkSession, paths: str | list[str], range_bytes: int | None = None
) -> DataFrame:
    """Read JSON files of any size into a materialized ``VALUES_SCHEMA`` DataFrame with one row per leaf value.

    ``path`` lists the keys and zero-based array indices leading to the value. ``kind`` is 'string', 'number', or
    'other' for true, false, null and empty objects or arrays. Strings are decoded; all other values are returned
    verbatim. Truncated files and invalid JSON tokens raise an error. ``range_bytes`` overrides the session's file
    split size.
    """
    # Pin the settings that determine the splits, so all passes see the same ranges even if the cluster scales up.
    parallelism = (
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    split_settings = {
        "spark.sql.files.minPartitionNum": parallelism,
        "spark.sql.files.maxPartitionBytes": range_bytes,
    }
    with with_settings(
        spark,
        {name: str(setting) for name, setting in split_settings.items() if setting},
    ):
        fragments = spark.read.text(paths, lineSep=",").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "range_id"
            ),
            "value",
        )
        start_states = spark.sparkContext.broadcast(_starts(fragments))
        schema = to_arrow_schema(to_struct_type(VALUES_SCHEMA))

        def extract_values(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_id, chunks in _iter_range_chunks(batches):
                file, *start_state = start_states.value[range_id]
                tracker = _JsonPathTracker(*start_state)
                for chunk in chunks:
                    if rows := [
                        (file, list(map(str, tracker.path[1:])), *value)
                        for value in tracker.values(chunk)
                    ]:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)

        return materialize(
            fragments.select("range_id", "value").mapInArrow(
                extract_values, VALUES_SCHEMA
            )
        )


def _decode_json_string(literal: str) -> str:
    return (
        json.loads(literal, strict=False).encode(errors="replace").decode()
        if "\\" in literal
        else literal[1:-1]
    )


class _JsonPathTracker:
    """Track the JSON ``path`` across consecutive text chunks. ``closed`` counts unmatched closing brackets."""

    def __init__(self, path: Path, open_string: str):
        self.path = list(path)
        self.open_string = open_string
        self.closed = 0

    def values(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield the kind and text of each leaf value. At each yield, ``path`` points to that value."""
        path, text, self.open_string = self.path, self.open_string + text, ""
        for (
            string,
            colon,
            number,
            other,
            delimiter,
            remainder,
        ) in _TOKEN_PATTERN.findall(text):
            if colon:
                path[-1] = _decode_json_string(string)
            elif string:
                yield "string", _decode_json_string(string)
            elif number or other:
                yield "number" if number else "other", number or other
            elif delimiter == ",":
                if isinstance(path[-1], int):
                    path[-1] += 1
            elif delimiter in ("{", "["):
                path.append("" if delimiter == "{" else 0)
            elif delimiter and len(path) > 1:
                path.pop()
            elif delimiter:
                path[0], self.closed = 0, self.closed + 1
            elif remainder.startswith('"'):
                self.open_string = remainder
            else:
                raise ValueError(f"this is not JSON: {remainder[:60]!r}")


def _iter_range_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[str]]]:
    """Yield each range ID in a task with an iterator over its comma-terminated text chunks."""

    def iter_chunks() -> Iterator[tuple[int, str]]:
        for batch in batches:
            range_ids = batch["range_id"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(range_ids)), len(range_ids)]
            ):
                yield int(range_ids[start]), ",".join(
                    [*batch["value"][start:stop].to_pylist(), ""]
                )

    return (
        (range_id, map(itemgetter(1), group))
        for range_id, group in groupby(iter_chunks(), itemgetter(0))
    )


def _count_quotes_per_range(fragments: DataFrame) -> list[list[Row]]:
    """Return each file's ranges in offset order, with the number of unescaped quotes in ``quotes``."""
    stripped = replace(replace("value", lit("\\\\")), lit('\\"'))
    quote_count = F.sum(
        octet_length(stripped) - octet_length(replace(stripped, lit('"')))
    ).alias("quotes")
    range_counts = sorted(
        fragments.groupBy("file", "start", "range_id").agg(quote_count).collect()
    )
    return [list(group) for _, group in groupby(range_counts, attrgetter("file"))]


def _starts(fragments: DataFrame) -> dict[int, tuple[str, Path, str]]:
    """Map each range ID to its file, its starting JSON path and the prefix of any string still open at its start."""
    ranges_by_file = _count_quotes_per_range(fragments)
    starts_in_string = set()
    for ranges in ranges_by_file:
        quotes_before = np.cumsum([row.quotes for row in ranges])
        starts_in_string.update(
            row.range_id for row, quotes in zip(ranges[1:], quotes_before) if quotes % 2
        )
    # Placeholder for an open string's prefix, which is unknown until the preceding ranges are resolved.
    placeholder = uuid.uuid4().hex

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, chunks in _iter_range_chunks(batches):
            tracker = _JsonPathTracker(
                [0], f'"{placeholder}' if range_id in starts_in_string else ""
            )
            for chunk in chunks:
                list(tracker.values(chunk))
            summary = json.dumps([tracker.closed, tracker.path, tracker.open_string])
            yield pa.record_batch({"range_id": [range_id], "note": [summary]})

    summaries = dict(
        fragments.select("range_id", "value")
        .mapInArrow(summarize_ranges, "range_id bigint, note string")
        .collect()
    )
    start_states = {}
    for ranges in ranges_by_file:
        path, open_string = [0], ""
        for row in ranges:
            start_states[row.range_id] = row.file, path, open_string
            num_closed, (key_or_offset, *opened_path), trailing_string = json.loads(
                summaries[row.range_id]
            )
            if num_closed >= len(path):
                raise ValueError(f"{row.file} closes more brackets than it opens")
            *parent_path, segment = path[: len(path) - num_closed]
            if isinstance(key_or_offset, str):
                segment = key_or_offset.replace(
                    placeholder, _decode_json_string(f'{open_string}"')
                )
            elif isinstance(segment, int):
                segment += key_or_offset
            path = [*parent_path, segment, *opened_path]
            open_string = trailing_string.replace(placeholder, open_string[1:])
        if len(path) > 1 or open_string:
            raise ValueError(f"{ranges[0].file} is cut off")
    return start_states
