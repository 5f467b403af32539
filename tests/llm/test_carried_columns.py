"""Tests that operators preserve passthrough columns regardless of their names and types."""

import pytest
from pyspark.sql.functions import create_map, lit

from clickmill.llm.decontamination import mark_leaks
from clickmill.llm.line_dedup import drop_repeated_lines
from clickmill.llm.packing import pack

OPERATORS = {
    "lines": (
        lambda docs: drop_repeated_lines(docs, batches=1),
        ["n_lines", "n_dropped"],
    ),
    "leaks": (
        lambda docs: mark_leaks(docs, docs.selectExpr("1 AS item_id", "text")),
        ["n_words", "leaks", "item_ids"],
    ),
    "packing": (pack, ["sequence_id", "offset"]),
}


@pytest.mark.parametrize(("operator", "added"), OPERATORS.values(), ids=OPERATORS)
def test_preserves_duplicate_and_quoted_column_names_maps_and_untyped_nulls(
    spark, operator, added
):
    values = [
        ("doc_id", 1),
        ("text", "a b"),
        ("length", 3),
        ("twice", "one"),
        ("twice", 2),
        ("TWICE", 3),
        ("_0", 4),
    ]
    values += [
        ("a.b`c", 5),
        ("nothing", None),
        ("tags", create_map(lit("key"), lit(6))),
    ]
    docs = spark.range(1).select(*(lit(value).alias(name) for name, value in values))
    result = operator(docs.select("*", lit("stale").alias(added[0].upper())))
    [row] = result.collect()
    assert result.columns == [*docs.columns, *added]
    assert row[: len(values)] == tuple(docs.first()) and row[added[0]] != "stale"
