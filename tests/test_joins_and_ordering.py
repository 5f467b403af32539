"""Tests that skew-resistant joins and ordering operators match plain Spark and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    expr,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from clickmill.operators import joins, ordering
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

NUM_ROWS = 6000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 3 != 0, col("id") % 500)
    return spark.range(NUM_ROWS).select(
        "id", key.alias("key"), (col("id") % 5).alias("at")
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows for each key from 1 to 199 and two for the null key."""
    return spark.range(400).select(
        nullif(col("id") % 200, lit(0)).alias("key"), col("id").alias("found")
    )


def _max_partition_fraction(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_small_lookups_are_broadcast(spark, facts, lookup):
    assert not joins.is_broadcastable(spark.range(10**9))
    plan = (
        joins.lookup_join(facts, lookup, ["key"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and joins.SALT_COLUMN not in plan


def test_mismatched_join_key_types_raise_type_error(facts, lookup):
    with pytest.raises(TypeError):
        joins.lookup_join(
            facts, lookup.withColumn("key", col("key").cast("int")), ["key"]
        )


@pytest.mark.usefixtures("as_if_large")
class TestWithoutBroadcast:
    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, facts, lookup, how):
        salted_df = joins.lookup_join(facts, lookup, ["key"], how)
        assert_same_rows(
            salted_df, facts.join(lookup, "key", how).select(salted_df.columns)
        )

    def test_lookup_join_supports_map_columns(self, facts, lookup):
        facts_with_map_df = facts.withColumn("notes", create_map("at", "id"))
        assert (
            joins.lookup_join(facts_with_map_df, lookup, ["key"]).count()
            == facts.join(lookup, "key", "left").count()
        )

    def test_null_safe_join_matches_null_keys(self, facts, lookup):
        expected_df = facts.join(
            lookup.toDF("other", "found"), expr("key <=> other"), "left"
        ).drop("other")
        assert_same_rows(
            joins.lookup_join(facts, lookup, ["key"], match_nulls=True), expected_df
        )

    def test_hot_key_is_spread_across_partitions(self, facts, lookup):
        assert len(joins.find_hot_keys(facts, ["key"])) == 2
        assert _max_partition_fraction(facts.join(lookup, "key", "left")) > 0.5
        assert _max_partition_fraction(joins.lookup_join(facts, lookup, ["key"])) < 0.25

    def test_fan_out_join_handles_skewed_right_side(self, facts, lookup):
        left_df = lookup.withColumn("since", when(col("found") < 200, 1).otherwise(9))
        time_condition = col("at") >= col("since")
        plain_df = left_df.join(
            facts.withColumnRenamed("key", "other"),
            expr("key = other") & time_condition,
            "left",
        )
        fan_out_df = joins.fan_out_join(left_df, facts, ["key"], time_condition, ["at"])
        assert_same_rows(fan_out_df, plain_df.select(fan_out_df.columns))
        assert (
            _max_partition_fraction(plain_df)
            > 0.5
            > 0.25
            > _max_partition_fraction(fan_out_df)
        )

    @pytest.mark.parametrize("within", [[], ["key"]])
    def test_row_numbers_match_window_function(self, facts, within):
        order_by = [desc("at"), "id"]
        numbered_df, sizes = ordering.add_row_numbers(facts, order_by, "n", within)
        window = Window.partitionBy(*within).orderBy(*order_by)
        assert_same_rows(
            numbered_df, facts.withColumn("n", row_number().over(window) - 1)
        )
        assert sizes.total() == NUM_ROWS

    def test_running_totals_match_window_function(self, facts):
        window = Window.partitionBy("key")
        total = F.sum("at")
        expected_df = facts.withColumns(
            {
                "so_far": total.over(window.orderBy("id")),
                "total_so_far": total.over(window),
            }
        )
        assert_same_rows(
            ordering.add_running_totals(facts, ["key"], ["id"], {"so_far": "at"}),
            expected_df,
        )

    def test_top_k_per_group_matches_window_function(self, facts):
        order_by = [desc("at"), "id"]
        ranked_df = facts.withColumn(
            "n", row_number().over(Window.partitionBy("key").orderBy(*order_by))
        )
        assert_same_rows(
            ordering.get_top_k_per_group(facts, ["key"], order_by, 3),
            ranked_df.filter("n <= 3").drop("n"),
        )

    def test_empty_inputs(self, facts, lookup):
        empty_df = facts.filter("id < 0")
        assert joins.lookup_join(empty_df, lookup, ["key"]).isEmpty()
        assert ordering.add_row_numbers(empty_df, ["id"], "n").rows.isEmpty()
        assert ordering.add_running_totals(
            empty_df, [], ["id"], {"so_far": "at"}
        ).isEmpty()


def test_first_and_last_per_key_return_entire_rows_including_nulls(spark):
    df = spark.sql(
        "VALUES ('a', 1, NULL), ('a', 2, 'x'), (NULL, 3, 'y'), (NULL, 4, NULL)"
    ).toDF("key", "n", "note")
    assert collect_sorted_rows(ordering.get_first_per_key(df, ["key"], ["n"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(ordering.get_last_per_key(df, ["key"], ["n"])) == [
        (None, 4, None),
        ("a", 2, "x"),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("most_rows", [399, 400])
def test_dimension_is_broadcast_only_within_row_limit(
    facts, lookup, monkeypatch, most_rows
):
    monkeypatch.setattr(joins, "MAX_DIMENSION_BYTES", 1 << 25)
    monkeypatch.setattr(joins, "MAX_DIMENSION_ROWS", most_rows)
    assert (
        "Broadcast" in get_physical_plan(joins.join_dimension(facts, lookup, ["key"]))
    ) == (most_rows == 400)
