"""Balanced same-class and mixed-class row pairs for similarity learning and evaluation.

Rows are indexed within each class, and pairs are sampled as indices and resolved with equi-joins. The cost
scales with the number of sampled pairs rather than the number of possible pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from clickmill.functions import draws
from clickmill.functions.vectors import cosine_similarity, margin_loss
from clickmill.operators.joins import lookup_join
from clickmill.operators.ordering import add_row_numbers

# Number of pairs of each kind to sample per positive row.
PAIRS_PER_POSITIVE = {"mixed": 4, "positive": 2, "negative": 2}

PAIR_SEED = 0
PAIR_COLUMNS = ("kind", "left_line_no", "right_line_no", "same_class")


def sample_class_pairs(
    df: DataFrame, extra_cols: Sequence[str] = (), seed: int = PAIR_SEED
) -> DataFrame:
    """Sample pairs with replacement from rows with a ``line_no`` and a binary ``label``.

    Each positive row is the right side of its 'mixed' pairs and the left side of its 'positive' pairs. One
    negative anchor is sampled per positive row as the left side of its 'negative' pairs. ``extra_cols`` are
    included as ``left_<name>`` and ``right_<name>``.
    """
    indexed_df, class_sizes = add_row_numbers(
        df.select("line_no", "label", *extra_cols), ["line_no"], "idx", ["label"]
    )
    num_positives = class_sizes[(1,)]
    num_negatives = class_sizes[(0,)]
    # Build a global index with negatives first, so a single join key identifies a row of either class.
    indexed_df = indexed_df.withColumn(
        "member", col("idx") + col("label").cast("bigint") * num_negatives
    )
    row_index = col("member")

    def sample_negative(salt: str) -> Column:
        return draws.below(num_negatives, seed, lit(salt), "line_no")

    def sample_positive(salt: str) -> Column:
        return num_negatives + draws.below(num_positives, seed, lit(salt), "line_no")

    def build_pair(kind: str, pair_index: int) -> Column:
        salt = f"{kind} {pair_index}"
        if kind == "mixed":
            left, right = sample_negative(salt), row_index
        elif kind == "positive":
            left, right = row_index, sample_positive(salt)
        else:
            left = sample_negative("anchor")
            right = sample_negative(salt)
        return struct(
            lit(kind).alias("kind"),
            left.alias("left_member"),
            right.alias("right_member"),
        )

    kinds = list(PAIRS_PER_POSITIVE) if num_negatives else ["positive"]
    pair_array = array(
        *(
            build_pair(kind, i)
            for kind in kinds
            for i in range(PAIRS_PER_POSITIVE[kind])
        )
    )
    pairs_df = pair_keys_df = indexed_df.filter(col("label") == 1).select(
        inline(pair_array)
    )
    for side in ("left", "right"):
        side_df = indexed_df.select(
            *(
                col(name).alias(f"{side}_{name}")
                for name in ("member", "line_no", *extra_cols)
            )
        )
        pairs_df = lookup_join(
            pairs_df, side_df, [f"{side}_member"], census=pair_keys_df
        )
    pairs_df = pairs_df.withColumn("same_class", (col("kind") != "mixed").cast("int"))
    return pairs_df.select(
        *PAIR_COLUMNS,
        *(f"{side}_{name}" for side in ("left", "right") for name in extra_cols),
    )


def compute_pair_losses(
    df: DataFrame, vector_col: str, seed: int = PAIR_SEED
) -> DataFrame:
    """Sample class pairs and add the ``cosine`` similarity of their ``vector_col`` values and its margin ``loss``."""
    similarity = cosine_similarity(
        col(f"left_{vector_col}"), col(f"right_{vector_col}")
    )
    pairs_df = sample_class_pairs(df, [vector_col], seed).select(
        *PAIR_COLUMNS, similarity.alias("cosine")
    )
    return pairs_df.withColumn("loss", margin_loss(col("cosine"), col("same_class")))
