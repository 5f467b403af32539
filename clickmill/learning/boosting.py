"""Gradient-boosted trees that predict the conversion probability of a click.

Features are either dense, in the ``features`` array, or sparse, in ``slot_cnt``, ``slots`` and ``slot_values``. A value
that is null, NaN or absent from a sparse row is treated as missing, and each split learns a default direction for
missing values. ``row_id`` is the name of a column that uniquely identifies each row.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, when

from clickmill.functions import draws
from clickmill.learning.blocks import ModelSplit
from clickmill.learning.newton import (
    BoostingResult,
    fit_boosted_trees,
    run_search_and_fit,
    sparse_columns,
)
from clickmill.learning.settings import Boosting
from clickmill.learning.trees import (
    SparseFeatures,
    is_split,
    logistic,
    flatten_sparse_rows,
    trees_from_lists,
)
from clickmill.operators.sampling import count_classes
from clickmill.sources import storage
from clickmill.sources.tables import create_local_df

# IDs of the training and validation splits used for early stopping.
FITTED, HELD_OUT = 0, 1

NODE_SCHEMA = (
    "round_no int, node int, depth int, left_node int, slot int, threshold double, missing_left boolean, gain double, "
    "value double, weight double"
)
ROOT_SCHEMA = (
    "round_no int, offered array<int>, slot int, threshold double, missing_left boolean, gain double, "
    "left_value double, right_value double"
)

_SPLIT_FIELDS = ["slot", "threshold", "missing_left", "gain"]


def assign_validation_split(row_id: str, settings: Boosting) -> Column:
    """Deterministically assign a ``watch_share`` fraction of the rows to ``HELD_OUT`` and the rest to ``FITTED``."""
    is_validation = (
        draws.uniform(settings.seed, lit("watch"), row_id) < settings.watch_share
    )
    return when(is_validation, HELD_OUT).otherwise(FITTED)


def fit_with_early_stopping(
    rows: DataFrame,
    row_id: str,
    settings: Boosting,
    progress: str | None,
    fit_fn: Callable[[Iterable[int] | None], BoostingResult],
) -> BoostingResult:
    """Call ``fit_fn`` with target rounds ending at the best validation round, or with None if ``patience`` is off."""
    if not settings.patience:
        return fit_fn(None)
    trials = [ModelSplit(settings, [FITTED], [HELD_OUT])]
    split_col = assign_validation_split(row_id, settings)
    return run_search_and_fit(
        rows.sparkSession,
        lambda on_best: fit_boosted_trees(
            rows, row_id, trials, split_col, progress, on_best=on_best
        ),
        fit_fn,
    )[1]


def fit_all_rows(
    rows: DataFrame,
    row_id: str,
    settings: Boosting,
    progress: str | None,
    goals: Iterable[int] | None,
) -> BoostingResult:
    """Train without a validation split, up to the last target round in ``goals`` or else to ``max_rounds``."""
    return fit_boosted_trees(
        rows,
        row_id,
        [ModelSplit(settings.with_rounds(settings.max_rounds))],
        progress=progress,
        goals=goals,
    )


@dataclass(frozen=True, eq=False)
class ConversionModel:
    """A fitted tree ensemble. If the training data lacked either class, every score is ``base_rate``."""

    trees: list[np.ndarray]
    base_rate: float
    settings: Boosting

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        row_id: str,
        settings: Boosting,
        progress: str | None = None,
    ) -> "ConversionModel":
        """Fit on materialized rows with a 0/1 ``label``.

        If ``progress`` is set to a checkpoint directory, an interrupted fit resumes from it.
        """
        fit_fn = partial(fit_all_rows, rows, row_id, settings, progress)
        trees = [
            tree
            for (tree,) in fit_with_early_stopping(
                rows, row_id, settings, progress, fit_fn
            ).trees
        ]
        positives, negatives = count_classes(rows)
        return cls(trees, positives / max(positives + negatives, 1), settings)

    @property
    def rounds(self) -> int:
        return len(self.trees)

    def score(self, rows: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of label 1 to a batch or streaming DataFrame."""
        if self.base_rate in (0, 1):
            return rows.withColumn(output_col, lit(self.base_rate))
        trees = self.trees
        max_slot = max(tree["slot"].max() for tree in self.trees)

        @arrow_udf("double")
        def predict_probability(slots: pa.Array, values: pa.Array) -> pa.Array:
            offsets, flat_slots, flat_values = flatten_sparse_rows(slots, values)
            features = SparseFeatures(
                offsets,
                flat_slots,
                flat_values,
                int(flat_slots.max(initial=max_slot)) + 1,
            )
            return pa.array(
                logistic(
                    features.advance(np.zeros(len(slots)), trees, np.arange(len(slots)))
                )
            )

        return rows.withColumn(
            output_col, predict_probability(*sparse_columns(rows, self.settings)[1:])
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree node. The right child is ``left_node + 1``, and leaves have null split columns."""
        rows = []
        for round_no, tree in enumerate(self.trees, start=1):
            for node_id, (node, has_split) in enumerate(zip(tree, is_split(tree))):
                split = (
                    node[["left", *_SPLIT_FIELDS]].item() if has_split else [None] * 5
                )
                rows.append(
                    (
                        round_no,
                        node_id,
                        int(node["depth"]),
                        *split,
                        *node[["value", "weight"]].item(),
                    )
                )
        return create_local_df(spark, rows, NODE_SCHEMA)

    def roots(self, spark: SparkSession, feature_cnt: int) -> DataFrame:
        """Return each tree's root split, candidate slots and child values, which fully describe a decision stump.

        A single-leaf tree has null split columns, and its leaf value as both the left and right value.
        """
        rows = []
        for round_no, tree in enumerate(self.trees, start=1):
            split, child_ids = (
                (tree[0][_SPLIT_FIELDS].item(), [1, 2])
                if len(tree) > 1
                else ([None] * 4, [0, 0])
            )
            candidate_slots = self.settings.offered_slots(
                feature_cnt, round_no
            ).tolist()
            rows.append(
                (round_no, candidate_slots, *split, *tree["value"][child_ids].tolist())
            )
        return create_local_df(spark, rows, ROOT_SCHEMA)

    def importances(self, spark: SparkSession, feature_cnt: int) -> DataFrame:
        """Return each feature slot's split count, its fraction of all splits and its rank (``place``)."""
        split_counts = Counter(
            slot
            for tree in self.trees
            for slot in tree["slot"][is_split(tree)].tolist()
        )
        ranked_slots = sorted(
            range(feature_cnt), key=lambda slot: (-split_counts[slot], slot)
        )
        total = max(split_counts.total(), 1)
        rows = [
            (slot, split_counts[slot], split_counts[slot] / total, rank)
            for rank, slot in enumerate(ranked_slots, start=1)
        ]
        return create_local_df(
            spark, rows, "slot int, split_cnt bigint, importance double, place int"
        )

    def to_document(self) -> dict:
        trees = [tree.tolist() for tree in self.trees]
        return {
            "boosting": asdict(self.settings),
            "rounds": self.rounds,
            "base_rate": self.base_rate,
            "trees": trees,
        }

    @classmethod
    def from_document(cls, document: Mapping) -> "ConversionModel":
        return cls(
            trees_from_lists(document["trees"]),
            document["base_rate"],
            Boosting(**document["boosting"]),
        )

    def save(
        self,
        spark: SparkSession,
        path: str,
        model_id: str = "",
        inputs: Mapping[str, str] | None = None,
    ) -> None:
        """Write the trees and then the settings file, which acts as the model's completion marker.

        ``inputs`` records the lineage of the training data.
        """
        metadata = self.to_document()
        storage.write_text_chunks(
            spark, f"{path}/trees.json", [json.dumps(metadata.pop("trees"))]
        )
        storage.write_document(
            spark,
            f"{path}/settings.json",
            {"model_id": model_id, "inputs": inputs, **metadata},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConversionModel":
        metadata, trees = (
            storage.read_required_json_document(spark, f"{path}/{name}.json")
            for name in ("settings", "trees")
        )
        return cls.from_document({**metadata, "trees": trees})
