"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and tree-constrained decoding.

The model predicts the log odds that each node contains main text. Decoding selects the highest-scoring set of nodes
such that every selected node's parent is also selected, and every selected element contains selected text. As a
result, a high-scoring paragraph in a comment section is dropped, while a low-scoring one in the article is kept.
Extraction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, greatest, lit, when, zeroifnull

from clickmill.functions import draws
from clickmill.llm.batches import list_array, slice_by_bytes
from clickmill.llm.corpus import text_or_empty
from clickmill.llm.page_features import contains_marked_leaf, node_features
from clickmill.llm.page_layouts import generate_synthetic_pages
from clickmill.llm.page_trees import parse_pages
from clickmill.sources import storage

_PAGES_PER_TASK = 300


@dataclass(frozen=True)
class ExtractorTrainingConfig:
    """Training parameters. The model is fitted on the nodes of a random sample of up to ``max_pages`` labelled pages."""

    max_pages: int = 1500
    trees: int = 25
    depth: int = 8
    learning_rate: float = 0.4
    seed: int = 0


class ExtractorModel(NamedTuple):
    """Boosted trees flattened into per-node arrays. A leaf holds log odds and points to itself as both children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        scores = np.zeros(len(features))
        for root in self.roots:
            prev_node = None
            node = np.full(len(features), root)
            while not np.array_equal(prev_node, node):
                goes_right = (
                    flat_features[row_offsets + self.feature[node]]
                    > self.threshold[node]
                )
                prev_node = node
                node = self.children.ravel()[2 * node + goes_right]
            scores += self.log_odds[node]
        return scores

    def main_texts(self, pages: list[str]) -> list[str]:
        nodes, texts = parse_pages(pages)
        is_leaf = nodes.chars > 0
        selected = (
            decode(
                nodes.parent.tolist(),
                is_leaf.tolist(),
                self.predict(node_features(nodes)).tolist(),
            )
            & is_leaf
        )
        page_bounds = pairwise([*np.flatnonzero(nodes.depth == 0), len(texts)])
        return [
            "\n".join(compress(texts[start:stop], selected[start:stop]))
            for start, stop in page_bounds
        ]


def decode(
    parents: list[int], is_leaf: list[bool], log_odds: list[float]
) -> np.ndarray:
    """Return the most likely tree-consistent node mask. Parents must precede children; a root is its own parent."""
    gains = list(log_odds)
    child_gains = [0.0] * len(parents)
    best_child = [-1] * len(parents)
    best_gain = [-np.inf] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_leaf[node]:
            gains[node] += child_gains[node] or best_gain[node]
        if (parent := parents[node]) != node:
            child_gains[parent] += max(gains[node], 0)
            if gains[node] > best_gain[parent]:
                best_child[parent], best_gain[parent] = node, gains[node]

    selected = [True] * len(parents)
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            gains[node] > 0 or best_child[parent] == node
        )
    return np.array(selected, bool)


def fit_extractor(
    examples: DataFrame,
    model_path: str,
    settings: ExtractorTrainingConfig = ExtractorTrainingConfig(),
) -> ExtractorModel:
    """Train an extractor on ``(html, main_text)`` pages and save it to ``model_path``.

    ``main_text`` has one block per line. Nulls are treated as empty strings, and pages are not deduplicated. If the
    input is empty, nothing is saved and the returned model extracts no text.
    """
    if examples.isEmpty():
        return ExtractorModel(*[np.empty(0, int)] * len(ExtractorModel._fields))

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, "html"):
            nodes, texts = parse_pages(batch["html"].to_pylist())
            main_blocks = [
                {" ".join(line.split()) for line in text.split("\n")}
                for text in batch["main_text"].to_pylist()
            ]
            is_main = [
                text in main_blocks[page_idx]
                for text, page_idx in zip(texts, np.cumsum(nodes.depth == 0) - 1)
            ]
            features = node_features(nodes)
            yield pa.record_batch(
                {
                    "label": contains_marked_leaf(
                        nodes, np.array(is_main) & (nodes.chars > 0)
                    ).astype(float),
                    "features": list_array(
                        features.ravel(),
                        np.arange(len(features) + 1) * features.shape[1],
                    ),
                }
            )

    pages = examples.select(text_or_empty("html"), text_or_empty("main_text"))
    pages = pages.orderBy(draws.uniform(settings.seed, "html")).limit(
        settings.max_pages
    )
    pages = pages.repartition(max(settings.max_pages // _PAGES_PER_TASK, 1))
    training_df = pages.mapInArrow(label_nodes, "label double, features array<double>")
    training_df = training_df.withColumn(
        "features", array_to_vector("features")
    ).persist()
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=settings.seed,
    )
    try:
        classifier.fit(training_df).save(model_path)
    finally:
        training_df.unpersist()
    return load_extractor(examples.sparkSession, model_path)


def load_extractor(spark: SparkSession, model_path: str) -> ExtractorModel:
    """Load the model saved by ``fit_extractor`` as NumPy arrays, so that tasks can run inference locally."""
    weights = spark.read.parquet(f"{model_path}/treesMetadata").toDF(
        "treeID", "metadata", "weight"
    )
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .join(weights, "treeID")
        .select("treeID", "weight", "nodeData.*")
    )
    is_leaf = col("leftChild") < 0
    table = nodes.select(
        "treeID",
        "id",
        greatest("split.featureIndex", lit(0)).alias("feature"),
        zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        *(
            when(is_leaf, col("id")).otherwise(col(side)).alias(side)
            for side in ("leftChild", "rightChild")
        ),
        (2 * col("weight") * col("prediction")).alias("log_odds"),
    ).toArrow()
    columns = (
        column.to_numpy()
        for column in table.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).columns
    )
    _, node_id, feature, threshold, left, right, log_odds = columns
    root = np.arange(len(node_id)) - node_id
    return ExtractorModel(
        np.unique(root),
        feature,
        threshold,
        np.column_stack([root + left, root + right]),
        log_odds,
    )


@cache
def layout_extractor(
    spark: SparkSession, settings: ExtractorTrainingConfig = ExtractorTrainingConfig()
) -> ExtractorModel:
    """Train an extractor on synthetic pages with common layouts. It has no input table, so it is cached per session."""
    with storage.scratch_scope():
        model_path = f"{storage.create_scratch_folder(spark)}/model"
        return fit_extractor(
            generate_synthetic_pages(spark, settings.max_pages), model_path, settings
        )


def extract_main_text(pages: DataFrame, extractor: ExtractorModel) -> DataFrame:
    """Extract the main text of each row's ``html`` into ``text``, overwriting any existing column of that name.

    The text consists of the selected blocks in page order, one per line, with character references decoded and
    whitespace collapsed to single spaces. A page that is null, empty or has no article yields ''. Malformed markup is
    parsed on a best-effort basis, with no length or depth limit; as in a browser, an unterminated tag or comment
    produces no text. Rows are processed independently, so ids and duplicates have no effect. Empty input produces an
    empty result.
    """

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        chunks = slice_by_bytes([pa.record_batch({"html": html})], "html")
        texts = [
            text
            for chunk in chunks
            for text in extractor.main_texts(chunk["html"].to_pylist())
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", main_text_udf(text_or_empty("html")))
