"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are partitioned by median splits into task-sized shards, each with a bounding box and a maximum norm. A query
first searches the shard with the highest score upper bound. The k-th score found there becomes its threshold
(``floor``): the second pass searches only shards whose bound reaches it, and prunes boxes and results below it.

For clustered vectors this prunes most comparisons. For uniformly distributed, high-dimensional vectors the bounds
prune nothing: every query is shuffled once per shard, and every vector once per query block. To handle that case,
blocks are as large as memory allows, and shards grow with them so that queries are not replicated more than vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from clickmill.arrays import lengths_to_offsets
from clickmill.functions import draws
from clickmill.functions.text import pushdown_barrier, is_finite
from clickmill.llm.batches import list_array
from clickmill.llm.kd_tree import (
    NO_SCORE,
    OVERFLOW,
    Cuts,
    score_upper_bounds,
    bounding_box,
    search,
)
from clickmill.operators.joins import join_dimension
from clickmill.sources.storage import materialize

# Number of shard bounding boxes that one task checks a query block against.
_OUTLINES_PER_TASK = 128


@dataclass(frozen=True)
class ShardingConfig:
    """Target sizes of shards, KD-tree leaves and query blocks. These settings do not affect the results.

    Shards grow beyond ``shard_vectors`` if a block has more queries than that. Both are capped at about
    ``max_components`` values, so task memory does not grow with the vector dimension. Shard boundaries are the medians
    of a sample with ``shard_sample`` vectors per shard, also capped at ``max_components`` values in total.
    """

    shard_vectors: int = 16_384
    leaf_vectors: int = 64
    block_queries: int = 65_536
    max_components: int = 1 << 22
    shard_sample: int = 64

    def shards_and_blocks(
        self, vector_cnt: int, query_cnt: int, width: int
    ) -> tuple[int, int]:
        """Return the number of vector shards and query blocks, given the maximum vector dimension ``width``."""
        max_rows = max(self.max_components // max(width, 1), 1)
        num_blocks = max(math.ceil(query_cnt / min(self.block_queries, max_rows)), 1)
        shard_rows = min(max(self.shard_vectors, query_cnt // num_blocks), max_rows)
        return max(math.ceil(vector_cnt / shard_rows), 1), num_blocks


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""
    return transform(
        vector, lambda x: when(is_finite(x), floor(x.cast("double") * scale))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest-scoring vectors per query.

    Both inputs are ``(vec_id, vector)`` with integer components. Ranks start at 1, and the smaller id wins ties.
    With ``skip_own``, vectors with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Components may have any magnitude; the job fails only if a
    returned score overflows a bigint. Shorter vectors are zero-padded. Duplicate vector rows are separate candidates,
    while queries are deduplicated by id, keeping the minimum vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    vectors = materialize(
        _filter_valid_vectors(vectors).withColumn("row", monotonically_increasing_id())
    )
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    counts, widths = zip(*map(_count_and_width, (vectors, queries)))
    width = max(1, *widths)
    num_shards, num_blocks = sharding.shards_and_blocks(*counts, width)
    index = _ShardedVectors(vectors, counts[0], width, num_shards, sharding)

    def search_shards(query_df: DataFrame, best_only: bool) -> DataFrame:
        routed = index.route(
            query_df.withColumn("floor", coalesce("floor", lit(NO_SCORE))),
            num_blocks,
            best_only,
        )
        return index.meet(
            routed, max(math.ceil(counts[1] / num_blocks), 1)
        ).applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, width, k, skip_own, sharding.leaf_vectors
            ),
            "query_id bigint, vec_id bigint, score bigint",
        )

    first_pass = search_shards(queries.withColumn("floor", lit(None)), best_only=True)
    threshold = when(F.count("*") == k, F.min("score")).alias("floor")
    thresholds = first_pass.groupBy(col("query_id").alias("vec_id")).agg(threshold)
    candidates = search_shards(
        queries.join(thresholds, "vec_id", "left"), best_only=False
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
    error = raise_error(
        format_string(
            "the score of %d for query %d does not fit a bigint", "vec_id", "query_id"
        )
    )
    return top_k.withColumn(
        "score", when(F.abs("score") < OVERFLOW, col("score")).otherwise(error)
    )


class _ShardedVectors:
    """Vectors partitioned by ``shard``, with a bounding box (``outline``) per shard. Oversized cells are salted."""

    def __init__(
        self,
        vectors: DataFrame,
        count: int,
        width: int,
        num_shards: int,
        sharding: ShardingConfig,
    ):
        sample_size = max(
            min(sharding.shard_sample * num_shards, sharding.max_components // width), 1
        )
        sample = vectors.where(
            draws.uniform("sample", "row") * count < sample_size
        ).toArrow()["vector"]
        splits = Cuts.at_medians(
            _to_matrix(sample, width), (min(num_shards, sample_size) - 1).bit_length()
        )

        @arrow_udf("bigint")
        def assign_cell(points: pa.Array) -> pa.Array:
            return pa.array(splits.cells(_to_matrix(points, width)))

        def compute_bounding_box(shard: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "shard": shard["shard"][:1],
                    "outline": [bounding_box(_to_matrix(shard["vector"], width))],
                }
            )

        assigned = materialize(vectors.withColumn("cell", assign_cell("vector")))
        shards_per_cell = F.round(F.count("*") * num_shards / max(count, 1)).cast(
            "bigint"
        )
        salt_counts = assigned.groupBy("cell").agg(
            greatest(shards_per_cell, lit(1)).alias("parts")
        )
        shard = shiftleft("cell", 32) + draws.below(col("parts"), "shard", "row")
        assigned = join_dimension(assigned, materialize(salt_counts), ["cell"], "inner")
        self._vectors = assigned.select("vec_id", "vector", shard.alias("shard"))
        self._width = width
        boxes = self._vectors.groupBy("shard").applyInArrow(
            compute_bounding_box, "shard bigint, outline array<double>"
        )
        self._outlines = materialize(boxes)
        self._outline_groups = max(
            math.ceil(self._outlines.count() / _OUTLINES_PER_TASK), 1
        )

    def route(self, queries: DataFrame, num_blocks: int, best_only: bool) -> DataFrame:
        """Replicate each query to every ``shard`` whose upper bound reaches its ``floor``, or only to the best one."""
        width = self._width

        def select_shards(box_group: pa.Table, block: pa.Table) -> pa.Table:
            block = block.select(["vec_id", "vector", "floor"])[
                : len(block) if len(box_group) else 0
            ]
            boxes = (
                pc.list_flatten(box_group["outline"])
                .to_numpy()
                .reshape(-1, 2 * width + 1)
            )
            bounds = score_upper_bounds(_to_matrix(block["vector"], width), boxes)
            max_bounds = bounds.max(axis=1, initial=NO_SCORE)
            mask = (
                bounds
                >= (max_bounds if best_only else block["floor"].to_numpy())[:, None]
            )
            shards = list_array(
                box_group["shard"].to_numpy()[mask.nonzero()[1]],
                lengths_to_offsets(mask.sum(axis=1)),
            )
            return block.append_column("bound", [max_bounds]).append_column(
                "shards", shards
            )

        box_groups = self._outlines.withColumn(
            "group", draws.below(self._outline_groups, "group", "shard")
        )
        box_groups = box_groups.withColumn("block", _explode_range(num_blocks)).groupBy(
            "group", "block"
        )
        query_blocks = queries.withColumn(
            "block", draws.below(num_blocks, "block", "vec_id")
        )
        query_blocks = query_blocks.withColumn(
            "group", _explode_range(self._outline_groups)
        ).groupBy("group", "block")
        schema = "vec_id bigint, vector array<bigint>, floor bigint, bound double, shards array<bigint>"
        routes = box_groups.cogroup(query_blocks).applyInArrow(select_shards, schema)
        if best_only:
            routes = (
                routes.groupBy("vec_id")
                .agg(max_by(struct("*"), "bound").alias("best"))
                .select("best.*")
            )
            routes = routes.withColumn("shards", F.slice("shards", 1, 1))
        return materialize(routes).select(
            "vec_id", "vector", "floor", explode("shards").alias("shard")
        )

    def meet(self, queries: DataFrame, block_queries: int) -> PandasCogroupedOps:
        """Cogroup each shard with its routed queries, replicating it per query block. Unqueried shards are skipped."""
        block_cnts = materialize(
            queries.groupBy("shard").agg(
                ceil(F.count("*") / block_queries).alias("blocks")
            )
        )
        vectors, queries = (
            join_dimension(df, block_cnts, ["shard"], "inner")
            for df in (self._vectors, queries)
        )
        vectors = vectors.withColumn("block", _explode_range(col("blocks"))).drop(
            "blocks"
        )
        queries = queries.withColumn(
            "block", draws.below(col("blocks"), "block", "vec_id")
        ).drop("blocks")
        return vectors.groupBy("shard", "block").cogroup(
            queries.groupBy("shard", "block")
        )


def _explode_range(count: Column | int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count) - 1))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = pushdown_barrier(col("vector").cast("array<bigint>")).alias("vector")
    rows = rows.select(col("vec_id").cast("bigint"), vector)
    return rows.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _count_and_width(rows: DataFrame) -> tuple[int, int]:
    return tuple(rows.agg(F.count("*"), zeroifnull(F.max(size("vector")))).first())


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, width: int, k: int, skip_own: bool, leaf_size: int
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    points = _to_matrix(shard["vector"], width)
    queries = _to_matrix(block["vector"], width)
    query_ids = block["vec_id"].to_numpy()
    thresholds = block["floor"].to_numpy()
    hits = search(
        points,
        shard["vec_id"].to_numpy(),
        queries,
        query_ids if skip_own else None,
        thresholds,
        k,
        leaf_size,
    )
    valid = hits.scores > NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[valid.nonzero()[0]],
            "vec_id": hits.ids[valid],
            "score": hits.scores[valid],
        }
    )
