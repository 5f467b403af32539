"""Distributed connected components for graphs of any size and shape."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clickmill.functions import draws
from clickmill.llm.corpus import skew_join_aggregate
from clickmill.sources.storage import materialize

# This many edges take about 100 MB of task memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for every vertex except each component's smallest, which is the component id.

    ``links`` is an edge list with two id columns, and is read twice. Each iteration partitions the edges evenly,
    regardless of vertex skew, and every task contracts its partition to stars. Between iterations, stars that share a
    vertex are hooked together and one step of pointer jumping is applied, so the number of iterations is logarithmic
    in the length of the longest path.
    """
    links = links.toDF("doc_id", "component_id")
    while True:
        shard_cnt = max(math.ceil(links.count() / links_per_task), 1)
        sharded = links.withColumn(
            "share", draws.below(shard_cnt, "links", *links.columns)
        )
        stars = materialize(
            sharded.groupBy("share").applyInArrow(
                _contract_local_edges, "doc_id bigint, component_id bigint"
            )
        )
        if shard_cnt == 1 or _are_disjoint_stars(stars):
            return stars
        links = materialize(_hook_and_jump(stars))


def _contract_local_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate(
        [links["doc_id"].to_numpy(), links["component_id"].to_numpy()]
    )
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(ids))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    is_child = root != np.arange(len(ids))
    return pa.table({"doc_id": ids[is_child], "component_id": ids[root[is_child]]})


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Check that no vertex has more than one parent or is both a child and a parent."""
    roles = stars.select("doc_id", lit(1).alias("follows")).union(
        stars.select("component_id", lit(0))
    )
    role_cnts = roles.groupBy("doc_id").agg(
        (F.sum("follows") + F.max(1 - col("follows"))).alias("uses")
    )
    return role_cnts.filter(col("uses") > 1).isEmpty()


def _hook_and_jump(stars: DataFrame) -> DataFrame:
    parents = stars.groupBy("doc_id").agg(F.min("component_id").alias("parent"))
    conflicts = skew_join_aggregate(stars, parents, ["doc_id"]).filter(
        col("component_id") != col("parent")
    )
    hooked = parents.union(conflicts.select("component_id", "parent"))
    jumped = skew_join_aggregate(
        hooked, parents.toDF("parent", "grandparent"), ["parent"], "left"
    )
    return jumped.select(
        "doc_id", coalesce("grandparent", "parent").alias("component_id")
    ).distinct()
