"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are collapsed first. Each member of an LSH bucket is then compared only with
the bucket's smallest-ID document, which costs one comparison per member regardless of bucket size. A bucket is
resolved if its other members end up in one connected component. Documents in unresolved buckets (typically texts
that share a passage and little else) go through an exact prefix filter (Xiao, Wang, Lin and Yu, 2008), so no
bucket is truncated or expanded into all of its pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickmill.functions import draws
from clickmill.llm.components import connected_components
from clickmill.llm.corpus import skew_join_aggregate, text_or_empty
from clickmill.llm.memory import limit_arrow_batch_size
from clickmill.llm.minhash import (
    Similarity,
    confirm,
    confirm_in_tiles,
    with_shingles,
    sign,
)
from clickmill.operators.joins import join_dimension
from clickmill.operators.ordering import get_top_k_per_group
from clickmill.sources.storage import frees_scratch, materialize

# Number of pivots per unresolved bucket to compare with the other members in the first, second and all later passes.
_PIVOTS = (8, 64, 512)

# Pairs are verified in tiles with about this many shingles per side. Each document counts as at least
# ``_MIN_WEIGHT`` shingles, which also bounds the number of pairs per tile.
_SIDE_SHINGLES = 1 << 20
_MIN_WEIGHT = 1 << 10


@frees_scratch
def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each ``(doc_id, text)`` row.

    Similar documents are connected by an edge. ``component_id`` is the smallest ID in the connected component, and
    ``kept`` is true for the document with that ID. The full text is split on ASCII whitespace, with A-Z lowercased.

    Texts that are null or contain no words have no shingles and no edges. Rows with a null ID have no edges either:
    they get a null component and are kept. Rows with the same ID are treated as one document and get the same
    component. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    with limit_arrow_batch_size(docs.sparkSession):
        signatures = materialize(sign(texts, similarity))
        components = _find_components(texts, signatures, similarity)
    return _with_component(
        signatures.select("doc_id", "n_shingles"), components
    ).withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _find_components(
    texts: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))

    exact_duplicates = materialize(
        _pair_with_bucket_min(eligible.select("doc_id", col("digest").alias("bucket")))
    )
    representatives = eligible.join(
        exact_duplicates.withColumnRenamed("bucket", "digest"),
        ["doc_id", "digest"],
        "left_anti",
    )
    candidates = materialize(
        _pair_with_bucket_min(
            representatives.select("doc_id", explode("buckets").alias("bucket"))
        )
    )

    pairs = materialize(candidates.select("doc_id", "other_id").distinct())
    texts = materialize(
        _filter_texts_by_id(
            texts, pairs.select(explode(array("doc_id", "other_id")))
        ).distinct()
    )
    edges = materialize(confirm(pairs, texts, similarity))
    components = connected_components(
        edges.union(exact_duplicates.select("doc_id", "other_id"))
    )

    texts = materialize(
        _filter_texts_by_id(
            texts,
            _unresolved_members(
                candidates.select("bucket", "doc_id"), components
            ).select("doc_id"),
        )
    )
    return (
        components
        if texts.isEmpty()
        else _resolve_components(texts, components, pairs, similarity)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns and one row per non-null ID.

    Removing shared lines can make a duplicate undetectable, so ``uncut`` can supply the texts from before that step.
    Documents are then matched on both versions of their text, and each component keeps the document that had the
    fewest bytes removed.
    """
    if uncut is None:
        duplicate_ids = (
            find_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
        )
    else:
        duplicate_ids = _drop_uncut_duplicates(
            docs.select("doc_id", "text"), uncut.select("doc_id", "text"), similarity
        )
    rows = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


@frees_scratch
def _drop_uncut_duplicates(
    docs: DataFrame, uncut: DataFrame, similarity: Similarity
) -> DataFrame:
    sizes_before, sizes_after = (
        texts.groupBy("doc_id").agg(F.max(octet_length("text")))
        for texts in (uncut, docs)
    )
    sizes = sizes_before.toDF("doc_id", "before").join(
        sizes_after.toDF("doc_id", "after"), "doc_id"
    )
    bytes_removed = materialize(
        sizes.selectExpr("doc_id", "before - after AS lost").filter(col("lost") > 0)
    )

    components = find_near_duplicates(
        docs.union(_filter_texts_by_id(uncut, bytes_removed.select("doc_id"))),
        similarity,
    )
    components = (
        components.select("doc_id", "component_id")
        .dropna()
        .join(bytes_removed, "doc_id", "left")
    )
    representatives = components.groupBy("component_id").agg(
        F.min(struct("lost", "doc_id"))["doc_id"].alias("doc_id")
    )
    return components.select("doc_id").join(representatives, "doc_id", "left_anti")


def _filter_texts_by_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``texts`` with ``ids``. If ``ids`` is small enough to broadcast, unmatched texts are not shuffled."""
    return join_dimension(
        texts, materialize(ids.toDF("doc_id").distinct()), ["doc_id"], "left_semi"
    )


def _pair_with_bucket_min(members: DataFrame) -> DataFrame:
    """Pair each member with the smallest ID in its bucket, added as ``other_id``, excluding self-pairs."""
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    shared_buckets = buckets.filter(col("other_id") < col("last_id")).drop("last_id")
    return skew_join_aggregate(members, shared_buckets, ["bucket"]).filter(
        col("doc_id") != col("other_id")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its ``component_id``."""
    members = materialize(_with_component(members, components))
    buckets = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    )
    return skew_join_aggregate(
        members, buckets.filter("is_mixed"), ["bucket"], "left_semi"
    )


def _jaccard_margin(
    overlap: Column, total_size: Column, similarity: Similarity
) -> Column:
    """Return a margin that is non-negative if two sets with this overlap and total size meet the Jaccard threshold."""
    return (100 + similarity.percent) * overlap - similarity.percent * total_size


def _prefix_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Bucket each document by every shingle that could be the rarest one it shares with a similar document.

    ``reach`` counts the document's shingles that are at least as frequent, which is an upper bound on the overlap.
    Shingles of a common passage come last in rarest-first order, so they create no buckets for documents with
    enough unique text.
    """
    sets = materialize(with_shingles(texts, similarity)).withColumn(
        "size", F.size("shingles").cast("bigint")
    )
    members = sets.select("doc_id", "size", explode("shingles").alias("bucket"))
    shingle_stats = members.groupBy("bucket").agg(
        F.count("*").alias("holders"), F.min("size").alias("least_size")
    )
    members = skew_join_aggregate(
        members, shingle_stats.filter(col("holders") > 1), ["bucket"]
    )

    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("holders"), "bucket"
    )
    members = members.withColumn(
        "reach", F.row_number().over(frequency_window).cast("bigint")
    )
    max_overlap, size = col("reach"), col("size")
    can_match = (100 * max_overlap >= similarity.percent * size) & (
        _jaccard_margin(max_overlap, size + col("least_size"), similarity) >= 0
    )
    return members.filter(can_match).select(
        "bucket", "doc_id", "size", "reach", "holders"
    )


def _resolve_components(
    texts: DataFrame,
    components: DataFrame,
    checked_pairs: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Merge all components that are connected by a similar pair in ``texts``. No pair is verified twice.

    Each pass compares a few pivots per bucket with the members of other components, then removes the pivots from
    the bucket. The first pass picks the pivots that could match the most members. Later passes pick from the bucket's
    smallest components, to avoid iterating over a large duplicate cluster because of a few outliers.
    """
    members = _prefix_buckets(texts, similarity)
    columns, iteration = members.columns, 0
    while not (
        members := materialize(_unresolved_members(members, components))
    ).isEmpty():
        pivot_candidates = members
        order_by = [
            desc(_jaccard_margin(col("reach"), col("size"), similarity)),
            "doc_id",
        ]
        if iteration:
            component_sizes = members.groupBy("bucket", "component_id").count()
            pivot_candidates = skew_join_aggregate(
                members, component_sizes, ["bucket", "component_id"]
            )
            order_by = ["count", *order_by]
        num_pivots = _PIVOTS[min(iteration, len(_PIVOTS) - 1)]
        pivots = materialize(
            get_top_k_per_group(pivot_candidates, ["bucket"], order_by, num_pivots)
        )

        pairs = materialize(
            _pivot_pairs(members, pivots, num_pivots, checked_pairs, similarity)
        )
        edges = materialize(confirm_in_tiles(pairs, texts, similarity))
        checked_pairs = checked_pairs.union(pairs.drop("tile"))
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        members = members.join(pivots, columns, "left_anti").select(columns)
        iteration = iteration + 1
    return components


def _ordered_pair(*ids: str) -> tuple[Column, Column]:
    return least(*ids).alias("low"), greatest(*ids).alias("high")


def _tile_key(num_pivots: int) -> Column:
    """Return the tile key of a member-pivot pair, by hashing a bucket's members and pivots into blocks per size class.

    Tile keys sort by bucket, so assigning each pair to its smallest key concentrates the pairs in few buckets.
    """
    weight = F.pow(2, ceil(log2(greatest("size", "pivot.size", lit(_MIN_WEIGHT)))))
    counts = {
        "doc_id": col("holders"),
        "pivot.doc_id": least("holders", lit(num_pivots)),
    }
    block_ids = (
        draws.below(ceil(count * weight / _SIDE_SHINGLES), "tile", name)
        for name, count in counts.items()
    )
    return col("bucket").bitwiseXOR(
        shiftrightunsigned(xxhash64(weight, *block_ids), 32)
    )


def _pivot_pairs(
    members: DataFrame,
    pivots: DataFrame,
    num_pivots: int,
    checked_pairs: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    candidates = members.join(
        pivots.select("bucket", struct(*members.columns).alias("pivot")), "bucket"
    )
    can_match = (
        _jaccard_margin(
            least("reach", "pivot.reach"), col("size") + col("pivot.size"), similarity
        )
        >= 0
    )
    candidates = candidates.filter(
        can_match & (col("component_id") != col("pivot.component_id"))
    )
    # Deduplicate: a pair of pivots appears in both orders, and any pair may appear in many buckets.
    pairs = candidates.groupBy(*_ordered_pair("doc_id", "pivot.doc_id")).agg(
        F.min(_tile_key(num_pivots)).alias("tile")
    )
    pairs = pairs.join(
        checked_pairs.select(*_ordered_pair("doc_id", "other_id")),
        ["low", "high"],
        "left_anti",
    )
    return pairs.toDF("doc_id", "other_id", "tile")
