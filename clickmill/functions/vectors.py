"""Vector arithmetic on array columns, and conversions to Spark ML vectors and LIBSVM text."""

from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    concat_ws,
    from_json,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

# Added to the product of the norms so that a zero vector has a cosine similarity of 0.
COSINE_EPSILON = 1e-8

# The loss is zero for same-class pairs above the first similarity and different-class pairs below the second.
SAME_CLASS_MARGIN = 0.8
DIFFERENT_CLASS_MARGIN = 0.2


def constant_vector(values: Iterable[float]) -> Column:
    """Build an array literal of doubles."""
    return lit([float(value) for value in values]).cast("array<double>")


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm of an array."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two arrays."""
    norm_product = sqrt(squared_norm(left)) * sqrt(squared_norm(right))
    return dot(left, right) / (norm_product + COSINE_EPSILON)


def margin_loss(similarity: Column, same_class: Column) -> Column:
    """Return the hinge loss of a pair: the amount by which its cosine similarity violates the margin."""
    same_class_violation = when(same_class == 1, SAME_CLASS_MARGIN - similarity)
    return greatest(
        same_class_violation.otherwise(similarity - DIFFERENT_CLASS_MARGIN), lit(0.0)
    )


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse Spark ML vector from ascending indices and their values.

    No built-in function constructs one, but ``from_json`` can, which avoids the per-row cost of a Python UDF.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def dense_array(all_indices: Column, indices: Column, values: Column) -> Column:
    """Convert sparse indices and values to a dense array over ``all_indices``, filling missing entries with 0."""
    return transform(
        all_indices,
        lambda index: coalesce(
            get(values, array_position(indices, index).cast("int") - 1), lit(0.0)
        ),
    )


def to_libsvm_line(
    label: Column, indices: Column, values: Column, index_base: int = 0
) -> Column:
    """Format a LIBSVM line, 'label index:value index:value ...', with indices counted from ``index_base``."""
    pairs = zip_with(
        indices,
        values,
        lambda index, value: concat_ws(
            ":", (index + index_base).cast("string"), value.cast("string")
        ),
    )
    return concat_ws(" ", label.cast("string"), pairs)
