"""Column expressions on vectors.

A dense vector is an ``array<double>``. A sparse vector is a pair of arrays: ascending ``indices``
and their ``weights``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    arrays_zip,
    concat,
    concat_ws,
    expr,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from conceptspace.defaults import ZERO_TOLERANCE


def vector_literal(values: Iterable[float]) -> Column:
    """Build a dense vector literal as one SQL expression, avoiding a JVM call per element."""
    entries = ", ".join(f"{float(value)!r}D" for value in values)
    return expr(f"CAST(array({entries}) AS array<double>)")


def total(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two dense vectors."""
    return total(zip_with(left, right, lambda a, b: a * b))


def length(values: Column) -> Column:
    """Return the L2 norm of a dense vector, or of the weights of a sparse vector."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def scale_vector(values: Column, factor: Column) -> Column:
    """Scale ``values`` by ``factor``, which is evaluated per element and should be a plain column."""
    return transform(values, lambda x: x * factor)


def has_significant_norm(norm: Column, source_norm: Column) -> Column:
    """Return whether an embedding's norm is non-negligible relative to its TF-IDF row or column."""
    return (source_norm > 0) & (norm > ZERO_TOLERANCE * source_norm)


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of ``columns``, for use as a cheap key when grouping duplicates."""
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), *columns)) for seed in (1, 2)))


def sparse_elementwise_product(left: Column, right: Column) -> Column:
    """Return ``(index, product)`` for each index present in both sparse vectors, given as structs.

    The entries of both vectors are sorted together, which makes entries with the same index adjacent.
    """
    entries = sort_array(
        arrays_zip(
            concat(left["indices"], right["indices"]).alias("index"),
            concat(left["weights"], right["weights"]).alias("weight"),
        )
    )
    matches = zip_with(
        entries,
        F.slice(entries, 2, array_size(left["indices"]) + array_size(right["indices"])),
        lambda a, b: when(
            a["index"] == b["index"],
            struct(
                a["index"].alias("index"), (a["weight"] * b["weight"]).alias("product")
            ),
        ),
    )
    return array_compact(matches)
