"""Joins that hold up when one key owns a large share of the rows."""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from conceptspace.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20

# The most frequent keys are each spread over this many tasks. A key that is not among them holds
# about a thousandth of the rows at most.
_MAX_HOT_KEYS = 1024
_NUM_SALTS = 256
_SAMPLE_MODULUS = 32
_WORD_BYTES = 8


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        content = octet_length(value)
    elif isinstance(kind, StructType):
        content = sum(
            _estimate_value_bytes(value[part.name], part.dataType) for part in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        content = array_size(value) * _WORD_BYTES
    elif isinstance(kind, ArrayType):
        content = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda so_far, element: so_far
            + _estimate_value_bytes(element, kind.elementType),
        )
    else:
        return lit(_WORD_BYTES)
    return coalesce(content, lit(0)) + _WORD_BYTES


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Roughly the memory that a row of ``frame`` takes."""
    sizes = (
        _estimate_value_bytes(col(column.name), column.dataType)
        for column in frame.schema
    )
    return sum(sizes, lit(_WORD_BYTES).cast("bigint"))


def fits_broadcast(frame: DataFrame, max_bytes: float = math.inf) -> bool:
    """Whether ``frame`` is small enough to broadcast. This runs a job to measure it."""
    return (frame.agg(F.sum(estimate_row_bytes(frame))).first()[0] or 0) <= min(
        BROADCAST_BYTES, max_bytes
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """``frame``, marked for broadcast if it fits, so that wide rows need not move to meet it."""
    return broadcast(frame) if fits_broadcast(frame) else frame


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows``, one per key, whose key is in the single column of ``keys``.

    The keys are stored and measured first. If they are few, the rows are not shuffled.
    """
    return rows.join(
        broadcast_if_small(materialize(keys.distinct())), keys.columns, "left_semi"
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """``_hot``: the hashes of the most frequent keys, stored so that both sides of a join agree.

    Counting all keys would shuffle nearly as many rows as the join itself. A sample is enough,
    because it decides only where rows meet, never whether they do.
    """
    return materialize(
        rows.select(key)
        .sample(1 / _SAMPLE_MODULUS, seed=0)
        .groupBy(xxhash64(key).alias("_hot"))
        .count()
        .filter(col("count") * _SAMPLE_MODULUS > _NUM_SALTS)
        .orderBy(desc("count"), "_hot")
        .limit(_MAX_HOT_KEYS)
        .select("_hot")
    )


class SkewAwareLookup:
    """A table with a few rows per ``key``, to be joined to rows whose keys may be very skewed.

    The table is measured once, so it should be stored or cheap to compute. A small one is
    broadcast. A large one is shuffled, with the hottest keys salted: their rows are spread over
    many tasks, and their few table rows are copied to each of those tasks.
    """

    def __init__(
        self, table: DataFrame, key: str, max_broadcast_bytes: float = math.inf
    ):
        self.table = table
        self.key = key
        self._max_broadcast_bytes = max_broadcast_bytes

    @functools.cached_property
    def is_small(self) -> bool:
        """Whether the table may be broadcast."""
        return fits_broadcast(self.table, self._max_broadcast_bytes)

    def join(self, rows: DataFrame, how: str = "inner", **renamed: str) -> DataFrame:
        """``rows.join(table, key, how)``, after giving the table's columns their new names.

        The salt is a hash of the whole row, so rows that share a key should differ elsewhere.
        """
        table = self.table.withColumnsRenamed(renamed)
        key = renamed.get(self.key, self.key)
        if self.is_small:
            return rows.join(broadcast(table), key, how)

        hot = broadcast(_find_hot_keys(rows, key))
        is_hot = xxhash64(key) == col("_hot")
        salts = when(col("_hot").isNull(), 1).otherwise(_NUM_SALTS)
        spread = rows.join(hot, is_hot, "left").select(
            *rows.columns, pmod(F.hash(*rows.columns), salts).alias("_salt")
        )
        copied = table.join(hot, is_hot, "left").select(
            *table.columns, explode(sequence(lit(0), salts - 1)).alias("_salt")
        )
        return spread.join(copied.hint("merge"), [key, "_salt"], how).drop("_salt")
