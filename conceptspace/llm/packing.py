"""Pack document pieces into training sequences with minimal padding.

Pieces are hash-partitioned into shards of bounded size, so each shard follows the corpus's length
distribution regardless of sources or duplicates. Each shard is packed by bin completion. The search
uses only piece lengths, and the partially filled last sequence of each shard adds an overhead of
about one sequence in ten thousand.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
)

from conceptspace.llm.batches import offsets
from conceptspace.llm.bin_completion import pack_by_bin_completion
from conceptspace.llm.rows import temp_column_name
from conceptspace.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 1 << 15
MAX_SEARCH_STEPS = 2000

_MAX_TASKS = 1 << 17


def _pack_shard(
    shard: pa.Table, num_shards: int, capacity: int, search_steps: int
) -> pa.Table:
    """Bin-pack one shard and return ``(row, sequence_id, offset)`` for each piece."""
    bins = pack_by_bin_completion(shard["length"].to_pylist(), capacity, search_steps)
    piece_counts = np.array([len(bin_items) for bin_items in bins])
    lengths = np.fromiter(itertools.chain.from_iterable(bins), np.int64)
    bin_ids = np.repeat(np.arange(len(bins)), piece_counts)
    starts = offsets(lengths)[:-1]
    length_order = np.argsort(lengths, kind="stable")
    return pa.table(
        {
            "row": shard.sort_by([("length", "ascending"), ("row", "ascending")])[
                "row"
            ],
            "sequence_id": bin_ids[length_order] * num_shards
            + shard["shard"][0].as_py(),
            "offset": (starts - starts[offsets(piece_counts)[bin_ids]])[length_order],
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from offset 0.

    No piece is split or dropped, and no shard uses more sequences than best-fit packing would.
    ``search_steps`` only limits how long each shard searches for a tighter packing.

    Only ``length`` is read; a value that is null or outside 1 to ``capacity`` raises
    ``ValueError``. Duplicate rows are packed separately, and pieces of equal length are assigned in
    read order. Empty input produces empty output. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    row_id_col = temp_column_name()
    # Materialize the row IDs so they stay stable across task retries.
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    is_valid_length = col("length").between(1, capacity)
    total_count, valid_count = indexed_df.agg(
        count("*"), count_if(is_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(math.ceil(total_count / shard_pieces), 1)

    def assign_sequences(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, num_shards, capacity, search_steps)

    assignments_df = (
        indexed_df.select(col(row_id_col).alias("row"), "length")
        .withColumn("shard", pmod(F.hash("row"), lit(num_shards)))
        .repartitionById(min(num_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(assign_sequences, "row bigint, sequence_id bigint, offset bigint")
    )
    return indexed_df.join(
        assignments_df.withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, lengths)`` training rows.

    ``ids`` is not padded. ``lengths`` defines the boundaries that attention should not cross.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
