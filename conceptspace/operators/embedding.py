"""Multiply sparse TF-IDF rows by a matrix ``V`` stored as a DataFrame."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod

from conceptspace.functions.blocks import (
    SparseRows,
    list_column_to_matrix,
    with_embeddings,
)
from conceptspace.operators.joins import estimate_row_bytes
from conceptspace.operators.svd import embedded_schema
from conceptspace.sources.scratch import materialize

# Memory budget for one block's rows and their embeddings.
BLOCK_BYTES = 128 << 20


def embed(rows: DataFrame, terms: DataFrame, sigma: np.ndarray) -> DataFrame:
    """Multiply ``rows`` by ``V``, replacing the sparse entries with ``norm`` and ``vec``.

    ``terms`` holds ``V @ S``. Rows are hash-partitioned into blocks, and each block receives one
    copy of every term it uses. Even a term that occurs in every row is therefore shuffled only
    once per block, and ``V`` is never collected.
    """
    rows, passthrough_cols = materialize(rows), rows.drop("indices", "weights").columns
    total_bytes = (
        rows.agg(F.sum(estimate_row_bytes(rows) + sigma.nbytes)).first()[0] or 0
    )
    num_blocks = 1 + math.ceil(total_bytes / BLOCK_BYTES)
    rows_by_block = rows.withColumn(
        "block", pmod(F.hash(*passthrough_cols), lit(num_blocks))
    )
    used_terms = materialize(
        rows_by_block.select("block", explode("indices").alias("term_idx")).distinct()
    )
    terms_by_block = terms.select("term_idx", "norm", "vec").join(
        used_terms, "term_idx"
    )

    def embed_block(block: pa.Table, block_terms: pa.Table) -> pa.Table:
        sparse = SparseRows.of(block)
        term_indices = np.asarray(block_terms["term_idx"])
        order = np.argsort(term_indices)
        local_indices = order[np.searchsorted(term_indices[order], sparse.indices)]
        # Reindex and scale the sparse rows, since they are smaller than the term vectors.
        weights = sparse.weights * np.asarray(block_terms["norm"])[local_indices]
        unit_vectors = list_column_to_matrix(block_terms["vec"]).reshape(
            len(term_indices), len(sigma)
        )
        product = SparseRows(sparse.lengths, local_indices, weights).times(unit_vectors)
        product /= sigma
        return with_embeddings(block.select(passthrough_cols), product)

    left, right = (
        df.repartition(num_blocks, "block").groupBy("block")
        for df in (rows_by_block, terms_by_block)
    )
    return left.cogroup(right).applyInArrow(embed_block, embedded_schema(rows))
