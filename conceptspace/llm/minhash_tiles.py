"""Compare near-duplicate candidates in bounded-size tiles without materializing a pair table.

Tile rows have the columns ``tile``, ``node``, ``label``, ``is_left``, ``is_right``, ``band``,
``signature`` and ``bands``. Every left row is compared with every right row. Pairs with the same
label are skipped because they are already connected. Pairs that share a band before ``band`` are
also skipped, because they are compared in a tile of that earlier band.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from conceptspace.functions.blocks import list_column_to_matrix
from conceptspace.llm.batches import offsets, runs, rebatch_by_key
from conceptspace.llm.minhash import MinHashScheme

TILE_ASSIGNMENT_COLUMNS = ["tile", "node", "label", "is_left", "is_right", "band"]
_LEFT_BATCH_SIZE = 32


def _find_candidate_pairs(
    batch: pa.RecordBatch, scheme: MinHashScheme
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and a mask of pairs whose estimated similarity meets the cutoff."""
    labels, is_left, is_right, band = (
        np.asarray(batch[name]) for name in TILE_ASSIGNMENT_COLUMNS[2:]
    )
    signatures = list_column_to_matrix(batch["signature"])
    bands = list_column_to_matrix(batch["bands"])
    min_estimate = scheme.lowest_plausible_estimate()
    for rows in runs(np.asarray(batch["tile"])):
        tile_labels = labels[rows]
        tile_signatures = signatures[rows]
        earlier_bands = bands[rows, : band[rows].min()]
        left_indices = np.flatnonzero(is_left[rows])
        right_indices = np.flatnonzero(is_right[rows])
        pair_mask = np.zeros((len(tile_labels), len(tile_labels)), dtype=bool)
        for start in range(0, len(left_indices), _LEFT_BATCH_SIZE):
            left_chunk = left_indices[start : start + _LEFT_BATCH_SIZE]
            pair_mask[left_chunk[:, None], right_indices] = (
                (
                    scheme.estimate(
                        tile_signatures[left_chunk], tile_signatures[right_indices]
                    )
                    >= min_estimate
                )
                & (tile_labels[left_chunk, None] != tile_labels[right_indices])
                & (earlier_bands[left_chunk, None] != earlier_bands[right_indices]).all(
                    axis=2
                )
            )
        yield rows, pair_mask | pair_mask.T


def filter_candidates(tiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the assignments of rows with a candidate match in their tile, without reading text."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            row_masks = [
                pair_mask.any(axis=1)
                for _, pair_mask in _find_candidate_pairs(batch, scheme)
            ]
            yield batch.select(TILE_ASSIGNMENT_COLUMNS).filter(
                np.concatenate(row_masks)
            )

    return (
        tiles.select(*TILE_ASSIGNMENT_COLUMNS, "signature", "bands")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(filter_batches, tiles.select(TILE_ASSIGNMENT_COLUMNS).schema)
    )


def _find_component_roots(
    texts: pa.Array, labels: np.ndarray, pair_mask: np.ndarray, scheme: MinHashScheme
) -> np.ndarray:
    """Merge a tile's labels by exact Jaccard similarity and map each row to its component's first row."""
    threshold = Fraction(scheme.threshold).limit_denominator(10**6)
    sizes, shingles = scheme.exact_sets(texts)
    starts = offsets(sizes)
    _, first_rows, label_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_rows[label_indices]
    for row, is_candidate in enumerate(np.triu(pair_mask)):
        is_candidate = is_candidate & (roots != roots[row])
        if is_candidate.any():
            shingle_mask = np.zeros(len(shingles), np.uint8)
            shingle_mask[shingles[starts[row] : starts[row + 1]]] = 1
            intersection = np.add.reduceat(
                shingle_mask.take(shingles), starts[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes - intersection
            is_match = is_candidate & (
                threshold.denominator * intersection >= threshold.numerator * union
            )
            roots_to_merge = np.append(roots[is_match], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


def verify_candidates(tiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return ``(label, root)`` edges.

    Each edge connects a label to that of a more central row in its tile. The input also requires
    ``text`` and ``centrality`` columns. Each tile produces fewer edges than it has rows.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            labels = np.asarray(batch["label"])
            roots = labels.copy()
            for rows, pair_mask in _find_candidate_pairs(batch, scheme):
                if pair_mask.any():
                    tile_labels = labels[rows]
                    roots[rows] = tile_labels[
                        _find_component_roots(
                            batch["text"][rows], tile_labels, pair_mask, scheme
                        )
                    ]
            yield pa.record_batch({"label": labels, "root": roots}).filter(
                labels != roots
            )

    return (
        tiles.select(
            *TILE_ASSIGNMENT_COLUMNS, "signature", "bands", "text", "centrality"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", desc("centrality"), desc("node"))
        .mapInArrow(find_edges, "label bigint, root bigint")
    )
