"""Cluster near-duplicate documents with b-bit MinHash, verifying matches by exact Jaccard similarity.

1. Deduplicate documents with identical shingle sets into one node, so copies add no comparisons.
2. Select nodes that share an LSH bucket as candidates.
3. Compare each candidate with the most central node in its buckets and a bounded number of other
   nodes assigned to that centre. This linear pass gives most of a large cluster the same label.
4. In buckets that still have several labels, compare nodes outside the dominant label with all
   others, tile by tile. Packed signatures prefilter the pairs, and text is joined only to the rows
   that pass.
5. Compute connected components over the edges between labels.

Buckets are never truncated, each task holds at most two blocks, and no pair table is materialized.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from conceptspace.llm import minhash_tiles
from conceptspace.llm.batches import split_batches_by_text_size
from conceptspace.llm.minhash import SKETCH_SCHEMA, MinHashScheme
from conceptspace.llm.rows import (
    ROW_KEY,
    join_findings,
    select_keyed_texts,
    temp_column_name,
)
from conceptspace.operators.components import connected_components
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.sources.scratch import materialize, short_lived_tables

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
NUM_PERMUTATIONS = 256
SIGNATURE_BITS = 4
BLOCK_SHINGLES = 1 << 17

# Approximate maximum number of rows per block, regardless of how short the texts are.
_BLOCK_ROWS = 128


def _salted_lookup(table: DataFrame, join_key: str) -> SkewAwareLookup:
    """Build a salted lookup with broadcasting disabled, since these tables grow with the corpus."""
    return SkewAwareLookup(table, join_key, max_broadcast_bytes=0)


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            keys = {name: batch[name] for name in ROW_KEY}
            yield pa.record_batch(keys | scheme.sketch(batch["text"]))

    return texts.mapInArrow(
        sketch_batches, f"doc_id bigint, text_hash bigint, {SKETCH_SCHEMA}"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the first document's sketch for each distinct shingle set and assign it a ``node`` id."""
    first_sketch = F.min(struct(*ROW_KEY, "n_shingles", "signature", "bands"))
    return (
        sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest")
        .agg(first_sketch.alias("first"))
        .select(monotonically_increasing_id().alias("node"), "digest", "first.*")
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Return nodes that share an LSH bucket, with their text, shared ``buckets`` and ``load``.

    ``load`` is the fraction of a block that a node occupies. ``centrality`` is the total size of
    its shared buckets; in a cluster of edited copies, it is highest for the original.
    """
    bucket_entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    load = greatest(col("n_shingles") / block_shingles, lit(1 / _BLOCK_ROWS))
    return (
        _salted_lookup(shared_buckets, "bucket")
        .join(bucket_entries)
        .groupBy("node")
        .agg(
            F.sum("count").alias("centrality"),
            collect_list(struct("band", "bucket")).alias("buckets"),
        )
        .join(nodes.drop("digest"), "node")
        .join(texts, list(ROW_KEY))
        .dropDuplicates(["node"])
        .withColumn("load", load)
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _build_star_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to one tile with a replica of the most central node in its buckets."""
    members = candidates.select("node", "centrality", "load", inline("buckets"))
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    leaves = materialize(
        _salted_lookup(materialize(centres), "bucket")
        .join(members)
        .groupBy("node", "load")
        .agg(F.max("centre")["node"].alias("centre"))
        .filter(col("node") != col("centre"))
    )
    block_counts = materialize(
        leaves.groupBy("centre").agg(ceil(F.sum("load")).alias("blocks"))
    )
    num_blocks = col("blocks")
    leaf_rows = (
        _salted_lookup(block_counts, "centre")
        .join(leaves)
        .select("centre", _block_id(num_blocks), "node")
    )
    centre_rows = block_counts.select(
        "centre", explode(sequence(lit(0), num_blocks - 1)), "centre"
    )
    return (
        leaf_rows.union(centre_rows)
        .toDF("centre", "block", "node")
        .select(
            xxhash64("centre", "block").alias("tile"),
            "node",
            col("node").alias("label"),
            lit(True).alias("is_left"),
            lit(True).alias("is_right"),
            lit(0).alias("band"),
        )
    )


def _build_bucket_tiles(labelled_nodes: DataFrame) -> DataFrame:
    """Build tiles covering all node pairs in each bucket, except pairs within its dominant label.

    In a large bucket, nodes outside the dominant label (``main``) fill the first ``outer`` blocks
    and the rest fill the remaining ``inner`` blocks. Each tile pairs an outer block with itself or
    a later block. A small bucket is a single block.
    """
    members = labelled_nodes.select("node", "label", "load", inline("buckets"))
    dominant = F.max(struct("load", "label"))
    total_load = F.sum("load")
    is_large = total_load > 1
    bucket_layouts = materialize(
        members.groupBy("bucket", "label")
        .agg(total_load.alias("load"))
        .groupBy("bucket")
        .agg(
            count("*").alias("labels"),
            when(is_large, dominant["label"]).alias("main"),
            when(is_large, ceil(total_load - dominant["load"]))
            .otherwise(1)
            .alias("outer"),
            when(is_large, ceil(dominant["load"])).otherwise(0).alias("inner"),
        )
        .filter(col("labels") > 1)
    )
    num_outer = col("outer")
    num_inner = col("inner")
    is_dominant = col("label") == col("main")
    paired_blocks = sequence(
        lit(0), when(is_dominant, num_outer).otherwise(num_outer + num_inner) - 1
    )
    node_block = col("own")
    paired_block = col("other")
    return (
        _salted_lookup(bucket_layouts, "bucket")
        .join(members)
        .withColumn(
            "own",
            when(is_dominant, num_outer + _block_id(num_inner)).otherwise(
                _block_id(num_outer)
            ),
        )
        .withColumn("other", explode(paired_blocks))
        .select(
            xxhash64(
                "bucket",
                least(node_block, paired_block),
                greatest(node_block, paired_block),
            ).alias("tile"),
            "node",
            "label",
            (node_block <= paired_block).alias("is_left"),
            (node_block >= paired_block).alias("is_right"),
            "band",
        )
    )


def _cluster_candidates(candidates: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``(node, doc_id, group)`` per candidate, where ``group`` is its connected component."""
    star_edges = materialize(
        minhash_tiles.verify_candidates(
            _build_star_tiles(candidates).join(candidates, "node"), scheme
        )
    )
    labelled_nodes = materialize(
        candidates.join(
            star_edges.withColumnRenamed("label", "node"), "node", "left"
        ).select(
            "node", "doc_id", "load", "buckets", coalesce("root", "node").alias("label")
        )
    )
    unverified = minhash_tiles.filter_candidates(
        _build_bucket_tiles(labelled_nodes).join(candidates, "node"), scheme
    )
    bucket_edges = minhash_tiles.verify_candidates(
        materialize(unverified).join(candidates, "node"), scheme
    )

    # First-pass edges are only needed for nodes that serve as another node's label.
    chained_edges = star_edges.join(
        star_edges.select(col("root").alias("label")).distinct(), "label"
    )
    edges = chained_edges.unionByName(bucket_edges).select(
        least("label", "root").alias("low"), greatest("label", "root").alias("high")
    )
    components = _salted_lookup(connected_components(edges), "node")
    return components.join(labelled_nodes, "left", node="label").select(
        "node", "doc_id", coalesce("component", "label").alias("group")
    )


def _compute_duplicate_components(
    documents: DataFrame, scheme: MinHashScheme, block_shingles: int
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, count)`` for each distinct row key.

    ``count`` is the number of input rows with that key.
    """
    texts = select_keyed_texts(documents)
    with short_lived_tables(documents.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, scheme))
        nodes = materialize(_deduplicate_sketches(sketches))
        candidates = materialize(_find_candidates(nodes, texts, block_shingles))
        clusters = materialize(_cluster_candidates(candidates, scheme))
        min_doc_ids = materialize(
            clusters.groupBy("group").agg(F.min("doc_id").alias("first"))
        )
        node_components = (
            _salted_lookup(min_doc_ids, "group").join(clusters).select("node", "first")
        )
        digest_components = nodes.join(node_components, "node", "left").select(
            "digest", coalesce("first", "doc_id").alias("first")
        )
        row_counts = sketches.groupBy(*ROW_KEY, "n_shingles", "digest").count()
        component_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
        return persist_result(
            _salted_lookup(materialize(digest_components), "digest")
            .join(row_counts, "left")
            .select(*ROW_KEY, "n_shingles", component_id.alias("component_id"), "count")
        )


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    permutations: int = NUM_PERMUTATIONS,
    bits: int = SIGNATURE_BITS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate ``documents``, adding ``n_shingles``, ``component_id`` and ``kept``.

    Each text is ASCII-lowercased, split on ASCII whitespace and converted to a set of shingles of
    ``shingle_words`` words; a shorter text is a single shingle. Documents match if their Jaccard
    similarity is at least ``similarity``. There are no false positives, and the false negative rate
    at the threshold is about 1 in 100,000. ``component_id`` is the smallest document id in the
    connected component, and ``kept`` is true for the document with that id.

    Texts are not truncated. Rows whose text is null or has no words never match, nor do rows with
    a null id, which get a null component; both are kept. Duplicate rows get identical results, and
    rows that share an id are each evaluated on their own text. Empty input returns an empty
    DataFrame. Other columns are preserved unless their names collide with the added columns.
    """
    scheme = MinHashScheme.tuned(similarity, shingle_words, permutations, bits)
    annotated = join_findings(
        documents,
        _compute_duplicate_components(documents, scheme, block_shingles).drop("count"),
    )
    return annotated.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, without adding columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    scheme = MinHashScheme.tuned(
        similarity, shingle_words, NUM_PERMUTATIONS, SIGNATURE_BITS
    )
    count_col = temp_column_name()
    components = _compute_duplicate_components(documents, scheme, BLOCK_SHINGLES)
    representatives = components.filter(col("doc_id").eqNullSafe(col("component_id")))
    retained_rows = join_findings(
        documents, representatives.select(*ROW_KEY, col("count").alias(count_col))
    )
    deduplicated = retained_rows.filter(col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return retained_rows.filter(col(count_col) == 1).union(deduplicated).drop(count_col)
