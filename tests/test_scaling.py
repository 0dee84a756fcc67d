"""Tests for data skew handling, bounded memory usage and physical query plans."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from conceptspace import Lexicon
from conceptspace.operators import (
    components,
    identity,
    joins,
    sketches,
    terms,
    vocabulary,
)
from conceptspace.sources.scratch import (
    materialize,
    release,
    get_shared_folder,
    short_lived_tables,
)
from tests.queries.test_weighting import assert_close_vocabulary
from tests.support.compare import assert_same_rows, collect_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_materialized_tables(spark) -> int:
    return len(list(Path(urlparse(get_shared_folder(spark)).path).rglob("_SUCCESS")))


def test_text_analysis_shuffles_once_runs_in_jvm_and_prunes_columns(forum):
    plan = get_executed_plan(
        terms.build_term_bags(
            forum.texts, Lexicon(lemma_forms=forum.table("lemma_forms"))
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
    assert "ReadSchema: struct<record_id:bigint,title:string,text:string>" in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    skewed_df = session.range(30_000).select("id", join_key)
    lookup_df = session.range(20_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = joins.SkewAwareLookup(lookup_df, "key").join(skewed_df, how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        "SortMergeJoin" in get_executed_plan(joined_df)
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_hot_keys_are_detected_within_and_across_partitions(spark):
    join_key = expr(
        "CASE WHEN id >= 198000 THEN -1 WHEN id % 100 = 0 THEN -2 ELSE id END"
    )
    skewed_df = spark.range(200_000, numPartitions=20).select(join_key.alias("key"))
    expected_df = spark.range(-2, 0).select(xxhash64("id"))
    assert_same_rows(
        collect_rows(joins._find_hot_keys(skewed_df, "key")), collect_rows(expected_df)
    )


def test_lexicon_too_large_to_broadcast_yields_same_terms(forum, truth, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lexicon = Lexicon(forum.table("stop_words"), forum.table("lemma_forms"))
    expected = [(row["record_id"], truth.terms_of(row)) for row in truth.questions]
    assert_same_rows(collect_rows(terms.extract_terms(forum.texts, lexicon)), expected)


def test_document_indices_are_contiguous_deterministic_and_resolvable(spark):
    documents_df = (
        spark.range(0, 9000, 3).select("id", F.hex("id")).toDF("record_id", "id")
    )
    index_df, repartitioned_index_df = (
        identity.index_documents(documents_df.repartition(n), 3000) for n in (2, 7)
    )
    assert sorted(index_df.collect()) == sorted(repartitioned_index_df.collect())
    doc_indices_df = spark.range(-5, 3005).toDF("doc_idx")
    resolved_df = identity.resolve_documents(doc_indices_df, index_df).drop("doc_idx")
    assert sorted(resolved_df.collect()) == sorted(documents_df.collect())


def test_approximate_term_counts_stay_within_error_bound(spark):
    rng = random.Random(5)
    bags = [
        Counter(f"term{int(rng.paretovariate(0.3))}" for _ in range(200))
        for _ in range(500)
    ]
    schema = "bag array<struct<term: string, tf: bigint>>"
    bags_df = spark.createDataFrame(
        [(list(bag.items()),) for bag in bags], schema
    ).repartition(2)
    rows = collect_rows(sketches.approx_frequent_terms(bags_df, 50, error=0.005))
    exact_counts = sum(bags, Counter())
    assert_close_vocabulary(rows, exact_counts, 50, 0.005)
    assert any(row["term_count"] < exact_counts[row["term"]] for row in rows)


def test_merged_summaries_are_pruned(spark):
    counts_df = spark.range(0, 6000, numPartitions=40).selectExpr(
        "hex(id) AS term", "1L AS tf"
    )
    assert sketches.build_misra_gries_summary(counts_df, capacity=200).count() == 200


def test_distinct_term_counts_are_estimated_above_sketch_capacity(spark):
    bag = array(struct(F.hex("id").alias("term"), lit(1).alias("tf"))).alias("bag")
    bags_df = spark.range(300_000).select((col("id") % 3).alias("month"), bag)
    rows = sorted(
        sketches.estimate_vocabulary_growth(bags_df.union(bags_df), "month").collect()
    )
    assert [row.period_terms for row in rows] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row.total_terms for row in rows] == pytest.approx(
        [100_000, 200_000, 300_000], rel=0.03
    )
    assert rows[-1].total_terms != 300_000


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(1001, 1400)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (2000, 2001)], "low bigint, high bigint"
    )
    initial_table_count = count_materialized_tables(spark)
    components_df = (
        components.connected_components(edges_df)
        .groupBy("component")
        .agg(collect_set("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [list(range(401)), list(range(1000, 1400)), [2000, 2001]]
    assert count_materialized_tables(spark) == initial_table_count + 1


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scope_exit_deletes_only_tables_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        assert materialize(outer_df) is outer_df
        temp_files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(5)).inputFiles()
        ]
        assert temp_files and all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert outer_df.count() == 3


def test_release_accepts_only_tables_materialized_by_library(spark, forum):
    initial_table_count = count_materialized_tables(spark)
    release(materialize(spark.range(3)))
    assert count_materialized_tables(spark) == initial_table_count
    with pytest.raises(KeyError):
        release(forum.questions)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_folder_comes_from_session_config_for_any_master(master):
    def make_fake_session(**settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
        return SimpleNamespace(conf=settings | warehouse_conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_fake_session()) == "hdfs:///warehouse"
