"""Tests for hot-key salting, size-aware broadcasts, distributed row indexing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, md5, repeat, struct, when

from citeloom import limits, storage
from citeloom.concurrency import run_concurrently
from citeloom.operators import blocks
from citeloom.operators.joins import (
    SALT_COL,
    HotKeys,
    Lookup,
    filter_by_keys,
    salted_join,
)
from citeloom.operators.ordering import add_row_index, top_k_per_group
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(900).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, skewed, how):
    names_df = spark.range(0, 600, 2).select(
        (col("id") % 400).alias("key"), F.hex("id").alias("name")
    )
    assert_same_rows(
        salted_join(skewed, names_df, ["key"], how),
        collect_tuples(skewed.join(names_df, "key", how)),
    )


def test_salting_splits_hot_keys_into_small_buckets(at_scale, skewed):
    bucket_counts = (
        HotKeys.of(skewed, ["key"])
        .scatter(skewed, ["id"])
        .groupBy("key", SALT_COL)
        .count()
    )
    assert max(size for *_, size in collect_tuples(bucket_counts)) <= 40


def test_lookup_is_broadcast_only_below_size_threshold(spark, settings, skewed):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings(limits.BROADCAST_BYTES, 10_000)

    def make_lookup(text_length: int) -> Lookup:
        texts = array(struct(repeat(lit("x"), text_length))).alias("texts")
        return Lookup(spark.range(10).select(col("id").alias("key"), texts), "key")

    assert "Broadcast" in get_physical_plan(make_lookup(10).join(skewed))
    assert "Broadcast" not in get_physical_plan(make_lookup(1_000).join(skewed))


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark):
    staged_df = storage.stage(
        spark.range(4_000).withColumn("text", repeat(lit("x"), 100_000))
    )
    assert (
        sum(storage.stored_bytes(spark, path) for path in staged_df.inputFiles())
        < 1 << 20
    )
    assert not Lookup(staged_df, "id").is_small


def test_filter_by_keys_pushes_predicate_down_to_scan(spark, either_path):
    staged_df = storage.stage(spark.range(100).select(F.hex("id").alias("key")))
    keys_df = storage.create_local_df(
        spark, [("1",), ("A",), ("A",), ("'\\",), (None,)], "key string"
    )
    filtered_df = filter_by_keys(staged_df, keys_df, "key")
    assert_same_rows(filtered_df, [("1",), ("A",)])
    assert any(
        predicate in get_physical_plan(filtered_df)
        for predicate in ("In(key", "GreaterThanOrEqual(key")
    )


def test_row_index_is_contiguous_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    words_df = spark.range(500).select(md5(F.hex("id")).alias("word"))
    indexed_rows = sorted(collect_tuples(add_row_index(words_df, ["word"], "number")))
    assert [index for _, index in indexed_rows] == list(range(500))
    assert add_row_index(words_df.limit(0), ["word"], "number").count() == 0


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(top_k_per_group(skewed, ["key"], ["id"], 10))


def test_tree_reduce_combines_all_parts_in_order(spark):
    n_parts = blocks.FAN_IN**2 + 5
    keys_df = spark.range(n_parts).select(col("id").cast("int").alias("key"))
    parts = blocks.build_blocks(keys_df, 8, lambda key, _: [(0, key, [key])])
    reduced = blocks.reduce_parts(parts, n_parts, 1, lambda lists: sum(lists, []))
    assert blocks.collect(reduced) == {0: [list(range(n_parts))]}


def test_stage_writes_to_configured_checkpoint_dir(spark):
    path, *_ = storage.stage(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_deletes_only_data_created_in_scope(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = storage.stage(spark.range(3))
    paths_before = set(root.rglob("*"))
    with storage.scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: storage.stage(existing_df),
            lambda: storage.checkpoint(existing_df),
        )
        assert set(root.rglob("*")) > paths_before
    assert set(root.rglob("*")) == paths_before


@pytest.mark.parametrize("n_missing", [1, 500])
def test_finds_existing_children_by_existence_check_or_directory_listing(
    spark, tmp_path, n_missing
):
    (tmp_path / "a %41 é").touch()
    names = ["a %41 é", *map(str, range(n_missing))]
    assert storage.find_existing_children(spark, str(tmp_path), names) == [
        f"{tmp_path}/a %41 é"
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
