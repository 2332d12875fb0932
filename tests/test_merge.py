"""Upserts, keyless appends, column binding and key reduction."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coldvault.operators import merge

SCHEMA = "id bigint, v string, tags array<string>, updated_at int"


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    dest = spark.createDataFrame([(3, "stale", ["x"], 1), (100, "other", None, 1)], SCHEMA)
    incoming = spark.createDataFrame([(3, "fresh", None, 2), (4, "new", ["y"], 2), (4, "new", ["y"], 2)], SCHEMA)
    got = {r["id"]: (r["v"], r["tags"]) for r in merge.upsert_rows(dest, incoming, ["id"]).collect()}
    assert got == {3: ("fresh", None), 4: ("new", ["y"]), 100: ("other", None)}


def test_upsert_is_idempotent(spark):
    dest = spark.createDataFrame([(1, "a", None, 1)], SCHEMA)
    incoming = spark.createDataFrame([(1, "b", None, 2), (2, "c", None, 2)], SCHEMA)
    once = merge.upsert_rows(dest, incoming, ["id"])
    twice = merge.upsert_rows(once, incoming, ["id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_null_keys_never_collide(spark):
    dest = spark.createDataFrame([(None, "a", None, 1)], SCHEMA)
    incoming = spark.createDataFrame([(None, "b", None, 1), (None, "b", None, 1)], SCHEMA)
    assert merge.upsert_rows(dest, incoming, ["id"]).count() == 3


def test_binds_by_name_in_the_destination_order(spark):
    dest = spark.createDataFrame([], "v string, id bigint")
    incoming = spark.createDataFrame([(1, "a")], "id bigint, v string")
    out = merge.align_columns(incoming, dest.schema)
    assert out.columns == ["v", "id"] and tuple(out.first()) == ("a", 1)


def test_binding_fails_on_a_missing_column(spark):
    dest = spark.createDataFrame([], "v string, id bigint, extra int")
    incoming = spark.createDataFrame([(1, "a")], "id bigint, v string")
    with pytest.raises(merge.SchemaMismatch):
        merge.align_columns(incoming, dest.schema)


def test_keyless_append_adds_nothing_on_rerun(spark):
    schema = "order_id bigint, k string, v string"
    dest = spark.createDataFrame([], schema)
    incoming = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "x")], schema)
    first = dest.unionByName(merge.append_keyless(dest, incoming, ["order_id"]))
    second = first.unionByName(merge.append_keyless(first, incoming, ["order_id"]))
    assert first.count() == 3 and second.count() == 3


def test_keyless_append_keeps_the_larger_count(spark):
    schema = "order_id bigint, k string"
    dest = spark.createDataFrame([(1, "a")] * 3, schema)
    incoming = spark.createDataFrame([(1, "a")] * 2 + [(1, "b")], schema)
    out = dest.unionByName(merge.append_keyless(dest, incoming, ["order_id"]))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a")] * 3 + [(1, "b")]


rows_of = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["a", "b", None])), max_size=14)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows_of, right=rows_of)
def test_multiset_minus_matches_counting_in_python(spark, left, right):
    schema = "order_id bigint, k string"
    got = merge.multiset_minus(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), chunk=2)
    assert Counter(tuple(r) for r in got.collect()) == Counter(left) - Counter(right)


def test_a_hot_group_of_copies_is_expanded_by_several_tasks(spark):
    schema = "order_id bigint, k string"
    left = spark.createDataFrame([(1, "hot")] * 40 + [(2, None)] * 3, schema)
    right = spark.createDataFrame([(1, "hot")] * 2 + [(2, None)], schema)
    got = merge.multiset_minus(left, right, chunk=5).withColumn("task", F.spark_partition_id())
    rows = got.collect()
    assert Counter((r["order_id"], r["k"]) for r in rows) == {(1, "hot"): 38, (2, None): 2}
    tasks = Counter(r["task"] for r in rows if r["k"] == "hot")
    assert len(tasks) > 1


def test_reduce_to_keys_counts_copies_and_flags_clashes(spark):
    df = spark.createDataFrame([(1, "a", None, 1), (1, "a", None, 1), (2, "x", None, 1), (2, "y", None, 1)], SCHEMA)
    got = {r["id"]: (r["__copies"], r["__clash"]) for r in merge.reduce_to_keys(df, ["id"]).collect()}
    assert got == {1: (2, False), 2: (2, True)}


@pytest.mark.parametrize("version", [None, "updated_at"])
def test_frequent_keys_change_no_reduced_row(spark, version):
    rows = [(i, f"v{i}", None, i) for i in range(900)] + [(7, "v7", None, 7)] * 300 + [(None, "n", None, 1)] * 2
    df = spark.createDataFrame(rows + [(8, "other", ["x"], 9)], SCHEMA)
    frequent = merge.frequent_keys(df, ["id"])
    assert 7 in {r["id"] for r in df.where(frequent).collect()}
    assert df.where(~frequent & F.col("id").isNotNull()).count() > 0
    got = merge.reduce_to_keys(df, ["id"], version, frequent)
    assert Counter(map(str, got.collect())) == Counter(map(str, merge.reduce_to_keys(df, ["id"], version).collect()))


def test_whole_rows_are_not_sorted_before_they_are_shuffled_by_key(spark):
    df = spark.range(1000).selectExpr("id", "cast(id as string) v").where("id is not null")
    got = merge.reduce_to_keys(df, ["id"], frequent=F.lit(False))
    plan = got._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(id", 1)[0], plan.split("Exchange hashpartitioning(id", 1)[1]
    assert "SortAggregate" in above and "Sort" not in below.split("Exchange", 1)[0]


def test_latest_version_wins(spark):
    df = spark.createDataFrame([(1, "ringing", None, 1), (1, "ended", None, 5), (2, "x", None, None)], SCHEMA)
    got = {r["id"]: r["v"] for r in merge.reduce_to_keys(df, ["id"], "updated_at").collect()}
    assert got == {1: "ended", 2: "x"}
    got = {r["id"]: r["v"] for r in merge.latest_versions(df, ["id"], "updated_at").collect()}
    assert got == {1: "ended", 2: "x"}


def test_delete_keys_keeps_everything_else(spark):
    src = spark.createDataFrame([(1, "a", None, 1), (1, "a", None, 1), (2, "b", None, 1), (None, "c", None, 1)], SCHEMA)
    keys = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert sorted((r["v"]) for r in merge.delete_keys(src, keys, ["id"]).collect()) == ["b", "c"]
