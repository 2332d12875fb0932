"""Upserts after the source's columns changed."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from coldvault.operators.evolution import upsert_evolving, wider
from coldvault.operators.merge import SchemaMismatch


def test_new_wider_and_dropped_columns(spark):
    dest = spark.createDataFrame(
        [(1, 5, "a", ("x",)), (2, 6, "b", None)], "id int, n int, note string, place struct<city: string>")
    incoming = spark.createDataFrame(
        [(("y", "z"), 2**40, 2, "new"), (None, 7, 3, None)], "place struct<zip: string, city: string>, n bigint, id bigint, extra string")
    out = upsert_evolving(dest, incoming, ["id"])
    assert out.schema.simpleString() == (
        "struct<id:bigint,n:bigint,note:string,place:struct<city:string,zip:string>,extra:string>")
    rows = {r["id"]: (r["n"], r["note"], r["place"] and tuple(r["place"]), r["extra"]) for r in out.collect()}
    assert rows == {1: (5, "a", ("x", None), None), 2: (2**40, "b", ("z", "y"), "new"), 3: (7, None, None, None)}


@pytest.mark.parametrize("stored,incoming,both", [
    (T.DecimalType(12, 2), T.DecimalType(14, 2), T.DecimalType(14, 2)),
    (T.DecimalType(12, 2), T.DecimalType(12, 4), T.DecimalType(14, 4)),
    (T.IntegerType(), T.DecimalType(5, 2), T.DecimalType(12, 2)),
    (T.FloatType(), T.DoubleType(), T.DoubleType()),
])
def test_the_wider_type_holds_both(stored, incoming, both):
    assert wider(stored, incoming) == wider(incoming, stored) == both


@pytest.mark.parametrize("stored,incoming", [
    (T.StringType(), T.LongType()), (T.LongType(), T.DoubleType()), (T.DecimalType(38, 0), T.DecimalType(38, 10))])
def test_a_change_that_could_lose_values_fails_before_any_write(stored, incoming):
    with pytest.raises(SchemaMismatch):
        wider(stored, incoming)
