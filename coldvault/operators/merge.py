"""Writing a selection into an archive table and removing it from the source.

* ``upsert_rows``: each incoming row replaces, whole, the destination row with
  its key; other destination rows stay; NULL keys never collide.
* ``append_keyless``: for tables without a key, append so that a row ends up
  stored as often as the larger of its destination and incoming counts, so a
  rerun adds nothing.
* ``align_columns``: bind incoming columns to the destination's by name.
* ``delete_keys``: remove the rows whose key is in a key set.
* ``latest_versions``: reduce repeated keys to the version updated last.

All of them are lazy DataFrame plans: anti-joins, unions and aggregations that
Spark distributes.  Only ``rows_held`` (a count) and ``frequent_keys`` (a few
hundred keys) run a job and return its result to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldvault.functions.rows import null_safe_equal, with_entries, with_maps


COPIES = "__copies"
CLASH = "__clash"


class SchemaMismatch(ValueError):
    pass


def align_columns(incoming: DataFrame, dest_schema: T.StructType, by: str = "name") -> DataFrame:
    """Return ``incoming`` with the destination's column names, order and types.

    ``by="name"`` binds each destination column to the incoming column of the
    same name and fails when either side has a column the other lacks.
    ``by="position"`` binds by position and fails on a different column count.
    """
    dest_names = [f.name for f in dest_schema]
    if by == "position":
        if len(incoming.columns) != len(dest_names):
            raise SchemaMismatch(f"{len(incoming.columns)} incoming columns for {len(dest_names)} destination columns")
        renamed = incoming.toDF(*dest_names)
        return renamed.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in dest_schema])
    missing_in_dest = [c for c in incoming.columns if c not in dest_names]
    missing_in_incoming = [c for c in dest_names if c not in incoming.columns]
    if missing_in_dest or missing_in_incoming:
        raise SchemaMismatch(
            f"columns only in the incoming rows: {missing_in_dest}; only in the destination: {missing_in_incoming}"
        )
    out = []
    for f in dest_schema:
        src = incoming.schema[f.name].dataType
        col = F.col(f"`{f.name}`")
        out.append((col if src == f.dataType else col.cast(f.dataType)).alias(f.name))
    return incoming.select(*out)


def not_null(cols: Sequence[str]):
    """True when every listed column is non-NULL."""
    return _not_null(cols)


def _not_null(cols: Sequence[str]):
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def latest_versions(df: DataFrame, key: Sequence[str], version_col: str | None = None) -> DataFrame:
    """One row per key.

    With ``version_col`` the row with the greatest version wins (NULL least);
    otherwise any row, which is exact when repeated keys are identical copies.
    Rows with a NULL key are kept as they are.  The reduction is a hash
    aggregate with partial aggregation, so a key repeated many times never
    has to sit in one task.
    """
    key = list(key)
    keyed = df.where(_not_null(key))
    unkeyed = df.where(~_not_null(key))
    if version_col is None:
        one = keyed.dropDuplicates(key)
    else:
        order = F.struct(F.col(version_col).isNotNull().alias("has"), F.col(version_col).alias("v"))
        packed = F.struct(*[F.col(f"`{c}`") for c in df.columns])
        one = keyed.groupBy(*key).agg(F.max_by(packed, order).alias("__row")).select("__row.*")
    return one.unionByName(unkeyed)


def upsert_rows(
    dest: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version_col: str | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """``REPLACE INTO dest`` semantics as a plan: destination rows whose key is
    incoming are dropped (left anti-join) and the incoming rows, one per key,
    are added.  The result has the destination's columns and order.
    ``one_per_key`` says the incoming rows are already reduced to one per key."""
    key = list(key)
    aligned = align_columns(incoming, dest.schema)
    one = aligned if one_per_key else latest_versions(aligned, key, version_col)
    kept = dest.join(one.select(*key).where(_not_null(key)), key, "left_anti").select(
        *[F.col(f"`{c}`") for c in dest.columns])
    return kept.unionByName(one)


def absent_rows(dest: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """The incoming rows, one per key, whose key ``dest`` lacks: appending them
    changes and repeats no row that is already there.  NULL keys are left out."""
    key = list(key)
    one = align_columns(incoming, dest.schema).where(_not_null(key)).dropDuplicates(key)
    return one.join(dest.select(*key), key, "left_anti").select(*[F.col(f"`{c}`") for c in dest.columns])


# Copies of one row that a single task emits at most; rows needing more are
# cut into chunks of this size and the chunks spread over tasks.
REPLICATE_CHUNK = 100_000


def replicate(counted: DataFrame, n_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row of ``counted`` repeated ``n_col`` times (``n_col`` dropped).

    Rows needing at most ``chunk`` copies are expanded where they are.  A row
    needing more (one group of copies may hold a large share of a table) is
    first cut into chunk rows, which are spread over tasks by an explicit
    repartition that adaptive execution does not coalesce, and then each
    chunk is expanded; no task emits more than ``chunk`` copies of a row.
    """
    cols = [F.col(f"`{c}`") for c in counted.columns if c != n_col]
    n = F.col(n_col)
    copy = "__copy"
    small = counted.where(n <= chunk).select(*cols, F.explode(F.array_repeat(F.lit(True), n.cast("int"))).alias(copy))
    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(chunk)).cast("bigint") - 1)).alias("__chunk")
    parts = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = counted.where(n > chunk).select(*cols, n, first).repartition(parts, "__chunk", *cols)
    width = F.least(F.lit(chunk).cast("bigint"), n - F.col("__chunk") * F.lit(chunk)).cast("int")
    large = chunks.select(*cols, F.explode(F.array_repeat(F.lit(True), width)).alias(copy))
    return small.unionByName(large).drop(copy)


def counted_pairs(wanted: DataFrame, dest: DataFrame, match_cols: Sequence[str] = ()) -> DataFrame:
    """Every distinct row of ``wanted`` and ``dest`` (NULL equal to NULL) with
    ``__wanted`` and ``__held``, how often each side has it.

    ``wanted`` may carry ``__copies`` instead of repeated rows.  Both sides
    meet in one partially aggregated ``groupBy`` over all columns.
    ``match_cols`` first narrows ``dest`` to rows that share those columns with
    ``wanted`` (for example ``order_id``), so only they are shuffled.
    """
    names = [c for c in wanted.columns if c != COPIES]
    if match_cols:
        keys = wanted.select(*match_cols).where(_not_null(match_cols)).distinct()
        dest = dest.join(keys, list(match_cols), "left_semi").unionByName(dest.where(~_not_null(match_cols)))
    copies = F.col(COPIES) if COPIES in wanted.columns else F.lit(1)
    cols = [F.col(f"`{c}`") for c in names]
    left = with_entries(wanted.select(*cols, copies.cast("bigint").alias(COPIES))).withColumnRenamed(COPIES, "__wanted")
    right = with_entries(dest.select(*cols))
    both = left.select("*", F.lit(0).cast("bigint").alias("__held")).unionByName(
        right.select("*", F.lit(0).cast("bigint").alias("__wanted"), F.lit(1).cast("bigint").alias("__held")))
    return both.groupBy(*cols).agg(F.sum("__wanted").alias("__wanted"), F.sum("__held").alias("__held"))


def multiset_minus(left: DataFrame, right: DataFrame, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """``left EXCEPT ALL right`` (NULL equal to NULL) on columns of the same names.

    Unlike a plain ``exceptAll``, a row repeated a huge number of times is
    expanded again by many tasks (``replicate``).
    """
    beyond = counted_pairs(left, right).withColumn("__n", F.col("__wanted") - F.col("__held"))
    return replicate(beyond.where(F.col("__n") > 0).drop("__wanted", "__held"), "__n", chunk)


def append_keyless(dest: DataFrame, incoming: DataFrame, match_cols: Sequence[str] = ()) -> DataFrame:
    """Rows to append to a keyless table so that reruns add nothing.

    Returns the incoming rows beyond the destination's count of the same row
    (a multiset difference, NULL equal to NULL).  ``incoming`` may carry
    ``__copies`` instead of repeated rows.
    """
    aligned = _aligned_with_copies(incoming, dest.schema)
    beyond = counted_pairs(aligned, dest, match_cols).withColumn("__n", F.col("__wanted") - F.col("__held"))
    return with_maps(replicate(beyond.where(F.col("__n") > 0).drop("__wanted", "__held"), "__n"), dest.schema)


def rows_held(wanted: DataFrame, dest: DataFrame, match_cols: Sequence[str] = ()) -> int:
    """How many of the ``wanted`` rows ``dest`` holds, copies counted: of three
    equal rows, one is held when ``dest`` stores the row once."""
    pairs = counted_pairs(_aligned_with_copies(wanted, dest.schema), dest, match_cols)
    return int(pairs.agg(F.coalesce(F.sum(F.least("__wanted", "__held")), F.lit(0))).first()[0])


def _aligned_with_copies(rows: DataFrame, schema: T.StructType) -> DataFrame:
    if COPIES not in rows.columns:
        return align_columns(rows, schema)
    return align_columns(rows, T.StructType([*schema.fields, T.StructField(COPIES, T.LongType())]))


def delete_rows(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Remove every source row equal, in all columns (NULL equal to NULL), to
    one of ``rows``: the delete for rows a key cannot identify."""
    same = null_safe_equal("s", "r", source.columns, source.schema)
    return source.alias("s").join(rows.alias("r"), same, "left_anti")


def delete_keys(source: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """``DELETE FROM source WHERE key IN (keys)``: the surviving rows."""
    key = list(key)
    return source.join(keys.select(*key).where(_not_null(key)).distinct(), key, "left_anti").select(
        *[F.col(f"`{c}`") for c in source.columns])


# Keys with more than this share of all rows are reduced before they are shuffled.
FREQUENT_SHARE = 0.005


def frequent_keys(df: DataFrame, key: Sequence[str]) -> Column:
    """A condition that holds for every row of ``df`` whose key has more than
    ``FREQUENT_SHARE`` of the rows, and for those of a few hundred others.

    Runs one pass over the key columns, in little memory and without a shuffle;
    at most ``1 / FREQUENT_SHARE`` values of each column are returned by it."""
    key = list(key)
    found = df.where(_not_null(key)).select(*key).freqItems(key, FREQUENT_SHARE).first()
    out = F.lit(True)
    for name, values in zip(key, found):
        out = out & F.col(name).isin(list(values or []))
    return out


def reduce_to_keys(
    df: DataFrame, key: Sequence[str], version_col: str | None = None, frequent: Column | None = None
) -> DataFrame:
    """One row per key, with ``__copies``, the number of rows that had the key,
    and ``__clash``, whether those rows differ.  Rows that no key identifies
    (a part is NULL, or the table has no key) are told apart by all columns.

    With ``version_col`` the greatest version wins and differing versions are
    expected, so ``__clash`` is false.  Otherwise the rows of a key must be
    identical copies; the minimum and maximum of the packed row are kept and a
    difference between them flags the key.  All of it is one partially
    aggregated ``groupBy``, so a key repeated many times never gathers in a
    single task, and no row list is ever collected.

    Partial aggregation sorts whole rows in the tasks that read or join them.
    With ``frequent`` (see ``frequent_keys``) only the rows that meet it are
    aggregated that way; all others are shuffled by key first and sorted once,
    in partitions whose size does not depend on the table's.
    """
    key, schema = list(key), df.schema
    df = with_entries(df)
    whole = _not_null(key) if key else F.lit(False)
    loose = df.where(~whole).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(COPIES))
    loose = loose.withColumn(CLASH, F.lit(False))
    if not key:
        return with_maps(loose, schema)
    packed = F.struct(*[F.col(f"`{c}`") for c in df.columns])

    def reduced(keyed: DataFrame) -> DataFrame:
        if version_col is not None:
            order = F.struct(F.col(version_col).isNotNull().alias("has"), F.col(version_col).alias("v"))
            agg = keyed.groupBy(*key).agg(
                F.max_by(packed, order).alias("__row"), F.count(F.lit(1)).alias(COPIES), F.lit(False).alias(CLASH)
            )
        else:
            agg = keyed.groupBy(*key).agg(
                F.min(packed).alias("__row"), F.max(packed).alias("__max"), F.count(F.lit(1)).alias(COPIES)
            ).withColumn(CLASH, ~F.col("__row").eqNullSafe(F.col("__max")))
        return agg.select("__row.*", COPIES, CLASH)

    if frequent is None:
        rows = reduced(df.where(whole))
    else:
        rows = reduced(df.where(whole & ~frequent).repartition(*key)).unionByName(reduced(df.where(whole & frequent)))
    return with_maps(rows.unionByName(loose), schema)
