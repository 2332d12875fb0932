"""Mixing sources to target weights.

Each source gets a share of the corpus by its weight, counted in words.  Its
documents are put in a random but repeatable order, running totals of their
sizes are formed in parallel, and the source is cut where its budget is used
up.  A budget above the source's size repeats the source whole as often as it
fits before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldvault.llm.quality_rules import SPACE, words_of
from coldvault.llm.tables import read_table, staged

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Documents summed by one task at a time.
SLICE_ROWS = 10_000


def size_of(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space.  Null: 0."""
    text = F.coalesce(text, F.lit(""))
    # Pieces between white space, less the empty ones at either end.
    pieces = F.size(F.split(text, f"{SPACE}+", -1))
    return (
        pieces - F.when(text.rlike(rf"^{SPACE}"), 1).otherwise(0) - F.when(text.rlike(rf"{SPACE}\z"), 1).otherwise(0)
        - F.when(text == "", 1).otherwise(0)
        + F.when(text.rlike(rf"\A{SPACE}+\z"), 0).otherwise(0)
    ).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source with its ``source_size``.

    Weights repeat over the sources in code-point order, null last.  Targets
    share the total by weight but stop at ``max_epochs`` times the source's
    size; what that leaves over is shared again among the others.

    A source is capped when its cap per weight is below what the rest would
    get per weight, so after sorting by cap per weight the capped sources come
    first and one pass of running sums finds all targets.  The sort runs over
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("w", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_epochs))
    ratio = [F.col("cap") / F.col("w"), F.col("source").isNull(), F.col("source")]
    before = Window.orderBy(*ratio).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*ratio).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(*ratio).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(onwards)
    levels = weighed.withColumn("level", level).withColumn("capped", F.col("cap") / F.col("w") <= F.col("level"))
    # The first source that is not capped sets the level for itself and all after it.
    final = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("w"), F.col("level").alias("level")))).over(everything)["level"]
    return levels.select(
        "source", "source_size",
        F.when(F.col("capped"), F.col("cap")).otherwise(final * F.col("w")).alias("target"),
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``source``, ``size``) the mix takes.

    Returns those columns with ``source_size``, ``target``, ``copies`` (whole
    repeats) and ``part`` (words of one further, cut copy).  Only the document
    on a source's cut has a ``part``, so a source's words meet its target to
    the word.  The order is a hash of id and size, so reruns agree; equal rows
    are interchangeable.  Null ids and sources are values like any other.
    """
    rows = docs.select("doc_id", "source", "size", F.xxhash64(F.lit(seed), "doc_id", "size").alias("key"))
    sizes = staged(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")), "mix-sources")
    targets = source_targets(sizes.drop("n"), weights, max_epochs)
    # Each source is cut into slices of its key range, as many as keep a slice
    # near SLICE_ROWS, so that a source of any size is summed by many tasks.
    plan = staged(
        targets.alias("t").join(sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select("t.source", "t.source_size", "t.target", F.ceil(F.col("s.n") / SLICE_ROWS).alias("slices")),
        "mix-targets",
    ).withColumnRenamed("source", "_source")
    position = F.col("key") / F.lit(2.0**64) + 0.5
    sliced = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "slice", F.least(F.floor(position * F.col("slices")), F.col("slices") - 1))
    starts = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).select(
        F.col("source").alias("_source"), F.col("slice").alias("_slice"),
        (F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")).alias("before_slice"),
    )
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumn("upto", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    before = F.col("before_slice") + F.col("upto") - F.col("size")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-12)
    rest = F.floor(F.col("target") + 0.5).cast("long") - epochs * F.col("source_size")
    left = F.greatest(F.lit(0), F.least(rest - before, F.col("size")))
    whole = (left == F.col("size")) & (F.col("size") > 0)
    return summed.select(
        "doc_id", "source", "size", "source_size", "target",
        (epochs + whole.cast("long")).cast("long").alias("copies"),
        F.when(whole, 0).otherwise(left).cast("long").alias("part"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", size_of(F.col("text")).alias("size"))
    mixed = mix(staged(docs, "mix-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies") + F.col("part")).alias("taken"), "source")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: rows of ``docs`` (``text``, ``source``, ``doc_id`` and any others) as often as it takes them.

    The document on a source's cut is shortened to the words that fit.
    ``n_chars``, if there, follows the text.
    """
    keyed = docs.withColumn("_mix_row", F.xxhash64("doc_id", "source", "text"))
    sizes = staged(keyed.select(F.col("_mix_row").alias("doc_id"), "source", size_of(F.col("text")).alias("size")), "mix-sizes")
    # Equal rows are merged before the join, and their copies added up.
    taken = mix(sizes, weights, max_epochs).groupBy(F.col("doc_id").alias("_mix_row")).agg(
        F.sum("copies").cast("int").alias("_mix_copies"), F.max("part").cast("int").alias("_mix_part")
    ).where("_mix_copies > 0 or _mix_part > 0")
    shortened = F.array_join(F.slice(words_of(F.col("text")), 1, F.greatest("_mix_part", F.lit(1))), " ")
    texts = F.concat(
        F.array_repeat("text", F.col("_mix_copies")), F.when(F.col("_mix_part") > 0, F.array(shortened)).otherwise(F.array().cast("array<string>")))
    out = keyed.dropDuplicates(["_mix_row"]).join(taken, "_mix_row").withColumn("_mix_texts", texts).withColumn(
        "text", F.explode("_mix_texts"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
