"""Quality rules whose cutoffs adapt to each language and source.

Every document gets a few text statistics.  Mergeable quantile sketches of
them, one per language and source, give the range that is usual there, and a
document far outside the usual range of its own group fails.  The fewer
documents a group has, the more its cutoffs lean on those of its whole
language, so a cutoff never rests on a handful of texts.  Two rules are the
same everywhere: texts of a few words and texts that mostly repeat themselves
fail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.tables import read_table, staged

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

# Measured per document and compared with its group: the slack that is always
# allowed above the usual range, so that uniform groups do not fail small
# differences.  All of these are above zero in ordinary text, so that their
# usual range says something about the group.
SLACK = {
    "mark_rate": 0.2,      # punctuation marks and symbols per word
    "repetition": 0.05,    # how far the number of distinct words falls behind that of all, on a log scale
    "upper_rate": 0.05,    # upper-case letters per character of a word
    "word_length": 1.0,    # characters per word
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also when ``use`` refers to it inside a loop over elements."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space.  Null: none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""

    def covered(grams: Column) -> Column:
        # Sorting (window, position) pairs puts equal windows side by side.
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, i: (e["g"] == F.get(s, i - 1)["g"]) | (e["g"] == F.get(s, i + 1)["g"])),
            lambda e: e["i"],
        )))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n,
        ))

    def count(w: Column) -> Column:
        grams = F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]),
        )
        return F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(let(
            grams,
            lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long")).otherwise(covered(g)),
        ))

    return let(words, count)


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the text statistics of every row of ``docs``.

    Null texts count as empty.  Repeated rows are measured like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source",
        let(words_of(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
            repeated_words(w).alias("n_repeat_words"),
        )).alias("w"),
        (F.size(F.split("text", r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split("text", r"[\p{P}\p{S}]", -1)) - 1).cast("long").alias("n_marks"),
        (F.size(F.split("text", r"\p{Lu}", -1)) - 1).cast("long").alias("n_upper"),
        let(
            F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            lambda lines: F.struct(
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("l"),
    )
    return measured.select("doc_id", "lang", "source", "w.*", "n_symbols", "n_marks", "n_upper", "l.*")


def _rates() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "mark_rate": F.col("n_marks") / words,
        "repetition": F.when(F.col("n_words") > 1, 1 - F.ln("n_distinct") / F.ln("n_words")).otherwise(0.0),
        "upper_rate": F.col("n_upper") / chars,
        "word_length": F.col("word_chars") / words,
    }


def thresholds(measured: DataFrame, few: float = 20.0, reach: float = 9.0) -> DataFrame:
    """Upper cutoffs per ``lang`` and ``source``: the median plus ``reach`` times its distance from the first quartile, and slack.

    Junk lies above the usual range, so half of a group would have to be junk
    before either quantile was a junk value and the cutoffs gave way.  A group's
    own cutoff and that of its language are averaged; the own one weighs
    ``1 - exp(-n / few)`` for ``n`` documents, which is nearly all from a hundred on.
    """
    def sketch(merge: bool) -> list[Column]:
        if merge:
            return [F.expr(f"kll_merge_agg_double({r})").alias(r) for r in SLACK]
        return [F.expr(f"kll_sketch_agg_double({r})").alias(r) for r in SLACK]

    groups = measured.select("lang", "source", *[c.cast("double").alias(n) for n, c in _rates().items()]).groupBy(
        "lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketch(merge=False))
    groups = staged(groups, "quality-sketches")
    languages = groups.groupBy("lang").agg(*sketch(merge=True)).select(
        F.col("lang").alias("_lang"), *[F.col(r).alias(f"_{r}") for r in SLACK])

    def usual(sketch: str) -> Column:
        low, middle = (F.call_function("kll_sketch_get_quantile_double", F.col(sketch), F.lit(q)) for q in (0.25, 0.5))
        return middle + reach * (middle - low)

    def cutoff(rate: str) -> Column:
        others = F.exp(-F.col("n") / few)
        return ((1 - others) * usual(rate) + others * usual(f"_{rate}") + SLACK[rate]).alias(f"max_{rate}")

    return groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[cutoff(r) for r in SLACK])


def apply_rules(docs: DataFrame) -> DataFrame:
    """The statistics and verdict of every row of ``docs``.

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated windows.  ``kept`` is true for the others where every
    rate is within the cutoffs of the row's language and source; null
    languages and sources are groups of their own.
    """
    measured = staged(statistics(docs), "quality-statistics")
    limits = thresholds(measured)
    rates = _rates()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for rate, value in rates.items():
        usual = usual & (value <= F.col(f"max_{rate}"))
    return measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left",
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return apply_rules(read_table(spark, folder, "documents"))
