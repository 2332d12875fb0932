"""Text quality from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, and every path in them becomes
a rule: a conjunction of limits on statistics such as symbols per word.  A
logistic regression with an L1 penalty gives most rules no weight.  The few
that remain are compiled into one column expression, so scoring the corpus is
a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.quality_rules import let, words_of
from coldvault.llm.tables import in_fold, labelled_sample, read_table, staged

FOLDS, HELD_OUT, THRESHOLD = 4, 2, 0.7
MAX_TRAINING_ROWS = 20_000

STATISTICS = (
    "log_words", "word_length", "symbol_rate", "upper_rate", "digit_rate", "mark_rate", "stop_rate",
    "distinct_words", "distinct_windows", "distinct_lines", "words_per_line",
)


def _count(text: str, pattern: str) -> Column:
    return F.size(F.split(text, pattern, -1)) - 1


def statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The statistics of ``text``, next to the columns ``keep``.  Rates of empty texts are 0, shares of distinct parts 1."""
    counted = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text")).select(
        *keep,
        let(words_of(F.col("text")), lambda w: F.struct(
            F.size(w).alias("words"),
            F.char_length(F.array_join(w, "")).alias("chars"),
            F.size(F.array_distinct(w)).alias("distinct"),
            F.when(F.size(w) < 3, 1.0).otherwise(
                F.size(F.array_distinct(F.transform(
                    F.sequence(F.lit(0), F.size(w) - 3),
                    lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
                ))) / (F.size(w) - 2)
            ).alias("windows"),
        )).alias("w"),
        let(F.filter(F.split("text", "\n"), lambda line: line != ""), lambda lines: F.struct(
            F.size(lines).alias("lines"), F.size(F.array_distinct(lines)).alias("distinct"))).alias("l"),
        _count("text", r"[#*$%&|<>=_{}\\^~]").alias("symbols"),
        _count("text", r"\p{Lu}").alias("upper"),
        _count("text", r"[0-9]").alias("digits"),
        _count("text", r"[!?]").alias("marks"),
        _count("text", r"[.](?:\s|\z)").alias("stops"),
    )
    words, chars, lines = (F.greatest(c, F.lit(1)) for c in ("w.words", "w.chars", "l.lines"))
    return counted.select(
        *keep,
        F.log1p("w.words").alias("log_words"),
        (F.col("w.chars") / words).alias("word_length"),
        (F.col("symbols") / words).alias("symbol_rate"),
        (F.col("upper") / chars).alias("upper_rate"),
        (F.col("digits") / chars).alias("digit_rate"),
        (F.col("marks") / words).alias("mark_rate"),
        (F.col("stops") / words).alias("stop_rate"),
        # Longer texts repeat more words, so the share is taken against the root.
        F.when(F.col("w.words") == 0, 1.0).otherwise(F.col("w.distinct") / F.sqrt(words)).alias("distinct_words"),
        F.col("w.windows").cast("double").alias("distinct_windows"),
        F.when(F.col("l.lines") == 0, 1.0).otherwise(F.col("l.distinct") / lines).alias("distinct_lines"),
        (F.col("w.words") / lines).alias("words_per_line"),
    )


@dataclass(frozen=True)
class Rule:
    """Limits on statistics, each ``low < value <= high``; ``None`` leaves a side open."""

    limits: tuple[tuple[str, float | None, float | None], ...]

    def holds(self) -> Column:
        checks = []
        for name, low, high in self.limits:
            if low is not None:
                checks.append(F.col(name) > low)
            if high is not None:
                checks.append(F.col(name) <= high)
        return reduce(Column.__and__, checks)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; their summed weights and the intercept are log odds of good quality."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.holds(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, limits: dict[str, tuple[float | None, float | None]]) -> set[Rule]:
    """A rule for every node below ``node``, from the limits on the way to it."""
    found = {Rule(tuple((n, *b) for n, b in sorted(limits.items())))} if limits else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, cut = STATISTICS[node.split().featureIndex()], node.split().threshold()
        low, high = limits.get(name, (None, None))
        found |= _paths(node.leftChild(), {**limits, name: (low, cut)})
        found |= _paths(node.rightChild(), {**limits, name: (cut, high)})
    return found


def fit(sample: DataFrame, trees: int = 24, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """An ensemble fitted to ``sample`` (``text``, ``label`` 0 or 1; a bounded number of rows).

    With one label only, or none, every text gets that label's share, smoothed.
    """
    measured = staged(statistics(sample, "label"), "quality-sample")
    counts = {row["label"]: row["count"] for row in measured.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return RuleEnsemble(log(share / (1 - share)), {})
    vectors = measured.select("*", array_to_vector(F.array(*STATISTICS)).alias("features")).withColumn(
        "label", F.col("label").cast("double"))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=3, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=7,
    ).fit(vectors)
    rules = sorted(set().union(*(_paths(t._call_java("rootNode"), {}) for t in forest.trees)), key=repr)
    # Rules as 0/1 values; staged so that the solver's passes don't evaluate them again.
    held = staged(
        vectors.select("label", F.array(*(r.holds().cast("double") for r in rules)).alias("held")), "quality-rules"
    ).select("label", array_to_vector("held").alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    held.unpersist()
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6}
    return RuleEnsemble(float(lasso.intercept), weights)


def score(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the statistics of every row of ``docs``; null texts count as empty."""
    return statistics(docs, "doc_id").select("doc_id", ensemble.score().alias("score"), *STATISTICS)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``; one fold in four isn't learned from."""
    docs = read_table(spark, folder, "documents")
    ensemble = fit(labelled_sample(
        docs, read_table(spark, folder, "labels"), "quality", FOLDS, HELD_OUT, MAX_TRAINING_ROWS))
    return score(docs, ensemble).select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
