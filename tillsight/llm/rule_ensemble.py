"""A document quality score from a sparse ensemble of rules.

Shallow trees over text statistics propose conjunctive rules ("many symbols
and few distinct words"); a lasso logistic regression keeps the few that carry
weight, and the result is one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.line_rules import clean_lines
from tillsight.session import materialize

# Labelled rows used for fitting, at most; the rest of a larger set adds
# nothing to a few dozen rules.
MAX_TRAINING_ROWS = 200_000
TREES, DEPTH, LASSO = 20, 3, 0.002
FOLDS = 5

# A condition: statistic, whether it must be above the limit, and the limit.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule holds when all of its conditions do."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        """Probability of label 1 from the statistics of a row."""
        total = reduce(add, (F.when(holds(rule), weight).otherwise(0.0)
                             for weight, rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, (F.col(name) > limit if above else F.col(name) <= limit
                         for name, above, limit in rule))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and statistics of every whole text; shares are of its word characters."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")

    cleaned = clean_lines(documents.select("doc_id", "text"))
    capitals = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), "[^A-Z]+", ""))
    return cleaned.withColumn("capitals", capitals).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("n_words").cast("double").alias("words"),
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbols"),
        share("n_repeat_words", "n_words").alias("repeated"),
        share("n_dup_lines", "n_words").alias("repeated_lines"),
        share("lost_chars", "word_chars").alias("failed_lines"),
        share("capitals", "word_chars").alias("capitals"))


STATISTICS = ("words", "word_length", "symbols", "repeated", "repeated_lines", "failed_lines",
              "capitals")


def tree_paths(description: str, names: tuple[str, ...]) -> set[tuple[Condition, ...]]:
    """All paths from a root to an inner node or leaf in a forest's printed form."""
    paths, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if re.match(r" *Tree ", line):
            path = []
        elif found:
            indent = len(found[1])
            path = [step for step in path if step[0] < indent]
            path.append((indent, (names[int(found[2])], found[3] == ">", float(found[4]))))
            paths.add(tuple(sorted({condition for _, condition in path})))
    return paths


def fit_rule_ensemble(training: DataFrame, names: tuple[str, ...] = STATISTICS) -> RuleEnsemble:
    """Fit on rows with the columns ``names`` and a 0/1 ``label``.

    Without rows of both labels the score is the share of label 1, or 0.5 when
    there are no rows at all.
    """
    counts = {row.label: row["count"] for row in training.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({0: -6.0, 1: 6.0}.get(next(iter(counts), None), 0.0), ())
    rows = VectorAssembler(inputCols=list(names), outputCol="features").transform(training)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1,
                                    featureSubsetStrategy="sqrt").fit(rows)
    rules = sorted(tree_paths(forest.toDebugString, names))
    columns = [f"rule{i}" for i in range(len(rules))]
    held = training.select("label", *(holds(rule).cast("double").alias(column)
                                      for rule, column in zip(rules, columns)))
    held = VectorAssembler(inputCols=columns, outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60,
                               standardization=False).fit(held.select("label", "features"))
    return RuleEnsemble(lasso.intercept, tuple(
        (float(weight), rule) for weight, rule in zip(lasso.coefficients, rules) if weight))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the probability that ``labels.quality`` is 1 and ``predicted``
    is 1 from 0.3 on.  Labels of documents for which ``crc32(doc_id)`` is
    divisible by five are held out of the fit, to measure it on.

    Null and empty texts are scored like any other, by statistics of zero.
    Rows without a ``doc_id`` are scored and not held out.  Null labels are
    ignored, repeated ones count as often as they come, and every input row
    gives one output row.  Other columns are ignored.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    rows = materialize(text_statistics(documents), "statistics")
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int")
        .alias("label")).where(fold != 0)
    share = MAX_TRAINING_ROWS / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    training = materialize(rows.join(known, "doc_id"), "training")
    model = fit_rule_ensemble(training)
    return rows.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
        model.score().alias("score")).withColumn(
            "predicted", (F.col("score") >= 0.3).cast("int"))
