"""Text quality by a sparse ensemble of rules.

A small random forest is grown over statistics of labelled texts.  Every path
from a root to a node becomes a rule: a conjunction of thresholds.  A logistic
regression with an L1 penalty (lasso) gives most rules no weight; the others are
compiled into one Spark column expression, so scoring needs no Python.

A null text counts as empty.  Its statistics are all zero, and it is scored by
the same rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import crc_remainder, documents, labelled_sample, let
from millrace.runtime import materialize, read_table

Rule = tuple[tuple[int, str, float], ...]  # (statistic, "<=" or ">", threshold), all of which must hold


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; each is 0 for an empty text."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    def distinct(parts: Column) -> Column:
        return let(parts, lambda p: F.size(F.array_distinct(p)) / F.size(p))

    tokens = F.split(text, r"\s+")
    return {
        "capitals": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,]"),
        "digits": share(r"\p{N}"),
        "stops": share(r"[.,]"),
        "gaps": share(r"\s+"),
        "lines": share(r"\n"),
        "distinct_words": F.when(F.length(text) > 0, distinct(tokens)).otherwise(0.0),
        "distinct_lines": F.when(F.length(text) > 0, distinct(F.split(text, "\n"))).otherwise(0.0),
        "log_chars": F.log1p(F.length(text)),
    }


def paths(tree: str) -> set[Rule]:
    """The rules of one decision tree, read from its printed form."""
    rules, path = set(), []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.add(tuple(sorted(condition for _, condition in path)))
    return rules


@dataclass
class QualityModel:
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Likelihood (0 to 1) that a text is of good quality."""
        stats = F.array(*[s.cast("double") for s in statistics(text).values()])

        def combined(values: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in zip(self.rules, self.weights):
                total = total + F.when(holds(rule, values), F.lit(weight)).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return let(stats, combined)


def holds(rule: Rule, values: Column) -> Column:
    condition = F.lit(True)
    for index, sign, threshold in rule:
        value = F.get(values, F.lit(index))
        condition = condition & (value <= threshold if sign == "<=" else value > threshold)
    return condition


def train(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = 20_000,
          trees: int = 12, depth: int = 3, penalty: float = 2e-3) -> QualityModel:
    """Grow trees and choose rules on about ``max_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, "quality", usable, max_rows)
    values = F.array(*[s.cast("double") for s in statistics(F.col("text")).values()])
    stored = materialize(sample.select(F.col("label").cast("double").alias("label"), values.alias("s")), "quality_sample")
    seen = [r.label for r in stored.select("label").distinct().collect()]
    if len(seen) < 2:  # nothing to tell apart
        return QualityModel([], [], 6.0 if seen != [0.0] else -6.0)
    names = [f"s{k}" for k in range(len(statistics(F.lit(""))))]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(
        stored.select("label", *[F.col("s")[k].alias(n) for k, n in enumerate(names)]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, subsamplingRate=0.7).fit(table)
    rules = sorted(set().union(*(paths(tree.toDebugString) for tree in forest.trees)))
    fired = stored.select("label", *[holds(r, F.col("s")).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    design = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(fired)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=40)
    fitted = lasso.fit(design.select("label", "features"))
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return QualityModel([r for r, _ in kept], [w for _, w in kept], float(fitted.intercept))


def keep_good(docs: DataFrame, model: QualityModel, least_score: float = 0.5) -> DataFrame:
    """The documents that the rules take for good, with all their columns."""
    return docs.where(model.score(F.col("text")) >= least_score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; a third of the ids is never learned from."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
