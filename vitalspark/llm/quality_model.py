"""A quality classifier that reads as a list of rules.

Small trees are grown over statistics of labelled texts.  Every path from a
root becomes a rule, a conjunction of thresholds.  A logistic regression with
a lasso penalty keeps few of them, and the kept rules and their weights
become one Spark column, so that scoring a corpus runs no Python.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import BLANKS, let, materialize, words
from vitalspark.llm.trees import Condition, holds, tree_paths

#: Labelled rows to learn from, at most: those whose ids have the smallest hashes.
MAX_TRAINING_ROWS = 20_000

STATISTICS = ("n_words", "mean_word_length", "distinct_word_share", "symbol_share", "upper_share", "mark_share", "stop_share",
              "line_length", "distinct_line_share")


def text_statistics(text: Column) -> Column:
    """Array of the ``STATISTICS`` of a whole text (doubles). Null counts as empty; shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

    def without(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def of_words(w: Column) -> Column:
        n = F.size(w)
        lines = F.split(text, "\n")
        chars = F.length(text) - without(BLANKS)
        return F.array(*[x.cast("double") for x in (
            n, share(chars, n), share(F.size(F.array_distinct(w)), n), share(without("#*$%&|<>{}[]\\^~=+_@"), chars),
            share(F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")), chars), share(without("!?"), n),
            share(F.regexp_count(text, F.lit(r"(?i)\b(?:the|of|and|to|in|is|der|die|und|das|de|la|le|et|que|el|en|los)\b")), n),
            share(F.length(text), F.size(lines)), share(F.size(F.array_distinct(lines)), F.size(lines)))])

    return let(words(text), of_words)


class QualityModel:
    """Weighted rules over ``text_statistics``; ``score`` is the likelihood of label 1."""

    def __init__(self, rules: list[tuple[tuple[Condition, ...], float]], intercept: float):
        self.rules, self.intercept = rules, intercept

    def score(self, text: Column) -> Column:
        """Likelihood (0 to 1) that a reviewer would give the text label 1; defined for null and empty texts too."""

        def weigh(statistics: Column) -> Column:
            values = [statistics[i] for i in range(len(STATISTICS))]
            total = F.lit(self.intercept)
            for conditions, weight in self.rules:
                total += F.when(holds(conditions, values), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return let(text_statistics(text), weigh)

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        said = lambda c: " and ".join(f"{STATISTICS[f]} {sign} {t:.4g}" for f, sign, t in c)
        return [f"{w:+.3f} if {said(c)}" for c, w in sorted(self.rules, key=lambda r: -abs(r[1]))]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id", text: str = "text",
                n_trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 3) -> QualityModel:
    """Learn from the texts whose ids ``labels`` marks 0 or 1.

    Rows without a label or document are ignored.  At most
    ``MAX_TRAINING_ROWS`` labelled rows are used.  With one class alone, or no
    labelled row, the model is a constant: 1, 0, or 0.5.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("of"), F.col(label).cast("double").alias("label")).orderBy(
        F.xxhash64("of"), "of").limit(MAX_TRAINING_ROWS)
    # The chosen labels are bounded, so they go to the texts and not the texts to them.
    texts = docs.select(F.col(id).alias("of"), F.col(text).alias("text"))
    rows = materialize(texts.join(F.broadcast(chosen), "of").select(
        "of", "label", text_statistics(F.col("text")).alias("statistics")).repartition(1).sortWithinPartitions("of"), "quality-model")
    classes = [r.label for r in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        return QualityModel([], {0.0: -50.0, 1.0: 50.0}[classes[0]] if classes else 0.0)
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(
        rows.select("label", array_to_vector("statistics").alias("features")))
    rules = sorted({path[:n] for _, leaves in tree_paths(forest) for path, _ in leaves for n in range(1, len(path) + 1)})
    if not rules:
        return QualityModel([], 0.0)
    values = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    ruled = materialize(rows.select("label", F.array(*[holds(r, values).cast("double") for r in rules]).alias("rules")), "quality-model")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        ruled.select("label", array_to_vector("rules").alias("features")))
    return QualityModel([(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w], float(lasso.intercept))
