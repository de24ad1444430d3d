"""A quality classifier based on a sparse ensemble of weighted rules over text statistics.

Follows Friedman and Popescu, "Predictive learning via rule ensembles" (RuleFit): every decision path in a small
random forest is a candidate rule, and lasso regularisation selects the most predictive ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.functions.columns import evaluate_once
from commitlake.llm.text_statistics import STATISTICS, text_statistics
from commitlake.llm.training import MAX_LABELS, LabelledSample
from commitlake.ml.trees import Tree, read_trees
from commitlake.scratch import materialize
from commitlake.sources.files import Folder


class Rule(NamedTuple):
    """An SQL ``condition`` on the statistics, and the ``weight`` that it adds to the log odds of good quality."""

    condition: str
    weight: float


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the ``intercept`` plus the weights of the matching ``rules``."""

    intercept: float
    rules: list[Rule]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_labels: int = MAX_LABELS,
        num_trees: int = 24,
        max_depth: int = 3,
        reg_param: float = 2e-4,
        seed: int = 42,
    ) -> Self:
        """Train on the texts of at most ``max_labels`` rows of ``labels``; see ``LabelledSample.draw``.

        A rule has up to ``max_depth`` conditions, and a higher ``reg_param`` (the L1 penalty) keeps fewer rules. If
        either class is missing, the model has no rules and scores every text with the smoothed base rate of label 1.
        """
        sample = LabelledSample.draw(documents, labels, label_col, max_labels, seed)
        baseline = cls(math.log(sample.base_rate / (1 - sample.base_rate)), [])
        if not sample.has_both_classes:
            return baseline
        train_df = sample.vectors(text_statistics(F.col("text")))
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=256, seed=seed
        ).fit(train_df)
        conditions = sorted(
            {
                path
                for tree in read_trees(train_df.sparkSession, forest)
                for path in tree_paths(tree)
            }
        )
        if not conditions:
            return baseline

        flags = F.expr(
            "array("
            + ", ".join(f"tinyint({condition})" for condition in conditions)
            + ") AS holds"
        )
        # Most texts match the same few sets of rules, so group them into weighted rows to speed up each iteration.
        weighted_df = materialize(
            _with_statistics(train_df)
            .groupBy(flags, "label")
            .count()
            .orderBy("holds", "label")
        )
        # Disable standardisation so that rules matching few texts need a larger effect to be selected.
        lasso = LogisticRegression(
            regParam=reg_param,
            elasticNetParam=1.0,
            standardization=False,
            weightCol="count",
            maxIter=80,
        ).fit(weighted_df.withColumn("features", array_to_vector("holds")))
        rules = map(Rule, conditions, lasso.coefficients.toArray().tolist())
        return cls(
            lasso.intercept,
            sorted(
                (rule for rule in rules if rule.weight),
                key=lambda rule: -abs(rule.weight),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        saved = Folder(spark, path).read_json("rules.json")
        return cls(saved["intercept"], [Rule(*rule) for rule in saved["rules"].items()])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as readable JSON. The folder must not already contain ``rules.json``."""
        Folder(spark, path).create_json(
            "rules.json", {"intercept": self.intercept, "rules": dict(self.rules)}
        )

    def probability(self) -> Column:
        """Compile the rules into a single probability expression over the ``STATISTICS`` columns."""
        terms = [
            f"{self.intercept!r}d",
            *(f"if({condition}, {weight!r}d, 0d)" for condition, weight in self.rules),
        ]
        return F.expr(f"1 / (1 + exp(-{_balanced_sum(terms)}))")

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, quality ``score`` from 0 to 1, and underlying text statistics.

        Null and empty texts have statistics of 0 and get the same score. Long texts are not truncated. A score
        depends only on the row's text, so duplicates score identically. Null ids are preserved, and empty input
        returns no rows. Other columns are ignored, regardless of name. No shuffle is required.
        """
        stats_df = _with_statistics(
            documents.select(
                "doc_id", evaluate_once(text_statistics(F.col("text"))).alias("values")
            )
        )
        return stats_df.select("doc_id", self.probability().alias("score"), *STATISTICS)


def tree_paths(
    tree: Tree, node: int = 0, bounds: dict[tuple[str, str], float] | None = None
) -> Iterator[str]:
    """Yield the SQL condition for each descendant of ``node``. A later bound on a statistic replaces an earlier one."""
    if tree.left[node] < 0:
        return
    for child, comparison in ((tree.left[node], "<="), (tree.right[node], ">")):
        child_bounds = {
            **(bounds or {}),
            (STATISTICS[tree.feature[node]], comparison): float(tree.threshold[node]),
        }
        yield " AND ".join(
            f"{name} {op} {bound!r}d"
            for (name, op), bound in sorted(child_bounds.items())
        )
        yield from tree_paths(tree, child, child_bounds)


def _with_statistics(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"values[{index}] AS {name}" for index, name in enumerate(STATISTICS))
    )


def _balanced_sum(terms: list[str]) -> str:
    """Build an SQL sum with logarithmic depth, because the planner traverses expressions recursively."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else f"({terms[0]})"
    )
