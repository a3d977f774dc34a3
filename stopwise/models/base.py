"""Base classes and helpers shared by all learners for fitting, loading and cross-validation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.functions.sql import quoted
from stopwise.operators.classes import MAX_CLASSES, ClassIndex
from stopwise.operators.recipes import Recipe
from stopwise.operators.sampling import SEED
from stopwise.sources import workspace

Hyperparams = dict[str, float]
Scores = dict[str, float]
# Evaluates a batch of trials, so that they can share work, and returns per-fold scores for each.
Validator = Callable[[Sequence[Hyperparams]], list[list[Scores]]]
# Returns the ID and hyperparameters of the next trial, or None if no trial is ready to start.
NextTrial = Callable[[], tuple[int, Hyperparams] | None]

_MIN_ROWS_PER_TASK = 10_000
_ROWS_PER_SPLIT = 1_000_000


@dataclass(frozen=True)
class RollingValidator:
    """A validator that starts a new trial as soon as a running one finishes.

    ``roll`` requests another trial whenever it has capacity. For each finished trial, it yields the
    trial ID and either the scores or the exception caused by the trial's hyperparameters.
    """

    roll: Callable[[NextTrial], Iterator[tuple[int, list[Scores] | Exception]]]

    def __call__(self, trials: Sequence[Hyperparams]) -> list[list[Scores]]:
        pending, scores = enumerate(trials), {}
        for trial_id, result in self.roll(lambda: next(pending, None)):
            if isinstance(result, Exception):
                raise result
            scores[trial_id] = result
        return [scores[trial_id] for trial_id in range(len(trials))]


@dataclass(frozen=True)
class Model(ABC):
    """A fitted classifier together with its preprocessing."""

    recipe: Recipe
    classes: ClassIndex

    @abstractmethod
    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` expressions and ``predicted``, followed by any model-specific columns."""

    def save(self, spark: SparkSession, folder: str) -> None:
        self.recipe.save(spark, folder)
        workspace.write_json(spark, f"{folder}/classes.json", asdict(self.classes))
        self._save_parameters(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        classes = ClassIndex(**workspace.read_json(spark, f"{folder}/classes.json"))
        return cls(
            Recipe.load(spark, folder), classes, *cls._load_parameters(spark, folder)
        )

    @abstractmethod
    def _save_parameters(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    @abstractmethod
    def _load_parameters(cls, spark: SparkSession, folder: str) -> tuple: ...


@dataclass(frozen=True)
class Fold:
    """A train/validation split of ``rows`` that holds out the rows whose ``fold`` equals ``number``."""

    number: int
    rows: DataFrame
    classes: ClassIndex

    @property
    def held_out_sql(self) -> str:
        return f"fold = {self.number}"

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(f"fold <> {self.number}")

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(self.held_out_sql)


@dataclass(frozen=True)
class Learner(ABC):
    """An estimator that predicts ``target`` from ``features``. Rows need a label and a unique ``key``.

    Trials with the same values for ``shared_settings`` are validated together to share computation.

    A model stores parameters for every class and one-hot indicator. If their counts exceed
    ``max_classes`` or ``max_indicators``, fitting raises an error instead of running out of memory.
    """

    target: str
    key: str
    features: Sequence[str]
    seed: int = SEED
    max_classes: int = MAX_CLASSES
    max_indicators: int = 50_000
    shared_settings = None

    @property
    @abstractmethod
    def model_type(self) -> type[Model]: ...

    @abstractmethod
    def fit(self, train_df: DataFrame, hyperparams: Hyperparams) -> Model: ...

    @abstractmethod
    def validator(self, folded_df: DataFrame) -> AbstractContextManager[Validator]:
        """Prepare rows with a ``fold`` column for reuse across trials, fitting one recipe per fold."""

    @property
    def draw_sql(self) -> str:
        """SQL expression for a pseudorandom 64-bit value per row, hashed from the seed and key."""
        return f"xxhash64({self.seed}, {quoted(self.key)})"

    def checked(self, recipe: Recipe) -> Recipe:
        if recipe.one_hot.width > self.max_indicators:
            raise ValueError(
                f"{recipe.one_hot.width} indicators are more than max_indicators allows; "
                "raise it, or pool or target-encode levels"
            )
        return recipe

    def classes(self, train_df: DataFrame) -> ClassIndex:
        classes = ClassIndex.fit(train_df, self.target, self.max_classes)
        if not classes.labels:
            raise ValueError(f"no row has a value in {self.target} to learn from")
        return classes

    def whole(self, train_df: DataFrame) -> Fold:
        """Return a fold, numbered 0, that trains on all rows and has an empty validation set."""
        return Fold(0, train_df.withColumn("fold", F.lit(1)), self.classes(train_df))

    def folds(self, folded_df: DataFrame) -> list[Fold]:
        """Return the non-empty folds. All use the same class indices, even if one lacks a class."""
        classes = self.classes(folded_df)
        counts = folded_df.groupBy("fold", F.expr(classes.number_sql)).count().collect()
        sizes = {fold: list(classes.sizes) for fold, _, _ in counts}
        for fold, label, n_held_out in counts:
            sizes[fold][label] -= n_held_out
        if len(sizes) < 2:
            raise ValueError("cross-validation needs rows in at least two folds")
        return [
            Fold(fold, folded_df, replace(classes, sizes=sizes[fold]))
            for fold in sorted(sizes)
        ]


def spread(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition a table that is too small to be read in parallel into at least two partitions."""
    n_cores = max(2, df.sparkSession.sparkContext.defaultParallelism)
    if n_rows > n_cores * _ROWS_PER_SPLIT:
        return df
    return df.repartition(min(n_cores, n_rows // _MIN_ROWS_PER_TASK + 2), quoted(key))


def confusion_matrix(
    y_true: np.ndarray, y_pred: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return counts with one row per true class and one column per predicted class."""
    counts = np.bincount(y_true * n_classes + y_pred, minlength=n_classes**2)
    return counts.reshape(n_classes, n_classes)


def fold_scores(counts: np.ndarray, true_classes_only: bool = False) -> Scores:
    """Compute tuning metrics from one fold's confusion matrix. Undefined per-class metrics count as 0."""
    tp = np.diag(counts)
    support = counts.sum(axis=1)
    n_predicted = counts.sum(axis=0)
    recall = tp / np.maximum(support, 1)
    f1 = 2 * tp / np.maximum(support + n_predicted, 1)
    scored_classes = support > 0 if true_classes_only else slice(None)
    scores = {
        "accuracy": tp.sum() / support.sum(),
        "macro_precision": (tp / np.maximum(n_predicted, 1))[scored_classes].mean(),
        "macro_recall": recall[scored_classes].mean(),
        "macro_f1": f1[scored_classes].mean(),
        "weighted_f1": f1 @ support / support.sum(),
        "classes_predicted": np.count_nonzero(n_predicted),
        "recall_min_pct": 100 * recall.min(),
        "recall_max_pct": 100 * recall.max(),
        "majority_pct": 100 * n_predicted.max() / support.sum(),
    }
    return {name: float(score) for name, score in scores.items()}
