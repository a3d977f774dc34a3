"""Classifiers that are linear in their design matrix: elastic net and an approximate kernel SVM."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.models import newton
from stopwise.models.base import (
    Fold,
    Learner,
    Model,
    Hyperparams,
    Validator,
    confusion_matrix,
    fold_scores,
    spread,
)
from stopwise.models.blocks import (
    Block,
    Blocks,
    as_block,
    score_rows,
    coalesce_blocks,
    select_rows,
)
from stopwise.models.views import SharedRows, EncodedView
from stopwise.operators.recipes import Recipe, elastic_net_recipe, fit_svm_recipe
from stopwise.operators.sampling import compute_draw_threshold
from stopwise.session import run_concurrently
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

# Maximum number of unstandardised one-hot indicators stored as dense columns. The rest stay sparse.
DENSE_INDICATORS = 256
INTERCEPT = "(intercept)"


@dataclass(frozen=True, eq=False)
class DesignMatrixBuilder:
    """Builds a dense design matrix with a leading intercept column from encoded rows.

    Each indicator in ``indicator_means`` gets a dense column; another ``n_sparse`` are stored as
    indices. If ``landmarks`` is set, the features are the RBF kernel values against each landmark,
    projected so that inner products approximate the kernel (Nystroem method; Williams and Seeger 2001).
    """

    indicator_means: np.ndarray
    indicator_sds: np.ndarray
    n_sparse: int = 0
    gamma: float = 0.0
    landmarks: np.ndarray | None = None
    rotation: np.ndarray | None = None

    @classmethod
    def of(cls, recipe: Recipe) -> DesignMatrixBuilder:
        width = recipe.one_hot.width
        moments = recipe.indicator_moments or [(0.0, 1.0)] * min(
            width, DENSE_INDICATORS
        )
        return cls(*np.reshape(moments, (-1, 2)).T, width - len(moments))

    def with_kernel(self, gamma: float, sample: Block) -> DesignMatrixBuilder:
        builder = replace(self, gamma=gamma, landmarks=self._dense(sample))
        eigenvalues, eigenvectors = np.linalg.eigh(
            builder._similarity(builder.landmarks)
        )
        rank_mask = eigenvalues > 1e-8 * eigenvalues[-1]
        return replace(
            builder,
            rotation=eigenvectors[:, rank_mask] / np.sqrt(eigenvalues[rank_mask]),
        )

    def _dense(self, block: Block, n_ones: int = 0) -> np.ndarray:
        """Return ``n_ones`` columns of ones, followed by the numeric features and dense indicators.

        The matrix is rebuilt on every pass, so it is filled in place.
        """
        numeric = block["numbers"]
        positions = block["positions"]
        off_values, on_values = (
            (value - self.indicator_means) / self.indicator_sds for value in (0.0, 1.0)
        )
        offset = n_ones + numeric.shape[1]
        x = np.empty((len(positions), offset + len(off_values)))
        x[:] = np.append(np.ones(offset), off_values)
        x[:, n_ones:offset] = numeric
        # Skip position -1 (no indicator set) and sparse indicators, which have no dense column.
        cells = np.flatnonzero((positions >= 0) & (positions < len(on_values)))
        active = positions.take(cells)
        x.ravel()[
            cells // max(positions.shape[1], 1) * x.shape[1] + offset + active
        ] = on_values.take(active)
        return x

    def _similarity(self, x: np.ndarray) -> np.ndarray:
        distances = (x * x).sum(axis=1)[:, None] + (
            self.landmarks * self.landmarks
        ).sum(axis=1)
        distances -= 2 * x @ self.landmarks.T
        np.maximum(distances, 0, out=distances)
        distances *= -self.gamma
        return np.exp(distances, out=distances)

    def _unrotated(self, block: Block) -> np.ndarray:
        """Return the intercept column and the kernel values, without applying ``rotation``.

        A single matrix product computes all exponents, including 0 for the intercept column.
        """
        x = self._dense(block, n_ones=2)
        landmarks = self.landmarks
        x[:, 1] = np.einsum("ij,ij->i", x[:, 2:], x[:, 2:])
        terms = np.vstack(
            [
                (landmarks * landmarks).sum(axis=1),
                np.ones(len(landmarks)),
                -2 * landmarks.T,
            ]
        )
        exponents = x @ np.pad(-self.gamma * terms, [(0, 0), (1, 0)])
        return np.exp(np.minimum(exponents, 0, out=exponents), out=exponents)

    def __call__(self, block: Block) -> np.ndarray:
        if self.landmarks is None:
            return self._dense(block, n_ones=1)
        x = self._similarity(self._dense(block)) @ self.rotation
        return np.hstack([np.ones((len(x), 1)), x])

    def expand(self, block: Block) -> Block:
        """Return the ``dense`` and ``sparse`` features in the format ``newton`` expects."""
        features = self.compact(block)
        return features if "dense" in features else newton.with_dense_matrix(features)

    def compact(self, block: Block) -> Block:
        """Like ``expand``, but store unstandardised dense indicators as column indices in ``levels``."""
        positions = block["positions"]
        n_dense = len(self.indicator_means)
        if self.landmarks is not None:
            rotation = np.pad(self.rotation, (1, 0))
            rotation[0, 0] = 1
            return {
                "dense": self._unrotated(block),
                "rotation": rotation,
                "sparse": positions[:, :0],
            }
        sparse = (
            np.maximum(positions - n_dense, -1) if self.n_sparse else positions[:, :0]
        )
        features = {"sparse": sparse[:, (sparse >= 0).any(axis=0)]}
        if self.indicator_means.any() or (self.indicator_sds != 1).any():
            return features | {"dense": self(block)}
        numeric = np.hstack([np.ones((len(positions), 1)), block["numbers"]])
        levels = (positions + numeric.shape[1]) * (
            (positions >= 0) & (positions < n_dense)
        )
        features |= {"numbers": numeric, "n_dense": numeric.shape[1] + n_dense}
        return features | {
            "levels": levels.astype(np.min_scalar_type(features["n_dense"]))
        }


def _predict_classes(weights: np.ndarray, features: Block) -> np.ndarray:
    return newton.scores(weights, features).argmax(axis=0).astype(np.int32)


@dataclass(frozen=True)
class LinearModel(Model):
    """Predicts the class with the highest linear score. ``weights`` has one row per class."""

    inputs: DesignMatrixBuilder
    weights: np.ndarray

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        builder, weights = self.inputs, self.weights
        scored_df = score_rows(
            self.recipe.encode(df, keep),
            lambda block: {
                "predicted": _predict_classes(weights, builder.expand(block))
            },
            "predicted int",
        )
        return scored_df.withColumn(
            "predicted", F.expr(self.classes.label_sql("predicted"))
        )

    def probabilities(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` expressions and a per-class ``probability`` (logistic regression only)."""
        builder, weights = self.inputs, self.weights

        def predict_proba(block: Block) -> Block:
            _, probs, _ = newton.softmax_loss(
                newton.scores(weights, builder.expand(block)), False
            )
            return {"probability": probs.T}

        return score_rows(
            self.recipe.encode(df, keep), predict_proba, "probability array<double>"
        )

    def effects(self, df: DataFrame) -> DataFrame:
        """Return each ``coefficient`` and its average ``marginal_effect`` (logistic regression only).

        The effect is the mean over rows of p(label) * (coefficient - its p-weighted mean over classes).
        It needs only the summed pairwise products of the class probabilities, computed in one pass.
        """
        builder = self.inputs
        weights = self.weights
        spark = df.sparkSession

        def sum_probability_products(block: Block) -> dict[str, np.ndarray]:
            _, probs, _ = newton.softmax_loss(
                newton.scores(weights, builder.expand(block)), False
            )
            return {"products": probs @ probs.T}

        sums = Blocks.pack(self.recipe.encode(df)).total(sum_probability_products)[
            "products"
        ]
        effects = (np.diag(sums.sum(axis=1)) - sums) @ weights / sums.sum()
        rows = [
            (label, term, weights[k, j], effects[k, j] if j else None)
            for j, term in enumerate([INTERCEPT, *self.recipe.feature_names(spark)])
            for k, label in enumerate(self.classes.labels)
        ]
        schema = "label string, term string, coefficient double, marginal_effect double"
        return from_rows(spark, rows, schema)

    def _save_parameters(self, spark: SparkSession, folder: str) -> None:
        arrays = vars(self.inputs) | {"weights": self.weights}
        params = {
            name: np.asarray(a).tolist() for name, a in arrays.items() if a is not None
        }
        workspace.write_json(spark, f"{folder}/weights.json", params)

    @classmethod
    def _load_parameters(cls, spark: SparkSession, folder: str) -> tuple:
        params = workspace.read_json(spark, f"{folder}/weights.json")
        weights = np.array(params.pop("weights"))
        return (
            DesignMatrixBuilder(
                **{name: np.array(values) for name, values in params.items()}
            ),
            weights,
        )


@dataclass(frozen=True)
class _LinearLearner(Learner):
    """Base learner that solves one ``newton.minimise`` problem per fold and hyperparameter set."""

    tolerance: float = 1e-5
    model_type = LinearModel
    # Target size in bytes when coalescing blocks before caching.
    block_bytes = 0

    @abstractmethod
    def _recipe(self, train: DataFrame) -> Recipe: ...

    @abstractmethod
    def _problem(
        self, fold: Fold, recipe: Recipe, builder: DesignMatrixBuilder, **hyperparams
    ) -> newton.Problem: ...

    def _inputs(
        self, fold: Fold, recipe: Recipe, **hyperparams: float
    ) -> DesignMatrixBuilder:
        return DesignMatrixBuilder.of(recipe)

    def _warm_start(
        self, problem: newton.Problem, solved: list[newton.Problem]
    ) -> newton.Problem:
        return problem

    def fit(self, train: DataFrame, hyperparams: Hyperparams) -> LinearModel:
        fold = self.whole(train)
        recipe = self._recipe(train)
        builder = self._inputs(fold, recipe, **hyperparams)
        problem = self._problem(fold, recipe, builder, **hyperparams)
        with self._stored([fold], [recipe]) as (blocks, views):
            designs = _FoldDesigns(views, {fold.number: builder})
            [weights] = newton.minimise(
                train.sparkSession, blocks, designs, [problem], self.tolerance
            )
        return LinearModel(recipe, fold.classes, builder, weights)

    @contextmanager
    def validator(self, folded_df: DataFrame) -> Iterator[Validator]:
        """Yield a validator that shares each pass across all folds and trials with the same features."""
        spark = folded_df.sparkSession
        folds = self.folds(folded_df)
        recipes = run_concurrently(
            spark, [partial(self._recipe, f.train) for f in folds]
        )
        solved: list[newton.Problem] = []

        def validate_group(trials: list[Hyperparams]) -> Iterator[list[dict]]:
            tasks = [
                partial(self._inputs, *pair, **trials[0])
                for pair in zip(folds, recipes)
            ]
            builders = run_concurrently(spark, tasks)
            problems = [
                self._warm_start(self._problem(*fold_args, **hyperparams), solved)
                for hyperparams in trials
                for fold_args in zip(folds, recipes, builders)
            ]
            designs = _FoldDesigns(views, dict(zip(views, builders)))
            solutions = newton.minimise(
                spark, blocks, designs, problems, self.tolerance
            )
            problems = [
                replace(p, start=weights) for p, weights in zip(problems, solutions)
            ]
            confusions = blocks.total(
                partial(_count_validation_confusions, designs, problems)
            )
            solved.extend(problems)
            for offset in range(0, len(problems), len(folds)):
                yield [fold_scores(confusions[offset + i]) for i in range(len(folds))]

        def validate(trials: Sequence[Hyperparams]) -> list[list[dict]]:
            groups = groupby(
                trials,
                lambda trial: [trial[name] for name in self.shared_settings or ()],
            )
            return [
                scores for _, group in groups for scores in validate_group(list(group))
            ]

        with self._stored(folds, recipes) as (blocks, views):
            yield validate

    @contextmanager
    def _stored(
        self, folds: Sequence[Fold], recipes: Sequence[Recipe]
    ) -> Iterator[tuple[Blocks, dict]]:
        """Cache the rows once and yield the cached blocks with each fold's encoded view."""
        shared = SharedRows.of(self, folds, recipes)
        total_train_rows = sum(f.classes.n_rows for f in folds)
        packed = Blocks.pack(spread(shared.table, total_train_rows, "draw"))
        with Blocks(
            packed.rdd.mapPartitions(partial(_stack_batches, self.block_bytes))
        ) as cached:
            yield cached, shared.views


def _stack_batches(n_bytes: int, batches: Iterator[Block]) -> Iterator[Block]:
    indexed = (
        batch | {"batch": np.full(len(batch["label"]), i, np.int32)}
        for i, batch in enumerate(batches)
    )
    return coalesce_blocks(indexed, n_bytes)


@dataclass(frozen=True)
class _FoldDesigns:
    """Builds each fold's features from a cached block.

    The features are many times wider than the cached rows, so they are recomputed on every pass.
    """

    views: dict[int, EncodedView]
    inputs: dict[int, DesignMatrixBuilder]

    def __call__(self, fold: int, block: Block, held_out: bool = False) -> Block:
        rows = select_rows(block, (block["fold"] == fold) == held_out)
        build_features = (
            self.inputs[fold].expand if held_out else self.inputs[fold].compact
        )
        return {"label": rows["label"], "batch": rows["batch"]} | build_features(
            self.views[fold](rows)
        )


def _count_validation_confusions(
    designs: _FoldDesigns, solved: list[newton.Problem], block: Block
) -> dict:
    confusions = {}
    for fold in designs.views:
        rows = designs(fold, block, held_out=True)
        for i, problem in enumerate(solved):
            if problem.design == fold:
                confusions[i] = confusion_matrix(
                    rows["label"],
                    _predict_classes(problem.start, rows),
                    len(problem.start),
                )
    return confusions


@dataclass(frozen=True)
class ElasticNet(_LinearLearner):
    """Multinomial logistic regression with hyperparameters ``penalty`` and ``mixture`` (L1 ratio)."""

    id_patterns: Sequence[str] = ()
    # Larger blocks let more categorical features share a joint encoding in the Hessian computation.
    block_bytes = 10 << 20

    def _recipe(self, train: DataFrame) -> Recipe:
        return elastic_net_recipe(train, self.features, self.id_patterns)

    def _problem(
        self, fold, recipe, builder, penalty: float, mixture: float
    ) -> newton.Problem:
        initial_weights = np.zeros((len(fold.classes), 1 + recipe.width))
        n_rows = fold.classes.n_rows
        initial_weights[:, 0] = np.log(np.maximum(fold.classes.sizes, 1e-6) / n_rows)
        n_dense = initial_weights.shape[1] - builder.n_sparse
        l1 = penalty * mixture
        l2 = penalty * (1 - mixture)
        return newton.Problem(
            fold.number, n_rows, n_dense, newton.softmax_loss, l1, l2, initial_weights
        )

    def _warm_start(
        self, problem: newton.Problem, solved: list[newton.Problem]
    ) -> newton.Problem:
        """Warm-start from the same fold's solution with the closest penalties."""

        def penalty_distance(other: newton.Problem) -> float:
            smoothing = 0.05 * (problem.l1 + problem.l2) + 1e-12
            pairs = ((problem.l1, other.l1), (problem.l2, other.l2))
            return sum(
                abs(math.log((a + smoothing) / (b + smoothing))) for a, b in pairs
            )

        same_fold = [other for other in solved if other.design == problem.design]
        return replace(
            problem, start=min(same_fold, key=penalty_distance, default=problem).start
        )


@dataclass(frozen=True)
class KernelSvm(_LinearLearner):
    """Support vector classifier with RBF kernel ``exp(-gamma * distance^2)`` and slack penalty ``cost``.

    An exact kernel needs all pairs of rows, so it is approximated using a fixed number of randomly
    sampled training rows as landmarks. Classes are fitted one-vs-rest with squared hinge loss.
    """

    n_landmarks: int = 200
    shared_settings = ("gamma",)

    def _recipe(self, train: DataFrame) -> Recipe:
        return self.checked(
            fit_svm_recipe(train, self.features)
        ).with_indicator_moments(train)

    def _inputs(
        self, fold: Fold, recipe: Recipe, gamma: float, **_: float
    ) -> DesignMatrixBuilder:
        threshold = compute_draw_threshold(self.n_landmarks, fold.classes.n_rows)
        sampled_df = recipe.encode(fold.train, [f"{self.draw_sql} AS draw"]).filter(
            f"draw <= {threshold}"
        )
        sample = sampled_df.orderBy("draw").limit(self.n_landmarks).toArrow()
        return DesignMatrixBuilder.of(recipe).with_kernel(gamma, as_block(sample))

    def _problem(
        self, fold, recipe, builder, cost: float, **_: float
    ) -> newton.Problem:
        n_rows = fold.classes.n_rows
        width = 1 + builder.rotation.shape[1]
        initial_weights = np.zeros((len(fold.classes), width))
        initial_weights[:, 0] = 2 * np.array(fold.classes.sizes) / n_rows - 1
        loss = newton.squared_hinge_loss
        l2 = 1 / (cost * n_rows)
        return newton.Problem(
            fold.number, n_rows, width, loss, 0.0, l2, initial_weights
        )
