"""A class-weighted random forest of independent, fully grown trees (Breiman 2001).

Trees are trained in batches that share passes over the data. Each completed batch is written to the
shared folder as a node table. A row's prediction depends only on its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.functions.sql import literal
from stopwise.models import gini
from stopwise.models.base import (
    Fold,
    Learner,
    Model,
    Hyperparams,
    Validator,
    fold_scores,
)
from stopwise.models.blocks import Block
from stopwise.models.ensemble import Ensemble, EnsembleWriter
from stopwise.models.slots import BinnedRows, SlotLayout, TreeRouter, binned_rows
from stopwise.operators.encoding import OneHot
from stopwise.operators.level_order import fit_pca_level_encoder
from stopwise.operators.recipes import Recipe, forest_recipe
from stopwise.operators.sampling import compute_class_sampling_rates
from stopwise.session import run_concurrently
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

SUBSAMPLE_RATE = 0.7
TREES_PER_BATCH = 25
# Maximum number of (row, tree) pairs trained at once. A tree has fewer than twice as many nodes as
# rows, so this bounds the number of nodes held in memory before they are written.
MAX_PAIRS_PER_BATCH = 16_000_000


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted random forest, stored as batches of trees."""

    batches: Ensemble

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Predict the class by majority vote. Ties go to the first class."""
        label_expr = self.classes.label_sql("answers[0]")
        predictions_df = self.answers(df, keep, [{"trees": np.inf, "min_n": 0}])
        return predictions_df.selectExpr(
            "* EXCEPT (answers)", f"{label_expr} AS predicted"
        )

    def answers(
        self, df: DataFrame, keep: Sequence[str], subforests: Sequence[Hyperparams]
    ) -> DataFrame:
        """Predict a class index for each sub-forest: the first ``trees`` trees, pruned at ``min_n``."""
        n_classes = len(self.classes)
        layout = self.batches.layout

        def count_batch_votes(nodes: Block, slots: np.ndarray) -> np.ndarray:
            tree_ids = nodes["tree"][: np.ptp(nodes["tree"]) + 1]
            sizes = [
                (np.count_nonzero(tree_ids < params["trees"]), params["min_n"])
                for params in subforests
            ]
            votes = _count_votes(layout, nodes, slots, n_classes, set(sizes))
            return np.stack([votes[size] for size in sizes], axis=1)

        return self.batches.score(
            self.recipe.encode(df, keep),
            ["tree", "answer", "n_rows"],
            count_batch_votes,
            lambda votes: {"answers": votes.argmax(axis=2).astype(np.int32)},
            "answers array<int>",
        )

    def importance(self, features: Sequence[str]) -> DataFrame:
        """Return each feature's fraction of the total impurity decrease, and its rank."""
        decrease_by_feature = dict.fromkeys(features, 0.0)
        sources = self.recipe.sources
        by_split_df = (
            self.batches.nodes.filter(F.col("left") >= 0)
            .groupBy("split")
            .sum("decrease")
        )
        for split, decrease in sorted(by_split_df.collect()):
            decrease_by_feature[sources[self.batches.layout.column[split]]] += decrease
        total = sum(decrease_by_feature.values()) or 1.0
        rows = [
            (name, decrease / total) for name, decrease in decrease_by_feature.items()
        ]
        return from_rows(
            self.batches.spark, rows, "feature string, importance double"
        ).withColumn(
            "rank_no",
            F.row_number().over(Window.orderBy(F.desc("importance"), "feature")),
        )

    def _save_parameters(self, spark: SparkSession, folder: str) -> None:
        self.batches.save(folder)

    @classmethod
    def _load_parameters(cls, spark: SparkSession, folder: str) -> tuple:
        return (Ensemble.load(spark, folder),)


def _count_votes(
    layout: SlotLayout,
    nodes: Block,
    slots: np.ndarray,
    n_classes: int,
    sizes: set[tuple[int, int]],
) -> dict[tuple[int, int], np.ndarray]:
    """Count a batch's votes per row and class for each ``(n_trees, min_n)``, traversing the trees once."""
    leaves = TreeRouter(layout, nodes).leaves(slots, max(sizes)[0])
    votes = {}
    for n_trees, min_n in sizes:
        flat_idx = _get_pruned_predictions(nodes, min_n).take(
            leaves[:n_trees]
        ) + n_classes * np.arange(len(slots))
        counts = np.bincount(flat_idx.ravel(), minlength=len(slots) * n_classes)
        votes[n_trees, min_n] = counts.reshape(-1, n_classes)
    return votes


def _get_pruned_predictions(nodes: Block, min_n: int) -> np.ndarray:
    """Return node predictions, propagating those of nodes with under ``min_n`` rows to their descendants."""
    preds = nodes["answer"].copy()
    pruned = np.flatnonzero((nodes["n_rows"] < min_n) & (nodes["left"] >= 0))
    children = nodes["left"].take(pruned) + [[0], [1]]
    while (preds.take(children) != preds.take(pruned)).any():
        preds[children] = preds.take(pruned)
    return preds


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest learner, tuned by ``trees``, ``mtry`` (features per split) and ``min_n`` (rows to split).

    Each class is weighted by the median class size divided by its own size. Categorical columns are
    ordinal-encoded by class distribution, then binned like numeric columns at ``n_bins`` quantiles.

    The size of a fully grown tree is proportional to its training set, so training uses a random sample
    of at most about ``max_rows`` labelled rows. Small classes are kept in full. Large classes split the
    remaining budget equally, and their rows are weighted by the inverse of their sampling rate.
    """

    max_rows: int = 50_000
    n_bins: int = 32
    model_type = ForestModel
    shared_settings = ("mtry",)

    def fit(self, train: DataFrame, params: Hyperparams) -> ForestModel:
        folder = workspace.new_folder_path(train.sparkSession, "forest")
        folds = [self.whole(train)]
        with self._prepared(folds) as (recipes, rows):
            return self._grow(rows, folds, recipes, folder, **params)[0]

    @contextmanager
    def validator(self, folded_df: DataFrame) -> Iterator[Validator]:
        """Yield a validator that trains one forest per fold and ``mtry``, and prunes it for smaller trials."""
        spark = folded_df.sparkSession
        folds = self.folds(folded_df)

        def score_fold(
            fold: Fold, model: ForestModel, sizes: list[Hyperparams]
        ) -> list[dict]:
            confusion = np.zeros(
                (len(sizes), len(fold.classes), len(fold.classes)), int
            )
            predictions_df = model.answers(
                fold.validation, [f"{fold.classes.number_sql} AS y"], sizes
            )
            grouped = predictions_df.select(F.posexplode("answers"), "y").groupBy(
                "pos", "y", "col"
            )
            for *index, n in grouped.count().collect():
                confusion[tuple(index)] = n
            return [fold_scores(matrix) for matrix in confusion]

        def validate(trials: Sequence[Hyperparams]) -> list[list[dict]]:
            results = {}
            for mtry in {trial["mtry"] for trial in trials}:
                trial_ids = [
                    i for i, trial in enumerate(trials) if trial["mtry"] == mtry
                ]
                sizes = [trials[i] for i in trial_ids]
                trees = max(s["trees"] for s in sizes)
                min_n = min(s["min_n"] for s in sizes)
                with workspace.scratch_folder(spark, "forest") as folder:
                    models = self._grow(
                        rows, folds, recipes, folder, trees, mtry, min_n
                    )
                    jobs = [
                        partial(score_fold, *pair, sizes) for pair in zip(folds, models)
                    ]
                    results |= zip(
                        trial_ids, map(list, zip(*run_concurrently(spark, jobs)))
                    )
            return [results[i] for i in range(len(trials))]

        with self._prepared(folds) as (recipes, rows):
            yield validate

    @contextmanager
    def _prepared(
        self, folds: Sequence[Fold]
    ) -> Iterator[tuple[list[Recipe], BinnedRows]]:
        """Yield the recipes, fitted before sampling, and the binned rows sampled by at least one fold."""
        df, classes = folds[0].rows, folds[0].classes
        recipes = run_concurrently(
            df.sparkSession, [partial(self._recipe, fold) for fold in folds]
        )
        thresholds = literal(
            np.max([self._draw_limits(fold) for fold in folds], axis=0).tolist()
        )
        sample_filter = f"{self.draw_sql} <= {thresholds}[{classes.number_sql}]"
        # Every partition emits counts for every node, so parallelize over tree batches first and
        # partition the rows only as much as needed to use the remaining cores.
        n_rows = min(classes.n_rows, self.max_rows) // self._batches_at_once(folds) + 1
        with binned_rows(
            self, folds, recipes, self.n_bins, sample_filter, n_rows
        ) as binned:
            yield recipes, binned

    def _recipe(self, fold: Fold) -> Recipe:
        recipe = forest_recipe(fold.train, self.features)
        encoder = fit_pca_level_encoder(
            recipe.prepare(fold.train), list(recipe.one_hot.maps), fold.classes
        )
        steps = [*recipe.steps, encoder]
        numeric_cols = recipe.numbers + encoder.outputs
        return replace(recipe, steps=steps, numbers=numeric_cols, one_hot=OneHot({}))

    def _batches_at_once(self, folds: Sequence[Fold]) -> int:
        pairs_per_batch = (
            TREES_PER_BATCH
            * SUBSAMPLE_RATE
            * min(folds[0].classes.n_rows, self.max_rows)
        )
        return max(1, int(MAX_PAIRS_PER_BATCH / pairs_per_batch))

    def _draw_limits(self, fold: Fold) -> np.ndarray:
        rates = compute_class_sampling_rates(fold.classes.sizes, self.max_rows)
        return np.array(
            [max(1, int(rate * 2**64)) - 2**63 - 1 for rate in rates], np.int64
        )

    def _grow(
        self,
        rows: BinnedRows,
        folds: Sequence[Fold],
        recipes: Sequence[Recipe],
        folder: str,
        trees: int,
        mtry: int,
        min_n: int,
    ) -> list[ForestModel]:
        if trees < 1:
            raise ValueError("a forest needs at least one tree")
        shared_params = {
            "seed": self.seed,
            "share": SUBSAMPLE_RATE,
            "mtry": mtry,
            "minsplit": min_n,
        }
        specs = [
            gini.TreeGroupSpec(
                fold.number,
                np.divide(
                    fold.classes.median_weights,
                    compute_class_sampling_rates(fold.classes.sizes, self.max_rows),
                ),
                range(trees)[start : start + TREES_PER_BATCH],
                draw_limits=self._draw_limits(fold),
                **shared_params,
            )
            for fold in folds
            for start in range(0, trees, TREES_PER_BATCH)
        ]
        writers = {
            f.number: EnsembleWriter(rows.spark, f"{folder}/fold-{f.number}")
            for f in folds
        }
        n_concurrent = self._batches_at_once(folds)
        for start in range(0, len(specs), n_concurrent):
            active_specs = specs[start : start + n_concurrent]
            for spec, nodes in zip(active_specs, gini.grow_trees(rows, active_specs)):
                writers[spec.fold].append(nodes)
        return [
            ForestModel(
                recipe, f.classes, writers[f.number].finish(rows.views[f.number].layout)
            )
            for f, recipe in zip(folds, recipes)
        ]
