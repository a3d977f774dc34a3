"""Multiclass gradient-boosted trees with log loss. MLlib's GBTs support only binary classification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.functions.derived import argmax_class
from stopwise.models import shapley
from stopwise.models.base import (
    Fold,
    Learner,
    Model,
    NextTrial,
    RollingValidator,
    Scores,
    Hyperparams,
    fold_scores,
)
from stopwise.models.blocks import Block, Blocks, broadcast_with_code
from stopwise.models.boosting_runs import Booster, BoostingRun
from stopwise.models.boosting_trees import FitConfig, FoldBlock, softmax
from stopwise.models.ensemble import Ensemble, EnsembleWriter
from stopwise.models.passes import serialize_unbatched
from stopwise.models.slots import BinnedRows, SlotLayout, TreeRouter, binned_rows
from stopwise.operators.recipes import Recipe, boosting_recipe
from stopwise.session import run_concurrently
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

# Per-core memory budget for the per-row state cached by a search's active trials.
STATE_BYTES_PER_CORE = 64 << 20
TRIALS_PER_COHORT = 10


@dataclass(frozen=True)
class BoostedModel(Model):
    """A boosted-tree model whose predictions include ``probability``, with one entry per class.

    ``rounds`` holds the trees of the retained rounds, and ``log`` lists (round, metric, row count,
    loss) for every round that was run.
    """

    base_margins: np.ndarray
    rounds: Ensemble
    log: list[Sequence]

    @property
    def layout(self) -> SlotLayout:
        return self.rounds.layout

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        layout = self.layout
        base_margins = self.base_margins
        scored_df = self.rounds.score(
            self.recipe.encode(df, keep),
            ["value"],
            lambda nodes, slots: _steps(layout, nodes, slots, len(base_margins)).T,
            lambda margin_updates: {
                "probability": softmax((base_margins + margin_updates).T).T
            },
            "probability array<double>",
        )
        predicted_sql = argmax_class("probability", self.classes.labels_sql)
        return scored_df.selectExpr(
            "* EXCEPT (probability)", f"{predicted_sql} AS predicted", "probability"
        )

    def explain(
        self, df: DataFrame, keep: Sequence[str], features: Sequence[str]
    ) -> DataFrame:
        """Decompose the margin for each row and ``label`` into ``bias`` and per-feature Shapley values."""
        layout = self.layout
        base_margins = self.base_margins
        n_classes = len(self.classes)
        feature_indices = [self.recipe.sources.index(name) for name in features]

        def explain_round(nodes: Block, slots: np.ndarray) -> np.ndarray:
            expected_values = shapley.compute_expected_values(nodes, n_classes)
            shapley_values = shapley.contributions(layout, nodes, slots, n_classes)
            margin_updates = _steps(layout, nodes, slots, n_classes)
            totals = np.stack(
                np.broadcast_arrays(margin_updates, expected_values[:, None]), axis=1
            )
            return np.hstack([totals, shapley_values]).reshape(-1, len(slots)).T

        def finalize(sums: np.ndarray) -> Block:
            sums = sums.reshape(len(sums), n_classes, -1)
            return {
                "margin": base_margins + sums[..., 0],
                "probability": softmax((base_margins + sums[..., 0]).T).T,
                "bias": base_margins + sums[..., 1],
                "contributions": sums[..., 2:][..., feature_indices],
            }

        schema = """margin array<double>, probability array<double>, bias array<double>,
            contributions array<array<double>>"""
        per_class_columns = "label, margin, probability, bias, contributions"
        encoded_df = self.recipe.encode(df, keep)
        return (
            self.rounds.score(
                encoded_df, ["label", "value", "cover"], explain_round, finalize, schema
            )
            .withColumn("label", F.expr(self.classes.labels_sql))
            .selectExpr(
                f"* EXCEPT ({per_class_columns})",
                f"inline(arrays_zip({per_class_columns}))",
            )
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return normalized gain, cover and frequency, and rank by gain, for each feature used in a split.

        Cover is the total weight of the training rows that pass through a split.
        """
        feature_names = self.recipe.feature_names(spark)
        sums = np.zeros((3, len(feature_names)))
        splits = self.rounds.nodes.filter(F.col("left") >= 0).groupBy("split")
        for split, *stats in sorted(
            splits.agg(*map(F.sum, ("gain", "cover", F.lit(1)))).collect()
        ):
            sums[:, self.layout.feature[split]] += stats
        rows = [
            (feature_names[i], *(sums[:, i] / sums.sum(axis=1)))
            for i in np.flatnonzero(sums[2])
        ]
        importance_df = from_rows(
            spark, rows, "feature string, gain double, cover double, frequency double"
        )
        return importance_df.withColumn(
            "rank_no", F.row_number().over(Window.orderBy(F.desc("gain"), "feature"))
        )

    def training_curve(self, spark: SparkSession) -> DataFrame:
        """Return the log loss after each round: weighted for training rows, unweighted for held-out rows."""
        return from_rows(
            spark, self.log, "iter int, metric string, n_rows bigint, value double"
        )

    def _save_parameters(self, spark: SparkSession, folder: str) -> None:
        self.rounds.save(folder)
        metadata = {"base": list(self.base_margins), "log": self.log}
        workspace.write_json(spark, f"{folder}/boosting.json", metadata)

    @classmethod
    def _load_parameters(cls, spark: SparkSession, folder: str) -> tuple:
        metadata = workspace.read_json(spark, f"{folder}/boosting.json")
        return np.array(metadata["base"]), Ensemble.load(spark, folder), metadata["log"]


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """A boosted-tree learner. Hyperparameters are the ``FitConfig`` fields from ``max_depth`` onward.

    With ``balanced``, all classes get the same total weight. String columns with more than
    ``max_levels`` levels are target-encoded, other string columns are one-hot encoded, and numeric
    columns are bucketed into ``n_bins`` quantile bins.

    Both fitting and hyperparameter search train on all rows, distributed across the cluster, with
    one pass per tree level per round. The folds of up to ``trials_at_once`` trials share those
    passes. Fewer trials run concurrently if their per-row state would not fit in cluster memory.
    """

    balanced: bool = True
    max_levels: int | None = 50
    n_bins: int = 64
    model_type = BoostedModel
    trials_at_once = 20

    def fit(
        self,
        train_df: DataFrame,
        hyperparams: Hyperparams,
        held_out_df: DataFrame | None = None,
        n_rounds: Future[int] | None = None,
    ) -> BoostedModel:
        """Fit a model. Loss on ``held_out_df`` is logged, but affects training only if ``watch`` selects it.

        ``n_rounds`` may still be pending in another job. Training proceeds speculatively, and any
        extra rounds are discarded once it resolves.
        """
        classes = self.classes(train_df)
        columns = [self.key, self.target, *self.features]
        df = train_df[columns].withColumn("fold", F.lit(1))
        spark = train_df.sparkSession
        if held_out_df is not None:
            known_class_df = held_out_df[columns].filter(
                f"{classes.number_sql} IS NOT NULL"
            )
            df = df.unionByName(known_class_df.withColumn("fold", F.lit(0)))

        writer = EnsembleWriter(spark, workspace.new_folder_path(spark, "trees"))
        with self._prepared([Fold(0, df, classes)]) as ([recipe], binned, fits):
            run = BoostingRun(
                replace(fits[0], **hyperparams), hyperparams, writer.append
            )
            with _use_fold_layout(binned, run.fit) as fold_rows, Booster(
                fold_rows, fits, n_seats=1
            ) as booster:
                booster.admit(run)
                while not (run.ended or _reached_round_limit(run, n_rounds)):
                    booster.run_round()
        progress = run.progress[: n_rounds and n_rounds.result()]
        log = [
            (
                round_no,
                metric,
                int(stats[2:].sum()),
                stats[0] / stats[1] if stats[1] else None,
            )
            for round_no, round_stats in enumerate(progress, 1)
            for metric, stats in zip(("train_mlogloss", "test_mlogloss"), round_stats)
        ]
        ensemble = writer.finish(run.fit.layout, min(run.n_kept, len(progress)))
        return BoostedModel(recipe, classes, run.fit.base_margins, ensemble, log)

    @contextmanager
    def validator(self, folded_df: DataFrame) -> Iterator[RollingValidator]:
        """Yield a validator that early-stops each fold on its held-out rows and scores its best round."""
        folds = self.folds(folded_df)
        n_rows = sum(fold.classes.n_rows for fold in folds) // (len(folds) - 1)
        memory_budget = (
            STATE_BYTES_PER_CORE
            * folded_df.sparkSession.sparkContext.defaultParallelism
        )
        max_trials = memory_budget // (4 * n_rows * len(folds[0].classes) * len(folds))
        n_concurrent_trials = max(1, min(max_trials, self.trials_at_once))
        with self._prepared(folds) as (_, binned, fits):
            yield RollingValidator(
                partial(_schedule_trials, binned, fits, n_concurrent_trials)
            )

    @contextmanager
    def _prepared(
        self, folds: list[Fold]
    ) -> Iterator[tuple[list[Recipe], BinnedRows, dict]]:
        """Yield the per-fold recipes, the shared binned rows and each fold's default ``FitConfig``."""

        def build_default_config(fold: Fold) -> FitConfig:
            classes = fold.classes
            view = binned.views[fold.number]
            weights = (
                np.array(classes.balanced_weights)
                if self.balanced
                else np.ones(len(classes))
            )
            return FitConfig.of(
                view, binned.slot_rows[fold.number], weights, classes.sizes, self.seed
            )

        recipe_jobs = [
            partial(
                boosting_recipe,
                f.train,
                self.features,
                f.classes.number_sql,
                self.max_levels,
            )
            for f in folds
        ]
        recipes = run_concurrently(folds[0].rows.sparkSession, recipe_jobs)
        with binned_rows(self, folds, recipes, self.n_bins) as binned:
            yield recipes, binned, {
                fold.number: build_default_config(fold) for fold in folds
            }


@contextmanager
def _use_fold_layout(binned: BinnedRows, fit: FitConfig) -> Iterator[BinnedRows]:
    """Cache rows used by only one fit in the layout that its passes read, instead of as bins."""
    layout_fn_broadcast = broadcast_with_code(
        binned.spark, partial(FoldBlock.laid_out, fit)
    )
    binned_rdd = binned.blocks.rdd.unpersist()
    try:
        with Blocks(
            serialize_unbatched(
                binned_rdd.map(lambda block: layout_fn_broadcast.value(block))
            )
        ) as blocks:
            yield replace(binned, blocks=blocks)
    finally:
        layout_fn_broadcast.destroy()


def _reached_round_limit(run: BoostingRun, n_rounds: Future[int] | None) -> bool:
    return (
        n_rounds is not None
        and n_rounds.done()
        and len(run.progress) >= n_rounds.result()
    )


def _schedule_trials(
    binned: BinnedRows, fits: dict[int, FitConfig], n_seats: int, take: NextTrial
) -> Iterator[tuple[int, list[Scores] | Exception]]:
    """Run up to ``n_seats`` trials concurrently, starting the next one as soon as one finishes.

    Trials in the same cohort share passes. Two cohorts interleave their jobs to use cores that
    would otherwise be idle while a pass is being scheduled.
    """
    with ExitStack() as stack:
        idle = [
            _TrialCohort(
                stack.enter_context(Booster(binned, fits, len(trial_slots))),
                fits,
                len(trial_slots),
            )
            for trial_slots in np.array_split(
                range(n_seats), math.ceil(n_seats / TRIALS_PER_COHORT)
            )
        ]
        pool = stack.enter_context(ThreadPoolExecutor(len(idle)))
        running = {}
        while True:
            for cohort in idle:
                yield from cohort.harvest()
            for cohort in list(idle):
                yield from cohort.fill(take)
                if cohort.live:
                    idle.remove(cohort)
                    run_round = inheritable_thread_target(binned.spark)(
                        cohort.booster.run_round
                    )
                    running[pool.submit(run_round)] = cohort
            if not running:
                return
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                future.result()
                idle.append(running.pop(future))


@dataclass(eq=False)
class _TrialCohort:
    """A group of trials that share one booster. Each trial has one run per fold."""

    booster: Booster
    fits: dict[int, FitConfig]
    n_seats: int
    live: dict[int, list[BoostingRun]] = field(default_factory=dict)

    def fill(self, take: NextTrial) -> Iterator[tuple[int, Exception]]:
        """Start trials up to capacity, yielding the ID and error of any with invalid hyperparameters."""
        while len(self.live) < self.n_seats and (trial := take()):
            trial_id, hyperparams = trial[0], trial[1] | {"watch": "held_out"}
            try:
                runs = [
                    BoostingRun(replace(fit, **hyperparams), hyperparams)
                    for fit in self.fits.values()
                ]
            except ValueError as error:
                yield trial_id, error
                continue
            self.live[trial_id] = runs
            for run in runs:
                self.booster.admit(run)

    def harvest(self) -> Iterator[tuple[int, list[Scores]]]:
        for trial_id in [
            i for i, runs in self.live.items() if all(run.ended for run in runs)
        ]:
            yield trial_id, [_get_run_scores(run) for run in self.live.pop(trial_id)]


def _steps(
    layout: SlotLayout, nodes: Block, slots: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return one round's margin update for each class and row."""
    return nodes["value"].take(TreeRouter(layout, nodes).leaves(slots, n_classes))


def _get_run_scores(run: BoostingRun) -> Scores:
    def compute_scores(stats: np.ndarray) -> Scores:
        n_classes = round(np.sqrt(len(stats) - 2))
        return fold_scores(stats[2:].reshape(n_classes, -1)) | {
            "mlogloss": stats[0] / stats[1]
        }

    train_scores, scores = map(compute_scores, run.progress[run.n_kept - 1])
    scores |= {
        f"train_{name}": train_scores[name]
        for name in ("mlogloss", "accuracy", "macro_f1")
    }
    gaps = {
        f"{m}_gap_points": 100 * (train_scores[m] - scores[m])
        for m in ("accuracy", "macro_f1")
    }
    return scores | gaps | {"best_round": run.n_kept}
