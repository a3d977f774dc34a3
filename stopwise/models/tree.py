"""A classification tree with cost-complexity pruning (Breiman et al. 1984).

A subtree is kept only if it reduces errors by more than ``cp`` times the root's errors per split. A
node with no more errors than that cannot retain a split, so growth stops there. This does not affect
the pruned tree, and bounds the unpruned tree's size by ``cp`` and the depth, regardless of row count.

Hyperparameters determine where a tree stops but rarely change the best split. A search therefore
reuses cached splits from trees grown on the same fold, and counts rows only for uncached nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.models import gini
from stopwise.models.base import (
    Fold,
    Learner,
    Model,
    Hyperparams,
    Validator,
    confusion_matrix,
    fold_scores,
)
from stopwise.models.blocks import Block, score_rows, select_rows
from stopwise.models.slots import (
    BinnedRows,
    SlotLayout,
    TreeRouter,
    binned_rows,
    by_level,
)
from stopwise.operators.recipes import Recipe, tree_recipe
from stopwise.session import run_concurrently
from stopwise.sources import workspace
from stopwise.sources.tables import from_rows

_RULES_SCHEMA = """node_id bigint, parent_id bigint, depth int, feature string, comparison string,
    threshold double, level string, takes_gaps boolean, is_leaf boolean, n_rows bigint,
    predicted string, purity double, rule string"""


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted tree whose predictions include ``leaf_id`` and its training row count, ``leaf_rows``.

    ``nodes`` is the pruned tree. ``leaf_id`` matches ``node_id`` in the output of ``rules``.
    """

    layout: SlotLayout
    nodes: np.ndarray

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        layout, nodes = self.layout, self.nodes

        def predict_block(block: Block) -> Block:
            [leaf] = TreeRouter(layout, nodes).leaves(layout.slots(block), 1)
            predicted = nodes["answer"][leaf]
            n_rows = nodes["n_rows"][leaf]
            return {"predicted": predicted, "leaf_id": leaf, "leaf_rows": n_rows}

        schema = "predicted int, leaf_id bigint, leaf_rows bigint"
        scored_df = score_rows(self.recipe.encode(df, keep), predict_block, schema)
        return scored_df.withColumn(
            "predicted", F.expr(self.classes.label_sql("predicted"))
        )

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its decision rule, in the original columns and units.

        Rows with a missing value go to the child whose ``takes_gaps`` is true.
        """
        [imputer], numeric_features = self.recipe.steps, self.recipe.numbers
        indicators = self.recipe.one_hot.levels(spark)

        def get_child_conditions(split: int) -> list[tuple]:
            feature = self.layout.feature[split]
            if feature >= len(numeric_features):
                name, level = indicators[feature - len(numeric_features)]
                return [
                    (name, "=", None, level, False),
                    (name, "!=", None, level, True),
                ]
            name = numeric_features[feature]
            threshold = self.layout.threshold(split)
            missing_goes_left = imputer.values[name] <= threshold
            return [
                (name, "<=", threshold, None, missing_goes_left),
                (name, ">", threshold, None, not missing_goes_left),
            ]

        def iter_rules(
            node_id: int, parent_id: int | None, path: list[tuple]
        ) -> Iterator[tuple]:
            _, left, split, predicted, n_rows, errors, _ = self.nodes[node_id].tolist()
            node_fields = (
                node_id,
                parent_id,
                len(path),
                *(path[-1] if path else [None] * 5),
                left < 0,
            )
            rule = (
                " and ".join(_format_condition(*condition) for condition in path)
                or "all rows"
            )
            yield *node_fields, n_rows, self.classes.labels[predicted], (
                n_rows - errors
            ) / n_rows, rule
            for child, condition in enumerate(
                get_child_conditions(split) if left >= 0 else [], left
            ):
                yield from iter_rules(child, node_id, [*path, condition])

        return from_rows(spark, list(iter_rules(0, None, [])), _RULES_SCHEMA)

    def _save_parameters(self, spark: SparkSession, folder: str) -> None:
        payload = {"layout": self.layout.document, "nodes": self.nodes.tolist()}
        workspace.write_json(spark, f"{folder}/tree.json", payload)

    @classmethod
    def _load_parameters(cls, spark: SparkSession, folder: str) -> tuple:
        payload = workspace.read_json(spark, f"{folder}/tree.json")
        return SlotLayout(**payload["layout"]), np.array(
            list(map(tuple, payload["nodes"])), gini.NODE_DTYPE
        )


def _format_condition(
    name: str, comparison: str, threshold: float, level: str, includes_missing: bool
) -> str:
    condition = (
        f"{name} {comparison} {f'{threshold:g}' if level is None else repr(level)}"
    )
    return f"({condition} or missing)" if includes_missing else condition


def prune_tree(unpruned: np.ndarray, cp: float) -> np.ndarray:
    """Return the smallest subtree minimizing errors plus a per-split penalty of ``cp`` * root errors."""
    nodes = unpruned.copy()
    cost = unpruned["errors"].astype(float).tolist()
    penalty = cp * cost[0]
    for node, left in reversed(list(enumerate(unpruned["left"].tolist()))):
        if left >= 0 and cost[left] + cost[left + 1] + penalty < cost[node]:
            cost[node] = cost[left] + cost[left + 1] + penalty
        else:
            nodes["left"][node] = -1
    is_leaf = nodes["left"] < 0
    nodes["split"][is_leaf] = nodes["decrease"][is_leaf] = 0
    return by_level(nodes, np.zeros(1, int))


class _SplitCache:
    """Cache of the best splits found on one fold, keyed by each node's path from the root.

    The best split for a given ``minbucket`` is also the best for a larger one, provided both children
    are large enough. Likewise, a node with no useful split has none for a larger ``minbucket``.
    """

    def __init__(self) -> None:
        self._root: tuple | None = None
        self._found: dict[tuple, list[tuple]] = {}

    def add(
        self, spec: gini.TreeGroupSpec, subtrees: np.ndarray, paths: Sequence[tuple]
    ) -> None:
        """Cache the splits of the subtrees grown for ``spec``, whose roots are at ``paths``."""
        nodes, paths = subtrees.tolist(), list(paths)
        self._root = self._root or nodes[0]
        for i in np.flatnonzero(subtrees["left"] >= 0).tolist():
            paths += [(*paths[i], 2 * nodes[i][2] + side) for side in (0, 1)]
        is_evaluated = spec.may_split(
            subtrees, np.array(list(map(len, paths))), self._root[5]
        )
        for i in np.flatnonzero(is_evaluated).tolist():
            _, left, split, *_, decrease = nodes[i]
            children = nodes[left : left + 2] if left >= 0 else []
            min_child_rows = min(
                (n_rows for *_, n_rows, _, _ in children), default=np.inf
            )
            self._found.setdefault(paths[i], []).append(
                (spec.minbucket, min_child_rows, split, decrease, children)
            )

    def trunk(
        self, spec: gini.TreeGroupSpec
    ) -> tuple[np.ndarray | None, dict[int, tuple]]:
        """Return the cached part of the tree for ``spec`` and the paths of its unevaluated leaves."""
        if self._root is None:
            return None, {0: ()}
        levels = []
        pending = {}
        offset = 0
        frontier = {(): self._root}
        while frontier:
            nodes, paths, frontier = (
                np.array(list(frontier.values()), gini.NODE_DTYPE),
                list(frontier),
                {},
            )
            nodes["tree"], nodes["left"], nodes["split"], nodes["decrease"] = (
                0,
                -1,
                0,
                0,
            )
            for i in np.flatnonzero(
                spec.may_split(nodes, len(levels), self._root[5])
            ).tolist():
                for (
                    lower_bound,
                    upper_bound,
                    split,
                    decrease,
                    children,
                ) in self._found.get(paths[i], ()):
                    if lower_bound <= spec.minbucket <= upper_bound:
                        break
                else:
                    pending[offset + i], children = paths[i], []
                if children:
                    nodes["left"][i] = offset + len(nodes) + len(frontier)
                    nodes["split"][i], nodes["decrease"][i] = split, decrease
                    frontier |= {
                        (*paths[i], 2 * split + side): children[side] for side in (0, 1)
                    }
            levels.append(nodes)
            offset += len(nodes)
        return np.concatenate(levels), pending


def _get_least_restrictive_spec(
    specs: Sequence[gini.TreeGroupSpec],
) -> gini.TreeGroupSpec:
    """Return a spec that allows splitting every node that any of ``specs`` allows."""
    limits = {
        name: min(getattr(s, name) for s in specs)
        for name in ("cp", "minsplit", "minbucket")
    }
    return replace(specs[0], max_depth=max(spec.max_depth for spec in specs), **limits)


def _compute_uncached_splits(
    rows: BinnedRows,
    specs: Sequence[gini.TreeGroupSpec],
    caches: dict[int, _SplitCache],
) -> None:
    """Compute and cache the splits that ``specs`` still need, sharing passes over the data."""
    partial_trees = [(spec, *caches[spec.fold].trunk(spec)) for spec in specs]
    pending_by_spec = {
        replace(s, trunk=tree, trees=list(pending)): pending
        for s, tree, pending in partial_trees
        if pending
    }
    for spec, subtrees in zip(
        pending_by_spec,
        gini.grow_trees(rows, list(pending_by_spec)) if pending_by_spec else [],
    ):
        caches[spec.fold].add(spec, subtrees, pending_by_spec[spec].values())


@dataclass(frozen=True)
class DecisionTree(Learner):
    """Decision tree learner with ``cp``, ``max_depth``, ``minbucket`` (minimum leaf size) and ``minsplit``.

    Numeric features are binned at ``n_bins`` quantiles, and categorical features are one-hot encoded.
    """

    n_bins: int = 128
    model_type = TreeModel
    shared_settings = ()

    def fit(self, train_df: DataFrame, params: Hyperparams) -> TreeModel:
        return self.fit_folds([self.whole(train_df)], params)[0]

    def fit_folds(self, folds: Sequence[Fold], params: Hyperparams) -> list[TreeModel]:
        """Fit one model per fold, sharing passes over the data."""
        with self._prepared(folds) as (recipes, rows):
            trees = self._grow(rows, folds, [params])
        return [
            TreeModel(
                recipe,
                fold.classes,
                rows.views[fold.number].layout,
                trees[fold.number, 0],
            )
            for fold, recipe in zip(folds, recipes)
        ]

    @contextmanager
    def validator(self, folded_df: DataFrame) -> Iterator[Validator]:
        folds = self.folds(folded_df)
        n_classes = len(folds[0].classes)
        caches = {fold.number: _SplitCache() for fold in folds}

        def validate(trials: Sequence[Hyperparams]) -> list[list[dict]]:
            trees = self._grow(rows, folds, trials, caches)
            views = rows.views

            def compute_confusion_matrices(block: Block) -> dict:
                counts = {}
                for fold, view in views.items():
                    held_out = select_rows(block, block["fold"] == fold)
                    slots = view(held_out)
                    for trial in range(len(trials)):
                        nodes = trees[fold, trial]
                        predictions = nodes["answer"][
                            TreeRouter(view.layout, nodes).leaves(slots, 1)[0]
                        ]
                        counts[fold, trial] = confusion_matrix(
                            held_out["label"], predictions, n_classes
                        )
                return counts

            counts = rows.blocks.total(compute_confusion_matrices)
            return [
                [fold_scores(counts[fold.number, trial], True) for fold in folds]
                for trial in range(len(trials))
            ]

        with self._prepared(folds) as (_, rows):
            yield validate

    @contextmanager
    def _prepared(
        self, folds: Sequence[Fold]
    ) -> Iterator[tuple[list[Recipe], BinnedRows]]:
        tasks = [partial(tree_recipe, fold.train, self.features) for fold in folds]
        recipes = run_concurrently(folds[0].rows.sparkSession, tasks)
        with binned_rows(self, folds, recipes, self.n_bins) as rows:
            yield recipes, rows

    def _grow(
        self,
        rows: BinnedRows,
        folds: Sequence[Fold],
        trials: Sequence[Hyperparams],
        caches: dict[int, _SplitCache] | None = None,
    ) -> dict[tuple[int, int], np.ndarray]:
        """Return the pruned tree for each fold and trial, reusing and updating ``caches``."""
        if min(params["cp"] for params in trials) <= 0:
            raise ValueError("cp must be above 0, as it bounds the size of the tree")
        specs = {
            (fold.number, trial): gini.TreeGroupSpec(
                fold.number, np.ones(len(fold.classes)), **params
            )
            for fold in folds
            for trial, params in enumerate(trials)
        }
        caches = caches or {fold.number: _SplitCache() for fold in folds}
        _compute_uncached_splits(
            rows,
            [
                _get_least_restrictive_spec([s for s in specs.values() if s.fold == f])
                for f in caches
            ],
            caches,
        )
        _compute_uncached_splits(rows, list(specs.values()), caches)
        return {
            key: prune_tree(caches[spec.fold].trunk(spec)[0], spec.cp)
            for key, spec in specs.items()
        }
