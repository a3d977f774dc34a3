"""Learners, tuned hyperparameters and search spaces for the five travel-mode models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from stopwise import presets
from stopwise.models.base import Learner
from stopwise.models.boosting import BoostedTrees
from stopwise.models.forest import RandomForest
from stopwise.models.linear import ElasticNet, KernelSvm
from stopwise.models.tree import DecisionTree
from stopwise.operators import recipes
from stopwise.plans.inputs import get_feature_columns
from stopwise.sources import workspace
from stopwise.tuning.bayes import BayesSearch, Range
from stopwise.tuning.search import GridSearch, Search

# Columns included alongside each prediction.
KEY_AND_TRUTH_COLUMNS = (presets.STOP_KEY, f"{presets.TARGET} AS truth")

# Best hyperparameters from previous searches on the full survey.
TUNED_PARAMS = {
    "random_forest": {"mtry": 18, "min_n": 2, "trees": 600},
    "elastic_net": {"penalty": 0.000013, "mixture": 0.36},
    "svm": {"cost": 4.0, "gamma": 0.05},
    "decision_tree": {"cp": 0.0001, "max_depth": 22, "minbucket": 25},
    "boosted_trees": {"max_depth": 15, "eta": 0.3, "rounds": 100, "patience": 10},
}

ELASTIC_NET_SEARCH = BayesSearch(
    {"penalty": Range(0.00001, 0.01, "log"), "mixture": Range(0, 1)},
    objective="macro_f1",
    n_initial=5,
    n_guided=11,
)

TREE_SEARCH = BayesSearch(
    {
        "cp": Range(0.0001, 0.1, "log"),
        "max_depth": Range(5, 30, "integer"),
        "minsplit": Range(10, 50, "integer"),
        "minbucket": Range(5, 25, "integer"),
    },
    objective="macro_f1",
    n_initial=5,
    n_guided=17,
    kappa=2.576,
    caps={"minbucket": ("minsplit", 3)},
    batch=6,
)

BOOSTING_SEARCH = BayesSearch(
    {
        "max_depth": Range(3, 15, "integer"),
        "eta": Range(0.001, 0.5),
        "subsample": Range(0.5, 1),
        "colsample_bytree": Range(0.5, 1),
        "min_child_weight": Range(1, 15),
        "gamma": Range(0, 10),
    },
    objective="macro_f1",
    n_initial=7,
    n_guided=15,
    kappa=2.576,
    fixed={"rounds": 100, "patience": 10},
    batch=8,
)

BOOSTING_RANDOM_SEARCH = GridSearch(
    {
        "max_depth": (3, 5, 7),
        "eta": (0.01, 0.05, 0.1),
        "subsample": (0.7, 0.9),
        "colsample_bytree": (0.7, 0.9),
        "min_child_weight": (1.0, 3.0),
        "gamma": (0.0, 0.1),
        "rounds": (200,),
        "patience": (20,),
    },
    objective="mlogloss",
    n_drawn=20,
)
BOOSTING_REFIT_PARAMS = {"rounds": 1000, "patience": 50}


def build_forest_search(n_features: int) -> GridSearch:
    mtry = [
        max(1, min(n_features, math.floor(k * math.sqrt(n_features)))) for k in (1, 2)
    ]
    return GridSearch(
        {"mtry": mtry, "min_n": (2, 5, 10), "trees": (300, 600)}, "weighted_f1"
    )


def build_svm_search(n_columns: int) -> GridSearch:
    gamma = [k / max(1, n_columns) for k in (0.5, 1, 2)]
    return GridSearch({"cost": (0.5, 1.0, 2.0, 4.0), "gamma": gamma}, "macro_f1")


def get_search(model_name: str, learner: Learner, train: DataFrame) -> Search:
    """Return the hyperparameter search for a model.

    The random forest and SVM grids depend on the number of features after preprocessing.
    """
    if model_name == "random_forest":
        return build_forest_search(
            len(recipes.forest_recipe(train, learner.features).sources)
        )
    if model_name == "svm":
        return build_svm_search(recipes.fit_svm_recipe(train, learner.features).width)
    return {
        "elastic_net": ELASTIC_NET_SEARCH,
        "decision_tree": TREE_SEARCH,
        "boosted_trees": BOOSTING_SEARCH,
    }[model_name]


def build_learner(
    model_name: str, stops_df: DataFrame, key: str = presets.STOP_KEY
) -> Learner:
    """Build the named learner, with all columns except keys and target as candidate features."""
    features = [name for name in get_feature_columns(stops_df) if name != key]
    learner_args = (presets.TARGET, key, features)
    return {
        "random_forest": RandomForest(*learner_args),
        "elastic_net": ElasticNet(
            *learner_args, id_patterns=presets.ID_COLUMN_PATTERNS
        ),
        "svm": KernelSvm(
            presets.TARGET, key, [f for f in presets.SVM_FEATURES if f in features]
        ),
        "decision_tree": DecisionTree(*learner_args),
        "boosted_trees": BoostedTrees(*learner_args),
    }[model_name]


def get_model_store_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the directory where models are persisted across runs."""
    return out_dir or f"{workspace.get_shared_folder(spark)}/stopwise/results"
