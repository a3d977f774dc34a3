"""Model persistence, so that a fit or a hyperparameter search only has to run once."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from stopwise import __version__
from stopwise.functions.sql import quoted
from stopwise.models.base import Learner, Model
from stopwise.sources import workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its hyperparameters. ``origin`` is 'trained' or 'cached'."""

    model: Model
    settings: dict
    origin: str
    folder: str


def compute_fingerprint(df: DataFrame) -> str:
    """Return a hash of a DataFrame's schema and content that is independent of row order."""
    # xxhash64 skips nulls, so hash a null flag for each column too.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, df.columns))
    totals = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(28)))"
    ).first()
    return compute_signature(df.dtypes, *map(str, totals))


def compute_signature(*parts: object) -> str:
    """Return a short hash of the package version and the given JSON values or dataclasses."""
    payload = json.dumps([__version__, *parts], default=asdict, sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def load_result(spark: SparkSession, learner: Learner, folder: str) -> FitResult | None:
    """Load the latest result in ``folder``, or return None if it is missing or incomplete."""
    version_path = workspace.latest_version_path(spark, folder)
    artifacts = ("model", "settings.json")
    if version_path is None or not all(
        workspace.exists(spark, f"{version_path}/{name}") for name in artifacts
    ):
        return None
    model = learner.model_type.load(spark, f"{version_path}/model")
    return FitResult(
        model,
        workspace.read_json(spark, f"{version_path}/settings.json"),
        "cached",
        version_path,
    )


def fit_or_load(
    spark: SparkSession,
    learner: Learner,
    folder: str,
    fit: Callable[[str], tuple[Model, dict]],
    force: bool = False,
) -> FitResult:
    """Load the cached result from ``folder``, or call ``fit`` and save its result.

    ``fit`` receives the new version's path and may write additional artifacts there.
    """
    if not force and (cached := load_result(spark, learner, folder)):
        log.info("Reusing the model in %s", cached.folder)
        return cached
    with workspace.new_version(spark, folder) as version_path:
        model, params = fit(version_path)
        model.save(spark, f"{version_path}/model")
        workspace.write_json(spark, f"{version_path}/settings.json", params)
    log.info("Saved the model in %s", version_path)
    return FitResult(model, params, "trained", version_path)
