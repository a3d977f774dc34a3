"""Jobs that fit an encoder on the labelled stops and apply it to the training and holdout sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stopwise import presets
from stopwise.functions.sql import literal, quoted
from stopwise.operators import levels, recipes
from stopwise.operators.classes import drop_missing_target
from stopwise.operators.columns import numeric_columns, text_columns
from stopwise.operators.encoding import (
    ONE_HOT_LAYOUTS,
    OneHot,
    Pool,
    Scale,
    TargetEncode,
    with_class_index,
)
from stopwise.plans.inputs import SurveyWaves, read_survey, standardize_target_column
from stopwise.sources.tables import read_table

_ROW_ID_COLUMNS = ("source", presets.STOP_KEY)


def _get_text_features(waves: SurveyWaves) -> list[str]:
    return text_columns(waves.train, exclude=[presets.STOP_KEY, presets.TARGET])


def _nullify_dropped_columns(
    waves: SurveyWaves, recipe: recipes.Recipe, columns: Sequence[str]
) -> list[str]:
    """Return select expressions for ``columns``, with typed nulls for those the recipe drops."""
    dtypes = dict(waves.train.dtypes) | dict.fromkeys(
        numeric_columns(waves.train), "double"
    )
    return [
        (
            f"CAST(NULL AS {dtypes[name]}) AS {quoted(name)}"
            if name in recipe.dropped
            else quoted(name)
        )
        for name in columns
    ]


def level_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare levels and classes between training and holdout data to find unseen categories."""
    waves = SurveyWaves.read(spark, data_dir)
    columns = text_columns(waves.train, exclude=[presets.STOP_KEY])
    return levels.level_differences(waves.train, waves.holdout, columns)


def sanitize_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every class and level a safe, unique name for use in column names."""
    stops_df = read_table(spark, data_dir, "model_stops")
    return levels.sanitize_levels(
        stops_df, text_columns(stops_df, exclude=[presets.STOP_KEY])
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode travel modes as label indices fitted on the training set, and decode them again."""
    waves = SurveyWaves.read(spark, data_dir)
    return with_class_index(waves.both, waves.train, presets.TARGET).selectExpr(
        *_ROW_ID_COLUMNS,
        f"{presets.TARGET} AS label",
        "class_number AS label_index",
        f"IF(class_number IS NULL, NULL, {presets.TARGET}) AS decoded",
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stop's active one-hot indices in each of the three layouts used by the models."""
    waves = SurveyWaves.read(spark, data_dir)
    one_hot = OneHot.fit(
        waves.train, levels.count_levels(waves.train, _get_text_features(waves))
    )
    structs_sql = ", ".join(
        f"struct({literal(encoder.layout)}, {encoder.width}, array_remove({encoder.positions_sql}, -1))"
        for encoder in (replace(one_hot, layout=layout) for layout in ONE_HOT_LAYOUTS)
    )
    inline_sql = f"inline(array({structs_sql})) AS (layout, width, ones)"
    return one_hot.with_ranks(waves.both).selectExpr(*_ROW_ID_COLUMNS, inline_sql)


def lump_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool levels that are rare in the training set into a single level to reduce cardinality."""
    waves = SurveyWaves.read(spark, data_dir)
    columns = _get_text_features(waves)
    pooler = Pool.fit(levels.count_levels(waves.train, columns))
    return pooler.transform(
        waves.both.selectExpr(*_ROW_ID_COLUMNS, *map(quoted, columns))
    )


def standardize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the numeric features with training statistics only."""
    waves = SurveyWaves.read(spark, data_dir)
    columns = numeric_columns(waves.train)
    scaler = Scale.fit(waves.train, columns)
    return scaler.transform(
        waves.both.selectExpr(*_ROW_ID_COLUMNS, *map(quoted, columns))
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode person, destination zone and suburb using the mean label index."""
    survey_df = standardize_target_column(read_survey(spark, data_dir))
    labelled_df = drop_missing_target(survey_df, presets.TARGET)
    indexed_df = with_class_index(labelled_df, labelled_df, presets.TARGET)
    encoder = TargetEncode.fit(
        indexed_df, presets.HIGH_CARDINALITY_COLUMNS, "class_number"
    )
    id_cols = [presets.STOP_KEY, presets.ROW_NUMBER_COLUMN]
    return encoder.transform(
        survey_df.select(*id_cols, *presets.HIGH_CARDINALITY_COLUMNS)
    ).select(*id_cols, *encoder.outputs)


def mixed_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build boosting features: numerics, target-encoded high-cardinality columns and indicators."""
    waves = SurveyWaves.read(spark, data_dir)
    indexed_df = with_class_index(waves.train, waves.train, presets.TARGET)
    recipe = recipes.boosting_recipe(indexed_df, waves.features, "class_number")
    return recipe.sparse_matrix(waves.both, _ROW_ID_COLUMNS)


def forest_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build random forest features: impute with the median or mode and nullify constant columns."""
    waves = SurveyWaves.read(spark, data_dir)
    recipe = recipes.forest_recipe(waves.train, waves.features)
    feature_exprs = _nullify_dropped_columns(waves, recipe, waves.features)
    return recipe.prepare(waves.both).selectExpr(*_ROW_ID_COLUMNS, *feature_exprs)


def elastic_net_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build elastic net features: standardised numerics and one-hot indicators of pooled levels."""
    waves = SurveyWaves.read(spark, data_dir)
    candidate_cols = [presets.STOP_KEY, *waves.features]
    recipe = recipes.elastic_net_recipe(
        waves.train, candidate_cols, presets.ID_COLUMN_PATTERNS
    )
    names_sql = f"CAST({literal(recipe.one_hot.names(spark))} AS array<string>)"
    return recipe.one_hot.transform(recipe.prepare(waves.both)).selectExpr(
        *_ROW_ID_COLUMNS,
        *_nullify_dropped_columns(waves, recipe, numeric_columns(waves.train)),
        f"transform(array_remove(positions, -1), i -> {names_sql}[i]) AS indicators",
    )


def svm_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled seven-feature design matrix used to train the SVM."""
    waves = SurveyWaves.read(spark, data_dir)
    recipe = recipes.fit_svm_recipe(waves.train, presets.SVM_FEATURES)
    return recipe.dense_matrix(
        waves.both, _ROW_ID_COLUMNS, presets.SVM_FEATURES, waves.train
    )
