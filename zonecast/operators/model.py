"""The demand model: gradient-boosted regression trees over the zone and the numeric features.

Each tree requires several passes over the training data. Boosting is therefore initialized with each
row's expected demand rather than a constant, so a few trees achieve what would otherwise take hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, count_if, expr, isnull

from zonecast.config import DEFAULTS, TARGET, ZONE, FeatureConfig, ModelConfig
from zonecast.errors import DataError
from zonecast.functions.numeric import finite_or_null, finite_or_null_sql, parameter_sql
from zonecast.operators.boosting import Boosted, boost, boost_each, split_thresholds
from zonecast.operators.ensembles import spark_ensemble
from zonecast.operators.lookup import can_broadcast, broadcast_or_salted_join
from zonecast.session import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    materialize,
    task_count,
)

# Use few tasks to prepare small datasets, and enough for large ones that each task can sort in memory.
MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 2_000_000
# Split thresholds are sampled from a pool of roughly one to two times this many rows. Trees are fit on all rows.
POOL_ROWS = 300_000

ZONE_LEVELS = "zone_id bigint, hour_of_day int, is_weekend int, level double, usual_history double"
CATEGORY_LEVELS = "input string, category string, level double"
_LEVEL_KEY = [ZONE, "hour_of_day", "is_weekend"]
# Index of a level in its zone's array; usual_history is at the next index. Each array is the size of a few narrow rows.
_LEVEL_PLACE = "if(hour_of_day BETWEEN 0 AND 23 AND is_weekend IN (0, 1), int(4 * hour_of_day + 2 * is_weekend), null)"
_LEVEL_PLACES, _ROWS_PER_ARRAY = 96, 3
_PREPARATION = attrgetter("categorical_inputs", "max_bins", "row_share", "seed")


def _with_recent_demand(rows: DataFrame, history_inputs: Sequence[str]) -> DataFrame:
    """Add ``_recent``, the mean of a row's finite lags and rolling means; null if it has none."""
    total = " + ".join(
        f"zeroifnull({finite_or_null_sql(name)})" for name in history_inputs
    )
    count = " + ".join(
        f"int({finite_or_null_sql(name)} IS NOT NULL)" for name in history_inputs
    )
    return rows.withColumn("_recent", expr(f"try_divide({total}, {count})")).withColumn(
        "_recent", finite_or_null("_recent")
    )


@dataclass(frozen=True)
class InputEncoder:
    """Encodes input columns as the feature vector that the trees were trained on.

    Regression trees split a categorical feature best when its values are ordered by target. The zone is
    therefore target-encoded as its *expected demand*: its mean training demand for that hour and day type
    (weekday or weekend), scaled by the row's recent demand relative to the training average. Unseen zones
    fall back to their recent demand. This keeps the zones in a lookup table rather than in the trees,
    which would otherwise grow with the number of zones. Other categories are encoded as their mean
    training demand, with the global mean for null or unseen values.

    Spark's trees do not support missing values. A missing lag or rolling mean is imputed with the mean
    of the row's other history features, and any other feature with its training mean.
    """

    inputs: tuple[str, ...]
    history_inputs: tuple[str, ...]
    categories: tuple[str, ...]
    training_means: dict[str, float]
    zone_levels: DataFrame
    category_levels: DataFrame
    n_levels: int

    @cached_property
    def _level_arrays(self) -> DataFrame | None:
        """Levels packed into one array per zone, if only then broadcastable. They are already single precision."""
        if can_broadcast(self.n_levels):
            return None
        indexed = self.zone_levels.withColumn("place", expr(_LEVEL_PLACE))
        n_zones, n_unindexed = indexed.agg(
            count_distinct(ZONE), count_if(isnull("place"))
        ).first()
        if n_unindexed or not can_broadcast(n_zones * _ROWS_PER_ARRAY):
            return None
        level_map = expr(
            "map_from_entries(collect_list(struct(place, array(float(level), float(usual_history)))))"
        )
        array_sql = f"transform(sequence(0, {_LEVEL_PLACES - 1}), i -> try_element_at(known, i - i % 2)[i % 2])"
        return materialize(
            indexed.groupBy(ZONE)
            .agg(level_map.alias("known"))
            .selectExpr(ZONE, f"{array_sql} AS _levels")
        )

    def _with_levels(self, rows: DataFrame) -> DataFrame:
        if self._level_arrays is None:
            return broadcast_or_salted_join(
                rows, self.zone_levels, self.n_levels, _LEVEL_KEY
            )
        level, usual_history = (
            expr(f"_levels[{_LEVEL_PLACE} + {offset}]").cast("double")
            for offset in (0, 1)
        )
        joined = rows.join(broadcast(self._level_arrays), ZONE, "left")
        return joined.withColumns({"level": level, "usual_history": usual_history})

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the feature array ``_features`` and the expected demand ``_expected``."""
        mean_sql = {
            name: parameter_sql(f"{value!r}D", "level")
            for name, value in self.training_means.items()
        }
        scaled_level = finite_or_null_sql(
            "level * greatest(ifnull(try_divide(_recent + 1, usual_history + 1), 1), 0)"
        )
        enriched = (
            _with_recent_demand(self._with_levels(rows), self.history_inputs)
            .withColumn(
                "_recent", expr(f"coalesce(_recent, usual_history, {mean_sql[TARGET]})")
            )
            .withColumn("_expected", expr(f"coalesce({scaled_level}, _recent)"))
        )
        fill_values = {**mean_sql, **dict.fromkeys(self.history_inputs, "_recent")}
        encoded = {
            name: f"coalesce({finite_or_null_sql(name)}, {value})"
            for name, value in fill_values.items()
        }
        for name in self.categories:
            levels = self.category_levels.filter(col("input") == name).drop("input")
            enriched = enriched.withColumn("_category", col(name).cast("string"))
            enriched = broadcast_or_salted_join(
                enriched,
                levels.toDF("_category", f"_level_{name}"),
                self.n_levels,
                ["_category"],
            )
            encoded[name] = f"coalesce(_level_{name}, {mean_sql[TARGET]})"
        features_sql = ", ".join(
            "_expected" if name == ZONE else encoded[name] for name in self.inputs
        )
        return enriched.select(
            *rows.columns,
            "_expected",
            expr(f"array({features_sql})").alias("_features"),
        )


@dataclass(frozen=True)
class DemandModel:
    """A trained tree ensemble and its input encoder.

    When trained with a patience above 1, ``curve`` holds the training and validation RMSE of every iteration tried.
    """

    encoder: InputEncoder
    trees: GBTRegressionModel
    config: ModelConfig
    curve: tuple[tuple[float, float], ...] = ()

    def predict(self, rows: DataFrame, name: str = "predicted_demand") -> DataFrame:
        """Add predictions as column ``name``, replacing any existing column with that name."""
        scored = self.trees.transform(
            self.encoder.encode(rows).withColumn(
                "_features", array_to_vector("_features")
            )
        )
        return scored.withColumn(name, expr("_expected + _correction")).drop(
            "_features", "_expected", "_correction"
        )


def _stable_mean(name: str) -> Column:
    """Return the mean rounded to single precision, since its last digits depend on summation order."""
    return expr(finite_or_null_sql(f"double(float(avg({finite_or_null_sql(name)})))"))


def _preparation_task_count(spark: SparkSession, n_rows: int) -> int:
    return max(
        1,
        min(
            math.ceil(n_rows / MIN_TASK_ROWS),
            max(task_count(spark), n_rows // MAX_TASK_ROWS),
        ),
    )


def _fit_category_encoding(
    train: DataFrame, categories: Sequence[str]
) -> tuple[DataFrame, int]:
    if not categories:
        return create_local_dataframe(train.sparkSession, [], CATEGORY_LEVELS), 0
    as_strings = train.select(
        TARGET, *(col(name).cast("string") for name in categories)
    )
    by_category = as_strings.unpivot(
        TARGET, list(categories), "input", "category"
    ).groupBy("input", "category")
    levels = materialize(by_category.agg(_stable_mean(TARGET).alias("level")))
    return levels, levels.count()


def _fit_zone_encoding(
    train: DataFrame, history_inputs: Sequence[str]
) -> tuple[DataFrame, int]:
    by_level = _with_recent_demand(train, history_inputs).groupBy(_LEVEL_KEY)
    levels = materialize(
        by_level.agg(
            _stable_mean(TARGET).alias("level"),
            _stable_mean("_recent").alias("usual_history"),
        )
    )
    return levels, levels.count()


def _build_examples(
    encoder: InputEncoder, rows: DataFrame, n_sort_partitions: int = 0
) -> DataFrame:
    """Encode rows for :func:`boost`. If ``n_sort_partitions`` is set, also sort them for deterministic sampling."""
    rows = encoder.encode(rows).selectExpr(
        "_features", f"{TARGET} - _expected AS _residual", "_validation", "_order"
    )
    columns = (
        *(f"_features[{slot}] AS x{slot}" for slot in range(len(encoder.inputs))),
        "_residual",
        "_validation",
    )
    if not n_sort_partitions:
        return rows.selectExpr(*columns)
    partitioned = rows.withColumn(
        "_features", array_to_vector("_features")
    ).repartition(n_sort_partitions)
    ordered = partitioned.sortWithinPartitions("_order").withColumn(
        "_features", vector_to_array("_features")
    )
    return checkpoint(ordered.selectExpr(*columns))


def _build_examples_and_thresholds(
    encoder: InputEncoder, rows: DataFrame, n_train: int, config: ModelConfig
) -> tuple[DataFrame, list[np.ndarray]]:
    """Encode all rows as examples and compute the candidate split thresholds.

    Only sampling needs a deterministic order, so for large datasets only a pool selected by row hash is sorted.
    All rows are sorted if the trees also subsample rows, or if duplicate rows, which share a hash, skew the pool.
    """
    spark = rows.sparkSession
    modulus = n_train // max(POOL_ROWS, 2 * config.max_bins**2)
    if modulus > 1 and config.row_share >= 1:
        sampled = rows.filter(
            f"NOT _validation AND _order % {parameter_sql(str(modulus), ZONE)} = 0"
        )
        pool = _build_examples(
            encoder, sampled, _preparation_task_count(spark, n_train // modulus)
        )
        if math.isclose(pool_size := pool.count(), n_train / modulus, rel_tol=0.1):
            return _build_examples(encoder, rows), split_thresholds(
                pool.drop("_residual", "_validation"), pool_size, config
            )
    examples = _build_examples(encoder, rows, _preparation_task_count(spark, n_train))
    inputs = examples.filter("NOT _validation").drop("_residual", "_validation")
    return examples, split_thresholds(inputs, n_train, config)


class _TrainingSet(NamedTuple):
    """Encoded training data. The only model settings it depends on are those in ``_PREPARATION``."""

    encoder: InputEncoder
    examples: DataFrame
    thresholds: list[np.ndarray]
    n_train: int

    def model(self, boost_result: Boosted, config: ModelConfig) -> DemandModel:
        """Build a model from trees fitted on this training set."""
        fitted_trees, curve = boost_result
        ensemble = spark_ensemble(
            self.examples.sparkSession, fitted_trees, self.thresholds
        )
        ensemble.setFeaturesCol("_features").setPredictionCol("_correction")
        return DemandModel(
            self.encoder, ensemble, config, curve if config.patience > 1 else ()
        )


def _prepare_training_set(
    train: DataFrame,
    validation: DataFrame,
    features: FeatureConfig,
    config: ModelConfig,
) -> _TrainingSet:
    spark = train.sparkSession
    numeric_columns = (*features.numeric_inputs, TARGET)
    categories = tuple(name for name in config.categorical_inputs if name != ZONE)
    (
        (n_train, *means),
        (zone_levels, n_zone_levels),
        (category_levels, n_categories),
        validation_is_empty,
    ) = run_concurrently(
        spark,
        train.agg(F.count("*"), *map(_stable_mean, numeric_columns)).first,
        lambda: _fit_zone_encoding(train, features.history_columns),
        lambda: _fit_category_encoding(train, categories),
        validation.isEmpty,
    )
    if not n_train:
        raise DataError("there are no rows to train on")
    inputs = tuple(dict.fromkeys((*features.inputs, *categories)))
    n_levels = n_zone_levels + n_categories
    means = {
        name: mean or 0.0 for name, mean in zip(numeric_columns, means, strict=True)
    }
    encoder = InputEncoder(
        inputs,
        features.history_columns,
        categories,
        means,
        zone_levels,
        category_levels,
        n_levels,
    )

    columns = [*inputs, TARGET]
    eval_set = train if validation_is_empty else validation
    rows = train.selectExpr(*columns, "false AS _validation").union(
        eval_set.selectExpr(*columns, "true")
    )
    rows = rows.selectExpr("*", "xxhash64(*) AS _order")
    return _TrainingSet(
        encoder,
        *_build_examples_and_thresholds(encoder, rows, n_train, config),
        n_train,
    )


def fit_model(
    train: DataFrame,
    validation: DataFrame,
    features: FeatureConfig = DEFAULTS.features,
    config: ModelConfig = DEFAULTS.model,
) -> DemandModel:
    """Fit a model of ``trip_count`` on ``train``, using ``validation`` only for early stopping.

    If ``validation`` is empty, early stopping uses the training error. Rows are sampled from a sorted
    checkpoint, so the same data produces the same trees even after a task failure.
    """
    dataset = _prepare_training_set(train, validation, features, config)
    return dataset.model(
        boost(dataset.examples, dataset.thresholds, dataset.n_train, config), config
    )


def fit_models(
    train: DataFrame,
    validation: DataFrame,
    features: FeatureConfig,
    configs: Sequence[ModelConfig],
) -> list[DemandModel]:
    """Fit one model per config, as in :func:`fit_model`. Configs that differ only in tree settings share prepared data."""
    models: dict[int, DemandModel] = {}
    for config_index, config in enumerate(configs):
        if config_index not in models:
            config_group = {
                index: other
                for index, other in enumerate(configs)
                if _PREPARATION(other) == _PREPARATION(config)
            }
            dataset = _prepare_training_set(train, validation, features, config)
            boost_results = boost_each(
                dataset.examples,
                dataset.thresholds,
                dataset.n_train,
                list(config_group.values()),
            )
            builders = (
                partial(dataset.model, *args)
                for args in zip(boost_results, config_group.values(), strict=True)
            )
            models.update(
                zip(
                    config_group,
                    run_concurrently(train.sparkSession, *builders),
                    strict=True,
                )
            )
    return [models[index] for index in range(len(configs))]
