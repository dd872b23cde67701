"""Save and load a fitted forecaster with its preparation, as Parquet tables.

A saved model is a folder of four tables:

* ``coefficients`` - ``step, level, feature, weight``, one row per weight;
* ``scaler``       - ``name, mean, std``: the day-index standardisation of
  the preparation (used for model inputs such as window features);
* ``item_dictionary`` - ``item, item_id``, the ids scoring must reuse;
* ``settings``     - ``name, value`` as text: window sizes, levels, fill
  rule, day origin, item count and the fit's own settings.

Saving to a place that already holds a model replaces it for every reader:
each save writes a new version folder and then appends a record naming it,
and loading follows the latest record, so nothing is deleted and a stopped
save never leaves a half-written model in use.  Loading reads the weights
to the driver, a table whose size is fixed by the model (steps x levels x
features), never by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_demand.operators.model import FEATURES, QuantileForecaster
from spark_demand.sources.commit_log import latest_version, new_attempt, publish_version

COEFFICIENTS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("level", T.DoubleType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
SCALER_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType())]
)
DICTIONARY_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("item_id", T.IntegerType())])
SETTINGS_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])


@dataclass
class SavedModel:
    """A forecaster with the preparation it was fitted with."""

    model: QuantileForecaster
    dictionary: DataFrame
    scaler: dict
    settings: dict


def coefficients_frame(spark: SparkSession, model: QuantileForecaster) -> DataFrame:
    """The model's weights as rows ``step, level, feature, weight``."""
    rows = []
    H, Q, Fn = model.weights.shape
    for h in range(H):
        for q in range(Q):
            for f in range(Fn):
                rows.append((h + 1, float(model.levels[q]), FEATURES[f], float(model.weights[h, q, f])))
    return spark.createDataFrame(rows, COEFFICIENTS_SCHEMA)


def save_model(
    spark: SparkSession,
    path: str,
    model: QuantileForecaster,
    dictionary: DataFrame,
    scaler: dict,
    settings: dict,
) -> str:
    """Write the four model tables as a new version under ``path``; returns its folder."""
    version = new_attempt()
    folder = f"{path}/{version}"
    coefficients_frame(spark, model).coalesce(1).write.parquet(f"{folder}/coefficients")
    scaler_rows = [(name, float(m), float(s)) for name, (m, s) in scaler.items()]
    spark.createDataFrame(scaler_rows, SCALER_SCHEMA).coalesce(1).write.parquet(f"{folder}/scaler")
    dictionary.select("item", "item_id").write.parquet(f"{folder}/item_dictionary")
    settings_rows = [(str(k), str(v)) for k, v in settings.items()]
    spark.createDataFrame(settings_rows, SETTINGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/settings")
    publish_version(spark, path, version)
    return folder


def read_settings(spark: SparkSession, path: str) -> DataFrame:
    """The settings table of the latest model at ``path``."""
    return spark.read.schema(SETTINGS_SCHEMA).parquet(f"{latest_version(spark, path)}/settings")


def read_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """The coefficients table of the latest model at ``path``."""
    return spark.read.schema(COEFFICIENTS_SCHEMA).parquet(f"{latest_version(spark, path)}/coefficients")


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Restore the latest model saved by :func:`save_model` at ``path``."""
    folder = latest_version(spark, path)
    settings = {r["name"]: r["value"] for r in spark.read.schema(SETTINGS_SCHEMA).parquet(f"{folder}/settings").collect()}
    levels = tuple(float(x) for x in settings["levels"].split(","))
    horizon = int(settings["horizon_days"])
    context = int(settings["context_days"])
    weights = np.zeros((horizon, len(levels), len(FEATURES)))
    level_pos = {lv: i for i, lv in enumerate(levels)}
    feature_pos = {f: i for i, f in enumerate(FEATURES)}
    for r in spark.read.schema(COEFFICIENTS_SCHEMA).parquet(f"{folder}/coefficients").collect():
        weights[r["step"] - 1, level_pos[r["level"]], feature_pos[r["feature"]]] = r["weight"]
    scaler = {
        r["name"]: (r["mean"], r["std"])
        for r in spark.read.schema(SCALER_SCHEMA).parquet(f"{folder}/scaler").collect()
    }
    dictionary = spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{folder}/item_dictionary")
    model = QuantileForecaster(weights, levels, context, horizon, settings)
    return SavedModel(model, dictionary, scaler, settings)
