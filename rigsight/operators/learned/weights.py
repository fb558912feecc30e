"""Fitted weights as a table: save them, load them, and refit only when the rows have changed.

The table has one row for each model, epoch and weight array, with the epoch's losses.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators.learned.fitting import FitResult
from rigsight.session import path_exists, work_root

WEIGHTS_SCHEMA = pa.schema([
    ("model", pa.string()), ("epoch", pa.int32()), ("train_loss", pa.float64()), ("held_out_loss", pa.float64()),
    ("part", pa.string()), ("shape", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64())),
])


def save_fit(spark: SparkSession, result: FitResult, path: str) -> None:
    """Write the weights and losses of every epoch to ``path``."""
    rows = []
    for model, epochs in result.epochs.items():
        held_out = result.held_out.get(model) or [None] * len(epochs)
        for epoch, (weights, loss, held) in enumerate(zip(epochs, result.losses[model], held_out)):
            rows += [(model, epoch, loss, held, part, value.shape, value.ravel()) for part, value in weights.items()]
    columns = zip(*rows) if rows else [()] * len(WEIGHTS_SCHEMA)
    table = pa.Table.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, WEIGHTS_SCHEMA.types)], schema=WEIGHTS_SCHEMA)
    spark.createDataFrame(table).write.mode("overwrite").parquet(path)


def load_fit(spark: SparkSession, path: str) -> FitResult:
    """The fit saved at ``path``.  Its size depends on the models and epochs, not on the rows they saw."""
    result = FitResult(specs={})
    for row in spark.read.parquet(path).orderBy("model", "epoch").toArrow().to_pylist():
        epochs = result.epochs.setdefault(row["model"], [])
        if len(epochs) == row["epoch"]:
            epochs.append({})
            result.losses.setdefault(row["model"], []).append(row["train_loss"])
            if row["held_out_loss"] is not None:
                result.held_out.setdefault(row["model"], []).append(row["held_out_loss"])
        epochs[-1][row["part"]] = np.array(row["weights"], dtype=np.float64).reshape(row["shape"])
    return result


def fit_once(name: str, rows: DataFrame, fit: Callable[[], FitResult]) -> FitResult:
    """The fit for ``rows``, from the weights that this application saved for equal rows, if any.

    Equal rows are told by their number and the sum of their hashes, so a changed table is fitted anew.
    """
    spark = rows.sparkSession
    count, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    path = f"{work_root(spark)}/rigsight/weights/{spark.sparkContext.applicationId}/{name}-{count}-{total or 0}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        save_fit(spark, fit(), path)
    return load_fit(spark, path)
