"""Out-of-fold predictions from a linear model with one offset per category.

The model is ridge regression on a few numeric features and a one-hot encoded category. All folds
are fitted from one aggregation. The offsets are eliminated from the normal equations inside Spark,
so the collected matrix scales only with the number of numeric features, not rows or categories.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.operators.joins import lookup_join
from sealframe.sources.scratch import materialize

_NUM_FOLDS = 5

# L2 penalty: shrinks each slope and offset toward zero, like this many pseudo-observations.
_RIDGE_PENALTY = 1


def with_held_out_prediction(
    df: DataFrame,
    output_col: str,
    key: str,
    label: Column,
    numbers: Sequence[Column],
    category: str,
) -> DataFrame:
    """Add a prediction of `label` from a model trained without the rows sharing this row's `key`.

    The numeric features and category may be null. Predictions are clipped to the range of the
    training labels, and are null only if there is no other key to train on.
    """
    features = [F.lit(1.0)]
    for feature in numbers:
        features += [F.coalesce(feature, F.lit(0)), F.isnull(feature).cast("int")]
    num_features = len(features)
    features_df = df.withColumns(
        {"_x": F.array(*features), "_y": label, "_group": F.xxhash64(category)}
    )

    # With very few keys, all of them may hash to the same fold. If so, retry with the next seed.
    for seed in count():
        folds_df = features_df.withColumn(
            "_fold", F.pmod(F.xxhash64(key, F.lit(seed)), _NUM_FOLDS)
        )
        training_sums = materialize(_compute_training_sums(folds_df, num_features))
        models = _fit_fold_models(training_sums, num_features)
        if len(models) == _NUM_FOLDS:
            break
        if df.select(key).distinct().count() < 2:
            return df.withColumn(output_col, F.lit(None).cast("double"))

    model = F.get(F.array(*(models[fold] for fold in range(_NUM_FOLDS))), "_fold")
    offsets = training_sums.withColumn("_model", model).selectExpr(
        "_fold",
        "_group",
        f"(y - {_dot_product_sql('x', num_features)}) / (x[0] + {_RIDGE_PENALTY}) AS _offset",
    )
    prediction_sql = f"{_dot_product_sql('_x', num_features)} + coalesce(_offset, 0)"
    return (
        lookup_join(folds_df, offsets, ["_fold", "_group"])
        .withColumn("_model", model)
        .withColumn(
            output_col,
            F.expr(f"greatest(_model.lowest, least(_model.highest, {prediction_sql}))"),
        )
        .select(*df.columns, output_col)
    )


def _compute_training_sums(folds_df: DataFrame, num_features: int) -> DataFrame:
    """Compute sufficient statistics per fold and category, aggregated over all *other* folds."""
    features = [f"_x[{i}]" for i in range(num_features)]
    terms = {
        "x": features,
        "xy": [f"{x} * _y" for x in features],
        "xx": [f"{a} * {b}" for a in features for b in features],
    }
    fold_sums = folds_df.groupBy("_fold", "_group").agg(
        *(_sums(products).alias(name) for name, products in terms.items()),
        F.sum("_y").alias("y"),
        F.min("_y").alias("lowest"),
        F.max("_y").alias("highest"),
    )
    elements = {
        name: [f"{name}[{i}]" for i in range(len(terms[name]))] for name in terms
    }
    other_folds = F.expr(
        f"explode(array_remove(sequence(0L, {_NUM_FOLDS - 1}), _fold))"
    )
    return (
        fold_sums.withColumn("_fold", other_folds)
        .groupBy("_fold", "_group")
        .agg(
            *(_sums(exprs).alias(name) for name, exprs in elements.items()),
            F.sum("y").alias("y"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _sums(terms: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")


def _fit_fold_models(training_sums: DataFrame, num_features: int) -> dict[int, Column]:
    """Return each fold's model: its `weights`, and its `lowest` and `highest` training label."""
    regularized_count = f"(x[0] + {_RIDGE_PENALTY})"
    matrix = [
        f"xx[{i * num_features + j}] - x[{i}] * x[{j}] / {regularized_count}"
        for i in range(num_features)
        for j in range(num_features)
    ]
    vector = [
        f"xy[{i}] - x[{i}] * y / {regularized_count}" for i in range(num_features)
    ]
    equations = training_sums.groupBy("_fold").agg(
        _sums(matrix), _sums(vector), F.min("lowest"), F.max("highest")
    )
    penalties = np.diag([0] + [_RIDGE_PENALTY] * (num_features - 1))
    return {
        fold: F.struct(
            F.lit(
                np.linalg.solve(
                    np.reshape(a, (num_features, num_features)) + penalties, b
                )
            ).alias("weights"),
            F.lit(min_label).alias("lowest"),
            F.lit(max_label).alias("highest"),
        )
        for fold, a, b, min_label, max_label in equations.collect()
    }


def _dot_product_sql(features_col: str, num_features: int) -> str:
    return (
        "("
        + " + ".join(
            f"_model.weights[{i}] * {features_col}[{i}]" for i in range(num_features)
        )
        + ")"
    )
