"""Shared helpers for supervised models: time-based splitting, categorical encoding and logistic regression."""

import math
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
)

from footfall.functions.clock import timestamp_ntz_literal
from footfall.functions.numbers import total
from footfall.operators.skew import Lookup
from footfall.workspace import snapshot

# Default train/test split date: the first day excluded from training.
DEFAULT_CUTOFF = date(2025, 6, 23)

# Pseudo-count used to smooth each category's positive rate toward the overall rate.
_PRIOR_EXAMPLES = 20


def before(time_column: str, cutoff: date) -> Column:
    """Return a predicate that is true when ``time_column`` is before the start of ``cutoff``."""
    return col(time_column) < timestamp_ntz_literal(datetime.combine(cutoff, time.min))


def _base_rate(positives: int, examples: int) -> float:
    """Return the positive rate, Laplace-smoothed so that it is never 0 or 1."""
    return (positives + 1) / (examples + 2)


def encode_weight_of_evidence(
    df: DataFrame, training: DataFrame, categorical_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Replace categorical columns with their weight of evidence: the log-odds each value adds in ``training``.

    Values not seen in training are encoded as 0.
    """
    counts = snapshot(
        training.unpivot(label_col, list(categorical_cols), "feature", "category")
        .groupBy("feature", "category")
        .agg(count("*").alias("examples"), count_if(label_col).alias("positives")),
        examples=total("examples"),
        positives=total("positives"),
    )
    base_rate = _base_rate(**counts.metrics)
    positives = col("positives") + _PRIOR_EXAMPLES * base_rate
    woe = log(positives / (col("examples") + _PRIOR_EXAMPLES - positives)) - math.log(
        base_rate / (1 - base_rate)
    )
    weights = counts.frame.select("feature", "category", woe.alias("evidence"))
    for name in categorical_cols:
        keyed_df = df.withColumns({"feature": lit(name), "category": col(name)})
        joined_df = Lookup(keyed_df, ["feature", "category"], counts.bytes).join(
            weights, "left"
        )
        df = joined_df.withColumn(name, coalesce("evidence", lit(0.0))).drop(
            *weights.columns
        )
    return df


def fit_logistic(
    training: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over numeric ``feature_cols``.

    Returning an expression avoids a UDF at scoring time. Null features are treated as 0. Falls back to
    the base rate if the training data doesn't contain both classes.
    """
    values = [expr(f"coalesce(CAST(`{name}` AS DOUBLE), 0D)") for name in feature_cols]
    examples = snapshot(
        training.select(*feature_cols, label_col), positives=count_if(label_col)
    )
    if examples.metrics["positives"] in (0, examples.rows):
        return lit(_base_rate(examples.metrics["positives"], examples.rows))
    vectors = examples.frame.select(
        array_to_vector(array(*values)), col(label_col).cast("double")
    )
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(
        vectors.toDF("features", "label")
    )
    terms = (
        weight * value
        for weight, value in zip(model.coefficients.toArray().tolist(), values)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))
