"""Test fitting multiple ridge regressions in a single pass over the data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array

from grandstand.models.ridge import fit_ridge_models
from grandstand.sources.tables import store
from tests.test_scaling import collect_task_metrics


def test_single_pass_coefficients_match_separate_regressions(spark, out):
    feature_cols = ["a", "b", "twice_a", "fixed"]
    label_cols = ["whole", "gapped", "level", "absent"]
    rows = [
        (
            a,
            b,
            2 * a,
            0.3,
            3 * a - b + noise,
            5 + b * noise if a > -0.5 else None,
            1.7,
            None,
        )
        for a, b, noise in np.random.default_rng(1).normal(size=(400, 3)).tolist()
    ]
    training_df = store(
        spark.createDataFrame(
            rows, ", ".join(f"{name} double" for name in feature_cols + label_cols)
        ),
        out,
    )
    fits = []
    task_metrics = collect_task_metrics(
        spark,
        lambda: fits.extend(
            fit_ridge_models(training_df, feature_cols, label_cols, 0.05)
        ),
    )
    assert sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    ) == len(rows)

    assembled_df = training_df.withColumn(
        "features", array_to_vector(array(*feature_cols[:3]))
    )
    for label_col, coefficients in zip(label_cols[:2], fits):
        model = LinearRegression(
            labelCol=label_col, regParam=0.05, solver="normal"
        ).fit(assembled_df.dropna(subset=label_col))
        assert coefficients == pytest.approx(
            [model.intercept, *model.coefficients, 0], abs=1e-9
        )
    assert fits[2:] == [pytest.approx([1.7, 0, 0, 0, 0]), [0] * 5]
