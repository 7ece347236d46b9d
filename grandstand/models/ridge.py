"""Ridge regression for multiple labels with shared features, fitted in a single pass over the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from grandstand.functions.numeric import RELATIVE_TOLERANCE


def _compute_gram_matrices(
    df: DataFrame, features: Sequence[Column | str], labels: Sequence[Column | str]
) -> np.ndarray:
    """Compute the Gram matrix of (1, features, label) for each label, over the rows where that label is not null."""
    n_features = len(features)
    n_terms = 1 + len(features) + len(labels)
    shape = (len(labels), n_features + 2, n_features + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_grams = np.zeros(shape)
        for batch in batches:
            flat_values = (
                batch["terms"].flatten().to_numpy(zero_copy_only=False, writable=True)
            )
            terms = flat_values.reshape(-1, n_terms).T
            # Multiply the rows with no missing labels once and reuse the result for every label.
            has_missing_label = np.isnan(terms[n_features + 1 :]).any(axis=0)
            incomplete_terms, terms[:, has_missing_label] = (
                terms[:, has_missing_label],
                0,
            )
            shared_gram = terms @ terms.T
            for label_index, gram in enumerate(partial_grams, start=n_features + 1):
                term_indices = [*range(n_features + 1), label_index]
                labeled_terms = incomplete_terms[
                    np.ix_(term_indices, ~np.isnan(incomplete_terms[label_index]))
                ]
                gram += (
                    shared_gram[np.ix_(term_indices, term_indices)]
                    + labeled_terms @ labeled_terms.T
                )
        yield pa.record_batch(
            {"cell": np.arange(partial_grams.size), "part": partial_grams.ravel()}
        )

    # Spark converts one array column to Arrow much faster than the equivalent separate columns.
    terms_df = df.select(array(lit(1.0), *features, *labels).alias("terms"))
    partial_sums_df = terms_df.mapInArrow(aggregate_partition, "cell long, part double")
    grams = np.zeros(shape)
    for flat_index, total in (
        partial_sums_df.groupBy("cell").agg(F.sum("part")).collect()
    ):
        grams.flat[flat_index] = total
    return grams


def _solve_ridge(gram: np.ndarray, penalty: float) -> list[float]:
    moments = gram / max(gram[0, 0], 1)
    means = moments[0, 1:]
    second_moments = moments[1:, 1:]
    covariance = second_moments - np.outer(means, means)
    variance = covariance.diagonal()
    has_variance = variance > RELATIVE_TOLERANCE * second_moments.diagonal()
    slopes = np.zeros(len(means) - 1)
    if has_variance[-1]:
        active_indices = np.flatnonzero(has_variance[:-1])
        ridge = np.diag(variance[active_indices] * penalty / np.sqrt(variance[-1]))
        slopes[active_indices] = np.linalg.solve(
            covariance[np.ix_(active_indices, active_indices)] + ridge,
            covariance[active_indices, -1],
        )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def fit_ridge_models(
    df: DataFrame,
    features: Sequence[Column | str],
    labels: Sequence[Column | str],
    penalty: float,
) -> list[list[float]]:
    """Return the intercept and slopes for each label.

    Matches ``LinearRegression(regParam=penalty)``, which needs two passes per label. All columns must be
    doubles, and only labels may be null. A label with no non-null values gets all-zero coefficients.
    """
    return [
        _solve_ridge(gram, penalty)
        for gram in _compute_gram_matrices(df, features, labels)
    ]
