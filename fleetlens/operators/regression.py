"""Per-group least-squares regression using a single aggregation."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, pandas_udf

# Feature combinations with variance below this are constant up to floating-point error.
_NEGLIGIBLE_VARIANCE = 1e-11


def with_fitted_values(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Column],
    target: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the least-squares fit of `target` on `features` with an intercept.

    Each group is aggregated to its means and covariances, so only the small normal equations are
    solved in Python. Features should be of moderate magnitude. They may be constant or collinear,
    in which case the coefficients are not unique but the fitted values are.
    """

    @pandas_udf("array<double>")
    def solve_udf(feature_covs: pd.Series, target_covs: pd.Series) -> pd.Series:
        return pd.Series(map(_solve_normal_equations, feature_covs, target_covs))

    moments = df.groupBy(*keys).agg(
        avg(target).alias("_target_mean"),
        array(*map(avg, features)).alias("_means"),
        array(*(covar_pop(a, b) for a in features for b in features)).alias("among"),
        array(*(covar_pop(feature, target) for feature in features)).alias(
            "with_target"
        ),
    )
    models = moments.select(
        *keys,
        "_target_mean",
        "_means",
        solve_udf("among", "with_target").alias("_slopes")
    )
    terms = (col("_slopes")[i] * (x - col("_means")[i]) for i, x in enumerate(features))
    fitted = sum(terms, start=col("_target_mean"))
    return df.join(models, list(keys)).select(*df.columns, fitted.alias(output_col))


def _solve_normal_equations(among: np.ndarray, with_target: np.ndarray) -> np.ndarray:
    """Solve the normal equations by eigendecomposition, ignoring near-zero eigenvalues."""
    eigvals, eigvecs = np.linalg.eigh(among.reshape(len(with_target), -1))
    nonzero = eigvals > _NEGLIGIBLE_VARIANCE
    return eigvecs[:, nonzero] @ (with_target @ eigvecs[:, nonzero] / eigvals[nonzero])
