"""Linear models, with ridge and lasso fitted from a single distributed pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hazecast.errors import ModelUnavailable
from hazecast.functions.numbers import sql_double
from hazecast.models.base import Regressor
from hazecast.models.preparation import MIN_TRAINING_ROWS, TrainingMatrix, require_rows
from hazecast.operators.correlation import compute_pairwise_moments
from hazecast.schemas import TARGET
from hazecast.session import run_concurrently, shared_while_running, create_small_df
from hazecast.sources.files import Folder

INTERCEPT = "intercept"
RIDGE_PENALTY = 1.0
LASSO_PENALTY = 0.1

_LASSO_TOLERANCE = 1e-7
_LASSO_MAX_SWEEPS = 500_000


@dataclass(frozen=True)
class LinearModel(Regressor):
    """A linear regression model. ``means`` holds the feature means of the training data."""

    kind = "linear"

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    means: tuple[float, ...]

    @classmethod
    def from_terms(cls, terms_df: DataFrame, name: str) -> LinearModel:
        """Load model ``name`` from a DataFrame of ``model_name, term, weight, train_mean``."""
        model_df = terms_df.filter(col("model_name") == name).select(
            "term", "weight", "train_mean"
        )
        by_term = {
            term: (weight, mean) for term, weight, mean in sorted(model_df.collect())
        }
        if INTERCEPT not in by_term or len(by_term) < 2:
            raise ModelUnavailable(f"There is no saved linear model called {name!r}.")
        intercept, _ = by_term.pop(INTERCEPT)
        weights, means = zip(*by_term.values())
        return cls(tuple(by_term), weights, intercept, means)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return a ``term, weight`` row for the intercept and for each feature."""
        rows = [(INTERCEPT, self.intercept), *zip(self.features, self.weights)]
        return create_small_df(spark, rows, "term string, weight double")

    def prediction(self) -> Column:
        products = (
            f"{sql_double(w)} * `{name}`"
            for name, w in zip(self.features, self.weights)
        )
        return expr(" + ".join([sql_double(self.intercept), *products]))

    def write(self, directory: Folder) -> None:
        payload = {
            "weights": self.weights,
            "intercept": self.intercept,
            "means": self.means,
        }
        directory.write_json("linear.json", payload)

    @classmethod
    def read(cls, directory: Folder, features: tuple[str, ...]) -> LinearModel:
        payload = directory.read_json("linear.json")
        return cls(
            features,
            tuple(payload["weights"]),
            payload["intercept"],
            tuple(payload["means"]),
        )


@dataclass(frozen=True, eq=False)
class LeastSquares:
    """Means and centred cross products of the features and the label, with the label last.

    These are sufficient statistics for any penalised least-squares fit on any feature subset, so
    all fits share one pass over the data, and each only solves a features-by-features problem.
    """

    features: tuple[str, ...]
    count: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str = TARGET,
        least_rows: int = MIN_TRAINING_ROWS,
    ) -> LeastSquares:
        """Compute statistics over complete rows. Raise if there are fewer than ``least_rows``."""
        columns = [*features, label_col]
        moments = compute_pairwise_moments(df.dropna(subset=columns), columns).collect()
        pairs = {(pair.column_a, pair.column_b): pair for pair in moments}
        count = pairs[label_col, label_col].pair_count
        require_rows(count, least_rows)
        means = np.array([pairs[name, name].mean_a for name in columns])
        products = np.array([[pairs[a, b].co_moment for b in columns] for a in columns])
        return cls(tuple(features), count, means, products)

    @classmethod
    def of_matrix(cls, matrix: TrainingMatrix) -> LeastSquares:
        """Compute statistics over all labelled rows of a matrix, concurrently with its medians.

        After centring on the medians, imputed values are 0 and add nothing to any sum of products,
        so those sums can be derived from the moments of the observed values.
        """
        columns = [*matrix.features, TARGET]
        observed_moments, medians = run_concurrently(
            matrix.carried.sparkSession,
            [
                lambda: compute_pairwise_moments(
                    matrix.carried.dropna(subset=TARGET), columns
                ).collect(),
                lambda: matrix.medians,
            ],
        )
        pairs = {
            (a, b): (n, mean or 0.0, moment)
            for a, b, n, mean, moment, _ in observed_moments
        }
        counts, means, moments = np.array(
            [[pairs[a, b] for a in columns] for b in columns]
        ).T
        count = int(counts[-1, -1])
        require_rows(count)
        origins = np.array([*map(medians.get, matrix.features), means[-1, -1]])[:, None]
        # The mean of a constant column differs from its median only by rounding error.
        offsets = np.where(
            np.isclose(means, origins, rtol=1e-14, atol=0), 0, means - origins
        )
        totals = (counts * offsets).diagonal()
        products = (
            moments + counts * offsets * offsets.T - np.outer(totals, totals) / count
        )
        return cls(matrix.features, count, origins.ravel() + totals / count, products)

    def without(self, *excluded: str) -> LeastSquares:
        indices = [i for i, name in enumerate(self.features) if name not in excluded]
        features, indices = tuple(self.features[i] for i in indices), [*indices, -1]
        return LeastSquares(
            features,
            self.count,
            self.means[indices],
            self.products[indices][:, indices],
        )

    def ridge(self, penalty: float = RIDGE_PENALTY) -> LinearModel:
        """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights."""
        regularised_gram = self.products[:-1, :-1] + penalty * np.eye(
            len(self.features)
        )
        return self._model(np.linalg.solve(regularised_gram, self.products[:-1, -1]))

    def lasso(self, penalty: float = LASSO_PENALTY) -> LinearModel:
        """Minimise ``lasso_objective`` by coordinate descent.

        Stops when the duality gap is within tolerance or the objective stalls at double precision.
        """
        gram = self.products[:-1, :-1] / self.count
        target = self.products[:-1, -1] / self.count
        weights = np.zeros(len(self.features))
        objective = np.inf
        for _ in range(_LASSO_MAX_SWEEPS):
            for j in np.flatnonzero(gram.diagonal() > 0):
                rho = target[j] - gram[j] @ weights + gram[j, j] * weights[j]
                weights[j] = np.sign(rho) * max(abs(rho) - penalty, 0.0) / gram[j, j]
            prev_objective = objective
            objective = self.lasso_objective(weights, penalty)
            # Rescaling the residuals to be dual feasible gives a lower bound on the minimum.
            scale = penalty / max(np.abs(target - gram @ weights).max(), penalty)
            residual_label_cov = self.products[-1, -1] / self.count - target @ weights
            bound = (
                scale * residual_label_cov
                - scale**2 * self._mean_squared_error(weights) / 2
            )
            if (
                objective - bound <= _LASSO_TOLERANCE * objective
                or objective >= prev_objective
            ):
                return self._model(weights)
        raise ArithmeticError("The lasso did not converge.")

    def lasso_objective(
        self, weights: Sequence[float], penalty: float = LASSO_PENALTY
    ) -> float:
        """Return half the mean squared error plus ``penalty`` times the L1 norm of the weights."""
        return float(
            self._mean_squared_error(weights) / 2 + penalty * np.abs(weights).sum()
        )

    def _mean_squared_error(self, weights: Sequence[float]) -> float:
        residual_coefs = np.append(weights, -1.0)
        return max(residual_coefs @ self.products @ residual_coefs, 0.0) / self.count

    def _model(self, weights: np.ndarray) -> LinearModel:
        means = self.means[:-1]
        weights = np.where(weights == 0, 0.0, weights)
        intercept = float(self.means[-1] - weights @ means)
        return LinearModel(
            self.features, tuple(weights.tolist()), intercept, tuple(means.tolist())
        )


def fit_ridge(train: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit ridge regression on a training split. Assumes the dataset was large enough to split."""
    return _build_least_squares(train, *features).ridge()


def fit_lasso(train: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit lasso regression on a training split. Assumes the dataset was large enough to split."""
    return _build_least_squares(train, *features).lasso()


@shared_while_running
def _build_least_squares(train: DataFrame, *features: str) -> LeastSquares:
    return LeastSquares.of(train, features, least_rows=1)
