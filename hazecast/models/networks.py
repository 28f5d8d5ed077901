"""Neural models: a multilayer perceptron on the features and an LSTM on past target values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, element_at, transform

from hazecast.functions.matrices import apply_scalar_udf
from hazecast.models.base import Regressor
from hazecast.models.descent import Schedule, descend
from hazecast.models.layers import Dense, Dropout, Lstm, Stack
from hazecast.models.preparation import Holdout, Scaler, require_rows
from hazecast.schemas import HOUR_KEY, TARGET
from hazecast.sources.files import Folder

MIN_PERCEPTRON_ROWS = 50
MIN_RECURRENT_ROWS = 34

_LAYER_TYPES = {layer.__name__: layer for layer in (Dense, Dropout, Lstm)}


@dataclass(frozen=True, eq=False)
class Network(Regressor):
    """A trained neural network. Its ``scaler`` covers the features, followed by the label.

    If ``predicts_change`` is set, the output is a delta that is added to the last input value.
    """

    kind = "network"

    features: tuple[str, ...]
    scaler: Scaler
    stack: Stack
    weights: np.ndarray
    held_back_losses: list[float]
    predicts_change: bool = False

    def prediction(self) -> Column:
        means = np.array(self.scaler.means)
        stddevs = np.array(self.scaler.deviations)
        stack = self.stack
        weights = self.weights.astype(float)
        is_delta = self.predicts_change

        def predict(matrix: np.ndarray) -> np.ndarray:
            scaled = (matrix - means[:-1]) / stddevs[:-1]
            output = stack.predict(weights, scaled) * stddevs[-1] + means[-1]
            return matrix[:, -1] + output if is_delta else output

        return apply_scalar_udf(predict, self.features)

    def write(self, directory: Folder) -> None:
        payload = {
            "layers": [
                (type(layer).__name__, asdict(layer)) for layer in self.stack.layers
            ],
            "held_back_losses": self.held_back_losses,
            "predicts_change": self.predicts_change,
            "weights": self.weights.tolist(),
        }
        directory.write_json("network.json", payload)
        self.scaler.write(directory)

    @classmethod
    def read(cls, directory: Folder, features: tuple[str, ...]) -> Network:
        payload = directory.read_json("network.json")
        stack = Stack(
            [_LAYER_TYPES[name](**config) for name, config in payload["layers"]]
        )
        weights = np.array(payload["weights"], np.float32)
        losses = payload["held_back_losses"]
        return cls(
            features,
            Scaler.read(directory),
            stack,
            weights,
            losses,
            payload["predicts_change"],
        )


def fit_perceptron(
    train: DataFrame,
    features: Sequence[str],
    hidden_units: Sequence[int] = (64, 32, 16),
    dropout: float = 0.2,
    schedule: Schedule = Schedule(),
) -> Network:
    """Fit an MLP with ReLU layers, dropout and one linear output on standardised features."""
    layers = []
    for inputs, units in pairwise([len(features), *hidden_units]):
        layers += [Dense(inputs, units), Dropout(dropout)]
    stack = Stack([*layers, Dense(hidden_units[-1], 1, relu=False)])
    holdout = _make_validation_holdout(train, schedule, MIN_PERCEPTRON_ROWS)
    scaler = Scaler.fit(train, [*features, TARGET]).coarsened()
    scaled_df = scaler.transform(train).withColumn("inputs", array(*features))
    return _fit_network(scaled_df, holdout, scaler, stack, schedule)


def fit_recurrent(
    train: DataFrame,
    hidden_units: Sequence[int] = (50, 50),
    head_units: int = 25,
    dropout: float = 0.2,
    schedule: Schedule = Schedule(),
) -> Network:
    """Fit stacked LSTM layers and a small ReLU head to predict the target from its ``history``.

    The network learns the delta from the previous hour. Propagating the absolute level through
    dropout would make it less accurate than a naive persistence forecast.
    """
    layers = []
    for depth, (inputs, units) in enumerate(pairwise([1, *hidden_units]), start=1):
        layers += [
            Lstm(inputs, units, every_step=depth < len(hidden_units)),
            Dropout(dropout),
        ]
    stack = Stack(
        [*layers, Dense(hidden_units[-1], head_units), Dense(head_units, 1, relu=False)]
    )
    holdout = _make_validation_holdout(train, schedule, MIN_RECURRENT_ROWS)
    deltas_df = train.withColumn("level", element_at("history", -1))
    deltas_df = deltas_df.withColumn(TARGET, col(TARGET) - col("level"))
    scaler = Scaler.fit(deltas_df, ["level", TARGET]).coarsened()
    inputs = transform(
        "history", lambda x: (x - scaler.means[0]) / scaler.deviations[0]
    )
    scaled_df = scaler.transform(deltas_df).withColumn("inputs", inputs)
    network = _fit_network(scaled_df, holdout, scaler, stack, schedule)
    return replace(network, features=("history",), predicts_change=True)


def _make_validation_holdout(
    train: DataFrame, schedule: Schedule, min_rows: int
) -> Holdout:
    # Offset the seed: it already produced the train/test split, so it would select no rows here.
    holdout = Holdout.draw(train, schedule.seed + 1, schedule.held_back_share)
    require_rows(holdout.row_count, min_rows)
    return holdout


def _fit_network(
    scaled_df: DataFrame,
    holdout: Holdout,
    scaler: Scaler,
    stack: Stack,
    schedule: Schedule,
) -> Network:
    examples_df = scaled_df.select(
        *HOUR_KEY,
        col("inputs").cast("array<float>"),
        col(TARGET).alias("label"),
        holdout.is_test.alias("held_back"),
    )
    result = descend(examples_df, holdout.row_count, stack, schedule)
    return Network(scaler.columns[:-1], scaler, stack, result.weights, result.losses)
