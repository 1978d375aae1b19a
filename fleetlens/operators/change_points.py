"""Change point detection for many short time series, robust to seasonality and spikes.

A rolling median removes spikes. A model with a baseline per seasonal slot and a step at each change
point is then fitted by least squares. Change points are added greedily while the error reduction
exceeds a penalty, and each position is refined with the others held fixed. Finally, shifts are
pruned if they are too small, either absolutely or relative to the noise in the adjacent segments.

The number of iterations varies by series, so the search runs locally within each task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Minimum shift size, in standard deviations of the noise in the two adjacent segments.
MIN_CONTRAST = 2.0
# Penalty per change point, as a parameter count in the Bayesian information criterion (BIC).
_PENALTY = 4.0
_MEDIAN_WIDTH = 5


def detect_last_shift(
    times: Column, slots: Column, values: Column, min_shift: float, min_points: int
) -> Column:
    """Return a struct of `n_shifts` and the `start` index, `size` and `kind` of the last shift.

    Inputs are time-ordered array columns; `slots` gives each point's position in the seasonal
    cycle. A shift requires `min_points` on each side. Its kind is 'step', or 'drift' if a linear
    trend fits better. A series with no shift has kind 'none' and start 0.
    """

    @pandas_udf("n_shifts bigint, start int, size double, kind string")
    def detect_shift_udf(
        times: pd.Series, slots: pd.Series, values: pd.Series
    ) -> pd.DataFrame:
        results = [
            _detect_last_shift(*row, min_shift, min_points)
            for row in zip(times, slots, values)
        ]
        return pd.DataFrame(results, columns=["n_shifts", "start", "size", "kind"])

    return detect_shift_udf(times, slots, values)


def _detect_last_shift(
    times: np.ndarray,
    slots: np.ndarray,
    values: np.ndarray,
    min_shift: float,
    min_points: int,
) -> tuple[int, int, float | None, str]:
    padded = np.pad(values, _MEDIAN_WIDTH // 2, mode="reflect")
    levels = np.median(
        np.lib.stride_tricks.sliding_window_view(padded, _MEDIAN_WIDTH), axis=1
    )
    model = _StepModel(slots, levels, min_points)
    steps = []
    while (new_step := model.best_place(steps, _PENALTY)) is not None:
        steps = model.settled([*steps, new_step])

    while steps:
        bounds = [0, *steps, len(levels)]
        sizes, noise = np.transpose(list(map(model.measure, bounds, steps, bounds[2:])))
        thresholds = np.maximum(min_shift, MIN_CONTRAST * noise)
        if (np.abs(sizes) >= thresholds).all():
            _, residual = model.fit(model.columns(steps))
            kind = (
                "drift"
                if model.error_of_trend(times, steps) < residual @ residual
                else "step"
            )
            return len(steps), steps[-1], float(sizes[-1]), kind
        del steps[np.argmin(np.abs(sizes) / thresholds)]
        steps = model.settled(steps)
    return 0, 0, None, "none"


class _StepModel:
    """Least-squares step model for a single series, with a baseline per seasonal slot."""

    def __init__(self, slots: np.ndarray, levels: np.ndarray, min_points: int):
        self._slots, self._min_points = slots, min_points
        self._slot_sizes = np.bincount(slots)[slots]
        self._levels = self.less_cycle(levels)
        # A slot with k of its n points after a step contributes k(n - k) / n to the step's weight.
        rank_by_slot = np.argsort(np.argsort(slots, kind="stable"))
        slot_offset = rank_by_slot - np.searchsorted(np.sort(slots), slots)
        self._weights = _reverse_cumsum(
            (2 * slot_offset + 1 - self._slot_sizes) / self._slot_sizes
        )

    def less_cycle(self, series: np.ndarray) -> np.ndarray:
        return series - np.bincount(self._slots, series)[self._slots] / self._slot_sizes

    def columns(self, steps: list[int]) -> list[np.ndarray]:
        return [self.less_cycle(np.arange(len(self._levels)) >= step) for step in steps]

    def fit(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the least-squares coefficients and residuals for the given design columns."""
        design = np.column_stack(columns)
        coefficients = np.linalg.lstsq(design, self._levels)[0]
        return coefficients, self._levels - design @ coefficients

    def measure(self, start: int, step: int, end: int) -> tuple[float, float]:
        """Estimate a step's size and noise level using only its two adjacent segments."""
        local_model = _StepModel(
            self._slots[start:end], self._levels[start:end], self._min_points
        )
        (size,), residual = local_model.fit(local_model.columns([step - start]))
        variances = [
            np.mean(segment**2) for segment in np.split(residual, [step - start])
        ]
        return size, np.sqrt(np.mean(variances))

    def error_of_trend(self, times: np.ndarray, steps: list[int]) -> float:
        """Return the lowest squared error when a linear trend replaces any suffix of `steps`."""
        errors = []
        for n_retained, start in enumerate([0, *steps[:-1]]):
            ramp = self.less_cycle(np.maximum(times - times[start], 0) / np.ptp(times))
            _, residual = self.fit([*self.columns(steps[:n_retained]), ramp])
            errors.append(residual @ residual)
        return min(errors)

    def best_place(self, steps: list[int], penalty: float) -> int | None:
        """Return the best index for a new step, or None if no gain exceeds the penalty."""
        n = len(self._levels)
        residual = self._levels
        weights = self._weights
        for basis in (
            np.linalg.qr(np.column_stack(self.columns(steps)))[0].T if steps else []
        ):
            residual = residual - basis * (basis @ residual)
            weights = weights - _reverse_cumsum(basis) ** 2
        distance = np.abs(np.arange(n)[:, None] - [0, *steps, n]).min(axis=1)
        candidates = np.flatnonzero(
            (distance >= self._min_points) & (weights >= self._min_points / 4)
        )
        gains = _reverse_cumsum(residual)[candidates] ** 2 / weights[candidates]
        if (
            gains.max(initial=0)
            <= (residual @ residual) * (1 - n ** (-penalty / n)) + 1e-9
        ):
            return None
        return int(candidates[gains.argmax()])

    def settled(self, steps: list[int]) -> list[int]:
        """Refine each step's position with the others held fixed, and return the steps sorted."""
        for _ in steps:
            steps = [*steps[1:], self.best_place(steps[1:], penalty=0) or steps[0]]
        return sorted(steps)


def _reverse_cumsum(series: np.ndarray) -> np.ndarray:
    return np.cumsum(series[::-1])[::-1]
