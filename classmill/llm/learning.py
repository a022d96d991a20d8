"""Weight types, initialization and optimizers shared by the small neural networks."""

import math

import numpy as np

Weights = dict[str, np.ndarray]


def init_weight_matrix(
    rng: np.random.Generator, shape: tuple[int, ...], fan_in: int
) -> np.ndarray:
    """Sample normal weights scaled by 1 / sqrt(fan_in) to preserve the input variance."""
    return (rng.standard_normal(shape) / math.sqrt(fan_in)).astype(np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba). Updates the given weights in place."""

    def __init__(self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)):
        self._weights = weights
        self._decays = betas
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._n_steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step using the given gradients."""
        self._n_steps += 1
        beta1, beta2 = self._decays
        # Moments are stored as decayed sums, so fold scaling and bias correction into the rate.
        learning_rate *= (1 - beta1) / (1 - beta1**self._n_steps)
        learning_rate /= math.sqrt((1 - beta2) / (1 - beta2**self._n_steps))
        for name, gradient in gradients.items():
            # The offset stops moments from decaying into slow subnormals when gradients are zero.
            buffer = gradient + 1e-15
            moment1 = self._means[name]
            moment2 = self._squares[name]
            moment1 *= beta1
            moment1 += buffer
            moment2 *= beta2
            moment2 += np.square(buffer, out=buffer)
            np.sqrt(moment2, out=buffer)
            buffer += 1e-6
            np.divide(moment1, buffer, out=buffer)
            self._weights[name] -= np.multiply(buffer, learning_rate, out=buffer)


class RowAdam:
    """Sparse Adam for embedding tables. The cost of a step scales with the rows it updates.

    A row's moments and step count advance only when it is used. Updates the table in place.
    """

    def __init__(self, table: np.ndarray, betas: tuple[float, float] = (0.9, 0.99)):
        self._table = table
        self._decays = betas
        self._means = np.zeros_like(table)
        self._squares = np.zeros_like(table)
        self._n_steps = np.zeros(len(table), table.dtype)

    def step(
        self, rows: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one optimization step to the given rows. Row indices must be distinct."""
        self._n_steps[rows] = n_steps = self._n_steps.take(rows) + 1
        beta1, beta2 = self._decays
        step_sizes = learning_rate * (beta1 - 1) / np.expm1(n_steps * math.log(beta1))
        step_sizes /= np.sqrt((beta2 - 1) / np.expm1(n_steps * math.log(beta2)))
        buffer = gradient + 1e-15
        moment1 = self._means.take(rows, axis=0)
        moment2 = self._squares.take(rows, axis=0)
        moment1 *= beta1
        moment1 += buffer
        moment2 *= beta2
        moment2 += np.square(buffer, out=buffer)
        np.sqrt(moment2, out=buffer)
        buffer += 1e-6
        np.divide(moment1, buffer, out=buffer)
        buffer *= step_sizes[:, None]
        _scatter_rows(self._means, rows, moment1)
        _scatter_rows(self._squares, rows, moment2)
        _scatter_rows(self._table, rows, self._table.take(rows, axis=0) - buffer)


def _scatter_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Write ``values`` to ``table[rows]``, using a void view to copy each row as one element."""
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(
        rows, values.astype(table.dtype, copy=False).view(row_dtype)
    )
