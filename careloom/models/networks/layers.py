"""NumPy layers with forward and backward passes over one mini-batch.

A layer is called as ``layer(weights, inputs, random)``, where ``random`` is a random number
generator during training and None otherwise. It returns its outputs and
``backward(d_out, gradients)``, which stores the weight gradients in ``gradients`` and returns the
input gradient. The values that ``backward`` needs are only guaranteed to be cached during training.
"""

from collections.abc import Callable

import numpy as np

from careloom.models.arrays import Ragged, logistic

Layer = Callable[
    [dict, object, np.random.Generator | None], tuple[np.ndarray, Callable]
]

VARIANCE_FLOOR = 1e-5


def chain(*layers: Layer) -> Layer:
    """Compose layers sequentially into a single layer."""

    def forward(weights, x, random):
        backward_fns = []
        for layer in layers:
            x, backward_fn = layer(weights, x, random)
            backward_fns.append(backward_fn)

        def backward(d_out, gradients):
            for backward_fn in reversed(backward_fns):
                d_out = backward_fn(d_out, gradients)
            return d_out

        return x, backward

    return forward


def dense(name: str) -> Layer:
    """Build a fully connected layer with weights of shape (outputs, inputs)."""

    def forward(weights, x, random):
        matrix = weights[f"{name}.weight"]

        def backward(d_out, gradients):
            gradients[f"{name}.weight"] = d_out.T @ x
            gradients[f"{name}.bias"] = d_out.sum(axis=0)
            return d_out @ matrix

        return x @ matrix.T + weights[f"{name}.bias"], backward

    return forward


def multi_hot_dense(name: str) -> Layer:
    """Build a `dense` layer for multi-hot rows, each given as its distinct nonzero indices."""

    def forward(weights, indices: Ragged, random):
        matrix = weights[f"{name}.weight"]

        def backward(d_out, gradients):
            gradient = np.zeros(matrix.shape[::-1], matrix.dtype)
            np.add.at(gradient, indices.items, d_out[indices.owners])
            gradients[f"{name}.weight"] = gradient.T
            gradients[f"{name}.bias"] = d_out.sum(axis=0)

        return (
            indices.sum_rows(matrix.T[indices.items]) + weights[f"{name}.bias"],
            backward,
        )

    return forward


def as_channel(weights, x, random):
    """Convert (batch, time) to (channels, time, batch) so that time slices are contiguous."""
    return np.ascontiguousarray(x.T)[None], lambda d_out, gradients: d_out[0].T


def convolution(name: str) -> Layer:
    """Build an unpadded 1D convolution with weights of shape (filters, channels, kernel_size)."""

    def forward(weights, x, random):
        kernels = weights[f"{name}.weight"]
        filters, channels, kernel_size = kernels.shape
        out_length = x.shape[1] - kernel_size + 1
        flat_kernels = kernels.reshape(filters, -1)
        shifted = np.stack(
            [x[:, i : i + out_length] for i in range(kernel_size)], axis=1
        )
        windows = shifted.reshape(channels * kernel_size, -1)

        def backward(d_out, gradients):
            d_out = d_out.reshape(filters, -1)
            gradients[f"{name}.weight"] = (d_out @ windows.T).reshape(kernels.shape)
            gradients[f"{name}.bias"] = d_out.sum(axis=1)
            d_shifted = (flat_kernels.T @ d_out).reshape(shifted.shape)
            d_x = np.zeros_like(x)
            for i in range(kernel_size):
                d_x[:, i : i + out_length] += d_shifted[:, i]
            return d_x

        y = flat_kernels @ windows
        y += weights[f"{name}.bias"][:, None]
        return y.reshape(filters, out_length, -1), backward

    return forward


def max_pool(weights, x, random):
    """Apply max pooling over time with size 2 and stride 2. An unpaired last step is dropped."""
    end = x.shape[1] // 2 * 2
    first, second = x[:, 0:end:2], x[:, 1:end:2]

    def backward(d_out, gradients):
        d_x = np.zeros_like(x)
        d_first = d_out * (first >= second)
        d_x[:, 0:end:2], d_x[:, 1:end:2] = d_first, d_out - d_first
        return d_x

    return np.maximum(first, second), backward


def flatten(weights, x, random):
    """Flatten (channels, time, batch) to (batch, channels * time) in channel-major order."""
    flat = x.reshape(-1, x.shape[2]).T
    return flat, lambda d_out, gradients: np.ascontiguousarray(d_out.T).reshape(x.shape)


def tanh(weights, x, random):
    """Apply the hyperbolic tangent activation."""
    y = np.tanh(x)
    return y, lambda d_out, gradients: d_out * (1 - y * y)


def relu(weights, x, random):
    """Apply the ReLU activation."""
    return np.maximum(x, 0), lambda d_out, gradients: d_out * (x > 0)


def dropout(rate: float) -> Layer:
    """Build an inverted dropout layer with drop probability ``rate``, active only in training."""

    def forward(weights, x, random):
        if random is None:
            return x, lambda d_out, gradients: d_out
        mask = (random.random(x.shape, np.float32) >= rate) / x.dtype.type(1 - rate)
        return x * mask, lambda d_out, gradients: d_out * mask

    return forward


def standardize(weights, x, random):
    """Centre and scale the input with the stored training set statistics."""
    return (x - weights["input.mean"]) / weights[
        "input.deviation"
    ], lambda d_out, gradients: None


def batch_norm(name: str, momentum: float = 0.1) -> Layer:
    """Build a per-feature batch normalisation layer (Ioffe and Szegedy, 2015).

    Training uses mini-batch statistics, and each backward pass updates the running statistics.
    Inference uses only the running statistics. This is meant as the first layer, so it returns no
    input gradient.
    """

    def forward(weights, x, random):
        if random is None:
            x_norm, _ = standardize(weights, x, random)
        else:
            x_norm = (x - x.mean(axis=0)) / np.sqrt(x.var(axis=0) + VARIANCE_FLOOR)

        def backward(d_out, gradients):
            gradients[f"{name}.weight"] = (d_out * x_norm).sum(axis=0)
            gradients[f"{name}.bias"] = d_out.sum(axis=0)
            if len(x) > 1:
                mean = weights["input.mean"]
                variance = weights["input.deviation"] ** 2
                variance += momentum * (
                    x.var(axis=0, ddof=1) + VARIANCE_FLOOR - variance
                )
                weights["input.mean"] = mean + momentum * (x.mean(axis=0) - mean)
                weights["input.deviation"] = np.sqrt(variance)

        return x_norm * weights[f"{name}.weight"] + weights[f"{name}.bias"], backward

    return forward


def gru(name: str, offsets: np.ndarray) -> Layer:
    """Build a GRU layer that returns the final hidden state of each sequence.

    Consecutive ``offsets`` delimit each sequence's rows. Each time step processes only the
    sequences that have not ended, so no padding is needed.
    The weights stack the reset, update and candidate gates in that order.
    """
    lengths = np.diff(offsets)

    def forward(weights, x, random):
        recurrent_weight = weights[f"{name}.state.weight"]
        input_proj, input_backward = dense(f"{name}.input")(weights, x, random)
        units = recurrent_weight.shape[1]
        state = np.zeros((len(lengths), units), x.dtype)
        tape = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths > step)
            rows, prev_state = offsets[active] + step, state[active]
            state_proj = prev_state @ recurrent_weight.T + weights[f"{name}.state.bias"]
            gates = logistic(input_proj[rows, :-units] + state_proj[:, :-units])
            reset, update, state_term = (
                gates[:, :units],
                gates[:, units:],
                state_proj[:, -units:],
            )
            candidate = np.tanh(input_proj[rows, -units:] + reset * state_term)
            state[active] = (1 - update) * candidate + update * prev_state
            if random is not None:
                tape.append(
                    (active, rows, prev_state, reset, update, state_term, candidate)
                )

        def backward(d_out, gradients):
            d_state = d_out.copy()
            d_input_proj = np.zeros_like(input_proj)
            d_state_proj = np.zeros_like(input_proj)
            prev_states = np.zeros((len(input_proj), units), x.dtype)
            for (
                active,
                rows,
                prev_state,
                reset,
                update,
                state_term,
                candidate,
            ) in reversed(tape):
                d_next_state = d_state[active]
                d_candidate = d_next_state * (1 - update) * (1 - candidate * candidate)
                d_update = (
                    d_next_state * (prev_state - candidate) * update * (1 - update)
                )
                d_reset = d_candidate * state_term * reset * (1 - reset)
                d_input_proj[rows] = np.hstack([d_reset, d_update, d_candidate])
                d_state_proj[rows] = np.hstack([d_reset, d_update, d_candidate * reset])
                d_state[active] = (
                    d_next_state * update + d_state_proj[rows] @ recurrent_weight
                )
                prev_states[rows] = prev_state
            gradients[f"{name}.state.weight"] = d_state_proj.T @ prev_states
            gradients[f"{name}.state.bias"] = d_state_proj.sum(axis=0)
            return input_backward(d_input_proj, gradients)

        return state, backward

    return forward
