"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. Token ids are arranged on a square grid, and the
network predicts the row and then the column given the row (as in LightRNN; Li et al., 2016). This
gives an exact distribution over the vocabulary using only two small softmaxes.
"""

import math
from types import SimpleNamespace

import numpy as np

GRID_SIZE = 64
VOCAB_SIZE = GRID_SIZE * GRID_SIZE
# Fills context positions before the start or after the end of a text.
PAD_TOKEN_ID = 0
CONTEXT_RADIUS = 2

_CONTEXT_OFFSETS = np.r_[-CONTEXT_RADIUS:0, 1 : CONTEXT_RADIUS + 1]
_WIDTH, _HIDDEN = 16, 32
_LAYER_SHAPES = {
    "embedding": (VOCAB_SIZE, _WIDTH),
    "hidden": (len(_CONTEXT_OFFSETS) * _WIDTH, _HIDDEN),
    "row": (_HIDDEN, GRID_SIZE),
    "row_bias": (GRID_SIZE,),
    "row_gate": (GRID_SIZE, _HIDDEN),
    "column": (_HIDDEN, GRID_SIZE),
    "column_bias": (GRID_SIZE, GRID_SIZE),
}
_TOKENS_PER_STEP = 1024
_LEARNING_RATE = 0.1
# Matmuls over this many rows fit in the CPU cache, and run twice as fast as over a whole batch.
_BLOCK_TOKENS = 128
# Indices into the embedding viewed as complex numbers, to accumulate two elements at a time.
_CELL_PAIRS = np.arange(VOCAB_SIZE * _WIDTH // 2).reshape(VOCAB_SIZE, -1)


def initialize_weights(token_counts: np.ndarray) -> np.ndarray:
    """Return small random weights, with biases initialized to the unigram distribution."""
    num_params = sum(map(math.prod, _LAYER_SHAPES.values()))
    weights = 0.1 * np.random.default_rng(0).standard_normal(num_params, np.float32)
    layers = _unpack_layers(weights)
    counts = token_counts.reshape(GRID_SIZE, GRID_SIZE) + 0.01
    layers.row_gate += 1
    layers.row_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
    layers.column_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


def log_probabilities(
    weights: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's log-probability when masked, for the texts delimited by ``offsets``."""
    layers, (padded_ids, positions) = _unpack_layers(weights), _pad(token_ids, offsets)
    log_probs = np.empty(len(token_ids), np.float32)
    for start in range(0, len(token_ids), _TOKENS_PER_STEP):
        batch = slice(start, start + _TOKENS_PER_STEP)
        activations = _forward(layers, padded_ids, positions[batch])
        log_probs[batch] = _target_log_probability(
            activations.row_odds, activations.row
        )
        log_probs[batch] += _target_log_probability(
            activations.column_odds, activations.column
        )
    return log_probs


def train(
    weights: np.ndarray,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    initial_accumulator: float,
) -> np.ndarray:
    """Run one Adagrad epoch, masking each token once in random order, and return the new weights.

    ``initial_accumulator`` is the initial sum of squared gradients. Larger values reduce step size.
    """
    weights, (padded_ids, positions) = weights.copy(), _pad(token_ids, offsets)
    squared_grad_sum = np.full_like(weights, initial_accumulator)
    np.random.default_rng(len(token_ids)).shuffle(positions)
    for start in range(0, len(token_ids), _TOKENS_PER_STEP):
        grad = compute_gradient(
            weights, padded_ids, positions[start : start + _TOKENS_PER_STEP]
        )
        squared_grad_sum += grad * grad
        grad /= np.sqrt(squared_grad_sum)
        grad *= _LEARNING_RATE
        weights -= grad
    return weights


def compute_gradient(
    weights: np.ndarray, padded_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood of the tokens at ``positions``."""
    layers = _unpack_layers(weights)
    flat_grad = np.zeros_like(weights)
    grads = _unpack_layers(flat_grad)
    activations = _forward(layers, padded_ids, positions)
    row_grad = _softmax_gradient_inplace(activations.row_odds, activations.row)
    column_grad = _softmax_gradient_inplace(activations.column_odds, activations.column)
    row_one_hot = np.eye(GRID_SIZE, dtype=weights.dtype).take(activations.row, axis=0)
    gated_grad = _blocked_matmul(column_grad, layers.column.T)
    grads.column_bias[:] = _sum_outer_products(row_one_hot, column_grad)
    grads.column[:] = _sum_outer_products(activations.gated, column_grad)
    grads.row_gate[:] = _sum_outer_products(
        row_one_hot, gated_grad * activations.hidden
    )
    grads.row_bias[:] = np.ones(len(positions), weights.dtype) @ row_grad
    grads.row[:] = _sum_outer_products(activations.hidden, row_grad)

    hidden_grad = _blocked_matmul(row_grad, layers.row.T)
    hidden_grad += gated_grad * activations.gate
    hidden_grad *= 1 - activations.hidden**2
    grads.hidden[:] = _sum_outer_products(activations.inputs, hidden_grad)
    complex_dtype = np.result_type(weights, np.complex64)
    input_grad = _blocked_matmul(hidden_grad, layers.hidden.T).view(complex_dtype)
    pair_indices = _CELL_PAIRS.take(activations.neighbours, axis=0)
    np.add.at(
        grads.embedding.view(complex_dtype).ravel(),
        pair_indices.ravel(),
        input_grad.ravel(),
    )
    return flat_grad


def _forward(
    layers: SimpleNamespace, padded_ids: np.ndarray, positions: np.ndarray
) -> SimpleNamespace:
    """Return all forward-pass activations. The hidden layer is bounded, so exp cannot overflow."""

    def compute_exp_logits(
        inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> np.ndarray:
        logits = _blocked_matmul(inputs, weights)
        logits += bias
        return np.exp(logits, out=logits)

    activations = SimpleNamespace(
        neighbours=padded_ids[positions[:, None] + _CONTEXT_OFFSETS].astype(np.intp)
    )
    activations.row, activations.column = np.divmod(
        padded_ids[positions].astype(np.intp), GRID_SIZE
    )
    activations.inputs = layers.embedding.take(activations.neighbours, axis=0).reshape(
        len(positions), -1
    )
    activations.hidden = np.tanh(_blocked_matmul(activations.inputs, layers.hidden))
    activations.gate = layers.row_gate.take(activations.row, axis=0)
    activations.gated = activations.hidden * activations.gate
    activations.row_odds = compute_exp_logits(
        activations.hidden, layers.row, layers.row_bias
    )
    activations.column_odds = compute_exp_logits(
        activations.gated,
        layers.column,
        layers.column_bias.take(activations.row, axis=0),
    )
    return activations


def _target_log_probability(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.log(
        exp_logits[np.arange(len(exp_logits)), targets] / _row_sums(exp_logits)
    )


def _softmax_gradient_inplace(
    exp_logits: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Overwrite ``exp_logits`` with the softmax probabilities minus the one-hot targets."""
    exp_logits *= 1 / _row_sums(exp_logits)[:, None]
    exp_logits[np.arange(len(exp_logits)), targets] -= 1
    return exp_logits


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(GRID_SIZE, matrix.dtype)


def _blocked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` in row blocks."""
    return (_split_into_blocks(left) @ np.ascontiguousarray(right)).reshape(
        len(left), -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    return (_split_into_blocks(left).swapaxes(1, 2) @ _split_into_blocks(right)).sum(
        axis=0
    )


def _split_into_blocks(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(-1, math.gcd(len(matrix), _BLOCK_TOKENS), matrix.shape[1])


def _unpack_layers(weights: np.ndarray) -> SimpleNamespace:
    """Return named per-layer views of the flat weight vector."""
    layers, start = {}, 0
    for name, shape in _LAYER_SHAPES.items():
        layers[name] = weights[start : (start := start + math.prod(shape))].reshape(
            shape
        )
    return SimpleNamespace(**layers)


def _pad(token_ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Surround each text with ``PAD_TOKEN_ID``; return the padded ids and non-padding positions."""
    padded_ids = np.insert(token_ids, np.repeat(offsets, CONTEXT_RADIUS), PAD_TOKEN_ID)
    return padded_ids, np.flatnonzero(padded_ids != PAD_TOKEN_ID)
