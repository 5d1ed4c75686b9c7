"""A bidirectional GRU with attention pooling, implemented in NumPy.

Arrays have the time step as the first axis and the batch of windows as the last. Both directions
are stacked, so each step is a few batched matrix products.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class StepCache(NamedTuple):
    """Activations of one time step in both directions, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardCache(NamedTuple):
    """The result of a forward pass: one logit per window and the intermediate activations."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[StepCache]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Cell rows are ordered update gate, reset gate, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "intercept": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool
) -> ForwardCache:
    """Run a forward pass on steps × features × windows, attending only where ``mask`` is true."""
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    steps = []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[step]
        hidden_proj = weights["recurrent"] @ state
        input_proj += weights["bias"]
        gates = _sigmoid_inplace(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        candidate = gates[:, hidden_size:] * hidden_proj[:, 2 * hidden_size :]
        candidate += input_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        if learning:
            steps.append(
                StepCache(state, gates, hidden_proj[:, 2 * hidden_size :], candidate)
            )
        state = state + gates[:, :hidden_size] * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(0))
    attention /= attention.sum(0)
    pooled = np.einsum("tw,thw->hw", attention, states)
    logits = weights["output"] @ pooled + weights["intercept"]
    return ForwardCache(logits, inputs, steps, states, attention, pooled)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the logit gradients and return the weight and input gradients."""
    hidden_size = weights["recurrent"].shape[2]
    d_attention = (weights["output"] @ cache.states) * d_logits
    d_scores = cache.attention * (d_attention - (cache.attention * d_attention).sum(0))
    d_states = weights["output"][:, None] * (cache.attention * d_logits)[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (len(d_states), 2, 3 * hidden_size, len(d_logits)), d_states.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = 0
    for step, (prev_state, gates, hidden_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_state * (candidate - prev_state), d_candidate * hidden_proj], axis=1
        )
        d_gates *= gates * (1 - gates)
        np.concatenate([d_gates, d_candidate], axis=1, out=d_input_proj[step])
        np.concatenate([d_gates, d_candidate * reset], axis=1, out=d_hidden_proj[step])
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]

    prev_states = np.stack([step.before for step in cache.steps])
    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(0),
        "recurrent": (d_hidden_proj @ prev_states.mT).sum(0),
        "bias": d_input_proj.sum((0, 3))[..., None],
        "attention": np.einsum("tw,thw->h", d_scores, cache.states),
        "output": cache.pooled @ d_logits,
        "intercept": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _sigmoid_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
