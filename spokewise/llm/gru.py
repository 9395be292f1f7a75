"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

The network predicts the next symbol of a sequence. The first `NUM_WORDS` symbols are grouped into
classes of `WORDS_PER_CLASS`, with probability P(class) * P(symbol | class). Each remaining symbol
has its own class. `END` terminates a text and, as an input, resets the hidden state for the next.

Arrays have shape (step, feature, batch), so each time step is vectorized across texts.
"""

import math
from itertools import repeat

import numpy as np

from spokewise.llm.batches import lengths_to_offsets

END = 0
NUM_WORD_CLASSES = 32
WORDS_PER_CLASS = 32
NUM_OOV_CLASSES = 32
NUM_WORDS = NUM_WORD_CLASSES * WORDS_PER_CLASS
NUM_SYMBOLS = NUM_WORDS + NUM_OOV_CLASSES
SYMBOL_TO_CLASS = np.concatenate(
    [
        np.arange(NUM_WORDS) // WORDS_PER_CLASS,
        np.arange(NUM_OOV_CLASSES) + NUM_WORD_CLASSES,
    ]
).astype(np.int8)

UPDATES_PER_STREAM = 64
MAX_BATCH_SIZE = 512
SCORED_AT_ONCE = 8192


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column of `logits` in place and return the target log probabilities."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits /= totals
    return target_logits - np.log(totals)


def _to_feature_major(values: np.ndarray) -> np.ndarray:
    return values.transpose(1, 0, 2).reshape(values.shape[1], -1)


class Network:
    """GRU weights, stored as named views into the vector `flat`. Gradients use the same layout."""

    def __init__(self, hidden: int, flat: np.ndarray | None = None):
        embedding_dim = (hidden + 1) // 2
        shapes = {
            "embedding": (NUM_SYMBOLS, embedding_dim),
            "from_input": (3 * hidden, embedding_dim),
            "from_state": (3 * hidden, hidden),
            "gate_bias": (3 * hidden, 1),
            "to_class": (NUM_WORD_CLASSES + NUM_OOV_CLASSES, hidden),
            "class_bias": (NUM_WORD_CLASSES + NUM_OOV_CLASSES, 1),
            "to_word": (NUM_WORD_CLASSES, WORDS_PER_CLASS, hidden),
            "word_bias": (NUM_WORD_CLASSES, WORDS_PER_CLASS, 1),
        }
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes.values()])
        self.hidden = hidden
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        for (name, shape), view in zip(
            shapes.items(), np.split(self.flat, offsets[1:-1])
        ):
            setattr(self, name, view.reshape(shape))

    def __reduce__(self):
        return Network, (self.hidden, self.flat)

    @classmethod
    def untrained(cls, hidden: int, priors: np.ndarray, seed: int) -> "Network":
        """Initialize a network that predicts symbols in proportion to `priors` in any context."""
        network = cls(hidden)
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.from_input, network.from_state):
            weights[:] = rng.normal(0, weights.shape[1] ** -0.5, weights.shape)
        priors = np.maximum(priors / priors.sum(), 1e-18)
        network.class_bias[:, 0] = np.log(np.bincount(SYMBOL_TO_CLASS, priors))
        network.word_bias[:] = np.log(priors[:NUM_WORDS]).reshape(
            network.word_bias.shape
        )
        return network

    def _cell(self) -> np.ndarray:
        """Build the fused weight matrix of the GRU cell.

        It maps (state, input, 1) to (candidate recurrent term, reset gate, update gate, candidate
        input term), all before activation.
        """
        n = self.hidden
        weights = np.zeros((4 * n, n + self.embedding.shape[1] + 1), np.float32)
        weights[: 3 * n, :n] = np.roll(self.from_state, n, axis=0)
        weights[n:, n:] = np.hstack([self.from_input, self.gate_bias])
        return weights

    def _read(
        self, inputs: np.ndarray, state: np.ndarray, tape: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the hidden state and cell input of each step.

        If given, `tape` records the activations for backpropagation. Operations run in place
        because allocating new arrays would cost more than the arithmetic.
        """
        n = self.hidden
        weights = self._cell()
        half = np.float32(0.5)
        # sigmoid(x) = (1 + tanh(x / 2)) / 2.
        weights[n : 3 * n] *= half
        cell_inputs = np.empty(
            (len(inputs), weights.shape[1], inputs.shape[1]), np.float32
        )
        cell_inputs[:, n:-1] = self.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        cell_inputs[:, -1] = 1
        states = np.empty((len(inputs), *state.shape), np.float32)
        outputs = (
            repeat(np.empty((4 * n, inputs.shape[1]), np.float32))
            if tape is None
            else tape
        )
        state_masks = (inputs != END).astype(np.float32)
        for cell_input, mask, output, next_state in zip(
            cell_inputs, state_masks, outputs, states
        ):
            prev_state = cell_input[:n]
            gates = output[n : 3 * n]
            candidate = output[3 * n :]
            np.multiply(state, mask, prev_state)
            np.dot(weights, cell_input, output)
            np.tanh(gates, gates)
            gates *= half
            gates += half
            candidate += np.multiply(gates[:n], output[:n], next_state)
            np.tanh(candidate, candidate)
            state = np.subtract(prev_state, candidate, next_state)
            state *= gates[n:]
            state += candidate
        return states, cell_inputs

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ):
        """Return the log probability of each target, given the matching column of `states`.

        If `gradient` is given, fill in its output layers for the summed loss and return the
        gradient of the loss with respect to the states instead.
        """
        classes = SYMBOL_TO_CLASS[targets]
        class_scores = self.to_class @ states
        class_scores += self.class_bias
        log_probs = _softmax(class_scores, classes)

        offsets = lengths_to_offsets(
            np.bincount(classes, minlength=NUM_WORD_CLASSES)[:NUM_WORD_CLASSES]
        ).tolist()
        spans = [
            (k, slice(*offsets[k : k + 2]))
            for k in np.flatnonzero(np.diff(offsets)).tolist()
        ]
        word_idx = np.argsort(classes, kind="stable")[: offsets[-1]]
        contexts = states.take(word_idx, axis=1)
        word_targets = targets[word_idx] % WORDS_PER_CLASS
        word_scores = np.empty((WORDS_PER_CLASS, len(word_idx)), np.float32)
        for k, span in spans:
            word_scores[:, span] = (
                self.to_word[k] @ contexts[:, span] + self.word_bias[k]
            )
        log_probs[word_idx] += _softmax(word_scores, word_targets)
        if gradient is None:
            return log_probs

        class_scores[classes, np.arange(len(classes))] -= 1
        word_scores[word_targets, np.arange(len(word_targets))] -= 1
        gradient.to_class[:] = class_scores @ states.T
        gradient.class_bias[:, 0] = class_scores.sum(axis=1)
        d_states = class_scores.T @ self.to_class
        for k, span in spans:
            gradient.to_word[k] = word_scores[:, span] @ contexts[:, span].T
            gradient.word_bias[k, :, 0] = word_scores[:, span].sum(axis=1)
            d_states[word_idx[span]] += word_scores[:, span].T @ self.to_word[k]
        return d_states

    def backpropagate(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        tape: np.ndarray | None = None,
    ) -> tuple["Network", np.ndarray]:
        """Return a window's mean loss gradient, truncated at its start, and its final state."""
        n, gradient = self.hidden, Network(self.hidden)
        tape = (
            np.empty((len(inputs), 4 * n, inputs.shape[1]), np.float32)
            if tape is None
            else tape
        )
        states, cell_inputs = self._read(inputs, state, tape)
        d_states = self._predict(_to_feature_major(states), targets.ravel(), gradient)
        d_states = d_states.reshape(*inputs.shape, n)

        recurrent_weights = np.roll(self.from_state, n, axis=0)
        d_prev_state = np.zeros_like(state)
        d_cell = np.empty_like(tape[0])
        d_recurrent, d_reset, d_update, d_candidate = d_cell.reshape(4, n, -1)
        d_embedded = np.empty((self.embedding.shape[1], *inputs.shape), np.float32)
        state_masks = (inputs != END).astype(np.float32)
        for step in reversed(range(len(inputs))):
            recurrent, reset_gate, update_gate, candidate = tape[step].reshape(4, n, -1)
            d_state = d_prev_state + d_states[step].T
            d_prev_state = d_state * update_gate
            d_state -= d_prev_state
            np.multiply(d_state, 1 - candidate * candidate, d_candidate)
            np.multiply(d_candidate, reset_gate, d_recurrent)
            np.multiply((d_candidate - d_recurrent) * reset_gate, recurrent, d_reset)
            np.multiply(d_state, states[step] - candidate, d_update)
            d_state_proj = d_cell[: 3 * n]
            d_input_proj = d_cell[n:]
            cell_input = cell_inputs[step]
            gradient.from_state += d_state_proj @ cell_input[:n].T
            gradient.from_input += d_input_proj @ cell_input[n:-1].T
            gradient.gate_bias[:, 0] += d_input_proj @ cell_input[-1]
            d_embedded[:, step] = self.from_input.T @ d_input_proj
            d_prev_state += recurrent_weights.T @ d_state_proj
            d_prev_state *= state_masks[step]

        gradient.from_state[:] = np.roll(gradient.from_state, -n, axis=0)
        for feature, values in enumerate(d_embedded):
            gradient.embedding[:, feature] = np.bincount(
                inputs.ravel(), values.ravel(), NUM_SYMBOLS
            )
        gradient.flat /= inputs.size
        return gradient, states[-1]

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. Every text must end with `END`.

        A text keeps the same batch index, so its hidden state carries over between windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        remaining = lengths[order]
        state = np.zeros((self.hidden, len(order)), np.float32)
        totals = np.zeros(len(order))
        while batch_size := np.count_nonzero(remaining > 0):
            steps = np.arange(
                min(math.ceil(SCORED_AT_ONCE / batch_size), remaining[0])
            )[:, None]
            mask = steps < remaining[:batch_size]
            positions = np.where(mask, starts[:batch_size] + steps, 0)
            states, _ = self._read(symbols[positions - 1], state[:, :batch_size])
            log_probs = self._predict(
                _to_feature_major(states), symbols[positions].ravel()
            )
            totals[order[:batch_size]] += (log_probs.reshape(mask.shape) * mask).sum(
                0, np.float64
            )
            state = states[-1]
            starts = starts + len(steps)
            remaining = remaining - len(steps)
        return totals


class Trainer:
    """Trains a copy of a network with truncated BPTT and Adam (Kingma and Ba, 2015)."""

    def __init__(self, network: Network, window: int, rate: float):
        self.network = Network(network.hidden, network.flat)
        self.window = window
        self.rate = rate
        self.mean, self.square = np.zeros((2, len(network.flat)), np.float32)
        self.updates = self.symbols_seen = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated texts, batched as slices of a circular sequence."""
        batch_size = min(
            math.ceil(len(symbols) / (UPDATES_PER_STREAM * self.window)), MAX_BATCH_SIZE
        )
        seq_len = math.ceil(len(symbols) / batch_size)
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        tape = np.empty((self.window, 4 * self.network.hidden, batch_size), np.float32)
        for start in range(0, seq_len, self.window):
            steps = np.arange(start - 1, min(start + self.window, seq_len))[:, None]
            window = symbols.take(steps + np.arange(batch_size) * seq_len, mode="wrap")
            gradient, state = self.network.backpropagate(
                window[:-1], window[1:], state, tape
            )
            self._descend(gradient.flat)
        self.symbols_seen += len(symbols)

    def _descend(self, gradient: np.ndarray) -> None:
        self.updates += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        denom = np.sqrt(self.square / (1 - 0.99**self.updates)) + 1e-5
        self.network.flat -= self.rate / (1 - 0.9**self.updates) * self.mean / denom
