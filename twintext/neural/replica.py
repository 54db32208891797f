"""A task-local model replica, holding the model's tensors and the embeddings the task needs."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twintext.functions.arrays import (
    RaggedArray,
    from_matrix,
    logistic,
    to_matrix,
    to_numpy,
)
from twintext.neural.layers import Batch, Layers, Network
from twintext.neural.weights import TensorLayout, to_weight_matrix, to_weight_rows
from twintext.settings import TrainingSettings

# During training, each weight vector is followed by its Adam first and second moment estimates.
STATE_PARTS = 3
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
_INFERENCE_BATCH_SIZE = 32
# Short id sequences are scored in larger batches, of up to this many ids.
_INFERENCE_IDS_PER_BATCH = 2048
_EXAMPLES_PER_LOOKUP = 1024
# Adam makes many passes over its arrays, so process them in blocks that fit in the CPU cache.
_CACHE_BLOCK_SIZE = 32_768
# Just below the largest allocation that still raises glibc's dynamic trim threshold.
_HEAP_HINT_BYTES = 31 * 1024 * 1024


class Replica:
    """Runs a network on Arrow ``inputs``, given the weight table rows they require."""

    def __init__(
        self, network: Network, weight_rows: pa.Table, dtype: type = np.float32
    ):
        _retain_heap_memory()
        self.network = network
        self.layout = TensorLayout(network)
        self._dtype = dtype
        self.row_ids, matrix = to_weight_matrix(weight_rows)
        state_parts = matrix.reshape(len(matrix), -1, network.width).swapaxes(0, 1)
        self.state = np.ascontiguousarray(state_parts, dtype)
        self.tensors = self.layout.tensors(self.state[0])

    def vectors(self, inputs: pa.Array) -> pa.Array:
        """Return the encoder's feature vector for each input."""
        return from_matrix(self._features(inputs))

    def scores(self, inputs: pa.Array) -> pa.Array:
        """Return the match probability for each input."""
        margins, _ = self.network.margins(Layers(self.tensors), self._features(inputs))
        return pa.array(logistic(margins))

    def train(
        self,
        examples: pa.Table,
        settings: TrainingSettings,
        steps: float,
        rng: np.random.Generator,
    ) -> pa.Table:
        """Run one AdamW pass over the shuffled examples, resuming after ``steps`` earlier batches.

        Returns the updated weight rows, with the new ``steps`` count and the mean batch ``loss``.
        """
        return TrainingPass(self, examples, settings, steps, rng).finish()

    def _features(self, inputs: pa.Array) -> np.ndarray:
        features = np.empty((len(inputs), self.network.n_features))
        lengths = to_numpy(pc.list_value_length(inputs))
        length_order = np.argsort(lengths, kind="stable")
        for chunk in _slices(len(inputs), _EXAMPLES_PER_LOOKUP):
            order = length_order[chunk]
            batch_size = max(
                _INFERENCE_BATCH_SIZE,
                _INFERENCE_IDS_PER_BATCH // max(1, lengths.item(order[-1])),
            )
            for indices, batch, _ in self.batches(inputs, order, batch_size):
                features[indices] = self.network.encode(Layers(self.tensors), batch)[0]
        return features

    def batches(
        self, inputs: pa.Array, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, Batch, np.ndarray | None]]:
        """Yield (example indices, batch, embedding row indices or None) in the given ``order``."""
        if not self.network.n_embeddings:
            for span in _slices(len(order), batch_size):
                vectors = to_matrix(inputs.take(order[span])).astype(self._dtype)
                sequences = RaggedArray(
                    np.arange(len(vectors)), np.ones(len(vectors), int)
                )
                yield order[span], Batch(vectors, sequences), None
            return
        for chunk in _slices(
            len(order), batch_size * math.ceil(_EXAMPLES_PER_LOOKUP / batch_size)
        ):
            ids = RaggedArray.from_arrow(inputs.take(order[chunk]))
            yield from self._id_batches(ids, order[chunk], batch_size)

    def _id_batches(
        self, ids: RaggedArray, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, Batch, np.ndarray]]:
        """Yield batches with deduplicated embeddings, using a single sort for all batches."""
        n_rows = len(self.row_ids)
        batch_indices = ids.owners() // batch_size
        keys = batch_indices * n_rows + self.row_ids.searchsorted(ids.values)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        boundaries = np.arange(math.ceil(len(order) / batch_size) + 1)
        id_offsets = batch_indices.searchsorted(boundaries)
        row_offsets = unique_keys.searchsorted(boundaries * n_rows)
        inverse -= row_offsets[batch_indices]
        unique_keys %= n_rows
        for i, span in enumerate(_slices(len(order), batch_size)):
            row_indices = unique_keys[row_offsets[i] : row_offsets[i + 1]]
            sequences = RaggedArray(
                inverse[id_offsets[i] : id_offsets[i + 1]], ids.lengths[span]
            )
            yield order[span], Batch(
                self.state[0].take(row_indices, 0), sequences
            ), row_indices


class TrainingPass:
    """Runs ``Replica.train`` batch by batch, stopping after the fraction ``share`` of batches."""

    def __init__(
        self,
        replica: Replica,
        examples: pa.Table,
        settings: TrainingSettings,
        steps: float,
        rng: np.random.Generator,
        share: float = 1.0,
    ):
        self.replica = replica
        self.random = rng
        self._settings = settings
        self._steps = steps
        self.tensor_state = replica.state[:, : replica.layout.n_rows]
        self._n_batches = max(1, math.ceil(share * len(examples) / settings.batch_size))
        self.n_full_batches = min(self._n_batches, len(examples) // settings.batch_size)
        self._model = examples["model"][0].as_py()
        self._labels = to_numpy(examples["label"])
        order = rng.permutation(np.argsort(to_numpy(examples["pair_id"])))
        inputs = examples["inputs"].combine_chunks()
        self._batches = replica.batches(inputs, order, settings.batch_size)
        self._idle = _DeferredAdamSteps(replica.state, steps, self._n_batches, settings)
        self._rows = self._row_state = None
        self._losses = []

    def next_batch(self) -> tuple[Batch, np.ndarray]:
        """Return the next batch and its labels. Must be followed by a call to ``step``."""
        indices, batch, self._rows = next(self._batches)
        if self._rows is not None:
            self._row_state = self._idle.caught_up(self._rows, len(self._losses))
            batch.vectors[:] = self._row_state[0]
        return batch, self._labels[indices]

    def step(self, loss: float, gradient: np.ndarray, d_vectors: np.ndarray) -> None:
        """Apply one optimizer step to the tensor rows and the batch's embeddings."""
        self._losses.append(loss)
        self._steps += 1
        for block in _slices(len(gradient), _CACHE_BLOCK_SIZE // gradient.shape[1] + 1):
            _adam_step(
                self.tensor_state[:, block],
                gradient[block],
                self._steps,
                self._settings,
            )
        if self._rows is not None:
            _adam_step(self._row_state, d_vectors, self._steps, self._settings)
            for state_part, updated_rows in zip(
                self.replica.state, self._row_state, strict=True
            ):
                state_part[self._rows] = updated_rows

    def finish(self) -> pa.Table:
        """Train on the remaining batches and return the updated weight rows."""
        replica = self.replica
        gradient = np.zeros_like(self.tensor_state[0])
        layers = Layers(replica.tensors, replica.layout.tensors(gradient), self.random)
        while len(self._losses) < self._n_batches:
            gradient[:] = 0
            loss, d_vectors = backpropagate(replica.network, layers, *self.next_batch())
            self.step(loss, gradient, d_vectors)
        embedding_rows = np.arange(replica.layout.n_rows, len(replica.row_ids))
        replica.state[:, embedding_rows] = self._idle.caught_up(
            embedding_rows, self._n_batches
        )
        matrix = replica.state.swapaxes(0, 1).reshape(len(replica.row_ids), -1)
        metrics = {"steps": self._steps, "loss": np.mean(self._losses)}
        return to_weight_rows(self._model, replica.row_ids, matrix, **metrics)


def run_stacked_passes(passes: Sequence[TrainingPass]) -> list[pa.Table]:
    """Run unstarted training passes together, with the same results as running them separately.

    NumPy call overhead dominates for small networks, so the replicas are stacked and vectorized
    while all have full batches. They share no weights, gradients or random state.
    """
    if len(passes) > 1:
        network = passes[0].replica.network
        layout = passes[0].replica.layout
        weights = np.stack([train_pass.tensor_state[0] for train_pass in passes])
        gradient = np.zeros_like(weights)
        rngs = [train_pass.random for train_pass in passes]
        layers = Layers(layout.tensors(weights), layout.tensors(gradient), rngs)
        for _ in range(min(train_pass.n_full_batches for train_pass in passes)):
            gradient[:], end = 0, 0
            batches, labels = zip(
                *(train_pass.next_batch() for train_pass in passes), strict=True
            )
            combined_batch = Batch.joined(batches)
            losses, d_vectors = backpropagate(
                network, layers, combined_batch, np.array(labels)
            )
            for i, train_pass in enumerate(passes):
                start, end = end, end + len(batches[i].vectors)
                train_pass.step(losses[i], gradient[i], d_vectors[start:end])
                weights[i] = train_pass.tensor_state[0]
    return [train_pass.finish() for train_pass in passes]


class _DeferredAdamSteps:
    """Lazily applies, in bulk, the AdamW updates an embedding gets from batches that omit it."""

    def __init__(
        self,
        state: np.ndarray,
        steps: float,
        n_batches: int,
        settings: TrainingSettings,
    ):
        self._state = state
        self._up_to = np.zeros(state.shape[1], int)
        self._decay = 1 - settings.learning_rate * settings.weight_decay
        self._fading = _MEAN_DECAY / _SQUARE_DECAY**0.5 / self._decay
        # Cumulative momentum-only update factor from each batch to the end of the pass.
        self._drift = np.zeros(n_batches + 1)
        for i in reversed(range(n_batches)):
            step_size, _ = _apply_bias_correction(steps + i + 1, settings)
            self._drift[i] = self._fading * (step_size + self._drift[i + 1])
        counts = np.arange(n_batches + 1)
        decay_rates = self._decay, _MEAN_DECAY, _SQUARE_DECAY
        self._faded = self._fading**counts
        self._decayed = np.float32([rate**counts for rate in decay_rates])
        self._epsilon = np.float32(
            _EPSILON * (1 - _SQUARE_DECAY ** (steps + counts + 1)) ** 0.5
        )

    def caught_up(self, row_indices: np.ndarray, n_completed: int) -> np.ndarray:
        """Return the state of the given rows after ``n_completed`` batches.

        The caller is responsible for applying and storing the next update.
        """
        last_step = self._up_to[row_indices, None]
        self._up_to[row_indices] = n_completed + 1
        weights, exp_avg, exp_avg_sq = state = self._state.take(row_indices, 1)
        n_skipped = n_completed - last_step
        drift = (
            self._drift[last_step] - self._faded[n_skipped] * self._drift[n_completed]
        )
        weights -= (
            np.float32(drift)
            * exp_avg
            / (np.sqrt(exp_avg_sq) + self._epsilon[last_step])
        )
        state *= self._decayed.take(n_skipped, 1)
        return state


def backpropagate(
    network: Network, layers: Layers, batch: Batch, labels: np.ndarray
) -> tuple[float | list[float], np.ndarray]:
    """Return a batch's mean cross-entropy loss and the gradient of its input vectors.

    Weight gradients accumulate in ``layers``. Each stacked replica has its own row of ``labels``
    and its own loss.
    """
    features, encoder_backward = network.encode(layers, batch)
    margins, head_backward = network.margins(layers, features)
    margins = margins.reshape(labels.shape)
    batch_size = labels.shape[-1]
    d_margins = ((logistic(margins) - labels) / batch_size).astype(margins.dtype)
    loss = np.add.reduce(np.logaddexp(0, margins) - labels * margins, -1) / batch_size
    return loss.tolist(), encoder_backward(head_backward(d_margins.ravel()))


def _retain_heap_memory() -> None:
    """Make glibc retain freed memory, so batches reuse it instead of requesting new OS pages.

    glibc retains up to twice the largest block ever freed. This allocation is never written to.
    """
    np.empty(_HEAP_HINT_BYTES, np.uint8)


def _slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, steps: float, settings: TrainingSettings
) -> np.ndarray:
    """Update ``state`` in place with AdamW (Loshchilov and Hutter, 2019) and return it."""
    weights = state[0]
    exp_avg = state[1]
    exp_avg_sq = state[2]
    update = gradient * (1 - _MEAN_DECAY)
    exp_avg *= _MEAN_DECAY
    exp_avg += update
    np.multiply(gradient, 1 - _SQUARE_DECAY, out=update)
    update *= gradient
    exp_avg_sq *= _SQUARE_DECAY
    exp_avg_sq += update
    if settings.weight_decay:
        weights *= 1 - settings.learning_rate * settings.weight_decay
    step_size, epsilon = _apply_bias_correction(steps, settings)
    np.sqrt(exp_avg_sq, out=update)
    update += epsilon
    np.divide(step_size * exp_avg, update, out=update)
    weights -= update
    return state


def _apply_bias_correction(
    steps: float, settings: TrainingSettings
) -> tuple[float, float]:
    """Return the learning rate and epsilon with Adam's bias correction applied."""
    correction = (1 - _SQUARE_DECAY**steps) ** 0.5
    return (
        settings.learning_rate * correction / (1 - _MEAN_DECAY**steps),
        _EPSILON * correction,
    )
