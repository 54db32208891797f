"""Spark jobs that train and apply several models of the same network in parallel.

Examples have the columns ``split, pair_id, inputs, label`` and, for cross-validation, ``fold``.
Model ``m`` is trained on all labelled examples outside fold ``m``.
"""

import math
import statistics
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.neural.data_parallel import (
    OWN_SHARD,
    BroadcastWeightShards,
    Shards,
    broadcast_models,
    get_latest_weights,
    split_examples,
)
from twintext.neural.layers import Network
from twintext.neural.replica import (
    STATE_PARTS,
    Replica,
    TrainingPass,
    run_stacked_passes,
)
from twintext.neural.weights import WEIGHT_KEY, TensorLayout
from twintext.operators.shards import MAX_TASKS, SHARD
from twintext.runtime import broadcast_limit, run_concurrently, materialize, task_count
from twintext.settings import TrainingSettings

EXAMPLES_PER_SCORING_SHARD = 20_000
# Shards are bundled only if at least this many tasks remain and the stacked replicas stay small.
MIN_TRAINING_TASKS = 48
_STACKED_EXAMPLES, _STACKED_WEIGHTS = 96, 262_144


@dataclass(frozen=True)
class Epoch:
    """The result of one epoch: the ``weights`` and mean training loss of each model."""

    number: int
    weights: DataFrame
    losses: dict[int, float]


@dataclass(frozen=True)
class StopPoint:
    """Interrupts training in ``epoch`` after the fraction ``share`` of each shard's examples."""

    epoch: int
    share: float


def train_epochs(
    network: Network,
    weights: DataFrame,
    examples: DataFrame,
    n_models: int,
    settings: TrainingSettings,
    seed: int,
    stop: StopPoint | None = None,
) -> Iterator[Epoch]:
    """Train models 1 to ``n_models`` from the initial ``weights`` on materialized ``examples``.

    Sharding depends only on the examples and settings. Each portion checkpoints only the weight
    rows it updated. Raises ``InterruptedError`` when ``stop`` is reached.
    """
    labelled = examples.filter(F.col("label").isNotNull())
    portion_size = _replicate_per_model(labelled, n_models).count() / (
        n_models * settings.portions
    )
    per_model = max(
        1, math.ceil(portion_size / (settings.batch_size * settings.shard_batches))
    )
    bundle_size = _bundle_size(network, settings, n_models * per_model)
    shard_builders = (
        partial(
            _build_training_shards, network, portion, n_models, per_model, bundle_size
        )
        for portion in split_examples(labelled, settings.portions)
    )
    portions = run_concurrently(examples.sparkSession, shard_builders)
    required_keys = reduce(
        DataFrame.unionByName, (shards.wanted for shards in portions)
    )
    unused_weights = materialize(
        weights.join(required_keys.hint("merge"), WEIGHT_KEY, "left_anti")
    )

    zero_moments = F.array_repeat(
        F.lit(0).cast("float"), (STATE_PARTS - 1) * network.width
    )
    initial_state = weights.withColumns(
        {
            "vector": F.concat("vector", zero_moments),
            "steps": F.lit(0.0),
            "loss": F.lit(math.nan),
        }
    )
    # Every epoch uses the same portions, so their latest results cover all trained rows.
    states = deque([initial_state], maxlen=settings.portions)
    for epoch in range(1, settings.epochs + 1):
        losses = defaultdict(list)
        for i, shards in enumerate(portions):
            train_shard = partial(_train_shard, network, settings, [seed, epoch, i])
            remaining = (
                stop.share * len(portions) - i
                if stop and stop.epoch == epoch
                else math.inf
            )
            if remaining < 1:
                train_shard = partial(train_shard, share=remaining)
            states.append(
                shards.train(get_latest_weights(states), train_shard, ["steps", "loss"])
            )
            if remaining <= 1:
                raise InterruptedError(f"training was stopped in epoch {epoch}")
            for model, loss in (
                states[-1].filter("row_id = -1").select("model", "loss").collect()
            ):
                losses[model].append(loss)
        vector = F.slice("vector", 1, network.width).alias("vector")
        trained_weights = get_latest_weights(states).select(*WEIGHT_KEY, vector)
        mean_losses = {
            model: statistics.fmean(values) for model, values in losses.items()
        }
        yield Epoch(epoch, trained_weights.unionByName(unused_weights), mean_losses)


def score_examples(
    network: Network,
    weights: DataFrame,
    examples: DataFrame,
    n_models: int,
    max_per_model: int,
) -> DataFrame:
    """Replace each example's ``inputs`` with the ``score`` predicted by its ``model``."""
    passthrough_schema = examples.drop("inputs").schema.toNullable()

    def score_shard(shard: pa.Table, rows: pa.Table) -> pa.Table:
        scores = Replica(network, rows).scores(shard["inputs"].combine_chunks())
        return shard.select(passthrough_schema.names).append_column("score", scores)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model in batch["model"].unique().to_pylist():
                model_examples = pa.table(batch).filter(pc.equal(batch["model"], model))
                yield from score_shard(
                    model_examples, broadcast_weights.value[model]
                ).to_batches()

    schema = f"{passthrough_schema.toDDL()}, score double"
    if _can_broadcast_models(network, n_models, examples):
        broadcast_weights = broadcast_models(weights, n_models)
        return examples.mapInArrow(score_batches, schema)
    n_tasks = task_count(
        examples.sparkSession, n_models * max_per_model, EXAMPLES_PER_SCORING_SHARD
    )
    shards = _deal(network, examples, n_models, math.ceil(n_tasks / n_models))
    return shards.apply(weights, score_shard, schema)


def _can_broadcast_models(network: Network, n_models: int, examples: DataFrame) -> bool:
    """Return whether the models have a fixed size (no embeddings) within the broadcast limit."""
    n_bytes = 4 * STATE_PARTS * n_models * TensorLayout(network).n_rows * network.width
    return not network.n_embeddings and n_bytes <= broadcast_limit(
        examples.sparkSession
    )


def _bundle_size(network: Network, settings: TrainingSettings, n_shards: int) -> int:
    """Return the number of shards per task. Like sharding, it is independent of cluster size."""
    limits = (
        n_shards // MIN_TRAINING_TASKS,
        _STACKED_EXAMPLES // settings.batch_size,
        _STACKED_WEIGHTS // (TensorLayout(network).n_rows * network.width),
    )
    return max(1, min(limits)) if network.can_stack else 1


def _build_training_shards(
    network: Network,
    examples: DataFrame,
    n_models: int,
    per_model: int,
    bundle_size: int = 1,
) -> Shards:
    if per_model > MAX_TASKS or not _can_broadcast_models(network, n_models, examples):
        return _deal(
            network,
            _replicate_per_model(examples, n_models),
            n_models,
            per_model,
            bundle_size,
        )
    n_rows = TensorLayout(network).n_rows
    return BroadcastWeightShards.settle(
        examples, n_models=n_models, shards_per_model=per_model, n_tensor_rows=n_rows
    )


def _replicate_per_model(examples: DataFrame, n_models: int) -> DataFrame:
    replicated = examples.withColumn(
        "model", F.explode(F.sequence(F.lit(1), F.lit(n_models)))
    )
    return replicated.filter(~F.col("model").eqNullSafe(F.col("fold")))


def _deal(
    network: Network,
    examples: DataFrame,
    n_models: int,
    per_model: int,
    bundle_size: int = 1,
) -> Shards:
    return Shards.deal(
        examples,
        n_models=n_models,
        shards_per_model=per_model,
        n_tensor_rows=TensorLayout(network).n_rows,
        inputs_are_ids=network.n_embeddings > 0,
        bundle_size=bundle_size,
    )


def _train_shard(
    network: Network,
    settings: TrainingSettings,
    seed: list[int],
    shard: pa.Table,
    rows: pa.Table,
    share: float = 1.0,
) -> pa.Table:
    """Train on a shard, or on each shard in a bundle, and return the updated weight rows."""
    passes = []
    for shard_id, examples, weight_rows in _unbundle(shard, rows):
        rng = np.random.default_rng([*seed, shard_id])
        steps = pc.max(weight_rows["steps"]).as_py()
        replica = Replica(network, weight_rows)
        passes.append(TrainingPass(replica, examples, settings, steps, rng, share))
    return pa.concat_tables(run_stacked_passes(passes))


def _unbundle(
    shard: pa.Table, rows: pa.Table
) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """Yield the id, examples and required weight rows of each shard in a bundle."""
    if OWN_SHARD not in shard.column_names:
        yield shard[SHARD][0].as_py(), shard, rows
        return
    for shard_id in sorted(shard[OWN_SHARD].unique().to_pylist()):
        examples = shard.filter(pc.equal(shard[OWN_SHARD], shard_id))
        is_used = pc.is_in(rows["row_id"], pc.list_flatten(examples["inputs"]).unique())
        yield shard_id, examples, rows.filter(
            pc.or_(is_used, pc.less(rows["row_id"], 0))
        )
