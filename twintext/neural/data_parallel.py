"""Data-parallel training step: each shard trains a copy of the weights, and Spark averages them.

This is local SGD with model averaging (McDonald, Hall and Mann, 2010). Each step is an ordinary
Spark job that ends in a checkpoint, so a lost executor costs only the tasks it was running.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintext.neural.weights import WEIGHT_KEY, WEIGHT_SCHEMA
from twintext.operators.corpus import PAIR_KEY
from twintext.operators.shards import (
    SHARD,
    repartition_by_key,
    map_shards_with_vectors,
    reduce_vectors,
    hash_shard_id,
    with_shard,
)
from twintext.runtime import materialize, scratch_folder

# Takes a shard's examples and its rows of the weight table.
ShardFunction = Callable[[pa.Table, pa.Table], pa.Table]
# Holds the original shard id when several shards are bundled under one ``SHARD`` value.
OWN_SHARD = "own_shard"


@dataclass(frozen=True)
class Shards:
    """Examples partitioned into single-model shards, with the weight keys each shard requires."""

    examples: DataFrame
    wanted: DataFrame
    n_shards: int

    @classmethod
    def deal(
        cls,
        examples: DataFrame,
        *,
        n_models: int,
        shards_per_model: int,
        n_tensor_rows: int = 0,
        inputs_are_ids: bool = True,
        bundle_size: int = 1,
    ) -> Self:
        """Hash-partition the examples of models 1 to ``n_models`` into shards.

        A shard requires all tensor rows of its model and the embeddings for its ``inputs`` ids.
        Up to ``bundle_size`` shards of a model are bundled and fetch their weight rows together.
        """
        bucket = hash_shard_id(shards_per_model, *PAIR_KEY)
        model_index = F.col("model") - 1
        n_bundles = math.ceil(shards_per_model / bundle_size)
        examples = examples.withColumn(
            SHARD, model_index * n_bundles + bucket % n_bundles
        )
        if bundle_size > 1:
            examples = examples.withColumn(
                OWN_SHARD, model_index * shards_per_model + bucket
            )
        tensor_rows = F.array_remove(
            F.sequence(F.lit(-n_tensor_rows).cast("bigint"), F.lit(0)), 0
        )
        shards = examples.select(SHARD, "model").distinct()
        required_keys = shards.withColumn("row_id", F.explode(tensor_rows))
        if inputs_are_ids:
            # Co-locate each shard's examples first, or map-side deduplication removes few ids.
            partitioned = repartition_by_key(examples, n_models * n_bundles, SHARD)
            embedding_keys = partitioned.select(
                SHARD, "model", F.explode("inputs").alias("row_id")
            )
            required_keys = required_keys.unionByName(embedding_keys.distinct())
        return cls(examples, materialize(required_keys), n_models * n_bundles)

    def apply(
        self, weights: DataFrame, shard_fn: ShardFunction, schema: str
    ) -> DataFrame:
        """Run ``shard_fn`` on each shard."""
        return map_shards_with_vectors(
            self.examples, self.wanted, weights, self.n_shards, shard_fn, schema
        )

    def train(
        self,
        weights: DataFrame,
        shard_fn: ShardFunction,
        metric_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``shard_fn`` on each shard and average the resulting weights and ``metric_cols``.

        The result contains only the weight rows required by at least one shard.
        """

        def train_and_tag_shard(shard: pa.Table, weight_rows: pa.Table) -> pa.Table:
            return with_shard(shard_fn(shard, weight_rows), shard)

        fields = [
            WEIGHT_SCHEMA,
            *(f"{name} double" for name in metric_cols),
            f"{SHARD} int",
        ]
        shard_weights = self.apply(weights, train_and_tag_shard, ", ".join(fields))
        return materialize(
            reduce_vectors(shard_weights, WEIGHT_KEY, self.n_shards, mean=True)
        )


@dataclass(frozen=True)
class BroadcastWeightShards(Shards):
    """Shards that broadcast the weights to avoid reshuffling wide examples.

    For networks without embeddings, whose weights have a fixed size. Each partition holds one shard
    of every model, so an example is stored once regardless of the number of models and epochs.
    """

    n_models: int

    @classmethod
    def settle(
        cls,
        examples: DataFrame,
        *,
        n_models: int,
        shards_per_model: int,
        n_tensor_rows: int,
    ) -> Self:
        """Partition and materialize the examples once for all models.

        Equivalent to ``deal`` with each example replicated for every model except its ``fold``.
        """
        sharded = examples.withColumn(SHARD, hash_shard_id(shards_per_model, *PAIR_KEY))
        partitioned = materialize(sharded.repartitionById(shards_per_model, SHARD))
        model_ids = F.explode(F.sequence(F.lit(1), F.lit(n_models)))
        required_keys = examples.sparkSession.range(-n_tensor_rows, 0).select(
            model_ids, "id"
        )
        return cls(
            partitioned,
            required_keys.toDF(*WEIGHT_KEY),
            n_models * shards_per_model,
            n_models,
        )

    def apply(
        self, weights: DataFrame, shard_fn: ShardFunction, schema: str
    ) -> DataFrame:
        broadcast_weights = broadcast_models(weights, self.n_models)
        shards_per_model = self.n_shards // self.n_models

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (buffered_batches := list(batches)):
                return
            examples = pa.Table.from_batches(buffered_batches)
            for model, weight_rows in broadcast_weights.value.items():
                shard = examples.filter(
                    pc.not_equal(examples["fold"].fill_null(0), model)
                )
                shard_ids = pc.add(shard[SHARD], (model - 1) * shards_per_model).cast(
                    pa.int32()
                )
                shard = shard.drop_columns(SHARD).append_column(SHARD, shard_ids)
                shard = shard.append_column("model", pa.repeat(model, len(shard)))
                if len(shard):
                    yield from shard_fn(shard, weight_rows).to_batches()

        return self.examples.mapInArrow(process_partition, schema)


def broadcast_models(weights: DataFrame, n_models: int) -> Broadcast:
    """Collect a small weight table and broadcast its rows, keyed by model."""
    rows = weights.toArrow()
    by_model = {
        model: rows.filter(pc.field("model") == model)
        for model in range(1, n_models + 1)
    }
    return weights.sparkSession.sparkContext.broadcast(by_model)


def get_latest_weights(versions: Sequence[DataFrame]) -> DataFrame:
    """Return the latest row for each weight key, given ``versions`` ordered oldest to newest."""
    if len(versions) == 1:
        return versions[0]
    numbered_dfs = (
        df.withColumn("table_no", F.lit(i)) for i, df in enumerate(versions)
    )
    value_cols = versions[0].drop(*WEIGHT_KEY).columns
    latest_values = (F.max_by(name, "table_no").alias(name) for name in value_cols)
    return (
        reduce(DataFrame.unionByName, numbered_dfs)
        .groupBy(*WEIGHT_KEY)
        .agg(*latest_values)
    )


def split_examples(examples: DataFrame, n_portions: int) -> list[DataFrame]:
    """Split materialized examples into pseudorandom portions by hashing the pair key.

    The portions are written as partitioned Parquet, so reading one does not scan the others.
    """
    if n_portions <= 1:
        return [examples]
    spark = examples.sparkSession
    staging_path = scratch_folder(spark, "portions")
    tagged = examples.withColumn(
        "portion", hash_shard_id(n_portions, F.lit("portion"), *PAIR_KEY)
    )
    tagged.hint("rebalance", "portion").write.partitionBy("portion").parquet(
        staging_path
    )
    staged = spark.read.schema(tagged.schema).parquet(staging_path)
    return [
        staged.filter(F.col("portion") == i).drop("portion") for i in range(n_portions)
    ]
