"""Mix sources to target weights by upsampling and downsampling whole documents.

With independent sampling, every document would add variance to its source's total. Pivotal sampling
(Deville and Tillé, 1998) instead transfers inclusion probability between pairs of documents, which
preserves the total word count and leaves only one document per source to round.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.llm.columns import bind
from twintext.llm.rows import (
    ROW_KEY_COLUMNS,
    join_deduplicated_rows,
    pack_rows,
    unpack_rows,
)
from twintext.operators.joins import lookup_join
from twintext.operators.ordering import number_rows
from twintext.runtime import create_local_dataframe, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TREE_FAN_IN = 64
_HASH_RANGE = 1 << 53
_ROWS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Mixture:
    """Specifies how much to sample from each ``source``, in words delimited by ASCII whitespace.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence cycled over the sources in code point order, nulls last. The total target is ``budget``
    times the corpus size. Each source is capped at ``max_repeats`` times its own size, and the
    excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mixture needs weights and a budget from 0, and repeats from 1"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size`` and ``copies``, with its source's
        ``source_size`` and ``target``.

        Each source's sampled size is within half a document of its target. Null is treated as a
        regular source. Null or empty text has size 0 and gets no copies. Duplicate rows are each
        counted and split their copies evenly. The result depends only on the rows and the seed.
        """
        units = self._rounded_units(pack_rows(docs, "text", "source"))
        last_row_no = F.col("n_rows") - 1
        block_start = F.explode(
            F.sequence(F.lit(0), last_row_no, F.lit(_ROWS_PER_BLOCK))
        )
        row_numbers = F.sequence(
            "block", F.least(last_row_no, F.col("block") + _ROWS_PER_BLOCK - 1)
        )
        copies = F.expr("(copies + row_no) div n_rows").alias("copies")
        rows = units.withColumn("block", block_start).withColumn(
            "row_no", F.explode(row_numbers)
        )
        return rows.select("doc_id", "source", "size", "source_size", "target", copies)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the corpus resampled according to ``plan``, with a 1-based ``copy_no`` column."""
        rows = pack_rows(docs, "text", "source")
        sampled_units = (
            self._rounded_units(rows)
            .filter("copies > 0")
            .select(*ROW_KEY_COLUMNS, "n_rows", "copies")
        )
        copy_no = F.explode(F.sequence(F.lit(1), "copies")).alias("number")
        copies = join_deduplicated_rows(rows, materialize(sampled_units)).select(
            "row", copy_no
        )
        return unpack_rows(copies, copy_no=F.col("number"))

    def _rounded_units(self, rows: DataFrame) -> DataFrame:
        """Return one row per group of ``n_rows`` identical documents, with its total ``copies``."""
        source = F.col("row.source").cast("string")
        size = F.coalesce(
            F.regexp_count("row.text", F.lit(_WORD_PATTERN)), F.lit(0)
        ).cast("bigint")
        doc_sizes = rows.select(
            *ROW_KEY_COLUMNS,
            "row.doc_id",
            source.alias("source"),
            _source_key(source).alias("source_key"),
            size.alias("size"),
        )
        units = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
        )
        sources = units.groupBy("source_key").agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        targets = self._with_targets(
            materialize(self._with_weights(materialize(sources)))
        )
        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        units_with_targets = lookup_join(
            units, targets, ["source_key"], frequency="n_units"
        )
        expected_copies = materialize(
            units_with_targets.withColumn("expected", F.col("n_rows") * sampling_rate)
        )
        extra_copies = _pivotal_sample(expected_copies, self.seed).withColumn(
            "extra", F.lit(1)
        )
        copies = F.floor("expected") + F.coalesce("extra", F.lit(0))
        return expected_copies.join(
            extra_copies.hint("merge"), ROW_KEY_COLUMNS, "left"
        ).withColumn("copies", copies)

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            schema = "source string, weight double"
            weights_df = create_local_dataframe(
                sources.sparkSession, self.weights.items(), schema
            )
            weights_by_key = weights_df.select(
                _source_key(F.col("source")).alias("source_key"), "weight"
            )
            return lookup_join(sources, weights_by_key, ["source_key"], "left").fillna(
                0.0, ["weight"]
            )
        weight_cycle = F.lit([float(weight) for weight in self.weights])
        weight = weight_cycle[(F.col("place") % len(self.weights)).cast("int")]
        return number_rows(sources, ["source_key"], "place").withColumn(
            "weight", weight
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by water-filling, redistributing excess budget to uncapped sources."""
        cap = self.max_repeats * F.col("source_size")
        weight = F.col("weight")
        level = 0.0
        while True:
            is_capped = weight * level > cap
            total_size, capped_size, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            next_level = (
                (self.budget * total_size - (capped_size or 0)) / uncapped_weight
                if uncapped_weight
                else level
            )
            if next_level <= level:
                return sources.withColumn("target", F.least(weight * level, cap))
            level = next_level


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source's sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _pivotal_sample(units: DataFrame, seed: int) -> DataFrame:
    """Return the keys of the units whose expected copy count is rounded up.

    Runs a tree reduction per source. Each node rounds all but one of its entries and passes that
    residual to its parent. The root's residual is rounded to the nearest whole copy.
    """
    mass = (F.col("expected") - F.floor("expected")) * F.col("size")
    n_leaves = F.ceil(F.col("n_units") / _TREE_FAN_IN)
    entries = units.filter(mass > 0).select(
        "source_key",
        F.pmod(F.xxhash64(F.lit(seed), *ROW_KEY_COLUMNS), n_leaves).alias("node"),
        F.struct(
            "size", F.struct(*ROW_KEY_COLUMNS).alias("key"), mass.alias("mass")
        ).alias("entry"),
    )
    n_nodes = units.agg(F.max(n_leaves)).first()[0] or 1
    selected_by_level = []
    while True:
        draw_hash = F.xxhash64(F.lit(seed), F.lit(len(selected_by_level)), "entry.key")
        entry = F.col("entry").withField(
            "draw", F.pmod(draw_hash, F.lit(_HASH_RANGE)) / _HASH_RANGE
        )
        # Process large documents first so that the many small ones can absorb their residual.
        queue = F.sort_array(F.collect_list(entry), asc=False).alias("queue")
        queues = entries.groupBy("source_key", "node").agg(queue)
        nodes = materialize(
            queues.withColumn("end", _run_pivotal_step(F.col("queue"))).drop("queue")
        )
        selected_by_level.append(nodes.select(F.inline("end.winners")))
        if n_nodes == 1:
            rounded_up = nodes.filter("2 * end.residual.mass >= end.residual.size")
            return reduce(
                DataFrame.union,
                selected_by_level,
                rounded_up.select("end.residual.key.*"),
            )
        n_nodes = math.ceil(n_nodes / _TREE_FAN_IN)
        parent = F.expr(f"node div {_TREE_FAN_IN}").alias("node")
        entries = nodes.select(
            "source_key", parent, F.col("end.residual").alias("entry")
        )


def _run_pivotal_step(queue: Column) -> Column:
    """Pair each entry in turn with the running residual.

    Returns a struct of the final ``residual`` and the selected keys (``winners``).
    """

    def make_state(residual: Column, selected_keys: Column) -> Column:
        return F.struct(residual.alias("residual"), selected_keys.alias("winners"))

    def merge_entry(acc: Column, entry: Column) -> Column:
        residual = acc["residual"]
        selected_keys = acc["winners"]
        total_mass = residual["mass"] + entry["mass"]
        max_mass = F.least(total_mass, residual["size"])
        min_mass = F.greatest(total_mass - entry["size"], F.lit(0.0))
        # One of the pair receives mass up to its size, chosen so both expected values are preserved.
        residual_receives = (
            entry["draw"] * (max_mass - min_mass) < residual["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            remainder = donor.withField("mass", total_mass - receiver["size"])
            receiver_selected = make_state(
                remainder, F.array_append(selected_keys, receiver["key"])
            )
            donor_rejected = make_state(
                receiver.withField("mass", total_mass), selected_keys
            )
            return F.when(total_mass >= receiver["size"], receiver_selected).otherwise(
                donor_rejected
            )

        return bind(
            F.when(residual_receives, F.array(residual, entry)).otherwise(
                F.array(entry, residual)
            ),
            transfer_mass,
        )

    empty_keys = F.array().cast("array<struct<doc_key: bigint, content_key: bigint>>")
    return F.aggregate(
        F.slice(queue, 2, F.size(queue)), make_state(queue[0], empty_keys), merge_entry
    )
