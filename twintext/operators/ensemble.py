"""Blend and compare the scores of the three ensemble members.

A *member table* has one row per ``pair_id`` and one nullable score column per model.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.functions.scores import (
    count_present,
    simple_mean,
    rounded_sort_key,
    weighted_mean,
)
from twintext.operators.joins import lookup_join
from twintext.operators.metrics import roc_auc
from twintext.operators.ordering import running_sums
from twintext.runtime import create_local_dataframe, materialize, task_count
from twintext.settings import MODEL_WEIGHTS, MODELS

# Blends are compared at this precision so that floating-point summation order cannot break a tie.
BLEND_DECIMALS = 12
_BLENDS_PER_TASK = 2_000_000


def is_valid_score() -> Column:
    """Return whether ``score`` is in [0, 1]; null and NaN yield false, never null."""
    return F.col("score").isNotNull() & F.col("score").between(0, 1)


def get_latest_scores(saved_scores: DataFrame) -> DataFrame:
    """Return the latest valid ``saved_at, score`` struct per pair and model (ties: highest score).

    ``saved_scores`` is a batch or streaming DataFrame of ``pair_id, model, score, saved_at``.
    """
    record = F.struct("saved_at", "score")
    return (
        saved_scores.filter(is_valid_score() & F.col("model").isin(*MODELS))
        .groupBy("pair_id")
        .agg(
            *(
                F.max(F.when(F.col("model") == model, record)).alias(model)
                for model in MODELS
            )
        )
    )


def build_member_table(saved_scores: DataFrame) -> DataFrame:
    """Build the member table from the latest valid saved scores."""
    scores = (F.col(model)["score"].alias(model) for model in MODELS)
    return get_latest_scores(saved_scores).select("pair_id", *scores)


def n_members() -> Column:
    """Return the number of members that scored the pair."""
    return count_present(MODELS).alias("n_members")


def unpivot_scores(members: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to ``model, score`` rows, keeping ``id_cols`` and dropping missing scores."""
    return members.unpivot(list(id_cols), list(MODELS), "model", "score").dropna(
        subset="score"
    )


def align_scores(members: DataFrame, test: DataFrame, train: DataFrame) -> DataFrame:
    """Return scores and a ``status`` for every test pair and every scored id in neither split."""
    joined = members.join(
        test.select("pair_id", F.lit(True).alias("in_test")), "pair_id", "full"
    )
    joined = joined.join(
        train.select("pair_id", F.lit(True).alias("in_train")), "pair_id", "left"
    )
    status = (
        F.when(F.col("in_test").isNull(), "unknown_pair")
        .when(count_present(MODELS) == len(MODELS), "complete")
        .when(count_present(MODELS) == 0, "unscored")
        .otherwise("partial")
    )
    test_or_unknown = joined.filter(
        F.col("in_test").isNotNull() | F.col("in_train").isNull()
    )
    return test_or_unknown.select("pair_id", *MODELS, status.alias("status"))


def with_ranks(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_sum``, the sum of a pair's ranks, and ``rank_mean``, its mean normalized rank.

    Each member's scores are ranked in ascending order from 1, and ties get their average rank.
    Only distinct scores are sorted; the ranks are then joined back to the pairs. Each group of
    the ``by`` columns is ranked independently.
    """
    members = materialize(members)
    group_cols = [*by, "model"]
    scores = unpivot_scores(members, *by, "pair_id")
    counts = running_sums(
        scores.groupBy(*group_cols, "score").count(), group_cols, ["score"], ["count"]
    )
    rank = (F.col("count_before") + (F.col("count") + 1) / 2).alias("rank")
    ranks = materialize(
        counts.select(*group_cols, "score", rank, "count", "count_total")
    )
    pair_ranks = (
        lookup_join(scores, ranks, [*group_cols, "score"], frequency="count")
        .groupBy(*by, "pair_id")
        .agg(
            F.sum("rank").alias("rank_sum"),
            F.avg(F.col("rank") / F.col("count_total")).alias("rank_mean"),
        )
    )
    return members.join(pair_ranks, [*by, "pair_id"], "left")


def _mean_blends(weights: Mapping[str, float]) -> dict[str, Column]:
    return {"simple": simple_mean(MODELS), "weighted": weighted_mean(weights)}


def with_blends(
    members: DataFrame,
    weights: Mapping[str, float] = MODEL_WEIGHTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``simple``, ``weighted`` and ``rank_mean`` blends, ignoring missing scores."""
    blended = with_ranks(members, by).withColumns(_mean_blends(weights))
    return blended.select(*members.columns, "simple", "weighted", "rank_mean")


def blend(
    members: DataFrame, method: str, weights: Mapping[str, float] = MODEL_WEIGHTS
) -> DataFrame:
    """Add ``n_members`` and the simple, weighted or rank blend as ``score`` (null if unscored)."""
    if method == "rank":
        df = with_ranks(members)
        score = F.col("rank_mean")
    else:
        df, score = members, _mean_blends(weights)[method]
    return df.select(*members.columns, n_members(), score.alias("score"))


def compare_methods(
    held_out: DataFrame, weights: Mapping[str, float] = MODEL_WEIGHTS
) -> DataFrame:
    """Compute the AUC of each member and each blend on labelled pairs scored by all members."""
    methods = {model: F.col(model) for model in MODELS} | _mean_blends(weights)
    methods["rank"] = F.col("rank_sum") / len(MODELS)
    sort_keys = (
        rounded_sort_key(value, BLEND_DECIMALS).alias(name)
        for name, value in methods.items()
    )
    scored = (
        with_ranks(held_out)
        .select("label", *sort_keys)
        .unpivot("label", None, "method", "score")
    )
    n_pairs = F.coalesce(F.col("n_positive") + F.col("n_negative"), F.lit(0)).alias(
        "n_pairs"
    )
    method_names = create_local_dataframe(
        held_out.sparkSession, zip(methods), "method string"
    )
    method_aucs = method_names.join(roc_auc(scored, ["method"]), "method", "left")
    return method_aucs.select("method", n_pairs, "auc")


def search_weights(held_out: DataFrame) -> DataFrame:
    """Grid-search member weights in tenths that sum to 1, returning each AUC and a ``best`` flag.

    Ties favour the transformer, then the recurrent model.
    """
    grid = [
        (10 - lstm - bert, lstm, bert)
        for bert in range(11)
        for lstm in range(11 - bert)
    ]
    held_out = materialize(held_out)
    n_tasks = task_count(
        held_out.sparkSession, held_out.count() * len(grid), _BLENDS_PER_TASK
    )
    candidates = held_out.repartition(n_tasks, "pair_id").select(
        "label",
        *MODELS,
        F.posexplode(F.lit(list(map(list, grid)))).alias("candidate", "tenths"),
    )
    blended = (
        sum(F.col("tenths")[i] * F.col(model) for i, model in enumerate(MODELS)) / 10
    )
    scored = candidates.select(
        "candidate", "label", rounded_sort_key(blended, BLEND_DECIMALS).alias("score")
    )
    aucs = dict(
        roc_auc(scored, ["candidate"]).select("candidate", "auc").dropna().collect()
    )
    best_index = max(
        aucs, key=lambda candidate: (aucs[candidate], candidate), default=None
    )
    rows = [(*tenths, aucs.get(i), i == best_index) for i, tenths in enumerate(grid)]
    schema = (
        "".join(f"{model}_tenths int, " for model in MODELS)
        + "auc double, best boolean"
    )
    return create_local_dataframe(held_out.sparkSession, rows, schema)


def compute_agreement(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute pairwise model correlation and disagreement counts over rows both models scored."""

    def compare_models(model_a: str, model_b: str) -> Column:
        both_scored = F.col(model_a).isNotNull() & F.col(model_b).isNotNull()
        a = F.when(both_scored, F.col(model_a))
        b = F.when(both_scored, F.col(model_b))
        has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.struct(
            F.lit(model_a).alias("model_a"),
            F.lit(model_b).alias("model_b"),
            F.count(a).alias("n_pairs"),
            F.when(has_variance, pearson).alias("correlation"),
            F.count_if((a >= threshold) != (b >= threshold)).alias("n_disagree"),
        )

    comparisons = F.array(
        *(compare_models(*models) for models in combinations(sorted(MODELS), 2))
    )
    return members.agg(comparisons.alias("comparisons")).select(F.inline("comparisons"))
