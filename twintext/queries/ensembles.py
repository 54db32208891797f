"""Queries that store, export, evaluate and blend saved model scores."""

from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.operators import ensemble
from twintext.operators.corpus import TEST, TRAIN
from twintext.operators.folds import assign_folds
from twintext.operators.metrics import auc_interval, roc_points
from twintext.operators.sketches import approximate_auc, approximate_rank_blend
from twintext.plans.cross_validation import cross_validate_linear
from twintext.plans.file_blending import blend_score_lines
from twintext.plans.runner import TrainingRun
from twintext.queries.inputs import open_results, resolve_output_folder, read_labels
from twintext.runtime import run_concurrently, materialize
from twintext.settings import MODELS
from twintext.sources.score_files import with_line_numbers
from twintext.sources.tables import read_table
from twintext.stores.scores import ScoreStore

INITIAL_LOAD_BEFORE = "2024-04-23"


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.build_member_table(read_table(spark, data_dir, "member_scores"))


def _read_test_members(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = read_table(spark, data_dir, "test_pairs").select("pair_id")
    return pairs.join(_read_members(spark, data_dir), "pair_id", "left")


def _read_held_out_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_members(spark, data_dir).join(read_labels(spark, data_dir), "pair_id")


def _write_blend(
    spark: SparkSession, data_dir: str, output_dir: str | None, method: str
) -> DataFrame:
    scores = materialize(
        ensemble.blend(_read_test_members(spark, data_dir), method).drop(*MODELS)
    )
    open_results(spark, output_dir).write_scores("ensemble", scores)
    return scores


def member_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the initial scores, upsert the later ones and return each model's latest scores."""
    scores = read_table(spark, data_dir, "member_scores")
    is_initial_load = F.col("saved_at") < F.lit(INITIAL_LOAD_BEFORE).cast(
        "timestamp_ntz"
    )
    store = ScoreStore(spark, resolve_output_folder(spark, output_dir))
    store.merge(scores.filter(is_initial_load))
    store.merge(scores.filter(~is_initial_load))
    return store.read()


def score_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's saved test scores to a score file and read them back."""
    results = open_results(spark, output_dir)
    member_scores = with_line_numbers(_read_test_members(spark, data_dir))

    def export_scores(model: str) -> DataFrame:
        results.write_scores(model, member_scores.withColumnRenamed(model, "score"))
        return results.read_scores(model, member_scores).select(
            F.lit(model).alias("model"), "*"
        )

    exports = run_concurrently(
        spark, (partial(export_scores, model) for model in MODELS)
    )
    return reduce(DataFrame.unionByName, exports)


def ensemble_from_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend each results folder's existing score files by position, as they have no join key."""
    lines, pairs = (
        read_table(spark, data_dir, name) for name in ("score_lines", "test_pairs")
    )
    root = resolve_output_folder(spark, output_dir)
    return blend_score_lines(
        lines, pairs, lambda folder: f"{root}/folder={quote(folder, safe='')}"
    )


def align_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the three models' scores by test pair, flagging missing scores and unknown pairs."""
    test, train = (
        read_table(spark, data_dir, name) for name in ("test_pairs", "train_pairs")
    )
    return ensemble.align_scores(_read_members(spark, data_dir), test, train)


def member_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on the test set; blending can gain more when it is low."""
    return ensemble.compute_agreement(_read_test_members(spark, data_dir))


def ensemble_only_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final score file from the mean of the saved scores, without any training."""
    run = TrainingRun.from_folder(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    scores = run.ensemble_only(read_table(spark, data_dir, "member_scores"))
    return with_line_numbers(scores).select("pair_id", "line_no", "n_members", "score")


def ensemble_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ensemble score file from the weighted mean of the saved scores."""
    return _write_blend(spark, data_dir, output_dir, "weighted")


def ensemble_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ensemble score file from mean normalized ranks, which are scale-invariant."""
    return _write_blend(spark, data_dir, output_dir, "rank")


def approx_rank_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the rank blend to within about 0.001, without sorting the scores."""
    return approximate_rank_blend(_read_test_members(spark, data_dir))


def ensemble_method_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each model and blending method on train pairs scored by all models."""
    return ensemble.compare_methods(_read_held_out_members(spark, data_dir).dropna())


def ensemble_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the model weights in steps of 0.1 and return each combination's held-out AUC."""
    return ensemble.search_weights(_read_held_out_members(spark, data_dir).dropna())


def stacking_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a logistic regression meta-model trained on the held-out scores."""
    train = read_labels(spark, data_dir).withColumn("split", F.lit(TRAIN))
    test = read_table(spark, data_dir, "test_pairs").select(
        "pair_id", F.lit(TEST).alias("split")
    )
    pairs = train.unionByName(test, allowMissingColumns=True)
    features = (
        _read_members(spark, data_dir).dropna().withColumn("features", F.array(*MODELS))
    )
    examples = materialize(pairs.join(features.drop(*MODELS), "pair_id"))
    return cross_validate_linear(examples, len(MODELS), assign_folds(examples)).scores


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full held-out ROC curve, for selecting a match threshold."""
    return roc_points(
        ensemble.unpivot_scores(_read_held_out_members(spark, data_dir), "label"),
        ["model"],
    )


def approx_member_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's held-out AUC to within about 0.001, without sorting the scores."""
    return approximate_auc(_read_held_out_members(spark, data_dir))


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's held-out AUC.

    The intervals help distinguish real differences between models from sampling noise.
    """
    return auc_interval(
        ensemble.unpivot_scores(_read_held_out_members(spark, data_dir), "label"),
        ["model"],
    )
