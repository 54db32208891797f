"""Training jobs for the three models and their variants, plus hyperparameter searches."""

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.scores import is_finite_vector
from twintext.neural.training import StopPoint
from twintext.operators.corpus import TEST, TRAIN, build_corpus
from twintext.operators.ensemble import with_blends
from twintext.operators.folds import assign_folds
from twintext.operators.overlap import (
    OVERLAP_COUNTS,
    fit_overlap_model,
    overlap_probabilities,
)
from twintext.plans.cross_validation import cross_validate_linear
from twintext.plans.file_scoring import score_test_sets
from twintext.plans.neural_models import (
    cross_validate_frozen,
    cross_validate_lstm,
    cross_validate_pooled,
)
from twintext.plans.resumable import ResumableRun
from twintext.plans.runner import TrainingRun
from twintext.plans.tfidf_lr import TfidfModel, cross_validate_hashed
from twintext.plans.tuning import one_at_a_time, search_bert, search_lstm, search_tfidf
from twintext.queries.inputs import (
    open_results,
    resolve_output_folder,
    read_corpus,
    read_encoder,
    read_segmented,
    read_split,
    read_tokenized,
    read_word_vectors,
)
from twintext.runtime import run_concurrently, create_local_dataframe
from twintext.settings import MODELS, LstmSettings, Settings, apply_overrides
from twintext.sources.tables import read_table

EMBEDDING_WIDTH = 64
# Overrides of the default hyperparameters, evaluated by neural_settings_search.
LSTM_CANDIDATES = one_at_a_time(
    {"training": {"epochs": 2}},
    {"num_layers": 1},
    {"training": {"learning_rate": 5e-3}},
    {"hidden_dim": 32},
    {"embedding_dim": 32},
    {"max_len": 32},
    {"training": {"batch_size": 64}},
    start={"pad_front": True},
)
BERT_CANDIDATES = one_at_a_time(
    {"training": {"learning_rate": 5e-4}},
    {"training": {"epochs": 1}},
    {"training": {"batch_size": 32}},
    {"max_len": 64},
    {"num_layers": 1},
)
FRONT_PADDED = "lstm_front_padded"


def _create_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TrainingRun:
    return TrainingRun.from_folder(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )


def tfidf_lr_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the TF-IDF model, record its AUCs and write its score file."""
    return _create_training_run(spark, data_dir, output_dir).train("tfidf_lr").report()


def word2vec_lstm_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save word vectors, cross-validate the LSTM, record its AUCs and write its score file."""
    return _create_training_run(spark, data_dir, output_dir).train("lstm").report()


def bert_finetune_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fine-tune the pretrained transformer per fold, record its AUCs and write its score file."""
    return _create_training_run(spark, data_dir, output_dir).train("bert").report()


def all_models_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all three models, write all score files, and return the scores and three ensembles."""
    return with_blends(
        _create_training_run(spark, data_dir, output_dir)
        .run()
        .select("pair_id", *MODELS)
    )


def skip_models_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain only the TF-IDF model and ensemble it with the saved LSTM and BERT scores."""
    saved_scores_df = read_table(spark, data_dir, "member_scores")
    return _create_training_run(spark, data_dir, output_dir).run(
        skip=("lstm", "bert"), saved=saved_scores_df
    )


def cv_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a TF-IDF run after two folds, then resume it using only its persisted state."""
    run_dir = resolve_output_folder(spark, output_dir)
    ResumableRun(spark, run_dir).start(read_corpus(spark, data_dir), max_folds=2)
    return ResumableRun(spark, run_dir).start().scores


def score_later_test_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a TF-IDF model on train and test set ``a``; load it to score all test sets."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("train_pairs", "test_pairs")
    )
    corpus = build_corpus(train_df, test_df.filter(F.col("test_set") == "a"))
    results = open_results(spark, output_dir)
    model_path = results.output("fitted_tfidf").path
    TfidfModel.fit(corpus, assign_folds(corpus)).save(model_path)
    return score_test_sets(model_path, test_df, results)


def hashed_tfidf_lr_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression on hashed TF-IDF features, without SVD."""
    corpus = read_corpus(spark, data_dir)
    return cross_validate_hashed(corpus, assign_folds(corpus)).scores


def lstm_front_padded_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the LSTM with left padding, so its final time step is a real token."""
    folds = assign_folds(read_corpus(spark, data_dir))
    tokenized = read_tokenized(spark, data_dir)
    results = open_results(spark, output_dir)
    on_epoch = partial(results.record_epoch, FRONT_PADDED)
    cv_result = cross_validate_lstm(
        tokenized, folds, LstmSettings(pad_front=True), on_epoch
    )
    results.record(FRONT_PADDED, cv_result)
    return cv_result.report()


def epoch_metrics_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt the left-padded LSTM run in epoch 3 and return the completed epochs' metrics."""
    folds = assign_folds(read_corpus(spark, data_dir))
    tokenized = read_tokenized(spark, data_dir)
    results = open_results(spark, output_dir)
    on_epoch = partial(results.record_epoch, FRONT_PADDED)
    stop_at = StopPoint(epoch=3, share=0.05)
    with suppress(InterruptedError):
        cross_validate_lstm(
            tokenized, folds, LstmSettings(pad_front=True), on_epoch, stop_at
        )
    return results.finished_epochs(FRONT_PADDED)


def best_epoch_test_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both networks, and score the test pairs with each fold's best epoch, not its last."""
    overrides = {model: {"training": {"keep_best": True}} for model in ("lstm", "bert")}
    run = replace(
        _create_training_run(spark, data_dir, output_dir),
        settings=apply_overrides(Settings(), overrides),
    )
    lstm_df, bert_df = (
        run.train(model).detailed_report().select(F.lit(model).alias("model"), "*")
        for model in overrides
    )
    return lstm_df.unionByName(bert_df)


def pooled_sequence_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate a small dense network on pretrained word vectors, pooled by position."""
    tokens_df = read_segmented(spark, data_dir)
    word_vectors = read_word_vectors(spark, data_dir)
    folds = assign_folds(read_corpus(spark, data_dir))
    results = open_results(spark, output_dir)
    on_epoch = partial(results.record_epoch, "pooled_sequence")
    cv_result = cross_validate_pooled(tokens_df, word_vectors, folds, on_epoch=on_epoch)
    results.record("pooled_sequence", cv_result)
    return cv_result.report()


def frozen_encoder_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate a linear head on embeddings from the frozen pretrained transformer."""
    corpus = read_corpus(spark, data_dir)
    cv_result = cross_validate_frozen(
        corpus, read_encoder(spark, data_dir), assign_folds(corpus)
    )
    open_results(spark, output_dir).record("frozen_encoder", cv_result)
    return cv_result.scores


def precomputed_vector_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a linear head on precomputed embeddings to classify odd vs. even labels."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    examples_df = embeddings_df.filter(
        is_finite_vector(F.col("embedding"), EMBEDDING_WIDTH)
    ).select(
        F.lit("vectors").alias("split"),
        F.col("vec_id").alias("pair_id"),
        F.pmod("label", F.lit(2)).alias("label"),
        F.col("embedding").alias("features"),
    )
    scores_df = cross_validate_linear(
        examples_df, EMBEDDING_WIDTH, assign_folds(examples_df)
    ).scores
    return scores_df.drop("split").withColumnsRenamed(
        {"pair_id": "vec_id", "label": "target"}
    )


def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word overlap model's coefficients, or no rows if a class is missing."""
    weights = fit_overlap_model(read_split(spark, data_dir, TRAIN))
    rows = (
        []
        if weights is None
        else zip((*OVERLAP_COUNTS, "intercept"), weights, strict=True)
    )
    return create_local_dataframe(spark, rows, "feature string, coefficient double")


def lr_test_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both class probabilities for each test pair with the word overlap model."""
    weights = fit_overlap_model(read_split(spark, data_dir, TRAIN))
    return overlap_probabilities(read_split(spark, data_dir, TEST), weights)


def tfidf_lr_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF model AUCs for three n-gram lengths and three regularisation strengths."""
    corpus = read_corpus(spark, data_dir)
    return search_tfidf(
        corpus, assign_folds(corpus), max_ns=(1, 2, 5), strengths=(0.1, 1, 10)
    )


def neural_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune both networks one hyperparameter at a time and return the AUCs, flagging the best."""
    corpus = read_corpus(spark, data_dir)
    folds = assign_folds(corpus)
    weights_df, vocab_df = (
        read_table(spark, data_dir, name)
        for name in ("encoder_weights", "subword_vocab")
    )
    tokenized = read_tokenized(spark, data_dir)
    searches = [
        partial(search_lstm, tokenized, folds, LSTM_CANDIDATES),
        partial(search_bert, corpus, weights_df, vocab_df, folds, BERT_CANDIDATES),
    ]
    return DataFrame.unionByName(*run_concurrently(spark, searches))
