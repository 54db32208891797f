"""Tests that arrival order, batch boundaries, restarts and replays don't affect stream results."""

import shutil
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, make_table
from twintext.queries import streams, streams_sql
from twintext.queries.inputs import read_encoder
from twintext.settings import TrainingSettings
from twintext.sources import stored_tables
from twintext.sources.stored_tables import StoredTable
from twintext.sources.tables import read_table_stream
from twintext.streaming.pairs import PairIngest
from twintext.streaming.scores import LiveEnsemble
from twintext.streaming.training import IncrementalTraining


def simulate_arrivals(tables, table_name, input_dir, n_parts):
    """Copy the other tables to `input_dir`, then write one random part of `table_name` per step."""
    table = tables.arrow(table_name)
    table_dir = input_dir / f"{table_name}.parquet"
    shutil.copytree(
        tables.folder, input_dir, ignore=lambda *_: [table_dir.name], dirs_exist_ok=True
    )
    table_dir.mkdir()
    for step, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), n_parts)
    ):
        pq.write_table(table.take(row_indices), table_dir / f"part-{step}.parquet")
        yield step


def run_with_crash_before_commit(monkeypatch, run):
    """Call `run`, injecting a failure after a table write but before the micro-batch commits."""
    original_publish = StoredTable._publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("lost power")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(StoredTable, "_publish", publish_and_crash)
        run()


def run_stream_incrementally(spark, tables, work_dir, monkeypatch, query, table_name):
    def run():
        return query(spark, str(work_dir / "inbox"), str(work_dir / "job"))

    monkeypatch.setattr(stored_tables, "MERGE_FAN_IN", 2)
    for step in simulate_arrivals(tables, table_name, work_dir / "inbox", 3):
        result_df = (
            run_with_crash_before_commit(monkeypatch, run) if step == 1 else run()
        )
    return result_df


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (streams.stream_term_doc_freq, "train_pairs", streams_sql.STREAM_TERM_DOC_FREQ),
        (streams.stream_ensemble, "member_scores", streams_sql.STREAM_ENSEMBLE),
        (streams.stream_fold_average, "fold_logits", streams_sql.STREAM_FOLD_AVERAGE),
        (streams.stream_hourly_loss, "fold_logits", streams_sql.STREAM_HOURLY_LOSS),
        (streams.stream_run_status, "run_log", streams_sql.STREAM_RUN_STATUS),
    ],
    ids=["terms", "ensemble", "fold average", "hourly loss", "run status"],
)
def test_streaming_result_matches_batch_result(
    spark, tables, tmp_path, monkeypatch, query, table, statement
):
    result_df = run_stream_incrementally(
        spark, tables, tmp_path, monkeypatch, query, table
    )
    assert_same_rows(result_df, tables.sql(statement))


def test_ingested_lines_reconcile_with_daily_counts(
    spark, tables, tmp_path, monkeypatch
):
    counts_df = run_stream_incrementally(
        spark, tables, tmp_path, monkeypatch, streams.stream_pair_ingest, "pair_lines"
    )
    assert_same_rows(counts_df, tables.sql(streams_sql.STREAM_PAIR_INGEST))
    stored_df = PairIngest(spark, str(tmp_path / "job")).store.read()
    assert_same_rows(
        stored_df.groupBy("status").count(), counts_df.groupBy("status").sum("n_lines")
    )


def test_each_incoming_pair_is_scored_exactly_once(
    spark, tables, tmp_path, monkeypatch
):
    scores_df = run_stream_incrementally(
        spark, tables, tmp_path, monkeypatch, streams.stream_pair_scoring, "test_pairs"
    )
    outputs = tables.encoder_outputs.items()
    assert_same_rows(
        scores_df, [(key[1], score) for key, (_, score) in outputs if key[0] == "test"]
    )


def test_live_ensemble_emits_pair_after_all_model_scores_arrive(spark, tmp_path):
    def append_score(model, score, day):
        df = make_table(
            spark, "member_scores", [(1, model, score, datetime(2024, 4, day))]
        )
        df.write.mode("append").parquet(str(tmp_path / "member_scores.parquet"))

    append_score("tfidf_lr", 0.6, 1)
    append_score("lstm", 0.4, 2)
    job = LiveEnsemble(spark, str(tmp_path / "job"))
    streaming_query = job.start(
        read_table_stream(spark, str(tmp_path), "member_scores"),
        interval="100 milliseconds",
    )
    try:
        streaming_query.processAllAvailable()
        assert job.result().isEmpty()
        append_score("bert", 0.2, 1)
        streaming_query.processAllAvailable()
        assert_same_rows(job.result(), [(1, 0.34, datetime(2024, 4, 2))])
    finally:
        streaming_query.stop()


def test_training_resumes_from_last_saved_version(spark, tables, tmp_path, monkeypatch):
    encoder = read_encoder(spark, tables.folder)
    settings = TrainingSettings(batch_size=16, epochs=1)

    def make_job():
        return IncrementalTraining(spark, str(tmp_path / "job"), encoder, settings)

    def run():
        return make_job().catch_up(
            read_table_stream(spark, str(tmp_path), "train_pairs", files_per_batch=1)
        )

    for step in simulate_arrivals(tables, "train_pairs", tmp_path, 2):
        history_df = run() if step else run_with_crash_before_commit(monkeypatch, run)
    first, second = sorted(history_df.collect())
    assert (first.version, second.version) == (1, 2)
    assert first.n_pairs + second.n_pairs == len(tables.labels)
    assert (
        first.loss_after < first.loss_before and second.loss_after < second.loss_before
    )

    # A subword seen only in the first batch retains its version 1 embedding in version 2.
    weights_v0, weights_v1, weights_v2 = (
        {
            row.row_id: row.vector
            for row in make_job().encoder(version).weights.collect()
        }
        for version in range(3)
    )
    assert any(
        weights_v0[row_id] != weights_v1[row_id] == weights_v2[row_id]
        for row_id in weights_v0
    )


def test_terms_are_counted_without_state_store(spark, tables, tmp_path):
    result_df = streams.stream_term_doc_freq(spark, tables.folder, str(tmp_path))
    assert_same_rows(result_df, tables.sql(streams_sql.STREAM_TERM_DOC_FREQ))
    assert not (tmp_path / "checkpoint" / "state").exists()
