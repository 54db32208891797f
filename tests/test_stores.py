"""Tests that stored tables handle replayed, out-of-order and interrupted merges."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_corpus, make_table
from twintext.runtime import create_local_dataframe
from twintext.sources import stored_tables
from twintext.sources.stored_tables import AppendOnlyTable, UpsertTable
from twintext.stores.logged_metrics import LoggedMetricStore
from twintext.stores.pairs import DeliveryStore, LatestFileStore, LatestLineStore
from twintext.stores.scores import ScoreStore
from twintext.stores.term_frequencies import TermFrequencyStore

SCHEMA = "key int, value string"


def day(day_of_month):
    return datetime(2024, 4, day_of_month)


def make_delivery(spark, delivery_id, day_of_month, *lines, file_name="train.tsv"):
    rows = [
        (delivery_id, file_name, "train", line_no, line, day(day_of_month))
        for line_no, line in enumerate(lines, 1)
    ]
    return make_table(spark, "pair_lines", rows)


def test_upsert_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MERGE_FAN_IN", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    initial_df = table.read()
    changes = [(1, "a"), (2, "b"), (2, None), (3, "c"), (1, "d"), (4, "e"), (3, "f")]
    for version, row in enumerate(changes, 1):
        table.upsert(create_local_dataframe(spark, [row], SCHEMA))
        table.upsert(create_local_dataframe(spark, [(1, "replayed")], SCHEMA), version)
        expected.update([row])
        assert_same_rows(table.read(), expected.items())
        assert len(table.folders()) == version.bit_count()
    assert initial_df.isEmpty()


def test_versions_can_be_committed_out_of_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MERGE_FAN_IN", 2)
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version in (2, 1, 3, 4):
        table.append(create_local_dataframe(spark, [(version, "row")], SCHEMA), version)
    assert_same_rows(table.read().select("key"), zip((1, 2, 3, 4)))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = create_local_dataframe(spark, [(1, "a"), (None, "b")], SCHEMA)
    table.append(df)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(2).selectExpr(
                "7 AS key", "string(raise_error('disk full')) AS value"
            )
        )
    table.append_missing(df.union(create_local_dataframe(spark, [(2, "c")], SCHEMA)))
    assert_same_rows(table.read(), [(1, "a"), (None, "b"), (2, "c")])


def test_delivery_load_is_idempotent(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    for _ in range(2):
        store.load(make_delivery(spark, 1, 1, "a\tNA\t1", "", "a\tb\tyes"))
    assert_same_rows(
        store.pairs.read().select("line_no", "q1", "q2", "label"), [(1, "a", "0", 1)]
    )
    quarantined_df = store.quarantine.read().select("line_no", "line", "status")
    assert_same_rows(quarantined_df, [(3, "a\tb\tyes", "bad_label")])


def test_line_merge_handles_failure_replay_and_late_data(spark, tmp_path, monkeypatch):
    store = LatestLineStore(spark, str(tmp_path))
    newer_df = make_delivery(spark, 1, 9, "new\tb\t1", '"broken')
    older_df = make_delivery(spark, 2, 3, "old\tb\t0", "kept")
    store.merge(newer_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "upsert", lambda *_: 1 / 0)
        store.merge(older_df)
    assert_same_rows(
        store.read().select("line_no", "q1", "n_versions"), [(1, "new", 1)]
    )
    store.merge(older_df.union(newer_df))
    assert_same_rows(
        store.read().select("line_no", "q1", "n_versions"),
        [(1, "new", 2), (2, "kept", 1)],
    )


def test_file_is_replaced_only_by_newer_delivery(spark, tmp_path):
    store = LatestFileStore(spark, str(tmp_path))
    other_file_df = make_delivery(spark, 2, 5, "x\ty\t0", file_name="other.tsv")
    store.replace(make_delivery(spark, 1, 5, "a\tb\t1", "c\td\t1").union(other_file_df))
    assert store.replace(make_delivery(spark, 3, 4, "late\tb\t1")).isEmpty()
    changes_df = store.changes(store.replace(make_delivery(spark, 4, 6, "a\tb\t0")))
    assert_same_rows(
        changes_df.select("line_no", "change"), [(1, "relabelled"), (2, "removed")]
    )
    stored_df = store.read().select("file_name", "q1", "label")
    assert_same_rows(stored_df, [("train.tsv", "a", 0), ("other.tsv", "x", 0)])


def test_invalid_scores_are_not_upserted_and_are_quarantined_once(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    newer_rows = [
        (1, "bert", 0.5, day(2)),
        (1, "bert", None, day(3)),
        (1, "bert", float("nan"), day(3)),
    ]
    store.merge(make_table(spark, "member_scores", newer_rows))
    store.merge(
        make_table(spark, "member_scores", [*newer_rows, (1, "bert", 0.9, day(1))])
    )
    assert_same_rows(store.read(), [("bert", 1, 0.5, day(2), 2)])
    assert store.quarantine.read().count() == 2


def test_release_merge_is_idempotent(spark, tmp_path):
    store = TermFrequencyStore(spark, str(tmp_path))
    store.merge(1, make_corpus(spark, [("aa", "", 1), ("bb", "", 1)]))
    for _ in range(2):
        store.merge(3, make_corpus(spark, [("aa", "", 1)], [("cc", ""), ("?", "")]))
    assert_same_rows(
        store.read().withColumn("idf", F.exp(F.col("idf") - 1)),
        [("aa", 1, 2, 6 / 3), ("bb", 1, 1, 6 / 2), ("cc", 0, 1, 6 / 2)],
    )
    with pytest.raises(ValueError, match="not newer"):
        store.merge(2, make_corpus(spark, []))


def test_release_merge_does_not_read_previous_releases(spark, tmp_path, monkeypatch):
    store = TermFrequencyStore(spark, str(tmp_path))
    monkeypatch.setattr(stored_tables, "MERGE_FAN_IN", 2)
    with monkeypatch.context() as patch:
        patch.delattr(stored_tables.StoredTable, "read")
        store.merge(1, make_corpus(spark, [("aa", "", 1), ("bb", "", 1)]))
        store.merge(2, make_corpus(spark, [("aa", "", 1)]))
    assert_same_rows(store.read().drop("idf"), [("aa", 1, 2), ("bb", 1, 1)])


def test_reloading_appended_log_adds_only_new_metrics(spark, tmp_path):
    # These log lines are synthetic test data.
    messages = ["Start lstm", "Train size: 8", "Test size: 2"]
    lines = [
        (1, line_no, f"2024-04-01 10:00:00,000 - trainer - INFO - {message}")
        for line_no, message in enumerate(messages, 1)
    ]
    store = LoggedMetricStore(spark, str(tmp_path))
    store.load(make_table(spark, "run_log", lines[:2]))
    store.load(make_table(spark, "run_log", lines))
    assert_same_rows(
        store.read().select("metric", "value"),
        [("train_size", 8.0), ("test_size", 2.0)],
    )
