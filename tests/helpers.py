"""Helpers for reading test tables without Spark and comparing results."""

import math
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from twintext.operators.corpus import build_corpus
from twintext.runtime import create_local_dataframe
from twintext.sources.tables import SCHEMAS

runs = pytest.mark.query.with_args


@dataclass(frozen=True)
class ReferenceTables:
    """A directory of input tables, with expected results from the reference implementations."""

    folder: str

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return connection.sql(statement).to_arrow_table()

    @cached_property
    def questions(self) -> dict[tuple[str, int], tuple[str, str]]:
        return {
            (split, row["pair_id"]): (
                brute_force.fill(row["q1"]),
                brute_force.fill(row["q2"]),
            )
            for split in ("train", "test")
            for row in self.rows(f"{split}_pairs")
        }

    @cached_property
    def texts(self) -> dict[tuple[str, int], str]:
        return {key: " ".join(questions) for key, questions in self.questions.items()}

    @cached_property
    def labels(self) -> dict[int, int]:
        return {
            row["pair_id"]: int(row["label"] == 1) for row in self.rows("train_pairs")
        }

    @cached_property
    def segment(self):
        return brute_force.build_segmenter(self.rows("segment_words"))

    @cached_property
    def tokens(self) -> dict[tuple[str, int], list[str]]:
        return {key: self.segment(text) for key, text in self.texts.items()}

    @cached_property
    def piece_numbers(self) -> dict[str, int]:
        return {row["piece"]: row["piece_no"] for row in self.rows("subword_vocab")}

    @cached_property
    def pieces(self) -> dict[tuple[str, int], list[int]]:
        return {
            key: brute_force.pieces(text, self.piece_numbers)
            for key, text in self.texts.items()
        }

    @cached_property
    def encoder_ids(self) -> dict[tuple[str, int], list[int]]:
        cls_id = self.piece_numbers["[CLS]"]
        sep_id = self.piece_numbers["[SEP]"]
        return {
            key: [cls_id, *token_ids[:126], sep_id]
            for key, token_ids in self.pieces.items()
        }

    @cached_property
    def encoder_outputs(self) -> dict[tuple[str, int], tuple]:
        """The pooled vector and match probability for each pair."""
        model = brute_force.build_transformer(self.rows("encoder_weights"))
        return {key: model(ids) for key, ids in self.encoder_ids.items()}


def as_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return [tuple(row.values()) for row in rows.to_pylist()]
    return list(map(tuple, rows))


def index_by_key(table: pa.Table, *key_cols: str) -> dict:
    """Index rows by ``key_cols`` (default: ``split, pair_id``), asserting that keys are unique."""
    rows = {
        itemgetter(*key_cols or ("split", "pair_id"))(row): row
        for row in table.to_pylist()
    }
    assert len(rows) == len(table)
    return rows


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""

    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float | list)]
        return exact, [value for value in row if isinstance(value, float)]

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float | int):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        if isinstance(left, list | tuple) and isinstance(right, list | tuple):
            return len(left) == len(right) and all(map(is_close, left, right))
        return left == right

    actual, expected = (
        sorted(as_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    mismatches = [
        rows for rows in zip(actual, expected, strict=False) if not is_close(*rows)
    ]
    assert (
        not mismatches
    ), f"first difference: {mismatches[0][0]} is not {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_corpus(spark, train: list[tuple], test: list[tuple] = ()) -> DataFrame:
    """Build a corpus from ``(q1, q2, label)`` and ``(q1, q2)`` rows, with ids from 0 per split."""
    return build_corpus(*make_pair_tables(spark, train, test))


def make_pair_tables(
    spark, train: list[tuple], test: list[tuple] = ()
) -> tuple[DataFrame, DataFrame]:
    train_rows = [(pair_id, *row, 1) for pair_id, row in enumerate(train)]
    test_rows = [(pair_id, *row, "a") for pair_id, row in enumerate(test)]
    return make_table(spark, "train_pairs", train_rows), make_table(
        spark, "test_pairs", test_rows
    )


def make_table(spark, name: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def local_path(directory: str) -> Path:
    return Path(directory.removeprefix("file:"))


def read_lines(directory: str) -> list[str]:
    """Read all lines from a directory's part files, in filename order."""
    parts = sorted(local_path(directory).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).splitlines()


def read_score_file(directory: str) -> list[float | None]:
    return [float(line) if line else None for line in read_lines(directory)]
