"""Round-trip tests for pair files, score files and fold exports."""

from collections import Counter
from itertools import product

import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    local_path,
    read_lines,
    make_table,
)
from twintext.plans.file_blending import blend_score_files
from twintext.plans.results import Results
from twintext.queries import pairs
from twintext.runtime import create_local_dataframe
from twintext.sources.pair_files import (
    read_pair_lines,
    read_pair_records,
    write_pair_files,
)
from twintext.sources.score_files import with_line_numbers


def test_pair_files_round_trip_special_characters(spark, tmp_path):
    alphabet = 'a "\\\t\n\r#\0'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    text_pairs = list(zip(texts, reversed(texts), strict=True)) + [(None, None)]
    rows = [(3 * i, *pair, (None, 1)[i % 2], 1) for i, pair in enumerate(text_pairs)]
    write_pair_files(make_table(spark, "train_pairs", rows), str(tmp_path / "files"))
    expected = [
        (i + 1, *map(brute_force.fill, pair), i % 2)
        for i, pair in enumerate(text_pairs)
    ]
    assert_same_rows(read_pair_records(spark, str(tmp_path / "files")), expected)


def test_crlf_and_lf_files_parse_identically_across_partitions(spark, tmp_path):
    records = ["aa\tbb", "cc\tNA", "", 'd"d\t"in\r\n\r\n""side""\n"', '"\n"\t"\r"'] * 30
    expected = [
        ("aa", "bb"),
        ("cc", "0"),
        ('d"d', 'in\r\n\r\n"side"\n'),
        ("\n", "\r"),
    ] * 60
    for name, line_ending in (("crlf.tsv", "\r\n"), ("lf.tsv", "\n")):
        (tmp_path / name).write_bytes(
            "".join(record + line_ending for record in records).encode()
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    result_df = read_pair_records(session, str(tmp_path), labelled=False)
    assert_same_rows(
        result_df, [(i, *pair, None) for i, pair in enumerate(expected, 1)]
    )


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    files = {
        "b.tsv": [f"q{i}\tr" if i % 7 else "" for i in range(400)],
        "a file+1%.tsv": ["x\ty"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    assert_same_rows(
        read_pair_lines(session, str(tmp_path), "test"),
        [
            (name, "test", line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
    )


def test_score_file_is_versioned_and_must_match_pair_count(spark, tmp_path):
    result_store = Results(spark, str(tmp_path / "new folder"))
    rows = [(30, 1e-7), (10, None), (20, 0.1 + 0.2), (40, None)]
    scores_df = create_local_dataframe(spark, rows, "pair_id bigint, score double")
    result_store.write_scores("bert", scores_df.limit(1))
    numbered_df = with_line_numbers(scores_df.select("pair_id"))
    with pytest.raises(ValueError, match="1 scores for 4 test pairs"):
        result_store.read_scores("bert", numbered_df)

    result_store.write_scores("bert", scores_df)
    lines = read_lines(str(tmp_path / "new folder" / "bert_result" / "current"))
    assert lines == ["", "0.30000000000000004", "1.0E-7", ""]
    assert read_lines(result_store.output("bert_result").versions()[1]) == ["1.0E-7"]
    assert_same_rows(
        result_store.read_scores("bert", numbered_df).drop("line_no"), rows, tolerance=0
    )


def test_blends_score_files_without_modifying_inputs(spark, tmp_path):
    files = {
        "bert_result.csv": b" 2.5e-01\r\n\n1E+00\n1.5\n",
        "lstm_result.csv": b"0.5\n" * 5,
    }
    for name, content in (files | {"old_result.csv": b"0\n" * 4}).items():
        (tmp_path / name).write_bytes(content)
    blend_score_files(
        str(tmp_path),
        create_local_dataframe(spark, zip([40, 10, 30, 20]), "pair_id bigint"),
    )
    assert read_lines(str(tmp_path / "final_result" / "current")) == [
        "0.25",
        "",
        "1.0",
        "",
    ]
    assert_same_rows(
        Results(spark, str(tmp_path)).read_table("member_report"),
        [
            ("bert", "used", 4, 2),
            ("lstm", "set_aside", 5, 0),
            ("tfidf_lr", "missing", 0, 0),
        ],
    )
    assert all(
        (tmp_path / name).read_bytes() == content for name, content in files.items()
    )


def test_fold_export_is_partitioned_by_fold_and_role(spark, tables, tmp_path):
    pairs.fold_split_export(spark, tables.folder, str(tmp_path))
    rows = index_by_key(
        pairs.fold_split_export(spark, tables.folder, str(tmp_path)).toArrow(),
        "fold",
        "pair_id",
    )
    folds = index_by_key(
        pairs.stratified_folds(spark, tables.folder).toArrow(), "pair_id"
    )
    assert Counter(pair_id for _, pair_id in rows) == dict.fromkeys(tables.labels, 5)
    for (fold, pair_id), row in rows.items():
        assert row["role"] == ("valid" if fold == folds[pair_id]["fold"] else "train")
        assert (row["text"], row["label"]) == (
            tables.texts["train", pair_id],
            tables.labels[pair_id],
        )
    export_path = local_path(Results(spark, str(tmp_path)).output("folds").current())
    assert len(list(export_path.glob("fold=*/role=*"))) == 10
