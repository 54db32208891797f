"""Blend the ``<model>_result.csv`` files from previous runs, without training.

The files have no join key: line k corresponds to the k-th test pair in ID order. A file whose line
count differs from the number of test pairs is therefore skipped entirely, while a line without a
valid probability only produces a null score for that pair.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twintext.operators.ensemble import n_members, with_blends
from twintext.operators.ordering import number_within_groups
from twintext.plans.results import Results
from twintext.runtime import run_concurrently, create_local_dataframe, materialize
from twintext.settings import MODELS, EnsembleSettings
from twintext.sources.score_files import with_line_numbers
from twintext.sources.text_files import FILE_ORDER_COLUMNS, with_file_order

logger = logging.getLogger(__name__)

_FILE_NAMES = {model: f"{model}_result.csv" for model in MODELS}
_FILE_KEY = ["folder", "file_name"]
_NUMBER_PATTERN = r"\A[ \r]*([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)[ \r]*\z"
_BLEND_COLUMNS = {"simple": "simple", "weighted": "weighted", "rank": "rank_mean"}
_REPORT_SCHEMA = "model string, status string, n_lines bigint, n_unscored bigint"


def blend_score_files(
    results_dir: str,
    test_pairs: DataFrame,
    settings: EnsembleSettings = EnsembleSettings(),
) -> DataFrame:
    """Run ``blend_score_lines`` on the files in ``results_dir`` and write the outputs there."""
    reader = test_pairs.sparkSession.read.schema("line string")
    lines = with_file_order(reader.text(f"{results_dir}/*_result.csv", lineSep="\n"))
    keyed_lines = lines.withColumns(
        {"folder": F.lit(results_dir), "line_id": F.struct(*FILE_ORDER_COLUMNS)}
    )
    return blend_score_lines(keyed_lines, test_pairs, lambda folder: folder, settings)


def blend_score_lines(
    lines: DataFrame,
    test_pairs: DataFrame,
    resolve_results_dir: Callable[[str], str],
    settings: EnsembleSettings = EnsembleSettings(),
) -> DataFrame:
    """Return ``line_no``, ``n_members`` and the three blended scores per ``folder`` and test pair.

    ``lines`` contains ``folder, file_name, line_id, line`` for a small number of folders; repeated
    rows are deduplicated. For each folder, writes the ensemble and final score files, plus a
    ``member_report`` with each model's status (``used``, ``missing`` or ``set_aside``) and its
    number of lines without a valid score.
    """
    spark = lines.sparkSession
    pairs = with_line_numbers(test_pairs.select("pair_id"))
    n_pairs = pairs.count()
    folders = [row.folder for row in lines.select("folder").distinct().collect()]
    model_lines = lines.filter(F.col("file_name").isin(*_FILE_NAMES.values()))
    scores = model_lines.groupBy(*_FILE_KEY, "line_id").agg(
        F.max(_parse_score(F.col("line"))).alias("score")
    )
    scores = materialize(
        number_within_groups(scores, _FILE_KEY, ["line_id"], "line_no")
    )
    file_stats = materialize(
        scores.groupBy(*_FILE_KEY).agg(
            F.count("*").alias("n_lines"), F.count_if(F.isnull("score"))
        )
    )

    model_columns = (
        F.max(F.when(F.col("file_name") == file_name, F.col("score"))).alias(model)
        for model, file_name in _FILE_NAMES.items()
    )
    valid_file_scores = scores.join(
        F.broadcast(file_stats.filter(F.col("n_lines") == n_pairs)),
        _FILE_KEY,
        "left_semi",
    )
    pivoted_scores = valid_file_scores.groupBy("folder", "line_no").agg(*model_columns)
    folder_pairs = pairs.withColumn(
        "folder", F.explode(F.lit(folders).cast("array<string>"))
    )
    aligned = folder_pairs.join(pivoted_scores, ["folder", "line_no"], "left")
    blended = with_blends(aligned, settings.weights, by=["folder"])
    blended = materialize(
        blended.select(
            "folder", "pair_id", "line_no", n_members(), *_BLEND_COLUMNS.values()
        )
    )
    counts_by_file = {row[:2]: row[2:] for row in file_stats.collect()}

    def publish_folder(folder: str) -> None:
        results = Results(spark, resolve_results_dir(folder))
        report = []
        for model, file_name in _FILE_NAMES.items():
            n_lines, n_unscored = counts_by_file.get((folder, file_name), (0, 0))
            status = (
                "missing"
                if not n_lines
                else "used" if n_lines == n_pairs else "set_aside"
            )
            report.append((model, status, n_lines, n_unscored))
            if status != "used" or n_unscored:
                logger.warning(
                    "In %s, %s is %s: %d lines, %d without a score", folder, *report[-1]
                )
        results.write_table(
            "member_report", create_local_dataframe(spark, report, _REPORT_SCHEMA)
        )
        folder_scores = blended.filter(F.col("folder") == folder)
        results.publish_ensemble(
            folder_scores.withColumnRenamed(_BLEND_COLUMNS[settings.method], "score")
        )

    run_concurrently(spark, (partial(publish_folder, folder) for folder in folders))
    return blended


def _parse_score(line: Column) -> Column:
    score = F.regexp_extract(line, _NUMBER_PATTERN, 1).try_cast("double")
    return F.when(score <= 1, score)
