"""Command-line interface for training models on pair tables or files and for running queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from twintext.plans.file_blending import blend_score_files
from twintext.plans.file_scoring import read_pair_files, score_pair_files
from twintext.plans.pretrained import ImportedEncoder, import_encoder
from twintext.plans.results import Results
from twintext.plans.runner import ALL_MODELS, TrainingRun
from twintext.queries import (
    deliveries,
    ensembles,
    pairs,
    runs,
    streams,
    terms,
    tokens,
    training,
    vectors,
)
from twintext.session import build_session
from twintext.settings import MODELS, Settings, load_settings, apply_overrides
from twintext.sources.tables import read_table

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        deliveries,
        ensembles,
        pairs,
        runs,
        streams,
        terms,
        tokens,
        training,
        vectors,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    # ``operators.run_logs`` parses this log format.
    logging.basicConfig(format="%(asctime)s - trainer - %(levelname)s - %(message)s")
    logging.getLogger("twintext").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twintext", description="Match question pairs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--results", required=True, help="folder for score files, models and metrics"
    )
    job_parser.add_argument(
        "--settings", help="YAML or JSON file that overrides the default settings"
    )

    train_parser = subparsers.add_parser(
        "train", parents=[job_parser], help="train models and blend their scores"
    )
    train_parser.add_argument("--data", help="folder of Parquet tables")
    train_parser.add_argument(
        "--pair-files",
        nargs=2,
        metavar=("TRAIN", "TEST"),
        help="tab-separated files to use in place of the tables train_pairs and test_pairs",
    )
    train_parser.add_argument(
        "--multiline", action="store_true", help="their quoted fields span lines"
    )
    train_parser.add_argument(
        "--encoder", help="folder that import-encoder wrote, to fine-tune from"
    )
    mode_group = train_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--model", choices=[*MODELS, ALL_MODELS], default=ALL_MODELS
    )
    mode_group.add_argument(
        "--ensemble-only", action="store_true", help="blend the last score files"
    )
    train_parser.add_argument(
        "--skip", choices=MODELS, nargs="+", default=[], help="reuse their last scores"
    )
    train_parser.set_defaults(command=_train)

    score_parser = subparsers.add_parser(
        "score-files", parents=[job_parser], help="score a folder of pair files"
    )
    score_parser.add_argument(
        "--input", required=True, help="folder with files named train* and test*"
    )
    score_parser.set_defaults(command=_score_files)

    blend_parser = subparsers.add_parser(
        "blend-files",
        parents=[job_parser],
        help="blend the MODEL_result.csv files of the results folder",
    )
    blend_parser.add_argument(
        "--data", required=True, help="folder with the table test_pairs"
    )
    blend_parser.set_defaults(command=_blend_files)

    encoder_parser = subparsers.add_parser(
        "import-encoder", help="store a pretrained BERT model as tables"
    )
    encoder_parser.add_argument(
        "--model-folder", required=True, help="local folder of the model's files"
    )
    encoder_parser.add_argument(
        "--results", required=True, help="the tables go to its encoder/current"
    )
    encoder_parser.set_defaults(command=_import_encoder)

    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    query_parser.add_argument(
        "--results", help="folder for the files and tables that the query keeps"
    )
    query_parser.add_argument(
        "--save", help="new Parquet folder for the rows; without it some are shown"
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    return load_settings(options.settings) if options.settings else Settings()


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _train(options: argparse.Namespace) -> None:
    settings = _settings(options)
    spark = _get_or_create_session()
    store, table_overrides = Results(spark, options.results), {}
    if options.pair_files:
        pair_dfs = read_pair_files(
            *options.pair_files, store, settings.text, options.multiline
        )
        table_overrides = dict(
            zip(("train_pairs", "test_pairs"), pair_dfs, strict=True)
        )
    if options.encoder:
        encoder = ImportedEncoder.load(spark, options.encoder)
        table_overrides |= {
            "subword_vocab": encoder.vocabulary,
            "encoder_weights": encoder.tensors,
        }
        settings = apply_overrides(
            settings, {"bert": {"head_width": encoder.head_width}}
        )

    def load_table(name: str) -> DataFrame:
        if name in table_overrides:
            return table_overrides[name]
        if options.data is None:
            raise SystemExit(
                f"twintext: the table {name} is needed, so --data must be given"
            )
        return read_table(spark, options.data, name)

    skipped_models = MODELS if options.ensemble_only else options.skip
    TrainingRun(load_table, store, settings).run(options.model, skipped_models)


def _score_files(options: argparse.Namespace) -> None:
    settings = _settings(options)
    score_pair_files(_get_or_create_session(), options.input, options.results, settings)


def _blend_files(options: argparse.Namespace) -> None:
    pairs_df = read_table(_get_or_create_session(), options.data, "test_pairs")
    blend_score_files(options.results, pairs_df, _settings(options).ensemble)


def _import_encoder(options: argparse.Namespace) -> None:
    import_encoder(
        options.model_folder, Results(_get_or_create_session(), options.results)
    )


def _query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    has_output_dir = "output_dir" in inspect.signature(query).parameters
    df = query(
        _get_or_create_session(),
        options.data,
        *([options.results] if has_output_dir else []),
    )
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(truncate=60)


def _list(options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
