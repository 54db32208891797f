"""Job settings, their defaults, and config file loading."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import TypeVar

MODELS = ("tfidf_lr", "lstm", "bert")
ENSEMBLE_METHODS = ("simple", "weighted", "rank")
# Default model weights for the weighted ensemble.
MODEL_WEIGHTS = {"tfidf_lr": 0.2, "lstm": 0.3, "bert": 0.5}

T = TypeVar("T")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class TextSettings:
    """Settings for concatenating a question pair into one text."""

    separator: str = " "
    fill: str = "0"


@dataclass(frozen=True)
class FoldSettings:
    """Stratified cross-validation settings. ``seed`` also seeds all other randomness in a job."""

    n_folds: int = 5
    seed: int = 2020
    shuffle: bool = True

    def __post_init__(self):
        _require(self.n_folds >= 2, "n_folds must be at least 2")


@dataclass(frozen=True)
class TfidfSettings:
    """Word n-gram range, number of SVD components and inverse L2 regularisation strength ``c``.

    A job fails if the SVD or the regression does not converge within its maximum number of passes.
    """

    ngram_range: tuple[int, int] = (1, 5)
    n_components: int = 100
    c: float = 1.0
    max_svd_passes: int = 20
    max_regression_passes: int = 500

    def __post_init__(self):
        min_n, max_n = self.ngram_range
        _require(1 <= min_n <= max_n, "ngram_range must rise from at least 1")
        _require(
            self.n_components >= 1 and self.c > 0, "n_components and c must be positive"
        )


@dataclass(frozen=True)
class Word2VecSettings:
    """Settings for skip-gram or CBOW Word2Vec with negative sampling.

    Sentences are split into shards of up to roughly ``shard_tokens`` tokens. The shards' vectors
    are averaged every ``sync_epochs`` epochs and at the end of training. Cluster size only affects
    how many shards run in parallel.
    """

    vector_size: int = 100
    window: int = 5
    min_count: int = 1
    skip_gram: bool = True
    epochs: int = 5
    negatives: int = 5
    subsample: float = 1e-3
    learning_rate: float = 0.025
    shard_tokens: int = 300_000
    sync_epochs: int = 3

    def __post_init__(self):
        _require(
            min(self.epochs, self.shard_tokens, self.sync_epochs) >= 1,
            "epochs, shard_tokens and sync_epochs must be positive",
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for data-parallel training with Adam.

    Each epoch processes the examples in ``portions`` equal, sequential chunks. A chunk is split
    into shards of up to roughly ``shard_batches`` batches. Each shard trains a model replica, and
    the replicas' parameters are averaged. Cluster size only affects how many shards run in
    parallel, not the results. Increasing ``portions`` gives a large training set more sequential
    optimizer steps, at the cost of more Spark jobs.

    Test pairs are scored with the last epoch's weights or, with ``keep_best``, the best epoch's.
    """

    batch_size: int = 32
    epochs: int = 5
    learning_rate: float = 1e-3
    weight_decay: float = 0.0
    shard_batches: int = 600
    portions: int = 1
    keep_best: bool = False

    def __post_init__(self):
        _require(
            min(self.batch_size, self.epochs, self.shard_batches, self.portions) >= 1,
            "batch_size, epochs, shard_batches and portions must be positive",
        )


@dataclass(frozen=True)
class LstmSettings:
    """LSTM classifier hyperparameters."""

    embedding_dim: int = 100
    hidden_dim: int = 128
    num_layers: int = 2
    bidirectional: bool = True
    dropout: float = 0.3
    max_len: int = 50
    pad_front: bool = False
    training: TrainingSettings = TrainingSettings()


@dataclass(frozen=True)
class BertSettings:
    """Transformer fine-tuning settings. ``num_layers`` keeps the first N layers; 0 keeps all."""

    max_len: int = 128
    num_layers: int = 0
    head_width: int = 16
    dropout: float = 0.3
    training: TrainingSettings = TrainingSettings(
        batch_size=16, epochs=2, learning_rate=2e-5, weight_decay=0.01
    )


@dataclass(frozen=True)
class EnsembleSettings:
    """Ensemble method and model weights for the final score."""

    method: str = "simple"
    weights: Mapping[str, float] = field(default_factory=MODEL_WEIGHTS.copy)

    def __post_init__(self):
        _require(
            self.method in ENSEMBLE_METHODS, f"method must be one of {ENSEMBLE_METHODS}"
        )
        _require(
            set(self.weights) == set(MODELS), f"weights must name exactly {MODELS}"
        )
        _require(min(self.weights.values()) >= 0, "weights must not be negative")


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run. Field names match the config file's sections."""

    text: TextSettings = TextSettings()
    folds: FoldSettings = FoldSettings()
    tfidf_lr: TfidfSettings = TfidfSettings()
    word2vec: Word2VecSettings = Word2VecSettings()
    lstm: LstmSettings = LstmSettings()
    bert: BertSettings = BertSettings()
    ensemble: EnsembleSettings = field(default_factory=EnsembleSettings)


def apply_overrides(settings: T, overrides: Mapping) -> T:
    """Return a copy of ``settings`` with nested ``overrides`` applied, rejecting unknown keys."""
    unknown = set(overrides) - {item.name for item in fields(settings)}
    _require(
        not unknown,
        f"unknown settings for {type(settings).__name__}: {sorted(unknown)}",
    )
    values = {
        key: _coerce_type(getattr(settings, key), value)
        for key, value in overrides.items()
    }
    return replace(settings, **values)


def _coerce_type(current, value):
    """Cast ``value`` to the type of ``current``, since YAML parses ``2e-5`` as a string."""
    if is_dataclass(current):
        return apply_overrides(current, value)
    if isinstance(current, Mapping):
        return {**current, **{name: float(weight) for name, weight in value.items()}}
    if isinstance(current, bool):
        _require(isinstance(value, bool), f"expected true or false, not {value!r}")
    return type(current)(value)


def load_settings(path: str) -> Settings:
    """Load overrides from a JSON or YAML file onto the defaults. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return apply_overrides(Settings(), json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; install it or use a .json file"
        ) from error
    return apply_overrides(Settings(), yaml.safe_load(text) or {})
