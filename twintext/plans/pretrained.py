"""Import a pretrained BERT model from a local folder into the tables used for fine-tuning.

The folder uses the standard layout: ``vocab.txt``, ``config.json`` and ``model.safetensors``. It is
only accessible from the submitting machine, so the driver stages the raw tensor bytes in shared
storage for the executors to decode.
"""

import json
import math
import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintext.functions.arrays import from_matrix
from twintext.neural.transformer import TransformerNetwork
from twintext.plans.results import Results
from twintext.runtime import create_local_dataframe, scratch_folder
from twintext.sources.tables import SCHEMAS, read_table

# Maps internal tensor names to standard BERT checkpoint names.
CHECKPOINT_NAMES = {
    "piece": "embeddings.word_embeddings",
    "position": "embeddings.position_embeddings",
    "token_type": "embeddings.token_type_embeddings",
    "input_norm": "embeddings.LayerNorm",
    "query": "attention.self.query",
    "key": "attention.self.key",
    "value": "attention.self.value",
    "attn_out": "attention.output.dense",
    "attn_norm": "attention.output.LayerNorm",
    "ffn_in": "intermediate.dense",
    "ffn_out": "output.dense",
    "ffn_norm": "output.LayerNorm",
    "pooler": "pooler.dense",
}
_FLOAT_TYPES = {"F16": "<f2", "F32": "<f4", "F64": "<f8"}
_VALUES_PER_RANGE = 8_000_000


def to_checkpoint_name(tensor_name: str) -> str:
    """Convert a name like ``layer1.query.bias`` to its checkpoint name, with no ``bert`` prefix."""
    layer, module, param = re.fullmatch(
        r"(?:layer(\d+)\.)?(\w+)(?:\.(\w+))?", tensor_name
    ).groups()
    prefix = f"encoder.layer.{int(layer) - 1}." if layer else ""
    return f"{prefix}{CHECKPOINT_NAMES[module]}.{param or 'weight'}"


@dataclass(frozen=True)
class ImportedEncoder:
    """The ``subword_vocab`` and ``encoder_weights`` tables, plus the attention head width."""

    vocabulary: DataFrame
    tensors: DataFrame
    head_width: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an encoder saved by ``import_encoder``."""
        tables = (
            read_table(spark, folder, name)
            for name in ("subword_vocab", "encoder_weights")
        )
        return cls(
            *tables,
            spark.read.parquet(f"{folder}/attention.parquet").first().head_width,
        )

    def rows(self) -> DataFrame:
        """Return all tensor rows, with each subword embedding joined to its ``piece``."""
        pieces = self.vocabulary.select(
            F.lit("piece").alias("tensor"), F.col("piece_no").alias("row_no"), "piece"
        )
        joined = self.tensors.join(pieces, ["tensor", "row_no"], "left")
        return joined.select("tensor", "row_no", "piece", "weights")


def import_encoder(model_dir: str, results: Results) -> ImportedEncoder:
    """Save the encoder in ``model_dir`` as the ``encoder`` output, excluding any task heads.

    Each pair is a single segment, so the first token type embedding is added to every position
    embedding. Raises ``ValueError`` if a tensor is missing or its shape does not match the config
    or vocabulary.
    """
    spark, model_path = results.spark, Path(model_dir)
    config = json.loads((model_path / "config.json").read_text(encoding="utf-8"))
    pieces = _read_subword_vocab(model_path / "vocab.txt")
    network = _build_network(config, len(pieces))
    shapes = {
        "piece": (len(pieces), network.width),
        "token_type": (config.get("type_vocab_size", 2), network.width),
        **network.encoder_shapes(),
    }
    checkpoint_tensors = _read_header(model_path / "model.safetensors")
    tensors = {
        name: checkpoint_tensors.get(to_checkpoint_name(name)) for name in shapes
    }
    for name, tensor in tensors.items():
        if tensor is None or tensor.shape != shapes[name]:
            reason = "is missing" if tensor is None else f"has {tensor.shape}"
            raise ValueError(
                f"{to_checkpoint_name(name)} needs the shape {shapes[name]}, but {reason}"
            )
    weights_df = _read_rows(spark, model_path / "model.safetensors", tensors)

    output = results.output("encoder")
    with output.publish() as folder:
        weights_df.write.parquet(f"{folder}/encoder_weights.parquet")
        vocab_rows = ((piece, piece_no) for piece_no, piece in enumerate(pieces))
        vocabulary = create_local_dataframe(spark, vocab_rows, SCHEMAS["subword_vocab"])
        vocabulary.write.parquet(f"{folder}/subword_vocab.parquet")
        attention = create_local_dataframe(
            spark, [(network.head_width,)], "head_width int"
        )
        attention.write.parquet(f"{folder}/attention.parquet")
    return ImportedEncoder.load(spark, output.current())


def _read_subword_vocab(path: Path) -> list[str]:
    """Read one subword per line, accepting LF or CRLF line endings.

    Other characters that Python treats as line breaks can be valid subwords.
    """
    lines = path.read_bytes().decode("utf-8").removesuffix("\n").split("\n")
    has_crlf = lines[0].endswith("\r")
    return [line.removesuffix("\r") for line in lines] if has_crlf else lines


def _build_network(config: dict, vocab_size: int) -> TransformerNetwork:
    head_width, remainder = divmod(config["hidden_size"], config["num_attention_heads"])
    if config["vocab_size"] != vocab_size:
        raise ValueError(
            f"vocab.txt has {vocab_size} pieces, not {config['vocab_size']}"
        )
    if remainder or config.get("hidden_act", "gelu") != "gelu":
        raise ValueError(
            "the heads must divide hidden_size, and hidden_act must be gelu"
        )
    return TransformerNetwork(
        n_embeddings=vocab_size,
        width=config["hidden_size"],
        n_positions=config["max_position_embeddings"],
        n_layers=config["num_hidden_layers"],
        head_width=head_width,
        inner_width=config["intermediate_size"],
        dropout=0.0,
    )


@dataclass(frozen=True)
class _TensorMetadata:
    """A tensor's dtype, shape and starting byte offset in the file."""

    dtype: np.dtype
    shape: tuple[int, ...]
    start: int

    def byte_range(self, first_row: int, n_rows: int) -> tuple[int, int]:
        row_bytes = self.shape[-1] * self.dtype.itemsize
        return self.start + first_row * row_bytes, n_rows * row_bytes

    def decode(self, content: bytes) -> np.ndarray:
        return (
            np.frombuffer(content, self.dtype)
            .reshape(-1, self.shape[-1])
            .astype(np.float32)
        )


def _read_header(path: Path) -> dict[str, _TensorMetadata]:
    """Read the metadata of the floating-point tensors from a safetensors header."""
    with path.open("rb") as file:
        header = json.loads(file.read(int.from_bytes(file.read(8), "little")))
        data_start = file.tell()
    tensors = {}
    for name, entry in header.items():
        if entry.get("dtype") in _FLOAT_TYPES:
            dtype = np.dtype(_FLOAT_TYPES[entry["dtype"]])
            shape = tuple(entry["shape"])
            start, end = (data_start + offset for offset in entry["data_offsets"])
            if (
                end > path.stat().st_size
                or end - start != math.prod(shape) * dtype.itemsize
            ):
                raise ValueError(f"the bytes of {name} do not fill the shape {shape}")
            # Legacy checkpoints name the LayerNorm weights and biases gamma and beta.
            normalized_name = name.replace(".gamma", ".weight").replace(
                ".beta", ".bias"
            )
            tensors[normalized_name.removeprefix("bert.")] = _TensorMetadata(
                dtype, shape, start
            )
    return tensors


def _read_rows(
    spark: SparkSession, path: Path, tensors: dict[str, _TensorMetadata]
) -> DataFrame:
    """Decode the tensors into ``encoder_weights`` rows.

    The first token type embedding is prepended to each staged chunk of position embeddings, so it
    can be added to them during decoding.
    """
    token_type_range = tensors["token_type"].byte_range(0, 1)
    ranges_by_file = {}
    for name in tensors.keys() - {"token_type"}:
        shape = tensors[name].shape
        n_rows = math.prod(shape[:-1])
        chunk_size = max(1, _VALUES_PER_RANGE // shape[-1])
        for first_row in range(0, n_rows, chunk_size):
            chunk_range = tensors[name].byte_range(
                first_row, min(chunk_size, n_rows - first_row)
            )
            ranges_by_file[f"{name}-{first_row}"] = (
                [token_type_range, chunk_range] if name == "position" else [chunk_range]
            )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            (name, first_row), content = chunk["file_name"].split("-"), chunk["content"]
            if name == "position":
                token_type_embedding = tensors["token_type"].decode(
                    content[: token_type_range[1]]
                )
                matrix = (
                    tensors[name].decode(content[token_type_range[1] :])
                    + token_type_embedding
                )
            else:
                matrix = tensors[name].decode(content)
            row_numbers = int(first_row) + np.arange(len(matrix), dtype=np.int32)
            columns = [pa.repeat(name, len(matrix)), row_numbers, from_matrix(matrix)]
            yield pa.record_batch(columns, names=["tensor", "row_no", "weights"])

    staged_files = spark.read.format("binaryFile").load(
        _stage_byte_ranges(spark, path, ranges_by_file)
    )
    chunks = staged_files.select("_metadata.file_name", "content")
    return chunks.mapInArrow(decode_batches, SCHEMAS["encoder_weights"])


def _stage_byte_ranges(
    spark: SparkSession, path: Path, ranges_by_file: dict[str, list[tuple[int, int]]]
) -> str:
    """Copy each list of (offset, length) byte ranges to its own file and return the shared folder.

    Using separate files lets Spark's built-in reader load them from any shared storage.
    """
    jvm = spark._jvm
    folder = scratch_folder(spark, "tensors")
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    copy_bytes = jvm.org.apache.commons.io.IOUtils.copyLarge
    for file_name, byte_ranges in ranges_by_file.items():
        with closing(fs.create(root.suffix(f"/{file_name}"), False)) as target:
            for offset, length in byte_ranges:
                with closing(
                    jvm.java.io.FileInputStream(str(path.resolve()))
                ) as source:
                    source.skipNBytes(offset)
                    copy_bytes(source, target, 0, length)
    return folder
