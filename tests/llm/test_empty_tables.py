"""Check that the pipeline and every report return no rows for empty input tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import runs
from tests.llm.corpora import Corpus
from twintext.llm import queries


@pytest.fixture(scope="module")
def tables(corpus, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "benchmark", "embeddings"):
        schema = pq.read_schema(f"{corpus.folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return Corpus(str(data_dir))


@pytest.mark.parametrize(
    (),
    [
        pytest.param(marks=runs(query), id=query.__name__)
        for query in (
            corpus_pipeline.run,
            queries.benchmark_overlap,
            queries.predicted_languages,
            queries.simhash_groups,
            queries.repeated_spans,
            queries.source_mix,
            queries.nearest_embeddings,
            queries.secret_spans,
            queries.deduplicated_lines,
            queries.language_model_scores,
        )
    ],
)
def test_empty_input_returns_no_rows(answer):
    assert len(answer) == 0
