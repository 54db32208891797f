import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ITEMS,
    EDGE_CASE_VECTORS,
    Corpus,
)

EDGE_CASE_ROWS = {
    "documents": EDGE_CASE_DOCUMENTS,
    "benchmark": EDGE_CASE_ITEMS,
    "embeddings": EDGE_CASE_VECTORS,
}


@pytest.fixture(scope="session")
def corpus(request, tmp_path_factory):
    """Return the input tables with edge-case rows and conflicting column names added."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--tables"
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = [dict(zip(table.column_names, row, strict=False)) for row in rows]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases, table.schema)]
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return Corpus(str(data_dir))
