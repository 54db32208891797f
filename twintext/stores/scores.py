"""Store for the latest score per model and pair, updated as models are rerun."""

from pyspark.sql import DataFrame, SparkSession

from twintext.operators.ensemble import is_valid_score
from twintext.runtime import run_concurrently
from twintext.sources.stored_tables import AppendOnlyTable
from twintext.stores.revisions import LatestRevisionTable

_SAVED_SCORE_SCHEMA = (
    "model string, pair_id bigint, score double, saved_at timestamp_ntz"
)


class ScoreStore:
    """Stores the latest valid score (highest on ties) and ``n_saves`` per model and pair."""

    def __init__(self, spark: SparkSession, path: str):
        self._scores = LatestRevisionTable(
            spark,
            f"{path}/scores",
            _SAVED_SCORE_SCHEMA,
            key=["model", "pair_id"],
            recency=["saved_at", "score"],
            count_distinct="saved_at",
            count_as="n_saves",
        )
        dedup_key = ["model", "pair_id", "score", "saved_at"]
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", _SAVED_SCORE_SCHEMA, dedup_key
        )

    def merge(self, scores: DataFrame) -> None:
        """Upsert scores between 0 and 1 and write all others to ``quarantine``."""
        valid = scores.filter(is_valid_score())
        invalid = scores.filter(~is_valid_score()).distinct()
        run_concurrently(
            scores.sparkSession,
            [
                lambda: self._scores.merge(valid),
                lambda: self.quarantine.append_missing(invalid),
            ],
        )

    def read(self) -> DataFrame:
        """Return the current scores as ``model, pair_id, score, saved_at, n_saves``."""
        return self._scores.read()
