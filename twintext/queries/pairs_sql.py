"""DuckDB SQL equivalents of the queries in ``queries.pairs``."""

from twintext.functions.text import MISSING_MARKERS

MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

LABELS_CTE = "truth AS (SELECT pair_id, coalesce(label = 1, false)::INT AS label FROM train_pairs)"

CORPUS_CTE = f"""
corpus AS (
    SELECT split, pair_id, label, early, a AS q1, b AS q2, a || ' ' || b AS text
    FROM (
        SELECT *, CASE WHEN q1 NOT IN ({MARKERS}) THEN q1 ELSE '0' END AS a,
                  CASE WHEN q2 NOT IN ({MARKERS}) THEN q2 ELSE '0' END AS b
        FROM (
            SELECT 'train' AS split, pair_id, q1, q2, coalesce(label = 1, false)::INT AS label,
                   round_no = 1 AS early
            FROM train_pairs
            UNION ALL
            SELECT 'test', pair_id, q1, q2, NULL, test_set = 'a' FROM test_pairs)))"""

MISSING_VALUE_COUNTS = f"""
SELECT split, column_name, coalesce(value, '(null)') AS marker, count(*) AS n_values
FROM (
    SELECT 'train' AS split, 'q1' AS column_name, q1 AS value FROM train_pairs
    UNION ALL SELECT 'train', 'q2', q2 FROM train_pairs
    UNION ALL SELECT 'train', 'label', label::VARCHAR FROM train_pairs
    UNION ALL SELECT 'test', 'q1', q1 FROM test_pairs
    UNION ALL SELECT 'test', 'q2', q2 FROM test_pairs)
WHERE value IS NULL OR value IN ({MARKERS})
GROUP BY ALL"""

SPLIT_SIZES = f"""
WITH {LABELS_CTE}
SELECT 'train' AS split, count(*) AS n_pairs, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative
FROM truth
UNION ALL
SELECT 'test', count(*), NULL, NULL FROM test_pairs"""

PAIR_CORPUS = f"""
WITH {CORPUS_CTE}
SELECT split, pair_id, row_number() OVER (ORDER BY split DESC, pair_id) - 1 AS row_no, text, label
FROM corpus"""

PAIR_TSV_ROUND_TRIP = f"""
WITH {CORPUS_CTE}
SELECT row_number() OVER (ORDER BY pair_id) AS row_no, corpus.q1, corpus.q2,
       coalesce(train_pairs.label, 0) AS label
FROM corpus JOIN train_pairs USING (pair_id)
WHERE split = 'train'"""
