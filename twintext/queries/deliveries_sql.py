"""DuckDB SQL equivalents of the queries in ``queries.deliveries``."""

from twintext.queries.pairs_sql import MARKERS

_FIELD = r'(?:"(?:[^"]|"")*"|[^"\t][^\t]*|)'

PARSED_CTE = rf"""
received AS (
    SELECT *, count(*) AS copies FROM pair_lines WHERE split IN ('train', 'test') GROUP BY ALL),
fields AS (
    SELECT *, [
        CASE WHEN value IN ({MARKERS}) THEN '0' ELSE value END
        FOR value IN [
            CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line || chr(9), '({_FIELD})\t', 1)]
    ] AS field
    FROM received),
judged AS (
    SELECT *, CASE
        WHEN line = '' THEN 'empty'
        WHEN NOT regexp_full_match(line, '{_FIELD}(?:\t{_FIELD})*') THEN 'bad_quote'
        WHEN len(field) > if(split = 'train', 3, 2) THEN 'extra_fields'
        WHEN field[3] NOT IN ('0', '1') THEN 'bad_label'
        ELSE 'ok' END AS status
    FROM fields),
parsed AS (
    SELECT *,
        CASE WHEN status = 'ok' THEN field[1] END AS q1,
        CASE WHEN status = 'ok' THEN coalesce(field[2], '0') END AS q2,
        CASE WHEN status = 'ok' AND split = 'train' THEN coalesce(field[3], '0')::INT END AS label
    FROM judged)"""

LOAD_TRAIN_FILES = f"""
WITH {PARSED_CTE}
SELECT delivery_id, line_no, status, q1, q2, label
FROM parsed WHERE split = 'train' AND status <> 'empty'"""

LOAD_TEST_FILES = f"""
WITH {PARSED_CTE}
SELECT delivery_id, line_no,
       row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) AS row_no, status, q1, q2
FROM parsed WHERE split = 'test' AND status <> 'empty'"""

PAIR_FILE_VALIDATION = f"""
WITH {PARSED_CTE}
SELECT delivery_id, count(*) AS n_lines, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'bad_quote') AS n_bad_quote,
       count(*) FILTER (status = 'extra_fields') AS n_extra_fields,
       count(*) FILTER (status = 'bad_label') AS n_bad_label,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (label = 1) AS n_matches,
       bool_or(status = 'ok') AND bool_and(status IN ('ok', 'empty')) AS passed
FROM parsed GROUP BY delivery_id"""

PAIR_LINE_UPSERT = f"""
WITH {PARSED_CTE}
SELECT file_name, line_no, delivery_id, q1, q2, label,
       count(*) OVER (PARTITION BY file_name, line_no) AS n_versions
FROM parsed WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY file_name, line_no ORDER BY delivered_at DESC, delivery_id DESC) = 1"""

PAIR_FILE_REPLACE = f"""
WITH {PARSED_CTE},
aged AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS age
    FROM parsed)
SELECT file_name, line_no,
       CASE WHEN earlier.status IS NULL THEN 'added'
            WHEN later.status IS NULL THEN 'removed'
            WHEN earlier.q1 <> later.q1 OR earlier.q2 <> later.q2 THEN 'text_changed'
            WHEN earlier.label IS DISTINCT FROM later.label THEN 'relabelled'
            ELSE 'same' END AS change,
       later.q1, later.q2, later.label
FROM (FROM aged WHERE age = 1 AND status = 'ok') AS later
FULL JOIN (FROM aged WHERE age = 2 AND status = 'ok') AS earlier USING (file_name, line_no)"""
