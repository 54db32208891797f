"""DuckDB batch queries over full tables that reproduce the final results of ``queries.streams``."""

from twintext.queries.deliveries_sql import PARSED_CTE
from twintext.queries.ensembles_sql import MEMBERS_CTE
from twintext.queries.runs_sql import LOG_CTE, LOSS, MATCH, OUTPUTS_CTE, flush_to_zero
from twintext.queries.terms_sql import vocabulary_cte

STREAM_PAIR_INGEST = f"""
WITH {PARSED_CTE}
SELECT delivered_at::DATE AS day, split, status, count(*) AS n_lines
FROM parsed WHERE status <> 'empty' GROUP BY ALL"""

STREAM_TERM_DOC_FREQ = f"""
WITH {vocabulary_cte("split = 'train'")}
SELECT term, df, idf FROM vocabulary"""

STREAM_ENSEMBLE = f"""
WITH {MEMBERS_CTE}
SELECT pair_id, sum(weight * score) AS score, max(saved_at) AS updated_at
FROM members GROUP BY pair_id HAVING count(*) = 3"""

STREAM_FOLD_AVERAGE = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, pair_id, {flush_to_zero(f"avg({MATCH})")} AS score, max(emitted_at) AS completed_at
FROM last_test GROUP BY run_id, pair_id HAVING count(*) = 5"""

STREAM_HOURLY_LOSS = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, date_trunc('hour', emitted_at) AS hour_start, count(*) AS n_rows,
       count(*) - count(margin) AS n_broken, avg({LOSS}) AS mean_loss
FROM outputs JOIN truth USING (pair_id) WHERE phase = 'valid' GROUP BY ALL"""

STREAM_RUN_STATUS = f"""
WITH {LOG_CTE}
SELECT log_id, run_line, model, started_at, arg_max(logged_at, line_no) AS last_at,
       count(DISTINCT CASE WHEN kind = 'fold_auc' THEN word[2]::INT END)::INT AS folds_done,
       CASE WHEN bool_or(kind = 'saved') THEN 'saved' WHEN bool_or(level = 'ERROR') THEN 'failed'
            ELSE 'unfinished' END AS status
FROM in_runs GROUP BY log_id, run_line, model, started_at"""
