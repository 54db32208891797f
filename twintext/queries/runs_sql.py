"""DuckDB SQL equivalents of the queries in ``queries.runs``."""

from twintext.queries.pairs_sql import LABELS_CTE


def auc_by_ranks(scores_table: str, group_by: str) -> str:
    """Build a subquery for class counts and AUC per group, using the Mann-Whitney U statistic."""
    return f"""(
    SELECT {group_by}, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM {scores_table})
    GROUP BY {group_by})"""


def flush_to_zero(probability: str) -> str:
    """Build a SQL expression that replaces probabilities below 1e-300 with 0."""
    return f"if({probability} < 1e-300, 0, {probability})"


MATCH = "1 / (1 + exp(least(-margin, 700)))"
NO_MATCH = "1 / (1 + exp(least(margin, 700)))"
LOSS = "greatest(margin * (1 - 2 * label), 0) + ln(1 + exp(-abs(margin)))"

OUTPUTS_CTE = f"""{LABELS_CTE},
outputs AS (
    SELECT DISTINCT run_id, fold, epoch, phase, batch_no, pair_id, emitted_at,
           CASE WHEN len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
                THEN logits[2]::DOUBLE - logits[1]::DOUBLE END AS margin
    FROM fold_logits),
held_out AS (
    SELECT *, margin AS score FROM outputs JOIN truth USING (pair_id)
    WHERE phase = 'valid' AND margin IS NOT NULL),
last_test AS (
    FROM outputs WHERE phase = 'test' AND margin IS NOT NULL
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, fold, pair_id))"""

_AUCS_CTE = f"""{OUTPUTS_CTE},
epochs AS {auc_by_ranks("held_out", "run_id, fold, epoch")},
folds AS (
    SELECT run_id, fold, first(epoch ORDER BY auc DESC, epoch) FILTER (auc > 0) AS best_epoch,
           max(auc) FILTER (auc > 0) AS best_auc, max(epoch) AS last_epoch,
           first(auc ORDER BY epoch DESC) AS last_auc
    FROM epochs GROUP BY ALL),
summaries AS (
    SELECT run_id, count(*)::INT AS n_folds, avg(best_auc) AS mean_auc,
           stddev_pop(best_auc) AS std_auc
    FROM folds WHERE best_auc IS NOT NULL GROUP BY ALL),
complete AS (FROM summaries JOIN training_runs USING (run_id) WHERE n_folds = 5)"""

SOFTMAX_SCORES = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, fold, epoch, pair_id, phase, {flush_to_zero(NO_MATCH)} AS p0, {flush_to_zero(MATCH)} AS p1
FROM outputs WHERE margin IS NOT NULL"""

EPOCH_AUC = f"WITH {_AUCS_CTE} SELECT * FROM epochs"

BEST_EPOCH = f"WITH {_AUCS_CTE} SELECT * FROM folds"

CV_SUMMARY = f"WITH {_AUCS_CTE} SELECT * FROM summaries"

EPOCH_LOSS = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, fold, epoch, count(*) AS n_rows, count(DISTINCT batch_no) AS n_batches,
       avg(loss) AS row_loss, sum(loss / batch_size) / n_batches AS batch_loss
FROM (
    SELECT *, {LOSS} AS loss,
           count(*) OVER (PARTITION BY run_id, fold, epoch, batch_no) AS batch_size
    FROM held_out)
GROUP BY run_id, fold, epoch"""

BEST_EPOCH_OOF_SCORES = f"""
WITH {_AUCS_CTE}
SELECT run_id, fold, pair_id, epoch, label, {flush_to_zero(MATCH)} AS score
FROM held_out JOIN folds USING (run_id, fold) WHERE epoch = best_epoch"""

FOLD_AVERAGED_TEST_SCORES = f"""
WITH {OUTPUTS_CTE}
SELECT run_id, pair_id, count(*)::INT AS n_folds,
       {flush_to_zero(f"avg({NO_MATCH})")} AS p0, {flush_to_zero(f"avg({MATCH})")} AS p1
FROM last_test SEMI JOIN test_pairs USING (pair_id) GROUP BY run_id, pair_id"""

MODEL_COMPARISON = f"""
WITH {_AUCS_CTE}
SELECT model, run_id, mean_auc, std_auc FROM complete
QUALIFY row_number() OVER (PARTITION BY model ORDER BY started_at DESC, run_id DESC) = 1"""

SETTINGS_LEADERBOARD = f"""
WITH {_AUCS_CTE}
SELECT model, params.epochs, params.batch_size, params.max_len,
       CASE WHEN regexp_full_match(params.learning_rate, '[0-9.eE+-]+')
            THEN try_cast(params.learning_rate AS DOUBLE) END AS learning_rate,
       count(*) AS n_runs, avg(mean_auc) AS avg_auc, max(mean_auc) AS top_auc
FROM complete GROUP BY ALL"""

_N, _X = r"\d{1,9}", r"(\d+\.\d+|nan)"

LOG_CTE = rf"""
entries AS (
    SELECT DISTINCT log_id, line_no, split_part(line, ' - ', 3) AS level,
           try_strptime(line[:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           CASE WHEN level = 'INFO' THEN line[44:] END AS message
    FROM run_log
    WHERE regexp_matches(
        line, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d,\d{{3}} - trainer - (INFO|WARNING|ERROR) - ')),
known AS (
    SELECT *, string_split(replace(message, ', ', ' '), ' ') AS word, CASE
        WHEN regexp_full_match(message, 'Start [^ ]+') THEN 'start'
        WHEN regexp_full_match(message, 'Stage [^ ]+') THEN 'stage'
        WHEN regexp_full_match(message, 'Saved [^ ]+') THEN 'saved'
        WHEN regexp_full_match(message, 'Train size: {_N}') THEN 'train_size'
        WHEN regexp_full_match(message, 'Test size: {_N}') THEN 'test_size'
        WHEN regexp_full_match(message, 'Fold {_N}') THEN 'fold'
        WHEN regexp_full_match(message, 'Fold {_N} AUC: {_X}') THEN 'fold_auc'
        WHEN regexp_full_match(message, 'Mean AUC: {_X} ± {_X}') THEN 'mean_auc'
        WHEN regexp_full_match(message, 'Epoch {_N}, Loss: {_X}, Val AUC: {_X}') THEN 'epoch'
        END AS kind
    FROM entries WHERE logged_at IS NOT NULL),
starts AS (
    SELECT log_id, line_no AS run_line, word[2] AS model, logged_at AS started_at
    FROM known WHERE kind = 'start'),
in_runs AS (
    SELECT known.*, run_line, model, started_at
    FROM known ASOF JOIN starts ON known.log_id = starts.log_id AND line_no >= run_line)"""

RUN_METRICS_TABLE = f"""
WITH {LOG_CTE},
in_folds AS (
    SELECT *, last_value(CASE WHEN kind = 'fold' THEN word[2] END IGNORE NULLS) OVER (
        PARTITION BY log_id, run_line ORDER BY line_no) AS open_fold
    FROM in_runs)
SELECT log_id, line_no, metric, run_line, model,
       CASE kind WHEN 'fold_auc' THEN word[2] WHEN 'epoch' THEN open_fold END::INT AS fold,
       CASE kind WHEN 'epoch' THEN word[2] END::INT AS epoch,
       nullif(word[place], 'nan')::DOUBLE AS value, logged_at
FROM in_folds JOIN (VALUES
    ('train_size', 'train_size', 3), ('test_size', 'test_size', 3), ('epoch', 'loss', 4),
    ('epoch', 'val_auc', 7), ('fold_auc', 'fold_auc', 4), ('mean_auc', 'mean_auc', 3),
    ('mean_auc', 'std_auc', 5)) AS metrics(kind, metric, place) USING (kind)"""

RUN_STAGE_DURATIONS = f"""
WITH {LOG_CTE},
spans AS (
    SELECT model, kind, if(kind = 'fold', 'fold', word[2]) AS stage,
           epoch_ms(lead(logged_at) OVER (PARTITION BY log_id, run_line ORDER BY line_no))
               - epoch_ms(logged_at) AS elapsed,
           CASE WHEN elapsed < 0 THEN 0 ELSE elapsed / 1000 END AS seconds
    FROM in_runs WHERE kind IN ('stage', 'fold', 'mean_auc'))
SELECT model, stage, count(*) AS n_started, count(seconds) AS n_finished,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM spans WHERE kind <> 'mean_auc' GROUP BY ALL"""
