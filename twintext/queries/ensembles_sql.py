"""DuckDB SQL equivalents of the queries in ``queries.ensembles``."""

from twintext.queries.pairs_sql import LABELS_CTE
from twintext.queries.runs_sql import auc_by_ranks

MEMBERS_CTE = f"""{LABELS_CTE},
latest AS (
    SELECT model, pair_id, score, saved_at,
           count(DISTINCT saved_at) OVER (PARTITION BY model, pair_id) AS n_saves
    FROM member_scores WHERE score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model, pair_id ORDER BY saved_at DESC, score DESC) = 1),
members AS (
    SELECT * FROM latest
    JOIN (VALUES ('tfidf_lr', 0.2::DOUBLE), ('lstm', 0.3), ('bert', 0.5)) AS weights(model, weight)
    USING (model)),
wide AS (
    SELECT pair_id, max(score) FILTER (model = 'tfidf_lr') AS tfidf_lr,
           max(score) FILTER (model = 'lstm') AS lstm, max(score) FILTER (model = 'bert') AS bert,
           count(*) AS n_members
    FROM members GROUP BY pair_id),
tested AS (FROM members SEMI JOIN test_pairs USING (pair_id)),
held_out AS (FROM members JOIN truth USING (pair_id))"""


def _mid_rank(partition_by: str) -> str:
    return f"""(rank() OVER (PARTITION BY {partition_by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2)"""


MEMBER_SCORE_UPSERT = f"WITH {MEMBERS_CTE} SELECT * FROM latest"

SCORE_FILE_EXPORT = f"""
WITH {MEMBERS_CTE},
numbered AS (SELECT pair_id, row_number() OVER (ORDER BY pair_id) AS line_no FROM test_pairs)
SELECT model, line_no, pair_id, score
FROM (SELECT *, unnest(['tfidf_lr', 'lstm', 'bert']) AS model FROM numbered)
LEFT JOIN members USING (model, pair_id)"""

ENSEMBLE_FROM_SCORE_FILES = rf"""
WITH numbered AS (SELECT pair_id, row_number() OVER (ORDER BY pair_id) AS line_no FROM test_pairs),
lines AS (
    SELECT folder, file_name, weight, trim(line, ' ' || chr(13)) AS number,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_no
    FROM (SELECT DISTINCT * FROM score_lines)
    JOIN (VALUES ('tfidf_lr_result.csv', 0.2::DOUBLE), ('lstm_result.csv', 0.3),
                 ('bert_result.csv', 0.5)) AS weights(file_name, weight) USING (file_name)
    QUALIFY count(*) OVER (PARTITION BY folder, file_name) = (SELECT count(*) FROM numbered)),
scores AS (
    SELECT *, try_cast(number AS DOUBLE) AS score FROM lines
    WHERE regexp_full_match(number, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') AND score <= 1),
ranked AS (
    SELECT *, {_mid_rank("folder, file_name")} / count(*) OVER (PARTITION BY folder, file_name) AS r
    FROM scores)
SELECT folder, pair_id, line_no, count(score)::INT AS n_members, avg(score) AS simple,
       sum(weight * score) / sum(weight) AS weighted, avg(r) AS rank_mean
FROM (SELECT DISTINCT folder FROM score_lines) CROSS JOIN numbered
LEFT JOIN ranked USING (folder, line_no) GROUP BY folder, pair_id, line_no"""

ALIGN_MEMBER_SCORES = f"""
WITH {MEMBERS_CTE}
SELECT pair_id, tfidf_lr, lstm, bert,
       CASE WHEN n_members = 3 THEN 'complete' WHEN n_members > 0 THEN 'partial'
            ELSE 'unscored' END AS status
FROM test_pairs LEFT JOIN wide USING (pair_id)
UNION ALL
SELECT pair_id, tfidf_lr, lstm, bert, 'unknown_pair'
FROM wide ANTI JOIN test_pairs USING (pair_id) ANTI JOIN train_pairs USING (pair_id)"""

MEMBER_AGREEMENT = f"""
WITH {MEMBERS_CTE},
shared AS (
    SELECT one.model AS model_a, two.model AS model_b, one.score AS a, two.score AS b
    FROM tested AS one JOIN tested AS two USING (pair_id))
SELECT model_a, model_b, count(a) AS n_pairs,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation,
       count(*) FILTER ((a >= 0.5) <> (b >= 0.5)) AS n_disagree
FROM (VALUES ('bert', 'lstm'), ('bert', 'tfidf_lr'), ('lstm', 'tfidf_lr')) AS v(model_a, model_b)
LEFT JOIN shared USING (model_a, model_b) GROUP BY model_a, model_b"""

ENSEMBLE_ONLY_JOB = f"""
WITH {MEMBERS_CTE}
SELECT pair_id, row_number() OVER (ORDER BY pair_id) AS line_no, count(score)::INT AS n_members,
       avg(score) AS score
FROM test_pairs LEFT JOIN members USING (pair_id) GROUP BY pair_id"""

ENSEMBLE_WEIGHTED = f"""
WITH {MEMBERS_CTE}
SELECT pair_id, count(score)::INT AS n_members, sum(weight * score) / sum(weight) AS score
FROM test_pairs LEFT JOIN members USING (pair_id) GROUP BY pair_id"""

ENSEMBLE_RANK = f"""
WITH {MEMBERS_CTE},
ranked AS (
    SELECT pair_id, {_mid_rank("model")} / count(*) OVER (PARTITION BY model) AS share FROM tested)
SELECT pair_id, count(share)::INT AS n_members, avg(share) AS score
FROM test_pairs LEFT JOIN ranked USING (pair_id) GROUP BY pair_id"""

ENSEMBLE_METHOD_AUC = f"""
WITH {MEMBERS_CTE},
ranked AS (
    SELECT *, {_mid_rank("model")} AS place
    FROM held_out SEMI JOIN (FROM wide WHERE n_members = 3) USING (pair_id)),
blends AS (
    SELECT method, label, round(score, 12) AS score FROM (
        SELECT model AS method, label, score FROM ranked
        UNION ALL SELECT 'simple', label, avg(score) FROM ranked GROUP BY pair_id, label
        UNION ALL SELECT 'weighted', label, sum(weight * score) FROM ranked GROUP BY pair_id, label
        UNION ALL SELECT 'rank', label, avg(place) FROM ranked GROUP BY pair_id, label))
SELECT method, coalesce(n_positive + n_negative, 0) AS n_pairs, auc
FROM (SELECT unnest(['tfidf_lr', 'lstm', 'bert', 'simple', 'weighted', 'rank']) AS method)
LEFT JOIN {auc_by_ranks("blends", "method")} USING (method)"""

ENSEMBLE_WEIGHT_SEARCH = f"""
WITH {MEMBERS_CTE},
candidates AS (
    SELECT *, (10 - code // 11 - code % 11)::INT AS tfidf_lr_tenths,
           (code % 11)::INT AS lstm_tenths, (code // 11)::INT AS bert_tenths
    FROM range(121) AS codes(code) WHERE tfidf_lr_tenths >= 0),
blends AS (
    SELECT code, label,
           round((tfidf_lr_tenths * tfidf_lr + lstm_tenths * lstm + bert_tenths * bert) / 10, 12)
               AS score
    FROM (
        SELECT *, unnest(range(121)) AS code FROM wide JOIN truth USING (pair_id)
        WHERE n_members = 3)
    JOIN candidates USING (code))
SELECT tfidf_lr_tenths, lstm_tenths, bert_tenths, auc,
       auc IS NOT NULL AND row_number() OVER (
           ORDER BY auc DESC NULLS LAST, bert_tenths DESC, lstm_tenths DESC) = 1 AS best
FROM candidates LEFT JOIN {auc_by_ranks("blends", "code")} USING (code)"""

ROC_CURVE = f"""
WITH {MEMBERS_CTE}
SELECT DISTINCT model, score AS threshold,
       (sum(label) OVER at_or_above)::BIGINT AS tp, (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
       tp / nullif(sum(label) OVER (PARTITION BY model), 0) AS tpr,
       fp / nullif(sum(1 - label) OVER (PARTITION BY model), 0) AS fpr
FROM held_out WINDOW at_or_above AS (PARTITION BY model ORDER BY score DESC)"""

AUC_CONFIDENCE_INTERVAL = f"""
WITH {MEMBERS_CTE},
shares AS (
    SELECT model, label, ({_mid_rank("model")} - {_mid_rank("model, label")}) / nullif(
        count(*) OVER (PARTITION BY model) - count(*) OVER (PARTITION BY model, label), 0) AS share
    FROM held_out),
classes AS (
    SELECT model, label, avg(share) AS mean, var_samp(share) / count(*) AS variance
    FROM shares GROUP BY model, label HAVING count(*) >= 2)
SELECT model, max(mean) FILTER (label = 1) AS auc, sqrt(sum(variance)) AS std_error,
       auc - 1.96 * std_error AS low, auc + 1.96 * std_error AS high
FROM classes GROUP BY model HAVING count(*) = 2"""
