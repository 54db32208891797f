"""DuckDB SQL equivalents of the queries in ``queries.terms``."""

from twintext.queries.pairs_sql import CORPUS_CTE


def _tokenize_sql(text_col: str) -> str:
    """Build a SQL expression that lowercases and tokenizes ``text_col``.

    DuckDB's lower() does not special-case the dotted capital I or the word-final sigma, so both
    are replaced first.
    """
    dotted_i_expr = f"replace({text_col}, 'İ', 'i' || chr(775))"
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    final_sigma_expr = rf"regexp_replace({dotted_i_expr}, '([{cased_letters}])Σ([^{cased_letters}]|$)', '\1ς\2', 'g')"
    return rf"regexp_extract_all(lower({final_sigma_expr}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def _counts(text_col: str) -> str:
    return f"""(
    WITH words AS (
        SELECT split, pair_id, early, unnest(t) AS word, generate_subscripts(t, 1) AS place
        FROM (SELECT *, {_tokenize_sql(text_col)} AS t FROM corpus)),
    ahead AS (
        SELECT *, list(word) OVER (
            PARTITION BY split, pair_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS w
        FROM words)
    SELECT split, pair_id, early, array_to_string(w[1:n], ' ') AS term, n::INT AS n, count(*) AS tf
    FROM (SELECT *, generate_subscripts(w, 1) AS n FROM ahead)
    GROUP BY ALL)"""


def vocabulary_cte(fit_condition: str = "true") -> str:
    """Build CTEs for the corpus, term counts and vocabulary of pairs matching ``fit_condition``."""
    return f"""{CORPUS_CTE},
counts AS {_counts("text")},
vocabulary AS (
    SELECT term, count(*) FILTER (early) AS old_df, count(*) AS df,
           ln((1 + (SELECT count(*) FROM corpus WHERE {fit_condition})) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE {fit_condition} GROUP BY term)"""


_WEIGHTS_CTE = """
weights AS (
    SELECT split, pair_id, term,
           tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY split, pair_id)) AS weight
    FROM counts JOIN vocabulary USING (term))"""

WORD_TOKENS = f"WITH {CORPUS_CTE} SELECT split, pair_id, {_tokenize_sql('text')} AS tokens FROM corpus"

TERM_COUNTS = f"WITH {vocabulary_cte()} SELECT split, pair_id, term, n, tf FROM counts"

TERM_IDF = f"WITH {vocabulary_cte()} SELECT term, df, idf FROM vocabulary"

IDF_ROUND_MERGE = (
    f"WITH {vocabulary_cte()} SELECT term, old_df, df, idf FROM vocabulary"
)

PRUNED_VOCABULARY = f"""
WITH {vocabulary_cte()}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_no, df
FROM vocabulary WHERE df >= 2 AND 10 * df <= (SELECT count(*) FROM corpus)"""

TFIDF_WEIGHTS = f"WITH {vocabulary_cte()}, {_WEIGHTS_CTE} SELECT * FROM weights"

TFIDF_FIT_ON_TRAIN = f"""
WITH {vocabulary_cte("split = 'train'")}, {_WEIGHTS_CTE}
SELECT pair_id, term, weight FROM weights WHERE split = 'test'"""

TFIDF_SPARSE_ROWS = f"""
WITH {vocabulary_cte()}, {_WEIGHTS_CTE},
numbered AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_no FROM vocabulary),
vectors AS (
    SELECT split, pair_id, list(term_no ORDER BY term_no) AS indices,
           list(weight ORDER BY term_no) AS weights
    FROM weights JOIN numbered USING (term) GROUP BY ALL)
SELECT split, pair_id, (SELECT count(*) FROM vocabulary) AS n_features,
       coalesce(indices, []) AS indices, coalesce(vectors.weights, []) AS weights
FROM corpus LEFT JOIN vectors USING (split, pair_id)"""

TOP_TERMS_PER_PAIR = f"""
WITH {vocabulary_cte()}, {_WEIGHTS_CTE}
SELECT split, pair_id,
       row_number() OVER (PARTITION BY split, pair_id ORDER BY weight DESC, term)::INT AS place,
       term, weight
FROM weights QUALIFY place <= 5"""

PAIR_TFIDF_COSINE = f"""
WITH {vocabulary_cte()},
sides AS (
    SELECT split, pair_id, count(one.tf * two.tf) AS n_shared,
           sum(one.tf * two.tf * idf ^ 2)
               / sqrt(sum((one.tf * idf) ^ 2) * sum((two.tf * idf) ^ 2)) AS cosine
    FROM {_counts("q1")} AS one FULL JOIN {_counts("q2")} AS two USING (split, pair_id, term)
    JOIN vocabulary USING (term)
    GROUP BY ALL)
SELECT split, pair_id, coalesce(n_shared, 0) AS n_shared, coalesce(cosine, 0) AS cosine
FROM corpus LEFT JOIN sides USING (split, pair_id)"""
