"""Column expressions for question text: missing values, tokenization, n-grams and padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers in pair files, matched case-sensitively against the whole field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The range of Han characters, for use inside a Java or Python character class.
HAN = r"\u4e00-\u9fff"

_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
_CONTROL_CHAR_PATTERN = r"[\p{C}\ufffd&&[^\t\n\r]]"
_STANDALONE_CHARS = HAN + r"\p{P}\p{Punct}"
_ENCODER_WORD_PATTERN = rf"[{_STANDALONE_CHARS}]|[^{_STANDALONE_CHARS}\p{{Z}}\t\n\r]+"


def is_missing(value: Column) -> Column:
    """Check whether a string is null or a missing-value marker."""
    return value.isNull() | value.isin(*MISSING_MARKERS)


def fill_missing(value: Column, fill_value: str = "0") -> Column:
    """Replace missing values with ``fill_value``."""
    return F.when(is_missing(value), fill_value).otherwise(value)


def word_tokens(text: Column) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Build space-separated n-grams from every ``n`` consecutive tokens.

    ``tokens`` is evaluated once per n-gram, so pass a column reference, not a computed expression.
    """
    if n == 1:
        return tokens
    first_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(
        first_tokens,
        lambda token, i: F.concat_ws(
            " ", token, *(tokens[i + offset] for offset in range(1, n))
        ),
    )


def word_terms(tokens: Column, ngram_range: tuple[int, int]) -> Column:
    """Return the n-grams of every length in ``ngram_range``, keeping duplicates."""
    min_n, max_n = ngram_range
    return F.concat(*(word_ngrams(tokens, n) for n in range(min_n, max_n + 1)))


def run_ends(values: Column) -> Column:
    """Return the 1-based end position of each run of equal values in an array column."""

    def end_or_null(value: Column, i: Column) -> Column:
        return F.when(~value.eqNullSafe(F.get(values, i + 1)), i + 1)

    return F.array_compact(F.transform(values, end_or_null))


def term_length(term: Column) -> Column:
    """Count the tokens in a term."""
    return F.octet_length(term) - F.octet_length(F.replace(term, F.lit(" "))) + 1


def pre_tokenize(text: Column) -> Column:
    """Split text into words ahead of a transformer's subword tokenization.

    Removes control characters, splits on whitespace, and treats each Han character, punctuation
    mark or ASCII symbol as a separate word. Case and accents are preserved.
    """
    return F.regexp_extract_all(
        F.regexp_replace(text, _CONTROL_CHAR_PATTERN, ""),
        F.lit(_ENCODER_WORD_PATTERN),
        0,
    )


def substrings(words: Column, longest: int) -> Column:
    """Return all substrings of up to ``longest`` characters from an array of non-empty words."""

    def substrings_at(word: Column, start: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.lit(longest), F.length(word) - start + 1)
        )
        return F.transform(lengths, lambda length: F.substr(word, start, length))

    def word_substrings(word: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(word))
        return F.flatten(F.transform(starts, lambda start: substrings_at(word, start)))

    return F.flatten(F.transform(words, word_substrings))


def pad_ids(ids: Column, length: int, pad_front: bool = False) -> Column:
    """Zero-pad an array of at most ``length`` ids on the right, or on the left if ``pad_front``."""
    padding = F.array_repeat(F.lit(0), length - F.size(ids))
    return F.concat(padding, ids) if pad_front else F.concat(ids, padding)
