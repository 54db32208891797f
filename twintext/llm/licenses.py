"""Detect each file's licence from its own notice or from the nearest licence file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintext.functions.text import word_terms
from twintext.llm.columns import bind
from twintext.llm.license_templates import PROPRIETARY, build_default_templates
from twintext.llm.rows import unpack_rows
from twintext.operators.joins import lookup_join
from twintext.runtime import materialize

# SPDX value for a licence that exists but could not be identified.
UNRECOGNISED = "NOASSERTION"
MIN_COSINE = 0.5

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.][\w-]*\d[\w.-]*|-\w+)?(\.(txt|md|rst))?\z"
)
_HEADER_COMMENT_PATTERN = (
    r'(?s)\A\s*+(?:/\*.*?\*/|<!--.*?-->|""".*?"""|(?:(?:#|//|--|;|%)[^\n]*+\s*+)++)'
)
# Match each comment style separately, since one language's comment marker is code in another.
_COMMENT_PATTERNS = (
    r"(?s)/\*.*?(?:\*/|\z)",
    r"(?s)<!--.*?(?:-->|\z)",
    r"(?s)(\"{3}|'{3}).*?(?:\1|\z)",
    r"(?s)\(\*\s.*?(?:\*\)|\z)|\{-\s.*?(?:-\}|\z)",
    r"(?m)(?:^[ \t]*+(?:[#;%!']|//|--|(?i:rem|dnl)\b)[^\n]*+\n?)++",
)
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\d\n]*+\n"
# The full stop in "v. 2.0" is not a sentence boundary.
_SENTENCE_BREAK_PATTERN = rf"[.!?](?<!\b[vV]\.)\s++|[。！？]|{_PARAGRAPH_BREAK_PATTERN}"
# Nearly every sentence of a licence's terms contains one of these keywords.
_LICENSE_KEYWORDS = (
    "licen",
    "permission",
    "distribut",
    "warrant",
    "liable",
    "public domain",
    "released under",
)
# A passage anywhere in a file is a candidate notice if it contains one of these keywords.
_NOTICE_KEYWORDS = (*_LICENSE_KEYWORDS, "copyright", "rights reserved")
_LICENSE_REFERENCE_PATTERN = r"\b(?:LICEN[CS]E|COPYING)(?:\.\w+)?\W++file|\b(?i:see|file)\W++(?:LICEN[CS]E|COPYING)\b"
# A licence file whose terms exceed this many characters is a full licence text, not a short notice.
_NOTICE_LENGTH = 500
# One-line notices are shorter than this, and standard headers are longer.
_LINE_LENGTH = 160
_WORD_OR_VERSION_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the licence of each file from its ``path`` and ``text``.

    A file's candidate *passages* are its header comment, its full text if it is named like a
    licence file, and every comment, paragraph, line, sentence and sequence of sentences that
    mentions licensing. In a licence file, single lines are used only if the file is a short notice.
    Passages are compared to ``templates`` (``license``, ``text``) by the cosine similarity of their
    unigram and bigram TF-IDF vectors. Among those that reach ``min_cosine``, the passage with the
    most matching text determines the licence. A bare "All rights reserved" is overridden by any
    licence match or by a reference to a licence file. Files without a match inherit from the
    nearest enclosing directory that has a licence file. Ties are broken by licence name, ascending.

    Returns the input columns except ``text``, and adds or replaces ``license``, ``cosine``,
    ``license_path`` (the file that determined the licence) and ``inherited``. These are null if no
    licence applies. An unmatched licence file is ``NOASSERTION`` and still overrides those in
    ancestor directories. Null text is treated as empty, files with a null path inherit nothing, and
    duplicate rows are preserved.
    """
    templates = (
        build_default_templates(files.sparkSession) if templates is None else templates
    )
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    text = F.coalesce("text", F.lit(""))
    file_passages = files.select(
        F.struct("*").dropFields("text").alias("row"),
        is_license_file.alias("is_license_file"),
        _parent_directory(F.col("path")).alias("directory"),
        F.when(is_license_file, F.array(text))
        .otherwise(_extract_source_passages(text))
        .alias("passages"),
    )
    notice_json = F.to_json(F.struct("is_license_file", "passages"))
    notice_id = F.when(F.size("passages") > 0, F.md5(notice_json))
    file_passages = materialize(file_passages.withColumn("notice_id", notice_id))

    # Most notices are duplicates, so deduplicate them before classifying them and before
    # splitting licence files into passages.
    notices = (
        file_passages.select("notice_id", "is_license_file", "passages")
        .dropna()
        .distinct()
    )
    license_passages = F.when(
        F.col("is_license_file"), _extract_license_file_passages(F.col("passages")[0])
    )
    exploded = F.posexplode(license_passages.otherwise(F.col("passages"))).alias(
        "passage_no", "text"
    )
    has_reference = F.exists(
        "passages", lambda passage: passage.rlike(_LICENSE_REFERENCE_PATTERN)
    )
    notices = notices.withColumn("has_pointer", has_reference)
    passages = notices.select("notice_id", "has_pointer", exploded)
    matches = materialize(_classify_notices(passages, templates, min_cosine))
    license_id = F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED))
    own_license = F.struct(
        license_id.alias("license"), "cosine", F.col("row.path").alias("license_path")
    )
    scanned = lookup_join(
        file_passages.drop("passages"), matches, ["notice_id"], "left"
    ).select(
        "row",
        "is_license_file",
        "directory",
        F.when(license_id.isNotNull(), own_license).alias("own"),
    )
    scanned = materialize(scanned)

    joined = lookup_join(
        scanned,
        materialize(_resolve_inherited_licenses(scanned)),
        ["directory"],
        "left",
        "n_files",
    )
    effective_license = F.coalesce("own", "handed_down")
    return unpack_rows(
        joined,
        **{
            name: effective_license[name]
            for name in ("license", "cosine", "license_path")
        },
        inherited=F.when(effective_license.isNotNull(), F.isnull("own")),
    )


def _parent_directory(path: Column) -> Column:
    """Return the normalized parent directory of a path, with leading and trailing slashes."""
    normalized = F.regexp_replace(F.concat(F.lit("/"), path), r"/(?:\.?/)++", "/")
    return F.regexp_extract(normalized, r"(?s)\A.*/", 0)


def _has_keyword(text: Column, keywords: tuple[str, ...] = _NOTICE_KEYWORDS) -> Column:
    return bind(
        F.lower(text),
        lambda lowercased: F.exists(F.lit(list(keywords)), lowercased.contains),
    )


def _filter_by_keywords(
    passages: Column, keywords: tuple[str, ...] = _NOTICE_KEYWORDS
) -> Column:
    return F.filter(passages, lambda passage: _has_keyword(passage, keywords))


def _extract_passages(text: Column) -> Column:
    """Extract candidate notices: comments, paragraphs, sentence sequences, sentences and lines."""
    sentences = F.split(text, _SENTENCE_BREAK_PATTERN)
    # Group consecutive licence sentences so paragraph breaks and clause numbers don't split them.
    masked_sentences = F.transform(
        F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}{2}")),
        lambda sentence: F.when(
            _has_keyword(sentence, _LICENSE_KEYWORDS), sentence
        ).otherwise("\n\n"),
    )
    lines = _filter_by_keywords(F.split(text, "\n"))
    candidates = F.concat(
        *(
            F.regexp_extract_all(text, F.lit(pattern), 0)
            for pattern in _COMMENT_PATTERNS
        ),
        F.split(text, _PARAGRAPH_BREAK_PATTERN),
        F.split(F.array_join(masked_sentences, " "), "\n\n"),
        F.array(F.array_join(_filter_by_keywords(sentences), " ")),
        sentences,
        lines,
        F.flatten(
            F.transform(lines, lambda line: F.split(line, _SENTENCE_BREAK_PATTERN))
        ),
    )
    return _filter_by_keywords(candidates)


def _extract_source_passages(text: Column) -> Column:
    header = F.array_remove(
        F.array(F.regexp_extract(text, _HEADER_COMMENT_PATTERN, 0)), ""
    )
    passages = F.array_distinct(F.concat(header, _extract_passages(text)))
    return F.when(_has_keyword(text), passages).otherwise(header)


def _extract_license_file_passages(text: Column) -> Column:
    """Extract passages, skipping short ones in full licence texts, which may cite other licences."""
    terms = F.array_join(
        _filter_by_keywords(F.split(text, _SENTENCE_BREAK_PATTERN), _LICENSE_KEYWORDS),
        " ",
    )
    length_threshold = F.when(F.length(terms) > _NOTICE_LENGTH, _LINE_LENGTH).otherwise(
        0
    )
    passages = bind(
        length_threshold,
        lambda n: F.filter(
            _extract_passages(text), lambda passage: F.length(passage) > n
        ),
    )
    return F.array_distinct(F.array_prepend(passages, text))


def _compute_term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in each text."""
    normalized = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    tokens = F.regexp_extract_all(normalized, F.lit(_WORD_OR_VERSION_PATTERN), 0)
    terms = F.explode(bind(tokens, lambda words: word_terms(words, (1, 2)))).alias(
        "term"
    )
    return (
        texts.select(*key_cols, terms)
        .groupBy(*key_cols, "term")
        .agg((1 + F.ln(F.count("*"))).alias("tf"))
    )


def _classify_notices(
    passages: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and its ``cosine`` for each notice that matches a template."""
    unique_templates = templates.select("license", "text").dropna().distinct()
    unique_templates = unique_templates.withColumn(
        "template", F.xxhash64("license", "text")
    )
    template_terms = materialize(
        _compute_term_frequencies(unique_templates, "license", "template")
    )
    n_licenses = template_terms.select("license").distinct().count()
    # Terms used by few licences are more discriminative; unseen terms get the highest IDF.
    doc_frequency = F.count_distinct("license").alias("df")
    term_stats = materialize(template_terms.groupBy("term").agg(doc_frequency))
    idf = 1 + F.ln((1 + n_licenses) / (1 + F.coalesce("df", F.lit(0))))

    def compute_tfidf(terms: DataFrame, *key_cols: str) -> DataFrame:
        weighted = lookup_join(terms, term_stats, ["term"], "left").withColumn(
            "weight", F.col("tf") * idf
        )
        norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*key_cols)))
        normalized_weight = (F.col("weight") / norm).alias("weight")
        return weighted.select(
            *key_cols, "term", normalized_weight, F.round(norm, 9).alias("norm")
        )

    passage_cols = ["notice_id", "passage_no", "has_pointer"]
    template_vectors = compute_tfidf(
        template_terms, "license", "template"
    ).withColumnRenamed("weight", "wanted")
    passage_vectors = compute_tfidf(
        _compute_term_frequencies(passages, *passage_cols), *passage_cols
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("wanted")), 9).alias("cosine")
    # Unlike the cosine, this score does not drop as text is added, so a notice outranks its parts.
    match_score = F.round(F.max(F.col("cosine") * F.col("norm")), 6).alias("matched")
    is_proprietary = F.col("license") == PROPRIETARY
    sort_key = F.struct(is_proprietary, -F.col("matched"), "license", "cosine")
    return (
        lookup_join(
            passage_vectors, materialize(template_vectors.drop("norm")), ["term"]
        )
        .groupBy(*passage_cols, "license", "template", "norm")
        .agg(cosine)
        .filter(F.col("cosine") >= min_cosine)
        .groupBy(*passage_cols)
        .agg(
            F.min(F.struct(-F.col("cosine"), "license", "cosine", "norm")).alias("best")
        )
        .select("notice_id", "has_pointer", "best.*")
        .filter(~(is_proprietary & F.col("has_pointer")))
        .groupBy("notice_id", "license")
        .agg(match_score, F.max("cosine").alias("cosine"))
        .groupBy("notice_id")
        .agg(F.min(sort_key).alias("best"))
        .select("notice_id", "best.license", "best.cosine")
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve each directory's inherited licence (``handed_down``) from the nearest licence file."""
    sort_key = F.struct(-F.coalesce("own.cosine", F.lit(0.0)), "own")
    declared_licenses = (
        scanned.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(sort_key)["own"].alias("own"))
        .select("ancestor", "own.*")
    )
    files_with_directory = scanned.dropna(subset="directory")
    directories = files_with_directory.groupBy("directory").agg(
        F.count("*").alias("n_files")
    )
    depth = F.explode(
        F.sequence(F.lit(1), F.regexp_count("directory", F.lit("/")))
    ).alias("depth")
    ancestor = F.concat(F.expr("substring_index(directory, '/', depth)"), F.lit("/"))
    ancestors = directories.select("*", depth).withColumn("ancestor", ancestor)
    nearest_license = F.max_by(
        F.struct("license", "cosine", "license_path"), "depth"
    ).alias("handed_down")
    candidates = lookup_join(ancestors, materialize(declared_licenses), ["ancestor"])
    return candidates.groupBy("directory", "n_files").agg(nearest_license)
