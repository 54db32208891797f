import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import as_multiset, documents, lower, sha256
from twintext.llm.queries import secret_spans
from twintext.llm.secret_scan import RULES, Rule, find_secrets, build_trigram_index
from twintext.llm.trigram_queries import MATCH_ALL, build_trigram_query
from twintext.runtime import materialize


def spans(text):
    def build_entry(rule_no, rule, match):
        start, end = match.span(0 if rule.kind == "assign" else rule.group)
        return start, rule_no, f"{rule.kind}:{start}:{end}"

    entries = (
        build_entry(rule_no, rule, match)
        for rule_no, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rule_no, label) for _, rule_no, label in sorted(entries)]


def test_report_matches_full_scan(spark, corpus):
    def summarize(doc_id, text):
        matches = spans(text)
        counts = (sum(rule_no == i for rule_no, _ in matches) for i in range(3))
        base_spans = ",".join(label for rule_no, label in matches if rule_no < 3)
        return (
            doc_id,
            *counts,
            sha256(base_spans),
            ",".join(label for _, label in matches),
        )

    expected = Counter(summarize(*row) for row in corpus.texts())
    assert as_multiset(secret_spans(spark, corpus.folder)) == expected


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake test credentials.
    text = f"😀 Token = '{'ab' * 16}' passwd=short db://me:word@host"
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:2:43,hex:11:43"
    expected = (1, 1, 0, 1, sha256(base_spans), f"{base_spans},url_password:66:70")
    assert secret_spans(spark, str(tmp_path)).collect() == [expected]


def test_detects_secrets_across_blocks_with_and_without_stored_index(
    spark_without_broadcast,
):
    # These are fake test credentials.
    secrets = [
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 10,
        "AIza" + "y" * 35,
        "sk_live_" + "z" * 16,
    ]
    secrets += [
        "-----BEGIN EC PRIVATE KEY-----",
        "db://me:word@host",
        ".".join(["eyJ" * 4] * 3),
    ]
    texts = [(i, "-" * (4090 + i) + f" {secret} é") for i, secret in enumerate(secrets)]
    docs = documents(spark_without_broadcast, texts)
    expected = {(doc_id, label) for doc_id, text in texts for _, label in spans(text)}
    assert len(expected) == len(secrets)
    for index in (None, materialize(build_trigram_index(docs))):
        rows = find_secrets(docs, index=index).collect()
        assert {
            (row.doc_id, f"{row.kind}:{row.start}:{row.end}") for row in rows
        } == expected


def test_assignment_span_covers_value_with_code_point_offsets(spark):
    # These are fake test passwords.
    docs = documents(spark, [(1, "😀 passwd=short é PASSWORD: 'long-enough'")])
    assert find_secrets(docs).select("kind", "start", "end").collect() == [
        ("assign", 28, 39)
    ]


def test_spans_cover_full_private_keys_and_long_url_passwords(spark):
    # These are fake test keys and passwords.
    header, footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    body = (
        "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0F\n\n"
        + ("Zm9v" * 16 + "\n") * 3000
    )
    full_key = f"{header}{body}Zg==\n{footer}"
    truncated_key = f"{header}{body}Zg=="
    escaped_key = full_key.replace("\n", r"\n")
    password = "p" * 300
    cases = [
        (f"😀 {full_key} and {full_key}.", [full_key, full_key]),
        (f"{truncated_key}\nand then {full_key}", [truncated_key, full_key]),
        (f'"{escaped_key}"', [escaped_key]),
        (f"db://{'u' * 300}:word@host db://me:{password}@host", ["word", password]),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    rows = find_secrets(docs).orderBy("start").collect()
    for doc_id, (text, secrets) in enumerate(cases):
        assert [
            text[row.start : row.end] for row in rows if row.doc_id == doc_id
        ] == secrets


def test_only_rules_without_trigrams_bypass_the_index(spark):
    docs = documents(spark, [(1, "abc 123")])
    rules = [Rule("word", "abc"), Rule("number", r"\d+")]
    matches_df = find_secrets(docs, rules, index=build_trigram_index(docs).limit(0))
    assert [row.kind for row in matches_df.collect()] == ["number"]
    assert find_secrets(docs, rules[1:]).count() == 1


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("api_?key", ["api pik ike key", "api pi_ i_k _ke key"]),
        ("abc.*(def|g+hij)", ["abc def", "abc hij"]),
        ("(abc)+x*", ["abc"]),
    ],
)
def test_trigram_queries(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in alternatives
    }


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "abc|d", "(abc)*", r"\p{L}abc", r"a\vb", "[a[bc]xyz]"]
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "cab", "[ab]", "[^a]", ".", "é"]),
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "(?:{}|{})", "({})?{}", "(?:{})+{}", "{}(?:{}){{2,3}}"]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=6,
)


@settings(deadline=None, database=None)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = lower(data.draw(st.from_regex(pattern, fullmatch=True)))
    assert any(
        all(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )
