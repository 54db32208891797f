"""Brute-force reference implementations for tests. They share no logic with the library."""

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np

from twintext.functions.text import MISSING_MARKERS


def fill(value):
    return "0" if value is None or value in MISSING_MARKERS else value


def is_han(character):
    return 0x4E00 <= ord(character) <= 0x9FFF


def words(text):
    chars = (
        c if c == "_" or unicodedata.category(c)[0] in "LN" else " "
        for c in text.lower()
    )
    return [word for word in "".join(chars).split() if len(word) > 1]


def terms(text, ngram_range=(1, 5)):
    tokens = words(text)
    return Counter(
        " ".join(tokens[i : i + n])
        for n in range(ngram_range[0], ngram_range[1] + 1)
        for i in range(len(tokens) - n + 1)
    )


def tfidf_rows(texts, train_texts=None, ngram_range=(1, 5)):
    """Return an L2-normalised TF-IDF vector for each text as a ``{term: weight}`` dict."""
    train_texts = texts if train_texts is None else train_texts
    doc_freq = Counter(
        term for text in train_texts for term in terms(text, ngram_range)
    )
    rows = []
    for text in texts:
        row = {
            term: count * (math.log((1 + len(train_texts)) / (1 + doc_freq[term])) + 1)
            for term, count in terms(text, ngram_range).items()
            if term in doc_freq
        }
        norm = math.hypot(*row.values())
        rows.append({term: weight / norm for term, weight in row.items()})
    return rows


def gram_matrix(rows):
    """Return the matrix of pairwise dot products between sparse rows."""
    inverted_index = defaultdict(dict)
    for i, row in enumerate(rows):
        for term, weight in row.items():
            inverted_index[term][i] = weight
    products = np.zeros((len(rows), len(rows)))
    for postings in inverted_index.values():
        weights = list(postings.values())
        products[np.ix_(list(postings), list(postings))] += np.outer(weights, weights)
    return products


def singular_values(rows):
    return np.sqrt(np.linalg.eigvalsh(gram_matrix(rows)).clip(0))[::-1]


def build_segmenter(dictionary_rows):
    """Return a word segmentation function that compares split probabilities as exact fractions."""
    freq = Counter()
    for row in dictionary_rows:
        if row["word"] and (row["freq"] or 0) > 0:
            freq[row["word"]] += row["freq"]
    total = sum(freq.values()) or 1
    max_word_len = max(map(len, freq), default=1)

    @cache
    def find_best_split(span):
        if not span:
            return Fraction(1), ()
        candidates = []
        for size in range(1, min(len(span), max_word_len) + 1):
            if size == 1 or span[:size] in freq:
                probability, rest = find_best_split(span[size:])
                candidates.append(
                    (
                        Fraction(freq[span[:size]] or 1, total) * probability,
                        (span[:size], *rest),
                    )
                )
        return max(
            candidates, key=lambda candidate: (candidate[0], len(candidate[1][0]))
        )

    def segment(text):
        tokens = []
        for chunk in re.findall(
            f"[{chr(0x4E00)}-{chr(0x9FFF)}]+|[A-Za-z0-9]+|(?s:.)", text
        ):
            if is_han(chunk[0]):
                for start in reversed(range(0, len(chunk), 100)):
                    find_best_split(chunk[start:])
                tokens += find_best_split(chunk)[1]
            else:
                tokens.append(chunk)
        return tokens

    return segment


def build_token_id_map(token_lists):
    counts = Counter(token for tokens in token_lists for token in tokens)
    ranked = sorted(counts, key=lambda token: (-counts[token], token))
    return {token: token_id for token_id, token in enumerate(ranked, 2)}


def pieces(text, vocab):
    cleaned = ""
    for character in text:
        category = unicodedata.category(character)[0]
        if character in "\t\n\r" or category == "Z":
            cleaned += " "
        elif is_han(character) or category == "P" or character in string.punctuation:
            cleaned += f" {character} "
        elif category != "C" and ord(character) != 0xFFFD:
            cleaned += character

    def encode(rest, prefix):
        if not rest:
            return []
        sizes = [
            size for size in range(1, len(rest) + 1) if prefix + rest[:size] in vocab
        ]
        tail = encode(rest[max(sizes) :], "##") if sizes else None
        return None if tail is None else [vocab[prefix + rest[: max(sizes)]], *tail]

    encoded = (
        encode(word, "") if len(word) <= 100 else None
        for word in cleaned.split(" ")
        if word
    )
    return [
        token_id for token_ids in encoded for token_id in token_ids or [vocab["[UNK]"]]
    ]


def build_transformer(weight_rows):
    """Return a function that maps a text's token ids to its pooled vector and match probability."""
    rows = defaultdict(list)
    for row in sorted(weight_rows, key=lambda row: row["row_no"]):
        rows[row["tensor"]].append(row["weights"])
    tensors = {name: np.array(values) for name, values in rows.items()}
    erf = np.vectorize(math.erf)

    def apply(name, x):
        weight = tensors[f"{name}.weight"]
        bias = tensors[f"{name}.bias"][0]
        if name.endswith("norm"):
            std = np.sqrt(x.var(axis=-1, keepdims=True) + 1e-12)
            return (x - x.mean(axis=-1, keepdims=True)) / std * weight + bias
        return x @ weight.T + bias

    def forward(ids):
        x = apply("input_norm", tensors["piece"][ids] + tensors["position"][: len(ids)])
        for layer in ("layer1", "layer2"):
            query, key, value = (
                apply(f"{layer}.{name}", x) for name in ("query", "key", "value")
            )
            heads = []
            for head in (slice(0, 16), slice(16, 32)):
                exp_scores = np.exp(query[:, head] @ key[:, head].T / 4)
                heads.append(
                    exp_scores / exp_scores.sum(axis=1, keepdims=True) @ value[:, head]
                )
            x = apply(
                f"{layer}.attn_norm", x + apply(f"{layer}.attn_out", np.hstack(heads))
            )
            hidden = apply(f"{layer}.ffn_in", x)
            hidden = hidden * (1 + erf(hidden / math.sqrt(2))) / 2
            x = apply(f"{layer}.ffn_norm", x + apply(f"{layer}.ffn_out", hidden))
        pooled = np.tanh(apply("pooler", x[0]))
        no_match_logit, match_logit = apply("head", pooled)
        return pooled.tolist(), 1 / (1 + math.exp(no_match_logit - match_logit))

    return forward


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def percentile_ranks(values):
    values = np.asarray(values)
    return [
        ((values < value).sum() + ((values == value).sum() + 1) / 2) / len(values)
        for value in values
    ]


def logistic_regression(features, labels, c=1.0):
    """Fit the coefficients and intercept using Newton steps with a fixed Hessian upper bound."""
    x = np.column_stack([features, np.ones(len(labels))])
    labels = np.asarray(labels)
    penalty = np.diag([*[1 / c] * (x.shape[1] - 1), 0])
    inv_hessian_bound = np.linalg.inv(x.T @ x / 4 + penalty)
    weights = np.zeros(x.shape[1])
    while True:
        step = inv_hessian_bound @ (
            x.T @ (predict(features, weights) - labels) + penalty @ weights
        )
        weights -= step
        if np.abs(step).max() < 1e-11:
            return weights


def predict(features, weights):
    return 1 / (1 + np.exp(-(np.asarray(features) @ weights[:-1] + weights[-1])))


def cross_validated_scores(features, labels, folds, c=1.0):
    """Return out-of-fold probabilities, averaging all fold models for rows whose fold is None."""
    features, labels = np.asarray(features), np.array([label or 0 for label in labels])
    folds = np.array([fold or 0 for fold in folds])
    scores = np.zeros(len(folds))
    for fold in range(1, folds.max() + 1):
        is_train = (folds > 0) & (folds != fold)
        predicted = predict(
            features, logistic_regression(features[is_train], labels[is_train], c)
        )
        scores += predicted * ((folds == fold) + (folds == 0) / folds.max())
    return scores
