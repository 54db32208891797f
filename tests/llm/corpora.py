"""Helpers for building small test corpora, and edge-case rows to append to the input corpus."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from dataclasses import dataclass

import duckdb
import pyarrow.parquet as pq

from twintext.runtime import create_local_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MAX_ID = 2**63 - 1
# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "size",
    "score",
    "n_words",
    "kept",
    "fingerprint",
    "training",
    "a.b",
)

# All texts and credentials below are synthetic test data.
BOILERPLATE = "Subscribe to our newsletter for weekly updates and offers"
QUESTION = (
    "Which of the twelve red balloons rose highest above the old stone bridge today"
)
EDGE_CASE_DOCUMENTS = [
    (9000, None, None, None),
    (9001, "", "en", ""),
    (9002, " \t\r\n\x0b\x0c ", "de", "src0"),
    (9003, "12345 678 !!!", "fr", None),
    (9004, "ÉCOLE École école 😀 İstanbul\x00nul ſK", None, "Ünïcode"),
    (9005, "very long " * 20_000 + QUESTION, None, "src1"),
    (9006, "é" * 9_000, None, "src1"),
    (-7, f"😀 {QUESTION.upper().replace(' ', ', ')}? Short ITEM\n", "en", "src2"),
    (
        2**62,
        f"é😀 PassWord = '{'ab12' * 10}' token=token=abcdefgh AKIA{'Z7' * 8} AKIA1",
        "en",
        "z",
    ),
    (
        9007,
        'token=secret: abcdefghi api_key:short APIKEY"  =  "long.enough/1"',
        "en",
        "z",
    ),
    *(
        (
            9010 + i,
            f"own line {i}\n\t{BOILERPLATE.upper()} \r\n{BOILERPLATE}",
            "en",
            "z",
        )
        for i in range(4)
    ),
    *[
        (
            9020,
            f"{BOILERPLATE}\nthe very same row comes twice, secret=0123456789",
            "en",
            "z",
        )
    ]
    * 2,
    (9021, f"one id, and the first of its two texts\n{BOILERPLATE}", "en", "z"),
    (9021, f"{BOILERPLATE}\n\nthe second text under that id", "en", "z"),
    (None, f"no id at all\n{BOILERPLATE}", "en", "z"),
    (None, "another row without any id, passwd: abcdefghij", "en", "z"),
]
EDGE_CASE_ITEMS = [
    (900, QUESTION),
    (900, QUESTION),
    (1000, "so, which of the twelve red balloons rose highest above the old"),
    (901, "short item"),
    (902, "item"),
    (903, None),
    (904, "?!"),
    (None, "no id at all"),
]
EDGE_CASE_VECTORS = [
    (9000, None),
    (9020, [math.nan] * 64),
    (9040, [1.0] * 63 + [math.inf]),
    (9060, [1.0] * 63 + [None]),
    (9080, [0.0] * 64),
    (-20, [0.5, -0.5]),
    (9001, []),
    (None, [1.0] * 64),
    *[(9002, [0.25] * 64)] * 2,
    *((9100 + i, [0.125] * 64) for i in range(45)),
]


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables that make up a test corpus."""

    folder: str

    def rows(self, name="documents"):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def texts(self):
        return [(row["doc_id"], row["text"]) for row in self.rows()]

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in ("documents", "embeddings"):
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return Counter(connection.sql(statement).fetchall())


def documents(spark, rows, schema="doc_id bigint, text string"):
    return create_local_dataframe(spark, rows, schema)


def as_multiset(df):
    """Collect the DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def generate_words(seed, count, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
