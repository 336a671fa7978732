"""Synthetic test corpora, including the edge cases that every operator must handle."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import frame
from tillhouse.llm import queries
from tillhouse.llm.tokens import vocabulary_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "It's  two   spaces \n\n and a tab\t here. ",
    "no\u00a0 break \u3000 wide \u2028\nline \x85 next \x1c\x1f sep",
    "ΟΔΟΣ İstanbul ß e\u0301 \u0301 漢字 かな \U0001f4a1\U0001f4a1 \x00 nul",
    "before<|endoftext|> after <|startoftext|> <|endoftext|>\n",
    "x" * 3000,
]

# Output and intermediate column names that could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "size",
    "key",
    "draw",
    "weight",
    "label",
    "fingerprint",
    "component",
    "sender",
    "suspect",
    "partition",
    "ids",
    "start",
    "sha256",
    "tile",
    "_row",
    "_KEY",
    "_draw",
    "_plan",
    "_copy",
    "_sender",
    "_finding",
    "_salt",
    "_score",
    "_statistics",
    "_words",
    "dotted.name",
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "no", "pri", "da"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in words
    ).capitalize()


def edge_case_documents():
    """Return normal, edge-case and very long documents, plus a null id, a duplicate row and an id with two texts."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + 17 * seed) for seed in range(30)),
        generate_text("long", 70_000),
    ]
    rows = [(3 * index - 10, text) for index, text in enumerate(texts)]
    return [
        *rows,
        (None, generate_text("no id", 40)),
        rows[15],
        (rows[16][0], generate_text("same id", 40)),
        (2**62, "last"),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return with_conflicting_columns(frame(spark, rows, schema).repartition(partitions))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def has_same_rows(df, expected):
    return Counter(map(tuple, df.collect())) == Counter(expected)


def byte_vocabulary():
    return vocabulary_path(queries.BYTE_VOCABULARY)


def word_vocabulary():
    return vocabulary_path(queries.WORD_VOCABULARY)


def reference_token_ids(path, texts, end_id):
    tokenizer = Tokenizer.from_file(path)
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for text in texts
    ]


def unpack(packed_ids):
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())
