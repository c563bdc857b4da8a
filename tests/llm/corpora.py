"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from tests.books import to_frame

DOCUMENTS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
BENCHMARK = {"item_id": "bigint", "text": "string"}
LABELS = {"doc_id": "bigint", "toxic": "int"}

SPACED = r"[^ \t\n\v\f\r]+"
ALPHANUMERIC = r"[0-9a-z\x80-\U0010ffff]+"

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words, vocabulary=100_000):
    """Generate a reproducible text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text, pattern):
    """Lowercase ASCII letters and tokenize the text with a regex."""
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def documents(spark, rows):
    """Create a documents DataFrame from texts (index as ID) or tuples of leading column values."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return to_frame(
        spark, [dict(zip(DOCUMENTS, row, strict=False)) for row in records], DOCUMENTS
    )


def with_clashing_columns(df, *names):
    """Add literal columns, each holding its own name, to test for column name collisions."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))
