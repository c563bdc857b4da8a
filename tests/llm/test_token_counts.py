"""Tests that token counts match the Hugging Face `tokenizers` library."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bordereau.llm import queries
from bordereau.llm.token_counts import TokenCounter, token_count
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_text, with_clashing_columns

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *(" ", "  ", "\n", "\t", " ", " ", "　", "\x1c", "\x85", "\x00", "́"),
    *(
        "'s",
        "'LL",
        "aaaa",
        "The",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "12",
        "½",
        "!!",
        "😀",
        "漢字",
        "J̌",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def counters(name):
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    return TokenCounter.from_json(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_reference_token_counts(name, texts):
    encodings = counters(name)[1].encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_token_counts_match_reference_for_arbitrary_text(name, texts):
    assert counters(name)[0].count(
        pa.array(texts)
    ).to_pylist() == get_reference_token_counts(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_repeated_pairs_merge_left_to_right(name):
    texts = [
        unit * repeats
        for unit in ("a", "ab", "!", "=-", " ")
        for repeats in (*range(20), 5001)
    ]
    assert counters(name)[0].count(
        pa.array(texts)
    ).to_pylist() == get_reference_token_counts(name, texts)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter.from_json(
            json.dumps({"model": {"type": "WordPiece", "vocab": {}}})
        )


def test_token_counts_match_reference_for_edge_case_rows(spark):
    texts = [None, "", "same", "same", random_text(1, 300_000, vocabulary=500)]
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    count_col = token_count(F.col("text"), get_tokenizer_path(TOKENIZER_FILES[0]))
    assert [
        n for (n,) in docs.select(count_col).collect()
    ] == get_reference_token_counts(TOKENIZER_FILES[0], texts)
    assert docs.limit(0).select(count_col).collect() == []


def test_token_counts_match_reference_for_sample_corpus(spark, sample_book):
    docs = pq.read_table(f"{sample_book}/documents.parquet").to_pydict()
    rows = zip(
        docs["doc_id"],
        docs["text"],
        get_reference_token_counts(TOKENIZER_FILES[0], docs["text"]),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in rows
    ]
    assert_same_rows(queries.count_tokens(spark, sample_book).collect(), expected)
