"""Byte-pair ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tessera.llm.byte_pairs import BytePairs, decode_texts, encode_texts
from tessera.llm.jobs import tokenizer_json
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_json(name="byte_bpe_50k.json")


def _odd_texts() -> list[str | None]:
    """Made-up texts of blanks, endings, special tokens and characters of every plane."""
    rng = random.Random(5)
    pieces = [" ", "  ", "\n", "　", "\x85", "\x1c", "'s", "'RE", "'ve", "'", "the", "a", "7",
              "!", "<|endoftext|>", "<|endo"]
    texts = ["".join(rng.choice([*pieces, chr(rng.randrange(0xD800)), chr(rng.randrange(0xE000, 0x110000))])
                     for _ in range(rng.randrange(40))) for _ in range(2000)]
    return [*texts, None, "", "don't we'll I'd", "'s's 'st", "a" * 3000, "日本語" * 2000, " " * 900,
            "ab" * 700 + "!" * 2000, texts[0], texts[0]]


def test_ids_and_texts_equal_the_library(spark, vocabulary):
    texts = _odd_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    coded = decode_texts(encode_texts(rows, vocabulary), vocabulary).collect()
    library = Tokenizer.from_str(vocabulary)
    want = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert sorted(r["doc_id"] for r in coded) == list(range(len(texts)))
    for row in coded:
        assert row["ids"] == want[row["doc_id"]].ids
        assert row["text"] == (texts[row["doc_id"]] or "")


def test_any_ids_decode_as_in_the_library(spark, vocabulary):
    rng = random.Random(6)
    lists = [[rng.randrange(50_257) for _ in range(rng.randrange(30))] for _ in range(500)]
    rows = spark.createDataFrame([*enumerate(lists), (500, None), (501, [15496, None, 99_999, -4])],
                                 "doc_id long, ids array<int>")
    got = {r["doc_id"]: r["text"] for r in decode_texts(rows, vocabulary).collect()}
    library = Tokenizer.from_str(vocabulary)
    assert [got[i] for i in range(500)] == [library.decode(x, skip_special_tokens=False) for x in lists]
    assert (got[500], got[501]) == ("", "Hello")


def test_no_rows_and_whole_documents(spark, vocabulary):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert decode_texts(encode_texts(nothing, vocabulary), vocabulary).count() == 0
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    back = decode_texts(encode_texts(documents, vocabulary), vocabulary)
    given = sorted((r["doc_id"], r["text"] or "") for r in documents.collect())
    assert sorted((r["doc_id"], r["text"]) for r in back.collect()) == given


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        BytePairs(tokenizer_json())
