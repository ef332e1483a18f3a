"""Cached words give the ids of the tokenizer libraries, whatever stands around them."""

import os
import random
import sys
from struct import pack, unpack

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm import bpe, token_files

RANKS, VOCABULARY = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"))
PARTS = ["a", "Word", "word's", "don't", "é", "日本", "12", "x9", " ", "  ", "\n", "\n\n", "\t", "\r\n", ".", ",***", "'", "''s", "$$$", "<|", "-", "’s"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=4)


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.load_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(VOCABULARY)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_transducer(library, texts):
    encoder = bpe._encoder(RANKS)
    assert [list(unpack(f"<{len(ids) // 4}I", ids)) for ids in map(encoder, texts)] == [library.encode_ordinary(t) for t in texts]


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_columns_by_ranks(library, texts):
    found = bpe._encoder(RANKS).column(pa.array([*texts, None], pa.string()))
    assert [list(unpack(f"<{len(ids) // 4}I", ids)) for ids in found] == [*map(library.encode_ordinary, texts), []]


@pytest.mark.parametrize("keep, slots", [(bpe.KEEP, bpe.SLOTS), (2000, 4)])
def test_new_words_go_through_the_transducer_together(library, monkeypatch, keep, slots):
    monkeypatch.setattr(bpe, "KEEP", keep)
    monkeypatch.setattr(bpe, "SLOTS", slots)
    encoder, calls = bpe.RankEncoder(bpe.load_ranks(RANKS)), []
    encode = encoder.transducer.encode
    monkeypatch.setattr(encoder.transducer, "encode", lambda piece: calls.append(piece) or encode(piece))
    draw = random.Random(1)
    # Made-up words, most of which occur once; some are long.
    words = ["".join(draw.choices("etaoinshrdluéßñ日", k=draw.choice([1, 3, 5, 9, 20, 90]))) for _ in range(6000)]
    texts = [" ".join(words[i:i + 60]) for i in range(0, 6000, 50)]
    found = [list(unpack(f"<{len(ids) // 4}I", ids)) for ids in encoder.column(pa.array(texts))]
    assert found == [library.encode_ordinary(t) for t in texts]
    assert len(calls) < 200 + sum(len(word.encode()) >= bpe.SHORT for word in words)



def test_a_worker_does_not_hold_what_a_large_task_learned(library):
    draw = random.Random(2)
    # Made-up words, most of which occur once.
    texts = [" ".join("".join(draw.choices("etaoinshrdlu", k=9)) for _ in range(500)) for _ in range(80)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(80)), pa.array(texts)], ["key", "text"])
    encode = bpe._encoding(RANKS)
    list(encode(iter([batch.slice(0, 1)])))  # loads the ranks
    before = sys.getallocatedblocks()
    found = [ids for part in encode(iter([batch])) for ids in part.column(1).to_pylist()]
    assert found == [library.encode_ordinary(text) for text in texts]
    del found
    assert sys.getallocatedblocks() < before + 50_000


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_library_words(plain, texts):
    encoder = token_files._encoder(VOCABULARY)
    encoder.clear()
    encoder.pieces.clear()
    encoder.learn({part for text in texts for part in text.split(" ")})
    assert [list(unpack(f"<{len(ids) // 4}I", ids)) for ids in map(encoder, texts)] \
        == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_columns_of_texts(plain, texts):
    encoder = token_files._encoder(VOCABULARY)
    found = encoder.column(pa.array(texts, pa.string()))
    assert [list(unpack(f"<{len(ids) // 4}I", ids)) for ids in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_are_encoded_together_when_the_cache_is_full(plain, monkeypatch):
    encoder, calls = token_files.LibraryEncoder(plain), []
    monkeypatch.setattr(encoder, "keep", 700)
    encode = encoder.pieces.encode
    monkeypatch.setattr(encoder.pieces, "encode", lambda text: calls.append(text) or encode(text))
    letters = "abcdefghij"
    for first in "xyz":
        texts = [" ".join(f"{first}{a}{b}{mark}" for b in letters for mark in ("", ",", ".")) + f"\n{first}{a}" for a in letters for _ in range(5)]
        found = list(token_files._encoded([pa.record_batch({"key": range(50), "text": texts})] * 4, encoder, b""))
        assert [ids for _, ids in found[:50]] == [pack(f"<{len(i)}I", *i) for i in (plain.encode(t).ids for t in texts)]
    assert len(calls) < 60


def test_the_library_is_not_asked_where_tokens_stand(plain):
    class Tokens:
        """The tokenizer without the slower form of encoding."""

        id_to_token, get_vocab_size, encode_batch_fast = plain.id_to_token, plain.get_vocab_size, plain.encode_batch_fast

    text = "Some words, some\nlines  and 12 spaces"
    found = token_files.LibraryEncoder(Tokens()).column(pa.array([text, text[:10]]))
    assert [list(unpack(f"<{len(ids) // 4}I", ids)) for ids in found] == [plain.encode(t).ids for t in (text, text[:10])]
