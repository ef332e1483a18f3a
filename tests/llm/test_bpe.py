"""Long pieces are encoded as they are read."""

import os
import random

import pytest
import tiktoken

from martkit.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("letters, keep", [("a", bpe.KEEP), ("etaoinshr", bpe.KEEP), ("etaoinshr", 2000), ("日本語é", bpe.KEEP)])
def test_tokens_of_a_long_piece_come_before_its_end(ranks, monkeypatch, letters, keep):
    monkeypatch.setattr(bpe, "KEEP", keep)
    piece = "".join(random.Random(1).choices(letters, k=60_000)).encode()
    longest, read, ids, size = max(map(len, ranks)), 0, [], 0
    words = {rank: word for word, rank in ranks.items()}

    def parts():
        nonlocal read
        for i in range(0, len(piece), bpe.BLOCK):
            read = min(i + bpe.BLOCK, len(piece))
            yield piece[i:read]

    transducer = bpe.Transducer(ranks)
    for settled in transducer.stream(parts()):
        ids += settled
        size += sum(len(words[i]) for i in settled)
        assert read - size <= 2 * longest
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert ids == transducer.encode(piece) == library.encode_ordinary(piece.decode())
