"""Byte-level BPE as a lazily determinised finite-state transducer.

The BPE encoding of a string is the only way to cut it into tokens in which every two
neighbours are what BPE makes of the two joined.  That is a property of adjacent tokens, so a
finite automaton over bytes can check it: it holds every boundary from which a token may still
be under way.  States are determinised when they are first reached, and kept.  Which
token ends where is settled after no more lookahead than the longest token.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that are encoded separately; the rank files were made with it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Transitions that a worker keeps before it starts afresh, and encoded pieces.
KEEP, PIECES = 800_000, 400_000
#: Transitions and pieces that a worker still holds between tasks, about.
BETWEEN = 100_000
#: Texts that a worker hands on at once.
ROWS = 500
#: Bytes of a piece after which the tokens that are settled are read off.
BLOCK = 4096
#: Words that are encoded side by side, and the most bytes of each.
TOGETHER, SHORT = 10_000, 100
#: The table of transitions for arrays has 2 ** SLOTS places.
SLOTS = 21
#: About how many bytes of texts are cut into words at once.
BLOCK_BYTES = 4 << 20
#: The rank of a merge that does not exist.
NEVER = 1 << 60
#: A boundary in one number: the token before it, then BITS bits for the place in the trie.
BITS = 32
NODE = (1 << BITS) - 1
#: Stands for the token before the first.
START = 1 << 31
#: A run of these marks is a piece of its own after a letter and before white space.
MARKS = '!"#$%&()*+,-./:;<=>?@[]^_`{|}~'
#: Finds white space other than blanks and line feeds.
OTHER_SPACE = re.compile(r"[^\S \n]").search
#: White space that does not just separate words or lines (in the syntax of Arrow's expressions).
ODD_SPACE = (r"  |\n | \n(?:\n|\z)|[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


class Transducer:
    """Encodes bytes to token ids by merge ranks, in time linear in their number.

    A state is a tuple of open boundaries: for each, the last token before it and the place in
    the trie of tokens that the bytes since have led to.  Reading a byte gives the next state
    and the token that ends there if the text does.  Tokens are read off backwards, from the end
    or from the last boundary that all open ones share, so long pieces are not held whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = {rank: word for word, rank in ranks.items()}
        self.widths = np.zeros(max(self.words, default=0) + 1, np.int64)
        self.widths[list(self.words)] = list(map(len, self.words.values()))
        self.children: dict[int, int] = {}
        self.token, self.grows, self.depth = [-1], [True], [0]
        for word, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(word, 1):
                self.grows[node] = True
                to = self.children.setdefault(node << 8 | byte, len(self.token))
                if to == len(self.token):
                    self.token.append(-1)
                    self.grows.append(False)
                    self.depth.append(depth)
                node = to
            self.token[node] = rank
        self.spines: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._reset()

    def _reset(self) -> None:
        self.follows: dict[int, bool] = {}
        self.states: list[tuple[int, ...]] = [(START << BITS,)]
        self.numbers = {self.states[0]: 0}
        #: By state and byte, in one number: the next state, then BITS bits for the token that may end there, plus 1.
        self.moves: dict[int, int] = {}
        #: The same for arrays, by a hash: which state and byte a place holds, and their transition.
        self.held, self.table = np.full(1 << SLOTS, -1), np.zeros(1 << SLOTS, np.int64)

    def merge(self, word: bytes, until: int = 1) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank, down to ``until`` parts."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _spine(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that touch the token's edge while it is built (side 0: left, -1: right),
        each with the rank of the merge that ends it.  Empty if BPE never builds the token."""
        found = self.spines.get((token, side))
        if found is None:
            found, part, ends = [], self.words[token], NEVER
            while self.merge(part) == [part]:
                found.append((part, ends))
                if len(part) == 1:
                    break
                part, ends = self.merge(part, 2)[side], self.ranks[part]
            self.spines[token, side] = found
        return found

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens apart: no two parts at the seam merge before
        both have gone into larger ones.  Of equal ranks the merge further left comes first."""
        edge, get = self._spine(right, 0), self.ranks.get
        if left != START:
            for a, a_ends in self._spine(left, -1):
                for b, b_ends in edge:
                    rank = get(a + b)
                    if rank is not None and rank < a_ends and rank <= b_ends:
                        return False
        return bool(edge)

    def _move(self, key: int) -> int:
        """Work out the transition from a state by a byte: the next state, and the last token of the
        encoding of all that was read."""
        number, byte = key >> 8, key & 255
        end, last, children, follows = [], -1, self.children, self.follows
        for bound in self.states[number]:
            at = bound & NODE
            node = children.get(at << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if last < 0 <= token:
                pair = bound >> BITS << BITS | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self._may_follow(bound >> BITS, token)
                if fits:
                    last = token
            if self.grows[node]:
                end.append(bound - at + node)
        end.append(last << BITS)
        move = self.moves[key] = self._number(tuple(end)) << BITS | last + 1
        return move

    def _number(self, state: tuple[int, ...]) -> int:
        to = self.numbers.setdefault(state, len(self.states))
        if to == len(self.states):
            self.states.append(state)
        return to

    def _settled(self, number: int, lasts: list[int]) -> int:
        """The last boundary that the encodings up to all open boundaries share."""
        ends = {len(lasts) - self.depth[bound & NODE] for bound in self.states[number]}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(self.words[lasts[end - 1]]))
        return ends.pop()

    def _read_off(self, lasts: list[int], at: int) -> list[int]:
        ids = []
        while at:
            last = lasts[at - 1]
            ids.append(last)
            at -= len(self.words[last])
        return ids[::-1]

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token itself stays whole."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(word) > BLOCK:
            return list(chain.from_iterable(self.stream(word[i:i + BLOCK] for i in range(0, len(word), BLOCK))))
        if len(self.moves) >= KEEP:
            self._reset()
        lasts: list[int] = []
        self._read(word, 0, lasts)
        return self._read_off(lasts, len(word))

    def _read(self, part: bytes, state: int, lasts: list[int]) -> int:
        """The state after ``part``; ``lasts`` gets the token that may end at each byte."""
        moves = self.moves
        for byte in part:
            key = state << 8 | byte
            move = moves.get(key) or self._move(key)
            state = move >> BITS
            lasts.append((move & NODE) - 1)
        return state

    def _moves_of(self, keys: np.ndarray) -> np.ndarray:
        """The transitions for an array of states and bytes."""
        slots = (keys * 0x9E3779B1 & 0xFFFFFFFF) >> 32 - SLOTS
        found = self.table[slots]
        missed = np.flatnonzero(self.held[slots] != keys)
        if len(missed):
            new, first, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            moves = np.array([self.moves.get(key) or self._move(key) for key in new.tolist()])
            found[missed] = moves[back]
            slots, last = np.unique(slots[missed[first]], return_index=True)  # a place holds one of its keys
            self.held[slots], self.table[slots] = new[last], moves[last]
        return found

    def encode_all(self, words: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each piece: :meth:`encode` for many short ones, which go through
        the states side by side."""
        for at in range(0, len(words), TOGETHER):
            yield from self._side_by_side(words[at:at + TOGETHER])

    def _side_by_side(self, words: list[bytes]) -> list[bytes]:
        if len(self.moves) >= KEEP:
            self._reset()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(words), np.uint8)
        order = np.argsort(-lengths, kind="stable")
        order = order[np.searchsorted(-lengths[order], -SHORT):]
        starts, sizes = (ends - lengths)[order], -lengths[order]
        lasts, states = np.zeros(len(data), np.int32), np.zeros(len(order), np.int64)
        for depth in range(-sizes[0] if len(order) else 0):
            count = np.searchsorted(sizes, -depth)
            at = starts[:count] + depth
            moves = self._moves_of(states[:count] << 8 | data[at])
            states[:count], lasts[at] = moves >> BITS, (moves & NODE) - 1
        whole = [i for i, word in enumerate(words) if word in self.ranks]  # a token itself stays whole
        lasts[ends[whole] - 1] = [self.ranks[words[i]] for i in whole]
        closes, at = np.zeros(len(data), bool), starts - sizes
        while len(at):
            closes[at - 1] = True
            at = at - self.widths[lasts[at - 1]]
            more = at > starts
            at, starts = at[more], starts[more]
        ids = lasts[closes].astype("<u4").tobytes()
        bounds = 4 * np.r_[0, np.cumsum(closes)][np.r_[0, ends]]
        found = [ids[a:b] for a, b in pairwise(bounds.tolist())]
        for i in np.flatnonzero(lengths > SHORT).tolist():
            found[i] = pack(f"<{len(long := self.encode(words[i]))}I", *long)
        return found

    def stream(self, parts: Iterable[bytes]) -> Iterator[list[int]]:
        """Token ids of one piece that comes in parts, as soon as no later byte can change them.
        Another piece may only start after its end."""
        if len(self.moves) >= KEEP:
            self._reset()
        state, lasts = 0, []
        for part in parts:
            state = self._read(part, state, lasts)
            if len(lasts) >= BLOCK:
                settled = self._settled(state, lasts)
                yield self._read_off(lasts, settled)
                del lasts[:settled]
                if len(self.moves) >= KEEP:
                    bounds = self.states[state]
                    self._reset()
                    state = self._number(bounds)
        yield self._read_off(lasts, len(lasts))


class Pieces(dict):
    """Encoded pieces by their text: little-endian 32-bit ids.  It starts afresh when full."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES:
            self.clear()
        ids = self[piece] = pack(f"<{len(ids := self.encode(piece))}I", *ids)
        return ids


class Encoder(dict):
    """Encodes texts through ``encode``, which gets pieces of the split pattern.

    A text can be cut before a space unless white space stands on both sides of it (or white
    space before and the end after): no piece goes across.  That is much faster than the pattern,
    and natural texts repeat most of what follows a space, so this keeps how it is encoded.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.pieces = Pieces(encode)

    keep = PIECES

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.keep:
            self.clear()
        word = part.rstrip(MARKS)
        if part.isalpha():
            ids = self.pieces.encode(" " + part)
            ids = pack(f"<{len(ids)}I", *ids)
        elif word.isalpha():
            ids = self[word] + self.pieces[part[len(word):]]
        elif "\n" in part and all(lines := part.split("\n")):
            ids = self.pieces["\n"].join([self[lines[0]], *map(self.bare, lines[1:])])
        else:
            ids = self.whole(" " + part)
        self[part] = ids
        return ids

    def bare(self, part: str) -> bytes:
        """The ids of what starts a text or line and is followed by white space or nothing."""
        word = part.rstrip(MARKS)
        if not word.isalpha():
            return self.whole(part)
        return self.pieces[word] + self.pieces[part[len(word):]] if len(word) < len(part) else self.pieces[word]

    def whole(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, splitter().findall(text)))

    def __call__(self, text: str, parts: list[str] | None = None) -> bytes:
        """The ids of ``text``; ``parts`` is what its spaces separate, if that is known."""
        if "  " in text or "\n " in text or OTHER_SPACE(text):
            return self.whole(text)
        first, *rest = parts or text.split(" ")
        return self.bare(first) + b"".join(map(self.__getitem__, rest))

    def together(self, words: list[str], mark: str) -> Iterator[bytes]:
        """The ids of each of the words, which are letters alone, after a space or line feed.
        A space belongs to the word; a line feed is a piece of its own and is left out."""
        for word in words:
            ids = self.pieces.encode(word if mark == "\n" else mark + word)
            yield pack(f"<{len(ids)}I", *ids)

    def learn(self, parts: Collection[str]) -> None:
        """Encode the new words among ``parts``, which stand after a space, or after the line feeds they start with."""
        new = [part for part in parts if part not in self]
        if len(self) + len(new) > self.keep:
            self.clear()
            new = parts
        words = [part for part in new if part.isalpha()]
        self.update(zip(words, self.together(words, " ")))
        after = {part.lstrip("\n") for part in new if part[:1] == "\n"}
        if len(self.pieces) + len(after) > PIECES:
            self.pieces.clear()
        after = [word for word in after if word.isalpha() and word not in self.pieces]
        self.pieces.update(zip(after, self.together(after, "\n")))

    def line(self, part: str) -> bytes:
        """The ids of line feeds and what follows them up to white space or the end of the text."""
        word = part.lstrip("\n")
        if not word:
            return self.pieces[part]
        feeds = self.pieces["\n"]  # the last is a piece of its own
        return (self.pieces[part[:-len(word) - 1]] + feeds if part[1] == "\n" else feeds) + self.bare(word)

    def column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; NULL is an empty one.

        The texts are cut before spaces and line feeds, many at once, and each different part is looked up once.
        Texts with other white space, or much of it in a row, and very long ones are encoded one by one.
        """
        texts = pc.fill_null(texts, "")
        blocks = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
        for at, to in pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]):
            block = texts[at:to]
            apart = pc.or_(pc.match_substring_regex(block, ODD_SPACE), pc.greater(pc.binary_length(block), BLOCK_BYTES))
            together = self._column(block.filter(pc.invert(apart)))
            for i, alone in enumerate(apart.to_pylist()):
                yield self(block[i].as_py()) if alone else next(together)

    def _column(self, texts: pa.Array) -> Iterator[bytes]:
        cut = pc.replace_substring(texts, "\n", " \n")
        for _ in range(2):  # line feeds in a row stay together; a match takes one on each side, hence twice
            cut = pc.replace_substring(cut, "\n \n", "\n\n")
        parts = pc.split_pattern(cut, " ")
        found = parts.values.dictionary_encode()
        # Words are looked up without the marks after them, so each is kept once.
        bare = pc.utf8_rtrim(found.dictionary, MARKS)
        marked = pc.or_(pc.not_equal(bare, found.dictionary), pc.starts_with(found.dictionary, "\n")).to_numpy(zero_copy_only=False)
        bare = bare.dictionary_encode()
        words, place = bare.dictionary.to_numpy(zero_copy_only=False).tolist(), bare.indices.to_numpy().copy()
        self.learn(words)
        ids = list(map(self.get, words))
        rest = np.flatnonzero(marked | np.fromiter((run is None for run in ids), bool, len(ids))[place])
        of = place[rest].tolist()
        place[rest] = np.arange(len(ids), len(ids) + len(rest))
        for i, part in zip(of, found.dictionary.take(pa.array(rest)).to_numpy(zero_copy_only=False)):
            if part[:1] == "\n":
                ids.append(self.line(part))
            elif (word := words[i]).isalpha():
                ids.append(self[word] + self.pieces[part[len(word):]])
            else:
                ids.append(self[part])
        # No space stands before the first part of a text.
        starts, first = parts.offsets.to_numpy(), len(ids)
        ids += map(self.bare, parts.values.take(parts.offsets[:-1]).to_pylist())
        which = place[found.indices.to_numpy()]
        which[starts[:-1]] = np.arange(first, len(ids))
        runs = pa.array(ids, pa.large_binary()).take(pa.array(which))
        _, ends, data = runs.buffers()
        ends = np.frombuffer(ends, np.int64)[starts].tolist()
        yield from (data[a:b].to_pybytes() for a, b in pairwise(ends))


class RankEncoder(Encoder):
    """Encodes through the transducer of a file of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        super().__init__(lambda piece: self.transducer.encode(piece.encode()))

    def rest(self) -> None:
        """Let go of what was learned if it is much: a worker that has encoded texts goes on to other tasks, which
        need the memory.  Small tasks leave what they learned to the next."""
        if len(self.transducer.moves) + len(self) + len(self.pieces) > BETWEEN:
            self.clear()
            self.pieces.clear()
            self.transducer.spines.clear()
            self.transducer._reset()
        pa.default_memory_pool().release_unused()

    def together(self, words: list[str], mark: str) -> Iterator[bytes]:
        before = "" if mark == "\n" else mark
        return self.transducer.encode_all([(before + word).encode() for word in words])


def load_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _ranges(chars: str) -> str:
    codes = np.array([ord(c) for c in chars])
    cuts = np.flatnonzero(np.diff(codes) != 1)
    firsts, lasts = codes[np.r_[0, cuts + 1]], codes[np.r_[cuts, len(codes) - 1]]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts, lasts))


@lru_cache(1)
def splitter() -> re.Pattern:
    r"""SPLIT for the standard library, which has no ``\p`` classes but is faster.

    The classes are read from the tokenizer library, since Unicode versions differ in them.
    """
    single = {bytes((i,)): i for i in range(256)}
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def members(pattern: str) -> str:
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        return _ranges(bytes(found.encode_ordinary(every)).decode())

    letter, number, space = members(r"\p{L}+"), members(r"\p{N}+"), members(r"\s+")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


@lru_cache(2)
def _encoder(path: str) -> RankEncoder:
    return RankEncoder(load_ranks(path))


def id_lists(texts: Iterable[bytes]) -> pa.ListArray:
    """An Arrow list of 32-bit ids for each run of their bytes."""
    runs = list(texts)
    ends = np.cumsum([0, *map(len, runs)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(runs), "<i4")))


def _encoded(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[pa.RecordBatch]:
    runs = encoder.column(batch.column(1))
    for at in range(0, batch.num_rows, ROWS):
        keys = batch.column(0)[at:at + ROWS]
        yield pa.RecordBatch.from_arrays([keys, id_lists(islice(runs, len(keys)))], ["key", "ids"])


def _encoding(ranks_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path)
        try:
            for batch in batches:
                yield from _encoded(batch, encoder)
                del batch  # before the next one is read
        finally:
            encoder.rest()

    return encode


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)``: the token ids of each row's whole text, an empty array for NULL.

    ``ranks_path`` must be readable on every executor.  Every row gives a row, also if it repeats another.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_encoding(ranks_path), f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_stream(ids: Iterable[Iterable[int]], token: dict[int, bytes]) -> Iterator[str]:
    """Text for blocks of ids as they arrive.  A character whose bytes are spread over blocks
    comes with the last of them; bytes that are not UTF-8 become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield machine.decode(b"".join(map(token.__getitem__, block)))
    yield machine.decode(b"", True)


@lru_cache(2)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: word for word, rank in load_ranks(path).items()}


def _decoding(ranks_path: str, block: int = 65536) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks_path)
        for batch in batches:
            texts = []
            for row in batch.column(1):
                all_ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, "i4")
                texts.append("".join(decode_stream(
                    (all_ids[i:i + block].tolist() for i in range(0, len(all_ids), block)), token)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["key", "ids", "text"])

    return decode


def decode_ids(encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids",
               block: int = 65536) -> DataFrame:
    """``(key, ids, text)``: the text that each row's ids stand for; NULL ids give an empty text."""
    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    return rows.mapInArrow(_decoding(ranks_path, block), f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key)


def round_trip(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, text)``: :func:`encode_texts` and :func:`decode_ids` in one pass, so a task needs one worker."""
    kind, encode, decode = docs.schema[key].dataType.simpleString(), _encoding(ranks_path), _decoding(ranks_path)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(lambda batches: decode(encode(batches)), f"key {kind}, ids array<int>, text string") \
               .withColumnRenamed("key", key)
