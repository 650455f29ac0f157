"""Byte-pair encoding in linear time, from longest matches and pair checks.

Merging the best-ranked pair again and again costs a pass per merge.  The
same tokens come out of a left-to-right walk: a sequence of tokens is the
encoding of its bytes exactly if every two neighbours would also stand side
by side in the encoding of just their own bytes.  So the walk takes the
longest token that starts at a place, checks it against the token before it,
falls back to the next shorter one if they don't go together, and steps back
when none does.  Each place is given up at most once.  Longest tokens come
from an Aho-Corasick trie over the bytes read as Latin-1 characters, and the
answers for neighbouring tokens are remembered.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from typing import Any

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.llm.common import map_values
from patentlens.llm.merges import Merges, Recent

# The split pattern of the rank files: each match is encoded by itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and an id a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class BytePairEncoder(Merges):
    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.ids = [rank.to_bytes(4, "little") for rank in ranks.values()]
        self.trie = ahocorasick.Automaton()
        # For all beginnings of tokens: the longest token that they start with.
        self.longest: dict[str, int] = {}
        texts = [token.decode("latin-1") for token in self.tokens]
        numbers = {text: number for number, text in enumerate(texts)}
        for text, number in sorted(numbers.items()):
            self.trie.add_word(text, number)
            found = -1
            for end in range(1, len(text) + 1):
                found = self.longest[text[:end]] = numbers.get(text[:end], found)
        self.shorter = [self.longest.get(text[:-1], -1) for text in texts]
        self.reach = max(self.lengths)
        self.pieces = Recent()

    def split(self, piece: bytes) -> list[int]:
        """The walk over one piece: ``token`` is tried at ``place``."""
        text = piece.decode("latin-1")
        prefix, longest, shorter, lengths, reach = self.trie.longest_prefix, self.longest, self.shorter, self.lengths, self.reach
        together, count = self.pairs.get, len(lengths)
        given_up = set()
        tokens: list[int] = []
        place, last, token = 0, -1, longest[text[:prefix(text)]]
        while True:
            if token < 0:
                given_up.add(place)
                place -= lengths[last]
                token = shorter[tokens.pop()]
                last = tokens[-1] if tokens else -1
                continue
            end = place + lengths[token]
            fits = end not in given_up
            if fits and last >= 0:
                fits = together(last * count + token)
                if fits is None:
                    fits = self.go_together(last, token)
            if not fits:
                token = shorter[token]
                continue
            tokens.append(token)
            if end == len(text):
                return tokens
            rest = text[end:end + reach]
            place, last, token = end, token, longest[rest[:prefix(rest)]]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers."""
        known = self.pieces.recall(piece)
        if known is None:
            content = piece.encode()
            rank = self.ranks.get(content)
            known = b"".join([self.ids[token] for token in self.split(content)]) if rank is None else rank.to_bytes(4, "little")
            if len(piece) <= 64:
                self.pieces.keep(piece, known)
        return known

    def encode(self, text: str) -> bytes:
        known = self.pieces.get
        return b"".join([known(piece) or self.encode_piece(piece) for piece in SPLITTER.findall(text)])


SPLITTER = regex.compile(SPLIT)


def load_ranks(path: str) -> bytes:
    """The content of a rank file, read on the machine that starts the job."""
    with open(path, "rb") as file:
        return file.read()


def tokens_by_id(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def shared_by_tasks(docs: DataFrame, ranks: bytes, build: Callable[[dict[bytes, int]], Any]) -> Callable[[], Any]:
    """A function for tasks that returns what ``build`` makes of these ranks.

    The broadcast dictionary lives as long as a Python worker process, so its
    tasks share one encoder and what that has remembered.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def built() -> Any:
        held = shared.value
        if "built" not in held:
            held["built"] = build(read_ranks(held["ranks"]))
        return held["built"]
    return built


def encode_texts(docs: DataFrame, ranks: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``ids``: the token ids of the text as
    little-endian unsigned 32-bit integers.  A null text encodes like an
    empty one, to no tokens."""
    shared = shared_by_tasks(docs, ranks, BytePairEncoder)

    def start():
        encoder = shared()
        return lambda texts: (None, [[encoder.encode(value or "") for value in texts]])

    return map_values(docs, keep, F.col(text), [T.StructField("ids", T.BinaryType())], start)


def decode_ids(encoded: DataFrame, ranks: bytes, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` with ``decoded``: the UTF-8 bytes of the tokens."""
    shared = shared_by_tasks(encoded, ranks, tokens_by_id)

    def start():
        token = shared().__getitem__
        return lambda batch: (None, [[b"".join(map(token, memoryview(value or b"").cast("I"))) for value in batch]])

    return map_values(encoded, keep, F.col(ids), [T.StructField("decoded", T.BinaryType())], start)
