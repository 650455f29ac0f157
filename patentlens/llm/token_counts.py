"""How many tokens every beginning of a text has, counted in one pass.

The encoding of a text's first n characters ends with one certain token, and
what stands before that token is the encoding of the characters before it.  So
the last token and the number of tokens of each prefix follow from those of
shorter prefixes: among the tokens that end at a place, the right one is the
one that can stand next to the last token of the prefix before it.

The counts are kept as one signed byte a character, the difference to the
prefix that is one character shorter (a character can join tokens, so counts
also fall).  Where to cut a text for a token budget, and what any prefix costs,
is then read off without encoding anything again.

The vocabulary is that of a piece model: spaces become ``▁``, one ``▁`` comes
first, and characters without a piece count as their bytes.  No begin or end
token is counted.  A null text counts like an empty one, as no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.llm.common import map_values
from patentlens.llm.merges import Merges, Recent

SPACE = "▁"
# Stretches of spaces, then signs, then letters and digits.  No piece holds
# them in another order, so the tokens of one don't depend on the next.
WORD = re.compile(rf"{SPACE}*+(?:[^{SPACE}\w]|[_²])*+[^\W_²]*+")
# Characters of one word that are worked on at the same time.
SEGMENT = 1_000_000


def load_pieces(path: str) -> dict[str, float]:
    """The pieces of a model file and the order in which they are joined, read
    on the machine that starts the job.

    Raises for models that rewrite texts or can't encode every character."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    probe = " É ﬁ\t x  Ａ\n"
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{path} changes texts before it encodes them")
    ids = range(model.get_piece_size())
    if not any(model.is_byte(i) for i in ids):
        raise ValueError(f"{path} has no tokens for single bytes")
    pieces = {model.id_to_piece(i): -model.get_score(i) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if not all(WORD.fullmatch(piece) for piece in pieces):
        raise ValueError(f"{path} has pieces that span words")
    merge = Merges(pieces).merge
    return {piece: rank for piece, rank in pieces.items() if merge(piece) == [piece]}


class PrefixCounter(Merges):
    def __init__(self, ranks: dict[str, float]):
        super().__init__(ranks)
        self.trie = ahocorasick.Automaton()
        for number, piece in enumerate(self.tokens):
            self.trie.add_word(piece, number)
        self.trie.make_automaton()
        self.reach = max(self.lengths)
        self.words = Recent()

    def steps_of_word(self, word: str) -> Iterator[bytes]:
        """The step of the count at each character, a segment at a time."""
        together, lengths, pieces = self.pairs.get, self.lengths, len(self.tokens)
        last, count = [-1], [0]  # of the prefixes from length ``base`` on; -1: no piece ends there
        base = 0
        for begin in range(0, len(word), SEGMENT):
            segment = word[base:begin + SEGMENT]
            done = filled = begin - base
            for at, token in self.trie.iter(segment):
                if at < filled:
                    continue
                if at > filled:
                    self.pass_unknown(segment, last, count, at)
                    filled = at
                start = at + 1 - lengths[token]
                before = last[start]
                if before >= 0:
                    fits = together(before * pieces + token)
                    if fits is None:
                        fits = self.go_together(before, token)
                    if not fits:
                        continue
                last.append(token)
                count.append(count[start] + 1)
                filled = at + 1
            self.pass_unknown(segment, last, count, len(segment))
            yield bytes([(after - before) & 255 for before, after in zip(count[done:], count[done + 1:])])
            base += max(0, len(last) - 1 - self.reach)
            last, count = last[-1 - self.reach:], count[-1 - self.reach:]

    @staticmethod
    def pass_unknown(segment: str, last: list[int], count: list[int], end: int) -> None:
        """Count characters that no piece holds by their bytes, up to ``end``."""
        for character in segment[len(last) - 1:end]:
            count.append(count[-1] + len(character.encode()))
            last.append(-1)

    def steps(self, text: str) -> bytes:
        """One signed byte a character: how the number of tokens changes."""
        if not text:
            return b""
        known, found = self.words.get, []
        for word in WORD.findall(SPACE + text.replace(" ", SPACE)):
            steps = known(word) or self.words.recall(word)
            if steps is None:
                steps = b"".join(self.steps_of_word(word))
                if len(word) <= 64:
                    self.words.keep(word, steps)
            found.append(steps)
        joined = b"".join(found)
        # The space put before the text belongs to its first character.
        first = int.from_bytes(joined[:1], signed=True) + int.from_bytes(joined[1:2], signed=True)
        return first.to_bytes(1, signed=True) + joined[2:]


def running_counts(steps: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(characters before, token counts of the prefixes that end in the block)"""
    total = 0
    for begin in range(0, len(steps), SEGMENT):
        counts = total + np.cumsum(np.frombuffer(steps, np.int8, min(SEGMENT, len(steps) - begin), begin), dtype=np.int64)
        yield begin, counts
        total = counts[-1]


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    longest = 0
    for begin, counts in running_counts(steps):
        fitting = np.flatnonzero(counts <= budget)
        if fitting.size:
            longest = begin + int(fitting[-1]) + 1
    return longest


def count_prefix_tokens(docs: DataFrame, pieces: dict[str, float], keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``n_tokens`` and ``token_steps``, the steps of
    the count from prefix to prefix."""
    shared = docs.sparkSession.sparkContext.broadcast({"pieces": pieces})

    def start():
        held = shared.value  # lives as long as the worker process
        if "counter" not in held:
            held["counter"] = PrefixCounter(held["pieces"])
        steps = held["counter"].steps

        def compute(texts):
            found = [steps(value or "") for value in texts]
            return None, [[int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in found], found]
        return compute

    return map_values(docs, keep, F.col(text), [T.StructField("n_tokens", T.LongType()),
                                                T.StructField("token_steps", T.BinaryType())], start)


def fit_to_budget(counted: DataFrame, budget: int, keep: list[str], steps: str = "token_steps") -> DataFrame:
    """The columns ``keep`` with ``fitting_chars``: how many characters of the
    text can stay for it to have at most ``budget`` tokens."""
    def start():
        return lambda batch: (None, [[longest_prefix(value or b"", budget) for value in batch]])

    return map_values(counted, keep, F.col(steps), [T.StructField("fitting_chars", T.LongType())], start)
