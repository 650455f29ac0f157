"""Which tokens of a byte-pair vocabulary can stand side by side.

An encoding joins the best-ranked neighbours again and again.  A sequence of
tokens is the encoding of its text exactly if every two neighbours would also
stand side by side in the encoding of just their own text.  So all questions
about an encoding come down to pairs of tokens, and there are few of them.
"""

from __future__ import annotations

from typing import Any

# Remembered entries per generation; see Recent.
MEMORY = 100_000


class Recent(dict):
    """A memory of bounded size that keeps what is in use.

    When it is full, its entries become the old generation and those of the
    last one go.  ``recall`` brings an old entry back."""

    def __init__(self, size: int = MEMORY):
        super().__init__()
        self.size = size
        self.old: dict = {}

    def recall(self, key: Any) -> Any:
        value = self.old.get(key)
        if value is not None:
            self.keep(key, value)
        return value

    def keep(self, key: Any, value: Any) -> None:
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value


class Merges:
    """The joins of one vocabulary: ``ranks`` maps its tokens, all ``bytes`` or
    all ``str``, to the order in which they are joined.  Tokens are numbered as
    they stand in it."""

    def __init__(self, ranks: dict):
        self.ranks = ranks
        self.tokens = list(ranks)
        self.lengths = [len(token) for token in self.tokens]
        self.pairs = Recent(200_000)  # about as many as occur in practice
        self.edges = Recent(20_000), Recent(20_000)

    def merge(self, piece: Any, least: int = 1) -> list:
        """The definition: join the best-ranked neighbours, the leftmost of
        equals, until ``least`` parts or no joinable ones are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        none = float("inf")
        while len(parts) > least:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1))
            if rank == none:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: Any, side: int) -> list[tuple]:
        """What stands at the token's left (0) or right (-1) edge while it is
        being joined, last state first: (part, its rank, rank of the join that
        ends it).  Empty if the ranks don't rise from join to join."""
        known = self.edges[side]
        states = known.get(token)
        if states is None:
            states = known.recall(token)
        if states is None:
            own = self.ranks.get(token, -1) if len(token) > 1 else -1
            states = [(token, own, float("inf"))]
            if len(token) > 1:
                halves = self.merge(token, 2)
                inner = self.edge(halves[side], side)
                other = self.edge(halves[-1 - side], side)
                if not inner or not other or max(inner[0][1], other[0][1]) >= own:
                    states = []
                else:
                    states += [(inner[0][0], inner[0][1], own), *inner[1:]]
            known.keep(token, states)
        return states

    def go_together(self, left: int, right: int) -> bool:
        """Whether the text of both tokens encodes to just these two."""
        pair = left * len(self.tokens) + right
        known = self.pairs.get(pair)
        if known is None:
            known = self.pairs.recall(pair)
        if known is None:
            known = self.stay_apart(self.tokens[left], self.tokens[right])
            self.pairs.keep(pair, known)
        return known

    def stay_apart(self, left: Any, right: Any) -> bool:
        """Two tokens are parted if a part at the right edge of one and a part
        at the left edge of the other exist at the same time and join before
        either is joined with its own side."""
        lefts, rights = self.edge(left, -1), self.edge(right, 0)
        if not lefts or not rights:
            return self.merge(left + right) == [left, right]
        for a, a_rank, a_end in lefts:
            for b, b_rank, b_end in rights:
                if b_rank < a_end and a_rank <= b_end:
                    join = self.ranks.get(a + b)
                    if join is not None and join < a_end and join <= b_end:
                        return False
        return True
