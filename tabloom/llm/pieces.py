"""Convert texts piece by piece, with every distinct piece converted once."""

from __future__ import annotations

import re
from collections.abc import Callable

# Byte-level tokenizers start a new word at any space that other text follows, and
# between letters and punctuation; texts may be cut there without a change to their tokens.
BEFORE_WORD = re.compile(r"(?= \S)")
SPARE_SPACE = re.compile(r" (?!\S)")
MARKS = ".,;:!?"
PIECES_KEPT = 500_000


def cut(text: str) -> list[str]:
    """The pieces of a text; all but the first follow a space, which is left out."""
    if SPARE_SPACE.search(text):
        head, *tail = BEFORE_WORD.split(text)
        return [head, *(p[1:] for p in tail)]
    return text.split(" ")


class Pieces:
    """Remembers what pieces become: ``kept`` of them, and for a while those of one batch.

    ``convert`` turns a list of strings into a list of bytes.
    """

    def __init__(self, convert: Callable[[list[str]], list[bytes]], kept: int = PIECES_KEPT):
        self.convert, self.kept = convert, kept
        self.known: dict[str, bytes] = {}  # by the piece without the space before it
        self.marks = dict(zip(MARKS, convert(list(MARKS))))

    def _learn(self, pieces: set[str], heads: list[str]) -> tuple[list[str], list[bytes]]:
        """Convert ``heads`` and what is new in ``pieces``; the new ones and the heads' results."""
        new = list(pieces - self.known.keys())
        marked = [p for p in new if p[-1:] in self.marks and p[:-1].isalpha()]
        words = list({p[:-1] for p in marked}.union(new).difference(marked, self.known))
        converted = self.convert([*(f" {w}" for w in words), *heads])
        self.known.update(zip(words, converted))
        self.known.update([(p, self.known[p[:-1]] + self.marks[p[-1]]) for p in marked])
        return [*words, *marked], converted[len(words):]

    def join(self, texts: list[str]) -> list[bytes]:
        """For each text, the joined results of its pieces."""
        heads, pieces = [], set()
        for text in texts:
            head, *tail = cut(text)
            heads.append(head)
            pieces.update(tail)
        new, results = self._learn(pieces, heads)
        known = self.known.__getitem__
        # Cutting again costs less memory than keeping every piece of a batch.
        result = [head + b"".join(map(known, cut(text)[1:])) for head, text in zip(results, texts)]
        if len(self.known) > self.kept:
            for piece in new:
                del self.known[piece]
        return result
