"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then questions and answers in
turn.  Its rows pass by once, in order.  For each state that the repaired
conversation can be in, the cheapest audit (the string of edits) so far is kept.
Audits share their beginnings as linked nodes.  Equally cheap ones are compared at
the first edit in which they differ, found by jumps over 1, 2, 4, ... nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
NAMES = {"u": b"user", "a": b"assistant"}
LEGAL = {"su", "ua", "au"}
# The state is the initial of the last role, or nothing at the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
PRIME, BASE = (1 << 61) - 1, 1_000_003
REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, repaired_sha256 string")


class Audit:
    """A string of edits: the last one, and nodes 1, 2, 4, ... edits before it."""

    __slots__ = ("edit", "size", "hash", "before")

    def __init__(self, edit: str = "", parent: Audit | None = None):
        self.edit, self.before = edit, []
        self.size = parent.size + 1 if parent else 0
        self.hash = (parent.hash * BASE + ord(edit)) % PRIME if parent else 0
        while parent:
            self.before.append(parent)
            jump = len(self.before) - 1
            parent = parent.before[jump] if jump < len(parent.before) else None

    def cut(self, size: int) -> Audit:
        """The first ``size`` edits."""
        node = self
        while node.size > size:
            node = node.before[(node.size - size).bit_length() - 1]
        return node

    def __str__(self) -> str:
        edits, node = [], self
        while node.before:
            edits.append(node.edit)
            node = node.before[0]
        return "".join(reversed(edits))


def same(a: Audit, b: Audit) -> bool:
    """Whether two audits of one size are equal; equal hashes are checked edit by edit."""
    if a.hash != b.hash:
        return False
    while a is not b and a.size:
        if a.edit != b.edit:
            return False
        a, b = a.before[0], b.before[0]
    return True


def precedes(a: Audit, b: Audit) -> bool:
    """Whether ``a`` comes first in ASCII order."""
    size = min(a.size, b.size)
    x, y = a.cut(size), b.cut(size)
    if same(x, y):
        return a.size < b.size
    for jump in reversed(range(len(x.before))):
        if jump < len(x.before) and not same(x.before[jump], y.before[jump]):
            x, y = x.before[jump], y.before[jump]
    return x.edit < y.edit


class Repair:
    """The cheapest way to one state: a cheaper beginning, one more edit and the ``line`` it writes.

    Most ways are soon beaten, so the audit and the digest of the lines wait until needed.
    """

    __slots__ = ("cost", "before", "edit", "line", "begun", "_audit", "_text")

    def __init__(self, cost: int, before: Repair | None, edit: str = "", line: tuple[bytes, ...] | None = None):
        self.cost, self.before, self.edit, self.line = cost, before, edit, line
        self.begun = line is not None or before is not None and before.begun
        self._audit = self._text = None

    @property
    def audit(self) -> Audit:
        if self._audit is None:
            self._audit = Audit(self.edit, self.before.audit) if self.before else Audit()
        return self._audit

    @property
    def text(self) -> hashlib._Hash:
        if self._text is None:
            self._text = self.before.text if self.before else hashlib.sha256()
            if self.line is not None:
                self._text = self._text.copy()
                for part in (b"\n" * self.before.begun, *self.line):
                    self._text.update(part)
        return self._text

    def settle(self) -> None:
        """Work out the audit and the digest, and let go of the texts behind them."""
        self._audit, self._text = self.audit, self.text
        self.before = self.line = None


def offer(ways: dict[str, Repair], state: str, way: Repair) -> None:
    known = ways.get(state)
    if known is None or way.cost < known.cost or way.cost == known.cost and precedes(way.audit, known.audit):
        ways[state] = way


def settled_ways(ways: dict[str, Repair]) -> dict[str, Repair]:
    """Add inserted turns, and drop ways that can't be the cheapest any more."""
    for _ in range(2):  # a question and an answer; more would only lead back
        for state, way in list(ways.items()):
            new = FOLLOWS[state][-1]
            if new not in ways or ways[new].cost >= way.cost + INSERT:
                offer(ways, new, Repair(way.cost + INSERT, way, "I", (NAMES[new], b":")))
    # After an answer all goes on as at the start or after a system turn, but for a
    # system turn that must be deleted.
    for state, ahead in (("", DELETE), ("s", 0)):
        if state in ways and ways[state].cost > ways["a"].cost + ahead:
            del ways[state]
    for way in ways.values():
        way.settle()
    return ways


def repair_rows(rows: Iterator[tuple[int | None, str, str]]) -> tuple:
    """The report of one conversation, given its rows (turn, role, text) in order."""
    ways = settled_ways({"": Repair(0, None)})
    seen: set[bytes] = set()
    blank = duplicate = truncated = illegal = distinct = 0
    first = last = before = None
    for turn, role, text in rows:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        initial = role[:1]
        illegal += before is not None and before + initial not in LEGAL
        before = initial
        name, body, shown = role.encode(), text.encode(), text.rstrip(SPACES)
        known = hashlib.blake2b(b"%d:%b%b" % (len(name), name, body), digest_size=16).digest()
        is_blank, is_copy = not shown, known in seen
        seen.add(known)
        cut_short = not is_blank and not is_copy and shown[-1] not in ENDINGS
        blank, duplicate, truncated = (blank + is_blank, duplicate + (is_copy and not is_blank),
                                       truncated + cut_short)
        after: dict[str, Repair] = {}
        for state, way in ways.items():
            offer(after, state, Repair(way.cost + DELETE, way, "D"))
            if not is_blank and not is_copy:
                cost = way.cost + UNFINISHED * cut_short
                if initial and initial in FOLLOWS[state]:
                    offer(after, initial, Repair(cost, way, "K", (name, b":", body)))
                new = FOLLOWS[state][-1]
                offer(after, new, Repair(cost + REROLE, way, "R", (NAMES[new], b":", body)))
        ways = settled_ways(after)
    best: dict[str, Repair] = {}
    for state in COMPLETE:
        if state in ways:
            offer(best, "", ways[state])
    way = best[""]
    gaps = 0 if first is None else last - first + 1 - distinct
    return (gaps, blank, duplicate, truncated, illegal, way.cost, str(way.audit), way.text.hexdigest())


def repair(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: what is wrong with its turns, and the cheapest repair.

    Rows count in the order of ``turn``, null first, then of ``role`` and ``text``; a null role or
    text is one space.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles may not follow each other.  A row is ``blank``, else a ``duplicate`` of an earlier
    one, else ``truncated`` where its text doesn't end in ``.``, ``!`` or ``?``.

    ``audit`` has an edit for each row, K to keep it, R to give it the role user or
    assistant (cost 3) or D to delete it (4), and I for each empty turn inserted (3).  Blank
    rows and duplicates are deleted; truncated rows that stay cost 3.  Of equally
    cheap audits the first in ASCII order counts.  ``repaired_sha256`` is the digest of the
    lines ``role:text`` after the repair.

    Rows are sorted within their partition and pass by one at a time, so a long
    conversation takes memory for its edits, not for its texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            kind = first.schema.field("conv_id").type
            rows = (row for batch in chain([first], batches) for at in range(0, batch.num_rows, 1000)
                    for row in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)))
            reports = ((conv_id, *repair_rows(row[1:] for row in own))
                       for conv_id, own in groupby(rows, key=lambda row: row[0]))
            for part in batched(reports, 1000):
                ids, *columns = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], names)

    space = F.lit(" ")
    known = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"),
                                 F.coalesce("text", space).alias("text"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(part.split()[0] for part in REPORT.split(", "))]
    return (known.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(run, f"conv_id {id_type}, {REPORT}"))
