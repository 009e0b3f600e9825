"""Repair of chat transcripts whose roles don't alternate, with the cheapest edits.

Rows of a conversation are kept, deleted, given another role, or preceded by inserted empty ones,
until the roles follow an order such as "an optional system turn, then user and assistant in turn".
Blank and repeated rows must go; a row that ends in the middle of a sentence may stay at a price.

A backward pass finds the least cost from every row and role on.  Often several edit lists cost the
same, and the one that comes first as text is taken.  It is found by prefix doubling: the places in
all conversations are ranked by their next edit, then by their next two, four and so on, each round
joining the ranks of two halves.  The ranks settle every choice, and doubled pointers then read the
edits of all conversations at once.

A task holds a few numbers for each row of the conversations that it ranks.  Texts pass through it
in order and are never held together, so a very long conversation costs time but little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keelson.llm.groups import group_starts, whole_groups
from keelson.llm.words import runs

DELETE_COST, REROLE_COST, INSERT_COST, CUT_COST = 4, 3, 3, 3
#: Edits in the order of their letters; a place after the last row has none.
EDITS = "\0DIKR"
_END, _DELETE, _INSERT, _KEEP, _REROLE = range(5)
_FAR = 1 << 40
_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class RoleOrder:
    """Which roles may follow each other, by their first letters.

    ``after[""]`` lists the roles that may begin a conversation.  An empty conversation is in order.
    ``made`` names the roles that an edit may give a row.
    """

    after: tuple[tuple[str, str], ...] = (("", "su"), ("s", "u"), ("u", "a"), ("a", "u"))
    last: str = "a"
    made: tuple[str, ...] = ("assistant", "user")

    @property
    def letters(self) -> str:
        """The letter of each state; state 0 is the beginning."""
        return "\0" + "".join(sorted({x for _, following in self.after for x in following}))

    def allowed(self) -> np.ndarray:
        """Whether the second state may follow the first."""
        out = np.zeros((len(self.letters),) * 2, dtype=bool)
        for before, following in self.after:
            for letter in following:
                out[self.letters.index(before or "\0"), self.letters.index(letter)] = True
        return out

    def made_states(self) -> list[int]:
        return sorted(self.letters.index(role[0]) for role in self.made)


CHAT = RoleOrder()


@dataclass
class _Arcs:
    """One kind of edit from every place and state: whether it is on a cheapest path, and to where."""

    letter: int
    best: np.ndarray
    target: np.ndarray


def _costs(
    first: np.ndarray, counts: np.ndarray, role: np.ndarray, doomed: np.ndarray, cut: np.ndarray, order: RoleOrder
) -> np.ndarray:
    """Least cost from each place and state to the end of its conversation.

    A conversation of n rows has n + 1 places: before each row and after the last.
    """
    allowed, made = order.allowed(), order.made_states()
    states = len(allowed)
    costs = np.full((len(role) + len(counts), states), _FAR, dtype=np.int64)
    by_length = np.argsort(-counts, kind="stable")
    lengths = counts[by_length]
    last_place = (first + counts + np.arange(len(counts)))[by_length]
    last_row = (first + counts)[by_length]
    ends = np.array([0 if q == 0 or order.letters[q] in order.last else _FAR for q in range(states)])
    for back in range(int(lengths.max(initial=0)) + 1):
        n = int(np.searchsorted(-lengths, -back, side="right"))
        place, row = last_place[:n] - back, last_row[:n] - back
        if not back:
            here = np.tile(ends, (n, 1))
        else:
            after, kept, extra = costs[place + 1], role[row], CUT_COST * cut[row]
            here = after + DELETE_COST
            keep = np.where(doomed[row] | (kept == 0), _FAR, after[np.arange(n), kept] + extra)
            for q in range(states):
                np.minimum(here[:, q], np.where(allowed[q, kept], keep, _FAR), out=here[:, q])
                for to in made:
                    if allowed[q, to]:
                        rerole = np.where(doomed[row], _FAR, after[:, to] + REROLE_COST + extra)
                        np.minimum(here[:, q], rerole, out=here[:, q])
        for _ in range(states):
            for q in range(states):
                for to in made:
                    if allowed[q, to]:
                        np.minimum(here[:, q], here[:, to] + INSERT_COST, out=here[:, q])
        costs[place] = here
    return costs


def _cheapest_arcs(
    costs: np.ndarray, place: np.ndarray, role: np.ndarray, doomed: np.ndarray, cut: np.ndarray, order: RoleOrder
) -> list[_Arcs]:
    """The edits on cheapest paths; ``place`` is that of each row.  Nodes are place * states + state."""
    allowed, made = order.allowed(), order.made_states()
    states = len(allowed)
    nodes = np.arange(costs.size).reshape(costs.shape)

    def arcs(letter: int, price: np.ndarray, open_: np.ndarray, to: np.ndarray) -> _Arcs:
        best, target = np.zeros(costs.shape, dtype=bool), np.zeros(costs.shape, dtype=np.int64)
        best[place] = open_ & (costs[place] == price[:, None] + costs.ravel()[to])
        target[place] = to
        return _Arcs(letter, best.ravel(), target.ravel())

    flat = np.zeros(len(place), dtype=np.int64)
    found = [arcs(_DELETE, flat + DELETE_COST, np.ones((len(place), states), dtype=bool), nodes[place + 1])]
    kept = np.broadcast_to((nodes[place + 1, role])[:, None], (len(place), states))
    may_keep = allowed[:, role].T & ~(doomed | (role == 0))[:, None]
    found.append(arcs(_KEEP, CUT_COST * cut, may_keep, kept))
    for to in made:
        there = np.broadcast_to(nodes[place + 1, to][:, None], (len(place), states))
        found.append(arcs(_REROLE, REROLE_COST + CUT_COST * cut, allowed[:, to] & ~doomed[:, None], there))
        here = np.broadcast_to(nodes[:, to][:, None], costs.shape)
        best = allowed[:, to] & (costs == INSERT_COST + costs[:, to][:, None])
        found.append(_Arcs(_INSERT, best.ravel(), here.ravel()))
    return found


def _ranks(arcs: list[_Arcs], states: int) -> np.ndarray:
    """Rank of each node by the first of its cheapest edit lists.

    Edits with one letter may lead to several states, so a node keeps all states that its first list
    of 1, 2, 4 ... letters can end in; they share a place, since the letters tell how many rows are used.
    """
    nodes = len(arcs[0].best)
    rank = np.full(nodes, _REROLE + 1)
    for a in arcs:
        np.minimum(rank, np.where(a.best, a.letter, _REROLE + 1), out=rank)
    rank[rank > _REROLE] = _END
    place, ending = np.arange(nodes) // states, 1 << (np.arange(nodes) % states)
    ending[rank != _END] = 0
    for a in arcs:
        first = a.best & (rank == a.letter)
        place[first] = a.target[first] // states
        ending[first] |= 1 << (a.target[first] % states)
    while True:
        following = np.full(nodes, nodes)
        for q in range(states):
            np.minimum(following, np.where(ending >> q & 1, rank[place * states + q], nodes), out=following)
        if not following.any():
            return rank
        to, reached = place.copy(), np.zeros(nodes, dtype=np.int64)
        for q in range(states):
            middle = place * states + q
            least = (ending >> q & 1).astype(bool) & (rank[middle] == following)
            to[least] = place[middle[least]]
            reached[least] |= ending[middle[least]]
        place, ending = to, reached
        # Only the end has rank 0 in every round.
        rank = np.unique(rank * np.int64(nodes + 1) + following, return_inverse=True)[1]


@dataclass
class Edits:
    """The edits of several conversations; those of conversation i are first[i] .. first[i + 1]."""

    first: np.ndarray
    letters: np.ndarray
    states: np.ndarray
    cost: np.ndarray


def cheapest_edits(
    counts: np.ndarray, role: np.ndarray, doomed: np.ndarray, cut: np.ndarray, order: RoleOrder = CHAT
) -> Edits:
    """The first of the cheapest edit lists of every conversation.

    Conversations lie end to end and have ``counts`` rows; ``role`` is the state of a row's role (0: none
    that fits), ``doomed`` rows must go and ``cut`` ones cost more to keep.
    """
    first = np.cumsum(counts) - counts
    costs = _costs(first, counts, role, doomed, cut, order)
    states = costs.shape[1]
    place = np.arange(len(role)) + np.repeat(np.arange(len(counts)), counts)
    arcs = _cheapest_arcs(costs, place, role, doomed, cut, order)
    rank = _ranks(arcs, states)
    nodes = np.arange(costs.size)
    letter, onward, least = np.zeros(costs.size, np.int64), nodes.copy(), np.full(costs.size, _FAR * 4)
    for a in arcs:
        key = a.letter * np.int64(costs.size + 1) + rank[a.target]
        better = a.best & (key < least)
        letter[better], onward[better], least[better] = a.letter, a.target[better], key[better]
    # Pointers over 1, 2, 4 ... edits, and how many edits lie ahead.
    hops, steps = [onward], (letter != _END).astype(np.int64)
    while not np.array_equal(further := hops[-1][hops[-1]], hops[-1]):
        steps = steps + steps[hops[-1]]
        hops.append(further)
    start = (first + np.arange(len(counts))) * states
    lengths = steps[start]
    at = np.repeat(start, lengths)
    edit = runs(np.zeros(len(counts), np.int64), lengths)
    for k, hop in enumerate(hops):
        ahead = (edit >> k & 1).astype(bool)
        at[ahead] = hop[at[ahead]]
    return Edits(np.concatenate([[0], np.cumsum(lengths)]), letter[at], hops[0][at] % states, costs.ravel()[start])


AUDIT_FIELDS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"
)


def _per_group(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]


def _audits(order: RoleOrder) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Faults and edits of each conversation, from rows in order."""
    allowed = order.allowed()
    state_of = np.zeros(128, dtype=np.int64)
    for state, letter in enumerate(order.letters[1:], 1):
        state_of[ord(letter)] = state
    letters = np.array(list("-" + order.letters[1:]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            starts = group_starts(table["conv_id"])
            counts = np.diff(starts)
            group = np.repeat(np.arange(len(counts)), counts)
            initial = table["initial"].to_numpy()
            role = state_of[np.where(initial < 128, initial, 0)]
            blank, cut = table["blank"].to_numpy(), table["cut"].to_numpy()
            one, two = table["one"].to_numpy(), table["two"].to_numpy()
            same = np.lexsort((two, one, group))
            repeat = np.zeros(len(same), dtype=bool)
            again = (np.diff(group[same]) == 0) & (np.diff(one[same]) == 0) & (np.diff(two[same]) == 0)
            repeat[same[1:]] = again
            repeat &= ~blank
            cut = cut & ~blank & ~repeat
            neighbours = np.diff(group) == 0
            wrong = np.zeros(len(role), dtype=bool)
            wrong[1:] = neighbours & ~(allowed[role[:-1], role[1:]] & (role[:-1] != 0))
            known = table["turn"].is_valid().to_numpy()
            number = table["turn"].fill_null(0).to_numpy()
            new = known.copy()
            new[1:] &= ~(neighbours & known[:-1] & (np.diff(number) == 0))
            low = np.minimum.reduceat(np.where(known, number, np.iinfo(np.int64).max), starts[:-1])
            high = np.maximum.reduceat(np.where(known, number, np.iinfo(np.int64).min), starts[:-1])
            some = _per_group(known, starts) > 0
            with np.errstate(over="ignore"):
                gaps = np.where(some, high - low + 1 - _per_group(new, starts), 0)
            edits = cheapest_edits(counts, role, blank | repeat, cut, order)
            audit = "".join(np.array(list(EDITS))[edits.letters])
            roles = "".join(letters[edits.states])
            spans = list(zip(edits.first[:-1].tolist(), edits.first[1:].tolist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    table["conv_id"].combine_chunks().take(pa.array(starts[:-1])),
                    pa.array(gaps),
                    *(pa.array(_per_group(x, starts)) for x in (blank, repeat, cut, wrong)),
                    pa.array(edits.cost),
                    pa.array([audit[a:b] for a, b in spans], pa.string()),
                    pa.array([roles[a:b] for a, b in spans], pa.string()),
                ],
                names=["conv_id", *(x.split()[0] for x in AUDIT_FIELDS.split(", "))],
            )

    return find


def _in_order() -> list[Column]:
    """Rows of a turn that are no copies of each other go by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _plain(turns: DataFrame) -> DataFrame:
    """The columns in use; an absent role or text counts as one space."""
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)


def audit(turns: DataFrame, order: RoleOrder = CHAT) -> DataFrame:
    """Faults and edits of every conversation: conv_id and AUDIT_FIELDS.

    ``turns`` has conv_id, turn, role and text.  ``gaps`` counts absent turn numbers, ``illegal``
    neighbours whose roles may not follow each other; each row counts as blank, duplicate or truncated,
    the first that applies.  ``audit`` holds the first letter of each edit (Delete, Insert, Keep, Rerole),
    ``roles`` the first letter of the role after it.  Rows without a turn number come first; a
    null conv_id is a conversation of its own; an empty table gives an empty result.
    """
    rows = _plain(turns)
    ending = F.rtrim(F.col("text"), F.lit(_SPACE))
    facts = rows.select(
        "conv_id", "turn", "role", "text",
        F.ascii("role").cast("long").alias("initial"),
        (ending == "").alias("blank"),
        (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.xxhash64("role", "text").alias("one"),
        F.xxhash64(F.lit(1), "text", "role").alias("two"),
    )
    sorted_ = facts.repartition("conv_id").sortWithinPartitions("conv_id", *_in_order()).drop("role", "text")
    conv = turns.schema["conv_id"].dataType.simpleString()
    return sorted_.mapInArrow(_audits(order), f"conv_id {conv}, {AUDIT_FIELDS}")


def _repaired_rows(order: RoleOrder, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, plan) where a conversation begins, then (conv_id, None, edit, role, text) for each row left.

    Each conversation's plan comes before its rows, which follow in order.
    """
    role_of = {role[0]: role for role in order.made}
    edits, roles, at, tail = "", "", 0, 0
    for batch in batches:
        for conv, plan, role, text in zip(
            *(batch.column(c).to_pylist() for c in ("conv_id", "plan", "role", "text")), strict=True
        ):
            if plan is not None:
                edits, roles, at = plan["audit"], plan["roles"], 0
                tail = len(edits.rstrip("I"))
                yield conv, plan
                continue
            while edits[at] == "I":
                yield conv, None, "I", role_of[roles[at]], ""
                at += 1
            if edits[at] != "D":
                yield conv, None, edits[at], role if edits[at] == "K" else role_of[roles[at]], text
            at += 1
            while tail <= at < len(edits):
                yield conv, None, "I", role_of[roles[at]], ""
                at += 1


def _with_plans(turns: DataFrame, order: RoleOrder) -> DataFrame:
    """Every conversation's plan followed by its rows."""
    plans = audit(turns, order)
    plan = F.struct(*[F.col(x.split()[0]) for x in AUDIT_FIELDS.split(", ")])
    rows = plans.select("conv_id", plan.alias("plan")).unionByName(_plain(turns), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("plan").isNull(), *_in_order()).select("conv_id", "plan", "role", "text")


def _batches_of(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length and size."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if len(held) >= 10_000 or total > 1 << 24:
            yield _batch(held, schema)
            held, total = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
        schema=schema)


def _schema(turns: DataFrame, fields: str) -> T.StructType:
    """conv_id as in the input, and further fields."""
    schema = T.StructType().add("conv_id", turns.schema["conv_id"].dataType)
    for field in fields.split(", "):
        schema.add(*field.split())
    return schema


def repair(turns: DataFrame, order: RoleOrder = CHAT) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), edit, role, text.

    Handles rows as :func:`audit` does.
    """
    schema = _schema(turns, "place long, edit string, role string, text string")
    arrow = to_arrow_schema(schema)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conv, plan, *row in _repaired_rows(order, batches):
            if plan is None:
                yield conv, place, *row
            place = 0 if plan is not None else place + 1

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches_of(placed(batches), arrow, lambda row: len(row[-1]))

    return _with_plans(turns, order).mapInArrow(write, schema)


def repair_report(turns: DataFrame, order: RoleOrder = CHAT) -> DataFrame:
    """The columns of :func:`audit` and ``repaired_sha256`` for every conversation.

    The hash runs over the repaired rows as ``role:text``, joined by line breaks.
    """
    schema = _schema(turns, f"{AUDIT_FIELDS}, repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        head, digest, separator = None, hashlib.sha256(), b""
        for conv, plan, *row in _repaired_rows(order, batches):
            if plan is None:
                digest.update(separator + f"{row[1]}:{row[2]}".encode())
                separator = b"\n"
                continue
            if head:
                yield *head, digest.hexdigest()
            head, digest, separator = (conv, *plan.values()), hashlib.sha256(), b""
        if head:
            yield *head, digest.hexdigest()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches_of(hashed(batches), arrow, lambda row: len(row[-3]))

    return _with_plans(turns, order).mapInArrow(write, schema)
