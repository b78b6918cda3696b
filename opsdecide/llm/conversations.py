"""Repair of conversations whose turns are blank, repeated, cut off or out of order, at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from opsdecide.llm.ordered import stretches

WHITE = " \t\n\x0b\x0c\r"
INITIALS = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
FAULTS = (None, "truncated", "blank", "duplicate")

# What a conversation may look like so far: nothing, a system turn, or a last turn by the user or the assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SPOKEN = ("user", "user", "assistant", "user")   # role of a turn that is inserted or changed there
IN_ORDER = ("su", "ua", "au")

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SLICE_CHARS, SLICE_ROWS = 4 << 20, 10_000


class Costs(NamedTuple):
    """K keeps a turn for nothing, R changes its role to user or assistant, D deletes it, I inserts an empty one.

    Blank and repeated turns must go; a truncated turn that stays costs ``truncated`` more.
    """

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Editor:
    """Cheapest edits of a conversation, of equally cheap ones the alphabetically first.

    Each turn is one byte: its role's initial and its fault.  Works as Hirschberg's alignment does: the costs of
    reaching each of the four states from the front and from the back meet in the middle, which settles the state
    there and leaves two halves to solve alone.  So nothing is kept but the turns, the edits and a few costs.
    """

    def __init__(self, costs: Costs = Costs()):
        self.costs = costs
        self.steps = [[self._step(code, state) for state in range(4)] for code in range(16)]
        self.forward = lru_cache(maxsize=None)(self._forward)
        self.backward = lru_cache(maxsize=None)(self._backward)

    def _inserts(self, state: int):
        """The states that inserted turns lead to, with their cost and letters."""
        for n in range(4):
            yield state, n * self.costs.insert, "I" * n
            state = NEXT[state, SPOKEN[state][0]]

    def _step(self, code: int, start: int) -> dict[int, tuple[int, str]]:
        """Cost and letters of the best way over one turn, for every state it can lead to."""
        fault, initial = divmod(code, 4)
        ways = []
        for state, cost, letters in self._inserts(start):
            ways.append((cost + self.costs.delete, letters + "D", state))
            if fault in (SOUND, TRUNCATED):
                cost += self.costs.truncated if fault else 0
                ways.append((cost + self.costs.rerole, letters + "R", NEXT[state, SPOKEN[state][0]]))
                if (state, INITIALS[initial:initial + 1]) in NEXT:
                    ways.append((cost, letters + "K", NEXT[state, INITIALS[initial]]))
        best = {}
        for cost, letters, state in sorted(ways):
            best.setdefault(state, (cost, letters))
        return best

    def _forward(self, code: int, front: tuple) -> tuple[int, tuple]:
        """From ``(cost, place)`` per state before a turn to the same after it, and what all costs have in common.

        The place orders the states by the edits that lead there.  No such edits begin with others, as the last
        is never an insertion, so two of them keep their order whatever follows.
        """
        best = {}
        for state, known in enumerate(front):
            if known:
                for after, (cost, letters) in self.steps[code][state].items():
                    way = (known[0] + cost, known[1], letters)
                    best[after] = min(way, best.get(after, way))
        order = sorted(way[1:] for way in best.values())
        least = min(way[0] for way in best.values())
        return least, tuple((best[s][0] - least, order.index(best[s][1:])) if s in best else None for s in range(4))

    def _backward(self, code: int, back: tuple) -> tuple:
        """From the costs of finishing from each state after a turn to those before it, the least being 0."""
        costs = [min((cost + back[after] for after, (cost, _) in self.steps[code][state].items()
                      if back[after] is not None), default=None) for state in range(4)]
        least = min(cost for cost in costs if cost is not None)
        return tuple(None if cost is None else cost - least for cost in costs)

    def _crossing(self, turns: bytes, start: int, back: tuple) -> int:
        """The state after ``turns`` from which the rest, at the costs ``back``, gives the best whole."""
        front = tuple((0, 0) if state == start else None for state in range(4))
        for code in turns:
            front = self.forward(code, front)[1]
        return min((known[0] + rest, known[1], state) for state, (known, rest) in enumerate(zip(front, back))
                   if known and rest is not None)[2]

    def edits(self, turns: bytes) -> str:
        """One letter per edit, in order."""
        closing = {start: min((cost, letters) for state, cost, letters in self._inserts(start)
                              if state in (EMPTY, ASSISTANT)) for start in range(4)}
        end = self._crossing(turns, EMPTY, tuple(closing[state][0] for state in range(4)))
        letters, waiting = [], [(0, len(turns), EMPTY, end)] if turns else []
        while waiting:
            low, high, start, end = waiting.pop()
            if high - low == 1:
                letters.append(self.steps[turns[low]][start][end][1])
                continue
            middle = (low + high) // 2
            back = tuple(0 if state == end else None for state in range(4))
            for code in reversed(turns[middle:high]):
                back = self.backward(code, back)
            crossing = self._crossing(turns[low:middle], start, back)
            waiting += [(middle, high, crossing, end), (low, middle, start, crossing)]
        return "".join(letters) + closing[end if turns else EMPTY][1]


class _Conversation:
    """One conversation on its way through a task: first the faults of its turns, then their texts."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.last = conv_id, bytearray(), None
        self.edits, self.told, self.position, self.state = None, 0, 0, EMPTY

    def note(self, batch: pa.RecordBatch) -> None:
        columns = (batch.column(name).to_pylist() for name in ("turn", "role", "text_key", "fault"))
        for turn, role, text_key, fault in zip(*columns):
            if fault != BLANK and (turn, role, text_key) == self.last:
                fault = DUPLICATE
            self.last = turn, role, text_key
            initial = INITIALS.find(role[:1]) if role else -1
            self.turns.append(4 * fault + initial % 4)

    def tell(self, batch: pa.RecordBatch, editor: Editor):
        """Output rows for the next texts."""
        if self.edits is None:
            self.edits = iter(editor.edits(bytes(self.turns)))
        for turn, role, text in zip(*(batch.column(name).to_pylist() for name in ("turn", "role", "text"))):
            edit = yield from self._inserted()
            spoken = SPOKEN[self.state]
            repaired = {"D": None, "K": role, "R": spoken}[edit]
            yield self._row(turn, role, text, FAULTS[self.turns[self.told] // 4], edit, repaired)
            self.told += 1
        if self.told == len(self.turns):
            yield from self._inserted()

    def _inserted(self):
        while (edit := next(self.edits, None)) == "I":
            yield self._row(None, None, "", None, edit, SPOKEN[self.state])
        return edit

    def _row(self, turn, role, text, fault, edit, repaired):
        self.position += 1
        if repaired:
            self.state = NEXT[self.state, repaired[0]]
        return self.conv_id, self.position, turn, role, text, fault, edit, repaired


def _marked(rows: DataFrame) -> DataFrame:
    """Every turn without its text, but with its fault; of equal turns with the same number all count as the first."""
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    turns = rows.select("conv_id", "turn", "role", "text_key", fault.alias("fault"), place.alias("place"))
    first = (turns.where(F.col("fault") != BLANK).groupBy("conv_id", "role", "text_key")
             .agg(F.count("*").alias("times"), F.min("place").alias("first")).where("times > 1")
             .select(F.col("conv_id").alias("conv"), F.col("role").alias("spoken"), F.col("text_key").alias("said"), "first"))
    same = (F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("spoken"))
            & (F.col("text_key") == F.col("said")))
    return turns.join(first, same, "left").withColumn(
        "fault", F.when(F.col("place") > F.col("first"), DUPLICATE).otherwise(F.col("fault")))


def repair_conversations(turns: DataFrame, costs: Costs = Costs(), conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its fault, its edit and the role it gets, and the turns to insert:
    ``conv_id, position, turn, role, text, fault, edit, repaired_role``.

    A conversation is read by turn, missing numbers first, then by role and a hash of the text.  Its rows stay
    together in the order of ``position``, which counts from 1.  A turn is ``blank`` without a word, a ``duplicate``
    if role and text stood earlier in the conversation, ``truncated`` if its last word does not end in ``.``, ``!``
    or ``?``; the first of these counts.  Deleted turns have no ``repaired_role``; inserted ones no number or text.

    NULL texts and roles count as empty, rows without an id as one conversation.  Rows delivered twice are
    duplicates.  Other columns are ignored; an empty table gives no rows.

    A conversation is edited in one task.  Its turns arrive twice, first without their texts, so that the task holds
    one byte a turn and one batch of texts, however long the conversation is.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.unhex(F.sha2("text", 256)))
    order = ["conv_id", "has_text", "turn", "role", "text_key"]
    both = (_marked(rows).select(F.lit(False).alias("has_text"), *rows.columns[:3], "text_key", "fault", F.lit("").alias("text"))
            .unionByName(rows.select(F.lit(True).alias("has_text"), "*", F.lit(SOUND).alias("fault"))))
    schema = _output(rows)

    def repair(batches):
        editor, current, out, chars = Editor(costs), None, [], 0
        for (conv_id, has_text), batch in stretches(batches, "conv_id", "has_text"):
            if not has_text:
                if current is None or current.edits is not None:
                    current = _Conversation(conv_id)
                current.note(batch)
                continue
            for row in current.tell(batch, editor):
                out.append(row)
                chars += len(row[4])
                if chars > SLICE_CHARS or len(out) > SLICE_ROWS:
                    yield _batch(out, schema)
                    out, chars = [], 0
        yield _batch(out, schema)

    return both.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repair, schema)


def _output(rows: DataFrame) -> T.StructType:
    kinds = {name: rows.schema[name].dataType for name in ("conv_id", "turn")}
    return T.StructType([T.StructField(name, kinds.get(name, T.LongType() if name == "position" else T.StringType()))
                         for name in ("conv_id", "position", "turn", "role", "text", "fault", "edit", "repaired_role")])


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema)],
                                      names=schema.names)


def repair_reports(turns: DataFrame, costs: Costs = Costs(), **columns: str) -> DataFrame:
    """What ``repair_conversations`` finds and does, one row per conversation.

    ``gaps`` counts the missing turn numbers between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    the faulty turns; ``illegal`` the neighbours out of order; ``cost`` is the price of the edits, ``audit`` their
    letters; ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    repaired = repair_conversations(turns, costs, **columns)
    schema = T.StructType([repaired.schema["conv_id"], *(T.StructField(name, T.LongType()) for name in COUNTS),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def report(batches):
        current, out = None, []
        for (conv_id,), batch in stretches(batches, "conv_id"):
            if current is None or current.conv_id != conv_id:
                if current:
                    out.append(current.row())
                if len(out) > SLICE_ROWS:
                    yield _batch(out, schema)
                    out = []
                current = _Report(conv_id, costs)
            current.read(batch)
        yield _batch(out + [current.row()] if current else out, schema)

    return repaired.mapInArrow(report, schema)


class _Report:
    def __init__(self, conv_id, costs: Costs):
        self.conv_id, self.costs = conv_id, costs
        self.count = dict.fromkeys(COUNTS, 0)
        self.initial = self.first = self.turn = None
        self.numbers, self.audit, self.digest, self.empty = 0, [], hashlib.sha256(), True

    def read(self, batch: pa.RecordBatch) -> None:
        edits = []
        prices = {"K": 0, "R": self.costs.rerole, "D": self.costs.delete, "I": self.costs.insert}
        for turn, role, text, fault, edit, repaired in zip(*(column.to_pylist() for column in batch.columns[2:])):
            edits.append(edit)
            self.count["cost"] += prices[edit] + (self.costs.truncated if fault == "truncated" and edit != "D" else 0)
            if fault:
                self.count[fault] += 1
            if edit != "I":
                self.count["illegal"] += self.initial is not None and self.initial + role[:1] not in IN_ORDER
                self.initial = role[:1]
                if turn is not None and turn != self.turn:
                    self.first = turn if self.first is None else self.first
                    self.turn, self.numbers = turn, self.numbers + 1
            if repaired:
                self.digest.update(f"{'' if self.empty else chr(10)}{repaired}:{text}".encode())
                self.empty = False
        self.audit.append("".join(edits))

    def row(self) -> tuple:
        if self.numbers:
            self.count["gaps"] = self.turn - self.first + 1 - self.numbers
        return self.conv_id, *self.count.values(), "".join(self.audit), self.digest.hexdigest()
