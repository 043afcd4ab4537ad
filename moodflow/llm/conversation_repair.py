"""Repair of damaged conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in
turns, the assistant last.  Four edits restore it: keep a turn, give it
another role, delete it, or insert an empty one.  Blank turns and turns seen
before must go, and a truncated turn that stays costs extra.

What an edit costs depends only on a turn's role and fault, so a conversation
is a short string of symbols, and many conversations share parts of theirs.
The strings are compressed to a grammar (Re-Pair: the most frequent pair of
neighbours becomes a new symbol, again and again).  Each rule gets one matrix
with the cheapest edits that lead from each state before it to each state
behind it.  The matrix follows from those of the rule's two parts, and every
conversation with that part uses it.

Texts are left out while edits are sought.  Conversations are cut wherever a
partition of the sorted turns ends, so a long one is worked on by many tasks,
and its parts are multiplied afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodflow.llm.tables import written
from moodflow.session import ship_package

RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States are the last role written: none, system, user, assistant.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_STATES = range(4)
_GOOD_END = (0, 3)
_SOUND_PAIRS = {"su", "ua", "au"}
# A turn that must go; other symbols are a role's initial or ``o`` for other roles, in upper case if truncated.
_GONE = "x"
SYMBOLS = "suaoSUAO" + _GONE

# Turns that a task looks at together.
MAX_TURNS = 1 << 20
# A pair becomes a rule while it makes up this share of all symbols.
MIN_SHARE = 1 / 1000

_TURN = ["conv_id", "turn", "role", "content"]


# Cheapest edits -------------------------------------------------------------------
# A rope is a string or a pair of ropes; a matrix has a cost and a rope, or None, for each pair of states.
def rope_text(rope) -> str:
    """The string that a rope stands for."""
    if isinstance(rope, str):
        return rope
    out, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            todo += (part[1], part[0])
    return "".join(out)


def _cheapest(options: list[tuple]) -> tuple | None:
    """The option of least cost; among equals that with the least text."""
    if not options:
        return None
    least = min(cost for cost, _ in options)
    ropes = [rope for cost, rope in options if cost == least]
    return least, ropes[0] if len(ropes) == 1 else min(map(rope_text, ropes))


def times(a: list, b: list) -> list:
    """The matrix of ``a``'s turns followed by those of ``b``."""
    return [
        [
            _cheapest([(a[i][m][0] + b[m][j][0], (a[i][m][1], b[m][j][1])) for m in _STATES if a[i][m] and b[m][j]])
            for j in _STATES
        ]
        for i in _STATES
    ]


def product(matrices: list) -> list:
    """All matrices multiplied in order, in pairs of equal length."""
    while len(matrices) > 1:
        matrices = [times(*matrices[i : i + 2]) if i + 1 < len(matrices) else matrices[i] for i in range(0, len(matrices), 2)]
    return matrices[0]


def _inserts() -> list:
    """Any number of inserted turns."""
    stay = [[(0, "") if i == j else None for j in _STATES] for i in _STATES]
    one = [[_cheapest([(INSERT, "I") for role, to in _AFTER[i].items() if to == j and role != "s"]) for j in _STATES] for i in _STATES]
    once = [[stay[i][j] or one[i][j] for j in _STATES] for i in _STATES]
    return times(once, once)


_ANY_INSERTS = _inserts()


def turn_matrix(symbol: str) -> list:
    """Edits of one turn, and of turns inserted behind it."""
    matrix = [[None] * 4 for _ in _STATES]
    for i in _STATES:
        options = [(i, DELETE, "D")]
        if symbol != _GONE:
            extra = TRUNCATED * symbol.isupper()
            options += [(to, extra, "K") for role, to in _AFTER[i].items() if role == symbol.lower()]
            options += [(to, RETYPE + extra, "R") for role, to in _AFTER[i].items() if role != "s"]
        for j in _STATES:
            matrix[i][j] = _cheapest([(cost, edit) for to, cost, edit in options if to == j])
    return times(matrix, _ANY_INSERTS)


def cheapest_edits(matrix: list) -> tuple[int, str]:
    """Cost and edits that make a whole conversation sound."""
    row = times(_ANY_INSERTS, matrix)[0]
    cost, rope = _cheapest([row[end] for end in _GOOD_END if row[end]])
    return cost, rope_text(rope)


# Grammar --------------------------------------------------------------------------
def re_pair(strings: list[str], min_share: float = MIN_SHARE) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Compress strings of ``SYMBOLS``: each as a list of symbol numbers, and the rules behind the new numbers.

    Rule ``k`` has the number ``len(SYMBOLS) + k`` and is made of two lower numbers.
    """
    rules: list[tuple[int, int]] = []
    joined = np.frombuffer("".join(s + " " for s in strings).encode(), np.uint8)
    number = np.full(256, -1)
    number[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
    joined = number[joined]
    least = max(2, int(len(joined) * min_share))
    while len(joined) > 1:
        known = len(SYMBOLS) + len(rules)
        pairs = np.where((joined[:-1] >= 0) & (joined[1:] >= 0), joined[:-1] * known + joined[1:], known * known)
        counts = np.bincount(pairs, minlength=known * known + 1)[:-1]
        best = int(counts.argmax())
        if counts[best] < least:
            break
        at = np.flatnonzero(pairs == best)
        if best // known == best % known:  # of a run like aaaaa every other pair is taken
            new_run = np.diff(at, prepend=-2) > 1
            at = at[(at - at[new_run][np.cumsum(new_run) - 1]) % 2 == 0]
        rules.append(divmod(best, known))
        joined = joined.copy()
        joined[at] = known
        joined = np.delete(joined, at + 1)
    ends = np.flatnonzero(joined < 0)
    return [part[part >= 0].tolist() for part in np.split(joined, ends[:-1] + 1)] if strings else [], rules


def string_matrices(strings: list[str]) -> dict[str, list]:
    """The matrix of each different string."""
    different = sorted(set(strings))
    compressed, rules = re_pair(different)
    matrices = [turn_matrix(s) for s in SYMBOLS]
    for left, right in rules:
        matrices.append(times(matrices[left], matrices[right]))
    return {s: product([matrices[k] for k in symbols]) for s, symbols in zip(different, compressed)}


# Tables ---------------------------------------------------------------------------
def _readable(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and a digest of the text."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.withColumn("content", F.unhex(F.sha2("text", 256)))


def _turn_kinds(turns: DataFrame) -> DataFrame:
    """Each different turn without its text: how often it occurs, its kind, and whether it is the first of its content.

    The kind is the last character that is no space, or empty for a blank text.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    ends = F.when(last == "", "").when(last.isin(*".!?"), ".").otherwise("-").alias("ends")
    rows = written(turns.select(*_TURN, ends).groupBy(*_TURN, "ends").agg(F.count(F.lit(1)).alias("copies")), "turns")
    same = ["conv_id", "role", "content"]
    again = rows.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = again.select(*(F.col(c).alias(f"{c}_") for c in same), "first")
    match = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in same]
    is_first = F.col("first").isNull() | F.col("first.turn").eqNullSafe(F.col("turn"))
    return rows.join(again, match, "left").select(*_TURN, "ends", "copies", is_first.alias("is_first"))


class _Part:
    """A stretch of a conversation's turns: its symbols and counts."""

    def __init__(self, row: dict):
        self.key = [row[c] for c in _TURN]
        self.first_role, self.last_role = row["role"][:1], None
        self.first_turn = self.last_turn = None
        self.symbols: list[str] = []
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0

    def add(self, row: dict) -> None:
        copies, ends, initial = row["copies"], row["ends"], row["role"][:1]
        kept = bool(ends) and row["is_first"]
        if kept:
            symbol = initial if initial and initial in "sua" else "o"
            self.symbols.append(symbol if ends == "." else symbol.upper())
            self.truncated += ends != "."
        self.symbols.append(_GONE * (copies - kept))
        if ends:
            self.duplicate += copies - kept
        else:
            self.blank += copies
        if self.last_role is not None:
            self.illegal += self.last_role + initial not in _SOUND_PAIRS
        self.illegal += copies - 1
        self.last_role = initial
        if row["turn"] is not None:
            if self.last_turn is None:
                self.first_turn = row["turn"]
            self.turns += self.last_turn != row["turn"]
            self.last_turn = row["turn"]


_PART_FIELDS = (
    "first_role string, last_role string, first_turn bigint, last_turn bigint, turns bigint, "
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, costs array<bigint>, edits array<string>"
)
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _parts(turns: DataFrame) -> DataFrame:
    """Sorted turns cut into parts of conversations, each with its matrix."""
    ship_package(turns.sparkSession)
    # Sampling for the ranges reads the turns as well, so the join before is not repeated for it.
    turns = written(turns, "turn-kinds")
    fields = ", ".join(f"{c} {turns.schema[c].dataType.simpleString()}" for c in _TURN)
    names = [*_TURN, *(f.split()[0] for f in _PART_FIELDS.split(", "))]

    def output(parts: list[_Part]) -> pa.RecordBatch:
        strings = ["".join(p.symbols) for p in parts]
        matrices, rows = string_matrices(strings), []
        for part, string in zip(parts, strings):
            entries = [entry or (None, None) for line in matrices[string] for entry in line]
            edits = [rope if rope is None else rope_text(rope) for _, rope in entries]
            counted = {c: getattr(part, c) for c in names[len(_TURN) : -2]}
            rows.append(dict(zip(_TURN, part.key)) | counted | {"costs": [c for c, _ in entries], "edits": edits})
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[_Part] = []
        size = 0
        for row in _rows(batches):
            if size >= MAX_TURNS:
                yield output(parts)
                parts, size = [], 0
            if not parts or parts[-1].key[0] != row["conv_id"]:
                parts.append(_Part(row))
            parts[-1].add(row)
            size += row["copies"]
        if parts:
            yield output(parts)

    out = f"{fields}, {_PART_FIELDS}"
    schema = to_arrow_schema(StructType.fromDDL(out))
    return turns.repartitionByRange(*_TURN).sortWithinPartitions(*_TURN).mapInArrow(run, out)


def _joined_parts(parts: DataFrame) -> DataFrame:
    """The parts of each conversation put together, and its cheapest edits."""
    id_type = parts.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {id_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"

    def matrix(row: dict) -> list:
        entries = [None if c is None else (c, e) for c, e in zip(row["costs"], row["edits"])]
        return [entries[i : i + 4] for i in range(0, 16, 4)]

    def finished(row: dict, edits: list) -> dict:
        gaps = 0 if row["first_turn"] is None else row["last_turn"] - row["first_turn"] + 1 - row["turns"]
        cost, audit = cheapest_edits(edits)
        return {c: row[c] for c in ("conv_id", *_COUNTS[:4])} | {"gaps": gaps, "cost": cost, "audit": audit}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, edits = None, []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if last is None or last["conv_id"] != row["conv_id"]:
                    if last is not None:
                        out.append(finished(last, edits))
                    last, edits = row, matrix(row)
                    continue
                edits = times(edits, matrix(row))
                edits = [[entry and (entry[0], rope_text(entry[1])) for entry in line] for line in edits]
                for c in _COUNTS:
                    last[c] += row[c]
                last["illegal"] += last["last_role"] + row["first_role"] not in _SOUND_PAIRS
                if row["first_turn"] is not None:
                    last["turns"] -= last["last_turn"] == row["first_turn"]
                    last["first_turn"] = row["first_turn"] if last["first_turn"] is None else last["first_turn"]
                    last["last_turn"] = row["last_turn"]
                last["last_role"] = row["last_role"]
            yield pa.RecordBatch.from_pylist(out, schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([finished(last, edits)], schema)

    schema = to_arrow_schema(StructType.fromDDL(fields))
    return parts.repartition("conv_id").sortWithinPartitions(*_TURN).mapInArrow(run, fields)


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation (``conv_id, turn, role, text``), and its faults.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``.  ``audit`` names the edits in order by their initials: Keep,
    Rerole, Delete, Insert; of equally cheap ones it is the least string.
    Turns are taken by number, those without one first, then by role and
    content.  A turn counts for its first fault: blank, seen before, or
    truncated.  ``gaps`` are missing numbers, and ``illegal`` neighbours whose
    roles must not follow each other.  A null role or text counts as a space.
    """
    return _joined_parts(_parts(_turn_kinds(_readable(turns))))



def _edited(rows: Iterator[dict]) -> Iterator[tuple]:
    """Apply edits to sorted turns: ``conv_id, role, text`` for each turn that is left.

    Each conversation begins with a row that holds its edits as text; for it
    a tuple without role and text is returned.
    """
    conv_id, role, edits = None, "", iter("")

    def inserted() -> tuple:
        return conv_id, "assistant" if role[:1] == "u" else "user", ""

    for row in rows:
        if row["edits"]:
            for _ in edits:  # inserts behind the last turn
                yield (turn := inserted())
                role = turn[1]
            conv_id, role, edits = row["conv_id"], "", iter(row["text"])
            yield conv_id, None, None
            continue
        for edit in edits:
            if edit == "D":
                break
            turn = (conv_id, row["role"], row["text"]) if edit == "K" else (*inserted()[:2], row["text"] * (edit == "R"))
            role = turn[1]
            yield turn
            if edit != "I":
                break
    for _ in edits:
        yield (turn := inserted())
        role = turn[1]


def _edit_turns(turns: DataFrame, repairs: DataFrame, edit, fields: str) -> DataFrame:
    """Call ``edit`` with the rows of each task: whole conversations, sorted, their edits before their turns."""
    ship_package(turns.sparkSession)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    fields = f"conv_id {id_type}, {fields}"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for row in edit(_edited(_rows(batches))):
            out.append(row)
            size += 100 + len(row[-1])
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    rows = _readable(turns).withColumn("edits", F.lit(False))
    heads = repairs.select("conv_id", F.col("audit").alias("text"), F.lit(True).alias("edits"))
    order = ["conv_id", F.desc("edits"), "turn", "role", "content"]
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    return both.select("conv_id", "role", "text", "edits").mapInArrow(run, fields)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Sound conversations: ``conv_id, turn, role, text``, turns numbered from 0."""

    def numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
        turn = 0
        for conv_id, role, text in rows:
            if role is None:
                turn = 0
            else:
                yield conv_id, turn, role, text
                turn += 1

    repairs = written(find_repairs(turns), "repairs")
    return _edit_turns(turns, repairs, numbered, "turn bigint, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The result of :func:`find_repairs` with a digest of each repaired conversation.

    ``repaired_sha256`` is that of its lines ``role:text`` without a last
    line break.  It needs a conversation's texts in order, so one task reads
    them, a batch at a time.
    """

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        now, digest, between = None, None, ""
        for conv_id, role, text in rows:
            if role is None:
                if digest is not None:
                    yield now, digest.hexdigest()
                now, digest, between = conv_id, hashlib.sha256(), ""
            else:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        if digest is not None:
            yield now, digest.hexdigest()

    repairs = written(find_repairs(turns), "repairs")
    digests = _edit_turns(turns, repairs, digested, "repaired_sha256 string").withColumnRenamed("conv_id", "id_")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("id_"))).drop("id_")
