"""Repair the turn structure of conversations at the least cost, by weighted CYK parsing.

A sound conversation is an optional system turn, then user and assistant in
turn. Every row may be kept, given another role or deleted, and empty turns may
be inserted. The grammar is in Chomsky normal form: its symbols name a stretch
of repaired turns by the roles it starts and ends with, and its rules join two
neighbouring stretches whose roles may meet. Each span of rows has a cell with
the cheapest edits per symbol, as (cost, audit), where the audit spells the
edits by their initials and breaks ties. Cells of single rows are closed under
insertion; longer spans are joined bottom-up, their length doubling each time.
One split per span is enough, as a symbol says all that a neighbour can see.

For the same reason a long conversation can be cut anywhere. Rows are spread by
range, each task parses the pieces that it holds, and only their cells are
joined per conversation. Hashing the repaired turns needs them in order, so there
a conversation's rows stream through one task, which holds a batch at a time.

Null roles and texts count as one space, a null turn comes first, and rows
without a conversation id form one conversation. Rows of one turn are ordered by
role, then by a digest of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import run_folder

NEXT = {"su", "ua", "au"}
INSERT = REROLE = UNFINISHED = 3
DELETE = 4
ROLES = {"u": "user", "a": "assistant"}
ROWS_PER_BATCH = 2000

#: A symbol is the first and last role of a stretch of turns, or "" for none at all.
SYMBOLS = ("", "ss", *(first + last for first in "sua" for last in "ua"))
SOUND = ("", "sa", "ua")
RULES = [(i, j, SYMBOLS.index(x[:1] + y[1:] if x and y else x or y)) for i, x in enumerate(SYMBOLS)
         for j, y in enumerate(SYMBOLS) if not x or not y or x[1] + y[0] in NEXT]
#: Per symbol the cheapest (cost, audit), or None where no edits lead to it.
Cell = tuple[tuple[int, str] | None, ...]
INSERTED: Cell = tuple((INSERT, "I") if symbol in ("uu", "aa") else None for symbol in SYMBOLS)


def _cheapest(cells: list[Cell]) -> Cell:
    return tuple(min(filter(None, found), default=None) for found in zip(*cells))


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    best: list[tuple[int, str] | None] = [None] * len(SYMBOLS)
    for i, j, k in RULES:
        x, y = left[i], right[j]
        if x and y:
            both = (x[0] + y[0], x[1] + y[1])
            if best[k] is None or both < best[k]:
                best[k] = both
    return tuple(best)


@lru_cache(maxsize=None)
def row_cell(initial: str, truncated: bool, delete: bool) -> Cell:
    """The cell of one row, closed under insertion; ``initial`` is s, u, a or empty for any other role."""
    extra = UNFINISHED if truncated else 0
    ways = {"": (DELETE, "D")}
    if not delete:
        ways |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "R")}
        ways |= {2 * initial: (extra, "K")} if initial else {}
    cell, before = tuple(ways.get(symbol) for symbol in SYMBOLS), None
    while cell != before:
        before, cell = cell, _cheapest([cell, join(INSERTED, cell), join(cell, INSERTED)])
    return cell


def parse(cells: list[Cell]) -> Cell:
    """The cell of all spans in ``cells`` together."""
    while len(cells) > 1:
        pairs = [join(*cells[i:i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


def replay(audit: Iterator[str], rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) of each repaired turn, from the edits and the (role, text) of each row."""
    last = ""
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        last = role[0]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in chain(rows, [None]):
        if row is not None:
            waiting.append(row)
        if waiting and (row is None or len(waiting) == ROWS_PER_BATCH):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []


COUNTS = ("blank", "duplicate", "truncated", "illegal")
#: What is known of a stretch of rows: its place, turns and roles at its ends, counts of faults, and its cell.
PIECE = [("part", pa.int32()), ("low", pa.int64()), ("high", pa.int64()), ("turns", pa.int64()), ("first", pa.string()),
         ("last", pa.string()), *((name, pa.int64()) for name in COUNTS), ("costs", pa.list_(pa.int64())),
         ("audits", pa.list_(pa.string()))]


def _piece(rows: Iterator[tuple]) -> dict:
    """The piece that some rows of a conversation form: (conv, part, turn, initial, said, blank, truncated, repeated) in order."""
    piece = dict.fromkeys(COUNTS, 0) | {"low": None, "high": None, "turns": 0, "first": None}
    cells, before = [], None
    for _, part, turn, initial, said, blank, truncated, repeated in rows:
        duplicate = not blank and (repeated or before == (turn, said))
        truncated = truncated and not blank and not duplicate
        if turn is not None and turn != piece["high"]:
            piece |= {"low": turn if piece["low"] is None else piece["low"], "high": turn, "turns": piece["turns"] + 1}
        if piece["first"] is None:
            piece |= {"first": initial, "part": part}
        elif piece["last"] + initial not in NEXT:
            piece["illegal"] += 1
        piece["last"] = initial
        for name, found in (("blank", blank), ("duplicate", duplicate), ("truncated", truncated)):
            piece[name] += found
        cells.append(row_cell(initial if initial in ("s", "u", "a") else "", truncated, blank or duplicate))
        before = (turn, said)
    cell = parse(cells)
    return piece | {"costs": [c and c[0] for c in cell], "audits": [c and c[1] for c in cell]}


def _whole(pieces: list[dict]) -> dict:
    """gaps, the fault counts, cost and audit of a conversation from its pieces in order."""
    out = {name: sum(p[name] for p in pieces) for name in COUNTS}
    turns, high = sum(p["turns"] for p in pieces), None
    for before, after in zip(pieces, pieces[1:]):
        out["illegal"] += before["last"] + after["first"] not in NEXT
    for p in pieces:
        turns -= high is not None and p["low"] == high
        high = high if p["high"] is None else p["high"]
    low = next((p["low"] for p in pieces if p["low"] is not None), None)
    cell = parse([tuple(None if cost is None else (cost, audit) for cost, audit in zip(p["costs"], p["audits"])) for p in pieces])
    cost, audit = min(filter(None, (cell[SYMBOLS.index(symbol)] for symbol in SOUND)))
    return out | {"gaps": 0 if low is None else high - low + 1 - turns, "cost": cost, "audit": audit}


def _spark_type(kind: pa.DataType) -> str:
    return {pa.int32(): "int", pa.int64(): "long", pa.string(): "string"}.get(kind) or f"array<{_spark_type(kind.value_type)}>"


def _ordered(turns: DataFrame, key: str) -> DataFrame:
    """conv, turn, role, text, said (a digest of role and text), blank and truncated of every row."""
    at = run_folder(turns.sparkSession, "turn-repair")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    plain = turns.select(F.col(key).alias("conv"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    plain.withColumns({
        "said": F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256),
        "blank": ~F.col("text").rlike(r"[^\x20\x09-\x0D]"),
        "truncated": ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")}).write.parquet(at)
    return turns.sparkSession.read.parquet(at)


def _order() -> list[Column]:
    return [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("said")]


def _pieces(rows: DataFrame) -> DataFrame:
    """conv and PIECE for each conversation's rows in each task."""
    place = F.struct(F.isnotnull("turn").alias("named"), "turn")
    again = rows.groupBy(F.col("conv").alias("_conv"), F.col("said").alias("_said")).agg(
        F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first < _last").drop("_last")
    marked = rows.drop("text").join(
        again, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left").withColumn(
        "repeated", F.coalesce(place > F.col("_first"), F.lit(False)))
    spread = marked.repartitionByRange(*_order()).sortWithinPartitions(*_order()).select(
        "conv", F.spark_partition_id(), "turn", F.substring("role", 1, 1), "said", "blank", "truncated", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv", first.schema.field(0).type), *PIECE])
            found = ((conv, _piece(held)) for conv, held in groupby(_rows(chain([first], batches)), itemgetter(0)))
            yield from _batches(((conv, *(piece[name] for name, _ in PIECE)) for conv, piece in found), schema)

    kinds = ", ".join(f"{name} {_spark_type(kind)}" for name, kind in PIECE)
    return spread.mapInArrow(run, f"conv {rows.schema['conv'].dataType.simpleString()}, {kinds}")


REPORT = [*((name, pa.int64()) for name in ("gaps", *COUNTS, "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
REPAIRED = [("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]


def _report(whole: dict, repaired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for i, (role, text) in enumerate(repaired):
        digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
    yield *(whole[name] for name, _ in REPORT[:-1]), digest.hexdigest()


def _texts(whole: dict, repaired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    return ((place, *turn) for place, turn in enumerate(repaired, 1))


def _repair(turns: DataFrame, key: str, columns: list, result: Callable[[dict, Iterator], Iterator[tuple]]) -> DataFrame:
    """``key`` and ``columns``: what ``result`` makes of each conversation's findings and repaired turns."""
    rows = _ordered(turns, key)
    pieces = _pieces(rows)
    named = [name for name, _ in PIECE]
    # A conversation's pieces come first, then its rows in order.
    stream = pieces.select("conv", F.struct(*named).alias("piece"), F.col("part"), *[
        F.lit(None).cast(kind).alias(c) for c, kind in (("turn", "long"), ("role", "string"), ("said", "string"), ("text", "string"))
    ]).unionByName(rows.select("conv", "turn", "role", "said", "text"), allowMissingColumns=True)
    together = stream.repartition("conv").sortWithinPartitions(
        "conv", F.col("part").asc_nulls_last(), *_order()[1:]).select("conv", "piece", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([(key, first.schema.field(0).type), *columns])

        def results() -> Iterator[tuple]:
            for conv, held in groupby(_rows(chain([first], batches)), itemgetter(0)):
                found = []
                for row in held:
                    if row[1] is None:
                        break
                    found.append(row[1])
                whole = _whole(found)
                repaired = replay(iter(whole["audit"]), ((r[2], r[3]) for r in chain([row], held)))
                yield from ((conv, *line) for line in result(whole, repaired))

        yield from _batches(results(), schema)

    kinds = ", ".join(f"{name} {_spark_type(kind)}" for name, kind in columns)
    return together.mapInArrow(run, f"`{key}` {turns.schema[key].dataType.simpleString()}, {kinds}")


def repair_report(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation of ``turns`` (``key``, turn, role, text): its faults, the cheapest edits and a digest of the repaired turns.

    gaps counts turn numbers that are missing; blank, duplicate and truncated
    count rows by their first fault; illegal counts neighbours whose roles may
    not meet. cost and audit state the edits: K(eep), R(erole), D(elete), I(nsert).
    """
    return _repair(turns, key, REPORT, _report)


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key``, place (from 1), role and text of every turn of the repaired conversations."""
    return _repair(turns, key, REPAIRED, _texts)
