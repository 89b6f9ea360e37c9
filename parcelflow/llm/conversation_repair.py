"""Repair of damaged conversations at the least cost.

A conversation should be an optional system turn and then user and assistant turns in alternation, ending
with the assistant.  Rows may be missing, blank, repeated or cut off, and roles may be wrong.  Edits mend
them: K keeps a row, R changes its role to the one that is due, D deletes it and I inserts an empty turn.

All that matters for the edits is a row's role and fault, so each conversation is first written as a
signature with a letter for each row.  Conversations have few different signatures.  Sorted by their ends,
signatures form an automaton that shares suffixes: each node stands for a suffix, and holds the least cost to
mend it, and the first edit, for every state in which the grammar may arrive there.  A node is worked out
once, whatever the number of conversations that end like this, and only those of the current signature are
kept in memory.  The conversations then look up the edits of their signatures.

Tasks stream through the sorted rows of a conversation, so a very long one takes a byte of memory for a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelflow.workspace import materialize, ship_package

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# States of the grammar: at the start, after the system turn, before a user turn, before an assistant turn.
START, OPENED, USER, ASSISTANT = range(4)
#: Where the turn that is due leads.
_DUE = (ASSISTANT, ASSISTANT, ASSISTANT, USER)
_LEGAL = {"su", "ua", "au"}

#: Best (cost, edit, next state) from a node, for each state.
Node = tuple[tuple[float, str, int], ...]


def _with_inserts(best: list[tuple[float, str, int]]) -> Node:
    for _ in range(2):  # two turns lead back to the same state
        best = [min(own, (INSERT + best[to][0], "I", to)) for own, to in zip(best, _DUE, strict=True)]
    return tuple(best)


END = _with_inserts([(0, "", START), (float("inf"), "", OPENED), (0, "", USER), (float("inf"), "", ASSISTANT)])


def _moves(letter: str) -> list[list[tuple[int, str, int]]]:
    """Edits of a row, other than inserts, with their cost and next state, for each state."""
    moves = [[(DELETE, "D", state)] for state in range(4)]
    if letter != "-":
        extra = CUT_OFF if letter.isupper() else 0
        for state, to in enumerate(_DUE):
            moves[state].append((RELABEL + extra, "R", to))
            if letter.lower() == ("a" if state == ASSISTANT else "u"):
                moves[state].append((extra, "K", to))
        if letter.lower() == "s":
            moves[START].append((extra, "K", OPENED))
    return moves


#: By letter of a signature: the initial of the role (o: any other), large if the text is cut off; "-" must go.
MOVES = {letter: _moves(letter) for letter in "suaoSUAO-"}


def node_before(letter: str, after: Node) -> Node:
    """The node of a suffix that begins with ``letter`` and goes on as ``after``."""
    return _with_inserts([min((cost + after[to][0], edit, to) for cost, edit, to in moves) for moves in MOVES[letter]])


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Each signature with the cost and the letters of its edits; of equally cheap ones, the first by alphabet.

    Signatures must be sorted by their reversed text, so that neighbours share their suffixes."""
    path, known = [END], ""
    for signature in signatures:
        shared, most = 0, min(len(signature), len(known))
        while shared < most and signature[-1 - shared] == known[-1 - shared]:
            shared += 1
        del path[shared + 1 :]
        for letter in reversed(signature[: len(signature) - shared]):
            path.append(node_before(letter, path[-1]))
        known, state, edits = signature, START, []
        for node in reversed(path):
            _, edit, to = node[state]
            while edit == "I":
                edits.append(edit)
                state = to
                _, edit, to = node[state]
            edits.append(edit)
            state = to
        yield signature, int(path[-1][START][0]), "".join(edits)


def edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    due = "user"
    for edit in edits:
        role, text = (due, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = due if edit == "R" else role
        due = "assistant" if role[0] == "u" else "user"
        yield role, text


def _stream(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """What ``function`` makes of the rows of each partition, in their order."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        found, size = [], 0
        for row in function(r for b in batches for r in zip(*[c.to_pylist() for c in b.columns], strict=True)):
            found.append(row)
            size += 50 + sum(len(x) for x in row if isinstance(x, str))
            if size > 1 << 21:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), target)], schema=target)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), target)], schema=target)

    return rows.mapInArrow(run, schema)


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in each partition, one after the other, with their rows in order."""
    order = ["conv_id", *first, F.asc_nulls_first("turn"), "role", "_digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _prepared(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                       text.alias("text"), F.md5(text).alias("_digest"))


def _faults(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, _digest, initial and fault of each prepared row; the texts stay behind."""
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    own = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    marked = rows.select("conv_id", "turn", "role", "_digest", F.left("role", F.lit(1)).alias("initial"), own.alias("_own"))
    # Found by text, so that the rows of a very long conversation spread over tasks.
    again = F.expr("row_number() OVER (PARTITION BY conv_id, role, _digest ORDER BY turn ASC NULLS FIRST) > 1")
    fault = F.when((F.col("_own") != BLANK) & again, DUPLICATE).otherwise(F.col("_own"))
    return marked.withColumn("fault", fault).drop("_own")


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and signature of each conversation; rows without a fault number only name a conversation."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        signature, faults, illegal = bytearray(), [0, 0, 0, 0], 0
        first = last = before = None
        distinct = 0
        for _, turn, initial, fault in turns:
            if fault is None:
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + initial not in _LEGAL
            before = initial
            faults[fault] += 1
            letter = initial if initial and initial in "sua" else "o"
            signature += ("-" if fault in (BLANK, DUPLICATE) else letter.upper() if fault else letter).encode()
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults[1:], illegal, signature.decode()


def diagnose_conversations(rows: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``rows`` has conv_id, turn, role and text.  Rows are taken by turn, those without one first, and rows of
    the same turn by role.  Returns conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate (role and text seen before) and truncated (no full stop, question or exclamation mark at the end),
    which count the first fault of each row, illegal (neighbours whose roles can't follow each other), cost and
    audit (a letter for each edit).  A null text is blank, a null role is unlike any other, and rows without a
    conv_id form a conversation.  Those in ``conv_ids`` are listed even if they have no rows.
    """
    return _diagnosed(_prepared(rows), conv_ids)


def _diagnosed(rows: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    marked = _faults(rows)
    if conv_ids is not None:
        marked = marked.unionByName(conv_ids.select("conv_id").distinct(), allowMissingColumns=True)
    key = rows.schema["conv_id"]
    text = StructField("signature", StringType())
    schema = StructType([key, *[StructField(c, LongType()) for c in _COUNTS], text])
    ordered = _in_order(marked).select("conv_id", "turn", "initial", "fault")
    found = materialize(_stream(ordered, _summaries, schema), "conversation-signatures")

    ends = found.select("signature").distinct().withColumn("_end", F.reverse("signature"))
    ends = ends.repartitionByRange("_end").sortWithinPartitions("_end").select("signature")
    schema = StructType([text, StructField("cost", LongType()), StructField("audit", StringType())])
    edits = _stream(ends, lambda own: cheapest_edits(s for (s,) in own), schema)
    return found.join(edits, "signature").drop("signature")


def _mended(rows: DataFrame, diagnosed: DataFrame, schema: StructType, function: Callable[..., Iterator[tuple]]) -> DataFrame:
    """``function`` of each conversation's diagnosis and its mended turns."""
    columns = [c for c in diagnosed.columns if c != "conv_id"]
    both = rows.unionByName(diagnosed.select("conv_id", F.struct(*columns).alias("_found")), allowMissingColumns=True)
    ordered = _in_order(both.withColumn("_row", F.col("_found").isNull()), "_row").select("conv_id", "role", "text", "_found")

    def run(given: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(given, itemgetter(0)):
            found = next(own)[3]
            yield from function(conv_id, found, edited(found["audit"], ((role, text) for _, role, text, _ in own)))

    return _stream(ordered, run, schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, place (from 0), role and text of each turn.

    Conversations of which no row can be saved have none.  See ``diagnose_conversations`` for odd rows."""
    given = _prepared(rows)
    schema = StructType([given.schema["conv_id"], StructField("place", LongType()), StructField("role", StringType()), StructField("text", StringType())])

    def turns(conv_id: object, found: dict, mended: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        return ((conv_id, i, *turn) for i, turn in enumerate(mended))

    return _mended(given, _diagnosed(given, None), schema, turns)


def repair_summary(rows: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``diagnose_conversations`` with a digest of each mended conversation, its turns written as lines role:text."""
    given = _prepared(rows)
    diagnosed = _diagnosed(given, conv_ids)
    schema = StructType([*diagnosed.schema.fields, StructField("repaired_sha256", StringType())])

    def digest(conv_id: object, found: dict, mended: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        sha = hashlib.sha256()
        for i, (role, text) in enumerate(mended):
            sha.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv_id, *found.values(), sha.hexdigest()

    return _mended(given, diagnosed, schema, digest)
