"""Vectorised splitting and hashing of UTF-8 texts.

The text operators compare words, windows of words and lines across millions of
documents.  Splitting into Python strings would cost more than all of their other
work, so a batch of texts is laid end to end in one byte buffer and numpy finds
and hashes the words in it.  Hashes are 64 bits wide, equal for equal words in
every process, and order-sensitive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelflow.workspace import ship_package

#: Bytes of text handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = np.asarray(x).astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _alphabet(separators: bytes, fold_case: bool) -> np.ndarray:
    """Code of each byte value; 0 marks the separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


_WHITE = b" \t\n\x0b\x0c\r"
_NOT_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())
#: Words between white space, as written and with A-Z folded to a-z.
SPACED = _alphabet(_WHITE, fold_case=False)
SPACED_FOLDED = _alphabet(_WHITE, fold_case=True)
#: Runs of letters, digits and characters beyond ASCII, with A-Z folded to a-z.
ALNUM_FOLDED = _alphabet(_NOT_ALNUM, fold_case=True)
#: Every byte counts.
RAW = _alphabet(b"", fold_case=False)

BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _BLOCK), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * _BLOCK:
            _powers[base] = known
    return known[:n]


def hash_ranges(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``buf``; ranges ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        span = buf[base : ends[j - 1]]
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(codes[span] * powers(BASE, len(span)), out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * powers(INVERSE, len(span) + 1)[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


class Words:
    """The words of a list of texts (UTF-8 bytes; None has no words).

    ``hashes``, ``starts`` and ``ends`` (places in ``buf``) have an entry for each
    word; text ``i`` owns the words ``first[i] .. first[i + 1]``, and its bytes are
    ``buf[place[i] : place[i + 1] - 1]``.
    """

    def __init__(self, texts: list[bytes | None], codes: np.ndarray):
        self.texts = texts
        self.buf = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
        self.place = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t or b"") + 1 for t in texts], out=self.place[1:])
        inside = np.zeros(len(self.buf) + 1, np.int8)
        inside[1:] = codes[self.buf] != 0
        edges = np.diff(inside)
        self.starts = np.flatnonzero(edges == 1)
        self.ends = np.flatnonzero(edges == -1)
        self.hashes = hash_ranges(self.buf, self.starts, self.ends, codes)
        self.first = np.searchsorted(self.starts, self.place)

    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.first))

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of each run of ``k`` words within one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        found = np.zeros(n, np.uint64)
        for j in range(k):
            found *= np.uint64(BASE)
            found += self.hashes[j : j + n]
        at = np.flatnonzero(np.repeat(self.first[1:], np.diff(self.first))[:n] - np.arange(n) >= k)
        return at, mix(found[at])

    def window_hash(self, i: int) -> np.uint64:
        """Hash of all words of text ``i`` as one window."""
        own = self.hashes[self.first[i] : self.first[i + 1]]
        with np.errstate(over="ignore"):
            return mix(np.array([(own * powers(BASE, len(own))[::-1]).sum(dtype=np.uint64)]))[0]

    def word(self, i: int) -> bytes:
        return self.buf[self.starts[i] : self.ends[i]].tobytes()


def covered(n: int, starts: np.ndarray, lengths) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the runs."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's share ``first[i] .. first[i + 1]``."""
    sums = np.zeros(len(flags) + 1, np.uint64 if flags.dtype == np.uint64 else np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another of the same owner, and which an earlier one."""
    keys = hashes + owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    shared[order], later[order] = same[1:] | same[:-1], same[:-1]
    return shared, later


def slices(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or b"") + 1
        if size > SLICE_BYTES and i > start:
            yield start, i
            start, size = i, len(t or b"") + 1
    if texts:
        yield start, len(texts)


def map_texts(
    docs: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    keep: tuple[str, ...] | list[str] = ("doc_id",),
    text: str = "text",
    given: tuple[str, ...] = (),
) -> DataFrame:
    """The ``keep`` columns of ``docs``, and columns that ``compute`` derives from the texts.

    ``compute`` gets a list of texts as UTF-8 bytes, and one of each ``given`` column, and returns
    an array or a list for each field of ``schema``.  Tasks hold a few megabytes of text at a time.
    """
    ship_package(docs.sparkSession)
    source = docs.select(*[F.col(f"`{c}`") for c in (*keep, *given)], F.col(f"`{text}`").cast("string").alias("_text"))
    added = StructType.fromDDL(schema).fields
    out = StructType(source.schema.fields[: len(keep)] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(out)
        for batch in batches:
            texts = _texts(batch.column(batch.num_columns - 1))
            for a, b in slices(texts):
                found = compute(texts[a:b], *[batch.column(name).slice(a, b - a).to_pylist() for name in given])
                columns = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                columns += [pa.array(found[f.name], type=target.field(f.name).type) for f in added]
                yield pa.RecordBatch.from_arrays(columns, names=target.names)

    return source.mapInArrow(run, out)


def filter_texts(docs: DataFrame, wanted: Callable[[list[bytes | None]], np.ndarray], text: str = "text") -> DataFrame:
    """Rows of ``docs`` for whose texts ``wanted`` is true, with all columns as they are."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column(at))
            flags = [np.asarray(wanted(texts[a:b]), bool) for a, b in slices(texts)]
            if flags:
                yield batch.filter(pa.array(np.concatenate(flags)))

    return docs.mapInArrow(run, docs.schema)


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
