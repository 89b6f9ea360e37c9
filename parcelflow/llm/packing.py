"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces only where they exceed a sequence.  Pieces fill sequences by best fit, in
synchronous rounds:

1. Pieces and the gaps of open sequences are sorted by size.  Sizes are whole numbers of at most
   ``capacity``, so the sorted order is kept as a count for each size, which has the same few thousand
   entries however large the corpus is.
2. A sweep from the largest size down gives each piece its successor, the smallest gap that holds it and
   that no larger piece has taken.  Every gap takes one piece in a round.
3. The gaps shrink, and the next round begins.  New sequences are opened only when no gap holds any of
   the round's pieces.

The rounds yield a plan that says where the first, second and later pieces of each size go.  Equal pieces
that want the same gaps are told apart by their rank, which a distributed count gives every piece.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelflow.llm.words import map_texts
from parcelflow.workspace import materialize

END_OF_DOCUMENT = 1
#: Tokens of the equally long pieces that are ranked together, about 64 MB of ids.
RANK_TOKENS = 1 << 24
_CACHED_WORDS = 600_000


class _Letters(dict):
    """The characters that stand for each letter in the tokenizer's vocabulary, found as needed."""

    def __init__(self, pieces: Callable[[str], list[str]]):
        self.pieces = pieces

    def __missing__(self, code: int) -> str:
        self[code] = "".join(self.pieces(chr(code)))
        return self[code]


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins characters across white space; others are refused.

    Each word is tokenized once and its ids are kept, which is many times faster than tokenizing whole
    texts, with the same ids.  If the tokenizer folds capitals and parts letters, single digits and marks,
    most words are first cut like that, and the parts are kept too.
    """

    def __init__(self, rules: str):
        self.tokenizer = Tokenizer.from_str(rules)
        encode = self.tokenizer.encode
        if encode("A b\n1", add_special_tokens=False).ids != [i for w in "Ab1" for i in encode(w, add_special_tokens=False).ids]:
            raise ValueError("the tokenizer must split texts at white space")
        self.cuts_words = self._pieces("Ab,.12(C") == ["ab", ",.", "1", "2", "(", "c"]
        self.apart: dict[tuple[str, str], bool] = {}
        self.letters = _Letters(self._pieces)
        self.tokenize = self.tokenizer.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    _RUNS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
    _MARKS = re.compile(r"([!-/:-@\[-`{-~]+)")
    #: Latin letters, each of which is normalised on its own.
    _LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")

    def _pieces(self, text: str) -> list[str]:
        """The parts of ``text`` that the tokenizer treats on their own."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in cutter.pre_tokenize_str(text)] if cutter else [text]

    def _apart(self, a: str, b: str) -> bool:
        """Whether the tokenizer always cuts between two characters."""
        known = self.apart.get((a, b))
        if known is None:
            known = self.apart[a, b] = self._pieces(a + b) == self._pieces(a) + self._pieces(b)
        return known

    def _run(self, run: str) -> bytes:
        """Ids of a part that the tokenizer treats on its own."""
        ids = self.runs.get(run)
        if ids is None:
            if len(self.runs) > _CACHED_WORDS:
                self.runs.clear()
            if run.isascii():
                found = [t.id for t in self.tokenize(run)]
            elif self._LATIN.fullmatch(run):
                found = [t.id for t in self.tokenize(run.translate(self.letters))]
            else:
                found = self.tokenizer.encode(run, add_special_tokens=False).ids
            ids = self.runs[run] = b"".join([self.packed[i] for i in found])
        return ids

    def _parts(self, text: str) -> list[str] | None:
        """The word cut where the tokenizer cuts it for certain; None if that is hard to tell."""
        if not self.cuts_words or "'" in text or "<|" in text:
            return None
        if text.isascii():
            return self._RUNS.findall(text.lower()) if text.isprintable() else None
        cut = [part for part in self._MARKS.split(text) if part]
        if not text.isprintable() and not all(part.isprintable() or not part.isascii() for part in cut):
            return None
        # The tokenizer may take a letter apart and join its mark to what follows.
        for part, following in zip(cut, cut[1:]):
            last = part[-1] if part[-1] < "\u0300" else unicodedata.normalize("NFC", part)[-1]
            if not self._apart(last, following[0]):
                return None
        return [p for part in cut for p in (self._RUNS.findall(part.lower()) if part.isascii() else (part,))]

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        parts = self._parts(text)
        if parts is None:
            ids = b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        else:
            ids = b"".join([self._run(part) for part in parts])
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        self.words[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        known = self.words.get
        return b"".join([known(w) or self._word(w) for w in text.split()])


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each row of ``docs`` (doc_id, text).

    Returns doc_id, piece (from 0), start (tokens of the document before it), length and ids (little-endian
    unsigned 32-bit).  Every document ends with the token ``END_OF_DOCUMENT``, also a null or empty one.
    ``tokenizer`` is the path of a tokenizer file that splits at white space; its contents are sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as f:
        rules = docs.sparkSession.sparkContext.broadcast(f.read())
    version = hashlib.sha256(rules.value.encode()).hexdigest()

    def compute(texts: list[bytes | None]) -> dict:
        if version not in _tokenizers:  # kept by the worker for its next tasks
            _tokenizers.clear()
            _tokenizers[version] = WordTokenizer(rules.value)
        own, end, step = _tokenizers[version], np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * capacity
        ids = [own.ids(text or b"") + end for text in texts]
        return {"pieces": [[i[at : at + step] for at in range(0, len(i), step)] for i in ids]}

    pieces = map_texts(docs, compute, "pieces array<binary>").select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), length, "ids")


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (size, rank, number of pieces, first sequence, offset), by size and rank.

    ``counts`` has the number of pieces of each size from 0 to ``capacity``.  The pieces of a size with
    ranks from ``rank`` on go to consecutive sequences from ``first sequence`` on, all at ``offset``.
    A round sweeps the sizes above half of the largest piece left, so small pieces fill what large ones leave.
    """
    left = [int(n) for n in counts]
    placed = [0] * len(left)
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of (first sequence, number)
    plan, n_sequences = [], 0
    top = capacity
    while top := next((size for size in range(top, 0, -1) if left[size]), 0):
        open_, shrunk = [], []
        for size in range(capacity, top // 2, -1):
            open_ += [(size, *run) for run in gaps.pop(size, ())]
            while left[size] and open_:
                gap, first, n = open_.pop()
                taken = min(n, left[size])
                plan.append((size, placed[size], taken, first, capacity - gap))
                placed[size] += taken
                left[size] -= taken
                shrunk.append((gap - size, first, taken))
                if n > taken:
                    open_.append((gap, first + taken, n - taken))
        if not shrunk:
            tokens = sum(size * left[size] for size in range(top // 2 + 1, top + 1))
            shrunk = [(capacity, n_sequences, -(-tokens // capacity))]
            n_sequences += shrunk[0][2]
        for gap, first, n in open_ + shrunk:
            if gap:
                gaps.setdefault(gap, []).append((first, n))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the sequence_id of each and its offset there.

    ``pieces`` has doc_id, piece, a length from 1 to ``capacity`` and any other columns; it is read several
    times.  Offsets of a sequence's pieces leave no gap between them.
    """
    # At most ``capacity`` rows.  Long pieces are split into more parts, as their ids travel with them.
    sizes = pieces.groupBy("length").agg(F.count("*").alias("_n"))
    n_parts = F.floor(F.col("_n") * F.col("length") / RANK_TOKENS) + 1
    parted = pieces.join(F.broadcast(sizes), "length").withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), n_parts))
    counts = parted.groupBy("length", "_part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    by_size = np.zeros(capacity + 1, np.int64)
    for size, n in sizes.collect():
        by_size[size] = n
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(by_size, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        size, first_rank, _, sequence, offset = plan.value.T
        # Ranks are below 2**50 and sizes below 2**13 in any corpus that fits in Spark's counts.
        row = np.searchsorted((size << 50) + first_rank, (length.to_numpy() << 50) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + rank.to_numpy() - first_rank[row], "offset": offset[row]})

    own = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = parted.withColumn("_rank", F.row_number().over(own) - 1).join(before, ["length", "_part"])
    placed = ranked.withColumn("_place", place("length", (F.col("_rank") + F.col("_before")).cast("long")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Training sequences of ``docs``: each piece with its token ids, sequence and offset.

    Columns: doc_id, piece, start, length, ids, sequence_id, offset.
    """
    return pack(materialize(tokenized_pieces(docs, tokenizer or default_tokenizer(), capacity), "token-pieces"), capacity)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in sequences of 4096 tokens, with a checksum of each piece's token ids."""
    pieces = tokenized_pieces(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(materialize(summed, "token-pieces"))
