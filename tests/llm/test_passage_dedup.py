"""Passage dedup against runs of words compared as text."""

import itertools
import random

from parcelflow.llm.passage_dedup import LONG_WORDS, MIN_SENTENCES, MIN_WORDS, drop_repeated_passages, repeated_passages


def sentences(text):
    """Lists of folded words."""
    found = []
    for line in (text or "").split("\n"):
        own = []
        for word in line.split():
            own.append(word.lower())
            if word[-1] in ".!?":
                found.append(own)
                own = []
        found += [own] if own else []
    return found


def runs(found):
    """First word of each compared run, and the word after its last."""
    edges = [0, *itertools.accumulate(map(len, found))]
    out = {(a, a + LONG_WORDS) for a in range(edges[-1] - LONG_WORDS + 1)}
    for i in range(len(found)):
        for a, b, step in ((i, i, 1), (i, i, -1)):
            while 0 <= a and b < len(found) and (b - a + 1 < MIN_SENTENCES or edges[b + 1] - edges[a] < MIN_WORDS):
                a, b = (a, b + 1) if step > 0 else (a - 1, b)
            if 0 <= a and b < len(found):
                out.add((edges[a], edges[b + 1]))
    return sorted(out)


def brute(rows):
    """doc_id: (sentences that lose words, remaining words)"""
    first, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        found, gone = sentences(text), set()
        words = [w for s in found for w in s]
        for a, b in runs(found):
            if first.setdefault(tuple(words[a:b]), (doc, a)) != (doc, a):
                gone |= set(range(a, b))
        owner = [i for i, s in enumerate(found) for _ in s]
        out[doc] = len({owner[i] for i in gone}), [w for i, w in enumerate(words) if i not in gone]
    return out


def made_text(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" + rng.choice(["", "", "", "", ".", "!", "\nx", ","]) for _ in range(n))


def test_matches_comparison_of_runs(spark):
    """The texts are invented; some share passages."""
    rng = random.Random(2)
    shared = [made_text(rng, 60) + "." for _ in range(5)]
    rows = [(1, None), (2, ""), (3, "\n"), (4, "one two. three")]
    for doc in range(5, 60):
        parts = [made_text(rng, rng.randrange(80)) for _ in range(3)] + rng.choices(shared, k=rng.randrange(3))
        rng.shuffle(parts)
        rows.append((doc, " ".join(parts)))
    rows.append((60, "x. " * 50_000))
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, run int")
    expected = brute(rows)
    got = drop_repeated_passages(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: [w for s in sentences(r.text) for w in s] for r in got.collect()} == {d: w for d, (_, w) in expected.items()}
    listed = {r.doc_id: r.n_removed for r in repeated_passages(docs).collect()}
    assert listed == {d: n for d, (n, _) in expected.items() if n}
    assert len(listed) > 20


def test_copies_name_the_first_document(spark):
    passage = "This made passage has ten words in its first sentence. And it has a second sentence of some eleven more words."
    rows = [(9, f"Own start. {passage}"), (4, f"{passage} Other end."), (None, passage), (4, f"{passage} Other end."), (5, "Clean text.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.first_doc_ids, r.text) for r in repeated_passages(docs).collect()), key=str)
    assert got == [(9, [4], "Own start. "), (None, [4], "")]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_long_copies_go_from_first_to_last_word(spark):
    """The texts are made up: copies start and end within a sentence, or are one."""
    rng = random.Random(5)

    def made(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    source, within, short = made(400), made(130), made(49)
    copies = [source[at : at + n] for at, n in ((0, 50), (37, 50), (160, 64), (260, 130))]
    rows = [(1, " ".join(source) + "."), (2, " ".join(within + made(9) + within)), (3, " ".join(short))]
    kept = {2: rows[1][1].split()[:139]}
    for doc, copy in enumerate(copies, 4):
        before, after = made(30), made(30)
        rows.append((doc, " ".join(before + copy + after)))
        kept[doc] = before + after
    rows.append((20, " ".join(made(30) + short + made(30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in repeated_passages(docs).collect()} == kept
