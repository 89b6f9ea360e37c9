"""Conversation repair against a search over all edits, and repaired turns against the grammar."""

import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

from parcelflow.llm.conversation_repair import cheapest_edits, diagnose_conversations, repair_conversations, repair_summary

WHITE = " \t\n\x0b\x0c\r"
COLUMNS = "gaps blank duplicate truncated illegal cost audit repaired_sha256".split()


def search(rows):
    """(cost, audit, mended rows) of the cheapest edits; rows are (role, text, fault)."""

    @lru_cache(None)
    def best(i, roles, inserted):
        due = "a" if roles.endswith("u") else "u"
        full = {"u": "user", "a": "assistant"}[due]
        found = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, "", ()))
        if inserted < 2:
            cost, audit, rest = best(i, shorter(roles + due), inserted + 1)
            found.append((cost + 3, "I" + audit, ((full, ""), *rest)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, audit, rest = best(i + 1, roles, 0)
            found.append((cost + 4, "D" + audit, rest))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                cost, audit, rest = best(i + 1, shorter(roles + due), 0)
                found.append((cost + 3 + extra, "R" + audit, ((full, text), *rest)))
                if role[:1] == due or role[:1] == "s" and not roles:
                    cost, audit, rest = best(i + 1, shorter(roles + role[:1]), 0)
                    found.append((cost + extra, "K" + audit, ((role, text), *rest)))
        return min(found, default=(10**9, "", ()))

    def shorter(roles):
        return re.sub("^(s?ua)(ua)+", r"\1", roles)

    return best(0, "", 0)


def expected(rows):
    """The summary of one conversation's (turn, role, text), one row at a time."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).hexdigest()))
    seen, own = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        last = text.rstrip(WHITE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        own.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    count = lambda fault: sum(f == fault for _, _, f in own)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
    cost, audit, mended = search(tuple(own))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in mended).encode()).hexdigest()
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, digest


def test_edits_of_signatures():
    rng = random.Random(2)
    role = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
    signatures = {"".join(rng.choices("suaoSUAO-", (1, 6, 6, 1, 1, 2, 2, 1, 2), k=rng.randrange(9))) for _ in range(1500)}
    for signature, cost, audit in cheapest_edits(sorted(signatures, key=lambda s: s[::-1])):
        rows = tuple((role.get(c.lower(), ""), str(i), "blank" if c == "-" else "truncated" if c.isupper() else "") for i, c in enumerate(signature))
        assert (cost, audit) == search(rows)[:2]


def made_up(rng):
    """Chat turns invented for this test, most of them damaged."""
    texts = ["Fine.", "Fine.", "Why?", "cut off", "", None, " \n", "Zwei.\r\n ", "é!", "。", "a: b\nc."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User"]
    rows = []
    for conv_id in [None, *range(60)]:
        for i in range(rng.randrange(1, 9)):
            rows.append((conv_id, rng.choice([None, i, i, i, i * 3, 2]), rng.choice(roles[: 4 + conv_id % 6] if conv_id else roles), rng.choice(texts)))
    return rows


def test_odd_rows(spark):
    rows = made_up(random.Random(5))
    given = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, fault string, place int")
    ids = spark.createDataFrame([(None,), (3,), (3,), (999,)], "conv_id long")
    got = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in repair_summary(given, ids).collect()}
    own = {k: expected([r[1:] for r in g]) for k, g in groupby(rows, lambda r: r[0])}
    assert got == own | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}

    turns = sorted(repair_conversations(given).collect(), key=lambda r: (r.conv_id is not None, r.conv_id, r.place))
    for conv_id, mended in groupby(turns, lambda r: r.conv_id):
        mended = list(mended)
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in mended)) and [r.place for r in mended] == list(range(len(mended)))
        lines = "\n".join(f"{r.role}:{r.text}" for r in mended)
        assert hashlib.sha256(lines.encode()).hexdigest() == own[conv_id][-1]


def test_long_conversation(spark):
    n = 30_000
    rows = spark.range(n).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id = 11, '', id || '.') as text")
    (found,) = diagnose_conversations(rows).collect()
    assert (found.blank, found.cost, found.audit) == (1, 7, "K" * 11 + "DI" + "K" * (n - 12))


def test_whole_tables(spark, tables):
    given = spark.read.parquet(f"{tables}/conversations.parquet")
    rows = sorted((tuple(r) for r in given.select("conv_id", "turn", "role", "text").collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    own = {k: expected([r[1:] for r in g]) for k, g in groupby(rows, lambda r: r[0])}
    assert {r.conv_id: tuple(r[c] for c in COLUMNS) for r in repair_summary(given).collect()} == own


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair_summary(none).count() == repair_conversations(none).count() == 0
