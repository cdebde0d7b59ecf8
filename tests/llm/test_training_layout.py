"""Filling gaps, sharding and conversation repair against plain Python versions.

All texts and chat turns are made up for these tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagflow.llm import conversation_repair, infilling, uniform_shards
from tagflow.llm.conversation_repair import Repair, digests

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, tmp_path_factory):
    r = random.Random(4)
    some = [None, "", " ", "\n\t ", "a", " a", "a ", "é 漢 \x1c😀\x0b b", "x <P> y", "<S", "word " * 50_000]
    some += ["".join(r.choice("ab é<PSM>\n\t  ") for _ in range(r.randint(1, 60))) for _ in range(300)]
    rows = [(i if i != 7 else None, t, 1, "x") for i, t in enumerate(some)] + [(20, some[20], 1, "x")] * 2
    folder = str(tmp_path_factory.mktemp("texts"))
    schema = "doc_id long, text string, shard int, form string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/documents.parquet")
    return folder, rows


def rearranged(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    a, b, c, d = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or any(m in text for m in infilling.MARKS) or c % 100 >= 50:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form = "spm" if d % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), sha(output), sha(text)


def test_gaps_are_cut_between_units_and_texts_can_be_rebuilt(spark, texts, monkeypatch):
    folder, rows = texts
    monkeypatch.setattr(infilling, "BATCH_BYTES", 500)
    found = infilling.infilling_digests(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter(rearranged(i, t) for i, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.infilling_digests(spark, f"{folder}/none").count() == 0


def test_shards_have_exact_sizes_and_keep_every_row(spark, texts):
    folder, rows = texts
    found = uniform_shards.shard_report(spark, folder).collect()
    body = lambda t: (t or "").encode()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter((i, len(body(t)) + 1, zlib.crc32(body(t))) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(slots) == 16 and {len(s) for s in slots.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert uniform_shards.shard_report(spark, f"{folder}/none").count() == 0


def test_every_row_is_equally_likely_everywhere():
    rng = np.random.default_rng(3)
    drawn = Counter(uniform_shards.hypergeometric(rng, 5, 7, 6) for _ in range(20_000))
    for k in range(6):
        assert drawn[k] / 20_000 == pytest.approx(math.comb(5, k) * math.comb(7, 6 - k) / math.comb(12, 6), abs=0.015)
    assert uniform_shards.hypergeometric(rng, 3 * 10**10, 10**10, 10**9) == pytest.approx(0.75 * 10**9, rel=1e-3)
    # Ten rows in partitions of 1, 0, 4 and 5 for three shards: all three shards of any two rows together.
    counts, pairs = np.array([1, 0, 4, 5]), Counter()
    for seed in range(6000):
        deal = uniform_shards.Deal(counts, 3, seed)
        of = np.concatenate([deal.shards_of(p) for p in range(4)])
        assert np.bincount(of, minlength=3).tolist() == [4, 3, 3]
        pairs[of[0], of[1], of[9]] += 1
    for (a, b, c), n in pairs.items():
        left, chance = [4, 3, 3], 1.0
        for i, s in enumerate((a, b, c)):
            chance *= left[s] / (10 - i)
            left[s] -= 1
        assert n / 6000 == pytest.approx(chance, abs=0.012)


TURN_OF = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        inked = NOT_SPACE.findall(text)
        out.append("blank" if not inked else "duplicate" if (role, text) in seen else "truncated" if inked[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, audit, lines) of the repair by trying every edit at every turn, last turn first."""
    faults, after = faults_of(turns), None
    for i in range(len(turns), -1, -1):
        here = {}
        for last in TURN_OF:
            ways = [(0, "", [])] if i == len(turns) and last in ("", "a") else [(10**9, "", [])]
            if i < len(turns):
                _, role, text = turns[i]

                def then(cost, letter, state, line=None):
                    rest = after[state]
                    ways.append((rest[0] + cost, letter + rest[1], ([line] if line is not None else []) + rest[2]))

                then(2, "D", last)
                if faults[i] not in ("blank", "duplicate"):
                    extra = 5 if faults[i] == "truncated" else 0
                    if (role[:1] == "s" and last == "") or role[:1] == TURN_OF[last][0]:
                        then(extra, "K", role[0], f"{role}:{text}")
                    then(extra + 1, "R", TURN_OF[last][0], f"{TURN_OF[last]}:{text}")
            here[last] = min(ways)
        for _ in range(3):
            inserted = {s: here[TURN_OF[s][0]] for s in here}
            here = {s: min(here[s], (c + 5, "I" + a, [TURN_OF[s] + ":", *lines])) for s, (c, a, lines) in inserted.items()}
        after = here
    return after[""]


@pytest.mark.parametrize("piece_turns", [3, 4096])
def test_repairs_are_the_least_of_the_cheapest(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece_turns)
    r = random.Random(8)
    roles, lines = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why", "", " \n", None, "é? \t", "So it is."]
    talks = {None: [(1, "user", "Hi."), (2, "assistant", "Ho.")], 10**17 + 1: [(None, "system", "Be kind.")]}
    for c in range(150):
        talks[c] = [(r.choice([None, *range(12)]), r.choices(roles, (9, 9, 3, 1, 1, 1))[0],
                     r.choice(lines) if r.random() < 0.4 else f"Line {r.randint(0, 30)}{r.choice('.!?,')}") for _ in range(r.randint(1, 14))]
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, role, text in turns]
    repair = Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string").repartition(4))
    report, hashes = ({row.conv_id: row for row in df.collect()} for df in (repair.report(), digests(repair.turns())))
    assert set(report) == set(talks)
    for c, turns in talks.items():
        turns = sorted(((t, role or "", text or "") for t, role, text in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        cost, audit, told = cheapest(turns)
        faults, known = faults_of(turns), [t for t, *_ in turns if t is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        follow = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        want = (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), follow, cost, audit)
        assert tuple(report[c])[1:] == want, turns
        assert (hashes[c].repaired_sha256 if told else None) == (sha("\n".join(told)) if told else None)


def test_no_conversations(spark):
    repair = Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report().count() == 0 and digests(repair.turns()).count() == 0
    assert repair.turns().where(F.col("edit").isNull()).count() == 0
