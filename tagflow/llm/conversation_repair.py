"""Cheapest repair of conversations whose turns are damaged or out of turn.

A sound conversation starts with at most one system turn, after which user
and assistant alternate, the assistant speaking last. Blank and repeated
turns must go; other turns can be kept, given the other role or deleted, and
empty turns can be inserted. Each edit has a price, and the audit of a repair
lists its edits in order by their initials (Delete, Insert, Keep, Rerole). Of
all cheapest repairs the one with the ASCII-least audit is taken.

1. A dynamic program over (gap between turns, who spoke last) gives the cost
   still to come at every such node, and with it the optimal arcs: the edits
   that lie on a cheapest repair.
2. Optimal arcs are ranked by the first letter of the audits they start, then
   by the first two, four, eight and so on: the rank over twice the length is
   the pair of an arc's rank and that of the arc so many letters on, to which
   a pointer leads that doubles in the same way. The least arc of the first
   node and the doubled pointers give the whole audit.

Conversations can be long, so turns are put in order as a whole table and cut
into pieces of at most ``PIECE_TURNS``. A piece is solved for every state in
which it can begin and end; a pass over one small row per piece joins them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagflow.llm import tables
from tagflow.llm.arrays import SPACES

PIECE_TURNS = 4096
#: Turns that a task repairs at once.
TURNS_AT_ONCE = 32_768

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)
#: Roles by their initials; any other role can only be changed or deleted.
INITIALS = "sua"
#: Who spoke last: nobody, the system, the user, the assistant. ``SPEAKERS`` are their initials.
SPEAKERS = np.frombuffer(b"-sua", dtype=np.uint8)
#: The state after a turn of the role whose turn it is, and after a kept turn by its initial; 4 is no state.
NEXT = np.array([2, 2, 3, 2])
KEPT = np.array([[1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4], [4, 4, 4, 4]])
#: Initials (as places in ``INITIALS``) that may follow each other.
LEGAL_PAIRS = [(0, 1), (1, 2), (2, 1)]
NEVER = 1 << 40


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


class Pieces:
    """Pieces of conversations, each with one state wanted at its end (4: the end of a sound conversation).

    ``codes`` holds one number per turn: the place of its role in ``INITIALS``
    (3: another role), plus 4 if it is truncated, plus 8 if it must go.
    """

    def __init__(self, codes: list[np.ndarray], wanted: np.ndarray):
        self.turns = np.array([len(c) for c in codes])
        self.wanted = wanted
        self.first = _starts(self.turns + 1)
        self.last = self.first + self.turns
        self.code = np.concatenate([np.append(c, 8) for c in codes])
        self.to_come = self._costs()
        self._arcs()

    def _edits(self, code: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Costs (gap, letter, state) of deleting, keeping and reroling a turn and of all that follows it."""
        after = np.pad(after, ((0, 0), (0, 1)), constant_values=NEVER)
        stays = (np.where(code & 4, TRUNCATED, 0) + np.where(code & 8, NEVER, 0))[:, None]
        kept = np.take_along_axis(after, KEPT[code & 3], axis=1)
        return np.stack([after[:, :4] + DELETE, kept + stays, after[:, NEXT] + stays + REROLE], axis=1)

    def _costs(self) -> np.ndarray:
        to_come = np.full((len(self.code), 4), NEVER, dtype=np.int64)
        ends = self.wanted == 4
        to_come[self.last[ends]] = [0, 2 * INSERT, INSERT, 0]
        to_come[self.last[~ends], self.wanted[~ends]] = 0
        by_length = np.argsort(-self.turns, kind="stable")
        for back in range(1, int(self.turns.max()) + 1):
            at = self.last[by_length[:np.count_nonzero(self.turns >= back)]] - back
            cost = self._edits(self.code[at], to_come[at + 1]).min(axis=1)
            # After two insertions the same speaker is next as before the first.
            cost = np.minimum(cost, cost[:, NEXT] + INSERT)
            to_come[at] = np.minimum(cost, cost[:, NEXT] + INSERT)
        return np.minimum(to_come, NEVER)

    def _arcs(self) -> None:
        gaps = len(self.code)
        end = np.zeros(gaps, dtype=bool)
        end[self.last] = True
        closed = np.zeros(gaps, dtype=bool)
        closed[self.last[self.wanted != 4]] = True
        edits = self._edits(self.code, np.roll(self.to_come, -1, axis=0))
        edits[end] = NEVER
        inserts = self.to_come[:, NEXT] + INSERT
        inserts[closed] = NEVER
        costs = np.stack([edits[:, 0], inserts, edits[:, 1], edits[:, 2]], axis=1)
        gap, self.letter, state = np.nonzero((costs == self.to_come[:, None]) & (self.to_come < NEVER)[:, None])
        to_state = np.select([self.letter == 0, self.letter == 2], [state, KEPT[self.code[gap] & 3, state]], NEXT[state])
        tail, head = gap * 4 + state, (gap + (self.letter != 1)) * 4 + to_state
        self.speaker = np.where(self.letter == 0, 0, to_state)

        # The arc after the last one of an audit is ``none``, which ranks before all others and leads to itself.
        none = len(tail)
        rank = np.append(self.letter + 1, 0)
        least = self._least(rank, tail, gaps)
        # Arcs of one node differ in their letter, so the first ranks already tell which of them goes on.
        self.pointers = [np.append(least[head], none)]
        while (self.pointers[-1] != none).any():
            step = self.pointers[-1]
            rank = np.unique(rank * (none + 2) + rank[step], return_inverse=True)[1]
            self.pointers.append(step[step])
        self.least = self._least(rank, tail, gaps)

    @staticmethod
    def _least(rank: np.ndarray, tail: np.ndarray, gaps: int) -> np.ndarray:
        """The arc of least rank out of each node."""
        least = np.full(gaps * 4, len(tail))
        order = np.argsort(-rank[:-1], kind="stable")
        least[tail[order]] = order
        return least

    def audits(self, piece: np.ndarray, state: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """The least audit of each piece when it begins in a state, and who speaks after each edit (``-`` for deleted turns)."""
        none = len(self.letter)
        at = self.least[self.first[piece] * 4 + state]
        length, far = (at != none).astype(np.int64), at
        for k in range(len(self.pointers) - 1, -1, -1):
            further = self.pointers[k][far]
            length += np.where(further != none, 1 << k, 0)
            far = np.where(further != none, further, far)
        arc = np.repeat(at, length)
        step = np.arange(len(arc)) - np.repeat(_starts(length), length)
        for k, pointer in enumerate(self.pointers):
            arc = np.where(step >> k & 1, pointer[arc], arc)
        cuts = np.cumsum(length)[:-1]
        return tuple([part.tobytes() for part in np.split(values, cuts)] for values in (LETTERS[self.letter[arc]], SPEAKERS[self.speaker[arc]]))


SOLVED = "piece long, illegal long, costs array<long>, preference array<long>, audits array<string>, speakers array<string>"


def solve(some: pd.DataFrame) -> pd.DataFrame:
    """Audits of pieces (piece, codes, before, is_first, is_last) for every state at their start and their end."""
    codes = [np.frombuffer(c.encode(), dtype=np.uint8) - 65 for c in some["codes"]]
    ends = [[4] if last else [0, 1, 2, 3] for last in some["is_last"]]
    begins = [[0] if first else [0, 1, 2, 3] for first in some["is_first"]]
    many = np.array([len(e) for e in ends])
    owner = np.repeat(np.arange(len(codes)), many)
    pieces = Pieces([codes[i] for i in owner], np.concatenate(ends))
    asked = [(s, r) for i, r0 in enumerate(_starts(many)) for s in begins[i] for r in range(r0, r0 + many[i])]
    state, piece = np.array(asked).T
    audits, speakers = pieces.audits(piece, state)
    costs = pieces.to_come[pieces.first[piece], state]
    out, at = [], 0
    for i, name in enumerate(some["piece"]):
        mine = slice(at, at + len(begins[i]) * many[i])
        at = mine.stop
        order = np.argsort(np.argsort(np.array(audits[mine], dtype=object), kind="stable"))
        roles = codes[i] & 3 if not some["before"].iloc[i] else np.append((ord(some["before"].iloc[i]) - 65) & 3, codes[i] & 3)
        legal = sum(np.count_nonzero((roles[:-1] == a) & (roles[1:] == b)) for a, b in LEGAL_PAIRS)
        out.append((name, len(roles) - 1 - legal, costs[mine], order, [a.decode() for a in audits[mine]], [s.decode() for s in speakers[mine]]))
    return pd.DataFrame(out, columns=["piece", "illegal", "costs", "preference", "audits", "speakers"])


def join_pieces(group: pd.DataFrame) -> pd.DataFrame:
    """For each piece of one conversation, which of its audits belongs to the least cheapest repair."""
    group = group.sort_values("piece")
    totals, to_come = [], np.zeros(1, dtype=np.int64)
    for costs in reversed(group["costs"].tolist()):
        totals.append(np.asarray(costs).reshape(-1, len(to_come)) + to_come)
        to_come = totals[-1].min(axis=1)
    chosen, state = [], 0
    for total, preference in zip(reversed(totals), group["preference"]):
        order = np.asarray(preference).reshape(total.shape)[state]
        end = int(np.where(total[state] == total[state].min(), order, NEVER).argmin())
        chosen.append(state * total.shape[1] + end)
        state = end
    return pd.DataFrame({"piece": group["piece"], "choice": chosen})


class Repair:
    """The cheapest repair of every conversation in a table of turns (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first, and where that is equal by role
    and text. A null role or text counts as empty, rows with a null conv_id
    form one conversation, repeated rows count as repeated turns, and other
    columns are ignored. An empty table has no conversations.
    """

    def __init__(self, turns: DataFrame, stages: tables.Stages | None = None):
        stages = stages or tables.Stages(turns.sparkSession, "conversations")
        own = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
        order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
        self.rows = stages.keep(own.orderBy(*order).withColumn("row", F.monotonically_increasing_id()), "turns")
        self.faults = stages.keep(self._faults(), "faults")
        self.pieces = stages.keep(self._solved(stages), "audits")

    def _faults(self) -> DataFrame:
        """(conv_id, turn, row, role, fault): the first fault of each turn, if any."""
        trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
        initials = F.array(*map(F.lit, INITIALS))
        role = F.array_position(initials, F.left("role", F.lit(1))) - 1
        rows = self.rows.select("conv_id", "turn", "row", F.when(role < 0, len(INITIALS)).otherwise(role).cast("int").alias("role"),
                                F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))).alias("same"), F.right(trimmed, F.lit(1)).alias("end"))
        new = rows.groupBy("conv_id", "same").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
        fault = (F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate")
                 .when(~F.col("end").isin(".", "!", "?"), "truncated"))
        return rows.join(new, "row", "left").select("conv_id", "turn", "row", "role", fault.alias("fault"))

    def _solved(self, stages: tables.Stages) -> DataFrame:
        """(conv_id, piece, illegal, cost, audit, speakers); ``piece`` is the row at which it begins."""
        goes, cut = F.col("fault").isin("blank", "duplicate"), F.col("fault") == "truncated"
        code = F.char(65 + F.col("role") + F.when(cut, 4).when(goes, 8).otherwise(0))
        part = F.floor(F.col("row") / PIECE_TURNS)
        turns = F.sort_array(F.collect_list(F.struct("row", code.alias("code"))))
        pieces = self.faults.groupBy("conv_id", part.alias("part")).agg(
            F.min("row").alias("piece"), F.array_join(F.transform(turns, lambda t: t["code"]), "").alias("codes"))
        conversation = Window.partitionBy("conv_id").orderBy("part")
        pieces = pieces.select("conv_id", "piece", "codes", F.lag(F.right("codes", F.lit(1))).over(conversation).alias("before"),
                               F.lag("part").over(conversation).isNull().alias("is_first"),
                               F.lead("part").over(conversation).isNull().alias("is_last"),
                               F.min("piece").over(Window.partitionBy("conv_id")).alias("start"))
        pieces = stages.keep(pieces, "pieces")

        def run(batches):
            for batch in batches:
                held = batch["codes"].str.len().cumsum() // TURNS_AT_ONCE
                for _, some in batch.groupby(held):
                    yield solve(some)

        solved = pieces.select("piece", "codes", "before", "is_first", "is_last").mapInPandas(run, SOLVED)
        solved = stages.keep(solved.join(pieces.select("conv_id", "piece", "start", (F.col("is_first") & F.col("is_last")).alias("whole")), "piece"), "solved")
        # One row of 32 numbers for each piece of a conversation that has several.
        joined = (solved.where("not whole").select("start", "piece", "costs", "preference")
                  .groupBy("start").applyInPandas(join_pieces, "piece long, choice long"))
        choice = F.coalesce("choice", F.lit(0)).cast("int")
        return solved.join(joined, "piece", "left").select(
            "conv_id", "piece", "illegal", *[F.get(many, choice).alias(one) for many, one in (("costs", "cost"), ("audits", "audit"), ("speakers", "speakers"))])

    def turns(self) -> DataFrame:
        """(conv_id, piece, place, edit, role, text): every edit in order of piece and place, deleted turns included."""
        letters = self.pieces.select("conv_id", "piece", "speakers", F.posexplode(F.split("audit", "")).alias("place", "edit"), "audit")
        before = F.expr("length(replace(left(audit, place), 'I', ''))")
        letters = letters.select("conv_id", "piece", "place", "edit", F.expr("substring(speakers, place + 1, 1)").alias("speaker"),
                                 F.when(F.col("edit") != "I", F.col("piece") + before).alias("row"))
        given = F.when(F.col("speaker") == "u", "user").otherwise("assistant")
        role = F.when(F.col("edit").isin("I", "R"), given).otherwise(F.col("role"))
        return letters.join(self.rows.select("row", "role", "text"), "row", "left").select(
            "conv_id", "piece", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def report(self) -> DataFrame:
        """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row per conversation.

        ``gaps`` counts the numbers missing among its turns, ``illegal`` the
        neighbouring turns whose roles may not follow each other.
        """
        missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        found = self.faults.groupBy("conv_id").agg(
            F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
            *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
        audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "")
        audits = self.pieces.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
        return (found.join(audits.withColumnRenamed("conv_id", "_same"), F.col("conv_id").eqNullSafe(F.col("_same"))).drop("_same"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of repaired turns, written as ``role:text`` lines.

    A conversation's turns are hashed one after the other as they arrive in
    order, so its length doesn't matter for memory. Conversations without
    turns give no row.
    """
    lines = turns.where("edit <> 'D'").select(F.xxhash64("conv_id").alias("home"), "conv_id", "piece", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def hash_all(batches):
        known, digest, done = None, None, []
        for batch in batches:
            for home, conv, line in zip(batch["home"], batch["conv_id"], batch["line"]):
                if digest is None or (home, conv) != known:
                    if digest is not None:
                        done.append((known[1], digest.hexdigest()))
                    known, digest = (home, conv), hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"], dtype=object)
            done = []
        if digest is not None:
            yield pd.DataFrame([(known[1], digest.hexdigest())], columns=["conv_id", "repaired_sha256"], dtype=object)

    ordered = lines.withColumn("conv_id", F.col("conv_id").cast("string")).repartition("home").sortWithinPartitions("home", "piece", "place")
    found = ordered.mapInPandas(hash_all, "conv_id string, repaired_sha256 string")
    return found.select(F.col("conv_id").cast(conv_type).alias("conv_id"), "repaired_sha256")
