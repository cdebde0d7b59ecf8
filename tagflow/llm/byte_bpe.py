"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, and that
encoding is the encoding of a shorter prefix plus one last token. It is
therefore enough to store the last token of each prefix. The right last token
is the one that can follow the last token of the shorter prefix, which holds
when BPE leaves the two tokens as they are. Prefixes never change when text
is appended, so appends and edits re-encode only what follows them.

Texts are first cut into pieces by the vocabulary's split pattern; tokens
never cross pieces. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
import struct

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from tagflow.llm import tables

#: How texts are cut into pieces before merging; published with the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same rule for texts of ASCII and accented Latin letters only, in a form that Python's own engine runs faster.
PLAIN_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PLAIN_PATTERN = (rf" ?[{PLAIN_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\t-\r {PLAIN_LETTERS}0-9]+"
                 r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bounds the memory of a worker: how many pieces it remembers, and twice as many prefixes and token pairs.
REMEMBERED = 100_000
ROWS_AT_ONCE = 256
#: Prefixes of up to so many bytes are looked up across pieces, as words often begin alike.
SHARED_PREFIX = 32


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PrefixTable:
    """The last token and its predecessor's end for every prefix of one piece."""

    def __init__(self, coder: "ByteBpe", data: bytes = b""):
        self.coder, self.data = coder, b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the piece; the stored prefixes stay as they are."""
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def _last_token(self, end: int) -> int:
        for begin, token in self.coder.last_tokens(self.data[max(0, end - self.coder.longest):end]):
            begin = end - begin
            if begin == 0 or self.coder.follows(self.last[begin], token):
                return token
        raise ValueError("the vocabulary has no token for a byte of the text")

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of data[begin:end]; prefixes up to ``begin`` are kept."""
        rest = self.data[end:]
        self.data, self.last = self.data[:begin], self.last[:begin + 1]
        self.append(new + rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.coder.tokens[self.last[end]])
        return out[::-1]


class ByteBpe:
    """Encoder and decoder for one vocabulary of token ranks and the split pattern above."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        #: Every string that ends a token, with its own rank, or -1 if it is no token itself.
        self.endings = dict.fromkeys((token[i:] for token in ranks for i in range(1, len(token))), -1) | ranks
        self.any_text = regex.compile(SPLIT_PATTERN).findall
        self.plain_text = re.compile(PLAIN_PATTERN).findall
        self.other_letters = re.compile(f"[^\\t-\\r -~{PLAIN_LETTERS}]").search
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.edges: tuple[dict[int, list[int]], dict[int, list[int]]] = ({}, {})
        self.prefixes: dict[bytes, int] = {}
        self.pieces = _Pieces(self)

    def split(self, text: str) -> list[str]:
        return self.any_text(text) if self.other_letters(text) else self.plain_text(text)

    def last_tokens(self, data: bytes) -> list[tuple[int, int]]:
        """(length, token) of the tokens that end the data, longest first."""
        endings, size, found = self.endings, 1, []
        # Longer strings end no token once a shorter one ends none.
        while size <= len(data) and (token := endings.get(data[-size:])) is not None:
            if token >= 0:
                found.append((size, token))
            size += 1
        return found[::-1]

    def last_token(self, data: bytes) -> int:
        """The last token of a short piece; only those of its prefixes are encoded that decide it."""
        known = self.prefixes.get(data)
        if known is None:
            for size, known in self.last_tokens(data):
                if size == len(data) or self.follows(self.last_token(data[:-size]), known):
                    break
            else:
                raise ValueError("the vocabulary has no token for a byte of the text")
            if len(self.prefixes) >= 2 * REMEMBERED:
                self.prefixes.clear()
            self.prefixes[data] = known
        return known

    def piece_ids(self, data: bytes) -> list[int]:
        if len(data) > SHARED_PREFIX:
            return PrefixTable(self, data).ids()
        out = []
        while data:
            out.append(self.last_token(data))
            data = data[:-len(self.tokens[out[-1]])]
        return out[::-1]

    def follows(self, left: int, right: int) -> bool:
        """Whether BPE keeps these two tokens when their bytes stand together."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 2 * REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """No merge across the border comes before the merges that build the two tokens.

        The parts at the border grow as merges of rising rank take place, so
        it is enough to test each state of the border once, in that order.
        """
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        never = len(self.tokens)
        while True:
            grow_left = ends[i + 1] if i + 1 < len(ends) else never
            grow_right = starts[j + 1] if j + 1 < len(starts) else never
            across = self.ranks.get(self.tokens[ends[i]] + self.tokens[starts[j]], never)
            if across < grow_left and across <= grow_right and across < never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            if grow_right <= grow_left:
                j += 1

    def _edge(self, token: int, side: int) -> list[int]:
        """The parts at the token's left (0) or right (1) edge, from its byte to the whole token."""
        known = self.edges[side].get(token)
        if known is None:
            halves = self._halves(token)
            known = self.edges[side][token] = [token] if halves is None else [*self._edge(halves[side], side), token]
        return known

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one, or None for a byte."""
        if token not in self.halves:
            parts = [self.tokens[token][i:i + 1] for i in range(len(self.tokens[token]))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text or ""))), dtype="<u4")

    def append(self, text: str, ids: np.ndarray, more: str) -> np.ndarray:
        """Ids of text + more, given those of text: only its last two pieces can change."""
        tail = "".join(self.split(text)[-2:])
        return np.concatenate([ids[:len(ids) - len(self.encode(tail))], self.encode(tail + more)])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class _Pieces(dict):
    """Ids of pieces met before, as bytes; emptied when it has grown large."""

    def __init__(self, coder: ByteBpe):
        super().__init__()
        self.coder = coder

    def __missing__(self, piece: str) -> bytes:
        ids = self.coder.piece_ids(piece.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 256:
            self[piece] = ids
        return ids


@functools.lru_cache(maxsize=1)
def coder_of(lines: bytes) -> ByteBpe:
    """The coder of a vocabulary file, kept by a Python worker from task to task."""
    return ByteBpe(parse_ranks(lines))


def rank_lines(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file, read where the job starts; it is a few MB at most."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None, column: str = "ids") -> DataFrame:
    """``docs`` with an array of token ids per text."""
    lines = docs.sparkSession.sparkContext.broadcast(rank_lines(tokenizer_dir))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != column),
                        f"`{column}` array<int>"])

    def encode(batches):
        coder = coder_of(lines.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[at:at + ROWS_AT_ONCE]
                yield some.assign(**{column: [coder.encode(t).view("<i4") for t in some[text]]})

    return tables.map_frames(docs, encode, schema)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the bytes they give back."""
    lines = spark.sparkContext.broadcast(rank_lines(tokenizer_dir))

    def digest(batches):
        coder = coder_of(lines.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = coder.encode(text)
                rows.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(coder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], dtype=object)

    return tables.map_frames(
        tables.documents(spark, data_dir).select("doc_id", "text"), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
