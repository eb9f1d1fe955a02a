"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens.  Where a token of either ends at the same
byte, the text is cut into groups; all tokens of one group are linked with each
other.  How many documents link an id of one vocabulary with an id of the other
tells which tokens stand for the same text.

A very long text is not read by one task.  It is cut into byte ranges, and each
range gives a *fragment*: an open head up to its first common end, closed groups,
and an open tail behind its last common end.  Fragments combine associatively:
the tail of one and the head of the next form a seam, in which new common ends may
close groups.  Closed groups stay where they are; only heads and tails go up a
tree of combinations, ``FAN_IN`` at a time.  The tokenizers are cut at places of
their own, each where its tokens cannot depend on what stands before.

Documents are counted by blocks of some megabytes.  A block holds each pair of ids
once, so a pair that every document has costs one row a block in the shuffles.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import token_encoding
from threadlens.llm.scratch import stored

PIECE_FILE = "piece_bpe_32k.model"
PART_BYTES = 1 << 16
BLOCK_TOKENS = 1 << 19
FAN_IN = 64
# Behind a letter and before white space or punctuation the byte-level tokenizer always starts anew.
_WORD_END = regex.compile(r"(?<=\p{L})(?=[\s\p{P}])")


@dataclass
class Tokens:
    """Ids of both tokenizers with the byte at which each token ends."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(x) for x in zip(self.arrays(), other.arrays(), strict=True)))

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_end, self.b, self.b_end

    def upto(self, end: int) -> tuple[Tokens, Tokens]:
        """The tokens that end at ``end`` or before, and the rest."""
        i, j = np.searchsorted(self.a_end, end, "right"), np.searchsorted(self.b_end, end, "right")
        return (
            Tokens(self.a[:i], self.a_end[:i], self.b[:j], self.b_end[:j]),
            Tokens(self.a[i:], self.a_end[i:], self.b[j:], self.b_end[j:]),
        )


NO_TOKENS = Tokens(*(np.zeros(0, np.int64) for _ in range(4)))


@dataclass
class Fragment:
    """A byte range: tokens up to its first common end, closed groups and tokens
    behind its last common end.  Without a common end, all tokens are in ``head``."""

    head: Tokens
    closed: list[Tokens]
    tail: Tokens
    has_end: bool

    @classmethod
    def of(cls, tokens: Tokens) -> Fragment:
        common = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
        if not len(common):
            return cls(tokens, [], NO_TOKENS, False)
        head, rest = tokens.upto(common[0])
        closed, tail = rest.upto(common[-1])
        return cls(head, [closed] if len(closed.a) else [], tail, True)

    def __add__(self, other: Fragment) -> Fragment:
        seam = Fragment.of((self.tail if self.has_end else self.head) + other.head)
        if not self.has_end and not other.has_end:
            return seam
        if not self.has_end:  # the seam ends with the other's first common end
            return Fragment(seam.head, seam.closed + other.closed, other.tail, True)
        between = [x for x in [seam.head, *seam.closed] if len(x.a)] if seam.has_end else []
        if other.has_end:
            return Fragment(self.head, self.closed + between + other.closed, other.tail, True)
        return Fragment(self.head, self.closed + between, seam.tail if seam.has_end else seam.head, True)


class Tokenizers:
    """The byte-level tokenizer (A) and the piece tokenizer (B), with the bytes of their tokens."""

    def __init__(self, ranks: str, pieces: str):
        self.bytewise = token_encoding.encoder(ranks)
        self.piecewise = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.piecewise.id_to_piece(i) for i in range(self.piecewise.get_piece_size())]
        octet = [self.piecewise.is_byte(i) for i in range(len(names))]
        self.a_bytes = self.bytewise.tokens
        self.b_bytes = [
            bytes([int(n[1:-1], 16)]) if o else n.replace("▁", " ").encode() for n, o in zip(names, octet, strict=True)
        ]
        self.a_size, self.b_size = (np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes))
        # Characters that adjoin in some piece: between any other two the piece tokenizer never joins.
        self.joined = {n[i : i + 2] for n, o in zip(names, octet, strict=True) if not o for i in range(len(n) - 1)}
        self.fresh = self.piecewise.encode("\n")  # a line feed stands alone, so what follows it starts without a space

    def encode(self, a_text: str, b_text: str, a_at: int = 0, b_at: int = 0) -> Tokens | None:
        """Tokens of two ranges of ``' ' + text``, which start at bytes ``a_at`` and
        ``b_at``; None if the tokens don't give back the text."""
        a = self.bytewise.ordinary(a_text)
        b = self._pieces(b_text)
        if b"".join(map(self.a_bytes.__getitem__, a)) != a_text.encode("utf-8", "replace"):
            return None
        if b"".join(map(self.b_bytes.__getitem__, b)) != b_text.encode("utf-8", "replace"):
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return Tokens(a, a_at + np.cumsum(self.a_size[a]), b, b_at + np.cumsum(self.b_size[b]))

    def _pieces(self, text: str) -> list[int]:
        if text.startswith(" "):
            return self.piecewise.encode(text[1:])  # the tokenizer puts a space before every text
        return self.piecewise.encode("\n" + text)[len(self.fresh) :] if text else []

    def ranges(self, text: str, size: int = PART_BYTES) -> Iterator[tuple[int, str, int, str]]:
        """Cut a text into ranges of about ``size`` characters: first byte and text of
        each tokenizer's range."""
        a_from = b_from = a_at = b_at = 0
        while a_from < len(text) or b_from < len(text):
            aim = min(max(a_from, b_from) + size, len(text))
            found = _WORD_END.search(text, aim)
            a_to = found.start() if found else len(text)
            b_to = aim
            while b_to < len(text) and text[b_to - 1 : b_to + 1].replace(" ", "▁") in self.joined:
                b_to += 1
            a, b = text[a_from:a_to], text[b_from:b_to]
            yield a_at, a, b_at, b
            a_at, b_at = a_at + len(a.encode("utf-8", "replace")), b_at + len(b.encode("utf-8", "replace"))
            a_from, b_from = a_to, b_to


@lru_cache(maxsize=2)
def tokenizers(ranks: str, pieces: str) -> Tokenizers:
    return Tokenizers(ranks, pieces)


class Groups:
    """Groups and links of the tokens of some documents; each document ends with a common end."""

    def __init__(self, docs: list[Tokens]):
        # Lay the documents end to end, so that one pass finds the groups of all.
        base, parts = 0, []
        for tokens in docs:
            start = min(tokens.a_end[0], tokens.b_end[0]) - 1 if len(tokens.a) else 0
            parts.append(Tokens(tokens.a, tokens.a_end - start + base, tokens.b, tokens.b_end - start + base))
            base += int(tokens.a_end[-1] - start) if len(tokens.a) else 0
        every = Tokens(*(np.concatenate(x) for x in zip(NO_TOKENS.arrays(), *(p.arrays() for p in parts), strict=True)))
        in_b = np.zeros(base + 1, bool)
        in_b[every.b_end] = True
        closes = in_b[every.a_end]
        self.tokens, self.common = every, every.a_end[closes]
        self.a_group = np.cumsum(closes) - closes
        self.b_group = np.searchsorted(self.common, every.b_end)
        self.a_count = np.bincount(self.a_group, minlength=len(self.common))
        self.b_count = np.bincount(self.b_group, minlength=len(self.common))
        self.a_of = np.repeat(np.arange(len(docs)), [len(d.a) for d in docs])
        self.n_a, self.n_b = (np.array([len(x) for x in t], np.int64) for t in ([d.a for d in docs], [d.b for d in docs]))
        self.group_of = self.a_of[closes]
        self.n_groups = np.bincount(self.group_of, minlength=len(docs))
        self.links = self.a_count * self.b_count
        self.n_links = np.zeros(len(docs), np.int64)
        np.add.at(self.n_links, self.group_of, self.links)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair (A's id in the upper half) and number of links, each pair once a document."""
        t, large = self.tokens, self.links > 1 << 12
        times = np.where(large[self.a_group], 0, self.b_count[self.a_group])
        first = (np.cumsum(self.b_count) - self.b_count)[self.a_group]
        at = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
        found = [(np.repeat(self.a_of, times), np.repeat(t.a, times) << 32 | t.b[at], np.ones(len(at), np.int64))]
        for g in np.flatnonzero(large):  # many links between few ids
            a, n = np.unique(t.a[self.a_group == g], return_counts=True)
            b, m = np.unique(t.b[self.b_group == g], return_counts=True)
            pair = (a[:, None] << 32 | b).ravel()
            found.append((np.full(len(pair), self.group_of[g]), pair, np.outer(n, m).ravel()))
        doc, pair, n = (np.concatenate(x) for x in zip(*found, strict=True))
        known, place = np.unique(pair, return_inverse=True)
        once, where = np.unique(doc * max(1, len(known)) + place, return_inverse=True)
        total = np.zeros(len(once), np.int64)
        np.add.at(total, where, n)
        return once // max(1, len(known)), known[once % max(1, len(known))], total

    def texts(self) -> list[str]:
        """The groups of each document: ``a1,a2|b1;a3|b2,b3``."""
        t = self.tokens
        a_last = np.diff(self.a_group, append=-1) != 0
        b_last = np.diff(self.b_group, append=-1) != 0
        before_a = (np.cumsum(self.b_count) - self.b_count)[self.a_group]
        before_b = np.cumsum(self.a_count)[self.b_group]
        code = np.zeros(len(t.a) + len(t.b), np.int64)
        code[np.arange(len(t.a)) + before_a] = t.a * 4 + a_last
        code[np.arange(len(t.b)) + before_b] = t.b * 4 + 2 * b_last
        names = _names(int(code.max(initial=0)) // 4 + 1)
        stops = np.cumsum(self.n_a + self.n_b)
        words = list(map(names.__getitem__, code.tolist()))
        return ["".join(words[i:j])[:-1] for i, j in zip(stops - self.n_a - self.n_b, stops, strict=True)]


_known_names: list[str] = []


def _names(ids: int) -> list[str]:
    """For each id: followed by a comma, a bar and a semicolon."""
    while len(_known_names) < 4 * ids:
        k = len(_known_names) // 4
        _known_names.extend((f"{k},", f"{k}|", f"{k};", ""))
    return _known_names


_BLOCK = (
    "block long, whole long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " groups_sha256 array<string>, pairs array<long>, documents array<int>, n_pairs array<int>, place array<int>, links array<int>"
)
_TOKENS = "a array<int>, a_end array<long>, b array<int>, b_end array<long>"
_OPEN = f"head struct<{_TOKENS}>, tail struct<{_TOKENS}>, has_end boolean"
_PART = f"doc_id long, whole long, part long, good boolean, at long, closed struct<{_TOKENS}>, {_OPEN}"


def _row_ids() -> Iterator[int]:
    """Numbers that no other task gives."""
    first = TaskContext.get().partitionId() << 33
    while True:
        yield first
        first += 1


def _block(ids: Iterator[int], whole: int | None, doc_ids: list, docs: list[Tokens], digest: bool = True) -> dict:
    groups = Groups(docs)
    doc, pair, links = groups.pairs()
    known, place, documents = np.unique(pair, return_inverse=True, return_counts=True)
    digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups.texts()] if digest else [""] * len(docs)
    return {
        "block": next(ids), "whole": whole, "doc_id": doc_ids,
        "n_a": groups.n_a, "n_b": groups.n_b, "n_groups": groups.n_groups, "n_links": groups.n_links,
        "groups_sha256": digests, "pairs": known, "documents": documents,
        "n_pairs": np.bincount(doc, minlength=len(docs)), "place": place, "links": links,
    }


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One batch a row; arrays of numbers become lists."""

    def column(value: object, kind: pa.DataType) -> pa.Array:
        if isinstance(value, np.ndarray):
            return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), pa.array(value).cast(kind.value_type))
        return pa.array([value], kind)

    for row in rows:
        yield pa.RecordBatch.from_arrays([column(row[f.name], f.type) for f in schema], names=schema.names)


def _arrow(schema: str, spark: SparkSession) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def _as_row(tokens: Tokens) -> dict:
    return {k: x.tolist() for k, x in zip(("a", "a_end", "b", "b_end"), tokens.arrays(), strict=True)}


def _from_row(row: dict) -> Tokens:
    return Tokens(*(np.array(row[k], np.int64) for k in ("a", "a_end", "b", "b_end")))


def _short_blocks(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Encode texts that fit one task, in blocks of about BLOCK_TOKENS tokens."""
    schema = _arrow(_BLOCK, docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, doc_ids, held, size = _row_ids(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py()
                spaced = f" {text}" if text else ""
                tokens = tokenizers(*files).encode(spaced, spaced) if text else None
                doc_ids.append(doc_id.as_py())
                held.append(tokens or NO_TOKENS)
                size += len(held[-1].a)
                if size > BLOCK_TOKENS or len(held) >= BLOCK_TOKENS:
                    yield from _batches([_block(ids, None, doc_ids, held)], schema)
                    doc_ids, held, size = [], [], 0
        if held:
            yield from _batches([_block(ids, None, doc_ids, held)], schema)

    return docs.select("doc_id", "text").mapInArrow(run, _BLOCK)


def _long_parts(docs: DataFrame, files: tuple[str, str], part_bytes: int) -> DataFrame:
    """Fragments of long texts, each encoded in a task of its own choice."""
    schema = _arrow(_PART, docs.sparkSession)
    ranges = "doc_id long, whole long, part long, a_at long, a_text string, b_at long, b_text string"
    cut_schema = _arrow(ranges, docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _row_ids()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                whole = next(ids)
                for part, found in enumerate(tokenizers(*files).ranges(f" {text.as_py()}", part_bytes)):
                    row = dict(zip(cut_schema.names, (doc_id.as_py(), whole, part, *found), strict=True))
                    yield from _batches([row], cut_schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                tokens = tokenizers(*files).encode(r["a_text"], r["b_text"], r["a_at"], r["b_at"])
                yield from _batches([_fragment_row(r, Fragment.of(tokens or NO_TOKENS), tokens is not None)], schema)

    parts = docs.select("doc_id", "text").mapInArrow(cut, ranges).repartition("whole", "part")
    return parts.mapInArrow(encode, _PART)


def _fragment_row(of: dict, found: Fragment, good: bool = True) -> dict:
    closed = reduce(Tokens.__add__, found.closed, NO_TOKENS)
    return {
        "doc_id": of["doc_id"], "whole": of["whole"], "part": of["part"], "good": good,
        "at": int(closed.a_end[0]) if len(closed.a) else None, "closed": _as_row(closed),
        "head": _as_row(found.head), "tail": _as_row(found.tail), "has_end": found.has_end,
    }


def _combined(parts: DataFrame) -> DataFrame:
    """Combine FAN_IN neighbouring fragments into one: a row for it, and one for each seam that closes groups."""
    schema = _arrow(_PART, parts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist())
        for _, near in groupby(rows, key=lambda r: (r["whole"], r["part"] // FAN_IN)):
            whole = None
            for r in near:
                found = Fragment(_from_row(r["head"]), [], _from_row(r["tail"]), r["has_end"])
                whole = found if whole is None else whole + found
                for seam in whole.closed:
                    yield from _batches([_fragment_row(r, Fragment(NO_TOKENS, [seam], NO_TOKENS, True)) | {"part": None}], schema)
                whole.closed = []
            yield from _batches([_fragment_row(r | {"part": r["part"] // FAN_IN}, whole)], schema)

    near = F.floor(F.col("part") / FAN_IN)
    return parts.repartition("whole", near).sortWithinPartitions("whole", "part").mapInArrow(run, _PART)


def _long_groups(parts: DataFrame) -> DataFrame:
    """``doc_id, whole, at, closed``: all groups of long texts, in closed runs that start at ``at``.

    Texts with a part that its tokens don't give back have none.
    """
    bad = parts.where("NOT good").select("whole").distinct()
    parts = parts.join(bad, "whole", "left_anti")
    closed, size = parts.where("at IS NOT NULL"), (parts.agg(F.max("part")).first()[0] or 0) + 1
    while size > 1:
        parts = stored(_combined(parts), "token_fragments")
        closed = closed.unionByName(parts.where("part IS NULL"))
        parts, size = parts.where("part IS NOT NULL"), -(-size // FAN_IN)
    # A text starts and ends with a common end: its last head is a run of groups, and nothing follows its last end.
    heads = parts.withColumns({"closed": F.col("head"), "at": F.lit(0).cast("long")})
    return closed.unionByName(heads).select("doc_id", "whole", "at", "closed")


def _long_blocks(groups: DataFrame) -> DataFrame:
    schema = _arrow(_BLOCK, groups.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _row_ids()
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1).to_pylist()[0]
                row = _block(ids, r["whole"], [r["doc_id"]], [_from_row(r["closed"])], digest=False)
                yield from _batches([row | {"block": -1 - row["block"]}], schema)

    return groups.mapInArrow(run, _BLOCK)


def _long_digests(groups: DataFrame) -> DataFrame:
    """Digest of the groups of each long text, read in order and never joined."""
    result = "whole long, groups_sha256 string"
    schema = _arrow(result, groups.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist())
        for whole, runs in groupby(rows, key=lambda r: r["whole"]):
            digest, mark = hashlib.sha256(), ""
            for r in runs:
                digest.update((mark + Groups([_from_row(r["closed"])]).texts()[0]).encode())
                mark = ";"
            yield from _batches([{"whole": whole, "groups_sha256": digest.hexdigest()}], schema)

    return groups.repartition("whole").sortWithinPartitions("whole", "at").mapInArrow(run, result)


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, n, best``: documents that hold each pair, and whether that is the most for its A id."""
    short = blocks.where("whole IS NULL").select(F.explode(F.arrays_zip("pairs", "documents")).alias("x"))
    short = short.select(F.col("x.pairs").alias("pair"), F.col("x.documents").cast("long").alias("n"))
    long = blocks.where("whole IS NOT NULL").select("whole", F.explode("pairs").alias("pair")).distinct()
    counts = short.unionByName(long.select("pair", F.lit(1).cast("long").alias("n"))).groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "token_pairs")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align(
    docs: DataFrame, ranks: str, pieces: str, part_bytes: int = PART_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of ``docs`` (``doc_id``, an integer, and ``text``).

    ``ranks`` and ``pieces`` are the tokenizers' files on every executor.  Returns

    * for every row of ``docs`` its ``doc_id``, the number of tokens (``n_a``,
      ``n_b``), groups and links, how many links are the commonest of their A id
      (``n_best``), the sum of all links' document counts (``count_sum``) and a
      digest of the groups;
    * ``a_id, b_id, n_documents, best`` for every pair of ids that is linked.

    A null or empty text, or one that tokens don't give back, has no tokens: all
    numbers are 0 and the digest is empty.  Repeated rows count as documents of
    their own.  Other columns are not read.
    """
    files = (ranks, pieces)
    is_long = F.coalesce(F.octet_length("text") > part_bytes, F.lit(False))
    parts = stored(_long_parts(docs.where(is_long), files, part_bytes), "token_fragments")
    groups = stored(_long_groups(parts), "token_groups")
    blocks = stored(_short_blocks(docs.where(~is_long), files).unionByName(_long_blocks(groups)), "token_blocks")
    counts = stored(_pair_counts(blocks), "token_pair_counts")

    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
    known = asked.groupBy("block").agg(F.collect_list(F.struct("at", "n", "best")).alias("known"))
    told = blocks.drop("pairs", "documents").join(known, "block", "left")
    found = told.mapInArrow(_weighed, _WEIGHED)

    short = found.where("whole IS NULL").drop("whole")
    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    long = found.where("whole IS NOT NULL").groupBy("whole").agg(*[F.sum(c).alias(c) for c in sums])
    long = parts.where("part = 0").select("doc_id", "whole").join(long, "whole", "left").join(_long_digests(groups), "whole", "left")
    long = long.fillna(0, sums).fillna("", ["groups_sha256"]).select(short.columns)
    pairs = counts.select(
        F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b_id"), F.col("n").alias("n_documents"), "best"
    )
    return short.unionByName(long), pairs


_WEIGHED = (
    "doc_id long, whole long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the pair counts of each document's links."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            get = lambda name: row[name].values.to_numpy(zero_copy_only=False)
            n_pairs, place, links = (get(k).astype(np.int64) for k in ("n_pairs", "place", "links"))
            n = best = np.zeros(0, np.int64)
            if row["known"].is_valid:
                at, count, most = row["known"].values.flatten()
                order = np.argsort(at.to_numpy())
                n, best = count.to_numpy()[order], most.to_numpy(zero_copy_only=False)[order].astype(np.int64)
            doc = np.repeat(np.arange(len(n_pairs)), n_pairs)
            sums = np.zeros((2, len(n_pairs)), np.int64)
            np.add.at(sums[0], doc, links * best[place])
            np.add.at(sums[1], doc, links * n[place])
            columns = [row[k].values for k in ("doc_id",)]
            columns.append(pa.array([row["whole"].as_py()] * len(n_pairs), pa.int64()))
            columns += [row[k].values for k in ("n_a", "n_b", "n_groups", "n_links")] + [pa.array(s) for s in sums]
            columns.append(row["groups_sha256"].values)
            yield pa.RecordBatch.from_arrays(
                columns,
                names=["doc_id", "whole", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )


def piece_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align(docs, token_encoding.rank_file(), piece_file())[0]
