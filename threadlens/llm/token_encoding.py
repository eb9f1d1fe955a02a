"""Byte-level BPE encoding that reuses the tokens of chunks which documents share.

A rolling hash over the bytes cuts every text into chunks, so equal passages
are cut alike wherever they stand.  Each task encodes a chunk once and keeps its
tokens.  A cut may fall inside a word, so the outer words of a chunk are left
open: the loose ends on both sides of a cut are joined and encoded anew.  The
join grows until it reaches a place where the tokens of either side must agree
with those of the whole text: before a single space between two characters that
are not white space, where the tokenizer always starts a new piece.

``encode`` and ``decode`` use a rank file (base64 token, rank) as tiktoken reads
it.  An ``<|endoftext|>`` in a text becomes its special token.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.text_blocks import BYTE_VALUES, Block, with_text_results

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CHUNK_MASK = np.uint64((1 << 10) - 1)
KEPT_BYTES = 8 << 20
_SAFE = re.compile(r"(?<=\S) (?=\S)")
# White space as the pattern's engine sees it.  Runs of this length exhaust that engine.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}")


class Encoder:
    """Encodes texts by chunks; keeps the tokens of chunks up to KEPT_BYTES of text."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])] + [END_OF_TEXT.encode()]
        self.bpe = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.one_piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.chunks: dict[str, tuple[str, array | None, str]] = {}
        self.kept = 0

    def plain(self, text: str) -> list[int]:
        """Encode a text at once."""
        if END_OF_TEXT in text:
            first, *others = text.split(END_OF_TEXT)
            tokens = self.ordinary(first)
            for other in others:
                tokens += [len(self.tokens) - 1, *self.ordinary(other)]
            return tokens
        return self.ordinary(text)

    def ordinary(self, text: str) -> list[int]:
        """Encode a text at once; special tokens in it are plain text.

        The pattern takes a run of white space as one piece, without its last
        character if a word follows.  Very long runs are cut off by that rule.
        """
        if len(text) < 10000 or not _LONG_SPACE.search(text):
            return self.bpe.encode_ordinary(text)
        tokens, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            tokens += self.bpe.encode_ordinary(text[at : run.start()])
            tokens += self.one_piece.encode_ordinary(text[run.start() : end])
            at = end
        return tokens + self.bpe.encode_ordinary(text[at:])

    def chunk(self, chunk: str) -> tuple[str, array | None, str]:
        """Loose start, tokens and loose end of a chunk; no tokens if no place in it is safe."""
        known = self.chunks.get(chunk)
        if known is None:
            first = _SAFE.search(chunk)
            if first is None:
                known = (chunk, None, "")
            else:
                last = chunk.rfind(" ")
                while not _SAFE.match(chunk, last):
                    last = chunk.rfind(" ", 0, last)
                known = (chunk[: first.start()], array("i", self.plain(chunk[first.start() : last])), chunk[last:])
            self.kept += len(chunk)
            if self.kept > KEPT_BYTES:
                self.chunks, self.kept = {}, len(chunk)
            self.chunks[chunk] = known
        return known

    def encode(self, chunks: list[str]) -> array:
        """The tokens of the chunks' joined text."""
        out = array("i")
        loose = ""
        for chunk in chunks:
            start, tokens, end = self.chunk(chunk)
            loose += start
            if tokens is not None:
                out.extend(self.plain(loose))
                out.extend(tokens)
                loose = end
        out.extend(self.plain(loose))
        return out

    def encode_block(self, block: Block) -> list[array]:
        cuts = chunk_cuts(block)
        bounds = np.searchsorted(cuts, block.offsets)
        rows = []
        for r in range(block.rows):
            at = [block.offsets[r], *cuts[bounds[r] : bounds[r + 1]], block.offsets[r + 1]]
            rows.append(self.encode([str(block.data[a:b], "utf-8") for a, b in zip(at, at[1:], strict=False) if a < b]))
        return rows

    def decode(self, tokens: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, tokens)).decode("utf-8", "replace")


def chunk_cuts(block: Block) -> np.ndarray:
    """Places to cut, where a hash of the preceding 16 bytes has ten zero bits, between characters."""
    h = BYTE_VALUES[block.data]
    for step in (1, 2, 4, 8):  # the hash of twice as many bytes
        h[step:] = (h[step:] ^ (h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step))) * np.uint64(0xD6E8FEB86659FD93)
    cuts = np.flatnonzero((h[:-1] >> np.uint64(40)) & CHUNK_MASK == 0) + 1
    return cuts[(block.data[cuts] & 0xC0) != 0x80]


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> Encoder:
    return Encoder(rank_file)


def rank_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Append ``tokens``, the token ids of the whole text; a null text has none.

    ``ranks`` is the path of the rank file on every executor.
    """
    result = T.StructType([T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def run(block: Block) -> list:
        rows = encoder(ranks).encode_block(block)
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.concatenate([np.frombuffer(row, np.int32) for row in rows]))]

    return with_text_results(docs, text, result, run)


def decode(encoded: DataFrame, ranks: str, decoded: str = "decoded_text") -> DataFrame:
    """Append the text that ``tokens`` stand for; null tokens give an empty text."""
    kept = [f for f in encoded.schema if f.name.lower() != decoded.lower()]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [encoder(ranks).decode(x.values.to_pylist() if x.is_valid else []) for x in part["tokens"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*names, decoded])

    return encoded.select(*names).mapInArrow(run, T.StructType([*kept, T.StructField(decoded, T.StringType())]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text they decode to."""
    ranks = rank_file()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
