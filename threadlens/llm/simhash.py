"""SimHash near-duplicates, found through a covering code.

A fingerprint has 64 bits.  Two that differ in at most 3 bits differ in at most
one bit in one of their halves.  On 31 bits of each half the Hamming code puts a
codeword, an anchor, within one bit of every value.  A fingerprint's nearest
anchor is its home; the fingerprint is also copied to every other anchor within
two bits (covering radius plus the one bit allowed).  So of two linked
fingerprints, one is at the home of the other, and only fingerprints that meet
at an anchor are compared.

Equal fingerprints are merged first.  At an anchor, links are reported as trees
that span the linked fingerprints, not as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.components import connected_components
from threadlens.llm.scratch import stored
from threadlens.llm.text_blocks import Block, with_text_results

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SMALL_GROUP = 12


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half of the shingle hashes have it.

    Words are separated by ASCII white space, A-Z count as a-z, and a text of
    fewer words forms one shingle.  A text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=False)),
        np.uint64,
        len(words) - size + 1,
    )
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        octets = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Append ``simhash``, the fingerprint as a signed 64-bit number; null texts have no words."""

    def run(block: Block) -> list:
        found = [fingerprint(block.text(r), shingle) for r in range(block.rows)]
        return [np.array(found, np.uint64).view(np.int64)]

    return with_text_results(docs, text, T.StructType([T.StructField("simhash", T.LongType())]), run)


_HALF = np.uint64((1 << 31) - 1)
_SYNDROMES = np.zeros((4, 256), np.uint8)  # by octet: the positions 1 to 31 of its set bits, combined by XOR
for _octet in range(4):
    for _bit in range(8):
        if 8 * _octet + _bit < 31:
            _SYNDROMES[_octet, (np.arange(256) >> _bit) & 1 == 1] ^= 8 * _octet + _bit + 1


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits of each half of the fingerprints: the index of
    the fingerprint and the anchor, with the half in bit 31."""
    of, found = [], []
    bit = np.concatenate([[0], np.uint64(1) << np.arange(31, dtype=np.uint64)]).astype(np.uint64)
    for half in range(2):
        value = (prints >> np.uint64(32 * half)) & _HALF
        syndrome = np.zeros(len(value), np.int64)
        for octet in range(4):
            syndrome ^= _SYNDROMES[octet, ((value >> np.uint64(8 * octet)) & np.uint64(255)).astype(np.int64)]
        for i in range(32):
            # Flipping bits i and i ^ syndrome (0: none) leads to a codeword; each such pair is taken once.
            j = i ^ syndrome
            use = np.flatnonzero((i < j) | ((i == 0) & (j == 0)))
            of.append(use)
            found.append((value[use] ^ bit[i] ^ bit[j[use]]) | np.uint64(half << 31))
    return np.concatenate(of), np.concatenate(found).astype(np.int64)


def _spanning_links(ids: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among the fingerprints of one anchor."""
    links, left = [], np.arange(len(ids))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[x]) <= max_bits
            links += [(int(ids[x]), int(ids[y])) for y in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links among distinct fingerprints (``simhash, node``) within
    ``max_bits`` (at most 3) that connect the same nodes as all such links."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the covering code finds fingerprints within 0 to 3 bits")

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, anchor = anchors(batch.column("simhash").to_numpy().view(np.uint64))
            rows = batch.take(pa.array(of))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), *rows.columns], names=["anchor", *rows.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(k).to_numpy() for k in ("anchor", "simhash", "node")]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            yield _compared([x[:last] for x in held], max_bits)
            held = [x[last:] for x in held]  # the last anchor may go on in the next batch
        if held is not None:
            yield _compared(held, max_bits)

    rows = prints.select("simhash", "node").mapInArrow(replicate, "anchor long, simhash long, node long")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def _compared(rows: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    anchor, prints, node = rows[0], rows[1].view(np.uint64), rows[2]
    heads = np.flatnonzero(np.diff(anchor, prepend=-1))
    size = np.diff(np.append(heads, len(anchor)))
    of_row = np.repeat(size, size)
    found = [np.zeros((0, 2), np.int64)]
    small = of_row <= SMALL_GROUP
    for lag in range(1, min(SMALL_GROUP, len(anchor))):
        at = np.flatnonzero(small[:-lag] & (anchor[lag:] == anchor[:-lag]))
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits]
        found.append(np.stack([node[at], node[at + lag]], 1))
    for at in np.flatnonzero(size > SMALL_GROUP):
        part = slice(heads[at], heads[at] + size[at])
        found.append(np.array(_spanning_links(node[part], prints[part], max_bits), np.int64).reshape(-1, 2))
    links = np.sort(np.unique(np.concatenate(found), axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def near_duplicates(
    docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, simhash, component_id`` for every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to.
    ``doc_id`` is an integer; rows where it is null take part like any other,
    but never name a component.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", text), text, shingle).select("doc_id", "simhash"), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    named = connected_components(near_links(distinct.where("node IS NOT NULL"), max_bits))
    classes = distinct.join(named, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every component, with all its columns.

    Rows that repeat this ``doc_id`` stay too, and so do rows without one.
    """
    kept = near_duplicates(docs, text).where("doc_id = component_id").select("doc_id").distinct()
    marked = docs.join(kept.withColumn("_kept", F.lit(True)), "doc_id", "left")
    return marked.where("_kept OR doc_id IS NULL").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
