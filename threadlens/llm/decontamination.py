"""Benchmark decontamination: find and remove test passages in training texts.

Texts are reduced to words: A-Z in lower case; digits, a-z and every character
outside ASCII form words, all else separates them.  Each benchmark item gives
the windows of its consecutive words (a shorter item is one window).

The windows' hashes are broadcast as a hash set of fixed size: three bits for each
window in a table of ``2 ** filter_bits``.  Documents are scanned window by window
against it.  What it lets through, and little else, is then verified: a join with
the windows themselves on two independent hashes of 64 bits names the items.  So
neither Spark's driver nor a task ever holds the benchmark, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.scratch import stored
from threadlens.llm.text_blocks import BYTE_VALUES, Block, RangeHashes, mixed, with_text_results, word_bounds

WINDOW_WORDS = 10
FILTER_BITS = 28  # 32 MiB; lets through one other window in 200 when the benchmark has 17 million

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
CONTAMINATION = T.StructType(
    [
        T.StructField("word_count", T.LongType()),
        T.StructField("hit_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(SPAN)),
        T.StructField("hit_items", T.ArrayType(T.StringType())),
    ]
)


_WINDOW = T.StructType(
    [
        T.StructField("first", T.IntegerType()),  # number of the first word
        T.StructField("words", T.IntegerType()),
        T.StructField("start", T.IntegerType()),  # byte range
        T.StructField("end", T.IntegerType()),
        T.StructField("hash_1", T.LongType()),
        T.StructField("hash_2", T.LongType()),
    ]
)


class _Words:
    """The words of a block, and hashes over any runs of them."""

    def __init__(self, block: Block):
        self.data = _LOWER[block.data]
        self.start, self.end, self.row = word_bounds(block, _WORD)
        self.count = np.bincount(self.row, minlength=block.rows)
        self.place = np.arange(len(self.row)) - (np.cumsum(self.count) - self.count)[self.row]
        self.offsets = block.offsets
        self.hashes = self._hashes(BYTE_VALUES)

    def _hashes(self, values: np.ndarray) -> RangeHashes:
        return RangeHashes(RangeHashes(values[self.data])(self.start, self.end))

    def windows(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """Lists of _WINDOW for each row, of the runs that start at the words ``first``."""
        second = self._hashes(mixed(~BYTE_VALUES)) if len(first) else self.hashes
        row, last = self.row[first], first + size
        columns = [self.place[first], size, self.start[first] - self.offsets[row], self.end[last - 1] - self.offsets[row]]
        columns = [pa.array(x.astype(np.int32)) for x in columns]
        columns += [pa.array(h(first, last).view(np.int64)) for h in (self.hashes, second)]
        ends = np.searchsorted(row, np.arange(len(self.offsets))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, _WINDOW.names))


def _place(hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - filter_bits)).astype(np.int64)


def _places(hashes: np.ndarray, filter_bits: int) -> list[np.ndarray]:
    """The three places of each hash in the filter."""
    spread = mixed(hashes)
    return [_place(x, filter_bits) for x in (hashes, spread, mixed(spread))]


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, words, hash_1, hash_2`` of every window."""

    def run(block: Block) -> list:
        words = _Words(block)
        size = np.minimum(words.count, window)[words.row]
        first = np.flatnonzero(words.place + size <= words.count[words.row])
        return [words.windows(first, size[first])]

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    found = with_text_results(items, "text", T.StructType([T.StructField("windows", T.ArrayType(_WINDOW))]), run)
    return found.select("item_id", F.explode("windows").alias("w")).select("item_id", "w.words", "w.hash_1", "w.hash_2").distinct()


def _filter(windows: DataFrame, filter_bits: int) -> np.ndarray:
    """The filter's table, put together by tasks: the driver gets its words of 64 bits that are not zero."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(np.concatenate(_places(batch.column(0).to_numpy().view(np.uint64), filter_bits)))
            word, first = np.unique(at >> 6, return_index=True)
            bits = np.uint64(1) << (at & 63).astype(np.uint64)
            bits = np.bitwise_or.reduceat(bits, first) if len(at) else bits
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], names=["word", "bits"])

    words = windows.select("hash_1").mapInArrow(places, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    found, table = words.toArrow(), np.zeros(1 << (filter_bits - 6), np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the windows that were hit in each document: number of words, and byte ranges."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        words, spans = [], []
        for windows in batch.column("hits"):
            first, size, start, end = (windows.values.field(k).to_numpy() for k in range(4))
            order = np.argsort(first, kind="stable")
            first, start, last = first[order], start[order], np.maximum.accumulate((first + size)[order])
            opens = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
            closes = np.append(opens[1:], len(first)) - 1
            words.append(int((last[closes] - first[opens]).sum()))
            ends = np.maximum.accumulate(end[order])[closes]
            spans.append([{"start": a, "end": b} for a, b in zip(start[opens].tolist(), ends.tolist(), strict=True)])
        columns = [batch.column("row_id"), pa.array(words, pa.int64()), pa.array(spans, kind), batch.column("hit_items")]
        yield pa.RecordBatch.from_arrays(columns, names=["row_id", "hit_words", "hit_spans", "hit_items"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    keep_text: bool = True,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Append ``word_count``, ``hit_words``, ``hit_spans`` (byte ranges in the
    UTF-8 text, from the first to the last word of each hit run) and
    ``hit_items`` (ids of the items found).

    ``benchmark`` has ``item_id`` and ``text``.  Null texts have no words.  An
    item without id marks words but is not listed.  Repeated rows are documents of
    their own.  Input columns with the names of the new ones give way.  A text is
    held whole, with some 25 times its size for its words.  ``keep_text`` False
    leaves out the text itself.
    """
    windows = stored(_benchmark_windows(benchmark, window), "benchmark_windows")
    sizes = sorted(r[0] for r in windows.select("words").distinct().collect())  # at most ``window`` of them
    table = docs.sparkSession.sparkContext.broadcast(_filter(windows, filter_bits))

    def scan(block: Block) -> list:
        words, found, size_of = _Words(block), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in sizes:
            first = np.flatnonzero(words.place + size <= words.count[words.row])
            hashes = words.hashes(first, first + size)
            for _ in range(3):
                place = _place(hashes, filter_bits)
                known = (table.value[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
                first, hashes = first[known], mixed(hashes[known])
            found.append(first)
            size_of.append(np.full(len(first), size))
        first, size = np.concatenate(found), np.concatenate(size_of)
        order = np.argsort(first, kind="stable")
        return [words.count, words.windows(first[order], size[order])]

    result = T.StructType([T.StructField("word_count", T.LongType()), T.StructField("likely", T.ArrayType(_WINDOW))])
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {*CONTAMINATION.names, "likely", "row_id"}]
    scanned = with_text_results(docs.select(*kept), text, result, scan)
    scanned = scanned if keep_text else scanned.drop(text)
    # Rows are numbered once and for all as they are written.
    scanned = stored(scanned.withColumn("row_id", F.monotonically_increasing_id()), "scanned_texts")

    likely = scanned.select("row_id", F.explode("likely").alias("w")).select("row_id", "w.*")
    verified = likely.join(windows, ["words", "hash_1", "hash_2"]).groupBy("row_id")
    hits = F.collect_set(F.struct("first", "words", "start", "end")).alias("hits")
    verified = verified.agg(hits, F.array_sort(F.collect_set("item_id")).alias("hit_items"))
    merged = verified.mapInArrow(_merged, T.StructType([T.StructField("row_id", T.LongType()), *CONTAMINATION.fields[1:]]))
    clean, hit = scanned.where("size(likely) = 0"), scanned.where("size(likely) > 0").join(merged, "row_id", "left")
    empty = {"hit_words": F.lit(0).cast("long"), "hit_spans": F.array().cast(T.ArrayType(SPAN)), "hit_items": F.array().cast("array<string>")}
    names = [c for c in scanned.columns if c not in ("likely", "row_id")]
    hit = hit.select(*names, *[F.coalesce(c, e).alias(c) for c, e in empty.items()])
    return clean.select(*names, *[e.alias(c) for c, e in empty.items()]).unionByName(hit)


def remove_contamination(found: DataFrame, text: str = "text") -> DataFrame:
    """Cut the hit spans out of the text and drop the columns of :func:`find_contamination`.

    Untouched texts stay as they are, and no document is dropped.
    """
    data = F.encode(text, "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.col("hit_spans")["end"])
    ends = F.concat(F.col("hit_spans")["start"], F.array(F.octet_length(text)))
    kept = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda x: F.substring(data, x["a"] + 1, x["b"] - x["a"]))
    joined = F.aggregate(kept, F.lit(b""), lambda done, x: F.concat(done, x))
    cut = F.when(F.size("hit_spans") > 0, F.decode(joined, "UTF-8")).otherwise(F.col(text))
    return found.withColumn(text, cut).drop(*CONTAMINATION.names)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and from how many items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), keep_text=False)
    return found.select(
        "doc_id",
        F.col("word_count").alias("n_words"),
        F.col("hit_words").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
    )
