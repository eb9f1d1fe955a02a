"""Exact removal of repeated passages, over suffix arrays built where texts can match.

A byte is removed if a string of ``MIN_BYTES`` bytes that covers it also starts
earlier: in a document with a smaller id, or sooner in the same one.

Two equal strings of that size hold the same smallest hash among their runs of
``GRAM`` bytes.  Consecutive starts with the same smallest hash form a *stretch*,
so a text has about one stretch for every 35 bytes, and only stretches with the
same hash can match.

1. Each stretch sends its hash, a 64-bit digest of its bytes and its place.  Of equal
   stretches all but the first are repeats.  Stretches whose hash occurs nowhere
   else are settled too.
2. The rest, around the edges of copied passages, fetch their bytes.  A suffix
   array over them is scanned with a stack for common-prefix intervals.
   Intervals whose members differ in the byte before them are the maximal
   repeats; all their occurrences but the first are removed.
3. A hash with very many different stretches, as around a passage in a large
   part of the documents, is *common*.  Its stretches would not fit one suffix
   array, so each of their strings of ``MIN_BYTES`` bytes goes by its own hash,
   and all but the first of equal ones are removed.

Equal stretches and strings within one batch, or part of a large one, are settled
there, so one in very many documents reaches a task once per batch or part.  Different stretches that are
common within a batch are spread by their digests; one of them goes where the
hash is settled, and makes it common there.  Records travel as packed arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.scratch import stored
from threadlens.llm.text_blocks import BYTE_VALUES, Block, RangeHashes, blocks, mixed

MIN_BYTES = 100
GRAM = 32
MAX_STARTS = MIN_BYTES - GRAM + 1
GROUPS_PER_PARTITION = 4
ARRAY_STRETCHES = 2000
BATCH_STRETCHES = 100

# doc and crc (of the text) name a document; starts is the number of start places.
STRETCH = np.dtype(
    [("key", "u8"), ("digest", "u8"), ("doc", "i8"), ("crc", "u4"), ("start", "i4"), ("starts", "u1"), ("sure", "?"), ("common", "?")]
)
# A string of MIN_BYTES bytes, by two hashes.
STRING = np.dtype([("hash", "u8"), ("check", "u8"), ("doc", "i8"), ("crc", "u4"), ("start", "i4")])
SPAN = np.dtype([("doc", "i8"), ("crc", "u4"), ("start", "i4"), ("end", "i4")])


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of ``width`` values."""
    size = 1
    while size < width and len(x):
        step = min(size, width - size)
        x = pick(x[:-step], x[step:])
        size += step
    return x


def stretches(block: Block, doc: np.ndarray) -> np.ndarray:
    """The STRETCH records of a block.  Start places whose string stands earlier
    in the same stretch are marked as sure repeats."""
    data, n = block.data, len(block.data) - MIN_BYTES + 1
    if n < 1:
        return np.zeros(0, STRETCH)
    grams, size = BYTE_VALUES[data], 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + grams[size:]
        grams ^= grams >> np.uint64(29)
        size *= 2
    grams = mixed(grams)
    least = _sliding(grams, MAX_STARTS, np.minimum)
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    fits = row[:n] == row[MIN_BYTES - 1 :]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:n] != row[: n - 1]) | (fits[1:] != fits[:-1])
    hashes = RangeHashes(BYTE_VALUES[data])
    # A smallest hash that occurs twice within reach may mean a string that repeats with a short period.
    top = _sliding(np.pad(least, MAX_STARTS - 1), MAX_STARTS, np.maximum)
    at = np.flatnonzero(grams == top)
    twice = at[1:][(grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) <= MAX_STARTS)]
    tied = np.zeros(n, bool)
    first, stop = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], n)
    near = np.searchsorted(twice, first) < np.searchsorted(twice, stop + MAX_STARTS)
    tied = np.flatnonzero(np.repeat(near, stop - first) & fits)
    again = np.zeros(n, bool)
    if len(tied):
        of = np.repeat(np.arange(len(first)), stop - first)[tied]
        string = hashes(tied, tied + MIN_BYTES) ^ mixed(of.astype(np.uint64))
        again[tied] = True
        again[tied[np.unique(string, return_index=True)[1]]] = False
        new[1:] |= again[1:] != again[:-1]
        first = np.flatnonzero(new)
        stop = np.append(first[1:], n)
    # Longer stretches are cut, so that every one spans few bytes.
    pieces = -(-(stop - first) // MAX_STARTS)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + part * MAX_STARTS
    stop = np.minimum(np.repeat(stop, pieces), first + MAX_STARTS)
    use = fits[first]
    first, stop = first[use], stop[use]
    crc = np.array([zlib.crc32(block.text(r)) for r in range(block.rows)], np.uint32)
    out = np.zeros(len(first), STRETCH)
    of = row[first]
    out["key"], out["digest"] = least[first], hashes(first, stop + MIN_BYTES - 1)
    out["doc"], out["crc"], out["start"] = doc[of], crc[of], first - block.offsets[of]
    out["starts"], out["sure"] = stop - first, again[first]
    return out


def _later_copies(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort stretches by content, then place.  Returns them and which are later copies of an equal one."""
    found = found[np.lexsort((found["start"], found["crc"], found["doc"], found["starts"], found["digest"], found["key"]))]
    head = np.ones(len(found), bool)
    for name in ("key", "digest", "starts"):
        same = found[name][1:] == found[name][:-1]
        head[1:] &= same
    head[1:] = ~head[1:]
    first = found[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(found) else found
    later = np.zeros(len(found), bool)
    for name in ("doc", "crc", "start"):
        later |= found[name] != first[name]
    return found, later


def _spans(found: np.ndarray, size: np.ndarray) -> np.ndarray:
    out = np.zeros(len(found), SPAN)
    for name in ("doc", "crc", "start"):
        out[name] = found[name]
    out["end"] = found["start"] + size
    return out


def _strings(found: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The STRING records of stretches whose bytes follow each other in ``data``."""
    starts = found["starts"].astype(np.int64)
    first = np.cumsum(starts + MIN_BYTES - 1) - (starts + MIN_BYTES - 1)
    of = np.repeat(np.arange(len(found)), starts)
    inner = np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
    at, values = first[of] + inner, BYTE_VALUES[data]
    out = np.zeros(len(of), STRING)
    out["hash"], out["check"] = (RangeHashes(x)(at, at + MIN_BYTES) for x in (values, mixed(values)))
    out["doc"], out["crc"], out["start"] = found["doc"][of], found["crc"][of], found["start"][of] + inner
    return out


def _first_strings(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of equal strings, and the SPAN records that the later ones cover."""
    found = found[np.lexsort((found["start"], found["crc"], found["doc"], found["check"], found["hash"]))]
    head = np.ones(len(found), bool)
    head[1:] = (found["hash"][1:] != found["hash"][:-1]) | (found["check"][1:] != found["check"][:-1])
    first = found[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(found) else found
    later = found[(found["doc"] != first["doc"]) | (found["crc"] != first["crc"]) | (found["start"] != first["start"])]
    later = later[np.lexsort((later["start"], later["crc"], later["doc"]))]
    opens = np.ones(len(later), bool)
    opens[1:] = (later["doc"][1:] != later["doc"][:-1]) | (later["crc"][1:] != later["crc"][:-1])
    opens[1:] |= later["start"][1:] > later["start"][:-1] + MIN_BYTES
    closes = np.append(opens[1:], True)[: len(later)]
    return found[head], _spans(later[opens], later["start"][closes] - later["start"][opens] + MIN_BYTES)


def _packed(by: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The records of each number in ``by`` as bytes."""
    if not len(by):
        return
    order = np.argsort(by, kind="stable")
    by, records = by[order], records[order]
    heads = np.flatnonzero(np.diff(by, prepend=-1))
    for a, b in zip(heads, np.append(heads[1:], len(by)), strict=True):
        yield int(by[a]), records[a:b].tobytes()


def _records(column: pa.ChunkedArray | pa.Array, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in column.to_pylist() if x)])


def maximal_repeats(data: np.ndarray, first: np.ndarray, starts: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeats of at least MIN_BYTES bytes among snippets.

    Snippet i begins at ``data[first[i]]`` and has ``starts[i]`` places where a
    string of MIN_BYTES bytes fits.  ``order[i]`` ranks the snippets by their
    place in the corpus.  Returns start places in ``data``, and for each the
    length of its longest repeat that also starts earlier.
    """
    of = np.repeat(np.arange(len(first)), starts)
    inner = np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = first[of] + inner
    string = RangeHashes(BYTE_VALUES[data])(at, at + MIN_BYTES)
    _, group, count = np.unique(string, return_inverse=True, return_counts=True)
    use = count[group] > 1  # other suffixes share no prefix of that size
    of, inner, at = of[use], inner[use], at[use]
    left = (starts[of] - inner) + MIN_BYTES - 1  # bytes to the snippet's end
    before = np.where(inner > 0, data[at - 1].astype(np.int64), -1)
    place = order[of] * 256 + inner
    width = MIN_BYTES + MAX_STARTS
    text = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[at]
    text[np.arange(width) >= left[:, None]] = 0
    suffixes = np.argsort(text.view(f"S{width}").ravel(), kind="stable")
    text, left, before, place = text[suffixes], left[suffixes], before[suffixes], place[suffixes]
    differs = text[1:] != text[:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    longest = np.zeros(len(at), np.int64)

    # Each open interval: common prefix, first suffix, the byte before all its members or -1 if they differ.
    open_: list[list[int]] = []
    preceding = before.tolist()
    for k, prefix in enumerate([*common.tolist(), 0] if len(at) else []):
        low, byte = k, preceding[k]
        while open_ and open_[-1][0] > prefix:
            size, low, seen = open_.pop()
            byte = seen if seen == byte else -1
            if byte == -1:
                members = slice(low, k + 1)
                later = place[members] > place[members].min()
                longest[members] = np.where(later, np.maximum(longest[members], size), longest[members])
        if prefix >= MIN_BYTES:
            if open_ and open_[-1][0] == prefix:
                if open_[-1][2] != byte:
                    open_[-1][2] = -1
            else:
                open_.append([prefix, low, byte])
    found = longest > 0
    return at[suffixes][found], longest[found]


def _by_key(found: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split stretches and their bytes into parts of about ARRAY_STRETCHES; a hash stays in one part.

    A stretch that came twice, from repeated rows, is taken once."""
    size = found["starts"].astype(np.int64) + MIN_BYTES - 1
    first = np.cumsum(size) - size
    order = np.lexsort((found["start"], found["crc"], found["doc"], found["key"]))
    new = np.ones(len(order), bool)
    new[1:] = np.any([found[n][order[1:]] != found[n][order[:-1]] for n in ("start", "crc", "doc", "key")], axis=0)
    order = order[new]
    key, low = found["key"][order], 0
    while low < len(order):
        high = int(np.searchsorted(key, key[min(low + ARRAY_STRETCHES, len(order)) - 1], "right"))
        some = order[low:high]
        inner = np.arange(size[some].sum()) - np.repeat(np.cumsum(size[some]) - size[some], size[some])
        yield found[some], data[np.repeat(first[some], size[some]) + inner]
        low = high


def _repeats_among(found: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The SPAN records of later copies among stretches whose bytes follow each other in ``data``."""
    starts = found["starts"].astype(np.int64)
    first = np.cumsum(starts + MIN_BYTES - 1) - (starts + MIN_BYTES - 1)
    order = np.empty(len(found), np.int64)
    order[np.lexsort((found["start"], found["crc"], found["doc"]))] = np.arange(len(found))
    at, size = maximal_repeats(data, first, starts, order)
    of = np.searchsorted(first, at, "right") - 1
    gone = found[of]
    gone["start"] += (at - first[of]).astype(np.int32)
    return _spans(gone, size.astype(np.int32))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``text`` is binary; ``spans`` are its removed byte ranges, apart and in
    order, and ``kept`` is what remains.  ``doc_id`` is an integer; a null one
    ranks last.  A null text is empty.  Rows with equal id and text are one
    document, and get the same result.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = next(n for n in range(GROUPS_PER_PARTITION * partitions + 1, 1 << 40) if all(n % k for k in range(2, int(n**0.5) + 1)))
    ranked = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    docs = docs.select("doc_id", ranked.alias("doc"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch["doc"].to_numpy()
            found = [stretches(b, doc[b.first : b.first + b.rows]) for b in blocks(batch["text"])]
            found, later = _later_copies(np.concatenate([np.zeros(0, STRETCH), *found]))
            found["sure"] |= later
            # Sure repeats need no partner, so they go anywhere.
            spread = np.where(found["sure"], found["start"].astype(np.uint64) + found["doc"].astype(np.uint64), found["key"])
            rest = np.flatnonzero(~found["sure"])
            _, one, of, count = np.unique(found["key"][rest], return_index=True, return_inverse=True, return_counts=True)
            found["common"][rest] = count[of] > BATCH_STRETCHES
            apart = found["common"].copy()
            apart[rest[one]] = False
            spread[apart] = found["digest"][apart]
            yield _rows(_packed((spread % np.uint64(partitions)).astype(np.int64), found), "bucket", "stretches")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.Array]] = {}
        for batch in batches:
            for bucket, packed in zip(batch["bucket"].to_pylist(), batch["stretches"], strict=True):
                held.setdefault(bucket, []).append(packed)
        for packed in held.values():
            found = _records(pa.chunked_array([pa.array([p.as_py() for p in packed], pa.binary())]), STRETCH)
            sure, found = found[found["sure"]], found[~found["sure"]]
            found, later = _later_copies(found)
            _, of = np.unique(found["key"], return_inverse=True)
            count = np.bincount(of[~later], minlength=1)
            common = (np.bincount(of[found["common"]], minlength=len(count)) > 0) | (count > ARRAY_STRETCHES)
            found["common"] = common[of]
            open_ = (found["common"] | (count[of] > 1))[~later]
            gone = np.concatenate([sure, found[later]])
            found = found[~later]
            gone = _spans(gone, gone["starts"].astype(np.int32) + MIN_BYTES - 1)
            yield _rows(_packed(gone["doc"] % groups, gone), "group", "spans", "asked")
            yield _rows(_packed(found["doc"][open_] % groups, found[open_]), "group", "asked", "spans")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _beside(batches, STRETCH):
            found, cut = [np.zeros(0, STRETCH)], []
            for _, text, wanted in texts:
                for start, starts in zip(wanted["start"].tolist(), wanted["starts"].tolist(), strict=True):
                    cut.append(text[start : start + starts + MIN_BYTES - 1])
                found.append(wanted)
            wanted = np.concatenate(found)
            near, common = np.flatnonzero(~wanted["common"]), np.flatnonzero(wanted["common"])
            bucket = (wanted["key"][near] % np.uint64(partitions)).astype(np.int64)
            places = [(b, np.frombuffer(at, np.int64)) for b, at in _packed(bucket, near)]
            rows = [(b, wanted[at].tobytes(), b"".join(cut[k] for k in at), None, None) for b, at in places]
            for low in range(0, len(common), ARRAY_STRETCHES):
                some = common[low : low + ARRAY_STRETCHES]
                strings, gone = _first_strings(_strings(wanted[some], np.frombuffer(b"".join(cut[k] for k in some), np.uint8)))
                bucket = (strings["hash"] % np.uint64(partitions)).astype(np.int64)
                rows += [(b, None, None, packed, None) for b, packed in _packed(bucket, strings)]
                rows += [(b, None, None, None, packed) for b, packed in _packed(gone["doc"] % partitions, gone)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), *[pa.binary()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "stretches", "bytes", "strings", "gone"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes | None, ...]]] = {}
        for batch in batches:
            for bucket, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(bucket, []).append(tuple(parts))
        for parts in held.values():
            some, text, strings, gone = zip(*parts, strict=True)
            found = _records(pa.array(some, pa.binary()), STRETCH)
            data = np.frombuffer(b"".join(filter(None, text)), np.uint8)
            gone = [_records(pa.array(gone, pa.binary()), SPAN), *(_repeats_among(*some) for some in _by_key(found, data))]
            gone.append(_first_strings(_records(pa.array(strings, pa.binary()), STRING))[1])
            gone = np.concatenate(gone)
            yield _rows(_packed(gone["doc"] % groups, gone), "group", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kinds = (pa.int64(), pa.binary(), pa.list_(span), pa.binary())
        for texts in _beside(batches, SPAN):
            rows = []
            for doc_id, text, gone in texts:
                gone = gone[np.argsort(gone["start"], kind="stable")]
                start, end = gone["start"], np.maximum.accumulate(gone["end"])
                new = np.append(True, start[1:] > end[:-1])[: len(gone)]
                start, end = start[new].tolist(), end[np.append(new[1:], True)[: len(gone)]].tolist()
                kept = b"".join(text[e:s] for e, s in zip([0, *end], [*start, len(text)], strict=True))
                rows.append((doc_id, text, [{"start": s, "end": e} for s, e in zip(start, end, strict=True)], kept))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "text", "spans", "kept"])

    found = docs.select("doc", "text").mapInArrow(find, "bucket long, stretches binary")
    settled = stored(found.repartition(partitions, "bucket").mapInArrow(settle, "group long, spans binary, asked binary"), "repeats")
    texts = docs.select(F.pmod("doc", F.lit(groups)).alias("group"), F.lit(1).alias("turn"), F.col("doc_id").cast("long"), "doc", "text")

    def beside(records: DataFrame) -> DataFrame:
        """Documents, each group of them after the packed records about it."""
        nothing = F.lit(None).cast("long")
        first = records.select("group", F.lit(0).alias("turn"), nothing.alias("doc_id"), nothing.alias("doc"), "records")
        return texts.union(first).repartition(partitions, "group").sortWithinPartitions("group", "turn")

    asked = settled.where("asked IS NOT NULL").select("group", F.col("asked").alias("records"))
    snippets = beside(asked).mapInArrow(fetch, "bucket long, stretches binary, bytes binary, strings binary, gone binary")
    compared = snippets.repartition(partitions, "bucket").mapInArrow(compare, "group long, spans binary")
    gone = settled.where("spans IS NOT NULL").select("group", "spans").union(compared).withColumnRenamed("spans", "records")
    return beside(gone).mapInArrow(remove, "doc_id long, text binary, spans array<struct<start:int,end:int>>, kept binary")


def _beside(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[Iterator[tuple[int, bytes, np.ndarray]]]:
    """For each batch its documents as id, text and the records about them.

    Only the records of one group of documents are held at a time.
    """
    group, packed, places, none = None, [], {}, np.zeros(0, kind)

    def texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, np.ndarray]]:
        nonlocal group, packed, places
        for of, turn, doc_id, doc, text in zip(*batch.columns, strict=True):
            if of.as_py() != group:
                group, packed, places = of.as_py(), [], {}
            if turn.as_py() == 0:
                packed.append(text.as_py())
                continue
            if packed:
                found = np.unique(np.concatenate([np.frombuffer(x, kind) for x in packed]))
                found = found[np.lexsort((found["crc"], found["doc"]))]
                heads = np.flatnonzero(np.append(True, (found["doc"][1:] != found["doc"][:-1]) | (found["crc"][1:] != found["crc"][:-1])))
                names = zip(found["doc"][heads].tolist(), found["crc"][heads].tolist(), strict=True)
                places, packed = dict(zip(names, np.split(found, heads[1:]), strict=True)), []
            data = text.as_py()
            yield doc_id.as_py(), data, places.get((doc.as_py(), zlib.crc32(data)), none)

    for batch in batches:
        yield texts(batch)


def _rows(packed: Iterator[tuple[int, bytes]], number: str, name: str, *empty: str) -> pa.RecordBatch:
    rows = list(packed)
    columns = {number: pa.array([n for n, _ in rows], pa.int64()), name: pa.array([p for _, p in rows], pa.binary())}
    columns |= {e: pa.nulls(len(rows), pa.binary()) for e in empty}
    return pa.RecordBatch.from_pydict(dict(sorted(columns.items(), key=lambda x: ("bucket", "group", "spans", "asked", "stretches").index(x[0]))))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    found = repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    size = F.octet_length("text").cast("long")
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
