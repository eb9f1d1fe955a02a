"""Near-duplicate documents by shared word runs, found through MinHash bands.

A document's set holds its distinct runs of five words.  Each run is hashed once;
the hash chooses one of 192 bins, and a bin keeps its smallest hash (one-permutation
hashing).  An empty bin takes the value of the first filled bin in a random order of
its own (optimal densification).  Six bins form a band, and documents with an equal
band meet in a bucket.  Two documents that share 85% of their runs miss each other in
all 32 bands less than once in three million times.

A bucket gives a star, not all pairs: each member is compared with one hub, which is
the member that meets most others over all bands, as an original meets its edited
copies.  Links are confirmed on the full sets.

Two members can also be linked with each other while one is not linked with the hub.
Then they agree in something that sets them apart from what is usual among the members,
or both are linked with the most usual member.  Edits are seldom shared by chance, so only
members that meet there, in different components, are compared.  No link that joins two
components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.components import connected_components
from threadlens.llm.scratch import stored
from threadlens.llm.text_blocks import BYTE_VALUES, Block, RangeHashes, mixed, with_text_results, word_bounds

SHINGLE_WORDS = 5
MIN_SHARE = 85
BANDS = 32
BAND_BINS = 6
BINS = BANDS * BAND_BINS

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
# For every bin, all bins in an order drawn once and for all.
_PROBES = np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_SECOND = np.uint64(0x5851F42D4C957F2D)


def shingles(block: Block, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct run of ``words`` words, in this order; a text
    of fewer words is one run."""
    start, end, row = word_bounds(block, _WORD)
    sequence = RangeHashes(RangeHashes(BYTE_VALUES[_LOWER[block.data]])(start, end))
    count = np.bincount(row, minlength=block.rows)
    size = np.minimum(count, words)[row]
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    first = np.flatnonzero(place + size <= count[row])
    found, of = sequence(first, first + size[first]), row[first]
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return of[new], found[new]


def signatures(row: np.ndarray, found: np.ndarray, rows: int) -> np.ndarray:
    """Smallest hash of each bin, with empty bins filled; ``found`` is sorted within its row."""
    place = ((found >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    key = row * BINS + place
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    out, filled = np.zeros(rows * BINS, np.uint64), np.zeros(rows * BINS, bool)
    out[key[first]], filled[key[first]] = found[first], True
    some = np.zeros(rows, bool)
    some[row] = True
    empty = np.flatnonzero(~filled & np.repeat(some, BINS))
    for probe in _PROBES.T:
        if not len(empty):
            break
        source = empty - empty % BINS + probe[empty % BINS]
        ready = filled[source]
        out[empty[ready]] = out[source[ready]]
        empty = empty[~ready]
    return out.reshape(rows, BINS)


_PRINT = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_1", T.LongType()),
        T.StructField("set_2", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def _prints(block: Block) -> list:
    """Set size, a digest of the set in two halves, and the bands."""
    row, found = shingles(block)
    halves = np.zeros((2, block.rows), np.uint64)
    np.add.at(halves[0], row, mixed(found))
    np.add.at(halves[1], row, mixed(found ^ _SECOND))
    # A band's hash depends on its number and on the order of its bins.
    factors = mixed(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
    bands = mixed((signatures(row, found, block.rows) * factors).reshape(block.rows, BANDS, BAND_BINS).sum(2, dtype=np.uint64))
    ends = (np.arange(block.rows + 1) * BANDS).astype(np.int32)
    return [
        np.bincount(row, minlength=block.rows),
        *halves.view(np.int64),
        pa.ListArray.from_arrays(ends, bands.ravel().view(np.int64)),
    ]


def _sets(block: Block) -> list:
    row, found = shingles(block)
    ends = np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, found.view(np.int64))]


def _compared(pairs: DataFrame, docs: DataFrame, min_share: int) -> DataFrame:
    """Compare the full sets of the document ids ``a, b``: appends both sets as ``of_a`` and ``of_b``, and ``alike``."""
    asked = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    kind = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])
    sets = with_text_results(docs.join(asked, "doc_id", "left_semi"), "text", kind, _sets).select("doc_id", "shingles")
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = both.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = both.withColumn("common", common)
    alike = (F.col("common") > 0) & (100 * F.col("common") >= min_share * (F.size("of_a") + F.size("of_b") - F.col("common")))
    return both.withColumn("alike", alike).drop("common")


def _usual_differences(stars: DataFrame) -> DataFrame:
    """State the differences of ``stars`` from what is usual in each star, not from its hub.

    The usual set holds the runs that more than half of the members have.  Where the hub
    is an edited copy, all others share the runs that it has lost; they have those in common
    with the usual set, so that ``added`` and ``missing`` keep only what sets a member apart.
    """
    runs = F.concat(
        F.transform("added", lambda e: F.struct(e.alias("run"), F.lit(True).alias("adds"))),
        F.transform("missing", lambda e: F.struct(e.alias("run"), F.lit(False).alias("adds"))),
    )
    held = stars.select("star", "members", F.explode(runs).alias("of")).groupBy("star", "of.run", "of.adds")
    usual = held.agg(F.count("*").alias("n"), F.first("members").alias("members")).where("2 * n > members")
    usual = usual.groupBy("star").agg(
        F.collect_list(F.when(F.col("adds"), F.col("run"))).alias("gained"),
        F.collect_list(F.when(~F.col("adds"), F.col("run"))).alias("lost"),
    )
    none = F.array().cast("array<bigint>")
    stars = stars.join(usual, "star", "left").withColumns({c: F.coalesce(c, none) for c in ("gained", "lost")})
    added = F.concat(F.array_except("added", "gained"), F.array_except("lost", "missing"))
    missing = F.concat(F.array_except("missing", "lost"), F.array_except("gained", "added"))
    return stars.withColumns({"added": added, "missing": missing}).drop("gained", "lost", "members")


def _other_pairs(stars: DataFrame, named: DataFrame, min_share: int) -> DataFrame:
    """``a, b``: members of one star, in different components, that may be linked.

    Sets x and y are linked if ``(100 + min_share)`` times the number of runs that only one
    has is at most ``(100 - min_share) * (|x| + |y|)``.  ``excess`` is a member's part of that
    sum when it shares no difference from the usual set.  Two such members are linked if their
    excesses add up to 0 or less, and then both are linked with the member of least excess.

    All others share a difference.  If both add a run, take the rarest of these: x adds few
    runs that are rarer, since y lacks at most ``part / 100`` of x, and at most
    ``part / whole`` where x is the smaller set.  So runs that many members add seldom make
    two of them meet.  If they add nothing in common, they lack the same run, and all that
    either adds sets them apart.
    """
    whole, part = 100 + min_share, 100 - min_share
    placed = stars.join(named.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    split = placed.groupBy("star").agg(F.count_distinct("member").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(split.where("low <> high").select("star", "members"), "star")
    # Repeated rows are one member; a document with several texts is several.
    placed = _usual_differences(placed.dropDuplicates(["star", "member"]))
    placed = placed.withColumns({"adds": F.size("added").cast("long"), "lacks": F.size("missing").cast("long")})
    placed = placed.withColumn("excess", whole * (F.col("adds") + F.col("lacks")) - part * F.col("size"))
    placed = stored(placed.drop("alike", "b"), "usual_differences")
    least = placed.groupBy("star").agg(
        F.min(F.struct("excess", "a", "component")).alias("least"),
        F.min(F.col("excess") - 2 * whole * F.col("lacks")).alias("least_lacking"),
    )
    placed = placed.join(least, "star")
    plain = placed.where("component <> least.component AND excess + least.excess <= 0").select("a", F.col("least.a").alias("b"))

    # Runs in which only one component differs from the usual set join nothing.
    several = [F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high")]
    kept = ["a", "star", "member", "size", "component", "adds", "lacks", "run"]
    adding = placed.withColumn("run", F.explode("added")).select(kept)
    adding = adding.join(adding.groupBy("star", "run").agg(*several), ["star", "run"])
    rarer = F.row_number().over(Window.partitionBy("star", "member").orderBy("held", "run")) - 1
    adding = adding.withColumn("rarer", rarer).where(f"low <> high AND 100 * rarer <= {part} * size")
    adding = adding.select(*kept, F.lit(True).alias("adding"), (whole * F.col("rarer") <= part * F.col("size")).alias("early"))
    lacking = placed.where("excess + least_lacking <= 0").withColumn("run", F.explode("missing")).select(kept)
    lacking = lacking.join(lacking.groupBy("star", "run").agg(*several).where("low <> high").select("star", "run"), ["star", "run"])
    lacking = lacking.select(*kept, F.lit(False).alias("adding"), F.lit(True).alias("early"))
    marks = stored(adding.union(lacking), "shared_differences")
    x, y = marks.alias("x"), marks.alias("y")
    adds = F.when(F.col("x.adding"), F.abs(F.col("x.adds") - F.col("y.adds"))).otherwise(F.col("x.adds") + F.col("y.adds"))
    met = (
        (F.col("x.star") == F.col("y.star")) & (F.col("x.run") == F.col("y.run"))
        & F.col("x.early") & (F.struct("x.size", "x.a") < F.struct("y.size", "y.a")) & (F.col("x.component") != F.col("y.component"))
        & (whole * (adds + F.abs(F.col("x.lacks") - F.col("y.lacks"))) <= part * (F.col("x.size") + F.col("y.size")))
    )
    pairs = x.join(y, met).select("x.a", F.col("y.a").alias("b")).union(plain)
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, min_share: int = MIN_SHARE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, an
    integer, and ``text``).

    Documents are linked when they share at least ``min_share`` (85 or more) hundredths of
    the word runs that either has; ``component_id`` is the smallest ``doc_id`` that
    links lead to.  Documents without words, null texts among them, link to nothing.
    Rows that share a ``doc_id`` are one document with several texts, and all their
    links count.  A row without ``doc_id`` adds no links, but gets the component of
    rows with an equal set, else null.  Other columns are not read.
    """
    if not MIN_SHARE <= min_share <= 100:
        raise ValueError("bands are laid out to find documents that share 85 to 100 hundredths")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = stored(with_text_results(docs, "text", _PRINT, _prints).drop("text"), "shingle_prints")
    sets = prints.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_1", "set_2")
    sets = sets.agg(F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands"))
    sets = stored(sets, "shingle_sets")

    every = sets.select("node", "size", F.explode("bands").alias("band"))
    buckets = every.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    members = stored(every.join(buckets, "band"), "bucket_members")
    central = members.groupBy("node").agg(F.sum("met").alias("rank"))
    hubs = members.join(central, "node").groupBy("band")
    hubs = hubs.agg(F.min(F.struct(-F.col("rank"), F.col("node"))).alias("hub"))
    hubs = stored(hubs.select("band", F.col("hub.node").alias("hub")), "bucket_hubs")
    stars = members.join(hubs, "band").where(F.col("node") != F.col("hub"))
    stars = stars.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    stars = _compared(stars, docs, min_share)
    stars = stars.withColumns({
        "member": F.xxhash64("a", "of_a"), "star": F.xxhash64("b", "of_b"), "size": F.size("of_a").cast("long"),
        "added": F.array_except("of_a", "of_b"), "missing": F.array_except("of_b", "of_a"),
    })
    stars = stored(stars.drop("of_a", "of_b"), "bucket_stars")
    links = stars.where("alike").select("a", "b")

    named = stored(connected_components(links), "near_components")
    pairs = stored(_other_pairs(stars, named, min_share), "other_pairs")
    links = links.union(_compared(pairs, docs, min_share).where("alike").select("a", "b"))

    named = stored(connected_components(links), "near_components")
    classes = sets.join(named, "node", "left").select("set_1", "set_2", F.coalesce("component", "node").alias("component"))
    found = prints.drop("bands").join(classes, ["set_1", "set_2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and near-duplicate component of every document, and whether it is the one to keep."""
    found = near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
