"""Document fingerprints by one-permutation MinHash, in built-in Spark functions.

Each run of five words is hashed once.  The upper bits of the hash choose one of
128 bins, and every bin keeps its smallest hash.  An empty bin takes the value
of the first filled bin in a random order of its own (optimal densification).
A fingerprint holds the low eight bits of every bin.  The share of equal bins
between two fingerprints, corrected for equality by chance, estimates the share
of word runs that two texts have in common.

Words are lower-cased and separated by white space.  A text of fewer than five
words is one run; a text without words, or a null one, has a fingerprint of
zeros and is fully alike to others without words.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
RANGES_PER_PARTITION = 4


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")


def _low_bits(h: Column) -> Column:
    return h.bitwiseAND(F.lit(255)).cast("int")


def _probes() -> Column:
    """For every bin, all bins in an order drawn at random once and for all."""
    draw = random.Random(7)
    orders = [draw.sample(range(BINS), BINS) for _ in range(BINS)]
    return F.expr("array(" + ",".join(f"array({','.join(map(str, o))})" for o in orders) + ")")


def with_signatures(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Append a signature, an array of one small number per bin, for each text column.

    ``columns`` maps text columns to the names of their signatures.  Every step
    is a projection of its own, so that no array is computed twice.
    """

    def step(name: str, make) -> None:
        nonlocal docs
        docs = docs.withColumns({f"{name}_{k}": make(k, text) for k, text in enumerate(columns)})

    def hashes(k: int, _: str) -> Column:
        words = F.col(f"_words_{k}")
        run = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)])
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        found = F.transform(F.sequence(F.lit(0), last), run)
        return F.when(F.size(words) > 0, F.sort_array(found)).otherwise(F.array().cast("array<long>"))

    def least(k: int, _: str) -> Column:
        every = F.col(f"_hashes_{k}")
        return F.filter(every, lambda h, i: (i == 0) | (_bin(F.get(every, i - 1)) != _bin(h)))

    def filled(k: int, _: str) -> Column:
        return F.transform(f"_least_{k}", _bin)

    def values(k: int, _: str) -> Column:
        return F.map_from_arrays(f"_filled_{k}", F.transform(f"_least_{k}", _low_bits))

    def signature(k: int, _: str) -> Column:
        bins, value = F.col(f"_filled_{k}"), F.col(f"_values_{k}")
        every, probes = F.sequence(F.lit(0), F.lit(BINS - 1)), _probes()
        borrowed = F.transform(
            F.array_except(every, bins),
            lambda b: b * 256 + F.element_at(value, F.get(F.array_intersect(F.get(probes, b), bins), F.lit(0))),
        )
        own = F.transform(F.map_entries(value), lambda e: e["key"] * 256 + e["value"])
        dense = F.when(F.size(bins) == BINS, own).otherwise(F.concat(own, borrowed))
        in_order = F.transform(F.sort_array(dense), lambda x: x.bitwiseAND(F.lit(255)))
        return F.when(F.size(bins) > 0, in_order).otherwise(F.array_repeat(F.lit(0), BINS))

    names = docs.columns
    step("_words", lambda k, text: F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != ""))
    for name, make in (("_hashes", hashes), ("_least", least), ("_filled", filled), ("_values", values), ("_signature", signature)):
        step(name, make)
    kept = [F.col(c) for c in names if c not in columns.values()]
    return docs.select(*kept, *[F.col(f"_signature_{k}").alias(n) for k, n in enumerate(columns.values())])


def fingerprint(signature: str) -> Column:
    """A signature as hexadecimal text, two digits for each bin."""
    return F.lower(F.array_join(F.transform(signature, lambda v: F.lpad(F.hex(v), 2, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common word runs, from 0 to 1."""
    differing = F.size(F.array_remove(F.zip_with(a, b, lambda x, y: x - y), 0))
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Give each row its range of ``doc_id``, and each range the rows that follow it.

    Appends ``range`` and ``turn``: 0 for the range's own rows; 1 for rows of
    the next range's first id, which stand in as followers; after the last range
    the smallest id follows.  Only the range bounds go through Spark's driver.
    """
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * ranges))).first()[0] if shares else []
    cuts = sorted(set(cuts or []))
    # Two levels, so that a row is compared with about twice the root of the number of cuts.
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[k : k + width] for k in range(0, len(cuts), width)] or [[]]
    below = lambda values: F.size(F.filter(values, lambda c: c <= F.col("doc_id")))
    literal = lambda values: f"array({','.join(f'{v}L' for v in values)})"
    group = F.greatest(below(F.expr(literal([g[0] for g in groups if g])).cast("array<long>")) - 1, F.lit(0))
    inner = F.get(F.expr(f"array({','.join(map(literal, groups))})").cast("array<array<long>>"), group)
    placed = F.coalesce(group * width + below(inner), F.lit(0))
    heads = docs.groupBy(placed.alias("range")).agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()
    before = [(h["doc_id"], heads[k - 1]["range"]) for k, h in enumerate(heads) if h["doc_id"] is not None]
    guests = F.broadcast(docs.sparkSession.createDataFrame(before, "doc_id long, guest int"))
    rows = docs.join(guests, "doc_id", "left").withColumn("own", placed)
    places = F.array(F.struct(F.col("own").alias("range"), F.lit(0).alias("turn")), F.struct(F.col("guest").alias("range"), F.lit(1).alias("turn")))
    rows = rows.withColumn("place", F.explode(F.when(F.col("guest").isNull(), F.slice(places, 1, 1)).otherwise(places)))
    return rows.select(*docs.columns, "place.range", "place.turn")


def edited_fingerprints(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, its edited version and compare them.

    The edited text ends in the start of the next document by ``doc_id`` (an
    integer) instead of its own last quarter.  Equal ids follow each other by
    text.
    """
    ranges = ranges or RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ranges)
    following = Window.partitionBy("range").orderBy("turn", "doc_id", "text")
    rows = rows.withColumn("next_text", F.lead("text").over(following))
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    rows = with_signatures(rows.withColumn("edited", edited), {"text": "signature", "edited": "edited_signature"})
    rows = rows.withColumn("next_signature", F.lead("signature").over(following)).where("turn = 0")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint("signature").alias("fingerprint"),
        fingerprint("edited_signature").alias("edited_fingerprint"),
        likeness("signature", "edited_signature").alias("near_edited"),
        F.coalesce(likeness("signature", "next_signature"), F.lit(1.0)).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with likenesses."""
    return edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
