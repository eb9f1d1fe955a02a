"""Toxicity classifier: boosted trees over dense features, with isotonic calibration.

No word list is built in.  A lexicon of word stems is learned from labelled
documents: stems that many toxic and few other documents hold, each with the
logarithm of its odds as weight.  A document's features are the densities of
those stems, how close they stand to words of the second person, and the rates
of capitals, punctuation and obfuscated words.

The trees must not see a stem weighed by the document they learn from.  Each
training document is therefore measured with a lexicon made without its fold.

A null text counts as an empty one; it has no stems and gets a low score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm import boosting, labelled
from threadlens.llm.text_blocks import (
    BYTE_VALUES,
    Block,
    RangeHashes,
    blocks,
    mixed,
    with_text_results,
    word_bounds,
)

MAX_TRAINING_ROWS = 40_000
TOXIC_SCORE = 0.5
LEAST_TOXIC_DOCUMENTS, LEAST_Z = 3, 3.0
TREES, DEPTH, RATE = 100, 3, 0.1
STEM_BYTES = range(4, 10)
NEAR_WORDS = 5

# Words of the second person in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "toi", "te", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros",
)

FEATURES = (
    "log_words", "strongest", "second_strongest", "weight_density", "hit_density", "strong_density", "log_strong",
    "distinct_strong", "second_person_near", "second_person_density", "capital_share", "shout_share",
    "exclamation_share", "symbol_share", "obfuscated_share",
)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def _lowered(block: Block) -> Block:
    """The block in lower case: ASCII letters and the accented letters of Latin-1."""
    data = _LOWER[block.data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 32
    return Block(block.first, data, block.offsets)


def stems(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its first 4 to 9 bytes, one row per word
    (0 where the word is shorter), with the words' starts, ends and rows."""
    start, end, row = word_bounds(block, _LETTER)
    hashes = RangeHashes(BYTE_VALUES[block.data])
    found = np.zeros((len(STEM_BYTES) + 1, len(start)), np.uint64)
    found[0] = hashes(start, end) ^ np.uint64(1)
    for k, size in enumerate(STEM_BYTES, 1):
        long = end - start >= size
        found[k, long] = hashes(start[long], start[long] + size)
    return found, start, end, row


_PRONOUNS = np.concatenate(
    [stems(_lowered(b))[0][0] for b in blocks(pa.array(SECOND_PERSON))] or [np.zeros(0, np.uint64)]
)


@dataclass
class Lexicon:
    """Stem hashes in order, and their weights: row 0 from all folds, row f without fold f."""

    hashes: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def weigh(self, found: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """The largest weight among each word's stems; 0 for words without a known stem."""
        best = np.zeros(found.shape[1])
        if len(self.hashes):
            for some in found:
                at = np.flatnonzero(self.maybe[some >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.hashes, some[at]), len(self.hashes) - 1)
                hit = self.hashes[place] == some[at]
                at, place = at[hit], place[hit]
                best[at] = np.maximum(best[at], self.weights[left_out[at], place])
        return best


def features(block: Block, lexicon: Lexicon, folds: np.ndarray | None = None) -> np.ndarray:
    """One row of FEATURES per text; ``folds`` names the fold whose lexicon leaves it out."""
    n, low = block.rows, _lowered(block)
    found, start, end, row = stems(low)
    left_out = np.zeros(len(row), np.int64) if folds is None else folds[row]
    weight = lexicon.weigh(found, left_out)
    words = np.maximum(np.bincount(row, minlength=n), 1)
    strong = weight > 3
    order = np.lexsort((-weight, row))
    heads = np.searchsorted(row[order], np.arange(n))
    ranked = np.append(weight[order], [0.0, 0.0])
    many = np.bincount(row, minlength=n)
    first = np.where(many > 0, ranked[heads], 0)
    second = np.where(many > 1, ranked[np.minimum(heads + 1, len(ranked) - 1)], 0)
    pairs = np.unique(np.stack([row[strong], found[0, strong].astype(np.int64)], 1), axis=0)[:, 0]
    you = np.isin(found[0], _PRONOUNS)
    seen = np.concatenate([[0], np.cumsum(you)])
    at = np.arange(len(row))
    near = seen[np.minimum(at + NEAR_WORDS + 1, len(row))] - seen[np.maximum(at - NEAR_WORDS, 0)] > 0
    size = np.diff(block.offsets)
    of_byte, chars = np.repeat(np.arange(n), size), np.maximum(size, 1)
    share = lambda flags: np.bincount(of_byte[flags], minlength=n) / chars
    capital, symbol = _CAPITAL[block.data], _SYMBOL[block.data]
    # A word is obfuscated where one symbol or digit stands between two letters.
    inside = np.zeros(len(row), bool)
    inside[:-1] = (start[1:] - end[:-1] == 1) & (row[1:] == row[:-1])
    inside[:-1] &= (low.data[np.minimum(end[:-1], len(low.data) - 1)] > 32) if len(row) else True
    total = lambda x: np.bincount(row, x, n)
    return np.stack(
        [
            np.log1p(many),
            first,
            second,
            total(weight) / words,
            total(weight > 1) / words,
            total(strong) / words,
            np.log1p(total(strong)),
            np.bincount(pairs, minlength=n),
            total(strong & near) / np.maximum(total(strong), 1),
            total(you) / words,
            share(capital),
            total(capital[start] & capital[np.maximum(end - 1, 0)] & (end - start > 1)) / words if len(row) else first,
            share(block.data == ord("!")),
            share(symbol),
            total(inside) / words,
        ],
        axis=1,
    )


def _stem_counts(rows: DataFrame, known: np.ndarray | None) -> DataFrame:
    """``stem, fold, documents``: in how many of the rows each stem occurs; with ``known``, for those stems only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            folds = batch.column("fold").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                found, _, _, row = stems(_lowered(block))
                of, stem = np.tile(row, len(found)), found.ravel().view(np.int64)
                use = np.isin(stem, known) if known is not None else stem != 0
                mix = mixed(stem[use].view(np.uint64) + of[use].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                once = np.unique(mix, return_index=True)[1]
                new = np.stack([stem[use][once], folds[block.first + of[use][once]]], 1)
                keys, sums = _summed(np.concatenate([keys, new]), np.concatenate([sums, np.ones(len(new), np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(sums)], names=["stem", "fold", "documents"]
        )

    return rows.select("text", "fold").mapInArrow(count, "stem long, fold long, documents long")


def _summed(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys, sums = keys[order], sums[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(1)
    heads = np.flatnonzero(new)
    return keys[heads], np.add.reduceat(sums, heads) if len(heads) else sums


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Weigh the stems of labelled documents (``text, label, fold``).

    Stems are first counted in the toxic documents; only those in at least
    LEAST_TOXIC_DOCUMENTS of them are then looked up in the others.
    """
    totals = np.zeros((2, labelled.FOLDS))
    for label, fold, n in rows.groupBy("label", "fold").count().collect():
        totals[label, fold] = n
    toxic = _stem_counts(rows.where("label = 1"), None).groupBy("stem", "fold").agg(F.sum("documents").alias("n"))
    common = toxic.groupBy("stem").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("fold", "n"))).alias("by"))
    common = common.where(F.col("n") >= LEAST_TOXIC_DOCUMENTS)
    common = common.select("stem", *[F.coalesce(F.col("by")[F.lit(f).cast("long")], F.lit(0)).alias(str(f)) for f in range(labelled.FOLDS)])
    table = common.toArrow().sort_by("stem")
    stem = table["stem"].to_numpy()
    hits = np.stack([table[str(f)].to_numpy() for f in range(labelled.FOLDS)], 1).astype(float)
    others = _stem_counts(rows.where("label = 0"), stem).groupBy("stem", "fold").agg(F.sum("documents").alias("n"))
    clean = np.zeros_like(hits)
    found = others.toArrow()  # compact: rows as Python objects would take many times the memory
    clean[np.searchsorted(stem, found["stem"].to_numpy()), found["fold"].to_numpy()] = found["n"].to_numpy()
    weights = np.zeros((labelled.FOLDS, len(stem)))
    for out in range(labelled.FOLDS):  # fold 0 holds no training document, so row 0 leaves nothing out
        used = [f for f in range(labelled.FOLDS) if f != out]
        p, q = hits[:, used].sum(1) + 0.5, clean[:, used].sum(1) + 0.5
        odds = np.log(p / (totals[1, used].sum() + 1)) - np.log(q / (totals[0, used].sum() + 1))
        sure = (odds > LEAST_Z * np.sqrt(1 / p + 1 / q)) & (p > LEAST_TOXIC_DOCUMENTS - 1)
        weights[out] = np.where(sure, odds, 0)
    kept = np.flatnonzero(weights.any(0))
    order = kept[np.argsort(stem[kept].view(np.uint64))]
    return Lexicon(stem[order].view(np.uint64), weights[:, order])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    edges: list[np.ndarray]
    base: float
    trees: list[boosting.Tree]
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        margin = _margin(boosting.to_bins(values, self.edges), self.base, self.trees)
        return np.interp(margin, self.raw, self.calibrated)


def _margin(bins: np.ndarray, base: float, trees: list[boosting.Tree]) -> np.ndarray:
    return base + RATE * sum((t.predict(bins) for t in trees), np.zeros(len(bins)))


def _boost(bins: np.ndarray, label: np.ndarray, base: float) -> list[boosting.Tree]:
    margin, trees = np.full(len(label), base), []
    for _ in range(TREES if len(np.unique(label)) > 1 else 0):
        p = boosting.sigmoid(margin)
        tree, _ = boosting.grow(bins, p - label, p * (1 - p), list(range(bins.shape[1])), DEPTH, 1.0)
        margin += RATE * tree.predict(bins)
        trees.append(tree)
    return trees


def isotonic(x: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of x closest to the labels, as points to interpolate."""
    values, inverse = np.unique(x, return_inverse=True)
    weight = np.bincount(inverse)
    means = np.bincount(inverse, label) / weight
    # Each pool: mean label, weight, first and last x.
    pools = [[m, w, at, at] for m, w, at in zip(means, weight, values, strict=True)]
    merged: list[list[float]] = []
    for pool in pools:
        merged.append(pool)
        while len(merged) > 1 and merged[-2][0] >= merged[-1][0]:
            b, a = merged.pop(), merged.pop()
            w = a[1] + b[1]
            merged.append([(a[0] * a[1] + b[0] * b[1]) / w, w, a[2], b[3]])
    return np.array([x for m in merged for x in (m[2], m[3])]), np.array([m[0] for m in merged for _ in (0, 1)])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit to ``labels.toxic`` on at most ``max_rows`` labelled documents outside fold 0."""
    rows = labelled.training_documents(docs, labels, "toxic", max_rows)
    lexicon = learn_lexicon(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column("fold").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                part = batch.slice(block.first, block.rows)
                values = features(block, lexicon, folds[block.first : block.first + block.rows])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.string()), pc.cast(part["label"], pa.int32()), part["fold"], pa.array(values.tolist(), pa.list_(pa.float64()))],
                    names=["doc_id", "label", "fold", "values"],
                )

    table = rows.mapInArrow(measure, "doc_id string, label int, fold int, values array<double>").toArrow()
    table = table.sort_by("doc_id")
    values = pc.list_flatten(table["values"]).to_numpy().reshape(-1, len(FEATURES))
    label, fold = table["label"].to_numpy().astype(float), table["fold"].to_numpy()
    edges = boosting.bin_edges(values)
    bins = boosting.to_bins(values, edges)
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    unseen = np.full(len(label), base)
    for out in np.unique(fold):
        unseen[fold == out] = _margin(bins[fold == out], base, _boost(bins[fold != out], label[fold != out], base))
    raw, calibrated = isotonic(unseen, label) if len(label) else (np.array([base]), np.array([share]))
    return ToxicityModel(lexicon, edges, base, _boost(bins, label, base), raw, calibrated)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher is more likely toxic); other columns pass through."""
    result = T.StructType([T.StructField("score", T.DoubleType())])
    return with_text_results(docs, text, result, lambda b: [model.score(features(b, model.lexicon))])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, and whether it was held out from fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id",
        (labelled.fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
