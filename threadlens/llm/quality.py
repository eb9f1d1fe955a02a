"""Quality classifier: an additive model of shape features with pairwise interactions.

The model holds one lookup table per feature and one per chosen pair of
features.  A document's score is the sum of the entries that its feature bins
point at.  Cyclic boosting learns the tables: each round fits one shallow tree
to every feature (later to every pair) in turn and adds it to that table.

Only the text is looked at.  A null text counts as an empty one, and an empty
text gets the score of its features like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm import boosting, labelled
from threadlens.llm.text_blocks import BYTE_VALUES, Block, RangeHashes, with_text_results, word_bounds

MAX_TRAINING_ROWS = 40_000
KEEP_SCORE = 0.3
ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 150, 60, 6, 0.15

FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share", "non_ascii_share",
    "symbol_word_share", "bare_symbol_share", "repeated_next_share", "distinct_share", "repeated_line_share",
    "log_line_words", "shouted_word_share", "worst_symbol_line", "worst_repeat_line",
)

_ANY = np.ones(256, bool)
_ANY[[9, 10, 11, 12, 13, 32]] = False
_LINE = np.ones(256, bool)
_LINE[10] = False
_CLASSES = np.zeros(256, np.uint8)  # 0: lower-case letters and white space
_CLASSES[ord("A") : ord("Z") + 1] = 1
_CLASSES[ord("0") : ord("9") + 1] = 2
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3
_CLASSES[[ord(c) for c in ".,;:'\"?-()"]] = 4
_CLASSES[128:] = 5


def features(block: Block) -> np.ndarray:
    """One row of FEATURES for each text of a block."""
    n = block.rows
    size = np.diff(block.offsets)
    of_byte = np.repeat(np.arange(n), size)
    classes = _CLASSES[block.data]
    counts = np.bincount(of_byte * 8 + classes, minlength=n * 8).reshape(n, 8)
    start, end, row = word_bounds(block, _ANY)
    words = np.bincount(row, minlength=n)
    per_word = lambda flags, rows=row, total=words: np.bincount(rows, flags, len(total)) / np.maximum(total, 1)
    hashes = RangeHashes(BYTE_VALUES[block.data])
    word = hashes(start, end)
    last = classes[end - 1] if len(end) else np.zeros(0, np.uint8)
    ends_odd = last == 3
    bare = ends_odd & (end - start == 1)
    shouted = ((classes[start] == 1) & (classes[np.minimum(start + 1, end - 1)] == 1)) if len(end) else bare
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    distinct = _distinct(word, row, n)
    line_start, line_end, line_row = word_bounds(block, _LINE)
    lines = np.bincount(line_row, minlength=n)
    of_word = np.searchsorted(line_start, start, "right") - 1
    in_line = np.bincount(of_word, minlength=len(line_start))

    def worst(flags: np.ndarray) -> np.ndarray:
        share = np.bincount(of_word, flags, len(line_start)) / np.maximum(in_line, 8)
        top = np.zeros(n)
        np.maximum.at(top, line_row, share)
        return top

    chars = np.maximum(size, 1)
    return np.stack(
        [
            np.log1p(words),
            size / np.maximum(words, 1),
            *(counts[:, k] / chars for k in range(1, 6)),
            per_word(ends_odd),
            per_word(bare),
            per_word(again),
            distinct / np.maximum(words, 1) ** 0.8,
            1 - _distinct(hashes(line_start, line_end), line_row, n) / np.maximum(lines, 1),
            np.log1p(words / np.maximum(lines, 1)),
            per_word(shouted),
            worst(ends_odd),
            worst(again),
        ],
        axis=1,
    )


def _distinct(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    order = np.lexsort((values, row))
    v, r = values[order], row[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=rows)


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features, over feature bins."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = boosting.to_bins(values, self.edges)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return boosting.sigmoid(total)


def fit_tables(values: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Learn the tables by cyclic boosting.  Without both labels every score is their share."""
    edges = boosting.bin_edges(values)
    share = (label.sum() + 0.5) / (len(label) + 1)
    width, bins = values.shape[1], boosting.to_bins(values, edges)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((width, boosting.BINS)), {})
    if len(np.unique(label)) < 2:
        return model
    margin, one = np.full(len(label), model.base), np.arange(boosting.BINS)
    grid = np.stack(np.meshgrid(one, one, indexing="ij"), -1).reshape(-1, 2)

    def boost(columns: tuple[int, ...], cells: np.ndarray, depth: int) -> np.ndarray:
        nonlocal margin
        p = boosting.sigmoid(margin)
        tree, _ = boosting.grow(bins[:, columns], p - label, p * (1 - p), list(range(len(columns))), depth, 1.0)
        margin = margin + RATE * tree.predict(bins[:, columns])
        return RATE * tree.predict(cells)

    for _ in range(ROUNDS):
        for j in range(width):
            model.tables[j] += boost((j,), one[:, None], 2)
    p = boosting.sigmoid(margin)
    gains = {
        pair: boosting.grow(bins[:, pair], p - label, p * (1 - p), [0, 1], 2, 1.0)[1]
        for pair in combinations(range(width), 2)
    }
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((boosting.BINS, boosting.BINS))
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            table += boost(pair, grid, 2).reshape(table.shape)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit to ``labels.quality`` on at most ``max_rows`` labelled documents outside fold 0."""
    rows = labelled.training_documents(docs, labels, "quality", max_rows)
    found = with_text_results(rows, "text", T.StructType([_VALUES]), lambda b: [_lists(features(b))])
    table = found.select("doc_id", "label", "values").toPandas().sort_values("doc_id")
    values = np.array(table["values"].tolist()).reshape(-1, len(FEATURES))
    return fit_tables(values, table["label"].to_numpy(float))


_VALUES = T.StructField("values", T.ArrayType(T.DoubleType()))


def _lists(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * width, values.ravel())


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher is better); other columns pass through."""
    result = T.StructType([T.StructField("score", T.DoubleType())])
    return with_text_results(docs, text, result, lambda b: [model.score(features(b))])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document, and whether it was held out from fitting."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        (labelled.fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
