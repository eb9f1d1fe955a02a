"""Group the spelling variants of a corpus by permuterm rotations.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Every word gets an end mark and is rotated, so that each character comes last
once.  Without that last character, a rotation equals

* a rotation of every word in which only this character is replaced, also without its
  last character;
* a whole rotation of the word that lacks this character.

So all rotations are sorted, whole and without their last character, and near words
stand side by side.  Rotations are sorted by a digest of 128 bits, which keeps equal ones
together and lets a word of any length take part.  A group of equal rotations has at most
one word for each character of the alphabet.  It is scanned in order, and each member
learns how many neighbours it has and which is the commonest; pairs are not written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.scratch import stored
from threadlens.llm.text_blocks import RangeHashes, mixed

MIN_LETTERS = 5
MIN_COUNT = 3
TIMES_AS_COMMON = 2
SLICE_CHARS = 1 << 20
KEPT_WORDS = 200_000

_WORD = re.compile("[a-zÀ-ÿ]+")
_NO_WORD = re.compile("[^a-zÀ-ÿ]")
_END = 0x110000  # behind all characters
_WHOLE, _CUT, _CUT_FIRST = range(3)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each run of the letters A-Z, a-z and U+00C0 to U+00FF
    occurs in all texts, with A-Z in lower case.  Null texts have no words."""

    def rows(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                if not value.is_valid:
                    continue
                whole, at = value.as_buffer().to_pybytes().lower().decode("utf-8", "replace"), 0
                while at < len(whole):
                    end = _NO_WORD.search(whole, min(at + SLICE_CHARS, len(whole)))
                    end = end.start() if end else len(whole)
                    words.update(_WORD.findall(whole, at, end))
                    at = end
                    if len(words) > KEPT_WORDS:
                        yield rows(words)
                        words = Counter()
        yield rows(words)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``key_1, key_2, id, kind`` of all rotations of ``word``, whole and without their last character."""
    names = ["key_1", "key_2", "id", "kind"]

    def keys(word: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``word`` holds each word twice, with the end mark between; it starts at ``starts``."""
        hashes = [RangeHashes(mixed(word * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt))) for salt in (1, 2)]
        of = np.repeat(np.arange(len(ids)), sizes + 1)
        turn = np.arange(len(of)) - np.repeat(np.cumsum(sizes + 1) - (sizes + 1), sizes + 1)
        for at in range(0, len(of), SLICE_CHARS):
            w, t = of[at : at + SLICE_CHARS], turn[at : at + SLICE_CHARS]
            begin = starts[w] + t
            # A rotation that starts behind a character ends with it; turn 0 ends with the end mark, which stays.
            last = np.flatnonzero(t > 0)
            letter = begin[last] - 1
            first = (t[last] == 1) | (word[letter] != word[letter - 1])
            begin = np.concatenate([begin, begin[last]])
            end = begin + np.concatenate([sizes[w] + 1, sizes[w[last]]])
            kind = np.concatenate([np.full(len(w), _WHOLE), np.where(first, _CUT_FIRST, _CUT)]).astype(np.int8)
            found = [h(begin, end).view(np.int64) for h in hashes]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*found, ids[np.concatenate([w, w[last]])], kind)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held, size = [], [], 0
            for k, (number, word) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True)):
                ids.append(number)
                held.append(np.frombuffer(word.as_py().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64))
                size += len(held[-1])
                if size > SLICE_CHARS or k == len(batch) - 1:
                    sizes = np.array([len(x) for x in held])
                    doubled = np.concatenate([y for x in held for y in (x, [np.uint64(_END)], x)])
                    starts = np.cumsum(2 * sizes + 1) - (2 * sizes + 1)
                    yield from keys(doubled, np.array(ids), starts, sizes)
                    ids, held, size = [], [], 0

    return words.select("id", "word").mapInArrow(run, "key_1 long, key_2 long, id long, kind byte")


def _neighbours(rotations: DataFrame) -> DataFrame:
    """``id, n_near, best``: the number of near words and the smallest id among them."""
    group = Window.partitionBy("key_1", "key_2")
    order = group.orderBy(F.col("kind") == _WHOLE, "id")
    is_cut, is_first = F.col("kind") != _WHOLE, F.col("kind") == _CUT_FIRST
    scanned = rotations.select(
        "id",
        "kind",
        F.count(F.when(is_cut, 1)).over(group).alias("cuts"),
        F.count(F.when(is_first, 1)).over(group).alias("firsts"),
        F.min(F.when(is_first, F.col("id"))).over(group).alias("best_first"),
        F.min(F.when(~is_cut, F.col("id"))).over(group).alias("shorter"),
        F.min(F.when(is_cut, F.col("id"))).over(group).alias("best_cut"),
        F.lead(F.when(is_cut, F.col("id"))).over(order).alias("next_cut"),
    )
    # A letter doubled is the same word whichever of the two is cut, so only the first counts for that.
    other_cut = F.when(F.col("best_cut") == F.col("id"), F.col("next_cut")).otherwise(F.col("best_cut"))
    shorter = F.when(is_first, F.col("shorter"))
    near = F.when(is_cut, F.col("cuts") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("firsts"))
    best = F.when(is_cut, F.least(other_cut, shorter)).otherwise(F.col("best_first"))
    return scanned.select("id", near.alias("near"), best.alias("best")).groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``id -> form`` to its end; each round doubles the steps taken."""
    roots = forms.select("id", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("beyond"))
        jumped = stored(roots.join(further, "root", "left").select("id", F.coalesce("beyond", "root").alias("root"), "beyond"), "word_roots")
        roots = jumped.drop("beyond")
        if jumped.where("beyond IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times_as_common: float = TIMES_AS_COMMON) -> DataFrame:
    """Relate each word to the near word that it is likely a variant of.

    ``words`` has distinct values of ``word`` and their counts ``n``; rows where either is
    null are left out.  Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the commonest near word (of equals
    the first in code-point order) if it is at least ``times_as_common`` times as common,
    else null; ``root`` is where forms lead to in the end, the word itself without one.
    """
    known = words.where("word IS NOT NULL AND n IS NOT NULL").select("word", "n").orderBy(F.desc("n"), "word")
    # Numbers in this order let a minimum find the commonest word.
    known = stored(known.withColumn("id", F.monotonically_increasing_id()), "words")
    near = known.join(_neighbours(_rotations(known)), "id", "left")
    best = known.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near.join(best, "best", "left")
    common = F.col("form_n") >= times_as_common * F.col("n")
    near = near.withColumns({c: F.when(common, F.col(c)) for c in ("best", "form", "form_n")})
    near = stored(near, "near_words")
    roots = _roots(near.where("best IS NOT NULL").select("id", F.col("best").alias("form")))
    roots = roots.join(known.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    found = near.join(roots, "id", "left")
    return found.select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def corpus_spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """:func:`spelling_variants` of all words of ``docs`` with enough letters and occurrences."""
    words = count_words(docs).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    return spelling_variants(words)
