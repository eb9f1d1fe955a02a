"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter

from threadlens.llm import spelling


def is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts):
    forms, out = {}, {}
    for w, n in counts.items():
        near = [x for x in counts if is_near(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = (best if best and counts[best] >= 2 * n else None, len(near))
    for w, (form, near) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out[w] = (form, root, counts[w], near, counts.get(form))
    return out


def rows_of(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_equals_all_pairs(spark):
    draw = random.Random(8)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))): draw.choice([3, 3, 4, 6, 8, 12, 24, 50]) for _ in range(500)}
    counts |= {"aabb$": 9, "aab$b": 9, "日本語": 4, "日語": 8, "": 3, "x": 7}
    df = spark.createDataFrame([(w, n, 5, "k") for w, n in counts.items()], "word string, n long, id int, kind string")
    assert rows_of(spelling.spelling_variants(df)) == plain(counts)


def test_words_of_texts(spark):
    texts = ["Their thier their, THEIR", None, "", "their2their thier; Ünder ünder Ünder", "thier there there there" * 2, "abcde" * 3]
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "n int, text string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == counts
    common = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert rows_of(spelling.corpus_spelling_variants(docs)) == plain(common)


def test_very_long_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_CHARS", 1000)
    long = "".join(random.Random(1).choices("abc", k=300_000))
    words = [(long, 9), (long[:7] + long[8:], 3), (long[:-1] + "x", 4), (long[::-1], 5)]
    found = rows_of(spelling.spelling_variants(spark.createDataFrame(words, "word string, n long")))
    assert [found[w][3] for w, _ in words] == [2, 1, 1, 0]
    assert found[words[1][0]][0] == long


def test_no_words(spark):
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.corpus_spelling_variants(empty).count() == 0
    assert spelling.corpus_spelling_variants(empty.limit(0)).count() == 0
