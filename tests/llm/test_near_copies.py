"""Near copies by MinHash bands against comparing every pair of documents."""

import random
import re

from threadlens.llm import near_copies


def plain(rows):
    """``doc_id: (set size, component)`` by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    component = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {k: (len(s), component[k]) for k, s in sets.items()}


def test_equals_all_pairs(spark):
    # Invented texts: groups of edited copies around the threshold, chains of copies, short texts and odd rows.
    draw = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c d e", "a b c d e f", "É a b c d", "é a b c d"]
    for size in (12, 40, 150, 400):
        for _ in range(4):
            text = [draw.choice(words) for _ in range(size)]
            texts.append(" ".join(text))
            for k in range(12):
                copy = list(text)
                for _ in range(draw.randint(0, max(1, size // 50))):
                    copy[draw.randrange(size)] = draw.choice(words)
                texts.append(("  " if k % 2 else "\n").join(copy).upper() if k % 3 else " ".join(copy))
                text = copy if k % 4 == 0 else text
    draw.shuffle(texts)
    rows = [(7 * k - 50, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, size int, band string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(df).collect()}
    assert found == plain(rows)
    assert len({c for _, c in found.values()}) < len(found) - 60


def test_repeated_and_missing_ids(spark):
    text, other = "a text of exactly seven words here", "nothing like it at all in this"
    rows = [(5, text), (5, text), (5, other), (9, other), (None, text), (None, "found nowhere else"), (None, None)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={d}, n_shingles={n}, component_id={c})"
        for d, n, c in [(5, 3, 5), (5, 3, 5), (5, 3, 5), (9, 3, 5), (None, 3, 5), (None, 1, None), (None, 0, None)]
    )


def test_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_text_meets_its_edited_copy(spark):
    words = [str(k) for k in range(120_000)]
    edited = words[:60_000] + ["edited"] + words[60_000:]
    rows = [(1, " ".join(edited)), (2, " ".join(words)), (3, " ".join(words[::-1]))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}


def edited_copies(draw, copies, size, edits):
    """Invented texts: copies of one text, each with some words replaced by new ones."""
    text = [f"w{k}" for k in range(size)]
    for k in range(copies):
        copy = list(text)
        for _ in range(draw.choice(edits)):
            copy[draw.randrange(size)] = f"new{draw.randrange(10**6)}"
        yield k, " ".join(copy)


def test_edited_copies_of_a_lost_original(spark):
    draw = random.Random(8)
    rows = []
    for group, (size, edits) in enumerate([(100, (1, 2, 3)), (150, (2, 3, 4)), (150, (3, 4)), (60, (1, 2))]):
        for k, text in edited_copies(draw, 60, size, edits):
            words = [f"g{group}{w}" for w in text.split()]
            rows.append((1000 * group + k, " ".join(words[draw.choice((0, 0, 3)) : size - draw.choice((0, 0, 5))])))
    repeated = rows + rows + rows[::3]
    found = near_copies.near_copies(spark.createDataFrame(repeated, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)


def test_large_group_of_edited_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    tables, stored = {}, near_copies.stored

    def noted(df, name):
        tables[name] = stored(df, name)
        return tables[name]

    monkeypatch.setattr(near_copies, "stored", noted)
    rows = list(edited_copies(random.Random(5), 400, 150, (4, 5, 6)))
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)
    pairs = tables["other_pairs"].count()
    assert pairs < 5 * len(rows)
