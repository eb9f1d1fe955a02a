"""The corpus operators against plain Python on small texts made up for these tests."""

import gzip
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from threadlens.llm import (
    decontamination,
    html_text,
    line_dedup,
    minhash,
    quality,
    repeats,
    simhash,
    token_encoding,
    toxicity,
    warc,
)
from threadlens.llm.components import connected_components
from threadlens.llm.text_blocks import blocks

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def prose(n: int, seed: int) -> str:
    draw = np.random.default_rng(seed)
    syllables = "an be con der ing ora ti shé lo mü ra est".split()
    return " ".join("".join(draw.choice(syllables, draw.integers(1, 4))) for _ in range(n))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    passage = prose(80, 1)
    near = passage.split()
    near[40] = "changed"
    return [
        (1, passage),
        (2, " ".join(near)),
        (3, passage),
        (4, f"{prose(30, 2)}\n{passage}\n{prose(5, 3)}"),
        (5, None),
        (6, ""),
        (7, "One."),
        (8, "De " * 400),
        (9, "De " * 150 + prose(20, 4)),
        (10, "\n \n  three  spaces \t and   <|endoftext|> don't 12345 🙂🙂 \x00\n\n"),
        (11, "\n".join(["A short line.", "B.", "C.", prose(12, 5)] * 3)),
        (12, prose(6000, 6) + " " + passage),
        (7, "One."),  # a repeated row
        (13, "B.\nC.\nThis is the end of it.\nA short line."),
        (13, "Another text under an id that is taken, with words enough to matter."),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns share names with results of the operators.
    return spark.createDataFrame([(i, t, "x", i) for i, t in texts], "doc_id long, text string, score string, hit_words long")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_tokens_equal_those_of_the_whole_text(docs, texts, none):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = token_encoding.rank_file()
    found = token_encoding.decode(token_encoding.encode(docs, ranks), ranks).collect()
    want = {(i, t): whole.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    assert len(found) == len(texts)
    for row in found:
        assert row.tokens == want[row.doc_id, row.text]
        assert row.decoded_text == (row.text or "")
    assert token_encoding.encode(none, ranks).count() == 0


def test_benchmark_windows_match_brute_force(spark, docs, texts, none):
    passage = texts[0][1].upper()
    items = [("a", " ".join(passage.split()[5:30])), ("b", "short LINE"), ("c", None), ("d", ""), ("b", "short line"), (None, "spaces and")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lowered = lambda t: word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    # A filter of 64 places lets all windows through, so that the verification decides alone.
    for bits in (decontamination.FILTER_BITS, 6):
        for row in decontamination.find_contamination(docs, benchmark, filter_bits=bits).collect():
            words, hit, ids = lowered(row.text), set(), set()
            for item, text in items:
                window = lowered(text)
                size = min(10, len(window))
                for k in range(len(window) - size + 1 if size else 0):
                    at = [i for i in range(len(words)) if words[i : i + size] == window[k : k + size]]
                    hit |= {j for i in at for j in range(i, i + size)}
                    ids |= {item} if at else set()
            assert row.word_count == len(words)
            assert row.hit_items == sorted(ids - {None})
            assert row.hit_words == len(hit)
            covered = b" ".join((row.text or "").encode()[s.start : s.end] for s in row.hit_spans).decode()
            assert len(lowered(covered)) == len(hit)
    cleaned = decontamination.remove_contamination(decontamination.find_contamination(docs, benchmark))
    assert decontamination.find_contamination(cleaned, benchmark.where("item_id = 'a'")).agg(F.sum("hit_words")).first()[0] == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0


def test_contamination_of_items_that_touch(spark):
    # Made-up items that touch, overlap or stand apart in the texts.
    words = prose(60, 9).split()
    items = [(str(k), " ".join(words[k : k + 12])) for k in (0, 12, 18, 40)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = [(1, " ".join(words)), (2, "x, " + " -- ".join(words[12:24]) + "."), (3, " ".join(words[40:52])), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(decontamination.find_contamination(docs, benchmark).collect())
    assert [r.hit_words for r in whole] == [42, 12, 12, 0]
    assert [len(r.hit_spans) for r in whole] == [2, 1, 1, 0]


def test_simhash_components_match_brute_force(docs, texts, none):
    def print_of(text):
        words = SPACE.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [print_of(t) for _, t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    least = [min(texts[j][0] for j in range(len(texts)) if group[j] == group[i]) for i in range(len(texts))]
    found = simhash.near_duplicates(docs).collect()
    want = sorted((i, p, c) for (i, _), p, c in zip(texts, prints, least, strict=True))
    assert sorted((r.doc_id, r.simhash % (1 << 64), r.component_id) for r in found) == want
    assert simhash.near_duplicates(none).count() == 0


def test_every_fingerprint_within_three_bits_is_linked(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 40)
    values = [int(b) ^ sum(1 << int(k) for k in draw.choice(63, n, False)) for b in base for n in (0, 1, 2, 3)]
    frame = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "simhash long, node long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(frame)).collect()}
    assert all(found[k] == k // 4 * 4 for k in range(len(values)))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}


def kept_bytes(texts):
    """What remains of each text when strings of 100 bytes that start earlier are removed."""
    import zlib

    rows = {(i, zlib.crc32((t or "").encode()), (t or "").encode()) for i, t in texts}
    seen, want = set(), {}
    for doc, _, data in sorted(rows):
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        want[doc, data] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return want


def test_repeated_bytes_match_brute_force(docs, texts, none):
    want = kept_bytes(texts)
    found = repeats.repeated_spans(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        assert bytes(row.kept) == want[row.doc_id, bytes(row.text)]
        assert sum(s.end - s.start for s in row.spans) == len(row.text) - len(row.kept)
    assert repeats.repeated_spans(none).count() == 0


@pytest.mark.parametrize("partitions", [2, 40])
def test_a_passage_in_most_documents_is_cut_from_all_but_the_first(spark, monkeypatch, partitions):
    among = repeats._repeats_among

    def bounded(found, data):
        assert np.unique(found["key"], return_counts=True)[1].max() <= 2000, "one suffix array holds all surroundings"
        return among(found, data)

    monkeypatch.setattr(repeats, "_repeats_among", bounded)
    # Made-up texts around one passage: common within a batch, or only in all batches together.
    passage = prose(30, 8)
    around = np.random.default_rng(3).integers(0, 40, (3000, 2))
    texts = [(k, f"{a * 7919} {k % 900} {a}{passage}{b} {k % 700} {b * 7907}") for k, (a, b) in enumerate(around.tolist())]
    texts += [(3000, prose(50, 10)), (3000, prose(50, 10))]  # a repeated row
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(partitions)
    want = kept_bytes(texts)
    found = repeats.repeated_spans(docs).collect()
    assert len(found) == len(texts)
    assert all(bytes(r.kept) == want[r.doc_id, bytes(r.text)] for r in found)


def test_surroundings_of_a_common_passage_are_told_apart():
    # Made-up texts: one passage after 400,000 different numbers.
    passage, n = prose(40, 8).encode()[:100], 400_000
    found = []
    for low in range(0, n, 20_000):
        texts = pa.array([b"%08d" % k + passage for k in range(low, low + 20_000)], pa.binary())
        for block in blocks(texts):
            some = repeats.stretches(block, low + np.arange(block.first, block.first + block.rows))
            found.append(some[some["start"] == 0])
    found, later = repeats._later_copies(np.concatenate(found))
    assert len(found) == n
    assert not later.any()


def test_repeated_line_runs_match_brute_force(docs, texts, none):
    def runs(lines, least=20):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(map(len, map(str.strip, lines[a:b]))) >= least:
                    yield a, b

    rows = sorted({(i, t or "") for i, t in texts if i != 13}) + [(13, t) for i, t in texts if i == 13]
    first = {}
    split = [[x for x in t.split("\n") if x.strip(" ")] for _, t in rows]
    for k, lines in enumerate(split):
        for a, b in runs(lines):
            first.setdefault(tuple(lines[a:b]), (k, a))
    want = {
        row: len({j for a, b in runs(lines) if first[tuple(lines[a:b])] != (k, a) for j in range(a, b)})
        for k, (row, lines) in enumerate(zip(rows, split, strict=True))
    }
    found = line_dedup.delete_repeated_lines(docs.withColumn("old", F.col("text"))).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.n_deleted == want[row.doc_id, row.old or ""]
        left = [x for x in (row.text or "").split("\n") if x.strip(" ")]
        assert len(left) == row.n_lines - row.n_deleted
    assert line_dedup.delete_repeated_lines(none).count() == 0


def test_common_line_with_thousands_of_continuations(spark):
    # Made-up texts: each run appears in two documents, and all start with the same line.
    rows = [(k, f"shared\nline {k % 3000}\nthen {k % 3000 + 7000}") for k in range(6000)]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {k: text if k < 3000 else "" for k, text in rows}


def test_minhash_follows_the_share_of_common_word_runs(docs, texts, none):
    rows = minhash.edited_fingerprints(docs, ranges=4).collect()
    assert len(rows) == len(texts)
    ordered = sorted(((i, t or "") for i, t in texts), key=lambda x: (x[0], x[1].encode()))

    def runs(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    def alike(a, b):
        return len(runs(a) & runs(b)) / len(runs(a) | runs(b)) if runs(a) | runs(b) else 1

    want = {}
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        want.setdefault((i, sha(edited)), []).append((len(text), alike(text, edited), alike(text, after)))
    for row in rows:
        length, edited, after = want[row.doc_id, row.edited_sha256][0]
        assert row.n_chars == length
        assert abs(row.near_edited - edited) < 0.25
        assert any(abs(row.near_next - x[2]) < 0.25 for x in want[row.doc_id, row.edited_sha256])
    assert len({r.fingerprint for r in rows if r.doc_id in (1, 3)}) == 1
    assert minhash.edited_fingerprints(none).count() == 0


def test_archives_round_trip(spark, tmp_out):
    big = "<p>ü" + "x" * 1200
    pages = [(1, "http://a/1", big), (2, "http://a/2\r\nX: y", big), (3, None, None), (4, "u", "tiny"), (5, "u", "tiny"), (6, "é", big)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(frame, f"{tmp_out}/warc", date="2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.record_type == ("revisit" if page in (1, 2) else "response")
        assert row.refers_to == (6 if page in (1, 2) else None)
        assert row.payload == (None if page in (1, 2) else payload)
    one = index.where("page_id = 6").first()
    with open(one.archive, "rb") as archive:
        archive.seek(one.offset)
        assert gzip.decompress(archive.read(one.length)).startswith(b"WARC/1.1\r\nWARC-Type: response")
    assert warc.read_archives(index.where("page_id = 4")).count() == 1
    assert warc.write_archives(frame.limit(0), f"{tmp_out}/none").count() == 0


def test_reads_unite_near_ranges():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 10_000_000, 5), ("b", 3, 4)]
    assert [(n, s, e, len(x)) for n, s, e, x in warc.byte_ranges(places)] == [
        ("a", 0, 15, 2), ("a", 10_000_000, 10_000_005, 1), ("b", 3, 7, 1),
    ]


ARTICLE = [prose(40, k).capitalize() + "." for k in range(4)]


@pytest.mark.parametrize(
    ("page", "want"),
    [
        (
            "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Head &amp; line</h1><p>"
            + "</p><p>".join(ARTICLE)
            + "<p>End.</article><section class='comments'><p>Reader says a lot, and more.</p></section><footer>f</footer>",
            ["Head & line", *ARTICLE, "End."],
        ),
        (
            "<div><div><a href=1>One</a> <a href=2>Two</a></div><div><p>" + "<p>".join(ARTICLE) + "</div>"
            "<div class='cookie-notice'>We use cookies.</div><form>Name <input></form></div>",
            ARTICLE,
        ),
        # One container holds nearly all text; the title and the last part stand beside it.
        (f"<article><h1>Title</h1><div>{' '.join(ARTICLE * 4)}</div><div>Short last part.</div></article>",
         ["Title", " ".join(ARTICLE * 4), "Short last part."]),
        (f"<div><a href=1>Home</a></div><div><h1>Title</h1><div><p>{'<p>'.join(ARTICLE * 4)}</div><div><p>Short last part.</div></div>",
         ["Title", *ARTICLE * 4, "Short last part."]),
        (f"<main><h1>Title</h1><div><p>{'<p>'.join(ARTICLE * 4)}</div></main><div><a href=1>Home</a> <a href=2>News</a></div>",
         ["Title", *ARTICLE * 4]),
        # Names that tell what a page has, and a form around all of it.
        *[
            (f"<nav>Menu</nav><div class='{name}'>{open_}<h1>Title</h1><p>{'<p>'.join(ARTICLE)}{close}<div class='sidebar'>Side, bar.</div></div>",
             ["Title", *ARTICLE])
            for name in ("has-sidebar", "comments-open", "no-banner")
            for open_, close in (("<article>", "</article>"), ("<div>", "</div>"))
        ],
        (f"<form><div class='site-header'>Site</div><div><h1>Title</h1><p>{'<p>'.join(ARTICLE)}</div><footer>Foot</footer></form>", ["Title", *ARTICLE]),
        # Inside the article, headings and paragraphs stay and whole parts go, even with articles in them.
        (f"<article><h2 class='section-header'>Head</h2><p>{'<p>'.join(ARTICLE)}<p class='share-price'>Up.</p><div class='ad-box'>Buy.</div>"
         "<ol class='comment-list'><li><article class='comment-body'><p>Nice, thanks.</article></ol></article>"
         "<section class='related'><article><p>A teaser, short.</article></section>",
         ["Head", *ARTICLE, "Up."]),
        ("<script>var a = '<p>no</p>'</script><p>Only  <b>this</b>&nbsp;text.", ["Only this text."]),
        ("", []),
        ("<nav>menu</nav>", []),
        ("plain text < 3", ["plain text < 3"]),
    ],
)
def test_main_text_of_pages(page, want):
    assert html_text.main_text(page) == "\n".join(want)


@pytest.mark.parametrize("run", [" ", "\n", " \u3000\t"])
def test_very_long_white_space_is_encoded(run):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = token_encoding.encoder(token_encoding.rank_file())
    space = run * (2_000_000 // len(run))
    for text in (space, f"a{space}b<|endoftext|>{space}"):
        found = encoder.encode_block(next(blocks(pa.array([text]))))[0]
        assert list(found) == model.encode(text, add_special_tokens=False).ids


def test_deep_and_broken_pages():
    assert html_text.main_text("<div>" * 50_000 + "text, here" + "</p></i></td>" * 50_000) == "text, here"


def test_null_page_has_empty_text(spark):
    frame = spark.createDataFrame([(1, None, "old")], "page_id long, html string, text string")
    assert html_text.extract_text(frame).select("text").first()[0] == ""


@pytest.fixture(scope="module")
def labelled_docs(spark):
    # Insults are made up: invented stems with changing ends.
    rows = []
    for k in range(600):
        text, toxic, bad = prose(60, 100 + k), k % 4 == 0, k % 5 == 0
        if toxic:
            words = text.split()
            for at in (5, 20, 40):
                words[at] = ("grobnik", "flarzot")[at % 2] + ("a", "en", "us")[k % 3]
            text = " ".join(words)
        rows.append((k, re.sub(r"(\S) ", r"\1$$ ", text) if bad else text, int(not bad), int(toxic)))
    rows.append((600, None, None, None))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize(
    ("fit", "score", "label"),
    [(quality.fit_quality, quality.score_quality, "quality"), (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic")],
)
def test_classifiers_on_held_out_documents(labelled_docs, fit, score, label):
    docs, labels = labelled_docs
    found = score(docs, fit(docs, labels)).join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if __import__("zlib").crc32(str(r.doc_id).encode()) % 5 == 0 and r[label] is not None]
    assert np.mean([(r.score >= 0.5) == r[label] for r in held]) > 0.95
    unlabelled = fit(docs, labels.limit(0))
    assert score(docs, unlabelled).select("score").distinct().count() == 1


def test_isotonic_never_falls():
    x, y = toxicity.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert np.all(np.diff(y) >= 0)
    assert np.interp(2.5, x, y) == 0.5
