"""What each corpus job returns for small tables made up for these tests: digests, names, types and odd rows."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from threadlens.llm import (
    alignment,
    decontamination,
    html_text,
    line_dedup,
    minhash,
    near_copies,
    quality,
    repeats,
    simhash,
    token_encoding,
    toxicity,
    warc,
)

# Columns and types of every job's result.
RESULTS = {
    quality.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    token_encoding.document_tokens: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    minhash.document_fingerprints: "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,"
    " edited_fingerprint string, near_edited double, near_next double",
    toxicity.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    repeats.document_repeats: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    simhash.document_near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    html_text.page_text: "page_id bigint, url string, text string, n_chars bigint",
    decontamination.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint,"
    " items_sha256 string, contaminated boolean",
    warc.archive_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    alignment.document_alignment: "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,"
    " count_sum bigint, groups_sha256 string",
    near_copies.document_near_copies: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    line_dedup.document_lines: "doc_id bigint",
}

# Column names that jobs use for their own values.
CLASHING = ["_doc", "_print", "_lines", "_full", "_gone", "score", "tokens", "word", "range", "turn", "label", "position"]

PASSAGE = "One clear morning the keeper of the lamp walked down to the harbour and counted every boat there was. "
DOCUMENTS = [
    (0, None), (1, ""), (2, " \n\t "), (3, PASSAGE * 2), (4, PASSAGE * 2), (5, "Ünï😀çode\r\n\x00 end"),
    (6, PASSAGE + "Then home."), (7, "a"), (7, "a"), (8, "word " * 40_000),
]
PAGE = "<html><body><article><h1>Boats</h1><p>" + PASSAGE * 12 + "</p></article></body></html>"
PAGES = [(0, None), (1, ""), (2, PAGE), (3, PAGE), (4, "<p>open <b>tags")]


def write_tables(spark, folder, documents, pages, labels, benchmark):
    extra = "".join(f", {name} string" for name in CLASHING)
    more = ("x",) * len(CLASHING)
    tables = {
        "documents": ([(d, t, "en", "s", len(t or ""), *more) for d, t in documents],
                      "doc_id long, text string, lang string, source string, n_chars long" + extra),
        "pages": ([(p, f"http://a.example/{p}", h, *more) for p, h in pages], "page_id long, url string, html string" + extra),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    labels = [(d, d % 2, int(d == 5)) for d in range(9)]
    benchmark = [("b1", PASSAGE), ("b2", ""), ("b3", None), ("b4", "not in any text")]
    return write_tables(spark, str(tmp_path_factory.mktemp("odd")), DOCUMENTS, PAGES, labels, benchmark)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), [], [], [], [])


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_columns_and_one_row_for_each_input_row(spark, odd_tables, empty_tables, job):
    want = [tuple(c.split()) for c in RESULTS[job].split(",")]
    found = job(spark, odd_tables)
    assert found.dtypes[: len(want)] == want
    rows = found.collect()
    ids = [p for p, _ in PAGES] if want[0][0] == "page_id" else [d for d, _ in DOCUMENTS]
    assert sorted(r[0] for r in rows) == ids
    assert job(spark, empty_tables).collect() == []


def test_token_digests_equal_those_of_the_tokenizers_library(spark, odd_tables):
    plain = Tokenizer.from_file(os.path.join(os.path.dirname(token_encoding.rank_file()), "byte_bpe_50k.json"))
    plain.no_truncation()
    plain.no_padding()
    texts = dict(DOCUMENTS)
    for row in token_encoding.document_tokens(spark, odd_tables).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(decoded))


def test_edited_texts_take_their_end_from_the_next_document(spark, odd_tables):
    texts = [t or "" for _, t in DOCUMENTS]
    want = []
    for (doc_id, _), text, following in zip(DOCUMENTS, texts, texts[1:] + texts[:1], strict=True):
        cut = len(text) // 4
        want.append((doc_id, len(text), sha(text[: len(text) - cut] + following[:cut])))
    rows = minhash.document_fingerprints(spark, odd_tables).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == sorted(want)
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[3] == prints[4] != prints[6] and prints[0] == prints[1] == prints[2]


def test_archived_payloads(spark, odd_tables):
    rows = {r.page_id: r for r in warc.archive_pages(spark, odd_tables).collect()}
    for page_id, html in PAGES:
        payload = (html or "").encode()
        assert rows[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert rows[page_id].payload_bytes == len(payload)
    assert (rows[2].record_type, rows[2].refers_to, rows[3].record_type) == ("revisit", 3, "response")
    assert rows[0].record_type == rows[1].record_type == "response"


def test_contaminated_documents(spark, odd_tables):
    rows = {r.doc_id: r for r in decontamination.benchmark_contamination(spark, odd_tables).collect()}
    assert {d for d, r in rows.items() if r.contaminated} == {3, 4, 6}
    assert rows[3].n_hit == rows[3].n_words == 2 * len(PASSAGE.split()) and rows[3].items_sha256 == sha("b1")


def test_copies_are_linked_and_one_is_kept(spark, odd_tables):
    rows = {r.doc_id: r for r in near_copies.document_near_copies(spark, odd_tables).collect()}
    assert (rows[3].component_id, rows[4].component_id, rows[3].kept, rows[4].kept) == (3, 3, True, False)
    assert all(rows[d].component_id == d and rows[d].n_shingles == 0 for d in (0, 1, 2))


def test_additive_scores_are_sums_over_plain_lookups():
    import numpy as np

    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 5))
    model = quality.fit_tables(values, (values[:, 0] * values[:, 1] > 0).astype(float))
    assert model.pairs
    for row, score in zip(values[:50], model.score(values[:50]), strict=True):
        bins = [sum(edge < v for edge in edges) for v, edges in zip(row, model.edges, strict=True)]
        total = model.base + sum(table[b] for table, b in zip(model.tables, bins, strict=True))
        total += sum(table[bins[i], bins[j]] for (i, j), table in model.pairs.items())
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
