"""Token alignment against a plain reading of its rules, short and very long texts."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import Row
from tokenizers import Tokenizer

from threadlens.llm import alignment, token_encoding

FIELDS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    return token_encoding.rank_file(), alignment.piece_file()


def plain(texts):
    """All links of every text, one by one."""
    a_model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=alignment.piece_file())
    # The byte-level tokenizer writes bytes as these characters.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    octets = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

    def b_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    docs, counts = [], Counter()
    for text in texts:
        docs.append([])
        if not text:
            continue
        a = a_model.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(octets[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
        b = [(i, b_bytes(b_model.id_to_piece(i))) for i in b_model.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            continue
        while a:
            group, size = ([], []), [0, 0]
            while size[0] != size[1] or not size[0]:
                side = int(size[1] < size[0])
                token, data = (a, b)[side].pop(0)
                group[side].append(token)
                size[side] += len(data)
            docs[-1].append(group)
        counts.update({(x, y) for g in docs[-1] for x in g[0] for y in g[1]})
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for groups in docs:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append(
            (
                sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links),
                hashlib.sha256(shown.encode()).hexdigest() if shown else "",
            )
        )
    return out, counts


TEXTS = [
    "The quick brown fox, isn't it?", "The quick brown fox, isn't it?", None, "", " ", "  two  spaces \n\n and\ttabs ",
    "naïve café 東京タワーは高いです。とても😀😀 ok", "a ▁ mark that tokens don't give back", "text <|endoftext|> <s> </s> <unk> <0x41>",
    "x" * 300 + " " * 50 + "　 !!!???" * 9, "\u0000\u0001 control",
    "Übermäßig lange Wörter, and others: antidisestablishmentarianism 1234567890. " * 40,
    "東京は高い、そして" * 120, "no break at all" * 0 + "ab1" * 900, "bad ▁ part " + "word " * 700,
]


@pytest.mark.parametrize("part_bytes", [1 << 16, 40])
def test_equals_plain_reading(spark, files, monkeypatch, part_bytes):
    monkeypatch.setattr(alignment, "FAN_IN", 4)
    rows = [Row(doc_id=k, text=t, n_a="clash", pair=1.5) for k, t in enumerate(TEXTS)]
    docs, pairs = alignment.align(spark.createDataFrame(rows, "doc_id long, text string, n_a string, pair double"), *files, part_bytes)
    wanted, counts = plain(TEXTS)
    assert docs.columns == FIELDS
    assert sorted(map(tuple, docs.collect())) == [(k, *w) for k, w in enumerate(wanted)]
    assert {(r.a_id, r.b_id): r.n_documents for r in pairs.collect()} == counts


def test_fragments_combine_in_any_order():
    import numpy as np

    draw = np.random.default_rng(5)
    a_end, b_end = (np.unique(np.append(draw.integers(1, 400, 150), 400)) for _ in range(2))
    whole = alignment.Tokens(a_end * 2, a_end, b_end * 3, b_end)
    parts, rest = [], whole
    for cut in range(25, 401, 25):
        # The tokenizers are cut at different places.
        i, j = np.searchsorted(rest.a_end, min(cut + 9, 400), "right"), np.searchsorted(rest.b_end, cut, "right")
        parts.append(alignment.Fragment.of(alignment.Tokens(rest.a[:i], rest.a_end[:i], rest.b[:j], rest.b_end[:j])))
        rest = alignment.Tokens(rest.a[i:], rest.a_end[i:], rest.b[j:], rest.b_end[j:])

    def shown(f):
        runs = [x for x in [f.head, *f.closed, f.tail] if len(x.a)]
        return [";".join(alignment.Groups([x]).texts()[0] for x in runs)]

    left = parts[0]
    for part in parts[1:]:
        left = left + part
    while len(parts) > 1:
        parts = [parts[k] + parts[k + 1] if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    assert shown(left) == shown(parts[0]) == alignment.Groups([whole]).texts()


def test_empty_table(spark, files):
    docs, pairs = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert docs.count() == 0 and pairs.count() == 0


def test_repeated_rows_and_ids_count_as_documents(spark, files):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (None, "same words")], "doc_id long, text string")
    found, _ = alignment.align(docs, *files)
    assert sorted((r.count_sum, r.n_links) for r in found.collect()) == [(6, 2)] * 3
