import json
import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eodlens.llm.token_files import TextEncoder, token_index, write_token_files
from eodlens.llm.wordpiece import PieceCounter, token_counts
from odd_rows import corpus, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_librarys_ids(spark, tmp_path):
    rows = [r for r in corpus() if r[0] is not None]
    path = str(tmp_path / "tokens")
    write_token_files(frame(spark, rows), path, open(FILE, encoding="utf-8").read())
    got = token_index(spark, path).orderBy("start").collect()
    plain, start = Tokenizer.from_file(FILE), 0
    for row, made in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = plain.encode(row[1] or "", add_special_tokens=False).ids + [0]
        assert tuple(made) == (row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    stored = {r.doc_id: r.tokens for r in spark.read.orc(path).collect()}
    assert plain.decode(stored[0][:-1]) == rows[0][1]


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(frame(spark, []), path, open(FILE, encoding="utf-8").read())
    assert token_index(spark, path).count() == 0


def test_each_distinct_word_is_merged_once():
    encoder, merged, cut = TextEncoder(open(FILE, encoding="utf-8").read()), [], []
    library = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(
        model=SimpleNamespace(tokenize=lambda word: merged.append(word) or library.model.tokenize(word)),
        encode_batch_fast=lambda texts, **options: cut.extend(texts) or library.encode_batch_fast(texts, **options))
    text = "The été, the “old” été.\n\nThe 12 ways don't end.\n"
    got = encoder.encode(pa.array([text, text, "", text * 50])).to_pylist()
    assert got == [library.encode(t, add_special_tokens=False).ids + [0] for t in (text, text, "", text * 50)]
    assert len(merged) == len(set(merged)) and cut == ["'t"]


@pytest.mark.parametrize("rules", [{}, {"add_prefix_space": True}, {"use_regex": False}])
def test_pieces_encode_like_whole_texts(rules):
    definition = json.loads(open(FILE, encoding="utf-8").read())
    definition["pre_tokenizer"] |= rules
    encoder, rng = TextEncoder(json.dumps(definition)), random.Random(7)
    # Made-up text of characters that decide where the tokenizer cuts.
    parts = [*"ab  \n\n\t\r'stmdé×÷ñßЖя“”’—…\xa0\u2003\u3000\x85\x00\x1c한日。あअ्Ω;́😀½ª²٣_.,-!12",
             "'re", " the", "<|endoftext|>"]
    for _ in range(20):
        weights = [rng.choice([0.02, 1, 6]) for _ in parts]
        texts = ["".join(rng.choices(parts, weights, k=rng.choice([0, 1, 2, 3, 6, 30]))) for _ in range(200)]
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]
        assert encoder.encode(pa.array(["x", *texts]).slice(1)).to_pylist() == want


def greedy(word, pieces):
    """Pieces of a word, longest first from the left, a byte each where none fits."""
    text, i, n = "▁" + word, 0, 0
    while i < len(text):
        length = next((k for k in range(min(len(text) - i, 12), 0, -1) 
                       if text[i:i + k] in pieces and (i == 0 or "▁" not in text[i:i + k])), 0)
        n += 1 if length else 0 if i == 0 else len(text[i].encode())
        i += length or 1
    return n


@pytest.mark.parametrize("pieces", [
    ["▁", "a", "b", "ab", "abab", "▁ab", "▁abaabb"], ["▁th", "the", "hing", "in", "g", "é", "▁thinge"], []])
def test_pieces_equal_greedy_search(spark, pieces):
    words = ["".join("abé thing日"[int(c) % 10] for c in str(n * n)).replace(" ", "") or "a" for n in range(0, 90000, 7)]
    counter = PieceCounter(pieces)
    assert [counter.count(w) for w in words] == [greedy(w, set(pieces)) for w in words]


def test_token_counts(spark):
    rows, pieces = corpus(), ["▁the", "an", "ro", "▁", "i", "n", "g", "ingst"]
    got = sorted((str(r.doc_id), r.n_words, r.n_tokens) for r in token_counts(frame(spark, rows), pieces).collect())
    cut = lambda t: [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in t or "").split(" ") if w]
    want = sorted((str(r[0]), len(cut(r[1])), sum(greedy(w, set(pieces)) for w in cut(r[1]))) for r in rows)
    assert got == want
    assert token_counts(frame(spark, []), pieces).count() == 0
