"""Byte-level BPE, packing and token files, held against the tokenizers library.

All texts are made up for the tests.
"""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import byte_bpe, packing, token_files
from cohortlens.llm.word_ids import default_tokenizer, tokenizer_definition
from cohortlens.sources.tables import new_location

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t x",
    "aaaaaaaaaaaaaaaa aaaaa aaaa",
    "it's they'll I'M we'd 'tis",
    "naïve café 東京タワー שלום 🙂🙂 é",
    "before <|endoftext|> after<|endoftext|>!!",
    "tab\tsplit\x0band\x0cpage\r\nend  ",
    "12345 6,789.00 #*$%&|<>",
    "x" * 5000,
    "ab" * 3000 + " " * 4000 + "ΑΣ ΣΑΣ",
    "same words same words same words",
    "same words same words same words",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", -1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def library_ids(name, text):
    tokenizer = Tokenizer.from_file(default_tokenizer(name))
    tokenizer.no_truncation()
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(bytes(ids), "<u4").tolist()


def test_byte_bpe_equals_library_and_decodes(odd_docs):
    definition = tokenizer_definition(default_tokenizer("byte_bpe_50k.json"))
    encoded = byte_bpe.encode(odd_docs, definition)
    decoded = byte_bpe.decode(encoded, definition)
    ids = {r.doc_id: unpacked(r.ids) for r in encoded.collect()}
    assert ids == {i: library_ids("byte_bpe_50k.json", t) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.decoded for r in decoded.collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_byte_bpe_on_random_words():
    path = default_tokenizer("byte_bpe_50k.json")
    bpe, tokenizer = byte_bpe.ByteBpe(tokenizer_definition(path)), Tokenizer.from_file(path)
    pick = random.Random(5)
    texts = ["".join(pick.choices("aeintsh  '\n.é1\x85　", k=pick.randint(1, 80))) for _ in range(800)]
    assert [unpacked(x) for x in bpe.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_decoding_broken_characters(spark):
    definition = tokenizer_definition(default_tokenizer("byte_bpe_50k.json"))
    ids = library_ids("byte_bpe_50k.json", "🙂")[:1]
    rows = spark.createDataFrame([(1, np.array(ids, "<u4").tobytes()), (2, None)], "doc_id int, ids binary")
    assert [r.decoded for r in byte_bpe.decode(rows, definition).orderBy("doc_id").collect()] == ["�", ""]


def check_packed(pieces, texts, capacity):
    """Each document lies whole in its pieces; sequences have no gaps and fit."""
    documents, sequences = {}, {}
    for r in pieces:
        assert len(r.ids) == 4 * r.length > 0
        documents.setdefault(r.doc_id, []).append((r.start, r.doc_tokens, unpacked(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents.keys() == texts.keys()
    for doc, parts in documents.items():
        joined = []
        for start, total, ids in sorted(parts):
            assert start == len(joined)
            joined += ids
        assert len(joined) == total and joined == library_ids("word_bpe_49k.json", texts[doc]) + [2]
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
        padding += 0 if end & (end - 1) == 0 else capacity - end
    return padding


def test_packing_odd_rows(odd_docs):
    definition = tokenizer_definition(default_tokenizer("word_bpe_49k.json"))
    texts = dict(enumerate(ODD_TEXTS))
    assert check_packed(packing.pack(odd_docs, definition, capacity=64).collect(), texts, 64) < 64
    assert packing.pack(odd_docs.limit(0), definition).count() == 0


def test_packing_wastes_little(spark):
    pick = random.Random(1)
    texts = {i: " ".join(pick.choices(["one", "two", "three", "cats"], k=int(10 ** pick.uniform(0, 4)))) for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    pieces = packing.pack(docs, tokenizer_definition(default_tokenizer("word_bpe_49k.json"))).collect()
    padding = check_packed(pieces, texts, packing.CAPACITY)
    assert padding < 0.01 * sum(r.length for r in pieces)


def test_class_limits():
    for length in range(1, 4096):
        pieces = packing.cuts(length, 4096)
        assert sum(size for size, _ in pieces) == length
        assert all(k * size <= 4096 for size, k in pieces)


@pytest.mark.parametrize("file_bytes", [200, 1 << 20])
def test_token_files_round_trip(spark, odd_docs, file_bytes):
    definition = tokenizer_definition(default_tokenizer("word_bpe_49k.json"))
    folder = new_location(spark, "token-files-test")
    manifest = token_files.write_token_files(odd_docs, folder, definition, file_bytes=file_bytes)
    assert manifest.agg(F.sum("documents")).first()[0] == len(ODD_TEXTS)
    rows = token_files.read_token_files(spark, folder).orderBy("id").collect()
    before = 0
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        expected = library_ids("word_bpe_49k.json", text) + [2]
        assert (row.start, row.n_tokens, unpacked(row.ids)) == (before, len(expected), expected)
        before += len(expected)
    names = [r.file for r in manifest.collect()]
    found = [ids for name in names for ids in token_files.TokenReader(folder, name).find(5)]
    assert [unpacked(x) for x in found] == [library_ids("word_bpe_49k.json", ODD_TEXTS[5]) + [2]]
    assert not [f for f in os.listdir(folder.removeprefix("file://")) if f.endswith(".tmp")]


def test_token_files_of_an_empty_table(spark, odd_docs):
    definition = tokenizer_definition(default_tokenizer("word_bpe_49k.json"))
    folder = new_location(spark, "token-files-test")
    token_files.write_token_files(odd_docs.limit(0), folder, definition)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_token_files_keep_null_ids_first(spark):
    definition = tokenizer_definition(default_tokenizer("word_bpe_49k.json"))
    rows = [(i if i % 3 else None, f"text {i}") for i in range(-30, 30)] + [(5, "again")]
    folder = new_location(spark, "token-files-test")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), folder, definition, file_bytes=200)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    texts = {None if i is None else i: {library_ids("word_bpe_49k.json", t)[-1] for j, t in rows if i == j} for i, _ in rows}
    assert all(unpacked(r.ids)[-2] in texts[r.id] for r in found)
    manifest = token_files.read_manifest(spark, folder).collect()
    assert sum(len(token_files.TokenReader(folder, m.file).find(5)) for m in manifest) == 2


def test_token_files_after_code_was_shipped(spark, odd_docs):
    """Once functions travel by value, the module must hold nothing that cannot be pickled."""
    import cohortlens
    from pyspark import cloudpickle

    definition = tokenizer_definition(default_tokenizer("word_bpe_49k.json"))
    shipped = cohortlens.__name__ in cloudpickle.list_registry_pickle_by_value()
    if not shipped:
        cloudpickle.register_pickle_by_value(cohortlens)
    try:
        folder = new_location(spark, "token-files-test")
        token_files.write_token_files(odd_docs, folder, definition)
        assert token_files.read_token_files(spark, folder).count() == len(ODD_TEXTS)
    finally:
        if not shipped:
            cloudpickle.unregister_pickle_by_value(cohortlens)


def test_vocabulary_files_have_no_length_limits():
    assert json.loads(tokenizer_definition(default_tokenizer("byte_bpe_50k.json")))["truncation"] is None
