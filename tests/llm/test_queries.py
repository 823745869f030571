"""The ready-made jobs' digests against plain computations; all documents are made up for the test."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import queries
from cohortlens.llm.word_ids import default_tokenizer

TEXTS = [None, "", "One sentence. " * 40, "Ünïcode 東京 🙂 and <|endoftext|>", "Passage of words that repeat " * 30, "A b C d e", "a B c D e"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(3 * i, t, "en" if i % 2 else "de") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


def ids_of(name, text):
    tokenizer = Tokenizer.from_file(default_tokenizer(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = tokenizer.encode(text or "", add_special_tokens=False).ids
    return found, tokenizer.decode(found, skip_special_tokens=False)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoded_documents(spark, folder):
    wanted = []
    for i, text in enumerate(TEXTS):
        ids, decoded = ids_of(queries.BYTE_TOKENIZER, text)
        wanted.append((3 * i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, queries.encode_documents(spark, folder).collect())) == wanted


def test_stored_and_packed_ids(spark, folder):
    ids = {3 * i: ids_of(queries.WORD_TOKENIZER, t)[0] + [2] for i, t in enumerate(TEXTS)}
    before, wanted = 0, []
    for doc, own in ids.items():
        wanted.append((doc, before, len(own), crc(own)))
        before += len(own)
    assert sorted(map(tuple, queries.store_token_ids(spark, folder).collect())) == wanted
    pieces = queries.pack_documents(spark, folder).collect()
    assert all(p.ids_crc32 == crc(ids[p.doc_id][p.start : p.start + p.length]) and p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    assert sum(p.length for p in pieces) == before


def test_held_out_documents(spark, folder):
    def remainder(doc, by):
        return zlib.crc32(str(doc).encode()) % by

    found = {r.doc_id: r.held_out for r in queries.identify_languages(spark, folder).collect()}
    assert found == {3 * i: remainder(3 * i, 3) == 1 for i in range(len(TEXTS))}
    found = {r.doc_id: r.held_out for r in queries.score_documents(spark, folder).collect()}
    assert found == {3 * i: remainder(3 * i, 10) == 0 for i in range(len(TEXTS))}


def test_fingerprints_ignore_case(spark, folder):
    found = {r.doc_id: r for r in queries.fingerprint_documents(spark, folder).collect()}
    assert found[0].fingerprint == found[3].fingerprint == "0" * 16
    assert (found[15].fingerprint, found[18].component_id) == (found[18].fingerprint, 15)


def test_removed_passages(spark, folder):
    found = {r.doc_id: r for r in queries.remove_repeated_passages(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        data, cut = (text or "").encode(), set()
        strings = [data[k : k + 200] for k in range(len(data) - 199)]
        for k, s in enumerate(strings):
            if strings.count(s) > 1:
                cut.update(range(k, k + 200))
        kept = bytes(b for k, b in enumerate(data) if k not in cut)
        spans = sum(k - 1 not in cut for k in cut)
        assert tuple(found[3 * i]) == (3 * i, len(data), len(cut), spans, hashlib.sha256(kept).hexdigest())
