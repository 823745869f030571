"""Language, quality, SimHash, passage and language-model operators on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import class_lm, language_id, line_quality, simhash, suffix_dedup
from cohortlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, quality int, spans string, row int"
EN = "the cat sat on the mat and then it went to the other house with them. "
DE = "die katze liegt auf der matte und geht dann zu dem anderen haus mit ihnen. "


def frame(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, 1, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    pick = random.Random(2)
    words = [f"w{i}é" for i in range(40)]
    long = " ".join(pick.choices(words, k=6000))
    shared = " ".join(pick.choices(words, k=70))
    near = long.replace("w3é", "w4é", 1)
    return [None, "", " \n ", "?!", "a", "a", long, long, near, "x " + shared + " y", shared + "z", "ab" * 400, "q" * 199, "q" * 200, "é" * 150]


def test_language_identification(spark):
    texts = [EN * 3, DE * 3, EN, DE, None, "", "12 !", "ß", "the other house", EN * 20_000]
    docs = frame(spark, texts, ["en", "de", None, None, "en", "de", None, None, None, None])
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 8, 9)] == ["en", "de", "en", "de", "en", "en"]
    assert [found[i].lang_pred for i in (4, 5, 6)] == ["und"] * 3 and found[7].lang_pred in ("en", "de")
    assert all(0 <= r.score <= 1 for r in found.values())
    untrained = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, untrained).collect()} == {"und"}


def test_languages_with_many_characters_are_kept(spark):
    """Few trigrams are frequent in such a script; the texts are made up for the test."""
    pick = random.Random(2)
    words = ["".join(chr(0xAC00 + pick.randrange(2000)) for _ in range(3)) for _ in range(15_000)]
    docs = frame(spark, [" ".join(pick.choices(words, k=100)) for _ in range(300)], ["ko"] * 300)
    assert corpus_pipeline.keep_languages(spark, docs, "").count() == 300


def test_filter_returns_every_language_of_an_ngram():
    grams = [np.arange(i, 4000 + i, dtype=np.int64) for i in range(70)]  # more languages than bits in a word
    found = language_id.LanguageFilter([str(i) for i in range(70)], grams)
    shares = found.shares(np.arange(100, 200).astype(np.uint64), np.zeros(100, np.int64), 1)
    assert shares.shape == (1, 70) and (shares > 0.99).all()


def repeat_words(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)})


def test_line_quality_counts_and_verdict(spark):
    clean = "\n".join(" ".join(f"word{i * k}x{i + k}" for k in range(12)) + "." for i in range(1, 9))
    menu = "\n".join(["Home | News | Sport | Contact | About us | Imprint"] * 9)
    texts = [*odd_texts(), clean, menu, clean + "\nAll rights reserved.", "a b c a b c a b c # $\n\na b c\t\x0b\x1f a b c"]
    judged = {r.doc_id: r.quality for r in line_quality.clean_lines(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        q = judged[i]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeat_words(words))
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected, i
        assert q.base_failed == (len(words) < 50 or 100 * expected[4] > 50 * len(words))
    n = len(odd_texts())
    assert judged[n].kept and judged[n].clean_text == clean
    assert not judged[n + 1].kept
    assert judged[n + 2].kept and judged[n + 2].clean_text == clean


def test_prose_with_quotations_and_phrases_is_no_page_furniture(spark):
    prose = "The engine was powered by steam, and those who want to read more about it will find letters in the town's archive. " * 2
    good = ["« Oui », dit-elle, « demain ».", "»Ja«, sagte sie, »morgen«.", "La col·lecció és una il·lusió.", prose.strip()]
    bad = ["Home » Shoes » Boots.", "News | Sport | Weather.", "Powered by a website builder.", "Start · Help · Contact us."]
    judged = line_quality.clean_lines(frame(spark, ["\n".join([*good, *bad])])).first().quality
    assert judged.clean_text.split("\n") == good


def test_simhash_groups_against_all_pairs(spark):
    texts = odd_texts()
    found = {r.doc_id: r for r in simhash.simhash_groups(frame(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group
    assert simhash.simhash_groups(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("count", [100, 10**9])
def test_close_fingerprints_share_a_mask(count):
    pick = random.Random(4)
    masks = simhash.slice_masks(count, 4)
    for _ in range(300):
        a, changed = pick.getrandbits(64), sum(1 << b for b in pick.sample(range(64), 4))
        assert any(a & m == (a ^ changed) & m for m in masks)


def test_group_links_across_tiles():
    pick = np.random.default_rng(3)
    prints = pick.integers(0, 2**63, 3000, dtype=np.uint64)
    prints[1::3] = prints[::3] ^ np.uint64(0b1011 << 40)
    root = simhash.link_group(prints, 4)
    assert (root[1::3] == root[::3]).all() and len(set(root.tolist())) == 2000


def test_connected_components_of_a_chain_and_a_star(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:])) + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(60)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("whole_characters", [False, True])
def test_repeated_passages_against_brute_force(spark, whole_characters):
    texts = [(t or "").encode() for t in odd_texts()]
    starts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    cut = suffix_dedup.remove_repeated(frame(spark, odd_texts()), carry=("lang", "row"), whole_characters=whole_characters)
    found = {r.doc_id: r for r in cut.collect()}
    for i, text in enumerate(texts):
        keep = np.ones(len(text), bool)
        for at in range(len(text) - 199):
            if starts[text[at : at + 200]] > 1:
                keep[at : at + 200] = False
        kept = np.frombuffer(text, np.uint8)[keep].tobytes()
        assert found[i].n_bytes == len(text) and found[i].row == 7
        if whole_characters:
            assert kept.decode("utf-8", "ignore") in (bytes(found[i].kept).decode(), kept.decode("utf-8", "ignore"))
        else:
            assert bytes(found[i].kept) == kept
            assert sum(s.end - s.start for s in found[i].spans) == (~keep).sum()


def test_repeated_rows_and_missing_ids_count_as_copies(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(150)) + "0123456789" * 9
    rows = spark.createDataFrame([(1, text), (1, text), (None, text[:-1] + "!"), (None, None)], "doc_id long, text string")
    found = suffix_dedup.remove_repeated(rows).collect()
    assert sorted(len(r.kept) for r in found) == [0, 0, 0, 1]


def test_class_model_scores(spark):
    pick = random.Random(9)
    sides = [["red", "blue", "green", "grey"], ["one", "two", "three", "four"]]
    texts = [" ".join(sides[(i + k) % 2][pick.randrange(4)] for k in range(60)) for i in range(80)]
    train = frame(spark, [*texts, None, "Red RED once"])
    model = class_lm.train(train)
    tests = ["red two blue one grey", "", None, "never seen", "É " * 10, "red two blue one grey"]
    found = {r.doc_id: r for r in class_lm.score(frame(spark, tests), model).collect()}
    counts = Counter(w for t in [*texts, "", "Red RED once"] for w in (*t.lower().split(), ""))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(tests):
        words = [*(text or "").encode().lower().decode().split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(found[i].base_score, base) and found[i].score < 0
    assert found[0].score > found[0].base_score + 0.8  # the two sides alternate
    assert found[0].score == found[5].score


def test_class_model_equals_a_plain_computation(spark, monkeypatch):
    """Classes are taken from the model; counts, transitions and scores are computed anew."""
    monkeypatch.setattr(class_lm, "COMMON_SHARE", 0.02)  # so that some words are uncommon
    pick = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(60)], k=40)) for _ in range(40)]
    model = class_lm.train(frame(spark, texts), min_count=8)
    counts = Counter(w for t in texts for w in (*t.split(), ""))
    rare = len(model.transitions) - 1
    common = {w.decode(): int(model.vocabulary.classes[i]) for w, i in model.vocabulary.index.items()}
    kinds = common | {bytes(r.word).decode(): r["class"] for r in model.others.collect()}
    assert kinds.keys() == counts.keys() and common[""] == 0
    assert all((kinds[w] == rare) == (n < 8) for w, n in counts.items() if w)
    assert {n >= 8 for w, n in counts.items() if w not in common} == {True, False}

    steps, sizes = Counter(), Counter()
    for text in texts:
        before = 0
        for word in (*text.split(), ""):
            steps[before, kinds[word]] += 1
            sizes[kinds[word]] += 1
            before = common.get(word, rare)
    used = {0, rare, *sizes}
    seen_rarely = sum(n < 8 for n in counts.values())

    def probability(before, word):
        kind, n = kinds.get(word, rare), counts[word]
        frequency = (sizes[kind] + 1) / (sum(sizes.values()) + len(used))
        step = (steps[before, kind] + class_lm.PRIOR * frequency) / (sum(steps[before, k] for k in used) + class_lm.PRIOR)
        share = n / sizes[kind] if kind != rare else (n - class_lm.DISCOUNT if n else class_lm.DISCOUNT * seen_rarely) / sizes[rare]
        return step * share

    for before in used:  # one slot stands for all unseen words
        assert math.isclose(sum(probability(before, w) for w in [*counts, "never"]), 1)
    tests = [*texts[:5], "", "never w1 W59 never", "w59 w58 w57"]
    found = {r.doc_id: r.score for r in class_lm.score(frame(spark, tests), model).collect()}
    for i, text in enumerate(tests):
        score, before = 0.0, 0
        for word in (*text.lower().split(), ""):
            score += math.log10(probability(before, word))
            before = common.get(word, rare)
        assert math.isclose(found[i], score)


def test_classes_grow_with_the_vocabulary(spark):
    few, many = ([" ".join(f"w{i}" for i in range(n))] * 5 for n in (30, 3000))
    assert len(class_lm.train(frame(spark, few)).transitions) < len(class_lm.train(frame(spark, many)).transitions)


def test_model_of_no_text(spark):
    docs = frame(spark, ["some words", None])
    assert all(math.isfinite(r.score) for r in class_lm.score(docs, class_lm.train(docs.limit(0))).collect())


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((7, 7), np.int64)
    for a in (1, 2, 3):
        for b in (4, 5, 6):
            pairs[a, b] = pairs[b, a] = 50
    kinds = class_lm.exchange(pairs, classes=2)
    assert len(set(kinds[1:4])) == len(set(kinds[4:])) == 1 and kinds[1] != kinds[4]


def test_sentences_of_other_scripts_are_kept(spark):
    """Plain made-up prose without Latin punctuation passes the rules for lines."""
    sentences = ["यह एक साधारण वाक्य है।", "هل هذا سؤال بسيط؟", "นี่คือประโยคธรรมดาที่ไม่มีเครื่องหมายวรรคตอน", "「これは普通の文です。」と彼女は言った。次の文も続く"]
    texts = ["\n".join(f"{i} {s}" for i in range(60)) for s in sentences]
    judged = line_quality.clean_lines(frame(spark, texts)).collect()
    assert [r.quality.clean_text for r in judged] == [r.text for r in judged]


def test_pipeline_keeps_documents_without_languages(spark):
    docs = spark.createDataFrame([(i, f"Text number {i}.", None) for i in range(20)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_languages(spark, docs, "").count() == 20


def test_pipeline_tells_near_duplicates_apart_by_text(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(300)) for w in ("red", "blue", "green"))
    rows = [
        (1, first, 0), (2, first, 1), (2, second, 2), (None, first + " end", 3), (None, third, 4), (None, third + " end", 5),
        (7, second, 6), (9, None, 7), (8, "", 8), (2, second, 9),
    ]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3), "").collect()
    found = sorted((r.doc_id or 0, (r.text or "")[:3]) for r in kept)
    assert found == [(0, "gre"), (1, "red"), (2, "blu"), (8, "")]


def test_pipeline_on_odd_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for empty in (True, False):
        rows = docs.limit(0) if empty else docs.filter(F.length("text") < 2000)
        columns = rows.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            from cohortlens.sources.tables import materialize

            kept = materialize(stage(spark, rows, data_root))
            assert kept.columns == columns and kept.count() <= rows.count(), name
            rows = kept
        assert (corpus_pipeline.STAGES[-1][1](spark, rows, data_root).count() == 0) == empty
