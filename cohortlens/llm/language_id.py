"""Language identification with a Bloom filter of language bit masks.

The filter is bit-sliced: each slot holds one bit per language. Reading the slots of an
n-gram and joining them with AND gives, at once, all languages that contain it. A text
goes to the language that contains most of its n-grams, after taking off the share that
the filter's false positives alone would give.

A language contains the n-grams that make up at least ``MIN_SHARE`` of its text, counted
over all training documents. Where these cover little of the text, as in scripts with many
characters, the next most frequent ones follow until ``COVERAGE`` of it is reached or there
are ``MAX_NGRAMS``, so the model stays small however large the corpus is. What share of a
language's text its n-grams cover is kept, since no text can be expected to score higher.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.blocks import row_blocks
from cohortlens.sources.tables import materialize

NGRAM = 3
MIN_SHARE = 1e-4
COVERAGE = 0.75
MAX_NGRAMS = 100_000
SLOTS_PER_NGRAM = 12
HASHES = 3
UNDETERMINED = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter trigrams of all texts, as integers, and the text each belongs to.

    Letters are lower-cased; what lies between them counts as one space. Texts without a
    letter have no n-grams.
    """
    spaced = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(t) for t in spaced], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    letter = LETTER[points]
    keep = letter | np.r_[True, letter[:-1]][: len(letter)]
    keep[np.cumsum(sizes) - sizes] = True
    points, owner = np.where(letter, points, 32)[keep].astype(np.uint64), owner[keep]
    grams = points[:-2] | points[1:-1] << np.uint64(21) | points[2:] << np.uint64(42)
    inside = (owner[:-2] == owner[2:]) & (points[1:-1] != 32)
    return grams[inside], owner[:-2][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, "text", 2 << 20):
        langs = block.column("lang").to_pylist()
        names = sorted(set(langs))
        grams, owner = ngrams([t.decode("utf-8", "replace") for t in block.column("text").to_pylist()])
        spoken = np.array([names.index(x) for x in langs])[owner]
        for i, name in enumerate(names):
            found, counts = np.unique(grams[spoken == i], return_counts=True)
            yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])


class LanguageFilter:
    """A bit-sliced Bloom filter from n-grams to the languages that contain them."""

    def __init__(self, languages: list[str], grams: list[np.ndarray], covered: list[float] | None = None):
        """``languages`` come with the most common first; ties go to the earlier one.

        ``covered`` is the share of each language's text that its n-grams make up.
        """
        self.languages = languages
        self.covered = covered or [1.0] * len(languages)
        slots = SLOTS_PER_NGRAM * max([64, *map(len, grams)])
        self.bits = np.uint64(64 - int(slots - 1).bit_length())
        self.words = [np.zeros(1 << (64 - int(self.bits)), np.uint64) for _ in range(-(-len(languages) // 64))]
        for i, own in enumerate(grams):
            for at in self.slots(own.view(np.uint64)):
                self.words[i // 64][at] |= np.uint64(1 << i % 64)
        filled = [(self.words[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))]
        self.false_positive = np.array(filled) ** HASHES

    def least_scores(self, share: float) -> dict[str, float]:
        """``share`` per language, lowered where n-grams cover less than ``COVERAGE`` of its text."""
        return {name: share * min(1.0, covered / COVERAGE) for name, covered in zip(self.languages, self.covered)}

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        mixed = grams ^ grams >> np.uint64(29)
        return [mixed * m >> self.bits for m in MULTIPLIERS]

    def shares(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """For each text and language, the share of n-grams that the language contains."""
        at = self.slots(grams)
        total = np.maximum(np.bincount(owner, minlength=texts), 1)
        found = np.empty((texts, len(self.languages)))
        for w, word in enumerate(self.words):
            masks = word[at[0]] & word[at[1]] & word[at[2]]
            for i in range(64 * w, min(64 * w + 64, len(self.languages))):
                own = owner[(masks >> np.uint64(i % 64) & np.uint64(1)).astype(bool)]
                found[:, i] = np.bincount(own, minlength=texts) / total
        return np.clip((found - self.false_positive) / (1 - self.false_positive), 0, 1)


def train(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn a filter from all rows that have a language and a text."""
    rows = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("binary").alias("text")).dropna()
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "language-ngrams")
    levels = counts.groupBy("lang", F.floor(16 * F.log2("n")).alias("level"))
    levels = levels.agg(F.min("n").alias("least"), F.sum("n").alias("n"), F.count("*").alias("grams")).orderBy("lang", F.desc("level")).collect()
    limits = [(lang, *_least_count(list(own), min_share)) for lang, own in groupby(levels, key=lambda r: r.lang)]
    limits = docs.sparkSession.createDataFrame(limits, "lang string, total long, least double")
    common = counts.join(F.broadcast(limits), "lang").filter(F.col("n") >= F.col("least"))
    table = common.groupBy("lang").agg(F.first("total").alias("total"), F.sum("n").alias("n"), F.collect_list("gram").alias("grams")).collect()
    table.sort(key=lambda r: (-r.total, r.lang))
    return LanguageFilter([r.lang for r in table], [np.array(sorted(r.grams), np.int64) for r in table], [r.n / r.total for r in table])


def _least_count(levels: list[Row], min_share: float) -> tuple[int, float]:
    """How many n-grams a language's text has, and how often one must occur to be kept.

    ``levels`` are groups of n-grams that are about equally frequent, the most frequent first.
    """
    total = sum(r.n for r in levels)
    least, covered, grams = min_share * total, 0, 0
    for level in levels:
        grams += level.grams
        if covered >= COVERAGE * total or grams > MAX_NGRAMS:
            break
        covered += level.n
        least = min(least, float(level.least))
    return total, least


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageFilter, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, "text"):
        texts = [t.decode("utf-8", "replace") for t in block.column("text").to_pylist()]
        grams, owner = ngrams(texts)
        shares = model.shares(grams, owner, len(texts)) if model.languages else np.zeros((len(texts), 1))
        best = shares.argmax(axis=1)
        written = np.bincount(owner, minlength=len(texts)) > 0
        names = [model.languages[i] if model.languages and w else UNDETERMINED for i, w in zip(best.tolist(), written.tolist())]
        scores = np.where(written, shares[np.arange(len(texts)), best], 0.0)
        yield pa.record_batch([block.column(0), pa.array(names, pa.string()), pa.array(scores)], schema=schema)


def identify(docs: DataFrame, model: LanguageFilter, key: str | Column = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text: the key column, ``lang_pred`` and ``score``.

    ``score`` is the share of the text's n-grams that the language contains, 0 to 1.
    Null, empty and letterless texts are ``und`` with score 0, as is every text if the
    model knows no language. ``key`` may be a struct of columns to carry along.
    """
    rows = docs.select(key, F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    name, kind = rows.schema[0].name, rows.schema[0].dataType
    rows = rows.toDF("key", "text")
    schema = pa.schema([("key", to_arrow_type(kind)), ("lang_pred", pa.string()), ("score", pa.float64())])
    found = rows.mapInArrow(partial(_identify, model=model, schema=schema), f"key {kind.simpleString()}, lang_pred string, score double")
    return found.withColumnRenamed("key", name)
