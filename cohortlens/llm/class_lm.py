"""A class-based bigram language model over whole corpora.

The probability of a word is that of its class after the class of the word before it,
times its share of the class. Classes come from exchange clustering: words move to the
class that makes the text's class transitions most likely. Their number grows with the
vocabulary. Words fall into tiers, of which only the first are held in memory:

* *common* words make up a millionth of the training text or more, so there are at most a
  million. The most frequent of them are exchanged one by one, which gives the classes
  their start; then all move in rounds, each one a Spark aggregation of word-by-class counts.
* *uncommon* words, seen ``min_count`` times or more, join the class that their neighbours
  fit best. They are joined, never broadcast.
* *rare* words form one class, in which seen words give up part of their count to unseen ones.

As the word before another, every word that is not common counts as one class of its own.
Every text ends with an end token, written ``b""`` here, and starts as if after one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import row_blocks
from cohortlens.sources.tables import materialize

SEED_SHARE = 5e-4  # at most 2,000 words
COMMON_SHARE = 1e-6  # at most 1,000,000 words
MIN_COUNT = 5
CLASS_FACTOR = 4  # classes for each cube root of the clustered words
SEED_ROUNDS = 10
ROUNDS = 4
DISCOUNT = 0.5
PRIOR = 10.0  # weight, in tokens, of class frequencies when transitions are estimated
COUNTED_WORDS = 400_000
ROWS_PER_TASK = 1 << 40


def tokens(texts: list[bytes]) -> list[bytes]:
    """The words of all texts, lower-cased in ASCII only, with an end token after each text."""
    return [word for text in texts for word in (*text.lower().split(), b"")]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def ready() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for block in row_blocks(batches, "text"):
        counts.update(tokens(block.column("text").to_pylist()))
        if len(counts) > COUNTED_WORDS:
            yield ready()
            counts.clear()
    yield ready()


@dataclass
class Vocabulary:
    """Common words with the most frequent first, and the class of each.

    The end token comes first and has class 0 to itself. Index ``len(words)`` stands for all
    other words; its class is the last one.
    """

    words: list[bytes]
    classes: np.ndarray

    def __post_init__(self) -> None:
        self.index = {word: i for i, word in enumerate(self.words)}

    def indices(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.index.get, words, repeat(len(self.words))), np.int64, len(words))


def _count_pairs(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """How often each common word, or any other, follows each."""
    size = len(vocabulary.words) + 1
    for block in row_blocks(batches, "text", 8 << 20):
        indices = vocabulary.indices(tokens(block.column("text").to_pylist()))
        pairs, counts = np.unique(np.r_[0, indices[:-1]] * size + indices, return_counts=True)
        yield pa.record_batch([pa.array(pairs // size), pa.array(pairs % size), pa.array(counts)], names=["left", "right", "n"])


def exchange(pairs: np.ndarray, classes: int, rounds: int = SEED_ROUNDS) -> np.ndarray:
    """Classes of words by exchange clustering of their bigram counts ``pairs[left, right]``.

    Word 0, the end token, keeps class 0 for itself. A word moves to the class where the
    likelihood of all class transitions is highest, ties to the lowest class.
    """
    size = len(pairs)
    kinds = np.r_[0, 1 + np.arange(size - 1) % classes]
    entropy = lambda n: n * np.log(np.maximum(n, 1))
    member = np.eye(classes + 1, dtype=np.int64)[kinds]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for word in range(1, size):
            right, left, own = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            old = kinds[word]
            right[old] -= own
            left[old] -= own

            def shift(kind: int, sign: int) -> None:
                table[kind] += sign * right
                table[:, kind] += sign * left
                table[kind, kind] += sign * own

            shift(old, -1)
            # What changes when the word joins each class: its row, its column and their totals.
            # Its neighbours' totals grow wherever it goes.
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            diagonal = np.diagonal(table)
            gain = (entropy(table + right) - entropy(table)).sum(axis=1) + (entropy(table + left[:, None]) - entropy(table)).sum(axis=0)
            both = entropy(diagonal + right + left + own) - entropy(diagonal + right) - entropy(diagonal + left) + entropy(diagonal)
            total_right, total_left = right.sum() + own, left.sum() + own
            gain = gain + both - entropy(rows + total_right) + entropy(rows) - entropy(columns + total_left) + entropy(columns)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            if gain[best] <= gain[old] + 1e-9:
                best = old
            shift(best, 1)
            if best != old:
                member[word, old], member[word, best], kinds[word] = 0, 1, best
                moved += 1
        if not moved:
            break
    return kinds


def _fit(moves: np.ndarray) -> np.ndarray:
    """Log probability of the class before (first half of the rows) and after, given a word's class."""
    moves = moves + 0.5
    return np.log(np.concatenate([moves / moves.sum(axis=0), (moves / moves.sum(axis=1, keepdims=True)).T]))


def _choose_classes(batches: Iterator[pa.RecordBatch], moves: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The class that makes a word's neighbours most likely; ties go to the lowest class.

    ``contexts`` counts the classes beside the word: before it from 0 on, after it from the
    number of classes on. What a word with a class adds to ``moves`` does not speak for
    its staying there.
    """
    kinds = len(moves)
    fit = _fit(moves)
    before, after = (moves + 0.5).T, moves + 0.5
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            part = batch.slice(first, 512)
            lists = part.column("contexts")
            owner = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            state, n = (lists.flatten().field(i).to_numpy() for i in range(2))
            seen = np.zeros((part.num_rows, 2 * kinds))
            seen[owner, state] = n
            scores = seen @ fit
            old = part.column("class").fill_null(-1).to_numpy()
            at = np.flatnonzero(old > 0)
            scores[at, old[at]] = 0
            for table, own in ((before, seen[at, :kinds]), (after, seen[at, kinds:])):
                left = np.maximum(table[old[at]] - own, 0.5)
                scores[at, old[at]] += (own * np.log(left / left.sum(axis=1, keepdims=True))).sum(axis=1)
            # Neither the end token's class nor that of rare words takes others in.
            best = scores[:, 1:-1].argmax(axis=1) + 1
            yield pa.record_batch([part.column("word"), pa.array(best)], names=["word", "class"])


def _class_rows(pairs: DataFrame, classes: np.ndarray) -> DataFrame:
    """The classes of common words as rows, at most a million; words without one are left out."""
    at = np.flatnonzero(classes >= 0)
    rows = pa.table({"word": pa.array(at), "class": pa.array(classes[at].astype(np.int64))})
    return F.broadcast(pairs.sparkSession.createDataFrame(rows))


def _count_moves(pairs: DataFrame, classes: np.ndarray, kinds: int) -> np.ndarray:
    """How often each class follows each."""
    rows = _class_rows(pairs, classes)
    sides = (rows.toDF(side, f"{side}_class") for side in ("left", "right"))
    found = pairs.join(next(sides), "left").join(next(sides), "right").groupBy("left_class", "right_class").agg(F.sum("n").alias("n")).toArrow()
    moves = np.zeros((kinds, kinds))
    moves[found["left_class"].to_numpy(), found["right_class"].to_numpy()] = found["n"].to_numpy()
    return moves


def _cluster(pairs: DataFrame, classes: np.ndarray, kinds: int, rounds: int) -> np.ndarray:
    """Move common words between classes in rounds; ``classes`` holds -1 where a word has none.

    The first round gives every word a class. In each later one every other word may move,
    so that neighbours do not swap places for ever.
    """
    others = len(classes) - 1
    for turn in range(rounds + 1):
        moves = _count_moves(pairs, classes, kinds)
        rows = _class_rows(pairs, classes)
        may_move = lambda side: F.col(side).between(1, others - 1) & ((F.col(side) % 2 == turn % 2) if turn else F.lit(True))
        beside = [
            pairs.filter(may_move(word)).join(rows.toDF(other, "state"), other).select(F.col(word).alias("word"), (F.col("state") + shift).alias("state"), "n")
            for word, other, shift in (("right", "left", 0), ("left", "right", kinds))
        ]
        counts = beside[0].union(beside[1]).groupBy("word", "state").agg(F.sum("n").alias("n"))
        contexts = counts.groupBy("word").agg(F.collect_list(F.struct("state", "n")).alias("contexts")).join(rows, "word", "left")
        chosen = contexts.mapInArrow(partial(_choose_classes, moves=moves), "word long, class long").toArrow()
        classes = classes.copy()
        classes[chosen["word"].to_numpy()] = chosen["class"].to_numpy()
        classes[classes < 0] = 1  # words that only stand beside others without a class
    return classes


def _other_words(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Words that are not common, each with the classes before and after it."""
    rare = len(vocabulary.words)
    for block in row_blocks(batches, "text"):
        words = tokens(block.column("text").to_pylist())
        indices = vocabulary.indices(words)
        kinds = vocabulary.classes[indices]
        at = np.flatnonzero(indices == rare)  # never the last token, which is an end
        found = pa.array(map(words.__getitem__, at.tolist()), pa.binary())
        yield pa.record_batch([found, pa.array(np.r_[0, kinds][at]), pa.array(kinds[at + 1])], names=["word", "before", "after"])


@dataclass
class ClassModel:
    """What scoring needs: bounded tables here, other words as rows."""

    vocabulary: Vocabulary
    counts: np.ndarray  # of common words
    transitions: np.ndarray  # log10 P(class | class before)
    emissions: np.ndarray  # log10 P(word | class), 0 for other words
    class_tokens: np.ndarray  # training tokens in each class
    train_tokens: int
    distinct_tokens: int
    rare_words: int
    others: DataFrame | None  # word, n, class


def train(docs: DataFrame, text_column: str = "text", min_count: int = MIN_COUNT, class_factor: float = CLASS_FACTOR, rounds: int = ROUNDS) -> ClassModel:
    """Learn a model from all texts; null texts count as empty, no texts give a valid model.

    ``min_count`` (2 or more) is how often a word must occur to get a class by its neighbours.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "word-counts")
    total, distinct, clustered = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") >= min_count)).first()
    is_common = (F.col("n") >= max(min_count, COMMON_SHARE * total)) | (F.length("word") == 0)
    table = counted.filter(is_common).toArrow()
    found = sorted(zip(table["word"].to_pylist(), table["n"].to_pylist()), key=lambda x: (x[0] != b"", -x[1], x[0]))
    found = found or [(b"", 0)]
    words, counts = [w for w, _ in found], np.array([n for _, n in found] + [0], np.int64)
    rare_class = 1 + max(2, round(class_factor * clustered ** (1 / 3)))
    kinds = rare_class + 1

    vocabulary = Vocabulary(words, np.full(len(words) + 1, -1))
    pairs = texts.mapInArrow(partial(_count_pairs, vocabulary=vocabulary), "left long, right long, n long")
    pairs = materialize(pairs.groupBy("left", "right").agg(F.sum("n").alias("n")), "word-pairs")
    seeds = 1 + int((counts[1:-1] >= SEED_SHARE * total).sum())
    between = pairs.filter((F.col("left") < seeds) & (F.col("right") < seeds)).toArrow()
    matrix = np.zeros((seeds, seeds), np.int64)
    matrix[between["left"].to_numpy(), between["right"].to_numpy()] = between["n"].to_numpy()
    vocabulary.classes[:seeds] = exchange(matrix, rare_class - 1)
    vocabulary.classes[-1] = rare_class
    vocabulary.classes = _cluster(pairs, vocabulary.classes, kinds, rounds)
    moves = _count_moves(pairs, vocabulary.classes, kinds)

    others = counted.filter(~is_common)
    uncommon = others.filter(F.col("n") >= min_count).select("word")
    beside = texts.mapInArrow(partial(_other_words, vocabulary=vocabulary), "word binary, before long, after long").join(uncommon, "word")
    beside = beside.select("word", F.explode(F.array("before", F.col("after") + kinds)).alias("state"))
    contexts = beside.groupBy("word", "state").agg(F.count("*").alias("n")).groupBy("word").agg(F.collect_list(F.struct("state", "n")).alias("contexts"))
    contexts = materialize(contexts.withColumn("class", F.lit(None).cast("long")), "word-contexts")
    chosen = materialize(contexts.mapInArrow(partial(_choose_classes, moves=moves), "word binary, class long"), "word-classes")
    steps = contexts.drop("class").join(chosen, "word").select("class", F.inline("contexts")).filter(F.col("state") < kinds)
    steps = steps.groupBy("state", "class").agg(F.sum("n").alias("n")).toArrow()
    state, kind, n = (steps[c].to_numpy() for c in ("state", "class", "n"))
    moves[state, kind] += n
    np.subtract.at(moves[:, rare_class], state, n)

    of_class = moves.sum(axis=0)
    used = of_class > 0
    used[[0, rare_class]] = True  # any text can end, or go on with an unseen word
    frequency = (of_class + 1) * used / (of_class.sum() + used.sum())
    with np.errstate(divide="ignore"):  # classes without words are never asked for
        transitions = np.log10((moves + PRIOR * frequency) / (moves.sum(axis=1, keepdims=True) + PRIOR))
    emissions = np.log10(np.maximum(counts, 1) / np.maximum(of_class[vocabulary.classes], 1))
    emissions[-1] = 0
    rare_words = distinct - clustered - int(0 < counts[0] < min_count)
    others = others.join(chosen, "word", "left").fillna(rare_class, "class")
    return ClassModel(vocabulary, counts, transitions, emissions, of_class, total, distinct, rare_words, others)


def _score(batches: Iterator[pa.RecordBatch], model: ClassModel) -> Iterator[pa.RecordBatch]:
    """A row per text with what common words give, and one per other word in it and class before."""
    vocabulary, rare = model.vocabulary, len(model.vocabulary.words)
    base = np.log10((model.counts + 0.1) / (model.train_tokens + 0.1 * (model.distinct_tokens + 1)))
    base[-1] = 0
    row = TaskContext.get().partitionId() * ROWS_PER_TASK
    for block in row_blocks(batches, "text"):
        texts = block.column("text").to_pylist()
        words = tokens(texts)
        indices = vocabulary.indices(words)
        ends = np.flatnonzero(indices == 0)
        starts = np.r_[0, ends[:-1] + 1]
        kinds = vocabulary.classes[indices]
        before = np.r_[0, kinds[:-1]]
        sums = [np.add.reduceat(x, starts) for x in (base[indices], np.where(indices < rare, model.transitions[before, kinds] + model.emissions[indices], 0), (model.counts[indices] > 0).astype(np.int64))]
        rows = row + np.arange(len(texts))
        at = np.flatnonzero(indices == rare)
        owner = np.searchsorted(ends, at)
        seen = Counter(zip((row + owner).tolist(), map(words.__getitem__, at.tolist()), before[at].tolist()))
        row += len(texts)
        count = len(seen)
        nothing = lambda kind: pa.nulls(count, kind)
        # No word holds a space, so these keys match none and spread the rows.
        keys = [b" %d" % i for i in rows.tolist()] + [w for _, w, _ in seen]
        yield pa.record_batch(
            [
                pa.array(np.r_[rows, np.fromiter((r for r, _, _ in seen), np.int64, count)]),
                pa.concat_arrays([block.column("key"), nothing(block.column("key").type)]),
                pa.array(keys, pa.binary()),
                pa.array([None] * len(texts) + [b for _, _, b in seen], pa.int64()),
                pa.array([0] * len(texts) + list(seen.values()), pa.int64()),
                pa.concat_arrays([pa.array(ends - starts + 1), nothing(pa.int64())]),
                *(pa.concat_arrays([pa.array(x), nothing(pa.array(x).type)]) for x in sums),
            ],
            names=["row", "key", "word", "state", "times", "n_tokens", "base", "score", "known"],
        )


def score(docs: DataFrame, model: ClassModel, key: str | Column = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text under the model and under plain word frequencies.

    Returns the key column (it may be a struct of columns to carry along), ``n_tokens``
    with the end token, ``n_known`` (tokens seen in training), ``base_score`` (log10, word
    frequencies with 0.1 added to each) and ``score`` (log10 probability under the model).
    A null or empty text is an end token alone; repeated rows are scored apart.
    """
    rows = docs.select(key, F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    name, kind = rows.schema[0].name, rows.schema[0].dataType.simpleString()
    columns = f"row long, key {kind}, word binary, state long, times long, n_tokens long, base double, score double, known long"
    parts = rows.toDF("key", "text").mapInArrow(partial(_score, model=_without_rows(model)), columns)
    rare_class = len(model.transitions) - 1
    steps = pa.table({"state": np.repeat(np.arange(rare_class + 1), rare_class + 1), "class": np.tile(np.arange(rare_class + 1), rare_class + 1)})
    steps = steps.append_column("step", pa.array(model.transitions.ravel())).append_column("size", pa.array(np.tile(model.class_tokens, rare_class + 1)))
    steps = F.broadcast(docs.sparkSession.createDataFrame(steps))  # grows with the square of the classes only
    joined = parts.join(model.others, "word", "left").drop("word").fillna(rare_class, "class")
    joined = joined.join(steps, ["state", "class"], "left").repartition("row")

    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    unseen = DISCOUNT * model.rare_words / model.class_tokens[-1] if model.rare_words else 1.0
    base = F.log10((n + 0.1) / (model.train_tokens + 0.1 * (model.distinct_tokens + 1)))
    share = F.when(F.col("class") < rare_class, n / F.col("size")).when(n > 0, (n - DISCOUNT) / F.col("size")).otherwise(float(unseen))
    own = F.col("step") + F.log10(share)
    return joined.groupBy("row").agg(
        F.first("key", ignorenulls=True).alias(name),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(n > 0, times).otherwise(0))).alias("n_known"),
        F.sum(F.coalesce("base", times * base)).alias("base_score"),
        F.sum(F.coalesce("score", times * own)).alias("score"),
    ).drop("row")


def _without_rows(model: ClassModel) -> ClassModel:
    """The part of a model that tasks get."""
    return ClassModel(**{**vars(model), "others": None})
