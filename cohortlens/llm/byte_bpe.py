"""Byte-level BPE in numpy: encode whole texts to token ids and decode them again.

Texts are split into words by a pattern. Words not seen before are merged together: the
symbols of all of them lie in one flat array, and each round merges, in every word, the
pair with the lowest rank. Ranks are found by binary search over sorted pair keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cohortlens.llm.blocks import flat_bytes, row_blocks

#: How byte-level BPE tokenizers split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 300_000
NO_RANK = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where it is printable Latin-1, else the next free one from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.size = max([*vocabulary.values(), *special.values()]) + 1
        self.byte_ids = np.array([vocabulary[c] for c in characters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        spelled |= {i: text.encode() for text, i in special.items()}
        spelled = [spelled.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_lengths = np.array([len(x) for x in spelled], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, ``NO_RANK`` for pairs that never merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The serialized ids of each word; no word may be empty."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # rank[i] belongs to the pair (i, i + 1); the last symbol of a word has no pair.
        rank = np.full(len(symbols), NO_RANK, np.int32)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        result: list[bytes] = [b""] * len(words)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            if done.any():
                ids = symbols.astype("<u4").tobytes()
                for word, start, size in zip(owner[starts[done]].tolist(), starts[done].tolist(), sizes[done].tolist()):
                    result[word] = ids[4 * start : 4 * (start + size)]
                active = np.repeat(~done, sizes)
                symbols, owner, rank = symbols[active], owner[active], rank[active]
                lowest, sizes = lowest[~done], sizes[~done]
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            if not len(hits):
                continue
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            new_run = np.r_[True, np.diff(hits) != 1]
            run_start = hits[new_run][np.cumsum(new_run) - 1]
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged_ids[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            ends = np.append(owner[1:] != owner[:-1], True)[hits + 1]
            at = (np.cumsum(keep) - 1)[hits]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            rank[at[ends]] = NO_RANK
            changed = np.concatenate([at[~ends], at[at > 0] - 1])
            changed = changed[owner[changed] == owner[np.minimum(changed + 1, len(owner) - 1)]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return result

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            parts = self.special_pattern.split(text) if self.special_pattern else [text]
            split.append([w for p in parts for w in ([p] if p in self.special else WORDS.findall(p))])
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if not self.known:
            self.known.update(self.special)
        new = list({word for words in split for word in words} - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge([w.encode("utf-8") for w in new])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of texts whose ids lie one after the other, and where each text starts."""
        lengths = self.token_lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        take = np.arange(total) + np.repeat(self.token_starts[ids] - ends + lengths, lengths)
        return self.token_bytes[take].tobytes(), np.r_[0, ends][starts]


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    """One encoder per worker process and tokenizer."""
    return ByteBpe(definition)


def _convert(batches: Iterator[pa.RecordBatch], definition: str, schema: pa.Schema, decode: bool) -> Iterator[pa.RecordBatch]:
    bpe = byte_bpe(definition)
    for block in row_blocks(batches, "value"):
        if decode:
            data, starts = flat_bytes(block.column("value"))
            raw, at = bpe.decode(np.frombuffer(data.tobytes(), "<u4").astype(np.int64), starts // 4)
            values = [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        else:
            values = bpe.encode([v.decode("utf-8", "replace") for v in block.column("value").to_pylist()])
        yield pa.record_batch([block.column(0), pa.array(values, schema.field(1).type)], schema=schema)


def _apply(rows: DataFrame, id_column: str, definition: str, name: str, kind: pa.DataType, decode: bool) -> DataFrame:
    id_type = rows.schema[id_column].dataType
    schema = pa.schema([(id_column, to_arrow_type(id_type)), (name, kind)])
    spark_schema = f"`{id_column}` {id_type.simpleString()}, {name} {'string' if decode else 'binary'}"
    return rows.mapInArrow(partial(_convert, definition=definition, schema=schema, decode=decode), spark_schema)


def encode(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of whole texts: the id column and ``ids`` (little-endian unsigned 32-bit).

    ``definition`` is the content of a byte-level BPE tokenizer file; no special tokens
    are added, and their names in a text become their ids. A null or empty text has no
    ids; repeated and null document ids are kept; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return _apply(docs.select(id_column, text.alias("value")), id_column, definition, "ids", pa.binary(), False)


def decode(encoded: DataFrame, definition: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The texts that ids stand for: the id column and ``decoded``.

    Bytes that are no valid UTF-8 become U+FFFD; null ids give an empty text.
    """
    ids = F.coalesce(F.col(ids_column), F.lit(b""))
    return _apply(encoded.select(id_column, ids.alias("value")), id_column, definition, "decoded", pa.string(), True)
