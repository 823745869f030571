"""Token ids of whole texts by a tokenizer file that drops white space.

Such a tokenizer treats words apart, so each distinct word is encoded once per worker
and its ids are reused. The cache is emptied when full; that changes no result.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm.byte_bpe import byte_characters

CACHED_WORDS = 1_000_000

#: The split pattern of tokenizers that take runs of letters and of punctuation apart.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Latin letters whose lower case is one letter, and ASCII punctuation but the apostrophe.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ſ"
PLAIN_WORD = re.compile(rf"[{LATIN}!-&(-/:-@\[-`{{-~]+")
RUNS = re.compile(rf"[{LATIN}]+|[^{LATIN}]+")


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file, read once where the job is planned, so that
    executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}
        self.characters = byte_characters()
        parsed = json.loads(definition)
        steps = [x["type"] for x in (parsed["normalizer"] or {}).get("normalizers", [])]
        splits = [x.get("pattern", {}).get("Regex") for x in (parsed["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.by_runs = steps == ["NFC", "Replace", "Lowercase"] and splits == [LETTERS_APART, None]

    def run_ids(self, run: str) -> bytes:
        """The ids of lower-cased letters or punctuation, straight from the BPE model."""
        spelled = run if run.isascii() else "".join([self.characters[b] for b in run.encode()])
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(spelled)])

    def learn(self, words: list[bytes]) -> None:
        """Encode new words. Plain ones are put together from runs, which repeat more often."""
        whole = []
        for word in words:
            text = word.decode("utf-8", "replace")
            if self.by_runs and PLAIN_WORD.fullmatch(text) and "<|" not in text:
                runs = RUNS.findall(text.lower())
                for run in runs:
                    if run not in self.runs:
                        self.runs[run] = self.run_ids(run)
                self.known[word] = b"".join(map(self.runs.__getitem__, runs))
            else:
                whole.append((word, text))
        found = self.tokenizer.encode_batch_fast([text for _, text in whole], add_special_tokens=False) if whole else []
        self.known.update((word, np.array(x.ids, "<u4").tobytes()) for (word, _), x in zip(whole, found))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        for cache in (self.known, self.runs):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        encoded = []
        for words in split:
            try:
                encoded.append(b"".join(map(self.known.__getitem__, words)))
            except KeyError:
                self.learn([word for word in set(words) if word not in self.known])
                encoded.append(b"".join(map(self.known.__getitem__, words)))
        return encoded


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One encoder per worker process and tokenizer."""
    return WordIds(definition)
