"""Tokenize text with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import sizes_to_offsets, mix64, padded_rows
from tickloom.llm.texts import Texts

# Large enough that most words in a block are duplicates.
TOKENIZE_BYTES = 2 << 20

_CACHE_SLOT_BITS = 21
_CACHED_WORD_BYTES = 23
_CACHED_WORD_IDS = 11

# UTF-8 lead bytes that cannot start a whitespace character or a ``<|special|>`` token.
_VISIBLE_BYTES = bytes(
    {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {ord("<"), 0xE1, 0xE2, 0xE3}
)
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = bytes(set(string.punctuation.encode()) - set(b"<|>"))
# Latin and Cyrillic letters, whose normalisation does not depend on context.
_PLAIN_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x400, 0x460)])
    )
)

# The two common BPE word-splitting configurations, as (normalizer, pre-tokenizer) pairs.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL_CONFIG | {"use_regex": False},
]
_WORDWISE_CONFIGS = [
    (None, _BYTE_LEVEL_CONFIG | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids, appending ``end_id`` to each but no other special tokens."""

    shared: Broadcast
    """The broadcast tokenizer definition. Workers reuse it, and its word cache, across tasks."""
    end_id: int
    dtype: np.dtype
    """The narrowest dtype that holds every token id."""
    wordwise: bool
    """Whether words can be encoded independently. If not, texts are encoded whole."""

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Encoder:
        """Load and broadcast a tokenizer's JSON file, so executors do not need a local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        wordwise = (
            (config["normalizer"], config["pre_tokenizer"]) in _WORDWISE_CONFIGS
            and all(
                name == f"<|{name[2:-2]}|>" and name[2:-2].isalpha()
                for name in special_tokens
            )
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        broadcast = spark.sparkContext.broadcast({"definition": definition})
        return cls(
            broadcast, end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4"), wordwise
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        boundaries = (
            _find_word_boundaries(texts) if self.wordwise else np.unique(texts.bounds)
        )
        words = Texts(texts.raw, boundaries).to_arrow().dictionary_encode()
        encoded = Texts.of(self._ids_of(Texts.of(words.dictionary)).take(words.indices))
        offsets = (
            encoded.bounds[np.searchsorted(boundaries, texts.bounds)]
            // self.dtype.itemsize
        )
        ids = np.insert(
            np.frombuffer(encoded.raw, self.dtype), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _ids_of(self, words: Texts) -> pa.Array:
        """Return each distinct word's token ids as bytes, tokenizing only the cache misses."""
        tokenizer, cache = self._worker_state()
        keys = cache.keys_of(words)
        is_hit, cached_ids, cached_counts = cache.get(keys)
        misses = np.flatnonzero(~is_hit)
        uncached_words = words.between(words.bounds[misses], words.bounds[misses + 1])
        ids, counts = array("I"), array("q")
        tokenize = tokenizer.word_ids if self.wordwise else tokenizer.text_ids
        for word in uncached_words:
            token_ids = tokenize(word.decode(errors="replace"))
            ids.fromlist(token_ids)
            counts.append(len(token_ids))
        new_ids = np.array(ids, self.dtype)
        new_counts = np.array(counts)
        cache.put(keys[misses], new_ids, new_counts)

        offsets = (
            sizes_to_offsets(np.concatenate([cached_counts, new_counts]))
            * self.dtype.itemsize
        )
        combined = Texts(cached_ids.tobytes() + new_ids.tobytes(), offsets).to_arrow()
        return combined.take(
            np.where(is_hit, is_hit.cumsum(), len(cached_counts) + (~is_hit).cumsum())
            - 1
        )

    def _worker_state(self) -> tuple[_WordTokenizer, _WordCache]:
        shared = self.shared.value
        if "state" not in shared:
            shared["state"] = _WordTokenizer(shared["definition"]), _WordCache(
                self.dtype
            )
        return shared["state"]


class _WordTokenizer:
    """A ``Tokenizer`` wrapper with a fast path for words of plain letters.

    Normalisation and pre-tokenization dominate the library's run time. A plain word needs no
    splitting and can be normalised per character, so it is passed directly to the model.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens_of = self._tokenizer.model.tokenize
        self._is_plain = re.compile(f" ?[{_PLAIN_LETTERS}]+").fullmatch
        self._spellings = {
            ord(char): self._spelling(char) for char in f" {_PLAIN_LETTERS}"
        }

    def text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def word_ids(self, word: str) -> list[int]:
        """Encode one word. Matches ``text_ids`` if the tokenizer encodes words independently."""
        if not self._is_plain(word):
            return self.text_ids(word)
        return [token.id for token in self._tokens_of(word.translate(self._spellings))]

    def _spelling(self, char: str) -> str:
        """Return a character's form after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = char if normalizer is None else normalizer.normalize_str(char)
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))


class _WordCache:
    """A fixed-size, direct-mapped cache of short words' token ids. Collisions evict old entries."""

    def __init__(self, dtype: np.dtype) -> None:
        self._keys = np.zeros(
            (1 << _CACHE_SLOT_BITS, (_CACHED_WORD_BYTES + 1) // 8), np.uint64
        )
        self._ids = np.zeros((1 << _CACHE_SLOT_BITS, 1 + _CACHED_WORD_IDS), dtype)

    @staticmethod
    def keys_of(words: Texts) -> np.ndarray:
        """Build a fixed-width key from each word's bytes, with its length in the last byte."""
        keys = padded_rows(
            words.data, words.bounds[:-1], words.sizes, _CACHED_WORD_BYTES + 1
        )
        keys[:, -1] = np.minimum(words.sizes, 255)
        return keys.view(np.uint64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cache hit mask, the hits' concatenated token ids and their token counts."""
        slots = self._slots(keys)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        entries = self._ids.take(slots[is_hit], axis=0)
        return (
            is_hit,
            entries[:, 1:][np.arange(_CACHED_WORD_IDS) < entries[:, :1]],
            entries[:, 0],
        )

    def put(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        is_short = keys.view(np.uint8)[:, -1] <= _CACHED_WORD_BYTES
        cacheable = np.flatnonzero(is_short & (counts <= _CACHED_WORD_IDS))
        slots, first_indices = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        to_insert = cacheable[first_indices]
        self._keys[slots], self._ids[slots, 0] = keys[to_insert], counts[to_insert]
        starts = sizes_to_offsets(counts)[to_insert]
        self._ids[slots, 1:] = padded_rows(
            ids, starts, counts[to_insert], _CACHED_WORD_IDS
        )

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = reduce(lambda acc, column: mix64(acc ^ column), keys.T, 0)
        return (hashes >> 64 - _CACHE_SLOT_BITS).view(np.int64)


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets where the tokenizer always splits, regardless of wider context.

    These fall before the last character of a whitespace run, also after it if it is a newline, and
    between an alphanumeric character and punctuation.
    """
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[texts.bounds] = True
    next_is_visible = texts.is_in(_VISIBLE_BYTES)[1:] & ~is_boundary[1:-1]
    is_line_end = (texts.data[:-1] == ord("\n")) & next_is_visible
    is_boundary[:-2] |= is_line_end | (texts.data[:-1] == ord(" ")) & next_is_visible
    is_boundary[1:-1] |= (
        is_line_end | texts.is_in(_ALPHANUMERIC)[:-1] & texts.is_in(_PUNCTUATION)[1:]
    )
    return np.flatnonzero(is_boundary)
