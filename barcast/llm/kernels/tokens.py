"""Executor-side tokenization: token spans for attribution and token IDs for packing."""

import base64
import re
import struct
from collections.abc import Callable, Sequence
from itertools import batched, chain, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

ID_TYPE = np.dtype("<u4")
# Per-worker cache limits: the number of words (about 100 MB) and the longest word worth caching.
CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
# A plain word consists of Latin, Greek or Cyrillic letters with optional trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
PUNCTUATION = ".,;:!?"


def get_worker_cached[T](broadcast: Broadcast, factory: Callable[..., T]) -> T:
    """Return `factory(*arguments)` for a broadcast `{"arguments": ...}`, cached while the worker holds the broadcast."""
    cache = broadcast.value
    if "built" not in cache:
        cache["built"] = factory(*cache["arguments"])
    return cache["built"]


class ByteSpanTokenizer:
    """A byte-level BPE tokenizer. Tokens cover the text exactly, so offsets are cumulative token lengths."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.pattern = pattern
        self.encoding = self._encoding(pattern)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.lengths[list(self.ranks.values())] = list(map(len, self.ranks))

    def edges(self, text: str) -> np.ndarray:
        """Return each token's starting byte offset, followed by the text's length in bytes."""
        try:
            ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on a run of about a million similar characters.
            fallback = self._encoding("(?s).+")
            ids = [
                token
                for piece in regex.findall(self.pattern, text)
                for token in fallback.encode_ordinary(piece)
            ]
        return np.concatenate([[0], np.cumsum(self.lengths[ids])])

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def attribute_tokens(
    text: str, token_offsets: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's token count under `rule` and the number of tokens that cross its boundaries.

    `bounds` has two rows: section starts and ends, in code points. Token spans are sorted and disjoint, so the range
    join needs only one binary search per section boundary.
    """
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    char_offsets = np.append(np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes))
    spans = np.maximum.accumulate(
        char_offsets[np.clip(bounds, 0, len(char_offsets) - 1)]
    )
    if rule == "share":
        n_before = np.interp(spans, token_offsets, np.arange(len(token_offsets)))
    else:
        first = token_offsets[:-1]
        last = token_offsets[1:] - 1
        n_before = np.searchsorted(
            (
                first
                if rule == "first"
                else last if rule == "last" else (first + last) // 2
            ),
            spans,
        )
    next_token = np.searchsorted(token_offsets, spans)
    inside_token = token_offsets[next_token] != spans
    n_crossing = inside_token.sum(axis=0) - (
        inside_token.all(axis=0) & (next_token[0] == next_token[1])
    )
    return n_before[1] - n_before[0], np.where(spans[0] < spans[1], n_crossing, 0)


class IdEncoder(dict):
    """A tokenizer wrapper that returns token IDs as bytes and caches them by word.

    Tokenizers that discard whitespace encode each word independently. For these (`by_word`), each distinct word in a
    batch is looked up once in the cache, which saves about 90% of the work. Most of the rest is normalization and
    pre-tokenization, so plain words take a fast path directly to the tokenizer's model. It is enabled only if a probe
    shows that those steps just map individual letters and that the model marks word endings.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = by_word
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = CharDelimiterSplit(" ")
        suffix = getattr(self.bare.model, "end_of_word_suffix", None) or ()
        vocabulary = self.bare.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

        self.spelling = {
            ord(letter): parts[0]
            for letter in LETTERS
            if len(parts := self._prepared(letter)) == 1
        }
        letters = "".join(map(chr, self.spelling))
        self.spelling[ord(" ")] = " "
        normalized = letters.translate(self.spelling)
        is_char_map = all(
            self._prepared(letters + mark) == [normalized, *self._prepared(mark)]
            for mark in PUNCTUATION
        )
        has_fast_path = (
            letters and is_char_map and len(self._plain_ids(letters)) == len(letters)
        )
        self.plain_word = re.compile(
            f"([{letters}]+)([{PUNCTUATION}]*)" if has_fast_path else "(?!)"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary-packed token IDs, treating nulls as empty strings."""
        texts = texts.fill_null("")
        if not self.by_word:
            return pa.array(map(self._text_ids, texts.to_pylist()), pa.binary())
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        ids = pa.array(
            self._word_ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(distinct.indices)), b""
        )

    def __missing__(self, word: str) -> bytes:
        ids = self._text_ids(word)
        return (
            self.setdefault(word, ids) if len(word) <= MAX_CACHED_WORD_LENGTH else ids
        )

    def _word_ids(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self.get, words))
        plain_indices, stems, punctuation_ids = [], [], []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            if len(word) <= MAX_CACHED_WORD_LENGTH and (
                plain_match := self.plain_word.fullmatch(word)
            ):
                plain_indices.append(index)
                stems.append(plain_match[1])
                punctuation_ids.append(self[plain_match[2]])
            else:
                encoded[index] = self[word]
        for index, ids in zip(
            plain_indices,
            map(add, self._plain_ids(stems), punctuation_ids),
            strict=True,
        ):
            encoded[index] = self[words[index]] = ids
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(
            len(self) - 3 * CACHED_WORDS // 4 if len(self) > CACHED_WORDS else 0
        ):
            self.popitem()
        return encoded

    def _plain_ids(self, words: Sequence[str]) -> list[bytes]:
        lines = (
            " ".join(batch).translate(self.spelling) for batch in batched(words, 256)
        )
        encoded = (
            self.bare.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        packed = ids.tobytes()
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ID_TYPE.itemsize
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _text_ids(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the strings passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
