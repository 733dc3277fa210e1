"""Tokenize text with a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetlife.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    release_memory,
    slice_by_size,
)

# Slices are large because each one requires a full pass over the segment cache. They are split
# and dictionary-encoded in parts that fit in the CPU cache.
SLICE_BYTES = 12 << 20
_PART_BYTES = 1 << 20

# Size limit of each worker's cache of segments and their token ids, about 600,000 words.
_CACHE_BYTES = 20 << 20

# Cache misses are sent to the tokenizer in batches of about this size, where it is fastest.
_CALL_BYTES = 4096

# Punctuation that never merges with a preceding letter. Excludes characters used in special tokens.
_MARKS = b'\n!"#$%&()*+,-.:;=?@'
_IS_MARK = np.isin(range(256), list(_MARKS))

# A word of Latin, Greek or Cyrillic letters that are already normalized and lowercase one-to-one.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]+$"

# Byte-level BPE maps printable bytes to their own code points, the rest sequentially from U+0100.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_SYMBOLS = np.where(
    _IS_PRINTABLE, range(256), 0xFF + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")

# Byte-level and lowercasing word-level BPE configurations in which no token spans a split point.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CUTTABLE = [
    {"normalizer": None, "pre_tokenizer": {**_BYTE_LEVEL, "use_regex": True}},
    {
        "normalizer": {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        "pre_tokenizer": {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": _WORD_PATTERN},
                    "behavior": "Removed",
                    "invert": True,
                },
                {**_BYTE_LEVEL, "use_regex": False},
            ],
        },
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer and its end-of-document token id.

    ``dtype`` is the narrowest little-endian unsigned type, of 16 or 32 bits, that holds all ids.
    """

    shared: Broadcast
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Load and broadcast a tokenizer JSON file, which only needs to exist on the driver."""
        if not 0 <= end_id < 2**32:
            raise ValueError(f"the end id must fit 32 unsigned bits, not {end_id}")
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})
        return cls(
            broadcast_state, end_id, np.dtype("<u2" if max_id < 2**16 else "<u4")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and per-text offsets.

        No other special tokens are added, but any that appear literally in a text are encoded as
        in the underlying tokenizer. No truncation or padding is applied.
        """
        # Workers keep broadcast values between tasks, so the encoder's cache is reused too.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], self.dtype)
        ids, offsets = state["encoder"].encode(texts)
        release_memory()
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode`` several times faster.

    Texts are split into segments at guaranteed token boundaries, and only uncached segments are
    encoded. Plain words skip pre-tokenization and go directly to the tokenizer's model. Texts are
    left unsplit if the tokenizer's configuration is not recognized.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _can_cut(json.loads(definition))
        self._dtype = dtype
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        parts = [
            self._split(texts[rows])
            for rows in slice_by_size(sizes, _PART_BYTES) or [slice(0)]
        ]
        distinct_segments = [segments.dictionary for segments, _ in parts]
        distinct_ids = self._look_up(distinct_segments)
        ids, lengths = [], []
        for (segments, text_offsets), part_offset in zip(
            parts, lengths_to_offsets(list(map(len, distinct_segments)))
        ):
            id_bytes, byte_offsets = to_byte_buffer(
                distinct_ids[part_offset:].take(segments.indices)
            )
            ids.append(id_bytes.view(self._dtype))
            lengths.append(np.diff(byte_offsets[text_offsets]) // self._dtype.itemsize)
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded segments and return them with per-text offsets."""
        data, text_offsets = to_byte_buffer(texts)
        split_points = (
            _find_split_points(data, text_offsets)
            if self._can_cut
            else np.unique(text_offsets)
        )
        return to_binary_array(data, split_points).dictionary_encode(), np.searchsorted(
            split_points, text_offsets
        )

    def _look_up(self, segments: list[pa.Array]) -> pa.Array:
        """Return each segment's token ids as bytes, tokenizing and caching new segments."""
        # Evict the newer half of the cache, since frequent words tend to appear early.
        while self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            older_half = slice(len(self._known) // 2)
            self._known, self._known_ids = (
                self._known[older_half],
                self._known_ids[older_half],
            )

        # Dictionary indices follow first-seen order, so cached segments keep their indices.
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, *segments]).dictionary_encode()
        new_ids = self._tokenize(
            dict_encoded.dictionary[n_cached:].cast(pa.large_string())
        )
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        is_plain = (
            np.asarray(pc.match_substring_regex(segments, PLAIN_WORD)) & self._can_cut
        )
        complex_segments = segments.filter(~is_plain)
        batch_slices = slice_by_size(
            pc.binary_length(complex_segments).to_numpy(), _CALL_BYTES
        )
        encoded = [
            self._tokenize_fully(complex_segments[rows]) for rows in batch_slices
        ]
        encoded.append(self._tokenize_words(segments.filter(is_plain)))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _tokenize_fully(self, segments: pa.Array) -> pa.Array:
        strings = segments.to_pylist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(segments)
        )
        return to_binary_array(
            np.array(encoding.ids, self._dtype), lengths_to_offsets(lengths)
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        if self._tokenizer.normalizer is not None:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        data, offsets = to_byte_buffer(words)
        symbols = _BYTE_SYMBOLS[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(symbols[start:end])]
            id_offsets.append(len(ids))
        return to_binary_array(np.array(ids, self._dtype), np.array(id_offsets))


def _can_cut(definition: dict) -> bool:
    def prevents_splitting(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        contains_delimiter = not set(b" " + _MARKS).isdisjoint(
            token["content"].encode()
        )
        return is_context_sensitive or contains_delimiter or token["content"].isalpha()

    settings = {step: definition[step] for step in ("normalizer", "pre_tokenizer")}
    return (
        settings in _CUTTABLE
        and not definition["model"].get("dropout")
        and not any(map(prevents_splitting, definition["added_tokens"]))
    )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are token boundaries regardless of the wider context.

    These occur between texts, before a word's leading space, between a letter and punctuation,
    and after a single newline between sentences.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    starts_word = (
        (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    starts_word[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
        False
    )
    ends_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    ends_letter[1:] |= (data[:-2] == 0xC3) & ((prev_bytes[1:] | 0x20) != 0xB7)

    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = ends_letter & _IS_MARK[next_bytes]
    is_split_point[: len(prev_bytes)] |= (prev_bytes == 0x20) & starts_word
    is_split_point[2:-1] |= (
        (data[:-2] == ord(".")) & (prev_bytes[1:] == ord("\n")) & starts_word[1:]
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
