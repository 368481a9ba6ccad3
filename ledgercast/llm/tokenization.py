"""Batch encoders for pretrained tokenizers: ``tokenizers`` for .json files, ``sentencepiece`` for .model files."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgercast.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    lengths_to_offsets,
    sliding_uint64,
    flatten_text_bytes,
    concat_ranges,
    mix64,
)
from ledgercast.llm.corpus import broadcast_with_worker_cache

LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_PROBE_TEXT = f" Two  words,\tit's 12 ÉTÉ camelCase {'long' * 40}\n\nend. "
# No two of these letters compose into another character under Unicode normalization.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class TokenizerFile:
    """A tokenizer file on the driver. Relative paths resolve against ``base_dir``, which defaults to $TOKENIZER_DIR."""

    def __init__(self, path: str, base_dir: str | None = None):
        file = Path(base_dir or os.environ.get("TOKENIZER_DIR", "."), path)
        if file.suffix not in LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"Unsupported tokenizer {path}: expected a suffix among {', '.join(LIBRARY_BY_SUFFIX)}"
            )
        self.library = LIBRARY_BY_SUFFIX[file.suffix]
        self.content = file.read_bytes()

    def digest(self) -> str:
        """Return a hash of everything that can affect token ids: the file contents and the library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def on_workers(
        self, spark: SparkSession, by_word: bool = False
    ) -> Callable[[], Encoder | WordCache]:
        """Broadcast the tokenizer file and return a function that tasks call to get the encoder.

        ``by_word`` encodes each distinct word once per worker, which is several times faster. It requires a tokenizer
        that discards whitespace and encodes words independently. A ``ValueError`` is raised if a probe text shows
        otherwise.
        """
        encoder_cls = (
            JsonEncoder if self.library == "tokenizers" else SentencePieceEncoder
        )
        if not by_word:
            return broadcast_with_worker_cache(spark, self.content, encoder_cls)
        word_encoder_cls = (
            PlainWordEncoder if encoder_cls is JsonEncoder else encoder_cls
        )
        full_text_ids, _ = encoder_cls(self.content).encode(pa.array([_PROBE_TEXT]))
        per_word_ids, _ = word_encoder_cls(self.content).encode(
            pa.array(_PROBE_TEXT.split())
        )
        if not np.array_equal(full_text_ids, per_word_ids):
            raise ValueError(
                "This tokenizer's ids depend on the white space between words."
            )
        return broadcast_with_worker_cache(
            spark, self.content, lambda content: WordCache(word_encoder_cls(content))
        )


class Encoder:
    """Base class for encoding full texts without BOS/EOS tokens, truncation or padding."""

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = [
            ids
            for offset in range(0, len(text), 256)
            for ids in self._ids(text[offset : offset + 256].to_pylist())
        ]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return (
            np.fromiter(chain.from_iterable(encoded), np.uint32, counts.sum()),
            counts,
        )

    def normalize(self, text: str) -> str:
        """Return a normalized form of the text. Texts with the same normalized form must have the same token ids."""
        raise NotImplementedError

    def _ids(self, texts: list[str]) -> Sequence[list[int]]:
        raise NotImplementedError


class JsonEncoder(Encoder):
    """Encoder backed by the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def normalize(self, text: str) -> str:
        # Special tokens are matched before the normalizer runs, so a text containing one must not be normalized.
        if self._tokenizer.normalizer is None or any(
            special in text for special in self._special
        ):
            return "=" + text
        return "~" + self._tokenizer.normalizer.normalize_str(text)

    def _ids(self, texts: list[str]) -> Sequence[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class PlainWordEncoder(JsonEncoder):
    """Single-word encoder with a fast path for Latin letters followed by an optional punctuation mark.

    Normalizing and pre-tokenizing a short word costs four times as much as encoding it. The fast path precomputes both
    steps for each letter and punctuation mark and calls the tokenizer's model directly. Other words fall back to the
    full pipeline.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        letter_matches = {
            letter: re.fullmatch(r"a(\S+)a", self._pieces(f"a{letter}a"))
            for letter in _LATIN_LETTERS
        }
        self._spelling = {
            ord(letter): match[1] for letter, match in letter_matches.items() if match
        }
        punctuation = [
            "",
            *(mark for mark in ".,;:!?" if self._pieces(f"a{mark}") == f"a {mark}"),
        ]
        self._mark_ids = dict(zip(punctuation, super()._ids(punctuation)))
        letters = "".join(map(chr, self._spelling))
        punctuation_pattern = "|".join(map(re.escape, punctuation))
        use_fast_path = letters and not any(
            set(special) <= {*letters, *punctuation} for special in self._special
        )
        self._plain = re.compile(
            f"([{letters}]+)({punctuation_pattern})" if use_fast_path else "(?!)"
        )

    def _pieces(self, text: str) -> str:
        """Normalize and pre-tokenize the text, returning the pieces joined by spaces."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else " ".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _ids(self, texts: list[str]) -> Sequence[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        matches = list(map(self._plain.fullmatch, texts))
        fallback_ids = iter(
            super()._ids([word for word, match in zip(texts, matches) if not match])
        )

        def encode_fast_path(letters: str, mark: str) -> list[int]:
            return [
                token.id for token in tokenize(letters.translate(self._spelling))
            ] + self._mark_ids[mark]

        return [
            encode_fast_path(*match.groups()) if match else next(fallback_ids)
            for match in matches
        ]


class SentencePieceEncoder(Encoder):
    """Encoder backed by the ``sentencepiece`` library."""

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text)

    def _ids(self, texts: list[str]) -> Sequence[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class WordCache:
    """Wraps an encoder and caches the token ids of up to ``capacity`` words. The cache is cleared when it fills up.

    It is an array-backed hash table that uses about 60 bytes per word. Each key packs the word's bytes and length into
    three 64-bit integers, so there are no false hits. Words too long to fit in a key are encoded every time.
    """

    _KEY_BYTES = 23

    def __init__(self, encoder: Encoder, capacity: int = 1 << 21):
        self._encoder, self._capacity = encoder, capacity
        self._clear(capacity)

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        word_lists = pc.ascii_split_whitespace(text)
        entries = self._entries(word_lists.flatten())
        starts = self._bounds.take(entries)
        counts = self._bounds.take(entries + 1) - starts
        word_bounds = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return self._ids.take(concat_ranges(starts, counts)), np.diff(
            lengths_to_offsets(counts)[word_bounds]
        )

    def _clear(self, capacity: int) -> None:
        # Entry 0 represents the empty word and is also the sentinel for a free slot.
        self._size = 1
        self._slots = np.zeros(1 << (2 * capacity - 1).bit_length(), np.int32)
        self._keys = np.zeros((capacity + 1, 3), np.uint64)
        self._bounds = np.zeros(capacity + 2, np.int32)
        self._ids = np.zeros(capacity, np.uint32)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Look up or insert each word using vectorized linear probing, and return the entry indices."""
        if (
            self._size + len(words) > len(self._keys)
            or self._bounds[self._size] > 8 * self._capacity
        ):
            self._clear(max(self._capacity, len(words)))
        keys = self._keys_of(words)
        slot_mask = len(self._slots) - 1
        slots = (
            mix64(mix64(keys[0]) + keys[1] * GOLDEN_RATIO_64 + keys[2]).view(np.int64)
            & slot_mask
        )
        entries = np.zeros(len(words), np.int32)
        pending = np.arange(len(words))
        while len(pending):
            slot_entries = self._slots.take(slots)
            misses = np.flatnonzero(slot_entries == 0)
            new_slots, first_indices = np.unique(slots[misses], return_index=True)
            self._slots[new_slots] = self._append(
                words.take(pending[misses[first_indices]]),
                keys[:, misses[first_indices]],
            )
            slot_entries[misses] = self._slots[slots[misses]]
            entries[pending] = slot_entries
            stored_keys = self._keys.take(slot_entries, axis=0).T
            collisions = np.flatnonzero(
                (stored_keys[0] != keys[0])
                | (stored_keys[1] != keys[1])
                | (stored_keys[2] != keys[2])
            )
            pending = pending[collisions]
            keys = keys[:, collisions]
            slots = (slots[collisions] + 1) & slot_mask
        return entries

    def _keys_of(self, words: pa.Array) -> np.ndarray:
        content, bounds = flatten_text_bytes(words)
        uint64_view = sliding_uint64(content, beyond=17)
        lengths = np.diff(bounds)
        keys = np.stack(
            [
                uint64_view[bounds[:-1] + offset]
                & LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
                for offset in (0, 8, 16)
            ]
        )
        keys[2] |= lengths.astype(np.uint64) << np.uint64(56)
        too_long = np.flatnonzero(lengths > self._KEY_BYTES)
        keys[0, too_long], keys[1, too_long], keys[2, too_long] = (
            too_long,
            self._size,
            LOW_BYTE_MASKS[8],
        )
        return keys

    def _append(self, words: pa.Array, keys: np.ndarray) -> np.ndarray:
        ids, counts = self._encoder.encode(words)
        entries = self._size + np.arange(len(words))
        write_offset = int(self._bounds[self._size])
        if write_offset + len(ids) > len(self._ids):
            self._ids.resize(write_offset + len(ids) + self._capacity, refcheck=False)
        self._ids[write_offset : write_offset + len(ids)] = ids
        self._keys[entries], self._bounds[entries + 1] = (
            keys.T,
            write_offset + np.cumsum(counts),
        )
        self._size += len(words)
        return entries
