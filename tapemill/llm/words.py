"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapemill.llm.batches import sizes_to_offsets, unpack

SPACE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into well-mixed, order-dependent hashes."""
    mixed = left * _GOLDEN_RATIO_64
    mixed += right
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows]
    for offset in range(1, window_size):
        window_hashes = chain(window_hashes, hashes[offset : offset + num_windows])
    return window_hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` contains the words from
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive)."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word, reading all of its bytes in 8-byte blocks."""
        padded = np.concatenate((self.content, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        block_counts = (self.ends - self.starts + 7) >> 3
        offsets = sizes_to_offsets(block_counts)
        block_starts = np.repeat(
            self.starts - 8 * offsets[:-1], block_counts
        ) + np.arange(0, 8 * offsets[-1], 8)
        bytes_left = (np.repeat(self.ends, block_counts) - block_starts).view(np.uint64)
        blocks = uint64_view[block_starts] << 8 * (8 - np.minimum(bytes_left, 8))
        return np.add.reduceat(chain(bytes_left, blocks), offsets[:-1])

    def windows(
        self, hashes: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of every n-gram of ``window_size`` words within a single text."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        window_starts = np.flatnonzero(
            np.arange(window_size, len(hashes) + window_size) <= text_ends
        )
        return window_starts, rolling_hashes(hashes, window_size)[window_starts]


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Tokenize on ASCII whitespace (space, and tab through carriage return). Null texts produce no words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    content, offsets = unpack(terminated, np.uint8)
    in_word = (content != SPACE) & ((content < 0x09) | (content > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(content, starts, ends, np.searchsorted(starts, offsets))


def plain_character(character: str) -> str:
    """Lowercase letters, marks and numbers, drop invisible format characters, and map anything else to a space."""
    category = unicodedata.category(character)
    return (
        character.lower()[0]
        if category[0] in "LMN"
        else "" if category == "Cf" else " "
    )


class CharNormalizer:
    """Normalizes text with a function that maps each character to at most one character, cached per code point.

    The output starts and ends with a space, and consecutive spaces are collapsed.
    """

    _UNSEEN, _DROPPED = -1, 0

    def __init__(self, normalize_char: Callable[[str], str]):
        self._rule = normalize_char
        self._table = np.empty(0, np.int32)

    def code_points(self, text: str) -> np.ndarray:
        """Return the normalized text as an array of Unicode code points."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<i4")
        if (pad_size := int(code_points.max()) + 1 - len(self._table)) > 0:
            self._table = np.pad(
                self._table, (0, pad_size), constant_values=self._UNSEEN
            )
        normalized = self._table.take(code_points)
        if normalized.min() <= self._DROPPED:
            for code_point in set(code_points[normalized == self._UNSEEN].tolist()):
                self._table[code_point] = ord(
                    self._rule(chr(code_point)) or chr(self._DROPPED)
                )
            normalized = self._table.take(code_points)
            normalized = normalized[normalized != self._DROPPED]
        keep_mask = normalized != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        return normalized[keep_mask]

    def __call__(self, text: str) -> str:
        return self.code_points(text).tobytes().decode("utf-32-le")
