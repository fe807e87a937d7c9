"""Vectorized word tokenization and hashing for a chunk of texts, without creating a Python object per word."""

import unicodedata
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

from stakesignal.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

_ASCII = 128
_POWERS_STEP = 1 << 21


def fold_letter(char: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 (a word separator) for anything else."""
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0


def fold_letter_or_digit(char: str) -> int:
    return ord(char) if char.isnumeric() else fold_letter(char)


class TokenizedTexts:
    """A batch of texts split into words: maximal runs of characters that ``fold`` doesn't map to 0.

    The texts are concatenated in ``chars``, with text ``t`` starting at ``text_starts[t]``. Word ``w`` spans
    ``starts[w]:ends[w]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], fold: Callable[[str], int]):
        decoded = [text.decode(errors="replace") for text in texts]
        self.chars = np.frombuffer(
            "\n".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in decoded], np.int64))
            + 1
        )
        non_ascii = np.flatnonzero(np.bincount(self.chars[self.chars >= _ASCII]))
        self._alphabet = [*range(_ASCII), *non_ascii.tolist()]
        self.folded = self.map_chars(fold, np.uint32)
        is_word_char = self.folded > 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        powers, self._inverse_powers = _hash_powers(len(self.chars) // _POWERS_STEP + 1)
        self._sums = self.folded * powers[: len(self.chars)]
        np.cumsum(self._sums, out=self._sums)

    def __len__(self) -> int:
        return len(self.starts)

    def map_chars(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup.take(self.chars)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the folded characters of each span in constant time using polynomial prefix sums."""
        return mix64(
            (self._sums.take(ends - 1) - self._sums.take(starts - 1))
            * self._inverse_powers.take(starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the vocabulary ID of every word."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy().astype(np.int64)
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[vocab_ids] = np.arange(len(vocab_ids))
        return representatives, vocab_ids

    def count_chars(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_starts))


@lru_cache(maxsize=1)
def _hash_powers(steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(steps * _POWERS_STEP, GOLDEN_RATIO_64)), np.cumprod(
        np.full(steps * _POWERS_STEP, inverse)
    )
