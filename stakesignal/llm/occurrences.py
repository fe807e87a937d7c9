"""Occurrence relations: word and phrase positions, stored in blocks that each cover a few megabytes of text.

A block is one row of a Spark DataFrame. It holds its part of the relation (piece, position, group), sorted by
piece and position, along with its distinct groups. A piece is a text segment between punctuation or line breaks.
Pieces never span blocks, so self-joins run block by block and only the groups are shuffled for counting.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from stakesignal.llm.arrays import lengths_to_offsets

# Maximum bytes of text per block. A longer text gets its own block.
BLOCK_BYTES = 4 << 20

PIECE_BREAKS = b".,;:!?\n\v\f\r"
WORD_BREAKS = b" \t"

# Translation tables that map each byte to 1 or 0.
_PIECE_BREAK_MASK = bytes(code in PIECE_BREAKS for code in range(256))
_WORD_BYTE_MASK = bytes(code not in PIECE_BREAKS + WORD_BREAKS for code in range(256))


class Occurrences(NamedTuple):
    """One block of occurrences. ``group`` holds each occurrence's row index in ``groups``."""

    piece: np.ndarray
    position: np.ndarray
    group: np.ndarray
    groups: pa.Table

    def counts(self) -> np.ndarray:
        return np.bincount(self.group, minlength=len(self.groups))

    def semi_joined(
        self, frequent_groups: np.ndarray, phrase_ids: np.ndarray
    ) -> "Occurrences":
        """Keep only occurrences of ``frequent_groups``, and re-key those groups by ``phrase_id``."""
        index_map = np.full(len(self.groups), -1, np.int32)
        index_map[frequent_groups] = np.arange(len(frequent_groups))
        group = index_map[self.group]
        mask = group >= 0
        return Occurrences(
            self.piece[mask],
            self.position[mask],
            group[mask],
            pa.table({"phrase_id": phrase_ids}),
        )

    def extended(self) -> "Occurrences":
        """Extend phrases by one word using a merge self-join on piece and adjacent position.

        Both sides have the same sort order and (piece, position) is unique, so the right cursor is always one row
        ahead. Each new group is a pair of ``head`` (all but the last word) and ``tail`` (all but the first word).
        """
        left = np.flatnonzero(
            (self.piece[1:] == self.piece[:-1])
            & (self.position[1:] == self.position[:-1] + 1)
        )
        ids = self.groups["phrase_id"]
        return Occurrences(
            self.piece[left],
            self.position[left],
            *_factorize_pairs(self.group[left], ids, self.group[left + 1], ids)
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize the relation and groups to Parquet. Pieces and positions are sorted, so they compress to a few bits each."""
        relation = pa.table(
            {
                name: getattr(self, name).astype(np.int32)
                for name in ("piece", "position", "group")
            }
        )
        encodings = {
            "piece": "DELTA_BINARY_PACKED",
            "position": "BYTE_STREAM_SPLIT",
            "group": "BYTE_STREAM_SPLIT",
        }
        return _serialize_table(relation, column_encoding=encodings), _serialize_table(
            self.groups
        )

    @classmethod
    def unpack(cls, relation: bytes, groups: bytes) -> "Occurrences":
        return cls(
            *(column.to_numpy() for column in _deserialize_table(relation).columns),
            _deserialize_table(groups)
        )


def word_blocks(langs: pa.Array, texts: pa.Array) -> Iterator[Occurrences]:
    """Tokenize UTF-8 texts into blocks of ASCII-lowercased words, grouped by language (``head``) and word (``tail``)."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right") - 1,
        )
        yield _tokenize_block(langs[start:stop], texts[start:stop].to_pylist())
        start = stop


def _tokenize_block(langs: pa.Array, texts: list[bytes]) -> Occurrences:
    data = b"\n".join([b"", *texts, b""]).lower()
    word_mask = np.frombuffer(data.translate(_WORD_BYTE_MASK), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]).astype(np.int32) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(np.frombuffer(data, np.uint8)[word_mask]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()

    break_offsets = np.flatnonzero(
        np.frombuffer(data.translate(_PIECE_BREAK_MASK), bool)
    )
    piece_starts = np.searchsorted(starts, break_offsets.astype(np.int32)).astype(
        np.int32
    )
    piece_starts = piece_starts[np.diff(piece_starts, prepend=-1) > 0]
    piece = np.repeat(
        np.arange(len(piece_starts) - 1, dtype=np.int32), np.diff(piece_starts)
    )
    words_per_text = np.diff(
        np.searchsorted(
            starts, lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        )
    )
    langs = langs.dictionary_encode()
    lang_idx = np.repeat(langs.indices.to_numpy(), words_per_text)
    groups = _factorize_pairs(
        lang_idx,
        langs.dictionary,
        words.indices.to_numpy(),
        words.dictionary.cast(pa.binary()),
    )
    return Occurrences(
        piece, np.arange(len(piece), dtype=np.int32) - piece_starts[piece], *groups
    )


def _factorize_pairs(
    head: np.ndarray, head_values: pa.Array, tail: np.ndarray, tail_values: pa.Array
) -> tuple[np.ndarray, pa.Table]:
    """Factorize two dictionary-encoded columns into a pair index per row and a table of distinct pairs."""
    stride = max(len(tail_values), 1)
    pairs = pa.array(head.astype(np.int64) * stride + tail).dictionary_encode()
    # The encoding hash table is a worker's largest allocation, and Arrow's pool would otherwise retain its memory.
    pa.default_memory_pool().release_unused()
    head, tail = np.divmod(pairs.dictionary.to_numpy(), stride)
    return pairs.indices.to_numpy(), pa.table(
        {"head": head_values.take(head), "tail": tail_values.take(tail)}
    )


def _serialize_table(table: pa.Table, **options) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(
        table,
        buffer,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
        **options
    )
    return buffer.getvalue().to_pybytes()


def _deserialize_table(data: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)
