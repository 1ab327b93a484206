"""SentencePiece encoding and decoding, with source byte offsets for every encoded piece.

`piece_normalizer` normalizes the text and tracks its alignment to the source. The model, with its own
normalizer disabled, tokenizes the result, and piece boundaries are mapped back through that alignment.
The ids match those that the sentencepiece library produces for the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rankcast.llm.arrays import (
    flat,
    to_list_array,
    sizes_to_offsets,
    ranges,
    slice_by_size,
)
from rankcast.llm.frames import BroadcastObject, limit_arrow_batch_size
from rankcast.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from rankcast.llm.texts import SLICE_BYTES, column, batch_text_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

# Protobuf field numbers and enum values from the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Appending this to a serialized model overrides its normalizer with one that only escapes spaces.
_PLAIN_NORMALIZER = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    ]
)

# Larger batches contain more repeated words, so they benefit more from word deduplication.
_ENCODE_BATCH_BYTES = 4 * 2**20
_WORDS_PER_CALL = 64


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _parse_model(model: bytes) -> tuple[Normalizer, np.ndarray, bool]:
    """Return the normalizer, each piece's normalized byte length, and whether words can be encoded independently."""
    fields = list(_fields(model))
    trainer_spec, normalizer_spec = (
        dict(_fields(b"".join(value for tag, value in fields if tag == target)))
        for target in (_TRAINER, _NORMALIZER)
    )
    if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
        _ESCAPE_SPACES, True
    ):
        raise ValueError(
            "only models that mark a space at the start of a piece are supported"
        )
    pieces = [dict(_fields(value)) for tag, value in fields if tag == _PIECES]
    symbols = sorted(
        (
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ),
        key=len,
    )
    normalizer = Normalizer(
        rules=CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
        symbols=(
            re.compile(b"(?=(%b))" % b"|".join(map(re.escape, reversed(symbols))))
            if symbols
            else None
        ),
        dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    surfaces = [
        piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
    ]
    sizes = np.array(
        [
            1 if processor.is_byte(piece_id) else len(surface)
            for piece_id, surface in enumerate(surfaces)
        ]
    )
    has_multiword_pieces = any(b" " in surface.lstrip(b" ") for surface in surfaces)
    by_word = (
        trainer_spec.get(_MODEL_TYPE) == _BPE
        and b" " in surfaces
        and not has_multiword_pieces
    )
    return normalizer, sizes.astype(np.int32), by_word


class _Encoder:
    """Encodes batches of texts. If no piece can span two words, each distinct word is tokenized only once."""

    def __init__(
        self, model: bytes, normalizer: Normalizer, sizes: np.ndarray, by_word: bool
    ) -> None:
        self.normalizer = normalizer
        self.sizes = sizes
        self.by_word = by_word
        self.processor = sentencepiece.SentencePieceProcessor(
            model_proto=model + _PLAIN_NORMALIZER
        )

    def _cut(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize normalized text and return the piece ids and their byte lengths."""
        ids = np.array(self.processor.encode(text), np.int32)
        sizes = self.sizes[ids]
        unk_indices = np.flatnonzero(ids == self.processor.unk_id())
        if len(unk_indices):
            surfaces = self.processor.encode(text.decode(), out_type=str)
            sizes[unk_indices] = [
                len(surfaces[i].replace(SPACE_MARK, " ").encode()) for i in unk_indices
            ]
        return ids, sizes

    def _word_starts(self, text: bytes) -> np.ndarray:
        """Return a mask of length `len(text) + 1` marking the word boundaries that no piece can span."""
        is_start = np.zeros(len(text) + 1, bool)
        is_space = np.frombuffer(text, np.uint8) == ord(" ")
        is_start[1:-1] = is_space[1:] & ~is_space[:-1] & self.by_word
        return is_start

    def _cut_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run `_cut` on chunks of words that cannot merge. Also return the index of each word's first piece."""
        text = b"".join(words.to_numpy(False))
        bounds = sizes_to_offsets(pc.binary_length(words).to_numpy())
        is_chunk_end = ~self._word_starts(text)[bounds]
        is_chunk_end[::_WORDS_PER_CALL] = True
        ends = bounds[is_chunk_end].tolist()
        ids, sizes = map(
            np.concatenate,
            zip(*(self._cut(text[start:end]) for start, end in zip([0, *ends], ends))),
        )
        return ids, sizes, sizes_to_offsets(sizes).searchsorted(bounds)

    def _pieces(self, text: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the normalized texts delimited by `bounds` and return the piece ids and their byte offsets."""
        is_boundary = self._word_starts(text)
        is_boundary[bounds] = True
        edges = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(edges) - 1,
            [None, pa.py_buffer(edges), pa.py_buffer(text)],
        )
        words = words.dictionary_encode()
        (ids, sizes, piece_starts), word_indices = (
            self._cut_words(words.dictionary),
            words.indices.to_numpy(),
        )
        piece_indices = ranges(
            piece_starts[word_indices], np.diff(piece_starts)[word_indices]
        )
        return ids[piece_indices], sizes_to_offsets(sizes[piece_indices])

    def encode(
        self, texts: list[bytes], add_bos: bool, add_eos: bool
    ) -> pa.StructArray:
        bos = np.full(int(add_bos), self.processor.bos_id())
        eos = np.full(int(add_eos), self.processor.eos_id())
        normalized, alignments = zip(*map(self.normalizer.normalize, texts))
        bounds = sizes_to_offsets(list(map(len, normalized)))
        all_ids, piece_offsets = self._pieces(b"".join(normalized), bounds)
        piece_starts = piece_offsets.searchsorted(bounds)
        ids = []
        offsets = []
        for first_piece, end_piece, text_start, alignment in zip(
            piece_starts, piece_starts[1:], bounds, alignments
        ):
            source_offsets = alignment[
                piece_offsets[first_piece : end_piece + 1] - text_start
            ]
            ids += [bos, all_ids[first_piece:end_piece], eos]
            offsets += [
                source_offsets[: len(bos)],
                source_offsets,
                source_offsets[len(source_offsets) - len(eos) :],
            ]
        token_counts = np.diff(piece_starts) + len(bos) + len(eos)
        columns = [
            to_list_array(np.concatenate(ids, dtype=np.int32), token_counts),
            to_list_array(np.concatenate(offsets, dtype=np.int32), token_counts + 1),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])


class PieceModel:
    """A SentencePiece model, loaded once on the driver and broadcast to the executors.

    The path defaults to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable. Ids
    and offsets are several times larger than their text, so `limit_arrow_batch_size` is applied to the session.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        model = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._shared = BroadcastObject(spark, (model, *_parse_model(model)))
        limit_arrow_batch_size(spark)

    def encode(
        self, text: str | Column, add_bos: bool = False, add_eos: bool = True
    ) -> Column:
        """Encode text to a struct of `ids` and `offsets`; piece i spans source bytes [offsets[i], offsets[i + 1]).

        BOS and EOS tokens have empty spans. If one source character yields several pieces, all but the last
        also have empty spans. Null is treated as empty text, and invalid UTF-8 bytes are read as U+FFFD.
        """
        broadcast_model = self._shared

        def make_encode_fn():
            encoder = _Encoder(*broadcast_model.load())
            return lambda texts: encoder.encode(texts, add_bos, add_eos)

        return batch_text_udf(
            make_encode_fn,
            "struct<ids: array<int>, offsets: array<int>>",
            _ENCODE_BATCH_BYTES,
        )(text)

    def decode(self, ids: str | Column) -> Column:
        """Decode an array of ids to text with the sentencepiece library. A null array yields an empty string."""
        broadcast_model = self._shared

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=broadcast_model.load()[0]
            )
            for batch in batches:
                values, sizes = flat(batch)
                rows = np.split(values, sizes_to_offsets(sizes)[1:-1])
                for row_slice in slice_by_size(sizes, SLICE_BYTES):
                    yield pa.array(
                        [processor.decode(row) for row in rows[row_slice]], pa.string()
                    )

        return arrow_udf(decode, "string")(column(ids).cast("array<int>"))


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, token `ids` (ending in EOS) and `offsets`. Duplicate rows and null ids are preserved."""
    encoded = model.encode(text_column).alias("encoded")
    return docs.select(column(id_column), encoded).select(
        column(id_column), "encoded.*"
    )
