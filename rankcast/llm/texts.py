"""Handing texts to Python in slices of bounded size, and cutting them into words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rankcast.functions.sql import quoted
from rankcast.llm.arrays import slice_by_size

# The most text that is worked on at once, unless a single text is longer.
SLICE_BYTES = 2**20

SliceFunction = Callable[[list[bytes]], Sequence[Any] | pa.Array]

_ASCII_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
# Latin-1, general and CJK punctuation, spaces and symbols.
_OTHER_SEPARATORS = r"\u0080-\u00bf\u00d7\u00f7\u2000-\u2bff\u3000-\u303f\ufeff\uff01-\uff0f\uff1a-\uff20"
# Kana and Han, which are written without spaces.
_UNSPACED_CHARS = r"\u3040-\u30ff\u3400-\u9fff"
_NEEDS_SPACING_PATTERN = re.compile(f"[{_OTHER_SEPARATORS}{_UNSPACED_CHARS}]")
_UNSPACED_PATTERN = re.compile(f"[{_UNSPACED_CHARS}]")


def column(name: str | Column) -> Column:
    """A column by its exact name, dots included; a column object as it is."""
    return col(quoted(name)) if isinstance(name, str) else name


def utf8(text: str | Column) -> Column:
    """The bytes of a text column, with null as the empty text."""
    return coalesce(column(text).cast("binary"), lit(b""))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their binary `text` column holds about `limit` bytes at most."""
    for batch in batches:
        for part in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[part]


def batch_text_udf(
    prepare: Callable[[], SliceFunction], returns: str, limit: int = SLICE_BYTES
) -> Callable[[str | Column], Column]:
    """A column function of a text, computed by a Python function of a list of UTF-8 texts.

    `prepare` runs once in each task and returns that function, which gives one value of the SQL type
    `returns` per text and gets about `limit` bytes at a time. The other columns never leave the JVM.
    """
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for texts in batches:
            for part in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
                values = function(texts[part].to_pylist())
                yield (
                    values.cast(arrow_kind)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_kind)
                )

    udf = arrow_udf(apply, kind)
    return lambda text: udf(utf8(text))


def scalar_text_udf(
    function: Callable[[bytes], Any], returns: str
) -> Callable[[str | Column], Column]:
    """`text_function` for a Python function of a single text."""
    return batch_text_udf(lambda: lambda texts: list(map(function, texts)), returns)


def _pad_or_replace_with_space(found: re.Match[str]) -> str:
    return f" {found[0]} " if _UNSPACED_PATTERN.match(found[0]) else " "


def tokenize_words(text: bytes) -> list[bytes]:
    """A text's words in lower case, without punctuation. Each kana or Han character is a word."""
    if not text.isascii():
        text = (
            _NEEDS_SPACING_PATTERN.sub(
                _pad_or_replace_with_space, text.decode(errors="replace")
            )
            .lower()
            .encode()
        )
    return text.lower().translate(_ASCII_SEPARATORS).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
