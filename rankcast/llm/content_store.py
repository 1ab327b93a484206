"""A content-addressed archive of WARC records.

The archive is a directory of Parquet tables. `payloads` stores deduplicated payloads as Zstandard
frames, keyed by the SHA-256 of the raw bytes. `heads` stores each record's exact header bytes and
payload digest. Joining them reconstructs the records byte for byte. Payloads stay compressed through
every shuffle, and a small shared `dictionary` improves compression of markup common to most pages.
"""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    first,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rankcast.functions.sql import create_small_df
from rankcast.llm.frames import releasing_shuffles
from rankcast.llm.texts import SliceFunction, batch_text_udf, utf8
from rankcast.operators.skew import join_lookup
from rankcast.runtime import load

# The compression dictionary is built by concatenating the prefixes of a few payloads.
_SAMPLED_PAYLOADS, _SAMPLED_BYTES = 32, 4096


def _content_hash(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _content(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)


def _compress_payload(dictionary: bytes) -> Column:
    """Compress the `payload` column into Zstandard frames."""

    def make_compress_fn() -> SliceFunction:
        compressor = zstandard.ZstdCompressor(dict_data=_content(dictionary))
        return lambda payloads: list(map(compressor.compress, payloads))

    return batch_text_udf(make_compress_fn, "binary")("payload")


def _decompress_payload(dictionary: bytes) -> Column:
    """Decompress the `payload` column, returning null for missing or corrupt frames."""

    def decompress_batch(frames: list[bytes]) -> list[bytes | None]:
        decompressor = zstandard.ZstdDecompressor(_content(dictionary))
        payloads = []
        for frame in frames:
            try:
                payloads.append(decompressor.decompress(frame))
            except zstandard.ZstdError:
                payloads.append(None)
        return payloads

    return batch_text_udf(lambda: decompress_batch, "binary")("payload")


def _value_or_raise(column_name: str, is_valid: Column, error_prefix: str) -> Column:
    error = raise_error(concat(lit(error_prefix), F.hex("sha256")))
    return when(is_valid, col(column_name)).otherwise(error).alias(column_name)


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write `head` and `payload` records to a new archive directory.

    The write fails on a hash collision: payloads with the same SHA-256 must also match in length and
    xxHash64. Payloads are deduplicated map-side before the shuffle. Null heads and payloads are stored
    as empty bytes, and duplicate records each keep their own row in `heads`.
    """
    rows_df = records_df.select(
        utf8("head").alias("head"), utf8("payload").alias("payload")
    )
    rows_df = rows_df.withColumn("sha256", _content_hash(col("payload")))
    prefixes_df = rows_df.filter("length(payload) > 0").select(
        substring("payload", 1, _SAMPLED_BYTES)
    )
    dictionary = b"".join(prefix for (prefix,) in prefixes_df.take(_SAMPLED_PAYLOADS))
    create_small_df(
        records_df.sparkSession, [(dictionary,)], "content binary"
    ).write.parquet(f"{path}/dictionary")

    checksum = struct(length("payload"), xxhash64("payload")).alias("witness")
    compressed_df = rows_df.select(
        "sha256", checksum, _compress_payload(dictionary).alias("payload")
    )
    deduped_df = compressed_df.groupBy("sha256").agg(
        first("payload").alias("payload"), expr("min(witness) = max(witness) AS agree")
    )
    payloads_df = deduped_df.select(
        "sha256",
        _value_or_raise("payload", col("agree"), "different payloads have the digest "),
    )
    with releasing_shuffles(records_df.sparkSession):
        payloads_df.write.parquet(f"{path}/payloads", compression="zstd")
        rows_df.select("head", "sha256").write.parquet(
            f"{path}/heads", compression="zstd"
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records in no particular order. The read fails if a payload is missing or corrupt."""
    joined_df = join_lookup(
        load(spark, f"{path}/heads"), load(spark, f"{path}/payloads"), ["sha256"]
    )
    joined_df = joined_df.withColumn(
        "payload",
        _decompress_payload(load(spark, f"{path}/dictionary").first().content),
    )
    digest_matches = _content_hash(col("payload")) == col("sha256")
    return joined_df.select(
        "head",
        _value_or_raise(
            "payload",
            digest_matches,
            "the archive has no sound payload with the digest ",
        ),
    )
