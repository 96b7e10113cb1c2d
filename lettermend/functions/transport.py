"""Decode message payloads, handling base64, compression and invalid UTF-8."""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lettermend.functions.json_repair import build_candidate
from lettermend.functions.sql import Sql, first, let, lit, struct
from lettermend.functions.text import (
    INVALID_CONTROL_CHAR_PATTERN,
    matches,
    is_full_match,
    replaced,
    trim_whitespace,
)

# Maximum size of a value in a Spark row.
MAX_VALUE_BYTES = 2**31 - 1024


def decode_base64(text: Sql) -> Sql:
    """Decode standard, unpadded or URL-safe base64 into ``struct<bytes, step>``."""
    variants = {
        "decoded_base64_standard": "encoded",
        "decoded_base64_with_padding": "concat(encoded, repeat('=', pmod(-length(encoded), 4)))",
        "decoded_base64_urlsafe": "replace(replace(encoded, '-', '+'), '_', '/')",
    }
    candidates = ", ".join(
        struct(text=sql, step=lit(step)) for step, sql in variants.items()
    )
    has_valid_chars = is_full_match("spelling.text", "[A-Za-z0-9+/]++={0,2}")
    first_valid = first(
        f"array({candidates})",
        "spelling",
        f"length(spelling.text) % 4 = 0 AND {has_valid_chars}",
    )
    return let(
        "strict",
        let("encoded", trim_whitespace(text), first_valid),
        struct(bytes="unbase64(strict.text)", step="strict.step"),
    )


def inflated(data: Column) -> Column:
    """Decompress gzip or zlib data into ``struct<content, too_large>``.

    ``content`` is null for incomplete, corrupt or oversized streams. ``too_large`` distinguishes
    streams that exceed the row size limit from corrupt ones. Output is flushed once it exceeds
    1 MiB, so memory usage stays close to the size of the largest decompressed value.

    Spark has no built-in equivalent, so this is the only step that runs in Python. The UDF is
    nested so that it is serialized by value and executors do not need this package installed.
    """
    max_bytes = MAX_VALUE_BYTES

    def decompress(compressed: bytes) -> tuple[bytes | None, bool]:
        try:
            if compressed.startswith(b"\x1f\x8b"):
                reader, content = (
                    gzip.GzipFile(fileobj=io.BytesIO(compressed)),
                    bytearray(),
                )
                while len(content) <= max_bytes and (chunk := reader.read(1 << 16)):
                    content += chunk
                is_complete = True
            else:
                decompressor = zlib.decompressobj()
                content, is_complete = (
                    decompressor.decompress(compressed, max_bytes + 1),
                    decompressor.eof,
                )
        except (OSError, EOFError, zlib.error):
            return None, False
        too_large = len(content) > max_bytes
        return bytes(content) if is_complete and not too_large else None, too_large

    @F.arrow_udf("content binary, too_large boolean")
    def decompress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct({"content": pa.binary(), "too_large": pa.bool_()})
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for compressed in batch.to_pylist():
                if buffered_bytes > 1 << 20:
                    yield pa.array(buffer, result_type)
                    buffer, buffered_bytes = [], 0
                buffer.append(decompress(compressed or b""))
                buffered_bytes += len(buffer[-1][0] or b"")
            yield pa.array(buffer, result_type)

    return decompress_batches(data)


def build_decoding_candidates(text: Sql, decoded: Sql, content: Sql) -> Sql:
    """Build parse candidates from a message's raw, base64-decoded and decompressed forms."""
    codec_step = f"IF(startswith({decoded}.bytes, X'1F8B'), 'decompressed_gzip', 'decompressed_zlib')"
    layers = f"""filter(
        array({struct(text=f"string({decoded}.bytes)", steps=f"array({decoded}.step)")},
              {struct(text=f"string({content})", steps=f"array({decoded}.step, {codec_step})")}),
        layer -> isnotnull(layer.text))"""

    def build_charset_candidate(charset: str, decoded_text: Sql) -> Sql:
        return struct(
            text=decoded_text, steps=f"layer.steps || array('decoded_{charset}')"
        )

    charset_candidates = f"""IF(is_valid_utf8(layer.text), array({build_charset_candidate("utf8", "layer.text")}), array(
        {build_charset_candidate("utf8_with_replacement", "make_valid_utf8(layer.text)")},
        {build_charset_candidate("latin1_fallback", "decode(binary(layer.text), 'ISO-8859-1')")}))"""
    sanitized = struct(
        text=replaced("plain.text", INVALID_CONTROL_CHAR_PATTERN),
        steps="plain.steps || array('sanitized_control_chars')",
    )
    return f"""flatten(transform(
        array({build_candidate(text)}) || flatten(transform({layers}, layer -> {charset_candidates})),
        plain -> IF({matches("plain.text", INVALID_CONTROL_CHAR_PATTERN)},
                    array(plain, {sanitized}), array(plain))))"""
