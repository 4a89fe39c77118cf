"""Detect and decode the character encodings used in branch office files."""

import codecs
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
UTF_16LE = "UTF-16LE"
UTF_16BE = "UTF-16BE"
WINDOWS_1251 = "windows-1251"
BYTE_ORDER_MARKS = {
    UTF_8: codecs.BOM_UTF8,
    UTF_16LE: codecs.BOM_UTF16_LE,
    UTF_16BE: codecs.BOM_UTF16_BE,
}
DETECTABLE_ENCODINGS = (UTF_8, WINDOWS_1251, UTF_16LE, UTF_16BE)
# Number of leading bytes sampled to detect the encoding of a file without a byte-order mark (BOM).
SNIFFED_BYTES = 10 * 1024

# Any truncated UTF-8 sequence can be completed by one of these suffixes.
_UTF8_CONTINUATIONS = (
    b"\x80",
    b"\x80\x80",
    b"\xbf\xbf",
    b"\x80\x80\x80",
    b"\xbf\xbf\xbf",
)
_NON_ASCII_BYTES = bytes(range(0x80, 0x100))
# Matches an unpaired surrogate or a truncated file's trailing odd byte in hex-encoded UTF-16 code units.
_INVALID_UTF16_UNIT_REGEX = (
    r"\b(?:D[89AB].. )?\w\w$|\bD[89AB].. (?!D[C-F].. )|(?<!D[89AB].. )\bD[C-F].. "
)


def detect_bom_encoding(content: Column) -> Column:
    """Return the encoding indicated by a leading BOM, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.startswith(content, F.lit(bom)), name)
            for name, bom in BYTE_ORDER_MARKS.items()
        )
    )


def detect_encoding(content: Column) -> Column:
    """Detect the encoding from the BOM, falling back to UTF-8 if the sample is valid UTF-8, otherwise Windows-1251."""
    sample = F.substring(content, 1, SNIFFED_BYTES)
    padded_checks = (
        F.is_valid_utf8(F.concat(sample, F.lit(suffix)).cast("string"))
        for suffix in _UTF8_CONTINUATIONS
    )
    is_utf8 = F.is_valid_utf8(sample.cast("string")) | (
        (F.length(content) >= SNIFFED_BYTES) & reduce(or_, padded_checks)
    )
    return F.coalesce(
        detect_bom_encoding(content), F.when(is_utf8, UTF_8).otherwise(WINDOWS_1251)
    )


def resolve_unicode_encoding(charset: str) -> str | None:
    """Resolve a charset name to UTF-8, UTF-16LE or UTF-16BE, or to None for a single-byte extension of ASCII.

    Any other character set raises ``ValueError``.
    """
    try:
        codec = codecs.lookup(charset)
    except LookupError as error:
        raise ValueError(f"{charset} is no known character set") from error
    if unicode_encoding := next(
        (name for name in BYTE_ORDER_MARKS if codecs.lookup(name).name == codec.name),
        None,
    ):
        return unicode_encoding
    chars = [
        codec.incrementaldecoder("replace").decode(bytes([byte]))
        for byte in range(0x100)
    ]
    if chars[:0x80] != list(map(chr, range(0x80))) or any(
        len(char) != 1 for char in chars
    ):
        raise ValueError(
            f"{charset} is neither UTF-8, UTF-16LE, UTF-16BE nor a single-byte extension of ASCII"
        )
    return None


def decode(
    content: Column, encoding: Column, charsets: Iterable[str] = DETECTABLE_ENCODINGS
) -> Column:
    """Decode binary content to text, stripping the BOM and replacing undecodable bytes with U+FFFD.

    Each row's ``encoding`` must be one of ``charsets``. Spark's ``decode`` fails on invalid bytes and rejects
    Windows-1251 unless session-wide legacy flags are set.
    """

    def decode_as(charset: str) -> Column:
        unicode_encoding = resolve_unicode_encoding(charset)
        if unicode_encoding == UTF_8:
            return F.make_valid_utf8(content.cast("string"))
        if unicode_encoding:
            return _decode_utf16(
                content,
                unicode_encoding,
                word="$2$1 " if unicode_encoding == UTF_16LE else "$1$2 ",
            )
        return _decode_single_byte(content, charset)

    text = F.coalesce(
        *(F.when(encoding == charset, decode_as(charset)) for charset in charsets)
    )
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def _decode_single_byte(content: Column, charset: str) -> Column:
    latin1 = F.decode(content, "ISO-8859-1")
    return F.translate(
        latin1,
        _NON_ASCII_BYTES.decode("latin-1"),
        _NON_ASCII_BYTES.decode(charset, errors="replace"),
    )


def _decode_utf16(content: Column, charset: str, word: str) -> Column:
    """Decode UTF-16 leniently. ``word`` is the regex replacement that puts a code unit's bytes in big-endian order."""
    may_be_malformed = (F.length(content) % 2 == 1) | F.hex(content).rlike("D[89A-F]")
    sanitized_hex = F.regexp_replace(
        F.regexp_replace(F.hex(content), "(..)(..)", word),
        _INVALID_UTF16_UNIT_REGEX,
        "FFFD ",
    )
    sanitized_text = F.decode(F.unhex(F.replace(sanitized_hex, F.lit(" "))), UTF_16BE)
    return F.when(may_be_malformed, sanitized_text).otherwise(
        F.decode(content, charset)
    )
