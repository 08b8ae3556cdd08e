"""Block gzip (BGZF) support: read a byte range of a file and compress text into appendable blocks.

Spark reads a gzip file in a single task regardless of size. BGZF, the usual compression for VCF files, is a
sequence of small gzip members with a recognisable header, so a reader can start at any block. Non-BGZF gzip
members are also read, by the range that reaches them first. `zlib` handles all (de)compression and checksums.
"""

import codecs
import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from genetally.rejection import RejectionReason

GZIP_MAGIC = b"\x1f\x8b"

# The BGZF block header: gzip magic with the FEXTRA flag, timestamp and OS bytes, and the
# six-byte extra field "BC" whose value is the block size minus one.
_BLOCK_HEADER_PATTERN = re.compile(
    rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00(..)", re.DOTALL
)
_BLOCK_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0"
_MAX_BLOCK_BYTES = 2**16
_BLOCK_TEXT_BYTES = 0xFF00
_READ_BYTES, _SEARCH_BYTES = 2**14, 2**20
_GZIP_FRAMING = 31
_NO_FRAMING = -15
_HAS_EXTRA_FIELD = 4


def compress_blocks(text: bytes) -> bytes:
    """Compress `text` into BGZF blocks. Results can be concatenated; append `EOF_BLOCK` to complete the file."""
    return b"".join(
        _compress_block(text[offset : offset + _BLOCK_TEXT_BYTES])
        for offset in range(0, len(text), _BLOCK_TEXT_BYTES)
    )


def _compress_block(text: bytes) -> bytes:
    body = zlib.compress(text, wbits=_NO_FRAMING) + struct.pack(
        "<II", zlib.crc32(text), len(text)
    )
    return (
        _BLOCK_HEADER_PREFIX
        + struct.pack("<H", len(_BLOCK_HEADER_PREFIX) + len(body) + 1)
        + body
    )


EOF_BLOCK = _compress_block(b"")


class RangeReader:
    """Line reader for the compressed byte range from `start` (inclusive) to `end` (exclusive).

    A BGZF block belongs to the range in which it starts, any other gzip member to the range of the previous
    member, and a line to the range containing the preceding line feed. Adjacent ranges therefore yield every
    line exactly once and together validate every member.

    Once `lines` is consumed, `damage` holds the range's rejection reason, if any, and `kinds` holds the member
    types seen (True for BGZF, False for plain gzip).
    """

    def __init__(self, file: BinaryIO, start: int = 0, end: float = float("inf")):
        self._file = file
        self._start = start
        self._end = end
        self.damage: RejectionReason | None = None
        self.kinds: set[bool] = set()

    def lines(self) -> Iterator[bytes]:
        """Yield lines as valid UTF-8 without a leading byte-order mark. Lines end at LF, CRLF, CR or EOF."""
        bom = b"" if self._start else codecs.BOM_UTF8
        try:
            for line in _split_lines(self._text()):
                yield (
                    line
                    if line.isascii()
                    else line.removeprefix(bom).decode(errors="replace").encode()
                )
                bom = b""
        except (zlib.error, EOFError):
            self.damage = RejectionReason.CORRUPT

    def _text(self) -> Iterator[bytes]:
        self._file.seek(0)
        if not self._start and self._file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
            self.damage = RejectionReason.NOT_GZIP
            return
        first_offset = self._first_block() if self._start else 0
        has_started, is_past_end = not self._start, False
        for offset, head, text in (
            self._members(first_offset) if first_offset is not None else ()
        ):
            is_past_end = is_past_end or (
                offset >= self._end and _BLOCK_HEADER_PATTERN.match(head) is not None
            )
            if is_past_end and (not has_started or b"\n" in text):
                yield text[: text.index(b"\n") + 1] if has_started else b""
                return
            if has_started:
                yield text
            elif has_started := b"\n" in text:
                yield text.partition(b"\n")[2]

    def _first_block(self) -> int | None:
        """Return the offset of the range's first block, using its checksum to rule out false header matches."""
        position = self._file.seek(self._start)
        while position < self._end and (
            window := self._file.read(_SEARCH_BYTES + _MAX_BLOCK_BYTES)
        ):
            for header in _BLOCK_HEADER_PATTERN.finditer(window):
                try:
                    gzip.decompress(
                        window[header.start() : header.start() + _block_size(header)]
                    )
                except (gzip.BadGzipFile, EOFError, zlib.error):
                    continue
                return (
                    position + header.start()
                    if position + header.start() < self._end
                    else None
                )
            position = self._file.seek(position + min(len(window), _SEARCH_BYTES))
        return None

    def _members(self, offset: int) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield each gzip member's offset, leading bytes and decompressed text.

        BGZF blocks are yielded whole and validated; other members are yielded in chunks.
        """
        file, missing_eof_block = self._file, False
        file.seek(offset)
        while head := file.read(_READ_BYTES):
            if header := _BLOCK_HEADER_PATTERN.match(head):
                head += file.read(max(_block_size(header) - len(head), 0))
            decompressor = zlib.decompressobj(_GZIP_FRAMING)
            data = head
            is_bgzf = _has_bgzf_subfield(head)
            self.kinds.add(is_bgzf)
            missing_eof_block = False
            while data:
                text = decompressor.decompress(data)
                data = b"" if decompressor.eof else file.read(_READ_BYTES)
                if not (decompressor.eof or data):
                    raise EOFError
                missing_eof_block |= is_bgzf and bool(text)
                yield offset, head, text
            offset = file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        if missing_eof_block:
            self.damage = RejectionReason.UNTERMINATED


def _block_size(header: re.Match) -> int:
    return int.from_bytes(header[1], "little") + 1


def _has_bgzf_subfield(head: bytes) -> bool:
    """Return whether a gzip member's header includes "BC" among its extra subfields."""
    has_extra = len(head) > 12 and head[3] & _HAS_EXTRA_FIELD
    extra = head[12 : 12 + int.from_bytes(head[10:12], "little")] if has_extra else b""
    while extra and not extra.startswith(b"BC"):
        extra = extra[4 + int.from_bytes(extra[2:4], "little") :]
    return bool(extra)


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    line_buffer, after_cr = [], False
    for text in filter(None, chunks):
        text, after_cr = text.removeprefix(b"\n") if after_cr else text, text.endswith(
            b"\r"
        )
        if b"\r" in text:
            text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        head, *rest = text.split(b"\n")
        line_buffer.append(head)
        if rest:
            yield b"".join(line_buffer)
            yield from rest[:-1]
            line_buffer = rest[-1:]
    if any(line_buffer):
        yield b"".join(line_buffer)
