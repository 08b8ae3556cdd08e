import gzip
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from genetally.rejection import RejectionReason
from genetally.sources import bgzf
from tests.studies import compress_bgzf

# A file is a concatenation of parts, each compressed as plain gzip (block size 0) or BGZF.
PARTS_STRATEGY = st.lists(
    st.tuples(st.text("ab\r\n", max_size=60).map(str.encode), st.integers(0, 20)),
    min_size=1,
    max_size=4,
)


def compress_parts(parts: list[tuple[bytes, int]]) -> bytes:
    return b"".join(
        compress_bgzf(text, block_size) if block_size else gzip.compress(text)
        for text, block_size in parts
    )


def read_in_ranges(
    data: bytes, range_size: int
) -> tuple[list[bytes], set[RejectionReason]]:
    readers = [
        bgzf.RangeReader(io.BytesIO(data), start, start + range_size)
        for start in range(0, len(data), range_size)
    ]
    return [line for reader in readers for line in reader.lines()], {
        reader.damage for reader in readers
    } - {None}


@settings(deadline=None, max_examples=300, database=None)
@given(PARTS_STRATEGY, st.integers(5, 200))
def test_adjacent_ranges_yield_each_line_exactly_once(parts, range_size):
    assert read_in_ranges(compress_parts(parts), range_size) == (
        b"".join(text for text, _ in parts).splitlines(),
        set(),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(PARTS_STRATEGY, st.integers(5, 200), st.integers(2), st.booleans())
def test_range_reads_detect_same_corruption_as_full_read(
    parts, range_size, offset, is_truncated
):
    data = bytearray(compress_parts(parts))
    offset = 2 + offset % (len(data) - 2)
    data[offset:] = (
        b"" if is_truncated else bytes([data[offset] ^ 0x55]) + data[offset + 1 :]
    )
    (lines, errors), (ranged_lines, ranged_errors) = (
        read_in_ranges(bytes(data), size) for size in (len(data), range_size)
    )
    assert ranged_errors == errors and (errors or ranged_lines == lines)


def test_magic_bytes_in_payload_are_not_parsed_as_block_header():
    fake_header_line = (
        b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0\x30\0 and the rest of the line"
    )
    data = compress_bgzf((fake_header_line + b"\n") * 20, 200, level=0)
    assert read_in_ranges(data, 37) == (
        [fake_header_line.decode(errors="replace").encode()] * 20,
        set(),
    )


def test_truncated_file_is_reported_as_corrupt_or_unterminated():
    data = compress_bgzf(b"line\n" * 100, 100)
    assert read_in_ranges(data[:-35], 50)[1] == {RejectionReason.CORRUPT}
    assert read_in_ranges(data[:-28], 50)[1] == {RejectionReason.UNTERMINATED}


def test_compressed_blocks_can_be_concatenated():
    first = bytes(range(32, 127)) * 2000 + b"\n"
    second = b"second\n"
    data = bgzf.compress_blocks(first) + bgzf.compress_blocks(second) + bgzf.EOF_BLOCK
    assert gzip.decompress(data) == first + second
    assert read_in_ranges(data, 300) == ([first[:-1], second[:-1]], set())
