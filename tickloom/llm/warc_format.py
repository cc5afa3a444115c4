"""Read and write the `.warc.zst` format: a dictionary in a leading skippable frame, then one Zstandard frame per record."""

import base64
import hashlib
import io
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

# The magic numbers of a Zstandard frame and of the skippable frame that holds an archive's dictionary.
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
SKIPPABLE_MAGICS = {
    (0x184D2A50 + variant).to_bytes(4, "little") for variant in range(16)
}
RLE_BLOCK_TYPE = 1

SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 1 << 16
SEARCH_BYTES = 1 << 16


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class Record(NamedTuple):
    """A valid record's headers, keyed by lowercase name, and its payload (None for revisit records)."""

    headers: dict[str, str]
    payload: bytes | None


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [
        SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def start_archive(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return the dictionary frame and record compressor. The frame is empty if there are too few samples to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
    return frame, zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_records(
    archive: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each frame's offset with its record or error. After a corrupt frame, reading resumes at the next one."""
    try:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=_read_dictionary(archive, max_bytes)
        )
    except (WarcError, zstandard.ZstdError) as error:
        yield 0, WarcError(f"unreadable start: {error}")
        return
    while magic := archive.read(4):
        offset = archive.tell() - len(magic)
        try:
            if magic in SKIPPABLE_MAGICS:
                _read_skippable_frame(archive, max_bytes)
            else:
                yield offset, parse_record(
                    _decompress_frame(
                        _read_frame(archive, magic, max_bytes), decompressor, max_bytes
                    )
                )
        except (WarcError, zstandard.ZstdError) as error:
            yield offset, WarcError(str(error))
            _seek_frame(archive, offset + 1)


def parse_record(raw: bytes) -> Record:
    """Parse a decompressed frame into a record, validating its version, headers, length and digests."""
    header_bytes, _, body = raw.partition(BLANK_LINE)
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body):
        raise WarcError("the record does not end with a blank line")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"Content-Length is {headers['content-length']}, but the block has {len(block)} bytes"
        )
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] == "revisit":
        return Record(headers, None)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if not {"warc-truncated", "warc-segment-number"} & headers.keys():
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if version not in SUPPORTED_VERSIONS:
        raise WarcError("the record does not start with a known WARC version")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise WarcError("a header line has no name")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    required = (*REQUIRED_HEADERS, *HEADERS_BY_TYPE.get(headers.get("warc-type"), ()))
    if missing := [name for name in required if not headers.get(name)]:
        raise WarcError(f"missing headers: {', '.join(missing)}")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise WarcError("WARC-Date is not an ISO 8601 time") from None
    return headers


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise WarcError(f"{header_name} does not match the content")


def _read_dictionary(
    archive: BinaryIO, max_bytes: int
) -> zstandard.ZstdCompressionDict | None:
    if _read_exactly(archive, 4) != DICTIONARY_FRAME_MAGIC:
        archive.seek(0)
        return None
    content = _read_skippable_frame(archive, max_bytes)
    if content.startswith(FRAME_MAGIC):
        content = _decompress_frame(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)


def _read_skippable_frame(archive: BinaryIO, max_bytes: int) -> bytes:
    size = int.from_bytes(_read_exactly(archive, 4), "little")
    _check_size(size, max_bytes)
    return _read_exactly(archive, size)


def _read_frame(archive: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read the frame that starts with `magic`. Its end can only be found by parsing the block headers."""
    if magic != FRAME_MAGIC:
        raise WarcError("no Zstandard frame starts here")
    frame = bytearray(magic + _read_exactly(archive, 1))
    frame += _read_exactly(archive, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = _read_exactly(archive, 3)
        bits = int.from_bytes(header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        frame += header + _read_exactly(
            archive, 1 if block_type == RLE_BLOCK_TYPE else size
        )
        _check_size(len(frame), max_bytes)
    return bytes(frame) + _read_exactly(archive, 4 if has_checksum else 0)


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    _check_size(zstandard.frame_content_size(frame), max_bytes)
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _seek_frame(archive: BinaryIO, offset: int) -> None:
    """Seek to the first frame at or after `offset`, or to the end of the file if there is none."""
    while True:
        archive.seek(offset)
        chunk = archive.read(SEARCH_BYTES)
        if FRAME_MAGIC in chunk:
            archive.seek(offset + chunk.index(FRAME_MAGIC))
            return
        if len(chunk) < SEARCH_BYTES:
            archive.seek(0, io.SEEK_END)
            return
        offset += SEARCH_BYTES - len(FRAME_MAGIC)


def _read_exactly(archive: BinaryIO, size: int) -> bytes:
    content = archive.read(size)
    if len(content) < size:
        raise WarcError("the archive is cut short")
    return content


def _check_size(size: int, max_bytes: int) -> None:
    if size > max_bytes:
        raise WarcError(f"the frame holds more than {max_bytes} bytes")
