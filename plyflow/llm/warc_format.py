"""Serialization and streaming parsing of WARC 1.1 records stored as gzip members."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive's framing is corrupt and the next record cannot be located."""


class Record(NamedTuple):
    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any leading HTTP headers removed."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    def digests_match(self) -> bool | None:
        """Return whether the declared digests match the content, or None if no digest can be verified.

        The payload digest is skipped for revisit and truncated records, which do not contain the full payload.
        """
        checks = [(self.headers.get("warc-block-digest", ""), self.block)]
        if (
            self.headers.get("warc-type") != "revisit"
            and "warc-truncated" not in self.headers
        ):
            checks.append((self.headers.get("warc-payload-digest", ""), self.payload))
        results = [
            result
            for digest, content in checks
            if (result := _digest_matches(digest, content)) is not None
        ]
        return all(results) if results else None


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding its block digest and length. Headers set to None are omitted."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def empty_gzip_member() -> bytes:
    return zlib.compress(b"", wbits=_GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield each record with the offset of the gzip member it starts in, buffering one record at a time."""
    buffer, headers, offset = bytearray(), None, 0
    for member_offset, decompressed in _decompress_members(stream):
        if headers is None and not buffer:
            offset = member_offset
        buffer += decompressed
        while buffer:
            if headers is None:
                if (header_end := buffer.find(_BLANK_LINE)) < 0:
                    if len(buffer) > _MAX_HEADER_BYTES:
                        raise CorruptArchiveError(
                            f"the header at offset {offset} has no end"
                        )
                    break
                headers = _parse_headers(buffer[:header_end], offset)
                del buffer[: header_end + len(_BLANK_LINE)]
            length = int(headers["content-length"])
            if len(buffer) < length + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, length):
                raise CorruptArchiveError(
                    f"the record at offset {offset} doesn't end where its Content-Length says"
                )
            yield Record(offset, headers, bytes(buffer[:length]))
            del buffer[: length + len(_BLANK_LINE)]
            headers, offset = None, member_offset
    if buffer or headers is not None:
        raise CorruptArchiveError(f"the record at offset {offset} is cut short")


def _decompress_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Decompress gzip members sequentially, yielding size-bounded chunks with the offset of their member."""
    position, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        offset = position
        while not decompressor.eof:
            compressed = pending or stream.read(_READ_BYTES)
            try:
                decompressed = decompressor.decompress(compressed, _INFLATE_BYTES)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the gzip member at offset {offset} is corrupt: {error}"
                ) from error
            if not compressed and not decompressed:
                raise CorruptArchiveError(
                    f"the gzip member at offset {offset} is cut short"
                )
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            position += len(compressed) - len(pending)
            yield offset, decompressed


def _parse_headers(raw_headers: bytearray, offset: int) -> dict[str, str]:
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            f"there is no record with a Content-Length at offset {offset}"
        )
    return headers


def _digest_matches(expected_digest: str, content: bytes) -> bool | None:
    """Verify a hex or Base32 ``algorithm:value`` digest, returning None if the algorithm is unsupported."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
