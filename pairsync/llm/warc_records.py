"""Encode and decode WARC records (ISO 28500): one gzip member per record, read sequentially from a stream."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_INFLATE_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_RECORD_END = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain a correctly framed record."""


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as one gzip member, adding its content length and block digest and omitting ``None`` fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END, level, mtime=0
    )


def decode_records(stream: BinaryIO, keep_payload: bool = True) -> Iterator[dict]:
    """Yield the records of a seekable stream in order, each with the ``offset`` of its gzip member.

    Only one record is in memory at a time, or only a megabyte of it if ``keep_payload`` is false. A digest mismatch
    sets the record's ``error``. Each corrupt byte range yields a single entry with an ``error``, and decoding resumes
    at the next member.
    """
    pending, is_recovering = b"", False
    while pending := pending or stream.read(_READ_BYTES):
        offset = stream.tell() - len(pending)
        member = _GzipMemberReader(stream, pending)
        reader = io.BufferedReader(member)
        try:
            while reader.peek(1):
                record = _decode_record(reader, keep_payload)
                # Peek ahead to verify the member's checksum before yielding the record.
                reader.peek(1)
                yield {"offset": offset, **record}
            pending, is_recovering = member.unused, False
        except (CorruptRecordError, zlib.error) as error:
            if not is_recovering:
                yield {"offset": offset, "error": str(error)}
            pending, is_recovering = _seek_next_member(stream, offset + 1), True


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member that starts with the ``pending`` bytes and continues in ``stream``."""

    def __init__(self, stream: BinaryIO, pending: bytes):
        self._stream, self._pending = stream, pending
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    @property
    def unused(self) -> bytes:
        """Bytes read from the stream past the end of the member."""
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._pending or self._stream.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                raise CorruptRecordError("the file ends within a gzip member")
        return 0


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header and return the buffered bytes starting at that header."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _read_header(source: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := source.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line into a dict keyed by lowercase name, unfolding continuation lines."""
    unfolded = (
        header.replace(b"\r\n", b"\n").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    )
    lines = (
        line.partition(":")
        for line in unfolded.decode(errors="replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in lines
        if colon
    }


def _decode_record(source: io.BufferedReader, keep_payload: bool) -> dict:
    header = _read_header(source, _MAX_HEADER_BYTES)
    fields = _parse_fields(header)
    length = fields.get("content-length", "")
    if not header.startswith(b"WARC/") or not length.isdecimal() or len(length) > 18:
        raise CorruptRecordError("no WARC header with a content length")

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header = (
        _read_header(source, min(int(length), _MAX_HEADER_BYTES)) if is_http else b""
    )
    if len(http_header) >= _MAX_HEADER_BYTES:
        raise CorruptRecordError("the HTTP header does not end")
    block_digest = _Digest(fields.get("warc-block-digest"))
    payload_digest = _Digest(fields.get("warc-payload-digest"))
    block_digest.update(http_header)
    payload_bytes = remaining = int(length) - len(http_header)
    payload_chunks = []
    while chunk := source.read(min(remaining, _INFLATE_BYTES)):
        remaining -= len(chunk)
        block_digest.update(chunk)
        payload_digest.update(chunk)
        if keep_payload:
            payload_chunks.append(chunk)
    if source.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptRecordError("the block does not end where its content length says")

    # Revisit, truncated and segmented records declare the digest of a payload they do not contain in full.
    is_partial = (
        fields.get("warc-type") == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    mismatch = (
        "block"
        if not block_digest.agrees()
        else None if is_partial or payload_digest.agrees() else "payload"
    )
    return {
        "fields": fields,
        "http_header": http_header.decode("latin-1") if is_http else None,
        "payload": b"".join(payload_chunks) if keep_payload else None,
        "payload_bytes": payload_bytes,
        "payload_digest": (
            fields.get("warc-payload-digest") if is_partial else payload_digest.label()
        ),
        "error": mismatch and f"the {mismatch} digest does not match",
    }


class _Digest:
    """Computes a digest with the algorithm declared in a field such as ``sha1:3I42H3S6...``, defaulting to SHA-1."""

    def __init__(self, declared_digest: str | None):
        algorithm, _, value = (declared_digest or "").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        self._hash = hashlib.new(algorithm if is_supported else "sha1")
        self._expected = value if is_supported else None
        self.update = self._hash.update

    def label(self) -> str:
        return f"{self._hash.name}:{base64.b32encode(self._hash.digest()).decode()}"

    def agrees(self) -> bool:
        """Return whether the declared digest, if any, matches the computed one in Base32, Base16 or Base64."""
        if self._expected is None:
            return True
        encoders = (base64.b32encode, base64.b16encode, base64.b64encode)
        expected = self._expected.rstrip("=").upper()
        return any(
            encode(self._hash.digest()).decode().rstrip("=").upper() == expected
            for encode in encoders
        )
