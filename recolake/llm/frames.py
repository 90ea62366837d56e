"""Store text as independent Zstandard frames to allow random access.

A ``FRAMES_SCHEMA`` value holds one text's compressed ``frames`` and, in ``ends``, each frame's end
offset in code points. Splitting a text only decompresses the frames that contain a split point.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

FRAMES_SCHEMA = "struct<frames:array<binary>,ends:array<bigint>>"
FRAMES_ARROW_TYPE = pa.struct(
    {"frames": pa.list_(pa.binary()), "ends": pa.list_(pa.int64())}
)

FRAME_CHARS = 4096


class FramedText(NamedTuple):
    """A text stored as non-empty compressed frames, with their end offsets in code points."""

    frames: list[bytes]
    ends: list[int]

    @property
    def length(self) -> int:
        """The text length in code points."""
        return self.ends[-1] if self.ends else 0

    def add(self, frame: bytes, num_chars: int) -> None:
        """Append a frame containing ``num_chars`` code points."""
        self.ends.append(self.length + num_chars)
        self.frames.append(frame)


def concat_framed_texts(parts: Sequence[FramedText]) -> FramedText:
    """Concatenate framed texts without decompressing them."""
    starts = accumulate((part.length for part in parts), initial=0)
    return FramedText(
        [frame for part in parts for frame in part.frames],
        [start + end for part, start in zip(parts, starts) for end in part.ends],
    )


class FrameCodec:
    """Compresses and decompresses frames within a single task."""

    def __init__(self, frame_chars: int = FRAME_CHARS):
        self._frame_chars = frame_chars
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, text: str) -> FramedText:
        """Compress a text into frames of ``frame_chars`` code points; the last may be shorter."""
        bounds = [*range(0, len(text), self._frame_chars), len(text)]
        frames = [
            self._compress(text[start:end].encode()) for start, end in pairwise(bounds)
        ]
        return FramedText(frames, bounds[1:])

    def read(self, values: pa.Array) -> Iterator[FramedText]:
        """Yield framed texts from a string or ``FRAMES_SCHEMA`` column, treating null as empty."""
        for value in values.to_pylist():
            yield (
                FramedText(**value)
                if isinstance(value, dict)
                else self.pack(value or "")
            )

    def stream(self, text: FramedText) -> Iterator[bytes]:
        """Lazily decompress the text to UTF-8 bytes, one frame at a time."""
        return map(self._decompress, text.frames)

    def split(self, text: FramedText, offsets: Sequence[int]) -> list[FramedText]:
        """Split the text at ascending ``offsets``, reusing frames that contain no split point."""
        parts = [FramedText([], []) for _ in range(len(offsets) + 1)]
        for frame, (start, end) in zip(text.frames, pairwise([0, *text.ends])):
            first = bisect_right(offsets, start)
            last = bisect_left(offsets, end)
            if first == last:
                parts[first].add(frame, end - start)
                continue
            decoded = self._decompress(frame).decode()
            for part, (low, high) in zip(
                parts[first:], pairwise([start, *offsets[first:last], end])
            ):
                if segment := decoded[low - start : high - start]:
                    part.add(self._compress(segment.encode()), len(segment))
        return parts

    def find(self, text: FramedText, substrings: Sequence[str]) -> dict[str, int]:
        """Return the first offset of each substring found, including matches that span frames."""
        offsets = {}
        tail = ""
        overlap = max(map(len, substrings))
        for chunk, end in zip(self.stream(text), text.ends):
            window = tail + chunk.decode()
            for substring in substrings:
                if (position := window.find(substring)) >= 0:
                    offsets.setdefault(substring, end - len(window) + position)
            tail = window[-overlap:]
        return offsets


def as_frames_array(texts: Iterable[FramedText]) -> pa.Array:
    """Convert framed texts to an Arrow array matching ``FRAMES_SCHEMA``."""
    return pa.array([tuple(text) for text in texts], FRAMES_ARROW_TYPE)


def compress_text(text: Column | str, frame_chars: int = FRAME_CHARS) -> Column:
    """Compress a string column to ``FRAMES_SCHEMA``. Null strings produce no frames."""

    @arrow_udf(FRAMES_SCHEMA)
    def compress(texts: pa.Array) -> pa.Array:
        return as_frames_array(FrameCodec(frame_chars).read(texts))

    return compress(text)


def decompress_text(frames: Column | str) -> Column:
    """Decompress a ``FRAMES_SCHEMA`` column to strings."""

    @arrow_udf("string")
    def decompress(texts: pa.Array) -> pa.Array:
        codec = FrameCodec()
        return pa.array(
            [b"".join(codec.stream(text)) for text in codec.read(texts)], pa.string()
        )

    return decompress(frames)


def frames_sha256(frames: Column | str) -> Column:
    """Return the hex SHA-256 of each ``FRAMES_SCHEMA`` text, decompressing one frame at a time."""

    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        codec, digests = FrameCodec(), []
        for text in codec.read(texts):
            hasher = sha256()
            for chunk in codec.stream(text):
                hasher.update(chunk)
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    return digest(frames)
