"""Decoder for CEL files in text, binary or generic container format.

Files are streamed in chunks, and only the mean cell intensities are retained.
"""

import gzip
import io
import struct
import zlib
from itertools import islice, takewhile
from typing import BinaryIO

import numpy as np

# Magic bytes for gzip and the three CEL formats.
_GZIP_MAGIC = b"\x1f\x8b"
_TEXT_MAGIC = b"[CEL]"
_BINARY_MAGIC = struct.pack("<ii", 64, 4)
_GENERIC_MAGIC = bytes([59, 1])

_BINARY_CELL = np.dtype([("mean", "<f4"), ("deviation", "<f4"), ("pixels", "<i2")])
_GENERIC_CELL = np.dtype([("mean", ">f4")])

_CELLS_PER_CHUNK = 1 << 18
_BYTES_PER_CHUNK = 1 << 22


class CorruptScanError(ValueError):
    """Raised when a file is corrupt or is not a CEL file."""


def decode_means(content: bytes) -> np.ndarray:
    """Return the mean intensity of each cell on the chip, in row-major order.

    Compression is detected from the magic bytes, not the file name.
    """
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        means = _decode(stream)
        # Read to EOF so that the trailing gzip checksum is verified.
        while stream.read(_BYTES_PER_CHUNK):
            pass
        return means
    except (
        ValueError,
        LookupError,
        EOFError,
        OSError,
        struct.error,
        zlib.error,
    ) as error:
        raise CorruptScanError(str(error)) from error


def _decode(stream: BinaryIO) -> np.ndarray:
    magic = stream.read(len(_BINARY_MAGIC))
    stream.seek(0)
    if magic == _BINARY_MAGIC:
        return _decode_binary(stream)
    if magic.startswith(_GENERIC_MAGIC):
        return _decode_generic(stream)
    if magic.startswith(_TEXT_MAGIC):
        return _decode_text(stream)
    raise ValueError("not a CEL file")


def _read(stream: BinaryIO, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    if len(data) < n_bytes:
        raise EOFError("the file is cut short")
    return data


def _skip(stream: BinaryIO, n_bytes: int) -> None:
    if n_bytes < 0:
        raise ValueError("a position points backwards")
    for offset in range(0, n_bytes, _BYTES_PER_CHUNK):
        _read(stream, min(_BYTES_PER_CHUNK, n_bytes - offset))


def _unpack(stream: BinaryIO, fmt: str) -> tuple:
    return struct.unpack(fmt, _read(stream, struct.calcsize(fmt)))


def _read_means(stream: BinaryIO, dtype: np.dtype, n_cells: int) -> np.ndarray:
    if not n_cells:
        raise ValueError("there are no cells")
    sizes = (
        min(_CELLS_PER_CHUNK, n_cells - offset)
        for offset in range(0, n_cells, _CELLS_PER_CHUNK)
    )
    chunks = (
        np.frombuffer(_read(stream, size * dtype.itemsize), dtype) for size in sizes
    )
    return np.concatenate([chunk["mean"].astype(np.float32) for chunk in chunks])


def _decode_binary(stream: BinaryIO) -> np.ndarray:
    n_columns, n_rows, n_cells = _unpack(stream, "<8x3I")
    if n_columns * n_rows != n_cells:
        raise ValueError(
            f"{n_cells} cells do not fill a grid of {n_columns} by {n_rows}"
        )
    for _field in ("header", "algorithm", "parameters"):
        _skip(stream, *_unpack(stream, "<I"))
    _margin, n_outliers, n_masked, _n_subgrids = _unpack(stream, "<4I")
    means = _read_means(stream, _BINARY_CELL, n_cells)
    _skip(stream, 4 * (n_outliers + n_masked))
    return means


def _decode_generic(stream: BinaryIO) -> np.ndarray:
    """Read intensities from the first data group, requiring all its datasets to be complete."""
    (group_offset,) = _unpack(stream, ">6xI")
    _skip(stream, group_offset - stream.tell())
    next_dataset_offset, n_datasets = _unpack(stream, ">4xII")
    means = None
    for _ in range(n_datasets):
        _skip(stream, next_dataset_offset - stream.tell())
        first_row_offset, next_dataset_offset, name_length = _unpack(stream, ">III")
        name = _read(stream, min(2 * name_length, _BYTES_PER_CHUNK)).decode("utf-16-be")
        row_bytes = _read_row_size(stream)
        (n_rows,) = _unpack(stream, ">I")
        _skip(stream, first_row_offset - stream.tell())
        if name == "Intensity":
            means = _read_means(stream, _GENERIC_CELL, n_rows)
        else:
            _skip(stream, n_rows * row_bytes)
    if means is None:
        raise ValueError("no data set is named Intensity")
    return means


def _read_row_size(stream: BinaryIO) -> int:
    """Consume a dataset's parameters and column definitions, and return its row size in bytes."""

    def skip_string(bytes_per_char: int) -> None:
        _skip(stream, bytes_per_char * _unpack(stream, ">I")[0])

    for _parameter in range(*_unpack(stream, ">I")):
        for bytes_per_char in (2, 1, 2):
            skip_string(bytes_per_char)
    row_bytes = 0
    for _column in range(*_unpack(stream, ">I")):
        skip_string(2)
        row_bytes += _unpack(stream, ">xI")[0]
    return row_bytes


def _decode_text(stream: BinaryIO) -> np.ndarray:
    header_lines = takewhile(lambda line: not line.startswith(b"CellHeader="), stream)
    entries = (line.partition(b"=") for line in header_lines)
    sizes = {
        key: int(value) for key, _, value in entries if key in (b"Cols", b"NumberCells")
    }
    if len(sizes) < 2 or not all(0 < size < 2**32 for size in sizes.values()):
        raise ValueError("no grid width or no intensity section")
    n_cells = sizes[b"NumberCells"]
    cell_indices = []
    means = []
    for offset in range(0, n_cells, _CELLS_PER_CHUNK):
        lines = list(islice(stream, min(_CELLS_PER_CHUNK, n_cells - offset)))
        if not lines or not lines[-1].endswith(b"\n"):
            raise EOFError("the file is cut short")
        x, y, mean, _deviation, _pixels = np.loadtxt(lines, ndmin=2, comments=None).T
        cell_indices.append(y * sizes[b"Cols"] + x)
        means.append(mean.copy())
    cell_indices = np.concatenate(cell_indices)
    order = np.argsort(cell_indices)
    if (
        len(cell_indices) != n_cells
        or (cell_indices[order] != np.arange(n_cells)).any()
    ):
        raise ValueError("cells are missing or repeated")
    return np.concatenate(means)[order]
