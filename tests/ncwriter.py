"""A minimal NetCDF classic writer, used only to make trajectory files for tests.

Writes the AMBER trajectory layout: dimensions ``frame`` (the record
dimension), ``spatial``, ``atom`` and ``cell_spatial``; record variables
``time``, ``coordinates`` and ``cell_lengths`` (each optional apart from
the coordinates) and any extra record variables of floats, so that the
record stride differs from the coordinate block.
"""

from __future__ import annotations

import struct

import numpy as np

NC_CHAR, NC_FLOAT, NC_DOUBLE = 2, 5, 6
TYPE_CODES = {np.dtype(">f4"): NC_FLOAT, np.dtype(">f8"): NC_DOUBLE}


def _pad(b: bytes) -> bytes:
    return b + b"\x00" * (-len(b) % 4)


class _Out:
    def __init__(self, version: int):
        self.version = version
        self.parts: list[bytes] = []

    def u32(self, v: int):
        self.parts.append(struct.pack(">I", v))

    def count(self, v: int):
        self.parts.append(struct.pack(">Q" if self.version == 5 else ">I", v))

    def offset(self, v: int):
        self.parts.append(struct.pack(">Q" if self.version in (2, 5) else ">I", v))

    def name(self, s: str):
        raw = s.encode()
        self.count(len(raw))
        self.parts.append(_pad(raw))

    def attrs(self, attrs: dict):
        if not attrs:
            self.u32(0)
            self.count(0)
            return
        self.u32(12)
        self.count(len(attrs))
        for k, v in attrs.items():
            self.name(k)
            if isinstance(v, str):
                self.u32(NC_CHAR)
                self.count(len(v))
                self.parts.append(_pad(v.encode()))
            else:
                arr = np.atleast_1d(np.asarray(v))
                arr = arr.astype(">f8" if arr.dtype == np.float64 else ">f4")
                self.u32(TYPE_CODES[arr.dtype])
                self.count(arr.size)
                self.parts.append(_pad(arr.tobytes()))

    def size(self) -> int:
        return sum(len(p) for p in self.parts)


def write_trajectory(
    path: str,
    coordinates: np.ndarray,
    time_ps: np.ndarray | None = None,
    cell_lengths: np.ndarray | None = None,
    extra: dict | None = None,
    version: int = 2,
    streaming: bool = False,
    truncate_bytes: int = 0,
    coord_dtype: str = ">f4",
    time_fill: float | None = None,
) -> None:
    """Write ``coordinates`` of shape (frames, atoms, 3) as a NetCDF file.

    ``extra`` maps more record-variable names to (frames, k) float arrays.
    ``truncate_bytes`` cuts that many bytes off the end, as a crash would.
    ``time_fill`` declares a ``_FillValue`` for ``time``.
    """
    frames, atoms, _ = coordinates.shape
    dims = [("frame", 0), ("spatial", 3), ("atom", atoms), ("cell_spatial", 3)]
    dim_id = {n: i for i, (n, _) in enumerate(dims)}
    variables = []  # (name, dims, dtype, per-record array, attrs)
    if time_ps is not None:
        attrs = {"units": "picosecond"}
        if time_fill is not None:
            attrs["_FillValue"] = np.float32(time_fill).astype(">f4")
        variables.append(("time", ["frame"], np.dtype(">f4"), np.asarray(time_ps).reshape(frames, 1), attrs))
    variables.append(
        ("coordinates", ["frame", "atom", "spatial"], np.dtype(coord_dtype),
         coordinates.reshape(frames, atoms * 3), {"units": "angstrom"})
    )
    for name, arr in (extra or {}).items():
        variables.append((name, ["frame", "atom", "spatial"], np.dtype(">f4"), arr.reshape(frames, -1), {}))
    if cell_lengths is not None:
        variables.append(
            ("cell_lengths", ["frame", "cell_spatial"], np.dtype(">f8"), np.asarray(cell_lengths), {"units": "angstrom"})
        )

    def header(begins: list[int]) -> bytes:
        out = _Out(version)
        out.parts.append(b"CDF" + bytes([version]))
        out.count(0xFFFFFFFF if streaming and version != 5 else frames)
        out.u32(10)
        out.count(len(dims))
        for n, length in dims:
            out.name(n)
            out.count(length)
        out.attrs({"Conventions": "AMBER", "ConventionVersion": "1.0", "program": "made-up test writer"})
        out.u32(11)
        out.count(len(variables))
        for (name, vdims, dtype, per_rec, attrs), begin in zip(variables, begins):
            out.name(name)
            out.count(len(vdims))
            for d in vdims:
                out.count(dim_id[d])
            out.attrs(attrs)
            out.u32(TYPE_CODES[dtype])
            vsize = per_rec.shape[1] * dtype.itemsize
            out.count(vsize + (-vsize % 4))
            out.offset(begin)
        return b"".join(out.parts)

    sizes = [per.shape[1] * dt.itemsize for _, _, dt, per, _ in variables]
    padded = [s + (-s % 4) for s in sizes]
    if len(variables) == 1:
        padded = sizes
    start = len(header([0] * len(variables)))
    begins, pos = [], start
    for p in padded:
        begins.append(pos)
        pos += p
    body = bytearray(header(begins))
    for k in range(frames):
        for (_, _, dtype, per_rec, _), s, p in zip(variables, sizes, padded):
            body += per_rec[k].astype(dtype).tobytes() + b"\x00" * (p - s)
    if truncate_bytes:
        body = body[:-truncate_bytes]
    with open(path, "wb") as f:
        f.write(bytes(body))
