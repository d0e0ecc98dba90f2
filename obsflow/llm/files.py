"""Files that tasks write to and read from the shared work folder."""

from __future__ import annotations

import uuid

import numpy as np
import zstandard
from pyarrow import fs
from pyspark import TaskContext


def write_file(folder: str, suffix: str, parts: list[bytes]) -> str:
    """Write one file under a name no other attempt uses, and return its address.

    A task that is run again writes other files; only those named by the
    attempt that Spark accepts are listed in the result.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{name}"


def open_file(address: str):
    """Open a file written by ``write_file`` for reading."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_stream(path, compression=None)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays as one zstd frame."""
    sizes = np.array([len(x) for x in arrays], "<i8")
    return zstandard.compress(b"".join([sizes.tobytes(), *(x.tobytes() for x in arrays)]), 1)


def unpack_arrays(data: bytes, *kinds: str) -> list[np.ndarray]:
    """The arrays of a frame, given their types in the same order."""
    data, out = zstandard.decompress(data), []
    at = 8 * len(kinds)
    for n, kind in zip(np.frombuffer(data[:at], "<i8").tolist(), kinds, strict=True):
        out.append(np.frombuffer(data, kind, n, at))
        at += out[-1].nbytes
    return out
