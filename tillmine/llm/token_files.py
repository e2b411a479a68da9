"""Token store file format and I/O helpers for individual tasks and training jobs.

    shard-*.bin     raw little-endian token ids, with documents concatenated
    index-*.bin     minimal perfect hash displacements, then one `SLOT_DTYPE` record per key
    keys-*/         the keys as Parquet, since they cannot be recovered from a perfect hash
    manifest.json   the token id dtype and the files that belong to the store

Every task attempt writes to a unique file name, and a file is committed only once the manifest
lists it. A failed or retried attempt therefore leaves at most an orphan file that is never read.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillmine.llm.perfect_hash import (
    DISPLACEMENT,
    bucket_count,
    bucket_indices,
    find_displacements,
    slot_indices,
)

MANIFEST_FILE = "manifest.json"
# `offset` and `n_tokens` are measured in tokens. The fingerprint rejects keys not in the store.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
LOCATION = ("shard", "offset", "n_tokens")


def new_file_name(prefix: str, number: int) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{prefix}-{number:06d}-{uuid.uuid4().hex[:12]}.bin"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new store file for writing."""
    file_system, root = _resolve_file_system(folder)
    file_system.create_dir(root)
    return file_system.open_output_stream(f"{root}/{name}", buffer_size=1 << 20)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a store file for random-access reads."""
    file_system, root = _resolve_file_system(folder)
    return file_system.open_input_file(f"{root}/{name}")


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def digests_to_keys(digests: list[bytes]) -> np.ndarray:
    """Convert 128-bit digests to perfect hash keys; the second 64-bit word is the fingerprint."""
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def serialize_index(keys: np.ndarray, locations: pa.Table) -> bytes:
    """Serialize an index file that maps `keys` to their `LOCATION` columns."""
    displacements = find_displacements(keys)
    slot_ids = slot_indices(
        keys, displacements[bucket_indices(keys, len(keys))], len(keys)
    )
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slots["fingerprint"][slot_ids] = keys[:, 1]
    for name in LOCATION:
        slots[name][slot_ids] = locations[name].to_numpy()
    return displacements.tobytes() + slots.tobytes()


def look_up_keys(
    index: bytes, n_keys: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in an index file, and the slots for those keys."""
    displacements = np.frombuffer(index, DISPLACEMENT, bucket_count(n_keys))
    slot_ids = slot_indices(keys, displacements[bucket_indices(keys, n_keys)], n_keys)
    slots = np.frombuffer(index, SLOT_DTYPE, offset=displacements.nbytes)[slot_ids]
    found = slots["fingerprint"] == keys[:, 1]
    return found, slots[found]


class TokenReader:
    """Key-based reader for data loaders. A lookup takes three small reads at any store size."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        with open_file(folder, MANIFEST_FILE) as file:
            self._manifest = json.loads(file.read())

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including the end token, or None if the key is missing."""
        key_text = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        slot = self._slot(
            hashlib.md5(key_text.encode(), usedforsecurity=False).digest()
        )
        if slot is None:
            return None
        dtype = np.dtype(self._manifest["dtype"])
        with open_file(
            self._folder, self._manifest["shards"][str(slot["shard"])]["file"]
        ) as file:
            size, position = (
                int(slot[name]) * dtype.itemsize for name in ("n_tokens", "offset")
            )
            return np.frombuffer(file.read_at(size, position), dtype)

    def _slot(self, digest: bytes) -> np.void | None:
        partition_id = int.from_bytes(digest[:4], "big") % self._manifest["n_parts"]
        index = self._manifest["indexes"].get(str(partition_id))
        if index is None:
            return None
        key = digests_to_keys([digest])
        n_keys = index["n_keys"]
        with open_file(self._folder, index["file"]) as file:

            def read_entry(
                dtype: np.dtype, entry_id: np.ndarray, offset: int = 0
            ) -> np.ndarray:
                position = offset + int(entry_id[0]) * dtype.itemsize
                return np.frombuffer(file.read_at(dtype.itemsize, position), dtype)

            slot_id = slot_indices(
                key, read_entry(DISPLACEMENT, bucket_indices(key, n_keys)), n_keys
            )
            slot = read_entry(
                SLOT_DTYPE, slot_id, bucket_count(n_keys) * DISPLACEMENT.itemsize
            )[0]
        return slot if slot["fingerprint"] == key[0, 1] else None
