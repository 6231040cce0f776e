"""Token store file layout, and point lookups of documents without running a Spark job.

``<run>/kind=ids/number=N/``
    A shard of raw token ids, as little-endian unsigned integers. Concatenated in name order, the shards form the corpus.
    If the store has no end-of-document id, each shard ends with a single padding id 0 that belongs to no document.
``<run>/kind=lengths/number=N/``
    The key and token count of each document in that shard, as ``LENGTH_DTYPE`` records. Used to build the index.
``<run>/kind=index/number=N/``
    An index partition: a minimal perfect hash function with an 8-byte size prefix, then one ``SLOT_DTYPE`` per key.
``manifest.json``
    The run's subdirectory, the token id dtype, and the key and index partition counts. Written last.

Each directory contains a single part file named by Spark.
"""

import json
import os
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import hash_integers, concat_ranges
from tallyworks.llm.perfect_hash import PerfectHash
from tallyworks.sources.folders import Folder

MANIFEST_FILE = "manifest.json"
IDS, LENGTHS, INDEX = "ids", "lengths", "index"
FILE_NUMBER_DIGITS = 14

LENGTH_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<i8"),
        ("start", "<i8"),
    ]
)

# Ranges separated by at most this many bytes are coalesced into one read.
_MAX_READ_GAP_BYTES = 4096


class MountedFolder:
    """Read-only subset of the ``Folder`` interface for local or mounted paths. Does not require Spark."""

    def __init__(self, path: str | os.PathLike[str]):
        self._path = Path(path).absolute()
        self.uri = f"file:{self._path}"

    def entries(self, subfolder: str) -> list[str]:
        return os.listdir(self._path / subfolder)

    def open(self, name: str) -> BinaryIO:
        return (self._path / name).open("rb")


def open_numbered_file(
    store: "Folder | MountedFolder", run: str, kind: str, file_number: int
) -> BinaryIO:
    folder = f"{run}/kind={kind}/number={file_number:0{FILE_NUMBER_DIGITS}d}"
    (file_name,) = (name for name in store.entries(folder) if name.startswith("part-"))
    return store.open(f"{folder}/{file_name}")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys to collision-free fingerprints, so lookups never return false positives."""
    return hash_integers(keys)


def assign_index_partitions(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (compute_fingerprints(keys) % np.uint64(num_partitions)).astype(np.int64)


def index_bytes(entries: pa.Table) -> bytes:
    """Serialize an index partition from entries with a unique ``doc_id`` and the location fields of ``SLOT_DTYPE``."""
    keys = entries["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_indices = perfect_hash.numbers(keys)
    header = perfect_hash.to_bytes()
    slots["fingerprint"][slot_indices] = compute_fingerprints(keys)
    for field in SLOT_DTYPE.names[1:]:
        slots[field][slot_indices] = entries[field].to_numpy()
    return len(header).to_bytes(8, "little") + header + slots.tobytes()


def read_ranges(
    file: BinaryIO,
    base_offset: int,
    dtype: np.dtype,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Read and concatenate ranges of the array stored at byte ``base_offset``. Ranges must be in ascending order."""
    ends = starts + lengths
    split_points = (
        np.flatnonzero((starts[1:] - ends[:-1]) * dtype.itemsize > _MAX_READ_GAP_BYTES)
        + 1
    )
    chunks = [np.empty(0, dtype)]
    for group in np.split(np.arange(len(starts)), split_points) if len(starts) else ():
        read_start = int(starts[group[0]])
        read_end = int(ends[group].max())
        file.seek(base_offset + read_start * dtype.itemsize)
        chunk = np.frombuffer(
            file.read((read_end - read_start) * dtype.itemsize), dtype
        )
        is_contiguous = (starts[group[1:]] == ends[group[:-1]]).all()
        chunks.append(
            chunk
            if is_contiguous
            else chunk[concat_ranges(starts[group] - read_start, lengths[group])]
        )
    return np.concatenate(chunks)


class IndexPartition:
    """Reader for one index partition. Loads the small hash function from the header and reads slots on demand."""

    def __init__(self, file: BinaryIO):
        header_size = int.from_bytes(file.read(8), "little")
        self._function = PerfectHash.from_bytes(file.read(header_size))
        self._base = 8 + header_size

    def slots(self, file: BinaryIO, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset of ``keys`` found in this partition, along with their slots."""
        slot_indices = self._function.numbers(keys)
        order = np.argsort(slot_indices)[np.count_nonzero(slot_indices < 0) :]
        slots = read_ranges(
            file, self._base, SLOT_DTYPE, slot_indices[order], np.ones_like(order)
        )
        is_match = slots["fingerprint"] == compute_fingerprints(keys[order])
        return keys[order][is_match], slots[is_match]


class TokenFiles:
    """Reader for a committed token store, at a local path or in a ``Folder`` on any storage Spark can access.

    ``files[doc_id]`` returns a document's token ids. Once the index partition's hash function is cached, a lookup takes
    two reads regardless of store size: one for the slot and one for the ids.
    """

    def __init__(self, folder: Folder | str | os.PathLike[str]):
        self._store = folder if isinstance(folder, Folder) else MountedFolder(folder)
        with self._store.open(MANIFEST_FILE) as file:
            manifest = json.load(file)
        self.uri = self._store.uri
        self.run = manifest["run"]
        self.id_type = np.dtype(manifest["id_type"])
        self.parts = manifest["parts"]
        self._keys = manifest["keys"]
        self._loaded: dict[int, IndexPartition] = {}

    def __len__(self) -> int:
        return self._keys

    def __getitem__(self, doc_id: int) -> np.ndarray:
        keys = np.array([doc_id], np.int64)
        partition_id = int(assign_index_partitions(keys, self.parts)[0])
        with open_numbered_file(self._store, self.run, INDEX, partition_id) as file:
            if partition_id not in self._loaded:
                self._loaded[partition_id] = IndexPartition(file)
            _, slots = self._loaded[partition_id].slots(file, keys)
        if not len(slots):
            raise KeyError(doc_id)
        with open_numbered_file(
            self._store, self.run, IDS, int(slots["shard"][0])
        ) as file:
            return read_ranges(
                file, 0, self.id_type, slots["offset"], slots["n_tokens"]
            )
