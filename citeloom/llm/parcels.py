"""Batch many small records into a few compressed rows to reduce shuffle overhead.

A Spark row has about 30 bytes of overhead. Records with the same source and destination group are
therefore shuffled as a single row, in a compressed columnar layout. When there are very many
groups, records are routed through intermediate groups over several hops to keep the batches large.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from citeloom.llm.batches import lengths_to_offsets

SCHEMA = "recipient long, sender long, records binary"


@dataclass(frozen=True)
class Route:
    """Multi-hop routing to ``radix ** n_hops`` destinations, resolving one address digit per hop.

    Each group has a fan-out of ``radix`` and a similar fan-in, regardless of the total number of
    groups. With one hop, records go directly to their destination.
    """

    radix: int
    n_hops: int

    @classmethod
    def to(cls, n_destinations: int, fan_out: int) -> "Route":
        """Build the shortest route to at least ``n_destinations`` with ``radix <= fan_out``."""
        n_hops = 1
        while fan_out**n_hops < n_destinations:
            n_hops += 1
        return cls(
            next(r for r in range(1, fan_out + 1) if r**n_hops >= n_destinations),
            n_hops,
        )

    def destinations(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes into destinations, using equal, ascending ranges."""
        return ((hashes >> 32) * np.uint64(self.radix**self.n_hops) >> 32).astype(
            np.int64
        )

    def stops(self, hop: int, origin: int, destinations: np.ndarray) -> np.ndarray:
        """Return each record's group after ``hop`` (zero-based); non-decreasing in destination."""
        stride = self.radix ** (self.n_hops - 1 - hop)
        return destinations - destinations % stride + origin % stride


def pack_messages(sender: int, recipients: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialise a structured array into one compressed row per recipient, keeping record order."""
    order = np.argsort(recipients, kind="stable")
    unique_recipients, counts = np.unique(recipients, return_counts=True)
    columns = [records[name][order] for name in records.dtype.names]
    compressor = zstandard.ZstdCompressor()
    payloads = [
        compressor.compress(
            b"".join(column[start:stop].tobytes() for column in columns)
        )
        for start, stop in pairwise(lengths_to_offsets(counts).tolist())
    ]
    return pa.table(
        {
            "recipient": unique_recipients.astype(np.int64),
            "sender": np.full(len(payloads), sender, np.int64),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_messages(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise ``messages``, returning each record's sender and the records."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = [
        decompressor.decompress(payload) for payload in messages["records"].to_pylist()
    ]
    counts = [len(payload) // record_dtype.itemsize for payload in payloads]
    records = np.empty(sum(counts), record_dtype)
    for name, (field_dtype, offset) in record_dtype.fields.items():
        stop = offset + field_dtype.itemsize
        chunks = (
            payload[offset * n : stop * n]
            for payload, n in zip(payloads, counts, strict=True)
        )
        records[name] = np.frombuffer(b"".join(chunks), field_dtype)
    return np.repeat(messages["sender"].to_numpy(), np.array(counts, np.int64)), records
