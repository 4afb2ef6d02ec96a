"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of
the document's word shingles.  Two documents are linked if their fingerprints differ in
at most ``radius`` bits, and linked documents form groups.

Equal fingerprints are one row from the start, so a text copied any number of times costs
no more than one.  The distinct ones are searched in shards: with the bits cut into
``radius + 2`` blocks, two fingerprints within the radius agree on at least two blocks, so
every pair of blocks makes shards of the fingerprints that agree there.  Each shard gets a
BK-tree in the task that holds it, and leaves only a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineforge.llm.components import connected_components
from lineforge.llm.staging import stage, utf8_values

SEED = 42


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 if it has no words."""
    import xxhash

    words = text.lower().split()  # of bytes: only A-Z change, and only ASCII white space parts
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist(), strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text counts as empty."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(value, shingle_words) for value in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return source.mapInArrow(run, schema)


class BKTree:
    """Integers under Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        # Insert all values level by level: those that reach a node part by distance,
        # and the first of each part becomes the child on that edge.
        pending = [(0, np.arange(1, len(values)))] if len(values) else []
        while pending:
            node, rest = pending.pop()
            far = np.bitwise_count(values[rest] ^ values[node])
            for edge in np.unique(far).tolist():
                part = rest[far == edge]
                self.children[node][edge] = int(part[0])
                if len(part) > 1:
                    pending.append((int(part[0]), part[1:]))

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node, the indices of the queries within ``radius`` of it, where there are any."""
        pending = [(0, np.arange(len(queries)))] if len(self.values) else []
        while pending:
            node, asking = pending.pop()
            far = np.bitwise_count(queries[asking] ^ self.values[node]).astype(np.int64)
            if (near := asking[far <= radius]).size:
                yield node, near
            for edge, child in self.children[node].items():
                if (on := asking[np.abs(far - edge) <= radius]).size:
                    pending.append((child, on))


def shard_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between distinct fingerprints, as index pairs."""
    label, links = np.arange(len(values)), []
    for node, near in BKTree(values).within(values, radius):
        apart = np.unique(label[near])
        if len(apart) > 1:
            links.extend((int(other), int(label[node])) for other in apart if other != label[node])
            label[np.isin(label, apart)] = apart[0]
    return links


def block_masks(radius: int) -> list[int]:
    """The bits of every pair of blocks, as signed 64-bit masks."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if (m := a | b) >> 63 else m for a, b in combinations(blocks, 2)]


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``radius`` bits, directly or over others."""
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(block_masks(radius))])).alias("shard")
    members = (distinct.select("fingerprint", shards).select("shard.pair", "shard.bits", "fingerprint")
               .repartition("pair", "bits").sortWithinPartitions("pair", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # the last shard of a batch may go on in the next
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.vstack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
                held = np.hstack([held, rows])
            if not held.shape[1]:
                continue
            begins = np.flatnonzero(np.r_[True, (held[:2, 1:] != held[:2, :-1]).any(axis=0)])
            ends = np.r_[begins[1:], held.shape[1]]
            if batch is not None:
                begins, ends, kept = begins[:-1], ends[:-1], begins[-1]
            else:
                kept = held.shape[1]
            links = []
            for a, b in zip(begins[ends - begins > 1].tolist(), ends[ends - begins > 1].tolist(), strict=True):
                values = held[2, a:b].view(np.uint64)
                links.extend((int(held[2, a + i]), int(held[2, a + j])) for i, j in shard_links(values, radius))
            held = held[:, kept:]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return members.mapInArrow(run, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row; the component is the smallest id in the group.

    Texts without words share the fingerprint 0 and link like any other.  Rows without an
    id belong to their group but never name it.
    """
    prints = stage(fingerprints(docs, shingle_words, doc_id, text), "simhash")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    members = connected_components(fingerprint_links(distinct, radius))
    named = (distinct.join(members, distinct.fingerprint == members.node, "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
