"""Byte-level BPE: texts to token ids and back, over Arrow batches.

A byte-level vocabulary spells tokens over an alphabet of 256 printable characters, one
per byte value.  Encoding maps bytes to that alphabet and merges pairs by rank, which the
tokenizers library does; decoding maps the characters of the joined tokens back to bytes,
so a character that was split over several tokens comes back whole.

Null and empty texts have no tokens.  No special tokens are added, and their spellings
inside a text are ordinary text.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineforge.llm.staging import row_chunks

# How texts are cut before merging; merges never cross these pieces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CHUNK_BYTES = 4 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    out, spare = [], 0x100
    for byte in range(256):
        if byte in printable:
            out.append(chr(byte))
        else:
            out.append(chr(spare))
            spare += 1
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as fh:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in fh if line.strip())}


def merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``: merge its bytes by rank until two parts are left."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [(ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
        _, i = min(candidates)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The definition of a tokenizers BPE model with these ranks as ids."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = byte_characters()
    spell = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [merge_pair(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={spell[t]: r for t, r in ranks.items()},
                                     merges=[(spell[a], spell[b]) for a, b in merges]))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer.to_str()


class Encoder:
    """Encodes texts with a memory of the words already met.

    A space between two characters that are not white space always begins a new piece, so
    texts are cut there and each distinct word is encoded once.  Texts in which a space
    meets other white space are encoded whole and not remembered.
    """

    # Bytes that remembered words may take, and what an entry takes besides its characters.
    MOST_BYTES = 64 << 20
    ENTRY_BYTES = 250

    def __init__(self, definition: str):
        import re

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.size = 0
        self.mixed_space = re.compile(r" \s|\s ")

    def _encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for start in range(0, len(texts), 4096):
            encoded = self.tokenizer.encode_batch_fast(texts[start:start + 4096], add_special_tokens=False)
            out.extend(np.array(e.ids, "<u4").tobytes() for e in encoded)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = [i for i, text in enumerate(texts) if self.mixed_space.search(text)]
        out = dict(zip(whole, self._encode([texts[i] for i in whole]), strict=True))
        for i, text in enumerate(texts):
            if i not in out:
                first, *rest = text.split(" ")
                words = ([first] if first else []) + [" " + word for word in rest]
                if self.size > self.MOST_BYTES:
                    self.known, self.size = {}, 0
                new = list({word for word in words if word not in self.known})
                self.known.update(zip(new, self._encode(new), strict=True))
                self.size += sum(map(len, new)) + len(new) * self.ENTRY_BYTES
                out[i] = b"".join(map(self.known.__getitem__, words))
        return [out[i] for i in range(len(texts))]


class Decoder:
    """Turns ids back into the bytes they spell."""

    def __init__(self, spelled: list[str]):
        byte_of = {letter: byte for byte, letter in enumerate(byte_characters())}
        self.tokens = [bytes(byte_of[c] for c in token) for token in spelled]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()])


def spelled_tokens(ranks: dict[bytes, int]) -> list[str]:
    """Every token over the printable alphabet, at the place of its rank."""
    letters = byte_characters()
    spelled = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = "".join(letters[b] for b in token)
    return spelled


def id_array(ids: list[bytes]) -> pa.Array:
    """Packed ids as an Arrow array of integer lists."""
    offsets = np.concatenate([[0], np.cumsum([len(one) // 4 for one in ids], dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
           offsets: bool = False, packed: bool = False, decoded: bool = False) -> DataFrame:
    """Token ids of every text: the ``keep`` columns, ``ids`` and, on request, further columns.

    ``offsets`` holds the byte of the UTF-8 text at which each token begins, ``packed_ids`` the
    ids as bytes (see :func:`with_packed_ids`) and ``decoded`` the bytes that the ids spell.
    All come from one pass, so a task needs one Python process.
    """
    ranks = read_ranks(ranks_path)
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(tokenizer_json(ranks))
    spelled = context.broadcast(json.dumps(spelled_tokens(ranks))) if decoded else None
    lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    source = docs.select(*keep, docs[text].alias("__text"))
    id_list = T.ArrayType(T.IntegerType(), False)
    asked = [("ids", id_list, True), ("offsets", id_list, offsets), ("packed_ids", T.BinaryType(), packed), ("decoded", T.BinaryType(), decoded)]
    schema = T.StructType([*(source.schema[name] for name in keep), *(T.StructField(name, kind) for name, kind, wanted in asked if wanted)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(definition.value)
        decoder = Decoder(json.loads(spelled.value)) if decoded else None
        for batch in row_chunks(batches, "__text", CHUNK_BYTES):
            ids = encoder.encode([value or "" for value in batch.column("__text").to_pylist()])
            columns = [batch.column(name) for name in keep] + [id_array(ids)]
            if offsets:
                starts = [np.concatenate([[0], np.cumsum(lengths[np.frombuffer(one, "<u4")])[:-1]]).astype("<i4").tobytes()
                          if one else b"" for one in ids]
                columns.append(id_array(starts))
            if packed:
                columns.append(pa.array(ids, pa.binary()))
            if decoded:
                columns.append(pa.array([decoder.decode(np.frombuffer(one, "<u4")) for one in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a ``decoded`` column: the bytes that its token ids spell."""
    spelled = encoded.sparkSession.sparkContext.broadcast(json.dumps(spelled_tokens(read_ranks(ranks_path))))
    kept = [f for f in encoded.schema if f.name != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(json.loads(spelled.value))
        for batch in batches:
            texts = [decoder.decode(np.frombuffer(one, "<u4")) for one in packed_ids(batch.column(ids))]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(texts, pa.binary())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def packed_ids(column: pa.Array) -> list[bytes]:
    """Each row's ids as little-endian unsigned 32-bit integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    ends = (4 * np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def with_packed_ids(encoded: DataFrame) -> DataFrame:
    """``encoded`` with ``packed_ids``: its ids as bytes, for digests and binary files."""

    @F.arrow_udf(T.BinaryType())
    def pack(ids: pa.Array) -> pa.Array:
        return pa.array(packed_ids(ids), pa.binary())

    return encoded.withColumn("packed_ids", pack("ids"))
