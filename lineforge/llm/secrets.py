"""Secrets in texts: fixed patterns, and random-looking strings found by character Markov models.

The patterns find values assigned to a name such as ``password``, access key ids and long
hexadecimal strings.  Two first-order Markov models over characters add what has no fixed
form: one is trained on random strings, one on ordinary identifiers, and a string is
reported if its log-likelihood ratio is high enough.

Null and empty texts hold no secrets.  Texts are read whole.  Spans count characters (code
points), end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineforge.llm.staging import row_chunks

# Each kind: its pattern, the group that holds the secret, and that group's least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

# Strings that the models judge, and the least log-likelihood ratio of a random one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEAST_RATIO = 20.0
# How many steps the frequencies of single characters count for.
PRIOR_STEPS = 5.0

SPAN = T.StructType([T.StructField("kind", T.StringType(), False), T.StructField("start", T.IntegerType(), False),
                     T.StructField("end", T.IntegerType(), False)])
CHUNK_BYTES = 4 << 20

# Characters of candidates are states of their own; all others, and both ends of a string, are state 0.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1
STATE_OF = np.zeros(256, np.int64)
STATE_OF[list(ALPHABET)] = np.arange(1, STATES)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every pattern match, by start."""
    found = [(kind, m.start(), m.end()) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def transitions(text: str) -> np.ndarray:
    """Pairs of successive states of a text, with both its ends, as single numbers."""
    states = STATE_OF[np.frombuffer(f" {text} ".encode(errors="replace"), np.uint8)]
    return states[:-1] * STATES + states[1:]


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Training strings ``(text, random)``, one pair of rows per document.

    Random strings are the secrets that the patterns find and the digest of each text, which
    looks like a key.  Ordinary ones are the rest of the text, without long strings that mix
    letters and digits: these may be secrets too.
    """
    def undecided_out(m: re.Match) -> str:
        return " " if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) else m[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_chunks(batches, "__text", CHUNK_BYTES):
            texts, labels = [], []
            for whole, digest in zip(batch.column("__text").to_pylist(), batch.column("__digest").to_pylist(), strict=True):
                secrets, rest, at = [digest], [], 0
                for _, start, end in pattern_spans(whole):
                    secrets.append(re.split(r"[:=\"'\x20]", whole[start:end])[-1])
                    rest.append(whole[at:max(at, start)])
                    at = max(at, end)
                texts += [" ".join(secrets), CANDIDATE.sub(undecided_out, " ".join([*rest, whole[at:]]))]
                labels += [True, False]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(labels)], names=["text", "random"])

    whole = F.coalesce(docs[text], F.lit(""))
    digest = F.rtrim(F.base64(F.unhex(F.sha2(whole, 256))), F.lit("="))
    return docs.select(whole.alias("__text"), digest.alias("__digest")).mapInArrow(run, "text string, random boolean")


def train(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each step from one state to the next, from ``(text, random)`` strings.

    Tasks count the steps of their strings; the driver gets one number per label and pair of
    states.  Where few steps from a state were seen, the frequency of the next state counts, so
    without samples no step tells for either side.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in row_chunks(batches, "text", CHUNK_BYTES):
            for text, random in zip(batch.column("text").to_pylist(), batch.column("random").to_pylist(), strict=True):
                if text and random is not None:
                    totals[int(random)] += np.bincount(transitions(text), minlength=STATES * STATES)
        label, step = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(label == 1), pa.array(step), pa.array(totals[label, step])], names=["random", "step", "n"])

    counts = np.zeros((2, STATES * STATES))
    rows = samples.select("text", "random").mapInArrow(count, "random boolean, step long, n long")
    for row in rows.groupBy("random", "step").agg(F.sum("n").alias("n")).collect():
        counts[int(row.random), row.step] += row.n
    steps = counts.reshape(2, STATES, STATES)
    next_state = steps.sum(axis=1, keepdims=True) + 0.5
    expected = PRIOR_STEPS * next_state / next_state.sum(axis=2, keepdims=True)
    ordinary, random = np.log((steps + expected) / (steps + expected).sum(axis=2, keepdims=True))
    return random - ordinary


def find_secrets(docs: DataFrame, model: np.ndarray, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The ``keep`` columns of every document and ``secrets``: ``(kind, start, end)`` spans by start.

    Strings that a pattern already covers in part are not judged again.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(model.ravel())
    source = docs.select(*keep, F.coalesce(docs[text], F.lit("")).alias("__text"))
    schema = T.StructType([*(source.schema[name] for name in keep), T.StructField("secrets", T.ArrayType(SPAN, False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = ratios.value
        for batch in row_chunks(batches, "__text", CHUNK_BYTES):
            found = []
            for whole in batch.column("__text").to_pylist():
                spans = pattern_spans(whole)
                known = list(spans)
                for m in CANDIDATE.finditer(whole):
                    if (ratio[transitions(m[0])].sum() >= least_ratio
                            and not any(start < m.end() and m.start() < end for _, start, end in known)):
                        spans.append((RANDOM, m.start(), m.end()))
                spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
                found.append([dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans])
            secrets = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), secrets], names=schema.names)

    return source.mapInArrow(run, schema)
