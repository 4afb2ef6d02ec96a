"""Licence scan: which licence wording a document carries.

Document and templates are read as lower-case words.  Every run of consecutive words is
compared with every template by the Dice coefficient of their sets of word pairs, so a
notice inside a sentence is found as well as a licence of many paragraphs inside a longer
document.  A run can reach a threshold only if it holds most of a template's pairs, so
templates with too few pairs in the whole document are passed over.

Null and empty texts carry no licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lineforge.llm.licence_notices import NOTICES

MIN_SCORE = 0.8
_WORD = re.compile(r"[^\W_]+")


def word_pairs(text: str) -> list[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:], strict=False))


class PairRuns:
    """The word pairs of one document, for scoring runs of them."""

    def __init__(self, pairs: list[tuple[str, str]]):
        self.codes: dict[tuple[str, str], int] = {}
        self.pairs = np.array([self.codes.setdefault(pair, len(self.codes)) for pair in pairs])
        # Where each pair stands before and after, if it does.
        order = np.argsort(self.pairs, kind="stable")
        again = np.flatnonzero(self.pairs[order[1:]] == self.pairs[order[:-1]])
        self.before, self.after = np.full(len(pairs), -1), np.full(len(pairs), len(pairs))
        self.before[order[again + 1]], self.after[order[again]] = order[again], order[again + 1]

    def best_score(self, template: set[tuple[str, str]], most: int) -> float:
        """The highest Dice coefficient of a run of at most ``most`` different pairs with the template."""
        held = np.zeros(len(self.codes), bool)
        held[[self.codes[pair] for pair in template if pair in self.codes]] = True
        hits, best = held[self.pairs], 0.0
        # A best run starts with a pair of the template, and needs that pair only once.
        for start in np.flatnonzero(hits).tolist():
            span, last = most + 1, int(self.after[start])
            while True:
                end = min(start + span, last)
                new = self.before[start:end] < start
                size = np.cumsum(new)
                if end == last or size[-1] > most:
                    break
                span *= 2
            common = np.cumsum(new & hits[start:end])
            best = max(best, float((2 * common / (size + len(template))).max()))
            if best == 1:
                break
        return best


class Templates:
    """All licence wordings, found by the word pairs they hold."""

    def __init__(self, notices: dict[str, list[str]], min_score: float):
        self.min_score = min_score
        self.names = [name for name, texts in notices.items() for _ in texts]
        self.sets = [set(word_pairs(text)) for texts in notices.values() for text in texts]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, pairs in enumerate(self.sets):
            for pair in pairs:
                self.holders.setdefault(pair, []).append(i)
        # Dice = 2c / (a + b) with c <= min(a, b) bounds both the common pairs and the size of a run.
        reach = (2 - min_score) / min_score
        self.least = [len(s) / reach - 1e-6 for s in self.sets]
        self.most = [int(len(s) * reach + 1e-6) for s in self.sets]

    def scores(self, text: str) -> dict[str, float]:
        """The licences of a text that reach the threshold, with their best scores."""
        pairs = word_pairs(text)
        common = [0] * len(self.sets)
        for pair in self.holders.keys() & set(pairs):
            for i in self.holders[pair]:
                common[i] += 1
        found: dict[str, float] = {}
        near = [i for i, n in enumerate(common) if n and n >= self.least[i]]
        runs = PairRuns(pairs) if near else None
        for i in near:
            if found.get(self.names[i]) != 1 and (score := runs.best_score(self.sets[i], self.most[i])) >= self.min_score:
                found[self.names[i]] = max(score, found.get(self.names[i], 0))
        return found


def find_licences(docs: DataFrame, notices: dict[str, list[str]] | None = None, min_score: float = MIN_SCORE,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, licences)``: for every document its licences with their best scores, best first, ties by name."""
    notices = notices or NOTICES
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices, min_score)
        for batch in batches:
            found = []
            for value in batch.column("text").to_pylist():
                scores = templates.scores(value or "")
                found.append([{"licence": n, "score": s} for n, s in sorted(scores.items(), key=lambda x: (-x[1], x[0]))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64())])))],
                names=["doc_id", "licences"])

    return source.mapInArrow(
        run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, licences array<struct<licence:string,score:double>>")
