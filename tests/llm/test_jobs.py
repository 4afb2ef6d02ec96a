"""The jobs over a folder of tables against plain searches over small made-up texts."""

import base64
import re
from collections import Counter
from hashlib import sha1, sha256
from itertools import combinations

import numpy as np
import pytest
import xxhash
from samples import TEXTS, prose

from lineforge.llm import byte_bpe, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LATIN_LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = {i: t for i, t in TEXTS if i is not None} | {
    20: "A#B *$% <tag>\nA#B *$% <tag>\n\n \n \nlast", 21: "Shared WORDS " + prose(1, 30), 22: prose(2, 12) + " " + prose(9, 9) + ".", 23: " 　x",
    24: prose(30, 400), 25: prose(30, 400) + " ", 26: prose(30, 399) + " end"}
# Benchmark items: whole, short, repeated, of no word, missing and absent from the texts.
ITEMS = [(1, prose(1, 12).upper()), (2, prose(9, 9)), (3, "?!"), (4, None), (5, prose(77, 20)), (10, prose(1, 12)), (6, prose(3, 30))]
PAGES = {1: "<p>a</p>", 2: "", 3: None, 4: "<p>a</p>", 5: "é\r\n\r\nWARC/1.0\r\n", 12: "<p>a</p>"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", None, 0) for i, t in DOCS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"https://example.org/{i}", h) for i, h in PAGES.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2).write.parquet(f"{folder}/pages.parquet")
    return folder


def found(job, spark, tables):
    rows = [tuple(r) for r in job(spark, tables).collect()]
    result = {r[0]: r[1:] for r in rows}
    assert len(result) == len(rows)
    return result


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_token_digests(spark, tables, ranks_path):
    import tiktoken

    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    ids = {i: other.encode_ordinary(t or "") for i, t in DOCS.items()}
    assert found(jobs.token_digests, spark, tables) == {
        i: (len(x), digest(np.array(x, "<u4").tobytes()), digest(DOCS[i] or "")) for i, x in ids.items()}


def test_document_quality(spark, tables):
    for i, (*counts, base_failed, kept) in found(jobs.document_quality, spark, tables).items():
        text = DOCS[i] or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        repeated = {j + k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(8)}
        again = sum(bool(WORD.search(line)) and line in lines[:j] for j, line in enumerate(lines))
        assert counts == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)]
        assert base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (base_failed and kept)


def test_repeated_strings_removed(spark, tables):
    texts = {i: (t or "").encode() for i, t in DOCS.items()}
    seen = Counter(t[j:j + 400] for t in texts.values() for j in range(len(t) - 399))
    want = {}
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for j in range(len(text) - 399):
            if seen[text[j:j + 400]] > 1:
                gone[j:j + 400] = True
        kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        want[i] = (len(text), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), digest(kept))
    assert found(jobs.repeated_strings_removed, spark, tables) == want


def test_simhash_groups(spark, tables):
    prints = {}
    for i, text in DOCS.items():
        words = WORD.findall((text or "").translate(LATIN_LOWER))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in DOCS}
    for a, b in combinations(sorted(DOCS), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert found(jobs.simhash_groups, spark, tables) == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_earlier_sequences_removed(spark, tables):
    seen, want = {}, {}
    for i in sorted(DOCS):
        words = WORD.findall(DOCS[i] or "")
        gone = {j + k for j in range(len(words) - 19) if seen.setdefault(tuple(words[j:j + 20]), (i, j)) != (i, j) for k in range(20)}
        want[i] = (len(words), len(gone), digest(" ".join(w for j, w in enumerate(words) if j not in gone)))
    assert found(jobs.earlier_sequences_removed, spark, tables) == want


def test_benchmark_overlap(spark, tables):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LATIN_LOWER))

    phrases = {}
    for item, text in ITEMS:
        words = words_of(text)
        for j in range(max(len(words) - 9, 1) if words else 0):
            phrases.setdefault(tuple(words[j:j + 10]), set()).add(str(item))
    want = {}
    for i, text in DOCS.items():
        words, hit, items = words_of(text), set(), set()
        for size in {len(p) for p in phrases}:
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in phrases:
                    hit.update(range(j, j + size))
                    items |= phrases[tuple(words[j:j + size])]
        want[i] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
    assert sum(w[-1] for w in want.values()) >= 5
    assert found(jobs.benchmark_overlap, spark, tables) == want


def test_archived_pages(spark, tables):
    payloads = {i: (h or "").encode() for i, h in PAGES.items()}
    first = {p: min(i for i in payloads if payloads[i] == p) for p in payloads.values()}
    assert found(jobs.archived_pages, spark, tables) == {
        i: (len(p), base64.b32encode(sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
        for i, p in payloads.items()}


def test_scores_and_texts_cover_every_row(spark, tables):
    texts = found(jobs.page_texts, spark, tables)
    assert {i: row[1:] for i, row in texts.items()} == {1: ("a", 1), 2: ("", 0), 3: ("", 0), 4: ("a", 1), 5: ("é WARC/1.0", 10), 12: ("a", 1)}
    assert found(jobs.document_licences, spark, tables).keys() == DOCS.keys()
    secrets = found(jobs.secret_spans, spark, tables)
    assert secrets.keys() == DOCS.keys() and all(row[:4] == (0, 0, 0, digest("")) for row in secrets.values())
