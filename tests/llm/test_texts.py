"""Tokens, quality, near copies, phrases and licences over small made-up texts."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from samples import TEXTS, prose

from lineforge.llm import byte_bpe, licences, phrase_index, quality_classifier, quality_rules, simhash


def test_tokens_match_another_encoder_and_decode_to_the_text(docs, ranks_path):
    import tiktoken

    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    encoded = byte_bpe.encode(docs, ranks_path, keep=("text",), offsets=True)
    for row in byte_bpe.decode(encoded, ranks_path).collect():
        text = row.text or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.offsets == np.cumsum([0, *[len(other.decode_single_token_bytes(i)) for i in row.ids]])[:-1].tolist()


def test_quality_rules_follow_their_group(spark):
    rows = [(i, " ".join(f"word{(i * 31 + j) % 997}" for j in range(60)), "en", "a") for i in range(500)]
    rows += [(900, " | ".join(f"word{j}" for j in range(60)), "en", "a"), (901, "spam " * 60, "en", "a"), (902, None, None, None)]
    rated = quality_rules.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = {r.doc_id: (r.base_failed, r.kept) for r in rated.collect()}
    assert all(found[i] == (False, True) for i in range(500))
    assert found[900] == (False, False) and found[901] == (True, False) and found[902] == (True, False)


def test_quality_rules_judge_no_language_by_others(spark):
    # Made-up documents: much English, a little Hindi, and a small group of its own kind with one odd text.
    hindi = "हिन्दी में लिखी हुई किताबें बच्चों की पढ़ाई के लिए बहुत अच्छी होती हैं".split()
    rows = [(i, " ".join(f"word{(i * 31 + j) % 997}" for j in range(60)), "en", "a") for i in range(500)]
    rows += [(1000 + i, " ".join(f"{hindi[(i + j * j) % 14]}{hindi[j % 13]}" for j in range(40)), "hi", "a") for i in range(5)]
    rows += [(2000 + i, " | ".join(f"cell{(i * 31 + j) % 997}" for j in range(60)), "en", "tables") for i in range(60)]
    rows += [(3000, " ".join(f"{'#' * 40}{j}" for j in range(60)), "en", "tables")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rated = quality_rules.rate_documents(docs).collect()
    assert [r.doc_id for r in rated if not r.kept] == [3000]
    assert all(r.n_marks == 0 for r in rated if r.lang == "hi")


def test_quality_rules_take_clashing_columns_and_empty_tables(docs):
    assert quality_rules.rate_documents(docs).count() == len(TEXTS)
    assert quality_rules.rate_documents(docs.limit(0)).count() == 0


def test_classifier_learns_held_out_rows_and_not_noise(spark):
    rows = [(i, " ".join(f"{'#' * (i % 2)}word{(i * 31 + j) % 997}" for j in range(40))) for i in range(400)]
    inputs = quality_classifier.with_inputs(spark.createDataFrame([*rows, (999, None)], "doc_id long, text string"))
    label = (1 - F.col("doc_id") % 2).cast("int")
    model = quality_classifier.fit(inputs.where("doc_id < 300").withColumn("label", label))
    scores = {r.doc_id: r.score for r in quality_classifier.score(inputs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(300, 400)) and 0 <= scores[999] <= 1
    # Random labels can't be guessed for rows that took no part.
    noisy = inputs.withColumn("label", (F.xxhash64("doc_id") % 2 == 0).cast("int"))
    noise = quality_classifier.fit(noisy.where("doc_id < 300"))
    guesses = quality_classifier.score(inputs, noise).join(noisy.where("doc_id between 300 and 399"), "doc_id").collect()
    assert sum((r.score > 0.5) == (r.label == 1) for r in guesses) < 75
    nothing = quality_classifier.fit(inputs.limit(0).withColumn("label", F.lit(1)))
    assert quality_classifier.score(inputs, nothing).count() == 401


def test_near_copies_match_all_pairs(docs):
    prints = [(i, simhash.text_fingerprint((t or "").encode(), 3) % (1 << 64)) for i, t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        for a, b in combinations(range(len(prints)), 2):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    want = []
    for n, (doc_id, _) in enumerate(prints):
        ids = [i for (i, _), g in zip(prints, group, strict=True) if g == group[n] and i is not None]
        want.append((str(doc_id), str(min(ids, default=None))))
    got = [(str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got) == sorted(want)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_tree_search_finds_every_link():
    values = np.random.default_rng(3).integers(0, 1 << 12, 300).astype(np.uint64)
    values = np.unique(values)
    found = {(n, int(q)) for n, near in simhash.BKTree(values).within(values, 2) for q in near}
    assert found == {(a, b) for a in range(len(values)) for b in range(len(values)) if int(values[a] ^ values[b]).bit_count() <= 2}


def test_exact_and_near_phrases(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    rows = [(1, "x " + item.upper() + " y"), (2, item.replace(" delta", ", new delta")), (3, None), (4, "short item!"), (5, "alpha")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    exact = {r.doc_id: sorted({m.item_id for m in r.matches}) for r in phrase_index.find_phrases(docs, items).collect()}
    assert exact == {1: ["1"], 2: [], 3: [], 4: ["2"], 5: []}
    near = {r.doc_id: bool(r.matches) for r in phrase_index.find_phrases(docs, items, slop=1).collect()}
    assert near == {1: True, 2: True, 3: False, 4: True, 5: False}
    assert phrase_index.find_phrases(docs, items.limit(0)).where(F.size("matches") > 0).count() == 0


def test_licences(spark):
    rows = [(1, "text\nReleased under the MIT License\nmore text"), (2, "\n".join(licences.NOTICES["ISC"])), (3, None), (4, "the mit")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [x.licence for x in r.licences] for r in found} == {1: ["MIT"], 2: ["ISC"], 3: [], 4: []}


def test_licences_inside_longer_texts(spark):
    mit, gpl = licences.NOTICES["MIT"][2], licences.NOTICES["GPL-3.0"][1]
    parts = mit.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    assert parts.count("\n\n") == 2
    # Made-up documents around real licence wordings.
    rows = [(1, f"{prose(51, 900)}\n\nMIT License\n\nCopyright 2020 Acme\n\n{parts}\n\n{prose(52, 900)}"),
            (2, prose(53, 300) + "\n" + gpl.replace("version. This", "version.\n\nThis") + "\n" + prose(54, 300)),
            (3, "Copyright 2020 Acme Inc. All rights reserved."), (4, "This project is released under the MIT License."),
            (5, prose(55, 500) + licences.NOTICES["GPL-3.0"][-1] + prose(56, 500)), (6, "under the mit " * 5000), (7, "all their rights are reserved")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    best = {r.doc_id: (r.licences[0].licence, r.licences[0].score) if r.licences else None for r in found}
    assert best == {1: ("MIT", 1), 2: ("GPL-3.0", 1), 3: ("all rights reserved", 1), 4: ("MIT", 1), 5: ("GPL-3.0", 1), 6: None, 7: None}


def test_loose_phrases_stay_inside_their_document(spark):
    rows = [(1, "x y alpha"), (2, "beta z"), (3, "alpha so beta"), (4, "one two alpha one beta")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("i", "alpha beta")], "item_id string, text string")
    found = {r.doc_id: len(r.matches) for r in phrase_index.find_phrases(docs, items, slop=2).collect()}
    assert found == {1: 0, 2: 0, 3: 1, 4: 1}
