"""The stages of the corpus pipeline over small made-up documents with missing and repeated ids."""

import corpus_pipeline
from pyspark.sql import functions as F
from samples import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], COLUMNS).repartition(3)


def found(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_near_copy_stays_and_no_other_row_goes(spark):
    one, two, three = (prose(seed, 80) for seed in (21, 22, 23))
    rows = [(1, one), (5, one), (5, two), (None, one), (None, three), (7, three + "\n"), (8, "repeated row"), (8, "repeated row"), (9, None)]
    docs = table(spark, rows)
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert found(kept) == sorted([(1, one), (5, two), (7, three + "\n"), (8, "repeated row"), (9, None)], key=str)


def test_only_rows_with_a_benchmark_phrase_go(spark, tmp_path):
    item = prose(31, 12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "so " + item), (1, prose(32, 50)), (None, item + " then"), (None, prose(33, 50)), (2, None), (3, "")]
    kept = corpus_pipeline.drop_benchmark_documents(spark, table(spark, rows), str(tmp_path))
    assert found(kept) == sorted([rows[1], rows[3], rows[4], rows[5]], key=str)


def test_shared_passages_go_and_texts_stay_valid(spark):
    shared = "é" + prose(41, 70) + "é"
    rows = [(1, prose(42, 30) + shared + prose(43, 30)), (2, prose(44, 30) + shared), (None, prose(45, 90)), (4, None)]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, table(spark, rows), "").collect()}
    assert cut[1].text == prose(42, 30) + prose(43, 30) and cut[1].n_chars == len(cut[1].text)
    assert cut[2].text == prose(44, 30) and cut[None].text == prose(45, 90)


def test_replacement_characters_and_other_columns_stay(spark):
    shared = prose(51, 70)
    rows = [(i, f"{prose(52 + i, 30)} \ufffd {shared} \ufffdé") for i in range(2)]
    docs = table(spark, rows).withColumn("kept_bytes", F.lit("mine")).withColumn("removed_spans", F.lit(3))
    for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect():
        assert row.text.startswith(prose(52 + row.doc_id, 30)) and shared not in row.text
        assert (row.kept_bytes, row.removed_spans) == ("mine", 3)
    once = table(spark, [(i, prose(54, 60) + "\ufffd" * (i + 1) + prose(56 + i, 30) + "\ufffd") for i in range(2)])
    assert all(row.text.endswith(prose(56 + row.doc_id, 30) + "\ufffd") for row in corpus_pipeline.cut_repeated_passages(spark, once, "").collect())


def test_passages_are_measured_in_words(spark):
    # Made-up passages: 51 short words, 50 short words, and 40 long ones.
    short, fewer = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    long = " ".join(f"longword{i}" for i in range(40))
    assert len(short) < 250 < len(long)
    rows = [(2 * n + i, f"{prose(60 + 2 * n + i, 30)} {part} {prose(80 + 2 * n + i, 30)}") for n, part in enumerate((short, fewer, long)) for i in (0, 1)]
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, table(spark, rows), "").collect()}
    assert all(short not in cut[i] and len(cut[i]) < len(rows[i][1]) - len(short) + 1 for i in (0, 1))
    assert all(cut[i] == rows[i][1] for i in range(2, 6))


def test_whole_run_keeps_clean_documents_and_their_tokens(spark, tmp_path, ranks_path):
    rows = [(i, prose(100 + i, 120)) for i in range(30)] + [(90, prose(100, 120)), (91, "too short"), (92, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(101, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == [0, *range(2, 30)]
    assert all(r.round_trip and r.n_tokens == len(r.ids) > 0 for r in result)
