from lineforge.plans.verify import check_sorted_output


def test_unsorted_files_are_reported(spark, tmp, make_file):
    # Two hand-written "output" files: the first is in order, the second starts below
    # the first's last line and has one descent inside.
    make_file(tmp, "out/part-00000.txt", b"1\t1\n2\t5\n3\t0\n")
    make_file(tmp, "out/part-00001.txt", b"2\t9\n4\t1\n4\t0\n5\t5\n")
    rows = sorted(check_sorted_output(spark, f"{tmp}/out").collect())
    got = [(r.file_index, r.n_rows, r.first_k, r.first_v, r.last_k, r.last_v, r.out_of_order) for r in rows]
    assert got == [(0, 3, 1, 1, 3, 0, 0), (1, 4, 2, 9, 5, 5, 2)]


def test_check_counts_descents_across_splits_and_batches(spark, tmp, make_file):
    import random

    rng = random.Random(7)
    files = []
    for i in range(3):
        pairs = sorted((rng.randint(-50, 50), rng.randint(0, 3)) for _ in range(400))
        for _ in range(5):  # a few swaps make descents, some near split boundaries
            a = rng.randrange(len(pairs) - 1)
            pairs[a], pairs[a + 1] = pairs[a + 1], pairs[a]
        files.append(pairs)
        make_file(tmp, f"out/part-{i:05d}.txt", "".join(f"{k}\t{v}\n" for k, v in pairs).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        rows = sorted(check_sorted_output(spark, f"{tmp}/out").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    previous = None
    for index, pairs in enumerate(files):
        sequence = ([previous] if previous is not None else []) + pairs
        descents = sum(1 for a, b in zip(sequence, sequence[1:]) if b < a)
        row = rows[index]
        assert (row.file_index, row.n_rows) == (index, len(pairs))
        assert (row.first_k, row.first_v, row.last_k, row.last_v) == (*pairs[0], *pairs[-1])
        assert row.out_of_order == descents
        previous = pairs[-1]
