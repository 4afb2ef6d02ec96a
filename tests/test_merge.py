"""Merging into a sorted output, replacing outputs safely, and looking up keys by range."""

import os
import random

import pytest
from lineforge.plans import merge
from lineforge.sources.sorted_parts import read_slice

LIMITS = [(-2**63, -2**63), (2**63 - 1, 2**63 - 1)]


def write(make_file, root, rows, bad=()):
    lines = [f"{k}\t{v}" for k, v in rows] + list(bad)
    return make_file(root, "in/a.tsv", ("\n".join(lines) + "\n" if lines else "").encode())


def sample(rng, n, hot=0.0, low=-40, high=40):
    return [(0, 7) if rng.random() < hot else (rng.randint(low, high), rng.randint(-3, 3)) for _ in range(n)]


def test_ranges_cut_parts_and_keep_equal_bounds():
    parts = [("a", 9, (0, 0), (5, 0)), ("b", 9, (5, 0), (5, 0)), ("c", 9, (8, 0), (9, 0))]
    ranges = merge.merge_ranges(parts, [(3, 0), (3, 0), (5, 0), (7, 0), (20, 0)])
    assert [r[0] for r in ranges[1:]] == sorted(r[0] for r in ranges[1:])
    slices = [(r[1], r[3], r[4]) for r in ranges if r[1]]
    for name in "abc":  # the slices of a part follow each other without a gap
        own = [(start, end) for part, start, end in slices if part == name]
        assert own[0][0] is None and own[-1][1] is None
        assert all(a[1] == b[0] for a, b in zip(own, own[1:], strict=False))


def test_slices_begin_and_end_at_any_pair(spark, tmp, make_file):
    rows = sorted(sample(random.Random(3), 80))
    path = make_file(tmp, "part-00000", "".join(f"{k}\t{v}\n" for k, v in rows).encode())
    for start in [None, (-99, 0), *rows[::7], (99, 0)]:
        for end in [None, (-99, 0), *rows[::11], (99, 0)]:
            got = [pair for k, v in read_slice(path, os.path.getsize(path), start, end) for pair in zip(k.tolist(), v.tolist(), strict=True)]
            assert got == [r for r in rows if (start is None or r >= start) and (end is None or r < end)]
