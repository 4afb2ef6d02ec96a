from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

longs = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)
pair_lists = st.lists(st.tuples(longs, st.integers(min_value=-5, max_value=5)), min_size=0, max_size=60)


def java_like_long(text: str):
    """Brute-force model of a strict 64-bit decimal parser (any Unicode decimal digit counts by value)."""
    import unicodedata

    if not text:
        return None
    sign, body = (text[0], text[1:]) if text[0] in "+-" else ("", text)
    if not body:
        return None
    digits = []
    for ch in body:
        if unicodedata.category(ch) != "Nd":
            return None
        digits.append(str(unicodedata.decimal(ch)))
    value = int("".join(digits)) * (-1 if sign == "-" else 1)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def java_like_pair(line: str):
    parts = line.split("\t")
    if len(parts) > 1:
        while parts and parts[-1] == "":
            parts.pop()
    if len(parts) < 2:
        return None
    k, v = java_like_long(parts[0]), java_like_long(parts[1])
    return None if k is None or v is None else (k, v)


alphabet = st.sampled_from(["0", "1", "7", "9", "-", "+", " ", "\t", "\t", "\r", ".", "a", "٣", "１", "𝟙", "e"])
number_text = st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str)
line_text = st.one_of(
    st.lists(alphabet, max_size=12).map("".join),
    st.tuples(number_text, number_text, st.sampled_from(["", "\t", "\tx", "\t\t"])).map(lambda t: f"{t[0]}\t{t[1]}{t[2]}"),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, min_size=1, max_size=40))
@example(["0\t𝟙"])
def test_pair_parsing_matches_brute_force_model(spark, lines):
    from lineforge.operators.pairs import split_pairs

    df = spark.createDataFrame(list(enumerate(lines)), "id int, line string")
    valid, invalid = split_pairs(df, keep=("id",))
    got_valid = {r.id: (r.k, r.v) for r in valid.collect()}
    got_invalid = {r.id for r in invalid.collect()}
    for i, line in enumerate(lines):
        expected = java_like_pair(line)
        if expected is None:
            assert i in got_invalid and i not in got_valid, line
        else:
            assert got_valid.get(i) == expected, line


line_chars = st.sampled_from(["a", "1", "\t", " ", "é", "€", "𝟙", "x"])
text_files = st.lists(
    st.tuples(st.lists(st.lists(line_chars, max_size=30).map("".join), min_size=1, max_size=40),
              st.booleans(), st.booleans()),
    min_size=1, max_size=3)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text_files, st.integers(min_value=64, max_value=2048), st.integers(min_value=1, max_value=50))
def test_line_offsets_match_brute_force(spark, tmp_path_factory, files, split_bytes, batch_rows):
    from lineforge.sources.text import read_lines_with_offsets

    root = tmp_path_factory.mktemp("offsets")
    expected = []
    for i, (lines, crlf, final_newline) in enumerate(files):
        ending = "\r\n" if crlf else "\n"
        text = ending.join(lines) + (ending if final_newline else "")
        (root / f"f{i}.txt").write_bytes(text.encode("utf-8"))
        pos = 0
        for j, line in enumerate(lines):
            if j == len(lines) - 1 and not final_newline and line == "" and len(lines) > 1:
                break
            if not (j == len(lines) - 1 and line == "" and not final_newline and len(lines) == 1):
                expected.append((f"f{i}.txt", pos, line))
            pos += len(line.encode("utf-8")) + len(ending)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        rows = read_lines_with_offsets(spark, str(root)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = sorted((r.path.rsplit("/", 1)[1], r.offset, r.line) for r in rows)
    assert got == sorted(expected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text_files, st.integers(min_value=64, max_value=2048), st.integers(min_value=1, max_value=50))
def test_selected_line_offsets_match_brute_force(spark, tmp_path_factory, files, split_bytes, batch_rows):
    from pyspark.sql import functions as F

    from lineforge.sources.text import offsets_of_selected_lines, read_lines_with_offsets, strip_cr

    root = tmp_path_factory.mktemp("selected")
    for i, (lines, crlf, final_newline) in enumerate(files):
        ending = "\r\n" if crlf else "\n"
        (root / f"f{i}.txt").write_bytes((ending.join(lines) + (ending if final_newline else "")).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        every = read_lines_with_offsets(spark, str(root)).collect()
        line = strip_cr(F.col("value"))
        chosen = offsets_of_selected_lines(spark, str(root), line.contains("x"), line).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = sorted((r.path, r.offset, r.line) for r in every if "x" in r.line)
    assert sorted((r.path, r.offset, r.line) for r in chosen) == expected
