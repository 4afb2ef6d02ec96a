"""Made-up documents that the tests share."""


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    return " ".join(f"w{(seed * 7919 + i * 104729) % 99991}" for i in range(words))


# Made-up rows: nulls, empty, blank and long texts, exact and near copies, repeated rows and ids.
SHARED = prose(1, 90)
TEXTS = [
    (1, prose(2, 60) + " " + SHARED), (2, SHARED + " " + prose(3, 60)), (3, prose(2, 60) + " " + SHARED),
    (4, None), (5, ""), (6, " \t\n"), (7, "ein kurzer Täxt"), (8, "loop " * 300), (9, prose(4, 30000)),
    (10, prose(5, 40) + " " + prose(4, 30000)[5000:9000]), (11, "same row"), (11, "same row"), (12, prose(6, 200)),
    (13, prose(6, 199) + " changed"), (None, prose(7, 100)), (None, prose(8, 100)), (14, "\u2028 é\U0001F600" * 50), (15, "a\nb\na\n\na")]
