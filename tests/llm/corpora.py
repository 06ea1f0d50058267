"""Small made-up corpora for the tests; their words have no meaning."""

import random

SCHEMA = "doc_id long, text string, lang string, score int, node string"


def words(rng: random.Random, n: int, letters: str = "aeioulmnrst") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n)]


# Null, empty and wordless texts, a repeated row, a repeated id, one very long text, odd white
# space, and columns named like those that the operators make.
def odd_rows(first_id: int = 900) -> list[tuple]:
    long = " ".join(words(random.Random(5), 60_000))
    texts = [None, "", "   ", "!!! ...", "one", "\x00 a\tb\x1f", "日本語 テスト", long, "twice the same row", "twice the same row"]
    rows = [(first_id + i - (i == 9), text, None, 1, "x") for i, text in enumerate(texts)]
    return [*rows, (first_id, "another text with an id that is taken", "en", None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
