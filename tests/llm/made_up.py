"""Made-up documents for the corpus tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, verdict string"


def words(seed: int, n: int, letters: str = "abcdefghijklmnop") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(n)]


def documents(spark, texts, langs=None, sources=None):
    """Documents whose extra columns have names that the jobs use themselves."""
    rows = [(k, t, (langs or {}).get(k), (sources or {}).get(k), None, "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, unusual and very long texts."""
    prose = " ".join(words(1, 300))
    return [None, "", " \n\t ", "one", prose, prose, "é ß 漢字 ▁ \U0001F600 " * 5, "ab " * 3000, "x" * 70_000,
            "\r\n\r\n" + prose.upper(), " ".join(words(2, 40_000)), "a\x0bb\x0cc\x85d e f g h i j k l"]
