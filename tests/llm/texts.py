"""Small made-up documents for the tests of the text operators."""

import random
import re

WORDS = "amber bridge cloud drift ember field grain harbor island jungle kettle lantern meadow needle orchard pebble quartz river".split()


def sentence(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words)]


def words_of(text: str | None) -> list[str]:
    """Plain statement of what counts as a word: digits, letters and all non-ASCII characters."""
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def documents(spark, texts, **columns):
    """Documents numbered from 1, with further columns whose names the operators use inside."""
    rows = [(i, t, 7, "x") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, node long, bucket string")
