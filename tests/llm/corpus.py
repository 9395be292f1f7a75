"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = "key row id rank size position slot score fingerprint count word part odd.name`".split()


def random_prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop", line_words: int = 0
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )
    separators = (
        "\n" if line_words and (i + 1) % line_words == 0 else " "
        for i in range(num_words)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


EDGE_CASE_ROWS = [
    (doc_id, text, lang, source, None if text is None else len(text))
    for doc_id, text, lang, source in [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c ", "en", "web"),
        (4, "One", "en", None),
        (5, "  Two\tWORDS\n", None, "web"),
        (6, "the very same row twice", "en", "books"),
        (6, "the very same row twice", "en", "books"),
        (6, "the same id on another text", "en", "web"),
        (None, "a text without any id at all", "en", "web"),
        (None, None, None, None),
        (-7, "Ünï cödé İ 漢字 😀 é \x00 it's 1,024 <|endoftext|>", "fr", ""),
        (2**62, "12345 !!! 67", "fr", "web"),
        (8, random_prose(8, 30_000, line_words=10), "fr", "books"),
        (9, "z" * 5000, "en", "web"),
    ]
]


def with_clashing_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def documents(spark, texts, sources=None, langs=None):
    nulls = [None] * len(texts)
    rows = zip(range(len(texts)), texts, langs or nulls, sources or nulls, nulls)
    return spark.createDataFrame(list(rows), SCHEMA)
