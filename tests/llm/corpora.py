"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadflow.sources.tables import create_literal_df

Doc = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ren tas vu é ño 语 bri st en".split()


def prose(seed: object, words: int) -> str:
    """Generate lines of synthetic words. Texts with different seeds overlap only by chance."""
    rng = random.Random(repr(seed))
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0]
        for _ in range(words)
    ).strip()


def insulting(seed: object, words: int) -> str:
    """Generate synthetic text with three insults inserted at random positions."""
    rng = random.Random(repr(seed))
    tokens = prose(seed, words).split(" ")
    for insult in rng.sample(["dolt", "Numbskull", "oaf", "buffoon", "nitwit"], 3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def replace_random_words(text: str, seed: object, edits: int) -> str:
    """Return the text with `edits` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


# Nulls, empty and long texts, duplicate rows, duplicate IDs and min/max IDs.
EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \n\t\x0b\x0c\r "),
    (None, None),
    (None, prose("no id", 70)),
    (None, prose("no id either", 70)),
    (903, prose("repeated row", 80)),
    (903, prose("repeated row", 80)),
    (904, prose("shared id", 60)),
    (904, prose("shared id too", 60)),
    (905, prose("long", 90_000)),
    (906, "x" * 3_000),
    (907, "One"),
    (908, "😀 İstanbul ẞ\x00 é ﻿end\x85"),
    (-(2**63), prose("least id", 9)),
    (2**63 - 1, prose("greatest id", 9)),
]


def documents(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, docs, "doc_id long, text string").coalesce(
        num_partitions
    )


def write_documents(spark: SparkSession, data_dir: Path, docs: Iterable[Doc]) -> str:
    """Write the documents as a Parquet table under `data_dir` and return that directory's path."""
    documents(spark, docs).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def enumerate_docs(texts: Sequence[str | None]) -> list[Doc]:
    return list(enumerate(texts))


def utf8(text: str | None) -> bytes:
    return (text or "").encode()
