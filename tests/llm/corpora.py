"""Synthetic test documents and reference implementations for validating the operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import EDGE_CASE_TEXTS, frame

Row = tuple[int | None, str | None]

# Column names the operators use internally.
CONFLICTING_COLUMNS = "row size shard score words spans rank count kept key block position label copies redacted".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text in which about a third of the words are stop words."""
    stop_words = "the of and to in a is that for it as was with be by on".split()
    syllables = "ba ke li mo nu ré sa te vo wi an er".split()

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(stop_words)
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choices(
            [word, word.capitalize(), f"{word}.", f"{word},"], [17, 1, 1, 1]
        )[0]

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    edited_words = text.split(" ")
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited_words)


def edge_case_rows(first_id: int = 1000) -> list[Row]:
    """Return rows covering nulls, blanks, special characters, a very long text, and duplicate rows and IDs."""
    rng = random.Random(first_id)
    dup_text, dup_id_text, null_id_text = (generate_text(rng, 60) for _ in range(3))
    texts = [
        *EDGE_CASE_TEXTS,
        "tab\tvertical\x0bfeed\x0cunit\x1fnext\x85",
        generate_text(rng, 30_000),
    ]
    duplicates = [
        (first_id - 1, dup_text),
        (first_id - 1, dup_text),
        (first_id - 2, dup_id_text),
        (first_id - 2, "another text"),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicates,
        (None, null_id_text),
        (None, None),
        (-(2**62), "far"),
        (2**62, "far"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' own."""
    df = frame(
        spark,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
        *rows,
    )
    return df.repartition(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
