"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.sources.local import create_local_df

_SYLLABLES = "ba ko mi ru té sha no ül ve da pli ño".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version",
    "_version",
    "_found",
    "_source",
    "key",
    "line",
    "row",
    "span",
    "a.b",
)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Return random words."""
    return rng.choices(VOCABULARY, k=count)


def random_text(rng: random.Random, count: int) -> str:
    """Return a line of random words."""
    return " ".join(random_words(rng, count))


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with up to `n_replacements` words replaced at random."""
    words = text.split(" ")
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal names."""
    docs = create_local_df(spark, list(rows), "doc_id long, text string")
    return docs.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that the conflicting columns added by `make_corpus` are unchanged."""
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
