"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.frames import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node key size count row cut origin position index file first place part rest target resident"
    " content copies anchor start end matches cohort host outline payload digest refers_to draw"
    " epoch space _bucket _slice"
).split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra se ti vu wa zé ño".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate deterministic text from pseudo-words mixed with frequent stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(("the", "of", "and", "to", "in"))
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return stem + rng.choice(("", "", "", "", "", ",", "."))

    return " ".join(generate_word() for _ in range(num_words))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = create_small_dataframe(spark, rows, schema)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
