"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ha", "wu"],
    "bb": ["sch", "ung", "ein", "tz", "ber", "ö", "pf", "keit", "st", "ach"],
    "cc": ["жи", "ло", "ва", "ст", "ни", "ко", "ре", "ть", "мы", "да"],
}

#: Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key fingerprint group component_id bucket score label terms spans start end words hash shard slot size row order "
    "stripe count length offset ids listed_id listed_key hit_id found part digest payload original partition home rank"
).split()


def generate_text(seed: int, words: int = 80, language: str = "aa") -> str:
    rng = Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicates, an ID shared by two texts, unusual characters and a text over 1 MB."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (None, generate_text(9004)),
        (None, None),
        (9005, generate_text(9005)),
        (9005, generate_text(9005)),
        (9006, generate_text(9006)),
        (9006, generate_text(9007)),
        (-9008, "İstanbul ÀÉ 𝒳😀 x y\x00z\x1f"),
        (9009, "one"),
        (9010, generate_text(9010, words=200_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def save_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
