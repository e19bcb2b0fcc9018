"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import create_local_df
from tests.support import data_dir

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "size",
    "score",
    "words",
    "n_words",
    "block",
    "start",
    "kept",
    "digest",
    "label",
    "place",
]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return null, empty, blank, non-ASCII and very long texts; null, negative and duplicate IDs; duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "İstanbul ǅ 𝔘𝔫𝔦 😀 漢字 é\x00x \u0085 end"),
        (9005, generate_text(40_000, 9005)),
        (9006, generate_text(70, 9006)),
        (9006, generate_text(70, 9006)),
        (9006, generate_text(70, 9007)),
        (None, generate_text(70, 9007)),
        (None, generate_text(70, 9008)),
        (None, None),
        (-9009, "one"),
        (9010, "a" * 3000),
    ]


def load_sample_docs(scale_factor: str = "sf0.01") -> list[Doc]:
    return read_table_rows("documents", ["doc_id", "text"], scale_factor)


def read_table_rows(
    name: str, columns: list[str], scale_factor: str = "sf0.01"
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir(scale_factor)}/{name}.parquet", columns=columns)
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
