"""Shared helpers for corpus operators: word patterns, row keys, materialisation and size-aware broadcasts."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName
from holdfast.llm.buffers import SLICE_BYTES
from holdfast.operators.joins import fits_broadcast
from holdfast.sources.files import fresh_folder

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key(content: ColumnOrName | None = None) -> Column:
    """Build a key from the id and a hash of the text or ``content``, to distinguish rows with null or duplicate ids."""
    return F.concat_ws(
        ":", "doc_id", F.xxhash64(text_or_empty() if content is None else content)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once per row even if the body uses it inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def low_footprint_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that cleans up shuffle files after each write and limits the Arrow batch size sent to Python."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    }
    return session_settings(spark, settings)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back. Unlike checkpoints, this allows column pruning."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    with low_footprint_writes(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` allows it. Otherwise joins fall back to a shuffle."""
    return F.broadcast(df) if fits_broadcast(df) else df


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the rows whose key is (``"semi"``) or is not (``"anti"``) in the ``row_key`` column of ``keys``."""
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return keyed_docs.join(
        broadcast_if_small(keys.select("row_key")), "row_key", how
    ).select("row.*")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary[T](
    spark: SparkSession, path: str, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file (1-2 MB) and return a getter that tasks call to lazily apply ``build`` to it.

    Python workers cache broadcast values across tasks, so each worker builds the object only once.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["file"])
        return cache["built"]

    return get_or_build
