"""A text quality classifier based on two compression dictionaries.

One zstandard dictionary is trained on good text and one on bad. A text compresses better with the dictionary of its
own class, so the main feature is the normalised difference between the two compressed sizes. Long or repetitive texts
partly act as their own dictionary, which changes how informative that difference is. The logistic regression that maps
it to a probability therefore also uses length and compression ratio as features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.buffers import slice_text_batches
from holdfast.llm.corpus import let, materialize, select_texts

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 2**10
# Sampled texts are split into chunks of at most this size for dictionary training.
CHUNK_BYTES = 4 * 2**10
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    intercept: float
    weights: tuple[float, ...]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_pieces: int = 8000,
    seed: int = 42,
) -> CompressionModel:
    """Train the classifier on ``labels`` (``doc_id`` and ``quality``, where 1 is good and 0 is bad).

    At most ``max_examples`` labelled documents are sampled by a seeded hash. Half train the dictionaries and the rest
    calibrate the score; duplicate texts always land in the same split. The dictionaries are trained on full texts split
    into chunks. If there are more than ``max_pieces`` chunks, that many are sampled from all positions in the texts.

    Null ids, other label values and ids with conflicting labels are ignored, and a duplicate id counts once. With no
    labels, every score is 0.5.
    """
    label = F.col("quality").cast("int")
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    mean_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled = select_texts(docs).join(
        F.broadcast(valid_labels.orderBy(sample_key, "doc_id").limit(max_examples)),
        "doc_id",
    )
    examples = materialize(
        sampled.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "examples"
    )

    in_dict_split = F.pmod(F.xxhash64(F.lit(seed), "text"), 2) == 0
    chunks = sorted(
        materialize(
            _chunk_examples(examples.filter(in_dict_split), seed)
            .orderBy("draw")
            .limit(max_pieces),
            "pieces",
        ).collect()
    )
    good_dict, bad_dict = (
        _train_dictionary(
            [bytes(row.piece) for row in chunks if row.label == class_label]
        )
        for class_label in (1, 0)
    )

    sizes = _compressed_sizes(
        examples.filter(~in_dict_split).select("label", "text"), good_dict, bad_dict
    )
    calibration_data = np.array(
        sorted(sizes.select("label", *_compression_features()).collect())
    ).reshape(-1, 1 + len(_compression_features()))
    return CompressionModel(
        good_dict,
        bad_dict,
        *_fit_logistic(calibration_data[:, 1:], calibration_data[:, 0]),
    )


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that the text is good) and the underlying sizes per input row.

    The score depends only on the text, so null and duplicate ids pass through. A null text is scored as empty.
    """
    logit = sum(
        (
            weight * feature
            for weight, feature in zip(model.weights, _compression_features())
        ),
        F.lit(model.intercept),
    )
    sizes = _compressed_sizes(
        select_texts(docs), model.good_dictionary, model.bad_dictionary
    )
    return sizes.withColumn("score", 1 / (1 + F.exp(-logit)))


def _chunk_examples(examples: DataFrame, seed: int) -> DataFrame:
    """Split each text into byte chunks (``piece``), each with a seeded sampling key (``draw``) and its ``label``."""

    def split_into_chunks(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(content, start, CHUNK_BYTES)
        )

    indexed_chunks = F.posexplode(
        let(F.col("text").cast("binary"), split_into_chunks)
    ).alias("place", "piece")
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "place").alias("draw")
    return examples.select("doc_id", "label", indexed_chunks).select(
        sample_key, "label", "piece"
    )


def _compression_features() -> list[Column]:
    good_size = F.col("good_size")
    bad_size = F.col("bad_size")
    n_bytes = F.col("n_bytes")
    min_size = F.least(good_size, bad_size)
    return [
        (bad_size - good_size) / (bad_size + good_size),
        min_size / F.greatest(n_bytes, min_size),
        F.log1p(n_bytes),
    ]


def _compressed_sizes(df: DataFrame, good_dict: bytes, bad_dict: bytes) -> DataFrame:
    """Compress each ``text`` and return the key (the first column), ``n_bytes``, ``good_size`` and ``bad_size``."""
    key, key_type = df.dtypes[0]

    def compute_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {
            "good_size": _make_compressor(good_dict),
            "bad_size": _make_compressor(bad_dict),
        }
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            sizes = {
                name: [len(compressor.compress(text)) for text in texts]
                for name, compressor in compressors.items()
            }
            yield pa.record_batch(
                {key: batch[key], "n_bytes": list(map(len, texts)), **sizes}
            )

    return df.mapInArrow(
        compute_sizes, f"{key} {key_type}, n_bytes long, good_size long, bad_size long"
    )


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstd_dict,
        write_content_size=False,
        write_dict_id=False,
    )


def _train_dictionary(examples: list[bytes]) -> bytes:
    """Concatenate the examples if they fit in a dictionary; otherwise let zstandard select the most useful segments."""
    examples = list(dict.fromkeys(filter(None, examples)))
    if sum(map(len, examples)) <= DICTIONARY_BYTES:
        return b"".join(examples)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, examples, k=256, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit the intercept and weights by Newton's method. A small L2 penalty keeps them finite for separable classes."""
    if not len(labels):
        return 0.0, (0.0,) * features.shape[1]
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < 1e-9] = 1
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + _L2_PENALTY * coefs
        )
        coefs -= step / max(1.0, np.abs(step).max())
    weights = coefs[1:] / std
    return float(coefs[0] - weights @ mean), tuple(weights.tolist())
