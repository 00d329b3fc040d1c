"""Int8-quantised vector sketches, for comparisons that would otherwise shuffle full vectors many times.

Each sketch carries its angular quantisation error, `blur`. By the triangle inequality, the angle between two
vectors differs from the angle between their sketches by at most the sum of their errors. Sketches are
therefore enough to classify all pairs except those near a threshold, which need the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.llm.arrays import lengths_to_offsets
from latelane.llm.vectors import to_scaled_matrix, cosine_similarity, l2_normalise
from latelane.scaling import as_lookup

SKETCH_SCHEMA = "sketch binary, blur float"

_MAX_QUANTISED_VALUE = 127
# Errors are rounded up to the next multiple of this angle, plus one step, which far exceeds floating-point error.
_QUANTISATION_ERROR_STEP = 2.0**-12


def sketch_columns(embeddings: pa.Array) -> dict[str, pa.Array]:
    """Quantise valid vectors of equal dimension and return their `sketch` and `blur` columns."""
    vectors = to_scaled_matrix(embeddings)
    codes = np.rint(
        vectors * (_MAX_QUANTISED_VALUE / np.abs(vectors).max(axis=1, keepdims=True))
    )
    angular_errors = 2 * np.arcsin(
        np.linalg.norm(l2_normalise(codes) - l2_normalise(vectors), axis=1) / 2
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets([codes.shape[1]] * len(codes))),
        pa.py_buffer(codes.astype(np.int8)),
    ]
    return {
        "sketch": pa.Array.from_buffers(pa.large_binary(), len(codes), buffers).cast(
            pa.binary()
        ),
        "blur": pa.array(
            (angular_errors // _QUANTISATION_ERROR_STEP + 2) * _QUANTISATION_ERROR_STEP,
            pa.float32(),
        ),
    }


def decode_sketches(sketches: pa.Array) -> np.ndarray:
    """Decode equal-length sketches into unit vectors."""
    codes = np.frombuffer(b"".join(sketches.to_numpy(zero_copy_only=False)), np.int8)
    return l2_normalise(codes.reshape(len(sketches), -1).astype(np.float64))


def classify_pairs(
    cosines: np.ndarray, angular_errors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Given pairwise sketch cosines, return masks of the pairs certain to reach `threshold` and the ambiguous pairs."""
    is_match, is_ambiguous = np.zeros((2, *cosines.shape), bool)
    # This prefilter is safe because a cosine changes by no more than its angle does.
    left, right = np.nonzero(cosines >= threshold - 2 * float(angular_errors.max()))
    margin = np.arccos(threshold) - np.arccos(cosines[left, right].clip(-1, 1))
    error_bound = angular_errors[left] + angular_errors[right]
    is_match[left, right], is_ambiguous[left, right] = (
        margin > error_bound,
        np.abs(margin) <= error_bound,
    )
    return is_match, is_ambiguous


def add_exact_cosines(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deduplicate (`node`, `other`) pairs and add their exact `cosine`, using the `embedding` column of `nodes`."""
    endpoints = pairs.distinct().withColumn("end", F.explode(F.array("node", "other")))
    embeddings = nodes.select(F.col("node").alias("end"), "embedding").join(
        as_lookup(endpoints), "end"
    )
    embeddings = embeddings.groupBy(pairs.columns).agg(
        F.collect_list("embedding").alias("both")
    )
    return embeddings.select(
        *pairs.columns,
        cosine_similarity(F.col("both")[0], F.col("both")[1]).alias("cosine"),
    )
