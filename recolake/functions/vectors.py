"""Vector helpers for Spark array columns and for NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with

from recolake.session import pickle_module_by_value


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision, summing from the first element to the last."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def mean_vector(vector: Column | str) -> Column:
    """Aggregate vectors into their element-wise mean."""
    return vector_to_array(Summarizer.mean(array_to_vector(vector)))


def as_readonly_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to rows of a read-only matrix, preserving dtype."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to rows of a float64 matrix."""
    return as_readonly_matrix(vectors).astype(np.float64)


def as_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split flat values into consecutive Arrow lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its list, given consecutive list lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


pickle_module_by_value(__name__)
