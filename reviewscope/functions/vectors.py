"""Helpers between MLlib vectors and plain SQL arrays, all but ``nonzero_entries`` evaluated in the JVM.

An MLlib vector is stored as the struct ``(type, size, indices, values)``;
type 0 is sparse and type 1 dense. ``unwrap_udt`` shows that struct, and with
it a sparse vector's indices and values without densifying it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_indices(v: Column) -> Column:
    """Stored positions of a vector: a sparse vector's indices, or 0..n-1 for a dense one."""
    p = F.unwrap_udt(v)
    return F.when(
        p.getField("type") == 0, p.getField("indices")
    ).when(
        p.getField("type") == 1,
        F.sequence(F.lit(0), F.size(p.getField("values")) - 1),
    )


def vector_values(v: Column) -> Column:
    """Stored values of a vector, matching ``vector_indices``."""
    return F.unwrap_udt(v).getField("values")


def dense_float_array(v: Column) -> Column:
    """A vector as a dense single-precision array; null stays null."""
    return F.when(v.isNotNull(), vector_to_array(v, "float32"))


def float_array_to_vector(a: Column) -> Column:
    """A numeric array back to an MLlib (dense) vector; null stays null."""
    return F.when(a.isNotNull(), array_to_vector(a))


def nonzero_entries(a: Column) -> Column:
    """The ``indices`` and ``values`` of a float array's entries other than 0 and null; both null for a null array.

    A batch's arrays are searched as one, which takes much less time than a lambda for each entry.
    """

    @F.arrow_udf("struct<indices: array<int>, values: array<double>>")
    def search(arrays: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy()
        entries = pc.fill_null(arrays.flatten(), 0).to_numpy()
        at, ends = np.flatnonzero(entries), np.cumsum(lengths, dtype=np.int64)
        offsets = np.searchsorted(at, np.concatenate([[0], ends]))
        indices = at - np.repeat(ends - lengths, np.diff(offsets))
        missing = arrays.is_null()
        parts = [pa.array(indices.astype(np.int32)), pa.array(entries[at].astype(np.float64))]
        lists = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), part, mask=missing) for part in parts]
        return pa.StructArray.from_arrays(lists, ["indices", "values"])

    return search(a)


def positive_probability(probability: Column) -> Column:
    """Class-1 entry of a probability vector; 0.0 for a one-class vector; null for null."""
    return F.when(
        probability.isNotNull(),
        F.coalesce(F.get(vector_to_array(probability), 1), F.lit(0.0)),
    )
