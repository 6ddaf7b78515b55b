"""Integer vectors from Arrow batches of float arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def integer_vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors, floor(scale * x) in each component, for every length that occurs.

    Vectors that are NULL, empty, or hold a NULL or non-finite component are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    begins = np.cumsum(lengths) - lengths
    bad = np.append(0, np.cumsum(~np.isfinite(values)))
    valid = (lengths > 0) & (bad[begins + lengths] == bad[begins])
    for width in np.unique(lengths[valid]).tolist():
        rows = np.flatnonzero(valid & (lengths == width))
        yield rows, np.floor(values[begins[rows][:, None] + np.arange(width)] * scale).astype(np.int64)
