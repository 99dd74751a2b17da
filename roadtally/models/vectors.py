"""Pass small model parameters into Spark expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def array_literal(values: np.ndarray) -> Column:
    """Return an array literal with the same shape as ``values``.

    The array is sent to the JVM as a single JSON string, whereas ``lit`` would send each element separately.
    """
    element_type = "bigint" if np.issubdtype(values.dtype, np.integer) else "double"
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + element_type + ">" * values.ndim,
    )


def linear_score(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    """Return the intercept plus the weighted sum of the feature columns."""
    return sum(
        (float(weight) * col(name) for weight, name in zip(weights, features)),
        lit(float(intercept)),
    )
