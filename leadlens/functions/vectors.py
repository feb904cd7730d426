"""Distance expressions between an array<double> column and literal centres.

Centres are few (k of them) and small, so they are inlined as literals: the
distance to each centre is an unrolled sum of squared differences that Spark
compiles.  No model object or Python function is shipped to the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# Above this many unrolled terms (centres x dimensions), the code that Spark
# fuses for a stage is one method too long for the JVM to compile.
UNROLL_LIMIT = 64


def apart(value: Column) -> Column:
    """``value`` itself, passed through a function that Spark does not fuse into a stage's generated code.

    The projection or aggregate that holds it gets code of its own, in short
    methods that the JVM compiles.  Rows of a method that is too long are
    interpreted, which takes ten times as long.
    """
    return F.get(F.transform(F.array(value), lambda x: x), 0)


def _squares(values: Sequence[Column], centre: Sequence[float]) -> Column:
    total = None
    for value, c in zip(values, centre, strict=True):
        diff = value - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Sum over i of (features[i] - centre[i])^2, added left to right."""
    return _squares([F.get(features, i) for i in range(len(centre))], centre)


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct(distance, cluster) of the nearest centre; ties go to the lower cluster."""
    if not centres:
        raise ValueError("at least one centre is needed")
    values = [F.get(features, i) for i in range(len(centres[0]))]
    if len(centres) * len(values) > UNROLL_LIMIT:
        values[0] = apart(values[0])
    return F.array_min(F.array(*[F.struct(_squares(values, c).alias("distance"), F.lit(j).alias("cluster")) for j, c in enumerate(centres)]))
