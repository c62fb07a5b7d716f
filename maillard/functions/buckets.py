"""Order-preserving bucket keys.

Ranking within a group (a file's rows, or the whole corpus) must not send the
whole group to one task: one file can hold a large share of all rows. These
keys cut a group into ordered ranges with no pass over the data and no
sampling: each is a pure, monotone function of the value, so ``a <= b``
implies ``bucket(a) <= bucket(b)``. Counts per bucket are then small enough to
prefix-sum, and each bucket is ranked in its own task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sub-buckets per doubling of magnitude (about 1.1% relative width each).
STEPS_PER_OCTAVE = 64
# Offset that keeps the log bucket of positive values above those of negatives.
_OFFSET = 1 << 20


def value_bucket(x: Column, steps: int = STEPS_PER_OCTAVE) -> Column:
    """Log-linear bucket of a double, monotone over all finite values.

    Zero and values below 1e-300 in magnitude share bucket 0; positives get
    positive buckets growing with magnitude; negatives mirror them. Null stays null.
    """
    mag = F.abs(x)
    step = F.floor(F.log2(mag) * F.lit(steps)).cast("long") + F.lit(_OFFSET)
    return (
        F.when(x.isNull(), F.lit(None).cast("long"))
        .when(mag < F.lit(1e-300), F.lit(0).cast("long"))
        .when(F.isnan(x) | (mag > F.lit(1e300)), F.signum(x).cast("long") * F.lit(4 * _OFFSET))
        .when(x > 0, step)
        .otherwise(-step)
    )


def text_bucket(s: Column, nbytes: int = 3) -> Column:
    """The first ``nbytes`` of the UTF-8 text as a big-endian integer.

    Byte order of UTF-8 is code-point order, and truncation keeps order, so the
    key is monotone in the string order Spark sorts by. Null stays null.
    """
    head = F.substring(F.encode(s, "UTF-8"), 1, nbytes)
    hexed = F.rpad(F.hex(head), 2 * nbytes, "0")
    return F.conv(hexed, 16, 10).cast("long")
