"""Row hashing to detect duplicates without storing or shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward import schemas

DIGEST_SCHEMA = schemas.schema(high=schemas.LONG, low=schemas.LONG)


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the given columns, treating nulls as equal."""
    # Spark's hash skips nulls, so (x, null) and (null, x) would collide without the null flags.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return F.struct(
        *[
            F.xxhash64(F.lit(field), *hash_inputs).alias(field)
            for field in DIGEST_SCHEMA.names
        ]
    )
