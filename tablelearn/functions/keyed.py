"""Keyed randomness.

Random draws are derived from a hash of ``seed|salt|key`` instead of
``rand()``: the value of a row depends only on its key, so a split, a fold
or a bootstrap draw is the same whatever the row order, the partitioning or
the number of executors, and a lost task recomputes exactly the same draws.

``u`` is the first 13 hex digits of ``md5("seed|salt|key")`` read as an
integer and divided by 2**52, uniform on [0, 1).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def keyed_uniform(seed: int, salt: str, *keys) -> Column:
    """Uniform [0, 1) value derived from the seed, a salt and the key columns."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                                for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)


def keyed_uniform_sql(seed: int, salt: str, key_sql: str) -> str:
    """The same draw as a DuckDB expression, for oracle queries."""
    return (f"(('0x' || substr(md5('{seed}|{salt}|' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
            f" / {TWO_POW_52!r})")
