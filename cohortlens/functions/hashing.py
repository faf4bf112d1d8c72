"""Feature hashing of terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NUM_BUCKETS = 10_000


def term_bucket(term: Column | str, num_buckets: int = DEFAULT_NUM_BUCKETS) -> Column:
    """Bucket of a term: signed 32-bit MurmurHash3 (x86, seed 42) of its UTF-8
    bytes, taken non-negative modulo ``num_buckets``.

    Spark's ``hash`` is that function, with trailing bytes mixed one by one as
    sign-extended blocks, which is the hashing the recommenders' features use.
    """
    t = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.hash(t), F.lit(num_buckets)).cast("int")
