"""Drop most rows that a semi-join would drop, before it shuffles them.

The keys are marked in a bitmap by their hash.  It has a fixed size, however many keys
there are, so it can be broadcast where the keys themselves can't.  A key whose bit is set
by another one passes too; the join that follows sorts these out.  That has to be an inner
join with distinct keys, as Spark moves a semi-join before the bitmap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap takes 16 MB in all.  With 20 million keys it lets one in seven of the other rows pass.
BITS = 2 ** 27
CHUNK_BITS = 2 ** 15


def rows_likely_in(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """All of ``rows`` whose columns ``on`` occur in ``keys``, and a few others."""
    place = F.pmod(F.xxhash64(*on), F.lit(BITS))
    chunk, bit = F.floor(place / CHUNK_BITS).alias("key_chunk"), place % CHUNK_BITS
    marked = keys.select(chunk, bit.alias("bit")).groupBy("key_chunk").agg(F.bitmap_construct_agg("bit").alias("key_bits"))
    # One character of this charset is one byte.
    byte = F.ascii(F.decode(F.substring("key_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
    return (rows.select("*", chunk).join(F.broadcast(marked), "key_chunk")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))
