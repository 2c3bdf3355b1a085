"""Pre-filter documents by id before a join to avoid shuffling the text of non-matching rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

# The filter is broadcast, so its size is capped at this many 64-bit words regardless of the number of ids.
_FILTER_WORDS = 1 << 20


def bloom_filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in the single column of `ids`, plus some false positives.

    Uses a Bloom filter with one bit per id. The false positive rate is about one in seven at ten million ids,
    and effectively 100% at a billion.
    """

    def word_index(key: Column) -> Column:
        return pmod(xxhash64(key), lit(_FILTER_WORDS))

    def bit_mask(key: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(F.hash(key), lit(64))
        )

    filter_id, doc_id = ids[0], docs["doc_id"]
    bloom = broadcast(
        ids.groupBy(word_index(filter_id).alias("word")).agg(
            bit_or(bit_mask(filter_id)).alias("bits")
        )
    )
    return docs.join(
        bloom,
        (word_index(doc_id) == bloom["word"])
        & (bit_mask(doc_id).bitwiseAND(bloom["bits"]) != 0),
        "left_semi",
    )
