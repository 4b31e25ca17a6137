"""Semi and anti joins that use a Bloom filter to avoid shuffling every row of a wide table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

# Blocked Bloom filter with 2^15-bit pages (Spark's bitmap size). Each key sets four bits in a page.
_PAGE_BITS = 2**15
_KEYS_PER_PAGE = 2**11
_SHIFTS = (0, 15, 30, 45)
# Caps the broadcast at 256 MB. Keys beyond this capacity only raise the false positive rate.
_MAX_PAGES = 2**16


def text_key(documents: DataFrame) -> Column:
    """Return a 64-bit hash of a row's id and text, used as the join key to look up the text."""
    return xxhash64(documents["doc_id"], documents["text"])


def semi_join_documents(
    documents: DataFrame, keys: DataFrame, n_keys: int
) -> DataFrame:
    """Keep the rows whose ``text_key`` matches a ``key`` in ``keys`` (about ``n_keys`` rows)."""
    candidates = _apply_bloom_filter(documents, keys, n_keys, "left_semi")
    return candidates.join(keys, text_key(candidates) == keys["key"], "left_semi")


def anti_join_documents(
    documents: DataFrame, keys: DataFrame, n_keys: int
) -> DataFrame:
    """Drop the rows that match ``keys`` (about ``n_keys`` rows) on both ``key`` and ``doc_id``.

    The documents are scanned twice, which is much cheaper than shuffling them once.
    """
    candidates = _apply_bloom_filter(documents, keys, n_keys, "left_semi")
    join_condition = [
        text_key(candidates) == keys["key"],
        candidates["doc_id"].eqNullSafe(keys["doc_id"]),
    ]
    unmatched = _apply_bloom_filter(documents, keys, n_keys, "left_anti")
    return unmatched.union(candidates.join(keys, join_condition, "left_anti"))


def _apply_bloom_filter(
    documents: DataFrame, keys: DataFrame, n_keys: int, how: str
) -> DataFrame:
    """Filter documents map-side with a semi or anti join to a broadcast Bloom filter of keys."""

    def page_index(key: Column) -> Column:
        return pmod(xxhash64(key), lit(min(n_keys // _KEYS_PER_PAGE + 1, _MAX_PAGES)))

    def bit_positions(key: Column) -> list[Column]:
        return [
            shiftright(key, shift).bitwiseAND(_PAGE_BITS - 1).cast("int")
            for shift in _SHIFTS
        ]

    def is_set(bit: Column) -> Column:
        byte = substring(pages["bitmap"], shiftright(bit, 3) + 1, 1)
        return getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1

    pages = (
        keys.select(page_index(keys["key"]), explode(array(bit_positions(keys["key"]))))
        .toDF("page", "bit")
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    keyed = documents.select(struct("*").alias("row"), text_key(documents).alias("key"))
    join_condition = [
        page_index(keyed["key"]) == pages["page"],
        *map(is_set, bit_positions(keyed["key"])),
    ]
    return keyed.join(broadcast(pages), join_condition, how).select("row.*")
