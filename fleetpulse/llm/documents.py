"""Filter and deduplicate documents by id without shuffling unaffected texts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of 64-bit masks broadcast for a Bloom filter, regardless of how many ids it holds.
FILTER_MASKS = 1 << 19


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


class IdBloomFilter:
    """A Bloom filter over a DataFrame's ``doc_id`` values.

    It is only a prefilter to reduce the shuffle of an exact join: the false positive rate grows with the number of ids.
    """

    def __init__(self, ids: DataFrame):
        slot, bit = self._place(F.col("doc_id"))
        self._masks = ids.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("mask"))

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id may be in the filter, including false positives."""
        return self._probe(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is definitely not in the filter, the complement of ``suspects``."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        slot, bit = self._place(F.col("probed.doc_id"))
        join_condition = (F.col("masks.slot") == slot) & (
            F.col("masks.mask").bitwiseAND(bit) != 0
        )
        return df.alias("probed").join(
            F.broadcast(self._masks.alias("masks")), join_condition, how
        )

    @staticmethod
    def _place(doc_id: Column) -> tuple[Column, Column]:
        id_hash = F.xxhash64(doc_id.cast("long"))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
        )
        return F.pmod(F.shiftright(id_hash, 6), FILTER_MASKS), bit


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``. Note that ``ids`` is evaluated more than once."""
    bloom_filter = IdBloomFilter(ids)
    false_positives_df = bloom_filter.suspects(docs).join(
        ids.select("doc_id"), "doc_id", "left_anti"
    )
    return bloom_filter.others(docs).unionByName(false_positives_df)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that refer to documents by id.

    Rows with a null id are dropped. Among duplicates, the row with the lexicographically greatest text is kept.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return docs
    bloom_filter = IdBloomFilter(duplicate_ids)
    window = Window.partitionBy("row.doc_id").orderBy(
        F.col("row.text").desc(), F.to_json("row")
    )
    ranked_df = (
        bloom_filter.suspects(docs)
        .select(F.struct("*").alias("row"))
        .withColumn("rank", F.row_number().over(window))
    )
    return bloom_filter.others(docs).unionByName(
        ranked_df.filter(F.col("rank") == 1).select("row.*")
    )


def get_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by id with ``deduplicate_documents``."""
    return deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
    )
