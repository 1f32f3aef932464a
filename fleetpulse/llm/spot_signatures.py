"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008), using Spark built-in functions.

Stopwords are frequent in prose and rare in menus and banners. A spot signature is a stopword (the anchor) plus the
chain of content words that follows it, so a page's signature set describes its main content and not its boilerplate.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import bind_once
from fleetpulse.llm.documents import IdBloomFilter, get_distinct_texts
from fleetpulse.operators.spreading import spread_join
from fleetpulse.workspace import materialize

# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
COMMON_WORDS = (
    *"a an and are as at be by for from had has have in is it of on that the this to was were will with".split(),
    *"au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sont sur un une".split(),
    *"als auf das dem den der die ein eine für im ist mit nicht sich sind und von zu".split(),
    *"al como con del el es las lo los no para por se su una y".split(),
)
CHAIN_LENGTH = 3
SIMILARITY_THRESHOLD = 0.8


def compute_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = CHAIN_LENGTH,
    distance: int = 1,
) -> Column:
    """Return the sorted 48-bit hashes of a text's distinct spot signatures.

    Words are lowercased runs of letters and digits. A chain takes every ``distance``-th content word and may be
    truncated at the end of the text. If the text has no anchors, a chain starts at every word. If it has no words,
    its only signature is the hash of the whole text. A null or empty text has no signatures.
    """
    text = F.coalesce(text, F.lit(""))

    def hash_signature(
        anchor: Column, content_words: Column, chain_start: Column
    ) -> Column:
        chain = [
            F.get(content_words, chain_start + (step + 1) * distance - 1)
            for step in range(chain_length)
        ]
        return F.shiftrightunsigned(F.xxhash64(anchor, *chain), 16)

    def build_signatures(words: Column) -> Column:
        anchor_positions = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda pos: F.get(words, pos).isin(*anchors),
        )

        def hash_chains(content_words: Column) -> Column:
            # The n-th anchor, at position pos, is preceded by pos - n content words.
            anchored = F.transform(
                anchor_positions,
                lambda pos, n: hash_signature(
                    F.get(words, pos), content_words, pos - n
                ),
            )
            unanchored = F.transform(
                content_words,
                lambda word, pos: hash_signature(word, content_words, pos + 1),
            )
            return F.when(F.size(content_words) < F.size(words), anchored).otherwise(
                unanchored
            )

        signatures = bind_once(
            F.filter(words, lambda word: ~word.isin(*anchors)), hash_chains
        )
        whole_text_signature = F.array(F.shiftrightunsigned(F.xxhash64(text), 16))
        return (
            F.when(F.size(words) > 0, signatures)
            .when(text != "", whole_text_signature)
            .otherwise(F.array())
        )

    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.sort_array(F.array_distinct(bind_once(words, build_signatures)))


def signature_fingerprint(signatures: Column) -> Column:
    """Format signatures as a space-separated hex string. Identical texts have identical fingerprints."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(
    signatures: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Partition sets by size, so that sets with similarity of at least ``threshold`` are at most one partition apart."""
    return F.floor(
        F.log(F.greatest(F.size(signatures), F.lit(1))) / (1e-6 - math.log(threshold))
    ).cast("int")


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If the set sizes alone rule out reaching ``threshold``, the intersection is skipped and the result is 0.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    similarity = bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        F.when(max_size == 0, 1.0)
        .when((min_size == 0) | (min_size / max_size < threshold), 0.0)
        .otherwise(similarity)
    )


def find_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return pairs of ``doc_id`` and a smaller ``other_id`` whose similarity (``likeness``) is at least ``threshold``.

    Documents with the same fingerprint are paired only with the lowest id among them, which represents the group in
    all other pairs. Null and empty texts match nothing. Null and duplicate ids are handled by ``deduplicate_documents``.
    """
    texts_df = get_distinct_texts(docs).filter("text != ''")
    signatures_df = materialize(
        texts_df.select("doc_id", compute_signatures(F.col("text")).alias("spots"))
    )
    digests_df = signatures_df.select(
        "doc_id", F.unhex(F.md5(signature_fingerprint(F.col("spots")))).alias("digest")
    )
    canonical_df = digests_df.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
    duplicates_df = materialize(
        spread_join(digests_df, canonical_df, ["digest"])
        .filter("doc_id != other_id")
        .drop("digest")
    )
    pairs_df = materialize(
        _find_candidate_pairs(
            signatures_df.join(duplicates_df, "doc_id", "left_anti"), threshold
        )
    )
    candidates_df = IdBloomFilter(
        pairs_df.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id"))
    ).suspects(signatures_df)
    joined_df = spread_join(
        spread_join(pairs_df, candidates_df, ["doc_id"]),
        candidates_df.toDF("other_id", "other"),
        ["other_id"],
    )
    scored_df = joined_df.select(
        "doc_id",
        "other_id",
        jaccard_similarity(F.col("spots"), F.col("other"), threshold).alias("likeness"),
    )
    return scored_df.filter(F.col("likeness") >= threshold).unionByName(
        duplicates_df.withColumn("likeness", F.lit(1.0))
    )


def _find_candidate_pairs(signatures_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs in the same or adjacent length partitions that share a signature among the rarest of each.

    This is prefix filtering: a set of n signatures shares at least n * threshold of them with any match, so its most
    frequent signatures need not be indexed.
    """
    partition = length_partition(F.col("spots"), threshold).alias("partition")
    postings_df = signatures_df.select(
        "doc_id",
        F.size("spots").alias("n"),
        partition,
        F.explode("spots").alias("spot"),
    )
    shared_df = spread_join(
        postings_df, postings_df.groupBy("spot").count().filter("count > 1"), ["spot"]
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("count").desc(), "spot")
    )
    prefix_df = shared_df.withColumn("rank", rank).filter(
        F.col("rank") / F.col("n") >= threshold
    )
    index_df = materialize(prefix_df.select("spot", "partition", "doc_id", "n"))
    probes_df = index_df.withColumn(
        "partition", F.explode(F.array("partition", F.col("partition") + 1))
    )
    joined_df = spread_join(
        probes_df,
        index_df.toDF("spot", "partition", "other_id", "m"),
        ["spot", "partition"],
    )
    length_filtered_df = joined_df.filter(
        "(n < m OR n = m AND doc_id < other_id)"
    ).filter(F.col("n") / F.col("m") >= threshold)
    id_cols = "doc_id", "other_id"
    return length_filtered_df.select(
        F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other_id")
    ).distinct()
