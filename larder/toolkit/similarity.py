"""An exact similarity join on the trigrams of names.

Prefix filtering sorts each name's trigrams from rare to common. A similar pair must share one of
the first few, so common trigrams generate no candidates (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", WWW 2008). Most candidate pairs are then pruned immediately by their
bitmap signatures (Sandes et al., "Bitmap Filter", Information Systems 2020). Neither filter
produces false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import shingles
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import materialize

_SHINGLE_WIDTH = 3
_SIGNATURE_COLUMNS = ["bits_0", "bits_1", "bits_2", "bits_3"]
_NAMES_PER_BUCKET = 1000


def find_similar_names(
    names: DataFrame,
    blocking_key: Sequence[str],
    threshold_pct: int,
    names_per_bucket: int = _NAMES_PER_BUCKET,
) -> DataFrame:
    """Find name pairs within a block whose trigram Jaccard ``similarity`` meets the threshold."""
    shingled = materialize(
        names.select(*blocking_key, "name")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("grams", shingles("name", _SHINGLE_WIDTH))
    )
    prefixes = materialize(_prefix_trigrams(shingled, blocking_key, threshold_pct))
    with_size = shingled.withColumn("size", F.size("grams").cast("bigint"))
    return (
        _candidate_pairs(prefixes, threshold_pct, names_per_bucket)
        .join(with_size, "id")
        .join(_with_other_prefix(with_size), "other_id")
        .withColumn("shared", F.size(F.array_intersect("grams", "other_grams")))
        .filter(_meets_jaccard_threshold(F.col("shared"), threshold_pct))
        .selectExpr(
            *blocking_key,
            "least(name, other_name) AS name_a",
            "greatest(name, other_name) AS name_b",
            "shared / (size + other_size - shared) AS similarity",
        )
    )


def _prefix_trigrams(
    shingled: DataFrame, blocking_key: Sequence[str], threshold_pct: int
) -> DataFrame:
    """Return each name's prefix (rarest) trigrams along with its bitmap signature.

    ``remaining`` counts the name's trigrams from that position onwards. The pair of ``gram`` and
    ``first_holder`` identifies a trigram within one block.
    """
    grams = shingled.select("id", *blocking_key, F.explode("grams").alias("gram"))
    frequencies = grams.groupBy(*blocking_key, "gram").agg(
        F.count("*").alias("holders"), F.min("id").alias("first_holder")
    )
    ranked = F.sort_array(F.collect_list(F.struct("holders", "gram", "first_holder")))
    return (
        skew_join(grams, frequencies, [*blocking_key, "gram"])
        .groupBy("id")
        .agg(
            ranked.alias("ranked"),
            F.count("*").alias("size"),
            *_bitmap_signature("gram"),
        )
        .select("*", F.posexplode("ranked").alias("place", "item"))
        .selectExpr(
            "id", "size", "size - place AS remaining", "item.*", *_SIGNATURE_COLUMNS
        )
        .filter(f"holders > 1 AND remaining * 100 >= size * {threshold_pct}")
    )


def _bitmap_signature(gram_col: str) -> list[Column]:
    """Build the aggregate expressions for a name's XOR bitmap signature.

    Each trigram flips one bit, so the Hamming distance between two signatures is a lower bound on
    the number of trigrams in which the names differ.
    """
    word_index = F.pmod(F.xxhash64(gram_col), F.lit(len(_SIGNATURE_COLUMNS)))
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash({gram_col}), 64))")
    return [
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_SIGNATURE_COLUMNS)
    ]


def _candidate_pairs(
    prefixes: DataFrame, threshold_pct: int, names_per_bucket: int
) -> DataFrame:
    """Return pairs that share a prefix trigram and could be similar. Frequent trigrams are salted."""
    num_salts = F.ceil(F.col("holders") / names_per_bucket)
    longer = prefixes.withColumn("salt", F.pmod(F.xxhash64("id"), num_salts))
    shorter = prefixes.filter(
        f"remaining * (100 + {threshold_pct}) >= 2 * size * {threshold_pct}"
    )
    shorter = _with_other_prefix(
        shorter.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )

    join_condition = [
        F.col(name) == F.col(f"other_{name}")
        for name in ("gram", "first_holder", "salt")
    ]
    hamming_distance = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in _SIGNATURE_COLUMNS
    )
    max_overlap = f"least(remaining, other_remaining, (size + other_size - ({hamming_distance})) DIV 2)"
    return (
        longer.join(shorter, join_condition)
        .filter("other_size < size OR (other_size = size AND other_id < id)")
        .filter(_meets_jaccard_threshold(F.expr(max_overlap), threshold_pct))
        .select("id", "other_id")
        .distinct()
    )


def _meets_jaccard_threshold(overlap: Column, threshold_pct: int) -> Column:
    """Check the Jaccard threshold in integer arithmetic for sets of ``size`` and ``other_size``."""
    return (
        overlap * (100 + threshold_pct)
        >= (F.col("size") + F.col("other_size")) * threshold_pct
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])
