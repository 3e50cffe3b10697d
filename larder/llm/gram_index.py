"""Find word pairs at edit distance 1 using an inverted index of variable-length grams.

See Li, Wang and Yang, "VGRAM: Improving Performance of Approximate Queries on String Collections
Using Variable-Length Grams" (VLDB 2007).

1. Count the grams of all words and extend only the frequent ones in the dictionary. Common
   substrings get long grams and rare ones get short grams, which keeps posting lists short.
2. Decompose each word into its longest grams, with a bound ``k`` on how many one edit can affect.
3. A matching word lacks at most ``k`` of those grams, so it appears in one of the word's ``k + 1``
   shortest posting lists. Merge those lists, then filter candidates by their shared gram count.
4. Verify the remaining pairs character by character.

Posting lists that are still oversized are never self-joined. Their words are reindexed by wildcard
key (the whole word with one position masked), so all words that share a key are true matches.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.frames import checkpoint, get_shuffle_partitions, workspace
from larder.toolkit.relational import skew_join, repartition_for_parsing

_START, _END = "\x02", "\x03"
_MIN_GRAM_LENGTH = 2
# Spark's levenshtein takes quadratic time, so it is skipped for words longer than this.
_SHORT_WORD_LENGTH = 64


class GramDictionary:
    """All minimum-length grams, plus every one-character extension of a ``frequent`` gram.

    Every substring of a frequent gram must also be frequent, which holds for any count threshold.
    """

    def __init__(self, frequent: Iterable[str]):
        self.frequent = frozenset(frequent)
        self._tails = frozenset(gram[1:] for gram in self.frequent)

    def decompose(self, word: str, max_length: int) -> tuple[list[str], int]:
        """Return a word's grams of up to ``max_length`` and the maximum one edit can affect.

        Takes the longest gram at each position, unless the previous gram already covers it. An
        edit affects the grams spanning its position, and also the next gram if a new character
        could produce a longer gram that subsumes it.
        """
        padded = f"{_START}{word}{_END}"
        grams = []
        deltas = [0] * (len(padded) + 1)
        covered_end = 0
        for start in range(len(padded)):
            limit = min(start + max_length, len(padded))
            end = max(min(start + _MIN_GRAM_LENGTH, limit), covered_end)
            while end < limit and padded[start:end] in self.frequent:
                end += 1
            if end > covered_end:
                can_be_subsumed = (
                    end - start < max_length and padded[start : end - 1] in self._tails
                )
                deltas[max(start - can_be_subsumed, 0)] += 1
                deltas[end] -= 1
                grams.append(padded[start:end])
                covered_end = end
        return grams, max(accumulate(deltas))


def build_dictionary(
    words: DataFrame,
    longest_gram: int = 8,
    prune_below: int = 32,
    max_grams: int = 500_000,
) -> GramDictionary:
    """Count the grams of every ``word`` and extend those occurring at least ``prune_below`` times.

    For large vocabularies, the threshold is raised until at most ``max_grams`` qualify. This bounds
    the data collected and broadcast. It affects posting list lengths, but not the pairs found.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [f"{_START}{word}{_END}" for word in batch["word"].to_pylist()]
            for size in range(_MIN_GRAM_LENGTH, longest_gram):
                gram_counts = Counter(
                    text[i : i + size]
                    for text in texts
                    for i in range(len(text) - size + 1)
                )
                columns = [
                    pa.array(gram_counts, pa.string()),
                    pa.array(gram_counts.values(), pa.int64()),
                ]
                yield pa.record_batch(columns, ["gram", "n"])

    partial_counts = repartition_for_parsing(words.select("word")).mapInArrow(
        count_grams, "gram string, n long"
    )
    totals = (
        partial_counts.groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= prune_below)
    )
    top_grams = checkpoint(totals.orderBy(F.desc("n")).limit(max_grams + 1))
    num_grams, min_count = top_grams.agg(F.count("*"), F.min("n")).first()
    frequent = (
        top_grams.filter(F.col("n") > min_count) if num_grams > max_grams else top_grams
    )
    return GramDictionary(frequent.toArrow()["gram"].to_pylist())


def find_one_edit_pairs(
    words: DataFrame, dictionary: GramDictionary | None = None, longest_list: int = 256
) -> DataFrame:
    """Return all ``word`` pairs that differ by one inserted, deleted or substituted code point.

    Each pair appears once, as ``a`` and ``b`` in code-point order. Nulls, duplicates and other
    columns are ignored. ``dictionary`` is built from the words by default, and posting lists longer
    than ``longest_list`` fall back to a wildcard-key join. Neither parameter affects the result.
    """
    with workspace(words.sparkSession) as save_result:
        distinct_words = words.select("word").filter("word IS NOT NULL").distinct()
        vocabulary = checkpoint(
            distinct_words.withColumn("id", F.monotonically_increasing_id())
        )
        entries = checkpoint(
            _build_gram_entries(vocabulary, dictionary or build_dictionary(vocabulary))
        )
        postings = checkpoint(_build_prefix_postings(entries))
        hot_grams = checkpoint(
            postings.groupBy("gram").count().filter(F.col("count") > longest_list)
        )
        fallback_ids = postings.join(hot_grams, "gram", "left_semi").select("id")
        candidates = _merge_posting_lists(
            postings.join(hot_grams, "gram", "left_anti")
        ).union(
            _join_on_wildcard_keys(vocabulary.join(fallback_ids, "id", "left_semi"))
        )
        return save_result(_verify_candidates(candidates.distinct(), vocabulary))


def one_edit_apart(first: str, second: str) -> bool:
    """Return whether the strings differ by exactly one insertion, deletion or substitution."""
    shorter, longer = sorted((first, second), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        first != second
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def _build_gram_entries(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Build two entries per word, to match words at least as long and words one character shorter.

    Posting lists are partitioned by the length of a pair's shorter word. Grams span at most half of
    that word including its boundary markers, so no edit affects both the first and last gram, and
    matching words always share at least one.
    """
    frequent_broadcast = words.sparkSession.sparkContext.broadcast(
        sorted(dictionary.frequent)
    )

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_dictionary = GramDictionary(frequent_broadcast.value)
        for batch in batches:
            rows = zip(batch["word"].to_pylist(), batch["shorter"].to_pylist())
            grams, max_affected = zip(
                *(
                    local_dictionary.decompose(word, size // 2 + 1)
                    for word, size in rows
                )
            )
            batch = batch.append_column("grams", pa.array(grams, pa.list_(pa.string())))
            yield batch.append_column("affected", pa.array(max_affected, pa.int32()))

    exploded = repartition_for_parsing(words).selectExpr(
        "id",
        "word",
        "explode(sequence(greatest(length(word) - 1, 0), length(word))) AS shorter",
    )
    schema = "id long, word string, shorter int, grams array<string>, affected int"
    return exploded.mapInArrow(decompose_batches, schema).selectExpr(
        "id",
        "length(word) > shorter AS is_longer",
        "array_distinct(transform(grams, gram -> xxhash64(shorter, gram))) AS grams",
        "affected",
        "hash(left(word, shorter DIV 2)) AS head",
        "hash(right(word, (shorter + 1) DIV 2)) AS tail",
        f"if(length(word) <= {_SHORT_WORD_LENGTH}, word, NULL) AS short_word",
    )


def _build_prefix_postings(entries: DataFrame) -> DataFrame:
    """Index each entry by every ``gram`` that could be the rarest it shares with a match."""
    entry_columns = entries.drop("grams").columns
    postings = entries.select(*entry_columns, F.explode("grams").alias("gram"))
    with_counts = skew_join(postings, postings.groupBy("gram").count(), ["gram"])
    sorted_grams = with_counts.groupBy(*entry_columns).agg(
        F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("lists")
    )
    prefix_expr = "explode(filter(slice(lists, 1, affected + 1), list -> list.count > 1).gram) AS gram"
    return sorted_grams.selectExpr(*entry_columns, "lists.gram AS grams", prefix_expr)


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Self-join each posting list and return id pairs that share enough grams for both bounds.

    A single edit also leaves half of a word unchanged. That check is cheaper, so it runs first.
    Short words only need to share one gram, so their many candidates are pruned before any shuffle.
    """
    count_filter = """size(array_intersect(x.grams, y.grams))
        >= greatest(size(x.grams) - x.affected, size(y.grams) - y.affected)"""
    # The self-join costs more than its input size suggests, so avoid coalescing small partitions.
    posting_lists = postings.repartition(
        get_shuffle_partitions(postings.sparkSession), "gram"
    )
    return (
        posting_lists.filter("NOT is_longer")
        .alias("x")
        .join(posting_lists.alias("y").hint("shuffle_merge"), "gram")
        .filter("y.is_longer OR x.id < y.id")
        .filter(f"if(x.head = y.head OR x.tail = y.tail, {count_filter}, false)")
        .filter("coalesce(levenshtein(x.short_word, y.short_word, 1), 1) = 1")
        .selectExpr("least(x.id, y.id) AS x", "greatest(x.id, y.id) AS y")
    )


def _join_on_wildcard_keys(words: DataFrame) -> DataFrame:
    """Return the id pairs of words that are identical apart from one wildcard position."""

    @F.arrow_udf("array<long>")
    def wildcard_keys_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(_wildcard_keys, texts.to_pylist()), pa.list_(pa.int64()))

    keys = words.select("id", F.explode(wildcard_keys_udf("word")).alias("key"))
    pairs = keys.toDF("x", "key").join(
        keys.toDF("y", "key").hint("shuffle_merge"), "key"
    )
    return pairs.filter("x < y").select("x", "y")


def _wildcard_keys(word: str) -> list[int]:
    """Hash the prefix and suffix around each character and each insertion point."""

    def cumulative_hashes(chars: str) -> list[int]:
        return list(accumulate(map(ord, chars), lambda *pair: hash(pair), initial=0))

    prefixes = cumulative_hashes(word)
    suffixes = cumulative_hashes(word[::-1])[::-1]
    return [
        *map(hash, zip(prefixes, suffixes)),
        *map(hash, zip(prefixes, suffixes[1:])),
    ]


def _verify_candidates(candidates: DataFrame, words: DataFrame) -> DataFrame:
    @F.arrow_udf("boolean")
    def one_edit_apart_udf(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            map(one_edit_apart, first.to_pylist(), second.to_pylist()), pa.bool_()
        )

    for side in "xy":
        candidates = candidates.join(
            words.selectExpr(f"id AS {side}", f"word AS word_{side}"), side
        )
    matches = candidates.filter(one_edit_apart_udf("word_x", "word_y"))
    return matches.selectExpr(
        "least(word_x, word_y) AS a", "greatest(word_x, word_y) AS b"
    )
