"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(ICDE 2017).

1. Count all n-grams and order them globally, rarest first. An n-gram that occurs once cannot
   contribute to any overlap, so each document stores only a count of those.
2. Choose pivots that split the global order into fragments with equal numbers of occurrences. This
   splits every set into one segment per fragment.
3. Generate candidates by prefix filtering: two sets can only match if their prefixes intersect.
4. Count each candidate pair's overlap per fragment, then sum the partial counts.

Identical sets are deduplicated before the join, regardless of how many documents share them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from larder.llm.common.batches import (
    columns_to_numpy,
    flatten_lists,
    slice_text_rows,
    to_list_array,
)
from larder.llm.common.collisions import (
    as_ratio,
    find_candidate_pairs,
    find_similar_components,
    build_parity_sketches,
)
from larder.llm.common.frames import (
    DOC_KEY,
    checkpoint,
    key_columns,
    total_bytes,
    unwrap_rows,
    text_or_empty,
    workspace,
    wrap_rows,
)
from larder.llm.common.repeats import (
    CODE_BITS,
    KeyArrays,
    find_repeated_keys,
    rank_by_frequency,
)
from larder.llm.common.tokens import BYTES_PER_WORD, word_shingles
from larder.toolkit.relational import (
    first_per_key,
    skew_join,
    deduplicate_by_key,
    repartition_for_parsing,
)

_SKETCH_BITS = 4096
# Pivots are chosen from a histogram of the global sort key's leading bits.
_HISTOGRAM_SHIFT = CODE_BITS - 6


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_fragments: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

    Each document is represented by its set of ASCII-lowercased ``shingle_words``-word shingles; a
    shorter text forms a single shingle. Two documents match if their Jaccard similarity is at least
    ``threshold``. A text that is null or has no words has an empty set and matches nothing.

    Duplicate input rows each produce an output row. Rows with a null id are matched normally, and
    a component containing only such rows has a null id. Other columns are ignored.
    """
    with workspace(documents.sparkSession) as save_result:
        components = _Join.of(
            documents, shingle_words, threshold, num_fragments
        ).classes()
        return save_result(
            components.selectExpr(
                "doc_id", "size AS n_shingles", "first.doc_id component_id"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_fragments: int = 8,
) -> DataFrame:
    """Keep the lowest-id document in each of the ``jaccard_components``, with all its columns.

    Documents with no words are all kept. Rows with the same id and text are deduplicated.
    """
    with workspace(documents.sparkSession) as save_result:
        components = _Join.of(
            documents, shingle_words, threshold, num_fragments
        ).classes()
        duplicate_keys = save_result(
            components.filter("id != first.id OR version != first.version").select(
                *DOC_KEY
            )
        )
    unique_rows = first_per_key(
        wrap_rows(documents), DOC_KEY, [F.to_json(F.col("row").dropFields("text"))]
    )
    return unwrap_rows(
        unique_rows.join(duplicate_keys.distinct(), DOC_KEY, "left_anti")
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_fragments: int = 8,
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a later ``other_id`` and their ``similarity``.

    Documents with identical sets are represented by the one with the lowest id. It is paired with
    each of the others at similarity 1, and with the representative of every matching set.
    """
    with workspace(documents.sparkSession) as save_result:
        return save_result(
            _Join.of(documents, shingle_words, threshold, num_fragments).pairs()
        )


@dataclass(frozen=True)
class _Join:
    """Intermediate join tables: all input rows, distinct matchable sets, and their segments."""

    rows: DataFrame
    sets: DataFrame
    segments: DataFrame
    threshold: float

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        shingle_words: int,
        threshold: float,
        num_fragments: int,
    ) -> "_Join":
        rows = checkpoint(_build_ordered_sets(documents, shingle_words, threshold))
        distinct_sets = first_per_key(
            rows.filter("fingerprint IS NOT NULL"), ["fingerprint"], DOC_KEY
        )
        node_columns = {
            "node": F.monotonically_increasing_id(),
            "first": F.struct(*DOC_KEY, "doc_id"),
        }
        sets = checkpoint(distinct_sets.withColumns(node_columns))
        return cls(
            rows,
            sets,
            checkpoint(
                _split_into_fragments(sets, _choose_pivots(sets, num_fragments))
            ),
            threshold,
        )

    def classes(self) -> DataFrame:
        """Return each row with the ``first`` document of its connected component."""
        roots = find_similar_components(
            self.sets, self._prefixes(), self.threshold, self._sum_overlaps
        )
        members = self.sets.join(roots, "node", "left").select(
            "fingerprint", "first", F.coalesce("root", "node").alias("root")
        )
        representatives = members.groupBy("root").agg(F.min("first").alias("first"))
        labeled_sets = skew_join(members.drop("first"), representatives, ["root"])
        rows = self.rows.select(*DOC_KEY, "doc_id", "size", "fingerprint")
        singletons = rows.filter("fingerprint IS NULL").withColumn(
            "first", F.struct(*DOC_KEY, "doc_id")
        )
        return rows.join(labeled_sets.drop("root"), "fingerprint").unionByName(
            singletons
        )

    def pairs(self) -> DataFrame:
        """Return matches between distinct sets, and between each representative and its copies."""
        matches = self._sum_overlaps(
            find_candidate_pairs(self.sets, self._prefixes(), self.threshold)
        )
        for side in "ab":
            matches = matches.join(
                self.sets.selectExpr(f"node AS {side}", f"first AS {side}_doc"), side
            )
        duplicates = deduplicate_by_key(
            self.rows.select(*DOC_KEY, "doc_id", "fingerprint"), DOC_KEY
        )
        duplicates = duplicates.join(
            self.sets.select("fingerprint", "first"), "fingerprint"
        )
        duplicates = duplicates.filter("id != first.id OR version != first.version")
        return matches.selectExpr(
            "least(a_doc, b_doc).doc_id AS doc_id",
            "greatest(a_doc, b_doc).doc_id AS other_id",
            "overlap / (sizes - overlap) AS similarity",
        ).union(duplicates.select("first.doc_id", "doc_id", F.lit(1.0)))

    def _prefixes(self) -> DataFrame:
        """Return a posting for each n-gram that could be the first a set shares with a match.

        A later position allows less overlap, which lowers ``reach``, the maximum size of a match.
        """
        numerator, denominator = as_ratio(self.threshold)
        prefix_length = f"int(size(grams) - (size * {numerator} - 1) DIV {denominator})"
        prefixes = self.sets.selectExpr(
            "node",
            "size",
            "private",
            "weight",
            f"posexplode(slice(grams, 1, {prefix_length}))",
        )
        max_match_size = (
            f"(size - private - pos) * {numerator + denominator} DIV {numerator} - size"
        )
        return prefixes.selectExpr(
            "col AS bucket", "node", "size", "weight", f"{max_match_size} AS reach"
        )

    def _sum_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        left, right = (
            self.segments.toDF(side, "fragment", f"size_{side}", f"grams_{side}")
            for side in "ab"
        )
        partial_overlaps = (
            pairs.join(left, "a")
            .join(right, ["b", "fragment"])
            .selectExpr(
                "a",
                "b",
                "size_a + size_b AS sizes",
                "size(array_intersect(grams_a, grams_b)) AS n",
            )
        )
        numerator, denominator = as_ratio(self.threshold)
        overlaps = partial_overlaps.groupBy("a", "b", "sizes").agg(
            F.sum("n").alias("overlap")
        )
        return overlaps.filter(
            f"overlap * {denominator} >= (sizes - overlap) * {numerator}"
        )


def _build_ordered_sets(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Encode each row's shared n-grams in ``grams`` as an ordered array of global sort keys.

    A row with too many ``private`` (unshared) n-grams to match anything has a null ``fingerprint``.
    """
    numerator, denominator = as_ratio(threshold)

    def extract_shingles(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, KeyArrays]]:
        for row_slice in slice_text_rows(batch["text"]):
            hashes, counts = word_shingles(batch["text"][row_slice], shingle_words)
            row_indices = lengths_to_parent_indices(counts)
            order = np.argsort(
                dedup_keys := combine_hashes(hashes, row_indices.view(np.uint64))
            )
            distinct = order[find_runs(dedup_keys[order])[0]]
            sizes = pa.array(np.bincount(row_indices[distinct], minlength=len(counts)))
            docs = batch.drop_columns("text")[row_slice].append_column("size", sizes)
            yield docs, {"key": hashes[distinct], "owner": row_indices[distinct]}

    def build_sets(docs: pa.Table, occurrences: KeyArrays) -> pa.Table:
        sizes = np.asarray(docs["size"])
        shared_counts = np.bincount(occurrences["owner"], minlength=len(docs))
        can_match = (sizes > 0) & (shared_counts * denominator >= sizes * numerator)
        selected = np.flatnonzero(can_match[occurrences["owner"]])
        row_indices = (np.cumsum(can_match) - 1)[occurrences["owner"][selected]]
        grams = rank_by_frequency(
            occurrences["count"][selected], occurrences["code"][selected]
        )
        with_stats = _add_set_stats(docs.filter(can_match), row_indices, grams)
        return pa.concat_tables(
            [with_stats, docs.filter(~can_match)], promote_options="default"
        )

    texts = documents.select(
        *key_columns(), F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    schema = (
        "id long, version long, doc_id long, size long, "
        "private long, weight double, fingerprint binary, sketch binary, grams array<long>"
    )
    expected_keys = total_bytes(texts, "text") // BYTES_PER_WORD
    return find_repeated_keys(
        repartition_for_parsing(texts),
        DOC_KEY,
        expected_keys,
        extract_shingles,
        build_sets,
        schema,
    )


def _add_set_stats(
    docs: pa.Table, row_indices: np.ndarray, grams: np.ndarray
) -> pa.Table:
    ids, versions, sizes = columns_to_numpy(docs, *DOC_KEY, "size")
    shared_counts = np.bincount(row_indices, minlength=len(docs))
    weights = np.bincount(row_indices, grams >> CODE_BITS, len(docs)) / sizes
    sketches = build_parity_sketches(row_indices, grams, len(docs), _SKETCH_BITS)
    grams = grams[np.argsort(row_indices)]
    offsets = lengths_to_offsets(shared_counts)
    fingerprints = []
    for i in range(len(docs)):
        doc_grams = grams[offsets[i] : offsets[i + 1]]
        doc_grams.sort()
        # A set with unshared n-grams cannot equal any other, so fingerprint it by document key.
        doc_key = np.array([-1, ids[i], versions[i]])
        fingerprints.append(
            xxhash.xxh3_128_digest(doc_grams if len(doc_grams) == sizes[i] else doc_key)
        )
    return (
        docs.append_column("private", pa.array(sizes - shared_counts))
        .append_column("weight", pa.array(weights))
        .append_column("fingerprint", pa.array(fingerprints, pa.binary()))
        .append_column("sketch", sketches)
        .append_column("grams", to_list_array(grams, shared_counts))
    )


def _choose_pivots(sets: DataFrame, num_fragments: int) -> np.ndarray:
    """Return the global sort keys at which each new fragment starts."""
    grams = sets.select(F.explode("grams").alias("gram"))
    histogram = grams.groupBy(
        F.shiftright("gram", _HISTOGRAM_SHIFT).alias("bin")
    ).count()
    bins, counts = columns_to_numpy(histogram.toArrow().sort_by("bin"), "bin", "count")
    fragment_ids = (
        lengths_to_offsets(counts)[:-1] * num_fragments // max(counts.sum(), 1)
    )
    return bins[find_runs(fragment_ids)[0][1:]] << _HISTOGRAM_SHIFT


def _split_into_fragments(sets: DataFrame, pivots: np.ndarray) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = flatten_lists(batch["grams"])
            row_indices, fragment_ids = lengths_to_parent_indices(
                counts
            ), np.searchsorted(pivots, grams, "right")
            starts, lengths = find_runs(row_indices, fragment_ids)
            nodes, sizes = (
                batch[name].take(row_indices[starts]) for name in ("node", "size")
            )
            columns = [
                nodes,
                fragment_ids[starts],
                sizes,
                to_list_array(grams, lengths),
            ]
            yield pa.record_batch(columns, ["node", "fragment", "size", "grams"])

    schema = "node long, fragment long, size long, grams array<long>"
    return sets.select("node", "size", "grams").mapInArrow(split_batches, schema)
