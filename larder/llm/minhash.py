"""Near-duplicate detection for text units (lines or paragraphs) using MinHash LSH.

1. Compute each unit's MinHash signature and split it into bands. Skip units with no band collision.
2. Collapse exact duplicates into a single node, regardless of the number of copies.
3. Join nodes that collide in a band and verify their exact Jaccard similarity. Templated units can
   produce oversized buckets without being similar, so those use prefix filtering on rare shingles.
4. Find connected components with union-find and keep the earliest unit of each.

Signatures use one-permutation hashing with optimal densification (Shrivastava, ICML 2017), which
hashes each shingle once instead of once per signature value.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
    sorted_distinct,
)
from larder.llm.common.batches import (
    byte_lengths,
    apply_in_slices,
    slice_text_rows,
    to_list_array,
)
from larder.llm.common.collisions import (
    as_ratio,
    find_similar_components,
    build_parity_sketches,
)
from larder.llm.common.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    checkpoint,
    select_keyed_texts,
    workspace,
)
from larder.llm.common.repeats import KeyArrays, find_repeated_keys, rank_by_frequency
from larder.toolkit.relational import (
    skew_join,
    deduplicate_by_key,
    repartition_for_parsing,
)

_UNIT_KEY = [*DOC_KEY, "start"]
_SKETCH_BITS = 2048
# Shingle hashes are truncated to 48 bits, leaving room for the unit's index within a batch slice.
_SHINGLE_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class UnitSpec:
    """Settings for splitting texts into units and shingling. Units with no shingles are ignored."""

    separator: str
    shingler: Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray]]
    width: int

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts and return the units, their row indices and their starting byte offsets."""
        separator = self.separator.encode()
        unit_lists = pc.split_pattern(texts.cast(pa.binary()), separator)
        unit_texts = unit_lists.flatten()
        row_idx = np.asarray(unit_lists.value_parent_indices())
        offsets = lengths_to_offsets(byte_lengths(unit_texts) + len(separator))
        return (
            unit_texts,
            row_idx,
            offsets[:-1] - offsets[np.asarray(unit_lists.offsets)[row_idx]],
        )

    def shingle_sets(self, texts: pa.Array) -> np.ndarray:
        """Return each unit's sorted, distinct shingle hashes, with its index in the high bits."""
        hashes, counts = self.shingler(texts, self.width)
        index_bits = lengths_to_parent_indices(counts).view(np.uint64) << _SHINGLE_BITS
        return sorted_distinct(index_bits | hashes >> 64 - _SHINGLE_BITS).view(np.int64)


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 128
) -> tuple[int, int]:
    """Return ``(bands, rows)`` such that a pair at the threshold collides with probability at least
    ``recall``. Rows per band are maximized within ``max_hashes`` to keep the bands selective.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a ``length``-value MinHash signature per non-empty set of 64-bit shingle hashes."""
    counts = counts[counts > 0]
    flat_bins = ((hashes >> 32) * np.uint64(length) >> 32).view(np.int64)
    flat_bins += np.repeat(np.arange(len(counts)) * length, counts)
    minima = np.full(len(counts) * length, _EMPTY_BIN, np.uint32)
    np.minimum.at(minima, flat_bins, hashes.astype(np.uint32) >> 1)

    # Densify: each empty bin copies the first non-empty bin in its own pseudorandom probe order.
    signatures = minima.copy()
    empty_idx = np.flatnonzero(minima == _EMPTY_BIN)
    bins = empty_idx % length
    for probe_offsets in _densification_offsets(length):
        probed = minima[empty_idx + probe_offsets[bins]]
        signatures[empty_idx] = probed
        if not len(still_empty := np.flatnonzero(probed == _EMPTY_BIN)):
            break
        empty_idx = empty_idx[still_empty]
        bins = bins[still_empty]
    return signatures.reshape(-1, length)


def compute_band_keys(
    hashes: np.ndarray, counts: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute an LSH bucket key for each band of each non-empty set's signature."""
    signatures = compute_signatures(hashes, counts, bands * rows).reshape(
        -1, bands, rows
    )
    multipliers = mix(np.arange(bands * rows)).reshape(bands, rows) | np.uint64(1)
    return mix(np.einsum("sbr,br->sb", signatures, multipliers))


def find_duplicate_units(
    documents: DataFrame,
    unit_spec: UnitSpec,
    threshold: float,
    recall: float,
    passages: DataFrame | None = None,
) -> DataFrame:
    """Return the units to remove, each as a document key and a ``start`` to ``end`` byte span.

    A span includes its unit's trailing separator. ``kept_in`` is the ``doc_id`` of the component's
    retained unit. ``passages`` are additional units, given as spans of whole words. A unit that
    overlaps the retained unit is not considered a duplicate and is also kept.
    """
    texts = select_keyed_texts(documents)
    with workspace(documents.sparkSession) as keep_result:
        lsh_params = tune_bands(threshold, recall)
        candidates = checkpoint(
            _find_colliding_units(texts, passages, unit_spec, *lsh_params)
        )
        nodes = checkpoint(_deduplicate_units(candidates, texts, unit_spec))
        postings = nodes.selectExpr(
            "explode(buckets) AS bucket", "node", "size", "weight", "size AS reach"
        )
        roots = find_similar_components(
            nodes,
            postings,
            threshold,
            confirm=lambda pairs: _verify_candidates(
                pairs, nodes, unit_spec, threshold
            ),
            regroup=lambda hot_nodes: _build_prefix_postings(
                hot_nodes, unit_spec, threshold
            ),
        )
        position = F.struct(*_UNIT_KEY, "end").alias("place")
        root = F.coalesce("root", "node")
        members = nodes.join(roots, "node", "left").select(
            "fingerprint", position, root.alias("root")
        )
        canonical_units = members.groupBy("root").agg(F.min("place").alias("kept"))
        canonical_lookup = skew_join(members, canonical_units, ["root"]).select(
            "fingerprint", "kept"
        )
        no_overlap = "id != kept.id OR version != kept.version OR start >= kept.end"
        duplicates = candidates.join(canonical_lookup, "fingerprint").filter(no_overlap)
        end = F.expr(f"end + if(is_passage, 0, {len(unit_spec.separator.encode())})")
        kept_in = F.nullif("kept.id", F.lit(NULL_ID_SENTINEL))
        return keep_result(
            duplicates.select(*_UNIT_KEY, end.alias("end"), kept_in.alias("kept_in"))
        )


def _densification_offsets(length: int) -> np.ndarray:
    """Return the offset from each bin to the bin it probes, with one row per attempt."""
    random_keys = mix(np.arange(length * length)).reshape(length, length)
    return np.argsort(random_keys, axis=0) - np.arange(length)


def _find_colliding_units(
    texts: DataFrame,
    passages: DataFrame | None,
    unit_spec: UnitSpec,
    bands: int,
    rows: int,
) -> DataFrame:
    """Return the units that collide in at least one band, with those bands as ``buckets``."""

    def extract_band_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, KeyArrays]]:
        unit_texts, row_idx, starts = unit_spec.cut(batch["text"])
        starts = starts + np.asarray(batch["origin"])[row_idx]
        lengths = byte_lengths(unit_texts)
        for chunk in slice_text_rows(unit_texts):
            hashes, counts = unit_spec.shingler(unit_texts[chunk], unit_spec.width)
            keys, unit_idx = (
                compute_band_keys(hashes, counts, bands, rows),
                np.flatnonzero(counts) + chunk.start,
            )
            fingerprints = map(
                xxhash.xxh3_128_digest, np.asarray(unit_texts.take(unit_idx))
            )
            unit_columns = {
                name: batch[name].take(row_idx[unit_idx]) for name in DOC_KEY
            } | {
                "start": starts[unit_idx],
                "end": starts[unit_idx] + lengths[unit_idx],
                "is_passage": batch["is_passage"].take(row_idx[unit_idx]),
                "fingerprint": pa.array(fingerprints, pa.binary()),
            }
            key_arrays = {
                "key": keys.ravel(),
                "owner": np.arange(len(unit_idx)).repeat(bands),
            }
            yield pa.record_batch(unit_columns), key_arrays

    def collect_buckets(unit_table: pa.Table, repeats: KeyArrays) -> pa.Table:
        order = np.argsort(repeats["owner"], kind="stable")
        starts, counts = find_runs(repeats["owner"][order])
        return (
            unit_table.take(repeats["owner"][order[starts]])
            .append_column("buckets", to_list_array(repeats["code"][order], counts))
            .append_column(
                "weight", pa.array(np.add.reduceat(repeats["count"][order], starts))
            )
        )

    stripped = F.replace("text", F.lit(unit_spec.separator))
    n_separators = (F.octet_length("text") - F.octet_length(stripped)) / len(
        unit_spec.separator.encode()
    )
    n_units = texts.agg(F.sum(n_separators + 1)).first()[0] or 0
    inputs = repartition_for_parsing(texts).selectExpr(
        "*", "0L AS origin", "false AS is_passage"
    )
    if passages is not None:
        n_units += passages.count()
        inputs = inputs.union(
            checkpoint(_extract_passage_texts(texts, passages, unit_spec.separator))
        )
    schema = (
        "id long, version long, start long, end long, is_passage boolean, fingerprint binary, "
        "buckets array<long>, weight long"
    )
    sort_cols = [*DOC_KEY, "is_passage", "origin"]
    return find_repeated_keys(
        inputs,
        sort_cols,
        math.ceil(n_units) * bands,
        extract_band_keys,
        collect_buckets,
        schema,
    )


def _extract_passage_texts(
    texts: DataFrame, passages: DataFrame, separator: str
) -> DataFrame:
    """Extract each passage as a single-unit ``text``, with its byte offset as ``origin``."""
    spans = passages.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    substrings = "transform(spans, s -> (s.start, substr(bytes, s.start + 1, s.end - s.start) AS cut))"
    return (
        texts.select(*DOC_KEY, F.col("text").cast("binary").alias("bytes"))
        .join(checkpoint(spans).hint("shuffle_hash"), DOC_KEY)
        .select(*DOC_KEY, F.inline(F.expr(substrings)).alias("origin", "cut"))
        .withColumn(
            "text", F.replace("cut", F.lit(separator), F.lit(" " * len(separator)))
        )
        .select(*DOC_KEY, "text", "origin", F.lit(True).alias("is_passage"))
    )


def _deduplicate_units(
    candidates: DataFrame, texts: DataFrame, unit_spec: UnitSpec
) -> DataFrame:
    """Keep the first occurrence of each candidate unit and add a ``node`` id, text and sketch."""
    unit = F.struct(*_UNIT_KEY, "end", "is_passage", "fingerprint", "buckets", "weight")
    first_units = candidates.groupBy("fingerprint").agg(F.min(unit).alias("unit"))
    units_by_doc = first_units.groupBy("unit.id", "unit.version").agg(
        F.collect_list("unit").alias("units")
    )

    def add_text_and_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_batch = pa.RecordBatch.from_struct_array(batch["units"].flatten())
            doc_texts = np.asarray(batch["text"].cast(pa.binary()))
            doc_texts = doc_texts[np.asarray(batch["units"].value_parent_indices())]
            spans = zip(
                doc_texts, unit_batch["start"].to_numpy(), unit_batch["end"].to_numpy()
            )
            unit_texts = pa.array(
                [text[start:end] for text, start, end in spans], pa.binary()
            )
            for chunk in slice_text_rows(unit_texts):
                shingles = unit_spec.shingle_sets(unit_texts[chunk])
                n_units = chunk.stop - chunk.start
                unit_idx, hashes = np.divmod(shingles, 1 << _SHINGLE_BITS)
                yield (
                    unit_batch[chunk]
                    .append_column("text", unit_texts[chunk])
                    .append_column(
                        "size", pa.array(np.bincount(unit_idx, minlength=n_units))
                    )
                    .append_column(
                        "sketch",
                        build_parity_sketches(unit_idx, hashes, n_units, _SKETCH_BITS),
                    )
                )

    rows = (
        deduplicate_by_key(texts, DOC_KEY)
        .join(units_by_doc, DOC_KEY)
        .select("text", "units")
    )
    schema = f"{candidates.schema.toDDL()}, text binary, size long, sketch binary"
    node_columns = {"node": F.monotonically_increasing_id(), "private": F.lit(0)}
    return rows.mapInArrow(add_text_and_sketch, schema).withColumns(node_columns)


def _build_prefix_postings(
    nodes: DataFrame, unit_spec: UnitSpec, threshold: float
) -> DataFrame:
    """Build prefix-filter postings in which every matching pair is guaranteed to share a bucket.

    Shingles are ordered globally by frequency, rarest first. The later a pair's first shared
    shingle appears, the lower their maximum overlap, and the smaller the other node must be.
    """
    numerator, denominator = as_ratio(threshold)

    def extract_shingle_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, KeyArrays]]:
        for chunk in slice_text_rows(batch["text"]):
            node_idx, shingles = np.divmod(
                unit_spec.shingle_sets(batch["text"][chunk]), 1 << _SHINGLE_BITS
            )
            yield batch.drop_columns("text")[chunk], {
                "key": mix(shingles),
                "owner": node_idx,
            }

    def build_postings(node_table: pa.Table, repeats: KeyArrays) -> pa.Table:
        ranks = rank_by_frequency(repeats["count"], repeats["code"])
        order = np.lexsort((-ranks, repeats["owner"]))
        node_idx = repeats["owner"][order]
        max_overlap = ranges(1, find_runs(node_idx)[1])
        size = np.asarray(node_table["size"])[node_idx]
        in_prefix = max_overlap * denominator >= size * numerator
        max_match_size = max_overlap * (numerator + denominator) // numerator - size
        return (
            node_table.take(node_idx[in_prefix])
            .append_column("bucket", pa.array(ranks[order][in_prefix]))
            .append_column("reach", pa.array(max_match_size[in_prefix]))
        )

    rows = repartition_for_parsing(nodes.select("node", "size", "weight", "text"))
    schema = "node long, size long, weight long, bucket long, reach long"
    n_shingles = nodes.agg(F.sum("size")).first()[0]
    return find_repeated_keys(
        rows, ["node"], n_shingles, extract_shingle_keys, build_postings, schema
    )


def _verify_candidates(
    pairs: DataFrame, nodes: DataFrame, unit_spec: UnitSpec, threshold: float
) -> DataFrame:
    def count_shared_in_slice(left: pa.Array, right: pa.Array) -> pa.Array:
        combined = np.concatenate(
            [unit_spec.shingle_sets(left), unit_spec.shingle_sets(right)]
        )
        combined.sort(kind="stable")
        shared = combined[1:][combined[1:] == combined[:-1]]
        return pa.array(np.bincount(shared >> _SHINGLE_BITS, minlength=len(left)))

    @F.arrow_udf("long")
    def count_shared(left: pa.Array, right: pa.Array) -> pa.Array:
        return apply_in_slices(count_shared_in_slice, left, right)

    for side in "ab":
        side_nodes = nodes.selectExpr(
            f"node AS {side}", f"text AS text_{side}", f"size AS size_{side}"
        )
        pairs = pairs.join(side_nodes, side)
    numerator, denominator = as_ratio(threshold)
    min_scaled_overlap = (F.col("size_a") + F.col("size_b")) * numerator
    matches = pairs.filter(
        count_shared("text_a", "text_b") * (numerator + denominator)
        >= min_scaled_overlap
    )
    return matches.select("a", "b")
