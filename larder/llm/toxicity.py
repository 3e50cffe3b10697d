"""Toxicity scores from logistic regression, trained with FTRL-proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). Each feature has
its own learning rate, so a rare slur is learnt from a few examples, and the L1 penalty leaves most
weights at exactly zero. The remaining ones are broadcast, and scoring shuffles nothing.

The features are the presence of hashed words, word stems, word pairs, and pairs that skip one or
two words. Each is scaled by how unevenly it falls on the two classes (Wang and Manning, ACL 2012),
so that the thousands of ordinary words in a long text do not drown out a few telling ones.

The examples have too many features for one machine to hold their states. So each shard of them
first learns by itself, over all its features. Those that the L1 penalty leaves a weight in any
shard are then learnt again by all shards together.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    combine_hashes,
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sorted_distinct,
)
from larder.llm.common.batches import (
    columns_to_numpy,
    flatten_bytes,
    flatten_lists,
    apply_in_slices,
    slice_text_rows,
    to_list_array,
)
from larder.llm.common.frames import checkpoint, total_bytes, text_or_empty, workspace
from larder.llm.common.tokens import (
    byte_table,
    find_words,
    hash_spans,
    to_python_strings,
)
from larder.toolkit.relational import first_per_key

_WORD_BYTE_TABLE = byte_table(
    [b for b in range(256) if b > 0x7F or bytes([b]).isalnum()]
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_STEM_BYTES = (4, 5)
_MAX_SKIP = 2
# A feature has 48 bits, which leaves room beside it for the number of a text in its portion.
_FEATURE_BITS = 48
_FILTER_BITS = 22
_SHARD_EXAMPLES = 8192
_SHARD_VALUES = 1 << 23
_SHARD_BYTES = 1 << 22
_MAX_WEIGHTS = 1 << 22


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the features that have a weight, those weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-proximal update, whose state is the sums ``z`` and ``n`` of each coordinate."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 4
    batch_size: int = 8

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The weights that a state stands for. They are zero where ``z`` is within ``l1``."""
        inverse_rates = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / inverse_rates

    def learn(
        self, z: np.ndarray, n: np.ndarray, scales: np.ndarray, examples: pa.Table
    ) -> None:
        """Update the state in place by one pass over rows of ``label`` and ``coordinates``."""
        coordinates, counts = flatten_lists(examples["coordinates"])
        labels = np.asarray(examples["label"])
        offsets = lengths_to_offsets(counts)
        for start in range(0, len(labels), self.batch_size):
            stop = min(start + self.batch_size, len(labels))
            at, slots = np.unique(
                coordinates[offsets[start] : offsets[stop]], return_inverse=True
            )
            owners = lengths_to_parent_indices(counts[start:stop])
            weights = self.weights(z[at], n[at])
            margins = np.bincount(owners, (weights * scales[at])[slots], stop - start)
            errors = _sigmoid(margins) - labels[start:stop]
            gradient = np.bincount(slots, errors[owners]) * scales[at]
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / self.alpha * weights
            n[at] = grown


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Learn from the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labels are used, chosen by a hash of the id. Any feature of either
    class may get a weight. If the learner's ``l1`` leaves too many to broadcast, about four
    million, that is a ``ValueError``.

    Null ids and labels are ignored. An id with both labels is toxic, and one with several rows
    gives one example. With no toxic example, every text scores about zero.
    """
    with workspace(documents.sparkSession):
        examples = checkpoint(_sample_examples(documents, labels, max_examples))
        if examples.filter("label = 1").isEmpty():
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -20.0)
        features = _select_features(examples, learner)
        encoded = checkpoint(_encode(examples, features))
        weights = _fit(encoded, len(features) + 1, learner)
    used = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[used], weights[used], float(weights[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, 1 from ``threshold`` on and else 0.

    Only the text is read, all of it. A null or empty text gets the score of the intercept.
    Repeated rows stay, and input columns with these two names are replaced.
    """
    score = _build_scorer(documents, model)(text_or_empty())
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """The rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(
        _build_scorer(documents, model)(text_or_empty()) < threshold
    )


def _build_scorer(documents: DataFrame, model: ToxicityModel):
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = ToxicityModel(**shared.value)
        finder = _FeatureIndex(known.features)

        def score_portion(texts: pa.Array) -> pa.Array:
            owners, places = finder.find(texts)
            margins = np.bincount(owners, known.weights[places], len(texts))
            return pa.array(_sigmoid(margins + known.intercept))

        for texts in batches:
            yield apply_in_slices(score_portion, texts)

    return score


class _FeatureIndex:
    """Finds given features in texts. A table of flags turns most others away before the search."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._possible = np.zeros((1 << _FILTER_BITS) + 1, bool)
        self._possible[features >> _FEATURE_BITS - _FILTER_BITS] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of a text's number and a feature's place, in order."""
        owners, hashes = _hash_features(texts)
        at, places = self.locate(hashes)
        return _distinct_pairs(owners[at], places)

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are among the features, and their places there."""
        likely = np.flatnonzero(self._possible[hashes >> _FEATURE_BITS - _FILTER_BITS])
        places = np.searchsorted(self._features[:-1], hashes[likely])
        found = self._features[places] == hashes[likely]
        return likely[found], places[found]


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the hash for every occurrence of a feature."""
    lowered = pa.array(
        [text.lower() for text in to_python_strings(texts)], pa.large_string()
    )
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(lowered, _OTHER_SEPARATORS, " ")
    )
    starts, lengths, counts = find_words(data, offsets, _WORD_BYTE_TABLE)
    owners = lengths_to_parent_indices(counts)
    words = hash_spans(data, starts, lengths)
    found = [(owners, words)]
    for size in _STEM_BYTES:
        longer = np.flatnonzero(lengths > size)
        stems = hash_spans(data, starts[longer], np.full(len(longer), size))
        found.append((owners[longer], mix(stems)))
    for distance in range(1, _MAX_SKIP + 2):
        pairs = combine_hashes(
            words[:-distance], words[distance:] + np.uint64(distance > 1)
        )
        together = owners[:-distance] == owners[distance:]
        found.append((owners[distance:][together], pairs[together]))
    owners, hashes = map(np.concatenate, zip(*found))
    return owners, (hashes >> 64 - _FEATURE_BITS).view(np.int64)


def _distinct_pairs(
    owners: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_distinct(owners << _FEATURE_BITS | values)
    return pairs >> _FEATURE_BITS, pairs & (1 << _FEATURE_BITS) - 1


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sample = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(F.broadcast(sample), "doc_id")
    examples = first_per_key(labelled, ["doc_id"], [F.xxhash64("text")])
    return examples.select(F.xxhash64("doc_id").alias("turn"), "label", "text")


def _select_features(examples: DataFrame, learner: Ftrl) -> np.ndarray:
    """The sorted features to which some shard, learning alone, gives a weight."""
    shards = max(math.ceil(total_bytes(examples, "text") / _SHARD_BYTES), 1)
    sharded = examples.withColumn("shard", F.pmod("turn", F.lit(shards)).cast("int"))
    groups = sharded.repartitionById(shards, "shard").groupBy("shard")
    found = groups.applyInArrow(
        lambda shard: _select_shard_features(shard, learner), "feature long"
    )
    found = checkpoint(found.distinct())
    if (count := found.count()) > _MAX_WEIGHTS:
        raise ValueError(f"{count} features have a weight; raise the learner's l1")
    return np.sort(np.asarray(found.toArrow()["feature"]))


def _select_shard_features(shard: pa.Table, learner: Ftrl) -> pa.Table:
    shard = shard.sort_by("turn")
    texts = shard["text"].combine_chunks()
    labels = np.asarray(shard["label"])
    hashes, counts = [], []
    for part in slice_text_rows(texts):
        owners, found = _distinct_pairs(*_hash_features(texts[part]))
        counts.append(np.bincount(owners, minlength=len(texts[part])) + 1)
        # The intercept is one more feature of every text, and sorts last.
        hashes.append(np.insert(found, np.cumsum(counts[-1] - 1), 1 << _FEATURE_BITS))
    hashes = np.concatenate(hashes)
    counts = np.concatenate(counts)
    features, total = np.unique(hashes, return_counts=True)
    in_toxic = np.searchsorted(
        features, np.sort(hashes[np.repeat(labels == 1, counts)])
    )
    if not len(in_toxic):
        return pa.table({"feature": features[:0]})
    scales = _compute_feature_scales(
        np.bincount(in_toxic, minlength=len(features)), total
    )

    # No gradient exceeds its feature's scale, so the others could never get past the penalty.
    able = scales * total * learner.epochs > learner.l1
    able[-1] = True
    features, scales = features[able], scales[able]
    at, coordinates = _FeatureIndex(features).locate(hashes)
    lists = to_list_array(
        coordinates.astype(np.int32),
        np.diff(np.searchsorted(at, lengths_to_offsets(counts))),
    )
    examples = _add_empty_negatives(
        pa.table({"label": labels, "coordinates": lists}), len(features) - 1
    )
    state = np.zeros((2, len(features)))
    for _ in range(learner.epochs):
        learner.learn(*state, scales, examples)
    return pa.table({"feature": features[:-1][learner.weights(*state)[:-1] != 0]})


def _add_empty_negatives(examples: pa.Table, intercept: int) -> pa.Table:
    """Follow each toxic example by a clean one without words.

    Else a text could count as toxic merely for lacking what the clean ones share, such as a footer.
    """
    blank = pa.table({"label": [0], "coordinates": [[intercept]]}, examples.schema)
    after_toxic = np.flatnonzero(examples["label"]) + 1
    order = np.insert(np.arange(len(examples)), after_toxic, len(examples))
    return pa.concat_tables([examples, blank]).take(order)


def _encode(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Replace each text by the ``coordinates`` of its features. The last is the intercept's.

    They are shuffled in every epoch, so their differences are stored, compressed.
    """
    shared = examples.sparkSession.sparkContext.broadcast(features)

    @F.arrow_udf("binary")
    def coordinates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _FeatureIndex(shared.value)
        compress = zstandard.ZstdCompressor(1).compress

        def encode_portion(texts: pa.Array) -> pa.Array:
            owners, found = finder.find(texts)
            each = np.split(found, np.searchsorted(owners, np.arange(len(texts))))[1:]
            steps = (np.diff(own, prepend=0, append=len(shared.value)) for own in each)
            return pa.array(
                [compress(own.astype(np.int32)) for own in steps], pa.binary()
            )

        for texts in batches:
            yield apply_in_slices(encode_portion, texts)

    return examples.select("turn", "label", coordinates("text").alias("coordinates"))


def _decode_examples(examples: pa.Table | pa.RecordBatch) -> pa.Table:
    packed = np.asarray(examples["coordinates"])
    steps = map(zstandard.ZstdDecompressor().decompress, packed)
    lists = [np.cumsum(np.frombuffer(own, np.int32), dtype=np.int32) for own in steps]
    coordinates = pa.array(lists, pa.list_(pa.int32()))
    return pa.table({"label": examples["label"], "coordinates": coordinates})


def _count_examples(examples: DataFrame, size: int) -> np.ndarray:
    """How many toxic examples, and how many in all, have each coordinate."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, total = np.zeros((2, size))
        for batch in map(_decode_examples, batches):
            coordinates, counts = flatten_lists(batch["coordinates"])
            toxic += np.bincount(coordinates, np.repeat(batch["label"], counts), size)
            total += np.bincount(coordinates, minlength=size)
        at = np.flatnonzero(total)
        yield pa.record_batch([at, toxic[at], total[at]], ["at", "toxic", "total"])

    counted = examples.mapInArrow(count, "at long, toxic double, total double")
    return _sum_by_coordinate(counted, size)


def _fit(examples: DataFrame, size: int, learner: Ftrl) -> np.ndarray:
    """The weight that the presence of each coordinate adds to the margin."""
    toxic, total = _count_examples(examples, size)
    scales = _compute_feature_scales(toxic, total)
    shards = math.ceil(max(total[-1] / _SHARD_EXAMPLES, total.sum() / _SHARD_VALUES))
    sharded = examples.withColumn("shard", F.pmod("turn", F.lit(shards))).groupBy(
        "shard"
    )
    context = examples.sparkSession.sparkContext

    def run_epoch(state: np.ndarray) -> np.ndarray:
        shared = context.broadcast((state, scales))

        def learn(shard: pa.Table) -> pa.Table:
            before, known_scales = shared.value
            after = before.copy()
            in_turn = _add_empty_negatives(
                _decode_examples(shard.sort_by("turn")), size - 1
            )
            learner.learn(*after, known_scales, in_turn)
            at = np.flatnonzero((after != before).any(axis=0))
            return pa.table([at, *(after - before)[:, at]], ["at", "z", "n"])

        changes = sharded.applyInArrow(learn, "at long, z double, n double")
        return state + _sum_by_coordinate(changes, size) / shards

    state = np.zeros((2, size))
    for _ in range(learner.epochs):
        state = run_epoch(state)
    return learner.weights(*state) * scales


def _sum_by_coordinate(rows: DataFrame, size: int) -> np.ndarray:
    """The sums of the columns after ``at``, as a matrix with one column per coordinate."""
    sums = checkpoint(
        rows.groupBy("at").agg(*(F.sum(c).alias(c) for c in rows.columns[1:]))
    )
    at, *values = columns_to_numpy(sums.toArrow(), *rows.columns)
    dense = np.zeros((len(values), size))
    dense[:, at] = values
    return dense


def _compute_feature_scales(
    toxic: np.ndarray, total: np.ndarray, smoothing: float = 4.0
) -> np.ndarray:
    """How far each feature moves the smoothed log odds, in units of a strong feature's effect.

    The odds of a feature with few examples mostly echo their labels, so it is scaled down further.
    """
    rate = toxic[-1] / (total[-1] + 1)
    odds = (toxic + smoothing * rate) / (total - toxic + smoothing * (1 - rate))
    scales = np.abs(np.log(odds * (1 - rate) / rate)) / 4 * total / (total + 1)
    scales[-1] = 1
    return scales
