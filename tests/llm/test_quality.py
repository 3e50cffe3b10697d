"""Tests for word statistics against a Python reference, and for compression-ratio filtering."""

import base64
import random
from collections import Counter
from pydoc_data.topics import topics

import pytest
import zstandard

from larder.llm.quality import PROSE_BANDS, band_limits, fit_bands, evaluate_quality
from tests.llm import corpora, plain
from tests.llm.corpora import make_df, edge_case_rows
from tests.support.rows import assert_same_rows

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
ENGLISH_TEXT = """The ferry left the harbour an hour late, because a lorry had broken down on the ramp
and nobody could find its owner. Most passengers went below to drink tea. A few of us stayed on
deck and watched the town grow small, until rain came in from the west and drove even the gulls
away. By evening the sea was calm again, and we could make out the first lights of the island."""


def expected_counts(doc_id, text):
    words = plain.words(text)
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def expected_compression_ratio(content):
    return len(zstandard.compress(content, 3)) / len(content)


def expected_verdict(text):
    """Return the compression ratio and whether the text is kept, independent of other documents."""

    def is_in_band(content):
        low, high = band_limits(PROSE_BANDS, len(content))
        return low <= expected_compression_ratio(content) <= high

    data = text.encode()
    chunk_ends = [*range(2048, len(data), 2048), len(data)] if len(data) > 2048 else []
    chunks_failed = sum(
        not is_in_band(data[end - 2048 : end]) for end in chunk_ends
    ) > 0.3 * len(chunk_ends)
    return expected_compression_ratio(data), bool(is_in_band(data)) and not (
        chunks_failed or expected_counts(0, text)[-1]
    )


def random_base64_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def numbered_list(n_lines):
    return "\n".join(f"downloaded_successfully_item number_{n}" for n in range(n_lines))


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "A",
        "é#",
        "<漢>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\xa0",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    repeated_text = corpora.text("quarter", 25)
    texts += [
        f"{repeated_text} {corpora.text('rest', count)} {repeated_text}"
        for count in (49, 50)
    ]
    texts += [corpora.text("limit", count) for count in (49, 50, 150_000)]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = evaluate_quality(make_df(spark, rows))
    assert_same_rows(
        result_df.select(COUNT_COLUMNS), [expected_counts(*row) for row in rows]
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_rejects_low_quality_text_with_expected_reason(spark, sample_folder):
    texts = dict(corpora.read_rows(sample_folder, "documents", "doc_id", "text"))
    high_quality_ids = [
        n
        for n, label in corpora.read_rows(sample_folder, "labels", "doc_id", "quality")
        if label
    ]
    prose = max((texts[doc_id] for doc_id in high_quality_ids), key=len)[:10_000]
    cases = [
        (ENGLISH_TEXT, None),
        (prose, None),
        (f"{prose} {random_base64_text(1, 40)}", None),
        ("too few words", "too_short"),
        ("round and round " * 30, "repeated_words"),
        (numbered_list(200), "repetitive"),
        (random_base64_text(0, 200), "incompressible"),
        (f"{prose} {numbered_list(200)}", "repetitive_chunks"),
        (f"{random_base64_text(0, 200)} {numbered_list(150)}", "incompressible_chunks"),
    ]
    result_df = evaluate_quality(make_df(spark, enumerate(text for text, _ in cases)))
    expected = [(n, reason, reason is None) for n, (_, reason) in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "reason", "kept"), expected)

    result_df = evaluate_quality(
        make_df(spark, [(doc_id, texts[doc_id]) for doc_id in high_quality_ids])
    )
    assert result_df.where("NOT base_failed AND NOT kept").isEmpty()


def test_keeps_real_technical_prose(spark):
    result_df = evaluate_quality(make_df(spark, enumerate(topics.values()))).where(
        "NOT base_failed"
    )
    rows = result_df.select("text", "compression_ratio", "kept").collect()
    assert_same_rows(rows, [(row.text, *expected_verdict(row.text)) for row in rows])
    assert sum(row.kept for row in rows) >= 0.95 * len(rows) > 40


def test_band_limits_are_inclusive(spark):
    ratio = expected_compression_ratio(ENGLISH_TEXT.encode())
    documents = make_df(spark, [(1, ENGLISH_TEXT)])
    bands = [(ratio, ratio), (ratio + 1e-12, 2), (0, ratio - 1e-12)]
    reasons = [
        evaluate_quality(documents, [(1, *band)]).first().reason for band in bands
    ]
    assert reasons == [None, "repetitive", "incompressible"]


def test_fitted_bands_reject_more_low_quality_text_and_are_robust_to_duplicates(
    spark, data_root
):
    documents, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    bands = fit_bands(documents)
    result_df = evaluate_quality(documents.join(labels, "doc_id"), bands).where(
        "NOT base_failed"
    )
    keep_rates = (
        result_df.select("quality", "kept").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rates[1] >= 0.999 and keep_rates[0] <= 0.6

    duplicates_df = make_df(
        spark, [(0, ENGLISH_TEXT * 2)] * 5000 + edge_case_rows()[:2]
    )
    refitted_bands = fit_bands(
        documents.select(duplicates_df.columns).union(duplicates_df)
    )
    length = 2 * len(ENGLISH_TEXT)
    assert band_limits(refitted_bands, length) == pytest.approx(
        band_limits(bands, length), abs=0.03
    )


def test_fit_bands_falls_back_to_prose_bands_on_empty_input(spark):
    limits = band_limits(fit_bands(make_df(spark, [])), 3000)
    assert limits == pytest.approx(band_limits(PROSE_BANDS, 3000))


def test_handles_empty_input_and_column_name_collisions(spark):
    assert evaluate_quality(make_df(spark, [])).collect() == []
    result_df = evaluate_quality(
        corpora.with_clashing_columns(make_df(spark, [(1, None)]), "kept")
    )
    assert_same_rows(result_df.select("kept", "compression_ratio"), [(False, None)])
    corpora.assert_clashing_columns_kept(result_df)
