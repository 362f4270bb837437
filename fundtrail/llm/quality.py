"""Document quality filtering based on tokenizer fertility.

Public vocabularies are trained on regular prose, so they split prose into long, varied tokens.
Leftover markup, all-caps text and mojibake instead produce short tokens, byte fallbacks, or highly
repetitive tokens. Typical values vary by language, so thresholds are calibrated per language and
script over the whole corpus.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    percentile,
    size,
    struct,
    when,
)

from fundtrail.llm import corpus, verdicts
from fundtrail.llm.batches import (
    WHITESPACE,
    TextBatchFn,
    map_texts,
    small_batches,
    split_words,
)
from fundtrail.llm.bloom import mix64
from fundtrail.llm.vocabularies import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    ByteBpe,
    PieceModel,
    distribute_tokenizer,
)
from fundtrail.operators.joins import skew_aware_join

SYMBOLS = b"#*$%&|<>"
NON_ASCII_LETTER_BYTES = bytes(
    byte for byte in range(256) if not bytes([byte]).isalpha()
)
REPEAT_NGRAM_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Entropy grows with length, so it is averaged over windows of roughly this many tokens.
ENTROPY_WINDOW_TOKENS = 128
# Shingle size for MinHash. Documents with the same MinHash belong to the same family.
MINHASH_SHINGLE_TOKENS = 16
# Groups with fewer documents are too small to calibrate reliably.
MIN_CALIBRATION_DOCS = 30
# Scripts grouped by similar tokenization behavior. Unlisted scripts fall into the "other" group.
SCRIPT_GROUPS = {
    "latin": ["LATIN"],
    "cyrillic": ["CYRILLIC"],
    "lettered": ["GREEK", "ARABIC", "HEBREW"],
    "sparse": ["DEVANAGARI", "BENGALI", "TAMIL", "THAI", "GEORGIAN", "ARMENIAN"],
    "east_asian": ["CJK", "HIRAGANA", "KATAKANA", "HANGUL"],
}

METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "script": "string",
    "chars_per_token": "double",
    "fallback_share": "double",
    "token_entropy": "double",
    "family": "long",
}

# The concatenated token ids of a batch of texts, and each text's offsets into that array.
EncodedTexts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for one metric, as robust z-scores relative to comparable documents."""

    measure: str
    # Lower bound on the spread, so that noise does not cause rejections in a uniform corpus.
    least_spread: float
    # A document is rejected if one metric is outside ``tolerable`` (the hard limits), or two are
    # outside ``usual`` (the soft limits).
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    # Absolute (soft, hard) limits per script group, used when the corpus has too few documents
    # to calibrate.
    uncalibrated: Mapping[str, tuple[tuple[float, float], tuple[float, float]]]


FIXED_CHARS_PER_TOKEN = {
    "latin": ((1.5, 10), (0.9, 10)),
    "cyrillic": ((1.0, 10), (0.8, 10)),
    "lettered": ((0.8, 10), (0.5, 10)),
    "sparse": ((0.48, 10), (0.4, 10)),
    "east_asian": ((0.55, 10), (0.45, 10)),
    "other": ((0.38, 10), (0.3, 10)),
}
FIXED_FALLBACK_SHARE = {
    "latin": ((0, 0.1), (0, 0.24)),
    "cyrillic": ((0, 0.05), (0, 0.24)),
    "lettered": ((0, 0.1), (0, 0.4)),
    "sparse": ((0, 0.3), (0, 0.5)),
    "east_asian": ((0, 0.4), (0, 0.7)),
    "other": ((0, 0.87), (0, 0.9)),
}
FIXED_TOKEN_ENTROPY = {
    "latin": ((0.76, 1), (0.74, 1)),
    "cyrillic": ((0.72, 1), (0.6, 1)),
    "lettered": ((0.55, 1), (0.45, 1)),
    "sparse": ((0.48, 1), (0.4, 1)),
    "east_asian": ((0.7, 1), (0.55, 1)),
    "other": ((0.46, 1), (0.4, 1)),
}
RULES = (
    QualityRule(
        "chars_per_token", 0.06, (-2.5, np.inf), (-14, 40), FIXED_CHARS_PER_TOKEN
    ),
    QualityRule(
        "fallback_share", 0.02, (-np.inf, 2.5), (-np.inf, 12), FIXED_FALLBACK_SHARE
    ),
    QualityRule(
        "token_entropy", 0.012, (-2.5, np.inf), (-6.5, np.inf), FIXED_TOKEN_ENTROPY
    ),
)


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, **measure_options
) -> DataFrame:
    """Compute quality metrics, calibrate thresholds on them, and mark each row kept or rejected.

    Empty and null texts are rejected. Null ids stay null, and duplicate rows are preserved and get
    the same result. Extra columns are ignored, and empty input produces empty output.
    """
    staging = corpus.MetadataStaging(docs)
    with small_batches(docs.sparkSession):
        metrics = staging.stage(measure(docs, **measure_options))
    return apply_thresholds(
        metrics, staging.stage(calibrate_thresholds(metrics, rules)), rules
    )


def drop_rejected(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass ``assess_quality``, unchanged."""
    return verdicts.without(docs, assess_quality(docs, **options).filter(~col("kept")))


def measure(
    docs: DataFrame,
    piece_model_path: str | None = None,
    byte_bpe_path: str | None = None,
    language_column: str | None = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``lang``, word statistics and fertility metrics for each row.

    - ``n_words``, ``word_chars``, ``n_symbols``: word, word character and symbol counts, with
      words split on ASCII whitespace;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once;
    - ``script``: the Unicode name of the script with the most letters (``LATIN``, ``CJK``, ...);
    - ``chars_per_token`` and ``token_entropy`` (0 to 1): averaged over both tokenizers;
    - ``fallback_share``: the fraction of pieces that are non-whitespace byte fallbacks;
    - ``family``: a MinHash that near duplicates are likely to share.

    Empty and null texts have zero counts and null fertility metrics. A missing language or script
    is "".
    """
    load_piece_model = distribute_tokenizer(
        docs.sparkSession, PieceModel, piece_model_path, PIECE_BPE_FILE
    )
    load_byte_bpe = distribute_tokenizer(
        docs.sparkSession, ByteBpe, byte_bpe_path, BYTE_BPE_FILE
    )

    def make_batch_fn() -> TextBatchFn:
        piece_model = load_piece_model()
        byte_bpe = load_byte_bpe()
        is_fallback = piece_model.is_byte.copy()
        is_fallback[
            [piece_model.library.piece_to_id(f"<0x{byte:02X}>") for byte in WHITESPACE]
        ] = False

        def measure_batch(texts: list[bytes]) -> dict:
            fertility = _tokenizer_metrics(
                texts, piece_model.encode(texts), byte_bpe.encode(texts), is_fallback
            )
            return _word_metrics(texts) | fertility

        return measure_batch

    language = coalesce(corpus.optional_column(docs, language_column), lit("")).alias(
        "lang"
    )
    schema = ", ".join(map(" ".join, METRIC_TYPES.items()))
    metrics = map_texts(
        corpus.select_keyed_texts(docs, language), make_batch_fn, schema
    )
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return corpus.to_report(metrics.withColumn("base_failed", expr(fails_base_rules)))


def calibrate_thresholds(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute baseline statistics per ``script`` and ``lang``; a null ``lang`` is the script rollup.

    The ``ordinary`` struct holds each metric's median and spread (the interquartile range, scaled
    to a standard deviation). Documents that fail the base rules are excluded, and each family of
    near duplicates counts once. Values are rounded first, so each group's aggregation state is a
    histogram of bounded size.
    """
    family_metrics = (
        metrics.filter("NOT base_failed")
        .groupBy("script", "lang", "family")
        .agg(*(F.round(avg(rule.measure), 3).alias(rule.measure) for rule in rules))
    )

    def summarize_metric(name: str) -> Column:
        q1, median, q3 = (percentile(name, [0.25, 0.5, 0.75])[i] for i in range(3))
        return struct(
            median.alias("median"), ((q3 - q1) / 1.349).alias("spread")
        ).alias(name)

    return (
        family_metrics.groupingSets([["script", "lang"], ["script"]], "script", "lang")
        .agg(
            F.count("*").alias("n_docs"),
            struct(*(summarize_metric(rule.measure) for rule in rules)).alias(
                "ordinary"
            ),
        )
        .filter(col("n_docs") >= MIN_CALIBRATION_DOCS)
    )


def apply_thresholds(
    metrics: DataFrame, baselines: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``kept`` and ``out_of_band``, the names of the metrics that caused a rejection.

    Each document is compared with the first available baseline: its language and script, its
    script alone, or its declared language in that language's most common script. If there is none,
    the fixed thresholds for its script group apply. Documents that fail the base rules or contain
    no letters are rejected.
    """
    lang_baselines = baselines.select(
        "script", "lang", col("ordinary").alias("of_language")
    )
    script_baselines = baselines.filter("lang IS NULL").select(
        "script", col("ordinary").alias("of_script")
    )
    main_script_baseline = max_by("ordinary", struct("n_docs", "script"))
    fallback_baselines = (
        baselines.filter("lang != ''")
        .groupBy("lang")
        .agg(main_script_baseline.alias("of_stated"))
    )
    joined = skew_aware_join(metrics, lang_baselines, ["script", "lang"], "left")
    joined = skew_aware_join(joined, script_baselines, ["script"], "left")
    joined = skew_aware_join(joined, fallback_baselines, ["lang"], "left")
    baseline = coalesce("of_language", "of_script", "of_stated")

    soft_violations, hard_violations = [], []
    for rule in rules:
        value = col(rule.measure)
        stats = baseline[rule.measure]
        z_score = (value - stats["median"]) / greatest(
            stats["spread"], lit(rule.least_spread)
        )
        within_fixed = _within_fixed_thresholds(rule)
        within_soft = coalesce(z_score.between(*rule.usual), within_fixed[0])
        within_hard = coalesce(z_score.between(*rule.tolerable), within_fixed[1])
        soft_violations.append(when(~within_soft, rule.measure))
        hard_violations.append(when(~within_hard, rule.measure))
    soft_violations, hard_violations = (
        array_compact(array(*names)) for names in (soft_violations, hard_violations)
    )
    out_of_band = when(
        size(soft_violations) > 1, array_union(soft_violations, hard_violations)
    )
    return joined.select(
        *metrics.columns, out_of_band.otherwise(hard_violations).alias("out_of_band")
    ).withColumn(
        "kept", expr("NOT base_failed AND script != '' AND size(out_of_band) = 0")
    )


def _within_fixed_thresholds(rule: QualityRule) -> Column:
    """Check a metric against its script group's fixed limits, returning ``[soft, hard]`` flags."""

    def within_limits(group: str) -> Column:
        return array(
            *(col(rule.measure).between(*limits) for limits in rule.uncalibrated[group])
        )

    checks = within_limits("other")
    for group, scripts in SCRIPT_GROUPS.items():
        checks = when(col("script").isin(scripts), within_limits(group)).otherwise(
            checks
        )
    return checks


def _word_metrics(texts: list[bytes]) -> dict:
    words, offsets = split_words(texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": [
            len(text.translate(None, WHITESPACE).decode()) for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": _count_repeated_words(words.indices.to_numpy(), offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    Each word is hashed with its text's index, so n-grams never match across texts.
    """
    text_idx = _text_indices(offsets)
    ngram_hashes = _rolling_hashes(
        mix64((text_idx << 32 | word_ids).view(np.uint64)), REPEAT_NGRAM_WORDS
    )
    sorted_hashes = np.sort(ngram_hashes)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = np.flatnonzero(pc.is_in(ngram_hashes, repeated_hashes))
    newly_covered = np.minimum(
        np.diff(starts, prepend=-REPEAT_NGRAM_WORDS), REPEAT_NGRAM_WORDS
    )
    return np.bincount(text_idx[starts], newly_covered, len(offsets) - 1).astype(
        np.int64
    )


def _tokenizer_metrics(
    texts: list[bytes],
    pieces: EncodedTexts,
    tokens: EncodedTexts,
    is_fallback: np.ndarray,
) -> dict:
    n_chars = np.array([len(text.decode()) for text in texts])
    n_pieces = np.diff(pieces[1])
    n_tokens = np.diff(tokens[1])
    n_fallbacks = np.diff(
        np.searchsorted(np.flatnonzero(is_fallback[pieces[0]]), pieces[1])
    )
    ratios = {
        "chars_per_token": 2 * n_chars / np.maximum(n_pieces + n_tokens, 1),
        "fallback_share": n_fallbacks / np.maximum(n_pieces, 1),
        "token_entropy": (
            _normalized_entropies(*pieces) + _normalized_entropies(*tokens)
        )
        / 2,
    }
    is_empty = (n_pieces == 0) | (n_tokens == 0)
    return {
        "script": list(map(_detect_script, texts)),
        "family": _minhashes(*tokens),
        **{name: pa.array(values, mask=is_empty) for name, values in ratios.items()},
    }


def _detect_script(text: bytes) -> str:
    if 2 * len(text.translate(None, NON_ASCII_LETTER_BYTES)) > len(text):
        return "LATIN"
    script_counts = Counter()
    for character, count in sorted(Counter(text.decode()).items()):
        if character.isalpha():
            script_counts[
                unicodedata.name(character, "OTHER").partition(" ")[0]
            ] += count
    return max(script_counts, key=script_counts.get, default="")


def _normalized_entropies(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean window entropy, normalized by the entropy of all-distinct tokens."""
    n_ids = np.diff(offsets)
    n_windows = np.maximum(1, np.round(n_ids / ENTROPY_WINDOW_TOKENS)).astype(np.int64)
    window_offsets = np.append(0, np.cumsum(n_windows))
    text_idx = _text_indices(window_offsets)
    window_pos = np.arange(len(text_idx)) - window_offsets[text_idx]
    starts = (
        offsets[text_idx]
        + (window_pos * n_ids[text_idx] + n_windows[text_idx] - 1)
        // n_windows[text_idx]
    )
    window_idx = _text_indices(np.append(starts, len(ids)))
    keys, counts = np.unique(window_idx << 32 | ids, return_counts=True)
    keys = keys[counts > 1]
    counts = counts[counts > 1]
    entropy_deficit = np.bincount(
        text_idx[keys >> 32], counts * np.log(counts), len(n_ids)
    )
    max_entropy = np.maximum(n_ids, 1) * np.log(np.maximum(n_ids / n_windows, 2))
    return np.maximum(0, 1 - entropy_deficit / max_entropy)


def _minhashes(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return each text's minimum shingle hash, or 0 if the text is shorter than one shingle."""
    shingle_hashes = _rolling_hashes(ids.astype(np.uint64), MINHASH_SHINGLE_TOKENS) >> 1
    spans = zip(offsets.tolist(), (offsets[1:] - MINHASH_SHINGLE_TOKENS + 1).tolist())
    return [
        int(shingle_hashes[start:end].min()) if start < end else 0
        for start, end in spans
    ]


def _text_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each element to the index of the offset range that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values. The size must be a power of two."""
    width = 1
    while width < window_size:
        hashes = mix64(hashes[:-width] + width) + hashes[width:]
        width = 2 * width
    return hashes
