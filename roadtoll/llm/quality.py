"""Text quality scoring with heuristic rules and a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams. It is trained on a
bounded sample of labelled documents: each partition of the sample trains its own model, and the
weights are averaged. Margins are then calibrated to probabilities on a holdout set (Platt scaling).
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, pmod, when, xxhash64

from roadtoll.llm.documents import text_or_empty, with_struct_fields
from roadtoll.llm.groups import isin_longs
from roadtoll.llm.hashing import ngram_hashes, string_hashes
from roadtoll.llm.tasks import batch_by_weight, map_partitions, make_struct_udf
from roadtoll.storage import release, stash

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"

FEATURE_BITS = 18
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 4)
# N-grams are counted in blocks of this many positions to bound array sizes for long texts.
BLOCK_POSITIONS = 1 << 18
# 1 / CALIBRATION_FOLDS of the sampled texts in each class are held out for calibration.
CALIBRATION_FOLDS = 5
# Approximate bytes of training text per model. The features take about ten times as much memory.
PARTITION_BYTES = 4 << 20
EPOCHS = 8
LEARNING_RATE = 4.0

_QUALITY_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, p_good double"""


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights, plus the slope and intercept that map margins to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, text: bytes, words: Sequence[bytes]) -> float:
        """Return the uncalibrated score for a UTF-8 text and its words."""
        indices, values = _extract_features(text, words)
        return float((self.weights[indices] * values).sum())

    def probability(self, text: bytes, words: Sequence[bytes]) -> float:
        """Return the calibrated probability that the text is labelled good."""
        return float(_sigmoid(self.slope * self.margin(text, words) + self.intercept))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, seed: int = 0
) -> QualityModel:
    """Train and calibrate the classifier on a seeded sample of at most ``max_rows`` labelled rows.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Labels that are null,
    have any other value or match no document are ignored, and duplicate rows count once. Identical
    texts fall on the same side of the train/holdout split, which is stratified so that a rare class
    appears on both sides. If either class has fewer than two distinct texts, the model always
    predicts the sample's smoothed positive rate (0.5 if there are no labels). The model is
    independent of the input partitioning.
    """
    sample_df = stash(_sample_labelled_docs(docs, labels, max_rows, seed), "labelled")
    try:
        rows = sample_df.select(
            "digest", "good", length("text").alias("size")
        ).collect()
        holdout_by_class = _select_holdout_digests(rows)
        if not all(holdout_by_class):
            n_good, n_bad = (
                1 + sum(row.good == label for row in rows) for label in (1, 0)
            )
            return QualityModel(
                np.zeros(1 << FEATURE_BITS, np.float32), 0.0, np.log(n_good / n_bad)
            )
        digests = set().union(*holdout_by_class)
        n_partitions = (
            sum(row.size for row in rows if row.digest not in digests)
            // PARTITION_BYTES
            + 1
        )
        is_holdout = isin_longs("digest", digests)
        raw_model = QualityModel(
            _fit_averaged_weights(sample_df.where(~is_holdout), n_partitions)
        )
        return QualityModel(
            raw_model.weights, *_fit_calibration(raw_model, sample_df.where(is_holdout))
        )
    finally:
        release(sample_df)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = 0.5,
    high_threshold: float = 0.9,
) -> DataFrame:
    """Add text metrics, the probability ``p_good``, a ``grade`` and a ``kept`` flag to ``docs``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 5-gram). ``base_failed`` flags texts with fewer
    than ten words or more than 20% repeated words, so null and empty texts fail.

    The grade is low below ``keep_threshold``, medium below ``high_threshold`` and high otherwise. A
    document is kept if it passes the heuristic rules and isn't graded low. Rows are scored
    independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_text(text: bytes) -> tuple:
        words = text.split()
        return *_compute_text_metrics(text, words), broadcast_model.value.probability(
            text, words
        )

    scores = make_struct_udf(docs.sparkSession, score_text, _QUALITY_SCHEMA)(
        text_or_empty().cast("binary")
    )
    n_words = col("n_words")
    p_good = col("p_good")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    grade = (
        when(p_good < keep_threshold, "low")
        .when(p_good < high_threshold, "medium")
        .otherwise("high")
    )
    return with_struct_fields(docs, scores).withColumns(
        {
            "base_failed": failed,
            "grade": grade,
            "kept": ~failed & (p_good >= keep_threshold),
        }
    )


def _compute_text_metrics(text: bytes, words: Sequence[bytes]) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: Sequence[bytes]) -> int:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    hashes = ngram_hashes(string_hashes(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[i : i + REPEAT_WINDOW]) for i in starts)
    starts = [i for i in starts if counts[tuple(words[i : i + REPEAT_WINDOW])] > 1]
    return int(np.minimum(np.diff([*starts, len(words)]), REPEAT_WINDOW).sum())


def _extract_features(
    text: bytes, words: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized hashed n-gram counts as a sparse (indices, values) vector."""
    chars = text.decode(errors="replace")
    starts = range(0, len(chars) + 1, BLOCK_POSITIONS)
    indices, counts = reduce(
        _sum_sparse_vectors, (_count_ngrams(chars, words, start) for start in starts)
    )
    return indices, (counts / np.sqrt(np.square(counts, dtype=float).sum())).astype(
        np.float32
    )


def _count_ngrams(
    chars: str, words: Sequence[bytes], start: int
) -> tuple[np.ndarray, ...]:
    """Return the feature indices and counts of n-grams that begin in the block at ``start``."""
    block = slice(start, start + BLOCK_POSITIONS + max(WORD_GRAMS + CHARACTER_GRAMS))
    word_hashes = string_hashes(words[block])
    code_points = np.frombuffer(chars[block].encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    ngram_args = [(word_hashes, n) for n in WORD_GRAMS] + [
        (code_points, n) for n in CHARACTER_GRAMS
    ]
    hashes = np.concatenate(
        [ngram_hashes(*args)[:BLOCK_POSITIONS] for args in ngram_args]
    )
    return np.unique(
        (hashes >> (64 - FEATURE_BITS)).astype(np.int32), return_counts=True
    )


def _sum_sparse_vectors(*vectors: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Sum sparse vectors given as (indices, counts) pairs."""
    totals = np.bincount(*map(np.concatenate, zip(*vectors)))
    indices = np.flatnonzero(totals)
    return indices, totals[indices]


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample labelled ids, then fetch their texts by broadcast join to avoid a corpus shuffle."""
    texts_df = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    sample_key = xxhash64(lit(seed), col("doc_id").cast("bigint"))
    sampled_labels_df = (
        labels.select("doc_id", col("quality").try_cast("double").alias("good"))
        .where("good IN (0, 1)")
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .distinct()
        .orderBy(sample_key, "good")
        .limit(max_rows)
    )
    return (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy(sample_key.alias("draw"), "good")
        .agg(F.min("text").alias("text"))
        .withColumn("digest", xxhash64(lit(seed), "text"))
    )


def _select_holdout_digests(rows: Sequence[Row]) -> list[list[int]]:
    """Return the digests to hold out for each class. A text with both labels counts as bad."""
    bad_digests = {row.digest for row in rows if not row.good}
    good_digests = {row.digest for row in rows} - bad_digests
    return [
        sorted(digests)[1::CALIBRATION_FOLDS] for digests in (bad_digests, good_digests)
    ]


def _fit_averaged_weights(train_df: DataFrame, n_partitions: int) -> np.ndarray:
    def fit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            for batch in batch_by_weight(
                partition_rows, 2 * PARTITION_BYTES, lambda row: len(row[2])
            ):
                weights = _fit_sgd(
                    [(label, *_extract_features(t, t.split())) for _, label, t in batch]
                )
                yield partition_id, len(batch), weights.tobytes()

    partitioned_df = (
        train_df.withColumn("part", pmod("draw", n_partitions))
        .repartition(n_partitions, "part")
        .sortWithinPartitions("part", "draw", "good")
        .select("part", "good", "text")
    )
    models = sorted(
        map_partitions(
            partitioned_df, fit_partition, "part bigint, rows int, weights binary"
        ).collect()
    )
    weights = [np.frombuffer(model.weights, np.float32) for model in models]
    return np.average(weights, 0, [model.rows for model in models]).astype(np.float32)


def _fit_sgd(examples: Sequence[tuple[float, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Run stochastic gradient descent on the logistic loss, regularized by early stopping."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    for epoch in range(EPOCHS):
        lr = LEARNING_RATE * (1 - epoch / EPOCHS)
        for label, indices, values in examples:
            weights[indices] += (
                lr * (label - _sigmoid((weights[indices] * values).sum())) * values
            )
    return weights


def _fit_calibration(
    raw_model: QualityModel, holdout_df: DataFrame
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on the holdout margins and labels."""
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(raw_model)
    margin_udf = make_struct_udf(
        holdout_df.sparkSession,
        lambda text: (broadcast_model.value.margin(text, text.split()),),
        "m double",
    )
    margins, labels = np.array(
        sorted(holdout_df.select(margin_udf("text")["m"], "good").collect())
    ).T
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    design = np.column_stack([margins, np.ones_like(margins)])
    coef = np.zeros(2)
    # Scale steps by an upper bound on the Hessian so that, unlike Newton's, they never overshoot.
    step_matrix = np.linalg.pinv(design.T @ design / 4) @ design.T
    while (
        np.abs(delta := step_matrix @ (targets - _sigmoid(design @ coef))).max() > 1e-7
    ):
        coef += delta
    return float(coef[0]), float(coef[1])
