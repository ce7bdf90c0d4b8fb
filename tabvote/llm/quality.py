"""Score document quality by comparing n-gram likelihoods in trusted text and in the raw corpus.

Unigrams and bigrams are hashed into buckets, and one multinomial over the buckets is fitted to trusted documents and
one to the whole corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). The score
of a document is its log-likelihood ratio per n-gram. No text is shuffled: tasks emit bucket counts, and scoring is a
projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from tabvote.llm.documents import text_or_empty, with_struct_fields
from tabvote.llm.text_arrays import (
    GOLDEN_RATIO,
    TextBuffer,
    iter_text_chunks,
    groups,
    hash_spans,
    hash_windows,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_true_runs,
    word_spans,
)

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)
REPEAT_WINDOW = 3
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
SPACE, LETTER, PUNCTUATION = range(3)
BYTE_CLASS = np.array(
    [
        (
            SPACE
            if bytes([b]).isspace()
            else LETTER if b > 127 or bytes([b]).isalnum() else PUNCTUATION
        )
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    By default, a document's n-grams must on average be at least half as likely in trusted text as in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = math.log(0.5)


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 500_000
) -> DataFrame:
    """Return the documents labelled high quality and not flagged as toxic.

    At most ``max_documents`` labels are sampled, by a hash of the id, to bound the size of the broadcast.
    """
    trusted_ids = labels.where(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    sampled = trusted_ids.where(
        pmod(xxhash64("doc_id"), lit(max(trusted_ids.count(), 1))) < 2 * max_documents
    )
    return docs.join(
        broadcast(sampled.orderBy(xxhash64("doc_id")).limit(max_documents)),
        "doc_id",
        "left_semi",
    )


@dataclass(frozen=True)
class QualityModel:
    """A hashed n-gram model that stores the log ratio of trusted to raw probability for each bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        buckets: int = 1 << 16,
        pseudo_count: float = 2.0,
    ) -> QualityModel:
        """Fit the model on all n-grams of both tables. If either has no text, every document scores 0.

        Both multinomials are smoothed towards the uniform distribution in the same proportion: ``pseudo_count`` per
        bucket, relative to the trusted counts. This avoids penalising a bucket just because the trusted table is
        smaller.
        """
        partial_counts = [
            df.select(text_or_empty())
            .mapInArrow(partial(_count_buckets, buckets), "bucket long, n long")
            .withColumn("side", lit(index))
            for index, df in enumerate((raw, trusted))
        ]
        totals = (
            partial_counts[0]
            .union(partial_counts[1])
            .groupBy("side", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((2, buckets))
        counts[totals["side"].to_numpy(), totals["bucket"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        raw_counts, trusted_counts = counts
        expected = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
        return cls(
            np.log((trusted_counts + pseudo_count) / (expected + pseudo_count))
            * raw_counts.any()
        )

    def judge(self, docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
        """Add quality metrics to every row, replacing existing columns of the same name.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: words covered by trigrams that occur more than once in the text.
        - ``base_failed``: the text has too few words, or too many repeated words.
        - ``kept``: the base rules pass and ``score``, the log-likelihood ratio per n-gram, meets the threshold.

        Words are split on ASCII whitespace. A null or empty text gets zero counts, scores 0 and fails. Only the text
        is read, so duplicate rows get the same result and nulls in other columns pass through. Empty input gives an
        empty result.
        """
        return with_struct_fields(docs, self._verdict(rules))

    def filter(
        self, docs: DataFrame, rules: QualityRules = QualityRules()
    ) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, with all columns unchanged."""
        return docs.where(self._verdict(rules)["kept"])

    def _verdict(self, rules: QualityRules) -> Column:
        log_ratios = self.log_ratios

        def evaluate_batch(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _evaluate_quality(texts, log_ratios, rules)
                    for _, texts in iter_text_chunks(column)
                ]
            )

        return arrow_udf(evaluate_batch, VERDICT_SCHEMA)(text_or_empty())


def _ngram_buckets(texts: TextBuffer, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of each unigram and bigram. Tokens are runs of alphanumerics or punctuation."""
    classes = BYTE_CLASS[texts.data]
    starts, lengths = groups(classes)
    is_token = classes[starts] != SPACE
    starts = starts[is_token]
    lengths = lengths[is_token]
    unigrams = hash_spans(texts.data, starts, starts + lengths)
    text_idx = counts_to_parent_indices(texts.count_per_text(starts))
    has_next = np.flatnonzero(text_idx[:-1] == text_idx[1:])
    hashes = np.concatenate((unigrams, hash_windows(unigrams, 2)[has_next]))
    return (((hashes >> 32) * np.uint64(buckets)) >> 32).view(np.int64), np.concatenate(
        (text_idx, text_idx[has_next])
    )


def _count_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            counts += np.bincount(_ngram_buckets(texts, buckets)[0], minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _evaluate_quality(
    texts: TextBuffer, log_ratios: np.ndarray, rules: QualityRules
) -> pa.StructArray:
    data, n_texts = texts.data, len(texts.starts)
    starts, ends = word_spans(data)
    n_words = texts.count_per_text(starts)
    word_bytes = np.diff(counts_to_offsets(ends - starts)[counts_to_offsets(n_words)])
    continuation_bytes = texts.count_per_text(np.flatnonzero(data & 0xC0 == 0x80))
    n_repeat_words = _count_repeat_words(hash_spans(data, starts, ends), n_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    buckets, text_idx = _ngram_buckets(texts, len(log_ratios))
    score = np.bincount(text_idx, log_ratios[buckets], n_texts) / np.maximum(
        np.bincount(text_idx, minlength=n_texts), 1
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": texts.count_per_text(np.flatnonzero(IS_SYMBOL[data])),
        "n_dup_lines": _count_duplicate_lines(texts, starts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= rules.min_score),
        "score": score,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_repeat_words(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    text_idx = counts_to_parent_indices(n_words)
    ngram_starts = concat_ranges(
        counts_to_offsets(n_words)[:-1], np.maximum(n_words - REPEAT_WINDOW + 1, 0)
    )
    ngram_hashes = (
        hash_windows(word_hashes, REPEAT_WINDOW)
        + text_idx.view(np.uint64) * GOLDEN_RATIO
    )[ngram_starts]
    order = np.argsort(ngram_hashes)
    _, occurrences = groups(ngram_hashes[order])
    repeated_starts = ngram_starts[order[np.repeat(occurrences > 1, occurrences)]]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(text_idx[is_repeated], minlength=len(n_words))


def _count_duplicate_lines(texts: TextBuffer, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = find_true_runs(texts.data != ord("\n"))
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[has_word], ends[has_word]
    n_lines = texts.count_per_text(starts)
    text_idx = counts_to_parent_indices(n_lines)
    line_hashes = (
        hash_spans(texts.data, starts, ends) + text_idx.view(np.uint64) * GOLDEN_RATIO
    )
    return n_lines - np.bincount(
        text_idx[np.unique(line_hashes, return_index=True)[1]], minlength=len(n_lines)
    )
