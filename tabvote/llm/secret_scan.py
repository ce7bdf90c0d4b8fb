"""Secret detection using regex patterns and a compression-based entropy estimate.

Three patterns match well-known secret formats. In addition, every long string near a keyword such as "key" or "bearer"
is a candidate, as are any long strings adjacent to it. Zstandard compresses the surrounding text with and without the
candidate, using a dictionary of the corpus's identifiers. Names and paths match the dictionary or context and add few
bytes, whereas a random key adds many.
Document text is never shuffled: Spark counts identifiers for the dictionary, and the scan is a projection.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring,
    when,
    zip_with,
)

from tabvote.llm.documents import text_or_empty

HIGH_ENTROPY_KIND = "novel"
# Maps each kind to (pattern, minimum secret length). The pattern's last group captures the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SENSITIVE_KEYWORD_PATTERN = r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|private)"
# Key prefixes of widely used services. A candidate with one of these needs no nearby keyword.
KEY_PREFIX_PATTERN = (
    r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ)"
)
IDENTIFIER_PATTERN = r"[A-Z]?[a-z]{3,24}"
# Tokens between separators, and word-like tokens such as "bucket2", "BUCKET" or "getHTTPBucketId".
ALPHANUMERIC_PATTERN = re.compile(r"[A-Za-z0-9]+")
WORDS_PATTERN = re.compile(
    r"(?:[A-Z]{1,15}|[A-Z]?[a-z]{1,15}+(?:(?:[A-Z][a-z])?[A-Z]{1,5}[a-z]{2,15}+)*+(?:[A-Z][a-z])?)[0-9]{0,3}"
)
# Common key alphabets, indexed by size. Any other string is treated as base64.
ALPHABET_PATTERNS = {
    10: r"[0-9]+",
    16: r"[0-9A-F-]+|[0-9a-f-]+",
    32: r"[A-Z2-7]+=*|[a-z2-7]+=*",
    36: r"[A-Z0-9]+|[a-z0-9]+",
    62: r"[A-Za-z0-9]+",
}
# A literal or escaped line break, with any surrounding quotes, indentation and comment markers.
LINE_BREAK_PATTERN = (
    r"""[ \t"'+]*+(?:\\?[\r\n]|\\[rn])(?:[\s"'>#*]|\\[rn]|(?:\+|//) )*+"""
)
# Separators between the parts of one secret, and between the strings in a list.
PART_SEPARATOR_PATTERN = re.compile(rf"\.(?:([A-Za-z0-9_-]*)\.)?|{LINE_BREAK_PATTERN}")
PUNCTUATION_PATTERN = re.compile(r"(?:\\[rnt]|[\W_])*+")
# The short last line of a line-wrapped secret.
LAST_LINE_PATTERN = re.compile(
    rf"""{LINE_BREAK_PATTERN}(?!---)([A-Za-z0-9+/_-]++=*+)(?=[ \t]*(?:[\r\n"']|\\[rn]|\Z))({LINE_BREAK_PATTERN}-----END)?"""
)
SPAN_TYPE = "array<struct<kind: string, start: long, end: long>>"
COMPRESSION_LEVEL = 15
# Two random keys are very unlikely to share a substring this long.
MIN_COMMON_SUBSTRING_LENGTH = 8
# Zstandard finds no matches in an input's last bytes. Without padding, this would inflate the context-only size.
TRAILER = bytes(16)


@dataclass(frozen=True)
class EntropyConfig:
    """Thresholds for flagging an incompressible string as a secret.

    The string must have at least ``min_length`` characters and a sensitive keyword inside it or within ``reach``
    characters on either side. Strings separated only by punctuation share a keyword. The string must also add at
    least ``min_bytes_per_char`` to the compressed size of the ``context`` characters on either side. That threshold
    applies to base64 and is scaled by bits per character for smaller alphabets.
    """

    min_length: int = 16
    reach: int = 40
    context: int = 512
    min_bytes_per_char: float = 0.75

    @property
    def candidate(self) -> str:
        """Regex for strings of at least ``min_length``. A match can't start on the letter of an escaped line break."""
        return rf"(?!(?<=\\)[rn])[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


def build_identifier_dictionary(docs: DataFrame, max_identifiers: int = 4096) -> bytes:
    """Build a compression dictionary from the top words by document frequency in documents with a sensitive keyword.

    Only word-like identifiers are counted, split into runs of lowercase letters, so frequently copied keys and key
    fragments are excluded. The most frequent words come last, where matches are cheapest to encode.
    """
    text = text_or_empty()
    non_word_pattern = rf"(?<![A-Za-z0-9])(?!{WORDS_PATTERN.pattern}(?![A-Za-z0-9]))(?!{IDENTIFIER_PATTERN}(?![A-Za-z0-9])){ALPHANUMERIC_PATTERN.pattern}"
    words = array_distinct(
        regexp_extract_all(
            regexp_replace(text, non_word_pattern, ""), lit(IDENTIFIER_PATTERN), 0
        )
    )
    sensitive_docs = docs.select(text).where(
        arrow_udf(_has_sensitive_keyword, "boolean")("text")
    )
    counts = (
        sensitive_docs.select(explode(words).alias("word"))
        .groupBy("word")
        .count()
        .where(col("count") > 1)
    )
    top_words = counts.orderBy(desc("count"), "word").take(max_identifiers)
    return "_".join(row.word for row in reversed(top_words)).encode()


def find_secrets(
    docs: DataFrame,
    dictionary: bytes,
    config: EntropyConfig = EntropyConfig(),
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace a ``secrets`` column of (``kind``, ``start``, ``end``) spans, sorted by start.

    Offsets are zero-based code points, with an exclusive end. The kinds are ``assign`` (a value assigned to a
    password, secret, token or API key), ``access`` (a cloud access key id), ``hex`` (a long hexadecimal string) and
    ``novel`` (a high-entropy string). Spans of different kinds may overlap, and ties are sorted in that order. A string
    fully covered by pattern matches is not also reported as ``novel``. A secret split by line breaks or dots gets one
    span per part. Null or empty text has no secrets. Only the text column is read, so duplicate rows get the same spans
    and nulls in other columns pass through. Empty input gives empty output.

    With ``whole_matches``, an ``assign`` span starts at the name being assigned to, which suits reporting. By default
    it covers only the value, which suits redaction.
    """

    def scan(column: pa.Array) -> pa.Array:
        compression_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, compression_dict, write_content_size=False
        )
        prefilter = "|".join(
            [
                SENSITIVE_KEYWORD_PATTERN,
                KEY_PREFIX_PATTERN,
                *(pattern for pattern, _ in SECRET_PATTERNS.values()),
            ]
        )
        spans = [[]] * len(column)
        for row in np.flatnonzero(
            pc.match_substring_regex(column, prefilter).to_numpy(zero_copy_only=False)
        ):
            spans[row] = _scan_text(
                column[row].as_py(), compressor, config, whole_matches
            )
        return pa.array(
            spans,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return docs.withColumn("secrets", arrow_udf(scan, SPAN_TYPE)(text_or_empty()))


def redact_secrets(
    text_col: str = "text", secrets_col: str = "secrets", mask: str = "[SECRET]"
) -> Column:
    """Replace each run of overlapping secret spans with ``mask``. Null text stays null."""
    gap_starts = concat(array(lit(0)), sort_array(col(secrets_col)["end"]))
    gap_ends = concat(col(secrets_col)["start"], array(length(text_col)))

    def extract_gap(start: Column, end: Column) -> Column:
        return when(
            start <= end,
            substring(text_col, (start + 1).cast("int"), (end - start).cast("int")),
        )

    return when(
        isnotnull(text_col),
        array_join(zip_with(gap_starts, gap_ends, extract_gap), mask),
    )


def _has_sensitive_keyword(column: pa.Array) -> pa.Array:
    return pc.match_substring_regex(column, SENSITIVE_KEYWORD_PATTERN)


def _scan_text(
    text: str,
    compressor: zstandard.ZstdCompressor,
    config: EntropyConfig,
    whole_matches: bool,
) -> list[_Span]:
    spans = [
        _Span(kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    for group in _group_adjacent_candidates(
        text,
        re.finditer(config.candidate, text),
        PART_SEPARATOR_PATTERN,
        PUNCTUATION_PATTERN,
    ):
        if not _is_sensitive(text, group, config):
            continue
        for parts in _group_adjacent_candidates(text, group, PART_SEPARATOR_PATTERN):
            secret_parts = _find_secret_parts(text, parts, compressor, config)
            spans += [
                _Span(HIGH_ENTROPY_KIND, start, end)
                for start, end in secret_parts
                if not covered[start:end].all()
            ]
    return sorted(spans, key=lambda span: span.start)


def _group_adjacent_candidates(
    text: str, candidates: Iterable[re.Match], *separators: re.Pattern
) -> Iterator[list[re.Match]]:
    """Group consecutive candidates when the text between them fully matches one of ``separators``."""
    group = []
    for candidate in candidates:
        if group and not any(
            separator.fullmatch(text, group[-1].end(), candidate.start())
            for separator in separators
        ):
            yield group
            group = []
        group.append(candidate)
    if group:
        yield group


def _span_has_keyword(text: str, start: int, end: int) -> bool:
    return bool(
        re.compile(SENSITIVE_KEYWORD_PATTERN, re.ASCII).search(text, start, end)
    )


def _has_key_prefix_or_keyword(
    text: str, candidate: re.Match, config: EntropyConfig
) -> bool:
    start = candidate.start()
    return bool(re.match(KEY_PREFIX_PATTERN, candidate[0])) or _span_has_keyword(
        text, start - config.reach, start
    )


def _is_sensitive(text: str, group: list[re.Match], config: EntropyConfig) -> bool:
    """Check whether a candidate group has a known key prefix or a sensitive keyword in or near it.

    Long encoded data can contain "key" by chance, so only word-like tokens count away from the group's boundaries.
    """
    _, end = _find_wrapped_tail(text, group[-1].end(), config) or group[-1].span()
    if any(
        _span_has_keyword(text, edge - config.reach, edge + config.reach)
        for edge in (group[0].start(), end)
    ):
        return True
    words = " ".join(
        filter(
            WORDS_PATTERN.fullmatch,
            ALPHANUMERIC_PATTERN.findall(text, group[0].start(), end),
        )
    )
    return _span_has_keyword(words, 0, len(words)) or any(
        re.match(KEY_PREFIX_PATTERN, part[0]) for part in group
    )


def _find_secret_parts(
    text: str,
    parts: list[re.Match],
    compressor: zstandard.ZstdCompressor,
    config: EntropyConfig,
) -> Iterator[tuple[int, int]]:
    """Yield the secret spans of a multi-part candidate.

    One high-entropy part flags the others, even a header that compresses well. A part made up only of words is tested
    on its own, and only if it has a known key prefix, follows a keyword or belongs to a detected secret.
    """

    def meets_thresholds(start: int, end: int) -> bool:
        return end - start >= config.min_length and _is_high_entropy(
            text, start, end, compressor, config
        )

    trimmed_spans = {
        part.span(): trimmed
        for part in parts
        if (trimmed := _trim_surrounding_words(text, *part.span()))
    }
    is_secret = any(
        meets_thresholds(*span)
        for original, trimmed in trimmed_spans.items()
        for span in {original, trimmed}
    )
    for part in parts:
        if part.span() in trimmed_spans:
            if is_secret:
                yield part.span()
        elif (
            is_secret or _has_key_prefix_or_keyword(text, part, config)
        ) and meets_thresholds(*part.span()):
            yield part.span()
    if is_secret:
        separators = (
            PART_SEPARATOR_PATTERN.fullmatch(text, left.end(), right.start())
            for left, right in pairwise(parts)
        )
        yield from (separator.span(1) for separator in separators if separator[1])
        if last_line := _find_wrapped_tail(text, parts[-1].end(), config):
            yield last_line


def _trim_surrounding_words(text: str, start: int, end: int) -> tuple[int, int] | None:
    """Trim leading and trailing words, which would lower a key's entropy. Return None if the span is all words."""
    non_words = [
        token
        for token in ALPHANUMERIC_PATTERN.finditer(text, start, end)
        if not WORDS_PATTERN.fullmatch(token[0])
    ]
    return (non_words[0].start(), non_words[-1].end()) if non_words else None


def _find_wrapped_tail(
    text: str, end: int, config: EntropyConfig
) -> tuple[int, int] | None:
    """Return the span of a wrapped string's last line if it is too short to be a candidate and not just a word."""
    line = LAST_LINE_PATTERN.match(text, end)
    if line and not re.match(config.candidate, line[1]):
        is_padded = line[1].endswith("=") and len(line[1]) % 4 == 0
        is_assignment = line[1].endswith("=") and re.match(
            r"""["'][A-Za-z0-9]""", text[line.end(1) : line.end(1) + 2]
        )
        if (
            line[2]
            or not is_assignment
            and (is_padded or _trim_surrounding_words(text, *line.span(1)))
        ):
            return line.span(1)
    return None


def _is_high_entropy(
    text: str,
    start: int,
    end: int,
    compressor: zstandard.ZstdCompressor,
    config: EntropyConfig,
) -> bool:
    """Check whether a string compresses about as poorly as a random string over the same alphabet.

    A short key can match its context's character frequencies by chance, so a string that is mostly non-word tokens
    and shares no long substring with its context is also tested against the dictionary alone.
    """
    candidate = text[start:end]
    context = _extract_context(text, start, end, config)
    alphabet_size = next(
        (
            size
            for size, pattern in ALPHABET_PATTERNS.items()
            if re.fullmatch(pattern, candidate)
        ),
        64,
    )

    def is_incompressible(prefix: str) -> bool:
        size_before, size_after = (
            len(compressor.compress(sample.encode() + TRAILER))
            for sample in (prefix, prefix + candidate)
        )
        return size_after - size_before >= config.min_bytes_per_char * math.log(
            alphabet_size, 64
        ) * len(candidate)

    if is_incompressible(context):
        return True
    n_non_word_chars = sum(
        len(token)
        for token in ALPHANUMERIC_PATTERN.findall(candidate)
        if not WORDS_PATTERN.fullmatch(token)
    )
    return (
        2 * n_non_word_chars > len(candidate)
        and not _has_common_substring(candidate, context)
        and is_incompressible("")
    )


def _has_common_substring(string: str, other: str) -> bool:
    return any(
        string[i : i + MIN_COMMON_SUBSTRING_LENGTH] in other
        for i in range(len(string) - MIN_COMMON_SUBSTRING_LENGTH + 1)
    )


def _extract_context(text: str, start: int, end: int, config: EntropyConfig) -> str:
    """Return the text around a candidate, removing anything that would make a real key compress well.

    Other occurrences of the candidate are removed so that a repeated key is still detected. Other keys would prime the
    compressor with the same alphabet, so long strings keep only words and tokens sharing a substring with the candidate.
    """
    candidate = text[start:end]

    def filter_token(token: re.Match) -> str:
        return (
            token[0]
            if WORDS_PATTERN.fullmatch(token[0])
            or _has_common_substring(token[0], candidate)
            else ""
        )

    context = (
        text[end : end + config.context] + text[max(start - config.context, 0) : start]
    )
    return re.sub(
        config.candidate,
        lambda match: ALPHANUMERIC_PATTERN.sub(filter_token, match[0]),
        context.replace(candidate, ""),
    )
