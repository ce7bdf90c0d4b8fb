"""Tokenize text on executors using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabvote.llm.text_arrays import chunk_rows, build_list_array
from tabvote.sources import files

ENCODING_CHUNK_BYTES = 6 << 20
REMEMBERED_WORDS = 600_000
TEXTS_PER_CALL = 512
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD_PATTERN = rf"\A ?[{LETTERS}]+\z"
PUNCTUATION = '.,:;!?"()*#$%&'
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
WORD_BOUNDARY_PROBE = (
    f"It's  A {LETTERS} 1,234.5 -- a_b, e.g. ΟΔΟΣ. ΟΔΟΣ x\n\n\tFoo.\nbar!\n 'll e \u0301, \xa0 日本 ...\r\n "
    + "".join(f"end{mark}on {mark} " for mark in PUNCTUATION)
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    return files.join(
        folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", name
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a vocabulary file so that executors don't need access to its path."""
    return spark.sparkContext.broadcast(files.read_bytes(spark, path).decode())


class Encoder:
    """Produces the token ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Most tokenizers never merge across word boundaries, and most words in a corpus are repeats. If a probe confirms
    that this tokenizer respects word boundaries, each distinct word is encoded once and kept in a bounded cache.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        self._spelling = {ord(letter): self._spelled(letter) for letter in LETTERS}
        self._spelling[ord(" ")] = self._spelled(" z").removesuffix("z")
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" ".join([WORD_BOUNDARY_PROBE, *added_tokens, WORD_BOUNDARY_PROBE])]
        )
        self._by_words = self._encode_by_words(probe).equals(self._encode_whole(probe))

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield the row slice and token ids for each chunk of a text column, which must not contain nulls."""
        for row_slice in chunk_rows(column, ENCODING_CHUNK_BYTES):
            yield row_slice, (
                self._encode_by_words if self._by_words else self._encode_whole
            )(column[row_slice])

    def _spelled(self, text: str) -> str:
        """Return the text after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode_whole(self, column: pa.Array) -> pa.ListArray:
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return _encode_to_id_lists(
            column, lambda texts: [encoding.ids for encoding in encode_batch(texts)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Plain words bypass the normalizer and pre-tokenizer, which cost 3x as much as the model."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain)
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        plain_ids = _encode_to_id_lists(
            plain,
            lambda texts: [
                [t.id for t in tokenize(x.translate(char_map))] for x in texts
            ],
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._encode_whole(words.filter(~is_plain))]
        ).take(indices)

    def _encode_by_words(self, column: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_at_word_boundaries(column)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        num_cached = len(self._words)
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_array.dictionary[num_cached:])]
        )
        ids = word_ids.take(dict_array.indices[num_cached:])
        self._words, self._word_ids = (
            dict_array.dictionary[:REMEMBERED_WORDS],
            word_ids[:REMEMBERED_WORDS],
        )
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)


def _encode_to_id_lists(
    column: pa.Array, encode_batch: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(column), TEXTS_PER_CALL):
        ids = encode_batch(column[start : start + TEXTS_PER_CALL].to_pylist())
        chunks.append(
            build_list_array(
                np.fromiter(chain.from_iterable(ids), np.int32),
                np.fromiter(map(len, ids), int),
            )
        )
    return pa.concat_arrays(chunks)


def _split_at_word_boundaries(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the words and the index of each text's first word."""
    column = pa.concat_arrays([column]).cast(pa.large_string())
    text_offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1)
    data_buffer = column.buffers()[2] or pa.py_buffer(b"")
    is_boundary = _find_word_boundaries(
        np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, text_offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets (both ends included) that are word boundaries regardless of wider context."""
    padded = np.pad(data, (2, 1))
    lowered = padded | 0x20
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    is_visible = (padded > ord(" ")) & (padded <= ord("~"))
    # Include the second UTF-8 byte of characters U+00C0 to U+07FF, none of which is whitespace.
    is_visible[1:] |= (padded[:-1] >= 0xC3) & (padded[:-1] <= 0xDF)
    is_line_feed = padded == ord("\n")
    before_space = is_visible[1:-1] & (is_line_feed[2:] | (padded[2:] == ord(" ")))
    before_punctuation = is_letter[1:-1] & IS_PUNCTUATION[padded[2:]]
    after_single_line_feed = is_visible[:-2] & is_line_feed[1:-1] & is_letter[2:]
    return before_space | before_punctuation | after_single_line_feed
