"""Dropout mask generation."""

from __future__ import annotations

import math

import numpy as np

# Random 64-bit words per chunk (sized to fit the CPU cache), and the minimum number of chunks to prefetch.
PIECE_WORDS, PIECES_AHEAD = 4_096, 16


class DropoutMaskGenerator:
    """Generate masks equal to ``rng.random(shape, np.float32) >= dropout`` without converting raw bits to floats.

    Each mask entry consumes half of a 64-bit word. Words are prefetched, so any other use of ``rng`` should come first.
    """

    def __init__(self, dropout: float, rng: np.random.Generator):
        self._dropout = dropout
        self._random = rng
        self._ahead = None
        self._lowest = math.ceil(np.float32(dropout) * 2**24) << 8

    def draw(self, shape: tuple[int, ...]) -> np.ndarray:
        size = math.prod(shape)
        bit_generator = self._random.bit_generator
        if self._ahead is None:
            # An earlier call to the generator may have left 32 bits buffered.
            self._ahead = (
                self._random.random(bit_generator.state["has_uint32"], np.float32)
                >= self._dropout
            )
        if len(self._ahead) < size:
            chunks = range(
                max(
                    math.ceil((size - len(self._ahead)) / (2 * PIECE_WORDS)),
                    PIECES_AHEAD,
                )
            )
            new_masks = [
                bit_generator.random_raw(PIECE_WORDS).view(np.uint32) >= self._lowest
                for _ in chunks
            ]
            self._ahead = np.concatenate([self._ahead, *new_masks])
        keep_mask, self._ahead = self._ahead[:size], self._ahead[size:]
        return keep_mask.reshape(shape)
