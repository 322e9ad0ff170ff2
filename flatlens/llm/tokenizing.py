"""Batch text tokenization with the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes with a fixed regex and never merges across the resulting boundaries. Splitting
a text where the regex is guaranteed to split therefore leaves the token ids unchanged. The segments, mostly single
words, repeat so often that encoding each distinct one once is several times faster. Other tokenizer types fall back
to encoding whole texts.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from flatlens.llm.batches import (
    RaggedArray,
    build_byte_class_table,
    to_binary_array,
    lengths_to_offsets,
    ragged_ranges,
    iter_text_chunks,
)

# The segment cache is cleared when the cached segments exceed this size.
MAX_REMEMBERED_BYTES = 64 * 1024 * 1024

_PIECES_PER_RUN = 128
_BYTES_PER_CALL = 1 << 14

_OTHER, _LETTER, _SIGN, _BLANK, _TWO_BYTE_LEAD = range(5)


def _classify_byte(byte: bytes) -> int:
    if byte.isalpha():
        return _LETTER
    if byte.isspace():
        return _BLANK
    # No character from U+00C0 to U+07FF is whitespace.
    return (
        _SIGN
        if b"!" <= byte <= b"~"
        else _TWO_BYTE_LEAD if b"\xc3" <= byte <= b"\xdf" else _OTHER
    )


_BYTE_CLASSES = build_byte_class_table(_classify_byte)


def _safe_split_mask(raw: bytes) -> np.ndarray:
    """Return a mask of safe split points over all byte offsets, including the end offset.

    A split is safe where a run of ASCII whitespace starts, or where ASCII punctuation or a digit follows a letter.
    """
    byte_classes = np.frombuffer(
        bytes(2) + raw.translate(_BYTE_CLASSES) + bytes(1), np.uint8
    )
    current = byte_classes[2:]
    prev = byte_classes[1:-1]
    prev2 = byte_classes[:-2]
    after_non_whitespace = (
        (prev == _LETTER) | (prev == _SIGN) | (prev2 == _TWO_BYTE_LEAD)
    )
    return ((current == _BLANK) & after_non_whitespace) | (
        (current == _SIGN) & (prev == _LETTER)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    splits_by_regex = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_plain_bpe = isinstance(model, models.BPE) and not (
        model.continuing_subword_prefix or model.end_of_word_suffix
    )
    is_lossless = tokenizer.normalizer is None and vocabulary.keys() >= set(
        ByteLevel.alphabet()
    )
    if not (splits_by_regex and is_plain_bpe and is_lossless):
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` on valid UTF-8 text.

    As in the library, a special token that appears literally in a text is encoded as its id, unless
    ``special_as_text`` is set. Any truncation or padding configured in ``definition`` is disabled.
    """

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = _token_bytes(tokenizer)
        self._forget()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        if self._token_bytes is None:
            return self._encode_each(to_binary_array(texts.values, texts.offsets))
        boundaries = self._piece_bounds(texts)
        segments = to_binary_array(texts.values, boundaries).dictionary_encode()
        cache_indices = self._entries_of(segments.dictionary)
        starts = self._ids.offsets[cache_indices]
        ends = self._ids.offsets[cache_indices + 1]
        segment_indices = segments.indices.to_numpy()
        gather_indices = ragged_ranges(
            starts.take(segment_indices), (ends - starts).take(segment_indices)
        )
        return RaggedArray(
            self._ids.values.take(gather_indices.values),
            gather_indices.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def _piece_bounds(self, texts: RaggedArray) -> np.ndarray:
        raw = texts.values.tobytes()
        is_boundary = _safe_split_mask(raw)
        # Added tokens are matched before pre-tokenization, so the rare text that contains one is not split.
        if matched_tokens := [token for token in self._added_tokens if token in raw]:
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                is_boundary[start:end] &= all(
                    raw.find(token, start, end) < 0 for token in matched_tokens
                )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries_of(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``segments``, encoding and caching any misses."""
        if self._pieces.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._pieces, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        if len(misses := segments.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
                len(misses)
            )
            cached_ids = self._ids
            new_ids = self._encode_in_runs(misses)
            offsets = np.append(
                cached_ids.offsets, cached_ids.offsets[-1] + new_ids.offsets[1:]
            )
            self._ids = RaggedArray(
                np.append(cached_ids.values, new_ids.values), offsets
            )
            self._pieces = pa.concat_arrays([self._pieces, misses])
        return cache_indices

    def _encode_in_runs(self, segments: pa.Array) -> RaggedArray:
        """Encode segments in concatenated runs to reduce tokenizer calls.

        Adjacent segments are joined only where the regex is guaranteed to split them again. Byte lengths then map the
        token ids back to their segments.
        """
        (concatenated,) = iter_text_chunks(segments, segments.nbytes)
        raw = concatenated.values.tobytes()
        if any(token in raw for token in self._added_tokens):
            return self._encode_each(segments)
        is_boundary = ~_safe_split_mask(raw)[concatenated.offsets]
        is_boundary[::_PIECES_PER_RUN] = True
        ids = self._encode_each(
            to_binary_array(concatenated.values, concatenated.offsets[is_boundary])
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), concatenated.offsets
            ),
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        values, lengths = [], []
        for chunk in iter_text_chunks(texts, _BYTES_PER_CALL):
            strings = [text.tobytes().decode() for text in chunk]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths.extend(map(len, ids))
        return RaggedArray(np.concatenate(values), lengths_to_offsets(lengths))

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = RaggedArray(np.empty(0, np.uint32), lengths_to_offsets([]))
