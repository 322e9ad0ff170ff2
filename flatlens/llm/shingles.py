"""Word shingling and prefix filtering for Jaccard similarity joins.

With all sets sorted in the same global order, any two that meet the similarity threshold must share a shingle within
a short *prefix* of each. This holds for any ordering, so each additional ordering gives another filter with no false
negatives (Rong et al., 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    ceil,
    floor,
    least,
    lit,
)

from flatlens.llm.batches import (
    RaggedArray,
    build_byte_class_table,
    ngram_hashes,
    lengths_to_offsets,
    apply_text_udf,
    word_hashes,
)

_WORD_BYTE_CLASSES = build_byte_class_table(lambda byte: not byte.isspace())

# The extended prefix used for screening gets one extra shingle per this many shingles in the set.
_SHINGLES_PER_EXTRA = 16


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``words`` words yields one shingle,
    and a text with no words yields none. Shingles are identified by a 64-bit hash, and sets by a 128-bit digest of
    those hashes.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def profile(self, text: Column) -> Column:
        """Return a struct with the ``digest`` and size (``n_shingles``) of the text's shingle set."""

        def compute_profiles(texts: RaggedArray) -> dict[str, pa.Array]:
            shingle_sets = list(self._sets(texts))
            return {
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ],
                    pa.binary(),
                ),
                "n_shingles": pa.array(
                    [len(hashes) for hashes in shingle_sets], pa.int64()
                ),
            }

        return apply_text_udf(compute_profiles, "digest binary, n_shingles long", text)

    def shingles(self, text: Column) -> Column:
        """Return the text's distinct shingle hashes in ascending order."""
        return apply_text_udf(
            lambda texts: _to_shingles_column(list(self._sets(texts))),
            "shingles array<long>",
            text,
        )["shingles"]

    def screening_prefix(self, text: Column) -> Column:
        """Return a struct with the set's ``digest`` and extended prefix (``shingles``) in ascending hash order."""

        def compute_prefixes(texts: RaggedArray) -> dict[str, pa.Array]:
            digests, prefixes = [], []
            for shingles in self._sets(texts):
                size = len(shingles)
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                prefixes.append(
                    shingles[
                        : size * (100 - self.percent) // 100
                        + 1
                        + size // _SHINGLES_PER_EXTRA
                    ]
                )
            return {
                "digest": pa.array(digests, pa.binary()),
                **_to_shingles_column(prefixes),
            }

        return apply_text_udf(
            compute_prefixes, "digest binary, shingles array<long>", text
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return ceil(size.cast("long") * self.percent / 100)

    def prefix_length(self, size: Column) -> Column:
        return size - self.least_overlap(size) + 1

    def screening_length(self, size: Column) -> Column:
        return least(size, self.prefix_length(size) + floor(size / _SHINGLES_PER_EXTRA))

    def screening_overlap(self, size: Column) -> Column:
        """Return the minimum overlap of extended prefixes, assuming the smallest possible matching set.

        When extended by n shingles, the prefixes of matching sets share at least n + 1.
        """
        return 1 + floor(self.least_overlap(size) / _SHINGLES_PER_EXTRA)

    def reach(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size``, given at most ``overlap`` shared shingles."""
        return floor(overlap.cast("long") * (100 + self.percent) / self.percent) - size

    def share_hash_prefixes(self, left: Column, right: Column) -> Column:
        """Check whether the prefixes of two sets overlap in both ascending and descending hash order."""

        def prefix(shingles: Column, ascending: bool) -> Column:
            length = self.prefix_length(F.size(shingles))
            return F.slice(shingles, lit(1) if ascending else -length, length)

        return arrays_overlap(prefix(left, True), prefix(right, True)) & arrays_overlap(
            prefix(left, False), prefix(right, False)
        )

    def links(self, left: Column, right: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        return F.size(right) <= self.reach(
            F.size(left), F.size(array_intersect(left, right))
        )

    def _sets(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        for hashes in ngram_hashes(
            word_hashes(texts, _WORD_BYTE_CLASSES), self.words, keep_short=True
        ):
            sorted_hashes = np.sort(hashes.view(np.int64))
            is_first = np.ones(len(sorted_hashes), bool)
            np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
            yield sorted_hashes[is_first]


def _to_shingles_column(shingle_sets: list[np.ndarray]) -> dict[str, pa.Array]:
    return {
        "shingles": RaggedArray(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        ).to_arrow()
    }
