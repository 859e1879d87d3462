"""Character trigram extraction for fuzzy matching."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from placeweave.functions.evaluation import apply_arrow_udf
from placeweave.kernels.arrays import offsets

_CODE_POINT_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def trigram_set(normalized_text: Column | str) -> Column:
    """Extract distinct trigrams from ``normalize_words`` output, padding words with two spaces before and one after.

    ``grams`` stores each trigram as three code points packed into a long, and ``size`` is their count. ``low`` and
    ``high`` form a 128-bit sketch in which every trigram sets one bit. Higher-order array functions could do the
    same, but Spark interprets them, which is several times slower.
    """

    def extract_trigrams(texts: pa.Array) -> pa.Array:
        row_idx, trigrams = trigrams_of(texts)
        sketch_bits = np.zeros((len(texts), 128), bool)
        sketch_bits[row_idx, trigrams.view(np.uint64) * _GOLDEN_RATIO >> 57] = True
        sizes = np.bincount(row_idx, minlength=len(texts))
        fields = [
            pa.ListArray.from_arrays(offsets(sizes), trigrams),
            sizes,
            *np.packbits(sketch_bits, axis=1).view(np.int64).T,
        ]
        return pa.StructArray.from_arrays(fields, ["grams", "size", "low", "high"])

    return apply_arrow_udf(
        extract_trigrams,
        "grams array<long>, size long, low long, high long",
        normalized_text,
    )


def trigrams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and packed trigrams (see ``trigram_set``), sorted by row, then trigram."""
    padded = [f"  {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    is_space = code_points == ord(" ")
    starts = np.flatnonzero(~is_space[1:-1] | is_space[:-2] & ~is_space[2:])
    row_idx = np.repeat(np.arange(len(padded)), [*map(len, padded)])[starts]
    trigrams = (
        code_points[starts] << _CODE_POINT_BITS | code_points[starts + 1]
    ) << _CODE_POINT_BITS | code_points[starts + 2]
    trigrams = trigrams[np.lexsort((trigrams, row_idx))]
    distinct_mask = (np.diff(row_idx, prepend=-1) | np.diff(trigrams, prepend=-1)) != 0
    return row_idx[distinct_mask], trigrams[distinct_mask]


def jaccard(intersection_size: Column, left_size: Column, right_size: Column) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and the size of their intersection."""
    return intersection_size / (left_size + right_size - intersection_size)
