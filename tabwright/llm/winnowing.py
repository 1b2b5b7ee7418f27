"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

Every n-gram of ``ngram_size`` words is hashed. From each window of ``window_size`` hashes, the minimum is selected
along with its position, taking the rightmost on ties. Selection depends only on the window's contents, so two texts
sharing ``window_size + ngram_size - 1`` consecutive words are guaranteed to share a selected hash in that passage.

All expressions are row-wise: there is no shuffle, and the cost is linear in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    bitwise_not,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    shiftleft,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tabwright.functions.base import ColumnLike
from tabwright.llm.texts import text_or_empty

NGRAM_WORDS = 5
WINDOW_SIZE = 8

# Thai, Lao, kana and CJK ideographs are written without spaces, so each such character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u2E80-\u9FFF]"
# The low bits of each hash are replaced by its position, so a window's min and argmin are found in one step.
_POSITION_MASK = 2**31 - 1


def winnow(
    text: ColumnLike = "text",
    ngram_size: int = NGRAM_WORDS,
    window_size: int = WINDOW_SIZE,
) -> Column:
    """Return a text's selected (``position``, ``hash``) pairs in order. Positions are zero-based word offsets.

    Case and whitespace are normalized. A text shorter than one n-gram or window is treated as a single n-gram or
    window. NULL or blank text gives an empty array.
    """
    if not 1 <= ngram_size <= 32 or window_size < 1:
        raise ValueError("gram_words must be from 1 to 32, and window positive.")
    normalized = regexp_replace(
        lower(text_or_empty(text)), _UNSPACED_SCRIPT_PATTERN, " $0 "
    )
    word_hashes = transform(
        array_remove(split(normalized, r"\s"), ""), lambda word: xxhash64(word)
    )
    ngram_hashes = _evaluate_once(
        word_hashes, lambda values: _rolling_hashes(values, ngram_size)
    )
    return _evaluate_once(
        ngram_hashes, lambda values: _window_minima(values, window_size)
    )


def fingerprint_documents(
    docs: DataFrame, ngram_size: int = NGRAM_WORDS, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` column by applying ``winnow`` to the full ``text``, regardless of length.

    Rows are processed independently, so NULL ids, duplicate rows and empty input pass through. An existing
    ``fingerprint`` column is overwritten; all other columns are preserved.
    """
    return docs.withColumn("fingerprint", winnow("text", ngram_size, window_size))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size, union_size = (
        F.size(set_op(left["hash"], right["hash"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs."""
    pairs = transform(
        fingerprint,
        lambda entry: concat(entry["position"], lit(":"), F.hex(entry["hash"])),
    )
    return array_join(pairs, ",")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A direct reference in a lambda is re-evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _rolling_hashes(word_hashes: Column, ngram_size: int) -> Column:
    """Compute each n-gram's polynomial hash over GF(2): for each word, shift left by one bit and XOR in its hash.

    The result matches a word-by-word rolling hash. An expression cannot carry state along an array, so the hashes
    of shorter n-grams are combined instead.
    """

    def combine_hashes(left: Column, right: Column, right_width: int) -> Column:
        return shiftleft(left, right_width).bitwiseXOR(right)

    pad_length = when(
        F.size(word_hashes) > 0, ngram_size - F.size(word_hashes)
    ).otherwise(0)
    padded = concat(word_hashes, array_repeat(lit(0).cast("long"), pad_length))
    return _evaluate_once(
        padded, lambda values: _fold_sliding_windows(values, ngram_size, combine_hashes)
    )


def _window_minima(hashes: Column, window_size: int) -> Column:
    """Select each window's minimum by its upper 33 bits. The rest hold the inverted position, so rightmost wins ties."""
    keys = transform(
        hashes,
        lambda value, position: value.bitwiseOR(_POSITION_MASK).bitwiseXOR(position),
    )
    minima = _evaluate_once(
        keys,
        lambda values: _fold_sliding_windows(
            values, window_size, lambda left, right, _: least(left, right)
        ),
    )
    positions = transform(
        array_distinct(minima), lambda key: bitwise_not(key).bitwiseAND(_POSITION_MASK)
    )
    return transform(
        positions,
        lambda position: struct(
            position.alias("position"), hashes[position].alias("hash")
        ),
    )


def _fold_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold each sliding window of ``width`` values (or the whole array if shorter) by merging half-width windows.

    ``combine`` receives the folds of two adjacent windows and the second's width. The second is NULL past the end.
    """

    def merge_windows(
        first: Column, first_width: int, second: Column, second_width: int
    ) -> Column:
        shifted = F.slice(second, first_width + 1, F.size(second))
        return zip_with(
            first, shifted, lambda left, right: combine(left, right, second_width)
        )

    def fold_windows(size: int) -> Column:
        if size == 1:
            return values
        if size % 2:
            return merge_windows(fold_windows(size - 1), size - 1, values, 1)
        return _evaluate_once(
            fold_windows(size // 2),
            lambda half: merge_windows(half, size // 2, half, size // 2),
        )

    return F.slice(fold_windows(width), 1, greatest(F.size(values) - width + 1, lit(1)))
