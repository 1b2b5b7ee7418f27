"""Word tokenization for the language model and SimHash: split on ASCII whitespace and lowercase A-Z."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all non-empty words, in order, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
        minlength=len(texts),
    )
    return words.filter(is_nonempty), counts


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters, then apply ``split_words``."""
    return split_words(pc.ascii_lower(texts))
