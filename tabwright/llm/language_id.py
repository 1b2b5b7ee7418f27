"""Language identification using a bidirectional gated recurrent unit (GRU) network over UTF-8 bytes.

The network processes a text in consecutive windows and predicts a language distribution for every byte. Document
probabilities are mean-pooled over all bytes. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
)

from tabwright.functions.randomness import DEFAULT_SEED, row_hash, uniform
from tabwright.llm.kernels import gru
from tabwright.llm.kernels.arrays import (
    flatten_bytes,
    list_array,
    owners,
    ranges,
    run_starts,
)
from tabwright.llm.texts import MEGABYTE, map_texts
from tabwright.operators.joins import join_lookup
from tabwright.operators.windows import with_ordinal
from tabwright.storage import checkpoint

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingParams:
    """Sampling limits, network size and training hyperparameters.

    The sample is capped at ``rows_per_language`` rows per language and ``sample_rows`` in total. Each row contributes
    an excerpt of ``excerpt_bytes`` from a pseudorandom offset. Increase ``units`` and ``steps`` when training on more
    than a few languages.
    """

    sample_rows: int = 20_000
    rows_per_language: int = 1000
    excerpt_bytes: int = 1024
    window_bytes: int = 64
    units: int = 8
    steps: int = 300
    batch_windows: int = 128
    learning_rate: float = 0.04
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model that uses only the ``text`` column."""

    languages: tuple[str, ...]
    weights: gru.Weights
    window_bytes: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its pooled probability ``score``, and ``probabilities`` in the order of ``languages``.

        The prediction is ``und`` with score 0 if the text is NULL, empty or has no letters, or if the model has no
        languages. Ties resolve to the first language. Long texts are not truncated. Rows are scored independently, so
        duplicate rows, NULL IDs and empty DataFrames need no special handling. Existing columns are preserved unless
        they share a name with an output column.
        """
        schema = "lang_pred string, score double, probabilities array<double>"
        prediction = map_texts("text", self._pool, schema, 2 * MEGABYTE)
        # Store the intermediate struct under an output column name to avoid overwriting any other column.
        output_cols = ("lang_pred", "score", "probabilities")
        return docs.withColumn("lang_pred", prediction).withColumns(
            {name: col("lang_pred")[name] for name in output_cols}
        )

    def segment(self, docs: DataFrame) -> DataFrame:
        """Add ``segments``: contiguous byte ranges (``start``, exclusive ``end``) with the same predicted ``lang``."""
        schema = "array<struct<start long, end long, lang string>>"
        return docs.withColumn(
            "segments", map_texts("text", self._segments, schema, 2 * MEGABYTE)
        )

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run inference in bounded batches, yielding each window's text index and per-position probabilities."""
        window_counts = -(-np.diff(offsets) // self.window_bytes)
        text_idx = owners(window_counts)
        starts = offsets[text_idx] + ranges(0, window_counts) * self.window_bytes
        for batch_start in range(
            0, len(starts) if self.languages else 0, _WINDOWS_PER_BATCH
        ):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            symbols = _padded_windows(
                data,
                starts[batch_slice],
                offsets[text_idx[batch_slice] + 1],
                self.window_bytes,
            )
            yield text_idx[batch_slice], gru.position_probabilities(
                self.weights, symbols
            )

    def _pool(self, texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, probs in self._read(*flatten_bytes(texts)):
            np.add.at(totals, text_idx, probs.sum(axis=1).T.astype(float))
        totals *= pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )[:, None]
        pooled = totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)
        class_scores = np.hstack([np.zeros((len(texts), 1)), pooled])
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                class_scores.argmax(axis=1)
            ),
            "score": class_scores.max(axis=1),
            "probabilities": list_array(
                pooled.ravel(), np.full(len(texts), len(self.languages))
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _segments(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        label_batches = [
            probs.argmax(axis=0).T[probs.any(axis=0).T]
            for _, probs in self._read(data, offsets)
        ]
        labels = (
            np.concatenate(label_batches) + 1
            if label_batches
            else np.zeros(len(data), np.int64)
        )
        text_idx = owners(np.diff(offsets))
        starts = np.flatnonzero(run_starts(labels) | run_starts(text_idx))
        columns = {
            "start": starts - offsets[text_idx[starts]],
            "end": np.append(starts, len(data))[1:] - offsets[text_idx[starts]],
            "lang": pa.array([UNDETERMINED, *self.languages]).take(labels[starts]),
        }
        return list_array(
            pa.record_batch(columns).to_struct_array(),
            np.bincount(text_idx[starts], minlength=len(texts)),
        )


def fit_language_identifier(
    docs: DataFrame,
    label_col: str = "lang",
    training: TrainingParams = TrainingParams(),
) -> LanguageIdentifier:
    """Train on a bounded, language-balanced sample of the labelled rows whose text contains a letter.

    Sampling is based on text hashes, so the result is independent of IDs, row order and partitioning.
    If no rows qualify, the returned model has no languages.
    """
    sample = _sample_excerpts(docs, label_col, training)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(training.seed)
    weights = gru.initial_weights(len(languages), training.units, rng)
    if len(languages) > 1:
        batches = _training_batches(
            sample["excerpt"].combine_chunks(), labels, training, rng
        )
        weights = gru.train(weights, batches, training.steps, training.learning_rate)
    return LanguageIdentifier(tuple(languages), weights, training.window_bytes)


def _sample_excerpts(
    docs: DataFrame, label_col: str, training: TrainingParams
) -> pa.Table:
    """Sample excerpts from the distinct texts with the smallest hashes in each language."""
    text_bytes = col("text").cast("binary")
    sample_key = uniform("text", training.seed, "language sample")
    num_starts = greatest(length(text_bytes) - training.excerpt_bytes + 1, lit(1))
    start = pmod(row_hash("text", training.seed, "excerpt"), num_starts) + 1
    excerpt = substring(text_bytes, start.cast("int"), lit(training.excerpt_bytes))
    labelled = docs.filter(isnotnull(label_col) & col("text").rlike(_LETTER_PATTERN))
    excerpts = labelled.select(
        col(label_col).cast("string").alias("label"),
        sample_key.alias("draw"),
        excerpt.alias("excerpt"),
    )

    # Estimate a per-language hash cutoff in a first pass, so only a few thousand candidate rows need to be ranked.
    cutoff = (2 * training.rows_per_language + 100) / approx_count_distinct("draw")
    cutoffs = checkpoint(excerpts.groupBy("label").agg(cutoff.alias("cutoff")))
    candidates = (
        join_lookup(excerpts, cutoffs, ["label"], "inner")
        .filter(col("draw") < col("cutoff"))
        .distinct()
    )
    ranked = with_ordinal(checkpoint(candidates), ["label"], ["draw"], "rank")
    balanced = ranked.filter(col("rank") < training.rows_per_language).orderBy(
        "rank", "label"
    )
    return balanced.limit(training.sample_rows).toArrow()


def _training_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    training: TrainingParams,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = flatten_bytes(excerpts)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(
            len(labels), training.batch_windows, p=sample_weights / sample_weights.sum()
        )
        starts = rng.integers(offsets[rows], offsets[rows + 1])
        # Truncate some windows to mimic the partial window at the end of a text.
        stops = np.minimum(
            offsets[rows + 1],
            starts + rng.integers(1, 4 * training.window_bytes, len(rows)),
        )
        yield _padded_windows(data, starts, stops, training.window_bytes), labels[rows]


def _padded_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.intp(gru.PADDING)
    )
