"""Toxicity scoring based on compression distance.

Two Zstandard dictionaries are trained, one on ordinary text and one on toxic text. Each window of
a document is compressed with the ordinary dictionary, then again with the toxic one appended. The
bytes saved isolate the toxic content, since the surrounding ordinary words cost the same in both
passes and cancel out. Labelled documents are used to calibrate a noise floor and to map the
savings above it to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.llm.arrays import hash_arrays, release_memory
from roompulse.llm.sampling import bounded_sample
from roompulse.llm.tables import column, store, flatten_row

WINDOW_BYTES = 48
WINDOW_OVERLAP = 10
MIN_MATCH = 5
PASSAGE_BYTES = 1024
ORDINARY_DICTIONARY_BYTES = 2 * 1024
TOXIC_DICTIONARY_BYTES = 32 * 1024

# Candidate noise floors for calibration, in bytes saved per window.
NOISE_FLOORS = (0, 1, 2, 3, 4)
# Cap the bytes counted per window so that one long match cannot dominate a document's score.
_WINDOW_CREDIT = 4
# Savings are divided by a power of the text length, smoothed by adding this many windows.
_PRIOR_WINDOWS = 16
_LENGTH_POWER = 0.75
_EVIDENCE_UNIT = 0.05
_SEGMENT_WINDOWS = 512

_CONTEXT_BYTES = 8
# Counting n-grams needs about 60 bytes of memory per byte of text, so it runs per partition.
_NUM_PARTITIONS = 64
# Zstandard stores short inputs raw unless they compress enough. This padding ensures they do.
_PADDING = bytes(24)
_SEPARATOR = b"\x01"
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Scripts without spaces use three- or four-byte characters. Each one is treated as a word.
_IS_WORD_BOUNDARY = ~_IS_LETTER | (np.arange(256) >= 0xE0)
_LETTER_CODES = (np.argsort(hash_arrays(np.arange(256))) * _IS_LETTER).astype(np.uint8)


def _normalise(text: str) -> bytes:
    """Lower-case `text` and encode each word as prefix sums of its letter codes, delimited by 0.

    Matching bytes then imply a shared word prefix, so a toxic term won't match inside another word.
    """
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    codes = _LETTER_CODES[raw]
    sums = np.cumsum(codes, dtype=np.uint8)
    starts = np.flatnonzero(_IS_WORD_BOUNDARY[raw])
    return (
        sums - np.repeat((sums - codes)[starts], np.diff(starts, append=len(sums)))
    ).tobytes()


def _partition_ngrams(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and integer-encoded `MIN_MATCH`-byte n-grams of `text`, per partition.

    N-grams are zero-padded past the end of the text and hashed into `_NUM_PARTITIONS` partitions,
    so equal n-grams from any text fall in the same partition.
    """
    padded = text + bytes(8)
    raw = np.frombuffer(padded, np.uint8)
    codes = np.ndarray(len(text), "<i8", padded, strides=(1,))
    partition_ids = (
        sum(raw[i : i + len(text)] for i in range(MIN_MATCH)) % _NUM_PARTITIONS
    )
    for partition_id in range(_NUM_PARTITIONS):
        positions = np.flatnonzero(partition_ids == partition_id)
        yield positions, codes[positions] << (64 - 8 * MIN_MATCH)


def _context_counts(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each partition's distinct n-grams and the number of distinct contexts of each.

    Counting contexts prevents duplicate documents from inflating their n-gram frequencies.
    """
    contexts = np.ndarray(
        len(text), f"<i{_CONTEXT_BYTES}", text + bytes(8), strides=(1,)
    )
    for positions, grams in _partition_ngrams(text):
        left, right = (
            contexts[(positions + d) % len(text)] for d in (-_CONTEXT_BYTES, MIN_MATCH)
        )
        first_indices = np.unique(hash_arrays(left, grams, right), return_index=True)[1]
        yield np.unique(grams[first_indices], return_counts=True)


def _toxic_ngrams(toxic: bytes, ordinary: bytes, lift: float) -> Iterator[np.ndarray]:
    """Yield each partition's n-grams that are significantly overrepresented in toxic text.

    Their relative frequency must also exceed `lift` times that in ordinary text.
    """
    vocab_size, total = np.sum(
        [(len(n), n.sum()) for _, n in _context_counts(toxic)], axis=0
    )
    prior = total / (
        total + sum(counts.sum() for _, counts in _context_counts(ordinary))
    )
    for (grams, n_toxic), (ordinary_grams, counts) in zip(
        _context_counts(toxic), _context_counts(ordinary)
    ):
        _, toxic_idx, ordinary_idx = np.intersect1d(
            grams, ordinary_grams, assume_unique=True, return_indices=True
        )
        n_ordinary = np.zeros_like(n_toxic)
        n_ordinary[toxic_idx] = counts[ordinary_idx]

        n_combined = n_toxic + n_ordinary
        log_likelihood_ratio = n_toxic * np.log(
            n_toxic / n_combined / prior
        ) + n_ordinary * np.log(np.maximum(n_ordinary, 1) / n_combined / (1 - prior))
        is_significant = log_likelihood_ratio > np.log(vocab_size)
        selected = grams[
            is_significant & (n_toxic * (1 - prior) > lift * n_ordinary * prior)
        ]
        yield selected[
            selected.view(np.uint8).reshape(-1, 8)[:, 1 - MIN_MATCH : -1].all(axis=1)
        ]


def _toxic_spans(toxic: bytes, ordinary: bytes, lift: float) -> list[bytes]:
    """Extract each run of toxic n-grams, extended to the end of its last word."""
    if not toxic or not ordinary:
        return []
    mask = np.zeros(len(toxic), bool)
    for (positions, grams), toxic_grams in zip(
        _partition_ngrams(toxic), _toxic_ngrams(toxic, ordinary, lift)
    ):
        mask[positions] = np.isin(grams, toxic_grams)
    runs = re.finditer(b"\x01+", mask.tobytes())
    return [
        toxic[run.start() : toxic.find(0, run.end() + MIN_MATCH - 2) + 1]
        for run in runs
    ]


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Build a dictionary of up to `max_bytes` from the distinct samples or their best segments."""
    content = _SEPARATOR.join(
        sample for sample, _ in reversed(Counter(samples).most_common())
    )
    if len(content) <= max_bytes or len(samples) < 16:
        return content[-max_bytes:]
    return zstandard.train_dictionary(max_bytes, samples, k=32, d=6).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MIN_MATCH,
        window_log=16,
        hash_log=14,
        chain_log=16,
        search_log=4,
        write_content_size=False,
    )
    # Pad the dictionary because its last bytes are not indexed.
    content = dictionary + _SEPARATOR * 16
    raw_dict = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


def _savings_density(savings: np.ndarray) -> np.ndarray:
    """Return the higher of the full-text and peak-segment savings density for each noise floor."""
    cumsum = np.clip(
        savings - np.array(NOISE_FLOORS)[:, None], 0, _WINDOW_CREDIT
    ).cumsum(axis=1)
    peak = (cumsum[:, _SEGMENT_WINDOWS:] - cumsum[:, :-_SEGMENT_WINDOWS]).max(
        axis=1, initial=0
    )
    peak = np.maximum(peak, cumsum[:, :_SEGMENT_WINDOWS][:, -1])
    return np.maximum(
        cumsum[:, -1] / (len(savings) + _PRIOR_WINDOWS) ** _LENGTH_POWER,
        peak / (_SEGMENT_WINDOWS + _PRIOR_WINDOWS) ** _LENGTH_POWER,
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    def evidence(self, text: Column | str) -> Column:
        """Return the log-scaled compression savings of `text` above each of the `NOISE_FLOORS`.

        Savings are normalised by length because chance matches accumulate in long texts. To avoid
        diluting a toxic passage, a text gets at least the evidence of its most toxic segment.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Pad by the toxic dictionary's length so ordinary matches have equal offsets in both.
            baseline = _build_compressor(
                self.ordinary + _SEPARATOR * len(self.toxic)
            ).compress
            combined = _build_compressor(self.ordinary + self.toxic).compress

            def compute_evidence(text: bytes) -> np.ndarray:
                starts = range(
                    0, max(len(text) - WINDOW_OVERLAP, 1), WINDOW_BYTES - WINDOW_OVERLAP
                )
                windows = (
                    text[start : start + WINDOW_BYTES] + _PADDING for start in starts
                )
                savings = np.fromiter(
                    (len(baseline(w)) - len(combined(w)) for w in windows), np.int16
                )
                return np.log1p(_savings_density(savings) / _EVIDENCE_UNIT)

            for batch in batches:
                scores = [
                    compute_evidence(_normalise(text.as_py() or "")) for text in batch
                ]
                yield pa.array(scores, pa.list_(pa.float64()))
            release_memory()

        return F.arrow_udf(score_batches, "array<double>")(text)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    noise_floor: int
    slope: float
    intercept: float
    unexplained: (
        float  # Toxic fraction of the texts with no savings above the noise floor.
    )

    def probability(self, evidence: Column) -> Column:
        signal = evidence[NOISE_FLOORS.index(self.noise_floor)]
        calibrated = 1 / (1 + F.exp(-(self.slope * signal + self.intercept)))
        return F.greatest(F.when(signal > 0, calibrated), F.lit(self.unexplained))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is toxic."""
        return self.probability(self.dictionaries.evidence(text))


def _sample_texts(
    docs: DataFrame, labels: DataFrame, max_passages: int
) -> tuple[bytes, bytes]:
    """Return normalised ordinary and toxic text, hash-sampling up to `max_passages` per class."""
    class_filters = [F.col("toxic") == is_toxic for is_toxic in (False, True)]
    ordinary_df, toxic_df = (
        bounded_sample(labels.filter(c), max_passages) for c in class_filters
    )
    sampled_df = docs.filter("text <> ''").join(
        F.broadcast(ordinary_df.union(toxic_df)), "doc_id"
    )
    starts = f"sequence(1, length(bytes), {PASSAGE_BYTES})"
    chunks = f"explode(transform({starts}, at -> substring(bytes, at, {PASSAGE_BYTES}))) AS passage"
    staged = store(
        sampled_df.selectExpr("toxic", "binary(text) AS bytes").selectExpr(
            "toxic", chunks
        )
    )
    samples = [
        bounded_sample(staged.rows.filter(c), max_passages).collect()
        for c in class_filters
    ]
    staged.free()
    decoded = (
        [row.passage.decode(errors="ignore") for row in rows] for rows in samples
    )
    return tuple(b"".join(map(_normalise, texts)) for texts in decoded)


def _fit_sigmoid(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling to a histogram by damped Newton steps; return `(loss, slope, intercept)`."""
    positives = counts[is_toxic].sum()
    negatives = counts[~is_toxic].sum()
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(2)
    for _ in range(100):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * counts * predicted * (1 - predicted)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - predicted)))
        weights += step / max(1, np.abs(step).max())
    logits = design @ weights
    return (
        float(counts @ (np.logaddexp(0, logits) - targets * logits)),
        *weights.tolist(),
    )


def _calibrate(
    dictionaries: CompressionDictionaries, labelled_df: DataFrame
) -> ToxicityModel:
    """Select the noise floor and fit the sigmoid on a histogram of all labelled documents.

    Some toxic texts have no dictionary matches. They would flatten the sigmoid, so they are
    excluded from the fit and determine the minimum score instead.
    """
    evidence = F.posexplode("evidence").alias("floor", "evidence")
    bins = labelled_df.select("toxic", evidence).groupBy(
        "floor", F.round("evidence", 2), "toxic"
    )
    histogram = np.array(sorted(bins.count().collect()), float).reshape(-1, 4)
    fits = []
    for floor_idx, floor in enumerate(NOISE_FLOORS):
        _, values, labels, counts = histogram[histogram[:, 0] == floor_idx].T
        is_missed = (values == 0) & (labels > 0)
        n_missed = counts[is_missed].sum()
        n_zero = counts[values == 0].sum()
        min_score = float((n_missed + 1) / (n_zero + 2))
        loss, slope, intercept = _fit_sigmoid(values, labels > 0, counts * ~is_missed)
        loss -= n_missed * np.log(min_score) + (n_zero - n_missed) * np.log1p(
            -min_score
        )
        fits.append((loss, floor, slope, intercept, min_score))
    return ToxicityModel(dictionaries, *min(fits)[1:])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[str] | None = None,
    max_passages: int = 3000,
    lift: float = 20.0,
) -> tuple[DataFrame, ToxicityModel]:
    """Train on the binary labels in `labels.toxic` and score the full `text` of every document.

    Returns the scored rows and the reusable model. The rows contain `columns` (all by default) and
    a `score` that replaces any column of that name. Texts are compressed once and never shuffled.

    Each dictionary is trained on at most `max_passages` passages of `PASSAGE_BYTES`. Most of a
    toxic document is ordinary text, so the toxic dictionary is trained only on spans that are
    `lift` times rarer in ordinary text. Calibration uses the full text of every labelled document.

    Scores depend only on the text, and null text is treated as empty. Training ignores null ids
    and labels. A document with conflicting labels counts as toxic, and duplicates each count.
    Unless both classes are present, every text scores the smoothed fraction of toxic labels, or
    0.5 if there are no labels. Empty input produces empty output.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    doc_labels = store(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    ).rows
    ordinary, toxic = _sample_texts(
        docs.select("doc_id", "text"), doc_labels, max_passages
    )
    windows = [
        ordinary[i : i + WINDOW_BYTES] for i in range(0, len(ordinary), WINDOW_BYTES)
    ]
    dictionaries = CompressionDictionaries(
        _train_dictionary(windows, ORDINARY_DICTIONARY_BYTES),
        _train_dictionary(_toxic_spans(toxic, ordinary, lift), TOXIC_DICTIONARY_BYTES),
    )
    del ordinary, toxic, windows
    release_memory()
    row = F.struct(*map(column, columns or docs.columns)).alias("row")
    evidence = dictionaries.evidence("text").alias("evidence")
    evidence_df = store(docs.select(row, "doc_id", evidence)).rows
    model = _calibrate(dictionaries, evidence_df.join(doc_labels, "doc_id"))
    return flatten_row(evidence_df, score=model.probability(F.col("evidence"))), model
