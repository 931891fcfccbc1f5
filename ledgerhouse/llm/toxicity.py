"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Terms are 40-bit hashes of a text's lowercased words and their stems, plus an extra term for each one that repeats.
The model learns a linear weight and a latent vector per term; the dot product of two vectors models their pairwise
interaction. It can therefore learn that a slur and a group's name are toxic together although neither is alone.

Spark takes a bounded sample of labelled texts and counts its terms. The most informative terms get dedicated feature
slots. The rest are hashed into shared slots, since a term that is uninformative alone may matter in an interaction.
Training runs in a single task. Scoring is a map over whole texts, with no shuffle.
"""

from __future__ import annotations

import math
import pickle
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode_outer, expr, lit, xxhash64

from ledgerhouse.llm.corpus import in_fold, read_table
from ledgerhouse.llm.hashing import RangeHasher, prefix_sums, concat_ranges
from ledgerhouse.llm.runtime import map_batches, store, make_text_udf

# Word prefixes of these lengths serve as stems, so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)
THRESHOLD = 0.5

_TERM_BITS = 40
_TERM_FILTER_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the factorization machine.

    examples_per_class: maximum sample size for each class, toxic and clean.
    max_terms: maximum number of terms with a dedicated weight and latent vector.
    shared_slots: number of hash buckets shared by all other terms.
    sparsity: L1 penalty on the weights, in units of labelled texts. Weights with less support stay zero.
    shrinkage: L2 penalty on the latent vectors, in the same unit.
    shared_penalty: multiplier on both penalties for shared slots, which accumulate noise from hash collisions.
    """

    examples_per_class: int = 20_000
    max_terms: int = 4096
    shared_slots: int = 1 << 16
    factors: int = 8
    steps: int = 1000
    batch_size: int = 128
    learning_rate: float = 0.5
    sparsity: float = 0.5
    shrinkage: float = 4.0
    shared_penalty: float = 8.0
    seed: int = 0


@cache
def _build_word_char_mask() -> np.ndarray:
    return np.array(
        [
            unicodedata.category(chr(code))[0] in "LMN"
            for code in range(sys.maxunicode + 1)
        ]
    )


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem occurrence. Hashes are one bit shorter than terms."""
    lowered = [(text or "").lower() for text in texts.to_pylist()]
    code_points = np.frombuffer(" ".join(lowered).encode("utf-32-le"), "<u4")
    boundaries = np.flatnonzero(
        np.diff(_build_word_char_mask().take(code_points), prepend=False, append=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(
        np.searchsorted(
            starts, prefix_sums(np.array([len(text) + 1 for text in lowered]))
        )
    )
    word_rows = np.repeat(np.arange(len(lowered)), n_words)
    hasher = RangeHasher(code_points)
    rows = [word_rows]
    hashes = [hasher(starts, starts + lengths)]
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        rows.append(word_rows[word_indices])
        hashes.append(~hasher(starts[word_indices], starts[word_indices] + length))
    return np.concatenate(rows), (
        np.concatenate(hashes) >> np.uint64(65 - _TERM_BITS)
    ).view(np.int64)


def _extract_terms(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct terms, sorted. A term is a hash plus a low bit that flags repeat occurrences."""
    pairs = np.sort(rows << _TERM_BITS | hashes << 1)
    pairs |= np.diff(pairs, prepend=-1) == 0
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> _TERM_BITS, pairs & (1 << _TERM_BITS) - 1


def _to_list_array(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    return _to_list_array(*_extract_terms(*_hash_words_and_stems(texts)), len(texts))


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. `weights` and `vectors` have one row per sorted hash in `terms`, then one per shared slot.

    Linear weights are summed without normalisation, so a long text doesn't dilute one insult. The interaction sum is
    divided by the square root of the number of active slots, so that it doesn't dominate the linear part.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(
                self.terms >> 1 & _TERM_FILTER_MASK, minlength=_TERM_FILTER_MASK + 1
            )
            > 0
        )

    def slots(self, texts: pa.Array) -> pa.ListArray:
        """Map each text's distinct terms to feature slots."""
        rows, terms = _extract_terms(*_hash_words_and_stems(texts))
        slots = len(self.terms) + terms % (len(self.weights) - len(self.terms))
        candidates = np.flatnonzero(self._sieve.take(terms >> 1 & _TERM_FILTER_MASK))
        vocab_indices = np.searchsorted(self.terms[:-1], terms[candidates])
        in_vocab = self.terms[vocab_indices] == terms[candidates]
        slots[candidates[in_vocab]] = vocab_indices[in_vocab]
        return _to_list_array(rows, slots, len(texts))

    def forward(
        self, slots: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and logit gradients w.r.t. each slot's vector, for texts with `sizes` slots each."""
        non_empty = sizes > 0
        counts = sizes[non_empty]
        starts = np.cumsum(counts) - counts
        scales = 1 / np.sqrt(counts)
        contributions = self.weights.take(slots)
        logit_grads = np.empty((self.vectors.shape[1], len(slots)))
        slot_scales = np.repeat(scales, counts)
        # Process one factor at a time for CPU cache locality.
        for factor, factor_grad in zip(self.vectors.T, logit_grads):
            values = factor.take(slots)
            np.subtract(
                np.repeat(np.add.reduceat(values, starts), counts),
                values,
                out=factor_grad,
            )
            factor_grad *= slot_scales
            contributions += values * factor_grad / 2
        logits = np.full(len(sizes), self.bias)
        logits[non_empty] += np.add.reduceat(contributions, starts)
        return (1 + np.tanh(logits / 2)) / 2, logit_grads.T

    def scores(self, texts: pa.Array) -> pa.Array:
        slots = self.slots(texts)
        return pa.array(
            self.forward(slots.values.to_numpy(), np.diff(slots.offsets.to_numpy()))[0]
        )


def _fit(
    start: FactorizationMachine, examples: pa.Table, training: TrainingConfig
) -> FactorizationMachine:
    """Minimise logistic loss with mini-batch AdaGrad, using dual averaging to keep the linear weights sparse."""
    rng = np.random.default_rng(training.seed)
    slot_lists = examples["slots"].combine_chunks()
    labels = examples["toxic"].to_numpy()
    all_slots = slot_lists.values.to_numpy()
    offsets = slot_lists.offsets.to_numpy()
    n_slots = len(start.weights)
    learning_rate = training.learning_rate
    model = replace(
        start, vectors=np.asfortranarray(rng.normal(0, 0.05, start.vectors.shape))
    )
    weight_grad_sum = np.zeros(n_slots)
    weight_grad_sq_sum = np.ones(n_slots)
    vector_grad_sq_sum = np.ones(n_slots)
    bias_grad_sq_sum = 1.0
    penalties = np.where(
        np.arange(n_slots) < len(start.terms), 1, training.shared_penalty
    )
    reg_scale = penalties * training.batch_size / len(labels)
    for step in range(1, training.steps + 1):
        batch = rng.integers(len(labels), size=training.batch_size)
        sizes = offsets[batch + 1] - offsets[batch]
        slots = all_slots[concat_ranges(offsets[batch], sizes)].astype(np.intp)
        probabilities, logit_grads = model.forward(slots, sizes)
        errors = probabilities - labels[batch]
        slot_errors = np.repeat(errors, sizes)

        weight_grad = np.bincount(slots, slot_errors, n_slots)
        weight_grad_sum += weight_grad
        weight_grad_sq_sum += weight_grad**2
        thresholded = np.sign(weight_grad_sum) * np.maximum(
            np.abs(weight_grad_sum) - training.sparsity * reg_scale * step, 0
        )

        vector_grad = np.stack(
            [np.bincount(slots, slot_errors * grad, n_slots) for grad in logit_grads.T]
        ).T
        vector_grad_sq_sum += (vector_grad**2).sum(axis=1)
        step_sizes = (learning_rate / np.sqrt(vector_grad_sq_sum))[:, None]

        bias_grad_sq_sum += errors.sum() ** 2
        model = FactorizationMachine(
            model.terms,
            model.bias - learning_rate * errors.sum() / math.sqrt(bias_grad_sq_sum),
            -learning_rate * thresholded / np.sqrt(weight_grad_sq_sum),
            (model.vectors - step_sizes * vector_grad)
            / (1 + step_sizes * training.shrinkage * reg_scale[:, None]),
        )
    return model


def _fit_task(
    batches: Iterator[pa.RecordBatch],
    start: FactorizationMachine,
    training: TrainingConfig,
):
    examples = pa.Table.from_batches(list(batches)).sort_by(
        [("draw", "ascending"), ("toxic", "ascending")]
    )
    yield pa.record_batch({"model": [pickle.dumps(_fit(start, examples, training))]})


def _select_top_terms(
    examples: DataFrame, n_clean: int, n_toxic: int, max_terms: int
) -> np.ndarray:
    """Select the term hashes most associated with the label according to the G-test."""
    terms_udf = make_text_udf(examples.sparkSession, hashed_terms, "array<long>")

    def loglik(toxic: str, clean: str) -> str:
        return " + ".join(
            f"coalesce(({n}) * ln(try_divide({n}, {toxic} + {clean})), 0)"
            for n in (toxic, clean)
        )

    top_terms = (
        examples.select("toxic", explode_outer(terms_udf("text")).alias("term"))
        .groupBy("term")
        .agg(expr("sum(toxic) AS toxic"), expr("sum(1 - toxic) AS clean"))
        .filter("term IS NOT NULL AND toxic + clean > 1")
        .orderBy(
            expr(
                f"{loglik('toxic', 'clean')} + {loglik(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
            ).desc(),
            "term",
        )
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on the `documents` labelled 0 or 1 in `labels` (doc_id, toxic).

    Invalid or null labels, null ids and labels without a document are ignored; conflicting labels resolve to toxic.
    Duplicate texts count once. If either class has no examples, the model predicts a constant score, which is
    below 0.5 unless the examples are all toxic.
    """
    max_per_class = training.examples_per_class
    seed = lit(training.seed)
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = store(
        documents.select("doc_id", xxhash64(seed, "text").alias("draw"))
        .join(doc_labels, "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    total_clean, total_toxic = labelled.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    n_clean = min(total_clean, max_per_class)
    n_toxic = min(total_toxic, max_per_class)

    def init_model(terms: np.ndarray) -> FactorizationMachine:
        prior = math.log((n_toxic + 0.5) / (n_clean + 1))
        n_slots = len(terms) + training.shared_slots
        return FactorizationMachine(
            terms, prior, np.zeros(n_slots), np.zeros((n_slots, training.factors))
        )

    if not n_clean or not n_toxic:
        return init_model(np.zeros(0, np.int64))
    clean, toxic = (
        labelled.filter(col("toxic") == label).orderBy("draw").limit(max_per_class)
        for label in (0, 1)
    )
    examples = store(
        documents.select("doc_id", xxhash64(seed, "text").alias("draw"), "text")
        .join(broadcast(clean.union(toxic)), ["doc_id", "draw"])
        .distinct()
    )
    initial_model = init_model(
        _select_top_terms(examples, n_clean, n_toxic, training.max_terms)
    )
    slots_udf = make_text_udf(
        documents.sparkSession, initial_model.slots, "array<long>"
    )
    encoded = examples.select(
        "draw", "toxic", slots_udf("text").cast("array<int>").alias("slots")
    ).repartition(1)
    fitted = map_batches(
        encoded,
        partial(_fit_task, start=initial_model, training=training),
        "model binary",
    )
    model = pickle.loads(fitted.collect()[0].model)
    # Correct the intercept, since sampling changes the class balance.
    return replace(
        model, bias=model.bias + math.log(total_toxic / n_toxic * n_clean / total_clean)
    )


def _build_score_column(documents: DataFrame, model: FactorizationMachine) -> Column:
    return make_text_udf(documents.sparkSession, model.scores, "double")(
        documents["text"]
    )


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic.

    An existing `score` column is replaced; other columns and duplicate rows are preserved. A null or empty text
    scores like any text without words. Texts are never truncated, and empty input produces empty output.
    """
    return documents.withColumn("score", _build_score_column(documents, model))


def drop_toxic(
    documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` that score strictly below `threshold`, unchanged."""
    return documents.filter(_build_score_column(documents, model) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out a fifth of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
