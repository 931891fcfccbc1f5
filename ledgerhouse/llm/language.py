"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that occur in a language's training sample. The
phrase count times the bits needed to encode an offset into that sample estimates the cross entropy, and the language
with the lowest estimate is predicted. A suffix automaton of the sample finds the phrases in one step per byte.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, make_valid_utf8, xxhash64

from ledgerhouse.llm.corpus import in_fold, read_table, unique_column_name
from ledgerhouse.llm.runtime import map_batches, make_text_udf

UNDETERMINED = "und"
# Training text is sampled in passages of this many characters, so that no long text dominates a language's sample.
PASSAGE_CHARS = 256
# Texts are parsed in blocks of this many bytes, vectorized over thousands of blocks. Phrases never span blocks.
BLOCK_BYTES = 1024

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def normalize_text(text: str | None) -> bytes:
    """Return the lowercased, space-separated words as UTF-8. Digits and symbols carry no language signal."""
    return " ".join(_WORD.findall((text or "").lower())).encode()


def _build_suffix_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of `sample` as one {byte: next state} dict per state (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton whose transition table is packed into two arrays.

    A state is an offset into the arrays, and has a transition on `byte` if `labels[state + byte] == byte`.
    The initial state is 0.
    """

    labels: np.ndarray
    targets: np.ndarray
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        transitions = _build_suffix_transitions(sample)
        # Assign each state the next offset at which all of its transitions map to free slots.
        offsets, offset, occupied_mask = [], 0, 0
        for state_transitions in transitions:
            required_mask = sum(1 << byte for byte in state_transitions)
            while occupied_mask & required_mask:
                offset = offset + 1
                occupied_mask = occupied_mask >> 1
            offsets.append(offset)
            offset = offset + 1
            occupied_mask = (occupied_mask | required_mask) >> 1
        labels = np.full(offset + 256, -1, np.int16)
        targets = np.zeros(offset + 256, np.int32)
        for offset, state_transitions in zip(offsets, transitions):
            for byte, target in state_transitions.items():
                labels[offset + byte], targets[offset + byte] = byte, offsets[target]
        return cls(labels, targets, len(sample))

    def count_phrases(self, bytes_by_position: Sequence[np.ndarray]) -> np.ndarray:
        """Count the longest-match phrases in each block.

        `bytes_by_position[i]` holds byte `i` of each block that has one, with blocks sorted by descending length.
        A byte that does not occur in the sample counts as its own phrase.
        """
        dead_state = len(self.labels) - 256
        restart_states = np.where(
            self.labels[:256] == np.arange(256), self.targets[:256], dead_state
        )
        states = np.full(len(bytes_by_position[0]), dead_state)
        counts = np.zeros(len(bytes_by_position[0]), np.int32)
        for current_bytes in bytes_by_position:
            slots = states[: len(current_bytes)] + current_bytes
            is_mismatch = self.labels.take(slots) != current_bytes
            states = np.where(
                is_mismatch,
                restart_states.take(current_bytes),
                self.targets.take(slots),
            )
            counts[: len(current_bytes)] += is_mismatch
        return counts


def phrase_counts(
    texts: Sequence[bytes], automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Return a matrix of total phrase counts, with one row per text and one column per automaton."""
    sizes = np.array([len(text) for text in texts], np.int64)
    if not sizes.any():
        return np.zeros((len(texts), len(automata)))
    n_blocks = -(-sizes // BLOCK_BYTES)
    text_ids = np.repeat(np.arange(len(texts)), n_blocks)
    block_offsets = (
        np.arange(len(text_ids)) - (np.cumsum(n_blocks) - n_blocks)[text_ids]
    ) * BLOCK_BYTES
    lengths = np.minimum(sizes[text_ids] - block_offsets, BLOCK_BYTES)
    order = np.argsort(-lengths)
    starts = ((np.cumsum(sizes) - sizes)[text_ids] + block_offsets)[order]
    data = np.frombuffer(b"".join(texts), np.uint8)
    n_active_blocks = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    bytes_by_position = [
        data.take(starts[:count] + position)
        for position, count in enumerate(n_active_blocks)
    ]
    return np.stack(
        [
            np.bincount(
                text_ids[order], automaton.count_phrases(bytes_by_position), len(texts)
            )
            for automaton in automata
        ],
        axis=1,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    languages: tuple[str, ...]
    automata: tuple[SuffixAutomaton, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        normalized = [normalize_text(text) for text in texts.to_pylist()]
        predictions = np.full(len(normalized), UNDETERMINED, object)
        scores = np.zeros(len(normalized))
        entropies = np.full(len(normalized), np.nan)
        if self.languages:
            sizes = np.array([len(text) for text in normalized])
            non_empty = sizes > 0
            pointer_bits = np.log2(
                [automaton.sample_bytes + 256 for automaton in self.automata]
            )
            bits = phrase_counts(normalized, self.automata)[non_empty] * pointer_bits
            min_bits = bits.min(axis=1)
            predictions[non_empty] = np.array(self.languages, object)[
                bits.argmin(axis=1)
            ]
            scores[non_empty] = 1 / np.exp(
                (min_bits[:, None] - bits) / pointer_bits.mean()
            ).sum(axis=1)
            entropies[non_empty] = min_bits / sizes[non_empty]
        columns = [
            pa.array(predictions, pa.string()),
            pa.array(scores),
            pa.array(entropies, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def _build_automata(batches):
    for batch in batches:
        for language, passages in zip(batch["lang"].to_pylist(), batch["passages"]):
            if sample := normalize_text(" ".join(passages.as_py())):
                yield pa.record_batch(
                    {
                        "lang": [language],
                        "automaton": [pickle.dumps(SuffixAutomaton.of(sample))],
                    }
                )


def train_language_model(
    labelled: DataFrame,
    sample_chars: int = 200_000,
    max_total_chars: int = 20_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on `text` and `lang`, using a seeded sample of at most `sample_chars` characters per language.

    Rows with a null in either column are skipped, as are languages whose sample contains no letters.
    The model uses about 25 bytes per sampled character and is broadcast to every executor, so a `ValueError` is
    raised if there are more languages than `max_total_chars` allows.
    """
    texts = labelled.where("lang IS NOT NULL AND text != ''").selectExpr(
        "make_valid_utf8(string(lang)) AS lang",
        "text",
        f"int(ceil(length(text) / {PASSAGE_CHARS})) AS n_passages",
    )
    max_languages = max_total_chars // sample_chars
    max_passages = max(1, sample_chars // PASSAGE_CHARS)
    totals = (
        texts.groupBy("lang")
        .agg(F.sum("n_passages"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(totals) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; lower sample_chars or raise max_total_chars"
        )
    if not totals:
        return LanguageModel((), ())

    # Duplicate texts are sampled identically and deduplicated, so a language's task gets about 2 * max_passages rows.
    rates = create_map(
        *(
            lit(value)
            for language, total in totals
            for value in (language, 2 * max_passages / total)
        )
    )
    sampled_indices = f"filter(sequence(0, n_passages - 1), n -> pmod(xxhash64(draw, n), {1 << 52}) < rate * {1 << 52})"
    samples = (
        texts.select(
            "*",
            rates[col("lang")].alias("rate"),
            xxhash64(lit(seed), "text").alias("text_draw"),
        )
        .selectExpr("*", "explode(array(text_draw)) AS draw")
        .selectExpr(
            "lang",
            f"explode(transform({sampled_indices}, n -> substr(text, n * {PASSAGE_CHARS} + 1, {PASSAGE_CHARS})))",
        )
        .withColumn("col", make_valid_utf8("col"))
        .distinct()
        .repartition(len(totals), "lang")
        .groupBy("lang")
        .agg(
            expr(
                f"slice(array_sort(collect_list(struct(xxhash64(col), col))), 1, {max_passages}).col AS passages"
            )
        )
    )
    rows = sorted(
        map_batches(samples, _build_automata, "lang string, automaton binary").collect()
    )
    return LanguageModel(
        tuple(row.lang for row in rows),
        tuple(pickle.loads(row.automaton) for row in rows),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1 and the cross entropy `bits_per_byte`, computed on the full `text`.

    Existing columns with those names are overwritten; other columns and duplicate rows are preserved. The prediction
    is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties are broken by
    ascending language name. Text is never truncated, and empty input produces empty output.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "lang_pred string, score double, bits_per_byte double"
    predict = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        result_type,
        chunk_bytes=4 << 20,
    )
    prediction_col = unique_column_name(documents, "verdict")
    output_cols = {
        name: col(prediction_col)[name]
        for name in ("lang_pred", "score", "bits_per_byte")
    }
    return (
        documents.withColumn(prediction_col, predict("text"))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(3, 1)
    )
    model = train_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )
