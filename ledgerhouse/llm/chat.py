"""Format conversations as training text, with character spans for loss masking."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.llm.runtime import chunk_batches, map_batches, store
from ledgerhouse.llm.templates import ChatTemplate
from ledgerhouse.operators.ordering import with_running_totals_per_key
from ledgerhouse.operators.skew import prepare_skew_join_lookup

CHATML_SOURCE = (
    "{% for message in messages %}"
    "{{ turn_start }}{{ one_line(message.role) }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}"
    "{{ turn_end }}\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}{{ turn_start + 'assistant' }}\n{% endif %}"
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256

_CHATML_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_PART_COLUMNS = "conv_id long, part long, text string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_COLUMNS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}
_ROWS_PER_BATCH = 500


def build_chatml_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a ChatML template whose loss spans cover only the assistant's messages."""
    special_tokens = {"turn_start": TURN_START, "turn_end": TURN_END}
    return ChatTemplate(
        CHATML_SOURCE, add_generation_prompt=add_generation_prompt, **special_tokens
    )


def _render_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            parts = batch[start : start + _ROWS_PER_BATCH]
            texts = []
            spans = []
            for part in parts.to_pylist():
                turns = [(turn["role"], turn["text"]) for turn in part["turns"]]
                text, loss_spans = template.render(
                    turns, part["turns"][0]["position"] - 1, part["n_turns"]
                )
                texts.append(text)
                spans.append(loss_spans)
            rendered = {"text": texts, "loss_spans": pa.array(spans, _SPANS_TYPE)}
            yield pa.record_batch(
                {"conv_id": parts["conv_id"], "part": parts["part"], **rendered}
            )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as (conv_id, part, text, loss_spans), with spans in code points.

    Each conversation is split into parts of at most `turns_per_part` turns, numbered from 0, so no task has to hold
    all of a very long conversation. Concatenating the parts gives the full text.

    A null role or text is treated as empty. Null turns sort first, ties are broken by role and text, and duplicate
    rows are kept as repeated turns. Rows with a null `conv_id` form one conversation. Text is never truncated, extra
    columns are ignored, and empty input gives empty output. Invalid UTF-8 is replaced with U+FFFD.
    """
    message_exprs = (
        f"coalesce(make_valid_utf8({name}), '') AS {name}" for name in ("role", "text")
    )
    normalized_turns = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS chat", "turn", *message_exprs
    )
    turn_counts = normalized_turns.groupBy("chat").agg(expr("count(*) AS n_turns"))
    parts = (
        with_running_totals_per_key(
            normalized_turns, "chat", ["turn", "role", "text"], {"position": "1"}
        )
        .groupBy("chat", expr(f"(position - 1) div {int(turns_per_part)} AS part"))
        .agg(expr("sort_array(collect_list(struct(position, role, text))) AS turns"))
        .join(prepare_skew_join_lookup(turn_counts), "chat")
        .select("chat.conv_id", "part", "turns", "n_turns")
    )
    return map_batches(
        parts, partial(_render_batches, template=template), _PART_COLUMNS
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    unescape = template.escaping.unescape
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in _CHATML_TURN.findall(part["text"]):
            turns_hash.update(f"{unquote(unescape(role))}\n{unescape(text)}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    template = build_chatml_template()
    parts = (part for chunk in chunk_batches(batches) for part in chunk.to_pylist())
    digests = (
        _digest_conversation(conv_id, conv_parts, template)
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
    )
    struct_type = pa.struct(
        {
            name: pa.int64() if data_type == "long" else pa.string()
            for name, data_type in _DIGEST_COLUMNS.items()
        }
    )
    for rows in batched(digests, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))


def audit_chatml(formatted: DataFrame) -> DataFrame:
    """Parse formatted ChatML, and return counts and SHA-256 digests of each conversation's turns and loss text.

    Hashing is sequential, so all parts of a conversation stream through one task, in constant memory.
    """
    sorted_parts = (
        store(formatted).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    )
    return map_batches(
        sorted_parts,
        _digest_batches,
        ", ".join(f"{name} {data_type}" for name, data_type in _DIGEST_COLUMNS.items()),
    )
