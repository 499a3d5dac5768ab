"""Chat conversations as training texts with a loss mask.

All turns of a batch are laid out at once: the lengths of headers, contents and
footers give every segment's offset in the output, scatter indices follow from the
offsets, and the bytes are copied into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from segmint.llm.batches import raw_bytes
from segmint.session import ship_package

BATCH_TURNS = 20_000


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn: ``opening`` role ``after_role`` text ``closing``.

    ``controls`` are all strings that a tokenizer may take for marks.  Inside roles
    and texts a backslash after their first character takes that meaning away; one
    that is there already is doubled up, so unescaping restores every text.
    """

    opening: str = "<|im_start|>"
    after_role: str = "<|sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learn_from: str = "assistant"

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.after_role, self.closing, *self.reserved)

    def _pattern(self, extra: str) -> str:
        heads: dict[str, list[str]] = {}
        for control in self.controls:
            heads.setdefault(control[0], []).append(control[1:])
        return "|".join(f"({re.escape(head)}){extra}(\\\\*(?:{'|'.join(map(re.escape, tails))}))"
                        for head, tails in heads.items())

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape the marks inside each text; null becomes empty."""
        groups = len({control[0] for control in self.controls})
        put = "".join(f"\\{2 * n + 1}" for n in range(groups)) + "\\\\" + "".join(f"\\{2 * n + 2}" for n in range(groups))
        return pc.replace_substring_regex(texts.fill_null(""), self._pattern(""), put)

    def unescape(self, text: str) -> str:
        return re.sub(self._pattern(r"\\"), lambda m: "".join(g for g in m.groups() if g), text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The roles and texts of a formatted conversation."""
        turns = []
        for part in formatted.split(self.closing)[:-1]:
            role, text = part.removeprefix(self.opening).split(self.after_role)
            turns.append((self.unescape(role), self.unescape(text)))
        return turns


def assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Copy parallel segment columns row by row into one buffer.  Gives the buffer
    and each row's length in it."""
    columns = [raw_bytes(column) for column in segments]
    lengths = np.stack([size for _, size in columns], axis=1)
    offsets = (np.cumsum(lengths) - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(int(lengths.sum()), np.uint8)
    for n, (data, size) in enumerate(columns):
        # a byte's target: its segment's offset plus its place within the segment
        out[np.repeat(offsets[:, n] - (np.cumsum(size) - size), size) + np.arange(len(data))] = data
    return out, lengths.sum(1)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate(),
                         id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """One row per conversation: id, ``n_turns``, ``formatted`` and ``loss`` (array of
    ``start``, ``stop``: the characters of ``formatted`` to learn from, which are the
    contents of the assistant's turns).

    Turns come by their number (null first), equal numbers by role and text, so
    repeated rows stay in a fixed order.  Null roles and texts are empty.  Rows with a
    null id form one conversation.  Other columns are ignored.
    """
    ship_package(conversations.sparkSession)
    turns = F.sort_array(F.collect_list(F.struct(
        F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"))))
    grouped = conversations.groupBy(F.col(id_column).alias("id")).agg(turns.alias("turns"))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        listed = part.column("turns")
        ends = np.cumsum(np.diff(listed.offsets.to_numpy()))
        rows = listed.flatten()
        role, text = template.escape(rows.field("role")), template.escape(rows.field("text"))
        fixed = [pa.array([mark] * len(rows), pa.string()) for mark in (
            template.opening, template.after_role, template.closing)]
        data, sizes = assemble([fixed[0], role, fixed[1], text, fixed[2]])
        stops = np.append(0, np.cumsum(sizes))[np.append(0, ends)]
        formatted = pa.LargeStringArray.from_buffers(len(listed), pa.py_buffer(stops), pa.py_buffer(data))

        # the mask counts characters, not bytes
        role_chars, text_chars = (pc.utf8_length(x).to_numpy().astype(np.int64) for x in (role, text))
        marks = len(template.opening) + len(template.after_role) + len(template.closing)
        total = role_chars + text_chars + marks
        before = np.cumsum(total) - total
        first = np.append(0, ends)[:-1]
        conversation = np.repeat(np.arange(len(listed)), np.diff(np.append(0, ends)))
        start = before - before[first[conversation]] + len(template.opening) + role_chars + len(template.after_role)
        learnt = pc.equal(rows.field("role"), template.learn_from).to_numpy(zero_copy_only=False)
        spans = pa.StructArray.from_arrays([pa.array(start[learnt]), pa.array((start + text_chars)[learnt])], ["start", "stop"])
        cuts = np.append(0, np.cumsum(learnt))[np.append(0, ends)]
        return pa.record_batch({"id": part.column("id"), "n_turns": np.diff(np.append(0, ends)),
                                "formatted": formatted.cast(pa.string()),
                                "loss": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(np.diff(batch.column("turns").offsets.to_numpy()))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_TURNS, "right")))
                yield work(pa.RecordBatch.from_pydict({
                    "id": pa.concat_arrays([batch.column("id").slice(at, stop - at)]),
                    "turns": batch.column("turns").take(pa.array(range(at, min(stop, batch.num_rows))))}))
                at = stop

    kind = grouped.schema["id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"id {kind}, n_turns long, formatted string, loss array<struct<start:long,stop:long>>"
                              ).withColumnRenamed("id", id_column)


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), id_column: str = "conv_id") -> DataFrame:
    """Parse formatted conversations again: id, ``turns`` (array of ``role``, ``text``),
    ``learnt`` (the text under the loss mask, unescaped) and ``formatted_chars``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt, sizes = [], [], []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns.append([{"role": role, "text": said} for role, said in template.parse(text)])
                learnt.append("".join(template.unescape(text[span["start"]:span["stop"]]) for span in loss))
                sizes.append(len(text))
            yield pa.record_batch({"id": batch.column("id"), "turns": pa.array(
                turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                "learnt": pa.array(learnt, pa.string()), "formatted_chars": pa.array(sizes, pa.int64())})

    rows = formatted.select(F.col(id_column).alias("id"), "formatted", "loss")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, turns array<struct<role:string,text:string>>, learnt string, "
                           "formatted_chars long").withColumnRenamed("id", id_column)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and digest what comes back: ``conv_id``,
    ``n_turns``, ``turns_sha256`` (role, newline, text, newline per turn), ``loss_chars``,
    ``loss_sha256`` (the text under the loss mask) and ``formatted_chars``."""
    back = read_back(format_conversations(conversations, template), template)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
