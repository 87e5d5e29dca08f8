"""Conversations as training texts with turn markers and a loss mask.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings
inside a text are escaped by a backslash after their ``<``, and those that
already look escaped get one more, so reading back restores every text.

The texts of a whole batch are assembled at once: segment lengths give
offsets, offsets give the place of every byte, and headers, contents and
trailers are copied into one preallocated buffer that becomes the column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatch.llm.words import column_bytes, cut_batch, ranges

START, END = b"<|im_start|>", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
FORMATTED = "conv_id long, formatted string, loss array<struct<first:long,last:long>>"


def _escape_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a backslash has to go: after each ``<`` that only backslashes separate from a ``|``."""
    bars = np.flatnonzero(data == ord("|"))
    bars = bars[bars > 0]
    last = np.maximum.accumulate(np.where(data != ord("\\"), np.arange(len(data)), -1))[bars - 1]
    row = np.searchsorted(offsets, bars, side="right") - 1
    return last[(last >= offsets[row]) & (data[last] == ord("<"))] + 1


def _write_role(role: str | None) -> bytes:
    return (role or "").replace("\\", "\\\\").replace("\n", "\\n").replace("<|", "<\\p").encode()


def _read_role(raw: bytes) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), raw.decode())


def _assemble(turns: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all turns, the offset of each turn, and where its text begins and ends."""
    texts, offsets = column_bytes(turns.field("text"))
    escapes = _escape_points(texts, offsets)
    roles = turns.field("role").dictionary_encode(null_encoding="encode")
    headers = [START + _write_role(r) + b"\n" for r in roles.dictionary.to_pylist()]
    header_sizes = np.array([len(h) for h in headers], np.int64)
    which = np.asarray(roles.indices).astype(np.int64)
    head = header_sizes[which]
    body = np.diff(offsets) + np.diff(np.searchsorted(escapes, offsets))
    stop = np.cumsum(head + body + len(END))
    begin = stop - (head + body + len(END))
    out = np.full(int(stop[-1]) if len(stop) else 0, ord("\\"), np.uint8)
    header_bytes = np.frombuffer(b"".join(headers), np.uint8)
    out[ranges(begin, head)] = header_bytes[ranges((np.cumsum(header_sizes) - header_sizes)[which], head)]
    # A text byte moves by its turn's shift and by the backslashes put in before it; those stay from the fill.
    shift = np.zeros(len(texts) + 1, np.int64)
    np.add.at(shift, escapes, 1)
    before = np.searchsorted(escapes, offsets[:-1])
    place = np.arange(len(texts)) + np.cumsum(shift[:-1]) + np.repeat(begin + head - offsets[:-1] - before, np.diff(offsets))
    out[place] = texts
    out[ranges(stop - len(END), np.full(len(stop), len(END)))] = np.tile(np.frombuffer(END, np.uint8), len(stop))
    return out, np.append(begin, stop[-1:] if len(stop) else 0), begin + head, begin + head + body


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in cut_batch(whole, np.asarray(whole.column("size"))):
            column = batch.column("turns")
            turns = column.flatten()
            out, offsets, first, last = _assemble(turns)
            bounds = np.asarray(column.offsets).astype(np.int64)
            bounds -= bounds[0]
            ends = offsets[bounds]
            formatted = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(out)])
            learned = np.flatnonzero(np.asarray(pc.equal(turns.field("role"), LEARNED_ROLE).fill_null(False)))
            base = ends[np.searchsorted(bounds, learned, side="right") - 1]
            spans = pa.StructArray.from_arrays([pa.array(first[learned] - base), pa.array(last[learned] - base)], ["first", "last"])
            loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, bounds), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), formatted.cast(pa.binary()).cast(pa.string()), loss],
                                             ["conv_id", "formatted", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``formatted`` and ``loss``, the byte ranges of the
    assistant's texts.  Turns follow their number; equal or null numbers are
    ordered by role and text.  Null roles and texts are empty.  A conversation
    is one value and has to fit in one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    grouped = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                           F.struct(F.col("turn"), F.col("role").cast("string").alias("role"), text.alias("text")).alias("t")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"), F.sum(F.octet_length("t.text")).alias("size"))
    return grouped.mapInArrow(_format, FORMATTED)


def _restore(raw: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", raw)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, learned = [], []
        for raw, spans in zip(batch.column("formatted").cast(pa.binary()).to_pylist(), batch.column("loss").to_pylist()):
            parts = [p.split(b"\n", 1) for p in raw.split(START)[1:]]
            turns.append([{"role": _read_role(role), "text": _restore(rest[:-len(END)]).decode()} for role, rest in parts])
            learned.append("".join(_restore(raw[s["first"]:s["last"]]).decode() for s in spans))
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("formatted"), pa.array(turns, pa.list_(turn)),
                                          pa.array(learned, pa.string())], ["conv_id", "formatted", "turns", "learned"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read training texts back: the ``turns`` of each and the text under its loss mask as ``learned``."""
    return formatted.mapInArrow(_read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and give sizes and digests of what was read."""
    back = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
