"""How many tokens each section of a document takes, with the whole document encoded once.

Encoding sections apart gives other tokens than the model sees.  Here every token keeps the span of
bytes it covers, and the spans are matched with the sections (lines) that they fall into.  A token
that crosses a boundary counts for exactly one section, by a stated rule, so the counts of a document's
sections always add up to its number of tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tokens import default_tokenizer, encoder

RULES = ("first", "last", "most")


def owners(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; section i covers bytes edges[i] to edges[i + 1].

    first, last: the section that holds the token's first or last byte.  most: the one that holds
    most of its bytes, the earliest among equals.
    """
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, ends - 1, side="right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    held, best = first.copy(), np.minimum(ends, edges[first + 1]) - starts
    for i in np.flatnonzero(last > first):
        for section in range(first[i] + 1, last[i] + 1):
            share = min(ends[i], edges[section + 1]) - edges[section]
            if share > best[i]:
                held[i], best[i] = section, share
    return held


def count_section_tokens(docs: DataFrame, tokenizer: str | None = None, rule: str = "first") -> DataFrame:
    """Per document and section: doc_id, section (from 0), start and length in characters, tokens, and
    crossing, how many of these tokens also reach into another section.

    A section is a line with the line feed that ends it.  Null and empty texts are one section with no
    tokens.  Rows that repeat an id are counted apart.  Other columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    path = tokenizer or default_tokenizer()

    def count(batches):
        coder = encoder(path)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                edges = np.concatenate(([0], np.flatnonzero(data[:-1] == 10) + 1, [len(data)]))
                ends = np.cumsum(coder.lengths[coder.ids(text)])
                starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
                owner = owners(starts, ends, edges, rule) if len(ends) else ends
                cross = (np.searchsorted(edges, starts, side="right") != np.searchsorted(edges, ends - 1, side="right")) if len(ends) else ends
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[edges]
                n = len(edges) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_id] * n, pa.int64()),
                        pa.array(np.arange(n), pa.int32()),
                        pa.array(chars[:-1], pa.int64()),
                        pa.array(np.diff(chars), pa.int64()),
                        pa.array(np.bincount(owner, minlength=n), pa.int64()),
                        pa.array(np.bincount(owner, cross, n).astype(np.int64), pa.int64()),
                    ],
                    ["doc_id", "section", "start", "length", "tokens", "crossing"],
                )

    def merged(batches):
        held, rows = [], 0
        for part in count(batches):
            held.append(part)
            rows += part.num_rows
            if rows >= 20_000:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, rows = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(merged, "doc_id long, section int, start long, length long, tokens long, crossing long")
