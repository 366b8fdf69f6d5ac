"""Token counts of the lines of documents, from one encoding of the whole text.

Encoding each line by itself would count other tokens than training sees. Here
the text is encoded once; the byte span of every token follows from the lengths
of the tokens before it and is matched against the spans of the lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents
from tablelearn.llm.tokens import default_tokenizer, load_tokenizer


def tokens_per_section(ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens that belong to each section, given where tokens and sections end.

    A token that crosses a boundary belongs to the section that holds most of its
    bytes, and to the earliest of equals.
    """
    starts = np.r_[0, ends[:-1]]
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, ends, "left")
    for t in np.flatnonzero(first != last):
        sections = np.arange(first[t], last[t] + 1)
        begins = np.r_[starts[t], section_ends[sections[:-1]]]
        first[t] = sections[np.argmax(np.minimum(section_ends[sections], ends[t]) - begins)]
    return np.bincount(first, minlength=len(section_ends))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row per line of each document: ``doc_id``, ``line`` (from 0), ``start`` and ``n_chars``, ``n_tokens``.

    A line includes its line break, so lines cover the text and their counts add
    up to the document's. A null or empty text is one line without tokens.
    """
    path = tokenizer_path or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(path)
        lengths = bpe.token_bytes()
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            encoded = bpe.encode_all(text.as_py() for text in batch.column("text"))
            for i, (text, ids) in enumerate(zip(batch.column("text"), encoded)):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                breaks = np.flatnonzero(data == 10) + 1
                section_ends = breaks if len(breaks) and breaks[-1] == len(data) else np.r_[breaks, len(data)]
                ends = np.cumsum(lengths[np.frombuffer(ids, bpe.dtype)])
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][section_ends]
                starts = np.r_[0, chars[:-1]]
                for column, values in zip(columns, (np.full(len(chars), i), np.arange(len(chars)), starts, chars - starts,
                                                    tokens_per_section(ends, section_ends) if len(data) else np.zeros(1, np.int64))):
                    column.append(values)
            if batch.num_rows:
                which, *rest = (np.concatenate(c) for c in columns)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(which)), *(pa.array(c.astype(np.int64)) for c in rest)],
                                                 ["doc_id", "line", "start", "n_chars", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, line bigint, start bigint, n_chars bigint, n_tokens bigint")


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of the corpus."""
    return count_tokens(read_documents(spark, base_dir))
