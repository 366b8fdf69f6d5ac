"""Steps that the repeated-passage operators share: runs, spans per document, removal."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.documents import same_document
from tablelearn.llm.rolling import window_runs

#: Elements that are hashed together.
BLOCK_ELEMENTS = 1 << 18
RUNS = "doc_id bigint, tag int, start int, n int, name bigint, content bigint, loops boolean"


def text_runs(texts: DataFrame, elements: Callable[[str], np.ndarray], core: int, length: int) -> DataFrame:
    """Window runs of every text; ``elements`` hashes a text's bytes or words."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, rows, size = [], [], 0
            for i, text in enumerate(batch.column("text")):
                found = elements(text.as_py())
                if len(found) >= length:
                    held.append(found)
                    rows.append(i)
                    size += len(found)
                if held and (size >= BLOCK_ELEMENTS or i == batch.num_rows - 1):
                    yield made(batch, rows, held)
                    held, rows, size = [], [], 0
            if held:
                yield made(batch, rows, held)

    def made(batch, rows, held):
        text, start, n, name, content, loops = window_runs(np.concatenate(held), np.array([len(x) for x in held]), core, length)
        which = pa.array(np.array(rows)[text])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(which), batch.column("tag").take(which), pa.array(start.astype(np.int32)),
             pa.array(n.astype(np.int32)), pa.array(name.view(np.int64)), pa.array(content.view(np.int64)), pa.array(loops)],
            ["doc_id", "tag", "start", "n", "name", "content", "loops"])

    return texts.mapInArrow(runs, RUNS)


def with_lists(texts: DataFrame, rows: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """``texts`` with the matching ``rows`` of each document as an array column ``found``."""
    lists = rows.groupBy("doc_id", "tag").agg(F.collect_list(F.struct(*columns)).alias("found"))
    return texts.join(lists, same_document(texts, lists), how).select(texts["doc_id"], texts["tag"], "text", "found")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal stretches covered by spans (``start``, ``size``); touching ones join only if they overlap or meet."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["start"] + s["size"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
