"""Repeated byte strings, found as intervals of common prefixes in suffix arrays.

Strings that start a repeat of at least ``length`` bytes anywhere in the corpus
share a name (the least hash of the short strings inside them), so all suffixes
that can match meet under one name. Each name gets an enhanced suffix array of
its own: sorted suffixes with the length of the common prefix of neighbours. A
scan with a stack turns it into a tree of intervals; an interval whose members
are preceded by different bytes is a maximal repeat, and all its members are
reported.

Stretches that are equal throughout (exact copies) meet as one by aggregation
and enter a suffix array once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents, with_text_tag
from tablelearn.llm.repeats import merged, text_runs, with_lists
from tablelearn.llm.rolling import RollingHash, mixed
from tablelearn.session import stage

REPEAT_BYTES, CORE_BYTES = 400, 48
#: Suffixes in one array, which bounds its memory; names with more count whole strings instead.
ARRAY_SUFFIXES = 20_000

_BYTE_HASH = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_hashes(text: str) -> np.ndarray:
    return _BYTE_HASH[np.frombuffer(text.encode(), np.uint8)]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on the first ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[known:middle] == b[known:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RepeatTree:
    """Suffix array over some stretches, and the maximal repeats of at least ``length`` bytes in it.

    A stretch is (text, number of suffixes): suffixes start at its first bytes and
    run to its end. Its first byte counts as preceded by something unique.
    ``places`` lists (stretch, start) in suffix order; each entry of ``repeats``
    is (size, first, last) and stands for the places from ``first`` to ``last``.
    """

    def __init__(self, stretches: list[tuple[bytes, int]], length: int):
        places = [(k, i) for k, (_, n) in enumerate(stretches) for i in range(n)]
        starts = [stretches[k][0][i:i + length] for k, i in places]
        times = Counter(starts)
        places = [place for place, start in zip(places, starts) if times[start] > 1]   # others begin no repeat
        suffixes = [stretches[k][0][i:] for k, i in places]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        self.places = [places[j] for j in order]
        self.repeats: list[tuple[int, int, int]] = []
        suffixes = [suffixes[j] for j in order]
        begin = 0
        for end in range(1, len(suffixes) + 1):
            if end == len(suffixes) or not suffixes[end].startswith(suffixes[begin][:length]):
                if end - begin > 1:
                    self._scan(stretches, suffixes, begin, end, length)
                begin = end

    def _scan(self, stretches, suffixes, begin: int, end: int, length: int) -> None:
        """Stack scan over neighbours that share ``length`` bytes; keeps intervals with different bytes before them."""
        changes, last = [0], None
        for k, i in self.places[begin:end]:
            before = stretches[k][0][i - 1] if i else -1 - k
            changes.append(changes[-1] + (before != last))
            last = before
        if changes[-1] == 1:
            return
        stack: list[tuple[int, int]] = []
        for j in range(begin, end):
            size = common_prefix(suffixes[j], suffixes[j + 1], length) if j + 1 < end else 0
            left = j
            while stack and stack[-1][0] > size:
                depth, left = stack.pop()
                if changes[j - begin + 1] > changes[left - begin + 1]:
                    self.repeats.append((depth, left, j))
            if size and (not stack or stack[-1][0] < size):
                stack.append((size, left))

    def covered(self) -> Iterator[tuple[int, int, int]]:
        """Stretch, start and size of the longest repeat at every place that has one."""
        following = list(range(1, len(self.places) + 1)) + [len(self.places) + 1]
        taken = [False] * (len(self.places) + 1)
        for size, first, last in self.repeats:  # inner intervals, which are longer, come first
            j = first
            while j <= last:
                if not taken[j]:
                    taken[j] = True
                    yield (*self.places[j], size)
                after = following[j]
                following[j] = max(after, last + 1)
                j = after


PLACES = "doc_id bigint, tag int, start int, size int"


def repeated_strings(texts: DataFrame, length: int = REPEAT_BYTES, core: int = CORE_BYTES,
                     suffixes: int = ARRAY_SUFFIXES) -> DataFrame:
    """Byte spans (``start``, ``size``) covered by strings of ``length`` bytes that start at two places or more."""
    runs = stage(text_runs(texts, byte_hashes, core, length), "string-runs")
    run = ["name", "content", "n"]
    stretches = stage(runs.groupBy(*run).agg(F.count("*").alias("places"), F.first("loops").alias("loops"), F.min(F.struct(
        F.coalesce("doc_id", F.lit(-2**63)).alias("order"), "doc_id", "tag", "start")).alias("first")), "string-stretches")
    names = stretches.groupBy("name").agg(F.count("*").alias("different"), F.sum("n").alias("suffixes"), F.max("loops").alias("loops")).where(
        "different > 1 or loops").drop("loops")
    mixed_names = stage(stretches.join(names, "name").select(
        "name", "n", "places", "suffixes", "first.doc_id", "first.tag", "first.start"), "string-names")
    copies = runs.join(stretches.where("places > 1").select(*run), run).select(
        "doc_id", "tag", "start", (F.col("n") + (length - 1)).alias("size"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, tag, text, found in zip(*(batch.column(c) for c in ("doc_id", "tag", "text", "found"))):
                data, found = text.as_py().encode(), found.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"name": f["name"], "n": f["n"], "doc_id": doc.as_py(), "tag": tag.as_py(), "start": f["start"],
                      "data": data[f["start"]:f["start"] + f["n"] + length - 1]} for f in found],
                    pa.schema([("name", pa.int64()), ("n", pa.int32()), ("doc_id", pa.int64()), ("tag", pa.int32()),
                               ("start", pa.int32()), ("data", pa.binary())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def places(rows):
            spans: dict[int, list] = {}
            for k, at, size in RepeatTree([(r["data"], r["n"]) for r in rows], length).covered():
                spans.setdefault(k, []).append({"start": at, "size": size})
            return [(rows[k]["doc_id"], rows[k]["tag"], rows[k]["start"] + a, b - a)
                    for k, own in spans.items() for a, b in merged(own)]

        held: list[dict] = []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if held and held[-1]["name"] != row["name"]:
                    found += places(held)
                    held = []
                held.append(row)
            yield spans_batch(found)
        yield spans_batch(places(held))

    def spans_batch(rows):
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[1:])], ["doc_id", "tag", "start", "size"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, found) in enumerate(zip(batch.column("text"), batch.column("found"))):
                rolled, found = RollingHash(byte_hashes(text.as_py())), found.as_py()
                at = np.concatenate([np.arange(f["start"], f["start"] + f["n"]) for f in found])
                which = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mixed(rolled(at, length)).view(np.int64)), pa.array(at.astype(np.int32)),
                     pa.array(np.repeat([f["places"] for f in found], [f["n"] for f in found]).astype(np.int64)),
                     batch.column("doc_id").take(which), batch.column("tag").take(which)],
                    ["string", "start", "places", "doc_id", "tag"])

    arrays = (with_lists(texts, mixed_names.where(F.col("suffixes") <= suffixes), "start", "n", "name")
              .mapInArrow(cut, "name bigint, n int, doc_id bigint, tag int, start int, data binary")
              .repartition("name").sortWithinPartitions("name").mapInArrow(scan, PLACES))
    found = copies.unionByName(arrays)
    large = mixed_names.where(F.col("suffixes") > suffixes)
    if not large.isEmpty():
        strings = stage(with_lists(texts, large, "start", "n", "places").mapInArrow(
            count, "string bigint, start int, places bigint, doc_id bigint, tag int"), "single-strings")
        again = strings.groupBy("string").agg(F.sum("places").alias("all")).where(F.col("all") > 1)
        found = found.unionByName(strings.where("places = 1").join(again, "string").select(
            "doc_id", "tag", "start", F.lit(length).alias("size")))
    return found


def remove_repeated_strings(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """What is left of each document without the strings that the corpus repeats.

    Texts are UTF-8 bytes (null: none) and repeats may lie in one document.
    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept`` (binary).
    """
    texts = with_text_tag(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, count, kept = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
                data, spans = text.as_py().encode(), merged(found)
                ends = [0, *(x for span in spans for x in span), len(data)]
                sizes.append(len(data))
                removed.append(sum(b - a for a, b in spans))
                count.append(len(spans))
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, count)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_lists(texts, repeated_strings(texts, length), "start", "size", how="left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_string_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes that every document of the corpus shares with another place, and a digest of the rest."""
    return remove_repeated_strings(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
