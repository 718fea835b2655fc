"""Removal of long byte strings that occur earlier in the corpus, with suffix arrays.

Every string of 100 bytes that starts earlier, too, is removed. Two equal strings
contain the same pieces of 24 bytes, so both are filed under the smallest hash of
these pieces, their anchor. Neighbouring strings mostly share an anchor and
travel together as one stretch of text. Stretches whose anchor occurs only once
can't repeat and drop out before any text moves.

For the others, all stretches with the same anchor meet in one task. Equal
stretches are kept once, with their earliest place. The different ones are
joined and their suffixes sorted in two stages: suffixes smaller than their
successor are sorted directly, and one scan over the buckets of first bytes
places all others. Strings with a common prefix of 100 bytes are then neighbours.

Around a very common passage, nearly every document has a stretch of its own with
the same anchor. When these get too long to sort together, each of their strings is
filed by a digest of all its bytes instead, which spreads them over all tasks.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 100
PIECE = 24
PART = 1 << 21
SORTED_TOGETHER = 1 << 20
MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The smallest or largest of each ``span`` values in a row."""
    width = 1
    while width * 2 <= span:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (span - width)], values[span - width :])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of LENGTH bytes the smallest hash of its pieces; and which hashes are so at several places."""
    eights = _eights(data)
    n, span = len(data) - PIECE + 1, LENGTH - PIECE + 1
    hashes = sum(eights[8 * i : 8 * i + n] * multiplier for i, multiplier in enumerate(MULTIPLIERS))
    hashes ^= hashes >> np.uint64(29)
    hashes *= MULTIPLIERS[0]
    hashes ^= hashes >> np.uint64(32)
    smallest = _sliding(np.minimum, hashes, span)
    chosen, places = np.unique(hashes[hashes == _sliding(np.maximum, np.pad(smallest, span - 1), span)], return_counts=True)
    return smallest, chosen[places > 1]


def stretches(lengths: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor in joined texts: text number, start in it, number of strings, anchor, whether it is known to repeat."""
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)[: max(0, len(data) - LENGTH + 1)]
    at = np.arange(len(text))
    inside = at + LENGTH <= ends[text]
    if not inside.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    anchor, known = anchors(data)
    text, at, anchor = text[inside], at[inside], anchor[inside]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])])
    return text[first], at[first] - (ends - lengths)[text[first]], np.diff(np.r_[first, len(text)]), anchor[first], np.isin(anchor[first], known)


def _pieces(ids: list, texts: list) -> Iterator[tuple[int, int, bytes]]:
    """Id, offset and bytes of texts; long ones in parts that overlap by less than a string."""
    for doc_id, text in zip(ids, texts, strict=True):
        for at in range(0, max(1, len(text) - LENGTH + 1), PART):
            yield doc_id, at, text[at : at + PART + LENGTH - 1]


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group, size = [], 0
        pieces = _pieces(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for piece in itertools.chain(pieces, [None]):
            if group and (piece is None or size + len(piece[2]) > PART):
                ids, offsets, texts = zip(*group, strict=True)
                text, start, n, anchor, known = stretches(np.array([len(t) for t in texts]), np.frombuffer(b"".join(texts), np.uint8))
                yield pa.record_batch({"anchor": anchor.view(np.int64), "doc_id": np.array(ids, np.int64)[text], "start": start + np.array(offsets, np.int64)[text], "n": n, "known": known})
                group, size = [], 0
            if piece:
                group.append(piece)
                size += len(piece[2])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose anchor is known to repeat or is that of another row, too; rows come sorted by anchor."""
    last = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
        anchor = rows["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        repeated = rows["known"].to_numpy() | np.r_[last is not None and carried, same] | np.r_[same, False]
        last, carried = rows[-1:], repeated[-1]
        yield from rows[:-1].filter(pa.array(repeated[:-1])).to_batches()
    if last is not None and carried:
        yield from last.to_batches()


def sort_suffixes(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` bytes at least.

    A suffix smaller than its successor (type B) is sorted directly. Any other
    one follows from its successor's place: going through the buckets of first
    bytes upwards, each sorted suffix puts the one before it next in its bucket.
    """
    n = len(data)
    step = np.r_[np.sign(np.diff(data.astype(np.int16))), -1]
    differs = np.flatnonzero(step)
    smaller = step[differs[np.searchsorted(differs, np.arange(n))]] > 0
    direct = _sort_directly(np.flatnonzero(smaller), _eights(data), depth)
    direct_of = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        placed = waiting[byte]
        for found in placed:  # grows while a byte follows itself
            before = found[found > 0] - 1
            if len(same := before[(data[before] == byte) & ~smaller[before]]):
                placed.append(same)
        bucket = np.concatenate([*placed, direct_of[byte]]) if placed else direct_of[byte]
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        order = np.argsort(first, kind="stable")
        for group in np.split(before[order], np.flatnonzero(np.diff(first[order])) + 1):
            if len(group):
                waiting[data[group[0]]].append(group)
        out.append(bucket)
    return np.concatenate(out)


def _sort_directly(at: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Places sorted by the bytes from there on, eight at a time; only ties look further."""
    eights = np.concatenate([eights, np.zeros(depth + 8, np.uint64)])
    at = at[np.argsort(eights[at], kind="stable")]
    new = np.r_[True, np.diff(eights[at]) != 0] if len(at) else np.zeros(0, bool)
    for offset in range(8, depth, 8):
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(tied):
            break
        group, key = np.cumsum(new)[tied], eights[at[tied] + offset]
        order = np.lexsort((key, group))
        at[tied], key = at[tied][order], key[order]
        new[tied] |= np.r_[True, (key[1:] != key[:-1])]
    return at


def common_prefixes(data: np.ndarray, at: np.ndarray, limit: int = LENGTH) -> np.ndarray:
    """Length of the common prefix of each place's suffix and the next one's, up to the limit."""
    eights = np.concatenate([_eights(data), np.zeros(limit + 8, np.uint64)])
    common, going = np.zeros(max(0, len(at) - 1), np.int64), np.arange(max(0, len(at) - 1))
    for offset in range(0, limit, 8):
        differ = eights[at[going] + offset] ^ eights[at[going + 1] + offset]
        common[going] += sum((differ >> np.uint64(shift)) == 0 for shift in range(0, 64, 8))
        going = going[differ == 0]
    return np.minimum(common, limit)


def repeats(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and start in it of each string of LENGTH bytes that has an equal one at an earlier place."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    text, ends = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths)
    order = sort_suffixes(data)
    order = order[order + LENGTH <= ends[text[order]]]
    group = np.cumsum(np.r_[0, common_prefixes(data, order) < LENGTH])
    number, inside = text[order], order - (ends - lengths)[text[order]]
    by_place = np.lexsort((starts[number] + inside, docs[number], group))
    later = by_place[np.r_[False, np.diff(group[by_place]) == 0]]
    return number[later], inside[later]


def _may_repeat(text: bytes) -> bool:
    """Whether a stretch may hold two equal strings: then what all its strings share occurs once more."""
    n = len(text) - LENGTH + 1
    return n > LENGTH - PIECE or text.find(text[n - 1 : LENGTH], n) >= 0


def _compare(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[pa.RecordBatch]:
    """Spans to remove from stretches that come sorted by anchor, text, doc_id and start.

    Of anchors whose different stretches have over ``together`` bytes, all strings come with their digests, still to be compared.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    spans: list[tuple[int, int, int, bytes | None]] = []
    held: list[tuple[bytes, int, int]] = []
    size = 0

    def sort_held() -> None:
        texts, docs, starts = zip(*held, strict=True)
        text, inside = repeats(list(texts), np.array(docs), np.array(starts))
        order = np.lexsort((inside, text))
        text, inside = text[order], inside[order]
        new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(inside) > LENGTH)]) if len(text) else np.zeros(0, int)
        for first, last in zip(new, np.r_[new[1:], len(text)] - 1, strict=True) if len(new) else ():
            spans.append((docs[text[first]], starts[text[first]] + int(inside[first]), starts[text[first]] + int(inside[last]) + LENGTH, None))

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*spans, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)], ["doc_id", "start", "stop", "digest"])
        spans.clear()
        return batch

    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        different, n_bytes, crowded = [], 0, False
        for text, copies in itertools.groupby(group, key=lambda row: row[1]):
            _, _, doc_id, start = next(copies)
            different.append((text, doc_id, start))
            n_bytes += len(text)
            for _, _, doc_id, start in copies:
                spans.append((doc_id, start, start + len(text), None))
                if len(spans) >= 10_000:
                    yield flush()
            crowded = crowded or (n_bytes > together and len(different) > 1)
            for text, doc_id, start in different if crowded else ():
                for at in range(len(text) - LENGTH + 1):
                    digest = hashlib.blake2b(text[at : at + LENGTH], digest_size=16).digest()
                    spans.append((doc_id, start + at, start + at + LENGTH, digest))
                    if len(spans) >= 10_000:
                        yield flush()
            if crowded:
                different = []
        if len(different) > 1 or (different and _may_repeat(different[0][0])):
            held += different
            size += n_bytes
        if size >= together:
            sort_held()
            held, size = [], 0
        if len(spans) >= 10_000:
            yield flush()
    if held:
        sort_held()
    if spans:
        yield flush()


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans without a digest, and those with the digest of an earlier one; rows come sorted by digest, doc_id and start."""
    last = pa.array([None], pa.binary())
    for batch in batches:
        digest = batch.column(3)
        same = pc.fill_null(pc.equal(digest, pa.concat_arrays([last, digest])[:-1]), False)
        yield batch.filter(pc.or_(same, pc.is_null(digest))).select([0, 1, 2])
        last = digest[-1:] if len(digest) else last


def _cut(text: bytes, spans: list[dict] | None) -> dict:
    """The text without the spans, and how many bytes and separate spans went."""
    kept, at, n_spans = [], 0, 0
    for start, stop in sorted((span["start"], span["stop"]) for span in spans or ()):
        if start > at or not n_spans:
            kept.append(text[at:start])
            n_spans += 1
        at = max(at, stop)
    kept = b"".join([*kept, text[at:]])
    return {"kept": kept, "n_removed": len(text) - len(kept), "n_spans": n_spans}


def repeated_spans(docs: DataFrame, together: int = SORTED_TOGETHER) -> DataFrame:
    """Spans of bytes to remove: doc_id, start and stop (exclusive); they may touch or overlap.

    ``docs`` has a unique doc_id and text, as bytes. Up to about ``together`` bytes of different stretches are sorted at once.
    """
    filed = docs.where(F.length("text") >= LENGTH).mapInArrow(_file, "anchor bigint, doc_id bigint, start bigint, n bigint, known boolean")
    filed = filed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated, filed.schema)
    text = F.substring("text", F.col("start").cast("int") + 1, F.col("n").cast("int") + LENGTH - 1)
    found = filed.join(docs, "doc_id").select("anchor", text.alias("text"), "doc_id", "start")
    found = found.repartition("anchor").sortWithinPartitions("anchor", "text", "doc_id", "start")
    found = found.mapInArrow(functools.partial(_compare, together=together), "doc_id bigint, start bigint, stop bigint, digest binary")
    found = found.repartition(F.coalesce(F.when(F.col("digest").isNotNull(), F.xxhash64("digest")), "doc_id")).sortWithinPartitions("digest", "doc_id", "start")
    return found.mapInArrow(_later, "doc_id bigint, start bigint, stop bigint")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document's text, as UTF-8 bytes, without the strings of 100 bytes that start earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further up in the same
    one. All strings are judged by the texts as given, and overlapping ones all
    go. Returns doc_id, n_bytes, kept, n_removed and n_spans, the number of
    separate gaps. A null text counts as empty. Documents need ids of their own;
    rows with a null doc_id are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        return pa.array([_cut(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)], kind)

    rest = docs.join(spans, "doc_id", "left").withColumn("rest", cut("text", "spans"))
    return rest.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "rest.kept", "rest.n_removed", "rest.n_spans")
