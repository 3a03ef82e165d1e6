"""Passages that repeat across documents, found by ordering suffixes only as far as a passage is long.

A window is LENGTH bytes of a text. Windows are dealt out by the smallest hash of the GRAM-byte strings in
them: equal windows have the same one, and so do most neighbours, which travel together as one run of bytes.
Runs whose hash occurs once can't hold a repeated window and stay where they are. Those of a hash that very
many runs share, as at the edges of a passage that many documents hold, are taken apart, and their windows
dealt out one by one by a hash of all their bytes. The others are sorted by
their leading bytes, then by the next ones, and so on through LENGTH; groups that end up equal are exactly
the repeated windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import BASE, BYTE_VALUES, SLICE_BYTES, list_array, mix, text_bytes

LENGTH = 50
GRAM = 20
#: Bytes of text in a group of documents that a task holds at a time.
GROUP_BYTES = 4 << 20
#: Groups whose hashes meet in one task.
GROUPS_TOGETHER = 4
#: Runs of one hash that a task compares; windows of a hash with more of them are dealt out singly.
MOST_RUNS = 1 << 13
PACKING = pa.Codec("zstd")
RUN = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("row", "<i4"), ("start", "<i8"), ("size", "<i8")])
SPAN = np.dtype([("row", "<i4"), ("start", "<i8"), ("end", "<i8")])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on, put together from hashes of 1, 2, 4, 8 and 16 bytes."""
    parts, whole, done, size = BYTE_VALUES[data], None, 0, 1
    while done < GRAM:
        if GRAM & size:
            rest = parts[done:] if whole is not None else parts
            whole = rest if whole is None else mix(whole[: len(rest)] * np.uint64(BASE) + rest)
            done += size
        parts = mix(parts[:-size] * np.uint64(BASE) + parts[size:]) if len(parts) > size else parts[:0]
        size *= 2
    return whole


def window_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs of windows that share their smallest hash: its row, start in the text and size in bytes, for texts laid end to end."""
    if len(data) < LENGTH:
        return np.zeros(0, RUN)
    least, span = gram_hashes(data), 1
    wide = LENGTH - GRAM + 1
    while span * 2 <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wide:
        least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    sizes = np.diff(offsets)
    inside = np.zeros(len(data) + 1, np.int64)
    long = sizes >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    good = np.cumsum(inside)[: len(least)] > 0
    begins = good.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~good[:-1]
    begins[offsets[:-1][long]] = True
    start = np.flatnonzero(begins)
    ends = np.flatnonzero(good & np.concatenate([begins[1:] | ~good[1:], [True]]))
    out = np.zeros(len(start), RUN)
    out["row"] = np.searchsorted(offsets, start, side="right") - 1
    out["hash"], out["start"], out["size"] = mix(least[start]), start - offsets[out["row"]], ends - start + LENGTH
    return out


def pack(content: bytes) -> bytes:
    """Compressed bytes, with their number in front."""
    return len(content).to_bytes(8, "little") + PACKING.compress(content, asbytes=True)


def unpack(packed: bytes) -> bytes:
    return PACKING.decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A group's documents in an order that doesn't depend on how they arrived, and their bytes."""
    table = table.sort_by([("_doc", "ascending"), ("_text", "ascending")]).combine_chunks()
    column = table.column("_text").cast(pa.large_string()).combine_chunks()
    return table, *text_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) and column.num_chunks else pa.array([], pa.large_string()) if isinstance(column, pa.ChunkedArray) else column)


def runs_of(table: pa.Table, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """window_runs of a group of documents, a bounded number of bytes at a time. Documents without an id have none."""
    out, first = [np.zeros(0, RUN)], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        made = window_runs(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        made["row"] += first
        out.append(made)
        first = last
    runs = np.concatenate(out)
    ids = table.column("_doc")
    runs["doc"] = ids.fill_null(0).to_numpy()[runs["row"]]
    return runs[ids.is_valid().to_numpy()[runs["row"]]]


def run_bytes(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of runs that may overlap."""
    ends = np.cumsum(sizes)
    taken = data[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(taken)])


def single_windows(runs: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Every window of the runs as a run of its own, with a hash of all its bytes, and these bytes."""
    counts = runs["size"] - LENGTH + 1
    out = np.repeat(runs, counts)
    out["start"] += np.arange(len(out)) - np.repeat(np.cumsum(counts) - counts, counts)
    out["size"] = LENGTH
    content = run_bytes(data, offsets[out["row"]] + out["start"], out["size"])
    taken = np.frombuffer(content.buffers()[2], np.uint8).reshape(-1, LENGTH)
    hashes = np.zeros(len(out), np.uint64)
    for step in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        hashes = mix(hashes * np.uint64(BASE) + np.ascontiguousarray(taken[:, step : step + 8]).view("<u8")[:, 0])
    out["hash"] = hashes
    return out, content


def first_holders(runs: np.ndarray, content: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of each run's content, the smallest document that holds each content, and the contents."""
    coded = content.dictionary_encode()
    code = coded.indices.to_numpy()
    least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, code, runs["doc"])
    return code, least, coded.dictionary


def repeated_windows(groups: np.ndarray, owners: np.ndarray, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows, as content and place, that also occur in a content of a smaller owner.

    Most significant digits first: windows of a group are sorted by their next eight bytes, and those left
    alone drop out, until LENGTH bytes are compared.
    """
    _, places, raw = contents.buffers()
    places = np.frombuffer(places, np.int64, len(contents) + 1, contents.offset * 8)
    counts = np.diff(places) - LENGTH + 1
    content = np.repeat(np.arange(len(contents)), counts)
    offset = np.arange(len(content)) - np.repeat(np.cumsum(counts) - counts, counts)
    digits = np.ndarray(max(0, len(raw) - 7), "<u8", raw, strides=(1,))
    group = groups[content].astype(np.int64)
    for step in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        digit = digits[places[content] + offset + step]
        order = np.lexsort((digit, group))
        group, digit = group[order], digit[order]
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        alone = new & np.append(new[1:], True)
        group = np.cumsum(new)[~alone]
        content, offset = content[order][~alone], offset[order][~alone]
    if not len(group):
        return content, offset
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.repeat(np.minimum.reduceat(owners[content], starts), np.diff(np.append(starts, len(group))))
    later = owners[content] > least
    return content[later], offset[later]


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans of each row in order, with those that touch or overlap made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["row"]))]
    far = int(spans["end"].max()) + 1
    start, end = spans["start"] + spans["row"] * np.int64(far), spans["end"] + spans["row"] * np.int64(far)
    reach = np.maximum.accumulate(end)
    opens = np.concatenate([[True], (start[1:] > reach[:-1]) | (spans["row"][1:] != spans["row"][:-1])])
    out = spans[opens].copy()
    out["end"] = reach[np.append(np.flatnonzero(opens)[1:] - 1, len(spans) - 1)] - out["row"] * np.int64(far)
    return out


def resolve(runs: np.ndarray, content: pa.Array) -> np.ndarray:
    """Spans of runs whose bytes also occur, window by window, in a smaller document among these runs; row is the run's number."""
    code, least, contents = first_holders(runs, content)
    whole = np.flatnonzero(runs["doc"] > least[code])
    spans = [np.zeros(len(whole), SPAN)]
    spans[0]["row"], spans[0]["start"], spans[0]["end"] = whole, runs["start"][whole], runs["start"][whole] + runs["size"][whole]
    one = np.zeros(len(contents), np.int64)
    one[code] = np.arange(len(runs))
    _, group, times = np.unique(runs["hash"][one], return_inverse=True, return_counts=True)
    several = np.flatnonzero(times[group] > 1)
    if len(several):
        where, offset = repeated_windows(group[several], least[several], contents.take(pa.array(several)))
        hits = np.zeros(len(where), SPAN)
        hits["row"], hits["start"], hits["end"] = several[where], offset, offset + LENGTH
        hits = merged(hits)
        holders = np.flatnonzero(runs["doc"] == least[code])
        holders = holders[np.argsort(code[holders], kind="stable")]
        first, last = (np.searchsorted(code[holders], hits["row"], side=s) for s in ("left", "right"))
        each = last - first
        own = holders[np.repeat(first - np.cumsum(each) + each, each) + np.arange(each.sum())]
        made = np.repeat(hits, each)
        made["row"], made["start"], made["end"] = own, made["start"] + runs["start"][own], made["end"] + runs["start"][own]
        spans.append(made)
    return np.concatenate(spans)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs with every passage of at least LENGTH bytes removed that a document with a smaller id also holds.

    New columns: kept, the bytes that stay (a passage may end inside a character), and removed, the start
    and end of each removed run of bytes. Every LENGTH-byte string counts that also starts in a document
    with a smaller id, judged on the texts as given; rows that repeat an id don't count against each other,
    and rows without an id neither lose nor cause to lose anything. Null counts as empty. Columns of docs
    with these names are replaced. Texts move once, by a hash of their id; later steps read them there.
    """
    taken = {"kept", "removed", "_group", "_doc", "_text"}
    others = [c for c in docs.columns if c.lower() not in taken or c in (id_column, text_column)]
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n = total // GROUP_BYTES + 1
    together = n // GROUPS_TOGETHER + 1
    by_id = F.pmod(F.coalesce(F.xxhash64(id_column), F.lit(0)), F.lit(n)).alias("_group")
    placed = docs.select(*(F.col(f"`{c}`") for c in others), F.col(id_column).cast("long").alias("_doc"), F.coalesce(text_column, F.lit("")).alias("_text"), by_id)
    placed = placed.repartition("_group")

    def dealt(runs: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
        part = (runs["hash"] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        numbers, firsts = np.unique(part[order], return_index=True)
        return list(zip(numbers.tolist(), np.split(order, firsts[1:]), strict=True))

    def short(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype("<u4")

    def list_hashes(key: tuple, table: pa.Table) -> pa.Table:
        runs = runs_of(*in_order(table))
        rows = dealt(runs, together) if len(runs) else []
        return pa.table({"part": pa.array([p for p, _ in rows], pa.int64()), "_group": pa.array([key[0].as_py()] * len(rows), pa.int64()), "hashes": pa.array([np.sort(short(runs["hash"][i])).tobytes() for _, i in rows], pa.binary())})

    def find_repeated(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, "<u4") for x in table.column("hashes").to_pylist()]
        hashes = np.concatenate(lists)
        order = np.argsort(hashes, kind="stable")
        counts = np.diff(np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0, [True]])))
        times = np.zeros(len(hashes), np.int64)
        times[order] = np.repeat(counts, counts)
        times = np.split(times, np.cumsum([len(x) for x in lists])[:-1])
        twice, often = (pa.array([np.unique(x[t > most]).tobytes() for x, t in zip(lists, times, strict=True)], pa.binary()) for most in (1, MOST_RUNS))
        return table.set_column(2, "hashes", twice).append_column("often", often)

    def listed(runs: np.ndarray, repeated: pa.Table, column: str) -> np.ndarray:
        lists = zip(repeated.column("part").to_pylist(), repeated.column(column).to_pylist(), strict=True)
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, "<u4").astype(np.uint64) | np.uint64(p) << np.uint64(32) for p, x in lists)]))
        return np.isin(short(runs["hash"]).astype(np.uint64) | (runs["hash"] % np.uint64(together)) << np.uint64(32), known)

    def held_before(runs: np.ndarray, content: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        code, least, _ = first_holders(runs, content)
        later = runs["doc"] > least[code]
        spans = np.zeros(int(later.sum()), SPAN)
        spans["row"], spans["start"], spans["end"] = runs["row"][later], runs["start"][later], (runs["start"] + runs["size"])[later]
        return spans, runs[~later], content.filter(pa.array(~later))

    def cut_runs(key: tuple, table: pa.Table, repeated: pa.Table) -> pa.Table:
        table, data, offsets = in_order(table)
        runs = runs_of(table, data, offsets)
        runs = runs[listed(runs, repeated, "hashes")]
        spans, runs, content = held_before(runs, run_bytes(data, offsets[runs["row"]] + runs["start"], runs["size"]))
        often = listed(runs, repeated, "often")
        if often.any():
            more, single, windows = held_before(*single_windows(runs[often], data, offsets))
            spans, runs = np.concatenate([spans, more]), np.concatenate([runs[~often], single])
            content = pa.concat_arrays([content.filter(pa.array(~often)), windows])
        rows = dealt(runs, n) if len(runs) else []
        joined = [pack(b"".join(content.take(pa.array(i)).to_pylist())) for _, i in rows]
        return pa.table({
            "part": pa.array([*(p for p, _ in rows), key[0].as_py()], pa.int64()),
            "_group": pa.array([key[0].as_py()] * (len(rows) + 1), pa.int64()),
            "runs": pa.array([*(pack(runs[i].tobytes()) for _, i in rows), pack(b"")], pa.binary()),
            "bytes": pa.array([*joined, pack(b"")], pa.binary()),
            "spans": pa.array([*(b"" for _ in rows), merged(spans).tobytes()], pa.binary()),
        })

    def order_suffixes(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(unpack(x), RUN) for x in table.column("runs").to_pylist()]
        runs = np.concatenate(lists)
        data = np.frombuffer(b"".join(map(unpack, table.column("bytes").to_pylist())), np.uint8)
        found = resolve(runs, run_bytes(data, np.cumsum(runs["size"]) - runs["size"], runs["size"])) if len(runs) else np.zeros(0, SPAN)
        source = np.repeat(np.arange(len(lists)), [len(x) for x in lists])[found["row"]]
        found["row"] = runs["row"][found["row"]]
        made = [merged(found[source == i]).tobytes() + own for i, own in enumerate(table.column("spans").to_pylist())]
        return pa.table({"_group": table.column("_group"), "spans": pa.array(made, pa.binary())})

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        table, data, offsets = in_order(table)
        spans = merged(np.concatenate([np.zeros(0, SPAN), *(np.frombuffer(x, SPAN) for x in found.column("spans").to_pylist())]))
        gone = np.zeros(len(data) + 1, np.int8)
        np.add.at(gone, offsets[spans["row"]] + spans["start"], 1)
        np.add.at(gone, offsets[spans["row"]] + spans["end"], -1)
        stays = np.cumsum(gone, dtype=np.int8)[:-1] == 0
        kept = data[stays]
        places = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(spans["start"]), pa.array(spans["end"])], names=["start", "end"])
        made = pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(places), pa.py_buffer(kept)])
        return table.select(others).append_column("kept", made).append_column("removed", list_array(pairs, np.bincount(spans["row"], minlength=len(table))))

    added = [T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))]
    hashes = placed.groupBy("_group").applyInArrow(list_hashes, "part long, _group long, hashes binary")
    repeated = hashes.groupBy("part").applyInArrow(find_repeated, "part long, _group long, hashes binary, often binary")
    runs = placed.groupBy("_group").cogroup(repeated.groupBy("_group")).applyInArrow(cut_runs, "part long, _group long, runs binary, bytes binary, spans binary")
    spans = runs.groupBy("part").applyInArrow(order_suffixes, "_group long, spans binary")
    return placed.groupBy("_group").cogroup(spans.groupBy("_group")).applyInArrow(remove, T.StructType([*(docs.schema[c] for c in others), *added]))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, the bytes and runs of bytes removed, and a digest of what stays."""
    cut = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
