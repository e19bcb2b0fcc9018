"""Exact substring deduplication with suffix arrays: remove every passage that occurs in an earlier document.

Instead of building one suffix array for the whole corpus, text is partitioned so that identical windows end up in
the same shard:

1. Blocks of documents are split into fragments, and each block emits its distinct anchors (see ``anchors``).
2. Anchors found in multiple documents are assigned a route (a partition key). The rest cannot be part of a duplicate.
3. Adjacent fragments with the same route are merged into one segment. Among identical segments, only the earliest
   needs to carry its content.
4. A suffix array is built for each shard (see ``suffix_sorting``). In a run of suffixes that share a full window, all
   except those from the earliest document are duplicates.
5. The duplicate spans are shuffled back to their blocks and removed.

A rare anchor is routed by the earliest document that contains it, which keeps a copied passage in one segment. A
common anchor is routed by its own value, which spreads heavily duplicated text across many shards. The windows of a
ubiquitous anchor are routed individually, so that even the most frequent phrase cannot overload a shard.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.errors import SettingsError
from holdfast.llm.anchors import Fragments, split_into_fragments
from holdfast.llm.buffers import (
    binary_array,
    differs_from_previous,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    run_starts,
)
from holdfast.llm.corpus import select_texts
from holdfast.llm.suffix_sorting import (
    MAX_DEPTH,
    ScratchAllocator,
    batches,
    sort_suffixes,
)
from holdfast.operators.joins import shuffle_partitions
from holdfast.sources import files

_ANCHOR_SCHEMA = "bucket long, anchor array<int>, first_doc array<long>, n_docs array<int>, block long"
_ROUTE_SCHEMA = "block long, anchor array<long>, route array<long>"
_SEGMENT_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "content": pa.binary(),
        **dict.fromkeys(["doc", "block", "start", "end"], pa.int64()),
    }
)
_SPAN_SCHEMA = "block long, start array<long>, end array<long>"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"

_MAX_ID = np.iinfo(np.int64).max
_ROUTE_BY_WINDOW = np.iinfo(np.int64).min
_SEGMENTS_PER_BATCH = 2**14
_SEGMENT_LOCATION_DTYPE = np.dtype(
    [("offset", "i8"), ("doc", "i8"), ("block", "i8"), ("start", "i8")]
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and spill settings. None of them affect the result.

    Each block holds about ``block_bytes`` of text, with one shard per ``blocks_per_shard`` blocks. An anchor is common
    if it occurs in more than ``common_docs`` documents, and ubiquitous if in more than ``ubiquitous_docs``. While a
    shard is sorted, arrays and queues larger than ``max_array_bytes`` spill to ``spill_folder``. It must be on a
    mounted file system, and defaults to the shared checkpoint directory if that is on one. Without a spill folder,
    shards are sorted in memory.
    """

    block_bytes: int = 6 * 2**20
    blocks_per_shard: int = 2
    common_docs: int = 256
    ubiquitous_docs: int = 100_000
    max_array_bytes: int = 16 * 2**20
    spill_folder: str | None = None


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it is part of ``min_bytes`` consecutive bytes that also occur in a document
    with a smaller id. Matches never cross document boundaries, and a span may split a multi-byte character. Null and
    empty texts have zero bytes. Rows with the same id are not deduplicated against each other, and a null id is
    treated as the largest.
    """
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise SettingsError(f"A repeat must be from 1 to {MAX_DEPTH} bytes long")
    docs = select_texts(docs)
    (n_bytes,) = docs.agg(F.sum(F.octet_length("text") + 16)).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / sharding.block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = math.ceil(n_blocks / sharding.blocks_per_shard)
    scratch = ScratchAllocator(
        sharding.spill_folder or _mounted_folder(docs.sparkSession),
        sharding.max_array_bytes,
    )
    stages = _DedupStages(min_bytes, n_blocks, sharding, scratch)

    # Shuffle the texts once; all three stages that need them reuse the shuffle output.
    n_partitions = max(shuffle_partitions(docs), n_shards)
    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks)
    ).repartition(n_partitions, "block")

    def group_by_block() -> GroupedData:
        return blocks.toDF(*blocks.columns).groupBy("block")

    anchors = group_by_block().applyInArrow(
        lambda rows: stages.report_anchors(rows), _ANCHOR_SCHEMA
    )
    routes = anchors.groupBy("bucket").applyInArrow(
        lambda stats: stages.route_anchors(stats), _ROUTE_SCHEMA
    )
    blocks_with_routes = group_by_block().cogroup(routes.groupBy("block"))
    segments = blocks_with_routes.applyInArrow(
        lambda rows, block_routes: stages.cut_segments(rows, block_routes),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    shards = segments.repartition(n_shards, "route").sortWithinPartitions(
        "route", "content", "doc"
    )
    blocks_with_spans = group_by_block().cogroup(
        shards.mapInArrow(stages.find_repeats, _SPAN_SCHEMA).groupBy("block")
    )
    return blocks_with_spans.applyInArrow(
        lambda rows, spans: stages.cut_out(rows, spans), RESULT_SCHEMA
    )


def _mounted_folder(spark: SparkSession) -> str | None:
    location = urlparse(files.resolve_uri(spark, files.get_checkpoint_dir(spark)))
    return unquote(location.path) if location.scheme == "file" else None


class _Block:
    """The texts of one block, concatenated in a deterministic order regardless of input row order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.docs = self.doc_ids.fill_null(_MAX_ID).to_numpy()
        self.data, self.offsets = flatten_to_bytes(rows["text"].combine_chunks())


@dataclass(frozen=True)
class _DedupStages:
    window: int
    n_buckets: int
    sharding: ShardingConfig
    scratch: ScratchAllocator

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        fragments = self._fragments(block)
        order = fragments.anchors.argsort(kind="stable")
        anchors = fragments.anchors[order]
        docs = block.docs[fragments.rows[order]]
        group_starts = run_starts(anchors)
        n_docs = np.add.reduceat(
            differs_from_previous(anchors) | differs_from_previous(docs),
            group_starts,
            dtype=np.int32,
        )
        buckets = anchors[group_starts] >> 32
        low_bits = anchors[group_starts].astype(np.int32)
        stats = _group_into_arrays(
            "bucket",
            buckets,
            anchor=low_bits,
            first_doc=docs[group_starts],
            n_docs=n_docs,
        )
        return stats.append_column("block", pa.array(np.full(len(stats), block.number)))

    def route_anchors(self, stats: pa.Table) -> pa.Table:
        anchors = _flatten(stats["anchor"]).view(np.uint32) | np.int64(
            stats["bucket"][0].as_py() << 32
        )
        order = anchors.argsort()
        anchors = anchors[order]
        group_starts = run_starts(anchors)
        n_docs = np.add.reduceat(
            _flatten(stats["n_docs"])[order], group_starts, dtype=np.int64
        )
        first_docs = np.minimum.reduceat(
            _flatten(stats["first_doc"])[order], group_starts
        )
        frequency_tiers = [
            n_docs > self.sharding.ubiquitous_docs,
            n_docs > self.sharding.common_docs,
        ]
        routes = np.select(
            frequency_tiers, [_ROUTE_BY_WINDOW, anchors[group_starts]], first_docs
        )

        anchor_idx = differs_from_previous(anchors).cumsum() - 1
        is_shared = (n_docs > 1)[anchor_idx]
        source_blocks = np.repeat(
            stats["block"].to_numpy(), pc.list_value_length(stats["anchor"]).to_numpy()
        )
        return _group_into_arrays(
            "block",
            source_blocks[order[is_shared]],
            anchor=anchors[is_shared],
            route=routes[anchor_idx[is_shared]],
        )

    def cut_segments(self, rows: pa.Table, routes: pa.Table) -> pa.Table:
        block = _Block(rows)
        data = block.data.tobytes()
        first_doc_by_content = {}

        def emit_segments(
            route: int, doc: int, start: int, end: int
        ) -> Iterator[tuple]:
            content = data[start:end]
            if first_doc_by_content.setdefault(content, doc) < doc:
                yield doc, None, doc, block.number, start, end
            elif route != _ROUTE_BY_WINDOW:
                yield route, content, doc, block.number, start, end
            else:
                for window_start in range(start, end - self.window + 1):
                    window_route = (
                        xxhash.xxh3_64_intdigest(
                            data[window_start : window_start + self.window]
                        )
                        >> 1
                    )
                    yield from emit_segments(
                        window_route, doc, window_start, window_start + self.window
                    )

        routed = _route_fragments(self._fragments(block), routes)
        columns = (
            routed.anchors,
            block.docs[routed.rows],
            routed.starts,
            routed.stops + self.window - 1,
        )
        segments = chain.from_iterable(
            map(emit_segments, *(column.tolist() for column in columns))
        )
        return pa.Table.from_struct_array(
            pa.array(segments, pa.struct(_SEGMENT_SCHEMA))
        )

    def find_repeats(
        self, segments: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a shard's spans that occur in an earlier document. Input must be sorted by route, content and doc."""
        text = _GrowableArray(self.scratch, np.dtype(np.uint8))
        locations = _GrowableArray(self.scratch, _SEGMENT_LOCATION_DTYPE)
        rows = (
            zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in batch))
            for batch in segments
        )
        for batch in batched(
            _strip_redundant_content(chain.from_iterable(rows)), _SEGMENTS_PER_BATCH
        ):
            duplicates = []
            contents = []
            new_locations = []
            offset = text.length
            for content, doc, block, start, end in batch:
                if content is None:
                    duplicates.append((block, start, end))
                else:
                    contents.append(content)
                    new_locations.append((offset, doc, block, start))
                    offset += len(content)
            text.extend(np.frombuffer(b"".join(contents), np.uint8))
            locations.extend(np.array(new_locations, _SEGMENT_LOCATION_DTYPE))
            blocks, starts, ends = np.array(duplicates, np.int64).reshape(-1, 3).T
            yield from _group_into_arrays(
                "block", blocks, start=starts, end=ends
            ).to_batches()
        locations.extend(np.array([(text.length, 0, 0, 0)], _SEGMENT_LOCATION_DTYPE))
        text.extend(np.zeros(self.window, np.uint8))
        yield from self._repeated_spans(text.values(), locations.values())

    def _repeated_spans(
        self, padded_text: np.ndarray, locations: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        suffixes, lcps = sort_suffixes(padded_text, self.window, self.scratch)
        offsets = self.scratch.array(len(locations), np.int64)
        offsets[:] = locations["offset"]
        segment_at = self.scratch.array(len(suffixes), suffixes.dtype)
        segment_at[offsets[1:-1]] = 1
        np.cumsum(segment_at, dtype=segment_at.dtype, out=segment_at)

        def iter_matching_windows() -> (
            Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
        ):
            """Yield the start, document and run id of each repeated window. Only identical windows share a run id."""
            n_runs = 0
            for part in batches(len(suffixes)):
                matches_previous = np.append(
                    lcps[part.start : part.stop + 1] >= self.window, False
                )
                is_run_start = (~matches_previous[:-1] & matches_previous[1:])[
                    : part.stop - part.start
                ]
                in_run = (
                    is_run_start | matches_previous[: len(is_run_start)]
                ).nonzero()[0]
                starts = suffixes[part][in_run]
                run_ids = n_runs + is_run_start.cumsum()[in_run] - 1
                segments = segment_at.take(starts).astype(np.intp)
                n_runs = n_runs + is_run_start.sum()
                in_bounds = (
                    starts + self.window <= offsets.take(segments + 1)
                ).nonzero()[0]
                yield starts[in_bounds], locations["doc"][segments[in_bounds]], run_ids[
                    in_bounds
                ]

        first_docs = self.scratch.array(len(suffixes) // 2, np.int64)
        is_duplicate = self.scratch.array(len(suffixes), bool)
        first_docs[:] = _MAX_ID
        for _, docs, run_ids in iter_matching_windows():
            np.minimum.at(first_docs, run_ids, docs)
        for starts, docs, run_ids in iter_matching_windows():
            is_duplicate[starts] = docs > first_docs[run_ids]
        for part in batches(len(suffixes)):
            boundaries = (
                part.start
                + np.diff(is_duplicate[part], prepend=False, append=False).nonzero()[0]
            )
            source_segments = locations[segment_at[boundaries[::2]]]
            shift = source_segments["start"] - source_segments["offset"]
            ends = boundaries[1::2] + shift + self.window - 1
            yield from _group_into_arrays(
                "block",
                source_segments["block"],
                start=boundaries[::2] + shift,
                end=ends,
            ).to_batches()

    def cut_out(self, rows: pa.Table, spans: pa.Table) -> pa.Table:
        block = _Block(rows)
        starts = _flatten(spans["start"])
        ends = _flatten(spans["end"])
        order = starts.argsort()
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        span_rows = np.searchsorted(block.offsets, starts, "right") - 1
        is_span_start = differs_from_previous(span_rows) | (starts > np.roll(ends, 1))
        span_rows = span_rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), block.offsets[-1:]]
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = np.searchsorted(span_rows, np.arange(len(block.offsets)))
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        relative_spans = [
            starts - block.offsets[span_rows],
            ends - block.offsets[span_rows],
        ]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "removed": list_array(
                    pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
                    span_offsets,
                ),
                "kept": binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
            }
        )

    def _fragments(self, block: _Block) -> Fragments:
        """Split a block into fragments, truncating anchors to a bucket plus 32 bits.

        A hash collision only sends slightly more data to a shard.
        """
        fragments = split_into_fragments(block.data, block.offsets, self.window)
        return fragments._replace(anchors=fragments.anchors % (self.n_buckets << 32))


class _GrowableArray:
    """An appendable array backed by scratch storage."""

    def __init__(self, scratch: ScratchAllocator, dtype: np.dtype) -> None:
        self.scratch = scratch
        self.array = np.empty(0, dtype)
        self.length = 0

    def extend(self, values: np.ndarray) -> None:
        end = self.length + len(values)
        if end > len(self.array):
            existing, self.array = self.values(), self.scratch.array(
                2 * end, self.array.dtype
            )
            self.array[: self.length] = existing
        self.array[self.length : end], self.length = values, end

    def values(self) -> np.ndarray:
        return self.array[: self.length]


def _strip_redundant_content(sorted_segments: Iterable[tuple]) -> Iterator[tuple]:
    """Drop each segment's route, and null its content if an earlier document has an identical segment.

    If a route's remaining segments all come from one document, they contain no duplicates and are skipped.
    """
    for _, route_segments in groupby(sorted_segments, itemgetter(0)):
        pending = []
        has_multiple_docs = False
        previous_content = None
        first_doc = None
        for _, content, doc, *location in route_segments:
            if content != previous_content:
                previous_content, first_doc = content, doc
            if content is None or first_doc < doc:
                yield None, doc, *location
                continue
            pending.append((content, doc, *location))
            if has_multiple_docs := has_multiple_docs or doc != pending[0][1]:
                yield from pending
                pending = []


def _route_fragments(fragments: Fragments, routes: pa.Table) -> Fragments:
    """Replace anchors with their routes, drop unrouted fragments, and merge adjacent ones with the same route."""
    route_idx = (
        pc.index_in(fragments.anchors, pa.array(_flatten(routes["anchor"])))
        .fill_null(-1)
        .to_numpy()
    )
    rows, starts, stops = (column[route_idx >= 0] for column in fragments[:3])
    route = _flatten(routes["route"])[route_idx[route_idx >= 0]]
    is_segment_start = (
        differs_from_previous(route)
        | differs_from_previous(rows)
        | (starts != np.roll(stops, 1))
    )
    return Fragments(
        rows[is_segment_start],
        starts[is_segment_start],
        stops[np.roll(is_segment_start, -1)],
        route[is_segment_start],
    )


def _group_into_arrays(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect values into arrays with one row per key, which shuffles much faster than one row per value."""
    order = keys.argsort(kind="stable")
    group_starts = run_starts(keys[order])
    arrays = {
        name: list_array(values[order], np.append(group_starts, len(keys)))
        for name, values in columns.items()
    }
    return pa.table({key_name: keys[order[group_starts]], **arrays})


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
