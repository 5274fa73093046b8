"""Exact substring deduplication using longest previous factors over sorted suffixes.

A global suffix array would be many times larger than the corpus. However, suffixes with a long
common prefix share an anchor (see ``anchors``), so the array can be partitioned by anchor, and
anchors that occur only once cannot produce a match. The job has three stages:

1. Shuffle only the anchors to find candidate spans that may be repeated.
2. Shuffle the bytes of those spans by anchor, sort their suffixes, and use the previous and next
   smaller positions to find each suffix's longest earlier match.
3. Join the matches that meet the minimum length back to their documents.

Hashes are used only for partitioning. Every match is verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.llm.anchors import AnchorSpans, find_anchor_spans, hash_substrings
from firmbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunk_by_size,
    flatten_to_bytes,
    members,
    find_run_starts,
    mix64,
    split_batches,
    chunk_texts,
)
from firmbook.llm.corpus import deduplicate_by_id
from firmbook.llm.suffixes import longest_previous_factors
from firmbook.operators.joins import lookup_join
from firmbook.sources.scratch import materialize, release_shuffles

Batches = Iterator[pa.RecordBatch]

# Batch size for map-side deduplication, which reduces shuffle skew from very frequent passages.
_COMBINED_BYTES = 8 * 1024 * 1024

# Chunk sizes that keep the derived arrays in the CPU cache.
_CACHED_BYTES = 64 * 1024
_CACHED_SUFFIXES = 8192

_SPANS_PER_SPLIT = 4096

_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 100, stretches_per_key: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then start offset. Matches may overlap, never cross
    documents, and are computed on the original input, so the first occurrence is always kept.
    Takes (doc_id, text) and returns (doc_id, n_bytes, spans, kept). ``spans`` holds the maximal
    removed ranges as half-open UTF-8 byte offsets. ``kept`` holds the remaining bytes, which may
    include partial characters.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped,
    and duplicate ids resolve to the lexicographically greatest text. Other columns are ignored.
    Empty input returns an empty result. Anchors with more than ``stretches_per_key`` spans are
    salted across multiple keys, which does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    texts = deduplicate_by_id(texts, "doc_id", "text")
    candidates = _find_candidate_spans(texts, min_length, stretches_per_key)
    matches = (
        _sort_deterministically(texts.join(candidates, "doc_id"))
        .mapInArrow(
            partial(_emit_keyed_pieces, window=min_length),
            f"key bigint, {_SPANS_SCHEMA}, bytes binary",
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_find_repeated_spans, window=min_length), _SPANS_SCHEMA)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("matches"))
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(matches, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort each partition so map-side deduplication yields the same shuffle keys on task retries."""
    return texts.sortWithinPartitions("doc_id")


def _find_candidate_spans(
    texts: DataFrame, window: int, stretches_per_key: int
) -> DataFrame:
    """Collect each document's spans with a repeated anchor into ``stretches``.

    Each span includes ``slices``, the number of salt buckets for its anchor.
    """
    schema = (
        "anchor bigint, doc_id bigint, start bigint, windows bigint, seen_twice boolean"
    )
    anchors = _sort_deterministically(texts).mapInArrow(
        partial(_anchors, window=window), schema
    )
    # If an anchor repeats within a task, only one of its rows needs to be partitioned by anchor.
    # Scatter the rest to avoid skew.
    anchor_window = Window.partitionBy(
        F.expr("if(seen_twice, xxhash64(doc_id, start), anchor)")
    )
    candidates = materialize(
        anchors.withColumn("met", F.count("*").over(anchor_window) > 1)
        .filter("met OR seen_twice IS NOT NULL")
        .drop("met", "seen_twice")
    )
    num_salts = F.ceil(F.count("*") / stretches_per_key).alias("slices")
    salt_counts = candidates.groupBy("anchor").agg(num_salts)
    skewed_anchors = materialize(salt_counts.filter("slices > 1"))
    release_shuffles(texts.sparkSession)
    span = F.struct(
        "anchor", "start", "windows", F.coalesce("slices", F.lit(1)).alias("slices")
    )
    return (
        lookup_join(candidates, skewed_anchors, on=["anchor"], how="left")
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("stretches"))
    )


def _anchors(batches: Batches, window: int) -> Batches:
    """Yield one row per anchor span.

    ``seen_twice`` is null for a non-periodic anchor that is unique in its batch. Otherwise it is
    false for the first occurrence and true for later ones.
    """
    for batch in split_batches(batches, _COMBINED_BYTES):
        span_chunks = []
        for chunk in chunk_texts(batch["text"], _CACHED_BYTES):
            local_spans = find_anchor_spans(
                *flatten_to_bytes(batch["text"][chunk]), window
            )
            span_chunks.append(
                local_spans._replace(text=local_spans.text + chunk.start)
            )
        spans = AnchorSpans(*map(np.concatenate, zip(*span_chunks)))
        _, first_idx, anchor_idx, counts = np.unique_all(spans.anchor)
        is_unique = (counts[anchor_idx] == 1) & ~spans.periodic
        yield pa.record_batch(
            {
                "anchor": spans.anchor,
                "doc_id": batch["doc_id"].take(spans.text),
                "start": spans.start,
                "windows": spans.windows,
                "seen_twice": pa.array(
                    first_idx[anchor_idx] != np.arange(len(anchor_idx)), mask=is_unique
                ),
            }
        )


def _emit_keyed_pieces(batches: Batches, window: int) -> Batches:
    """Yield *pieces* (candidate spans with their bytes), keyed so identical windows share a key."""
    for batch in split_batches(batches, _COMBINED_BYTES):
        pieces, duplicates = _deduplicate_pieces(_spans_to_pieces(batch, window))
        is_skewed = pieces["slices"].to_numpy() > 1
        yield from (
            pieces.filter(~is_skewed).drop_columns("slices"),
            _duplicates_to_matches(duplicates),
        )
        skewed_pieces = pieces.filter(is_skewed)
        for offset in range(0, len(skewed_pieces), _SPANS_PER_SPLIT):
            chunk = skewed_pieces.slice(offset, _SPANS_PER_SPLIT)
            salted_pieces, duplicates = _deduplicate_pieces(
                _split_spans_by_hash(chunk, window)
            )
            yield from (salted_pieces, _duplicates_to_matches(duplicates))


def _duplicates_to_matches(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    """Mark duplicate pieces as known matches, with null ``bytes`` to avoid shuffling their content."""
    keyed = duplicates.add_column(0, "key", duplicates["doc_id"])
    return keyed.append_column("bytes", pa.nulls(len(duplicates), pa.binary()))


def _flatten_struct_fields(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into one NumPy array per field."""
    return [field.to_numpy() for field in lists.flatten().flatten()]


def _extract_excerpts(
    data: np.ndarray, offsets: np.ndarray, start: np.ndarray, lengths: np.ndarray
) -> dict:
    """Return each piece's span and bytes, given its ``offsets`` in ``data`` and document ``start``."""
    max_length = lengths.max()
    padded = sliding_window_view(np.pad(data, (0, max_length)), max_length)[offsets]
    content = to_binary_array(
        padded[np.arange(max_length) < lengths[:, None]], sizes_to_offsets(lengths)
    )
    return {"start": start, "end": start + lengths, "bytes": content}


def _spans_to_pieces(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(batch["text"])
    doc_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
    anchor, start, window_counts, num_salts = _flatten_struct_fields(batch["stretches"])
    excerpts = _extract_excerpts(
        data, offsets[doc_idx] + start, start, window_counts + window - 1
    )
    doc_id = batch["doc_id"].take(doc_idx)
    return pa.record_batch(
        {"key": anchor, "doc_id": doc_id, **excerpts, "slices": num_salts}
    )


def _split_spans_by_hash(spans: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Distribute each span's windows across its anchor's salt buckets by window hash.

    Each bucket receives one piece covering its first through last window in the span.
    """
    key, start, num_salts = (
        spans[name].to_numpy() for name in ("key", "start", "slices")
    )
    data, offsets = flatten_to_bytes(spans["bytes"])
    span_idx, window_offsets = members(np.diff(offsets) - window + 1)
    hashes = mix64(
        hash_substrings(data, window)[offsets[span_idx] + window_offsets].view(
            np.uint64
        )
    )
    salt = (hashes >> np.uint64(24)).view(np.int64) % num_salts[span_idx]
    order = np.lexsort((salt, span_idx))
    run_starts = find_run_starts((span_idx * num_salts.max() + salt)[order])
    first = order[run_starts]
    last = order[np.append(run_starts[1:], len(order)) - 1]

    parent_idx = span_idx[first]
    shift = window_offsets[first]
    excerpts = _extract_excerpts(
        data,
        offsets[parent_idx] + shift,
        start[parent_idx] + shift,
        last - first + window,
    )
    doc_id = spans["doc_id"].take(parent_idx)
    return pa.record_batch(
        {"key": key[parent_idx] + salt[first], "doc_id": doc_id, **excerpts}
    )


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate pieces by key and content.

    Returns the first occurrences, sorted by key and position, and the spans of the duplicates.
    """
    key, doc_id, start = (
        pieces[name].to_numpy() for name in ("key", "doc_id", "start")
    )
    content_ids = pieces["bytes"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((start, doc_id, key))
    key_rank = np.searchsorted(key[order], key[order])
    is_first = np.zeros(len(order), bool)
    is_first[
        np.unique(key_rank * len(order) + content_ids[order], return_index=True)[1]
    ] = True
    spans = pieces.select(["doc_id", "start", "end"])
    return pieces.take(order[is_first]), spans.take(order[~is_first])


def _find_repeated_spans(batches: Batches, window: int) -> Batches:
    """Yield spans that have an earlier occurrence. Input pieces must be sorted by key."""
    pending = []
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null()).drop_columns(["key", "bytes"])
        pieces, duplicates = _deduplicate_pieces(
            pa.concat_batches([*pending, batch.drop_null()])
        )
        yield duplicates
        last_key_start = np.searchsorted(
            pieces["key"].to_numpy(), batch["key"][-1].as_py()
        )
        yield from _find_long_factor_spans(pieces[:last_key_start], window)
        pending = [pieces[last_key_start:]]
    for pieces in pending:
        yield from _find_long_factor_spans(pieces, window)


def _find_long_factor_spans(pieces: pa.RecordBatch, window: int) -> Batches:
    """Yield the spans of suffixes whose longest previous factor covers a full window."""
    key_offsets = np.append(find_run_starts(pieces["key"].to_numpy()), len(pieces))
    window_counts = pc.binary_length(pieces["bytes"]).to_numpy() - window + 1
    for key_chunk in chunk_by_size(
        np.diff(sizes_to_offsets(window_counts)[key_offsets]), _CACHED_SUFFIXES
    ):
        row_slice = slice(key_offsets[key_chunk.start], key_offsets[key_chunk.stop])
        doc_id, start = (
            pieces[name][row_slice].to_numpy() for name in ("doc_id", "start")
        )
        data, offsets = flatten_to_bytes(pieces["bytes"][row_slice])
        piece_idx, window_offsets = members(window_counts[row_slice])

        # Pieces split from one span may overlap, but a suffix cannot match itself because a match
        # requires a strictly smaller position.
        doc_rank = np.unique(doc_id, return_inverse=True)[1]
        positions = ((doc_rank << 32) + start)[piece_idx] + window_offsets
        suffixes = sliding_window_view(data, window)[
            offsets[piece_idx] + window_offsets
        ]
        match_idx = np.flatnonzero(
            longest_previous_factors(suffixes, positions) == window
        )
        if len(match_idx):
            run_starts = find_run_starts(
                positions[match_idx] - np.arange(len(match_idx))
            )
            first = match_idx[run_starts]
            last = match_idx[np.append(run_starts[1:], len(match_idx)) - 1]
            span_starts = start[piece_idx[first]] + window_offsets[first]
            span_ends = start[piece_idx[last]] + window_offsets[last] + window
            yield pa.record_batch(
                {
                    "doc_id": doc_id[piece_idx[first]],
                    "start": span_starts,
                    "end": span_ends,
                }
            )


def _remove_spans(batches: Batches) -> Batches:
    """Merge each document's matches into maximal spans and remove them from the text."""
    for batch in split_batches(batches, _COMBINED_BYTES):
        data, offsets = flatten_to_bytes(batch["text"])
        doc_idx = pc.list_parent_indices(batch["matches"]).to_numpy()
        # Leave a gap after each document so spans from adjacent documents are not merged.
        shift = offsets[doc_idx] + doc_idx
        start, end = (
            np.sort(endpoints + shift)
            for endpoints in _flatten_struct_fields(batch["matches"])
        )
        is_first = start > np.append(-1, end)[:-1]
        doc_idx = doc_idx[is_first]
        start = (start - shift)[is_first]
        end = (end - shift)[np.roll(is_first, -1)]

        boundaries = np.column_stack([start, end]) + offsets[doc_idx, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - sizes_to_offsets(end - start)[span_offsets],
                ),
            }
        )
