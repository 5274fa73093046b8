"""Executor-side processing of cohorts: groups of pages from one host, aligned and stored as one row.

A cohort's ``wrapper`` is a tree of slots, numbered in ``walk`` order. Its ``layouts`` map each page
onto those slots and replace every text with a hash, so counting never has to read ``texts``.
"""

import itertools
import json
import math
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import xxhash
import zstandard

from firmbook.llm.arrays import find_run_starts
from firmbook.llm.dom import Node
from firmbook.llm.wrappers import (
    Filled,
    Slot,
    update_slot_counts,
    induce_wrapper,
    is_novel_page,
    main_text,
    merge_wrappers,
    phrases_of,
    remove_template,
)

Rows = Iterator[dict]

# Only the low bytes of a phrase hash are shuffled. The high bytes determine its bucket.
_PHRASE_BYTES = 5

# A task loads a whole bucket into memory, so cap it at this many cohorts' worth of phrases.
_COHORTS_PER_BUCKET = 128


def serialize(value: list | tuple) -> bytes:
    return zstandard.compress(json.dumps(value, ensure_ascii=False).encode())


def align(pages: Rows, max_pages: int) -> Iterator[tuple]:
    """Align pages and yield one row per cohort.

    Duplicate rows can push a cohort over ``max_pages``, in which case it is split.
    """
    for key, cohort_pages in itertools.groupby(
        pages, itemgetter("host", "peers", "cohort")
    ):
        chunk_ids = itertools.count()
        while rows := list(itertools.islice(cohort_pages, max_pages)):
            outlines = [Node.from_lists(_deserialize(row["outline"])) for row in rows]
            wrapper, aligned_pages = induce_wrapper(outlines)
            slot_ids = _numbers(wrapper)
            yield (
                *key[:2],
                _hash(f"{key} {next(chunk_ids)}"),
                len(slot_ids),
                serialize(_encode_wrapper(wrapper)),
                serialize([_encode_layout(page, slot_ids) for page in aligned_pages]),
                serialize(
                    [[text for text, _ in page.all_blocks()] for page in aligned_pages]
                ),
                [row["page_id"] for row in rows],
                [row["url"] for row in rows],
            )


def merge(members: Rows) -> Iterator[tuple]:
    """Merge each group's wrappers and yield every member's slot ids in the merged wrapper.

    Only the first row of each group includes the merged wrapper.
    """
    for key, group in itertools.groupby(members, itemgetter("host", "peers", "group")):
        rows = list(group)
        merged, target_slots = merge_wrappers(
            _decode_wrapper(_deserialize(row["wrapper"])) for row in rows
        )
        slot_ids, wrapper = _numbers(merged), serialize(_encode_wrapper(merged))
        for row, slots in zip(rows, target_slots):
            yield *key, row["member"], [slot_ids[slot] for slot in slots], wrapper
            wrapper = None


def deal_phrases(cohorts: Rows, part: int, parts: int) -> Iterator[tuple]:
    """Hash-partition phrases into per-host buckets; yield those in ``part`` with per-page counts."""
    for row in cohorts:
        page_phrases = list(map(phrases_of, _deserialize(row["texts"])))
        hashes = np.concatenate(page_phrases).astype("<u8")
        page_idx = np.repeat(np.arange(len(page_phrases)), list(map(len, page_phrases)))
        num_buckets = max(
            2 * math.isqrt(row["peers"]) - 1, row["peers"] // _COHORTS_PER_BUCKET
        )
        bucket_ids = (hashes >> 8 * _PHRASE_BYTES) % (num_buckets * parts)
        selected = np.flatnonzero(bucket_ids % parts == part)
        selected = selected[np.argsort(bucket_ids[selected], kind="stable")]
        for indices in np.split(selected, find_run_starts(bucket_ids[selected]))[1:]:
            phrase_counts = np.bincount(page_idx[indices], minlength=len(page_phrases))
            packed = (
                hashes[indices]
                .view(np.uint8)
                .reshape(-1, 8)[:, :_PHRASE_BYTES]
                .tobytes()
            )
            yield row["host"], int(bucket_ids[indices[0]]), row[
                "cohort"
            ], phrase_counts, packed


def count_new_phrases(lots: Rows) -> Iterator[tuple]:
    """For each bucket, count every page's phrases and how many appear on no earlier page."""
    for _, bucket in itertools.groupby(lots, itemgetter("host", "bucket")):
        rows = list(bucket)
        packed = np.frombuffer(b"".join(row["hashes"] for row in rows), np.uint8)
        padded = np.pad(
            packed.reshape(-1, _PHRASE_BYTES), ((0, 0), (0, 8 - _PHRASE_BYTES))
        )
        hashes = padded.view("<u8").ravel()
        phrase_counts = np.concatenate([row["phrases"] for row in rows])
        page_idx = np.repeat(np.arange(len(phrase_counts)), phrase_counts)
        order = np.argsort(hashes)
        first_pages = np.minimum.reduceat(
            page_idx[order], find_run_starts(hashes[order])
        )
        new_counts = iter(
            np.bincount(first_pages, minlength=len(phrase_counts)).tolist()
        )
        for row in rows:
            yield row["cohort"], row["phrases"], list(
                itertools.islice(new_counts, len(row["phrases"]))
            )


def count_texts(cohorts: Rows) -> Iterator[tuple]:
    """Count distinct pages per (slot, text). A null text marks the slot's total page count."""
    for row in cohorts:
        slots, pages = _load_cohort(row)
        for page, new_count, phrase_count in zip(
            pages, row["new_phrases"] or [], row["phrases"] or []
        ):
            if is_novel_page(new_count, phrase_count):
                update_slot_counts(page)
        # Duplicate pages are excluded from the counts but still need their template removed.
        for node in itertools.chain.from_iterable(page.walk() for page in pages):
            for text_hash, _ in node.blocks:
                node.slot.texts.setdefault(text_hash, 0)
        for slot_id, slot in enumerate(slots):
            for text_hash, count in [(None, slot.pages), *slot.texts.items()]:
                yield row["cohort"], slot_id, text_hash, count


def measure_content(cohorts: Rows) -> Iterator[tuple]:
    """Count the non-template characters in each slot's subtree."""
    for row in cohorts:
        slots, _ = _load_without_template(row)
        yield from (
            (row["cohort"], slot_id, slot.content) for slot_id, slot in enumerate(slots)
        )


def extract(cohorts: Rows) -> Iterator[tuple]:
    """Extract each page's main text using host-level counts."""
    for row in cohorts:
        slots, pages = _load_without_template(row)
        for total in row["contents"]:
            slots[total["slot"]].content = total["content"]
        text_by_hash = {
            _hash(text): text for lines in _deserialize(row["texts"]) for text in lines
        }
        for page_id, url, page in zip(row["page_ids"], row["urls"], pages):
            for node in page.walk():
                node.blocks = [
                    (text_by_hash[text_hash], plain_chars)
                    for text_hash, plain_chars in node.blocks
                ]
            yield page_id, url, main_text(page)


def _load_without_template(row: dict) -> tuple[list[Slot], list[Filled]]:
    slots, pages = _load_cohort(row)
    for stats in row["agreed"] or []:
        slot = slots[stats["slot"]]
        slot.pages, slot.texts[stats["text"]] = stats["slot_pages"], stats["pages"]
    for page in pages:
        remove_template(page)
    return slots, pages


def _load_cohort(row: dict) -> tuple[list[Slot], list[Filled]]:
    slots = list(_decode_wrapper(_deserialize(row["wrapper"])).walk())
    return slots, [
        _decode_layout(layout, slots) for layout in _deserialize(row["layouts"])
    ]


def _numbers(wrapper: Slot) -> dict[Slot, int]:
    return {slot: slot_id for slot_id, slot in enumerate(wrapper.walk())}


def _encode_wrapper(slot: Slot) -> list:
    return [slot.tag, slot.names, [_encode_wrapper(child) for child in slot.children]]


def _decode_wrapper(encoded: list) -> Slot:
    tag, names, children = encoded
    return Slot(tag, names, [_decode_wrapper(child) for child in children])


def _encode_layout(node: Filled, slot_ids: dict[Slot, int]) -> list:
    blocks = [(_hash(text), plain_chars) for text, plain_chars in node.blocks]
    return [
        slot_ids[node.slot],
        blocks,
        [_encode_layout(child, slot_ids) for child in node.children],
    ]


def _decode_layout(layout: list, slots: list[Slot]) -> Filled:
    slot_id, blocks, children = layout
    return Filled(
        slots[slot_id], blocks, [_decode_layout(child, slots) for child in children]
    )


def _deserialize(payload: bytes) -> list:
    return json.loads(zstandard.decompress(payload))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
