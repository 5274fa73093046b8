"""Wrapper induction from a site's pages using simple tree matching (Yang, 1991).

Each page's outline is aligned with the current wrapper, and unmatched nodes are inserted as new
slots. Text that appears in the same slot on nearly all pages is treated as template. The main
content is the remaining variable text in the wrapper's main slot.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import xxhash

from firmbook.llm.arrays import find_run_starts, mix64
from firmbook.llm.dom import HEADING_TAGS, PROSE_TAGS, Node

# Minimum fraction and number of a slot's pages that must share a text to classify it as template.
AGREEMENT_THRESHOLD = 0.8
MIN_PAGES = 2
_MIN_PAGES_FOR_PROSE = 4

# Pages with at most this fraction of new phrases are near-duplicates, so the text they share is
# not evidence of a template.
_MIN_NOVELTY = 0.2

# Minimum fraction of the variable text required of the main branch, indexed by how many of two
# signals it contains: a title (<h1>) and an <article> or <main> element.
_CONTENT_RATIO_THRESHOLDS = (0.7, 0.25, 0)

# A container after the main one continues the article if it has the same name and at least this
# fraction of its content, or at least as much content when the main one is only an introduction
# (title, lead and byline).
_CONTINUATION_RATIO = 0.25
_MAX_INTRODUCTION_BLOCKS = 3

# Child lists with more pairs than this use Hirschberg's algorithm, which gives the same best score.
_TABLE_CELLS = 1024

Pair = tuple[int, int]
Match = tuple[int, list[Pair]]


@dataclass(eq=False)
class Slot:
    tag: str
    names: str
    children: list["Slot"] = field(default_factory=list)
    # Number of distinct pages that fill this slot, in total and per text.
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    # Non-template, non-link characters in this slot's subtree, summed over all pages.
    content: int = 0

    def is_template(self, text: str) -> bool:
        min_pages = (
            _MIN_PAGES_FOR_PROSE
            if self.tag in PROSE_TAGS and not self.names
            else MIN_PAGES
        )
        return self.texts[text] >= max(
            min_pages, math.ceil(AGREEMENT_THRESHOLD * self.pages)
        )

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()


@dataclass(eq=False)
class Filled:
    """A page node aligned to a wrapper slot."""

    slot: Slot
    blocks: list[tuple[str, int]]
    children: list["Filled"]

    def holds(self, *tags: str) -> bool:
        return self.slot.tag in tags or any(
            child.holds(*tags) for child in self.children
        )

    def all_blocks(self) -> list[tuple[str, int]]:
        return self.blocks or [
            block for child in self.children for block in child.all_blocks()
        ]

    def walk(self) -> Iterator["Filled"]:
        yield self
        for child in self.children:
            yield from child.walk()


def extract_site_texts(outlines: list[Node]) -> list[str]:
    """Extract the main text of each given page from a single site, one block per line."""
    (_, pages), seen_phrases = induce_wrapper(outlines), set()
    for page in pages:
        phrases = set(phrases_of(text for text, _ in page.all_blocks()).tolist())
        if is_novel_page(len(phrases - seen_phrases), len(phrases)):
            update_slot_counts(page)
        seen_phrases |= phrases
    for page in pages:
        remove_template(page)
    return list(map(main_text, pages))


def induce_wrapper(outlines: list[Node]) -> tuple[Slot, list[Filled]]:
    """Return a wrapper with a slot for every node (counts unset) and the pages aligned to it."""
    wrapper = Slot("body", "")
    return wrapper, [_align(wrapper, outline, TreeMatcher()) for outline in outlines]


def merge_wrappers(wrappers: Iterable[Slot]) -> tuple[Slot, list[list[Slot]]]:
    """Return the merged wrapper and, for each input, the slots it maps to in ``walk`` order."""
    merged = Slot("body", "")
    return merged, [
        list(_merge_slots(merged, wrapper, TreeMatcher())) for wrapper in wrappers
    ]


def phrases_of(texts: Iterable[str]) -> np.ndarray:
    """Return the distinct hashes of all word trigrams."""
    words = np.fromiter(
        map(xxhash.xxh3_64_intdigest, " ".join(texts).encode().split()), np.uint64
    )
    trigrams = np.sort(mix64(mix64(words[:-2]) + words[1:-1]) + words[2:])
    return trigrams[find_run_starts(trigrams)]


def is_novel_page(num_new_phrases: int, num_phrases: int) -> bool:
    return num_new_phrases > _MIN_NOVELTY * num_phrases


def update_slot_counts(page: Filled) -> None:
    """Increment the page and text counts of every slot that the page fills."""
    for node in page.walk():
        node.slot.pages += 1
        node.slot.texts.update({text for text, _ in node.blocks})


def main_text(page: Filled) -> str:
    """Return a page's main text. Call ``remove_template`` on all of the site's pages first."""
    return "\n".join(chain.from_iterable(map(_extract_lines, _find_main_nodes(page))))


class TreeMatcher:
    """Matches one tree against a wrapper, memoizing the result for each pair of subtree shapes."""

    def __init__(self) -> None:
        self._shapes: dict[int, int] = {}
        self._numbers: dict[tuple, int] = {}
        self._matches: dict[Pair, Match] = {}

    def match(self, slot: Slot, node: Node | Slot) -> Match:
        """Return the size of the maximum ordered top-down matching and its child index pairs."""
        if (slot.tag, slot.names) != (node.tag, node.names):
            return 0, []
        if not slot.children or not node.children:
            return 1, []
        if (key := (self._shape(slot), self._shape(node))) not in self._matches:
            slots, nodes = slot.children, node.children
            align = (
                self._by_table
                if len(slots) * len(nodes) <= _TABLE_CELLS
                else self._by_halves
            )
            pairs = sorted(align(list(enumerate(slots)), list(enumerate(nodes))))
            self._matches[key] = (
                1 + sum(self.match(slots[i], nodes[j])[0] for i, j in pairs),
                pairs,
            )
        return self._matches[key]

    def _shape(self, node: Node | Slot) -> int:
        if id(node) not in self._shapes:
            shape = (node.tag, node.names, *map(self._shape, node.children))
            self._shapes[id(node)] = self._numbers.setdefault(shape, len(self._numbers))
        return self._shapes[id(node)]

    def _by_table(self, slots: list[tuple], nodes: list[tuple]) -> Iterator[Pair]:
        """Yield the index pairs of an optimal child alignment, using dynamic programming."""
        # Each cell holds the best score so far and a linked list of its matched pairs.
        row = [(0, None)] * (len(nodes) + 1)
        for i, slot in slots:
            prev_row, row = row, [row[0]]
            for (j, node), diagonal, upper in zip(nodes, prev_row, prev_row[1:]):
                best = upper if upper[0] >= row[-1][0] else row[-1]
                if (score := diagonal[0] + self.match(slot, node)[0]) > best[0]:
                    best = score, ((i, j), diagonal[1])
                row.append(best)
        backpointer = row[-1][1]
        while backpointer:
            pair, backpointer = backpointer
            yield pair

    def _by_halves(self, slots: list[tuple], nodes: list[tuple]) -> Iterator[Pair]:
        """Yield the index pairs of an optimal alignment of long child lists (Hirschberg, 1975).

        Prefixes and suffixes with identical shapes are paired directly, which is always optimal.
        """
        stack = [(slots, nodes)]
        while stack:
            slots, nodes = stack.pop()
            slots, nodes = _filter_matchable_children(
                slots, nodes
            ), _filter_matchable_children(nodes, slots)
            for _ in range(2):
                slots, nodes = slots[::-1], nodes[::-1]
                while (
                    slots
                    and nodes
                    and self._shape(slots[-1][1]) == self._shape(nodes[-1][1])
                ):
                    yield slots.pop()[0], nodes.pop()[0]
            if len(slots) == 1 or len(slots) * len(nodes) <= _TABLE_CELLS:
                yield from self._by_table(slots, nodes)
                continue
            left = slots[: len(slots) // 2]
            right = slots[len(slots) // 2 :]
            scores = (
                self._scores(left, nodes) + self._scores(right[::-1], nodes[::-1])[::-1]
            )
            split_idx = len(nodes) - int(scores[::-1].argmax())
            stack += [(left, nodes[:split_idx]), (right, nodes[split_idx:])]

    def _scores(self, slots: list[tuple], nodes: list[tuple]) -> np.ndarray:
        """Return the best alignment score of ``slots`` against each prefix of ``nodes``."""
        shapes = [self._shape(node) for _, node in nodes]
        _, unique_idx, inverse = np.unique(
            shapes, return_index=True, return_inverse=True
        )
        row = np.zeros(len(nodes) + 1, np.int32)
        weights = {}
        for _, slot in slots:
            if (shape := self._shape(slot)) not in weights:
                weights[shape] = np.int32(
                    [self.match(slot, nodes[j][1])[0] for j in unique_idx]
                )
            row[1:] = np.maximum.accumulate(
                np.maximum(row[1:], row[:-1] + weights[shape][inverse])
            )
        return row


def _filter_matchable_children(
    children: list[tuple], others: list[tuple]
) -> list[tuple]:
    """Keep the (index, child) pairs whose tag and names also occur in ``others``."""
    labels = {(other.tag, other.names) for _, other in others}
    return [
        (index, child)
        for index, child in children
        if (child.tag, child.names) in labels
    ]


def _align(slot: Slot, node: Node, matcher: TreeMatcher) -> Filled:
    """Recursively align a node to a slot, inserting new slots for unmatched children."""
    matches = {j: i for i, j in matcher.match(slot, node)[1]}
    old_children, slot.children, cursor, aligned_children = slot.children, [], 0, []
    for j, child in enumerate(node.children):
        if j in matches:
            slot.children += old_children[cursor : matches[j] + 1]
            cursor = matches[j] + 1
        else:
            slot.children.append(Slot(child.tag, child.names))
        aligned_children.append(_align(slot.children[-1], child, matcher))
    slot.children += old_children[cursor:]
    return Filled(slot, node.blocks, aligned_children)


def _merge_slots(slot: Slot, other: Slot, matcher: TreeMatcher) -> Iterator[Slot]:
    """Merge ``other`` into ``slot``, yielding each source slot's target (created if necessary).

    The position of a wrapper's optional slots depends on page order, so children left unmatched
    by the ordered alignment fall back to an unused slot with the same tag and names.
    """
    yield slot
    matches = {j: i for i, j in matcher.match(slot, other)[1]}
    old_children, slot.children, cursor = slot.children, [], 0
    matched_indices = set(matches.values())
    unmatched_slots = defaultdict(list)
    for i, child in enumerate(old_children):
        if i not in matched_indices:
            unmatched_slots[child.tag, child.names].append(child)
    for j, child in enumerate(other.children):
        if j in matches:
            slot.children += old_children[cursor : matches[j] + 1]
            target, cursor = slot.children[-1], matches[j] + 1
        elif candidates := unmatched_slots[child.tag, child.names]:
            target = max(
                candidates, key=lambda candidate: matcher.match(candidate, child)[0]
            )
            candidates.remove(target)
        else:
            slot.children.append(target := Slot(child.tag, child.names))
        yield from _merge_slots(target, child, matcher)
    slot.children += old_children[cursor:]


def remove_template(node: Filled) -> int:
    """Remove template blocks in place, add the remaining size to the slots and return it."""
    node.blocks = [
        block for block in node.blocks if not node.slot.is_template(block[0])
    ]
    size = sum(non_link_chars for _, non_link_chars in node.blocks) + sum(
        map(remove_template, node.children)
    )
    node.children = [child for child in node.children if child.blocks or child.children]
    node.slot.content += size
    return size


def _find_main_nodes(node: Filled) -> list[Filled]:
    """Return the deepest main-content branch with its preceding title and any continuations."""
    main = None if node.slot.tag == "article" else _find_main_child(node)
    if main is None:
        return [node]
    main_idx = node.children.index(main)
    preceding = (
        [] if main.holds("h1") else node.children[max(main_idx - 1, 0) : main_idx]
    )
    titles = [
        child
        for child in preceding
        if child.slot.tag in HEADING_TAGS or child.holds("h1")
    ]
    parts = [main]
    for child in node.children[main_idx + 1 :]:
        if not _is_continuation(parts, child):
            break
        parts.append(child)
    return titles + _find_main_nodes(main) + parts[1:]


def _is_continuation(parts: list[Filled], other: Filled) -> bool:
    """Return whether ``other`` continues an article not delimited by <article> or <main>."""
    main, last_slot = parts[0], parts[-1].slot
    if (
        main.holds("article", "main")
        or not other.children
        or other.children[0].slot.tag != "p"
    ):
        return False
    if last_slot.names and (last_slot.tag, last_slot.names) == (
        other.slot.tag,
        other.slot.names,
    ):
        return other.slot.content >= _CONTINUATION_RATIO * main.slot.content
    is_introduction = (
        len(parts) == 1 and len(main.all_blocks()) <= _MAX_INTRODUCTION_BLOCKS
    )
    return is_introduction and other.slot.content >= main.slot.content


def _find_main_child(node: Filled) -> Filled | None:
    """Return the main-content child, if any. Markup signals lower the required content ratio."""
    has_own_prose = any(child.slot.tag in ("p", "h1") for child in node.children)

    def has_enough_content(
        child: Filled, next_sibling: Filled | None, signals: int
    ) -> bool:
        if child.slot.content >= _CONTENT_RATIO_THRESHOLDS[signals] * node.slot.content:
            return True
        if not (signals and next_sibling and _is_continuation([child], next_sibling)):
            return False
        return (
            child.slot.content + next_sibling.slot.content
            >= _CONTENT_RATIO_THRESHOLDS[0] * node.slot.content
        )

    candidates = [
        (signals, child.slot.content, child)
        for child, next_sibling in pairwise([*node.children, None])
        if child.slot.tag not in PROSE_TAGS
        and (
            (signals := child.holds("article", "main") + child.holds("h1"))
            or not has_own_prose
        )
        and has_enough_content(child, next_sibling, signals)
    ]
    return (
        max(candidates, key=lambda candidate: candidate[:2])[2] if candidates else None
    )


def _extract_lines(node: Filled) -> list[str]:
    """Return a branch's text blocks, skipping menus (containers with a high link density)."""
    blocks = node.all_blocks()
    is_link_heavy = 5 * sum(non_link_chars for _, non_link_chars in blocks) < sum(
        len(text) for text, _ in blocks
    )
    if (
        is_link_heavy
        and node.slot.tag in ("ul", "ol", "div", "table")
        and not node.holds("h1")
    ):
        return []
    own_lines = [text for text, _ in node.blocks]
    return own_lines or [
        line for child in node.children for line in _extract_lines(child)
    ]
