"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.llm.corpus import deduplicate_by_id, exclude_ids
from firmbook.llm.linking import assign_component_ids
from firmbook.llm.pigeonhole import BITS, find_hamming_links
from firmbook.operators.joins import lookup_join
from firmbook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42

# Long texts are tokenized in chunks that always end on a word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def find_near_duplicate_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component. Fingerprints are deduplicated before comparison.

    Null texts and texts with no words have fingerprint zero and are linked as usual. Texts are
    never truncated. Duplicate rows and rows with a null id are preserved; ``component_id`` is null
    only if every id in the component is null. Other columns are ignored. Empty input returns an
    empty result.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = assign_component_ids(nodes, find_hamming_links(nodes, max_distance))
    duplicate_groups = materialize(
        nodes.join(components, "node", "left")
        .filter("component_id IS NOT NULL OR copies > 1")
        .selectExpr("node", "coalesce(component_id, first_id) AS smallest")
    )
    return lookup_join(
        fingerprints, duplicate_groups, on=["node"], how="left"
    ).selectExpr(
        "doc_id", "node AS fingerprint", "coalesce(smallest, doc_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null id are dropped. Duplicate ids resolve to the lexicographically greatest text.
    """
    unique_docs = deduplicate_by_id(documents, "doc_id", "text")
    groups = find_near_duplicate_documents(unique_docs, shingle_words, max_distance)
    return exclude_ids(
        unique_docs,
        materialize(groups.filter("doc_id != component_id").select("doc_id")),
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted. A
    text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_fingerprint(data, shingle_words) for data in encoded], pa.int64()
        )

    return compute_fingerprints(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hash_iter = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(_HASH_SEED),
        )
        hashes = np.fromiter(hash_iter, "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[tuple[bytes, ...]]]:
    """Yield all shingles of a text in batches of fewer than 65,536."""
    words: list[bytes] = []
    is_short = True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield zip(*(words[offset:] for offset in range(shingle_words)))
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield iter([tuple(words)])
