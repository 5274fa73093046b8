"""Extract the main text of web pages using wrappers induced from pages of the same host.

Pages are parsed map-side, and only their compressed outlines are shuffled. For alignment, each
host's pages are hash-partitioned into cohorts of bounded size, so a large host is spread over many
tasks. The cohort wrappers are then merged into one per host. Duplicates, template text and the main
slot are all determined from host-level aggregates (see ``wrappers`` for the rules).
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmbook.llm import cohorts as tasks
from firmbook.llm.dom import parse_outline
from firmbook.llm.wrappers import AGREEMENT_THRESHOLD, MIN_PAGES
from firmbook.operators.frames import union_all
from firmbook.operators.joins import broadcast_if_small, lookup_join
from firmbook.sources.scratch import materialize, materialize_freeing_shuffles

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"

_WRAPPERS_PER_MERGE = 32

# Phrases are larger than the source text, so shuffle them in parts and free each before the next.
_PHRASE_PARTS = 2

_BATCH_ROWS = 4096
_BATCH_BYTES = 1024 * 1024

_COHORTS_SCHEMA = (
    "host bigint, peers bigint, cohort bigint, slots int, wrapper binary, layouts binary,"
    " texts binary, page_ids array<bigint>, urls array<string>"
)
_MERGED_SCHEMA = "host bigint, peers bigint, group bigint, member bigint, places array<int>, wrapper binary"
_PHRASES_SCHEMA = (
    "host bigint, bucket int, cohort bigint, phrases array<bigint>, hashes binary"
)
_NEW_PHRASES_SCHEMA = "cohort bigint, phrases array<bigint>, new_phrases array<bigint>"


def extract_main_text(pages: DataFrame, pages_per_cohort: int = 32) -> DataFrame:
    """Return (page_id, url, text) for every (page_id, url, html) row.

    The text consists of the article's blocks in page order, one per line, with character references
    decoded and whitespace normalised. It excludes the host's template text, anything outside the
    main slot, and elements marked up as a menu, header, footer, sidebar, notice, advert, form or
    comment.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis.
    Pages are never truncated. Pages without a host are treated as one site. A page has no template
    if its host has no other pages, or only duplicates of it. Duplicate rows and rows with null ids
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    host = F.coalesce(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")
    outline = _parse_outline("html").alias("outline")
    parsed_pages = pages.select(F.col("page_id").cast("bigint"), "url", host, outline)
    cohorts = _build_aligned_cohorts(parsed_pages, pages_per_cohort)
    slot_mapping = _map_host_slots(cohorts)
    template_texts = _find_template_texts(cohorts, slot_mapping)
    slot_content = _aggregate_slot_content(cohorts, slot_mapping, template_texts)
    enriched_cohorts = _join_to_cohorts(cohorts, template_texts, slot_content)
    return _map_partitions(
        enriched_cohorts, tasks.extract, "page_id bigint, url string, text string"
    )


def _parse_outline(html_col: str) -> Column:
    @F.arrow_udf("binary")
    def parse_outlines(pages: pa.Array) -> pa.Array:
        serialized = [
            tasks.serialize(parse_outline(page.as_py() or "")) for page in pages
        ]
        return pa.array(serialized, pa.binary())

    return parse_outlines(F.make_valid_utf8(html_col))


def _build_aligned_cohorts(pages: DataFrame, pages_per_cohort: int) -> DataFrame:
    """Group pages into aligned, materialized cohorts. ``peers`` is the host's cohort count."""
    cohort_counts = pages.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_cohort).alias("peers")
    )
    cohort = F.pmod(F.xxhash64("page_id", "url"), F.col("peers"))
    assigned_pages = (
        lookup_join(
            pages,
            materialize(cohort_counts.where("peers > 1")),
            on=["host"],
            how="left",
        )
        .fillna(1, "peers")
        .withColumns({"host": F.xxhash64("host"), "cohort": cohort})
    )
    align = partial(tasks.align, max_pages=4 * pages_per_cohort)
    partitioned_pages = _repartition_and_sort(
        assigned_pages, ["host", "cohort"], "page_id", "url", "outline"
    )
    return materialize_freeing_shuffles(
        _map_partitions(partitioned_pages, align, _COHORTS_SCHEMA)
    )


def _map_host_slots(cohorts: DataFrame) -> DataFrame:
    """Return (cohort, slot, host_slot) by merging wrappers in groups until each host has one."""
    wrappers = cohorts.select(
        "host", "peers", F.col("cohort").alias("member"), "wrapper"
    )
    slot_mapping = cohorts.selectExpr(
        "cohort", "explode(sequence(0, slots - 1)) AS slot"
    )
    slot_mapping = slot_mapping.withColumns(
        {"member": F.col("cohort"), "place": F.col("slot")}
    )
    max_wrappers = cohorts.agg(F.zeroifnull(F.max("peers"))).first()[0]
    while max_wrappers > 1:
        max_wrappers = math.ceil(max_wrappers / _WRAPPERS_PER_MERGE)
        merge_groups = (
            wrappers.where("peers > 1")
            .withColumn("peers", F.ceil(F.col("peers") / _WRAPPERS_PER_MERGE))
            .withColumn("group", F.xxhash64("host", "peers", F.pmod("member", "peers")))
        )
        merged_df = materialize(
            _map_partitions(
                _repartition_and_sort(merge_groups, ["group"], "member"),
                tasks.merge,
                _MERGED_SCHEMA,
            )
        )
        slot_updates = merged_df.select(
            "member", "group", F.posexplode("places").alias("place", "target")
        )
        slot_mapping = slot_mapping.join(
            slot_updates.hint("merge"), ["member", "place"], "left"
        ).select(
            "cohort",
            "slot",
            F.coalesce("group", "member").alias("member"),
            F.coalesce("target", "place").alias("place"),
        )
        wrappers = merged_df.dropna(subset="wrapper").select(
            "host", "peers", F.col("group").alias("member"), "wrapper"
        )
    return materialize(
        slot_mapping.selectExpr(
            "cohort", "slot", "xxhash64(member, place) AS host_slot"
        )
    )


def _count_novel_phrases(cohorts: DataFrame) -> DataFrame:
    """For each cohort, count every page's ``phrases`` and how many of them are new to its host."""

    def sum_by_cohort(counts: DataFrame) -> DataFrame:
        sums = (
            F.reduce(
                F.collect_list(name),
                F.array().cast("array<bigint>"),
                lambda acc, x: F.zip_with(acc, x, lambda a, b: F.zeroifnull(a) + b),
            ).alias(name)
            for name in ("phrases", "new_phrases")
        )
        return materialize_freeing_shuffles(counts.groupBy("cohort").agg(*sums))

    def count_part(part: int) -> DataFrame:
        bucket_phrases = partial(tasks.deal_phrases, part=part, parts=_PHRASE_PARTS)
        phrases = _map_partitions(
            cohorts.select("host", "peers", "cohort", "texts"),
            bucket_phrases,
            _PHRASES_SCHEMA,
        )
        buckets = _repartition_and_sort(phrases, ["host", "bucket"], "cohort")
        return sum_by_cohort(
            _map_partitions(buckets, tasks.count_new_phrases, _NEW_PHRASES_SCHEMA)
        )

    return sum_by_cohort(union_all(map(count_part, range(_PHRASE_PARTS))))


def _find_template_texts(cohorts: DataFrame, slot_mapping: DataFrame) -> DataFrame:
    """Return each cohort's texts that most of the host's pages share in a slot, with counts."""
    layouts = _join_to_cohorts(
        cohorts.select("cohort", "wrapper", "layouts"), _count_novel_phrases(cohorts)
    )
    cohort_counts = _map_partitions(
        layouts, tasks.count_texts, "cohort bigint, slot int, text bigint, pages int"
    )
    mapped_counts = materialize(cohort_counts.join(slot_mapping, ["cohort", "slot"]))
    host_counts = mapped_counts.groupBy("host_slot", "text").agg(
        F.sum("pages").alias("pages")
    )
    frequent_texts = materialize(host_counts.where(F.col("pages") >= MIN_PAGES))
    slot_totals = frequent_texts.where("text IS NULL").selectExpr(
        "host_slot", "pages AS slot_pages"
    )
    candidates = lookup_join(
        frequent_texts.dropna(subset="text"), slot_totals, on=["host_slot"]
    )
    template_texts = materialize(
        candidates.where(F.col("pages") >= AGREEMENT_THRESHOLD * F.col("slot_pages"))
    )
    matched_texts = lookup_join(
        mapped_counts.dropna(subset="text").drop("pages"),
        template_texts,
        on=["host_slot", "text"],
    )
    return _collect_per_cohort(
        matched_texts, "agreed", "slot", "text", "pages", "slot_pages"
    )


def _aggregate_slot_content(
    cohorts: DataFrame, slot_mapping: DataFrame, template_texts: DataFrame
) -> DataFrame:
    """Return the host-wide content size of every slot in each cohort."""
    layouts = _join_to_cohorts(
        cohorts.select("cohort", "wrapper", "layouts"), template_texts
    )
    cohort_sizes = _map_partitions(
        layouts, tasks.measure_content, "cohort bigint, slot int, content bigint"
    )
    mapped_sizes = materialize(cohort_sizes.join(slot_mapping, ["cohort", "slot"]))
    host_totals = materialize(
        mapped_sizes.groupBy("host_slot").agg(F.sum("content").alias("content"))
    )
    slot_content = lookup_join(
        mapped_sizes.drop("content"), host_totals, on=["host_slot"]
    )
    return _collect_per_cohort(slot_content, "contents", "slot", "content")


def _collect_per_cohort(df: DataFrame, output_col: str, *columns: str) -> DataFrame:
    return materialize(
        df.groupBy("cohort").agg(F.collect_list(F.struct(*columns)).alias(output_col))
    )


def _join_to_cohorts(cohorts: DataFrame, *materialized_dfs: DataFrame) -> DataFrame:
    for df in materialized_dfs:
        cohorts = cohorts.join(broadcast_if_small(df), "cohort", "left")
    return cohorts


def _repartition_and_sort(df: DataFrame, keys: list[str], *sort_cols: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)


def _map_partitions(
    df: DataFrame, func: Callable[[tasks.Rows], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply a generator function to each partition's rows and emit its output in small batches."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    var_length_indices = [
        i for i, dtype in enumerate(schema.types) if not pa.types.is_primitive(dtype)
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in func(
            itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            rows.append(row)
            estimated_bytes += sum(
                len(row[i]) for i in var_length_indices if row[i] is not None
            )
            if len(rows) == _BATCH_ROWS or estimated_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return df.mapInArrow(process_partition, schema_ddl)
