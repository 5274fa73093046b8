"""Match and paginate a batch of searches using shared table scans."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from firmbook.operators.frames import all_of, any_of, create_small_dataframe
from firmbook.operators.joins import broadcast_if_small, lookup_join
from firmbook.plans.search.filters import Filter
from firmbook.sources.extracts import SAVED_SEARCHES, SCHEMAS, SEARCH_PARAMETERS
from firmbook.sources.scratch import materialize, materialize_observing

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000

# For batches up to this size, filter values are also pushed down to the scans as literals.
MAX_PUSHED_DOWN_SEARCHES = 200

# Maximum matches for one task to sort. Blocks overlapping a page are subdivided until they fit.
MAX_BLOCK_MATCHES = 100_000
_FIRST_PREFIX_WIDTH, _PREFIX_STEP = 2, 3
_SEARCH_BLOCK_KEYS = ["busca_id", "block"]


def create_single_search(
    spark: SparkSession,
    route: str,
    page: int | None = None,
    page_size: int | None = None,
    **parameters: object,
) -> DataFrame:
    """Create a one-row DataFrame with the saved searches schema, usable with any search job."""
    if unknown := set(parameters) - set(SEARCH_PARAMETERS):
        raise ValueError(f"Unknown search parameters: {sorted(unknown)}")
    values = (parameters.get(name) for name in SEARCH_PARAMETERS)
    row = (
        1,
        route,
        *(None if value is None else str(value) for value in values),
        page,
        page_size,
    )
    return create_small_dataframe(spark, [row], SCHEMAS[SAVED_SEARCHES])


def filter_valid_searches(searches: DataFrame, *routes: str) -> DataFrame:
    """Filter to searches on the given routes with a positive page and page size.

    Pagination defaults and the page size cap are applied first.
    """
    page_size = F.least(
        F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)), F.lit(MAX_PAGE_SIZE)
    )
    return searches.withColumns(
        {"page": F.coalesce("page", F.lit(1)), "page_size": page_size}
    ).filter(
        F.col("rota").isin(*routes) & (F.col("page") > 0) & (F.col("page_size") > 0)
    )


def page_offset() -> Column:
    return (F.col("page") - 1).cast("bigint") * F.col("page_size")


def page_count() -> Column:
    """Return how many of the ``total_count`` matches are on the requested page."""
    return F.least(
        F.greatest(F.col("total_count") - page_offset(), F.lit(0)), "page_size"
    )


def is_on_page(place: Column) -> Column:
    return (place - page_offset()).between(1, F.col("page_size"))


class PagedResults(NamedTuple):
    """Paginated results for a batch of searches.

    ``totals`` has one row per search. ``hits`` is materialized and has one row per match on a
    search's requested page: ``busca_id``, ``place``, ``total_count`` and the key.
    """

    totals: DataFrame
    hits: DataFrame


class SearchBatch:
    """A batch of searches of the same type, matched to candidate rows with a join.

    A search's *anchor* is its first filter that can serve as a join key, so filters should be
    ordered most selective first. A row is only evaluated against searches whose anchor it
    matches and searches with no anchor. ``searches`` holds each search's ``busca_id``, ``page``,
    ``page_size`` and filter values.
    """

    def __init__(self, searches: DataFrame, filters: Sequence[Filter]):
        values = (filter_.value.alias(filter_.name) for filter_ in filters)
        parsed = searches.select("busca_id", "page", "page_size", *values)
        fetched = parsed.take(MAX_PUSHED_DOWN_SEARCHES + 1)
        if len(fetched) <= MAX_PUSHED_DOWN_SEARCHES:
            rows = [search.asDict(recursive=True).values() for search in fetched]
            self.searches = create_small_dataframe(
                searches.sparkSession, rows, parsed.schema
            )
            self._filters = [
                filter_ for filter_ in filters if _wanted(fetched, filter_)
            ]
            self._fetched = fetched
        else:
            self.searches = materialize(parsed)
            self._filters = filters
            self._fetched = None
        self._anchors = [
            filter_ for filter_ in self._filters if filter_.keys is not None
        ]
        self.filtered_columns = {
            name for filter_ in self._filters for name in filter_.columns
        }

    def always_filters_on(self, *names: str) -> bool:
        """Return whether every search is known to apply at least one of the named filters."""
        return self._fetched is not None and all(
            any(search.asDict().get(name) is not None for name in names)
            for search in self._fetched
        )

    def matches(self, candidates: DataFrame) -> DataFrame:
        """Return one row per matching (candidate, search) pair, with the search's ``busca_id``."""
        search_keys = (
            F.when(F.isnotnull(anchor.name), _key(anchor, anchor.name))
            for anchor in self._anchors
        )
        keyed_searches = self.searches.select(
            "busca_id",
            *(
                F.col(filter_.name).alias(f"wanted_{filter_.name}")
                for filter_ in self._filters
            ),
            F.coalesce(*search_keys, F.lit(0).cast("bigint")).alias("anchor"),
        )
        row_keys = F.concat(*map(_row_join_keys, self._by_anchor() or [None]))
        derived_columns = {
            filter_.name: filter_.prepared
            for filter_ in self._filters
            if filter_.prepared is not None
        }
        prefiltered = self._prefiltered(candidates).withColumns(derived_columns)
        keyed_candidates = prefiltered.withColumn("anchor", F.explode_outer(row_keys))
        filter_values = (
            (filter_, F.col(f"wanted_{filter_.name}")) for filter_ in self._filters
        )
        predicates = (
            F.isnull(value) | filter_.holds(value) for filter_, value in filter_values
        )
        joined = self._join(keyed_candidates, keyed_searches, "anchor")
        return joined.filter(all_of(predicates)).select(*candidates.columns, "busca_id")

    def totals(self, candidates: DataFrame) -> DataFrame:
        """Add ``total_count`` and ``total_pages`` to each search. Only counts are shuffled."""
        counts = self.matches(candidates).groupBy("busca_id").count()
        return self._with_totals(counts.toDF("busca_id", "total_count"))

    def pages(self, candidates: DataFrame, key: str) -> PagedResults:
        """Return each search's totals and page of matches, ascending by a unique string key.

        Each candidate is evaluated once, and only matching keys are materialized. The keys are
        first counted per block (keys sharing a prefix) to find the blocks that overlap the
        requested page, and only those blocks are sorted. A deep page costs no more than the first,
        and the full result set of a broad search is never shuffled.
        """
        all_matches, max_key_length = materialize_observing(
            self.matches(candidates).select(key, "busca_id"), F.max(F.length(key))
        )
        width = _FIRST_PREFIX_WIDTH
        matches = all_matches.withColumn("earlier", F.lit(0))
        blocks, max_block_size = self._count_blocks(matches, key, width)
        totals = self._with_totals(
            blocks.filter("earlier = 0").select("busca_id", "total_count")
        )
        matches = _filter_to_page_blocks(all_matches, key, width, blocks)
        while max_block_size > MAX_BLOCK_MATCHES and width < max_key_length:
            width += _PREFIX_STEP
            blocks, max_block_size = self._count_blocks(matches, key, width)
            matches = _filter_to_page_blocks(all_matches, key, width, blocks)

        rank_in_block = F.row_number().over(
            Window.partitionBy(_SEARCH_BLOCK_KEYS).orderBy(key)
        )
        pagination = totals.select("busca_id", "page", "page_size", "total_count")
        ranked = matches.withColumn("place", F.col("earlier") + rank_in_block)
        hits = materialize(
            self._join(ranked, pagination, "busca_id")
            .filter(is_on_page(F.col("place")))
            .select("busca_id", "place", "total_count", key)
        )
        return PagedResults(totals, hits)

    def _count_blocks(
        self, matches: DataFrame, key: str, width: int
    ) -> tuple[DataFrame, int]:
        """Materialize match counts for each search's first block and those overlapping its page.

        ``earlier`` is a block's offset: the number of matches before it. Input matches carry the
        offset of their parent block. Also returns the size of the largest block overlapping a page.
        """
        search_window = Window.partitionBy("busca_id")
        cumulative_count = F.min("earlier").over(search_window) + F.sum("count").over(
            search_window.orderBy("block")
        )
        offset_in_page = F.col("earlier") - page_offset()
        overlaps_page = (offset_in_page < F.col("page_size")) & (
            offset_in_page + F.col("count") > 0
        )
        block_counts = (
            matches.groupBy(
                "busca_id", F.substring(key, 1, width).alias("block"), "earlier"
            )
            .count()
            .withColumn("earlier", cumulative_count - F.col("count"))
            .withColumn("total_count", F.sum("count").over(search_window))
        )
        return materialize_observing(
            self._join(
                block_counts,
                self.searches.select("busca_id", "page", "page_size"),
                "busca_id",
            )
            .withColumn("touches_page", overlaps_page)
            .filter("touches_page OR earlier = 0"),
            F.zeroifnull(F.max(F.when(F.col("touches_page"), F.col("count")))),
        )

    def _join(self, df: DataFrame, searches: DataFrame, on: str) -> DataFrame:
        if self._fetched is None:
            return lookup_join(df, searches, [on])
        return df.join(F.broadcast(searches), on)

    def _by_anchor(self) -> dict[Filter | None, list[Row]]:
        """Map each anchor in use to its searches, if they were collected to the driver."""
        if self._fetched is None:
            return dict.fromkeys([*self._anchors, None], [])
        groups = defaultdict(list)
        for search in self._fetched:
            active_anchors = (
                anchor for anchor in self._anchors if search[anchor.name] is not None
            )
            groups[next(active_anchors, None)].append(search)
        return groups

    def _prefiltered(self, candidates: DataFrame) -> DataFrame:
        """Push down the filters shared by all searches with the same anchor."""

        def build_shared_predicate(searches: list[Row]) -> Column:
            filter_values = (
                (filter_, _wanted(searches, filter_)) for filter_ in self._filters
            )
            shared = (
                (filter_, values)
                for filter_, values in filter_values
                if len(values) == len(searches)
            )
            return all_of(filter_.may_hold(values) for filter_, values in shared)

        if self._fetched is None:
            return candidates
        return candidates.filter(
            any_of(map(build_shared_predicate, self._by_anchor().values()))
        )

    def _with_totals(self, counts: DataFrame) -> DataFrame:
        return (
            self.searches.join(counts, "busca_id", "left")
            .fillna({"total_count": 0})
            .withColumn(
                "total_pages", F.expr("(total_count + page_size - 1) DIV page_size")
            )
        )


def _wanted(searches: Sequence[Row], filter_: Filter) -> list:
    return [
        search[filter_.name] for search in searches if search[filter_.name] is not None
    ]


def _key(anchor: Filter, value: Column | str) -> Column:
    return F.xxhash64(F.lit(anchor.name), value)


def _row_join_keys(anchor: Filter | None) -> Column:
    if anchor is None:
        return F.array(F.lit(0).cast("bigint"))
    return anchor.keys(lambda value: _key(anchor, value))


def _filter_to_page_blocks(
    matches: DataFrame, key: str, width: int, blocks: DataFrame
) -> DataFrame:
    """Filter matches to the blocks that overlap their search's requested page."""
    page_blocks = blocks.filter("touches_page").select(*_SEARCH_BLOCK_KEYS, "earlier")
    keyed_matches = matches.withColumn("block", F.substring(key, 1, width))
    return keyed_matches.join(broadcast_if_small(page_blocks), _SEARCH_BLOCK_KEYS)
