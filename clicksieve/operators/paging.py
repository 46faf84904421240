"""Check paginated fetches for completeness, order their pages and find where to resume.

Subscriber listings use cursor pagination and end on a page without a next cursor. Activity logs
use page-number pagination and end on a page that isn't full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from clicksieve.operators.ranking import first_per_key
from clicksieve.sources.pages import is_usable, latest_first, parse_responses
from clicksieve.sources.scratch import materialize

PAGE_SIZE = 100

# Client errors that may be transient: bad request, timeout and too many requests.
RETRIED_CLIENT_ERRORS = (400, 408, 429)


def listing_completeness(responses: DataFrame) -> DataFrame:
    """Report whether each listing reached its last page and has a page for every referenced cursor."""
    page_summaries = _summarise_page_responses(responses, ["export_id", "page_cursor"])

    def build_cursor_ref(cursor: Column, is_own_cursor: bool) -> Column:
        return struct(cursor.alias("cursor"), lit(is_own_cursor).alias("is_own"))

    # Each requested page emits its own cursor and two that must exist: the next and the first.
    # Grouping these references replaces a self-join, so response bodies are scanned only once.
    cursor_refs = array(
        build_cursor_ref(col("page_cursor"), True),
        build_cursor_ref(col("next_cursor"), False),
        build_cursor_ref(lit(None), False),
    )
    is_own_cursor = col("is_own")
    has_page = is_own_cursor & isnotnull("record_count")
    cursors = (
        page_summaries.select("*", inline(cursor_refs))
        .groupBy("export_id", "cursor")
        .agg(
            F.sum(when(is_own_cursor, col("responses"))).alias("responses"),
            F.sum(when(is_own_cursor, col("record_count"))).alias("record_count"),
            bool_or(has_page & isnull("next_cursor")).alias("is_last"),
            (bool_or(~is_own_cursor) & ~bool_or(has_page)).alias("is_missing"),
        )
    )
    listings = cursors.groupBy("export_id").agg(
        F.sum("responses").alias("responses"),
        count("record_count").alias("page_count"),
        coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
        bool_or("is_last").alias("reached_end"),
        count_if("is_missing").alias("missing_pages"),
    )
    return listings.withColumn(
        "is_complete", col("reached_end") & (col("missing_pages") == 0)
    )


def order_listing_pages(responses: DataFrame) -> DataFrame:
    """Number each listing's pages in cursor order; pages unreachable from the first get nulls.

    Pointer doubling keeps this to a logarithmic number of joins. Each page stores a pointer to the
    page ``stride`` steps ahead and the record offset to it. Each iteration propagates positions
    from numbered pages along those pointers, then doubles the stride.
    """
    pages = materialize(
        _summarise_page_responses(responses, ["export_id", "page_cursor"])
        .filter(isnotnull("record_count"))
        .select(
            "export_id",
            "page_cursor",
            "request_id",
            "record_count",
            when(isnull("page_cursor"), _page_position(lit(1), lit(0))).alias("place"),
            col("next_cursor").alias("ahead"),
            col("record_count").alias("records_to_ahead"),
        )
    )
    stride = 1
    # All pages up to ``stride`` are numbered, so continue only if a chain reaches that length.
    while not pages.filter(col("place.page_no") == stride).isEmpty():
        pages = materialize(_pointer_doubling_step(pages, stride))
        stride *= 2
    return pages.select("request_id", "export_id", "record_count", "place.*")


def log_completeness(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Report whether each subscriber's pages are contiguous from page 1 to a partial page.

    For an incomplete log, ``next_page`` is the first missing page.
    """
    page_summaries = _summarise_page_responses(responses, ["subscriber_id", "page"])
    page = col("page").cast("long")
    # The first missing page is page 1 or follows an existing page, so check only those numbers.
    candidate_numbers = explode(array_distinct(array(page, page + 1, lit(1))))
    is_own_page = col("number") == page
    pages = (
        page_summaries.withColumn("number", candidate_numbers)
        .groupBy("subscriber_id", "number")
        .agg(
            F.sum(when(is_own_page, col("responses"))).alias("responses"),
            F.sum(when(is_own_page, col("record_count"))).alias("entries"),
        )
    )
    page_number = when(col("number") >= 1, col("number"))
    first_missing_page = F.min(when(isnull("entries"), page_number))
    first_partial_page = F.min(when(col("entries") < page_size, page_number))
    is_complete = coalesce(first_partial_page < first_missing_page, lit(False))
    return pages.groupBy("subscriber_id").agg(
        F.sum("responses").alias("responses"),
        count("entries").alias("page_count"),
        coalesce(F.sum("entries"), lit(0)).alias("entry_count"),
        is_complete.alias("is_complete"),
        when(~is_complete, first_missing_page).cast("int").alias("next_page"),
    )


def resume_plan(subscribers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the given subscribers whose log is incomplete, with the next page to request.

    ``next_action`` is ``skip`` if the latest status is a non-retryable client error, else ``fetch``.
    """
    latest_requests = first_per_key(
        responses, ["subscriber_id"], latest_first()
    ).select("subscriber_id", col("http_status").alias("last_status"))
    status = col("last_status")
    is_non_retryable = status.between(400, 499) & ~status.isin(*RETRIED_CLIENT_ERRORS)
    return (
        subscribers.select(col("id").alias("subscriber_id"))
        .join(log_completeness(responses), "subscriber_id", "left")
        .filter(~col("is_complete").eqNullSafe(True))
        .join(latest_requests, "subscriber_id", "left")
        .select(
            "subscriber_id",
            coalesce("next_page", lit(1)).alias("next_page"),
            coalesce("responses", lit(0)).alias("responses"),
            "last_status",
            when(is_non_retryable, "skip").otherwise("fetch").alias("next_action"),
        )
    )


def _summarise_page_responses(responses: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each requested page's response count and metadata from its latest usable response."""
    record_count = size("records").cast("long").alias("record_count")
    metadata = when(
        is_usable(), struct("fetched_at", "request_id", record_count, "next_cursor")
    )
    return (
        parse_responses(responses)
        .groupBy(*key)
        .agg(count("*").alias("responses"), F.max(metadata).alias("latest"))
        .select(*key, "responses", "latest.*")
    )


def _page_position(page_no: Column, records_before: Column) -> Column:
    return struct(
        page_no.cast("long").alias("page_no"),
        records_before.cast("long").alias("records_before"),
    )


def _pointer_doubling_step(pages: DataFrame, stride: int) -> DataFrame:
    target_position = _page_position(
        col("place.page_no") + stride,
        col("place.records_before") + col("records_to_ahead"),
    )
    # A cursor cycle reaches a page more than once; keep its earliest position.
    candidate_positions = (
        pages.dropna(subset=["place", "ahead"])
        .groupBy("export_id", col("ahead").alias("page_cursor"))
        .agg(F.min(target_position).alias("offer"))
    )
    next_pointers = pages.select(
        "export_id",
        col("page_cursor").alias("ahead"),
        col("ahead").alias("twice_ahead"),
        col("records_to_ahead").alias("more_records"),
    )
    # A page with a null pointer joins to itself, to avoid skew from null join keys.
    join_key = coalesce("ahead", "page_cursor")
    return (
        pages.join(candidate_positions, ["export_id", "page_cursor"], "left")
        .withColumn("ahead", join_key)
        .join(next_pointers, ["export_id", "ahead"], "left")
        .select(
            "export_id",
            "page_cursor",
            "request_id",
            "record_count",
            coalesce("place", "offer").alias("place"),
            col("twice_ahead").alias("ahead"),
            (col("records_to_ahead") + col("more_records")).alias("records_to_ahead"),
        )
    )
