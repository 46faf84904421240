from pyspark.sql.functions import col

from clicksieve.operators import paging
from clicksieve.schemas import ACTIVITY_PAGES, SUBSCRIBER_PAGES
from tests.building import BASE_ID, activity_response, listing_response, table
from tests.comparing import assert_same_rows


def with_relative_ids(df):
    return df.withColumn("subscriber_id", col("subscriber_id") - BASE_ID)


def test_log_is_complete_when_contiguous_pages_end_in_partial_page(spark):
    logs = {
        1: {1: 100, 2: 37},
        2: {1: 100, 2: 0},
        3: {1: 100, 2: 100},
        4: {1: 100, 3: 5},
        5: {0: 5, 2: 5, 2**31 - 1: 5},
        6: {1: 5, 4: 100},
    }
    responses = [
        activity_response(n, page, logs[n][page]) for n in logs for page in logs[n]
    ]
    responses += [
        activity_response(7, 1, 0, http_status=None),
        activity_response(1, 1, 100),
    ]
    assert_same_rows(
        with_relative_ids(
            paging.log_completeness(table(spark, ACTIVITY_PAGES, responses))
        ),
        [
            (1, 3, 2, 137, True, None),
            (2, 2, 2, 100, True, None),
            (3, 2, 2, 200, False, 3),
            (4, 2, 2, 105, False, 2),
            (5, 3, 3, 15, False, 1),
            (6, 2, 2, 105, True, None),
            (7, 1, 0, 0, False, 1),
        ],
    )


def test_resume_plan_skips_only_non_retryable_errors(spark):
    actions = {
        400: "fetch",
        401: "skip",
        404: "skip",
        408: "fetch",
        429: "fetch",
        503: "fetch",
    }
    responses = [activity_response(status, 1, 100) for status in actions]
    responses += [
        activity_response(status, 2, 0, http_status=status) for status in actions
    ]
    responses += [
        activity_response(1, 1, 3),
        activity_response(3, 1, 0, http_status=None),
    ]
    ids_df = table(
        spark, "id long", [(BASE_ID + offset,) for offset in [1, 2, 3, *actions]]
    )
    assert_same_rows(
        with_relative_ids(
            paging.resume_plan(ids_df, table(spark, ACTIVITY_PAGES, responses))
        ),
        [
            (2, 1, 0, None, "fetch"),
            (3, 1, 1, None, "fetch"),
            *[(status, 2, 2, status, action) for status, action in actions.items()],
        ],
    )


def test_complete_listing_requires_last_page_and_all_referenced_pages(spark):
    responses = [
        listing_response(1, None, "a", 0),
        listing_response(1, "a", "stale", 9),
        listing_response(1, "a", None, 2),
        listing_response(2, None, "lost"),
        listing_response(2, "b", None),
        listing_response(3, "a", "lost"),
        listing_response(3, "", "lost"),
        listing_response(4, None, None, body=None),
    ]
    assert_same_rows(
        paging.listing_completeness(table(spark, SUBSCRIBER_PAGES, responses)),
        [
            (1, 3, 2, 2, True, 0, True),
            (2, 2, 2, 2, True, 1, False),
            (3, 2, 2, 2, False, 2, False),
            (4, 1, 0, 0, False, 1, False),
        ],
    )


def test_page_order_matches_cursor_traversal(spark):
    cursor_chains = {
        1: {None: "1", **{str(n): str(n + 1) for n in range(1, 20)}, "20": None},
        2: {None: "a", "a": "b", "b": "c", "c": "a", "joins in": "b"},
        3: {None: "lost", "after the gap": None},
        4: {"a": "a"},
        5: {None: "", "": ""},
    }
    responses, expected = [], []
    for export_id, chain in cursor_chains.items():
        sizes = {cursor: n % 4 for n, cursor in enumerate(chain, 1)}
        positions, cursor = {}, None
        while cursor in chain and cursor not in positions:
            positions[cursor] = (
                len(positions) + 1,
                sum(sizes[visited] for visited in positions),
            )
            cursor = chain[cursor]
        for cursor in reversed(chain):
            responses.append(
                listing_response(export_id, cursor, chain[cursor], sizes[cursor])
            )
            position = positions.get(cursor, (None, None))
            expected.append(
                (responses[-1]["request_id"], export_id, sizes[cursor], *position)
            )
    assert_same_rows(
        paging.order_listing_pages(table(spark, SUBSCRIBER_PAGES, responses)), expected
    )
