import pytest
from pyspark.sql.functions import col

from clicksieve.functions.rates import percent_text
from clicksieve.plans import subscribers
from tests.building import BASE_ID, create_data_dir, subscriber, table
from tests.comparing import assert_same_rows

INF = float("inf")

# Synthetic subscribers, one for each branch of the cleaning logic.
SUBSCRIBER_ROWS = [
    subscriber(1, 10, 5, 0, email="a@example.org"),
    subscriber(2, 30, 25, 16),
    subscriber(3, 30, 20, 13),
    subscriber(4, 10, 2, 6),
    subscriber(5, 10, 0, 3),
    subscriber(6, 10, 0, 0, email=None),
    subscriber(7, 0, 1, 1),
    subscriber(8, 10, 4, 1, email="a@example.org"),
    subscriber(9, 10, 4, 1, email="A@example.org"),
    subscriber(10, 10, 4, 1, email=None),
    subscriber(11, 10, 0, -1, email=""),
    subscriber(12, None, 4, 1),
    subscriber(13, 10, None, 1),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("list"), subscribers_raw=SUBSCRIBER_ROWS
    )


def collect_relative_ids(df):
    return sorted(row.id - BASE_ID for row in df.collect())


def test_clean_subscribers_computes_ctor_and_tier(spark, data):
    cleaned_df = subscribers.clean_subscribers(spark, data)
    assert_same_rows(
        cleaned_df.select(col("id") - BASE_ID, "ctor", "tier"),
        [
            (1, 0.0, "low"),
            (2, 64.0, "mid"),
            (3, 65.0, "high"),
            (4, 300.0, "high"),
            (5, INF, "high"),
            (9, 25.0, "mid"),
            (11, -INF, None),
        ],
    )


def test_subscribers_with_duplicate_emails_are_all_eligible(spark, data):
    assert collect_relative_ids(subscribers.eligible_subscribers(spark, data)) == [
        1,
        2,
        3,
        4,
        5,
        8,
        9,
        10,
        11,
    ]


def test_high_ctor_threshold_is_exclusive(spark, data):
    assert collect_relative_ids(subscribers.high_ctor_subscribers(spark, data)) == [
        4,
        5,
    ]


def test_null_emails_are_grouped_separately_from_empty_strings(spark, data):
    assert_same_rows(
        subscribers.duplicate_emails(spark, data),
        [
            (BASE_ID + 8, "a@example.org", BASE_ID + 1, 2),
            (BASE_ID + 10, None, BASE_ID + 6, 2),
        ],
    )


def test_percent_text_rounds_half_to_even(spark):
    cases = [(4, 25, "16.00%"), (1, 800, "0.12%"), (3, 800, "0.38%"), (2, 3, "66.67%")]
    cases += [(0, 5, "0.00%"), (0, 0, None)]
    df = table(spark, "part long, whole long", [case[:2] for case in cases])
    assert_same_rows(
        df.withColumn("text", percent_text(col("part"), col("whole"))), cases
    )
