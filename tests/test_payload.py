"""Payload parsing tests. All payloads, including the malformed ones, are synthetic."""

import ast
import json
import random
import time
import warnings
from collections import Counter

from pyspark.sql.functions import col

from clicksieve.functions.payload import json_as_payload
from clicksieve.operators.activity import decode_payloads, count_payload_keys
from tests.building import table
from tests.comparing import assert_same_rows

KEYS = ("campaign_id", "automation_id")

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "7",
    "None",
    "'campaign_id'",
    "{'campaign_id': '7', 'x': None}",
    "{'x': True, 'campaign_id': '7'}",
    "{'n': \"it's None\", 'campaign_id': '7'}",
    r"{'n': 'a\xa0b', 'campaign_id': '7'}",
    r"""{'n': 'a\'b"c\\', 'campaign_id': '7'}""",
    '{"campaign_id":"7"}',
    "{ 'campaign_id' :\n 7 , }",
    "{'campaign_id': 340473157756518541, 'automation_id': '340473157756518541'}",
    "{'campaign_id': 123456789012345678901234567890123456789012345}",
    "{'campaign_id': -0, 'automation_id': +12}",
    "{'campaign_id': 0, 'automation_id': -10}",
    "{'campaign_id': '', 'automation_id': 'None'}",
    "{'campaign_id': ' 007 '}",
    "{'campaign_id': 1.0, 'automation_id': True}",
    "{'campaign_id': 1e3, 'automation_id': ['7']}",
    "{'campaign_id': '1', 'campaign_id': '2'}",
    "{'campaign_id': '1', 'campaign_id': None}",
    "{'campaign_id': '1', \"campaign_id\": {}}",
    r"{'campaign\x5fid': '\067é\U0001F52C\t\q'}",
    "{'a': {'campaign_id': '9'}}",
    "{'campaign_id': '1', 'a': {'campaign_id': '9'}}",
    "{'note': \"was {'campaign_id': '9'}\"}",
    "[{'campaign_id': '7'}]",
    "{1: 2, None: [], 'campaign_id': '7'}",
    "{[]: 2, 'campaign_id': '7'}",
    "{'campaign_id': '7'",
    "{'campaign_id': '7'} x",
    "{'campaign_id': '7'}}",
    "{'campaign_id': '7', 'x': null}",
    "{'campaign_id': '7', 'x': nan}",
    "{'campaign_id': 007}",
    "{'campaign_id': 7'}",
    "{'campaign_id': '7}",
    "{'campaign_id': 7None}",
    "{'campaign_id': None'}",
    "{'campaign_id': }",
    "{'campaign_id': '7', 'x': [1, {'y': 2]}}",
    "{'campaign_id': '7',, 'x': 1}",
    r"{'campaign_id': '7', 'x': '\xZZ'}",
    "{'campaign_id': '7', 'x': 'a\nb'}",
    "{'x': " + "[" * 60 + "]" * 60 + ", 'campaign_id': '7'}",
    repr(
        {"x": [{"url": "a'\\\"\n" * 5}] * 3000, "y": "\\" * 50_000, "campaign_id": "7"}
    ),
]


def random_value(rng: random.Random, depth: int):
    text = "".join(rng.choices("ab7 '\"\\\n{}[]:,é🔬\xa0 ", k=rng.randrange(6)))
    scalars = [
        None,
        True,
        False,
        text,
        "None",
        rng.randrange(-9, 10**18),
        rng.uniform(-9, 9),
    ]
    if depth == 0 or rng.random() < 0.6:
        return rng.choice(scalars)
    if rng.random() < 0.5:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return random_dict(rng, depth - 1)


def random_dict(rng: random.Random, depth: int) -> dict:
    keys = rng.sample([*KEYS, "name", "it's", "a\\b", "null"], rng.randrange(5))
    return {key: random_value(rng, depth) for key in keys}


def random_mutated_payload(rng: random.Random) -> str:
    text = "{'campaign_id': 70, 'a': [1, {'b': None}], 'automation_id': '8', 'c': {'d': 2.5}}"
    index = rng.randrange(1, len(text) - 1)
    return (
        text[:index]
        + rng.choice(["", *"{}[]'\",:0 z"])
        + text[index + rng.randrange(2) :]
    )


def all_payloads() -> list[str | None]:
    rng = random.Random(1)
    valid = [repr(random_dict(rng, 4)) for _ in range(1500)]
    truncated = [text[: rng.randrange(len(text))] for text in valid[:500]]
    return (
        EDGE_CASE_PAYLOADS
        + valid
        + truncated
        + [random_mutated_payload(rng) for _ in range(1500)]
    )


def evaluate(text: str | None) -> tuple[str, dict]:
    """Return the payload kind and top-level entries using `ast`. Sets and tuples are malformed."""
    if text is None:
        return "missing", {}
    try:
        with warnings.catch_warnings(action="ignore"):
            tree = ast.parse(text, mode="eval")
        value = ast.literal_eval(tree)
    except (SyntaxError, TypeError, ValueError):
        return "malformed", {}
    if any(isinstance(node, ast.Set | ast.Tuple) for node in ast.walk(tree)):
        return "malformed", {}
    return ("dict", value) if isinstance(value, dict) else ("other", {})


def test_decode_payloads_matches_literal_eval(spark):
    payloads = all_payloads()
    expected = []
    for index, (kind, entries) in enumerate(map(evaluate, payloads)):
        ids = [
            str(entries[k]) if type(entries.get(k)) in (str, int) else None
            for k in KEYS
        ]
        expected.append((index, kind, *ids))
    decoded_df = decode_payloads(
        table(spark, "n int, properties string", enumerate(payloads)), KEYS
    )
    assert_same_rows(decoded_df.drop("properties"), expected)


def test_count_payload_keys_matches_literal_eval(spark):
    payloads = all_payloads()
    entries = [item for text in payloads for item in evaluate(text)[1].items()]
    key_counts = Counter(key for key, _ in entries if isinstance(key, str))
    null_counts = Counter(key for key, value in entries if value is None)
    df = table(
        spark, "log_name string, properties string", [(None, text) for text in payloads]
    )
    assert_same_rows(
        count_payload_keys(df),
        [(None, key, n, null_counts[key]) for key, n in key_counts.items()],
    )


def test_json_as_payload_preserves_values(spark):
    rng = random.Random(2)
    values = [random_dict(rng, 3) for _ in range(200)]
    json_df = table(
        spark, "text string", [(json.dumps(v, ensure_ascii=False),) for v in values]
    )
    converted_rows = json_df.select(json_as_payload(col("text"))).collect()
    assert [ast.literal_eval(text) for (text,) in converted_rows] == values


def test_deeply_nested_payloads_decode_within_time_limit(spark):
    nested = "{'x': " + "[{1: " * 20_000 + "0" + "}]" * 20_000 + ", 'campaign_id': '7'}"
    payloads = [
        nested,
        nested.replace("0}]", "0]}"),
        nested.replace("0", "0 0"),
        nested[:-1],
    ]
    start_time = time.perf_counter()
    decoded_df = decode_payloads(
        table(spark, "n int, properties string", enumerate(payloads))
    )
    expected = [(0, "dict", "7"), *[(index, "malformed", None) for index in (1, 2, 3)]]
    assert_same_rows(decoded_df.drop("properties"), expected)
    assert time.perf_counter() - start_time < 30
