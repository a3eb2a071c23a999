"""Tests for payload decoding. All payloads are synthetic, and the malformed ones are corrupted on purpose."""

import json
import math
import random
from collections import Counter

from tests.builders import at, make_messages_df, tick
from tests.comparison import assert_rows_equal, collect_rows
from wickwork.operators.census import profile_fields
from wickwork.operators.payloads import PAYLOAD_FIELDS, dead_letters, decode_payloads

TEXT = json.dumps(tick(0, 101.5))
TIME = tick(0)["timestamp"]
ID = tick(0)["event_id"]
NULL_FIELDS = (None,) * 5


def edit_payload(old: str, new: str) -> bytes:
    assert old in TEXT
    return TEXT.replace(old, new, 1).encode()


# Each case is (payload, expected values of the five fields, expected dead-letter reason).
CASES = [
    (TEXT.encode(), ("AAA", 101.5, 100, TIME, ID), None),
    (TEXT.replace(" ", "").encode(), ("AAA", 101.5, 100, TIME, ID), None),
    (f" {TEXT}\n".encode(), ("AAA", 101.5, 100, TIME, ID), None),
    (edit_payload("AAA", "A, B: }"), ("A, B: }", 101.5, 100, TIME, ID), None),
    (edit_payload("AAA", r"É\"\\"), ('É"\\', 101.5, 100, TIME, ID), None),
    (edit_payload('"AAA"', "7"), ("7", 101.5, 100, TIME, ID), None),
    (edit_payload("101.5", "101"), ("AAA", 101.0, 100, TIME, ID), None),
    (edit_payload("101.5", "-1.5e2"), ("AAA", -150.0, 100, TIME, ID), None),
    (edit_payload("}", ', "more": {"price": 1}}'), ("AAA", 101.5, 100, TIME, ID), None),
    (edit_payload("}", ', "price": 7.25}'), ("AAA", 7.25, 100, TIME, ID), None),
    (edit_payload("}", ', "price": "x"}'), ("AAA", None, 100, TIME, ID), "bad_price"),
    (edit_payload("101.5", '"101.5"'), ("AAA", None, 100, TIME, ID), "bad_price"),
    (edit_payload("101.5", '"NaN"'), ("AAA", None, 100, TIME, ID), "bad_price"),
    (edit_payload("101.5", "true"), ("AAA", None, 100, TIME, ID), "bad_price"),
    (edit_payload("101.5", "NaN"), ("AAA", math.nan, 100, TIME, ID), "bad_price"),
    (
        edit_payload("101.5", "-Infinity"),
        ("AAA", -math.inf, 100, TIME, ID),
        "bad_price",
    ),
    (edit_payload(": 100,", ": 100.0,"), ("AAA", 101.5, None, TIME, ID), "bad_volume"),
    (edit_payload(": 100,", ": 1e2,"), ("AAA", 101.5, None, TIME, ID), "bad_volume"),
    (
        edit_payload(": 100,", ": 2147483648,"),
        ("AAA", 101.5, None, TIME, ID),
        "bad_volume",
    ),
    (edit_payload(TIME, "soon"), ("AAA", 101.5, 100, "soon", ID), "bad_timestamp"),
    (edit_payload("101.5", "null"), ("AAA", None, 100, TIME, ID), "missing_field"),
    (edit_payload("symbol", "Symbol"), (None, 101.5, 100, TIME, ID), "missing_field"),
    (b"{}", NULL_FIELDS, "missing_field"),
    (edit_payload("101.5", "0101.5"), NULL_FIELDS, "not_object"),
    (edit_payload("AAA", "A\tA"), NULL_FIELDS, "not_object"),
    (TEXT.encode().replace(b"AAA", b"A\xff", 1), NULL_FIELDS, "not_object"),
    (TEXT.replace('"', "'").encode(), NULL_FIELDS, "not_object"),
    (TEXT[:-20].encode(), NULL_FIELDS, "not_object"),
    (f"{TEXT} trailing".encode(), NULL_FIELDS, "not_object"),
    (f"{TEXT},{TEXT}".encode(), NULL_FIELDS, "not_object"),
    (f"{TEXT},null]".encode(), NULL_FIELDS, "not_object"),
    (f"[{TEXT}]".encode(), NULL_FIELDS, "not_object"),
    (b"null", NULL_FIELDS, "not_object"),
    (b" ", NULL_FIELDS, "not_object"),
    (b"", NULL_FIELDS, "empty"),
    (None, NULL_FIELDS, "empty"),
]


def test_invalid_field_does_not_affect_other_fields(spark):
    decoded_df = decode_payloads(
        make_messages_df(spark, *[payload for payload, *_ in CASES])
    )
    expected = [(offset, *fields) for offset, (_, fields, _) in enumerate(CASES)]
    assert_rows_equal(decoded_df.select("msg_offset", *PAYLOAD_FIELDS), expected)


def test_dead_letters_keep_raw_payload_and_first_failure_reason(spark):
    messages_df = make_messages_df(spark, *[payload for payload, *_ in CASES])
    expected = [
        (offset, reason, payload)
        for offset, (payload, _, reason) in enumerate(CASES)
        if reason
    ]
    assert (
        collect_rows(
            dead_letters(messages_df.union(messages_df)),
            "msg_offset",
            "reason",
            "msg_value",
        )
        == expected
    )


def test_field_profile_distinguishes_json_types_and_uses_last_duplicate_key(spark):
    edge_case = rb'{"price": 1, "price": "1", "a\"b": null, "list": [{"x": 1}], "flag": false, "volume": NaN, "o": {}}'
    profile_df = profile_fields(
        make_messages_df(spark, TEXT.encode(), edge_case, b"[1]", b'{"cut": 1')
    )
    assert collect_rows(
        profile_df, "field_name", "json_type", "message_count", "expected"
    ) == [
        ('a"b', "null", 1, False),
        ("event_id", "string", 1, True),
        ("flag", "boolean", 1, False),
        ("list", "array", 1, False),
        ("o", "object", 1, False),
        ("price", "number", 1, True),
        ("price", "string", 1, False),
        ("symbol", "string", 1, True),
        ("timestamp", "string", 1, True),
        ("volume", "number", 2, True),
    ]
    assert set(collect_rows(profile_df, "first_seen", "last_seen")) == {(at(0), at(0))}


def generate_fuzzed_payloads() -> list[bytes]:
    """Return copies of a valid payload, each with a few bytes randomly inserted, replaced or deleted."""
    rng, payloads = random.Random(1), []
    fragments = [bytes([byte]) for byte in b'"{}[],:\\ .-+eE019a\t\n\0\xff'] + [
        b"",
        b"null",
        b"NaN",
        "é".encode(),
    ]
    fragments += [
        rb"\n",
        rb"\"",
        b', "price": 2',
        b', "volume": [1]',
        b', "x": {"y": true}',
        b', "symbol": null',
    ]
    for _ in range(20_000):
        payload = bytearray(TEXT.encode())
        for _ in range(rng.randrange(1, 3)):
            index = rng.randrange(len(payload) + 1)
            payload[index : index + rng.choice((0, 0, 1, 3, 5))] = rng.choice(fragments)
        payloads.append(bytes(payload))
    return payloads


def json_object(payload: bytes) -> dict | None:
    try:
        value = json.loads(payload.decode())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_fields(record: dict) -> tuple:
    def to_string(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    price = record.get("price")
    volume = record.get("volume")
    return (
        to_string(record.get("symbol")),
        float(str(price)) if type(price) in (int, float) else None,
        volume if type(volume) is int and -(2**31) <= volume < 2**31 else None,
        to_string(record.get("timestamp")),
        to_string(record.get("event_id")),
    )


def test_decoding_matches_reference_parser_on_fuzzed_payloads(spark):
    payloads = generate_fuzzed_payloads()
    records = enumerate(map(json_object, payloads))
    expected = [
        (offset, record is not None, *extract_fields(record or {}))
        for offset, record in records
    ]
    decoded_df = decode_payloads(make_messages_df(spark, *payloads))
    assert_rows_equal(
        decoded_df.select("msg_offset", "is_object", *PAYLOAD_FIELDS), expected
    )


def test_field_profile_matches_reference_parser_on_fuzzed_payloads(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    payloads = generate_fuzzed_payloads()
    records = filter(None, map(json_object, payloads))
    counts = Counter(
        (name, json_types[type(value)])
        for record in records
        for name, value in record.items()
    )
    profile_df = profile_fields(make_messages_df(spark, *payloads)).select(
        "field_name", "json_type", "message_count"
    )
    assert_rows_equal(profile_df, [(*field, count) for field, count in counts.items()])


def test_nested_value_in_numeric_field_nulls_only_that_field(spark):
    # Synthetic payloads, corrupted on purpose.
    payloads = [
        b'{"symbol":"A","price":{"a":1,"a":2},"volume":5,"timestamp":"t","event_id":"e"}',
        b'{"symbol":"B","price":1.5,"volume" : [{"a":1,"a":2}],"timestamp":"t","event_id":"e"}',
        b'{"symbol":{"price":[1]},"price":2}',
    ]
    assert collect_rows(
        decode_payloads(make_messages_df(spark, *payloads)),
        "symbol",
        "price",
        "volume",
        "has_all_fields",
    ) == [
        ("A", None, 5, True),
        ("B", 1.5, None, True),
        ('{"price":[1]}', 2, None, False),
    ]
