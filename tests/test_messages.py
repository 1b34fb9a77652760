"""Tests for reading and writing wire messages. The malformed messages are synthetic."""

from __future__ import annotations

import json
import os
import math
import random

import pytest

from tests.builders import at, make_dataframe, messages, money, payload
from tests.compare import get_physical_plan
from txnwatch.jobs.messages import publish_transactions, route_messages
from txnwatch.operators.messages import parse_messages, valid_payments
from txnwatch.schemas import ACCEPTED, MESSAGES, QUARANTINE

VALID_PAYLOAD = payload("t")


def with_field(name: str, json_text: str) -> str:
    """Return the valid payload with the named field placed first and set to raw JSON text."""
    other_fields = {
        key: value for key, value in json.loads(VALID_PAYLOAD).items() if key != name
    }
    return f'{{"{name}": {json_text}, {json.dumps(other_fields)[1:]}'


REJECTION_CASES = {
    None: "not_json_object",
    "": "not_json_object",
    "null": "not_json_object",
    "17": "not_json_object",
    "heartbeat": "not_json_object",
    VALID_PAYLOAD[:-1]: "not_json_object",
    VALID_PAYLOAD[:22]: "not_json_object",
    f"[{VALID_PAYLOAD}]": "not_json_object",
    f"{VALID_PAYLOAD} and more": "not_json_object",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}": "not_json_object",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "not_json_object",
    f"{VALID_PAYLOAD}]": "not_json_object",
    with_field("amount", '"12.5"')[:-1]: "not_json_object",
    with_field("amount", "1.2.3"): "not_json_object",
    with_field("location", r'"bad \q escape"'): "not_json_object",
    "{}": "no_transaction_id",
    f'{{"wrapped": {VALID_PAYLOAD}}}': "no_transaction_id",
    with_field("transaction_id", "null"): "no_transaction_id",
    VALID_PAYLOAD.replace("user_id", "User_Id"): "no_user_id",
    with_field("timestamp", "1704103200"): "no_event_time",
    f" \n{VALID_PAYLOAD}\r\n": None,
    with_field("transaction_id", '""'): None,
    with_field("amount", '{"value": [1]}'): None,
    with_field("_seal", "[1]"): None,
    with_field("memo", json.dumps("long " * 20_000)): None,
}

AMOUNT_CASES = {
    "12": (12.0, "12.00"),
    "1.5e3": (1500.0, "1500.00"),
    "5000.004": (5000.004, "5000.00"),
    "0.125": (0.125, "0.13"),
    "-0.125": (-0.125, "-0.13"),
    "1e30": (1e30, None),
    "1e999": (math.inf, None),
    "1" + "0" * 40: (1e40, None),
    '"12.5"': (None, None),
    '"NaN"': (None, None),
    '"Infinity"': (None, None),
    '""': (None, None),
    "true": (None, None),
    "[6000]": (None, None),
    "null": (None, None),
}

TIMESTAMP_CASES = {
    "2024-01-01T10:00:00Z": at("10:00"),
    "2024-01-01T10:00:00": at("10:00"),
    "2024-01-01T15:30:00.000001+05:30": at("10:00:00.000001"),
    "2023-12-31T23:00:00.5-11:00": at("10:00:00.500000"),
    "2024-03-10T02:30:00": at("2024-03-10T02:30"),
    "0001-01-01T00:00:00Z": at("0001-01-01T00:00"),
    "2024-02-30T10:00:00Z": None,
    "2024-01-01T25:00:00Z": None,
    "2024-01-01T10:00:00Z tomorrow": None,
    "01/01/2024 10:00": None,
    "now": None,
    "": None,
}


@pytest.fixture(scope="module")
def parsed(spark):
    """Return the parsed row for each test case, keyed by payload."""
    payloads = [
        *REJECTION_CASES,
        *(with_field("amount", text) for text in AMOUNT_CASES),
        *(with_field("timestamp", json.dumps(text)) for text in TIMESTAMP_CASES),
        with_field("user_id", "12345678901234567890123"),
    ]
    rows = parse_messages(make_dataframe(spark, MESSAGES, messages(payloads))).collect()
    return {row.payload: row for row in rows}


@pytest.mark.parametrize("text", REJECTION_CASES, ids=range(len(REJECTION_CASES)))
def test_reject_reason(parsed, text):
    assert parsed[text].reject_reason == REJECTION_CASES[text]
    if REJECTION_CASES[text] == "not_json_object":
        assert parsed[text].transaction_id is None


@pytest.mark.parametrize("text", AMOUNT_CASES)
def test_amount_parses_only_json_numbers_without_affecting_other_fields(parsed, text):
    row, (unrounded, rounded) = parsed[with_field("amount", text)], AMOUNT_CASES[text]
    assert (row.wire_amount, row.amount) == (unrounded, money(rounded))
    assert (row.reject_reason, row.location) == (None, "X")


@pytest.mark.parametrize("text", TIMESTAMP_CASES)
def test_timestamp_is_converted_to_utc(parsed, text):
    row = parsed[with_field("timestamp", json.dumps(text))]
    assert (row.timestamp_text, row.event_time) == (text, TIMESTAMP_CASES[text])


def test_integer_in_string_field_is_parsed_as_string(parsed):
    digits = "12345678901234567890123"
    assert parsed[with_field("user_id", digits)].user_id == digits


def corrupt_text(text: str, rng: random.Random) -> str:
    """Return the text with a few characters randomly deleted, inserted or replaced."""
    for _ in range(rng.randint(1, 3)):
        index = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ \t0.e-u'])
        text = text[:index] + inserted + text[index + rng.randint(0, 2) :]
    return text


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_json_object_detection_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(11)
    nested = r'{"user_id":"a\u00e9","amount":1.5,"x":[{"y":"\n"}],"location":"X"}'
    payloads = [corrupt_text(text, rng) for text in [nested, payload("é")] * 20_000]
    parsed_df = parse_messages(make_dataframe(spark, MESSAGES, messages(payloads)))
    objects_df = parsed_df.filter(
        "reject_reason IS DISTINCT FROM 'not_json_object'"
    ).select("payload")
    assert {row.payload for row in objects_df.collect()} == set(
        filter(is_json_object, payloads)
    )


def test_filters_do_not_duplicate_json_parsing(awkward):
    high_value_df = valid_payments(awkward.messages).filter("wire_amount > 5000")
    parsing_steps = [
        step
        for step in get_physical_plan(high_value_df).splitlines()
        if "from_json" in step
    ]
    assert len(parsing_steps) == 1


def test_every_message_is_stored_once_as_accepted_or_quarantined(spark, store):
    messages_df = make_dataframe(
        spark, MESSAGES, messages([VALID_PAYLOAD, VALID_PAYLOAD, "junk", "junk", None])
    )
    assert route_messages(messages_df, store) == {ACCEPTED.name: 2, QUARANTINE.name: 3}
    assert route_messages(messages_df, store) == {ACCEPTED.name: 0, QUARANTINE.name: 0}
