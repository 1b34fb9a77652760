"""Generators for small random tables that cover many edge cases in a few hundred rows.

All data is synthetic, including the deliberately malformed messages.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from tests.builders import money
from txnwatch import schemas

# Times near the retention cut-off, one day after it, New York's DST gap, and the model cut-off.
_ANCHOR_TIMES = [
    datetime(2024, 2, 25, 23, 30),
    datetime(2024, 2, 26, 23, 30),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 23, 30),
]
_PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 30)

_USERS = ["hot"] * 6 + [
    "",
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "é",
    "\U0001f600",
    "￮",
    "eve",
]
_LOCATIONS = ["X", "X", "X", "X", "X", "x", "X ", "Y, Outer", "", None]
_CATEGORIES = [
    "Gas",
    "Gas",
    "gas",
    " Gas ",
    'Pop-up "Night"',
    "A, B",
    "夜市",
    "null",
    "",
    None,
]
_AMOUNTS = [
    0,
    0.01,
    12.5,
    12.5,
    99.99,
    -40,
    1000,
    5000,
    5000.01,
    6000,
    6000,
    7500.25,
    10000,
    None,
]
_WIRE_AMOUNTS = [*_AMOUNTS, 5000.004, 0.125, -0.125, 1e30, "7000", "NaN", True, [6000]]
_FRAUD_TYPES = (
    ["HIGH_VALUE"] * 4 + ["IMPOSSIBLE_TRAVEL"] * 4 + ["high_value", "MANUAL_HOLD", None]
)
_DELAY_SECONDS = [0, 1, 2, -600, -601, 900, -900, 901, 3600, 3601, 40_000]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ledger = [_random_transaction(rng, f"t{i}") for i in range(320)]
    ledger[0]["amount"] = money("9999999999999999.99")
    ledger[1]["transaction_id"] = ""
    return {
        schemas.LEDGER.name: ledger,
        schemas.ALERTS.name: [_random_alert(rng, 3 * i, ledger) for i in range(240)],
        schemas.VALIDATED.name: _generate_validated_rows(rng, ledger),
        schemas.MESSAGES.name: _generate_messages(rng),
        schemas.REVIEWS.name: _generate_reviews(rng),
        schemas.ERASURE_REQUESTS.name: [
            {
                "request_id": request_id,
                "user_id": user,
                "requested_at": _ANCHOR_TIMES[0],
            }
            for request_id, user in [
                (1, "ann"),
                (1, "ann"),
                (2, "BOB"),
                (3, None),
                (4, "cy"),
                (5, "?"),
            ]
        ],
    }


def _random_time(rng: random.Random, anchor: datetime) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 250_000]))
    return anchor + timedelta(seconds=150 * rng.randrange(24)) + jitter


def _add_random_delay(rng: random.Random, time: datetime) -> datetime | None:
    return (
        None
        if rng.random() < 0.1
        else time + timedelta(seconds=rng.choice(_DELAY_SECONDS))
    )


def _random_time_string(rng: random.Random, time: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
    local_time = time.replace(tzinfo=timezone.utc).astimezone(tz)
    return rng.choice(
        [f"{time.isoformat()}Z", time.isoformat(), local_time.isoformat()]
    )


def _random_transaction(rng: random.Random, transaction_id: str) -> dict:
    time = _random_time(rng, rng.choice(_ANCHOR_TIMES))
    return {
        "transaction_id": transaction_id,
        "user_id": rng.choice(_USERS),
        "event_time": time,
        "merchant_category": rng.choice(_CATEGORIES),
        "amount": money(rng.choice(_AMOUNTS)),
        "location": rng.choice(_LOCATIONS),
        "processing_time": _add_random_delay(rng, time),
    }


def _random_alert(rng: random.Random, alert_id: int, ledger: list[dict]) -> dict:
    txn = ledger[2] if rng.random() < 1 / 3 else rng.choice(ledger[:150])
    window = {
        "start": _random_time_string(rng, _ANCHOR_TIMES[rng.randrange(2)]),
        "end": "soon",
    }
    detail_variants = [
        {"window": window, "locations": rng.choices([*_LOCATIONS, 7], k=4)},
        {"window": "closed", "locations": "X", "location": 7},
        {
            "amount": rng.choice(_WIRE_AMOUNTS),
            "location": txn["location"],
            "event_time": _random_time_string(rng, txn["event_time"]),
        },
    ]
    return {
        "alert_id": alert_id,
        "user_id": rng.choice([txn["user_id"]] * 9 + ["ann"]),
        "transaction_id": rng.choice([txn["transaction_id"]] * 12 + [None, "unknown"]),
        "fraud_type": rng.choice(_FRAUD_TYPES),
        "detection_time": _add_random_delay(rng, txn["event_time"]),
        "details": rng.choice(
            [*map(json.dumps, detail_variants * 3), None, "", '{"amount": 1} and']
        ),
    }


def _generate_validated_rows(rng: random.Random, ledger: list[dict]) -> list[dict]:
    rows = [dict(row) for row in rng.sample(ledger, 160)]
    for row in rows[:40]:
        column = rng.choice(list(row)[1:])
        row[column] = _random_transaction(rng, "")[column]
    return rows + [
        _random_transaction(rng, txn_id) for txn_id in ("unknown", "gone-1", "gone-2")
    ]


def _generate_reviews(rng: random.Random) -> list[dict]:
    reviews = [
        {
            "review_id": review_id,
            "transaction_id": f"t{rng.randrange(0, 340, 3)}",
            "reviewed_at": rng.choice(_ANCHOR_TIMES) + timedelta(hours=1),
            "is_fraud": rng.choice([True, False, False, False, None]),
        }
        for review_id in range(160)
    ]
    return reviews + reviews[:10]


def _generate_messages(rng: random.Random) -> list[dict]:
    """Generate messages received over three days, mostly in order but some a window or two late."""
    payloads: list[str | None] = []
    for i in range(420):
        if i < 30:
            time = _random_time(rng, _PRE_EPOCH_TIME)
        else:
            time = _ANCHOR_TIMES[2] + timedelta(
                seconds=150 * (i // 8 - rng.randrange(7))
            )
        is_duplicate = payloads and rng.random() < 0.15
        payloads.append(
            rng.choice(payloads) if is_duplicate else _random_payload(rng, time)
        )
    offsets = [0, 0, 2**40]
    rows = []
    for i, payload in enumerate(payloads):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 2**22, 2**44])
        rows.append(
            {
                "message_id": (i - 100) * 2**19 + (i // 150) * 2**50,
                "topic_partition": partition,
                "topic_offset": offsets[partition],
                "received_at": _ANCHOR_TIMES[2]
                + timedelta(days=i // 140, seconds=i // 2),
                "payload": payload,
            }
        )
    rng.shuffle(rows)
    return rows


def _random_payload(rng: random.Random, time: datetime) -> str | None:
    fields = {
        "transaction_id": rng.choice(
            [f"t{rng.randrange(280, 900)}"] * 9 + ["same", 17, ""]
        ),
        "user_id": rng.choice(_USERS),
        "timestamp": _random_time_string(
            rng, time + timedelta(microseconds=rng.choice([0, 0, 1]))
        ),
        "merchant_category": rng.choice([*_CATEGORIES, 5411]),
        "amount": rng.choice(_WIRE_AMOUNTS),
        "location": rng.choice(_LOCATIONS),
        "extra": {"amount": 9000, "user_id": "nested"},
    }
    payload = json.dumps(
        fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_payloads = [
        None,
        " ",
        "heartbeat",
        payload[:40],
        f"[{payload}]",
        f"{payload} trailing",
        json.dumps({**fields, "transaction_id": None}),
        payload.replace('"user_id"', '"USER_ID"', 1),
        json.dumps({**fields, "timestamp": "2024-02-30T10:15:00Z"}),
        json.dumps({**fields, "timestamp": "21/03/2024 10:15"}),
    ]
    return rng.choice(malformed_payloads) if rng.random() < 0.1 else payload
