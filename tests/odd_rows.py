"""A small dataset made up mostly of edge cases: nulls, ties, duplicates and hot keys.

All names, card digits and malformed payloads are synthetic test data.
"""

import json
from datetime import timedelta
from random import Random

from dockclock.functions.rules import MILESTONES
from tests import builders as b

BRANCHES = (b.BRANCH, 200)
ORDER_NUMBERS = [*range(1, 70), 2**20 + 5, 2**40, -3]
CODES = ("C1", "H1", "T1", "R1", "X1", "N1", "c1", "C1 ", "", "ZZ", None)
AMOUNTS = ("10.00", "10.00", "0.00", "-5.25", "0.01", "33.33", "99999999.99")
STATUSES = (
    "completed",
    "completed",
    "pending",
    "processing",
    "Completed",
    "completed ",
    "failed",
)
NAMES = (
    "Ann",
    "ann",
    "Ann ",
    "Zoë",
    "Zoë",
    "Ａ",
    "\U0001d400",
    "",
    "12",
    "true",
    "[x]",
)
# Seconds between consecutive milestones: at, just below and just above common SLA thresholds.
TIME_GAPS = (
    0,
    -60,
    150,
    151,
    479,
    480,
    599,
    600,
    601,
    719,
    720,
    900,
    959,
    960,
    1200,
    1800,
    7200,
)
ISO_TIMES = (
    "2025-12-23T10:00:00Z",
    "2025-12-23T12:00:00+02:00",
    "2025-12-23T10:00:00",
    "2025-12-23T10:00:59.999Z",
    "2025-12-22T23:00:00Z",
    "2025-06-30T23:30:00-01:00",
)
INVALID_VALUES = (
    None,
    True,
    7,
    2.5,
    1e30,
    2**40,
    "text",
    "3",
    "",
    [],
    [1],
    {},
    {"a": 1},
)


def _generate_erp_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    headers, lines, picks, events = [], [], [], []
    for branch, order in (
        (branch, order) for branch in BRANCHES for order in ORDER_NUMBERS
    ):
        metadata = {
            "received_at": choice([None, b.ago(hours=3), b.CLOCK, b.ago(hours=-2)])
        }
        row = b.header(order, brnch=branch, dlvrcd=choice(CODES), **metadata)
        row["cusno"] = choice(
            [7, 7, 7, None, b.KEY_ACCOUNT_CUSTOMER, 64356, -b.KEY_ACCOUNT_CUSTOMER]
        )
        row["otype"], row["rstat"] = choice(
            [(3, 1)] * 12 + [(3, 9), (3, 0), (3, None), (None, 1)]
        )
        row["fdate"] = choice(
            [12222025] * 5 + [25356, 25356, 2302025, 25366, 123456, 0, None]
        )
        row["torval"] = choice([None, 12.5, -3.25, 100.0])
        headers += [row] if rng.random() < 0.95 else []
        for line_no in range(choice([0, 1, 2, 3])):
            row = b.line(
                order,
                line_no,
                lbrnch=branch,
                rstat=choice([1] * 8 + [9, None]),
                **metadata,
            )
            row["iexch"] = choice([" "] * 6 + ["D", "J", "d", "", None])
            lines.append(row | {"boqty": choice([0] * 10 + [2, -1, None])})
        for picker in ("P1", "P2", "p1")[: choice([0, 1, 1, 2, 3])]:
            row = b.pick(order, obr=branch, picker=picker, oco=choice([1, 1, 1, 2]))
            row["owhse"] = choice([branch] * 3 + [*BRANCHES])
            picks.append(
                row
                | {"parentord": choice([None, 0, order, order + 1] + [order - 1] * 4)}
            )
        event_time = b.ago(
            seconds=choice(
                [0, 600, 960, 1200, 3600, 6 * 3600, 11 * 3600, 11 * 3600 + 1]
            )
        )
        for milestone in MILESTONES[: choice([0, 2, 3, 4, 5, 6, 6, 6])]:
            overrides = {
                "olbran": branch,
                "received_at": choice([None, event_time, b.CLOCK]),
            }
            n_copies = choice([0, 1, 1, 1, 1, 1, 2])
            events += [
                b.make_event(order, choice(milestone.codes), event_time, **overrides)
            ] * n_copies
            event_time += timedelta(seconds=choice(TIME_GAPS))
    edge_case_values = {
        "olbran": [None],
        "olord": [None, 999],
        "olodat": [None, 20251101],
        "oltran": [None, "rls", "RLS ", "XYZ"],
        "oltdat": [None, 20250230, 20251301, 2025122, 0, -20251222, 20240229],
        "olttim": [
            None,
            "",
            "512",
            "0",
            "240000",
            "106000",
            " 1200",
            "1:02:03",
            "12:00:60",
            "١٢",
        ],
    }
    for column, values in edge_case_values.items():
        events += [choice(events) | {column: value} for value in values * 3]
    events += [
        b.make_event(1, "PCK", b.ago(seconds=n % 50)) for n in range(len(events) // 2)
    ]
    return {
        "raw_oeordh": headers,
        "raw_oeordl": lines,
        "raw_wmopckh": picks,
        "raw_otslog": events,
    }


def _build_lookup_tables() -> dict[str, list[dict]]:
    route_types = {
        "C1": "C",
        "H1": "H",
        "T1": "T",
        "R1": "R",
        "X1": "X",
        "N1": None,
        "c1": "c",
    }
    cutoff_rule = {"order_time_before_hour": 13, "then": {"pick": 10, "stage": 15}}
    route_lines = [
        "104,C1,C,Counter   \r",
        "104,C1,,",
        " 200 , ZZ , H , Far, and away",
        "104b,ZZ,R,Suffix",
        "  ",
        "x,C1,C,No branch",
        "99999999999,C1,C,Branch too large",
        "104,,C,No code",
        "104,ABCDEFGHIJK,C,Long code",
        "104,T9,TT,Long type",
        f"104,T8,T,{'n' * 101}",
        "104",
    ]
    carrier_lines = ["C1  ,AIR ,ONE ", "", "H1,ROAD, ", "C1,SEA,TWO", "T1"]
    return {
        "ship_meth": [
            b.make_route(code, route_type, branch=branch)
            for branch in BRANCHES
            for code, route_type in route_types.items()
        ],
        "sla_config": [
            b.target(
                "KeyAccount",
                20,
                20,
                20,
                5,
                10,
                rules=cutoff_rule | {"else": {"pick": 15}},
            ),
            b.target("StoreFulfillment", 15, 15, 15, 0, 0, rules="{not json"),
            b.target("HotShot", 20, 20, 20, 10, 10, rules=cutoff_rule),
            b.target("Route", 10, 10, 10, 10, 10, rules={"then": {"pick": 1}}),
            b.target("Ecommerce", 15, 10, 20, 5, 10),
            b.target("Regular", 120, 120, 120, 40, 240, rules="[]"),
            b.target("BO", 9999, 9999, 9999, 9999, 9999),
        ],
        "setup_files": b.make_field_specs()
        + b.make_text_file(
            "other-key.csv",
            " ",
            "header",
            ' A , """long""" \r',
            "stray",
            "B,date",
            "C,",
        )
        + b.make_text_file("ship_meth.csv", *route_lines)
        + b.make_text_file(
            "ship_code.csv", "SHIP_METH,SERVICE,CARRIER", *carrier_lines
        ),
    }


def _generate_shop_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    timestamps = [
        b.ago(minutes=m)
        for m in (-1, 0, 1, 60, 60.001, 119, 1440, 183 * 1440, 200 * 1440)
    ]
    customer_ids = [f"c{n}" for n in range(22)] + ["c1"] * 12
    customers = [
        b.make_customer(
            f"c{n}", name=choice(NAMES), created_at=choice([None, *timestamps])
        )
        | {"city": choice([None, *NAMES]), "country": choice([None, *NAMES])}
        for n in range(1, 30)
    ]
    orders, payments = [], []
    for n in range(80):
        for ts in rng.sample(timestamps, choice([1, 1, 2])):
            status = {"status": choice(STATUSES)}
            orders.append(
                b.make_shop_order(
                    f"o{n}", choice(customer_ids), choice(AMOUNTS), ts, **status
                )
            )
        for ts in rng.sample(timestamps, choice([1, 1, 2])):
            order_id = choice(["o1", f"o{n}", f"o{n + 9}"])
            row = b.make_payment(
                f"p{n}", order_id, choice(AMOUNTS), ts, status=choice(STATUSES)
            )
            card = {
                "card_type": choice([None, "Kestra"]),
                "last_4_digits": choice([None, "0042"]),
            }
            payments.append(row | card | {"customer_id": choice(customer_ids)})
    items = [
        b.item(
            choice(["o1", f"o{n}", f"o{n + 9}"]),
            choice(AMOUNTS),
            choice([1, 1, 2, 0, -1]),
        )
        for n in range(0, 160, 2)
    ]
    tables = {
        "shop_customers": customers,
        "shop_orders": orders,
        "shop_payments": payments,
    }
    return tables | {"shop_order_items": items}


def _generate_valid_payloads(rng: Random) -> dict[str, dict]:
    """Generate a well-formed payload per topic. Keys have low cardinality, so many are updates."""
    choice = rng.choice
    branch = choice(BRANCHES)
    order = choice([1] * 8 + [*range(2, 14), 500, 2**40])
    order_id = f"o{choice([1, 1, 1, 3, 5, 900, 901])}"
    customer_id = f"c{choice([1, 1, 2, 98, 99])}"
    amount = choice([10, 0.005, -0.005, 1.004, 2.675, 99999999.994, 99999999.995, 1e2])
    common_fields = {"customerId": customer_id, "status": choice(STATUSES)}
    product = {"productId": choice(NAMES), "productName": 'Hose 3/4"', "price": amount}
    address = dict.fromkeys(
        ("street", "city", "state"), choice([*NAMES, *INVALID_VALUES])
    )
    line_key = {
        "LBRNCH": branch,
        "LORDER": float(order),
        "LLINE": choice([1, 1.0, 2.0, 1.5]),
    }
    pick_key = {
        "OBR": float(branch),
        "OCO": 1.0,
        "ONO": order,
        "OWHSE": choice(BRANCHES),
    }
    return {
        "customers": {
            "customerId": customer_id,
            "name": choice(NAMES),
            "email": "a@shop.example",
        }
        | {"phone": choice(INVALID_VALUES), "createdAt": choice(ISO_TIMES)}
        | {"address": address | {"zipCode": choice(["01234", 1234])}},
        "orders": b.make_order_payload(
            order_id, totalAmount=amount, orderDate=choice(ISO_TIMES)
        )
        | {
            "items": [product | {"quantity": n} for n in range(choice([0, 1, 3]))],
            **common_fields,
        },
        "payments": b.make_payment_payload(
            f"p{choice([1, 2, 900])}", order_id, amount=amount, **common_fields
        )
        | {"transactionDate": choice(ISO_TIMES)}
        | {
            "cardDetails": {
                "last4Digits": choice(["0042", 42]),
                "cardType": choice(NAMES),
            }
        },
        "oeordh": {
            "BRNCH": branch,
            "ORDER": order,
            "OTYPE": 3.0,
            "DLVRCD": choice(CODES),
        }
        | {
            "CUSNO": choice([7, float(b.KEY_ACCOUNT_CUSTOMER), 1e19]),
            "RSTAT": choice([1.0, 1, 9.0, 1.5]),
        }
        | {
            "FDATE": choice([1.2222025e7, 3e9]),
            "TORVAL": amount,
            "ORDCLS": choice(NAMES),
        },
        "oeordl": line_key
        | {"RSTAT": 1.0, "IEXCH": choice([" ", " ", "", "D", None])}
        | {"BOQTY": choice([0.0, 0.0, 0.0, 2.0]), "RPART": choice(NAMES)},
        "wmopckh": pick_key
        | {"PICKER": choice(["P1", "P1 "]), "WAVEID": choice([4.0, 4.5, 1e19])},
        "otslog": {"branch": branch, "order_number": order, "source_system": "scanner"}
        | {"event_code": choice(choice(MILESTONES).codes), "order_date": "2025-12-22"}
        | {
            "event_date": choice(
                ["2025-12-23", "2025-12-23", "2025-12-21", "2025-02-30", "soon"]
            )
        }
        | {"event_time": choice(["0", "512", "10:00:00", "234500", "25:00:00"])},
        "dl_rte": {
            "RTEID": choice([1.0, 1, 2.0, 1.2e7]),
            "BRANCH": choice([104.0, 1.5]),
        }
        | {"SHIP_METH": choice(CODES), "RTE_TYPE": "C", "DESCR": choice(NAMES)},
        "ship_code": {
            "SHIP_METH": choice(CODES),
            "SERVICE": "AIR  ",
            "CARRIER": choice(NAMES),
        },
        "metrics": {
            "metric": choice(["sent_total", "idle"]),
            "region": choice(["east", "west"]),
        }
        | {
            "timestamp": choice(
                [*ISO_TIMES, 1766484015, "1766484030.0005", 1766484045250, "never"]
            )
        }
        | {"value": choice([1, 5, 2.5, "7", "-1e2", 0])},
    }


def _maybe_corrupt_payload(rng: Random, payload: dict) -> dict | str | None:
    """Return the payload, sometimes with an invalid or missing field or as a malformed message."""
    field = rng.choice(list(payload))
    text = json.dumps(payload)
    invalid = payload | {field: rng.choice(INVALID_VALUES)}
    renamed = {
        key.swapcase() if key == field else key: value for key, value in payload.items()
    }
    malformed = rng.choice(
        [None, "", "null", "7", f"[{text}]", text[:-1], f"{text} x", text * 2]
    )
    return rng.choices([payload, invalid, renamed, malformed], [12, 5, 1, 2])[0]


def _generate_messages(rng: Random) -> list[dict]:
    messages = []
    for i in range(120):
        for topic, payload in _generate_valid_payloads(rng).items():
            key = (
                {name: payload[name] for name in b.FEEDS[topic][0]}
                if topic in b.FEEDS
                else None
            )
            if key and i % 3 == 0:
                key = _maybe_corrupt_payload(rng, key)
            kafka_metadata = {"kafka_offset": i // 2, "kafka_partition": i % 2}
            received_at = b.CLOCK + timedelta(hours=rng.randrange(24))
            row = b.message(
                topic,
                _maybe_corrupt_payload(rng, payload),
                key,
                received_at=received_at,
            )
            messages.append(row | kafka_metadata)
    return messages


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all tables, with messages ordered by Kafka offset and partition."""
    rng = Random(seed)
    tables = (
        _generate_erp_tables(rng) | _build_lookup_tables() | _generate_shop_tables(rng)
    )
    return tables | {"bus_messages": _generate_messages(rng)}
