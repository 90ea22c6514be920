"""Generate a small warehouse of edge cases. All data, including the malformed text, is synthetic.

Covers nulls in every nullable column, duplicates, ties, extreme amounts, ids and dates, cycles, deep
hierarchies, and data skew on one customer, campaign and fact key.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.warehouse import correction, customer, fact, numbered_lines, write_warehouse

SEGMENT_CHOICES = (
    ["Segment A"] * 5
    + ["Segment B"] * 3
    + ["Segment C", "segment a", "Segment\xa0A", "Segment A ", "", None]
)
CUSTOMER_IDS = [*range(-1, 40), 2**63 - 1]
CAMPAIGN_IDS = list(range(120))
EDGE_DATES = [date.fromisoformat(text) for text in """
        1970-01-01 1999-12-31 2015-12-31 2016-01-01 2016-01-02 2016-01-03 2016-02-29 2016-12-31 2017-01-01
        2017-01-02 2017-09-23 2017-09-24 2017-09-25 2017-12-31 2018-01-01 2018-01-06 2018-01-07 2018-08-31
        2018-09-01 2018-09-22 2018-09-23 2018-09-24 2099-12-31
    """.split()]
MAX_AMOUNT = Decimal("9999999999.99")
FACT_INSERT = "INSERT INTO `fact_date_customer_campaign` VALUES "
CUSTOMER_INSERT = "INSERT INTO `dim_customer` VALUES "


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Return rows for every table, keyed by ``write_warehouse`` argument name."""
    rng = Random(seed)
    facts = _facts(rng)
    return {
        "facts": facts,
        "customers": _generate_customers(rng),
        "campaigns": _generate_campaigns(rng),
        "corrections": _generate_corrections(rng, facts),
        "segment_changes": _generate_segment_changes(rng),
        "feed": _generate_feed(rng, facts),
        "dump_lines": _generate_dump_lines(facts),
        "requests": _generate_requests(rng),
    }


def write_edge_case_warehouse(folder: Path) -> str:
    return write_warehouse(folder, **generate_edge_case_rows())


def _maybe_null(rng: Random, value, null_rate: float = 0.04):
    return None if rng.random() < null_rate else value


def _random_date(rng: Random) -> date:
    return (
        rng.choice(EDGE_DATES)
        if rng.random() < 0.2
        else date(2016, 1, 1) + timedelta(rng.randrange(1004))
    )


def _random_amount(rng: Random) -> Decimal | None:
    amount = Decimal(rng.randrange(20000)) / 100
    choices = [
        amount,
        -amount,
        Decimal(0),
        Decimal("2.50"),
        None,
        MAX_AMOUNT,
        -MAX_AMOUNT,
    ]
    return rng.choices(choices, weights=[75, 5, 5, 8, 6, 0.4, 0.2])[0]


def _facts(rng: Random) -> list[dict]:
    keys = [(date(2018, 3, 4), 1, 1)] * 300
    keys += [(_random_date(rng), 1, 1) for _ in range(600)]
    for campaign_id in (*CAMPAIGN_IDS[:100], 999):
        owner_id = rng.choice([*CUSTOMER_IDS[:30], 999, 2**63 - 1])
        start, step = _random_date(rng), rng.choice([1, 1, 7, 28, 29])
        keys += [
            (start + timedelta(step * i), owner_id, campaign_id)
            for i in range(rng.randrange(36))
        ]
    rows = []
    for day, customer_id, campaign_id in keys:
        delay = timedelta(
            days=rng.choice([-1, 0, 1, 1, 1, 2, 30, 31, 90]),
            hours=rng.choice([0, 6, 23]),
        )
        rows.append(
            fact(
                _maybe_null(rng, day),
                *(_random_amount(rng) for _ in range(3)),
                customer_id=_maybe_null(rng, customer_id),
                campaign_id=_maybe_null(rng, campaign_id),
                loaded_at=datetime.combine(day, time()) + delay,
            )
        )
    return rows + rng.choices(rows, k=80)


def _generate_customers(rng: Random) -> list[dict]:
    parent_ids = {i: i + 1 for i in range(10, 32)} | {
        0: 0,
        2: 3,
        3: 4,
        4: 2,
        32: 4,
        5: 999,
        1: None,
    }
    return [
        customer(
            customer_id,
            "Segment A" if customer_id == 1 else rng.choice(SEGMENT_CHOICES),
            customer_name=_maybe_null(rng, f'O\'Brien, "Söhne"\n{customer_id}'),
            industry=rng.choice(["retail", "Retail", "épicerie", None]),
            market=rng.choice(["north", "south", None]),
            parent_customer_id=parent_ids.get(customer_id, 1),
        )
        for customer_id in CUSTOMER_IDS
    ] + [customer(77, "Segment / without: facts")]


def _generate_campaigns(rng: Random) -> list[dict]:
    renewed_ids = {i: i - 1 for i in range(31, 100)} | {
        0: 0,
        2: 3,
        3: 2,
        4: 999,
        5: 999,
    }
    return [
        {
            "campaign_id": campaign_id,
            "customer_id": _maybe_null(rng, rng.choice(CUSTOMER_IDS)),
            "channel": rng.choice(["display", "video", None]),
            "start_date": _maybe_null(rng, _random_date(rng), 0.1),
            "end_date": _maybe_null(rng, _random_date(rng), 0.3),
            "budget": (
                5000
                if campaign_id == 1
                else rng.choice([None, 0, -5, "7.50", 500, 2000, MAX_AMOUNT])
            ),
            "renews_campaign_id": renewed_ids.get(
                campaign_id, rng.choice([None, None, 1, 3, 60])
            ),
        }
        for campaign_id in CAMPAIGN_IDS
    ]


def _generate_corrections(rng: Random, facts: list[dict]) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(1000), 400):
        original = rng.choice(facts)
        amounts = {
            name: _random_amount(rng) for name in ("revenue", "cost", "datacost")
        }
        date_override = {"date": _random_date(rng)} if rng.random() < 0.1 else {}
        changed_at = original["loaded_at"] + timedelta(
            hours=rng.choice([-1, 0, 0, 48, 719, 720, 721])
        )
        change_type = rng.choices(
            ["upsert", "delete", "UPSERT", None], weights=[6, 3, 1, 1]
        )[0]
        rows.append(
            correction(
                change_id, changed_at, original | amounts | date_override, change_type
            )
        )
    return rows + rng.choices(rows, k=40)


def _generate_segment_changes(rng: Random) -> list[dict]:
    rows = [
        {
            "change_id": change_id,
            "customer_id": rng.choice(
                [1, rng.choice(CUSTOMER_IDS[:20]), rng.choice([2, 3, 999])]
            ),
            "segment": rng.choice(SEGMENT_CHOICES),
            "effective_date": _maybe_null(
                rng, _random_date(rng) if change_id % 2 else rng.choice(EDGE_DATES[8:])
            ),
            "recorded_at": datetime(2018, 1, rng.randint(1, 2)),
        }
        for change_id in range(150)
    ]
    return rows + rng.choices(rows, k=15)


def _generate_feed(rng: Random, facts: list[dict]) -> list[dict]:
    invalid_fields = [
        {"date": "2018-02-30"},
        {"customer_id": "7"},
        {"campaign_id": 1.0},
        {"revenue": 3},
        {"cost": "12,50"},
    ]
    rows = []
    for row in rng.choices(facts, k=400):
        fields = {name: value for name, value in row.items() if name != "loaded_at"}
        payload = json.dumps(
            fields | (rng.choice(invalid_fields) if rng.random() < 0.1 else {}),
            default=str,
        )
        rows.append(
            {
                "message_id": rng.randrange(300),
                "received_at": row["loaded_at"],
                "payload": rng.choices(
                    [payload, payload[:-1], "", None], weights=[30, 1, 1, 1]
                )[0],
            }
        )
    retries = rng.choices(rows, k=60) + [rows[0]] * 150
    return rows + [
        row | {"received_at": row["received_at"] + timedelta(rng.choice([0, 400]))}
        for row in retries
    ]


def _generate_dump_lines(facts: list[dict]) -> list[dict]:
    def format_sql_tuple(row: dict) -> str:
        fields = [row["date"] and f"'{row['date']}'", *list(row.values())[1:6]]
        return (
            f"({','.join('NULL' if field is None else str(field) for field in fields)})"
        )

    statements = [
        FACT_INSERT + ",".join(map(format_sql_tuple, facts[start::5])) + ";"
        for start in range(5)
    ]
    return numbered_lines(
        "-- " + statements[0],
        CUSTOMER_INSERT
        + r"(1,'a),(b;','Segment A'),(2,'it\'s\n\\n','Segment A'),(3,NULL,NULL),(4,'','Segment\ A');",
        CUSTOMER_INSERT
        + "(1,'again','Segment A'),(5,'short'),(6,'after a bad one','Segment A'),(-1,'x','Segment A');",
        CUSTOMER_INSERT + "(2,'moved','Segment B'),(7,'whole','Segment A'),(8,'cut o",
        "",
        *statements,
        statements[1][:-9],
        statements[2].replace("campaign`", "campaign_old`"),
        FACT_INSERT + "('2018-02-30',1,1,1,1,1),('2018-02-03',1,1,1e3,1,1);",
        FACT_INSERT + "('2018-02-03',1,1,1,1,1,1),(),('2018-02-03',1,1,1,1,1);",
    )


def _generate_requests(rng: Random) -> list[dict]:
    run_dates = [
        "2018-09-24",
        "2018-09-24",
        "2018-01-01",
        "2018-01-02",
        "2016-03-01",
        "2017-03-01",
        "2030-06-01",
        None,
    ]
    requests = [("Segment A", run_date) for run_date in run_dates] + [
        (None, "2018-09-24"),
        ("Unknown", "2018-09-24"),
    ]
    requests += [(rng.choice(SEGMENT_CHOICES), _random_date(rng)) for _ in range(6)]
    return [
        {
            "request_id": request_id,
            "segment": segment,
            "run_date": run_date,
            "recipient": "someone@example.invalid",
        }
        for request_id, (segment, run_date) in enumerate(requests)
    ]
