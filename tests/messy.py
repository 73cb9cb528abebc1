"""Generators for small random input tables that cover the edge cases the schemas allow.

All data is synthetic. Values come from low-cardinality pools, so ties, duplicates and collisions are common.
Nullable columns are often null, and dates cluster around period and calendar boundaries.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from funnelworks.plans.upsell.features import FEATURE_NAMES
from tests.inputs import at

DAYS = """
    1969-12-31 2022-11-20 2022-12-02 2022-12-31 2023-01-01 2023-01-02 2023-01-31 2023-02-01 2024-01-30
    2024-02-29 2024-03-10 2024-03-30 2024-03-31 2024-04-30 2024-11-03 2024-12-29 2024-12-30 2024-12-31
    2025-01-01 2025-01-05 2025-01-06 2025-01-31 2025-03-31 2025-04-01 2025-04-15 2025-04-30 2025-05-01
    2025-05-11 2025-05-12 2025-05-14 2025-05-15 2025-05-15 2025-05-16 2025-05-31 2025-06-01
""".split()
TIMES_OF_DAY = [
    "00:00",
    "02:30",
    "10:01",
    "10:09:59.999999",
    "10:10",
    "10:40",
    "11:10:00.000001",
    "23:59:59.999999",
]
CHANNELS = [
    "Email",
    "EMAIL",
    "email ",
    "Paid Search",
    "Télévision",
    "TÉLÉVISION",
    "Null",
    "Won",
    "",
    None,
]
LABELS = ["Plumbing", "plumbing", "Façade ", "Unknown", None]
TIERS = ["starter", "growth", "Growth", "legacy", "free", "trial", "partner", None]
AMOUNTS = [
    "-20.50",
    "-0.50",
    "0",
    "0.49",
    "0.50",
    "1.00",
    "1.01",
    "10.50",
    "99.99",
    "100",
    "101",
]
# Deliberately malformed or unusual JSON.
FEATURE_TEXTS = [
    None,
    "",
    "[]",
    "[ ]",
    "null",
    '{"name":"marketing","price":0}',
    '[{"name":"marketing","price":0}',
    '[{"name":"marketing","price":0}] trailing',
    "[{'name':'marketing','price':5}]",
    '[null, 7, {"price": 0.00, "name": "intercom", "seats": [1]}]',
    '[{"name":"tags_report","price":"0"},{"name":"MARKETING","price":0},{"name":null},{}]',
]
RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>503</html>",
    '{"Response":"True","Title":"Cut',
    '{"Response":true}',
]
TITLES = [
    "Dune",
    "dune",
    " Dune ",
    "",
    'A, "B" \\ C',
    "#1",
    "Two\nLines\r\nMore\r",
    "Ünï 🎬",
    "A B",
    "A+B",
]
RELEASE_DATES = [
    "07 Mar 2011",
    "7 MAR 2011",
    "29 Feb 2024",
    "29 Feb 2023",
    "1 Jan 0999",
    "1  Jan 2000",
    "N/A",
    None,
]
RATINGS = ["7.5", "8", "007.50", 6.5, 9, "7.", "-1", "1e1", "7.5\n", "N/A", None]
TASK_TEXTS = [
    "milk",
    " padded\t",
    "x" * 40,
    " " + "é" * 40 + "\n",
    "🙂" * 40,
    "y" * 41,
    " ",
    " \r\n",
    "",
    None,
]
# Deliberately malformed HTML.
PAGES = [
    None,
    "",
    "<P class='a>b'>one<p>two</P><a href=x>link",
    "<div><p><b>bold<br></div></p><!-- <p> --><script>'</p><a>'</script><a",
    "<article><a>outer<a>inner</a></article><pre>a < b</pre>",
    "<p>T<b>he</b> other",
]


class _MessyRandom(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value, non_null_rate=0.88):
        return value if self.random() < non_null_rate else None

    def time(self) -> datetime:
        return at(f"{self.choice(DAYS)} {self.choice(TIMES_OF_DAY)}")

    def day(self):
        return self.maybe(self.time().date())

    def money(self):
        return self.maybe(Decimal(self.choice(AMOUNTS)))

    def org(self):
        return self.maybe(self.pick(1, self.randint(1, 24), self.randint(1, 24)))

    def party(self, kind: str, non_null_rate: float):
        """Return a nullable party ID of the given kind (occasionally the other kind), skewed toward one hot key."""
        prefix = kind if self.random() < 0.93 else self.pick("L", "A")
        return self.maybe(
            f"{prefix}{self.pick(1, self.randint(1, 45), self.randint(1, 45))}",
            non_null_rate,
        )

    def rarely(self):
        return self.pick(*[False] * 8, True, None)

    def list_of(self, make_element):
        return self.maybe(
            [self.maybe(make_element()) for _ in range(self.randint(0, 4))]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_crm_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    def make_touch(touch_id):
        ts = rng.time()
        return {
            "touch_id": touch_id,
            "ts": rng.maybe(ts),
            "lead_id": (
                rng.party("L", 0.7) if touch_id % 5 else f"L{rng.randint(46, 200)}"
            ),
            "account_id": rng.party("A", 0.5),
            "channel": rng.choice(CHANNELS),
            "subchannel": rng.pick("Promo", "PROMO", "", None),
            "is_deleted": rng.rarely(),
            "loaded_at": ts + timedelta(hours=rng.pick(0, 24, 25, 960)),
        }

    def make_line_item():
        family = rng.pick("Plans", "Plans", "HARDWARE", "fees ", None)
        return {
            "product_code": "P",
            "family": family,
            "is_deleted": rng.rarely(),
            "product_deleted": rng.rarely(),
        }

    return {
        "touches": rng.with_copies(
            [make_touch(touch_id) for touch_id in range(-20, 1500)]
        ),
        "crm_parties": [
            {
                "party_id": f"{kind[0].upper()}{number}",
                "kind": kind if number != 5 else "partner",
                "org_id": rng.maybe(rng.org(), 0.7),
                "vertical": rng.choice(LABELS),
                "pod": rng.choice(LABELS),
                "is_deleted": rng.rarely(),
            }
            for kind, count in {"lead": 190, "account": 40}.items()
            for number in range(1, count + 1)
        ],
        "crm_activities": [
            {
                "activity_id": activity_id,
                "kind": rng.pick("demo", "project"),
                "record_type": rng.pick(
                    "Sales Demo", "Sales Demo", "sales demo", "Upsell", "Upsell", None
                ),
                "lead_id": rng.party("L", 0.7),
                "account_id": rng.party("A", 0.5),
                "org_id": rng.org(),
                "ts": rng.maybe(rng.time(), 0.7),
                "attended_ts": rng.maybe(rng.time(), 0.6),
                "status": rng.pick("Completed", "completed", None),
                "is_deleted": rng.rarely(),
            }
            for activity_id in range(400)
        ],
        "opportunities": [
            {
                "opportunity_id": opportunity_id,
                "account_id": rng.party("A", 0.9),
                "org_id": rng.org(),
                "record_type": rng.pick(
                    *["Enrollment"] * 5, "enrollment", "Upsell", None
                ),
                "vertical": rng.choice(LABELS),
                "pod": rng.choice(LABELS),
                "close_date": rng.day(),
                "amount": rng.money(),
                "is_closed": rng.pick(True, True, True, False, None),
                "loss_type": rng.pick("loss_1", "LOSS_2", "loss_1 ", None),
                "is_deleted": rng.rarely(),
                "line_items": rng.list_of(make_line_item),
            }
            for opportunity_id in range(450)
        ],
    }


def _generate_marketing_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    mapping = [
        ("Email", "Lifecycle"),
        ("EMAIL", "Events"),
        ("email", None),
        ("télévision", "Offline"),
    ]
    mapping += [
        ("télévision", "Offline"),
        (None, "Unreachable"),
        ("NULL", "Untracked"),
        ("Billboard", "Outdoor"),
    ]
    spend_rows = [
        {
            "spend_date": rng.day(),
            "channel": rng.pick(*CHANNELS, "Billboard"),
            "spend": rng.money(),
            "click_count": rng.maybe(rng.randint(0, 9), 0.5),
            "impression_count": rng.maybe(rng.randint(0, 99), 0.5),
        }
        for _ in range(400)
    ]
    return {
        "channels": [
            {"channel": channel, "super_group": group} for channel, group in mapping
        ],
        "ad_spend": rng.with_copies(spend_rows),
    }


def _generate_billing_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    enrollment_times = {
        org: [rng.time() for _ in range(8)] for org in [None, *range(1, 25)]
    }
    feature_pool = [
        *FEATURE_NAMES[:4],
        "employee_time_tracking",
        "tags_report",
        *FEATURE_NAMES[-3:],
    ]

    def make_features_json():
        if rng.random() < 0.3:
            return rng.choice(FEATURE_TEXTS)
        entries = [
            {"name": rng.choice(feature_pool), "price": rng.pick(0, 0.5, 20, None)}
            for _ in range(6)
        ]
        return json.dumps(
            entries[: rng.randint(1, 6)],
            separators=rng.pick((",", ":"), (",", ":"), None),
        )

    def make_plan_change(history_id):
        org = rng.org()
        return {
            "history_id": history_id,
            "org_id": org,
            "ts": rng.maybe(rng.time()),
            "plan_id": rng.maybe(rng.randint(1, 3)),
            "previous_plan_id": rng.maybe(rng.randint(1, 4)),
            "plan_name": rng.pick("Starter", "Growth", "Expired", "expired", None),
            "tier": rng.choice(TIERS),
            "planchange": rng.pick(0, 1, 2, -1, None),
            "saas": rng.money(),
            "featuresum": rng.money(),
            "features": make_features_json(),
            "featurecount": rng.maybe(rng.randint(0, 3)),
            "enrollment": rng.pick(1, 1, 0, 2, None),
            "enrollment_ts": rng.maybe(rng.choice(enrollment_times[org])),
            "movetofree": rng.pick(1, 1, 0, None),
            "lit": rng.pick(1, 0, 2, None),
            "churn": rng.pick(1, 0, None),
            "last_enrollment_ts": rng.maybe(rng.choice(enrollment_times[org])),
            "last_exit_ts": rng.maybe(rng.time()),
            "entry_point": rng.pick(
                "web",
                "cancellation",
                "cancellation",
                "CANCELLATION",
                "QA SandBox",
                None,
            ),
            "billing_suspended": rng.rarely(),
        }

    def make_staff_change():
        return {
            "employee_id": rng.maybe(rng.randint(1, 3)),
            "kind": rng.pick("new", "new", "old", "NEW", None),
        }

    emails = [
        *["owner@shop.example"] * 20,
        "a@staffXexample",
        "TestAccount@shop.example",
        "b@STAFF.example",
        None,
    ]
    orgs = [
        {
            "org_id": org,
            "email": None if org == 1 else rng.choice(emails),
            "contact_email": None if org == 1 else rng.choice(emails),
            "vertical": rng.choice(LABELS),
            "tier": rng.choice(TIERS),
            "org_type": rng.pick("solo", "crew", None),
            "tags": (
                ["internal", None, "internal"]
                if org == 2
                else rng.list_of(lambda: rng.pick("Internal", "vip"))
            ),
            "staff_changes": rng.list_of(make_staff_change),
            "signup_date": rng.day(),
            "signup_channel": rng.choice(CHANNELS),
            "enrollment_date": rng.maybe(rng.day(), 0.7),
            "eltv_1": rng.money(),
            "eltv_2": rng.money(),
        }
        for org in [*range(1, 22), *range(100, 180)]
    ]
    payments = [
        {"payment_date": rng.day(), "org_id": rng.org()}
        | {
            f"{method}_amount": rng.maybe(rng.money(), 0.5)
            for method in ("card", "instant", "ach")
        }
        for _ in range(300)
    ]
    history_ids = rng.sample(range(-5_000_000, 5_000_000), 1200)
    return {
        "plan_history": [*map(make_plan_change, history_ids)],
        "orgs": orgs,
        "payments": rng.with_copies(payments),
    }


def _generate_feed_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    def make_feed_record(seq):
        row = {"seq": seq, "landed_at": rng.time()}
        if seq % 60 == 0:
            lines = [
                f"Title {rng.randint(1, 60)}{rng.pick('', '', ' ')}" for _ in range(8)
            ] + ["", "Title+1"]
            return row | {
                "kind": "keys",
                "body": rng.maybe(rng.pick("\n", "\r\n", "\r").join(lines)),
            }
        fields = {
            "Title": rng.pick(*TITLES, 1917, None),
            "Released": rng.pick(*RELEASE_DATES, *RELEASE_DATES[:3]),
            "imdbRating": rng.pick(*RATINGS, *RATINGS[:5]),
            rng.pick(*["Response"] * 9, "response"): rng.pick(
                *["True"] * 8, "False", "true"
            ),
        }
        body = (
            json.dumps(fields) + rng.pick(*[""] * 9, " \n", "}")
            if rng.random() < 0.9
            else rng.choice(RESPONSE_BODIES)
        )
        return row | {
            "kind": "response",
            "request_key": rng.maybe(f"Title+{rng.randint(1, 50)}"),
            "body": body,
        }

    def make_todo_request(request_id):
        verbs = [
            *["add"] * 24,
            *["complete"] * 12,
            *["delete"] * 3,
            "delete_completed",
            "delete_all",
            "ADD",
            "view",
        ]
        return {
            "request_id": request_id,
            "ts": rng.time(),
            "list_id": rng.pick(1, rng.randint(1, 8), rng.randint(1, 60)),
            "verb": rng.choice(verbs),
            "task_no": rng.maybe(rng.randint(0, rng.pick(3, 12, 60))),
            "task_text": rng.choice(TASK_TEXTS),
        }

    def make_translation():
        language = rng.pick(
            "Spanish", "Spanish", "German", "Korean", "german", "French", None
        )
        return {
            "lang": language,
            "term": rng.maybe(f"t{rng.randint(1, 9)}"),
            "gloss": rng.pick("g", "", None),
        }

    senses = [
        {
            "word": word,
            "sense": sense,
            "meaning": rng.pick("plain", 'with "quotes", \\ and\nbreaks', "", None),
            "translations": rng.list_of(make_translation),
        }
        for word in [
            "run",
            "Run",
            "café",
            "ice_cream",
            "well-off",
            "",
            *[f"w{number}" for number in range(130)],
        ]
        for sense in rng.sample(range(1, 6), rng.randint(1, 3))
    ]
    request_ids = {
        *rng.sample(range(-300, 900), 700),
        *[rng.getrandbits(62) for _ in range(50)],
    }
    texts = [None, "", "banana", "bAa", "1 1\n\t\0", "é é ￿ 🙂🙂"]
    return {
        "catalog_feed": rng.with_copies([make_feed_record(seq) for seq in range(400)]),
        "todo_requests": rng.with_copies(
            [make_todo_request(request_id) for request_id in sorted(request_ids)]
        ),
        "lexicon": rng.with_copies(senses),
        "pages": [
            {"page_id": page_id, "html": html} for page_id, html in enumerate(PAGES * 2)
        ],
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    }


def _generate_regional_test_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    sundays = [at("2025-01-05").date() + timedelta(weeks=week) for week in range(20)]
    spend_rows = [
        {
            "line_id": line_id,
            "region_id": rng.randint(1, 12),
            "spend_date": rng.choice(sundays) - timedelta(rng.randint(0, 6)),
            "channel": rng.choice(CHANNELS[:-1]),
            "spend": rng.money(),
        }
        for line_id in range(400)
    ]
    results = [
        {
            "region_id": region_id,
            "week_end": sunday,
            "enrollments": rng.maybe(rng.randint(0, 3)),
        }
        for region_id in range(2, 14)
        for sunday in rng.sample(sundays, 17)
    ]
    return {
        "region_spend": rng.with_copies(spend_rows),
        "region_results": rng.with_copies(results),
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _MessyRandom(seed)
    return (
        _generate_crm_tables(rng)
        | _generate_marketing_tables(rng)
        | _generate_billing_tables(rng)
        | _generate_feed_tables(rng)
        | _generate_regional_test_tables(rng)
    )
