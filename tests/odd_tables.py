"""Small edge-case datasets for every feed. All names, addresses and malformed lines are synthetic test data.

Each feed is skewed, with a third of its rows on one hot key. Timestamps cluster around window boundaries and timeouts,
repeat, and arrive up to an hour late, with a few outliers in 1969, 1970 and the far future. Every nullable column
contains nulls, and some rows are duplicated.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MIDNIGHT_MS = 1_715_990_400_000
USERS = [
    "probe",
    "ana",
    "Ana",
    "ana ",
    "",
    "e\u0301",
    "\u00e9",
    "\U0001f600",
    "\uff5e",
    ",a,,b,,",
    ",,",
    None,
]
URLS = [
    "/checkout",
    "/basket",
    "/item?sku=1",
    "/item?sku=2",
    "",
    ", x",
    'a"b\\c\r\n:d',
    "\U0001f600",
    "\uff5e",
    None,
]
ACTIONS = ["add", "purchase", "open", "ADD", None]
TIMESTAMP = pa.timestamp("us", "UTC")
COLUMN_TYPES = {
    **dict.fromkeys(["seq", "rule_id", "transition_id"], pa.int64()),
    **dict.fromkeys(["ts", "arrived_at", "effective_ts"], pa.timestamp("ms", "UTC")),
    "price_cents": pa.int32(),
}


def write_table(path, columns, rows):
    """Write tuples as Parquet. Types are looked up by column name, and timestamps are given in epoch milliseconds."""
    arrays = {}
    for index, name in enumerate(columns.split()):
        array = pa.array(
            [row[index] for row in rows], COLUMN_TYPES.get(name, pa.string())
        )
        arrays[name] = (
            array.cast(TIMESTAMP) if pa.types.is_timestamp(array.type) else array
        )
    pq.write_table(pa.table(arrays), path)


def write_edge_case_tables(
    output_dir, seed=7, rows=360, start_ms=MIDNIGHT_MS - 1_820_000
):
    rng = random.Random(seed)
    outlier_timestamps = {
        rows // 9: -1,
        rows // 2: start_ms // 1_000,
        rows * 8 // 9: 2 * start_ms,
    }

    def sample_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def get_arrival_ts(index):
        """Return the row's arrival time. Rows arrive in six 30-second bursts, 15 minutes apart."""
        burst, offset = divmod(index * 6, rows)
        return start_ms + burst * 900_000 + offset * 30 // rows * 1_000

    def make_ts(index):
        if index in outlier_timestamps:
            return outlier_timestamps[index]
        lateness_ms = rng.choices(
            [0, 1, -1, 5_000, 10_000, 900_000, 3_600_000], [50, 10, 10, 12, 10, 4, 0.3]
        )[0]
        return None if rng.random() < 0.03 else get_arrival_ts(index) - lateness_ms

    def make_order_id():
        return sample_skewed(
            "o-hot", [*(f"o-{number}" for number in range(rows // 12)), "O-1", "", None]
        )

    def make_click_line(index):
        user = sample_skewed("guest", ["ana", "", "\u00a0ana", "\U0001f600"])
        millis = make_ts(index) or -1
        valid = [
            f"{user}, /start, {millis}",
            f"\t{user} ,,\x01{millis:+d} ,more",
            f"{user},/basket,{millis}",
        ]
        invalid = [
            "",
            "a;b;1",
            "a,b",
            "a,b,",
            "a,b,1.5",
            "a,b,12345678901234",
            "a,b,\u0661",
            "a,b,c,1",
            "a,b,1\u00a0",
        ]
        return (
            "early, /start, -1"
            if index == 0
            else rng.choice(invalid if rng.random() < 0.1 else valid)
        )

    def write_feed(name, columns, make_row):
        records = []
        for index in range(rows):
            records.append(
                records[-1] if records and rng.random() < 0.05 else make_row(index)
            )
        seqs = [-(2**63), *(index**3 - 1_000 for index in range(rows - 2)), 2**63 - 1]
        records_with_seq = [(seq, *row) for seq, row in zip(seqs, records)]
        rng.shuffle(records_with_seq)
        write_table(
            Path(output_dir) / f"{name}.parquet", f"seq {columns}", records_with_seq
        )

    def make_user_id():
        return sample_skewed("guest", USERS)

    def make_login_event(index):
        ip = sample_skewed(
            "192.0.2.1", [f"198.51.100.{number}" for number in range(40)] + [None]
        )
        return (
            make_user_id(),
            ip,
            rng.choice(["fail"] * 7 + ["success", "locked", "FAIL", None]),
            make_ts(index),
        )

    def make_order_event(index):
        return (
            make_user_id(),
            make_order_id(),
            rng.choice(["create"] * 4 + ["pay"] * 3 + ["edit", "pay ", None]),
            make_ts(index),
        )

    def make_price_offer(_):
        price = rng.choice(
            [
                rng.randrange(-30, 400),
                199,
                0,
                2**31 - 1,
                -(2**31),
                None,
                rng.randrange(900),
            ]
        )
        return (
            sample_skewed("k1", ["k2", "K1", "", None]),
            price,
            rng.choice(["s1", "s2", "", None]),
        )

    write_feed(
        "page_views",
        "user_id url ts arrived_at",
        lambda i: (
            make_user_id(),
            sample_skewed("/start", URLS),
            make_ts(i),
            get_arrival_ts(i),
        ),
    )
    write_feed("click_lines", "line", lambda i: (make_click_line(i),))
    write_feed("login_events", "user_id ip event_type ts", make_login_event)
    write_feed("order_events", "user_id order_id event_type ts", make_order_event)
    write_feed(
        "app_payments",
        "order_id channel ts",
        lambda i: (make_order_id(), rng.choice(["web", None]), make_ts(i)),
    )
    statuses = ["settled", "declined", None]
    write_feed(
        "provider_payments",
        "order_id channel status ts",
        lambda i: (make_order_id(), "p", rng.choice(statuses), make_ts(i)),
    )
    write_feed(
        "user_actions",
        "user_id action ts",
        lambda i: (make_user_id(), sample_skewed("inspect", ACTIONS), make_ts(i)),
    )
    write_feed("price_offers", "sku price_cents seller", make_price_offer)

    words = ["the", "the", "the", "", "The", "a\tb", "\u00a0", "end."]
    lines = [(" ".join(rng.choices(words, k=rng.randrange(8))),) for _ in range(rows)]
    write_table(
        Path(output_dir) / "text_lines.parquet",
        "line",
        [*lines, ("   ",)] if rows else [],
    )

    rules = [
        (5, "inspect", "inspect", start_ms + 10_000),
        (2, "add", "inspect", start_ms + 905_000),
        (3, "inspect", "purchase", start_ms + 905_000),
        (4, "inspect", None, start_ms + 1_810_000),
        (1, "inspect", "inspect", start_ms + 2_700_000),
        (6, "open", "add", start_ms + 99_000_000),
    ]
    write_table(
        Path(output_dir) / "action_rules.parquet",
        "rule_id action1 action2 effective_ts",
        rules if rows else [],
    )

    # The parity machine's state depends on its full history, so each slice's result depends on all earlier slices.
    transitions = [
        (1, "twice", "start", "fail", "once"),
        (3, "twice", "once", "fail", "start"),
        (2, "twice", "once", "fail", "alert"),
        (4, "twice", "once", "locked", "stuck"),
        (5, "parity", "start", "fail", "odd"),
        (6, "parity", "odd", "success", "alert"),
        (7, "parity", "odd", "locked", "odd"),
        (8, "parity", "odd", "FAIL", "odd"),
        (9, "unreachable", "elsewhere", "fail", "alert"),
    ]
    columns = "transition_id machine from_state symbol to_state"
    write_table(
        Path(output_dir) / "login_transitions.parquet",
        columns,
        transitions if rows else [],
    )
