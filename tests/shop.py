"""Small retail dataset covering edge cases. All data, including the malformed request bodies, is synthetic."""

import datetime as dt
import json
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.plans.features_sql import FEATURE_NAMES

FIRST_DATE = dt.date(2015, 10, 6)
NUM_DAYS = 180
LAST_DATE = FIRST_DATE + dt.timedelta(NUM_DAYS - 1)

# State XZ has no SNAP benefit flag in the calendar.
STORES = {"S_2": "XA", "S_10": "XA", "s_2 ": "XB", "*": "XZ"}
ITEMS = {
    "tea": ("DRINK", "FOOD"),
    "Tea": ("DRINK", "FOOD"),
    'pie 12", boxed': ("BAKÉ", "FOOD"),
    "soap\r\nbar": ("WASH", "HOME"),
    "～": ("WASH", "HOME"),
    "\U0001f9fc": ("WASH", "HOME"),
}
SERIES = [
    (store, item) for store in STORES for item in ITEMS if store != "*" or item == "tea"
]

_SCHEMAS = {
    "sell_prices": {
        "store_id": pa.string(),
        "item_id": pa.string(),
        "wm_yr_wk": pa.int64(),
        "sell_price": pa.float64(),
    },
    "sales_feed": {
        "report_id": pa.int64(),
        "reported_at": pa.timestamp("us"),
        "store_id": pa.string(),
        "item_id": pa.string(),
        "date": pa.date32(),
        "sales": pa.int32(),
    },
    "forecast_requests": {
        "request_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "body": pa.string(),
    },
    "saved_models": {
        "model_id": pa.int64(),
        "store_id": pa.string(),
        "cat_id": pa.string(),
        "member": pa.int32(),
        "base_score": pa.float64(),
        "features": pa.list_(pa.string()),
    },
    "model_nodes": {
        "model_id": pa.int64(),
        **dict.fromkeys(("tree", "node", "feature_index"), pa.int32()),
        "threshold": pa.float64(),
        **dict.fromkeys(("left_node", "right_node"), pa.int32()),
        "leaf_value": pa.float64(),
    },
    "lineitem": {
        "l_suppkey": pa.int64(),
        "l_shipdate": pa.timestamp("us"),
        "l_quantity": pa.float64(),
    },
}


def day_to_date(day: int) -> dt.date:
    """Convert a 1-based day number to a date."""
    return FIRST_DATE + dt.timedelta(day - 1)


def day_to_week_key(day: int) -> int:
    """Return the week key for a day number. Weeks start on Saturday, and their keys are not consecutive."""
    return 100 + 3 * ((day + 2) // 7)


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the named input table."""
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMAS[name], row)) for row in rows], pa.schema(_SCHEMAS[name])
    )


def make_sales_table(
    histories: Mapping[tuple[str, str], Sequence[int | None]],
) -> pa.Table:
    """Build the ``sales_wide`` table from daily sales keyed by store and item."""
    id_rows = [
        (f"{item}@{store}", item, *ITEMS[item], store, STORES[store])
        for store, item in histories
    ]
    id_columns = dict(
        zip(
            ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id"),
            zip(*id_rows),
        )
    )
    day_columns = {
        f"d_{day}": pa.array(sales, pa.int32())
        for day, sales in enumerate(zip(*histories.values()), start=1)
    }
    return pa.table(id_columns | day_columns)


def make_sales_histories(
    days: int = NUM_DAYS,
) -> dict[tuple[str, str], list[int | None]]:
    """Generate sales with weekly seasonality at several demand levels.

    Includes all-null, constant, late-starting and discontinued series, and one with a data entry error.
    """
    rng = random.Random(1)
    histories = {}
    for index, key in enumerate(SERIES):
        level = [0.3, 2, 9, 70][index % 4]
        daily_sales = [
            round(rng.gammavariate(4, level * (1 + day % 7) / 16))
            for day in range(NUM_DAYS)
        ]
        histories[key] = [
            None if rng.random() < 0.01 else units for units in daily_sales
        ]
    histories[SERIES[1]] = [None] * NUM_DAYS
    histories[SERIES[4]] = [4] * NUM_DAYS
    histories[SERIES[5]][:150] = [None] * 150
    histories[SERIES[6]][140:] = [None] * (NUM_DAYS - 140)
    histories[SERIES[8]] = [0] * NUM_DAYS
    histories[SERIES[9]][20:70] = [2**31 - 1, *[3] * 49]
    return {key: daily_sales[:days] for key, daily_sales in histories.items()}


def calendar(days: int = NUM_DAYS + 35) -> pa.Table:
    """Build the calendar, with one event listed twice on a day and one that first occurs after the sales history."""
    events = {
        9: ("Fair", None),
        40: ("Fair", "Fair"),
        77: ("Éclipse", "Fair"),
        90: (None, "Derby"),
    }
    events[NUM_DAYS + 3] = ("Brand new", None)
    rows = []
    for day in range(1, days + 1):
        date, (event_1, event_2) = day_to_date(day), events.get(day, (None, None))
        date_parts = {"wday": (day + 2) % 7 + 1, "month": date.month, "year": date.year}
        event_fields = {"event_name_1": event_1, "event_type_1": event_1 and event_1[0]}
        event_fields |= {
            "event_name_2": event_2,
            "event_type_2": event_2 and event_2[0],
        }
        snap_flags = {
            f"snap_x{state}": int(date.day % 3 == index)
            for index, state in enumerate("abc")
        }
        rows.append(
            {
                "date": date,
                "wm_yr_wk": day_to_week_key(day),
                "weekday": f"{date:%A}",
                **date_parts,
                "d": f"d_{day}",
            }
        )
        rows[-1] |= event_fields | snap_flags
    column_types = dict.fromkeys(rows[0], pa.string()) | dict.fromkeys(
        [*date_parts, *snap_flags], pa.int32()
    )
    return pa.Table.from_pylist(
        rows, pa.schema(column_types | {"date": pa.date32(), "wm_yr_wk": pa.int64()})
    )


def prices() -> list[tuple]:
    """Generate price rows with missing weeks, nulls, zeros, duplicates and unmatched keys.

    One series has no prices, and one has only zero prices.
    """
    rng = random.Random(2)
    weeks = sorted({day_to_week_key(day) for day in range(1, NUM_DAYS + 36)})
    rows = [
        (
            *key,
            week,
            rng.choice([None, 0.0, *[1.25 + index, 1.0 + index] * 6]) if index else 0.0,
        )
        for index, key in enumerate(SERIES[:-1])
        for week in weeks
        if rng.random() < 0.85
    ]
    rows += [
        ("S_2", "ghost", weeks[3], 1.0),
        ("closed", "tea", weeks[3], -1.0),
        ("S_2", "tea", 9999, 2.0),
    ]
    rows += rows[::9] + rows[-3:]
    rng.shuffle(rows)
    return rows


def reports() -> list[tuple]:
    """Generate out-of-order sales reports for new days and corrections to past ones.

    Includes tied timestamps, duplicate deliveries and every kind of invalid report.
    """
    rng = random.Random(3)
    noon = dt.datetime(2016, 4, 20, 12)
    days = [
        NUM_DAYS - 130,
        NUM_DAYS - 40,
        NUM_DAYS - 1,
        NUM_DAYS,
        NUM_DAYS + 1,
        NUM_DAYS + 2,
        NUM_DAYS + 9,
    ]
    rows = [
        (
            noon + dt.timedelta(hours=rng.randrange(3)),
            *rng.choice(SERIES[:12]),
            day_to_date(rng.choice(days)),
            index % 30,
        )
        for index in range(150)
    ]
    late_timestamp = noon + dt.timedelta(days=9)
    rows += [
        (late_timestamp, "S_2", item, LAST_DATE, 1) for item in ("TEA", " tea", None)
    ]
    rows += [
        (late_timestamp, "S_2", "tea", date, 1)
        for date in (None, day_to_date(0), day_to_date(NUM_DAYS + 36))
    ]
    rows += [
        (late_timestamp, "S_2", "tea", day_to_date(NUM_DAYS + 20), sales)
        for sales in (None, -1)
    ]
    rows_with_ids = [(2**40 + index, *row) for index, row in enumerate(rows)]
    rows_with_ids += rows_with_ids[::7] + rows_with_ids[-2:]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def body(day: int = NUM_DAYS + 1, **fields: object) -> str:
    """Build the JSON body of a forecast request that starts on the given day number."""
    return json.dumps(
        {"store": "S_2", "cat": "FOOD", "date": str(day_to_date(day)), "horizon": 7}
        | fields
    )


def make_requests(bodies: Sequence[str | None] | None = None) -> list[tuple]:
    """Build forecast request rows, some of them duplicated.

    The default requests overlap, start at the boundaries of the history, or are invalid.
    """
    bodies = bodies or [
        *(
            body(day)
            for day in (
                1,
                2,
                20,
                NUM_DAYS - 3,
                NUM_DAYS + 1,
                NUM_DAYS + 15,
                NUM_DAYS + 40,
                NUM_DAYS + 120,
                NUM_DAYS + 121,
            )
        ),
        body(horizon=20),
        body(NUM_DAYS - 3, dept="DRINK", horizon="012"),
        body(NUM_DAYS - 3, item=" tea\t", horizon=90),
        body(NUM_DAYS - 3, dept="DRINK", item="tea", horizon=1),
        body(store="s_2 ", cat="HOME", item="\U0001f9fc", dept=None),
        body(store="*"),
        body(store="*", cat="HOME"),
        body(dept="WASH"),
        body(item="TEA"),
        body(store="s_2"),
        body(horizon=91),
        body()[:-1],
        None,
    ]
    rows = [
        (request_id, dt.datetime(2016, 4 + request_id % 2, 3), payload)
        for request_id, payload in enumerate(bodies)
    ]
    return rows + rows[::4]


def models() -> tuple[list[tuple], list[tuple]]:
    """Generate model headers and random trees with non-contiguous node IDs.

    Some models reorder features, reference unknown features or match no series.
    """
    rng = random.Random(4)
    model_keys = [
        (None, None, 0),
        ("S_2", "FOOD", 1),
        ("S_2", "FOOD", 2),
        ("S_10", "HOME", 1),
        ("s_2 ", "FOOD", 2),
    ]
    model_keys += [("closed", "FOOD", 1), (None, "FOOD", 1), ("S_10", None, 2)]
    headers, nodes = [], []

    def grow_tree(
        model_id: int, tree: int, feature_names: list[str], node: int, depth: int
    ) -> None:
        if depth == 0 or rng.random() < 0.1:
            nodes.append(
                (model_id, tree, node, -1, 0.0, -1, -1, rng.uniform(-0.35, 0.45))
            )
            return
        feature = rng.choice(
            [
                *feature_names,
                *(
                    name
                    for name in feature_names
                    if name.startswith(("lag", "r", "price", "shelf"))
                ),
            ]
        )
        threshold = rng.choice([-1, 0, 1, 2, 3, 8]) + (
            0 if feature.endswith("_id") else 0.01237
        )
        children = (5 * node + 4, 5 * node + 2)
        nodes.append(
            (
                model_id,
                tree,
                node,
                feature_names.index(feature),
                threshold,
                *children,
                0.0,
            )
        )
        for child in children:
            grow_tree(model_id, tree, feature_names, child, depth - 1)

    for model_id, model_key in enumerate(model_keys, start=2**33):
        feature_names = (
            FEATURE_NAMES
            if model_key[2] == 0
            else rng.sample([*FEATURE_NAMES[3:], "shelf_facings"], 46)
        )
        headers.append((model_id, *model_key, rng.uniform(-0.3, 0.1), feature_names))
        for tree in range(1, rng.randrange(6, 12)):
            grow_tree(model_id, tree, feature_names, 0, 4)
    rng.shuffle(nodes)
    return headers, nodes


def make_order_lines() -> list[tuple]:
    """Build order lines with duplicates, returns, nulls and non-finite quantities."""
    first_ship_date = dt.datetime(2016, 2, 27, 23, 59)
    last_ship_date = dt.datetime(2016, 3, 4)
    quantities = (2.0, 2.0, -1.0, None, float("nan"), float("inf"), float("-inf"))
    other_rows = [
        (2, last_ship_date, None),
        (3, dt.datetime(2016, 3, 1), 5.0),
        (None, dt.datetime(2020, 1, 1), 1.0),
        (4, None, 1.0),
    ]
    return [(1, first_ship_date, quantity) for quantity in quantities] + other_rows


def write(directory: Path, **overrides: pa.Table | None) -> str:
    """Write all input tables to ``directory``. Each override replaces a table, or omits it if ``None``."""
    headers, nodes = models()
    rows_by_table = {
        "sell_prices": prices(),
        "sales_feed": reports(),
        "forecast_requests": make_requests(),
        "lineitem": make_order_lines(),
    }
    tables = {
        name: table(name, rows)
        for name, rows in (
            rows_by_table | {"saved_models": headers, "model_nodes": nodes}
        ).items()
    }
    tables |= {
        "sales_wide": make_sales_table(make_sales_histories()),
        "day_calendar": calendar(),
    } | overrides
    directory.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        if arrow_table is not None:
            pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def append_input_file(directory: str, name: str, rows: Sequence[tuple]) -> None:
    """Append a part file to an input table stored as a directory of Parquet files."""
    table_dir = Path(directory) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        table(name, rows), table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
