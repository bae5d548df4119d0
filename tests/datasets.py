"""Small input datasets for the tests. All rows, including the malformed ones, are synthetic."""

import itertools
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandcast.sources.schemas import INPUTS, SALES_COLUMNS

NAN, INF = math.nan, math.inf
MAX_ID = 2**63 - 1
HEADER = ",".join(SALES_COLUMNS)


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_file(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, INPUTS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table, leaving those missing from ``tables`` empty."""
    for table_name in INPUTS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


# Small enough to verify by hand. After its label, each sale lists month, shop, item, price and count.
WORKED_EXAMPLE = {
    "item_categories": [
        (0, "Games - PS4"),
        (1, "Books - Audio - Digital"),
        (2, "Gifts"),
        (3, "Add-ons"),
    ],
    "item_catalog": [(0, "a", 0), (1, "b", 0), (2, "c", 1), (3, "d", 0), (4, "e", 2)],
    "shops": [(0, "Omsk Mall"), (1, "Nizhny Novgorod Centre"), (2, "Online")],
    "forecast_requests": [(0, 0, 0), (1, 1, 1), (2, 1, 3), (3, 2, 4)],
    "daily_sales": [
        ("first price donor", 4, 0, 0, 100, 1),
        ("second price donor", 4, 0, 0, 300, 2),
        ("negative price", 4, 0, 0, -1, 1),
        ("return", 5, 0, 0, 200, -1),
        ("above the clip", 32, 0, 0, 400, 25),
        ("above one byte", 33, 0, 0, 500, 260),
        ("first kept sale of the shop", 33, 1, 1, 60, 3),
        ("at the price limit", 0, 1, 1, 100000, 1),
        ("at the count limit", 1, 1, 2, 50, 1000),
        ("item not requested", 28, 0, 2, 80, 5),
        ("requested, but not as a pair", 33, 0, 1, 120, 2),
    ],
}

EDGE_CASE_TEXTS = [
    "plain",
    "plain",
    "Plain",
    " padded ",
    " ",
    "",
    "",
    None,
    'a "quoted", word',
    '"',
    '""',
    "back\\slash\\",
    'slash\\"quote',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\n",
    "blank\n\nline",
    "#hash",
    "NaN",
    "null",
    "tab\tand\N{LINE SEPARATOR}more",
    "\N{WRAPPED PRESENT} e\N{COMBINING ACUTE ACCENT}",
    "long " * 3000,
]

EDGE_CASE_FILES = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    HEADER,
    f"\N{BYTE ORDER MARK}{HEADER}\r\n01.01.2021,0,1,2,3.5,1\r\n\r\n,,,,,\r\n x ,-0,007,-2,NaN,-1.25",
    f"{HEADER}\n{HEADER}\nd,0,1,2,3\nd,0,1,2,3,5,4\n \nd,0,1,2,3,1\r",
    f"{HEADER}\nd,2147483648,1,2,3,1\nd,2147483647,{MAX_ID},{-MAX_ID - 1},3,1\nd,0,{MAX_ID + 1},2,3,1\n",
    f"{HEADER}\nd,1.0,1,2,3,1\nd,+1,1,2,3,1\nd,1, 1,2,3,1\nd,NaN,1,2,3,1\nd,\N{ARABIC-INDIC DIGIT ONE},1,2,3,1",
    f"{HEADER}\nd,1,1,2,3.,1\nd,1,1,2,.5,1\nd,1,1,2,1e3,1\nd,1,1,2,nan,1\nd,1,1,2,Infinity,1\nd,1,1,2,{'9' * 400},1",
    f'{HEADER}\n"a,b",1,1,2,3,1\n"a",1,1,2,3,1\nd,34,1,2,3,1\nd,1,1,2,100000,1\nd,1,1,2,-3,0',
    "note,item_cnt_day,item_price,item_id,shop_id,date_block_num,sale_date,note\nx,2,9.5,3,4,5,d,y",
    f"{HEADER},shop_id\nd,0,1,2,3,1,1",
    f"{HEADER.replace('item_id', 'shop_id')}\nd,0,1,2,3,1",
    f"{HEADER.replace('item_id', 'ITEM_ID')}\nd,0,1,2,3,1",
    f"\n{HEADER}\nd,0,1,2,3,1",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, NaN, infinities, extreme IDs, unmatched keys, duplicates and adversarial text."""
    rng = random.Random(7)
    shop_names = [
        "Oslo One",
        "Oslo One",
        " Lead",
        "Solo",
        "oslo Two",
        "Oslo\N{NO-BREAK SPACE}x y",
        None,
        "",
    ]
    shops = list(zip([1, 2, 3, 300, MAX_ID, -4, 7, 8], shop_names))
    category_names = [
        "A - b",
        "A - b",
        "A - \N{WRAPPED PRESENT}",
        "A - \N{FULLWIDTH LATIN CAPITAL LETTER X}",
        "B - c - d",
        "B - - c",
        "Lone",
        " - x",
        "y - ",
        "A \N{EN DASH} b",
        None,
    ]
    categories = list(enumerate(category_names))
    item_ids = [MAX_ID, MAX_ID - 1, -1, 70000, *range(len(EDGE_CASE_TEXTS) - 4)]
    category_ids = [*range(len(categories)), None, 2**40]
    items = list(zip(item_ids, EDGE_CASE_TEXTS, itertools.cycle(category_ids)))
    edge_case_dates = [
        None,
        "",
        "31.02.2022",
        "29.02.2024",
        "1.1.2021",
        "01.01.2021\n",
        "01.01.1899",
        "31.12.9999",
        'a,"b',
    ]

    def maybe_corrupt(value: object, edge_cases: Sequence[object]) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def generate_sale(sold_item_ids: Sequence[int]) -> tuple:
        month = rng.choice([0, 5, 17, 21, *range(26, 34)])
        return (
            maybe_corrupt(
                f"0{rng.randint(1, 2)}.{month % 12 + 1:02d}.{2021 + month // 12}",
                edge_case_dates,
            ),
            maybe_corrupt(month, [None, -1, 34, 2**31 - 1, 0, 33]),
            maybe_corrupt(rng.choice([1, 1, 1, 2, 3, 300, MAX_ID, -4, 7]), [None, 999]),
            maybe_corrupt(rng.choice([*sold_item_ids, *[0] * 10]), [None, 555]),
            maybe_corrupt(
                rng.randint(-2, 30) * 12.5,
                [None, NAN, INF, -INF, 0.0, -0.0, 100000.0, 99999.5, 1e39],
            ),
            maybe_corrupt(
                rng.choice([1, 1, 1, 2, 7, 0.25]),
                [None, NAN, INF, -INF, 0.0, 0.0, -1.0, 1000.0, 999.5, 300.0],
            ),
        )

    sales = [generate_sale(item_ids[:-5]) for _ in range(700)]
    only_in_last_month = ("01.10.2023", 33, 2, 777, 5.0, 2.0)
    only_zero_units = ("01.03.2021", 2, 2, 778, -5.0, 0.0)
    sales += [
        *sales[:40],
        (None,) * 6,
        (None,) * 6,
        only_in_last_month,
        only_zero_units,
    ]
    pairs = [
        (rng.choice([1, 2, MAX_ID, 8, 404]), rng.choice([*item_ids[::2], 555, 404]))
        for _ in range(60)
    ]
    requests = [(n**9 - 5, *pair) for n, pair in enumerate(pairs)]
    placeholders = [0.5, 0.5, 0.0, 20.0, None, NAN, -0.1, 20.5, INF]
    template = [(request[0], rng.choice(placeholders)) for request in requests[3:]] + [
        (-77, 0.5),
        (-78, None),
    ]
    midnight = datetime(2023, 11, 2)
    late_sales = [
        (
            n,
            midnight + timedelta(days=n % 14, microseconds=-(n % 2)),
            *generate_sale(item_ids),
        )
        for n in range(120)
    ]
    next_month_sales = [
        (day, maybe_corrupt(34, [None, 33]), *rest)
        for day, _, *rest in (generate_sale(item_ids) for _ in range(150))
    ]
    return {
        "daily_sales": sales,
        "next_month_sales": next_month_sales + next_month_sales[:9],
        "delivered_submission": template,
        "item_catalog": items,
        "item_categories": categories,
        "shops": shops,
        "forecast_requests": requests,
        "submission_template": template,
        "late_sales": late_sales + late_sales[::5] + late_sales[::10],
        "sales_files": [
            (n, "upload.csv", text)
            for n, text in enumerate(EDGE_CASE_FILES + EDGE_CASE_FILES[4:5])
        ],
    }
