"""Small input tables covering edge cases. All names and values are synthetic."""

import random
from datetime import date, datetime, timedelta

from salescast.sources.schemas import MONTHLY
from tests.support import NAN, write_table

HUGE_ID = 2**53 + 1

SHOP_NAMES = [
    '!Омск ТЦ "Луч" 12',
    "омск тц «ЛУЧ»",
    'Уфа МТРЦ "Мир"',
    "Н.Новгород ТРК 5 Звезд",
    "Тула ТЦ при ТРЦ",
    "Вятка 40м²",
    "Веб-склад",
    "123",
    "",
    None,
    "\tЙошкар\u00a0Ола ４２ ТК_1\u00a0 ",
    "И\u0306ошкар Ｚ𝐙 🎁",
]

CATEGORY_NAMES = {
    1: "Книги - Атласы",
    2: "Сувениры",
    3: "Звук - Hi-Fi",
    4: "Разное -",
    5: "- Без типа",
    6: None,
    7: " книги\u00a0-\tАтласы\u00a0",
    8: "Архив – без товаров",
    26: "Игры Ретро",
    32: "Карты оплаты онлайн, Карты оплаты в кассе",
    33: "Карты оплаты прочие",
    81: "Чистые диски",
}

ITEM_NAMES = [
    *(
        "Чай 100",
        "ЧАЙ!",
        "NA",
        "",
        None,
        " a ",
        "#1",
        '7" \\',
        'a,"b"',
        "x\ry",
        "x\r\ny",
        "x\ny",
    ),
    *("\\", '""', "½ л", "𝐙", "Ｚ", "я" * 5000, "null", "\ufeffметка"),
]

SHOP_IDS = [32, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, -5]
ITEM_IDS = [2973, HUGE_ID, *range(28)]
FEATURES_SCHEMA = {
    **MONTHLY,
    "rating": "double",
    "stock": "int",
    "constant": "int",
    "blank": "double",
}


def random_sale(rng: random.Random) -> tuple:
    """Generate a sale. A hot key gets a third of sales; items 20-27 stop selling or never sell."""
    if rng.random() < 1 / 3:
        month, shop_id, item_id = 4, 32, 2973
    else:
        month = rng.choice([-1, 0, 4, 20, 21, 30, 31, 32, 32, 33, 33, 34, None])
        shop_id = rng.choice([*SHOP_IDS[:9], -5, 99, None])
        item_id = rng.choice([*ITEM_IDS[: 26 if (month or 0) < 21 else 22], 777, None])
    sale_date = rng.choice(
        [None, *(date(2023, 10, 1) + timedelta(i) for i in range(12))]
    )
    edge_prices = [None, NAN, 0.0, -1.0, -1.0, -99.5, 299_999.5, 300_000.0, 310_000.0]
    price = rng.choice(edge_prices) if rng.random() < 0.2 else rng.randrange(1, 900) / 4
    edge_quantities = [None, NAN, 0.0, -1.0, -1.0, -2.0, 30.0, 1001.0, 1002.0]
    quantity = (
        rng.choice(edge_quantities) if rng.random() < 0.2 else rng.choice([1.0, 2.0])
    )
    return sale_date, month, shop_id, item_id, price, quantity


def write_edge_case_tables(output_dir, seed: int = 0) -> str:
    rng = random.Random(seed)
    sales = [random_sale(rng) for _ in range(1500)]
    net_zero_sales = [
        (date(2023, 2, 1), 25, 1, 23, 5.0, 1.0),
        (date(2023, 3, 1), 26, 2, 23, 5.0, -1.0),
    ]
    write_table(output_dir, "sales_train", sales + sales[:50] + net_zero_sales)
    write_table(output_dir, "shops", zip(SHOP_IDS, SHOP_NAMES))
    write_table(output_dir, "item_categories", CATEGORY_NAMES.items())

    category_ids = [
        category_id for category_id in CATEGORY_NAMES if category_id != 8
    ] + [None, 404]
    items = zip(ITEM_IDS, ITEM_NAMES * 2, category_ids * 3)
    write_table(output_dir, "item_catalog", items)

    shops, items = [*SHOP_IDS, 99, 404, None], [*ITEM_IDS, 777, 404, None]
    requests = [(i, rng.choice(shops), rng.choice(items)) for i in range(400)]
    write_table(
        output_dir, "forecast_requests", [*requests, (400, 0, 0), (HUGE_ID, None, None)]
    )
    write_table(
        output_dir, "sample_submission", [(i,) for i in (HUGE_ID, *range(410, 4, -1))]
    )

    timestamps = [datetime(2023, 11, 1) + timedelta(microseconds=i) for i in range(3)]
    record_ids = [0] * 60 + list(range(120))
    versions = zip(rng.choices(record_ids, k=500), rng.choices(timestamps, k=500))
    late_sales = [(*version, *random_sale(rng)) for version in versions]
    write_table(output_dir, "late_sales", late_sales + late_sales[:20])

    features = []
    for _ in range(1200):
        stock = rng.randrange(12)
        month = rng.choice([*range(28, 36), None])
        label = (
            None
            if month == 34
            else rng.choice([*[2.5 * stock + rng.random()] * 9, NAN])
        )
        rating = rng.choice([None, NAN, 3.5, 4.0, 4.5])
        keys = month, rng.choice(shops), rng.choice(items)
        features.append(
            (*keys, label, rating, rng.choice([*[stock] * 9, None]), 3, None)
        )
    write_table(
        output_dir, "monthly_features", features + features[:30], FEATURES_SCHEMA
    )
    return str(output_dir)
