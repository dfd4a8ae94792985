"""Tests for name parsing and label encoding. All names are synthetic."""

import pytest
from pyspark.sql import functions as F

from salescast.functions import text
from salescast.operators.dimensions import (
    INTENDED_PATCHES,
    encode_items,
    code_shops,
    parse_categories,
)
from salescast.operators.encoding import Vectorizer, label_encode
from salescast.sources import schemas
from salescast.sources.workspace import create_local_df
from tests.support import to_sorted_tuples


def test_parses_and_encodes_shop_city_and_type(spark):
    expected = {
        '!Омск ТЦ "Луч" 12': ("омск тц луч", "омск", "тц", 4, 5),
        'Уфа МТРЦ "Мир"': ("уфа мтрц мир", "уфа", "мтрц", 6, 1),
        "Н.Новгород ТРК 5 Звезд": ("нновгород трк  звезд", "нновгород", "трк", 3, 3),
        "Тула ТЦ при ТРЦ": ("тула тц при трц", "тула", "трц", 5, 4),
        "Вятка 40м²": ("вятка м²", "вятка", "тк", 2, 2),
        "Веб-склад": ("вебсклад", "вебсклад", "NO_DATA", 1, 0),
        "123": ("", "", "NO_DATA", 0, 0),
        None: (None,) * 5,
    }
    shops = create_local_df(spark, enumerate(expected), schemas.to_ddl(schemas.SHOPS))
    assert [row[1:] for row in to_sorted_tuples(code_shops(shops))] == list(
        expected.values()
    )


CATEGORIES = [
    (1, "Книги - Атласы"),
    (2, "Сувениры"),
    (3, "Звук - Hi-Fi"),
    (4, "Разное -"),
    (26, "Игры Ретро"),
    (32, "Карты оплаты онлайн"),
    (81, "Чистые диски"),
]


@pytest.fixture
def categories(spark):
    return create_local_df(spark, CATEGORIES, schemas.to_ddl(schemas.CATEGORIES))


def test_category_names_split_into_type_and_subtype(categories):
    assert [row[3:] for row in to_sorted_tuples(parse_categories(categories))] == [
        ("Книги", "Атласы"),
        ("Сувениры", "Сувениры"),
        ("Звук", "Hi"),
        ("Разное", ""),
        ("Игры Ретро", "Игры Ретро"),
        ("Карты оплаты", "онлайн"),
        ("Чистые диски", "Чистые диски"),
    ]


def test_intended_patches_split_additional_categories(categories):
    assert [
        row[3:]
        for row in to_sorted_tuples(parse_categories(categories, INTENDED_PATCHES))
    ][4:] == [
        ("Игры", "Ретро"),
        ("Карты оплаты", "онлайн"),
        ("Чистые", "диски"),
    ]


def test_categories_without_items_are_not_encoded(spark, categories):
    rows = [(0, "a", 2), (1, "b", 1), (2, "c", None), (3, "d", 404)]
    encoded = encode_items(
        create_local_df(spark, rows, schemas.to_ddl(schemas.ITEMS)), categories
    )
    assert [row[3:] for row in to_sorted_tuples(encoded)] == [
        (1, 1),
        (0, 0),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize("small", [0, 1000], ids=["as a table", "as a list"])
def test_label_encode_uses_code_point_order_for_any_vocabulary_size(spark, small):
    labels = [
        "",
        "10",
        "2",
        "Z",
        "a",
        "Ё",
        "я",
        "Ｚ",
        "𝐙",
        *(f"n{i}" for i in range(300)),
    ]
    rows = [(label, label[:1]) for label in labels] * 2 + [(None, "a")]
    df = create_local_df(spark, rows, "whole string, initial string").repartition(5)
    encoded = label_encode(
        df, {"whole": "whole_code", "initial": "initial_code"}, small=small
    )
    label_vocab = sorted(labels)
    initial_vocab = sorted({label[:1] for label in labels})
    actual = to_sorted_tuples(encoded)
    assert len(actual) == len(rows)
    for whole, initial, whole_code, initial_code in actual:
        assert whole_code == (None if whole is None else label_vocab.index(whole))
        assert initial_code == initial_vocab.index(initial)


def test_strip_space_handles_long_internal_whitespace(spark):
    name = F.concat(F.lit("  a"), F.repeat(F.lit(" "), 500_000), F.lit("b\t"))
    assert spark.range(1).select(F.length(text.strip_space(name))).first()[0] == 500_002


def test_vectorizer_omits_zeros_nulls_and_unseen_categories(spark):
    schema = "shop_id bigint, item_id bigint, city string"
    train_df = create_local_df(
        spark, [(1, 1, "омск"), (1, 1, ""), (1, 1, None)], schema
    )
    test_df = create_local_df(spark, [(0, None, "уфа"), (3, 9, "омск")], schema)
    vectors = Vectorizer.fit(train_df, ["shop_id", "item_id"], ["city"]).transform(
        test_df
    )
    assert [row[3:] for row in to_sorted_tuples(vectors)] == [
        (4, [], []),
        (4, [1, 2, 3], [1.0, 9.0, 3.0]),
    ]
