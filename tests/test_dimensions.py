"""Tests for surrogate key assignment and table constraints."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import coalesce, length, lit
from pyspark.sql.types import StructType

from orderlake.functions.keys import KEYS_PER_HASH, hash_bucket
from orderlake.operators import constraints, dimensions
from orderlake.operators.constraints import ConstraintViolation, TableSpec
from orderlake.operators.dimensions import Dimension
from orderlake.orders.added_fields import AddedFields
from orderlake.orders.star import DIMENSIONS, FACT_TABLE, build_star, fact_sales
from orderlake.schemas import SILVER
from tests.support import create_df, july, order, values, write_rows
from tests.work import measured_work

COLOUR_DIMENSION = Dimension(
    "dim_colour", "colour_key", {"name": "colour"}, lambda: {"n": length("name")}
)

CHANNEL_FIELDS = AddedFields(dimensional=("channel",))
EDGE_CASE_ORDERS = [
    *[order("twice", customer_id="web", channel="web")] * 2,
    *(order("priced", unit_price=price) for price in (0.0, -0.0, float("nan"), None)),
    *(
        order("named", july(1), customer_id=name, channel=name)
        for name in ("Web", "", None)
    ),
    order(None, None, product_id=None),
    {},
]


def create_colours_df(spark, *names):
    return create_df(spark, "colour string", [(name,) for name in names])


@pytest.fixture
def colliding_hash(monkeypatch):
    """Force hash collisions between names of the same length."""

    def hash_by_length(column):
        return coalesce(length(column), lit(0)).cast("long") * KEYS_PER_HASH

    monkeypatch.setattr(dimensions, "surrogate_key", hash_by_length)


def test_members_match_exactly_and_keys_are_stable_when_dimension_grows(spark):
    names = ["red", "Red", "red ", "", None, "ré", "re\u0301"]
    dim_rows = values(
        dimensions.build_dimension(
            create_colours_df(spark, *names, *names), COLOUR_DIMENSION
        )
    )
    assert len({key for key, *_ in dim_rows}) == len(dim_rows) == len(names)
    assert all(key >= 0 for key, *_ in dim_rows)
    extended_df = dimensions.build_dimension(
        create_colours_df(spark, "blue", *names).repartition(3), COLOUR_DIMENSION
    )
    assert set(dim_rows) < set(values(extended_df))


def test_nan_and_signed_zero_prices_resolve_to_surrogate_keys(spark):
    price_dimension = Dimension("dim_price", "price_key", {"price": "price"})
    prices_df = create_df(
        spark, "price double", [(0.0,), (-0.0,), (float("nan"),), (-float("nan"),)]
    )
    tables = {
        price_dimension.name: dimensions.build_dimension(prices_df, price_dimension)
    }
    expected = sorted(values(tables[price_dimension.name], "price_key") * 2)
    assert len(expected) == 4
    assert (
        values(
            dimensions.derive_keys(prices_df, [price_dimension], tables), "price_key"
        )
        == expected
    )
    assert (
        values(
            dimensions.lookup_keys(prices_df, [price_dimension], tables, "price"),
            "price_key",
        )
        == expected
    )


def test_members_with_colliding_hashes_get_unique_keys(spark, colliding_hash):
    colours_df = create_colours_df(spark, "tan", "red", "blue", "red", "", None)
    dim_df = dimensions.build_dimension(colours_df, COLOUR_DIMENSION)
    expected = [(0, None), (1, ""), (48, "red"), (49, "tan"), (64, "blue")]
    assert values(dim_df, "colour_key", "name") == expected
    keyed_df = dimensions.derive_keys(
        colours_df, [COLOUR_DIMENSION], {COLOUR_DIMENSION.name: dim_df}
    )
    assert values(keyed_df, "colour_key", "colour") == sorted([*expected, (48, "red")])


@pytest.mark.parametrize(
    "rows, collide", [(EDGE_CASE_ORDERS, False), (EDGE_CASE_ORDERS, True), ([], False)]
)
def test_star_schema_keys_match_independently_built_dimensions(
    spark, monkeypatch, rows, collide
):
    if collide:
        monkeypatch.setattr(
            dimensions,
            "surrogate_key",
            lambda *cols: hash_bucket(2, *cols) * KEYS_PER_HASH,
        )
    silver_df = create_df(spark, CHANNEL_FIELDS.widen(SILVER), rows)
    all_dimensions = [*DIMENSIONS, *CHANNEL_FIELDS.dimensions]
    expected = {
        dim.name: dimensions.build_dimension(silver_df, dim) for dim in all_dimensions
    }
    expected[FACT_TABLE] = fact_sales(silver_df, expected, CHANNEL_FIELDS)
    star = build_star(silver_df, CHANNEL_FIELDS)
    assert list(star) == list(expected)
    for name, expected_df in expected.items():
        assert star[name].dtypes == expected_df.dtypes
        assert repr(values(star[name])) == repr(values(expected_df))


def test_star_schema_dimensions_are_built_in_single_scan(spark, tmp_path):
    path = tmp_path / "silver.parquet"
    orders = [order(str(n)) for n in range(1000)]
    write_rows(path, CHANNEL_FIELDS.widen(SILVER), orders)
    with measured_work(spark, tmp_path) as metrics:
        build_star(spark.read.parquet(str(path)), CHANNEL_FIELDS)
    assert len(orders) <= metrics["rows_read"] < 2 * len(orders)


def test_new_members_get_keys_above_existing_keys(spark, colliding_hash):
    existing_df = create_df(
        spark, "colour_key long, name string", [(48, None), (50, "blue"), (50, "blue")]
    )
    new_df = dimensions.missing_members(
        create_colours_df(spark, "red", "tan", "blue", None),
        COLOUR_DIMENSION,
        existing_df,
    )
    assert values(new_df) == [(51, "red", 3), (52, "tan", 3)]


def test_new_member_raises_on_possible_key_collision(spark, colliding_hash):
    existing_df = create_df(
        spark, "colour_key long, name string", [(63, "blue"), (64, "green")]
    )
    with pytest.raises(SparkRuntimeException, match="would collide"):
        dimensions.missing_members(
            create_colours_df(spark, "red"), COLOUR_DIMENSION, existing_df
        ).collect()


def test_detects_all_constraint_violation_types(spark):
    shop_ddl = "shop_id int, code string"
    visit_ddl_template = "visit_id int, shop_id int, spent {}"
    specs = [
        TableSpec(
            "shop",
            StructType.fromDDL(shop_ddl),
            "shop_id",
            ["code"],
            ["code"],
            {"code": 2},
        ),
        TableSpec(
            "visit",
            StructType.fromDDL(visit_ddl_template.format("decimal(4,2)")),
            "visit_id",
            foreign_keys={"shop_id": "shop"},
        ),
    ]

    def create_tables(shops, visits):
        unrounded_ddl = visit_ddl_template.format("double")
        return {
            "shop": create_df(spark, shop_ddl, shops),
            "visit": create_df(spark, unrounded_ddl, visits),
        }

    constraints.enforce(
        create_tables([(1, "🎁🎁"), (2, "")], [(1, 1, 99.994), (2, None, None)]), specs
    )
    invalid_tables = create_tables(
        [(1, "ab"), (1, "ab"), (2, None), (3, None), (4, "ab ")],
        [(None, 1, 99.995), (None, 9, float("nan")), (3, 9, 1.0), (4, 8, 1.0)],
    )
    with pytest.raises(
        ConstraintViolation, match="shop.code fails check_bounds"
    ) as exc_info:
        constraints.enforce(invalid_tables, specs)
    assert list(map(tuple, exc_info.value.findings)) == [
        ("shop", "code", "check_bounds", 1),
        ("shop", "code", "check_not_null", 2),
        ("shop", "code", "check_unique", 1),
        ("shop", "shop_id", "check_unique", 1),
        ("visit", "shop_id", "check_references", 3),
        ("visit", "spent", "check_bounds", 2),
        ("visit", "visit_id", "check_not_null", 2),
    ]
