"""Sales, cart and retention reports: against their SQL and on a few made-up log lines."""

import datetime as dt

import pytest

from shoprec.plans import recommend, sales

from conftest import assert_same, data_dir, duck

NAMES = ["daily_category_sales", "abandoned_carts", "weekly_retention"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, folder, name):
    d = data_dir(folder)
    assert_same(getattr(sales, name)(spark, d), duck(d), getattr(sales, name.upper() + "_SQL"))


def test_daily_preferences_match_sql(spark):
    d = data_dir("odd")
    assert_same(recommend.weighted_ratings_by_day(spark, d), duck(d), recommend.WEIGHTED_RATINGS_BY_DAY_SQL)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A made-up shop: a cart bought later, one abandoned after an earlier purchase, a line delivered twice."""
    folder = str(tmp_path_factory.mktemp("shop"))

    def line(day, user, action, item, quantity):
        return (f"host - - [{day:02d}/Mar/2026:10:00:00 +0000] 5 {user} GET "
                f"{action}?item_id={item}&quantity={quantity} HTTP/1.1 200 10 - server / agent")

    values = [line(2, 1, "AddtoCart", 7, 1), line(3, 1, "Buy", 7, 2), line(3, 1, "Buy", 7, 2) + "\r",
              line(3, 2, "Buy", 7, 1), line(10, 2, "AddtoCart", 7, 3)]
    tables = {
        "access_lines": ([(i, "access-2026-03-10.log", v) for i, v in enumerate(values)],
                         "line_id long, log_file string, value string"),
        "products": ([(7, "Lamp", 2.5, " Home ")], "product_id long, name string, price double, category string"),
        "shoppers": ([(u, "u", "n", "f", "a", f" u{u}@example.org ", None) for u in (1, 2)],
                     "shopper_id long, username string, name string, sex string, address string, mail string, birthdate date"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reports_on_known_lines(spark, shop):
    sold = [tuple(r) for r in sales.daily_category_sales(spark, shop).collect()]
    assert sold == [(dt.date(2026, 3, 3), "home", 2, 2, 3, 7.5)]
    carts = [(r.user_id, r.item_id, r.quantity, r.product, r.mail) for r in sales.abandoned_carts(spark, shop).collect()]
    assert carts == [(2, 7, 3, "Lamp", "u2@example.org")]
    kept = sorted(tuple(r) for r in sales.weekly_retention(spark, shop).collect())
    assert kept == [(dt.date(2026, 3, 2), dt.date(2026, 3, 2), 2, 2, 1.0), (dt.date(2026, 3, 2), dt.date(2026, 3, 9), 2, 1, 0.5)]
