"""Tests that weekly prices are packed into arrays without comparing each row against every calendar week."""

import re

from shelfcast.operators.series import pack_prices
from tests.compare import get_physical_plan


def test_pack_prices_uses_narrow_pivot_for_a_year_of_prices(spark, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    weeks = [*range(100, 130), *range(200, 230)]
    rows = [
        ("S", "tea", week, week / 4)
        for week in range(90, 240)
        if week % 7 and not 110 < week < 126
    ]
    prices_df = spark.createDataFrame(
        rows * 2, "store_id string, item_id string, wm_yr_wk bigint, sell_price double"
    )
    packed_df = pack_prices(prices_df, weeks)
    price_by_week = {week: price for _, _, week, price in rows}
    assert (
        0
        < len(set(re.findall(r"slot#\w+ = (\d+)", get_physical_plan(packed_df))))
        <= len(weeks) / 4
    )
    assert [row.prices for row in packed_df.collect()] == [
        [price_by_week.get(week) for week in weeks]
    ]
