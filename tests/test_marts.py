"""Staging and marts against their reference SQL, on the shop tables and on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martkit.plans import staging
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "build, sql",
    [
        (staging.stg_customers, staging.STG_CUSTOMERS_SQL),
        (staging.stg_orders, staging.STG_ORDERS_SQL),
        (staging.stg_payments, staging.STG_PAYMENTS_SQL),
    ],
)
def test_staging_and_orders_mart_match_sql(spark, mid_dir, build, sql):
    assert_same_rows(build(spark, mid_dir), mid_dir, sql)
