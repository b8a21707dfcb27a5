"""Price elasticity against a plain least-squares fit with all constants spelled out."""

import os

import numpy as np
import pandas as pd
import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans.model import DIM_PRODUCTS_CTE, FACT_ITEM_GRAIN_CTE

POINTS = f"""WITH {FACT_ITEM_GRAIN_CTE}, {DIM_PRODUCTS_CTE}
SELECT product_category_name_english AS category, product_id, date_trunc('month', order_date) AS month, ln(avg(price)) AS x, ln(count(*)) AS y
FROM fact JOIN dim_products_v USING (product_id) WHERE order_date IS NOT NULL AND price > 0 GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_least_squares(spark, folder):
    source = os.path.join(data_root(), folder)
    columns, rows = duckdb_rows(source, POINTS)
    points = pd.DataFrame(rows, columns=columns)
    got = {r["category"]: r for r in jobs.category_price_elasticity(spark, source).collect()}
    assert set(got) == set(points["category"])
    solved = 0
    for category, part in points.groupby("category"):
        assert got[category]["points"] == len(part)
        constants = pd.get_dummies(part[["product_id", "month"]].astype(str)).to_numpy(dtype=float)
        both = part[["x", "y"]].to_numpy(dtype=float)
        x, y = (both - constants @ np.linalg.lstsq(constants, both, rcond=None)[0]).T
        if x @ x < 1e-9:
            assert got[category]["elasticity"] is None
        else:
            solved += 1
            assert got[category]["elasticity"] == pytest.approx(x @ y / (x @ x), rel=1e-3, abs=1e-3)
    assert solved > 3
