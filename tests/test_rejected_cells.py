"""Test that skipping well-formed rows misses no rejected cells. The invalid cells are synthetic."""

import pytest

from tests.builders import make_estimates_response, make_df
from tests.compare import assert_rows
from townscope.operators.decode import (
    explode_data_rows,
    parse_responses,
    find_rejected_cells,
)
from townscope.tables import RESPONSES

VALID_CELLS = ("0", "12", "2.5", "+7", " 8 ", "1e3", ".5", "-0", "9" * 30)
NEGATIVE_CELLS = ("-1", "-2.5", "-666666666")
NON_NUMERIC_CELLS = (
    "1,000",
    "1,",
    "",
    "-",
    "1-2",
    "1.2.3",
    "35f",
    "NaN",
    "1e999",
    "9" * 400,
    "7\n",
    "٣",
)


@pytest.mark.parametrize("negative_too", [False, True])
def test_detects_single_invalid_cell_among_valid_cells(spark, negative_too):
    reasons = {None: "null_value"} | dict.fromkeys(NON_NUMERIC_CELLS, "not_numeric")
    if negative_too:
        reasons |= dict.fromkeys(NEGATIVE_CELLS, "negative")
    cells = (None, *VALID_CELLS, *NEGATIVE_CELLS, *NON_NUMERIC_CELLS)
    rows = [
        ["1"] * i + [cell] + ["1"] * (2 - i) + ["06"]
        for cell in cells
        for i in range(3)
    ]
    expected = [
        (row_no, position, cell, reasons[cell])
        for row_no, row in enumerate(rows, 1)
        for position, cell in enumerate(row, 1)
        if cell in reasons
    ]
    responses_df = make_df(
        spark,
        RESPONSES,
        [make_estimates_response(1, 1, ["A_1E", "A_2E", "A_3E"], *rows, ["1", "2"])],
    )
    rejected_df = find_rejected_cells(
        explode_data_rows(parse_responses(responses_df, "estimates")), negative_too
    )
    assert_rows(
        rejected_df.select("row_no", "position", "raw", "reason"),
        [*expected, (len(rows) + 1, 3, None, "short_row")],
    )
