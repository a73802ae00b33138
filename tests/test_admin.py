import pytest
from chainkpi.operators.lookups import load_lookup, get_rejected_lines
from chainkpi.sources import tables
from tests.support import assert_rows_equal, at, make_df, collect_rows


def make_csv_rows(name, *lines):
    return [
        (f"{name}.csv", line_number, line)
        for line_number, line in enumerate(["header", *lines], 1)
    ]


def test_each_csv_line_is_loaded_or_rejected_with_reason(spark):
    valid_lines = {
        'NA,"1.5",-2," The ""Free"", State"': ("NA", 1.5, -2.0, ' The "Free", State'),
        'UM,,"",': ("UM", None, None, None),
        "#X,1,2,back\\slash": ("#X", 1.0, 2.0, "back\\slash"),
        "ZZ,3,4,null": ("ZZ", 3.0, 4.0, "null"),
    }
    invalid_lines = {
        "ZZ,7.5": "malformed",
        "ZZ,1,2,a,b": "malformed",
        "ZZ,NaN,2,a": "malformed",
        "ZZ,1, 2,a": "malformed",
    }
    invalid_lines |= {",1,2,a": "null_key", "XXA,1,2,a": "too_long"}
    lines = make_df(
        spark,
        "lookup_lines",
        make_csv_rows("countries", *invalid_lines, *valid_lines, "NA,0,0,again"),
    )
    assert_rows_equal(load_lookup(lines, tables.COUNTRIES), valid_lines.values())
    rejection_reasons = dict(
        collect_rows(get_rejected_lines(lines, tables.COUNTRIES), "csv_line", "reason")
    )
    assert rejection_reasons == {**invalid_lines, "NA,0,0,again": "duplicate_key"}
