import pytest

from fundspark.functions import values as parse
from tests.support import configured, day, make_df

CASES = {
    parse.parse_number: {
        "12.34": 12.34,
        " -1e2 ": -100.0,
        "+.5": 0.5,
        "7.": 7.0,
        **dict.fromkeys(
            ["", ".", "1,5", "4.2%", "1.5d", "nan", "inf", "1e999", "1\n", "١", None]
        ),
    },
    parse.parse_iso_date: {
        "2024-02-29": day("2024-02-29"),
        **dict.fromkeys(
            ["2025-02-29", "2025-2-3", "2025", "0000-01-01", "2025-01-01 ", None]
        ),
    },
    parse.parse_feed_date: {
        **dict.fromkeys(["03-Dec-2025", "3-dec-2025", "3-DEC-2025"], day("2025-12-03")),
        **dict.fromkeys(
            ["31-Feb-2025", "0-Dec-2025", "3-Dez-2025", "3-Dec-25", "", None]
        ),
    },
    parse.valid_code: {
        **dict.fromkeys(["152257", "152257.0", " 152257.0 "], "152257"),
        "007": "007",
        **dict.fromkeys(["", "nan", "None", "1.00", "1e3", "\t1", None]),
    },
    parse.strip: {"\t a b \r\n\f\v": "a b", "\u00a0a\x00": "\u00a0a\x00", None: None},
}


@pytest.fixture(params=["true", "false"])
def ansi_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("ansi_mode")
@pytest.mark.parametrize("function", CASES)
def test_parses_strings_strictly(spark, function):
    input_df = make_df(spark, "text string", [(text,) for text in CASES[function]])
    assert dict(input_df.select("text", function("text")).collect()) == CASES[function]
