import hashlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from tallyhawk.errors import ConfigurationError
from tallyhawk.functions import dates, identity, money, text
from tallyhawk.settings import Settings
from tallyhawk.sources.frames import create_small_df


def apply(spark, column_func, inputs, data_type="string") -> dict:
    df = create_small_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_func("value")).collect())


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            text.read_number,
            {" 007 ": 7, "9" * 18: int("9" * 18)},
            ["-1", "+1", "1.0", "1\n", "\t1", "１", "1" * 19],
        ),
        (
            text.read_amount,
            {"-0.5": Decimal("-0.5"), " 9999999999.99 ": Decimal("9999999999.99")},
            ["1.234", "1.", ".5", "1,5", "1e3", "12345678901"],
        ),
        (
            text.read_time,
            {
                "2024-02-29": datetime(2024, 2, 29),
                " 2023-09-03 00:30 ": datetime(2023, 9, 3, 0, 30),
            },
            [
                "2024",
                "2023-02-29",
                "2024-01-01T24:00",
                "2024-01-01T10:00:60",
                "1899-12-31",
                "2024-01-01T10:00Z",
            ],
        ),
        (
            text.read_day,
            {
                " 2024-02-29T23:59:59": date(2024, 2, 29),
                "1900-01-01 ": date(1900, 1, 1),
            },
            [
                "2024-02",
                "2023-02-29",
                "2024-01-01T24:00",
                "2024-01-01 10:60",
                "2100-01-01",
                "2024-01-01 noon",
            ],
        ),
        (text.clean, {" a  b ": "a  b", "\ta": "\ta"}, ["  "]),
        (text.digits, {"00.1-2": "0012"}, ["n/a", "１"]),
        (
            identity.payee_root,
            {"12.345.678/0001-90": "12345678"},
            ["123.456.789-01", "1" * 15],
        ),
    ],
)
def test_parsers_accept_valid_formats_and_return_null_otherwise(
    spark, reader, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert apply(spark, reader, expected) == expected


@pytest.mark.parametrize("places", [0, 2, 4, 6])
def test_rounded_quotient_rounds_once_half_away_from_zero(spark, places):
    rng, step = Random(places), Decimal(10) ** -places
    pairs = [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**7)) for _ in range(300)
    ]
    boundary_pairs = [
        (sign * (5 * 10**9 + offset), 10 ** (10 + places))
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    df = create_small_df(spark, [*pairs, *boundary_pairs, (1, 0)], "a bigint, b bigint")
    with localcontext(prec=60):
        for a, b, quotient in df.select(
            "a", "b", money.rounded_quotient("a", "b", places)
        ).collect():
            assert quotient == (
                (Decimal(a) / b).quantize(step, ROUND_HALF_UP) if b else None
            )


def test_share_returns_nearest_double(spark):
    amounts = [(Decimal("0.21"), Decimal("0.35")), (Decimal(1), Decimal(0))]
    df = create_small_df(spark, amounts, "part decimal(38,2), whole decimal(38,2)")
    assert [row[0] for row in df.select(money.share("part", "whole")).collect()] == [
        0.6,
        None,
    ]


def test_floor_to_money_rounds_half_cents_toward_negative_infinity(spark):
    expected = {101.5: Decimal("1.01"), -101.5: Decimal("-1.02")}
    assert apply(spark, money.floor_to_money, expected, "double") == expected


def test_row_hash_treats_null_and_empty_as_equal_and_preserves_spaces(spark):
    df = create_small_df(
        spark, [("é ", None), ("é ", ""), ("é", "")], "a string, b string"
    )
    null_hash, empty_hash, trimmed_hash = (
        row[0] for row in df.select(identity.row_hash(["a", "b"])).collect()
    )
    assert (
        null_hash
        == empty_hash
        == hashlib.md5("é \x1f<nulo>".encode()).hexdigest()
        != trimmed_hash
    )


def test_vendor_key_falls_back_to_name(spark):
    df = create_small_df(
        spark, [("012", "x"), (None, "café"), (None, None)], "doc string, name string"
    )
    keys = df.select(
        identity.vendor_key("doc", "name"), identity.doc_kind("doc")
    ).collect()
    assert keys == [
        ("012", "OUTRO"),
        ("SEM-DOC:CAFÉ", "SEM DOCUMENTO"),
        (None, "SEM DOCUMENTO"),
    ]


def test_elapsed_seconds_ignore_daylight_saving(spark):
    start_time = dates.timestamp_literal(datetime(2023, 9, 2, 12, 0, 0, 250_000))
    now = datetime(2023, 9, 3, 12)
    elapsed_df = spark.range(1).select(
        dates.seconds_since(start_time, now), dates.whole_seconds_since(start_time, now)
    )
    assert elapsed_df.first() == (Decimal("86399.75"), 86400)


def test_settings_load_from_environment(monkeypatch):
    monkeypatch.setenv("TALLYHAWK_EXPECTED_YEARS", "2020,2021")
    monkeypatch.setenv("TALLYHAWK_TERM_START", "2019-02-01")
    monkeypatch.setenv("TALLYHAWK_NOW", "2021-01-01T00:00-03:00")
    expected = Settings(
        now=datetime(2021, 1, 1, 3),
        expected_years=(2020, 2021),
        term_start=date(2019, 2, 1),
    )
    assert Settings.from_env() == expected
    monkeypatch.setenv("TALLYHAWK_MIN_OWNER_SHARE", "a quarter")
    with pytest.raises(ConfigurationError, match="TALLYHAWK_MIN_OWNER_SHARE"):
        Settings.from_env()
