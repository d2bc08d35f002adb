"""Tests for vendor response parsing and vendor selection. Payloads are synthetic, and some deliberately malformed."""

from datetime import date, datetime

import pytest

from candlelake.operators import vendors
from candlelake.operators.dividends import adjust_for_dividends
from candlelake.plans import extraction, publishing
from candlelake.plans.publishing import PublishResult
from candlelake.sources import vendor_bars, vendor_companies, vendor_quotes
from candlelake.sources.topics import get_topics_table
from tests.samples import at, bars, day, make_listing, response, values, make_vendor_bar


def element(close=10, **fields) -> dict:
    return {
        "open": 10,
        "high": "10",
        "low": 10.0,
        "close": close,
        "volume": "12.7",
        **fields,
    }


def test_vndirect_keeps_duplicates_and_original_item_indexes(landing):
    valid_item = element(date="2024-01-02")
    data = [
        None,
        5,
        element(date="soon"),
        valid_item | {"close": "n/a"},
        valid_item,
        valid_item | {"volume": None},
    ]
    without_volume = {
        key: value for key, value in valid_item.items() if key != "volume"
    }
    bodies = [
        {"code": "200", "data": data},
        {"code": "500", "data": data},
        {"code": "200", "data": [without_volume]},
        {"code": "200", "data": valid_item},
        '{"code": "200", "data": [',
        "<html>busy</html>",
        None,
    ]
    payloads = landing.add(
        "feed_payloads", [response("VNDirect", "bars", body) for body in bodies]
    )

    parsed_df = vendor_bars.vndirect_bars(payloads)

    assert values(parsed_df, "item_index", "symbol", "volume") == [
        (4, "AAA", 12),
        (5, "AAA", 0),
    ]


def test_invalid_first_bar_suppresses_valid_duplicate(landing):
    ssi = [
        element(None, tradingDate="2/1/2024"),
        element(11, tradingDate="02/01/2024"),
        element(12, tradingDate="2/1/2024 09:15:00"),
    ]
    tcbs = [
        element(13, tradingDate=1704153600),
        element(14, tradingDate="2024-01-02T00:00:00"),
    ]
    bodies = {"SSI": {"status": 200, "data": ssi}, "TCBS": {"data": tcbs}}
    payloads = [response(source, "bars", body) for source, body in bodies.items()]

    parsed_df = vendor_bars.parse_all_vendor_bars(
        landing.add("feed_payloads", payloads)
    )

    assert values(parsed_df, "source", "bar_time", "close_price") == [
        ("SSI", datetime(2024, 1, 2, 9, 15), 12),
        ("TCBS", datetime(2024, 1, 2), 13),
    ]


def test_missing_quote_fields_default_to_zero_and_unparseable_quotes_are_dropped(
    landing,
):
    quotes = [
        {"close": "7.5"},
        {"close": 1, "open": None},
        {"close": 1, "volume": "n/a"},
        {},
        None,
    ]
    payloads = landing.add(
        "feed_payloads", [response("TCBS", "quote", {"data": data}) for data in quotes]
    )
    assert values(
        vendor_quotes.parse_tcbs_quotes(payloads), "close_price", "open_price", "volume"
    ) == [(7.5, 0, 0)]


def test_company_exchange_defaults_only_when_absent(landing):
    payloads = [
        response(
            "TCBS", "company", {"data": {"sharesOutstanding": "500", "exchange": "HNX"}}
        ),
        response(
            "TCBS", "company", {"data": {"sharesOutstanding": 0}}, received_at=at(1)
        ),
        response("TCBS", "company", {"data": None}, received_at=at(2)),
        response("TCBS", "company", {"data": {"exchange": None}}, symbol="bbb"),
    ]
    payloads = landing.add("feed_payloads", payloads)

    companies_df = vendor_companies.parse_companies(payloads)

    assert values(companies_df, "symbol", "exchange") == [
        ("AAA", "HOSE"),
        ("BBB", None),
    ]
    assert values(
        vendor_companies.parse_share_counts(payloads), "symbol", "shares"
    ) == [("AAA", 500)]


def test_dividends_adjust_only_bars_before_ex_date(landing):
    events = [
        {"exDate": str(day(1)), "cashDividend": "10"},
        {"exDate": str(day(1)), "cashDividend": 50},
        {"exDate": str(day(2)), "cashDividend": 80, "stockDividend": 1},
        {"exDate": None, "cashDividend": 50},
    ]
    payloads = landing.add(
        "feed_payloads", [response("TCBS", "dividends", {"data": events})]
    )
    prices_df = landing.add("daily_prices", bars("AAA", [100, 80, None, 40]))

    adjusted_df = adjust_for_dividends(prices_df, vendor_companies.dividends(payloads))

    assert values(adjusted_df, "trade_date", "adj_close", "adj_volume") == [
        (day(0), 45, 2_000),
        (day(1), 40, 2_000),
        (day(3), 40, 1_000),
    ]


def test_extract_history_replaces_all_bars_on_vendor_switch_and_reports_missing_symbols(
    landing, tmp_path
):
    fallback = {
        "data": [element(tradingDate="2023-01-02"), element(tradingDate="2024-01-02")]
    }
    preferred = {"code": "200", "data": [element(date="2024-01-02")]}
    initial_payloads = [
        response("TCBS", "bars", fallback),
        response("SSI", "bars", {"status": 500}, symbol="bbb"),
    ]
    path = str(tmp_path / "history")

    extraction.extract_history(landing.add("feed_payloads", initial_payloads), path)
    payloads = landing.add(
        "feed_payloads", [response("VNDirect", "bars", preferred, symbol="AAA")]
    )
    rerun = extraction.extract_history(payloads, path)

    assert values(rerun.bars, "source", "bar_time") == [
        ("VNDirect", datetime(2024, 1, 2))
    ]
    assert values(rerun.unserved, "symbol") == ["BBB"]


def test_consensus_decreases_for_each_vendor_deviating_over_two_percent(landing):
    closes_by_day = {
        0: (100, 101, 103),
        1: (8.5, 8.67, 8.33),
        2: (0, 0.01, 0.01),
        3: (100, None, None),
    }
    source_bars = [
        make_vendor_bar(source, "AAA", day_index, float(close))
        for day_index, closes in closes_by_day.items()
        for source, close in zip(("TCBS", "SSI", "VNDirect"), closes)
        if close is not None
    ]
    source_bars = landing.add(
        "source_bars", [*source_bars, make_vendor_bar("SSI", "LONE", 0)]
    )

    rows = values(
        vendors.reconcile_bars(source_bars),
        "trade_date",
        "base_source",
        "data_sources",
        "source_consensus",
    )

    assert [row[1:] for row in rows] == [
        ("TCBS", 3, 0.8),
        ("TCBS", 3, 1),
        ("TCBS", 3, pytest.approx(0.64)),
        ("TCBS", 1, 1),
    ]


def test_index_members_and_replayed_symbols_without_bars_are_reported(
    spark, landing, tmp_path
):
    listings_df = landing.add(
        "listings",
        [make_listing("AAA", is_vn30=True), make_listing("OLD", is_vn30=True)],
    )
    source_bars = [
        make_vendor_bar("SSI", "AAA", 9),
        make_vendor_bar("TCBS", "AAA", 40),
        make_vendor_bar("SSI", "OLD", 9),
    ]
    source_bars = landing.add("source_bars", source_bars)

    member_history = extraction.extract_member_history(
        source_bars, listings_df, day(10), date(2024, 12, 31)
    )
    topics = get_topics_table(spark, str(tmp_path / "topics"))
    publish_result, missing_symbols_df = publishing.replay_history(
        source_bars, listings_df, topics
    )

    assert values(member_history.bars, "symbol", "source") == [("AAA", "TCBS")]
    assert (
        values(member_history.unserved, "symbol")
        == values(missing_symbols_df, "symbol")
        == ["OLD"]
    )
    assert publish_result == PublishResult(sent=1, unsendable=0)
