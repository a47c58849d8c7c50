"""Hand-computed cases for the business rules, on small literal tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentflow.functions.codes import not_retired, numeric_code
from rentflow.functions.text import extract_order_number
from rentflow.operators import billing, backlog, portfolio, positions, quality, register, trace
from rentflow.operators.prices import asset_prices
from tests.builders import asset, contract, d, invoice, movement, price, table


def _last(spark, rows):
    return {r.asset_id: r for r in positions.last_movement(table(spark, "movements", rows)).collect()}


def test_latest_movement_follows_the_asset_across_contracts(spark):
    last = _last(spark, [movement(1, "A", "1", "E", "2001-01-10"), movement(2, "A", "1", "R", "2001-02-10"),
                         movement(3, "A", "20", "E", "2001-03-10")])
    assert (last["A"].contract_id, last["A"].direction) == ("20", "E")


def test_same_day_return_after_send_is_not_deployed(spark):
    mv = table(spark, "movements", [movement(1, "A", "1", "E", "2001-01-10", seq=1),
                                    movement(2, "A", "1", "R", "2001-01-10", seq=2)])
    last = positions.last_movement(mv)
    assert last.first().direction == "R"
    assert positions.deployed_assets(last, table(spark, "contracts", [contract("1")])).count() == 0


def test_ties_on_date_and_sequence_go_to_the_higher_row_id(spark):
    last = _last(spark, [movement(7, "A", "1", "E", "2001-01-10"), movement(8, "A", "2", "E", "2001-01-10")])
    assert last["A"].row_id == 8


def test_direction_variants_and_padded_codes_are_normalised(spark):
    # Made-up dirty rows: padded codes and lower-case or padded directions.
    last = _last(spark, [movement(1, " A ", " 1", " e", "2001-01-10"), movement(2, "B", "1", "R ", "2001-01-11"),
                         movement(3, "C", "1", "E", None)])
    assert (last["A"].asset_id, last["A"].contract_id, last["A"].direction) == ("A", "1", "E")
    assert last["B"].direction == "R"
    assert last["C"].moved_on is None


def test_trace_never_sees_unknown_contracts(spark):
    mv = table(spark, "movements", [movement(1, "A", "1", "E", "2001-01-10"), movement(2, "A", "99", "E", "2001-02-10")])
    cs = table(spark, "contracts", [contract("1")])
    assert _last(spark, [movement(1, "A", "1", "E", "2001-01-10"),
                         movement(2, "A", "99", "E", "2001-02-10")])["A"].contract_id == "99"
    t = trace.placed_movements(mv, cs, table(spark, "assets", [asset("A")]))
    assert trace.current_position(t, table(spark, "price_lines", [])).first().contract_id == "1"


def test_only_null_status_survives_the_retirement_filter(spark):
    a = table(spark, "assets", [asset("A", status="Inativo"), asset("B", status="INATIVO"), asset("C", status=None)])
    assert [r.asset_id for r in a.where(not_retired("status")).collect()] == ["C"]


def _one_asset_plan_t1(spark):
    return dict(
        contracts=table(spark, "contracts", [contract("1", start="2001-01-01", end="2003-12-31")]),
        movements=table(spark, "movements", [movement(1, "A", "1", "E", "2001-01-10", plan="T1")]),
        assets=table(spark, "assets", [asset("A", "P1")]),
        price_lines=table(spark, "price_lines", [price(1, "1", "P1", "T1", 100), price(2, "1", "P1", "T1", 120),
                                                 price(3, "1", "P1", "T2", 90)]),
        invoices=table(spark, "invoices", [invoice(1, "1", 10, "2001-01-15")]),
        products=table(spark, "products", [{"product_id": "P1", "description": "Produto 1"}]),
    )


def test_the_four_pricing_rules(spark):
    s = _one_asset_plan_t1(spark)
    a1 = portfolio.contract_monthly_value(s["contracts"], s["movements"], s["assets"], s["price_lines"],
                                          s["invoices"]).first()
    assert (a1.asset_count, a1.monthly_value) == (1, Decimal("220.00"))
    lines = portfolio.portfolio_lines(s["contracts"], s["movements"], s["assets"], s["products"], s["price_lines"])
    assert lines.count() == 2
    t = trace.movement_trace(s["movements"], s["contracts"], s["assets"], s["price_lines"])
    assert t.first().unit_price == Decimal("90.00")
    catalog = portfolio.asset_catalog(s["assets"], s["products"], s["movements"])
    assert asset_prices(catalog, s["price_lines"]).count() == 3


def test_unpriced_asset_is_zero_in_lines_and_null_in_the_sheet(spark):
    s = _one_asset_plan_t1(spark)
    empty = table(spark, "price_lines", [])
    lines = portfolio.portfolio_lines(s["contracts"], s["movements"], s["assets"], s["products"], empty).collect()
    assert [(r.unit_price, r.price_row_id) for r in lines] == [(Decimal("0.00"), None)]
    crm = spark.createDataFrame([("x1", "A", "SN", "P1", None, None, None)], "id string, name string, "
                                "serial_number string, product_code string, contract_id string, "
                                "asset_status string, updated_at timestamp")
    sheet = portfolio.deployed_asset_sheet(s["contracts"], s["movements"], s["invoices"], crm, empty).first()
    assert sheet.unit_price is None and sheet.serial == "SN"


def test_available_asset_last_sent_is_deployed_but_not_on_rent(spark):
    s = _one_asset_plan_t1(spark)
    avail = table(spark, "assets", [asset("A", "P1", status="Disponível")])
    a1 = portfolio.contract_monthly_value(s["contracts"], s["movements"], avail, s["price_lines"], s["invoices"])
    assert a1.first().asset_count == 1
    t = trace.placed_movements(s["movements"], s["contracts"], avail)
    pos = trace.current_position(t, s["price_lines"])
    assert trace.trace_summary(t, s["price_lines"]).first().on_rent_value == Decimal("0.00")
    assert portfolio.asset_catalog(avail, s["products"], s["movements"]).first().inconsistent is True
    assert trace.position_counts(pos).first().rented_but_returned == 0


def test_trace_summary_values_an_asset_only_where_it_is_now(spark):
    contracts = table(spark, "contracts", [contract("1"), contract("2")])
    assets = table(spark, "assets", [asset("A"), asset("B")])
    moves = table(spark, "movements", [
        movement(1, "A", "1", "E", "2024-01-01"), movement(2, "A", "1", "R", "2024-02-01"),
        movement(3, "A", "2", "E", "2024-02-01", seq=2), movement(4, "B", "1", "E", "2024-01-01"),
        movement(5, None, "1", "E", "2025-01-01"), movement(6, None, "1", "E", "2025-01-02")])
    prices = table(spark, "price_lines", [price(1, "1", "P1", "T1", 10), price(2, "2", "P1", "T1", 7)])
    rows = trace.trace_summary(trace.placed_movements(moves, contracts, assets), prices).orderBy("contract_id").collect()
    assert [tuple(r) for r in rows] == [("1", "C1", 5, 2, 4, 1, Decimal("10.00")), ("2", "C1", 1, 1, 1, 0, Decimal("7.00"))]


def test_column_profile_of_missing_values_and_of_no_rows(spark):
    rows = spark.createDataFrame([(2, "b"), (10, None), (10, None)], "n long, s string")
    profile = {r.column_name: tuple(r)[2:] for r in quality.column_profile(rows, "t", ["n", "s"]).collect()}
    assert profile == {"n": (3, "2", "10", 2), "s": (3, "b", "b", 1)}
    assert [tuple(r)[2:] for r in quality.column_profile(rows.limit(0), "t", ["n"]).collect()] == [(0, None, None, 0)]


def test_divergence_needs_more_than_five_apart(spark):
    health = spark.createDataFrame([("1", 7, 2), ("2", 8, 2)], "contract_id string, assets bigint, priced_lines bigint")
    assert [r.contract_id for r in portfolio.contract_alerts(health, 5).collect()] == ["2"]


def test_priced_lines_counting(spark):
    s = _one_asset_plan_t1(spark)
    pl = table(spark, "price_lines", [price(1, "1", "P1", "T1", 0), price(2, "1", "P1", "T1", None),
                                      price(3, "1", "P1", "T1", 10)])
    assert pl.where(F.col("unit_price") > 0).count() == 1
    h = portfolio.contract_health(s["contracts"], s["movements"], pl, s["invoices"], "2001-01-01").first()
    o = portfolio.contract_overview(s["contracts"], s["movements"], pl, s["invoices"], "2001-01-01").first()
    assert (h.priced_lines, o.price_lines) == (2, 3)


def test_commission_rates_and_settled_only(spark):
    inv = table(spark, "invoices", [invoice(1, "1", 1000, "2001-05-01", instalment=1, settled=" "),
                                    invoice(2, "1", 1000, "2001-05-02", instalment=2, settled="S")])
    cs = table(spark, "contracts", [contract("1")])
    total = billing.commission_lines(inv, cs, "2001-04-01", "2001-06-30").agg(F.sum("commission")).first()[0]
    settled = billing.commission_lines(inv, cs, "2001-04-01", "2001-06-30", settled_only=True) \
        .agg(F.sum("commission")).first()[0]
    assert (total, settled) == (Decimal("110.0000"), Decimal("10.0000"))


def _register(spark, rows):
    cols = ["asset_id", "purchased_on", "total_cost", "life_months", "description"]
    raw = table(spark, "asset_register", [dict(zip(cols, r)) for r in rows])
    return register.clean_asset_register(raw)


def test_category_and_life_of_a_samsung_monitor(spark):
    r = register.asset_depreciation(_register(spark, [("M1", "2001-01-31", "1200", None, "Monitor Samsung 24")]),
                                    "2001-02-01").first()
    assert (r.category, r.life_months) == ("Monitor", 24)


def test_depreciation_counts_calendar_months_and_allows_future_purchases(spark):
    rows = register.asset_depreciation(_register(spark, [
        ("A", "2001-01-31", "1200", "24", "Notebook"),
        ("B", "01/03/2001", "1200", "24", "Notebook"),
        # Made-up messy values: a currency-formatted cost and an unparseable date.
        ("C", "2001-01-31", "R$ 1.200,00", "24", "Notebook"),
        ("D", "sem data", "1200", "24", "Notebook"),
        (" ", "2001-01-31", "1200", "24", "Notebook"),
    ]), "2001-02-01").collect()
    by = {r.asset_id: r for r in rows}
    assert set(by) == {"A", "B", "C", "D"}
    assert (by["A"].depreciation, by["A"].net_value) == (Decimal("50.00"), Decimal("1150.00"))
    assert (by["B"].depreciation, by["B"].net_value) == (Decimal("-50.00"), Decimal("1250.00"))
    assert by["C"].depreciation is None and by["D"].depreciation is None


def test_backlog_and_renewal(spark):
    lines = spark.createDataFrame([("A", "1", Decimal("100.00")), ("B", "1", Decimal("100.00"))],
                                  "asset_id string, contract_id string, unit_price decimal(18,2)")
    first = spark.createDataFrame([("A", d("2000-11-15")), ("B", d("1998-05-02"))],
                                  "asset_id string, first_sent_on date")
    crm = spark.createDataFrame([("c1", "1", 36)], "id string, contract_number string, period_months int")
    out = {r.asset_id: r for r in backlog.backlog_lines(lines, first, crm, "2001-09-30").collect()}
    assert (out["A"].months_out, out["A"].backlog, out["A"].expired) == (10, Decimal("2600.00"), False)
    assert (out["B"].months_out, out["B"].backlog, out["B"].expired) == (40, Decimal("100.00"), True)


def test_order_number_needs_a_word_boundary(spark):
    df = spark.createDataFrame([("dados 12 OS #99",), ("ok",), ("Pedidos 7 os: 15",)], "t string")
    assert [r[0] for r in df.select(extract_order_number("t")).collect()] == ["99", "N/A", "15"]


def test_listing_filter_by_values_and_ranges(spark):
    from rentflow.operators.listings import filter_listing
    rows = spark.createDataFrame(
        [("1", "Aberta", "Troca", "T1", dt.date(2026, 9, 1)),
         ("2", "Fechada", "Troca", "T2", dt.date(2026, 9, 2)),
         ("3", "Em andamento", "Coleta", "T3", dt.date(2026, 8, 1)),
         ("4", "Aberta", "Troca", "T9", None)],
        "number string, status string, type string, technician string, opened date")
    got = filter_listing(rows, equals={"status": ["Aberta", "Em andamento"], "type": "Troca"},
                         ranges={"technician": ("T1", "T5"), "opened": (dt.date(2026, 8, 15), None)})
    assert [r.number for r in got.collect()] == ["1"]
    # No conditions keeps every row; a NULL never passes a range.
    assert filter_listing(rows).count() == 4
    assert filter_listing(rows, ranges={"opened": (None, dt.date(2026, 12, 31))}).count() == 3


def test_checkpoint_folder_named_in_settings_is_registered():
    from rentflow.session import checkpoint_root

    class Context:
        master = "spark://cluster:7077"
        folder = None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, path):
            self.folder = path + "/registered"

    class Conf:
        def __init__(self, values):
            self.values = values

        def get(self, key, default=None):
            return self.values.get(key, default)

    class Session:
        def __init__(self, values):
            self.sparkContext, self.conf = Context(), Conf(values)

    named = Session({"spark.checkpoint.dir": "hdfs://shared/ck"})
    assert checkpoint_root(named) == "hdfs://shared/ck/registered"
    assert named.sparkContext.getCheckpointDir() == "hdfs://shared/ck/registered"
    # A cluster session with no shared folder named is refused, never given a local one.
    with pytest.raises(RuntimeError):
        checkpoint_root(Session({}))


def test_sources_carry_handed_in_tables_apart_from_the_folder(spark, small_dir):
    from rentflow.sources.tables import Sources
    s = Sources(spark, small_dir)
    assert s.movements.count() > 0 and not s.provides("movements")
    derived = spark.createDataFrame([("A", 1)], "asset_id string, n int")
    t = s.with_tables(positions=derived)
    assert t.provides("positions") and not s.provides("positions")
    assert t.table("positions") is derived and t.contracts.count() == s.contracts.count()


def test_long_contract_codes_rank_by_value(spark):
    codes = ["5", "12345678901234567890", "0099", "x1", None]
    rows = spark.createDataFrame([(c,) for c in codes], "code string").orderBy(numeric_code("code").desc(), "code").collect()
    assert [r.code for r in rows] == ["12345678901234567890", "0099", "5", None, "x1"]
