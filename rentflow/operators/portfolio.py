"""What each contract earns: the portfolio figures.

Every per-contract figure is aggregated on its own before it is joined to the
contracts, so no figure multiplies another, and every shuffle carries already
reduced rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.codes import RETURN, SEND, inconsistent, marked_rented, not_retired, retired
from rentflow.functions.dates import in_period, lit_date
from rentflow.functions.text import key
from rentflow.operators.common import checked_broadcast, top_n, zero_if_null
from rentflow.operators.customers import active_contracts, approved_contracts, latest_names
from rentflow.operators.positions import deployed_assets, last_movement, normalized_movements
from rentflow.operators.prices import (zero, latest_price, normalized_price_lines, plan_key,
                                       three_key_price_sums)


def normalized_assets(assets: DataFrame) -> DataFrame:
    return assets.select(key("asset_id").alias("asset_id"), key("product_id").alias("product_id"),
                         "description", "serial", "status")


def normalized_products(products: DataFrame) -> DataFrame:
    """The product catalog (bounded in size) keyed by trimmed code."""
    return products.select(key("product_id").alias("product_id"), "description",
                           "product_group", "product_subgroup")


def _known_live_deployed(movements, contracts, assets, last=None) -> DataFrame:
    """Assets last sent to an approved contract that exist and are not retired."""
    last = last if last is not None else last_movement(movements)
    dep = deployed_assets(last, contracts)
    a = normalized_assets(assets).where(not_retired("status")).select("asset_id", "product_id")
    return dep.join(a, "asset_id", "inner")


def contract_monthly_value(contracts: DataFrame, movements: DataFrame, assets: DataFrame,
                           price_lines: DataFrame, invoices: DataFrame,
                           last: DataFrame | None = None) -> DataFrame:
    """Per approved contract: deployed, non-retired assets and their monthly value.

    An asset counts for the contract its latest movement sent it to.  Its
    price is the sum of every price line on (contract, product, plan), with a
    NULL plan equal to ''; an unpriced asset adds 0.  Prices are summed per
    key before the join, so each asset stays one row and one aggregate gives
    both the count and the value.  Contracts with no assets show 0 and 0.
    ``last`` is each asset's latest movement when the caller already has it.
    """
    dep = _known_live_deployed(movements, contracts, assets, last)
    sums = three_key_price_sums(price_lines)
    priced = dep.join(
        sums,
        [dep.contract_id == sums.contract_id, dep.product_id == sums.product_id,
         F.coalesce(dep.plan, F.lit("")) == sums.plan_key],
        "left",
    ).select(dep.contract_id, dep.asset_id, F.coalesce(sums.price_sum, zero()).alias("price"))
    per_contract = priced.groupBy("contract_id").agg(
        F.count("asset_id").alias("asset_count"), F.sum("price").alias("monthly_value"))
    act = active_contracts(contracts, invoices)
    return (act.join(per_contract, "contract_id", "left")
               .select("contract_id", "customer_name", "start_date", "end_date",
                       F.coalesce("asset_count", F.lit(0)).cast("bigint").alias("asset_count"),
                       zero_if_null("monthly_value").alias("monthly_value")))


def fleet_utilization(contracts: DataFrame, movements: DataFrame, assets: DataFrame,
                      products: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Per product group: the live fleet, how much of it is out on rent, and what that earns.

    The fleet is every non-retired asset; an asset is on rent when its latest
    movement sent it to an approved contract, and it then carries the same
    three-key monthly price as in :func:`contract_monthly_value`.  Assets
    whose product is unknown or has no group fall in the NULL group.
    ``utilization`` is on-rent assets over fleet assets, to four places.
    The catalog is the only broadcast side; every other input is reduced
    (latest movement per asset, price sum per key) before it is joined.
    """
    fleet = (normalized_assets(assets).where(not_retired("status") & F.col("asset_id").isNotNull())
             .select("asset_id", "product_id"))
    dep = deployed_assets(last_movement(movements), contracts).select("asset_id", "contract_id", "plan")
    sums = three_key_price_sums(price_lines)
    j = fleet.join(dep, "asset_id", "left")
    priced = j.join(
        sums,
        [j.contract_id == sums.contract_id, j.product_id == sums.product_id,
         F.coalesce(j.plan, F.lit("")) == sums.plan_key],
        "left",
    ).select(j.asset_id, j.product_id, j.contract_id.isNotNull().alias("on_rent"),
             F.when(j.contract_id.isNotNull(), F.coalesce(sums.price_sum, zero())).alias("price"))
    prod = checked_broadcast(normalized_products(products).where(F.col("product_id").isNotNull())
                             .groupBy("product_id").agg(F.max("product_group").alias("product_group")))
    g = (priced.join(prod, "product_id", "left").groupBy("product_group")
               .agg(F.count("*").alias("fleet_assets"), F.count_if("on_rent").alias("on_rent_assets"),
                    F.sum("price").alias("monthly_value")))
    return g.select("product_group", F.col("fleet_assets").cast("bigint"),
                    F.col("on_rent_assets").cast("bigint"),
                    F.round(F.col("on_rent_assets") / F.col("fleet_assets"), 4).alias("utilization"),
                    zero_if_null("monthly_value").alias("monthly_value"))


def expiring_contracts(contracts: DataFrame, movements: DataFrame, assets: DataFrame,
                       price_lines: DataFrame, invoices: DataFrame, as_of: str | dt.date = "2026-09-30",
                       days: int = 90) -> DataFrame:
    """Approved contracts whose term ends within ``days`` of ``as_of`` (both ends included).

    The renewal pipeline: each with its customer, end date, days left, and
    the assets and monthly value that :func:`contract_monthly_value` gives
    it.  The term filter is applied to the contracts before anything is
    joined, so only expiring contracts meet the asset positions.
    """
    d = lit_date(as_of)
    ending = contracts.where(F.col("end_date").between(d, F.date_add(d, days)))
    v = contract_monthly_value(ending, movements, assets, price_lines, invoices)
    return v.select("contract_id", "customer_name", "end_date",
                    F.datediff("end_date", d).cast("int").alias("days_left"), "asset_count", "monthly_value")


# Age bands of idle stock: the highest day count of each band, with its label,
# then the label of everything older.
IDLE_BANDS = ((30, "0-30"), (90, "31-90"), (180, "91-180"))
OLDEST_BAND = ">180"


def idle_assets(movements: DataFrame, assets: DataFrame, products: DataFrame,
                as_of: str | dt.date = "2026-09-30") -> DataFrame:
    """Non-retired assets back in stock, with days since their return and an age band.

    An asset is in stock when its latest movement (over all contracts) is a
    return.  ``days_idle`` counts days from that return to ``as_of``; a
    return with no date has no day count and the band 'unknown'.
    """
    back = last_movement(movements).where(F.col("direction") == RETURN)
    live = (normalized_assets(assets).where(not_retired("status") & F.col("asset_id").isNotNull())
            .select("asset_id", "product_id"))
    prod = checked_broadcast(normalized_products(products).where(F.col("product_id").isNotNull())
                             .groupBy("product_id").agg(F.max("product_group").alias("product_group")))
    days = F.datediff(lit_date(as_of), F.col("moved_on"))
    band = F.when(days.isNull(), F.lit("unknown"))
    for upper, label in IDLE_BANDS:
        band = band.when(days <= upper, F.lit(label))
    band = band.otherwise(F.lit(OLDEST_BAND))
    return (back.join(live, "asset_id", "inner").join(prod, "product_id", "left")
                .select("asset_id", "product_id", "product_group", "contract_id",
                        F.col("moved_on").alias("returned_on"), days.cast("int").alias("days_idle"),
                        band.alias("age_band")))


def asset_turnaround(movements: DataFrame, assets: DataFrame, products: DataFrame) -> DataFrame:
    """Per product group: how long assets wait in stock between a return and the next send.

    Each asset's dated movements are ordered by date, sequence and row id;
    every return directly followed by a send is one turnaround of that many
    days.  Exact repeats of a row follow each other, so a repeated return is
    followed by its own copy and still counts once; no de-duplication pass is
    needed.  Assets missing from the asset table fall in the NULL group.  The
    median is exact: its state per group is bounded by the number of distinct
    day counts, which the dates' span limits.
    """
    m = normalized_movements(movements).where(F.col("asset_id").isNotNull() & F.col("moved_on").isNotNull())
    w = Window.partitionBy("asset_id").orderBy("moved_on", "seq", "row_id")
    steps = m.select("asset_id", "direction", "moved_on",
                     F.lead("direction").over(w).alias("_next"), F.lead("moved_on").over(w).alias("_next_on"))
    turns = (steps.where((F.col("direction") == RETURN) & (F.col("_next") == SEND))
                  .select("asset_id", F.datediff("_next_on", "moved_on").alias("days")))
    a = normalized_assets(assets).where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.max("product_id").alias("product_id"))
    prod = checked_broadcast(normalized_products(products).where(F.col("product_id").isNotNull())
                             .groupBy("product_id").agg(F.max("product_group").alias("product_group")))
    g = (turns.join(a, "asset_id", "left").join(prod, "product_id", "left").groupBy("product_group")
              .agg(F.count("*").alias("turnarounds"), F.median("days").alias("median_days"),
                   F.avg("days").alias("mean_days")))
    return g.select("product_group", F.col("turnarounds").cast("bigint"),
                    F.col("median_days").cast("double"), F.round("mean_days", 2).alias("mean_days"))


def portfolio_lines(contracts: DataFrame, movements: DataFrame, assets: DataFrame,
                    products: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Deployed, known, non-retired assets with group, term and three-key price lines.

    One row per matching price line; an unpriced asset gives one row with
    price 0 and no price row id.
    """
    dep = _known_live_deployed(movements, contracts, assets)
    prod = checked_broadcast(normalized_products(products).select("product_id", "product_group"))
    terms = approved_contracts(contracts).select("contract_id", "start_date", "end_date")
    p = normalized_price_lines(price_lines).select(
        F.col("contract_id").alias("p_contract"), F.col("product_id").alias("p_product"),
        plan_key().alias("p_plan"), F.col("row_id").alias("price_row_id"),
        F.col("unit_price").alias("p_price"))
    lines = dep.join(
        p,
        [dep.contract_id == p.p_contract, dep.product_id == p.p_product,
         F.coalesce(dep.plan, F.lit("")) == p.p_plan],
        "left")
    return (lines.join(prod, "product_id", "left")
                 .join(terms, "contract_id", "left")
                 .select("asset_id", "contract_id", "product_id", "product_group", "plan",
                         "start_date", "end_date", "price_row_id",
                         F.when(F.col("price_row_id").isNull(), zero())
                          .otherwise(F.col("p_price")).alias("unit_price")))


def _deployed_counts(movements: DataFrame, contracts: DataFrame, last: DataFrame | None = None) -> DataFrame:
    dep = deployed_assets(last if last is not None else last_movement(movements), contracts)
    return dep.groupBy("contract_id").agg(F.count("*").alias("assets"))


def _billed_since(invoices: DataFrame, since) -> DataFrame:
    inv = invoices.where(in_period("issued_on", since)).select(key("contract_id").alias("contract_id"), "amount")
    return inv.groupBy("contract_id").agg(F.sum("amount").alias("billed"))


def contract_overview(contracts: DataFrame, movements: DataFrame, price_lines: DataFrame,
                      invoices: DataFrame, since: str | dt.date = "2026-01-01",
                      last: DataFrame | None = None) -> DataFrame:
    """Per approved contract: assets last sent, price lines and their total, billing since a date."""
    act = active_contracts(contracts, invoices).select("contract_id", "customer_name")
    lines = (normalized_price_lines(price_lines).groupBy("contract_id")
             .agg(F.count("*").alias("price_lines"), F.sum("line_total").alias("lines_total")))
    return (act.join(_deployed_counts(movements, contracts, last), "contract_id", "left")
               .join(lines, "contract_id", "left")
               .join(_billed_since(invoices, since), "contract_id", "left")
               .select("contract_id", "customer_name",
                       F.coalesce("assets", F.lit(0)).cast("bigint").alias("assets"),
                       F.coalesce("price_lines", F.lit(0)).cast("bigint").alias("price_lines"),
                       zero_if_null("lines_total").alias("lines_total"),
                       zero_if_null("billed").alias("billed")))


def contract_health(contracts: DataFrame, movements: DataFrame, price_lines: DataFrame,
                    invoices: DataFrame, since: str | dt.date = "2026-01-01") -> DataFrame:
    """Like the overview, counting only priced lines, with price range and last invoice date."""
    ids = approved_contracts(contracts).select("contract_id")
    lines = (normalized_price_lines(price_lines).where(F.col("unit_price").isNotNull())
             .groupBy("contract_id")
             .agg(F.count("*").alias("priced_lines"), F.min("unit_price").alias("min_price"),
                  F.max("unit_price").alias("max_price")))
    last_inv = (invoices.select(key("contract_id").alias("contract_id"), "issued_on")
                .groupBy("contract_id").agg(F.max("issued_on").alias("last_invoice_on")))
    return (ids.join(_deployed_counts(movements, contracts), "contract_id", "left")
               .join(lines, "contract_id", "left")
               .join(_billed_since(invoices, since), "contract_id", "left")
               .join(last_inv, "contract_id", "left")
               .select("contract_id",
                       F.coalesce("assets", F.lit(0)).cast("bigint").alias("assets"),
                       F.coalesce("priced_lines", F.lit(0)).cast("bigint").alias("priced_lines"),
                       "min_price", "max_price",
                       zero_if_null("billed").alias("billed"), "last_invoice_on"))


def contract_alerts(health: DataFrame, tolerance: int = 5) -> DataFrame:
    """Contracts with no assets, no priced lines, or counts more than ``tolerance`` apart."""
    flagged = health.select(
        "contract_id", "assets", "priced_lines",
        (F.col("assets") == 0).alias("no_assets"),
        (F.col("priced_lines") == 0).alias("no_lines"),
        ((F.col("assets") > 0) & (F.col("priced_lines") > 0)
         & (F.abs(F.col("assets") - F.col("priced_lines")) > tolerance)).alias("divergent"))
    return flagged.where("no_assets or no_lines or divergent")


def _priced_lines_of_approved(contracts: DataFrame, price_lines: DataFrame) -> DataFrame:
    ids = approved_contracts(contracts).select("contract_id")
    p = normalized_price_lines(price_lines).where(F.col("unit_price") > 0)
    return p.join(ids, "contract_id", "left_semi")


def portfolio_kpis(contracts: DataFrame, movements: DataFrame, price_lines: DataFrame) -> DataFrame:
    """One row of portfolio figures over approved contracts.

    Three one-row aggregates are each reduced map-side, then stacked and
    folded into one row (no join is needed to put them side by side).
    """
    ac = approved_contracts(contracts)
    head = ac.agg(F.count("*").alias("contracts"),
                  F.count_distinct("customer_id").alias("customers"))
    dep = deployed_assets(last_movement(movements), contracts)
    deployed = dep.agg(F.count("*").alias("deployed_assets"),
                       F.count_distinct("contract_id").alias("contracts_with_assets"))
    lines = _priced_lines_of_approved(contracts, price_lines).agg(
        F.count("*").alias("priced_lines"), F.sum("line_total").alias("lines_total"),
        F.avg(F.col("unit_price").cast("double")).alias("mean_unit_price"))
    stacked = (head.unionByName(deployed, allowMissingColumns=True)
                   .unionByName(lines, allowMissingColumns=True))
    one = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return one.select(F.col("contracts").cast("bigint"), F.col("customers").cast("bigint"),
                      F.col("deployed_assets").cast("bigint"),
                      F.col("contracts_with_assets").cast("bigint"),
                      F.col("priced_lines").cast("bigint"),
                      zero_if_null("lines_total").alias("lines_total"), "mean_unit_price")


def top_contracts_by_value(contracts: DataFrame, price_lines: DataFrame, invoices: DataFrame,
                           n: int = 10) -> DataFrame:
    """The ``n`` approved contracts with the largest totals over lines priced above 0."""
    per = _priced_lines_of_approved(contracts, price_lines).groupBy("contract_id").agg(
        F.sum("line_total").alias("lines_total"), F.count("*").alias("lines"),
        F.avg(F.col("unit_price").cast("double")).alias("mean_unit_price"))
    top = top_n(per, n, [F.col("lines_total").desc_nulls_last(), F.col("contract_id").asc()])
    names = active_contracts(contracts, invoices).select("contract_id", "customer_name")
    return (top.join(names, "contract_id", "left")
               .select("rank", "contract_id", "customer_name", F.col("lines").cast("bigint"),
                       zero_if_null("lines_total").alias("lines_total"), "mean_unit_price"))


def top_products(contracts: DataFrame, price_lines: DataFrame, products: DataFrame,
                 n: int = 15) -> DataFrame:
    """The ``n`` products on most approved contracts (over lines priced above 0)."""
    per = _priced_lines_of_approved(contracts, price_lines).groupBy("product_id").agg(
        F.count_distinct("contract_id").alias("contracts"), F.count("*").alias("lines"),
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
        F.avg(F.col("unit_price").cast("double")).alias("mean_price"))
    top = top_n(per, n, [F.col("contracts").desc(), F.col("lines").desc(),
                         F.col("product_id").asc_nulls_last()])
    prod = normalized_products(products).select("product_id", "description")
    return (top.join(prod, "product_id", "left")
               .select("rank", "product_id", "description", F.col("contracts").cast("bigint"),
                       F.col("lines").cast("bigint"), "min_price", "max_price", "mean_price"))


def contract_products(contracts: DataFrame, price_lines: DataFrame, invoices: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Price lines of approved contracts with customer name and product description."""
    names = active_contracts(contracts, invoices).select("contract_id", "customer_name")
    prod = checked_broadcast(normalized_products(products).select("product_id", "description"))
    p = normalized_price_lines(price_lines)
    return (p.join(names, "contract_id", "inner")
             .join(prod, "product_id", "left")
             .select("row_id", "contract_id", "customer_name", "product_id", "description", "plan",
                     F.coalesce("quantity", F.lit(0)).cast("int").alias("quantity"),
                     F.coalesce("unit_price", zero()).alias("unit_price"),
                     F.coalesce("line_total", zero()).alias("line_total")))


def crm_asset_lookup(crm_assets: DataFrame) -> DataFrame:
    """One CRM asset row per trimmed name: the one with the smallest id."""
    c = crm_assets.select(key("name").alias("asset_id"), "id", "serial_number", "product_code",
                          "contract_id", "asset_status")
    return (c.where(F.col("asset_id").isNotNull())
             .groupBy("asset_id")
             .agg(F.min_by(F.struct("id", "serial_number", "product_code", "contract_id",
                                    "asset_status"), "id").alias("crm"))
             .select("asset_id", "crm.*"))


def deployed_asset_sheet(contracts: DataFrame, movements: DataFrame, invoices: DataFrame,
                         crm_assets: DataFrame, price_lines: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Deployed assets with delivery, plan, order, CRM serial and product, and latest price.

    The price comes from the highest-row-id line on (contract, CRM product
    code); no line or no product code gives NULL.
    """
    dep = deployed_assets(last if last is not None else last_movement(movements), contracts)
    named = dep.join(latest_names(invoices), "customer_id", "left")
    crm = crm_asset_lookup(crm_assets).select(
        "asset_id", F.col("serial_number").alias("serial"), "product_code")
    lp = latest_price(price_lines).select(
        F.col("contract_id").alias("lp_contract"), F.col("product_id").alias("lp_product"),
        F.col("unit_price").alias("unit_price"))
    sheet = named.join(crm, "asset_id", "left")
    sheet = sheet.join(lp, [sheet.contract_id == lp.lp_contract,
                            F.trim(sheet.product_code) == lp.lp_product], "left")
    return sheet.select("asset_id", "contract_id", "customer_name",
                        F.col("moved_on").alias("delivered_on"), "plan", "order_number",
                        "serial", "product_code", "unit_price")


def customer_portfolio_value(assets: DataFrame, movements: DataFrame, contracts: DataFrame,
                             price_lines: DataFrame) -> DataFrame:
    """Per customer, the summed latest two-key price of their assets on rent.

    On rent: latest movement is a send (any contract status) and the asset is
    marked rented and not retired.  Contracts unknown to the contract table
    are dropped.
    """
    last = last_movement(movements).where(F.col("direction") == SEND)
    a = (normalized_assets(assets)
         .where(marked_rented("status") & ~retired("status"))
         .select("asset_id", "product_id"))
    on = last.join(a, "asset_id", "inner")
    lp = latest_price(price_lines).select(
        F.col("contract_id").alias("lp_contract"), F.col("product_id").alias("lp_product"),
        F.col("unit_price").alias("lp_price"))
    priced = on.join(lp, [on.contract_id == lp.lp_contract, on.product_id == lp.lp_product], "left")
    c = contracts.select(key("contract_id").alias("contract_id"), key("customer_id").alias("customer_id"))
    return (priced.join(c, "contract_id", "inner")
                  .groupBy("customer_id")
                  .agg(F.count("*").alias("assets"),
                       F.sum(F.coalesce("lp_price", zero())).alias("value"))
                  .select("customer_id", F.col("assets").cast("bigint"), zero_if_null("value").alias("value")))


def asset_catalog(assets: DataFrame, products: DataFrame, movements: DataFrame,
                  last: DataFrame | None = None) -> DataFrame:
    """Every non-retired asset with product group, latest movement and consistency flag.

    ``current_contract`` is the contract of the latest movement even when
    that movement is a return.  An asset that never moved has no movement
    columns and is consistent.  ``last`` is each asset's latest movement when
    the caller already has it.
    """
    a = normalized_assets(assets).where(not_retired("status"))
    prod = checked_broadcast(normalized_products(products).select(
        "product_id", "product_group", "product_subgroup"))
    last = (last if last is not None else last_movement(movements)).select(
        "asset_id", F.col("direction").alias("last_direction"),
        F.col("moved_on").alias("last_moved_on"), F.col("contract_id").alias("current_contract"))
    j = a.join(prod, "product_id", "left").join(last, "asset_id", "left")
    return j.select("asset_id", "product_id", "description", "status", "product_group",
                    "product_subgroup", "last_direction", "last_moved_on", "current_contract",
                    inconsistent("status", "last_direction").alias("inconsistent"))
