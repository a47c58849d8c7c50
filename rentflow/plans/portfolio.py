"""Portfolio jobs over a folder of source tables.

Each function takes a session and the folder holding the source tables and
returns a lazy DataFrame; the parameters are the business defaults (reports
of the 2026 season, commission quarter Q2 2026, cut-off 2026-09-30).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import customers, portfolio, positions, prices, register, rentals, results
from rentflow.plans.feeds import service_order_rows
from rentflow.sources.tables import Sources

# Start of the reporting season used by the billing figures.
SEASON_START = "2026-01-01"
AS_OF = "2026-09-30"


def contract_monthly_value(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.contract_monthly_value(s.contracts, s.movements, s.assets, s.price_lines, s.invoices)


def fleet_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.fleet_utilization(s.contracts, s.movements, s.assets, s.products, s.price_lines)


def expiring_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.expiring_contracts(s.contracts, s.movements, s.assets, s.price_lines, s.invoices)


def idle_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.idle_assets(s.movements, s.assets, s.products)


def asset_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product group: turnarounds from a return to the next send, with median and mean days."""
    s = Sources(spark, source_dir)
    return portfolio.asset_turnaround(s.movements, s.assets, s.products)


def last_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return positions.last_movement(s.movements).select(
        "asset_id", "row_id", "contract_id", "direction", "moved_on", "seq", "plan")


def active_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return customers.active_contracts(s.contracts, s.invoices)


def deployed_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    dep = positions.deployed_assets(positions.last_movement(s.movements), s.contracts)
    return (customers.with_customer_name(dep, s.invoices)
            .select("asset_id", "contract_id", "customer_id", "customer_name", "moved_on", "plan"))


def portfolio_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.portfolio_lines(s.contracts, s.movements, s.assets, s.products, s.price_lines)


def latest_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.latest_price(Sources(spark, source_dir).price_lines)


def first_price_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 'product - price' label of each contract's first price line, as a join hint."""
    return prices.first_price_line(Sources(spark, source_dir).price_lines)


def recent_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five movements of every asset with the highest row ids."""
    return positions.recent_movements(Sources(spark, source_dir).movements, n=5)


def first_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest send date of each asset, falling back to its latest movement date."""
    return positions.first_delivery(Sources(spark, source_dir).movements)


def contract_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.contract_overview(s.contracts, s.movements, s.price_lines, s.invoices, SEASON_START)


def contract_health(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.contract_health(s.contracts, s.movements, s.price_lines, s.invoices, SEASON_START)


def contract_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.contract_alerts(contract_health(spark, source_dir), tolerance=5)


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.portfolio_kpis(s.contracts, s.movements, s.price_lines)


def top_contracts_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.top_contracts_by_value(s.contracts, s.price_lines, s.invoices, n=10)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.top_products(s.contracts, s.price_lines, s.products, n=15)


def contract_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.contract_products(s.contracts, s.price_lines, s.invoices, s.products)


def deployed_asset_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.deployed_asset_sheet(s.contracts, s.movements, s.invoices, s.crm_assets, s.price_lines)


def customer_portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return portfolio.customer_portfolio_value(s.assets, s.movements, s.contracts, s.price_lines)


def sort_by_numeric_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deployed assets numbered as the printed sheet lists them: by contract code as a number, then by asset."""
    s = Sources(spark, source_dir)
    deployed = positions.deployed_assets(positions.last_movement(s.movements), s.contracts)
    return positions.sheet_order(deployed)


def rental_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each asset was out, on which contract, and for how long."""
    return rentals.rental_periods(Sources(spark, source_dir).movements, AS_OF)


def asset_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchased asset: cost, rent earned so far, and whether it has paid for itself."""
    s = Sources(spark, source_dir)
    return rentals.asset_payback(register.clean_asset_register(s.asset_register), s.movements, s.assets,
                                 s.price_lines, AS_OF)


def rent_billing_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contract and month: the rent its assets should bring against what was invoiced."""
    s = Sources(spark, source_dir)
    return rentals.rent_billing_gap(s.contracts, s.movements, s.assets, s.price_lines, s.invoices, AS_OF)


def custody_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every movement that can't follow the asset's movement before it."""
    return rentals.custody_breaks(Sources(spark, source_dir).movements)


def contract_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each contract has earned after supplier bills, commission and the wear of its assets."""
    s = Sources(spark, source_dir)
    return results.contract_result(s.invoices, s.payables, s.movements, register.clean_asset_register(s.asset_register), AS_OF)


def contract_service_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service orders per contract against the days its assets were out."""
    s = Sources(spark, source_dir)
    return results.contract_service_load(service_order_rows(s), s.movements, AS_OF)


def recurring_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by month, how recurring rent moved: customers gained and lost, growth and shrinkage."""
    s = Sources(spark, source_dir)
    return results.recurring_revenue_bridge(s.contracts, s.movements, s.assets, s.price_lines, AS_OF)
