"""Runnable jobs: each takes a SparkSession and the location of the raw tables.

These are the entry points a scheduler calls.  Each builds the lazy plan
from the operator modules and returns the result DataFrame; writing it is
left to the caller unless the job's purpose is to publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, Settings
from fleetledger.operators import balance as bal
from fleetledger.operators import benchmark_sources as bs
from fleetledger.operators import earlier_cost as ec
from fleetledger.operators import lane_order as lo
from fleetledger.operators import order_history as oh
from fleetledger.operators import orders as od
from fleetledger.operators import quality as qa
from fleetledger.operators import rates as rt
from fleetledger.operators import reports as rp
from fleetledger.operators import tenders as td
from fleetledger.operators import timeline as tl
from fleetledger.sources.tables import Tables


def _t(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def _published(spark: SparkSession, df: DataFrame, name: str, output: str | None,
               partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's table for the next layer and return the rows as stored."""
    from fleetledger.sources.storage import publish_table, read_published, shared_folder

    path = output or shared_folder(spark, name.replace("_", "-"))
    publish_table(df, path, partition_by)
    return read_published(spark, path, df)


# Orders and scope

def scoped_orders(spark: SparkSession, location: str, cfg: Settings = DEFAULT, basis: str = "timestamp") -> DataFrame:
    """Orders inside the analysis scope (markets, categories, years, status, type, order number)."""
    return od.scoped_orders(_t(spark, location).transport_orders, cfg, basis)


def fleet_orders(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """In-scope orders run by the own fleet, by transport-mode or carrier-code pattern."""
    return od.fleet_orders(_t(spark, location).transport_orders, cfg)


def shipped_external_orders(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """In-scope orders of outside carriers shipped before the cut-off: the market-rate population."""
    return od.shipped_external_orders(_t(spark, location).transport_orders, cfg)


def order_route_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Every order with its route and ship month; unknown lanes keep no route."""
    t = _t(spark, location)
    return od.order_route_lookup(t.transport_orders, t.routes)


def scope_funnel(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How many orders each scope rule removes, in rule order."""
    return od.scope_funnel(_t(spark, location).transport_orders, cfg)


def location_name_variants(spark: SparkSession, location: str) -> DataFrame:
    """Location ids spelled more than one way, which split lane groups."""
    return od.location_name_variants(_t(spark, location).transport_orders)


def calendar_days(spark: SparkSession, location: str) -> DataFrame:
    """Calendar dimension over the orders' created dates, with ISO weeks."""
    return rp.calendar_days(_t(spark, location).transport_orders)


def route_label_check(spark: SparkSession, location: str) -> DataFrame:
    """Route labels rebuilt from their base columns, with mismatches flagged."""
    return rp.route_label_check(_t(spark, location).routes)


def fleet_share_by_route_month(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Share of in-scope orders per route and ship month run by the fleet."""
    t = _t(spark, location)
    scoped = (t.transport_orders.filter(od.in_scope(cfg, "date"))
              .select("order_key", od.is_fleet(cfg).alias("_fleet")))
    lookup = od.order_route_lookup(t.transport_orders, t.routes)
    return rp.fleet_share_by_route_month(scoped, "_fleet", lookup)


# Market rates

def latest_tender_class(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Spot / non-spot class of each in-scope order from its latest tender-type line."""
    t = _t(spark, location)
    return rt.latest_tender_class(t.transport_orders, t.transport_order_change_log, cfg)


def ftl_charge_lines(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Distinct full-truckload charge lines of shipped outside orders, in euros."""
    t = _t(spark, location)
    return rt.ftl_charge_lines(t.transport_orders, t.freight_order_charges, cfg)


def lane_benchmark_rates(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                         output: str | None = None) -> DataFrame:
    """Lane rates, written for the reporting layer."""
    lines, classes = rt.rate_inputs(_t(spark, location), cfg)
    return _published(spark, rt.lane_benchmark_rates(lines, classes), "lane_benchmark_rates", output)


def ordered_lane_rates(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                       output: str | None = None) -> DataFrame:
    """Lane rates numbered in reading order; writes them and, beside them, the orders behind each rate."""
    from fleetledger.sources.storage import publish_table, read_published, shared_folder

    root = output or shared_folder(spark, "ordered-lane-rates")
    lines, classes = rt.rate_inputs(_t(spark, location), cfg)
    ordered = lo.ordered_lane_rates(rt.lane_benchmark_rates(lines, classes))
    lo.publish_in_order(ordered, f"{root}/rates")
    rates = read_published(spark, f"{root}/rates", ordered)
    publish_table(lo.orders_behind_rates(rates, lines, classes), f"{root}/orders")
    return rates


def _route_month_rates(spark: SparkSession, location: str, cfg: Settings) -> DataFrame:
    t = _t(spark, location)
    lines, classes = rt.rate_inputs(t, cfg)
    return rt.route_month_rates(lines, classes, t.routes)


def route_month_rates(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                      output: str | None = None) -> DataFrame:
    """The benchmark table, written partitioned by month for the balance job."""
    return _published(spark, _route_month_rates(spark, location, cfg), "route_month_rates", output, ["year_month"])


def spot_contract_spread(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Per route and month, spot mean minus non-spot mean, and their ratio."""
    return rt.spot_contract_spread(_route_month_rates(spark, location, cfg))


def rate_month_over_month(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Change of each route's means on the calendar month before."""
    return rt.rate_month_over_month(_route_month_rates(spark, location, cfg))


def route_rate_volatility(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Per route, spread of its monthly spot and non-spot means."""
    return rt.route_rate_volatility(_route_month_rates(spark, location, cfg))


def route_rate_quantiles_approx(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile of euro charge per route and month."""
    t = _t(spark, location)
    lines = rt.ftl_charge_lines(t.transport_orders, t.freight_order_charges, cfg)
    return rt.route_rate_quantiles_approx(lines, t.routes)


def route_distinct_orders_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct charged orders per route, with exact line counts."""
    t = _t(spark, location)
    return rt.route_distinct_orders_approx(t.transport_orders, t.freight_order_charges, t.routes)


def currency_exposure(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Charge volume by currency and month, in local money and euros."""
    return rt.currency_exposure(_t(spark, location).freight_order_charges, cfg)


def carrier_spend_by_month(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Monthly euro spend per carrier with its share of the month."""
    return rt.carrier_spend_by_month(_t(spark, location).freight_order_charges, cfg)


def charge_line_quality(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Per order number: repeats, near repeats, unpriced and unknown-currency lines."""
    t = _t(spark, location)
    return qa.charge_line_quality(t.freight_order_charges, t.transport_orders, cfg)


# Tenders

def tender_awards(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Distinct (order, carrier, round) of awarded responses of fleet orders."""
    return td.tender_awards(_t(spark, location), cfg)


def last_external_award(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Last round awarded to an outside carrier, per fleet order."""
    return td.last_external_award(td.tender_awards(_t(spark, location), cfg), cfg)


def first_fleet_award_after_external(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """First fleet award after the last outside award, and the gap."""
    awards = td.tender_awards(_t(spark, location), cfg)
    return td.first_fleet_award_after_external(awards, td.last_external_award(awards, cfg), cfg)


def direct_fleet_orders(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """In-scope orders with a request sent straight to a fleet desk."""
    return td.direct_fleet_orders(_t(spark, location), cfg)


def tender_gap_exclusions(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Fleet orders excluded from the earlier cost by the tender-gap rule."""
    return td.exclusions_from_tables(_t(spark, location), cfg)


def lowest_spot_bid(spark: SparkSession, location: str) -> DataFrame:
    """Lowest valid bid per order and its carrier."""
    return td.lowest_spot_bid(_t(spark, location))


def rank1_carrier_cost(spark: SparkSession, location: str) -> DataFrame:
    """Contracted rate of the first-ranked carrier per route."""
    return td.rank1_carrier_cost(_t(spark, location).contract_rates)


def tender_round_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Per order: rounds, steps, requests, answers and awards of its tendering."""
    return td.tender_round_funnel(_t(spark, location))


def carrier_tender_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Per carrier: responses, answers, awards and valid bids."""
    return td.carrier_tender_scorecard(_t(spark, location))


# Audit-log history and earlier cost

def _history(spark: SparkSession, location: str, cfg: Settings) -> tl.History:
    return tl.History(_t(spark, location), cfg)


def audit_changes(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Carrier, amount and resource changes of fleet orders, cleaned and timestamped."""
    return tl.audit_changes(_t(spark, location), cfg)


def fleet_resource_events(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Moments a fleet truck was attached to a fleet order."""
    return _history(spark, location, cfg).resources


def carrier_change_events(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Carrier reassignments of fleet orders."""
    return _history(spark, location, cfg).carriers


def standalone_resource_events(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Fleet resource events with no carrier change within the boundary band."""
    return _history(spark, location, cfg).standalone


def carrier_windows(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Half-open windows of each fleet order's carrier history."""
    h = _history(spark, location, cfg)
    return tl.carrier_windows(h.carriers, h.standalone, cfg)


def carrier_timeline(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Each window with its carrier in force and fleet / shared / outside flags."""
    return _history(spark, location, cfg).timeline


def last_carrier_status(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Latest window with a non-blank carrier, per fleet order."""
    return _history(spark, location, cfg).status


def last_external_window(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Latest window held by a valid outside carrier, per fleet order."""
    return _history(spark, location, cfg).last_external


def fleet_handbacks(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Orders the fleet held at some point that ended with an outside carrier."""
    h = _history(spark, location, cfg)
    return tl.fleet_handbacks(h.timeline, h.status)


def order_state_history(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                        output: str | None = None) -> DataFrame:
    """Dated versions of every order: carrier, amount, currency and truck per period, written as a table."""
    t = _t(spark, location)
    return _published(spark, oh.order_state_history(t.change_header, t.change_position, cfg), "order_state_history", output)


def net_amount_changes(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Net amount changes parsed from audit text and converted to euros."""
    return ec.net_amount_changes(tl.audit_changes(_t(spark, location), cfg), cfg)


def main_cost_match(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Last positive amount set inside the last outside window of takeover orders."""
    return ec.EarlierCost(_t(spark, location), cfg).main


def fallback_cost_match(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Old value of the earliest amount change of takeover orders."""
    return ec.EarlierCost(_t(spark, location), cfg).fallback


def earlier_assigned_cost(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                          output: str | None = None) -> DataFrame:
    """Earlier costs of takeover orders, written for the fact assembly."""
    return _published(spark, ec.earlier_assigned_cost(_t(spark, location), cfg), "earlier_assigned_cost", output)


def earlier_cost_funnel(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Fleet orders remaining at each stage of the earlier-cost logic."""
    return ec.earlier_cost_funnel(_t(spark, location), cfg)


# Balance and reports

def fleet_order_facts(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                      output: str | None = None) -> DataFrame:
    """The order fact, written partitioned by month."""
    return _published(spark, bal.Balance(_t(spark, location), cfg).facts, "fleet_order_facts", output,
                      ["year_month"])


def order_cost_balance(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                       output: str | None = None) -> DataFrame:
    """The balance fact, written partitioned by month."""
    return _published(spark, bal.Balance(_t(spark, location), cfg).balance, "order_cost_balance", output,
                      ["year_month"])


def order_overspend_balance(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """The balance with the opposite sign: fleet cost minus alternative."""
    return bal.order_overspend_balance(bal.Balance(_t(spark, location), cfg).balance)


def enriched_order_facts(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """The balance fact with route, carrier and calendar attributes."""
    return bal.Balance(_t(spark, location), cfg).enriched()


def _enriched(spark: SparkSession, location: str, cfg: Settings, keep: list[str] | None = None) -> DataFrame:
    return bal.Balance(_t(spark, location), cfg).enriched(keep)


def executive_summary(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """One-row overview of orders, coverage, costs, savings, losses and net balance."""
    return rp.executive_summary(_enriched(spark, location, cfg))


def transport_kpis(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Cost per order, cost per km and win rate by tender type and service request."""
    return rp.transport_kpis(_enriched(spark, location, cfg))


def regional_performance(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Measures by region and source country with subtotals and a grand total."""
    return rp.regional_performance(_enriched(spark, location, cfg))


def route_profitability(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Per route: total and mean balance and its share of the alternative cost."""
    return rp.route_profitability(_enriched(spark, location, cfg))


def route_extremes(spark: SparkSession, location: str, cfg: Settings = DEFAULT, k: int = 10) -> DataFrame:
    """The k most and k least profitable routes."""
    return rp.route_extremes(route_profitability(spark, location, cfg), k)


def cost_deviations(spark: SparkSession, location: str, cfg: Settings = DEFAULT, share: float = 0.25) -> DataFrame:
    """Compared orders whose balance is at least a share of the alternative."""
    return rp.cost_deviations(_enriched(spark, location, cfg), share)


def tendering_inefficiency(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Per route: spot share, spot premium and loss-making takeovers."""
    b = bal.Balance(_t(spark, location), cfg)
    return rp.tendering_inefficiency(b.balance, b.rates)


def carrier_opportunities(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Per carrier behind the alternative: orders it would have run cheaper."""
    return rp.carrier_opportunities(_enriched(spark, location, cfg))


def monthly_trend(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Monthly balance with change and running total, empty months kept."""
    return rp.monthly_trend(_enriched(spark, location, cfg))


def weekly_trend(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Weekly balance by ISO week with change and running total, empty weeks kept."""
    return rp.weekly_trend(_enriched(spark, location, cfg))


DRILL_COLUMNS = ["earlier_assigned_cost", "lowest_spot_bid", "avg_spot_rate_cost", "avg_non_spot_rate_cost",
                 "rank_1_carrier_cost", "cost_balance_source"]


def order_drillthrough(spark: SparkSession, location: str, cfg: Settings = DEFAULT, **filters) -> DataFrame:
    """The orders behind one report cell, with every candidate and the rule that fired."""
    return rp.order_drillthrough(_enriched(spark, location, cfg, DRILL_COLUMNS), **filters)


def source_mix(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Order share and balance per benchmark source within each region."""
    return rp.source_mix(_enriched(spark, location, cfg))


def naive_vs_realistic(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Per route: balance against the cheapest contract next to the rule-based balance."""
    t = _t(spark, location)
    return rp.naive_vs_realistic(bal.Balance(t, cfg).balance, t.contract_rates)


def takeover_balance_by_carrier_month(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Balance of takeovers per replaced outside carrier and month."""
    return rp.takeover_balance_by_carrier_month(bal.Balance(_t(spark, location), cfg).balance)


def balance_quantiles_approx(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of the balance per region."""
    return rp.balance_quantiles_approx(_enriched(spark, location, cfg))


def balance_by_benchmark_source(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                                output: str | None = None) -> DataFrame:
    """Orders and balance per benchmark source and category; publishes the source dimension for the reports."""
    sources = _published(spark, bs.source_dimension(spark), "benchmark_sources", output)
    return bs.balance_by_benchmark_source(bal.Balance(_t(spark, location), cfg).balance, sources)


def benchmark_source_agreement(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """How far benchmarks of the same order lie apart, per pair of sources."""
    return bs.benchmark_source_agreement(bal.Balance(_t(spark, location), cfg).balance)


def missing_benchmark_causes(spark: SparkSession, location: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Why fleet orders lack a comparison, with the nearest month their route was priced in."""
    b = bal.Balance(_t(spark, location), cfg)
    return bs.missing_benchmark_causes(b.balance, b.rates)


def outside_price_model(spark: SparkSession, location: str, cfg: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Learn what outside carriers charge; stores the model and estimates for orders without a comparison."""
    from fleetledger.plans.price_model import outside_price_model as learn
    from fleetledger.sources.storage import shared_folder

    return learn(_t(spark, location), root or shared_folder(spark, "price-model"), cfg)


# Data quality

def audit_change_volume(spark: SparkSession, location: str) -> DataFrame:
    """Audit volume per class, field and month, with the hottest object."""
    t = _t(spark, location)
    return qa.audit_change_volume(t.change_header, t.change_position)


def orphan_reference_check(spark: SparkSession, location: str) -> DataFrame:
    """Child rows whose key finds no parent, per table link."""
    return qa.orphan_reference_check(_t(spark, location))


def operational_table_validation(spark: SparkSession, location: str) -> DataFrame:
    """Expected columns and types of every input table; a failed table raises an error."""
    from fleetledger.sources.validation import operational_table_validation as validate
    from fleetledger.sources.validation import require_valid
    return require_valid(validate(spark, location))


# Exchange, publishing and incremental maintenance

def dimension_csv_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    """Write routes and carriers as reporting-tool CSV and read both back; returns the routes."""
    from fleetledger.sources.csv import exchange_dimension
    from fleetledger.sources.storage import shared_folder

    t = _t(spark, location)
    folder = shared_folder(spark, "dimension-csv")
    exchange_dimension(t.carrier_master, f"{folder}/carrier_master")
    return exchange_dimension(t.routes, f"{folder}/routes")


def fleet_balance_batch_run(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                            output_location: str | None = None) -> DataFrame:
    """Validate, then publish rates, earlier costs, the balance fact and reports; resumable."""
    from fleetledger.plans.batch_run import fleet_balance_batch_run as run
    from fleetledger.sources.storage import shared_folder

    return run(spark, location, output_location or shared_folder(spark, "balance-run"), cfg)


def reporting_model_export(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                           root: str | None = None) -> DataFrame:
    """Publish the order fact and its five tables as one set of CSV files; returns the link report."""
    from fleetledger.plans.model_export import reporting_model_export as export
    from fleetledger.sources.storage import shared_folder

    return export(_t(spark, location), root or shared_folder(spark, "reporting-model"), cfg)


def order_balance_upsert(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                         root: str | None = None) -> DataFrame:
    """Keep the published balance fact current from the input rows added since the last run."""
    from fleetledger.plans.balance_upsert import order_balance_upsert as upsert
    from fleetledger.sources.storage import shared_folder

    table = upsert(spark, location, root or shared_folder(spark, "balance-fact"), cfg)
    return table.select("order_id", "year_month", "alternative_cost", "cost_balance_source_key", "cost_balance")


def rates_incremental_refresh(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                              root: str | None = None) -> DataFrame:
    """Refresh the published route-month rates from the input rows added since the last run."""
    from fleetledger.plans.rates_refresh import rates_incremental_refresh as refresh
    from fleetledger.sources.storage import shared_folder

    return refresh(spark, location, root or shared_folder(spark, "route-rates"), cfg)


def audit_log_dedup_ingest(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Append new, distinct audit rows to the landed change table."""
    from fleetledger.plans.incremental import audit_log_dedup_ingest as ingest
    from fleetledger.sources.storage import shared_folder

    t = _t(spark, location)
    return ingest(spark, t.change_header, t.change_position, table or shared_folder(spark, "audit-changes"))


# Streaming

def _stream_folders(spark: SparkSession, purpose: str, state: str | None, checkpoint: str | None):
    from fleetledger.sources.storage import shared_folder

    if state and checkpoint:
        return state, checkpoint
    root = shared_folder(spark, purpose)
    return state or f"{root}/state", checkpoint or f"{root}/checkpoint"


def stream_current_carrier(spark: SparkSession, location: str, state: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Current carrier per order, kept by a stream over audit headers and positions."""
    from fleetledger.sources.tables import table_path
    from fleetledger.streaming.state_tables import stream_current_carrier as run

    state, checkpoint = _stream_folders(spark, "current-carrier", state, checkpoint)
    return run(spark, table_path(location, "change_position"), table_path(location, "change_header"), state, checkpoint)


def stream_latest_tender_type(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                              state: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Latest tender-type line per order node, kept by a stream over the order log."""
    from fleetledger.sources.tables import table_path
    from fleetledger.streaming.state_tables import stream_latest_tender_type as run

    state, checkpoint = _stream_folders(spark, "latest-tender", state, checkpoint)
    return run(spark, table_path(location, "transport_order_change_log"), state, checkpoint, cfg)


def stream_route_charge_totals(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                               state: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running euro totals per route and month, kept by a stream over charge lines."""
    from fleetledger.sources.tables import table_path
    from fleetledger.streaming.state_tables import stream_route_charge_totals as run

    t = _t(spark, location)
    state, checkpoint = _stream_folders(spark, "route-charges", state, checkpoint)
    return run(spark, table_path(location, "freight_order_charges"), t.transport_orders, t.routes, state,
               checkpoint, cfg)


def stream_earlier_assigned_cost(spark: SparkSession, location: str, cfg: Settings = DEFAULT,
                                 root: str | None = None) -> DataFrame:
    """Earlier costs maintained from streamed audit and tender tables."""
    from fleetledger.sources.storage import shared_folder
    from fleetledger.sources.tables import table_path
    from fleetledger.streaming.earlier_cost_stream import STREAMED
    from fleetledger.streaming.earlier_cost_stream import stream_earlier_assigned_cost as run

    t = _t(spark, location)
    sources = {name: table_path(location, name) for name in STREAMED}
    return run(spark, sources, t.transport_orders, t.carrier_master, root or shared_folder(spark, "earlier-stream"),
               cfg)


def charge_intake(spark: SparkSession, location: str, cfg: Settings = DEFAULT, root: str | None = None) -> DataFrame:
    """Charge lines landed from a stream, priced in euros or set aside until they can be."""
    from fleetledger.sources.storage import shared_folder
    from fleetledger.sources.tables import table_path
    from fleetledger.streaming.charge_intake import charge_intake as run

    return run(spark, table_path(location, "freight_order_charges"), table_path(location, "transport_orders"),
               root or shared_folder(spark, "charge-intake"), cfg)
