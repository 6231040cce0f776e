"""Build the inventory reports from one set of source tables, reusing shared intermediate results."""

from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame

from tallyworks.inventory import counting, kpis, positions, replenishment
from tallyworks.inventory.policy import ControlPolicy, ReplenishmentPolicy
from tallyworks.session import computed_once, run_concurrently
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Tables


@dataclass
class InventoryAnalysis:
    """Builds each report lazily on first access, reading only the source tables it needs.

    The SKU-location and SKU tables feed maxima, percentiles and several reports, so they are materialized once. Set
    ``skus_only`` if no SKU-location or location report is needed; pairs are then aggregated directly into SKU totals.
    """

    tables: Tables
    supply_policy: ReplenishmentPolicy = ReplenishmentPolicy()
    control_policy: ControlPolicy = ControlPolicy()
    skus_only: bool = False

    @property
    def products(self) -> DataFrame:
        return self.tables["product_master"]

    @property
    def snapshots(self) -> DataFrame:
        return self.tables["inventory_snapshot"]

    @property
    def movements(self) -> DataFrame:
        return self.tables["stock_transactions"]

    @property
    def orders(self) -> DataFrame:
        return self.tables["demand_orders"]

    @property
    def counts(self) -> DataFrame:
        return self.tables["cycle_counts"]

    @computed_once
    def recorded_pairs(self) -> DataFrame:
        return materialize(positions.recorded_pairs(self.snapshots, self.products))

    @property
    def pairs(self) -> DataFrame:
        return self.recorded_pairs.filter("usable")

    @property
    def period(self) -> Column:
        if self.skus_only:
            return positions.snapshot_period(self.snapshots)
        boundary_dates = self.recorded_pairs.selectExpr(
            "explode(array(first_day, last_day)) AS snapshot_date"
        )
        return positions.snapshot_period(boundary_dates)

    @computed_once
    def activity(self) -> DataFrame:
        return materialize(counting.pair_activity(self.counts, self.movements))

    @computed_once
    def sku_positions(self) -> DataFrame:
        pairs = positions.pair_history(self.snapshots) if self.skus_only else self.pairs
        return positions.sku_positions(pairs, self.products)

    @computed_once
    def supply(self) -> DataFrame:
        supply = replenishment.sku_supply(
            self.sku_positions, self.orders, self.period, self.supply_policy
        )
        return materialize(supply)

    @computed_once
    def thresholds(self) -> dict[str, Decimal]:
        return replenishment.materiality_thresholds(self.supply, self.supply_policy)

    @computed_once
    def sku_tiers(self) -> DataFrame:
        return replenishment.with_tiers(self.supply, self.thresholds)

    @computed_once
    def pair_tiers(self) -> DataFrame:
        return counting.assign_control_tiers(
            self.pairs, counting.pair_recounts(self.counts), self.control_policy
        )

    @computed_once
    def pair_scores(self) -> DataFrame:
        return counting.score_pairs(
            self.pairs, self.activity, self.products, self.control_policy
        )

    @computed_once
    def replenishment_queue(self) -> DataFrame:
        return replenishment.rank_replenishment_queue(
            self.sku_tiers, self.supply_policy
        )

    @computed_once
    def stockout_report(self) -> DataFrame:
        return replenishment.filter_stockout_risks(self.replenishment_queue)

    @computed_once
    def count_queue(self) -> DataFrame:
        return counting.rank_count_queue(self.pair_scores)

    @computed_once
    def location_summary(self) -> DataFrame:
        return counting.location_summary(self.pairs, self.counts, self.movements)

    @computed_once
    def operating_rates(self) -> DataFrame:
        return kpis.operating_rates(self.pairs, self.counts, self.orders)

    @computed_once
    def historical_stockout_rate(self) -> DataFrame:
        sources = self.snapshots, self.products, self.orders
        return replenishment.historical_stockout_rate(
            *sources, self.period, self.supply_policy
        )

    @computed_once
    def queue_figures(self) -> DataFrame:
        return kpis.queue_figures(
            *self.build("sku_tiers", "pair_tiers"), self.thresholds
        )

    @computed_once
    def kpi_summary(self) -> DataFrame:
        return kpis.kpi_summary(
            self.build("operating_rates", "historical_stockout_rate", "queue_figures")
        )

    @computed_once
    def kpi_cards(self) -> DataFrame:
        return kpis.kpi_cards(
            kpis.kpi_summary(
                self.build("operating_rates", "queue_figures"), kpis.CARD_METRICS
            )
        )

    @computed_once
    def strict_replenishment_queue(self) -> DataFrame:
        supply = replenishment.strict_supply(
            self.sku_positions, self.orders, self.period, self.supply_policy
        )
        supply = materialize(supply)
        thresholds = replenishment.materiality_thresholds(supply, self.supply_policy)
        return replenishment.strict_report(replenishment.with_tiers(supply, thresholds))

    @computed_once
    def strict_count_queue(self) -> DataFrame:
        return counting.assign_strict_control_tiers(
            self.pairs, self.counts, self.movements, self.control_policy
        )

    def build(self, *report_names: str) -> list[DataFrame]:
        """Build several reports concurrently, given their attribute names."""
        return run_concurrently(
            self.products.sparkSession,
            [partial(getattr, self, name) for name in report_names],
        )
