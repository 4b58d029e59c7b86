"""The warehouse's models, wired to each other."""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.errors import IncompleteWrite
from tallyhawk.ingest.bronze import to_bronze, compute_yearly_totals
from tallyhawk.ingest.history import flatten_histories, get_latest_histories
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.operators.parsing import add_codegen_barrier
from tallyhawk.quality.rules import find_duplicate_long_keys
from tallyhawk.session import map_concurrently, run_concurrently
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import Catalog, FileCatalog
from tallyhawk.sources.frames import parse_schema
from tallyhawk.sources.schemas import require_schema
from tallyhawk.sources.tables import Store, Table
from tallyhawk.sources.workspace import as_parquet, checkpoint
from tallyhawk.warehouse import (
    baselines,
    concentration,
    deviation,
    dimensions,
    freshness,
    metrics,
    parties,
    scope,
    staging,
)
from tallyhawk.warehouse.fact import attribute_entries, build_fact
from tallyhawk.warehouse.schemas import SCHEMAS

DIMENSIONS = (
    "spender_dimension",
    "vendor_dimension",
    "category_dimension",
    "calendar_dimension",
)
STAR_MODELS = ("fact", "rejects", *DIMENSIONS)
MARTS = (
    "monthly_deviation",
    "spender_profile",
    "party_deviation",
    "party_misattribution",
    "spend_concentration",
    "freshness_report",
)
METRIC_VIEWS = (
    "spender_metrics",
    "party_deviation",
    "category_excess",
    "vendor_pareto",
    "metric_context",
)

# What one build publishes together: the marts, and what readers would otherwise derive from them on every read.
SERVED_MODELS = (
    *MARTS,
    "category_excess",
    "vendor_pareto",
    "metric_basis",
    "served_categories",
)

# The typed columns that the ranking is made from, those that all marts are, and those that the dimensions are.
RANKING_COLUMNS = (
    *("spender_id", "registry_id", "is_office", "spender_name", "term"),
    *("period", "reference_date", "net_amount", "loaded_at"),
)
MART_COLUMNS = (
    *RANKING_COLUMNS,
    "category_code",
    "category_name",
    "vendor_key",
    "vendor_doc",
    "vendor_name",
)
DIMENSION_COLUMNS = (
    *("spender_id", "registry_id", "is_office", "spender_name", "period"),
    *("category_code", "category_name", "vendor_doc", "vendor_name"),
)

_PARTITION_COLUMNS = {"fact": ["file_year"]}

# Once stored, these tables are the cheapest source of the models that they extend.
_ALSO_SERVES = {
    "fact": ("measures", "attributed"),
    "spender_profile": ("named_ranking",),
    "spend_concentration": ("vendor_shares",),
    "metric_basis": ("data_window",),
}


def model(build: Callable[[Warehouse], Any]) -> property:
    """A property that is built once, on first use, also when several threads ask for it."""
    name = build.__name__

    @wraps(build)
    def get(self: Warehouse) -> Any:
        with self._locks[name]:
            if name not in self._models:
                self._models[name] = build(self)
            return self._models[name]

    return property(get)


class Warehouse:
    """All models over one set of inputs.

    Only the models that a job asks for are built, from only the inputs that they need. ``save``
    stores a model, and models built afterwards read the stored table. Keyword arguments supply
    models ready-made, for example ``bronze=`` and ``history=`` from an earlier load.
    """

    def __init__(
        self, catalog: Catalog, store: Store, settings: Settings, **given: DataFrame
    ):
        self.catalog = catalog
        self.store = store
        self.settings = settings
        self.spark = store.spark
        self.build_id = uuid.uuid4().hex
        self._models: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)
        for name, rows in given.items():
            self._bind(name, rows)

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> Warehouse:
        """The warehouse of a folder of input tables, under the settings of the environment."""
        return cls(
            FileCatalog(spark, data_dir), Store.at(spark, out_dir), Settings.from_env()
        )

    @classmethod
    def published(cls, catalog: Catalog, store: Store, settings: Settings) -> Warehouse:
        """What was last published. Its metric views are served without touching the ledger.

        Raises:
            IncompleteWrite: If a build stopped between two tables, so that they tell different stories.
        """
        warehouse = cls(catalog, store, settings)

        def bind(name: str) -> str:
            table = warehouse.table(name)
            warehouse._bind(name, table.read_existing())
            return table.mark()

        if len(set(map_concurrently(store.spark, bind, SERVED_MODELS))) > 1:
            raise IncompleteWrite(
                f"the marts in {store.root} come from different builds; rebuild them"
            )
        return warehouse

    def table(self, name: str) -> Table:
        return self.store.table(
            name, SCHEMAS.get(name), _PARTITION_COLUMNS.get(name, ())
        )

    def save(self, name: str) -> DataFrame:
        """Replace a model's table, refusing rows that differ from its declared schema."""
        table = self.table(name)
        table.replace(getattr(self, name), self.build_id)
        return self._bind(name, table.read())

    def save_all(self, *names: str) -> None:
        map_concurrently(self.spark, self.save, names)

    def publish(self) -> None:
        """Replace everything that is served. All marts are tested against their schemas before the first is."""
        self.declared(*MARTS)
        self.save_all(*MARTS)
        self.save_all(*SERVED_MODELS[len(MARTS) :])

    def parse_once(
        self, columns: Sequence[str] | None = None, serves: str = "entries"
    ) -> Warehouse:
        """Store the typed entries in the shared folder, for a job whose models would each parse the text again.

        The ``columns`` become the model that ``serves`` names. Without them all are stored, and the rejects
        with them. The histories are read meanwhile.
        """

        def parse() -> None:
            if columns:
                self._bind(serves, as_parquet(self.entries.select(*columns)))
                return
            parsed = as_parquet(staging.parse_ledger(add_codegen_barrier(self.bronze)))
            self._bind(
                "rejects", parsed.filter("rejected IS NOT NULL").select("rejected.*")
            )
            whole = self._bind(
                "whole_entries",
                parsed.filter("rejected.entry_hash IS NULL").drop("rejected"),
            )
            self._bind("entries", staging.add_join_keys(whole))

        run_concurrently(self.spark, parse, lambda: self.versions)
        return self

    def keep(self, name: str) -> DataFrame:
        """Checkpoint a model that will be read several times, without publishing it."""
        return self._bind(name, checkpoint(getattr(self, name)))

    def gather(self, *names: str) -> list[Any]:
        """Several models, built side by side."""
        return map_concurrently(self.spark, lambda name: getattr(self, name), names)

    def declared(self, *names: str) -> dict[str, DataFrame]:
        """Several models by name, after testing those that have a declared schema against it."""
        built = dict(zip(names, self.gather(*names), strict=True))
        for name in filter(SCHEMAS.get, names):
            require_schema(built[name].schema, parse_schema(SCHEMAS[name]), name)
        return built

    def metric_views(self) -> dict[str, DataFrame]:
        return self.declared(*METRIC_VIEWS)

    def _with_lookups(self, main: str, *lookups: str) -> list[DataFrame]:
        """A model and those that will be joined to it, which are computed and weighed in the meantime."""

        def build(name: str) -> DataFrame:
            return (
                getattr(self, name)
                if name == main
                else prepare_lookup(getattr(self, name))
            )

        return map_concurrently(self.spark, build, (main, *lookups))

    def _bind(self, name: str, rows: DataFrame) -> DataFrame:
        if not isinstance(getattr(type(self), name, None), property):
            raise ValueError(f"there is no model named {name}")
        self._models.update(dict.fromkeys((name, *_ALSO_SERVES.get(name, ())), rows))
        return rows

    # Inputs

    @model
    def bronze(self) -> DataFrame:
        return to_bronze(self.catalog.read("ledger_raw"))

    @model
    def bronze_totals(self) -> DataFrame:
        """Counted apart from staging, so that the fact can be reconciled with it."""
        return checkpoint(compute_yearly_totals(self.bronze))

    @model
    def history(self) -> DataFrame:
        return flatten_histories(
            get_latest_histories(self.catalog.read("history_responses"))
        )

    @model
    def category_rules(self) -> DataFrame:
        return self.catalog.read("category_rules")

    @model
    def publication_breaks(self) -> DataFrame:
        return self.catalog.read("publication_breaks")

    # Staging

    @model
    def entries(self) -> DataFrame:
        return staging.add_join_keys(staging.stage_ledger(self.bronze))

    @model
    def whole_entries(self) -> DataFrame:
        """The typed entries, for readers of nearly all their columns."""
        return staging.stage_ledger(add_codegen_barrier(self.bronze))

    @model
    def dimension_entries(self) -> DataFrame:
        """The typed entries, for readers of only ``DIMENSION_COLUMNS``."""
        return self.entries

    @model
    def rejects(self) -> DataFrame:
        return staging.get_rejected_lines(self.bronze)

    @model
    def events(self) -> DataFrame:
        return staging.stage_history(self.history, self.settings.history_terms)

    @model
    def versions(self) -> DataFrame:
        return checkpoint(dimensions.build_member_versions(self.events))

    @model
    def measures(self) -> DataFrame:
        """The keys, dates and amounts of the entries, for models that need no history."""
        return self.entries

    @model
    def attributed(self) -> DataFrame:
        """The same with the version, party and state at the time of spending."""
        return attribute_entries(*self.gather("entries", "versions"), self.settings)

    # Scope

    @model
    def load_span(self) -> DataFrame:
        return checkpoint(freshness.load_span(self.measures))

    @model
    def closed(self) -> scope.Periods:
        return scope.closed_periods(
            self.load_span.first()["latest_period"], self.settings
        )

    @model
    def comparable(self) -> scope.Periods:
        first_break = self.publication_breaks.agg(F.min("break_start")).first()[0]
        return scope.comparable_periods(self.closed, first_break)

    @model
    def matured(self) -> DataFrame:
        """The entries of closed months."""
        return self.measures.filter(self.closed.contains())

    def ranked(self, entries: DataFrame) -> DataFrame:
        """The entries that rankings count: members' entries of the target term in comparable months."""
        return scope.filter_member_entries(entries, self.settings).filter(
            self.comparable.contains()
        )

    # Star schema

    @model
    def spender_dimension(self) -> DataFrame:
        return dimensions.spender_dimension(self.dimension_entries, self.versions)

    @model
    def vendor_dimension(self) -> DataFrame:
        return dimensions.vendor_dimension(self.dimension_entries)

    @model
    def category_dimension(self) -> DataFrame:
        return dimensions.category_dimension(
            self.dimension_entries, self.category_rules
        )

    @model
    def calendar_dimension(self) -> DataFrame:
        return dimensions.calendar_dimension(
            self.spark, self.closed, self.comparable, self.settings
        )

    @model
    def fact(self) -> DataFrame:
        entries, versions, comparable = self.gather(
            "whole_entries", "versions", "comparable"
        )
        attributed = attribute_entries(
            staging.add_join_keys(entries), versions, self.settings
        )
        return build_fact(
            attributed, self.category_rules, self.closed, comparable, self.settings
        )

    @model
    def repeated_hashes(self) -> DataFrame:
        return find_duplicate_long_keys(self.fact, ["entry_hash"])

    # Marts

    @model
    def version_months(self) -> DataFrame:
        return deviation.version_months(
            scope.filter_member_entries(self.attributed, self.settings)
        )

    @model
    def compared_months(self) -> DataFrame:
        return deviation.with_peer_baseline(self.version_months)

    @model
    def monthly_deviation(self) -> DataFrame:
        months, comparable = self.gather("compared_months", "comparable")
        return deviation.monthly_deviation(months, self.closed, comparable)

    @model
    def spender_deviation(self) -> DataFrame:
        return deviation.spender_deviation(self.monthly_deviation)

    @model
    def top_of_ranking(self) -> DataFrame:
        """The figures of the spenders in alert, for jobs that do not need their names."""
        return self.spender_deviation.filter(metrics.in_alert(self.settings))

    @model
    def party_trajectory(self) -> DataFrame:
        return parties.party_trajectory(self.spender_dimension, self.settings)

    @model
    def vendor_hhi(self) -> DataFrame:
        return concentration.vendor_hhi(self.ranked(self.measures))

    @model
    def named_ranking(self) -> DataFrame:
        return metrics.named_ranking(
            *self._with_lookups("spender_deviation", "party_trajectory")
        )

    @model
    def spender_profile(self) -> DataFrame:
        return metrics.spender_profile(
            *self._with_lookups("named_ranking", "vendor_hhi")
        )

    @model
    def party_deviation(self) -> DataFrame:
        return parties.party_deviation(self.monthly_deviation, self.settings)

    @model
    def party_misattribution(self) -> DataFrame:
        return parties.party_misattribution(
            *self._with_lookups("monthly_deviation", "party_trajectory")
        )

    @model
    def vendor_shares(self) -> DataFrame:
        attributed, _ = self.gather("attributed", "comparable")
        return concentration.vendor_shares(self.ranked(attributed))

    @model
    def vendor_names(self) -> DataFrame:
        return self.vendor_dimension.select("vendor_key", "vendor_name")

    @model
    def spend_concentration(self) -> DataFrame:
        return concentration.spend_concentration(
            *self._with_lookups("vendor_shares", "vendor_names")
        )

    @model
    def freshness_report(self) -> DataFrame:
        return freshness.freshness_report(self.load_span, self.closed, self.settings)

    # Mean against median

    @model
    def twice_compared_months(self) -> DataFrame:
        months, comparable = run_concurrently(
            self.spark, lambda: self.keep("version_months"), lambda: self.comparable
        )
        return baselines.with_both_baselines(months.filter(comparable.contains()))

    @model
    def cell_baselines(self) -> DataFrame:
        return baselines.cell_baselines(self.twice_compared_months)

    @model
    def baseline_comparison(self) -> DataFrame:
        return baselines.baseline_comparison(self.twice_compared_months, self.settings)

    # Metric views, which read nothing but marts and the hand-kept breaks

    @model
    def served_categories(self) -> DataFrame:
        """The category dimension as of the published marts. The dimension itself is replaced before any gate."""
        return self.category_dimension

    @model
    def spender_metrics(self) -> DataFrame:
        return metrics.spender_metrics(self.spender_profile, self.settings)

    @model
    def alerts(self) -> DataFrame:
        return self.named_ranking.filter(metrics.in_alert(self.settings))

    @model
    def category_excess(self) -> DataFrame:
        return concentration.category_excess(self.vendor_shares)

    @model
    def vendor_pareto(self) -> DataFrame:
        return concentration.vendor_pareto(self.spend_concentration)

    @model
    def data_window(self) -> DataFrame:
        return metrics.data_window(self.monthly_deviation, self.freshness_report)

    @model
    def metric_basis(self) -> DataFrame:
        return metrics.metric_basis(
            self.data_window, self.party_misattribution, self.publication_breaks
        )

    @model
    def metric_context(self) -> DataFrame:
        return metrics.metric_context(self.metric_basis, self.settings)
