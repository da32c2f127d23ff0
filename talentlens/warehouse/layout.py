"""Warehouse layout: two independent stores for market and population data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from talentlens import files, scratch
from talentlens.schemas import DEPARTMENTS, MARKET_TABLES, Table
from talentlens.warehouse.store import Paths, Store

MARKET_STORE = "warehouse"
POPULATION_STORE = "demographics"
STORE_TABLES = {POPULATION_STORE: (DEPARTMENTS,), MARKET_STORE: MARKET_TABLES}


def export_path(data_dir: str, table: Table) -> str:
    """Return the path of a plain Parquet table in ``data_dir`` that is not managed by a store."""
    return f"{data_dir}/{table.name}.parquet"


@dataclass(frozen=True)
class Warehouse:
    """A market store and a population store, which may be on different file systems."""

    market: Store
    population: Store

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Warehouse:
        """Return the warehouse with both stores located under ``root``."""
        return cls(
            *(
                Store(spark, f"{root}/{name}")
                for name in (MARKET_STORE, POPULATION_STORE)
            )
        )

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> Warehouse:
        """Open the warehouse at ``root``, initializing new stores from the tables in ``data_dir``.

        A new store only references those tables; they are never copied or modified. If ``root`` is
        omitted, a temporary warehouse is created in the shared scratch directory.
        """
        if root != data_dir and not files.exists(spark, data_dir):
            raise FileNotFoundError(f"There is no data folder at {data_dir}")
        warehouse = cls.at(spark, root or scratch.new_scratch_path(spark, "warehouse"))
        for name, store in warehouse.stores.items():
            with store.transaction() as txn:
                if txn.base.version == 0:
                    txn.paths.update(_resolve_table_paths(spark, data_dir, name))
        return warehouse

    @property
    def stores(self) -> dict[str, Store]:
        """Both stores, keyed by name."""
        return {POPULATION_STORE: self.population, MARKET_STORE: self.market}

    def create(self, reset: bool = False) -> None:
        """Create missing tables in both stores. ``reset`` recreates all tables as empty."""
        for name, store in self.stores.items():
            store.create(STORE_TABLES[name], reset)

    def departments(self) -> DataFrame:
        """Read the departments table from the population store."""
        return self.population.read(DEPARTMENTS)

    def read_all(self) -> dict[Table, DataFrame]:
        """Read every declared table, using a single snapshot of each store."""
        snapshots = {name: store.snapshot() for name, store in self.stores.items()}
        return {
            table: snapshots[name].read(table)
            for name in snapshots
            for table in STORE_TABLES[name]
        }


def _resolve_table_paths(spark: SparkSession, data_dir: str, store_name: str) -> Paths:
    """Locate a store's declared tables in ``data_dir``, excluding log and streaming tables."""
    snapshot = Store(spark, f"{data_dir}/{store_name}").snapshot()
    if snapshot.version:
        return {
            table.name: snapshot.paths.get(table.name, [])
            for table in STORE_TABLES[store_name]
        }
    absolute_dir = files.absolute(spark, data_dir)
    exports = {
        table.name: export_path(absolute_dir, table)
        for table in STORE_TABLES[store_name]
    }
    return {name: [path] for name, path in exports.items() if files.exists(spark, path)}
