"""Shared set-up of the jobs: inputs, load profiles, stitched readings, master."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattwise.operators.master import LoadProfiles, demand_price_elasticity, load_profiles, with_day
from wattwise.operators.readings import stitch_shards, stitch_shards_by_day
from wattwise.session import storage_root
from wattwise.sources.manifest import (
    AGREEMENTS, COEFFICIENTS, ESTIMATES, INPUT_TABLES, READING_SHARDS, load_input,
)
from wattwise.sources.store import read_table, rows_fingerprint, table_record


@dataclass
class Inputs:
    """Lazily loaded inputs of one job over the tables in ``root``."""

    spark: SparkSession
    root: str
    _tables: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """One input under its contract, read on first use."""
        if name not in self._tables:
            self._tables[name] = load_input(self.spark, self.root, name)
        return self._tables[name]

    @property
    def agreements(self) -> DataFrame:
        return self.table(AGREEMENTS)

    @property
    def estimates(self) -> DataFrame:
        return self.table(ESTIMATES)

    @property
    def coefficients(self) -> DataFrame:
        return self.table(COEFFICIENTS)

    @property
    def shards(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in READING_SHARDS}

    @cached_property
    def profiles(self) -> LoadProfiles:
        return load_profiles(self.coefficients)

    def readings(self) -> DataFrame:
        """The stitched reading series."""
        return stitch_shards(self.shards)

    @cached_property
    def fingerprint(self) -> str:
        """Fingerprint of the seven inputs' rows (see ``rows_fingerprint``)."""
        return rows_fingerprint({name: self.table(name) for name in INPUT_TABLES})

    def stored_master(self) -> DataFrame | None:
        """The stored master if it is whole and was built from the inputs as they are now."""
        record = table_record(self.spark, self.table_path("demand_price_elasticity"))
        if record is None or record["built_from"] != self.fingerprint:
            return None
        return read_table(self.spark, self.table_path("demand_price_elasticity"))

    def master(self, **options) -> DataFrame:
        """The master table: the stored one if it is current, a lazy plan otherwise or for a variant."""
        current = None if options else self.stored_master()
        return self.build_master(**options) if current is None else current

    def master_by_day(self) -> DataFrame:
        """The master table with the UTC ``day`` of each row, for analyses by meter and day."""
        current = self.stored_master()
        return self.build_master(keep_day=True) if current is None else with_day(current)

    def build_master(self, **options) -> DataFrame:
        """The master table as a lazy plan (see ``demand_price_elasticity``)."""
        return demand_price_elasticity(self.agreements, self.estimates, self.profiles,
                                       stitch_shards_by_day(self.shards), **options)

    @property
    def store(self) -> str:
        """Folder of the tables stored from these inputs."""
        return storage_root(self.spark, self.root)

    def table_path(self, name: str) -> str:
        return f"{self.store}/{name}"
