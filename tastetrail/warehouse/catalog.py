"""Register fact tables, dimension tables and views in the Spark catalog for SQL access."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastetrail.domain import CATEGORIES, SEARCH_MONTHS, Categories, MonthPair
from tastetrail.errors import InputError
from tastetrail.functions.columns import quoted
from tastetrail.session import run_in_parallel
from tastetrail.storage.location import Location
from tastetrail.storage.parquet import read_and_validate, validate_output_path
from tastetrail.storage.stamps import matches_fingerprint, write_fingerprint
from tastetrail.warehouse import dimensions, facts, reports, views
from tastetrail.warehouse.facts import CONTENT_FACT, SEARCH_FACT


@dataclass(frozen=True)
class Warehouse:
    """Manages Parquet tables stored under ``folder`` and registered in the catalog's ``database``.

    The publishing session can also use unqualified table names, regardless of its current database.

    ``stamp`` is an optional fingerprint. A table already written with the same fingerprint is
    re-registered without being rewritten, so a refresh can resume even if the catalog was lost.
    """

    spark: SparkSession
    folder: str
    database: str = "default"
    categories: Categories = CATEGORIES
    months: MonthPair = SEARCH_MONTHS
    stamp: str | None = None

    def table(self, name: str) -> DataFrame:
        """Return a published table or view."""
        if not self.spark.catalog.tableExists(self._sql_name(name)):
            raise InputError(f"the warehouse has no table {name}")
        return self.spark.table(self._sql_name(name))

    def save(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace tables in parallel and return the published tables by name."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
        run_in_parallel(
            self.spark, *(partial(self._save, *table) for table in tables.items())
        )
        return {name: self._expose(name) for name in tables}

    def load_facts(self, content_path: str, search_path: str) -> DataFrame:
        """Load both fact tables from the job outputs and return ``(table_name, row_count)``.

        Both inputs are validated before either table is written.
        """
        sources = {
            CONTENT_FACT: (
                content_path,
                facts.get_content_column_mapping(self.categories),
            ),
            SEARCH_FACT: (search_path, facts.get_search_column_mapping(self.months)),
        }
        validated = {}
        for name, (path, column_mapping) in sources.items():
            validate_output_path(
                self.spark, self._location(name).path, content_path, search_path
            )
            validated[name] = read_and_validate(
                self.spark, [path], column_mapping.values()
            )
        return facts.count_table_rows(self.save(validated)).drop("column_count")

    def build_content_dimensions(
        self, fact: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Publish the viewing dimensions from ``fact``, defaulting to the loaded fact table."""
        if fact is None:
            column_mapping = facts.get_content_column_mapping(self.categories)
            fact = facts.from_stored_columns(self.table(CONTENT_FACT), column_mapping)
        return self.save(dimensions.content_dimensions(fact, self.categories))

    def build_search_dimensions(
        self, fact: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Publish the search dimensions from ``fact``, defaulting to the loaded fact table."""
        if fact is None:
            fact = facts.from_stored_columns(
                self.table(SEARCH_FACT), facts.get_search_column_mapping(self.months)
            )
        return self.save(dimensions.search_dimensions(fact, self.months))

    def publish_views(self) -> dict[str, DataFrame]:
        """Create or replace the views. They are not materialized, so they reflect every reload."""
        for fact_name in (CONTENT_FACT, SEARCH_FACT):
            self.table(fact_name)
        definitions = views.get_view_definitions(self.categories, self.months)
        for name, view in definitions.items():
            query = view.sql(self._sql_name(view.source))
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._sql_name(name)} AS {query}")
        return {name: self._expose(name) for name in definitions}

    def reports(self) -> DataFrame:
        """Build the combined dashboard report from the three published marts."""
        marts = (
            views.CONTRACT_ENGAGEMENT,
            views.SEARCH_STABILITY,
            views.INTEREST_CHANGES,
        )
        return reports.build_combined_report(*map(self.table, marts))

    def _sql_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{name}"

    def _expose(self, name: str) -> DataFrame:
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {self._sql_name(name)}"
        )
        return self.spark.table(self._sql_name(name))

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / name

    def _save(self, name: str, df: DataFrame) -> None:
        location = self._location(name)
        qualified_name = self._sql_name(name)
        if self.stamp and matches_fingerprint(location, self.stamp):
            # The table is external, so dropping it removes the catalog entry but keeps the files.
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.catalog.createTable(
                qualified_name, location.qualified(), "parquet", df.schema
            )
            return
        df.write.saveAsTable(
            qualified_name, "parquet", "overwrite", path=location.qualified()
        )
        if self.stamp:
            write_fingerprint(location, self.stamp)
