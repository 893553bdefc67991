"""Process user data erasure (right to be forgotten) requests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.domain import SEARCH_MONTHS, MonthPair
from tastetrail.errors import require_columns
from tastetrail.functions.columns import cast_to_string, named_exprs
from tastetrail.functions.search import pseudonym
from tastetrail.operators.sampling import pseudonymize
from tastetrail.plans.search import store_search_fact
from tastetrail.session import run_in_parallel
from tastetrail.storage.erasing import ErasableTable
from tastetrail.storage.location import Location
from tastetrail.storage.parquet import overwrite, read_and_validate, read_if_present
from tastetrail.storage.scratch import materialize_as_parquet
from tastetrail.storage.stamps import (
    matches_fingerprint,
    write_fingerprint,
    compute_fingerprint,
)
from tastetrail.warehouse.dimensions import search_dimensions
from tastetrail.warehouse.facts import (
    SEARCH_FACT,
    from_stored_columns,
    get_search_column_mapping,
)

SEARCH_LOG_TABLE = "search_log"
PSEUDONYMIZED_LOG_TABLE = "shared_searches"


class SearchStore:
    """A folder with the search log, its pseudonymized copy, the search fact and its dimensions.

    Each table has a subfolder named after it, matching the warehouse layout, so the two can share
    a folder. Both logs are partitioned by source ``folder``. External copies, such as the raw
    files, are not tracked by the store and need their own retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        salt: str = "",
        months: MonthPair = SEARCH_MONTHS,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.salt = salt
        self.months = months
        self.tables = {
            SEARCH_LOG_TABLE: ErasableTable(
                self.folder / SEARCH_LOG_TABLE, "user_id", ["folder"]
            ),
            PSEUDONYMIZED_LOG_TABLE: ErasableTable(
                self.folder / PSEUDONYMIZED_LOG_TABLE, "anon_user_id", ["folder"]
            ),
            SEARCH_FACT: ErasableTable(self.folder / SEARCH_FACT, "user_id"),
        }

    def load(self, log: DataFrame, fact: DataFrame) -> None:
        """Overwrite all tables; ``fact`` must use internal column names."""
        self._finish_interrupted()
        logs = {
            SEARCH_LOG_TABLE: log,
            PSEUDONYMIZED_LOG_TABLE: pseudonymize(log, self.salt),
        }
        run_in_parallel(
            self.spark,
            partial(store_search_fact, fact, self._path(SEARCH_FACT), self.months),
            *(
                partial(overwrite, df, self._path(name), "folder")
                for name, df in logs.items()
            ),
        )
        self._update_dimensions()

    def erase(self, requests: DataFrame) -> DataFrame:
        """Delete every ``user_id`` in ``requests`` from all tables, ignoring unknown ids.

        Returns an audit report with ``rows_before`` and ``rows_after`` per ``table_name`` and
        ``folder`` (``ALL`` for the fact and dimensions). If interrupted, call this again: other
        users' rows are preserved, and the counts start from the state left by the interrupted run.
        """
        require_columns(requests, ["user_id"], "the erasure requests")
        user_id_column = cast_to_string(
            "user_id", dict(requests.dtypes)["user_id"]
        ).alias("user_id")
        # Materialize first, as the requests may be derived from the tables about to be rewritten.
        user_ids = materialize_as_parquet(requests.select(user_id_column).distinct())
        self._finish_interrupted()
        counts_before = self._count_rows("rows_before")
        pseudonyms = user_ids.select(pseudonym(salt=self.salt))
        for name, table in self.tables.items():
            table.erase(pseudonyms if name == PSEUDONYMIZED_LOG_TABLE else user_ids)
        self._update_dimensions()
        # Refresh tables registered in this session, as their cached file listings are now stale.
        for name in filter(
            self.spark.catalog.tableExists, [SEARCH_FACT, *self._dimensions()]
        ):
            self.spark.catalog.refreshTable(name)
        counts_after = self._count_rows("rows_after")
        return counts_before.join(
            counts_after, ["table_name", "folder"], "left"
        ).fillna(0)

    def _path(self, name: str) -> str:
        return (self.folder / name).path

    def _finish_interrupted(self) -> None:
        for table in self.tables.values():
            table.finish_interrupted()

    def _dimensions(self) -> dict[str, DataFrame]:
        column_mapping = get_search_column_mapping(self.months)
        fact = read_and_validate(
            self.spark, [self._path(SEARCH_FACT)], column_mapping.values()
        )
        return search_dimensions(from_stored_columns(fact, column_mapping), self.months)

    def _update_dimensions(self) -> None:
        """Rebuild dimensions that are incomplete or stale relative to the current fact files."""
        fingerprint = compute_fingerprint(
            self.months, (self.folder / SEARCH_FACT).names()
        )

        def rebuild_if_stale(name: str, dimension: DataFrame) -> None:
            if not matches_fingerprint(self.folder / name, fingerprint):
                overwrite(dimension, self._path(name))
                write_fingerprint(self.folder / name, fingerprint)

        run_in_parallel(
            self.spark,
            *(
                partial(rebuild_if_stale, *entry)
                for entry in self._dimensions().items()
            ),
        )

    def _count_rows(self, count_column: str) -> DataFrame:
        table_dfs = {name: table.read() for name, table in self.tables.items()}
        table_dfs |= {
            n: read_if_present(self.spark, [self._path(n)]) for n in self._dimensions()
        }

        def count_table_rows(name: str, df: DataFrame) -> DataFrame:
            if name in (SEARCH_LOG_TABLE, PSEUDONYMIZED_LOG_TABLE):
                counts = df.groupBy("folder").count()
            else:
                counts = df.agg(*named_exprs(folder="'ALL'", count="count(*)"))
            return counts.select(F.lit(name), "*").toDF(
                "table_name", "folder", count_column
            )

        table_counts = [
            count_table_rows(name, df)
            for name, df in table_dfs.items()
            if df is not None
        ]
        return materialize_as_parquet(reduce(DataFrame.union, table_counts))
