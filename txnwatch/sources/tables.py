"""Read access to the wallet service's tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from txnwatch import schemas
from txnwatch.operators.activity import activity
from txnwatch.runtime.files import SharedPath
from txnwatch.schemas import Table

# Below the minimum size, a shuffle costs more than it saves. The row group size is Parquet's default.
_MIN_REPARTITION_BYTES = 2**20
_ROW_GROUP_BYTES = 2**27


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. Catalyst prunes joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default Spark skips those over a week old."""
    return spark.readStream.option("maxFileAge", "3650000d")


class TableSource(ABC):
    """Base class for table sources. Each read returns the table's contents at that moment."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, raising an error if it does not exist."""

    def read_spread(self, table: Table) -> DataFrame:
        """Like `read`, but for CPU-heavy work such as parsing, where repartitioning pays off."""
        return self.read(table)

    @property
    def ledger(self) -> DataFrame:
        """The ledger, with one row per transaction."""
        return self.read(schemas.LEDGER)

    @property
    def alerts(self) -> DataFrame:
        """All fraud alerts. A transaction can have several."""
        return self.read(schemas.ALERTS)

    @property
    def validated(self) -> DataFrame:
        """Ledger rows that had no alert at validation time."""
        return self.read(schemas.VALIDATED)

    @property
    def books(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The ledger, alerts and validated transactions, in the argument order operators expect."""
        return self.ledger, self.alerts, self.validated

    @property
    def reviews(self) -> DataFrame:
        """Manual review decisions on transactions."""
        return self.read(schemas.REVIEWS)

    def activity(self, by_type: bool = False) -> DataFrame:
        """Join the ledger and alerts to build the dataset that reports aggregate."""
        return activity(self.ledger, self.alerts, by_type)

    def sql(
        self, statement: str, parameters: Mapping | Sequence | None = None
    ) -> DataFrame:
        """Run a query on the ledger (aliased as `transactions`), alert and validated tables.

        `parameters` are bound to `:name` or `?` placeholders as values, which prevents SQL
        injection. The tables stay registered as temporary views.
        """
        for table in schemas.CORE_TABLES:
            self.read(table).createOrReplaceTempView(table.name)
        self.ledger.createOrReplaceTempView("transactions")
        return self.spark.sql(statement, args=parameters)


class TableFolder(TableSource):
    """A read-only directory with one Parquet file or directory per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the path to the table's data."""
        return f"{self.folder}/{table.name}.parquet"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this directory."""
        return SharedPath(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table in place as a stream that emits all rows in one micro-batch."""
        if not self.holds(table):
            raise FileNotFoundError(f"there is no table at {self.path(table)}")
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        glob_pattern = f"{self.folder}/{{{table.name}}}.parquet"
        return (
            create_file_stream_reader(self.spark)
            .schema(table.ddl)
            .parquet(glob_pattern)
        )

    def read_spread(self, table: Table) -> DataFrame:
        return self._on_all_cores(self.read(table), table)

    @property
    def messages(self) -> DataFrame:
        """The transaction topic archive, partitioned for parallel parsing."""
        return self.read_spread(schemas.MESSAGES)

    def message_stream(self) -> DataFrame:
        """Read the transaction topic archive as a stream."""
        return self._on_all_cores(self.stream(schemas.MESSAGES), schemas.MESSAGES)

    def _on_all_cores(self, df: DataFrame, table: Table) -> DataFrame:
        """Repartition only if the table has too few row groups to use the available cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        num_files, size_bytes = SharedPath(self.spark, self.path(table)).usage()
        if (
            size_bytes > _MIN_REPARTITION_BYTES
            and max(num_files, size_bytes / _ROW_GROUP_BYTES) <= num_cores / 2
        ):
            return df.repartition(num_cores, *table.key)
        return df
