"""A warehouse folder that stores the tables in `ingot.schemas.TABLES` as `<namespace>/<table>`."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from ingot.runtime import run_in_parallel, scratch_path
from ingot.schemas import TABLES
from ingot.sources.datasets import dataset_path
from ingot.sources.storage import Storage
from ingot.sources.tables import Table

# Tables that exist before the first load: the parent company's star schema and the business lookup tables.
PARENT_TABLES = (
    "gold.dim_customers",
    "gold.dim_products",
    "gold.dim_gross_price",
    "gold.fact_orders",
)
SEED_TABLES = (*PARENT_TABLES, "business.value_maps", "business.city_corrections")
_NAMESPACES = {name.partition(".")[0] for name in TABLES}


class Warehouse:
    def __init__(self, spark: SparkSession, location: str | None = None):
        """Open the warehouse at `location`, or a new one in the session's shared scratch folder."""
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else scratch_path(spark, "warehouse")
        )

    def table(self, name: str) -> Table:
        return Table(
            self.spark, name, f"{self.location}/{name.replace('.', '/')}", TABLES[name]
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def exists(self) -> bool:
        """Return whether any namespace folder exists at this location."""
        return any(map(Storage(self.spark, self.location).exists, _NAMESPACES))

    def create_areas(self) -> None:
        """Create any missing namespace folders (bronze, silver, gold, etc.)."""
        storage = Storage(self.spark, self.location)
        for namespace in _NAMESPACES:
            storage.create_folder(namespace)

    def adopt(
        self, data_dir: str, table_names: Iterable[str] = SEED_TABLES
    ) -> Warehouse:
        """Initialize the given tables from the datasets of the same name, without copying data."""
        for name in table_names:
            self.table(name).adopt(dataset_path(data_dir, name.partition(".")[2]))
        return self

    def publish(self, table_names: Collection[str] = TABLES) -> None:
        """Register tables in the session catalog as views that are refreshed on every write."""
        for namespace in {name.partition(".")[0] for name in table_names}:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        run_in_parallel(self.spark, *(self.table(name).publish for name in table_names))

    def checkpoint_of(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with its tables because their cursors track its batches."""
        return f"{self.location}/checkpoints/{stream_name}"
