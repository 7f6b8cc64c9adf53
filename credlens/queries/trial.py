"""Scratch warehouses that let jobs modify tables without writing to the source folder."""

from pyspark.sql import SparkSession

from credlens.execution.scratch import new_scratch_folder
from credlens.sources.table_folder import TableFolder
from credlens.sources.warehouse import Warehouse


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse and attach the named tables from ``folder`` without copying."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    warehouse.attach({name: source.path(name) for name in table_names})
    return warehouse
