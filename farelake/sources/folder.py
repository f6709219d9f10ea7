"""Batch and streaming readers for a folder of raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.schemas import SOURCE_TABLES
from farelake.sources.weather import city_weather
from farelake.sources.zones import zone_lookup
from farelake.storage import files
from farelake.storage.scratch import ddl


@dataclass(frozen=True)
class SourceFolder:
    """A folder that stores each table in ``SOURCE_TABLES`` as a ``<name>.parquet`` file or subfolder."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(ddl(SOURCE_TABLES[table_name])).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
        # Raise maxFileAge to include late files; by default Spark skips those a week older than the newest.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(ddl(SOURCE_TABLES[table_name])).options(
            **options
        )
        path = self.path(table_name)
        if files.is_file(self.spark, path):
            # A file stream requires a folder or a glob, so express a single file as a glob.
            path = path.removesuffix(".parquet") + ".{parquet}"
        return reader.parquet(path)

    def trips(self) -> DataFrame:
        return self.read("taxi_trips")

    def zone_lookup(self) -> DataFrame:
        return zone_lookup(self.read("taxi_zones"))

    def city_weather(self) -> DataFrame:
        return city_weather(self.read("weather_docs"))
