"""Test connector exports using a fake, file-backed data source."""

import json
import pickle
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from freightlake.cli import main
from freightlake.plans.star import fact_table
from freightlake.schema import BRONZE
from freightlake.sources.tables import BatchId
from freightlake.sources.targets import DatabaseTarget
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.sample import BRONZE_ROWS


def make_fake_connector():
    """Return a fake data source class that stores its tables in pickle files.

    The classes are defined locally so that Spark serializes them by value.
    """

    class FileBackedTable(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema=None):
            self.file = Path(options["folder"], options["dbtable"])
            self.columns = schema

        def load(self):
            return pickle.loads(self.file.read_bytes())

        def read(self, partition):
            return iter(self.load()["rows"])

        def write(self, iterator):
            message = WriterCommitMessage()
            message.rows = [tuple(row) for row in iterator]
            return message

        def commit(self, messages):
            rows = [row for message in messages for row in message.rows]
            self.file.write_bytes(pickle.dumps({"columns": self.columns, "rows": rows}))

    class StandIn(DataSource):
        def schema(self):
            return FileBackedTable(self.options).load()["columns"]

        def reader(self, schema):
            return FileBackedTable(self.options)

        def writer(self, schema, overwrite):
            if not overwrite:
                raise ValueError("a published table must be replaced")
            return FileBackedTable(self.options, schema)

    return StandIn


def test_refresh_exports_via_connector_with_options_file(spark, lake, tmp_path):
    spark.dataSource.register(make_fake_connector())
    storage_dir = tmp_path / "store"
    options_file = tmp_path / "options.json"
    storage_dir.mkdir()
    options = {"folder": str(storage_dir)}
    options_file.write_text(json.dumps(options))
    lake.bronze.append(make_df(spark, BRONZE_ROWS, BRONZE), BatchId.unique())

    export_args = ["--export-connector=StandIn", f"--export-options={options_file}"]
    main(["refresh", f"--root={lake.root}", *export_args])

    fact_df = fact_table(lake).read()
    published_df = DatabaseTarget("StandIn", options).read(
        spark, "FACT_SHIPMENT_EVENTS", fact_df.schema
    )
    assert len(list(storage_dir.iterdir())) == 12
    assert_same_rows(published_df, fact_df)
