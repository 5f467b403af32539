"""Queries that clean, audit and shard the raw click export and read a market's cleaned file."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import cleaning
from clickmill.plans import text_inputs
from clickmill.plans.export import MarketExport, write_shards
from clickmill.sources.storage import materialize, new_folder
from clickmill.sources.tables import read_table
from clickmill.sources.text_files import read_lines


def clean_market_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse one country's well-formed lines into 15 cleaned string columns.

    Also writes the cleaned text output and a device list.
    """
    export = MarketExport(spark, new_folder(spark, "export"))
    export.clean(read_table(spark, folder, "export_lines"))
    return export.cleaned()


def market_device_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct devices in one country's clicks and write them to CSV."""
    devices = materialize(
        cleaning.get_market_devices(
            cleaning.extract_market_rows(read_table(spark, folder, "export_lines"))
        )
    )
    MarketExport(spark, new_folder(spark, "export")).write_devices(devices)
    return devices


def export_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count export lines by field count and outcome: kept, other country or malformed."""
    return cleaning.audit_export(read_table(spark, folder, "export_lines"))


def shard_export_text(spark: SparkSession, folder: str) -> DataFrame:
    """Split the export into numbered shards of 10,240 lines and return each line's shard assignment."""
    return write_shards(
        read_table(spark, folder, "export_lines"), new_folder(spark, "shards")
    )


def read_market_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write one country's cleaned text file and read it back as typed clicks for downstream stages."""
    export = MarketExport(spark, new_folder(spark, "export"))
    export.clean(read_table(spark, folder, "export_lines"), in_order=True)
    return text_inputs.read_market_file(
        read_lines(spark, export.text_path), export.root
    )
