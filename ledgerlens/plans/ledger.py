"""The cleaned ledger shared by every job.

``LedgerData`` reads the extracts of a data folder once and derives the
relations the analyses share: valid lines, sales lines and the sales-invoice
rollup. Each is a lazy DataFrame; ``store()`` writes the two that many
analyses reuse when a job runs several of them, and reads them back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.sales import invoice_rollup, sales_lines
from ledgerlens.plans.workspace import stored
from ledgerlens.sources.ledger import read_ledger_tables


@dataclass
class LedgerData:
    spark: SparkSession
    legacy: DataFrame
    current: DataFrame
    data_dir: str | None = None
    _lines: DataFrame | None = field(default=None, repr=False)
    _invoices: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "LedgerData":
        legacy, current = read_ledger_tables(spark, data_dir)
        return cls(spark, legacy, current, data_dir)

    @property
    def lines(self) -> DataFrame:
        if self._lines is None:
            self._lines = clean_lines(self.legacy, self.current)
        return self._lines

    @property
    def sales(self) -> DataFrame:
        return sales_lines(self.lines)

    @property
    def invoices(self) -> DataFrame:
        if self._invoices is None:
            self._invoices = invoice_rollup(self.sales)
        return self._invoices

    def store(self) -> "LedgerData":
        """Write valid lines and invoices under the shared folder and read
        them back, so the analyses that follow share one cleaning pass."""
        self._lines = stored(self.lines, "valid-lines")
        self._invoices = stored(invoice_rollup(sales_lines(self._lines)), "invoices")
        return self

    def table(self, name: str) -> DataFrame:
        """Another Parquet table of the same data folder, e.g. the requests."""
        if self.data_dir is None:
            raise ValueError("this ledger was not read from a data folder")
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")
