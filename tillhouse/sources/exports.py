"""A common interface for reading the companies' raw exports from any source."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import COMPANIES, Company, Feed
from tillhouse.operators.union import union_sources
from tillhouse.sources.csv_files import stream_csv


@dataclass(frozen=True)
class Exports:
    """The raw exports of ``companies``, which are listed in order of precedence.

    ``read`` returns one company's export of one feed, in that company's source schema.
    """

    spark: SparkSession
    companies: Sequence[Company]
    read: Callable[[Company, Feed], DataFrame]

    def stacked(self, feed: Feed) -> DataFrame:
        """Union a feed's raw exports under the canonical column names, adding ``source_system`` and ``source_rank``."""
        source_dfs = {
            company.name: self.read(company, feed) for company in self.companies
        }
        return union_sources(
            source_dfs,
            feed.columns,
            {company.name: company.renames for company in self.companies},
        )

    def only(self, company: Company) -> "Exports":
        """Return the exports of a single company."""
        return replace(self, companies=[company])

    def until(self, as_of_date: date | None) -> "Exports":
        """Return all historical exports, plus the daily exports up to and including ``as_of_date``."""

        def read(company: Company, feed: Feed) -> DataFrame:
            df = self.read(company, feed)
            date_col = {
                canonical: source for source, canonical in company.renames.items()
            }.get("export_date", "export_date")
            return (
                df.filter(df[date_col].try_cast("date") <= F.lit(as_of_date))
                if feed.is_daily
                else df
            )

        return replace(self, read=read)


def read_parquet_exports(
    spark: SparkSession, base_path: str, companies: Sequence[Company] = COMPANIES
) -> Exports:
    """Read exports stored as ``<base_path>/<company>_<feed>.parquet``."""

    def read(company: Company, feed: Feed) -> DataFrame:
        return spark.read.load(
            f"{base_path}/{company.export_name(feed)}.parquet",
            "parquet",
            company.schema(feed),
        )

    return Exports(spark, companies, read)


def stream_exports(
    spark: SparkSession,
    base_path: str,
    companies: Sequence[Company] = COMPANIES,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> Exports:
    """Stream exports from the Parquet or CSV files or folders matching ``<base_path>/<company>_<feed>*``."""

    def read(company: Company, feed: Feed) -> DataFrame:
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        pattern = f"{base_path}/{company.export_name(feed)}*"
        if file_format == "csv":
            return stream_csv(
                spark,
                pattern,
                company.columns(feed),
                line_breaks=company.spans_lines(feed),
                **options,
            )
        return spark.readStream.load(
            pattern, file_format, company.schema(feed), **options
        )

    return Exports(spark, companies, read)
