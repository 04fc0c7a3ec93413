"""Table definitions and their registration in the session catalog for SQL access."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier, to_sql_literal
from tillhouse.sources.folders import Folder

LAYERS = {
    "bronze": "The retailers' exports as they arrived, with lineage.",
    "silver": "Conformed dimensions, the sales fact and the rows that were refused.",
    "gold": "Wide and aggregated tables for reporting.",
}

# One value per partition column: a number, a date, a string that needs no escaping, or None.
Partition = Sequence

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SummarySpec:
    """Metrics stored per table partition and ``by`` group. ``figures`` maps names to SQL aggregate expressions."""

    by: tuple[str, ...]
    figures: Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A table's layer, schema, partitioning and description.

    ``columns`` maps names to SQL types. If omitted, the schema comes from the data written. Partitioned tables
    require it, since they have no files to infer a schema from while empty. With ``few_partitions``, writes skip
    the shuffle on the partition columns, and every task writes a file to each partition.
    """

    layer: str
    name: str
    comment: str
    columns: Mapping[str, str] = field(default_factory=dict, compare=False)
    partition_by: tuple[str, ...] = ()
    column_comments: Mapping[str, str] = field(default_factory=dict, compare=False)
    summary: SummarySpec | None = field(default=None, compare=False)
    few_partitions: bool = field(default=False, compare=False)

    def __post_init__(self) -> None:
        if undeclared := {*self.partition_by, *self.column_comments} - set(
            self.columns
        ):
            raise ValueError(
                f"{self} does not declare {', '.join(sorted(undeclared))}."
            )

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def schema(self) -> str:
        """The declared schema as DDL, including column comments."""
        comments = {
            name: f" COMMENT {to_sql_literal(text)}"
            for name, text in self.column_comments.items()
        }
        return ", ".join(
            f"{identifier(name)} {dtype}{comments.get(name, '')}"
            for name, dtype in self.columns.items()
        )

    @property
    def summary_table(self) -> "Table":
        """The table that stores the ``summary`` metrics."""
        return Table(
            self.layer,
            f"{self.name}_summary",
            f"Figures for each partition of {self}, published with it.",
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        """Compute the ``summary`` metrics over ``df``."""
        agg_exprs = (
            F.expr(expression).alias(name)
            for name, expression in self.summary.figures.items()
        )
        return df.groupBy(*self.partition_by, *self.summary.by).agg(*agg_exprs)

    def conform(self, df: DataFrame, without: Collection[str] = ()) -> DataFrame:
        """Select and cast the declared columns of ``df`` in schema order, excluding those in ``without``."""
        dtypes = {
            identifier(name): dtype
            for name, dtype in self.columns.items()
            if name not in without
        }
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
        ]
        return df.selectExpr(*cast_exprs) if cast_exprs else df


class Catalog:
    """Manages the ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold`` namespaces stored under ``root``.

    All tables are external, so the files persist after a session ends, even without a metastore.
    """

    def __init__(self, spark: SparkSession, root: Folder, prefix: str):
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._ready_layers: set[str] = set()

    def name_of(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self._prefix}{table}"

    def folder_of(self, table: Table, partition: Partition = ()) -> Folder:
        """Return the storage location of the table or one of its partitions."""
        folder = self._root / table.layer / table.name
        for name, value in zip(table.partition_by, partition, strict=False):
            folder /= f"{name}={_NULL_PARTITION if value is None else value}"
        return folder

    def create_namespace(self, layer: str) -> None:
        """Create a layer's namespace if missing. Raise if it exists at another location, as it is not ours to use."""
        if layer in self._ready_layers:
            return
        name = f"{self._prefix}{layer}"
        folder = self._root / layer
        comment = to_sql_literal(LAYERS[layer])
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT {comment} LOCATION {to_sql_literal(folder.uri)}"
        )
        location = unquote(self._spark.catalog.getDatabase(name).locationUri)
        if not folder.is_at(location):
            raise ValueError(
                f"The namespace {name} belongs to {location}. Give this lakehouse another prefix."
            )
        self._ready_layers.add(layer)

    def knows(self, table: Table) -> bool:
        """Return whether the table is registered in the catalog."""
        self.create_namespace(table.layer)
        return self._spark.catalog.tableExists(self.name_of(table))

    def register(self, table: Table, schema: str) -> None:
        """Recreate the catalog entry for a written table, including its schema, comments and partitions."""
        self.create_namespace(table.layer)
        name = self.name_of(table)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self._spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} "
            f"LOCATION {to_sql_literal(self.folder_of(table).uri)} COMMENT {to_sql_literal(table.comment)}"
        )
        if table.partition_by:
            self._spark.catalog.recoverPartitions(name)

    def refresh(self, table: Table, partitions: Iterable[Partition] = ()) -> None:
        """Register ``partitions`` and refresh cached metadata so that SQL readers see newly written files."""
        if specs := " ".join(
            _partition_spec(table, partition) for partition in partitions
        ):
            self._spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {specs}"
            )
        self._spark.catalog.refreshTable(self.name_of(table))

    def create_view(self, view: Table, query: str) -> None:
        """Create or replace a view."""
        self.create_namespace(view.layer)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(view)} COMMENT {to_sql_literal(view.comment)} AS {query}"
        )


def _partition_spec(table: Table, partition: Partition) -> str:
    pairs = zip(table.partition_by, partition, strict=True)
    return "PARTITION ({})".format(
        ", ".join(f"{name} = {to_sql_literal(value)}" for name, value in pairs)
    )
