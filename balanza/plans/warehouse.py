"""The warehouse as one lazy plan: sources -> conformed rows -> dimensions -> fact -> cube.

Every stage is a DataFrame built on demand and memoised on the instance, so a job that needs the
cube and the dimensions shares one definition of each. With ``stage=True`` the conformed rows and the
fact are written once as Parquet tables under a run folder of the shared checkpoint folder and read
back (lineage cut; a lost executor recomputes from the files, not from the sources), which is how
the load runs at scale: the sources are scanned and cleaned once, the dimensions aggregate the
staged rows, and every report reads the staged fact instead of re-resolving its keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.operators import conform, dimensions, facts
from balanza.session import run_dir
from balanza.sources.tables import read_table, table_path
from balanza.sources.workbook import deposit_sheet_rows, loan_sheet_rows


class Warehouse:
    def __init__(self, spark: SparkSession, deposits: DataFrame, loan_csv: DataFrame, sheets: DataFrame,
                 stage: bool = False, stage_root: str | None = None, conform_by_row: bool = False):
        self.spark = spark
        self.deposits_raw, self.loan_csv, self.sheets = deposits, loan_csv, sheets
        self.stage = stage
        self._stage_root: str | None = stage_root
        self.conform_by_row = conform_by_row or not stage

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, stage: bool = False,
                    stage_root: str | None = None, conform_by_row: bool = False) -> "Warehouse":
        """The warehouse of the tables under ``folder``; staged tables go to ``stage_root`` (default:
        a new run folder of the shared checkpoint folder). Staged loads apply the name rules once per
        distinct raw value, or with ``conform_by_row`` to every row, as lazy ones do."""
        return cls(spark, read_table(spark, folder, "deposit_rows"), read_table(spark, folder, "loan_rows"),
                   read_table(spark, folder, "sheet_rows"), stage=stage, stage_root=stage_root,
                   conform_by_row=conform_by_row)

    def _staged(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` once as a Parquet table in a new run folder of the shared checkpoint folder
        and read it back: one pass, lineage cut, and later scans prune columns (and partitions)."""
        if self._stage_root is None:
            self._stage_root = run_dir(self.spark, "warehouse-stage")
        path = f"{self._stage_root}/{name}"
        # Rows of one partition value meet in few tasks (large values still split), so files stay few.
        writer = (df.hint("rebalance", F.col(partition_by)) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    # sources
    @cached_property
    def workbook_loans(self) -> DataFrame:
        loans = loan_sheet_rows(self.sheets)
        # Each dictionary of raw values reads the loans again, so their sheets are decoded only once.
        return loans if self.conform_by_row else self._staged(loans, "workbook_loans")

    @cached_property
    def workbook_deposits(self) -> DataFrame:
        return deposit_sheet_rows(self.sheets)

    @cached_property
    def loans(self) -> DataFrame:
        return conform.loan_sources(self.workbook_loans, self.loan_csv)

    @cached_property
    def rows(self) -> DataFrame:
        if self.conform_by_row:
            rows = conform.balance_rows(self.loans, self.deposits_raw)
        else:
            rows = conform.balance_rows_by_dictionary(
                self.loans, self.deposits_raw, lambda table, name: self._staged(table, f"dictionaries/{name}"))
        return self._staged(rows, "rows") if self.stage else rows

    # dimensions
    @cached_property
    def bank_stats(self) -> DataFrame:
        return dimensions.bank_stats(self.rows)

    @cached_property
    def sizes(self) -> DataFrame:
        return dimensions.size_class(self.bank_stats)

    @cached_property
    def profiles(self) -> DataFrame:
        return dimensions.business_profile(self.bank_stats)

    @cached_property
    def coverage(self) -> DataFrame:
        return dimensions.coverage(self.bank_stats)

    @cached_property
    def versions(self) -> DataFrame:
        versions = dimensions.bank_versions(self.rows, self.sizes, self.profiles, self.coverage)
        return self._staged(versions, "dim_entidad") if self.stage else versions

    @cached_property
    def regions(self) -> DataFrame:
        return dimensions.region_by_province(self.rows)

    @cached_property
    def place_stats(self) -> DataFrame:
        return dimensions.place_stats(self.rows)

    @cached_property
    def principal(self) -> DataFrame:
        return dimensions.principal_canton(self.place_stats)

    @cached_property
    def geography(self) -> DataFrame:
        geography = dimensions.geography(self.place_stats, self.regions, self.principal)
        return self._staged(geography, "dim_geografia") if self.stage else geography

    @cached_property
    def geography_by_code(self) -> DataFrame:
        return facts.first_per_code(self.geography, "cod_geografia", "geografia_sk")

    @cached_property
    def products(self) -> DataFrame:
        products = dimensions.products(self.rows)
        return self._staged(products, "dim_producto") if self.stage else products

    @cached_property
    def static(self) -> tuple[DataFrame, DataFrame]:
        return dimensions.static_dims(self.spark)

    @property
    def operations(self) -> DataFrame:
        return self.static[0]

    @property
    def sources(self) -> DataFrame:
        return self.static[1]

    # facts
    @cached_property
    def candidates(self) -> DataFrame:
        return facts.fact_candidates(self.rows, self.versions, self.geography, self.products)

    @cached_property
    def fact(self) -> DataFrame:
        fact = facts.facts(self.candidates)
        # Partitioned by snapshot date: reports scoped to a month or quarter end prune partitions
        # through the calendar join (dynamic partition pruning).
        return self._staged(fact, "fact", partition_by="fecha") if self.stage else fact

    @cached_property
    def calendar(self) -> DataFrame:
        calendar = dimensions.calendar(self.fact, "fecha")
        return self._staged(calendar, "dim_tiempo") if self.stage else calendar

    def _with_dimensions(self, columns: tuple[str, ...] | None = None) -> DataFrame:
        return facts.with_dimensions(self.fact, self.calendar, self.versions, self.geography, self.products,
                                     self.operations, self.sources, columns)

    @cached_property
    def wide_fact(self) -> DataFrame:
        return self._with_dimensions()

    def cube_of(self, *columns: str) -> DataFrame:
        """Some columns of the cube, joined from the dimensions that hold them alone."""
        return self._with_dimensions(columns)

    @property
    def cube(self) -> DataFrame:
        return self.wide_fact.select(*facts.CUBE_COLUMNS)

    @property
    def keyed_fact(self) -> DataFrame:
        """The fact with integer keys into its dimensions and a key of its own; both survive a reload."""
        return facts.with_row_key(self.wide_fact.select(*facts.DIMENSION_KEYS, *facts.MEASURES), "saldo_sk").select(
            "saldo_sk", *facts.DIMENSION_KEYS, *facts.MEASURES)

    def tables(self) -> dict[str, DataFrame]:
        """The warehouse tables under their published names."""
        return {
            "dim_tiempo": self.calendar,
            "dim_entidad": self.versions,
            "dim_geografia": self.geography,
            "dim_producto": self.products,
            "dim_tipo_operacion": self.operations,
            "dim_fuente_datos": self.sources,
            "fact_saldos_financieros": self.fact,
        }

    def catalog_rows(self) -> DataFrame:
        """Total rows of the five catalog dimensions, as one row."""
        parts = [self.versions, self.geography, self.products, self.operations, self.sources]
        counts = [p.agg(F.count(F.lit(1)).alias("n")) for p in parts]
        total = counts[0]
        for c in counts[1:]:
            total = total.unionByName(c)
        return total.agg(F.sum("n").cast("long").alias("filas"))


# Loaded warehouses of this process, one per session and input snapshot.
_LOADED: dict[tuple, Warehouse] = {}

WAREHOUSE_INPUTS = ("deposit_rows", "loan_rows", "sheet_rows")


def input_signature(spark: SparkSession, folder: str, names: tuple[str, ...] = WAREHOUSE_INPUTS) -> tuple:
    """What shows a change of each input table: its size and number of files at any depth, and the
    times of the table and of the files or partition folders right under it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        whole = fs.getContentSummary(path)
        times = max((int(s.getModificationTime()) for s in fs.listStatus(path)), default=0)
        entries.append((str(path), int(whole.getLength()), int(whole.getFileCount()),
                        int(fs.getFileStatus(path).getModificationTime()), times))
    return tuple(entries)


def loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The staged warehouse of these inputs, loaded once per session.

    Report jobs read the staged fact and dimensions instead of re-running the load; a change to
    any input table (size or modification time) gives a fresh load.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), input_signature(spark, folder))
    wh = _LOADED.get(key)
    if wh is None:
        wh = Warehouse.from_folder(spark, folder, stage=True)
        _LOADED[key] = wh
    return wh


def remember(spark: SparkSession, folder: str, wh: Warehouse) -> None:
    """Register a warehouse a load job has just built for later report jobs of this session."""
    _LOADED[(spark.sparkContext.applicationId, folder.rstrip("/"), input_signature(spark, folder))] = wh


# Event tables of this process, one per session and input snapshot.
_EVENTS: dict[tuple, str] = {}

EVENT_INPUTS = ("tx_lines", "bank_lookup")


def loaded_events_path(spark: SparkSession, folder: str) -> str:
    """Folder of the event table built in batch from every shipped line, written once per session
    and input snapshot (the same transform the ingest stream applies per micro-batch)."""
    from balanza.streaming.events import events_from_lines

    key = (spark.sparkContext.applicationId, folder.rstrip("/"), input_signature(spark, folder, EVENT_INPUTS))
    path = _EVENTS.get(key)
    if path is None:
        path = f"{run_dir(spark, 'event-table')}/events"
        events_from_lines(read_table(spark, folder, "tx_lines"), read_table(spark, folder, "bank_lookup")) \
            .write.mode("overwrite").parquet(path)
        _EVENTS[key] = path
    return path
