"""Warehouse tables stored as versioned Parquet folders under one root.

Parquet has no MERGE or DELETE, so every keyed change is computed as a new
DataFrame and then written. Each write makes one new folder of the table:

* `version-<n>-table` replaces all rows;
* `version-<n>-seasons` replaces the seasons it holds, also with nothing;
* `version-<n>-rows` adds rows.

A folder counts once Spark has marked it complete (`_SUCCESS`), so a write that
stops at any moment changes nothing, and a plan may read the table it replaces.
A marker file withdraws a folder again, which brings the rows before it back.
Logs and facts are stored by season inside these folders. A table has one writer
at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from dugout.functions.parse import season_of
from dugout.schemas import SEASON_PARTITIONED, TABLES

# Sort order of files inside a season folder. Logs are sorted by game, so
# the append's clash check (a filter on game ids) skips row groups;
# facts by player, for player-scoped reads.
LOGS = ("batting_log", "pitching_log")
LOG_ORDER = ("game_id", "player_id")
FACT_ORDER = ("player_id", "game_date")

# Game types seeded into the game_types table: id and name.
GAME_TYPE_ROWS = [(1, "Regular Season"), (2, "Postseason"), (4, "Spring Training")]

WHOLE, SEASONS, ROWS = "table", "seasons", "rows"
WITHDRAWN = "_WITHDRAWN"


class Warehouse:
    """A set of named Parquet tables under `root` (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[str]] = {}
        self._pinned: dict[str, set[str]] = {}

    def _fs(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _folder_exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _versions(self, name: str) -> dict[str, set[str]]:
        """What lies in each version folder of a table, complete or not, oldest first."""
        fs, hpath = self._fs(f"{self.root}/{name}/version-*")
        found: dict[str, set[str]] = {s.getPath().getName(): set() for s in fs.globStatus(hpath) or []}
        fs, hpath = self._fs(f"{self.root}/{name}/version-*/*")
        for status in fs.globStatus(hpath) or []:
            found[status.getPath().getParent().getName()].add(status.getPath().getName())
        return dict(sorted(found.items()))

    def _complete(self, name: str) -> dict[str, set[str]]:
        return {v: inside for v, inside in self._versions(name).items() if "_SUCCESS" in inside and WITHDRAWN not in inside}

    def version(self, name: str) -> str | None:
        """The newest complete write of a table, None if never written."""
        return max(self._complete(name), default=None)

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def _folders(self, name: str, upto: str | None = None) -> dict[str, list[str]]:
        """The folders that hold the current rows, by season folder ('' for a table without seasons)."""
        current: dict[str, list[str]] = {}
        for version, inside in self._complete(name).items():
            if upto is not None and version > upto:
                break
            kind = version.rsplit("-", 1)[1]
            if kind == WHOLE:
                current = {}
            for part in sorted(i for i in inside if i.startswith("year=")) if name in SEASON_PARTITIONED else [""]:
                current[part] = [*(current.get(part, []) if kind == ROWS else []), f"{version}/{part}".rstrip("/")]
        return current

    def read(self, name: str, seasons: list[int] | None = None, version: str | None = None) -> DataFrame:
        """Read a table in its declared column order (empty if never written).

        `seasons` limits a log or fact to those seasons, whose folders alone are
        listed and read. `version` gives the rows as they stood after that write.
        """
        folders = self._folders(name, version)
        if seasons is not None:
            folders = {part: f for part, f in folders.items() if part in {f"year={s}" for s in seasons}}
        return self._read_folders(name, [folder for part in folders.values() for folder in part])

    def folders(self, name: str) -> list[str]:
        """The folders that hold a table's current rows; what lies in a folder never changes."""
        return [folder for part in self._folders(name).values() for folder in part]

    def since(self, name: str, earlier: list[str]) -> tuple[DataFrame, DataFrame]:
        """The rows a table had in its `earlier` folders, and has now, but for those in folders of both states."""
        now = self.folders(name)
        return tuple(self._read_folders(name, [f for f in some if f not in others]) for some, others in ((earlier, now), (now, earlier)))

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = TABLES.get(name)
        paths = [f"{self.root}/{name}/{folder}" for folder in folders]
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"{self.root}/{name}")
            return self.spark.read.parquet(*paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # An explicit schema skips footer inference and reads an empty table.
        return self.spark.read.schema(schema).parquet(*paths)

    def _prepare(self, name: str, df: DataFrame, in_ranges: bool = False) -> DataFrame:
        schema = TABLES.get(name)
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        if name in SEASON_PARTITIONED:
            # Range partitioning on (year, game or player) spreads a season over
            # many tasks while each task writes few season folders, with sorted
            # files for row-group skipping.
            df = df.withColumn("year", season_of("game_date"))
            order = LOG_ORDER if name in LOGS else FACT_ORDER
            df = (df if in_ranges else df.repartitionByRange("year", order[0])).sortWithinPartitions("year", *order)
        return df

    def _write(self, name: str, df: DataFrame, kind: str, seasons: list[int] | None = None, in_ranges: bool = False) -> None:
        before = {f.split("/")[0] for part in self._folders(name).values() for f in part}
        number = max((int(v.split("-")[1]) for v in self._versions(name)), default=0) + 1
        version = f"version-{number:09d}-{kind}"
        path = f"{self.root}/{name}/{version}"
        for season in seasons or []:
            # A season that gets no rows is replaced too.
            fs, marker = self._fs(f"{path}/year={season}/_REPLACED")
            fs.create(marker).close()
        writer = self._prepare(name, df, in_ranges).write.mode("append")
        if name in SEASON_PARTITIONED:
            writer = writer.partitionBy("year")
        if name in LOGS:
            # Lets the check for stored keys skip row groups whose range covers a game that they don't hold.
            writer = writer.option("parquet.bloom.filter.enabled#game_id", "true").option("parquet.bloom.filter.expected.ndv#game_id", "100000")
        writer.parquet(path)
        self._clean(name, before)
        self._written.setdefault(name, set()).add(version)

    def _clean(self, name: str, before: set[str]) -> None:
        """Remove folders that this object wrote and that neither the table, its state before, nor a snapshot needs."""
        now = {f.split("/")[0] for part in self._folders(name).values() for f in part}
        own = self._written.get(name, set())
        for version in own - now - before - self._pinned.get(name, set()):
            fs, hpath = self._fs(f"{self.root}/{name}/{version}")
            fs.delete(hpath, True)
            own.remove(version)

    def overwrite(self, name: str, df: DataFrame, in_ranges: bool = False) -> None:
        """Replace a whole table with `df`, which may be computed from the table itself.

        `in_ranges` says that each partition of a fact holds a range of seasons and
        players already, as running totals do, so its rows need not be dealt again.
        """
        self._write(name, df, WHOLE, None, in_ranges)

    def overwrite_seasons(self, name: str, df: DataFrame, seasons: list[int]) -> None:
        """Replace the given seasons, all at once, by the rows of `df`, which has rows of these seasons only."""
        self._write(name, df, SEASONS, seasons)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table."""
        self._write(name, df, ROWS)

    def write_other(self, name: str, df: DataFrame) -> None:
        """Add rows to an auxiliary table (rejects, progress) as they are."""
        self._write(name, df, ROWS)

    def snapshot(self, names: tuple[str, ...]) -> dict[str, str | None]:
        """The current version of each table, which stays available to `restore` and `read`."""
        for name in names:
            self._pinned.setdefault(name, set()).update(f.split("/")[0] for part in self._folders(name).values() for f in part)
        return {name: self.version(name) for name in names}

    def restore(self, name: str, version: str | None) -> None:
        """Bring back the rows as they stood after `version` (None: no rows) by withdrawing later writes, newest first."""
        for later in reversed(self._complete(name)):
            if version is None or later > version:
                fs, marker = self._fs(f"{self.root}/{name}/{later}/{WITHDRAWN}")
                fs.create(marker).close()

    def record_batch(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write what a micro-batch produced, once, and return what is recorded.

        A replayed batch gets the rows that its first complete attempt recorded.
        """
        path = f"{self.root}/{name}/batch_id={batch_id}"
        if not self._folder_exists(f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_batches(self, name: str, schema: StructType) -> DataFrame:
        """The recorded rows of all micro-batches."""
        path = f"{self.root}/{name}"
        if not self._folder_exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def import_tables(self, tables_dir: str, names=("games", "teams", "venues", "batting_log", "pitching_log")) -> None:
        """Import exported Parquet tables (`<dir>/<name>.parquet`) into the warehouse layout."""
        for name in names:
            src = self.spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
            self.overwrite(name, src)


def reset_tables(wh: Warehouse) -> None:
    """Create the nine tables empty (repeatable), seeding the game types."""
    for name, schema in TABLES.items():
        wh.overwrite(name, wh.spark.createDataFrame([], schema))
    wh.overwrite("game_types", seed_game_types(wh.spark))


def seed_game_types(spark: SparkSession) -> DataFrame:
    """The three game types; there is no type 3."""
    return spark.createDataFrame(GAME_TYPE_ROWS, TABLES["game_types"])
