"""A wide-column table kept as cells: ``(row_key, family, qualifier) -> value``.

Puts are rows ``row_key, family, qualifier, value, version``. The current cell of a coordinate
is its put with the greatest version; among puts tied on version the one stored later wins, as
a later write would. Puts carry ``seq``, their stored position (file, then row within the file),
to decide that tie. Puts that name an undeclared family are set aside and change nothing.

The state is a plain Parquet table sorted by ``row_key``, so key lookups and range scans become
pushed-down filters that skip row groups. A named :class:`CellTable` stores each batch of puts as a
layer of its own and merges layers when they are read, so a small put into a large table writes
little, and no put overwrites or deletes files. Keys compare as UTF-8 bytes, Spark's default string
order, so upper case sorts before lower case and accented letters after all ASCII.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.functions.positions import with_previous
from lakeside.session import new_folder
from lakeside.sources.tables import drop_table

# Column families of the student table.
DECLARED_FAMILIES = ("info", "score")
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
COORDINATE = ["row_key", "family", "qualifier"]
STATE_DDL = ("row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT, "
             "seq STRUCT<file: STRING, row: BIGINT>")
STATE_COLUMNS = CELL_COLUMNS + ["seq"]
RANGE, LAYER = "key_range", "layer"
FAMILIES_PROPERTY, SPLITS_PROPERTY = "cell.families", "cell.splits"
#: A key range with more layers than this is compacted after a put.
MOST_LAYERS = 20


def declared(puts: DataFrame, families: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """Puts whose family is declared."""
    return puts.where(F.col("family").isin(*families))


def undeclared(puts: DataFrame, families: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """Puts set aside because their family is not declared (compared case-sensitively)."""
    return puts.where(~F.col("family").isin(*families))


def current_cells(puts: DataFrame, families: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """The winning put per coordinate, with its ``seq``; puts of other families are ignored.

    ``max_by`` aggregates partially before the shuffle, so a hot row key collapses map-side.
    """
    winner = F.max_by(F.struct("value", "version", "seq"), F.struct("version", "seq"))
    won = declared(puts, families).groupBy(*COORDINATE).agg(winner.alias("_w"))
    return won.select(*COORDINATE, "_w.value", "_w.version", "_w.seq")


def cell_history(puts: DataFrame, families: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """Every value that a cell has held: ``value`` from version ``valid_from`` until ``valid_to`` (NULL: still).

    Of puts tied on version the one stored later counts, as for current cells. Consecutive puts of one value are
    one period. A cell with very many puts is spread over tasks.
    """
    versions = declared(puts, families).groupBy(*COORDINATE, "version").agg(F.max_by("value", "seq").alias("value"))
    before = with_previous(versions, COORDINATE, "version", "value", "_before")
    changes = before.where(F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value")))
    # The bitwise complement turns the order of versions round, so the change before is the next one in time.
    backwards = changes.select(*COORDINATE, "value", "version", F.bitwise_not("version").alias("_reversed"))
    return with_previous(backwards, COORDINATE, "_reversed", "version", "_next").select(
        *COORDINATE, "value", F.col("version").alias("valid_from"), F.col("_next.version").alias("valid_to"))


def merge_puts(state: DataFrame, puts: DataFrame,
               families: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """New state after a batch of puts: a put replaces a cell only if it wins under the same
    rule, so an older put that arrives later loses and merging a batch twice changes nothing."""
    return current_cells(state.select(*CELL_COLUMNS, "seq").unionByName(
        puts.select(*CELL_COLUMNS, "seq")), families)


def check_family(family: str, families: Iterable[str] = DECLARED_FAMILIES) -> None:
    """Raise ``ValueError`` for a family that is not declared."""
    if family not in tuple(families):
        raise ValueError(f"column family {family!r} is not declared; declared: {tuple(families)}")


def get_family(cells: DataFrame, keys: Iterable[str], family: str = "score",
               families: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """All cells of ``family`` for the given row keys, matched exactly."""
    check_family(family, families)
    wanted = sorted({k for k in keys if k is not None})
    return cells.where(F.col("row_key").isin(*wanted) & (F.col("family") == F.lit(family))) \
        .select(*CELL_COLUMNS)


def get_family_by_table(cells: DataFrame, keys: DataFrame, family: str = "score",
                        families: Iterable[str] = DECLARED_FAMILIES) -> DataFrame:
    """All cells of ``family`` for the row keys in column ``row_key`` of a table of any size.

    Repeated and NULL keys change nothing. Catalyst sends a small table of keys to all tasks and
    joins a large one by key.
    """
    check_family(family, families)
    return cells.where(F.col("family") == F.lit(family)).join(keys.select("row_key"), "row_key", "left_semi").select(
        *CELL_COLUMNS)


def in_key_range(start: str | None, stop: str | None) -> Column:
    """``start <= row_key < stop``; an empty or NULL bound is open."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cond


def range_scan(cells: DataFrame, start: str | None = "Jack", stop: str | None = "Tom") -> DataFrame:
    """Cells with ``start <= row_key < stop`` in order of row key, family and qualifier."""
    return (cells.where(in_key_range(start, stop))
            .select("row_key", "family", "qualifier", "value")
            .orderBy("row_key", "family", "qualifier"))


def rows_as_maps(cells: DataFrame, start: str | None = "Jack", stop: str | None = "Tom") -> DataFrame:
    """One ``qualifier -> value`` map per row in the range; for a qualifier held by both
    families the later family name (``score`` over ``info``) wins, so keys stay unique."""
    kept = cells.where(in_key_range(start, stop))
    per_qualifier = kept.groupBy("row_key", "qualifier").agg(
        F.max_by("value", "family").alias("value"))
    return per_qualifier.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))


def student_directory(cells: DataFrame) -> DataFrame:
    """``student_id -> name`` from the info family; a student id held by several rows takes the
    row with the smallest key."""
    info = cells.where(F.col("family") == F.lit("info"))
    per_row = info.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "student_id", F.col("value"))).alias("student_id"),
        F.max(F.when(F.col("qualifier") == "name", F.col("value"))).alias("name"))
    return (per_row.where(F.col("student_id").isNotNull())
            .groupBy("student_id").agg(F.min_by("name", "row_key").alias("name")))


def resolve_names(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Attach ``name`` to every request row (any columns plus ``student_id``); unknown and NULL
    ids give NULL. For request sets of any size: Catalyst picks the join by size."""
    return requests.join(student_directory(cells), "student_id", "left")


def lookup_names(spark: SparkSession, cells: DataFrame, ids: list[str | None]) -> DataFrame:
    """Resolve each requested id, in list order, to a name; unknown and NULL ids give NULL."""
    requests = spark.createDataFrame([(i, sid) for i, sid in enumerate(ids, start=1)],
                                     "position INT, student_id STRING")
    # The request list is a driver-side parameter, so broadcasting its ids is size-bounded.
    wanted = F.broadcast(requests.select("student_id").where(F.col("student_id").isNotNull())
                         .distinct())
    found = student_directory(cells).join(wanted, "student_id", "left_semi")
    return (requests.join(found, "student_id", "left")
            .select("position", "student_id", "name").orderBy("position"))


class CellTable:
    """A named cell table in the catalog with declared column families.

    ``create`` is a no-op for an existing table, even with other families; ``drop`` of an
    absent table is a no-op too. The table is external (stored at a given location, by default
    a fresh folder under the scratch root): dropping it removes the catalog entry and leaves the
    files.

    A put stores only its own cells, as a new layer; reads take each cell's winner over all
    layers. Row keys are divided into ranges at ``splits``, and ``compact`` merges the layers of one
    range into one, so it rewrites only where many puts went. The merged layer gives the same cells
    as those it replaces, so an interrupted put or compaction, a repeated one, or a put that comes in
    between leaves the table right.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        """Whether the table is in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self, families: Iterable[str] = DECLARED_FAMILIES, location: str | None = None,
               splits: Iterable[str] = ()) -> None:
        """Create the table with ``families`` unless it exists (then nothing changes).

        ``splits`` are the row keys at which a new range starts.
        """
        if self.exists():
            return
        properties = ", ".join(
            f"'{name}' = '{self._quoted(json.dumps(values))}'" for name, values in
            [(FAMILIES_PROPERTY, list(families)), (SPLITS_PROPERTY, sorted(set(splits), key=str.encode))])
        where = location or new_folder(self.spark, "cell-table")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({STATE_DDL}, {RANGE} INT, {LAYER} BIGINT) "
                       f"USING parquet PARTITIONED BY ({RANGE}, {LAYER}) LOCATION '{where}' "
                       f"TBLPROPERTIES ({properties})")

    @staticmethod
    def _quoted(text: str) -> str:
        return text.replace("\\", "\\\\").replace("'", "\\'")

    def _property(self, name: str) -> list[str]:
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{name}')").first()
        return json.loads(found["value"])

    def families(self) -> tuple[str, ...]:
        """The declared families, from the table properties."""
        return tuple(self._property(FAMILIES_PROPERTY))

    def layers(self) -> dict[int, list[int]]:
        """The layers of every key range that holds cells; metadata, one entry per put and touched range."""
        found: dict[int, list[int]] = {}
        for partition in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            key_range, layer = (int(part.partition("=")[2]) for part in partition[0].split("/"))
            found.setdefault(key_range, []).append(layer)
        return found

    def cells(self, ranges: Iterable[int] | None = None) -> DataFrame:
        """The current cells, of the given key ranges only if there are any given.

        A range with one layer is read as stored; filters on the row key reach the scan in either case.
        """
        layers = self.layers()
        table = self.spark.table(self.name)
        if ranges is not None:
            table = table.where(F.col(RANGE).isin(*ranges))
        merged = [key_range for key_range, of in layers.items() if len(of) == 1]
        if len(merged) == len(layers):
            return table.select(*STATE_COLUMNS)
        return table.where(F.col(RANGE).isin(*merged)).select(*STATE_COLUMNS).unionByName(
            current_cells(table.where(~F.col(RANGE).isin(*merged)), self.families()))

    def _store(self, cells: DataFrame) -> None:
        """Add a layer, sorted by key so that scans can skip parts of its files."""
        key_range = sum(((F.col("row_key") >= F.lit(split)).cast("int") for split in self._property(SPLITS_PROPERTY)), F.lit(0))
        (cells.select(*STATE_COLUMNS, key_range.alias(RANGE), F.lit(time.time_ns()).alias(LAYER))
         .orderBy(RANGE, *COORDINATE).write.insertInto(self.name))

    def put(self, puts: DataFrame, most_layers: int = MOST_LAYERS) -> DataFrame:
        """Apply a batch of puts: store the winners among them as a new layer of their key ranges.

        Ranges that have more than ``most_layers`` by then are compacted. Returns the puts that were
        set aside.
        """
        families = self.families()
        self._store(current_cells(puts, families))
        self.compact(most_layers)
        return undeclared(puts, families)

    def compact(self, most_layers: int = 1) -> None:
        """Merge the layers of every key range that has more than ``most_layers``.

        The replaced layers leave the catalog once the merged one is stored; their files stay.
        """
        crowded = {key_range: of for key_range, of in self.layers().items() if len(of) > most_layers}
        if not crowded:
            return
        self._store(self.cells(crowded))
        replaced = ", ".join(f"PARTITION ({RANGE} = {key_range}, {LAYER} = {layer})"
                             for key_range, of in crowded.items() for layer in of)
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {replaced}")

    def get(self, keys: Iterable[str] | DataFrame, family: str) -> DataFrame:
        """Current cells of ``family`` for the given row keys, a list or a table with column ``row_key``."""
        find = get_family_by_table if isinstance(keys, DataFrame) else get_family
        return find(self.cells(), keys, family, self.families())

    def scan(self, start: str | None, stop: str | None) -> DataFrame:
        """Current cells with ``start <= row_key < stop``, in key order."""
        return range_scan(self.cells(), start, stop)

    def drop(self) -> None:
        """Drop the table from the catalog if it exists; its files stay."""
        drop_table(self.spark, self.name)
