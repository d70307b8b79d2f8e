"""The data layers of one input folder: raw, clean and per-track statistics.

``Layers`` builds each layer lazily from the staging inputs, as one Catalyst
plan. When given an output root it writes a layer once, to
``<root>/<folder>/<name>``, and hands out the written table afterwards, which
cuts lineage and lets later jobs reuse it. With a ``markers`` folder it notes
each written layer there, and reads noted ones instead of building them, which
is how a stopped pipeline resumes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from playlens.operators import cleaning, ingest, track_plays
from playlens.session import join_path, output_root
from playlens.sources.tables import is_marked, mark, read_input, read_table, write_table

# Output folders of each layer, relative to the root.
LAYER_FOLDERS = {
    "music_raw": "raw-parquet",
    "listening_raw": "raw-parquet",
    "music_clean": "cleaned",
    "listening_clean": "cleaned",
    "music_with_stats": "cleaned",
    "track_play_profile": "cleaned",
    "listener_counts": "cleaned",
}


def default_root(spark: SparkSession) -> str:
    """A new root folder for one call of a single-query entry point.

    Results are read when they are used, so no call may write where another did.
    """
    return join_path(output_root(spark), "tables", uuid.uuid4().hex[:16])


def persist(spark: SparkSession, df: DataFrame, path: str,
            order: Sequence[str | Column] | None = None,
            single_file: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table.

    ``order`` re-applies a result order, which a Parquet folder does not keep.
    """
    write_table(df, path, single_file=single_file)
    out = read_table(spark, path)
    return out.orderBy(*order) if order else out


class Layers:
    """Raw, clean and statistics layers over one folder of staging inputs.

    With ``keep`` every clean layer is written when it is first asked for, so
    results that use it several times read the staging rows once.

    With ``hold`` the executors hold the play totals on their disks until
    ``release``, instead. These stay partitioned by listener, which a written
    table doesn't, so joins and groupings by listener don't shuffle them again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None,
                 markers: str | None = None, keep: bool = False, hold: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.markers = markers
        self.keep = keep
        self.hold = hold
        self._held: DataFrame | None = None
        self._cache: dict[str, DataFrame] = {}
        self._written: set[str] = set()

    # Staging inputs -------------------------------------------------------
    def music_info(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "music_info")

    def listening_history(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "listening_history")

    def music_csv(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "music_csv")

    # Layers ----------------------------------------------------------------
    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("these layers have no output root")
        return join_path(self.root, LAYER_FOLDERS.get(name, "analysis"), name)

    def _layer(self, name: str, build: Callable[[], DataFrame], write: bool) -> DataFrame:
        keep = (self.keep and LAYER_FOLDERS.get(name) != "raw-parquet"
                and not (self.hold and name == "listening_clean"))
        wants_write = self.root is not None and (write or keep)
        if name in self._cache and (name in self._written or not wants_write):
            return self._cache[name]
        marker = self.markers and join_path(self.markers, name)
        if marker and is_marked(self.spark, marker):
            df = read_table(self.spark, self.path(name))
            self._written.add(name)
        elif wants_write:
            built = self._cache[name] if name in self._cache else build()
            df = persist(self.spark, built, self.path(name))
            if built is self._held:
                df = built
            self._written.add(name)
            if marker:
                mark(self.spark, marker)
        else:
            df = build()
        self._cache[name] = df
        return df

    def music_raw(self, write: bool = False) -> DataFrame:
        return self._layer("music_raw", lambda: ingest.ingest_music(self.music_info()), write)

    def listening_raw(self, write: bool = False) -> DataFrame:
        return self._layer("listening_raw",
                           lambda: ingest.ingest_listening(self.listening_history()), write)

    def m(self, write: bool = False) -> DataFrame:
        """Clean catalogue."""
        return self._layer("music_clean",
                           lambda: cleaning.clean_music(self.music_raw()), write)

    def l(self, write: bool = False) -> DataFrame:
        """Clean play totals per (listener, track)."""
        return self._layer("listening_clean", self._play_totals, write)

    def _play_totals(self) -> DataFrame:
        totals = cleaning.clean_listening(self.listening_raw())
        if self.hold:
            self._held = totals.persist(StorageLevel.DISK_ONLY)
            totals.count()  # Spark knows the partitioning of a held table once it is there
        return totals

    def release(self) -> None:
        """Give up the held play totals; results that still need them compute them again."""
        if self._held is not None:
            self._held.unpersist()

    def profile(self, write: bool = False) -> DataFrame:
        """Per-track plays, listeners, largest count and squared-count sum of ``l``.

        One row per played track. Written once, it spares every per-track
        report another aggregation over the play totals.
        """
        return self._layer("track_play_profile",
                           lambda: cleaning.track_play_profile(self.l()), write)

    def listeners(self, write: bool = False) -> DataFrame:
        """Distinct listeners per genre, artist, decade and genre, dated decade and artist.

        Computed in one pass over ``l`` with grouping sets; catalogue-sized.
        """
        return self._layer("listener_counts",
                           lambda: track_plays.listener_counts(self.m(), self.l()), write)

    def ms(self, write: bool = False) -> DataFrame:
        """Clean catalogue with per-track statistics."""
        return self._layer("music_with_stats",
                           lambda: cleaning.music_with_stats(self.m(), self.l(), self.profile()),
                           write)


def kept_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Layers for one call that uses the play totals more than once."""
    return Layers(spark, data_dir, root=default_root(spark), keep=True)
