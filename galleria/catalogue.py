"""The catalogue as a set of DataFrames, raw and clean.

``Catalogue`` holds the eight raw tables.  Tables are opened on first use, so
an analysis touching two tables resolves only those two.  ``Catalogue.clean``
is the clean snapshot derived from them (repeated rows removed); it is built
lazily too, so an analysis that reads only raw tables never pays for the
cleanup.  A catalogue can also wrap an already written clean snapshot, in
which case ``clean`` is the catalogue itself.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from galleria.schemas import TABLE_NAMES
from galleria.sources.files import read_table

Tables = Mapping[str, "DataFrame | Callable[[], DataFrame]"]


class Catalogue:
    """Eight catalogue tables as lazy DataFrames."""

    def __init__(self, tables: Tables, is_clean: bool = False, clean: "Catalogue | None" = None):
        missing = [n for n in TABLE_NAMES if n not in tables]
        if missing:
            raise ValueError(f"catalogue lacks tables: {', '.join(missing)}")
        self._sources = dict(tables)
        self._opened: dict[str, DataFrame] = {}
        self.is_clean = is_clean
        # True when the clean tables are stored, not derived on the fly.
        self.has_stored_clean = is_clean or clean is not None
        if clean is not None:
            # A clean snapshot that was already built (and usually written).
            self.__dict__["clean"] = clean

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        fmt: str = "parquet",
        is_clean: bool = False,
        clean: "Catalogue | None" = None,
    ) -> "Catalogue":
        """The catalogue stored in ``folder`` as ``<table>.<fmt>``."""
        loaders = {name: (lambda name=name: read_table(spark, folder, name, fmt)) for name in TABLE_NAMES}
        return cls(loaders, is_clean=is_clean, clean=clean)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._sources[name]
            self._opened[name] = source if isinstance(source, DataFrame) else source()
        return self._opened[name]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All eight tables, opened."""
        return {name: self[name] for name in TABLE_NAMES}

    @cached_property
    def clean(self) -> "Catalogue":
        """The clean snapshot: repeated rows removed, other tables unchanged."""
        if self.is_clean:
            return self
        from galleria.plans.cleanup import CLEANERS

        def opener(name: str) -> Callable[[], DataFrame]:
            cleaner = CLEANERS.get(name)
            return (lambda: cleaner(self[name])) if cleaner else (lambda: self[name])

        return Catalogue({name: opener(name) for name in TABLE_NAMES}, is_clean=True)

    @property
    def artist(self) -> DataFrame:
        return self["artist"]

    @property
    def museum(self) -> DataFrame:
        return self["museum"]

    @property
    def museum_hours(self) -> DataFrame:
        return self["museum_hours"]

    @property
    def canvas_size(self) -> DataFrame:
        return self["canvas_size"]

    @property
    def works(self) -> DataFrame:
        return self["works"]

    @property
    def product_size(self) -> DataFrame:
        return self["product_size"]

    @property
    def subject(self) -> DataFrame:
        return self["subject"]

    @property
    def image_link(self) -> DataFrame:
        return self["image_link"]
