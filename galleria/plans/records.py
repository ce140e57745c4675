"""Nested records of works, for a catalogue site or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.operators.cleaning import keep_first
from galleria.plans.cleanup import CLEANERS

ARTIST = ("artist_id", "full_name", "nationality", "birth", "death")
MUSEUM = ("museum_id", "name", "city", "state", "country")


def work_records(cat: Catalogue) -> DataFrame:
    """One record per clean work: its artist, museum, subjects, prices and image.

    ``artist`` and ``museum`` are null if the work has none or an unknown one;
    ``subjects`` (by code point) and ``prices`` (by size) are empty arrays if it has
    none; ``image_url`` is that of its clean image record.  Tags and prices are
    gathered per work before they meet the works, so every join is on an id with one
    row on one side, and no row is repeated on the way.  Artists and museums come
    first, so that the gathered arrays move only once, by work.
    """
    clean = cat.clean

    def by_work(table: str, *columns: str) -> DataFrame:
        """Clean rows with a work id; all of a work in one task, where they are cleaned and gathered without moving again."""
        if cat.has_stored_clean:
            return clean[table].where(F.col("work_id").isNotNull())
        return CLEANERS[table](cat[table].select(*columns or "*").where(F.col("work_id").isNotNull()).repartition("work_id"))

    people = keep_first(clean.artist, ["artist_id"]).select(F.col("artist_id").alias("__artist"), F.struct(*ARTIST).alias("artist"))
    places = keep_first(clean.museum, ["museum_id"]).select(F.col("museum_id").alias("__museum"), F.struct(*MUSEUM).alias("museum"))
    tags = by_work("subject").where(F.col("subject").isNotNull()).groupBy("work_id").agg(F.array_sort(F.collect_list("subject")).alias("subjects"))
    labels = keep_first(clean.canvas_size, ["size_id"]).select("size_id", "label")
    price = F.struct("size_id", "label", "sale_price", "regular_price")
    prices = by_work("product_size").join(labels, "size_id", "left").groupBy("work_id").agg(F.array_sort(F.collect_list(price)).alias("prices"))
    # The url alone decides which image record comes first, up to records with the same url.
    images = by_work("image_link", "work_id", "url").select("work_id", F.col("url").alias("image_url"))
    works = clean.works.join(people, F.col("artist_id") == F.col("__artist"), "left").join(places, F.col("museum_id") == F.col("__museum"), "left")
    works = works.select("work_id", "name", "style", "artist", "museum").join(tags, "work_id", "left").join(prices, "work_id", "left").join(images, "work_id", "left")
    return works.select("work_id", "name", "style", "artist", "museum", F.coalesce("subjects", F.array()).alias("subjects"), F.coalesce("prices", F.array()).alias("prices"), "image_url")


def write_work_records(cat: Catalogue, path: str, compression: str = "none") -> DataFrame:
    """Writes the records to the new folder ``path``, one JSON object per line, and returns them as read from there.

    ``compression`` packs the files, which repeat names and links a lot, for example by ``gzip``.
    """
    records = work_records(cat)
    records.write.mode("errorifexists").json(path, compression=compression, ignoreNullFields=False)
    return records.sparkSession.read.schema(records.schema).json(path, mode="FAILFAST")
