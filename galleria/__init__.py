"""galleria: Spark jobs that clean and analyse an art-collection catalogue.

The catalogue has eight tables (artists, works, museums, opening hours, canvas
sizes, prices, subject tags and image links).  The library cleans repeated rows
out of them and answers questions about collections, prices, opening hours and
popularity, always as lazy Spark DataFrames built from native expressions so
that Catalyst can prune, push down and plan every step.
"""

from galleria.catalogue import Catalogue

__all__ = ["Catalogue"]
