"""Comparing all rows of a group with each other, tile by tile.

Rows are packed into tiles, one row of bytes each. A tile is sent to the tiles it has
to meet, and each task compares one tile with those that come to it. Tiles have a
fixed number of rows, so no task needs more than two of them in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meetings(tiles: DataFrame, partners: Column) -> DataFrame:
    """Pairs of tiles as the structs ``one`` and ``other``.

    ``tiles`` has a ``tile`` id besides its content; ``partners`` gives the array of tile
    ids that each tile is sent to, itself included.
    """
    content = F.struct(*tiles.columns)
    sent = tiles.select(content.alias("other"), F.explode(partners).alias("tile"))
    return tiles.select("tile", content.alias("one")).join(sent, "tile").select("one", "other")
