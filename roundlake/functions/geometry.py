"""World-to-pixel projection and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def world_to_pixel_x(x: Column, start: Column, end: Column, res: Column) -> Column:
    """Horizontal pixel of a world coordinate: ``(x - start) / (end - start) * res``.

    Not clamped; NULL when any input is NULL or the map has zero width.
    """
    extent = end.cast("double") - start.cast("double")
    return F.try_divide(x - start.cast("double"), extent) * res.cast("double")


def world_to_pixel_y(y: Column, start: Column, end: Column, res: Column) -> Column:
    """Vertical pixel; the image axis points down: ``res - (y - start) / (end - start) * res``."""
    extent = end.cast("double") - start.cast("double")
    return res.cast("double") - F.try_divide(y - start.cast("double"), extent) * res.cast("double")


def grid_cell(pixel: Column, cell_size: int) -> Column:
    """Index of the grid cell holding a pixel coordinate."""
    return F.floor(pixel / F.lit(float(cell_size))).cast("int")
