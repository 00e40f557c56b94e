"""Locations: zone bins in the catcher's view and field coordinates of batted balls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig, View


def mirrored_x() -> Column:
    """Horizontal location in the catcher's view: minus the plate side (NULL stays NULL)."""
    return F.lit(0.0) - F.col("plate_side")


def bin_index(value: Column, edges: tuple[float, ...]) -> Column:
    """1-based bin of ``value`` for bins ``[e0, e1], (e1, e2], ...``; NULL outside the edges or when missing.

    ``width_bucket`` closes bins on the left, which puts values on an inner edge one bin too high,
    so the edges are compared directly.
    """
    expr = None
    for i in range(1, len(edges)):
        cond = (value >= F.lit(edges[0])) & (value <= F.lit(edges[i])) if i == 1 else (
            (value > F.lit(edges[i - 1])) & (value <= F.lit(edges[i]))
        )
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def x_bin(cfg: ReportConfig = DEFAULT) -> Column:
    return bin_index(mirrored_x(), cfg.grid.x_edges)


def y_bin(cfg: ReportConfig = DEFAULT) -> Column:
    return bin_index(F.col("plate_height"), cfg.grid.y_edges)


def field_x(bearing: Column, distance: Column) -> Column:
    """Spray-chart x: ``sin(bearing * pi / 180) * distance``."""
    return F.sin(bearing * F.pi() / F.lit(180.0)) * distance


def field_y(bearing: Column, distance: Column) -> Column:
    """Spray-chart y: ``cos(bearing * pi / 180) * distance``."""
    return F.cos(bearing * F.pi() / F.lit(180.0)) * distance


def in_view(x: Column, y: Column, view: View) -> Column:
    """Both coordinates present and inside the chart's limits, bounds included."""
    return F.coalesce(x.between(view.x_lo, view.x_hi) & y.between(view.y_lo, view.y_hi), F.lit(False))
