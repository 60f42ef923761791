"""Geometry as Spark SQL expressions.

Polygons are ``array<array<array<struct<x,y>>>>`` (parts -> rings -> points, x = longitude), parsed
from WKT with ``split``/``transform``. Predicates and distances run over a flattened edge list with
Spark's higher-order functions, so every call stays in the JVM. Expressions are written as SQL text
and parsed once by ``F.expr``; building the same trees call by call from Python costs thousands of
round trips to the JVM per plan.

Higher-order lambdas are interpreted, and an expression referenced twice inside a lambda is
evaluated twice. Each computation is therefore *staged*: one ``transform`` builds a struct of
intermediate values per element and the next reads its fields, and row-level results are added as
their own columns (``with_*`` helpers) instead of being repeated inside larger expressions.

Conventions
-----------
* Inside-or-on: even-odd ray casting over all rings (holes flip parity; parts of a valid
  multipolygon are disjoint, so one parity over every edge equals "inside some part"), plus a
  boundary test: a point within ``BOUNDARY_EPS`` degrees (about 0.1 mm) of an edge lies on it,
  which absorbs floating-point error for points placed exactly on edges.
* Planar distance is in longitude/latitude degrees.
* Ground distance is metres on the WGS84 ellipsoid: the closest point of each edge is found in the
  plane tangent at the query point (metres per degree from the meridional and prime-vertical radii
  of curvature there), and the distance to the closest one is taken with the radii at the
  mid-latitude. That is far inside 0.1% at city and regional scale; the antimeridian and the poles
  are out of range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
DEG = math.pi / 180.0
BOUNDARY_EPS = 1e-9


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------- parsing

_PARSE_SQL = r"""
CASE WHEN {w} IS NULL OR upper(trim({w})) LIKE '%EMPTY'
          OR NOT upper(trim({w})) RLIKE '^(MULTI)?POLYGON' THEN NULL
ELSE transform(
  split(
    regexp_replace(
      CASE WHEN upper(trim({w})) LIKE 'MULTIPOLYGON%'
           THEN regexp_replace(trim({w}), '^[A-Za-z]+\\s*', '')
           ELSE concat('(', regexp_replace(trim({w}), '^[A-Za-z]+\\s*', ''), ')') END,
      '^\\s*\\(\\s*\\(\\s*\\(|\\)\\s*\\)\\s*\\)\\s*$', ''),
    '\\)\\s*\\)\\s*,\\s*\\(\\s*\\('),
  part -> transform(
    split(part, '\\)\\s*,\\s*\\('),
    ring -> transform(
      transform(split(ring, ','), p -> split(trim(p), '\\s+')),
      xy -> named_struct('x', cast(xy[0] AS double), 'y', cast(xy[1] AS double)))))
END"""


def parse_multipolygon(wkt: str) -> Column:
    """WKT ``MULTIPOLYGON`` (or ``POLYGON``) text in column ``wkt`` to nested parts/rings/points.

    NULL for NULL, EMPTY or non-polygon text.
    """
    return F.expr(_PARSE_SQL.format(w=_q(wkt)))


def with_bounds(df: DataFrame, polygons: str = "polygons") -> DataFrame:
    """Add ``min_x, min_y, max_x, max_y`` (NULL without geometry) and ``n_points``."""
    p = _q(polygons)
    out = (df.withColumn("_bx", F.expr(f"transform(flatten(flatten({p})), q -> q.x)"))
           .withColumn("_by", F.expr(f"transform(flatten(flatten({p})), q -> q.y)")))
    return (out.withColumn("min_x", F.array_min("_bx")).withColumn("max_x", F.array_max("_bx"))
            .withColumn("min_y", F.array_min("_by")).withColumn("max_y", F.array_max("_by"))
            .withColumn("n_points", F.coalesce(F.size("_bx"), F.lit(0)).cast("int"))
            .drop("_bx", "_by"))


def edges_of(polygons: str) -> Column:
    """Every edge of every ring of every part of column ``polygons``, as ``struct<x1,y1,x2,y2>``."""
    return F.expr(f"""flatten(flatten(transform({_q(polygons)}, part -> transform(part,
        ring -> zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1),
          (a, b) -> named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y))))))""")


# ---------------------------------------------------------------- planar

_PLANAR_D2_SQL = """
transform(
  transform(
    transform({e}, s -> named_struct('x1', s.x1, 'y1', s.y1, 'dx', s.x2 - s.x1, 'dy', s.y2 - s.y1,
                                     'l2', (s.x2 - s.x1) * (s.x2 - s.x1) + (s.y2 - s.y1) * (s.y2 - s.y1))),
    s -> named_struct('x1', s.x1, 'y1', s.y1, 'dx', s.dx, 'dy', s.dy,
                      't', CASE WHEN s.l2 > 0 THEN least(1D, greatest(0D,
                             (({x} - s.x1) * s.dx + ({y} - s.y1) * s.dy) / s.l2)) ELSE 0D END)),
  s -> named_struct('ex', {x} - (s.x1 + s.t * s.dx), 'ey', {y} - (s.y1 + s.t * s.dy)))
"""

_CROSSINGS_SQL = """
size(filter({e}, s -> ((s.y1 > {y}) != (s.y2 > {y}))
                      AND ({x} < (s.x2 - s.x1) * ({y} - s.y1) / (s.y2 - s.y1) + s.x1)))
"""


def with_planar_relation(df: DataFrame, edges: str, px: str, py: str, prefix: str = "_g") -> DataFrame:
    """Add ``<prefix>_covers`` (inside or on) and ``<prefix>_dist`` (degrees, 0 when covered)."""
    e, x, y = _q(edges), _q(px), _q(py)
    offsets = _PLANAR_D2_SQL.format(e=e, x=x, y=y)
    out = (df.withColumn(f"{prefix}_min_d2",
                         F.expr(f"array_min(transform({offsets}, s -> s.ex * s.ex + s.ey * s.ey))"))
           .withColumn(f"{prefix}_odd", F.expr(f"{_CROSSINGS_SQL.format(e=e, x=x, y=y)} % 2 = 1")))
    covers = (F.col(f"{prefix}_min_d2") <= BOUNDARY_EPS * BOUNDARY_EPS) | F.col(f"{prefix}_odd")
    out = out.withColumn(f"{prefix}_covers", F.coalesce(covers, F.lit(False)))
    return (out.withColumn(f"{prefix}_dist", F.when(F.col(f"{prefix}_covers"), F.lit(0.0))
                           .otherwise(F.sqrt(F.col(f"{prefix}_min_d2"))))
            .drop(f"{prefix}_min_d2", f"{prefix}_odd"))


# ---------------------------------------------------------------- ellipsoidal


def _k_sql(lat: str) -> tuple[str, str]:
    """SQL for (east-west, north-south) metres per degree at latitude expression ``lat``."""
    w = f"(1D - {WGS84_E2!r} * sin(({lat}) * {DEG!r}) * sin(({lat}) * {DEG!r}))"
    kx = f"({WGS84_A!r} / sqrt({w}) * cos(({lat}) * {DEG!r}) * {DEG!r})"
    ky = f"({WGS84_A * (1 - WGS84_E2)!r} / ({w} * sqrt({w})) * {DEG!r})"
    return kx, ky


def metres_per_degree(lat: Column) -> tuple[Column, Column]:
    """(east-west, north-south) metres per degree at latitude ``lat`` on WGS84."""
    s = F.sin(lat * DEG)
    w = F.lit(1.0) - F.lit(WGS84_E2) * s * s
    n = F.lit(WGS84_A) / F.sqrt(w)
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / (w * F.sqrt(w))
    return n * F.cos(lat * DEG) * DEG, m * DEG


def point_distance_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Metres between two points, with the radii of curvature at their mid-latitude."""
    kx, ky = metres_per_degree((y1 + y2) / 2)
    return F.hypot((x2 - x1) * kx, (y2 - y1) * ky)


_NEAREST_LOCAL_SQL = """
array_min(transform(
  transform(
    transform(
      transform({e}, s -> named_struct('ax', (s.x1 - {x}) * _kx, 'ay', (s.y1 - {y}) * _ky,
                                       'dx', (s.x2 - s.x1) * _kx, 'dy', (s.y2 - s.y1) * _ky)),
      s -> named_struct('ax', s.ax, 'ay', s.ay, 'dx', s.dx, 'dy', s.dy, 'l2', s.dx * s.dx + s.dy * s.dy)),
    s -> named_struct('ax', s.ax, 'ay', s.ay, 'dx', s.dx, 'dy', s.dy,
                      't', CASE WHEN s.l2 > 0 THEN least(1D, greatest(0D,
                             -(s.ax * s.dx + s.ay * s.dy) / s.l2)) ELSE 0D END)),
  s -> named_struct('d2', (s.ax + s.t * s.dx) * (s.ax + s.t * s.dx) + (s.ay + s.t * s.dy) * (s.ay + s.t * s.dy),
                    'cx', s.ax + s.t * s.dx, 'cy', s.ay + s.t * s.dy)))
"""


def with_ground_distance(df: DataFrame, edges: str, px: str, py: str, out: str,
                         covers: str | None = None) -> DataFrame:
    """Add ``out``: metres from the polygon to the point on WGS84; 0 inside or on; NULL without edges.

    ``covers`` names an existing inside-or-on column; without one it is computed here.
    """
    work = df
    if covers is None:
        work = with_planar_relation(work, edges, px, py, prefix="_gd")
        covers = "_gd_covers"
    kx, ky = _k_sql(_q(py))
    work = work.withColumn("_kx", F.expr(kx)).withColumn("_ky", F.expr(ky))
    work = work.withColumn("_near", F.expr(_NEAREST_LOCAL_SQL.format(e=_q(edges), x=_q(px), y=_q(py))))
    work = (work.withColumn("_nx", F.col(px) + F.col("_near.cx") / F.col("_kx"))
            .withColumn("_ny", F.col(py) + F.col("_near.cy") / F.col("_ky")))
    work = work.withColumn("_dm", point_distance_m(F.col(px), F.col(py), F.col("_nx"), F.col("_ny")))
    value = (F.when(F.col(edges).isNull() | (F.size(F.col(edges)) == 0), F.lit(None).cast("double"))
             .when(F.col(covers), F.lit(0.0)).otherwise(F.col("_dm")))
    work = work.withColumn(out, value)
    return work.drop("_kx", "_ky", "_near", "_nx", "_ny", "_dm", "_gd_covers", "_gd_dist")


def degree_padding(r_m: float, min_y: Column, max_y: Column) -> tuple[Column, Column]:
    """Degrees of longitude and latitude that surely contain ``r_m`` metres around a box.

    Latitude uses the smallest meridional radius (at the equator); longitude uses the equatorial
    radius times the cosine of the padded box's most poleward latitude, capped at the whole globe.
    """
    pad_y = F.lit(r_m / (WGS84_A * (1 - WGS84_E2) * DEG))
    poleward = F.greatest(F.abs(min_y - pad_y), F.abs(max_y + pad_y))
    cos_lat = F.cos(F.least(poleward, F.lit(90.0)) * DEG)
    pad_x = F.when(cos_lat > 1e-6, F.lit(r_m / (WGS84_A * DEG)) / cos_lat).otherwise(F.lit(360.0))
    return F.least(pad_x, F.lit(360.0)), pad_y


# ---------------------------------------------------------------- centroid

_RING_MOMENTS_SQL = """
transform(
  flatten(transform({p}, part -> transform(part, (ring, i) -> named_struct('i', i, 'pts',
    transform(ring, q -> named_struct('x', q.x - _rx, 'y', q.y - _ry)))))),
  r -> named_struct('i', r.i, 'm', aggregate(
    zip_with(slice(r.pts, 1, size(r.pts) - 1), slice(r.pts, 2, size(r.pts) - 1),
             (a, b) -> named_struct('c', a.x * b.y - b.x * a.y, 'sx', a.x + b.x, 'sy', a.y + b.y)),
    named_struct('a', 0D, 'mx', 0D, 'my', 0D),
    (acc, t) -> named_struct('a', acc.a + t.c / 2, 'mx', acc.mx + t.sx * t.c / 6,
                             'my', acc.my + t.sy * t.c / 6))))
"""

_TOTAL_MOMENTS_SQL = """
aggregate(
  transform(_rings, r -> named_struct('s', signum(r.m.a) * CASE WHEN r.i = 0 THEN 1D ELSE -1D END, 'm', r.m)),
  named_struct('a', 0D, 'mx', 0D, 'my', 0D),
  (acc, r) -> named_struct('a', acc.a + r.s * r.m.a, 'mx', acc.mx + r.s * r.m.mx,
                           'my', acc.my + r.s * r.m.my))
"""


#: Degrees within which coordinates of up to 180 degrees are rounded, with a margin for sums over a ring.
FLAT = 1e-12


def with_centroid(df: DataFrame, polygons: str = "polygons", out: str = "centroid") -> DataFrame:
    """Add ``out`` = area-weighted planar centroid ``struct<x,y>``; holes subtract; NULL for no area.

    A flat ring's area is seldom exactly 0 after rounding. What the coordinates' own precision explains over
    the polygon's extent counts as 0; that is far below the area of any real block.

    Coordinates are taken relative to the first vertex to keep the shoelace sums well conditioned.
    """
    p = _q(polygons)
    work = (df.withColumn("_rx", F.expr(f"{p}[0][0][0].x"))
            .withColumn("_ry", F.expr(f"{p}[0][0][0].y")))
    work = work.withColumn("_rings", F.expr(_RING_MOMENTS_SQL.format(p=p)))
    work = work.withColumn("_total", F.expr(_TOTAL_MOMENTS_SQL))
    extent = f"""aggregate(flatten(flatten({p})), 0D,
        (most, q) -> greatest(most, abs(q.x - _rx), abs(q.y - _ry)))"""
    value = F.expr(f"""CASE WHEN {p} IS NOT NULL AND abs(_total.a) > {FLAT} * {extent} THEN
        named_struct('x', _rx + _total.mx / _total.a, 'y', _ry + _total.my / _total.a) END""")
    return work.withColumn(out, value).drop("_rx", "_ry", "_rings", "_total")
