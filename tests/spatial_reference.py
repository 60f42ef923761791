"""Brute-force spatial answers in plain Python, independent of the Spark expressions.

Coordinates are exact fractions of their decimal text, so "on an edge" is exact; distances in
metres use Vincenty's inverse formula on WGS84 (1975), and point-to-edge distances minimise it
along the edge by golden-section search.
"""

from __future__ import annotations

import math
import re
from fractions import Fraction

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def parse_wkt(wkt: str | None):
    if wkt is None or "EMPTY" in wkt.upper():
        return None
    body = re.sub(r"^[A-Za-z]+\s*", "", wkt.strip())
    if not wkt.strip().upper().startswith("MULTIPOLYGON"):
        body = "(" + body + ")"
    body = re.sub(r"^\s*\(\s*\(\s*\(|\)\s*\)\s*\)\s*$", "", body)
    parts = []
    for part in re.split(r"\)\s*\)\s*,\s*\(\s*\(", body):
        rings = []
        for ring in re.split(r"\)\s*,\s*\(", part):
            rings.append([tuple(Fraction(v) for v in p.split()[:2]) for p in ring.split(",")])
        parts.append(rings)
    return parts


def edges(parts):
    for rings in parts:
        for ring in rings:
            for a, b in zip(ring, ring[1:]):
                yield a, b


def _on_segment(p, a, b) -> bool:
    (px, py), (x1, y1), (x2, y2) = p, a, b
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def covers(parts, p) -> bool:
    px, py = p
    inside = False
    for a, b in edges(parts):
        if _on_segment(p, a, b):
            return True
        (x1, y1), (x2, y2) = a, b
        if (y1 > py) != (y2 > py):
            x_at = (x2 - x1) * (py - y1) / (y2 - y1) + x1
            if px < x_at:
                inside = not inside
    return inside


def planar_distance(parts, p) -> float:
    if covers(parts, p):
        return 0.0
    best = None
    px, py = p
    for (x1, y1), (x2, y2) in edges(parts):
        dx, dy = x2 - x1, y2 - y1
        l2 = dx * dx + dy * dy
        t = Fraction(0) if l2 == 0 else min(Fraction(1), max(Fraction(0), ((px - x1) * dx + (py - y1) * dy) / l2))
        ex, ey = px - (x1 + t * dx), py - (y1 + t * dy)
        d2 = ex * ex + ey * ey
        best = d2 if best is None or d2 < best else best
    return math.sqrt(best)


def vincenty(lon1, lat1, lon2, lat2) -> float:
    """Vincenty's inverse formula on WGS84, metres."""
    if lon1 == lon2 and lat1 == lat2:
        return 0.0
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sin_lam, cos_lam = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cosU2 * sin_lam, cosU1 * sinU2 - sinU1 * cosU2 * cos_lam)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cosU1 * cosU2 * sin_lam / sin_sigma
        cos2_alpha = 1 - sin_alpha ** 2
        cos_2sm = cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha if cos2_alpha else 0.0
        C = F_ / 16 * cos2_alpha * (4 + F_ * (4 - 3 * cos2_alpha))
        prev = lam
        lam = L + (1 - C) * F_ * sin_alpha * (sigma + C * sin_sigma * (cos_2sm + C * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = cos2_alpha * (A ** 2 - B ** 2) / B ** 2
    A_ = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B_ = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    d_sigma = B_ * sin_sigma * (cos_2sm + B_ / 4 * (cos_sigma * (-1 + 2 * cos_2sm ** 2)
                                - B_ / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    return B * A_ * (sigma - d_sigma)


def _segment_metres(p, a, b) -> float:
    px, py = float(p[0]), float(p[1])
    x1, y1, x2, y2 = float(a[0]), float(a[1]), float(b[0]), float(b[1])

    def f(t):
        return vincenty(px, py, x1 + t * (x2 - x1), y1 + t * (y2 - y1))

    lo, hi = 0.0, 1.0
    g = (math.sqrt(5) - 1) / 2
    c, d = hi - g * (hi - lo), lo + g * (hi - lo)
    fc, fd = f(c), f(d)
    for _ in range(60):
        if fc < fd:
            hi, d, fd = d, c, fc
            c = hi - g * (hi - lo)
            fc = f(c)
        else:
            lo, c, fc = c, d, fd
            d = lo + g * (hi - lo)
            fd = f(d)
    return min(f(0.0), f(1.0), fc, fd)


def ground_distance(parts, p) -> float:
    if covers(parts, p):
        return 0.0
    return min(_segment_metres(p, a, b) for a, b in edges(parts))


def centroid(parts):
    area = Fraction(0)
    mx = Fraction(0)
    my = Fraction(0)
    for rings in parts:
        for i, ring in enumerate(rings):
            a = Fraction(0)
            sx = Fraction(0)
            sy = Fraction(0)
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                c = x1 * y2 - x2 * y1
                a += c / 2
                sx += (x1 + x2) * c / 6
                sy += (y1 + y2) * c / 6
            sign = (1 if a > 0 else -1 if a < 0 else 0) * (1 if i == 0 else -1)
            area += sign * a
            mx += sign * sx
            my += sign * sy
    if area == 0:
        return None
    return float(mx / area), float(my / area)


def point_of(lon, lat):
    if lon is None or lat is None or not (-180 <= lon <= 180 and -90 <= lat <= 90):
        return None
    return Fraction(repr(lon)), Fraction(repr(lat))
