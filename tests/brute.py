"""Brute-force versions of the jobs for the tests (pure Python over small inputs)."""

from __future__ import annotations

import math

R = 6371.0


def haversine(lat1, lon1, lat2, lon2, r=R):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, max(0.0, a))))


class UnionFind:
    def __init__(self, items):
        self.parent = {x: x for x in items}

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def groups(self):
        out = {}
        for x in self.parent:
            out.setdefault(self.find(x), []).append(x)
        return out


def aftershocks(events, min_mag=6.0, radius=100.0, days=7.0):
    """events: list of (id, mag, lat, lon, t_ms)."""
    win = days * 86_400_000
    out = {}
    for mid, mmag, mlat, mlon, mt in events:
        if mmag is None or mmag < min_mag:
            continue
        fol = [f for f in events if mt < f[4] <= mt + win and haversine(mlat, mlon, f[2], f[3]) <= radius]
        mags = [f[1] for f in fol if f[1] is not None]
        out[mid] = (mmag, len(fol), max(mags) if mags else None)
    return out


def sequences(events, km=50.0, days=3.0):
    win = days * 86_400_000
    uf = UnionFind([e[0] for e in events])
    for i, a in enumerate(events):
        for b in events[i + 1:]:
            if abs(a[4] - b[4]) <= win and haversine(a[2], a[3], b[2], b[3]) <= km:
                uf.union(a[0], b[0])
    by_id = {e[0]: e for e in events}
    out = {}
    for members in uf.groups().values():
        first = min(members, key=lambda m: (by_id[m][4], m))
        for m in members:
            out[m] = (first, len(members))
    return out
