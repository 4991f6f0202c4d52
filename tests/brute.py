"""Brute-force versions of the jobs in plain Python, used as test oracles.

They decode list cells with Python's own parsers and loop over rows, which is
slow but independent of the Spark expressions under test.
"""

from __future__ import annotations

import ast
import json
import math
import re
from collections import Counter, defaultdict

_TRAILING_COMMA = re.compile(r",\s*[}\]]")
INT32 = (-(2**31), 2**31 - 1)


def _strip_strings(text: str) -> str:
    return re.sub(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"""", "''", text)


def decode(cell, fields):
    """List of elements (dict or None) or None when the cell is unusable."""
    if cell is None:
        return None
    text = cell.strip()
    if not text or text[0] not in "[{" or text[-1] not in "]}":
        return None
    bare = _strip_strings(text)
    if _TRAILING_COMMA.search(bare) or re.search(r"\b(True|False)\b", bare):
        return None
    value = None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list):
        return None
    out = []
    for e in value:
        if e is None:
            out.append(None)
            continue
        if not isinstance(e, dict):
            return None
        row = {}
        for f, kind in fields.items():
            v = e.get(f)
            if kind == "int":
                ok = isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1]
                row[f] = v if ok else None
            else:
                row[f] = v if isinstance(v, str) else None
        out.append(row)
    return out


GENRE = {"id": "int", "name": "str"}
COUNTRY = {"iso_3166_1": "str", "name": "str"}
COMPANY = {"name": "str"}
FIELDS = {"genres": GENRE, "production_countries": COUNTRY, "production_companies": COMPANY, "keywords": GENRE}


def elements(cell, col):
    """(pos, element) pairs of non-null elements."""
    lst = decode(cell, FIELDS[col])
    return [] if lst is None else [(i, e) for i, e in enumerate(lst) if e is not None]


def whole(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v < 2**63 else None


def vote(text):
    if text is None or not re.fullmatch(r"[0-9.]+", text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def runtime(text):
    m = re.fullmatch(r"([+-]?[0-9]+)(?:\.0+)?", text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if INT32[0] <= v <= INT32[1] else None


def year(text):
    return None if text is None else text.split("/", 1)[0]


def rows(df):
    return df.to_dict("records")


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def records(df):
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


# Saved reports.


def genre_counts(movies):
    num, last = Counter(), {}
    for r in records(movies):
        for pos, e in elements(r["genres"], "genres"):
            if e["name"] is None:
                continue
            num[e["name"]] += 1
            key = (r["export_line"], pos)
            if e["name"] not in last or key > last[e["name"]][0]:
                last[e["name"]] = (key, e["id"])
    return {(n,): (last[n][1], c) for n, c in num.items()}


def yearly_count_revenue(movies):
    out = defaultdict(lambda: [0, 0])
    for r in records(movies):
        y, rev = year(r["release_date"]), whole(r["revenue"])
        if y is None or rev is None:
            continue
        out[(y,)][0] += 1
        out[(y,)][1] += rev
    return {k: tuple(v) for k, v in out.items()}


def genre_year_counts(movies):
    out = Counter()
    for r in records(movies):
        y = year(r["release_date"])
        if y is None:
            continue
        for _, e in elements(r["genres"], "genres"):
            out[(e["name"], y)] += 1
    return {k: (v,) for k, v in out.items()}


def country_counts(movies):
    out = Counter()
    for r in records(movies):
        for _, e in elements(r["production_countries"], "production_countries"):
            out[(e["iso_3166_1"],)] += 1
    return {k: (v,) for k, v in out.items()}


def country_counts_named(movies):
    num, last = Counter(), {}
    for r in records(movies):
        for pos, e in elements(r["production_countries"], "production_countries"):
            c = e["iso_3166_1"]
            if c is None:
                continue
            num[c] += 1
            key = (r["export_line"], pos)
            if c not in last or key > last[c][0]:
                last[c] = (key, e["name"])
    return {(c,): (last[c][1], n) for c, n in num.items()}


def genre_revenue(movies):
    out = defaultdict(int)
    for r in records(movies):
        rev = whole(r["revenue"])
        if rev is None:
            continue
        for _, e in elements(r["genres"], "genres"):
            out[(e["name"],)] += rev
    return {k: (v,) for k, v in out.items()}


def genre_avg_vote(movies):
    s, n = defaultdict(float), Counter()
    for r in records(movies):
        v = vote(r["vote_average"])
        if v is None:
            continue
        for _, e in elements(r["genres"], "genres"):
            s[(e["name"],)] += v
            n[(e["name"],)] += 1
    return {k: (s[k] / n[k],) for k in n}


def runtime_revenue(movies):
    out = Counter()
    for r in records(movies):
        t, rev = runtime(r["runtime"]), whole(r["revenue"])
        if t is not None and t > 0 and rev is not None:
            out[(t, rev)] += 1
    return out


def runtime_vote(movies):
    out = Counter()
    for r in records(movies):
        t, v = runtime(r["runtime"]), vote(r["vote_average"])
        if t is not None and t > 0 and v is not None:
            out[(t, v)] += 1
    return out


def keyword_counts(keywords):
    out = Counter()
    for r in records(keywords):
        for _, e in elements(r["keywords"], "keywords"):
            out[(e["name"],)] += 1
    return {k: (v,) for k, v in out.items()}


def country_company_counts(movies):
    out = Counter()
    for r in records(movies):
        c = decode(r["production_countries"], COUNTRY)
        m = decode(r["production_companies"], COMPANY)
        if not c or not m or c[0] is None or m[0] is None:
            continue
        out[(c[0]["name"], m[0]["name"])] += 1
    return {k: (v,) for k, v in out.items()}


# Validation and staging.


def list_decode_failures(movies, keywords):
    out = {}
    for col, df in [("genres", movies), ("production_companies", movies), ("production_countries", movies), ("keywords", keywords)]:
        cells = [v for v in df[col].tolist() if v is not None]
        out[(col,)] = (len(cells), sum(1 for v in cells if decode(v, FIELDS[col]) is None))
    return out


def numeric_cell_rejects(movies):
    out = {}
    checks = {"revenue": whole, "budget": whole, "vote_count": whole, "runtime": runtime, "vote_average": vote}
    for r in records(movies):
        for col, fn in checks.items():
            if r[col] is not None and fn(r[col]) is None:
                out[(r["export_line"], col)] = (r["id"], r[col])
    return out


def latest(movies):
    best = {}
    for r in records(movies):
        if r["id"] not in best or r["export_line"] > best[r["id"]]["export_line"]:
            best[r["id"]] = r
    return best


def duplicate_movie_ids(movies):
    groups = defaultdict(list)
    for r in records(movies):
        groups[r["id"]].append(r)
    out = {}
    for i, rs in groups.items():
        if len(rs) < 2:
            continue
        content = {tuple((k, v) for k, v in sorted(r.items()) if k != "export_line") for r in rs}
        lines = [r["export_line"] for r in rs]
        out[(i,)] = (len(rs), min(lines), max(lines), len(content) > 1)
    return out


def genre_median_runtime(movies):
    vals = defaultdict(list)
    for r in records(movies):
        t = runtime(r["runtime"])
        if t is None or t <= 0:
            continue
        for _, e in elements(r["genres"], "genres"):
            vals[(e["name"],)].append(t)
    return {k: (len(v), sorted(v)[math.ceil(len(v) / 2) - 1]) for k, v in vals.items()}


def genre_keyword_counts(movies, keywords):
    genres = {}
    for i, r in latest(movies).items():
        genres[i] = {e["name"] for _, e in elements(r["genres"], "genres") if e["name"] is not None}
    kws = defaultdict(set)
    for r in records(keywords):
        for _, e in elements(r["keywords"], "keywords"):
            if e["name"] is not None:
                kws[r["id"]].add(e["name"])
    out = Counter()
    for i, ks in kws.items():
        for g in genres.get(i, ()):
            for k in ks:
                out[(g, k)] += 1
    return {k: (v,) for k, v in out.items()}


def current_ratings(ratings):
    cur = {}
    versions = defaultdict(set)
    for r in ratings.itertuples(index=False):
        key = (r.user_id, r.movie_id)
        versions[key].add(r.rated_at)
        if key not in cur or r.rated_at > cur[key][1]:
            cur[key] = (r.rating, r.rated_at)
    return {k: (v[0], v[1], len(versions[k])) for k, v in cur.items()}


def movie_rating_stats(ratings):
    per = defaultdict(list)
    for (u, m), (rt, _, _) in current_ratings(ratings).items():
        per[m].append(rt)
    return {(m,): (len(v), sum(v) / len(v), min(v), max(v)) for m, v in per.items()}


def keyword_sets(keywords):
    sets = defaultdict(set)
    for r in records(keywords):
        for _, e in elements(r["keywords"], "keywords"):
            if e["name"] is not None:
                sets[r["id"]].add(e["name"])
    return {i: s for i, s in sets.items() if s}


def top_similar(keywords, n=10):
    sets = keyword_sets(keywords)
    ids = sorted(sets)
    inverted = defaultdict(set)
    for i, s in sets.items():
        for k in s:
            inverted[k].add(i)
    out = {}
    for a in ids:
        partners = set().union(*(inverted[k] for k in sets[a])) - {a}
        scored = []
        for b in partners:
            inter = len(sets[a] & sets[b])
            scored.append((-inter / len(sets[a] | sets[b]), b))
        scored.sort()
        for rank, (negj, b) in enumerate(scored[:n], 1):
            out[(a, rank)] = (b, -negj)
    return out


def similar_pairs(keywords, threshold):
    sets = keyword_sets(keywords)
    inverted = defaultdict(set)
    for i, s in sets.items():
        for k in s:
            inverted[k].add(i)
    out = {}
    for a in sets:
        for b in set().union(*(inverted[k] for k in sets[a])):
            if a < b:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                if j >= threshold:
                    out[(a, b)] = j
    return out


def company_components(movies):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in records(movies):
        names = {e["name"] for _, e in elements(r["production_companies"], "production_companies") if e["name"] is not None}
        for nm in names:
            parent.setdefault(nm, nm)
        names = sorted(names)
        for nm in names[1:]:
            ra, rb = find(names[0]), find(nm)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for nm in parent:
        members[find(nm)].append(nm)
    out = {}
    for ms in members.values():
        root = min(ms)
        for nm in ms:
            out[(nm,)] = (root, len(ms))
    return out


def keyword_name_variants(keywords):
    variants, num = defaultdict(set), Counter()
    for r in records(keywords):
        for _, e in elements(r["keywords"], "keywords"):
            if e["name"] is None:
                continue
            norm = e["name"].strip().lower()
            variants[norm].add(e["name"])
            num[norm] += 1
    return {(k,): (sorted(v), num[k]) for k, v in variants.items() if len(v) >= 2}
