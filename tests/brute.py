"""Plain-Python versions of the row rules, one row at a time, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import regex

KEYS = {
    "product": "Produto",
    "category": "Categoria do Produto",
    "price": "Preço",
    "freight": "Frete",
    "purchase_date": "Data da Compra",
    "seller": "Vendedor",
    "state": "Local da compra",
    "rating": "Avaliação da compra",
    "payment_type": "Tipo de pagamento",
    "installments": "Quantidade de parcelas",
    "lat": "lat",
    "lon": "lon",
}
STATES = {
    "AC": ("Norte", -8.77, -70.55), "AM": ("Norte", -3.07, -61.66), "AP": ("Norte", 1.41, -51.77),
    "PA": ("Norte", -5.53, -52.29), "RO": ("Norte", -11.22, -62.80), "RR": ("Norte", 1.99, -61.33),
    "TO": ("Norte", -10.25, -48.25), "AL": ("Nordeste", -9.71, -35.73), "BA": ("Nordeste", -12.96, -38.51),
    "CE": ("Nordeste", -3.71, -38.54), "MA": ("Nordeste", -2.55, -44.30), "PB": ("Nordeste", -7.06, -35.55),
    "PE": ("Nordeste", -8.28, -35.07), "PI": ("Nordeste", -8.28, -43.68), "RN": ("Nordeste", -5.22, -36.52),
    "SE": ("Nordeste", -10.90, -37.07), "DF": ("Centro-Oeste", -15.83, -47.86), "GO": ("Centro-Oeste", -16.64, -49.31),
    "MS": ("Centro-Oeste", -20.51, -54.54), "MT": ("Centro-Oeste", -12.64, -55.42), "ES": ("Sudeste", -19.19, -40.34),
    "MG": ("Sudeste", -18.10, -44.38), "RJ": ("Sudeste", -22.84, -43.15), "SP": ("Sudeste", -23.55, -46.64),
    "PR": ("Sul", -24.89, -51.55), "RS": ("Sul", -30.01, -51.22), "SC": ("Sul", -27.33, -49.44),
}


def _reject(name):
    raise ValueError(name)


def loads(text):
    """Strict standard JSON (no NaN/Infinity, no trailing text); raises ValueError."""
    return json.loads(text, parse_constant=_reject)


def doc_of(text):
    try:
        d = loads(text)
    except (ValueError, TypeError):
        return None
    return d if isinstance(d, dict) else None


def field_text(doc, key):
    if doc is None:
        return None
    v = doc.get(key)
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def strip(s):
    return None if s is None else s.strip()


def title(s):
    if s is None:
        return None
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def clean(s):
    return title(strip(s))


_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(s):
    if s is None:
        return None
    t = s.strip()
    if not _NUM.fullmatch(t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


_DMY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def parse_date(s):
    """(date or None, ok)."""
    if s is None or s == "":
        return None, True
    m = _DMY.fullmatch(s)
    if not m:
        return None, False
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))), True
    except ValueError:
        return None, False


def in_box(lat, lon):
    return lat is not None and lon is not None and -33 <= lat <= 5 and -74 <= lon <= -32


def repair(state, lat, lon):
    info = STATES.get(state.upper()) if state is not None else None
    if not in_box(lat, lon) and info is not None:
        return info[1], info[2], True
    return lat, lon, False


def region(state):
    info = STATES.get(state.upper()) if state is not None else None
    return info[0] if info else "Outros"


def distance(lat, lon):
    if lat is None or lon is None:
        return None
    lat0, lon0 = -23.55, -46.64
    dlat = math.radians(lat - lat0)
    dlon = math.radians(lon - lon0)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat0)) * math.cos(math.radians(lat)) * math.sin(dlon / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(a, 1.0)))


def sale(row):
    """Typed, cleaned and enriched sale of one bronze row (a dict with id, data, partition_date)."""
    doc = doc_of(row["data"])
    t = {k: field_text(doc, key) for k, key in KEYS.items()}
    out = {k: clean(t[k]) for k in ["product", "category", "seller", "state", "payment_type"]}
    for k in ["price", "freight", "rating", "installments", "lat", "lon"]:
        out[k] = number(t[k])
    out["purchase_date"], out["date_ok"] = parse_date(t["purchase_date"])
    out["lat"], out["lon"], out["coords_approximate"] = repair(out["state"], out["lat"], out["lon"])
    out["region"] = region(out["state"])
    out["distance_km"] = distance(out["lat"], out["lon"])
    out["bronze_id"] = row["id"]
    out["partition_date"] = row["partition_date"]
    return out


def dedup_first(sales, order):
    """The first sale per (product, purchase_date, seller) by ``order``."""
    best = {}
    for s in sorted(sales, key=order):
        k = (s["product"], s["purchase_date"], s["seller"])
        best.setdefault(k, s)
    return list(best.values())
