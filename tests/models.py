"""Plain-Python models of the record rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = [
    "firstName", "lastName", "customerId", "creditCardNumber", "itemPurchased", "department",
    "employeeId", "quantity", "price", "purchaseDate", "zipCode", "storeId",
]


def mask(card):
    if card is None:
        return None
    parts = card.split("-")
    while parts and parts[-1] == "":
        parts.pop()
    return "xxxx" if len(parts) < 4 else "xxxx-xxxx-xxxx-" + parts[3]


def points(price, quantity):
    x = float(price) * float(quantity)
    if math.isnan(x):
        return 0
    x = max(min(x, 2147483647.0), -2147483648.0)
    return int(x)


def name_key(last, first):
    return f"{'null' if last is None else last},{'null' if first is None else first}"


def parse_date(text):
    s = text.replace("\u202f", " ")
    for fmt in ("%b %d, %Y, %I:%M:%S %p", "%b %d, %Y %I:%M:%S %p"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    if re.match(r"^\s*\d{4}-\d{2}-\d{2}T", text):
        try:
            v = dt.datetime.fromisoformat(text.strip())
        except ValueError:
            return None
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return None


def format_date(ts):
    hour = ts.hour % 12 or 12
    return f"{ts.strftime('%b')} {ts.day}, {ts.year}, {hour}:{ts.minute:02d}:{ts.second:02d} {'AM' if ts.hour < 12 else 'PM'}"


def _whole(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    if math.isnan(f) or f != math.floor(f) or not (-2147483648 <= f <= 2147483647):
        return None
    return int(f)


def decode(value):
    """(reason, record) for one JSON payload; record is None when rejected."""
    if value is None or value.strip() == "" or value.strip() == "null":
        return "empty", None
    s = value.strip()
    if not (s.startswith("{") and s.endswith("}")):
        return "malformed", None
    quoted = re.sub(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:', r'\1"\2":', s)
    try:
        obj = json.loads(quoted)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    rec = {}
    q = obj.get("quantity")
    if q is None:
        rec["quantity"] = 0
    else:
        rec["quantity"] = _whole(q)
        if rec["quantity"] is None:
            return "bad_quantity", None
    p = obj.get("price")
    if p is None:
        rec["price"] = 0.0
    else:
        try:
            rec["price"] = float(p)
        except (TypeError, ValueError):
            return "bad_price", None
    d = obj.get("purchaseDate")
    if d is None:
        rec["purchaseDate"] = None
    else:
        rec["purchaseDate"] = parse_date(str(d))
        if rec["purchaseDate"] is None:
            return "bad_date", None
    for f in FIELDS:
        if f not in rec:
            v = obj.get(f)
            if v is None:
                rec[f] = None
            elif isinstance(v, bool):
                rec[f] = "true" if v else "false"
            elif isinstance(v, (dict, list)):
                rec[f] = json.dumps(v, separators=(",", ":"))
            else:
                rec[f] = str(v)
    return None, rec


def purchase_value(rec, card):
    """Parsed JSON value of a purchase record with ``card`` as its card."""
    out = {}
    for f in FIELDS:
        v = card if f == "creditCardNumber" else rec[f]
        if v is None:
            continue
        out[f] = format_date(v) if f == "purchaseDate" else v
    return out


def same_json(a, b, rel=1e-9):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=0.0) or a == b
    return a == b
