"""Personal data in texts: fixed formats, and further numbers chosen by boosted trees."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import Workspace

#: Marks the start and end of a match inside a text.
OPEN, CLOSE = "\x01", "\x02"
#: Stand for the first character of personal data of each kind, and for its further characters.
MASKS = {"email": "\x04", "ip": "\x05", "card": "\x06", "phone": "\x07", "number": "\x0e"}
REST = "\x0f"
#: Takes the place of all these characters where a text itself holds them.
OTHER = "\x03"
MARKS = OPEN + CLOSE + "".join(MASKS.values()) + REST

#: Base formats. A match may start only where a run of its characters starts or where the last match ended, and gives
#: nothing back: this finds the same matches as the plain pattern, in linear time and without deep recursion.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A card number by its issuer's first digits: as one block of digits, or in the usual groups at the start of a longer run
#: of digits or after another card.
ISSUER = "(?:4[0-9]|5[1-5]|2[2-7]|6[05])[0-9]{2}"
ONE_CARD = (
    rf"(?:(?<![0-9])(?:3[47][0-9]{{13}}|{ISSUER}[0-9]{{12}})"
    r"|(?:(?<![0-9])(?<![0-9][\x20-])|(?<=\G[\x20-]))"
    rf"(?:3[47][0-9]{{2}}[\x20-]?[0-9]{{6}}[\x20-]?[0-9]{{5}}|{ISSUER}(?:[\x20-]?[0-9]{{4}}){{3}}))(?![0-9])"
)
#: What is masked, in this order. The last two find numbers that base formats lose in longer runs: one card of several,
#: and a phone number beside an address or a card.
GENERATORS = [*PATTERNS.items(), ("card", ONE_CARD), ("phone", PATTERNS["phone"])]
#: Numbers of any punctuation that might be personal: the widest generator, for what is left after all others.
CANDIDATE = r"(?<![A-Za-z0-9.+-])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"
PART = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words before a number that tell what it is, in the corpus's languages.
CUES = r"(?i)(phone|konto|account|karte|\b(tel|call|mobile|fax|card|iban|ssn|passport|carte|tarjeta|appel|llam|ruf))"
#: Words before a number that count or name things.
THINGS = r"(?i)(#|\b(order|part|item|invoice|isbn|sku|serial|ref|id|no|nr|model|version|artikel|rechnung|commande|facture|pedido|factura))\W*$"
MONEY = r"[$€£]|EUR|USD|GBP"
#: How many characters on either side of a number count as its context.
CONTEXT = 24
#: Numbers kept from fitting that a threshold must at least rest on.
LEAST_EXAMPLES = 20
BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a base format is one of its kind."""
    digits = _digits(match)
    if kind == "ip":
        return match.rlike(rf"^{PART}(\.{PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _parts(text: Column, pattern: str) -> Column:
    """The text cut at its matches, which are the parts with odd index; null without a match."""
    marked = F.regexp_replace(text, f"(?:{pattern})", f"{OPEN}$0{CLOSE}")
    return F.when(F.contains(marked, F.lit(OPEN)), F.split(marked, f"[{OPEN}{CLOSE}]", -1))


def _sums_before(lengths: Column) -> Column:
    """Running sums of an array, each without its own element; in blocks, so that long arrays stay cheap."""

    def running(values: Column, start: Column) -> Column:
        grown = F.aggregate(values, F.array(start), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))
        return F.slice(grown, 1, F.greatest(F.size(values), F.lit(0)))

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")), lambda i: F.slice(lengths, i * BLOCK + 1, F.lit(BLOCK)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, b: a + b))
    return F.flatten(F.zip_with(blocks, running(totals, zero), running))


def _context(parts: Column, i: Column) -> tuple[Column, Column]:
    before, after = F.right(F.get(parts, i - 1), F.lit(CONTEXT)), F.left(F.get(parts, i + 1), F.lit(CONTEXT))
    return before.alias("before"), after.alias("after")


def _matches(parts: str) -> Column:
    """(start, end, text, before, after) of each match in a column of parts."""
    starts = f"{parts}_starts"
    every = F.transform(
        F.col(parts),
        lambda part, i: F.struct(
            F.get(F.col(starts), i).alias("start"),
            (F.get(F.col(starts), i) + F.length(part)).alias("end"),
            part.alias("match"),
            *_context(F.col(parts), i),
            (i % 2 == 1).alias("inside"),
        ),
    )
    return F.filter(every, lambda m: m["inside"])


def _clean(text: Column) -> Column:
    """The text without characters that serve as marks here."""
    return F.when(text.rlike(f"[{MARKS}]"), F.translate(text, MARKS, OTHER * len(MARKS))).otherwise(text)


def _with_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add one column of matches in ``text`` for each pattern; null where there is none."""
    out = docs.withColumns({k: _parts(F.col("text"), p) for k, p in patterns.items()})
    out = out.withColumns({f"{k}_starts": F.when(F.col(k).isNotNull(), _sums_before(F.transform(F.col(k), lambda p: F.length(p).cast("long")))) for k in patterns})
    return out.select(*docs.columns, *(F.when(F.col(k).isNotNull(), _matches(k)).alias(k) for k in patterns))


def _mask_where(docs: DataFrame, text: str, kind: str, pattern: str, holds, found: Column | None = None) -> DataFrame:
    """Mask the matches for which ``holds(match, before, after)``, without changing the text's length.

    Where the matches of a text are known already as ``found``, one without any isn't searched again.
    """

    def shown(part: Column, i: Column) -> Column:
        mask = F.rpad(F.lit(MASKS[kind]), F.length(part), F.lit(REST))
        return F.when((i % 2 == 1) & holds(part, *_context(F.col("__parts"), i)), mask).otherwise(part)

    parts = _parts(F.col(text), pattern)
    out = docs.withColumn("__parts", parts if found is None else F.when(found.isNotNull(), parts))
    masked = F.array_join(F.transform("__parts", shown), "")
    return out.withColumn(text, F.when(F.col("__parts").isNull(), F.col(text)).otherwise(masked)).drop("__parts")


def _mask_formats(docs: DataFrame, text: str, searched: bool = False) -> DataFrame:
    """Mask all numbers and addresses of a known format in the column ``text``; if ``searched``, columns named by kind have the matches."""
    for kind, pattern in GENERATORS:
        docs = _mask_where(docs, text, kind, pattern, lambda match, *_, kind=kind: is_valid(kind, match), F.col(kind) if searched else None)
    return docs


# --- boosted trees over formats and contexts of candidates

#: Properties of a candidate and its context, each with few values, so that a table of all combinations stays small.
FEATURES = {
    "digits": lambda m, before, after: F.least(F.length(_digits(m)), F.lit(20)),
    "groups": lambda m, before, after: F.least(F.size(F.split(m, "[^0-9]+")), F.lit(8)),
    "plus": lambda m, before, after: m.startswith("+").cast("int"),
    "brackets": lambda m, before, after: F.contains(m, F.lit("(")).cast("int"),
    "dots": lambda m, before, after: F.contains(m, F.lit(".")).cast("int"),
    "checked": lambda m, before, after: F.call_function("luhn_check", _digits(m)).cast("int"),
    "money": lambda m, before, after: (before.rlike(rf"({MONEY})\s?$") | after.rlike(rf"^\s?({MONEY})")).cast("int"),
    "thing": lambda m, before, after: before.rlike(THINGS).cast("int"),
    "contact": lambda m, before, after: F.concat(before, after).rlike(f"[{''.join(MASKS.values())}]").cast("int"),
    "own_line": lambda m, before, after: (before.rlike(r"(^|\n)[^\n]{0,12}$") & after.rlike(r"^\s*(\n|$)")).cast("int"),
}


@dataclass(frozen=True)
class Split:
    """A tree of depth two: a test, and a second test with two scores on either side."""

    feature: str
    limit: int
    sides: tuple[tuple[str, int, float, float], tuple[str, int, float, float]]

    def score(self, row: dict) -> float:
        feature, limit, low, high = self.sides[row[self.feature] > self.limit]
        return high if row[feature] > limit else low

    def column(self, row: dict[str, Column]) -> Column:
        low, high = (F.when(row[f] > limit, b).otherwise(a) for f, limit, a, b in self.sides)
        return F.when(row[self.feature] > self.limit, high).otherwise(low)


def _best_test(rows: list[dict]) -> tuple[float, str, int, float, float]:
    """The test whose two sides' Newton steps lower the logistic loss most."""
    best = (-1.0, next(iter(FEATURES)), 0, 0.0, 0.0)
    total = [sum(r["gradient"] for r in rows), sum(r["weight"] for r in rows)]
    for name in FEATURES:
        for limit in sorted({r[name] for r in rows}):
            low = [sum(r[k] for r in rows if r[name] <= limit) for k in ("gradient", "weight")]
            high = [total[0] - low[0], total[1] - low[1]]
            gain = sum(g * g / (w + 1) for g, w in (low, high))
            if gain > best[0] + 1e-9:
                best = (gain, name, limit, low[0] / (low[1] + 1), high[0] / (high[1] + 1))
    return best


def boost(cells: list[dict], trees: int = 12, rate: float = 0.5) -> list[Split]:
    """Gradient-boosted trees for cells: ``FEATURES`` and how many candidates there are personal (``yes``) or not (``no``)."""
    cells, model = [dict(c, total=0.0) for c in cells], []
    for _ in range(trees):
        for c in cells:
            p = 1 / (1 + math.exp(-c["total"]))
            c["gradient"], c["weight"] = c["yes"] * (1 - p) - c["no"] * p, (c["yes"] + c["no"]) * p * (1 - p)
        _, name, limit, _, _ = _best_test(cells)
        sides = []
        for above in (False, True):
            _, f, at, low, high = _best_test([c for c in cells if (c[name] > limit) == above])
            sides.append((f, at, rate * max(-4.0, min(4.0, low)), rate * max(-4.0, min(4.0, high))))
        model.append(Split(name, limit, tuple(sides)))
        for c in cells:
            c["total"] += model[-1].score(c)
    return model


def calibrate(model: list[Split], cells: list[dict], precision: float, least: int = LEAST_EXAMPLES) -> float:
    """The lowest score down to which the share of personal candidates is at least ``precision``; infinite if there is none.

    Scores are taken from the highest down, in steps of at least ``least``
    candidates. Each step must reach the precision by itself, so that many sure
    candidates can't carry others along.
    """
    levels: dict[float, list[int]] = {}
    for c in cells:
        level = levels.setdefault(sum(t.score(c) for t in model), [0, 0])
        level[0] += c["yes"]
        level[1] += c["yes"] + c["no"]
    limit, yes, seen = math.inf, 0, 0
    for score, (more_yes, more_seen) in sorted(levels.items(), reverse=True):
        yes, seen = yes + more_yes, seen + more_seen
        if seen < least:
            continue
        if yes < precision * seen:
            break
        limit, yes, seen = score - 1e-6, 0, 0  # sums in SQL may differ in the last digits
    return limit


def fit(found: DataFrame, precision: float = 0.9) -> tuple[list[Split], float]:
    """Boosted trees and threshold, learnt from all ``candidate`` matches, none of which has a known format.

    Those after a word that introduces personal numbers are the examples, the
    others the counterexamples. The trees don't see that word, only how a
    candidate is written and what else is around it. So they select numbers
    that look like the introduced ones. A quarter of the numbers is kept from
    fitting, copies included, and gives the threshold: at least the share
    ``precision`` of those selected must be introduced. The table of counts has
    a fixed largest size.
    """
    one = found.where("candidate IS NOT NULL").select(F.explode("candidate").alias("c")).select("c.*")
    features = [f(F.col("match"), F.col("before"), F.col("after")).alias(n) for n, f in FEATURES.items()]
    row = one.select(*features, F.col("before").rlike(CUES).alias("introduced"), (F.pmod(F.xxhash64("match"), F.lit(4)) == 0).alias("held"))
    counts = row.groupBy("held", *FEATURES).agg(F.count_if("introduced").alias("yes"), F.count_if(~F.col("introduced")).alias("no"))
    cells = [r.asDict() for r in counts.orderBy("held", *FEATURES).collect()]
    seen, held = ([c for c in cells if c["held"] == part] for part in (False, True))
    if not sum(c["yes"] for c in seen) or sum(c["yes"] for c in held) < precision * LEAST_EXAMPLES:
        return [], math.inf
    model = boost(seen)
    return model, calibrate(model, held, precision)


def _chosen(model: list[Split], limit: float, match: Column, before: Column, after: Column) -> Column:
    """Whether the trees select a candidate."""
    if not model or math.isinf(limit):
        return F.lit(False)
    row = {n: f(match, before, after) for n, f in FEATURES.items()}
    total = F.lit(0.0)
    for tree in model:
        total = total + tree.column(row)
    return total >= limit


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """Find email and IP addresses, payment cards, phone numbers and similar numbers in every whole text.

    Returns ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone`` and ``n_number``, ``base_sha256`` of the spans in base formats,
    and ``spans``: comma-joined ``kind:start:end`` in code points, the end
    exclusive. The kind ``number`` has cards and phone numbers within longer
    runs of digits, and what the trees select. Spans of different kinds may
    overlap. A null or empty text has no spans, an empty table gives no rows.
    Repeated rows stay; other columns are ignored.
    """
    work = Workspace(docs.sparkSession)
    base = _with_matches(docs.select("doc_id", _clean(F.col("text")).alias("text")), PATTERNS)
    rest = _with_matches(_mask_formats(base, "text", searched=True), {"masked": f"[{''.join(MASKS.values())}]{REST}*+", "candidate": CANDIDATE})
    found = work.store(rest.drop("text"))
    model, limit = fit(found, precision)
    spans = lambda kind, valid: F.transform(F.filter(F.coalesce(F.col(kind), F.array()), valid), lambda m: F.shiftleft(m["start"], 32) + m["end"])
    placed = lambda ends, order: F.transform(
        ends, lambda e: F.struct(F.shiftright(e, 32).alias("start"), F.lit(order).alias("order"), e.bitwiseAND((1 << 32) - 1).alias("end"))
    )
    kinds = list(PATTERNS)
    valid_match = lambda kind: lambda m: is_valid(kind, m["match"])
    base = {kind: spans(kind, valid_match(kind)) for kind in kinds}
    out = found.select(
        "doc_id",
        *(ends.alias(kind) for kind, ends in base.items()),
        spans("masked", lambda m: F.lit(True)).alias("masked"),
        spans("candidate", lambda m: _chosen(model, limit, m["match"], m["before"], m["after"])).alias("selected"),
    )
    added = F.concat(F.array_except("masked", F.concat(*kinds)), F.col("selected"))
    out = out.select("doc_id", *(placed(F.col(kind), i).alias(kind) for i, kind in enumerate(kinds)), placed(added, len(kinds)).alias("number"))
    names = F.array(*map(F.lit, [*kinds, "number"]))
    joined = lambda own: F.array_join(F.transform(F.sort_array(F.concat(*own)), lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"])), ",")
    return out.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in [*kinds, "number"]),
        F.sha2(joined(kinds), 256).alias("base_sha256"),
        joined([*kinds, "number"]).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """Replace what ``find_personal_data`` finds in ``text`` by ``<email>``, ``<phone>`` and so on.

    ``n_chars`` becomes the new length where a text changed. All rows and
    columns stay; a null text stays null, an empty table empty.
    """
    work = Workspace(docs.sparkSession)
    masked = _mask_formats(docs.withColumn("__text", _clean(F.col("text"))), "__text")
    model, limit = fit(work.store(_with_matches(masked.select(F.col("__text").alias("text")), {"candidate": CANDIDATE}).select("candidate")), precision)
    if not math.isinf(limit):
        masked = _mask_where(masked, "__text", "number", CANDIDATE, lambda *number: _chosen(model, limit, *number))
    changed = F.col("__text").rlike(f"[{''.join(MASKS.values())}]")
    named = F.col("__text")
    for kind, mask in MASKS.items():
        named = F.regexp_replace(named, f"{mask}{REST}*+", f"<{kind}>")
    out = masked.withColumn("__text", F.when(changed, named))
    new = {"text": F.coalesce("__text", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("__text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return out.withColumns(new).select(*docs.columns)
