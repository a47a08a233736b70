"""Personal data in text: patterns propose spans, checksums confirm them, context adjusts the score.

All of it is built-in column expressions.  Positions are code points, end
exclusive.  The matches of a pattern and the text between them give both their
positions and their context, so the work grows with the text, not with
matches times text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.llm.shared import let

BLOCK = 256  # matches that are summed up together
CONTEXT = 48  # characters before and after a match that are searched for context words
REACH = CONTEXT // 2 + 1  # gaps and matches that can lie within CONTEXT, as no match is shorter than four characters
JOINT = r"(?:[\s,;/&|]++(?:(?:and|or|und|oder|et|ou|y|o)\s++)?+)"  # between the members of a list


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always(match: Column) -> Column:
    return F.lit(True)


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
        "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _luhn(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _mod_97(match: Column) -> Column:
    """The check of ISO 13616: country and check digits last, letters as 10 to 35, remainder 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), lambda a, c: F.when(
        c >= "A", a * 100 + value(c)).otherwise(a * 10 + value(c)) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``score`` holds without a context word, ``bonus`` is added with one."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    bonus: float
    context: str
    hint: str  # a cheap pattern that every match holds
    other: str = ""  # words right before a match that name something else, so that context words further off do not count
    lists: bool = False  # whether a context word near a list holds for all its members


# Repetitions are possessive, so long runs neither recurse nor backtrack.  A match starts where a run
# starts or where the last match ended (\G).
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _always, 0.9, 0.1, "mail|contact|kontakt|correo|courriel", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _octets, 0.7, 0.2, r"\bip\b|address|server|host", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+",
         _luhn, 0.8, 0.2, "card|karte|carte|tarjeta|visa|credit", r"[0-9][0-9\x20-]{12}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         _phone_length, 0.8, 0.2, "phone|tel|call|mobil|fax|appel|llam", r"\+[0-9]"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
         r"(?![A-Za-z0-9])", _mod_97, 0.8, 0.2, "iban|account|konto|compte|cuenta", "[A-Z]{2}[0-9]{2}"),
    Kind("account", r"(?<![A-Za-z0-9.+-])[0-9]{8,12}(?![A-Za-z0-9.-])", _always, 0.2, 0.5,
         "account|konto|compte|cuenta|passport|reisepass|passeport|pasaporte", "[0-9]{8}",
         r"\b(?:order|invoice|ticket|phone|tel|fax|bestell|auftrag|rechnung|commande|facture|pedido|factura)[a-z]*"
         r"\W*(?:n[a-z\u00e9\u00fa]*\W*)?$", lists=True),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def running_totals(values: Column) -> Column:
    """The sums before each element, over blocks so that the copying stays small."""
    def before(array: Column) -> Column:
        return F.aggregate(array, F.array(F.lit(0).cast("long")),
                           lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    def joined(blocks: Column) -> Column:
        starts = before(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(starts, lambda s: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            F.slice(b, 1, F.size(b) - 1), lambda v: v + F.get(s, i)))))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return let(F.transform(firsts, lambda i: before(F.slice(values, i, BLOCK))), joined)


def _near_context(found: Column, kind: Kind) -> Column:
    """For each match in ``found`` whether a context word stands within CONTEXT characters before or after it."""
    match, gap = found["match"], found["gap"]

    def pieces(cut: Callable[[Column, Column], Column]) -> Column:
        # Gaps and matches in turn; what is cut off is out of reach from the other end.
        return F.flatten(F.transform(gap, lambda g, i: F.array(
            cut(g, F.lit(CONTEXT)), cut(F.coalesce(F.get(match, i), F.lit("")), F.lit(CONTEXT)))))

    def near(around: Column) -> Column:
        def search(m: Column, i: Column) -> Column:
            first = F.greatest(F.lit(1), 2 * i + 2 - REACH)
            before = F.right(F.array_join(F.slice(around["ends"], first, 2 * i + 2 - first), ""), F.lit(CONTEXT))
            after = F.left(F.array_join(F.slice(around["starts"], 2 * i + 3, F.lit(REACH)), ""), F.lit(CONTEXT))
            own = F.lower(F.get(around["ends"], 2 * i))
            wide = F.lower(F.concat(before, F.lit("\n"), after)).rlike(kind.context)
            return own.rlike(kind.context) | ((~own.rlike(kind.other) & wide) if kind.other else wide)

        return F.transform(match, search)

    return let(F.struct(pieces(F.right).alias("ends"), pieces(F.left).alias("starts")), near)


def _found(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` and the gaps around them."""
    return F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))


def _in_context(text: Column, found: Column, kind: Kind) -> Column:
    """As ``_near_context``; the members of a list share what stands around the list."""
    if not kind.lists:
        return _near_context(found, kind)
    lists = _found(text, f"{kind.pattern}(?:{JOINT}{kind.pattern})*+")
    members = lambda part: F.size(F.regexp_extract_all(part, F.lit(kind.pattern), F.lit(0)))
    return let(lists, lambda found: let(_near_context(found, kind), lambda near: F.flatten(F.transform(
        found["match"], lambda part, i: F.array_repeat(F.get(near, i), members(part))))))


def _spans(text: Column, kind: Kind, rank: int, least: float) -> Column:
    """The confirmed matches of one kind, as structs in order."""
    fields = "array<struct<start:bigint,rank:int,kind:string,end:bigint,score:double>>"

    def located(found: Column) -> Column:
        match, gap = found["match"], found["gap"]
        sizes = F.transform(match, lambda m, i: (F.length(m) + F.length(F.get(gap, i))).cast("long"))

        def span(known: Column) -> Column:
            return F.transform(match, lambda m, i: let(F.get(known["totals"], i) + F.length(F.get(gap, i)), lambda start: F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                (start + F.length(m)).alias("end"),
                F.when(kind.valid(m), kind.score + F.when(F.get(known["context"], i), kind.bonus)
                       .otherwise(0.0)).otherwise(0.0).alias("score"))))

        known = F.struct(running_totals(sizes).alias("totals"), _in_context(text, found, kind).alias("context"))
        return F.filter(let(known, span), lambda s: s["score"] >= least)

    return F.when(text.rlike(kind.hint), let(_found(text, kind.pattern), located)).otherwise(F.array()).cast(fields)


def find_private_data(docs: DataFrame, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Add ``private_spans`` to every row: structs of start, rank, kind, end and score, in that order.

    Spans below ``least_score`` are left out; e-mail and network addresses,
    cards and phones reach it once confirmed.  A null text counts as empty and
    gives an empty array.  Spans of different kinds may overlap.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [_spans(whole, kind, rank, least_score) for rank, kind in enumerate(KINDS)]
    return docs.withColumn("private_spans", F.sort_array(F.concat(*found)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
