"""Personal data in texts: patterns propose spans, checksums and nearby words judge them.

Patterns propose spans of each kind; validators then drop those that can't be real: card
numbers need a right Luhn digit, IBANs the length of their country and a right mod-97
remainder, addresses parts up to 255, phone numbers 10 to 15 digits. What is left gets a
score, which rises when a word that belongs to the kind ("call", "card") stands nearby.

Everything is a column expression. A pattern cuts the text into the gaps between its
matches and the matches themselves; positions are sums of their lengths. The patterns
never go back over text they have passed, so their time grows with the text's length.
Null and empty texts have no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_BLOCK = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _running(numbers: Column, total: Callable[[Column], Column]) -> Column:
    """Totals (such as sums) of the first 1, 2, 3 ... numbers; totals of whole blocks keep long arrays fast."""
    def totals(n: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), (F.size(n) / _BLOCK).cast("int")),
                             lambda b: total(F.slice(n, b * _BLOCK + 1, F.lit(_BLOCK))))
        return _let(blocks, lambda b: F.transform(n, lambda _, i: total(F.concat(
            F.slice(b, F.lit(1), F.floor(i / _BLOCK).cast("int")), F.slice(n, i - i % _BLOCK + 1, i % _BLOCK + 1)))))
    return _let(numbers, totals)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits ends in the right Luhn check digit."""
    def total(d: Column) -> Column:
        return _sum(F.transform(F.sequence(F.lit(1), F.length(d)), lambda i: _let(
            F.substr(d, F.length(d) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
            lambda x: F.when(x > 9, x - 9).otherwise(x))))
    return (F.length(digits) > 0) & (_let(digits, total) % 10 == 0)


def mod97_valid(iban: Column) -> Column:
    """Whether an IBAN without blanks leaves the remainder 1 (letters count as 10 to 35)."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))
    def step(rest: Column, i: Column, text: Column) -> Column:
        code = F.ascii(F.substr(text, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return _let(moved, lambda m: F.aggregate(F.sequence(F.lit(1), F.length(m)), F.lit(0), lambda rest, i: step(rest, i, m))) == 1


def _valid_card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & luhn_valid(_digits(value))


# Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())

_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data."""

    name: str
    hint: str  # plain text or pattern that any text with such data holds
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13}", r"[0-9](?:[ -]?[0-9])++", _valid_card, 0.7, "card|visa|credit|pay|master"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15), 0.7,
         "phone|call|tel|mobile|fax|contact"),
    Kind("iban", r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
         lambda v: mod97_valid(F.replace(v, F.lit(" "), F.lit(""))), 0.9, "iban|bank|account|transfer"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _may_hold(text: Column, kind: Kind) -> Column:
    return text.contains(kind.hint) if len(kind.hint) == 1 else text.rlike(kind.hint)


def _cut(text: Column, kind: Kind) -> Column:
    """The pattern's matches, and the gaps before, between and after them."""
    return F.struct(F.split(text, kind.pattern, -1).alias("gaps"),
                    F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The valid spans of one kind, with positions in characters."""
    def build(cut: Column) -> Column:
        gaps, found = cut["gaps"], cut["found"]
        steps = F.transform(found, lambda _, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)))
        all_spans = _let(_running(steps, _sum), lambda starts: F.transform(found, lambda value, i: F.struct(
            F.get(starts, i).cast("long").alias("start"),
            F.lit(rank).alias("rank"),
            (F.get(starts, i) + F.length(value)).cast("long").alias("end"),
            F.lit(kind.name).alias("kind"), value.alias("value"),
            (F.lit(kind.score) + F.when(F.lower(F.concat_ws(
                " ", F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))))
                .rlike(rf"\b(?:{kind.context})"), 0.1).otherwise(0.0)).alias("score"))))
        return F.filter(all_spans, lambda span: kind.valid(span["value"]))

    return F.when(_may_hold(text, kind), _let(_cut(text, kind), build))


def personal_data(text: Column) -> Column:
    """All spans of a text by start: structs of start, rank, end, kind, value and score."""
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string,score:double>>")
    return F.array_sort(F.concat(*[F.coalesce(_spans(text, kind, rank), none) for rank, kind in enumerate(KINDS)]))


def _merged(spans: Column) -> Column:
    """Ranges of overlapping spans (sorted by start), each with the kind of its longest span."""
    def build(s: Column, reach: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i)["start"] >= F.get(reach, i - 1)))
        return _let(firsts, lambda f: F.transform(f, lambda first, k: _let(F.coalesce(F.get(f, k + 1), F.size(s)), lambda after: F.struct(
            F.get(s, first)["start"].alias("start"), F.get(reach, after - 1).alias("end"),
            F.array_max(F.transform(F.slice(s, first + 1, after - first), lambda x: F.struct(
                (x["end"] - x["start"]).alias("length"), (-x["rank"]).alias("order"), x["kind"].alias("kind"))))["kind"].alias("kind")))))
    return _let(spans, lambda s: _let(_running(F.transform(s, lambda x: x["end"]), F.array_max), lambda reach: build(s, reach)))


def _replaced(text: Column, ranges: Column) -> Column:
    """The text with each range replaced by its kind. Blocks of ranges are cut out first, as each cut reads its text from the start."""
    def end_of(r: Column, i: Column) -> Column:
        return F.coalesce(F.get(r, i)["end"], F.lit(0)).cast("int")

    def block(r: Column, b: Column) -> Column:
        start = end_of(r, b * _BLOCK - 1)
        own = F.slice(r, b * _BLOCK + 1, F.lit(_BLOCK))
        piece = F.substr(text, start + 1, F.element_at(own, -1)["end"].cast("int") - start)
        return _let(F.struct(piece.alias("piece"), own.alias("own"), start.alias("start")), lambda x: F.array_join(F.transform(
            x["own"], lambda span, i: _let(F.when(i == 0, x["start"]).otherwise(end_of(x["own"], i - 1)), lambda last: F.concat(
                F.substr(x["piece"], last - x["start"] + 1, span["start"].cast("int") - last),
                F.lit("["), F.upper(span["kind"]), F.lit("]")))), ""))
    return _let(ranges, lambda r: F.concat(
        F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(r) - 1) / _BLOCK).cast("int")), lambda b: block(r, b)), ""),
        F.substr(text, end_of(r, F.size(r) - 1) + 1)))


def masked(text: Column) -> Column:
    """The text with personal data replaced by its kind, such as ``[EMAIL]``; overlapping spans are replaced as one."""
    return _let(F.make_valid_utf8(text), lambda t: _let(personal_data(t), lambda spans: F.when(
        F.size(spans) > 0, _replaced(t, _merged(spans))).otherwise(t)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each basic kind, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", personal_data(F.coalesce("text", F.lit(""))).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[_count(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
