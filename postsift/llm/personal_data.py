"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.llm.columns import whole_text

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
#: Words after the end of a clause: they say anew what the next number is.
NEW_CLAUSE = "[;.!?\\n]\\P{L}*\\p{L}"
ACCEPTED = 0.5
SPAN = "array<struct<start:int,rank:int,stop:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, leftmost first and without overlap, and has no capturing groups.  ``valid``
    confirms a match.  The score is ``score``, plus 0.3 when a word of ``context`` stands
    shortly before or after the span; spans below ``ACCEPTED`` are dropped.  ``needs`` is a text without which no
    match is possible, so that most documents skip the pattern.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    needs: str | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    """All four parts at most 255; leading zeros do not count."""
    return F.forall(F.split(match, "\\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
        "^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))


def _mod97(match: Column) -> Column:
    """The account number's check: first four characters moved to the end, letters as 10 to 35, remainder 1."""
    plain = F.regexp_replace(match, "\\x20", "")
    turned = F.concat(F.substring(plain, 5, 1000), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda acc, c: ((acc * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97).cast("int")
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(step(acc, c))) == 1


#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV", 22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them; of other countries, as long as they go on."""
    groups = lambda n: f"(?:\\x20?[A-Z0-9]{{4}}){{{n // 4}}}" + (f"\\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = [f"(?<=(?:{codes.replace(' ', '|')})[0-9]{{2}}){groups(size - 4)}" for size, codes in IBAN_COUNTRIES.items()]
    other = (f"(?<!(?:{'|'.join(IBAN_COUNTRIES.values()).replace(' ', '|')})[0-9]{{2}})"
             "(?:\\x20?[A-Z0-9]{4}){2,7}(?:\\x20?[A-Z0-9]{1,3})?")
    return f"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{{2}}(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# The patterns take a run of characters from its first one and never give any
# back, so that long runs cost one pass.
KINDS = (
    Kind("email", "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact", "@"),
    Kind("ip", "[0-9](?<![0-9][0-9])[0-9]*+(?:\\.[0-9]++){3}", _octets, 0.6, "address|host|server", "."),
    Kind("card", "[0-9](?<![0-9][0-9])(?<![0-9][\\x20-][0-9])(?:[\\x20-]?[0-9]){13,18}(?![\\x20-]?[0-9])",
         lambda m: F.call_function("luhn_check", _digits(m)), 0.7, "card|visa|credit|pay"),
    Kind("phone", "\\+[0-9][\\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), 0.7,
         "phone|call|tel|mobile", "+"),
    Kind("iban", _iban_pattern(), _mod97, 0.8, "iban|account|bank"),
    Kind("national_id", "[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)"),
         0.3, "ssn|social security|national id|tax id", "-"),
)
#: Kinds whose confirmed matches are always reported; context only raises their score.
BASE = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of one kind in code points.

    The text between matches gives the positions: the match after the pieces
    p0..pi starts at the summed length of these pieces and the matches before it.
    Context reaches over neighbouring matches, so that one word names a whole list, but
    not back over a match after which a new clause begins.
    """
    matches = lambda ahead, group: F.regexp_extract_all(text, F.lit(kind.pattern + ahead), F.lit(group))
    hits = F.zip_with(matches("", 0), matches(f"(?=((?s:.{{0,{CONTEXT_CHARS}}})))", 1), lambda hit, after: F.struct(
        hit.alias("hit"), after.alias("after")))
    pairs = F.zip_with(F.split(text, kind.pattern, -1), hits, lambda piece, match: F.struct(
        piece.alias("piece"), match["hit"].alias("hit"), match["after"].alias("after")))
    last = lambda c: F.substring(c, -CONTEXT_CHARS, CONTEXT_CHARS)

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.char_length(pair["piece"])
        stop = start + F.coalesce(F.char_length(pair["hit"]), F.lit(0))
        piece = last(pair["piece"])
        before = last(F.concat(F.when(piece.rlike(NEW_CLAUSE), "").otherwise(acc["before"]), piece))
        near = F.lower(F.concat_ws("\n", before, pair["after"])).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
                                F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))).cast(SPAN)
        good = pair["hit"].isNotNull() & kind.valid(pair["hit"]) & (score >= ACCEPTED)
        return F.struct(stop.alias("at"), last(F.concat(before, F.coalesce(pair["hit"], F.lit("")))).alias("before"), F.when(good, F.concat(acc["found"], span)).otherwise(acc["found"]).alias("found"))

    empty = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), empty.alias("found"))
    found = F.aggregate(pairs, start, step, lambda acc: acc["found"])
    possible = text.contains(kind.needs) if kind.needs else F.lit(True)
    return F.when(possible & text.rlike(kind.pattern), found).otherwise(empty)


def find_personal_data(docs: DataFrame, ident: str = "doc_id", text: str = "text",
                       kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """ident and ``spans``, an array of (start, rank, stop, kind, score) ordered by start, then kind as listed.

    Positions count code points and the end is exclusive.  Spans of different
    kinds may overlap.  A NULL or empty text has no spans.
    """
    body = whole_text(text)
    spans = F.array_sort(F.flatten(F.array(*[_spans(body, k, i) for i, k in enumerate(kinds)])))
    return docs.select(F.col(ident), spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
