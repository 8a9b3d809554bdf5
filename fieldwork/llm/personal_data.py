"""Personal data in text: patterns propose, checksums confirm, nearby words adjust the score.

Everything is a Spark SQL expression over one row, so the work stays in the scan. Positions come
from splitting a text at a pattern: the lengths of the pieces and of the matches add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
#: Characters before and after a match in which words are looked for.
CONTEXT_CHARS = 40

# Length of an account number by country; after it, other capitals and digits may follow.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
_OTHER_IBANS = rf"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"

# A match can only begin where a run of its characters does, or where the last match ended:
# the look-behinds keep long runs from being tried again at every character.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?:{_IBANS}|{_OTHER_IBANS})(?![A-Za-z0-9])",
}
# Score of a confirmed match, and words that make it likelier.
SCORES = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT = {"email": "e?mails?|contact|kontakt|correo|courriel", "ip": "ips?|hosts?|servers?|address(?:es)?|login",
           "card": "cards?|visa|credit|[a-z]*karten?|cartes?|tarjetas?|payments?",
           "phone": "[a-z]*phones?|tel|telefon|tel[eé]fono|calls?|mobile|fax|anruf",
           "iban": "ibans?|accounts?|[a-z]*konto|comptes?|cuentas?|bank"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(digit: Column, k: Column) -> Column:
        twice = F.when(k % 2 == 1, digit * 2).otherwise(digit)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: value(d.cast("int"), k))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 check."""
    code = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(turned, ""), F.lit(0),
                       lambda a, c: (a * F.when(code(c) > 9, 100).otherwise(10) + code(c)) % 97) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    if kind == "iban":
        return mod_97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Array of (kind, start, end, score) of one kind in a text."""
    if kind == "email":
        # a dot that no domain letter follows ends a domain; % does so too and keeps the length
        text = F.regexp_replace(text, r"\.(?![A-Za-z0-9-])", "%")
    pattern = PATTERNS[kind]
    pieces = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def named(part: Column) -> Column:
        return F.lower(part).rlike(rf"\b(?:{CONTEXT[kind]})\b")

    def step(done: Column, at: Column) -> Column:
        piece, match = at["piece"], at["match"]
        start = done["at"] + F.length(piece)
        end = start + F.length(match)
        # in a list, what names the first match names those after it too
        listed = done["near"] & (F.length(piece) <= CONTEXT_CHARS) & ~piece.rlike(r"\p{L}")
        near = (match.isNotNull() & (listed | named(F.right(piece, F.lit(CONTEXT_CHARS)))
                                     | named(F.left(at["after"], F.lit(CONTEXT_CHARS)))))
        score = F.lit(SCORES[kind]) + F.when(near, (1 - SCORES[kind]) / 2).otherwise(0.0)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        return F.struct(F.coalesce(end, start).alias("at"), F.coalesce(near, F.lit(False)).alias("near"),
                        F.when(match.isNotNull() & _confirmed(kind, match), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast("array<struct<kind: string, start: int, end: int, score: double>>")
    first = F.struct(F.lit(0).alias("at"), F.lit(False).alias("near"), none.alias("spans"))
    after = F.slice(pieces, F.lit(2), F.size(pieces))
    found = F.aggregate(F.arrays_zip(pieces.alias("piece"), matches.alias("match"), after.alias("after")),
                        first, step, lambda done: done["spans"])
    sign = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    return F.when(sign.get(kind, text.rlike(pattern)), found).otherwise(none)


def personal_spans(text: Column | str) -> Column:
    """Spans of personal data in a text column: (kind, start, end, score) by kind in the order of
    KINDS, then start; positions in code points, end exclusive. Null and empty texts have none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*(_spans(text, kind) for kind in KINDS))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of each row of ``docs``; repeated rows give repeated rows and other columns are
    left out."""
    return docs.select(F.col(id_col), personal_spans(text_col).alias("spans"))
