"""Format-preserving pseudonyms for personal data, in Spark expressions only.

Numbers and dates that pass their check are permuted by a keyed Feistel network within their own format:
a card number becomes another valid card number, a date another date. Equal values get equal pseudonyms
in every document, different values different ones, and only the key's holder can tell which is which.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.columns import col, fresh

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", 1 << 16  # dates from 1900 to June 2079 are permuted among each other

EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+"
ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
SECRET = r"(?i:\b(?:password|passwd|secret|token|api_?key)\b\s{0,3}[=:]\s{0,3}\"?)[\w+/-]{8,}+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|(?<!\d)\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
NUMBER = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PATTERN = "|".join((EMAIL, ACCESS_KEY, SECRET, ADDRESS, DATE, NUMBER, PHONE))


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def permuted(a: Column, b: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs of whole numbers ``a`` under ``high`` and ``b`` under ``low``.

    Each round adds to one of them, within its range, a keyed digest of the other.
    """

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        other, size = F.when(even, s["b"]).otherwise(s["a"]), F.when(even, high).otherwise(low)
        add = F.conv(F.substring(_digest(key, F.lit(kind), high, low, i, other), 1, 15), 16, 10).cast("long") % size
        return F.struct(
            F.when(even, (s["a"] + add) % size).otherwise(s["a"]).alias("a"),
            F.when(even, s["b"]).otherwise((s["b"] + add) % size).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the strings of as many digits (2 to 18)."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    ten = lambda k: F.pow(F.lit(10.0), k).cast("long")
    new = permuted(
        F.substring(digits, F.lit(1), left).cast("long"), F.substring(digits, left + 1, n).cast("long"), ten(left), ten(n - left), key, kind
    )
    padded = lambda x: F.concat(F.lpad(x["a"].cast("string"), left, F.lit("0")), F.lpad(x["b"].cast("string"), n - left, F.lit("0")))
    return bound(new, padded)


def check_digit(payload: Column) -> Column:
    """The Luhn digit that makes a card number of ``payload``."""
    digit = lambda i: F.substring(payload, F.length(payload) - i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(2 * digit(i) - F.when(digit(i) > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(0), F.length(payload) - 1), F.lit(0), lambda s, i: s + value(i))
    return ((10 - total % 10) % 10).cast("string")


def _filled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits``, in order."""
    sign = lambda i: F.substring(template, i, F.lit(1))
    number = lambda i: F.length(_digits(F.substring(template, F.lit(1), i)))
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(template)),
            lambda i: F.when(sign(i).between("0", "9"), F.substring(digits, number(i), F.lit(1))).otherwise(sign(i)),
        ),
        "",
    )


def _card(m: Column, key: str) -> Column:
    def moved(d: Column) -> Column:
        n = F.length(d)
        payload = F.concat(F.substring(d, 1, 1), permuted_digits(F.substring(d, F.lit(2), n - 2), key, "card"))
        new = bound(bound(payload, lambda p: F.concat(p, check_digit(p))), lambda x: _filled(m, x))
        valid = bound(F.substring(d, F.lit(1), n - 1), check_digit) == F.substring(d, n, F.lit(1))
        return F.when(valid, new).otherwise(m)

    return bound(_digits(m), moved)


def _phone(m: Column, key: str) -> Column:
    def moved(d: Column) -> Column:
        country = F.length(d) - 10
        number = bound(F.substring(d, country + 1, F.lit(10)), lambda x: permuted_digits(x, key, "phone"))
        return bound(F.concat(F.substring(d, F.lit(1), country), number), lambda x: _filled(m, x))

    return bound(_digits(m), moved)


def _address(m: Column, key: str) -> Column:
    def moved(part: Column) -> Column:
        size = F.lit(1 << 16)
        new = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, key, "address")
        parts = lambda x: [F.floor(x["a"] / 256), x["a"] % 256, F.floor(x["b"] / 256), x["b"] % 256]
        dotted = bound(new, lambda x: F.concat_ws(".", *[b.cast("string") for b in parts(x)]))
        return F.when(F.array_max(part) < 256, dotted).otherwise(m)

    return bound(F.transform(F.split(m, r"\."), lambda p: p.cast("int")), moved)


def _date_in(form: str, m: Column, key: str, otherwise: Column) -> Column:
    def moved(day: Column) -> Column:
        new = permuted(F.floor(day / 256), day % 256, F.lit(DAYS // 256), F.lit(256), key, "date")
        date = bound(new, lambda x: F.date_add(F.lit(FIRST_DAY).cast("date"), (x["a"] * 256 + x["b"]).cast("int")))
        return F.when(day.between(0, DAYS - 1), F.date_format(date, form)).otherwise(otherwise)

    return bound(F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")), moved)


def _date(m: Column, key: str) -> Column:
    out = m
    for form in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):  # the last that fits counts
        out = _date_in(form, m, key, out)
    return out


def pseudonym(m: Column, key: str) -> Column:
    """The pseudonym of one value that ``PATTERN`` found; values that fail their check stay as they are."""
    secret = F.regexp_extract(m, r"^[^=:]*[=:]\s*\"?", 0)
    size = F.length(m) - F.length(secret)
    return (
        F.when(m.contains("@"), F.concat(F.lit("user-"), F.substring(_digest(key, F.lower(m)), 1, 16), F.lit("@mail.invalid")))
        .when(m.rlike("^AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(_digest(key, m), 1, 16))))
        .when(m.rlike("[=:]"), F.concat(secret, F.rpad(_digest(key, F.substring(m, -size, size)), size, _digest(key, m))))
        .when(m.rlike(rf"^(?:{ADDRESS})$"), _address(m, key))
        .when(m.rlike(rf"^(?:{DATE})$"), _date(m, key))
        .when(m.rlike(rf"^(?:{NUMBER})$"), _card(m, key))
        .otherwise(_phone(m, key))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``count`` names a column for how many values were.

    Found are e-mail addresses, network addresses, phone and card numbers (with a valid check digit),
    dates, access keys and values of passwords and tokens. The last two and e-mail addresses become
    keyed digests; all else keeps its format. Null and empty texts stay as they are, with a count of 0.
    ``key`` is a secret: it must be the same wherever equal values are to stay linked.
    """
    whole, columns, t = col(text).cast("string"), docs.columns, fresh(docs, "found")
    found = F.regexp_extract_all(whole, F.lit(PATTERN), F.lit(0))
    pairs = F.transform(found, lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new")))
    # Each kind holds one of these signs; the short search spares most texts the long one.
    docs = docs.withColumn(t, F.when(whole.rlike("[0-9@=:]") & whole.rlike(PATTERN), pairs))
    rest = F.split(whole, PATTERN, -1)
    joined = F.array_join(F.zip_with(rest, t, lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    new = {text: F.when(F.col(t).isNull(), whole).otherwise(joined)}
    if count:
        new[count] = F.coalesce(F.size(F.filter(t, lambda p: p["old"] != p["new"])), F.lit(0))
        columns = [*columns, count]
    return docs.withColumns(new).select(*[col(c) for c in columns])
