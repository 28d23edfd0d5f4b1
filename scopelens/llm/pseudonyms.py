"""Format-preserving pseudonyms for personal data, as SQL expressions alone.

Card and account numbers, phone numbers, social security numbers, IPv4 addresses
and dates are checked for validity and then permuted by a keyed Feistel network within
the valid values of their format. Equal values therefore get equal pseudonyms
in every document, different values different ones, and a card number still
passes its check. The names in e-mail addresses and the values of credentials
are replaced by keyed text of the same length. Numbers that fail their check
are no personal data and stay.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6

ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
# After "secret:", "token:" or "key:" in plain prose comes a word; a credential is quoted, assigned or holds a digit.
CREDENTIAL = (r"""(?<=[\s"'=:])(?:(?<=(?i:token|password|passwd|pwd|secret|api[_\-]?key)["']?\s{0,3}(?:=\s{0,3}["']?|:\s{0,3}["']))"""
              r"""|(?<=(?i:password|passwd|pwd)\s{0,3}:\s{0,3})"""
              r"""|(?<=(?i:token|secret|api[_\-]?key)["']?\s{0,3}:\s{0,3})(?=[A-Za-z_\-]*+[0-9]))[A-Za-z0-9_\-]{8,}+""")
# Runs are bounded and never give back what they took, so texts without spaces take linear time.
EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,256}+@[A-Za-z0-9\-]{1,63}+(?:\.[A-Za-z0-9\-]{1,63}+){1,126}+"
IPV4 = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = (r"(?<![\d.\-/])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d\.[01]\d\.(?:19|20)\d\d"
        r"|(?:[0-3]\d/[01]\d|[01]\d/[0-3]\d)/(?:19|20)\d\d)(?![.\-/]?\d)")
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
WRITTEN_DATE = rf"\b(?:[0-3]?\d {MONTH} (?:19|20)\d\d|{MONTH} [0-3]?\d, (?:19|20)\d\d)\b"
IBAN = r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
PHONE = (r"(?<![\w+])(?:(?:\+1[ .\-]?)?\(\d{3}\) ?|\+1[ .\-]?\d{3}[ .\-]?|(?:1[ .\-])?[2-9]\d\d[ .\-])"
         r"\d{3}[ .\-]?\d{4}(?!\d)")
# Country codes other than 1, and 7 to 14 more digits.
ABROAD = r"(?<![\w+])\+[2-9](?:[ .\-]?\(?\d\)?){7,14}(?!\d)"
COUNTRY = r"^(7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SSN = r"(?<![\d\-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d\-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})(?!\d)"
# The only group tells credentials from values of other kinds that look alike.
ANY = "|".join((ACCESS_KEY, f"({CREDENTIAL})", EMAIL, IPV4, DATE, WRITTEN_DATE, IBAN, PHONE, ABROAD, SSN, CARD))

# Dates are permuted within the years 1900 to 2099, which have 17 * 4297 days.
FIRST_DAY, SPANS, SPAN_DAYS = "1900-01-01", 17, 4297
# Month-first dates are permuted again until the day is above 12, which fails once in 10 ** 16 dates.
MOST_STEPS = 40


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _keyed(secret: str, *parts) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(secret), *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts]), 256)


def permute(left: Column, right: Column, a, b, kind: str, secret: str) -> Column:
    """Permute the pair (left, right) within [0, a) x [0, b); gives (l, r).

    Each round adds a keyed function of one half to the other half, which can
    be taken back, so no two pairs meet.
    """
    a, b = (x if isinstance(x, Column) else F.lit(x).cast("long") for x in (a, b))

    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.when(even, state["r"]).otherwise(state["l"])
        noise = F.conv(F.substring(_keyed(secret, kind, i, other), 1, 14), 16, 10).cast("long")
        return F.struct(F.when(even, (state["l"] + noise) % a).otherwise(state["l"]).alias("l"),
                        F.when(even, state["r"]).otherwise((state["r"] + noise) % b).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _part(digits: Column, first: int, length: int) -> Column:
    return F.substring(digits, first, length).cast("long")


def _pad(number: Column, length) -> Column:
    return F.lpad(number.cast("string"), length, "0")


def in_layout(original: Column, digits: Column) -> Column:
    """``original`` with its digits replaced one by one by ``digits``."""
    return F.array_join(F.transform(F.split(original, ""), lambda c, i: F.when(
        c.rlike("^[0-9]$"), F.substr(digits, F.length(_digits(F.substr(original, F.lit(1), i + 1))), F.lit(1)))
        .otherwise(c)), "")


def check_digit(payload: Column) -> Column:
    """The Luhn check digit for a number without it."""
    summed = F.aggregate(F.transform(F.split(F.reverse(payload), ""), lambda c, i: let(
        c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda v: F.floor(v / 10) + v % 10)),
        F.lit(0).cast("long"), lambda total, v: total + v)
    return ((10 - summed % 10) % 10).cast("string")


def _moved(digits: Column, kind: str, secret: str) -> Column:
    """The digits permuted among all numbers of their length, two at least."""
    half, rest = F.floor(F.length(digits) / 2).cast("int"), F.ceil(F.length(digits) / 2).cast("int")
    moved = permute(F.substr(digits, F.lit(1), half).cast("long"), F.substr(digits, half + 1).cast("long"),
                    F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"), kind, secret)
    return let(moved, lambda m: F.concat(_pad(m["l"], half), _pad(m["r"], rest)))


def _card(x: Column, secret: str) -> Column:
    def new(digits: Column) -> Column:
        n = F.length(digits) - 1
        payload = F.substr(digits, F.lit(1), n)
        written = let(_moved(payload, "card", secret), lambda p: in_layout(x, F.concat(p, check_digit(p))))
        return F.when(check_digit(payload) == F.substr(digits, n + 1), written).otherwise(x)
    return let(_digits(x), new)


def _abroad(x: Column, secret: str) -> Column:
    """All digits after the country code are permuted."""
    def new(digits: Column) -> Column:
        country = F.regexp_extract(digits, COUNTRY, 1)
        own = F.substr(digits, F.length(country) + 1)
        return let(F.concat(country, _moved(own, "abroad", secret)), lambda d: in_layout(x, d))
    return let(_digits(x), new)


def _phone(x: Column, secret: str) -> Column:
    """All ten digits are permuted; a leading country code 1 stays."""
    def new(digits: Column) -> Column:
        own = F.substring(digits, -10, 10)
        moved = permute(_part(own, 1, 3), _part(own, 4, 7), 1000, 10_000_000, "phone", secret)
        return let(moved, lambda m: in_layout(x, F.concat(
            F.when(F.length(digits) == 11, "1").otherwise(""), _pad(m["l"], 3), _pad(m["r"], 7))))
    return let(_digits(x), new)


def _ssn(x: Column, secret: str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    def new(digits: Column) -> Column:
        area = _part(digits, 1, 3)
        index = F.when(area > 666, area - 2).otherwise(area - 1)
        moved = permute(index * 99 + _part(digits, 4, 2) - 1, _part(digits, 6, 4) - 1, 898 * 99, 9999, "ssn", secret)
        back = lambda i: F.when(i >= 665, i + 2).otherwise(i + 1)
        return let(moved, lambda m: F.concat_ws("-", _pad(back(F.floor(m["l"] / 99)), 3), _pad(m["l"] % 99 + 1, 2),
                                                _pad(m["r"] + 1, 4)))
    return let(_digits(x), new)


def _ipv4(x: Column, secret: str) -> Column:
    def new(octets: Column) -> Column:
        pair = lambda i: octets[i].cast("long") * 256 + octets[i + 1].cast("long")
        return let(permute(pair(0), pair(2), 65536, 65536, "ipv4", secret), lambda m: F.concat_ws(
            ".", F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256))
    return let(F.split(x, r"\."), new)


def _date(x: Column, secret: str) -> Column:
    """A real date of the permuted years; dates that do not exist stay.

    Dates with slashes are read day first where that gives a date. Others are
    month first and stay so: their pseudonyms cannot be read day first either.
    """
    first = F.lit(FIRST_DAY).cast("date")
    date = lambda m: F.date_add(first, (m["l"] * SPAN_DAYS + m["r"]).cast("int"))
    again = lambda m: permute(m["l"], m["r"], SPANS, SPAN_DAYS, "date", secret)

    def new(day: Column, shape: str) -> Column:
        n = F.datediff(day, first)
        moved = permute(F.floor(n / SPAN_DAYS), n % SPAN_DAYS, SPANS, SPAN_DAYS, "date", secret)
        if shape == "MM/dd/yyyy":
            moved = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), moved,
                                lambda m, _: F.when(F.dayofmonth(date(m)) > 12, m).otherwise(again(m)))
        return let(moved, lambda m: F.date_format(date(m), shape))

    def read(mark: str, shape: str) -> Column:
        return F.when(F.contains(x, F.lit(mark)), let(F.try_to_date(x, shape), lambda day: F.when(
            day.isNotNull(), new(day, shape))))

    return F.coalesce(read("-", "yyyy-MM-dd"), read(".", "dd.MM.yyyy"), read("/", "dd/MM/yyyy"),
                      read("/", "MM/dd/yyyy"), read(", ", "MMMM d, yyyy"), read(" ", "d MMMM yyyy"), x)


def _rest_97(text: Column) -> Column:
    """The remainder by 97 of digits and letters read as one number, A being 10 and Z 35."""
    def add(rest: Column, c: Column) -> Column:
        value = F.ascii(c) - F.when(c < "A", 48).otherwise(55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _iban(x: Column, secret: str) -> Column:
    """Country and letters stay, the account's digits are permuted and the check digits made anew."""
    def new(solid: Column) -> Column:
        country, account = F.substr(solid, F.lit(1), F.lit(2)), F.substr(solid, F.lit(5))

        def write(own: Column) -> Column:
            check = _pad(98 - _rest_97(F.concat(own, country, F.lit("00"))), 2)
            return in_layout(x, F.concat(check, _digits(own)))

        moved = let(_digits(account), lambda d: let(_moved(d, "iban", secret), lambda m: in_layout(account, m)))
        valid = (_rest_97(F.concat(account, F.substr(solid, F.lit(1), F.lit(4)))) == 1) & (F.length(_digits(account)) > 3)
        return F.when(valid, let(moved, write)).otherwise(x)
    return let(F.replace(x, F.lit(" "), F.lit("")), new)


def _text(x: Column, kind: str, secret: str, upper: bool = False) -> Column:
    """Keyed letters and digits as long as ``x``."""
    made = F.substr(F.repeat(_keyed(secret, kind, x), F.ceil(F.length(x) / 64).cast("int")), F.lit(1), F.length(x))
    return F.upper(made) if upper else made


def pseudonym(x: Column, secret: str) -> Column:
    """The pseudonym of one matched value that is no credential, by the format that it has."""
    whole = lambda pattern: x.rlike(f"^(?:{pattern})$")
    email = F.concat(_text(F.substring_index(F.lower(x), "@", 1), "email", secret), F.lit("@"),
                     F.substring_index(x, "@", -1))
    return F.coalesce(
        F.when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), _text(F.substring(x, 5, 16), "key", secret, upper=True))),
        F.when(whole(EMAIL), email),
        F.when(whole(IPV4), _ipv4(x, secret)),
        F.when(whole(f"{DATE}|{WRITTEN_DATE}"), _date(x, secret)),
        F.when(whole(IBAN), _iban(x, secret)),
        F.when(whole(PHONE), _phone(x, secret)),
        F.when(whole(ABROAD), _abroad(x, secret)),
        F.when(whole(SSN), _ssn(x, secret)),
        F.when(whole(CARD), _card(x, secret)))


def pseudonymise(documents: DataFrame, secret: str, column: str = "text") -> DataFrame:
    """``documents`` with the personal data in ``column`` replaced.

    Other columns stay. Null texts stay null; texts without personal data,
    empty ones included, stay as they are. ``secret`` keys the permutation:
    keep it to link later documents, lose it to make the change final.
    """
    text = F.col(f"`{column}`")
    found, credentials = (F.regexp_extract_all(text, F.lit(ANY), F.lit(group)) for group in (0, 1))
    made = F.zip_with(found, credentials, lambda x, credential: F.when(
        credential != "", _text(x, "credential", secret)).otherwise(pseudonym(x, secret)))
    woven = F.array_join(F.zip_with(F.split(text, ANY, -1), made,
                                    lambda plain, new: F.concat(plain, F.coalesce(new, F.lit("")))), "")
    # Every format holds a digit or an at sign, or follows an equals sign or colon.
    return documents.withColumn(column, F.when(text.rlike(r"[0-9@]|(?i:token|passw|pwd|secret|key)[\s\S]{0,7}[=:]"), woven)
                                .otherwise(text))
