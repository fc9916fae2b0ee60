"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

Values that pass validation are permuted by a keyed Feistel network over just
the characters that may vary in their format. A card number stays a valid card
number and a date a date, equal values get equal pseudonyms in every document,
and whoever holds the key can invert the permutation. Everything is Spark SQL
expressions, and only texts that hold a candidate pay for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8  # even, so both halves end where they began

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CARD = (r"(?<![0-9.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
        r"(?![0-9]|[.-][0-9])")
PHONE = r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
CANDIDATE = "|".join((EMAIL, PHONE, DATE, SOCIAL, ADDRESS, CARD))

FIRST_DAY = "1900-01-01"
DAYS = (270, 271)  # 73,170 days from FIRST_DAY on, as a two-digit number of mixed radix


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def feistel(values: Column, radixes: Column, key: str) -> Column:
    """A keyed permutation of the numbers ``values``, each below its radix.

    Each round adds a keyed hash of one half to the other half, position by
    position and modulo the radix there, and swaps the halves.
    """
    middle = (F.size(values) / 2).cast("int")

    def half(array: Column, first: bool) -> Column:
        return F.slice(array, 1, middle) if first else F.slice(array, middle + 1, F.size(array) - middle)

    def added(state: Column, n: Column) -> Column:
        other = F.array_join(state["b"].cast("array<string>"), ".")
        return F.transform(
            F.arrays_zip(state["a"].alias("v"), state["ra"].alias("r")),
            lambda at, i: F.pmod(at["v"] + F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), n, i, other), 256),
                                                              1, 12), 16, 10).cast("long"), at["r"]))

    start = F.struct(half(values, True).alias("a"), half(radixes, True).alias("ra"),
                     half(values, False).alias("b"), half(radixes, False).alias("rb"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, n: F.struct(s["b"].alias("a"), s["rb"].alias("ra"), added(s, n).alias("b"), s["ra"].alias("rb")),
        lambda s: F.concat(s["a"], s["b"]))


def _permuted_characters(text: Column, key: str) -> Column:
    """``text`` with digits permuted among digits and letters among letters of their case; others stay."""
    def base(char: Column) -> Column:
        return (F.when(char.rlike("[0-9]"), 48).when(char.rlike("[a-z]"), 97)
                .when(char.rlike("[A-Z]"), 65).otherwise(0))

    def rebuilt(chars: Column) -> Column:
        return let(F.transform(chars, base), lambda bases: F.array_join(F.transform(
            F.arrays_zip(chars.alias("c"), bases.alias("b"), feistel(
                F.transform(F.arrays_zip(chars.alias("c"), bases.alias("b")), lambda at: F.when(
                    at["b"] > 0, F.ascii(at["c"]) - at["b"]).otherwise(0).cast("long")),
                F.transform(bases, lambda b: F.when(b == 0, 1).when(b == 48, 10).otherwise(26).cast("long")),
                key).alias("v")),
            lambda at: F.when(at["b"] > 0, F.char(at["b"] + at["v"])).otherwise(at["c"])), ""))

    return let(F.split(text, ""), rebuilt)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit text; ``doubled`` is 1 where the second digit from the right counts double."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
            i % 2 == doubled, (d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10).otherwise(d.cast("int"))),
        F.lit(0), lambda total, d: total + d)


def _laid_out(digits: Column, text: Column) -> Column:
    """``digits`` in the places that digits have in ``text``."""
    def digit(char: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(char.rlike("[0-9]"), F.substring(digits, place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), digit), "")


def _card(text: Column, key: str) -> Column:
    """A card number with a valid check digit as another such number, separators kept."""
    def permuted(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return F.when(_luhn_sum(digits, 1) % 10 == 0, let(
            _permuted_characters(payload, key + "card"),
            lambda p: _laid_out(F.concat(p, ((F.lit(10) - _luhn_sum(p, 0) % 10) % 10).cast("string")), text))
        ).otherwise(text)

    return let(F.regexp_replace(text, "[^0-9]", ""), permuted)


def _phone(text: Column, key: str) -> Column:
    """A phone number with all digits after its country code permuted, separators kept."""
    code = F.regexp_extract(text, r"^\+([0-9]{1,3}(?=[^0-9])|[0-9])", 1)
    digits = F.regexp_replace(F.substring(text, F.length(code) + 2, F.length(text)), "[^0-9]", "")
    return let(F.concat(code, _permuted_characters(digits, key + "phone")), lambda d: _laid_out(d, text))


def _address(text: Column, key: str) -> Column:
    def permuted(parts: Column) -> Column:
        return F.when(F.forall(parts, lambda p: p < 256), F.array_join(feistel(
            parts, F.transform(parts, lambda _: F.lit(256).cast("long")), key + "address").cast("array<string>"), ".")
        ).otherwise(text)

    return let(F.split(text, r"\.").cast("array<bigint>"), permuted)


def _date(text: Column, key: str) -> Column:
    """A date from 1900 to 2100 as another one; any other text stays."""
    def permuted(day: Column) -> Column:
        size = F.array(*(F.lit(n).cast("long") for n in DAYS))
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), let(
            feistel(F.array((day / DAYS[1]).cast("long"), (day % DAYS[1]).cast("long")), size, key + "date"),
            lambda v: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (v[0] * DAYS[1] + v[1]).cast("int")),
                                    "yyyy-MM-dd"))).otherwise(text)

    return let(F.datediff(F.try_to_date(text, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")), permuted)


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one candidate value; a value that fails validation stays as it is."""
    whole = "^(?:{})$".format
    return (F.when(text.contains("@"), F.concat(
                _permuted_characters(F.substring_index(text, "@", 1), key + "email"), F.lit("@"),
                F.substring_index(text, "@", -1)))
            .when(text.rlike(whole(DATE)), _date(text, key))
            .when(text.rlike(whole(SOCIAL)), _permuted_characters(text, key + "social"))
            .when(text.rlike(whole(ADDRESS)), _address(text, key))
            .when(text.startswith("+"), _phone(text, key))
            .otherwise(_card(text, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym."""
    def joined(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda at: F.concat(
            at["plain"], F.coalesce(F.when(at["value"].isNotNull(), pseudonym(at["value"], key)), F.lit("")))), "")

    parts = F.arrays_zip(F.split(text, CANDIDATE, -1).alias("plain"),
                         F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("value"))
    return F.when(text.rlike("[0-9@]") & text.rlike(CANDIDATE), let(parts, joined)).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by keyed pseudonyms of the same format.

    Covers e-mail addresses (the part before the @), phone numbers with a
    country code (which stays), card numbers with a valid check digit, social
    security numbers, IPv4 addresses and ISO dates from 1900 to 2100. Equal
    values get equal pseudonyms wherever they occur under the same ``key``. All
    other columns and all other text stay as they are; null text stays null.
    """
    return docs.withColumn("text", pseudonymised(F.col("text").cast("string"), key))
