"""Personal data replaced by format-preserving pseudonyms, in DataFrame expressions alone.

A value is permuted among the values of its own format by a keyed Feistel network, so equal
values stay equal across documents, different ones stay different, and a card number still
passes its check, an address its range and a date the calendar.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
PATTERN = (
    r"(?<![\w.%+@-])(?:"
    r"[\w.%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"  # mail address; a repeated group would overflow the stack
    r"|\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"  # North American telephone number, always ten digits
    r"|\+\(?\d(?:[ .()-]{0,3}\d){7,14}"  # telephone number with any country code, in any grouping
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"  # without it
    r"|(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"  # IPv4 address
    r"|(?:19|20)\d\d-\d\d-\d\d|\d\d([./])\d\d\1(?:19|20)\d\d"  # date
    r"|\d{3}-\d\d-\d{4}"  # social security number
    r"|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5})|\d{13,19}"  # card number
    r")(?![\w@]|[.-]\d)"
)
#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = "^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Days from 1900-01-01 to 2099-12-31 are 17 * 4297.
DATE_PARTS = (17, 4297)


def permuted(left: str, right: str, left_size: str, right_size: str, key: str, then: str) -> str:
    """SQL for ``then`` over ``p``, the pair (left, right) permuted within its two ranges.

    Each round adds a keyed digest of one half to the other, modulo that half's range, which
    can be undone: the network is a permutation for any two ranges.
    """

    def moved(half: str, by: str, size: str) -> str:
        digest = f"conv(substr(sha2(concat_ws('|', '{key}', n, {by}), 256), 1, 15), 16, 10)"
        return f"pmod({half} + pmod(cast({digest} as bigint), {size}), {size})"

    return f"""transform(array(aggregate(sequence(1, {ROUNDS}),
        named_struct('l', cast({left} as bigint), 'r', cast({right} as bigint)),
        (s, n) -> if(n % 2 = 1,
            named_struct('l', {moved('s.l', 's.r', left_size)}, 'r', s.r),
            named_struct('l', s.l, 'r', {moved('s.r', 's.l', right_size)})))), p -> {then})[0]"""


def permuted_digits(digits: str, length: str, key: str) -> str:
    """SQL for a string of ``length`` digits permuted among all of that length."""
    a, b = f"cast({length} div 2 as int)", f"cast({length} - {length} div 2 as int)"
    return permuted(
        f"left({digits}, {a})",
        f"right({digits}, {b})",
        f"cast(rpad('1', {a} + 1, '0') as bigint)",
        f"cast(rpad('1', {b} + 1, '0') as bigint)",
        key,
        f"concat(lpad(cast(p.l as string), {a}, '0'), lpad(cast(p.r as string), {b}, '0'))",
    )


def laid_out(value: str, digits: str) -> str:
    """SQL for ``value`` with its digits replaced, in order, by those of ``digits``."""
    return f"""transform(array({digits}), d -> aggregate(split({value}, ''), named_struct('t', '', 'i', 1),
        (o, c) -> if(c between '0' and '9', named_struct('t', concat(o.t, substr(d, o.i, 1)), 'i', o.i + 1),
                                            named_struct('t', concat(o.t, c), 'i', o.i)), o -> o.t))[0]"""


def pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of a matched value; values that fail validation stay as they are."""
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    octet = lambda i: f"cast(split({value}, '[.]')[{i}] as int)"
    address = permuted(
        f"{octet(0)} * 256 + {octet(1)}", f"{octet(2)} * 256 + {octet(3)}", "65536", "65536", f"{key}address",
        "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)",
    )
    iso = f"""if({value} like '____-__-__', {value},
        concat_ws('-', right({value}, 4), substr({value}, 4, 2), left({value}, 2)))"""
    american = f"concat_ws('-', right({value}, 4), left({value}, 2), substr({value}, 4, 2))"
    days, parts = "datediff(t, date'1900-01-01')", DATE_PARTS

    def date(read: str, shown: str) -> str:
        moved = permuted(f"{days} div {parts[1]}", f"{days} % {parts[1]}", *map(str, parts), f"{key}date",
                         f"cast(date_add(date'1900-01-01', cast(p.l * {parts[1]} + p.r as int)) as string)")
        return f"transform(array(try_cast({read} as date)), t -> if(t is null, null, transform(array({moved}), y -> {shown})[0]))[0]"

    mark = f"substr({value}, 3, 1)"
    written = f"""if({value} like '____-__-__', y, concat_ws({mark}, right(y, 2), substr(y, 6, 2), left(y, 4)))"""
    month_first = f"concat_ws({mark}, substr(y, 6, 2), right(y, 2), left(y, 4))"
    card = f"""transform(array({permuted_digits(f"left({digits}, length({digits}) - 1)", f"(length({digits}) - 1)", f"{key}card")}),
        f -> concat(f, filter(array('0','1','2','3','4','5','6','7','8','9'), k -> luhn_check(concat(f, k)))[0]))[0]"""
    code = f"if({value} like '+%', regexp_extract({digits}, '{COUNTRY_CODE}', 1), '')"
    own = f"substr({digits}, length(c) + 1)"
    phone = f"""transform(array({code}),
        c -> concat(c, {permuted_digits(own, f"(length({digits}) - length(c))", f"{key}phone")}))[0]"""
    return f"""case
        when {value} like '%@%' then concat('u', substr(sha2(concat('{key}mail', lower({value})), 256), 1, 16), '@example.com')
        when {value} rlike '^[0-9]+([.][0-9]+){{3}}$' then {address}
        when {value} rlike '^([0-9]{{4}}-[0-9]{{2}}-|[0-9]{{2}}([./])[0-9]{{2}}[./])[0-9]+$'
            then coalesce({date(iso, written)}, {date(american, month_first)}, {value})
        when {value} rlike '^[0-9]{{3}}-[0-9]{{2}}-' then {laid_out(value, permuted_digits(digits, "9", f"{key}social"))}
        when length({digits}) >= 13 and {value} not like '+%'
            then if(luhn_check({digits}), {laid_out(value, card)}, {value})
        else {laid_out(value, phone)} end"""


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in its text replaced, and ``n_pseudonyms``, their number.

    Telephone, card and social security numbers, IPv4 addresses and dates become others of the
    same format; mail addresses become keyed names at example.com. Card numbers that fail their
    check and impossible dates are no personal values and stay. The same ``key`` gives the same
    pseudonyms everywhere. A null text stays null with 0 pseudonyms. A column of ``docs`` named
    ``n_pseudonyms`` is replaced.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    original = F.col(text)
    kept = docs.drop("n_pseudonyms").columns
    free = "_values"
    while free in kept:
        free = f"_{free}"
    values = F.when(original.rlike("[0-9]|@"), F.regexp_extract_all(original, F.lit(PATTERN), F.lit(0)))
    found = docs.withColumn(free, values).withColumn(
        free, F.expr(f"transform(`{free}`, v -> named_struct('old', v, 'new', {pseudonym('v', secret)}))")
    )
    between = F.split(original, PATTERN, -1)
    joined = F.array_join(F.zip_with(between, free, lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    changed = F.size(F.filter(free, lambda v: v["old"] != v["new"])).cast("long")
    return found.withColumns(
        {
            text: F.when(F.size(free) > 0, joined).otherwise(original),
            "n_pseudonyms": F.coalesce(F.when(F.col(free).isNotNull(), changed), F.lit(0)),
        }
    ).select(*(F.col(f"`{c}`") for c in kept), "n_pseudonyms")
