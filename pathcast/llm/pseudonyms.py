"""Personal numbers, dates and addresses replaced by pseudonyms of the same format."""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_CONF = "pathcast.pseudonym.key"
ROUNDS = 8
# Dates are permuted among the 270 x 270 days from this one on, up to 2099-08-05.
FIRST_DAY, DAY_ROOT = "1900-01-01", 270

# Numbers stand free: no letter, digit or joining sign right before or after them.
# The look ahead comes first, as it rules out most places at once.
START, END = r"(?=[0-9+])(?<![\p{L}0-9_+./-])", r"(?![\p{L}0-9_]|[./-][0-9])"
PHONE = r"\+[0-9]{1,3}[ -]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ -]?[0-9]{2,4}){2,3}"
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST = r"[0-9]{2}[./][0-9]{2}[./][0-9]{4}"
# All groups of digits in a row, 13 digits at least, up to a date: a card may stand among other numbers.
GROUP = r"[0-9]++(?![\p{L}_]|[./][0-9])"
CARD = rf"(?=[0-9](?:[ -]?[0-9]){{12}}){GROUP}(?:[ -](?!{DATE}(?![0-9-])){GROUP})*+"
NUMBER = rf"{START}(?:{DATE}(?=[Tt][0-9]{{2}})|(?:{DATE}|{DAY_FIRST}|{ADDRESS}|{PHONE}){END}|{CARD})"
# Lengths of card numbers, the most common first. Inside a row of groups, only the last group of a card has fewer than 4 digits.
CARD_LENGTHS = (16, 15, 19, 18, 17, 14, 13)
CARD_INSIDE = r"(?<![0-9])(?=([0-9](?:(?:(?<=[0-9]{4})[ -])?[0-9]){%d})(?![0-9]))"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def digest_number(*parts: Column) -> Column:
    """A keyed pseudo-random number below 2**60."""
    return F.conv(F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """Permute the pairs of numbers below the two sizes: struct(left, right).

    Each round adds a keyed function of one half to the other, which can be
    taken back, so different pairs stay different.
    """

    def step(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        other = digest_number(key, turn, F.when(even, state["right"]).otherwise(state["left"]))
        return F.struct(
            F.when(even, (state["left"] + other) % left_size).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise((state["right"] + other) % right_size).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step)


def permuted_digits(digits: Column, key: Column) -> Column:
    """A string of 2 to 36 digits permuted among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = [F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest)]
    state = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), *sizes, F.concat_ws(":", key, F.length(digits)))
    return F.concat(F.lpad(state["left"].cast("string"), half, "0"), F.lpad(state["right"].cast("string"), rest, "0"))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a number, modulo 10: 0 for a valid one."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = (F.length(digits) - place) % 2 == 1
        return total + F.when(doubled, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order by ``digits``."""

    def letter(place: Column) -> Column:
        own = F.substring(text, place, F.lit(1))
        before = F.length(F.regexp_replace(F.substring(text, F.lit(1), place), "[^0-9]", ""))
        return F.when(own.rlike("[0-9]"), F.substring(digits, before, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), letter), "")


def new_card(text: Column, key: Column) -> Column:
    """Another valid card number for a valid one; null for other numbers."""

    def checked(body: Column) -> Column:
        last = (10 - check_sum(F.concat(body, F.lit("0")))) % 10
        return F.concat(body, last.cast("string"))

    def new(digits: Column) -> Column:
        body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        valid = F.length(digits).between(min(CARD_LENGTHS), max(CARD_LENGTHS)) & (check_sum(digits) == 0)
        return F.when(valid, once(once(body, checked), lambda number: refilled(text, number)))

    return once(F.regexp_replace(text, "[^0-9]", ""), new)


def new_cards(text: Column, key: Column) -> Column:
    """``text`` as another card number if it is one, or else with others for those inside it."""
    inside = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(CARD_INSIDE % (n - 1)), F.lit(1)) for n in CARD_LENGTHS]))

    def without(now: Column, card: Column) -> Column:
        place = F.concat(F.lit("(?<![0-9])"), card, F.lit("(?![0-9])"))
        return F.coalesce(once(new_card(card, key), lambda new: F.when(new.isNotNull(), F.regexp_replace(now, place, new))), now)

    return F.coalesce(new_card(text, key), F.aggregate(inside, text, without))


def new_phone(text: Column, key: Column) -> Column:
    """The same country code, with the other digits permuted."""
    country = F.regexp_extract(text, r"^\+[0-9]{1,3}", 0)
    rest = F.substring(text, F.length(country) + 1, F.length(text))
    digits = once(F.regexp_replace(rest, "[^0-9]", ""), lambda own: permuted_digits(own, F.concat_ws(":", key, country)))
    return F.concat(country, once(digits, lambda new: refilled(rest, new)))


def new_address(text: Column, key: Column) -> Column:
    """Another IPv4 address for a valid one; null for others."""
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    state = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key)
    new = F.transform(F.array(state["left"], state["right"]), lambda n: F.concat_ws(".", F.floor(n / 256), n % 256))
    return F.when(F.array_max(parts) < 256, F.array_join(new, "."))


def new_day(day: Column, key: Column) -> Column:
    """Permute the days, given as numbers from ``FIRST_DAY`` on.

    Days after the 12th of a month stay among themselves, so a date that can
    only be read month first still can, and no two dates are written alike.
    """

    def late(number: Column) -> Column:
        return F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))) > 12

    def moved(now: Column) -> Column:
        state = feistel(F.floor(now / DAY_ROOT), now % DAY_ROOT, F.lit(DAY_ROOT), F.lit(DAY_ROOT), key)
        return once(state, lambda pair: pair["left"] * DAY_ROOT + pair["right"])

    # A step ends on the right side in two or three of five cases, so 200 are always enough.
    return F.aggregate(F.sequence(F.lit(1), F.lit(200)), moved(day), lambda now, _: F.when(late(now) == late(day), now).otherwise(moved(now)))


def new_date(text: Column, key: Column) -> Column:
    """Another date for a valid one in the permuted range, written alike; null for others.

    With slashes, the month comes first where the day can't.
    """
    year_first = text.rlike(r"^[0-9]{4}")
    month_first = text.rlike(r"^(?:0[1-9]|1[0-2])/(?:1[3-9]|[23][0-9])/")
    order = F.when(month_first, "$3-$1-$2").otherwise("$3-$2-$1")
    iso = F.when(year_first, text).otherwise(F.regexp_replace(text, F.lit(r"^(..).(..).(....)$"), order))

    def written(new: Column) -> Column:
        day, month = F.substring(new, 9, 2), F.substring(new, 6, 2)
        first, second = F.when(month_first, month).otherwise(day), F.when(month_first, day).otherwise(month)
        same = F.concat(first, F.substring(text, 3, 1), second, F.substring(text, 6, 1), F.substring(new, 1, 4))
        return F.when(year_first, new).otherwise(same)

    def new(day: Column) -> Column:
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), new_day(day, key).cast("int")).cast("string")
        return F.when((day >= 0) & (day < DAY_ROOT**2), once(moved, written))

    return once(F.date_diff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long"), new)


def new_mail(text: Column, key: Column) -> Column:
    """A keyed name at the same domain."""
    name = F.substring(F.sha2(F.concat_ws(":", key, F.lower(text)), 256), 1, 12)
    return F.concat(F.lit("user."), name, F.lit("@"), F.substring_index(text, "@", -1))


def new_number(text: Column, key: Column) -> Column:
    """The pseudonym of one match of ``NUMBER``; null or unchanged if nothing in it is valid."""
    return (
        F.when(text.rlike(f"^(?:{DATE}|{DAY_FIRST})$"), new_date(text, key))
        .when(text.rlike(f"^{ADDRESS}$"), new_address(text, key))
        .when(text.startswith("+"), new_phone(text, key))
        .otherwise(new_cards(text, key))
    )


def replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """``text`` with each match of ``pattern`` replaced by what ``new`` makes of it, if not null."""
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda match: F.coalesce(new(match), match))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), matches.alias("new"))
    return F.array_join(F.transform(parts, lambda p: F.concat(p["between"], F.coalesce(p["new"], F.lit("")))), "")


def pseudonymized(documents: DataFrame, key: str | None = None) -> DataFrame:
    """Replace personal data in ``text`` and keep all other columns.

    Card numbers with a valid checksum, phone numbers with a country code, IPv4
    addresses and dates become others of the same format, by a Feistel
    permutation under a secret key. Mail addresses get a keyed name. Equal
    values get equal pseudonyms, so they stay linked across documents, and
    different numbers and dates stay different. Numbers that only look alike
    (a wrong checksum, an impossible date) stay as they are. A card number is
    also found next to other numbers, such as its security code, and a date
    before a time. Dates with slashes are read day first where that is possible.

    ``key`` defaults to the session's setting ``pathcast.pseudonym.key``. If
    that is unset a new key is drawn and kept there, so that values are linked
    within the session only. Null texts stay null, texts without such data stay as they are, and
    repeated rows stay equal.
    """
    settings = documents.sparkSession.conf
    if not key and not settings.get(KEY_CONF, None):
        settings.set(KEY_CONF, token_hex(16))
    secret = F.lit(key or settings.get(KEY_CONF))
    text = F.col("text")
    numbers = F.when(text.rlike(NUMBER), replaced(text, NUMBER, lambda match: new_number(match, secret))).otherwise(text)
    mails = F.when(text.contains("@"), replaced(text, MAIL, lambda match: new_mail(match, secret))).otherwise(text)
    return documents.withColumn("text", numbers).withColumn("text", mails)
