"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Card, account, phone and social security numbers, IP addresses, dates, e-mail
names and access keys are replaced by others of the same format. A value always
gets the same pseudonym under one key, so records stay linked across documents;
without the key it can't be undone. What only looks like such a value (a card
number with a wrong check digit, an impossible date) stays. The key reaches the
executors as data, so query plans and event logs don't show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import bind

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"\bAKIA[A-Z0-9]{16}\b"
HEX_SECRET = r"\b(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{16,}\b"
ACCESS_TOKEN = r"\b(?:gh[pousr]|github_pat)_[A-Za-z0-9_]{20,}\b"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
         r"|(?<![\w+])\+\d{1,3}[ .-]\(?\d{1,5}\)?(?:[ .-]\d{2,4}){0,3}[ .-]\d{3,8}(?!\d)")
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
IP_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
IPV6_ADDRESS = (r"(?<![0-9A-Za-z:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])")
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
SLASHED_DATE = r"(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?![\d/])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
CARD = r"(?<![\d-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])"
PRIVATE = "|".join((EMAIL, ACCESS_KEY, ACCESS_TOKEN, ACCOUNT, HEX_SECRET, PHONE, SOCIAL_SECURITY, IP_ADDRESS, IPV6_ADDRESS, DATE, SLASHED_DATE, CARD))
FIRST_DAY, DAYS = "1900-01-01", 73049  # dates are permuted within 1900 to 2099
BLOCK = 20  # longer values are permuted in blocks of this length


def number(digits: Column, radix: int) -> Column:
    return F.coalesce(F.conv(digits, radix, 10), F.lit("0")).cast("long")


def permute(value: Column, radix: int, key: Column, purpose: str, rounds: int = 8) -> Column:
    """A keyed permutation of all strings of the value's length (at most ``BLOCK``) over the digits of ``radix``."""
    half = F.floor(F.char_length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.char_length(value)).alias("b"))

    def step(state: Column, i: Column) -> Column:
        secret = F.sha2(F.concat_ws("|", key, F.lit(purpose), i, F.char_length(value), state["b"]), 256)
        length = F.char_length(state["a"])
        mixed = F.pmod(number(state["a"], radix) + number(F.substring(secret, 1, 15), 16), F.pow(F.lit(radix), length).cast("long"))
        return F.struct(state["b"].alias("a"), F.lpad(F.lower(F.conv(mixed.cast("string"), 10, radix)), length, "0").alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), halves, step, lambda state: F.concat(state["a"], state["b"]))


def permute_long(value: Column, radix: int, key: Column, purpose: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(value), F.lit(1)), F.lit(BLOCK))
    return F.array_join(F.transform(starts, lambda i: permute(F.substring(value, i, F.lit(BLOCK)), radix, key, purpose)), "")


def refill(format_of: Column, kind: str, content: Column) -> Column:
    """``format_of`` with its characters of class ``kind`` replaced in turn by those of ``content``."""
    used = lambda i: F.char_length(F.regexp_replace(F.substring(format_of, F.lit(1), i + 1), f"[^{kind}]", ""))
    return F.array_join(F.transform(F.split(format_of, ""), lambda c, i: F.when(c.rlike(f"[{kind}]"), F.substring(content, used(i), F.lit(1))).otherwise(c)), "")


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; a multiple of 10 if its last digit is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add)


def card(found: Column, key: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")

    def renumber(own: Column) -> Column:
        body = F.concat(permute(F.substring(own, F.lit(1), F.char_length(own) - 1), 10, key, "card"), F.lit("0"))
        return bind(body, lambda b: F.concat(F.substring(b, F.lit(1), F.char_length(b) - 1), F.pmod(-luhn_sum(b), F.lit(10)).cast("string")))

    return bind(digits, lambda own: F.when(luhn_sum(own) % 10 == 0, refill(found, "0-9", renumber(own))).otherwise(found))


def ip_address(found: Column, key: Column) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    packed = F.lower(F.array_join(F.transform(octets, lambda o: F.lpad(F.hex(o), 2, "0")), ""))
    moved = bind(permute(packed, 16, key, "ip"), lambda h: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda i: F.conv(F.substring(h, i, F.lit(2)), 16, 10)), "."))
    return F.when(F.forall(octets, lambda o: o <= 255), moved).otherwise(found)


def ipv6_address(found: Column, key: Column) -> Column:
    """Another address written with as many digits. Letter case doesn't matter."""
    small = F.lower(found)
    return refill(small, "0-9a-f", permute_long(F.regexp_replace(small, ":", ""), 16, key, "ipv6"))


def remainder(account: Column) -> Column:
    """The account number modulo 97, letters counting as 10 to 35."""
    def add(total: Column, c: Column) -> Column:
        value = F.conv(c, 36, 10).cast("int")
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.split(account, ""), F.lit(0), add)


def account(found: Column, key: Column) -> Column:
    """Another international account number of the same country, with its own check digits."""
    def renumber(own: Column) -> Column:
        country, inner = F.substring(own, 1, 2), F.substring(own, F.lit(5), F.char_length(own))
        moved = refill(inner, "0-9", permute_long(F.regexp_replace(inner, "[^0-9]", ""), 10, key, "account"))
        made = bind(moved, lambda new: F.concat(country, F.lpad((98 - remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0"), new))
        right = remainder(F.concat(inner, F.substring(own, 1, 4))) == 1
        return F.when(right, refill(found, "A-Z0-9", made)).otherwise(found)
    return bind(F.regexp_replace(found, " ", ""), renumber)


def move_day(given: Column, key: Column) -> Column:
    """Another date; null for a null one or one outside the range.

    The day's number is permuted among five-digit ones until it falls into the range again.
    """
    day = F.date_diff(given, F.lit(FIRST_DAY).cast("date"))
    walk = lambda value, i: F.when((i > 1) & (value.cast("int") < DAYS), value).otherwise(permute(value, 10, key, "date"))
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.lpad(day.cast("string"), 5, "0"), walk)
    return F.when(day.between(0, DAYS - 1), F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")))


def date(found: Column, key: Column) -> Column:
    return F.coalesce(move_day(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"), key).cast("string"), found)


def slashed_date(found: Column, key: Column) -> Column:
    """Another date in the same order, read as month first where that is possible."""
    as_written = lambda order: F.date_format(move_day(F.try_to_timestamp(found, F.lit(order)).cast("date"), key), order)
    return F.coalesce(as_written("M/d/yyyy"), as_written("d/M/yyyy"), found)


def email(found: Column, key: Column) -> Column:
    """Another name at the same provider. Letter case doesn't matter."""
    name = F.lower(F.substring_index(found, "@", 1))
    letters = F.regexp_replace(name, "[^a-z0-9]", "")
    return F.concat(refill(name, "a-z0-9", permute_long(letters, 36, key, "email")), F.lit("@"), F.substring_index(found, "@", -1))


def phone(found: Column, key: Column) -> Column:
    """Another number with the same country code."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)
    local = F.substring(found, F.char_length(code) + 1, F.char_length(found))
    return F.concat(code, refill(local, "0-9", permute(F.regexp_replace(local, "[^0-9]", ""), 10, key, "phone")))


def hex_secret(found: Column, key: Column) -> Column:
    """Another secret, the same for every spelling: in capitals if ``found`` has no small letter, else in small letters."""
    moved = permute_long(F.lower(found), 16, key, "secret")
    return F.when(found == F.upper(found), F.upper(moved)).otherwise(moved)


def access_token(found: Column, key: Column) -> Column:
    """Another token with the same prefix, in small letters."""
    start = F.regexp_extract(found, "^(?:github_pat|gh.)_", 0)
    own = F.lower(F.substring(found, F.char_length(start) + 1, F.char_length(found)))
    return F.concat(start, refill(own, "a-z0-9", permute_long(F.regexp_replace(own, "_", ""), 36, key, "token")))


def pseudonym(found: Column, key: Column) -> Column:
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    social = refill(found, "0-9", permute(F.regexp_replace(found, "-", ""), 10, key, "social security"))
    access = F.concat(F.lit("AKIA"), F.upper(permute(F.lower(F.substring(found, 5, 16)), 36, key, "access key")))
    return (F.when(whole(EMAIL), email(found, key)).when(whole(ACCESS_KEY), access)
            .when(whole(ACCESS_TOKEN), access_token(found, key)).when(whole(ACCOUNT), account(found, key))
            .when(whole(IPV6_ADDRESS), ipv6_address(found, key)).when(whole(SLASHED_DATE), slashed_date(found, key))
            .when(whole(HEX_SECRET), hex_secret(found, key)).when(whole(PHONE), phone(found, key))
            .when(whole(SOCIAL_SECURITY), social).when(whole(IP_ADDRESS), ip_address(found, key))
            .when(whole(DATE), date(found, key)).otherwise(card(found, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with private values in ``text`` replaced, and ``n_replaced``: how many changed.

    A null text stays null, with none replaced. Every row and all other
    columns stay as they are.
    """
    text, pattern, secret = F.col("text"), F.lit(PRIVATE), F.col("secret")

    def replace(found: Column) -> Column:
        moved = F.transform(found, lambda value: pseudonym(value, secret))
        joined = lambda new: F.array_join(F.zip_with(F.split(text, PRIVATE), new, lambda between, value: F.concat(between, F.coalesce(value, F.lit("")))), "")
        changed = lambda new: F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
        return bind(moved, lambda new: F.struct(joined(new).alias("text"), changed(new).alias("n")))

    same = F.struct(text.alias("text"), F.lit(0).alias("n"))
    suspicious = text.rlike("[0-9@]|AKIA|gh[pousr]_|github_pat_")
    result = F.when(suspicious, bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, replace(found)).otherwise(same))).otherwise(same)
    given = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    return (docs.select(F.struct("*").alias("row"), "text", given.alias("secret")).select("row", result.alias("new"))
            .select(*[F.col("new.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], F.col("new.n").alias("n_replaced")))
