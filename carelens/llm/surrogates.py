"""Replacing personal data and secrets by keyed look-alikes, with DataFrame functions only."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.sinks import materialize

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_key)\s{0,3}[=:]\s{0,3}[\"']?"
_MALE = r"(?:Mr|Herr|Señor|Monsieur|Г-н)\.? "
_FEMALE = r"(?:Mrs|Ms|Miss|Frau|Señora|Madame|Г-жа)\.? "
# Without a country code: grouped with an area code in front, or led by a single 0. Dates have neither form.
_NATIONAL = "|".join([
    r"(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]?\d{4}",
    r"\(0[1-9]\d{0,3}\) ?\d{2,8}(?:[ -]\d{2,4}){0,3}",
    r"0[1-9]\d{0,3}[ /-]\d{5,8}",
    r"0[1-9]\d{1,3}[ /-]\d{2,4}(?:[ -]\d{2,4}){1,3}",
    r"0[1-9](?:[ .-]\d\d){4}",
    r"(?<!ISBN(?:-10)?[: ]{0,2})0[1-9]\d{8,9}",
])
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "phone": r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\w)"
             rf"|(?<![\w+$€£])(?<!\d[.,:/-])(?:{_NATIONAL})(?![.,:/-]?\d|\w)",
    "address": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\w)",
    "long_address": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                    r"|(?=[0-9A-Fa-f]*[0-9])[0-9A-Fa-f]{3,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}:){0,5}[0-9A-Fa-f]{1,4})(?![\w:])",
    "social_security": r"(?<!\w)(?i:ssn|social security(?: number| no\.?)?)[ :#]{1,3}\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "access_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": rf"(?<!\w){_SECRET_NAME}[^\s\"'<>]{{7,}}\w",
    "hex_secret": r"(?<!\w)(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{18,}(?!\w)",
    "person": rf"(?<!\w)(?:{_MALE}|{_FEMALE})\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ANY = "|".join(PATTERNS.values())
# Common given names by gender and script.
GIVEN_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("female", "latin"): ["Anna", "Clara", "Diana", "Eva", "Helena", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sara", "Vera"],
    ("male", "cyrillic"): ["Антон", "Борис", "Глеб", "Иван", "Олег", "Павел"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Мария", "Ольга"],
}
# A character is replaced by one of its own class: digits, vowels and consonants by case and script.
CLASSES = ["0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
           "аеиоуыэюя", "АЕИОУЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]
HEX_CLASSES = ["0123456789", "abcdef", "ABCDEF"]
# In surnames consonants and vowels take turns, so that they can be read aloud.
NAME_CLASSES = ["aeiou", "AEIOU", "bdfgklmnprstv", "BDFGKLMNPRSTV", "аеиоу", "АЕИОУ", "бвгдзклмнпрст", "БВГДЗКЛМНПРСТ"]
NAME_TURNS = {"[a-z]": "ba", "[A-Z]": "BA", "[а-я]": "ба", "[А-Я]": "БА"}


def _letters(first: str, last: str, *, upper: bool = False) -> str:
    found = map(chr, range(ord(first), ord(last) + 1))
    return "".join(c for c in found if c.isalpha() and c.isupper() == upper)


# Characters outside those classes, by pattern, and what replaces them; later entries go first.
OTHER_CLASSES = {
    r"\p{L}": CLASSES[3], r"\p{Lu}": CLASSES[4], r"\p{N}": CLASSES[0],
    r"\p{IsLatin}": _letters("à", "ž"), r"(?=\p{Lu})\p{IsLatin}": _letters("À", "Ž", upper=True),
    r"\p{IsCyrillic}": "ёйіїє", r"(?=\p{Lu})\p{IsCyrillic}": "ЁЙІЇЄ",
    r"\p{IsGreek}": _letters("α", "ω"), r"(?=\p{Lu})\p{IsGreek}": _letters("Α", "Ω", upper=True),
    r"\p{IsArmenian}": _letters("ա", "ֆ"), r"(?=\p{Lu})\p{IsArmenian}": _letters("Ա", "Ֆ", upper=True),
    r"\p{IsGeorgian}": _letters("ა", "ჰ"), r"\p{IsHebrew}": _letters("א", "ת"), r"\p{IsArabic}": _letters("ا", "غ"),
    r"\p{IsDevanagari}": _letters("क", "ह"), r"\p{IsThai}": _letters("ก", "ฮ"), r"\p{IsHiragana}": _letters("あ", "ん"),
    r"\p{IsKatakana}": _letters("ア", "ン"), r"\p{IsHangul}": _letters("가", "깋"), r"\p{IsHan}": _letters("一", "仿"),
}
# Draws that keep a value's length; later ones may be longer, so that no format runs out of surrogates.
SAME_LENGTH_DRAWS = 5
# What stays in front: country code, key prefix, the name of a secret or number, an address's first group, a card's first digit, a phone number's first 0, a title.
_HEAD = rf"^(?:\+\d{{1,3}}|AKIA|{_SECRET_NAME}|\D+(?=\d{{3}}-\d\d-\d{{4}}$)|[0-9A-Fa-f]{{1,4}}:(?=.*:)|\d(?=[\d -]{{12,}}$)|\(?0(?=[\d ()/.-]+$)|{_MALE}|{_FEMALE})"


def _one_of(choices: str | list[str], seed: Column, at: Column) -> Column:
    pick = F.pmod(F.xxhash64(seed, at), F.lit(len(choices))).cast("int") + 1
    if isinstance(choices, str):
        return F.substring(F.lit(choices), pick, F.lit(1))
    return F.element_at(F.array(*map(F.lit, choices)), pick)


def _scrambled(text: Column, seed: Column, classes: list[str]) -> Column:
    def swap(char, at):
        other = reduce(lambda rest, own: F.when(char.rlike(own[0]), _one_of(own[1], seed, at)).otherwise(rest),
                       OTHER_CLASSES.items(), char)
        return reduce(lambda rest, own: F.when(F.instr(F.lit(own), char) > 0, _one_of(own, seed, at)).otherwise(rest),
                      classes, F.when(char < "\x80", char).otherwise(other))

    return F.when(text == "", "").otherwise(F.array_join(F.transform(F.split(text, ""), swap), ""))


def _surname(name: Column, seed: Column) -> Column:
    """A name of the same length, script and case that can be read aloud."""
    def turn(char, at):
        return reduce(lambda rest, own: F.when(char.rlike(own[0]), F.substring(F.lit(own[1]), at % 2 + 1, F.lit(1))).otherwise(rest),
                      NAME_TURNS.items(), char)

    return _scrambled(F.array_join(F.transform(F.split(name, ""), turn), ""), seed, NAME_CLASSES)


def _given_name(who: Column, seed: Column, attempt: Column, extra: Column) -> Column:
    """A common name for ``male <name>`` or ``female <name>``; later attempts join several with hyphens."""
    def chosen(names):
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: _one_of(names, seed, i)), "-")

    own = F.regexp_extract(who, r"(\S+)$", 1)
    other = _scrambled(F.concat(own, F.repeat(F.lower(own), extra)), seed, CLASSES)
    for (gender, script), names in GIVEN_NAMES.items():
        other = F.when(who.startswith(gender + " ") & own.rlike(rf"^\p{{Is{script.title()}}}"), chosen(names)).otherwise(other)
    return other


def _with_check_digit(number: Column) -> Column:
    """Replace the last digit so that the number passes the Luhn test."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int") + 1)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _is_a(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{PATTERNS[kind]})$")


def _longer(value: Column, head: Column, plain: Column, seed: Column, extra: Column) -> Column:
    """A keyed token of the value's kind that gets longer with ``extra``, whatever characters the value has."""
    token = F.substring(seed, F.lit(1), 18 + extra)
    digits = F.translate(F.substring(seed, F.lit(1), 8 + extra), "abcdef", "012345")
    return (F.when(_is_a(value, "email"), F.concat(token, F.regexp_extract(plain, "@.*$", 0)))
            # Addresses can't get longer: an IPv6 address of the range for documentation.
            .when(_is_a(value, "address") | _is_a(value, "long_address"), F.concat(
                F.lit("2001:db8"), F.regexp_replace(F.substring(seed, 1, 24), "(.{4})", ":$1")))
            .when(_is_a(value, "phone") | _is_a(value, "social_security") | value.rlike(r"^\d{1,12}$"), F.concat(head, digits))
            .when(_is_a(value, "card"), _with_check_digit(F.concat(head, F.lit("0000"), digits, F.lit("0"))))
            .when(_is_a(value, "access_key"), F.concat(head, F.upper(token)))
            .otherwise(F.concat(head, token)))


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """A replacement of the same kind, script, gender and format, fixed by the key, the value and the attempt.

    From attempt ``SAME_LENGTH_DRAWS`` on it gets longer with each attempt.
    """
    extra = F.greatest(attempt - (SAME_LENGTH_DRAWS - 1), F.lit(0))
    seed = F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), value), 256)
    head = F.regexp_extract(value, _HEAD, 0)
    tail = F.when(value.contains("@"), F.regexp_extract(value, r"\.[A-Za-z]+$", 0)).otherwise("")
    body = F.substring(value, F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail))
    plain = F.concat(head, _scrambled(body, seed, CLASSES), tail)
    surname = F.regexp_extract(body, r"(\S+)$", 1)
    surname = _surname(F.concat(surname, F.repeat(F.lower(surname), extra)), seed)
    octets = [(F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)]
    return (F.when(value.rlike("^(?:male|female) "), _given_name(value, seed, attempt, extra))
            .when(_is_a(value, "person"), F.concat(head, surname))
            .when(extra > 0, _longer(value, head, plain, seed, extra))
            .when(value.rlike(f"^{PATTERNS['address']}$"), F.concat_ws(".", *octets))
            .when(value.rlike(f"^{PATTERNS['card']}$"), _with_check_digit(plain))
            .when(body.rlike("^[0-9A-Fa-f]{16,}$") | _is_a(value, "long_address"), F.concat(head, _scrambled(body, seed, HEX_CLASSES)))
            .otherwise(plain))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Return ``value, surrogate`` with a different surrogate for each value, none of which is itself a value.

    A candidate that collides is drawn again; the smallest value keeps it. Later
    draws get longer, so every value finds a surrogate however many share its format.
    """
    open_ = values = materialize(values.select("value").where("value is not null").distinct())
    settled, attempt = None, 0
    while attempt == 0 or not open_.isEmpty():
        named = open_.select("value", surrogate(F.col("value"), F.lit(attempt), key).alias("surrogate"))
        named = named.where(~F.endswith("value", "surrogate")).join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if settled is not None:
            named = named.join(settled.select("surrogate"), "surrogate", "left_anti")
        new = named.groupBy("surrogate").agg(F.min("value").alias("value")).select("value", "surrogate")
        settled = materialize(new if settled is None else settled.union(new))
        open_ = materialize(open_.join(settled, "value", "left_anti"))
        attempt += 1
    return settled


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``spark.carelens.surrogate.secret``; without one a new random key, which ties surrogates to this run."""
    return spark.conf.get("spark.carelens.surrogate.secret", None) or secrets.token_hex(32)


# Title, given name if any, surname, and the ending of a possessive.
_PERSON = rf"^({_MALE}|{_FEMALE})(?:(\S+) )?(\S+?)('s|'|)$"


def identities(value: Column) -> Column:
    """What a mention stands for, however it is written; equal entries get equal surrogates.

    Numbers are their digits, e-mail and IPv6 addresses don't depend on case, and a person is
    a surname and perhaps a given name.
    """
    given = F.regexp_extract(value, _PERSON, 2)
    gender = F.when(value.rlike("^" + _FEMALE), "female ").otherwise("male ")
    surname = F.concat(F.lit("Mr "), F.regexp_extract(value, _PERSON, 3))
    return (F.when(_is_a(value, "person"), F.when(given == "", F.array(surname)).otherwise(F.array(surname, F.concat(gender, given))))
            .when(_is_a(value, "email") | _is_a(value, "long_address"), F.array(F.lower(value)))
            .when(_is_a(value, "phone") | _is_a(value, "card"), F.array(F.regexp_replace(value, r"[^\d+]", "")))
            .otherwise(F.array(value)))


def _written_like(value: Column, new: Column) -> Column:
    """The surrogates ``new`` of a mention's identities in the format of the mention."""
    first = F.element_at(new, 1)
    given = F.when(F.size(new) > 1, F.concat(F.element_at(new, -1), F.lit(" "))).otherwise("")
    person = F.concat(F.regexp_extract(value, _PERSON, 1), given, F.regexp_extract(first, r"(\S+)$", 1), F.regexp_extract(value, _PERSON, 4))
    digits = F.split(F.regexp_replace(first, r"\D", ""), "")
    number = F.array_join(F.zip_with(F.split(value, r"\d", -1), digits, lambda part, digit: F.concat(
        F.coalesce(part, F.lit("")), F.coalesce(digit, F.lit("")))), "")
    return (F.when(_is_a(value, "person"), person).when(_is_a(value, "phone") | _is_a(value, "card"), number)
            .when(_is_a(value, "email") & (F.upper(value) == value), F.upper(first)).otherwise(first))


def _replaced(text: Column, pattern: Column, surrogates: Column) -> Column:
    """``text`` with each match of ``pattern`` looked up in the map ``surrogates``."""
    # A split leaves one more part than there are matches.
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda part, value: F.concat(
        part, F.coalesce(surrogates[value], F.lit("")))), "")


def replace_personal_data(docs: DataFrame, key: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with e-mail and IP addresses, phone, card and social security numbers, keys, secrets and names replaced.

    The same number, address or person gets the same surrogate everywhere, however it is written; different ones get
    different ones. Names are found after a title; the full name is then also replaced where it stands without one in
    the same text. Social security numbers are found after their name. Whoever knows ``key`` can tell which surrogate
    belongs to a value, so keep it secret.

    All rows and columns stay, repeated rows and null ids included; texts without such data, null and empty texts do not change.
    """
    text = F.col(text_col)
    row = F.xxhash64(id_col, text_col)
    found = docs.select(row.alias("row_hash"), F.explode_outer(F.regexp_extract_all(text, F.lit(ANY), 0)).alias("value"))
    found = materialize(found.where("value is not null").distinct())
    known = materialize(found.select("value").distinct().select("value", F.posexplode(identities(F.col("value"))).alias("at", "identity")))
    new = assign_surrogates(known.select(F.col("identity").alias("value")), key)
    new = known.join(new.withColumnRenamed("value", "identity"), "identity").groupBy("value").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda s: s["surrogate"]).alias("new"))
    new = new.select("value", _written_like(F.col("value"), F.col("new")).alias("surrogate"))
    # A full name without its title is a second thing to look for in the same text.
    bare = [F.regexp_replace(c, rf"^(?:{_MALE}|{_FEMALE})|'s?$", "") for c in ("value", "surrogate")]
    full = _is_a(F.col("value"), "person") & bare[0].contains(" ")
    own = F.struct("value", "surrogate", F.lit(None).cast("string").alias("name"))
    named = F.struct(bare[0].alias("value"), bare[1].alias("surrogate"), bare[0].alias("name"))
    pairs = found.join(new.select("value", F.when(full, F.array(own, named)).otherwise(F.array(own)).alias("all")), "value")
    pairs = pairs.select("row_hash", F.inline("all")).groupBy("row_hash", "value").agg(
        F.min("surrogate").alias("surrogate"), F.min("name").alias("name"))
    by_row = materialize(pairs.groupBy("row_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates"), F.collect_list("name").alias("names")))
    by_row = F.broadcast(by_row) if found.count() <= 200_000 else by_row
    named = docs.select(F.struct("*").alias("doc"), row.alias("row_hash"), text.alias(text_col)).join(by_row, "row_hash", "left")
    changed = F.when(F.col("surrogates").isNull(), text).otherwise(_replaced(text, F.lit(ANY), F.col("surrogates")))
    named = named.select("doc", "surrogates", "names", changed.alias(text_col))
    bare_name = F.concat(F.lit(r"(?<![\p{L}\p{M}'-])(?=\p{Lu})(?:"), F.array_join("names", "|"), F.lit(r")(?![\p{L}\p{M}])"))
    changed = F.when(F.size("names") > 0, _replaced(text, bare_name, F.col("surrogates"))).otherwise(text)
    return named.select(*[changed.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
