"""Personal data replaced by made-up values of the same kind, with Spark expressions only.

Detected are e-mail addresses, phone, card and IP numbers, hexadecimal secrets, and names behind
a form of address, with later mentions of the full name in the same text. A surrogate depends on the entity and a secret key alone, so every mention of
an entity gets the same one, in all documents and spellings. Numbers go through a keyed permutation of all
numbers of their format, which can't map two to one. Letters are drawn from a keyed digest; that
no two entities share a surrogate is checked over the corpus, and the key is varied until it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTER = r"[\p{L}\p{N}]"
#: Card numbers in groups. Other numbers look alike, so only those that pass the card checksum count.
_GROUPED_CARD = r"(?!20)[2-6]\d{3}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4,5})"
#: Phone numbers without a country code: 415-555-2671, 8 (495) 123-45-67, 06.12.34.56.78, and 030 1234567, but no dates.
_NATIONAL_PHONE = (
    r"(?:(?:1[ .-]?)?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|(?:(?:8[ -]?)?\(\d{3,5}\)|8[ -]\d{3})[ -]?\d{1,3}[ -]\d\d[ -]\d\d"
    r"|0[1-9](?:\.\d\d){4}"
    r"|(?!\d\d[/-]\d\d[/-]\d{4})(?=\(?0(?:[ )/-]{0,2}\d){8,14}(?!\d))\(?0\d{1,5}(?:\)[ -]?|[ /-])\d{1,8}(?:[ -]\d{1,8}){0,5})"
)
#: A capitalised name, with parts joined by apostrophes or hyphens but without a possessive 's.
_NAME_WORD = r"\p{Lu}(?:\p{L}|['-]\p{L}{2})\p{L}*+(?:['-]\p{L}{2,}+)*+"
PATTERNS = {
    "email": rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d[ .-](?=\d(?:[ .-]?\d){5}))?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    rf"|(?<!{_LETTER})(?<!\d[.,:/-]){_NATIONAL_PHONE}(?!{_LETTER})(?![.,:/-]\d))",
    "secret": rf"(?<!{_LETTER})(?:[0-9a-f]{{32,}}+|[0-9A-F]{{32,}}+)(?!{_LETTER})",
    "card": rf"(?<!\d)(?:\d{{13,19}}|{_GROUPED_CARD})(?!\d)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "name": r"(?<!\p{L})(?:Mrs?|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|г-н|г-жа|господин|госпожа)\.? "
    rf"{_NAME_WORD}(?: {_NAME_WORD})?",
}
ANY = "|".join(PATTERNS.values())
#: Every entity has a match of this much cheaper pattern, and few texts without one do.
HINT = r"[0-9@]|(?:M(?:rs?|s|iss|onsieur|adame|me)|Herr|Frau|Señor|Sr|г-|госп)\S*+ \p{Lu}|[a-f]{32}|[A-F]{32}"
_FEMALE = "^(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа)"
#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): ["Ada", "Clara", "Emma", "Ines", "Julia", "Maria", "Nora", "Sofia"],
    ("latin", "male"): ["Adam", "David", "Hugo", "Leon", "Martin", "Oscar", "Simon", "Victor"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Олег", "Павел", "Сергей"],
}
_HEX = "0123456789abcdef"
_LATIN = "bdfgklmnprstaeio"
#: Sixteen consonants, and four vowels as often as it takes, for names that can be read aloud.
_SYLLABLES = {"latin": ("bdfgjklmnprstvwz", "aeio" * 4), "cyrillic": ("бвгджзклмнпрстфх", "аеио" * 4)}
#: Country codes of phone numbers; no code begins with another one.
_COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"


def _digest(value: Column, key: str, purpose: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|{purpose}|"), value), 256)


def _draw(value: Column, key: str, purpose: str) -> Column:
    """A keyed pseudo-random long below 2^60."""
    return F.conv(F.substring(_digest(value, key, purpose), 1, 15), 16, 10).cast("long")


def _permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, purpose: str) -> Column:
    """Keyed permutation of the pairs (left, right) below their sizes, by Feistel rounds."""

    def turn(state: Column, i: Column) -> Column:
        size = F.when(i % 2 == 1, left_size).otherwise(right_size)
        drawn = _draw(F.concat_ws("|", i, state["b"]), key, purpose)
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + drawn, size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(1, 7))), start, turn)


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")


def _permute_digits(digits: Column, key: str, purpose: str) -> Column:
    """Another string of as many digits (2 to 36); different ones stay different."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    state = _permute(F.left(digits, half), F.right(digits, n - half), _ten_to(half), _ten_to(n - half), key, purpose)
    return F.concat(F.lpad(state["a"].cast("string"), half, F.lit("0")), F.lpad(state["b"].cast("string"), n - half, F.lit("0")))


def _luhn_sum(digits: Column) -> Column:
    """Luhn's weighted sum of the digits, in which the last one counts once."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))

    def add(total: Column, i: Column) -> Column:
        digit = digits.substr(i, F.lit(1)).cast("int")
        return total + F.when((F.length(digits) - i) % 2 == 1, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _fill(layout: Column, digits: Column) -> Column:
    """The layout with its digits replaced by the given ones, in order."""

    def fill(i: Column) -> Column:
        own = layout.substr(i, F.lit(1))
        place = F.length(F.regexp_replace(F.left(layout, i), r"\D", ""))
        return F.when(own.between("0", "9"), digits.substr(place, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(layout)), fill), "")


def _card(entity: Column, key: str) -> Column:
    """A number of the same layout that passes the card checksum if and only if the old one does."""
    value = F.regexp_replace(entity, r"\D", "")
    body = F.left(value, F.length(value) - 1)
    new = _permute_digits(body, key, "card")
    last = F.pmod(_luhn_sum(value) - _luhn_sum(F.concat(new, F.lit("0"))), F.lit(10))
    return _fill(entity, F.concat(new, last.cast("string")))


def _phone(value: Column, key: str) -> Column:
    """The same country code, or first digit if there is none, and layout around other digits.

    The new digits depend on the old ones alone, so all spellings of a number get the same ones.
    """
    digits = F.regexp_replace(value, r"\D", "")
    code = F.when(value.startswith("+"), F.regexp_extract(digits, f"^(?:{_COUNTRY})", 0)).otherwise(F.left(digits, F.lit(1)))
    rest = digits.substr(F.length(code) + 1, F.length(digits))
    return _fill(value, F.concat(code, _permute_digits(rest, key, "phone")))


def _ip(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    octet = [F.get(part, F.lit(i)).cast("int") for i in range(4)]
    size = F.lit(65536)
    new = _permute(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], size, size, key, "ip")
    return F.concat_ws(".", *[F.floor(x) for half in ("a", "b") for x in (new[half] / 256, new[half] % 256)])


def _email(value: Column, key: str) -> Column:
    """An address of 80 drawn bits, the same for upper and lower case."""
    drawn = _digest(F.lower(value), key, "email")
    return F.concat(F.translate(F.left(drawn, F.lit(20)), _HEX, _LATIN), F.lit("@example.org"))


def _secret(value: Column, key: str) -> Column:
    """As many hexadecimal digits, in the same case; a secret has one surrogate in either case."""
    own = F.lower(value)
    parts = F.sequence(F.lit(1), F.ceil(F.length(value) / 64).cast("int"))
    # As a variable of the outer function, the secret is read once and not for each part.
    drawn = F.transform(
        F.array(_digest(own, key, "secret")), lambda d: F.array_join(F.transform(parts, lambda i: _digest(F.concat_ws("|", i, d), key, "part")), "")
    )
    new = F.left(F.get(drawn, F.lit(0)), F.length(value))
    return F.when(value == own, new).otherwise(F.upper(new))


def _read_aloud(name: Column, key: str, purpose: str, cyrillic: Column) -> Column:
    """Two joined names of four syllables each, such as Kalomita-Renisopa: 48 drawn bits."""
    drawn = _digest(name, key, purpose)

    def syllables(script: str) -> Column:
        consonants, vowels = _SYLLABLES[script]
        first, second = F.translate(F.left(drawn, F.lit(8)), _HEX, consonants), F.translate(F.right(drawn, F.lit(8)), _HEX, vowels)
        return F.array_join(F.zip_with(F.split(first, ""), F.split(second, ""), lambda a, b: F.concat(a, b)), "")

    letters = F.when(cyrillic, syllables("cyrillic")).otherwise(syllables("latin"))
    return F.translate(F.initcap(F.regexp_replace(letters, "^(.{8})", "$1 ")), " ", "-")


def _name(value: Column, key: str) -> Column:
    """The same form of address before another name of its gender and script.

    Given and family names are replaced apart, so that a person called by the family name alone
    keeps the one from the full name. The listed given names are few, so a drawn one is joined to
    each: people of one family name stay apart.
    """
    words = F.split(value, " ")
    family = F.element_at(words, -1)
    cyrillic, female = family.rlike(r"\p{IsCyrillic}"), value.rlike(_FEMALE)
    listed = {k: F.array(*map(F.lit, names)) for k, names in GIVEN_NAMES.items()}
    names = F.when(cyrillic & female, listed["cyrillic", "female"]).when(cyrillic, listed["cyrillic", "male"])
    names = names.when(female, listed["latin", "female"]).otherwise(listed["latin", "male"])
    own = F.get(words, F.lit(1))
    listed_name = F.get(names, F.pmod(_draw(own, key, "given"), F.lit(8)).cast("int"))
    given = F.concat_ws("-", listed_name, _read_aloud(own, key, "second", cyrillic))
    return F.concat_ws(" ", F.get(words, F.lit(0)), F.when(F.size(words) > 2, given), _read_aloud(family, key, "family", cyrillic))


def kind_of(entity: Column) -> Column:
    """Name of the pattern that an entity found by `ANY` belongs to."""
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.startswith("+"), "phone")
        .when(entity.rlike(rf"^(?:\d{{13,19}}|{_GROUPED_CARD})$"), "card")
        .when(entity.rlike("^[0-9a-fA-F]{32,}$"), "secret")
        .when(entity.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "ip")
        .when(entity.rlike(r"^\p{L}"), "name")
        .otherwise("phone")
    )


def _is_private(entity: Column) -> Column:
    """False for a number in groups like a card's that fails the card checksum."""
    return ~entity.rlike(f"^{_GROUPED_CARD}$") | (_luhn_sum(F.regexp_replace(entity, r"\D", "")) % 10 == 0)


def surrogate(entity: Column, key: str) -> Column:
    kind = kind_of(entity)
    return (
        F.when(~_is_private(entity), entity)
        .when(kind == "email", _email(entity, key))
        .when(kind == "phone", _phone(entity, key))
        .when(kind == "card", _card(entity, key))
        .when(kind == "secret", _secret(entity, key))
        .when(kind == "ip", _ip(entity, key))
        .otherwise(_name(entity, key))
    )


def entities(text: Column) -> Column:
    """All entities in a text, in order; null if there are none."""
    return F.when(text.rlike(HINT) & text.rlike(ANY), F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)))


def distinct_key(docs: DataFrame, key: str, text_col: str = "text", attempts: int = 8) -> str:
    """The key, or the first variation of it, under which no two entities of the corpus share a surrogate."""
    found = docs.select(F.explode(entities(F.col(text_col).cast("string"))).alias("entity"))
    # Spellings in upper and lower case are one address and share a surrogate.
    found = found.select(F.when(F.col("entity").contains("@"), F.lower("entity")).otherwise(F.col("entity")).alias("entity")).distinct()
    # Few bytes but much work: a fixed number of partitions keeps Spark from merging them into one task.
    found = found.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "entity").checkpoint()
    for attempt in range(attempts):
        own = f"{key}#{attempt}" if attempt else key
        clashes = found.groupBy(surrogate(F.col("entity"), own).alias("new")).count().where("count > 1")
        if clashes.isEmpty():
            return own
    raise ValueError("every variation of the key gives two entities the same surrogate")


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The rows with entities replaced in the text, and `n_entities`, how many were, behind them.

    Where a text has "Mrs Jane Miller", "Jane Miller" is replaced as well, by the same new name. A
    null text stays null and has 0 entities; an existing column `n_entities` is replaced.
    """
    text = F.col(text_col).cast("string")
    titled = F.array_distinct(F.filter("__found", lambda e: e.rlike(r"^\p{L}\S* \S+ \S+$")))
    persons = F.transform("__titled", lambda e: F.regexp_replace(e, r"^\S+ ", ""))
    # Names hold letters, apostrophes and hyphens only, so they can stand in a pattern as they are.
    mentions = F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join("__persons", "|"), F.lit(r")(?!-?\p{L})"))
    pattern = F.coalesce("__pattern", F.lit(ANY))

    def addressed(entity: Column) -> Column:
        place = F.array_position("__persons", entity)
        return F.when(place > 0, F.get("__titled", (place - 1).cast("int"))).otherwise(entity)

    new = F.transform(F.transform("__found", addressed), lambda e: surrogate(e, key))
    new = F.zip_with("__found", new, lambda e, n: F.when(F.array_contains("__persons", e), F.regexp_replace(n, r"^\S+ ", "")).otherwise(n))
    pieces = F.zip_with(F.split(text, pattern, -1), F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    return (
        docs.withColumn("__found", entities(text))
        .withColumn("__titled", titled)
        .withColumn("__persons", persons)
        .withColumn("__pattern", F.when(F.size("__persons") > 0, mentions))
        .withColumn("__found", F.when(F.col("__pattern").isNull(), F.col("__found")).otherwise(F.regexp_extract_all(text, "__pattern", F.lit(0))))
        .withColumn("n_entities", F.coalesce(F.size(F.filter("__found", _is_private)), F.lit(0)))
        .withColumn(text_col, F.when(F.col("__found").isNull(), text).otherwise(F.array_join(pieces, "")))
        .drop("__found", "__titled", "__persons", "__pattern")
    )
