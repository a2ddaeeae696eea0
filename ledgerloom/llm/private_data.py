"""Personal data replaced by surrogates.

E-mail addresses, phone, card and account numbers, network addresses and names
get a replacement of the same type, format and script. A name follows a title or
starts with a known first name; its last word is then replaced in the whole text. Every letter
or digit moves within its own class by a step that a secret key and the characters
around it decide. The steps can be undone by who has the key, so different entities
never share a surrogate, and one entity has the same surrogate in every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.stored import documents

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "госпожа")
OTHER_TITLES = ("Dr", "Prof", "Doctor", "Professor", "Doktor", "Docteur", "доктор")

#: First names by gender and script; a known name becomes another one of its list.
FIRST_NAMES = (
    ("James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Peter", "Paul", "Carlos", "Pierre", "Hans"),
    ("Mary", "Anna", "Linda", "Susan", "Sarah", "Laura", "Julia", "Emma", "Maria", "Claire", "Sophie", "Carmen"),
    ("Иван", "Пётр", "Алексей", "Дмитрий", "Сергей", "Николай"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина"),
)
TITLES = "(?:" + "|".join(sorted(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES, key=len, reverse=True)) + ")"
KNOWN = "(?:" + "|".join(name for names in FIRST_NAMES for name in names) + ")"
#: Where a name may start; looking at one letter first spares most words the whole list.
START = r"(?<!\p{L})(?=[\p{Lu}гд])"
NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*"

#: What counts as personal data, in order of precedence. No pattern has a capturing group or matches nothing.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "network": rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
    r"|(?<![0-9A-Za-z+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
    r"|(?<![0-9A-Za-z-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z-])"
    r"|(?<![0-9A-Za-z.,-])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9A-Za-z-])|(?<![0-9A-Za-z.,-])0[1-9][0-9]{1,3}[ /][0-9]{6,8}(?![0-9A-Za-z-])",
    "number": r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])|(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "name": rf"{START}(?:{TITLES}\.? (?:{TITLES}\.? )*{NAME}(?: {NAME})*|{KNOWN}(?: {NAME})+)",
}
ENTITY = "|".join(PATTERNS.values())
#: Every entity has a digit, an @, a title or a known first name; texts without them are passed on as they are.
HINT = f"[0-9@]|{START}(?:{TITLES}|{KNOWN})"

#: Characters that replace each other: the surrogate keeps digits, vowels, consonants, case and script.
CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "àâäáèéêëîïíôöóùûüúñç",
    "ÀÂÄÁÈÉÊËÎÏÍÔÖÓÙÛÜÚÑÇ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "АЕЁИОУЫЭЮЯ",
    "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
)


def moved(sign: Column, number: Column) -> Column:
    """Another sign of the same class, the number saying which; signs of no class stay."""
    cases = []
    for signs in CLASSES:
        place = F.position(sign, F.lit(signs))
        step = 1 + F.pmod(number, F.lit(len(signs) - 1))
        cases.append(F.when(place > 0, F.substr(F.lit(signs), (F.pmod(place - 1 + step, F.lit(len(signs))) + 1).cast("int"), F.lit(1))))
    return F.coalesce(*cases, sign)


def scrambled(text: Column, key: str) -> Column:
    """Moves every sign by a step that the key and all signs before it decide.

    Reading from the left undoes it, so different texts stay different; no sign of a class stays in its place.
    """
    signs = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: moved(F.substr(text, i, F.lit(1)), F.xxhash64(F.lit(key), i, F.length(text), F.lower(F.substr(text, F.lit(1), i - 1)))),
    )
    return F.when(F.length(text) > 0, F.array_join(signs, "")).otherwise("")


def moved_octets(address: Column, key: str) -> Column:
    parts = F.split(address, r"\.")
    return F.array_join(
        F.transform(parts, lambda x, i: F.pmod(x.cast("long") + 1 + F.pmod(F.xxhash64(F.lit(key), i, F.array_join(F.slice(parts, 1, i), ".")), F.lit(255)), F.lit(256))), "."
    )


def other_first_name(name: Column, key: str) -> Column:
    """Another name of the same gender and script for a known first name, else moved letters."""
    cases = []
    for names in FIRST_NAMES:
        step = 1 + F.pmod(F.xxhash64(F.lit(key), F.lit(names[0])), F.lit(len(names) - 1))
        listed = F.array(*map(F.lit, names))
        place = F.array_position(listed, name)
        cases.append(F.when(place > 0, F.get(listed, F.pmod(place - 1 + step, F.lit(len(names))).cast("int"))))
    # an unknown name that lands on a known one moves on, so that no two names meet there
    known = [n for names in FIRST_NAMES for n in names]
    moved_on = F.transform(F.array(scrambled(name, key)), lambda n: F.when(n.isin(known), scrambled(n, key)).otherwise(n))
    return F.coalesce(*cases, F.get(moved_on, F.lit(0)))


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity; titles, domains and country codes of accounts stay."""
    titled = rf"^{TITLES}\.?$"
    name = F.array_join(F.transform(F.split(entity, " "), lambda w: F.when(w.rlike(titled), w).otherwise(other_first_name(w, key))), " ")
    return (
        F.when(entity.contains("@"), F.concat(scrambled(F.substring_index(entity, "@", 1), key), F.lit("@"), F.substring_index(entity, "@", -1)))
        .when(entity.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), moved_octets(entity, key))
        .when(entity.rlike("^[A-Z]{2}[0-9]{2}"), F.concat(F.substring(entity, 1, 2), scrambled(F.substr(entity, F.lit(3)), key)))
        .when(entity.rlike("^\\p{L}"), name)
        .otherwise(scrambled(entity, key))
    )


def pattern(text: Column) -> Column:
    """What to look for in a text: all patterns, and the last word of each name in it wherever it stands."""
    names = F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0))
    last = F.array_distinct(F.transform(names, lambda n: F.substring_index(n, " ", -1)))
    again = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), F.array_join(last, "|"), F.lit(r")(?!\p{L})"))
    return F.when(text.rlike(f"{START}(?:{TITLES}|{KNOWN})") & (F.size(last) > 0), again).otherwise(F.lit(ENTITY))


def entities(text: Column) -> Column:
    """All personal data in a text, in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, pattern(text), F.lit(0))).otherwise(F.array().cast("array<string>"))


def distinct_key(docs: DataFrame, key: str) -> str:
    """The key, or one derived from it, under which no two entities of the corpus share a surrogate."""
    found = docs.select(F.explode(entities(F.col("text"))).alias("entity")).distinct()
    while True:
        shared = found.groupBy(surrogate(F.col("entity"), key).alias("surrogate")).count().where("count > 1")
        if shared.isEmpty():
            return key
        key += "'"


def replaced(docs: DataFrame, key: str) -> DataFrame:
    """The documents, all columns, with personal data in ``text`` replaced and ``n_entities`` added.

    A null text stays null and has no entities.
    """
    key = distinct_key(docs, key)
    rows = docs.select(F.struct("*").alias("row"), entities(F.coalesce("text", F.lit(""))).alias("found"))
    text = F.array_join(
        F.zip_with(
            F.split(F.col("row.text"), pattern(F.col("row.text")), -1),
            F.transform("found", lambda e: surrogate(e, key)),
            lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))),
        ),
        "",
    )
    text = F.when(F.size("found") > 0, text).otherwise(F.col("row.text"))
    kept = [F.col("row")[c].alias(c) if c != "text" else text.alias(c) for c in docs.columns if c != "n_entities"]
    return rows.select(*kept, F.size("found").alias("n_entities"))


def private_data_of_documents(spark: SparkSession, data_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document's text with surrogates for personal data. Give a secret ``key`` to keep them unguessable."""
    return replaced(documents(spark, data_dir), key).select("doc_id", "text", "n_entities")
