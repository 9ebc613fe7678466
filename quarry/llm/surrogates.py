"""Replace personal data in texts by surrogates of the same kind and format.

Email addresses, phone, card, bank account and social security numbers, IP addresses, secret keys and
names after a title are found by pattern; a name found so is also replaced where the same text repeats it without title.  A surrogate is derived from a secret key and the entity, so the same entity gets
the same surrogate in every document.  All entities of the corpus are checked for surrogates that
coincide with each other or with a real entity; those are drawn again.  Everything is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import stored

# Repetitions of groups are possessive or bounded: others recurse, and a long text would exhaust the stack.
_WORD = r"\p{Lu}(?:(?!'s(?!\p{L}))[\p{L}'-])++"
_PARTICLE = r"(?:(?:van|von|vom|zu|der|den|de|del|la|las|los|di|da|du|dos|ten|ter|bin|ibn|al|el) |\p{Lu}\. ?){0,4}"
_NAME = rf"{_PARTICLE}{_WORD}(?: {_PARTICLE}{_WORD}){{0,2}}"
MALE_TITLES = ["Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", r"M(?=\.)", "Señor", "Sr", "Don", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madam", "Frau", "Fräulein", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Doña", "Госпожа"]
OTHER_TITLES = ["Mx", "Dr", "Dra", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Professeur", "Profesor", "Profesora", "Доктор", "Профессор"]
_TITLES = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
# One or more, as in Herr Dr. Braun.
_TITLED = rf"(?:(?:{_TITLES})\.? ){{1,5}}"
_GENDERED = rf"(?:^| )(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? "
_COUNTRY_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PHONES = [
    # after an international prefix, in any grouping
    r"(?:\+\(?|00)[1-9](?:[ ./()-]{0,3}\d){7,14}",
    # after the national prefix 0, unless it is a date or goes on a longer number
    r"(?<!\d[.,:/-])(?!\d\d[ ./-]\d\d[ ./-]\d{4}(?!\d))\(?0[1-9](?:[ ./()-]{0,2}\d){6,13}",
    # without a prefix
    r"(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
    r"(?<!\d[.,:/-])(?:[6-9]\d\d(?:[ .-]\d\d){3}|\(\d{3}\) ?\d{7}|1?[2-9]\d{9}|[6-9]\d{8})(?![.,]\d)",
]
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?<![\p{L}\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?[\p{L}\d])",
    "card": r"(?<![\p{L}\d])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\p{L}\d])",
    "ssn": r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\p{L}\d-])",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "ipv6": r"(?<![\p{L}\d:])(?=(?:[\dA-Fa-f]{1,4}:){7}|[\dA-Fa-f:]{0,35}::)[\dA-Fa-f]{1,4}(?:::?[\dA-Fa-f]{1,4}){1,7}(?![\p{L}\d:])",
    "access key": r"(?<![\p{L}\d])(?:AKIA|ASIA|ghp_|gho_|sk_live_)[\p{L}\d]{16,64}(?![\p{L}\d])",
    "phone": rf"(?<![\p{{L}}\d])(?:{'|'.join(_PHONES)})(?![\p{{L}}\d])",
    "secret": r"(?<![\p{L}\d])[0-9A-Fa-f]{32,}(?![\p{L}\d])",
    "name": rf"(?<![\p{{L}}\d]){_TITLED}{_NAME}",
}
# Names by script and gender, to draw from.
FIRST_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karim Leo Martin Noah Oscar Paul".split(),
    ("latin", "female"): "Ada Berta Clara Diana Emma Flora Greta Helena Iris Julia Karin Laura Maria Nora Olivia Paula".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
    ("cyrillic", "female"): "Анна Вера Галина Дарья Елена Инна Ксения Лидия".split(),
}
LAST_NAMES = {
    ("latin", "male"): "Abel Baker Costa Dumont Engel Fischer Garcia Holm Jansen Keller Lopez Moreau Novak Olsen Petit Weber".split(),
    ("cyrillic", "male"): "Белов Волков Громов Зайцев Крылов Лебедев Орлов Соколов".split(),
    ("cyrillic", "female"): "Белова Волкова Громова Зайцева Крылова Лебедева Орлова Соколова".split(),
}
LAST_NAMES["latin", "female"] = LAST_NAMES["latin", "male"]

_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"\1", r"\2")
_ANY = _ANY.replace("([ -]?)", "(?<gap>[ -]?)").replace(r"\2", r"\k<gap>")


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(r"^\d+(\.\d+){3}$"), "ip")
        .when(value.rlike(r"^[0-9A-Fa-f]{32,}$"), "secret")
        .when(value.rlike(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$"), "card")
        .when(value.rlike(r"^(AKIA|ASIA|gh[po]_|sk_live_)"), "access key")
        .when(value.contains(":"), "ipv6")
        .when(value.rlike(r"^[A-Z]{2}\d\d"), "iban")
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), "ssn")
        .when(value.rlike(r"^[+(\d]"), "phone")
        .otherwise("name")
    )


def _identity(value: Column) -> Column:
    """What makes two mentions the same entity: case does not in an address, nor the title in a name."""
    return F.when(value.contains("@"), F.lower(value)).otherwise(F.regexp_replace(value, rf"^{_TITLED}(?=\p{{L}})", ""))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """A replacement of the same kind, with the same separators, lengths and letter case."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), _identity(value), attempt.cast("string")), 512)

    def draw(i) -> Column:
        """A number from 0 to 255 for position ``i``."""
        return F.conv(F.substr(digest, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def same_form(text: Column, keep: Column | None = None) -> Column:
        def one(c: Column, i: Column) -> Column:
            letter = draw(i) % 26
            new = (
                F.when(c.rlike("[0-9]"), (draw(i) % 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.char(letter + 65))
                .when(c.rlike(r"\p{L}"), F.char(letter + 97))
                .otherwise(c)
            )
            return new if keep is None else F.when(i < keep, c).otherwise(new)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    def pick(names: list[str], i: int) -> Column:
        return F.element_at(F.array(*map(F.lit, names)), draw(F.lit(i)) % len(names) + 1)

    local = F.substring_index(value, "@", 1)
    email = F.concat(same_form(local), F.lit("@"), F.translate(F.substr(digest, F.lit(100), F.lit(12)), "0123456789", "ghijklmnop"), F.lit(".example.com"))
    octets = F.array_join(F.array(*[(draw(F.lit(i)) % 254 + 1).cast("string") for i in range(4)]), ".")
    code = F.length(F.regexp_extract(value, rf"^(?:(?:\+\(?|00){_COUNTRY_CODE}|\(?0)", 0))
    digits = same_form(value)
    checked = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(F.substr(digits, F.lit(1), F.length(digits) - 1), d.cast("string"))),
        lambda number: F.call_function("luhn_check", F.regexp_replace(number, "[ -]", "")),
    )
    card = F.when(F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), checked[0]).otherwise(digits)
    hexadecimal = F.substr(F.concat(digest, digest), F.lit(1), F.length(value))
    secret = F.when(value == F.upper(value), F.upper(hexadecimal)).otherwise(hexadecimal)

    prefix = F.length(F.regexp_extract(value, "^(AKIA|ASIA|gh[po]_|sk_live_|[A-Z]{2})", 0))
    groups = F.transform(F.split(value, ":"), lambda g, i: F.substr(digest, i * 4 + 1, F.length(g)))

    title = F.regexp_extract(value, rf"^{_TITLED}(?=\p{{L}})", 0)
    gender = F.when(title.rlike(rf"(?:^| )(?:{'|'.join(MALE_TITLES)})\.? "), "male").otherwise("female")
    script = F.when(value.rlike(r"\p{IsCyrillic}+$"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for (s, g), first in FIRST_NAMES.items():
        last = pick(LAST_NAMES[s, g], 2)
        # a name drawn again gets initials, so there is no end of names
        initials = F.regexp_replace(F.translate(F.substr(digest, F.lit(9), attempt), "0123456789abcdef", "ABCDEFGHIJKLMNOP"), "(.)", "$1. ")
        full = F.concat(pick(first, 1), F.lit(" "), initials, last)
        alone = F.concat(initials, last)
        name = F.when((script == s) & (gender == g), F.when(_identity(value).contains(" "), full).otherwise(alone)).otherwise(name)

    kind = _kind(value)
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", octets)
        .when(kind == "secret", secret)
        .when(kind == "card", card)
        .when(kind == "ipv6", F.array_join(groups, ":"))
        .when(kind.isin("iban", "access key"), same_form(value, prefix))
        .when(kind == "ssn", digits)
        .when(kind == "phone", same_form(value, code))
        .otherwise(F.concat(title, name))
    )


def _mentions(text: Column) -> Column:
    return F.when(text.rlike(rf"[@\d]|{_TITLES}"), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)))


def _with_repeated_names(found: Column) -> Column:
    """The pattern of a text's mentions: where ``found`` has names after titles, those names alone match too."""
    names = F.array_distinct(F.transform(F.filter(found, lambda v: v.rlike(rf"^{_TITLED}")), _identity))
    # where one name begins another, the longer one comes first
    names = F.array_join(F.reverse(F.array_sort(names)), "|")
    return F.when(names != "", F.concat(F.lit(rf"{_ANY}|(?<![\p{{L}}\d])(?:"), names, F.lit(r")(?![\p{L}\d])"))).otherwise(F.lit(_ANY))


def _spoken_for(found: Column) -> Column:
    """For each mention, ``value`` and the mention ``like`` whose surrogate it takes.

    All mentions of a name follow the first whose title tells the gender, or else the first with a title.
    """
    titled = F.filter(found, lambda v: v.rlike(rf"^{_TITLED}"))
    titled = F.concat(F.filter(titled, lambda v: v.rlike(_GENDERED)), titled)
    # as a variable of the outer function, the names are worked out once and not for every mention
    once = F.array(F.struct(titled.alias("titled"), F.transform(titled, _identity).alias("names")))

    def pair(known: Column, v: Column) -> Column:
        at = F.array_position(known["names"], _identity(v)).cast("int")
        return F.struct(v.alias("value"), F.when(at > 0, F.get(known["titled"], at - 1)).otherwise(v).alias("like"))

    return F.flatten(F.transform(once, lambda known: F.transform(found, lambda v: pair(known, v))))


def redrawn_entities(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``identity`` and ``attempt`` of the entities whose first surrogate was taken.

    Of entities that draw the same surrogate the smallest keeps it, and none may keep one that is a
    real entity of the corpus.  The others draw again until all are distinct.
    """
    mention = documents.select(F.explode(_mentions(F.col(text))).alias("value"))
    entities = stored(mention.groupBy(_identity(F.col("value")).alias("identity")).agg(F.min("value").alias("value")), "entities")
    waiting, taken, settled, attempt = entities, entities.select("identity"), [], 0
    while True:
        drawn = waiting.withColumn("new", _identity(surrogate(F.col("value"), key, F.lit(attempt))))
        free = drawn.join(taken.withColumnRenamed("identity", "new"), "new", "left_anti")
        winners = free.groupBy("new").agg(F.min("identity").alias("identity"))
        winners = stored(winners.withColumn("attempt", F.lit(attempt)), "surrogates")
        settled.append(winners)
        waiting = stored(waiting.join(winners, "identity", "left_anti"), "surrogates-waiting")
        if waiting.isEmpty():
            break
        taken = taken.unionByName(winners.select(F.col("new").alias("identity")))
        attempt += 1
    redrawn = settled[0].where("attempt > 0")
    for winners in settled[1:]:
        redrawn = redrawn.unionByName(winners)
    return redrawn.select("identity", "attempt")


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with surrogates in place of personal data, and ``n_entities``, how many mentions went.

    ``key`` is the secret that surrogates depend on.  Null texts stay null, with no mentions.
    """
    redrawn = redrawn_entities(documents, key, text)
    documents = documents.drop("n_entities").withColumn("__found", _mentions(F.col(text)))
    documents = documents.withColumn("__pattern", _with_repeated_names(F.col("__found")))
    repeated = F.regexp_extract_all(text, F.col("__pattern"), F.lit(0))
    documents = documents.withColumn("__found", F.when(F.col("__pattern") != _ANY, repeated).otherwise(F.col("__found")))
    attempts = F.lit(None).cast("map<string,int>")
    if not redrawn.isEmpty():
        # equal texts mention the same entities, so a hash of the text is all that is needed to find them
        mention = documents.select(F.xxhash64(text).alias("__text"), F.explode("__found").alias("value")).distinct()
        again = mention.withColumn("identity", _identity(F.col("value"))).join(redrawn, "identity")
        again = again.select("__text", "identity", "attempt").distinct().groupBy("__text")
        again = again.agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("__attempts"))
        documents = documents.withColumn("__text", F.xxhash64(text)).join(again, "__text", "left").drop("__text")
        attempts = F.col("__attempts")

    def new_mention(m: Column) -> Column:
        new = surrogate(m["like"], key, F.coalesce(attempts[_identity(m["like"])], F.lit(0)))
        return F.concat(F.regexp_extract(m["value"], rf"^{_TITLED}(?=\p{{L}})", 0), F.regexp_replace(new, rf"^{_TITLED}(?=\p{{L}})", ""))

    new = F.transform(_spoken_for(F.col("__found")), new_mention)
    between = F.split(text, F.col("__pattern"))
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (
        documents.withColumn(text, F.when(F.size("__found") > 0, joined).otherwise(F.col(text)))
        .withColumn("n_entities", F.greatest(F.size("__found"), F.lit(0)).cast("long"))
        .drop("__found", "__pattern", "__attempts")
    )
