"""Replace personal data by surrogates of the same kind, with column expressions only.

Each detected entity gets a replacement derived from a secret key: digits for digits and
letters for letters, with check digits that hold if the old ones did, and a first name of the same gender and script,
or an initial, for a person.  A person is
found by a title; other mentions in the same document, with or without title, by the full name
or a part of it, get the same part of that person's surrogate.  One entity gets the same surrogate in every document, and different entities never share
one: a mapping table over all documents finds collisions and draws again until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.session import stored
from rigsight.sources.tables import read_table

KEY = "surrogates"
#: Digests of texts that are sent to every task, about 100 bytes each, to tell which texts need replacements.
SENT_KEYS = 500_000
#: Kinds of people: by the gender that a title tells, or unknown.
PEOPLE = ["male", "female", "person"]

#: Patterns of titles that announce a name, by gender, in Latin and Cyrillic script.
MALE_TITLES = ["Mr", "Mister", "Sir", "Lord", "Herrn?", "Hr", "[Mm]onsieur", r"M(?=\.)", "[Ss]eñor", "Sr", "[Dd]on", "[Гг]осподин", "[Гг]-н"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Fräulein", "Fr", "[Mm]adame", "[Mm]ademoiselle", "Mme", "Mlle",
                 "[Ss]eñora", "[Ss]eñorita", "Sra", "Srta", "[Dd]oña", "Dra", "[Гг]оспожа", "[Гг]-жа"]
#: Titles of either gender.
OTHER_TITLES = ["Mx", "Dr", "Prof", "[Dd]o[ck]tor", "[Dd]octeur", "[Pp]rofessor", "[Pp]rofesseur", "[Pp]rofesora?", "Rev", "Reverend", "Judge",
                "[Дд]октор", "[Пп]рофессор"]
MALE_LATIN = ["Adam", "Bruno", "Carlos", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Simon"]
FEMALE_LATIN = ["Alice", "Clara", "Diana", "Elena", "Flora", "Greta", "Hanna", "Julia", "Laura", "Marta", "Nora", "Sofia"]
MALE_CYRILLIC = ["Андрей", "Борис", "Виктор", "Иван", "Михаил", "Павел", "Сергей", "Юрий"]
FEMALE_CYRILLIC = ["Анна", "Вера", "Галина", "Елена", "Ирина", "Мария", "Ольга", "Юлия"]
#: Beginnings and ends from which surnames are made, in either script.
SURNAMES_LATIN = (["Al", "Bar", "Cor", "Dal", "Fen", "Gar", "Hol", "Kel", "Lin", "Mor", "Nor", "Per", "Ros", "Sal", "Tor", "Wes"],
                  ["an", "berg", "den", "er", "field", "ford", "in", "land", "man", "mond", "sen", "son", "stad", "ter", "ton", "wood"])
SURNAMES_CYRILLIC = (["Ани", "Бар", "Вол", "Гор", "Дем", "Кор", "Лап", "Мор", "Ник", "Пет", "Ром", "Сав", "Тим", "Фад", "Чер", "Яков"],
                     ["енко", "енко", "ко", "ко", "чук", "чук", "ук", "ук", "юк", "юк", "ич", "ич", "ак", "ак", "ий", "ий"])

_TITLES = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
_TITLE = rf"(?:(?:{_TITLES})\.? ){{1,3}}"
#: Where a word of a name ends; a possessive ending is not part of it.
_INSIDE = r"['’-](?!s(?!\p{L}))(?=\p{L})"
_NAME = rf"\p{{Lu}}(?:\p{{L}}|{_INSIDE}){{1,40}}"
#: Pattern of each kind of entity. Bounded repeats and lookbehinds keep the scan linear.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
             r"|(?<!\w)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)",
    "number": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])|(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "name": rf"(?<!\p{{L}}){_TITLE}(?:\p{{Lu}}\. ?){{0,3}}{_NAME}(?:(?: \p{{Lu}}\.){{0,2}} {_NAME}){{0,2}}",
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: What every entity contains; texts without it are not searched.
_HINT = rf"[@0-9]|(?:{_TITLES})\.? \p{{Lu}}"


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^[A-Z]{2}\d{2}"), "account")
        .when(entity.rlike(rf"^(?:(?:{_TITLES})\.? ){{0,2}}(?:{'|'.join(FEMALE_TITLES)})\.? "), "female")
        .when(entity.rlike(rf"^(?:(?:{_TITLES})\.? ){{0,2}}(?:{'|'.join(MALE_TITLES)})\.? "), "male")
        .when(entity.rlike(r"^\p{L}"), "person")
        .when(entity.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "address")
        .otherwise("number")
    )


def _normal(kind: Column, entity: Column) -> Column:
    """One spelling for all mentions: numbers without separators, names without title."""
    return (
        F.when(kind == "number", F.concat(F.lit("+"), F.regexp_replace(entity, r"\D", "")))
        .when(kind == "account", F.regexp_replace(entity, " ", ""))
        .when(kind == "email", F.lower(entity))
        .when(kind == "address", entity)
        .otherwise(_untitled(entity))
    )


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, rf"^{_TITLE}(?=\p{{Lu}})", "")


def _people(text: Column) -> Column:
    """Kind and name of each person that a title announces, in order; a title of either gender yields to one that tells it."""
    titled = F.regexp_extract_all(text, F.lit(f"({PATTERNS['name']})"), F.lit(1))
    return F.array_distinct(F.transform(titled, lambda t: F.struct(_kind(t).alias("kind"), _untitled(t).alias("normal"))))


def _entity_pattern(people: Column) -> Column:
    """ENTITY, and the names of these people and their parts."""
    names = people.getField("normal")
    parts = F.filter(F.flatten(F.transform(names, lambda name: F.split(name, r"(?<=\.) ?| "))), lambda part: ~part.endswith(".") & (part != ""))
    names = F.transform(names, lambda name: F.replace(name, F.lit("."), F.lit(r"\.")))
    known = F.array_join(F.array_distinct(F.concat(F.filter(names, lambda name: name.contains(" ")), parts)), "|")
    return F.when(F.size(people) > 0, F.concat(
        F.lit(rf"{ENTITY}|(?<![\p{{L}}\p{{N}}_]|\p{{L}}['’-])(?=\p{{Lu}})(?:"), known, F.lit(rf")(?!\p{{L}}|{_INSIDE})"))).otherwise(F.lit(ENTITY))


def _identity(entity: Column, people: Column) -> Column:
    """Kind and normal form of what a mention stands for: a name stands for the first person it fits, full names before parts."""
    kind, name = _kind(entity), _untitled(entity)
    fitting = F.filter(people, lambda p: ((p["kind"] == kind) | (p["kind"] == "person") | (kind == "person"))
                       & F.concat(F.lit(" "), p["normal"], F.lit(" ")).contains(F.concat(F.lit(" "), name, F.lit(" "))))
    full = F.filter(fitting, lambda p: p["normal"].contains(" "))
    first = F.coalesce(F.get(F.filter(full, lambda p: p["normal"].endswith(name)), F.lit(0)), F.get(full, F.lit(0)), F.get(fitting, F.lit(0)))
    told = F.get(F.filter(people, lambda p: (p["normal"] == first["normal"]) & (p["kind"] != "person")), F.lit(0))
    return F.when(kind.isin(*PEOPLE), F.when(first["kind"] == "person", F.coalesce(told, first)).otherwise(first)).otherwise(
        F.struct(kind.alias("kind"), _normal(kind, entity).alias("normal")))


def _pick(names: list[str], digest: Column, at: int) -> Column:
    number = F.conv(F.substring(digest, at, 6), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, names)), number % len(names) + 1)


def _person(first: list[str], surnames: tuple[list[str], list[str]], digest: Column, entity: Column) -> Column:
    surname = F.concat(_pick(surnames[0], digest, 7), _pick(surnames[1], digest, 13))
    middle = F.lower(F.translate(F.substring(digest, 19, 6), "0123456789", "ghijklmnop"))
    surname = F.concat(surname, F.lit("-"), F.initcap(middle)) if surnames is SURNAMES_LATIN else F.concat(
        surname, F.lit("-"), F.initcap(F.translate(middle, "abcdefghijklmnop", "абвгдежзиклмнопр")))
    given = _pick(first, digest, 1)
    given = F.when(entity.rlike(r"^\p{Lu}\."), F.concat(F.substring(given, 1, 1), F.lit("."))).otherwise(given)
    return F.when(entity.rlike("[ .]"), F.concat_ws(" ", given, surname)).otherwise(surname)


def _card_sum(digits: Column) -> Column:
    """What a card number's weighted digits leave when divided by ten: 0 if its last digit is right."""
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda digit, at: F.when(
        at % 2 == 1, 2 * digit.cast("int") - F.when(digit.cast("int") > 4, 9).otherwise(0)).otherwise(digit.cast("int")))
    return F.aggregate(weighted, F.lit(0), lambda total, value: total + value) % 10


def _account_rest(account: Column) -> Column:
    """What an account number leaves when divided by 97, letters counting from 10 on: 1 if its check digits are right."""
    moved = F.split(F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda rest, s: F.when(s.rlike("[0-9]"), (rest * 10 + F.ascii(s) - 48) % 97).otherwise(
        (rest * 100 + F.ascii(s) - 55) % 97))


def _shaped_as(normal: Column, digits: Column) -> Column:
    """``digits`` in the shape of ``normal``: letters where it has letters."""
    return F.array_join(F.transform(F.split(normal, ""), lambda s, at: F.when(
        s.rlike("[A-Z]"), F.char(F.lit(65) + (F.ascii(s) + F.ascii(F.get(F.split(digits, ""), at)) * 7) % 26)
    ).otherwise(F.get(F.split(digits, ""), at))), "")


def _account(normal: Column, digits: Column) -> Column:
    """Another account number of the same country and shape, with right check digits if the old ones were."""
    drawn = F.concat(F.substring(normal, 1, 2), F.substring(digits, 1, 2), _shaped_as(F.substring(normal, F.lit(5), F.length(normal)), digits))
    blank = F.concat(F.substring(normal, 1, 2), F.lit("00"), F.substring(drawn, F.lit(5), F.length(drawn)))
    checked = F.concat(F.substring(normal, 1, 2), F.lpad((98 - _account_rest(blank)).cast("string"), 2, "0"), F.substring(drawn, F.lit(5), F.length(drawn)))
    return F.when(_account_rest(normal) == 1, checked).otherwise(drawn)


def _number(normal: Column, digits: Column) -> Column:
    """Another number with the same first digit, and a right last digit if it is a card's."""
    drawn = F.concat(F.substring(normal, 1, 2), F.substring(digits, F.lit(1), F.length(normal) - 2))
    blank = F.concat(F.substring(drawn, F.lit(2), F.length(drawn) - 2), F.lit("0"))
    is_card = (F.length(normal) > 13) & (_card_sum(F.substring(normal, F.lit(2), F.length(normal))) == 0)
    return F.when(is_card, F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), ((10 - _card_sum(blank)) % 10).cast("string"))).otherwise(drawn)


def _drawn(kind: Column, normal: Column, draw: Column, key: str) -> Column:
    """The normal form of an entity's surrogate in the given draw."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, normal, draw.cast("string")), 256)
    digits = F.translate(F.concat(digest, F.sha2(digest, 256)), "abcdef", "274905")
    part = [F.conv(F.substring(digest, at, 6), 16, 10).cast("int") for at in (1, 7, 13, 19)]
    cyrillic = normal.rlike(r"^\p{IsCyrillic}")
    return (
        F.when(kind == "email", F.concat(F.lit("user."), F.substring(digest, 1, 16), F.lit("@example.org")))
        .when(kind == "address", F.concat_ws(".", *((value % most + 1).cast("string") for value, most in zip(part, (223, 254, 254, 254)))))
        .when(kind == "account", _account(normal, digits))
        .when(kind == "male", F.when(cyrillic, _person(MALE_CYRILLIC, SURNAMES_CYRILLIC, digest, normal))
              .otherwise(_person(MALE_LATIN, SURNAMES_LATIN, digest, normal)))
        .when(kind == "female", F.when(cyrillic, _person(FEMALE_CYRILLIC, SURNAMES_CYRILLIC, digest, normal))
              .otherwise(_person(FEMALE_LATIN, SURNAMES_LATIN, digest, normal)))
        .when(kind == "person", F.when(cyrillic, _person(MALE_CYRILLIC + FEMALE_CYRILLIC, SURNAMES_CYRILLIC, digest, normal))
              .otherwise(_person(MALE_LATIN + FEMALE_LATIN, SURNAMES_LATIN, digest, normal)))
        .otherwise(_number(normal, digits))
    )


def surrogate_table(entities: DataFrame, key: str = KEY) -> DataFrame:
    """A surrogate for each distinct (kind, normal), none shared and none equal to a real entity.

    Entities whose surrogate collides draw again; the first of them by name keeps it.
    """
    entities = stored(entities.select("kind", "normal").distinct(), "entities")
    done, open_, draw = None, entities, 0
    while True:
        drawn = stored(open_.select("kind", "normal", _drawn(F.col("kind"), F.col("normal"), F.lit(draw), key).alias("surrogate")), "surrogates")
        taken = entities.select(F.col("normal").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("surrogate"))
        first = drawn.join(taken.distinct(), "surrogate", "left_anti").groupBy("surrogate").agg(
            F.min(F.struct("kind", "normal")).alias("owner")).select("owner.*", "surrogate")
        done = stored(first if done is None else done.unionByName(first), "surrogates")
        open_ = stored(drawn.select("kind", "normal").join(done, ["kind", "normal"], "left_anti"), "entities")
        draw += 1
        if open_.isEmpty():
            return done
        if draw == 64:
            raise ValueError("there are more entities of one format than surrogates for it")


def _shared_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate_table``, where a person of unknown gender is the one whose gender another document tells."""
    entities = stored(entities.select("kind", "normal").distinct(), "entities")
    told = entities.where("kind IN ('male', 'female')").groupBy("normal").agg(F.max("kind").alias("told"))
    same = stored(entities.where("kind = 'person'").join(told, "normal"), "people")
    drawn = surrogate_table(entities.join(same, ["kind", "normal"], "left_anti"), key)
    return drawn.unionByName(same.join(drawn.withColumnRenamed("kind", "told"), ["told", "normal"]).select("kind", "normal", "surrogate"))


def _in_format(kind: Column, entity: Column, normal: Column, surrogate: Column) -> Column:
    """Write a surrogate as this mention was written: with its separators, or its title and part of the name."""
    name = _untitled(entity)
    part = (
        F.when((name == normal) | (normal.startswith(F.concat(name, F.lit(" "))) & name.contains(" ")), surrogate)
        .when(normal.startswith(F.concat(name, F.lit(" "))), F.substring_index(surrogate, " ", 1))
        .otherwise(F.substring_index(surrogate, " ", -1)))
    digits = F.split(F.regexp_replace(surrogate, r"^\+", ""), "")
    symbols = F.split(entity, "")
    places = F.transform(symbols, lambda s, at: F.when(
        s.rlike(r"[A-Z0-9]"), F.length(F.regexp_replace(F.substring(entity, F.lit(1), at + 1), r"[^A-Z0-9]", ""))))
    shaped = F.array_join(F.transform(F.arrays_zip(symbols.alias("s"), places.alias("p")), lambda x: F.when(
        x["p"].isNotNull(), F.get(digits, x["p"] - 1)).otherwise(x["s"])), "")
    return (
        F.when(kind.isin("number", "account"), shaped)
        .when(kind.isin(*PEOPLE), F.concat(F.regexp_extract(entity, rf"^(?:{_TITLE}(?=\p{{Lu}}))?", 0), part))
        .otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, key: str = KEY) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``, and the column n_replaced.

    Found are e-mail and IP addresses, phone, card, account and social security numbers, names
    after a title, and these names or parts of them elsewhere in the same text.  Every row and every other column stays as it is, also where doc_id is null or
    repeated; a null text stays null.  An existing column n_replaced is replaced.
    """
    text_key = F.md5(F.col("text").cast("string"))
    mentions = (
        docs.where(F.col("text").rlike(_HINT))
        .select(text_key.alias("text_key"), "text", _people(F.col("text")).alias("people"))
        .select("text_key", "people", F.regexp_extract_all(
            "text", F.concat(F.lit("("), _entity_pattern(F.col("people")), F.lit(")")), F.lit(1)).alias("entities"))
        .select("text_key", F.posexplode(F.transform("entities", lambda entity: F.struct(
            entity.alias("entity"), _identity(entity, F.col("people")).alias("who")))).alias("at", "mention"))
        .select("text_key", "at", "mention.entity", "mention.who.kind", "mention.who.normal").distinct()
    )
    mentions = stored(mentions, "mentions")
    written = F.struct("at", _in_format(F.col("kind"), F.col("entity"), F.col("normal"), F.col("surrogate")).alias("written"))
    # read back from a table, so that Spark may broadcast it or split a text with very many copies
    by_text = stored(
        mentions.join(_shared_surrogates(mentions, key), ["kind", "normal"])
        .groupBy("text_key").agg(F.sort_array(F.collect_list(written)).alias("found")), "replacements")
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), text_key.alias("text_key"))
    text = F.col("row").getField("text")
    # only texts that hold an entity need the look-up; the others stay where they are
    if by_text.count() <= SENT_KEYS:
        keys = F.broadcast(by_text.select("text_key"))
        holders, others = (rows.join(keys, "text_key", how) for how in ("left_semi", "left_anti"))
    else:
        # every mention comes with an entity that the plain pattern finds
        found_any = F.coalesce(text.rlike(_HINT) & text.rlike(ENTITY), F.lit(False))
        holders, others = rows.where(found_any), rows.where(~found_any)
    pieces = F.zip_with(F.split(text, _entity_pattern(_people(text))), F.col("found.written"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    replaced = F.when(F.col("found").isNull(), text).otherwise(F.array_join(pieces, ""))
    # copies of a text share one set of surrogates
    return holders.join(by_text, "text_key", "left").select("row", replaced.alias("text"), F.coalesce(F.size("found"), F.lit(0)).alias("n_replaced")).unionByName(
        others.select("row", text.alias("text"), F.lit(0).alias("n_replaced"))
    ).select(*((F.col("text") if name == "text" else F.col("row").getField(name)).alias(name) for name in docs.columns if name != "n_replaced"), "n_replaced")


def replace_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"))
