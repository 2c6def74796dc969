"""Replace personal data and secrets by made-up values of the same kind.

Every detected entity gets a surrogate drawn from a keyed hash, so one entity has one surrogate in the
whole corpus, and without the key nobody can lead it back.  Surrogates keep the type and format: digits
stay where digits were, card checksums stay as valid as they were, names keep script and gender.  Given
names and surnames have surrogates of their own, so full and short forms of a name still belong together.
Names are found after a title, and then everywhere in the same text; a text that gives a person no title keeps
the name.  All surrogates of a type are checked for collisions with each other and with the entities found, and
an entity whose surrogate is taken draws again.
Only DataFrame functions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .work import table, written

KEY_SETTING = "spark.seqyard.surrogateKey"

OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
MALE, FEMALE = "(?:Mr|Herr|Señor|г-н)", "(?:Mrs|Ms|Miss|Mme|Frau|Señora|г-жа)"
ANYONE = "(?:Dr|Prof|Professor|Doctor|Dra|д-р)"
WITHIN = r"['-](?!s?(?!\p{L}))"  # without a closing 's
LETTERS = rf"(?:\p{{L}}|{WITHIN})(?:\p{{L}}++|{WITHIN})*+"  # possessive, so a name of any length is matched in a loop
NAME = rf"\.? \p{{Lu}}{LETTERS}(?: \p{{Lu}}{LETTERS})?"
ADDRESS = rf"(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
ON = f"(?! {ADDRESS})"  # a number in groups ends before an address
# How each kind of entity is written.  Of kinds that match at one place, the first counts.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![A-Za-z0-9])(?:(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,})(?![A-Za-z0-9])",
    "address": rf"(?<![0-9.]){ADDRESS}",
    "account": rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?:{ON} ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])",
    "card": rf"(?<![A-Za-z0-9+-])[0-9](?:{ON}[ -]?[0-9]){{12,18}}(?![A-Za-z0-9])",
    "phone": rf"(?<![A-Za-z0-9])(?:\+[0-9]{{1,3}}[ .-]?[0-9](?:[ .-][0-9]{{2}}){{4}}(?!\.[0-9])|\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:{ON}[ .-]?[0-9]{{2,4}}){{2,4}}"
             r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![A-Za-z0-9])",
    "social": r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])",
    "man": rf"(?<!\p{{L}}){MALE}{NAME}",
    "woman": rf"(?<!\p{{L}}){FEMALE}{NAME}",
    "person": rf"(?<!\p{{L}}){ANYONE}{NAME}",
}
ANY = "|".join(KINDS.values())
TITLED = f"{KINDS['man']}|{KINDS['woman']}|{KINDS['person']}"
TITLE = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}|{ANYONE})\.? \p{{Lu}}"
NAMED = ("man", "woman", "person")
# Country code of a phone number: set apart from the rest, or the 1 before ten digits.
COUNTRY = r"^\+(?:[0-9]{1,3}(?=[ .(-])|1(?=[0-9]{10}$))"
KEY_STARTS = ("AKIA", "gho_", "ghp_", "ghr_", "ghs_", "ghu_", "sk-")
DIGITS = ("card", "phone", "social")


def hinted(text: Column) -> Column:
    """Whether something stands in the text without which no kind can match.  Quick, and false for most texts."""
    out = text.rlike("[@0-9]")
    for start in KEY_STARTS:
        out = out | text.contains(start)
    return out | text.rlike(TITLE)


def kind_of(mention: Column) -> Column:
    """Kind of a mention.  One that looks like nothing without the text around it keeps its digits' format."""
    out = F.when(mention.rlike(f"^(?:{KINDS['email']})$"), "email")
    for kind, pattern in list(KINDS.items())[1:]:
        out = out.when(mention.rlike(f"^(?:{pattern})$"), kind)
    return out.when(mention.rlike(r"^\p{Lu}[\p{L}' -]*$"), "name").when(mention.rlike("[A-Za-z]"), "account").otherwise("phone")


def words_of(titled: Column) -> Column:
    """The name after a title, in words."""
    return F.split(F.regexp_replace(titled, r"^\S+ ", ""), " ")


def given_names(mentions: Column) -> Column:
    """Given names among ``mentions``, each with the gender of its title."""
    full = F.filter(mentions, lambda m: m.rlike(f"^(?:{KINDS['man']}|{KINDS['woman']})$") & (F.size(words_of(m)) > 1))
    return F.array_distinct(F.transform(full, lambda m: F.struct(
        F.when(m.rlike(f"^{MALE}\\.? "), "man").otherwise("woman").alias("kind"), F.lower(words_of(m)[0]).alias("who"))))


def with_names(mentions: Column) -> Column:
    """Pattern of all kinds and of the names in ``mentions``, whole or in part, without their titles."""
    names = F.flatten(F.transform(F.filter(mentions, lambda m: m.rlike(f"^(?:{TITLED})$")), lambda m: F.concat(
        F.array(F.array_join(words_of(m), " ")), words_of(m))))
    again = F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|")  # longer ones first
    return F.when(again != "", F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), again, F.lit(r")(?!\p{L})"))).otherwise(ANY)


def entities(kind: Column, mention: Column, given: Column) -> Column:
    """Kind and identity of what a mention names: words of a name count on their own."""
    words = F.when(kind == "name", F.split(mention, " ")).otherwise(words_of(mention))

    def part(word: Column, i: Column) -> Column:
        known = F.get(F.filter(given, lambda g: g["who"] == F.lower(word)), F.lit(0))["kind"]
        first = F.when(kind.isin("name", "person"), F.coalesce(known, F.lit("person"))).otherwise(kind)
        alone = F.when(kind == "name", known)
        role = F.when(F.size(words) == 1, alone).when(i == 0, first)
        return F.struct(F.coalesce(role, F.lit("surname")).alias("kind"), F.lower(word).alias("who"))
    return F.when(kind.isin(*NAMED, "name"), F.transform(words, part)).otherwise(
        F.array(F.struct(kind.alias("kind"), identity(kind, mention).alias("who"))))


def identity(kind: Column, mention: Column) -> Column:
    """What stays the same when an entity is written in another way."""
    digits = F.regexp_replace(F.when(kind == "phone", F.regexp_replace(mention, COUNTRY, "")).otherwise(mention), "[^0-9]", "")
    return (F.when(kind.isin(*DIGITS), digits)
            .when(kind == "email", F.lower(mention)).when(kind == "account", F.replace(mention, F.lit(" "), F.lit("")))
            .otherwise(mention))


def hex_of(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits from a keyed hash (HMAC's nested form)."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(f"inner {key}"), *[p.cast("string") for p in parts]), 256)
    return F.sha2(F.concat(F.lit(f"outer {key}"), inner), 256)


def digits_of(hexed: Column) -> Column:
    return F.translate(hexed, "abcdef", "718293")


def syllables(hexed: Column, start: int, count: int, cyrillic: Column) -> Column:
    """A pronounceable word, capitalised, in Latin or Cyrillic letters."""
    consonants = F.translate(hexed, "0123456789abcdef", "bdfgklmnprstvzbd")
    vowels = F.translate(hexed, "0123456789abcdef", "aeiouaeiouaeioua")
    latin = F.initcap(F.concat(*[x for i in range(start, start + 2 * count, 2)
                                 for x in (F.substring(consonants, i, 1), F.substring(vowels, i + 1, 1))]))
    return F.when(cyrillic, F.translate(latin, "bdfgklmnprstvzaeiouBDFGKLMNPRSTVZ", "бдфгклмнпрствзаеиоуБДФГКЛМНПРСТВЗ")).otherwise(latin)


def checksum(digits: Column) -> Column:
    """Luhn sum of all digits modulo 10; 0 for a valid card number."""
    weighed = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10


def surrogate(key: str, kind: Column, who: Column, attempt: Column) -> Column:
    """A candidate for one entity; another attempt gives another one."""
    hexed = hex_of(key, kind, who, attempt)
    digits = F.substring(F.concat(digits_of(hexed), digits_of(F.reverse(hexed))), F.lit(1), F.length(who))
    # The first digit stays: it tells the issuer of a card and is never 0 in many numbers.
    numbers = F.concat(F.substring(who, 1, 1), F.substring(digits, F.lit(2), F.length(who)))
    body = F.substring(numbers, F.lit(1), F.length(who) - 1)
    last = F.pmod(checksum(who) - checksum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    address = F.concat_ws(".", *[(F.conv(F.substring(hexed, i, 4), 16, 10).cast("int") % n + low).cast("string")
                                 for i, n, low in ((1, 223, 1), (5, 256, 0), (9, 256, 0), (13, 254, 1))])
    cyrillic = who.rlike(r"\p{IsCyrillic}")
    name = F.when(kind == "surname", syllables(hexed, 1, 5, cyrillic)).otherwise(F.concat(
        syllables(hexed, 1, 4, cyrillic), F.when(kind == "man", F.when(cyrillic, "н").otherwise("n"))
        .when(kind == "person", F.when(cyrillic, "и").otherwise("i")).otherwise(F.when(cyrillic, "на").otherwise("na"))))
    email = F.concat(F.lower(syllables(hexed, 1, 4, who.rlike(r"^\p{IsCyrillic}"))), F.lit("."), F.substring(digits_of(hexed), 9, 4),
                     F.lit("@example."), F.substring_index(who, ".", -1))
    prefix = F.regexp_extract(who, "^(?:AKIA|gh[pousr]_|sk-)?", 0)
    hexed = F.concat(prefix, F.rpad(hexed, F.greatest(F.length(who) - F.length(prefix), F.lit(1)), F.reverse(hexed)))
    secret = F.when(who.rlike("[A-Z]") & ~who.rlike("[a-z]"), F.upper(hexed)).otherwise(hexed)
    account = F.concat(F.substring(who, 1, 2), F.rpad(digits_of(hex_of(key, kind, who, attempt)), F.length(who) - 2, "0"))
    return (F.when(kind == "card", F.concat(body, last)).when(kind.isin(*DIGITS), numbers).when(kind == "email", email)
            .when(kind == "address", address).when(kind.isin(*NAMED, "surname"), name).when(kind == "account", account).otherwise(secret))


def written_as(mention: Column, kind: Column, value: Column) -> Column:
    """``value`` in the format of ``mention``: separators, title and spacing stay."""
    code = F.when(kind == "phone", F.regexp_extract(mention, COUNTRY, 0)).otherwise("")
    start = F.struct(code.alias("s"), F.lit(1).alias("i"))
    filled = F.aggregate(F.split(F.substring(mention, F.length(code) + 1, F.length(mention)), ""), start, lambda a, c: F.when(
        c.rlike("[A-Z0-9]"), F.struct(F.concat(a["s"], F.substring(value, a["i"], F.lit(1))).alias("s"), (a["i"] + 1).alias("i")))
        .otherwise(F.struct(F.concat(a["s"], c).alias("s"), a["i"].alias("i"))), lambda a: a["s"])
    titled = F.concat(F.regexp_extract(mention, r"^\S+ ", 0), value)
    return F.when(kind.isin(*DIGITS, "account"), filled).when(kind.isin(*NAMED), titled).otherwise(value)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each row of ``entities`` (``kind``, ``who``), different from all others of its kind and from all entities."""
    drawn = written(entities.withColumn("attempt", F.lit(0)).withColumn(
        "value", surrogate(key, F.col("kind"), F.col("who"), F.col("attempt"))), "surrogates")
    while True:
        shared = (drawn.groupBy("kind", "value").agg(F.min("who").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
        real = drawn.select("kind", F.lower("value").alias("who"), "value").join(drawn.select("kind", F.lower("who").alias("who")).distinct(), ["kind", "who"])
        taken = written(shared.union(real.select("kind", "value", F.lit("").alias("owner"))).groupBy("kind", "value").agg(F.min("owner").alias("owner")), "taken")
        if taken.isEmpty():
            return drawn
        again = F.col("owner").isNotNull() & (F.col("who") != F.col("owner"))
        drawn = written(drawn.join(taken, ["kind", "value"], "left")
                        .withColumn("attempt", F.when(again, F.col("attempt") + 1).otherwise(F.col("attempt")))
                        .withColumn("value", F.when(again, surrogate(key, F.col("kind"), F.col("who"), F.col("attempt")))
                                    .otherwise(F.col("value"))).drop("owner"), "surrogates")


def with_surrogates(docs: DataFrame, text: str = "text", key: str | None = None) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced, and ``n_replaced`` added.

    The same key gives the same surrogates in every run.  Without one, the Spark setting
    ``spark.seqyard.surrogateKey`` counts, or a random key that is then forgotten.  Null texts stay
    null.  Repeated rows stay alike.  An existing ``n_replaced`` is replaced.  Every row comes back, and a text or
    a name may have any length.  One number has one surrogate with and without its country code, which stays.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = docs.withColumn("n_replaced", F.lit(0))
    has = F.coalesce(F.when(hinted(F.col(text)), F.col(text).rlike(ANY)), F.lit(False))
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    hit = docs.where(has).withColumns({"_text": F.xxhash64(text), "_mentions": found})
    hit = hit.withColumns({"_given": given_names(F.col("_mentions")), "_pattern": with_names(F.col("_mentions"))})
    hit = hit.withColumn("_mentions", F.when(F.col("_pattern") == ANY, F.col("_mentions")).otherwise(
        F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))))
    mentions = hit.select("_text", "_given", F.explode("_mentions").alias("mention")).distinct()
    mentions = mentions.withColumn("as", kind_of(F.col("mention")))
    mentions = written(mentions.select("_text", "mention", "as", F.posexplode(entities(F.col("as"), F.col("mention"), F.col("_given")))
                                       .alias("i", "part")).select("_text", "mention", "as", "i", "part.*"), "mentions")
    known = distinct_surrogates(mentions.select("kind", "who").distinct(), key)
    whole = mentions.join(known, ["kind", "who"]).groupBy("_text", "mention", "as").agg(
        F.sort_array(F.collect_list(F.struct("i", "value"))).alias("parts"))
    pairs = whole.select("_text", F.struct("mention", written_as(
        F.col("mention"), F.col("as"), F.array_join(F.col("parts.value"), " "))).alias("pair"))
    by_text = written(pairs.groupBy("_text").agg(F.map_from_entries(F.collect_list("pair")).alias("_new")), "by_text")
    gaps = F.split(F.col(text), F.col("_pattern"), -1)
    unknown = F.raise_error(F.lit("an entity has no surrogate")).cast("string")
    filled = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.when(i < F.size("_mentions"), F.coalesce(
        F.col("_new")[F.get("_mentions", i)], unknown)).otherwise(""))), "")
    replaced = hit.join(by_text, "_text", "left").withColumns({text: filled, "n_replaced": F.size("_mentions")})
    return docs.where(~has).unionByName(replaced.select(*docs.columns))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return with_surrogates(spark.read.parquet(table(tables_dir, "documents")).select("doc_id", "text"))
