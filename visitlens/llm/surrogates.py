"""Personal data replaced by keyed surrogates of the same kind.

Addresses, numbers, secrets and titled names are found by pattern, and the
names of a document also where they stand in it without a title. Each is
reduced to what identifies it, so that different spellings of one number or
one person's name get the same replacement, drawn from a keyed hash in the
same format: digits for digits, names of the same gender and script. Draws
that collide with another surrogate, or with data that occurs in the corpus,
are repeated until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import given, stored
from visitlens.sources.tables import read_table

# Titles that go before a name, by gender.
MEN = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"]
WOMEN = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"]

# Given names by gender and script; a draw that is taken is repeated as a double name.
GIVEN = {
    ("man", "latin"): "adam bruno carl david emil felix hugo ivan jonas karl leon martin noah oscar paul simon".split(),
    ("woman", "latin"): "alma berta clara diana emma flora greta helena irma julia karla laura maria nora olga sara".split(),
    ("man", "cyrillic"): "антон борис виктор глеб денис егор иван кирилл лев марк олег павел роман семён тимур юрий".split(),
    ("woman", "cyrillic"): "алла вера галина дарья елена жанна зоя инна лидия мария нина ольга раиса софия ульяна юлия".split(),
    ("man", "greek"): "άρης βασίλης γιώργος δήμος ηλίας θωμάς κώστας λουκάς μάρκος νίκος πάνος πέτρος σπύρος στέλιος τάσος φώτης".split(),
    ("woman", "greek"): "άννα βάσω γεωργία δανάη ελένη ζωή ηρώ κατερίνα λίνα μαρία νίκη όλγα ρένα σοφία τάνια φανή".split(),
}
# Sixteen syllables of each script, for family names.
SYLLABLES = {
    "latin": "ba de fi go hu ka le mi no pu ra se ti vo wa zi".split(),
    "cyrillic": "ба ве ги до жу за ки ле мо ну па ри со ту фа ши".split(),
    "greek": "βα γε δι ζο θυ κα λε μι νο πυ ρα σε τι φο χα ψι".split(),
}

_NAME = r"\p{Lu}[\p{L}'’-]*\p{Ll}(?<!['’]s)"  # without the ending of a genitive
_WORD = r"(?<![\p{L}\p{N}])\p{Lu}(?:[\p{L}'’-]*\p{L})?(?<!['’][sS])"  # what may be a name without a title
# Phone numbers without a country: an area code in brackets, a leading 0 (but no date), or groups of 3, 3 and 4 digits.
NATIONAL = [r"\([0-9]{2,5}\)[ -]?[0-9](?:[ -]?[0-9]){4,8}",
            r"(?![0-9]{2}[./-][0-9]{2}[./-][0-9]{4})0[0-9](?:[ ./-]?[0-9]){7,9}",
            r"[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}"]
_TITLE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(MEN + WOMEN, key=len, reverse=True))})\.? "
PATTERNS = {  # the first that fits the whole of a mention names its kind
    "email": r"[\p{L}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])",
    "address": r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[\p{N}])",
    "number": r"(?<![\p{L}\p{N}])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9](?:[ -]?[0-9]){12,18})(?![\p{L}\p{N}])",
    "phone": r"\+[0-9]{1,3}[ -]?(?:\([0-9]{1,4}\)[ -]?)?[0-9](?:[ -]?[0-9]){5,11}(?![0-9])"
             rf"|(?<![\p{{L}}\p{{N}}.,+-])(?:{'|'.join(NATIONAL)})(?![\p{{L}}\p{{N}}])",
    "person": rf"{_TITLE}{_NAME}(?: {_NAME})?",
}
ANY = "|".join(PATTERNS.values())
# Every mention of any pattern holds one of these; a text without them is quickly ruled out.
_HINT = rf"@|\+[0-9]|[0-9][ ./-]?[0-9][ ./-]?[0-9]|[0-9a-fA-F]{{32}}|{_TITLE}"


def _kind(mention: Column) -> Column:
    return F.coalesce(*(F.when(F.regexp_extract(mention, f"^(?:{p.replace(_TITLE, _TITLE.lstrip())})$", 0) != "", F.lit(k))
                        for k, p in PATTERNS.items()))


def _units(kind: Column, mention: Column) -> Column:
    """What a mention is made of: ``kind, id`` of the number, address, or each name behind it."""
    one = lambda k, v: F.array(F.struct(k.alias("kind"), v.alias("id")))
    words = F.split(F.lower(F.regexp_replace(mention, f"^{_TITLE}", "")), " ")
    title = F.regexp_extract(mention, r"^[^ .]+", 0)
    gender = F.when(title.isin(MEN), F.lit("man")).otherwise(F.lit("woman"))
    family = one(F.lit("family"), F.element_at(words, -1))
    names = F.when(F.size(words) == 2, F.concat(one(gender, F.element_at(words, 1)), family)).otherwise(family)
    digits = F.regexp_replace(F.regexp_replace(mention, r"^\+[0-9]{1,3}(?=[ (-])", ""), "[^0-9]", "")
    return (F.when(kind == "person", names).when(kind.isin("phone", "number"), one(kind, digits))
            .otherwise(one(kind, F.lower(mention))))


def _script(text: Column) -> Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic")).when(text.rlike(r"\p{IsGreek}"), F.lit("greek")).otherwise(F.lit("latin"))


def _draw(kind: Column, own: Column, secret: str, attempt: int) -> Column:
    """The surrogate of a unit at this attempt, in the unit's own reduced form."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(secret), kind, own, F.lit(str(attempt))), 512)
    byte = lambda k: F.conv(F.substring(stream, F.pmod(k, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda letters, k: F.substring(F.lit(letters), byte(k) % len(letters) + 1, F.lit(1))
    like = lambda text: F.array_join(F.transform(F.split(text, ""), lambda c, k: F.when(c.rlike("[0-9]"), pick("0123456789", k))
                                                 .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", k)).otherwise(c)), "")
    numbers = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: (byte(k) % 254 + 1).cast("string")), ".")
    more = max(0, attempt - 7)  # a format may have fewer members than the corpus: grow it at last
    rest = F.lit("") if not more else F.array_join(F.transform(F.sequence(F.lit(40), F.lit(39 + more)), lambda k: pick("0123456789", k)), "")

    def named(tables: dict[str, list[str]], count: int, between: str) -> Column:
        parts = lambda words: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.get(
            F.array(*map(F.lit, words)), byte(k) % 16)), between)
        return F.coalesce(*(F.when(_script(own) == s, parts(w)) for s, w in tables.items()))

    first = lambda gender: named({s: w for (g, s), w in GIVEN.items() if g == gender}, attempt + 1, "-")
    return (F.when(kind == "man", first("man")).when(kind == "woman", first("woman"))
            .when(kind == "family", named(SYLLABLES, 3 + attempt // 2, ""))
            .when(kind == "secret", F.substring(stream, F.lit(1), F.char_length(own)))
            .when(kind == "address", numbers)
            .when(kind == "email", F.concat(like(F.regexp_replace(own, r"\.[^.@]+$", "")), rest, F.lit(".example")))
            .otherwise(F.concat(like(own), rest)))


def distinct_surrogates(units: DataFrame, secret: str) -> DataFrame:
    """``kind, id, surrogate`` of each of the distinct ``units(kind, id)``; no two of a kind are equal, or equal an id."""
    done, left, attempt = None, units, 0
    tasks = units.sparkSession.sparkContext.defaultParallelism  # units are small, but drawing is slow
    while done is None or not left.isEmpty():
        drawn = left.repartition(tasks, "id").withColumn("surrogate", _draw(F.col("kind"), F.col("id"), secret, attempt))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("id").alias("id"))
        taken = units.select("kind", F.col("id").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        new = stored(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "id", "surrogate"), "surrogates")
        done = new if done is None else done.union(new)
        left, attempt = stored(left.join(new, ["kind", "id"], "left_anti"), "surrogates-left"), attempt + 1
    return done


def _written(mention: Column, kind: Column, found: Column) -> Column:
    """The surrogates ``found`` of a mention's units, in the mention's own spelling."""
    one = F.get(found, F.lit(0))
    country = F.regexp_extract(mention, r"^\+[0-9]{1,3}(?=[ (-])", 0)
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    step = lambda done, c: F.when(c.rlike("[0-9]"), F.struct(
        F.concat(done["text"], F.substring(one, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next")))
    letters = F.split(F.substring(mention, F.char_length(country) + 1, F.char_length(mention)), "")
    digits = F.aggregate(letters, start, step, lambda done: F.concat(
        country, done["text"], F.substring(one, done["next"], F.char_length(one))))
    names = F.concat(F.regexp_extract(mention, f"^{_TITLE}", 0), F.array_join(F.transform(found, lambda n: F.array_join(
        F.transform(F.split(n, "-"), F.initcap), "-")), " "))
    return (F.when(kind == "person", names).when(kind.isin("phone", "number"), digits)
            .when(mention == F.upper(mention), F.upper(one)).otherwise(one))


def _untitled(text: Column, names: Column) -> Column:
    """``text, replaced``: a text in which the words that are ``names(id, surrogate)`` are replaced, and their number."""
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    place = lambda w: F.array_position(F.transform(names, lambda n: n["id"]), F.lower(w)).cast("int")
    new = lambda w, at: F.when(at > 0, given(F.get(names, at - 1)["surrogate"], lambda n: F.when(
        w == F.upper(w), F.upper(n)).otherwise(F.array_join(F.transform(F.split(n, "-"), F.initcap), "-"))))
    return given(F.transform(words, lambda w: F.struct(w.alias("old"), given(place(w), lambda at: new(w, at)).alias("new"))), lambda found: F.struct(
        F.array_join(F.zip_with(F.split(text, _WORD, -1), found, lambda a, b: F.concat(a, F.coalesce(b["new"], b["old"], F.lit("")))), "").alias("text"),
        F.size(F.filter(found, lambda x: x["new"].isNotNull())).alias("replaced")))


def with_surrogates(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``doc, replaced``: each row of ``docs`` as a struct, personal data in ``text`` replaced, and the number of replacements.

    The same ``secret`` and corpus give the same surrogates. Texts without
    personal data, empty and NULL ones stay as they are.
    """
    mentions = F.when(F.col(text).rlike(_HINT), F.regexp_extract_all(F.col(text), F.lit(ANY), 0))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), F.coalesce(
        mentions, F.array().cast("array<string>")).alias("mentions")), "mentions")
    found = rows.select("row", F.posexplode("mentions").alias("at", "mention"))
    spellings = found.select("mention").distinct().withColumn("kind", _kind(F.col("mention")))
    parts = stored(spellings.select("mention", F.col("kind").alias("sort"), F.posexplode(_units(F.col("kind"), F.col("mention"))).alias("part", "unit"))
                   .select("mention", "sort", "part", "unit.*"), "mention-units")
    known = distinct_surrogates(parts.select("kind", "id").distinct(), secret)
    new = parts.join(known, ["kind", "id"]).groupBy("mention", "sort").agg(
        F.array_sort(F.collect_list(F.struct("part", "surrogate", "id"))).alias("found"))
    new = stored(new.select("mention", _written(F.col("mention"), F.col("sort"), F.col("found.surrogate")).alias("new"), F.when(
        F.col("sort") == "person", F.transform("found", lambda n: F.struct(n["id"], n["surrogate"]))).alias("names")), "new-mentions")
    by_row = found.join(new, "mention").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", "new"))).alias("new"), F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"))
    changed = rows.where(F.size("mentions") > 0).join(by_row, "row").select("doc", F.col("new.new").alias("new"), "names")
    between = F.transform(F.split(F.col(f"doc.{text}"), ANY, -1), lambda part: F.when(
        F.size("names") > 0, _untitled(part, F.col("names"))).otherwise(F.struct(part.alias("text"), F.lit(0).alias("replaced"))))
    whole = lambda parts: F.struct(
        F.array_join(F.zip_with(parts, F.col("new"), lambda a, b: F.concat(a["text"], F.coalesce(b, F.lit("")))), "").alias("text"),
        F.aggregate(parts, F.size("new"), lambda n, part: n + part["replaced"]).alias("replaced"))
    written = changed.select("doc", F.explode(F.array(given(between, whole))).alias("new"))  # computed once
    return (written.select(F.col("doc").withField(text, F.col("new.text")).alias("doc"), "new.replaced")
            .union(rows.where(F.size("mentions") == 0).select("doc", F.lit(0))))


def private_documents(spark: SparkSession, data_dir: str, secret: str = "replace this key in production") -> DataFrame:
    """All documents with surrogates for personal data: ``doc_id, text, replaced``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, secret).select("doc.doc_id", "doc.text", "replaced")
