"""Replace personal data by surrogates of the same kind and shape.

Each detected value gets a replacement from a keyed hash of its plain form, so all
mentions of one value, however spaced or cased, turn into one surrogate, and
nobody without the key can tell which. Digits stay digits in their places, mail
addresses keep their shared domains, and names match the title's gender and the
name's script. A title tells that a name follows; once it is known, every mention of
that surname in the document is replaced, with or without the given name and title.
Before any text is rewritten, all surrogates are checked against
each other and against the real values; those that clash are drawn anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.spans import SPAN, apart, match_spans, replace_spans
from fraudlens.llm.text import let
from fraudlens.session import cut_lineage

MOST_ATTEMPTS = 100
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MALE = r"Mr|Herr|Monsieur|Señor|Sr|Господин|г-н"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа"
# Kind: pattern and a quicker hint. Earlier kinds win where two begin together.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", "@"),
    "address": (rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)", r"\d\.\d"),
    "phone": (r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])", r"\d{3}[ .-]\d{3}"),
    "social": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", r"\d-\d\d-\d"),
    "account": (r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", r"\d[\d -]{11}\d"),
    "name": (rf"(?<![\p{{L}}\d])(?:{MALE}|{FEMALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?", rf"(?:{MALE}|{FEMALE})\.? \p{{Lu}}"),
}
# Given names and surname syllables by script: invented stand-ins, no person's data.
GIVEN = {
    ("latin", "m"): "Adam Anton Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Noah Oscar Paul Simon",
    ("latin", "f"): "Ada Anna Clara Diana Elena Emma Eva Flora Irene Julia Laura Lena Maria Nora Olga Sara",
    ("cyrillic", "m"): "Антон Борис Вадим Глеб Денис Иван Игорь Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
    ("cyrillic", "f"): "Алла Анна Вера Галина Дарья Елена Жанна Инна Ирина Лидия Мария Нина Ольга Раиса Софья Юлия",
}
SYLLABLES = {
    "latin": "ba do fe gi ka lo ma ne pi ra so ta ve wi zo lu",
    "cyrillic": "ба до фе ги ка ло ма не пи ра со та ве ви зо лу",
}


def name_spans(text: Column) -> Column:
    """Every mention of the people whom a title names anywhere in the text; values are gender, given name if any, and surname."""
    pattern, hint = PATTERNS["name"]
    titled = F.transform(match_spans(text, "name", pattern, hint), lambda s: s["value"])

    def mentions(titled: Column) -> Column:
        names = F.transform(titled, lambda t: F.regexp_replace(t, r"^\S+ ", ""))
        given = F.array_distinct(F.filter(F.transform(names, lambda n: F.substring_index(n, " ", 1)),
                                          lambda g: F.exists(names, lambda n: n.startswith(F.concat(g, F.lit(" "))))))
        surnames = F.array_distinct(F.transform(names, lambda n: F.substring_index(n, " ", -1)))
        first = F.when(F.size(given) > 0, F.concat(F.lit("(?:(?:"), F.array_join(given, "|"), F.lit(") )?"))).otherwise("")
        known = F.concat(F.lit(r"(?<![\p{L}\d])"), first, F.lit("(?:"), F.array_join(surnames, "|"), F.lit(r")(?![\p{L}\d])"))

        def gender(name: Column) -> Column:
            own = F.filter(titled, lambda t: t.endswith(F.concat(F.lit(" "), name)))
            return F.when(F.coalesce(F.get(own, 0), F.lit("")).rlike(f"^({FEMALE})[. ]"), "f").otherwise("m")

        return F.transform(match_spans(text, "name", known), lambda s: s.withField(
            "value", F.concat(gender(s["value"]), F.lit(" "), s["value"])))

    return let(titled, lambda t: F.when(F.size(t) > 0, mentions(t)).otherwise(F.array().cast(SPAN)))


def personal_spans(text: Column) -> Column:
    """Spans of all kinds of personal data in a text, by start; they don't overlap."""
    found = F.concat(*[match_spans(text, kind, pattern, hint) for kind, (pattern, hint) in PATTERNS.items() if kind != "name"],
                     name_spans(text))
    place = lambda s: F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), s["kind"])
    keyed = F.transform(found, lambda s: F.struct(s["start"].alias("a"), place(s).alias("k"), s.alias("s")))
    return apart(F.transform(F.array_sort(keyed), lambda x: x["s"]))


COUNTRY = r"^\+\d{1,3}[ .-]?"


def plain_form(kind: Column, value: Column) -> Column:
    """What all mentions of one value share: digits (of a phone number without the country's), lower case, or gender and name."""
    return (
        F.when(kind == "phone", F.regexp_replace(F.regexp_replace(value, COUNTRY, ""), r"\D", ""))
        .when(kind.isin("social", "account"), F.regexp_replace(value, r"\D", ""))
        .when(kind == "name", value)
        .otherwise(F.lower(value))
    )


def _nibbles(digest: Column) -> Column:
    """Numbers from 0 to 255 of a hex digest."""
    return F.transform(F.sequence(F.lit(0), F.lit(31)),
                       lambda i: F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int"))


def _letters(digest: Column, length: int) -> Column:
    return F.translate(F.substring(digest, 1, length), "0123456789abcdef", "abcdefghijklmnop")


def surrogate(kind: Column, plain: Column, key: str, attempt: Column) -> Column:
    """Surrogate of a plain form, itself a plain form of the same kind.

    Surnames are entities of their own. A name with a given name gets another given
    name here and keeps its surname, which is replaced afterwards like all its
    mentions.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt), 256)
    domain = F.sha2(F.concat_ws("|", F.lit(key), F.lit("domain"), F.substring_index(plain, "@", -1)), 256)
    numbers = _nibbles(digest)
    digits = F.concat(F.substring(plain, 1, 1), F.array_join(
        F.transform(F.slice(numbers, 1, F.greatest(F.length(plain) - 1, F.lit(0))), lambda n: n % 10), ""))
    octets = F.array_join(F.transform(F.slice(numbers, 1, 4), lambda n: n % 254 + 1), ".")
    script = lambda table: F.when(plain.rlike(r"\p{IsCyrillic}"), table("cyrillic")).otherwise(table("latin"))
    pick = lambda words, n: F.get(F.split(F.lit(words), " "), n % 16)
    given = script(lambda s: F.when(plain.startswith("f"), pick(GIVEN[s, "f"], F.get(numbers, 0))).otherwise(
        pick(GIVEN[s, "m"], F.get(numbers, 0))))
    made_up = F.initcap(script(lambda s: F.concat(*[pick(SYLLABLES[s], F.get(numbers, k)) for k in range(1, 7)])))
    # Few given names are listed, so later attempts make some up.
    given = F.when(attempt > 3, F.substring(made_up, 1, 8)).otherwise(given)
    return (
        F.when(kind == "email", F.concat(_letters(digest, 12), F.lit("@"), _letters(domain, 8), F.lit(".example")))
        .when(kind == "address", octets)
        .when(kind == "surname", made_up)
        .when(kind == "name", F.concat(F.substring(plain, 1, 2), given, F.lit(" "), F.substring_index(plain, " ", -1)))
        .otherwise(digits)
    )


def shaped(kind: Column, value: Column, new: Column) -> Column:
    """The surrogate written like the value it replaces, with its separators and its country's number."""
    country = F.when(kind == "phone", F.regexp_extract(value, COUNTRY, 0)).otherwise("")
    value = F.substring(value, F.length(country) + 1, F.length(value))
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))
    digits = F.aggregate(F.split(value, ""), start, lambda a, c: F.when(
        c.rlike("[0-9]"), F.struct((a["at"] + 1).alias("at"), F.concat(a["out"], F.substring(new, a["at"], F.lit(1))).alias("out"))
    ).otherwise(F.struct(a["at"].alias("at"), F.concat(a["out"], c).alias("out"))), lambda a: a["out"])
    return F.when(kind.isin("phone", "social", "account"), F.concat(country, digits)).otherwise(new)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``plain`` and ``new`` of every distinct entity, no two of a kind alike and none a real value.

    Raises an error if there are about as many real values of a shape as it allows,
    so that no free surrogates are found.
    """
    drawn = entities.select("kind", "plain").distinct().withColumn("attempt", F.lit(0))
    for _ in range(MOST_ATTEMPTS):
        drawn = cut_lineage(drawn.withColumn("new", surrogate(F.col("kind"), F.col("plain"), key, F.col("attempt"))))
        first = drawn.groupBy("kind", "new").agg(F.min("plain").alias("_first"), F.count(F.lit(1)).alias("_n"))
        twice = first.where("_n > 1").select("kind", "new", "_first")
        real = drawn.select("kind", F.col("plain").alias("new")).join(drawn.select("kind", "new"), ["kind", "new"], "left_semi")
        clash = twice.unionByName(real.withColumn("_first", F.lit(None).cast("string"))).groupBy("kind", "new").agg(
            F.when(F.count(F.lit(1)) == F.count("_first"), F.max("_first")).alias("_keeps"))
        clash = cut_lineage(clash)
        if clash.isEmpty():
            return drawn.drop("attempt")
        again = F.col("_hit") & ~F.col("plain").eqNullSafe(F.col("_keeps"))
        drawn = drawn.join(clash.withColumn("_hit", F.lit(True)), ["kind", "new"], "left").select(
            "kind", "plain", (F.col("attempt") + F.coalesce(again.cast("int"), F.lit(0))).alias("attempt"))
    raise RuntimeError(f"No distinct surrogates found in {MOST_ATTEMPTS} attempts.")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Documents with all personal data in ``text`` replaced, and ``n_replaced``, the number of values.

    Texts without personal data, null and empty ones among them, stay as they
    are, and so do all other columns. Repeated rows stay and are rewritten
    alike. ``key`` must be secret: who has it can tell which surrogate stands for a
    guessed value.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    row = F.xxhash64("doc_id", "text")
    found = docs.select(row.alias("row"), personal_spans(F.coalesce("text", F.lit(""))).alias("spans")).where(F.size("spans") > 0)
    found = found.select("row", F.explode("spans").alias("s")).select("row", "s.*").distinct()
    found = cut_lineage(found.withColumn("plain", plain_form(F.col("kind"), F.col("value"))))
    is_name, surname = F.col("kind") == "name", F.substring_index("plain", " ", -1)
    entities = found.where(~is_name | F.col("plain").rlike("^. .* ")).select("kind", "plain").unionByName(
        found.where(is_name).select(F.lit("surname").alias("kind"), surname.alias("plain")))
    new = cut_lineage(distinct_surrogates(entities, key))
    families = new.where("kind = 'surname'").select(F.col("plain").alias("_surname"), F.col("new").alias("_family"))
    named = found.join(new, ["kind", "plain"], "left").join(families, is_name & (surname == F.col("_surname")), "left")
    given = F.regexp_extract("new", "^. (.* )", 1)
    named = named.withColumn("new", F.when(is_name, F.concat(F.coalesce(given, F.lit("")), "_family")).otherwise(F.col("new")))
    put = F.struct("start", "end", shaped(F.col("kind"), F.col("value"), F.col("new")).alias("put"))
    puts = named.groupBy(F.col("row").alias("_replaced_row")).agg(F.array_sort(F.collect_list(put)).alias("_puts"))
    # Merged at any size: the number of texts with personal data has no bound.
    joined = docs.join(puts.hint("merge"), row == F.col("_replaced_row"), "left")
    text = F.when(F.col("_puts").isNull(), F.col("text")).otherwise(
        replace_spans(F.col("text"), F.col("_puts"), lambda s: s["put"]))
    return joined.withColumns({"text": text, "n_replaced": F.coalesce(F.size("_puts"), F.lit(0))}).drop("_replaced_row", "_puts")
