"""Find secrets in texts: known shapes, and strings that only a random generator writes.

Known shapes are assignments to a secret's name, access keys and long hex runs.
Other long strings that mix letters and digits are put to three tests of
randomness under their likely encoding (hex, base32, alphanumeric or base64):
chi-squared for even use of the alphabet, runs above and below its middle, and
serial correlation. For random strings the combined p-value is spread evenly
between 0 and 1; for names, paths and words it is near 0. Over the whole corpus
and for each length class apart, the even upper half of the p-values tells how
many strings are random. All strings above a low p-value are accepted, and
the bar only rises where clearly more than a given share of them isn't random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.spans import match_spans, overlaps, replace_spans
from fraudlens.llm.text import let
from fraudlens.session import cut_lineage

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
BINS = 20
FALSE_SHARE = 0.1
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "alnum": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}


def known_spans(text: Column) -> Column:
    """Spans of the known shapes, by start, then by kind in the order of ``KINDS``."""
    value = lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6
    found = F.concat(
        match_spans(text, "assign", ASSIGNED, "(?i)passw|secret|token|api_?key", value),
        match_spans(text, "access", "AKIA[A-Z0-9]{16,}"),
        match_spans(text, "hex", "[0-9a-f]{24,}"),
    )
    return in_order(found)


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind in the order of ``KINDS``."""
    place = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), place(s).alias("k"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda x: x["s"])


def _normal_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, to three digits, by a logistic curve."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(value: Column) -> Column:
    """Combined p-value of the three tests under the narrowest alphabet that holds the string."""
    alphabet = (
        F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), ALPHABETS["hex"])
        .when(value.rlike("^[A-Z2-7]+$"), ALPHABETS["base32"])
        .when(value.rlike("^[0-9A-Za-z]+$"), ALPHABETS["alnum"])
        .otherwise(ALPHABETS["base64"])
    )

    def tested(x: Column) -> Column:
        s, letters, codes = x["s"], x["letters"], x["codes"]
        n, k = F.length(s).cast("double"), F.length(letters).cast("double")
        counts = F.transform(F.array_distinct(codes), lambda c: F.size(F.filter(codes, lambda d: d == c)))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
        df = k - 1
        spread = F.greatest(squares * k / n - n, F.lit(0.01)) / df
        even = _normal_tail((F.pow(spread, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))
        high = F.aggregate(codes, F.lit(0.0), lambda a, c: a + F.when(c >= k / 2, 1.0).otherwise(0.0))
        low = n - high
        runs = F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(1.0), lambda a, i: a + F.when(
            (F.get(codes, i) >= k / 2) != (F.get(codes, i - 1) >= k / 2), 1.0).otherwise(0.0))
        mean = 2 * high * low / n + 1
        deviation = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(0.01)))
        run = 2 * _normal_tail(F.abs(runs - mean) / deviation)
        middle = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
        variance = F.aggregate(codes, F.lit(0.0), lambda a, c: a + (c - middle) * (c - middle))
        product = F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0), lambda a, i: a + (
            F.get(codes, i) - middle) * (F.get(codes, i - 1) - middle))
        serial = 2 * _normal_tail(F.abs(product / F.greatest(variance, F.lit(0.01))) * F.sqrt(n))
        return 1 - F.pow(1 - F.least(F.lit(1.0), even, run, serial), F.lit(3.0))

    cased = F.when(value.rlike("^[0-9A-F]+$"), F.lower(value)).otherwise(value)
    bound = let(F.struct(cased.alias("s"), alphabet.alias("letters")), lambda x: F.struct(
        x["s"].alias("s"), x["letters"].alias("letters"), F.transform(
            F.filter(F.split(x["s"], ""), lambda c: c != ""),
            lambda c: F.greatest(F.instr(x["letters"], c) - 1, F.lit(0))).alias("codes")))
    return let(bound, tested)


def candidate_spans(text: Column, known: Column) -> Column:
    """Long strings of letters and digits outside the known spans, each with its p-value and length class."""
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")
    found = match_spans(text, "random", CANDIDATE, r"[A-Za-z+/_-][0-9]|[0-9][A-Za-z+/_-]", mixed)
    free = F.filter(found, lambda s: ~overlaps(s, known))
    return F.transform(free, lambda s: F.struct(
        s.alias("span"), randomness(s["value"]).alias("p"),
        F.least(F.lit(6), F.floor(F.log2(F.length(s["value"]) / 10.0))).cast("int").alias("class")))


def length_cuts(found: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """For each length class, the least p-value at which a string counts as random.

    From the candidates of all texts: a table of at most 6 classes by ``BINS``
    counts. The cut starts at ``1 / BINS`` and rises, up to one half, while the
    strings that aren't random exceed ``false_share`` by more than two standard
    errors of their estimate; so a class with few strings keeps them.
    """
    scored = found.select(F.explode("candidates").alias("c")).select(
        F.col("c.class").alias("class"), F.least(F.floor(F.col("c.p") * BINS), F.lit(BINS - 1)).alias("bin"))
    counts: dict[int, list[int]] = {}
    for row in scored.groupBy("class", "bin").count().collect():
        counts.setdefault(row["class"], [0] * BINS)[row["bin"]] = row["count"]
    cuts = {}
    for length, bins in counts.items():
        half, cut = BINS // 2, 1
        high = sum(bins[half:])
        while cut < half:
            low, share = sum(bins[cut:half]), (half - cut) / (BINS - half)
            error = (low + share * share * high) ** 0.5
            if low - share * high - 2 * error <= false_share * (low + high):
                break
            cut += 1
        cuts[length] = cut / BINS
    return cuts


def _accepted(known: Column, candidates: Column, cuts: dict[int, float]) -> Column:
    if not cuts:
        return known
    least = F.create_map(*[F.lit(x) for pair in sorted(cuts.items()) for x in pair])
    good = F.filter(candidates, lambda c: F.coalesce(c["p"] >= F.try_element_at(least, c["class"]), F.lit(False)))
    return in_order(F.concat(known, F.transform(good, lambda c: c["span"])))


def scan(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind, value) of every document, repeated rows included.

    Null and empty texts have no spans. Every text is read once: what was found
    is stored, and the corpus-wide cuts are applied to that.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("_t")).withColumn("known", known_spans(F.col("_t")))
    found = cut_lineage(found.select("doc_id", "known", candidate_spans(F.col("_t"), F.col("known")).alias("candidates")))
    return found.select("doc_id", _accepted(F.col("known"), F.col("candidates"), length_cuts(found, false_share)).alias("spans"))


def redact(docs: DataFrame, false_share: float = FALSE_SHARE, mark: str = "[SECRET]") -> DataFrame:
    """Documents with every secret replaced by ``mark``; all other columns and texts stay as they are."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    # Inside a struct, the documents' own columns can't clash with those added here.
    found = docs.select(F.struct("*").alias("document")).withColumn("known", known_spans(text))
    found = found.withColumn("candidates", candidate_spans(text, F.col("known")))
    cuts = length_cuts(found, false_share)
    found = found.withColumn("spans", _accepted(F.col("known"), F.col("candidates"), cuts))
    clean = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(
        replace_spans(F.col("document.text"), F.col("spans"), lambda s: F.lit(mark)))
    return found.select(*[(clean if c == "text" else F.col("document").getField(c)).alias(c) for c in docs.columns])
