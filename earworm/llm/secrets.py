"""Passwords, access keys and other random-looking strings in texts, with Spark's own functions only.

Three kinds follow fixed patterns: values assigned to names like ``password``, access key
ids, and long hexadecimal numbers. A fourth, ``random``, is judged by its characters. Long
strings of letters, digits and base64 signs get the narrowest encoding that holds them
(decimal, hexadecimal, letters, ...), and three tests ask how random they are in it:

* chi-squared: are all signs of the encoding about equally frequent? Ordinary writing
  repeats its signs more often, the clearer the longer it is. The p-value is the chance
  that ordinary writing of this length is as even.
* runs: do low and high signs alternate as in a random string?
* serial correlation: is a sign independent of the one before it?

Strings that are even but ordered, such as alphabets and counters, fail the last two. Of the
rest those are reported that stand out among all strings of similar length in the table: the
greatest p-value is chosen for each length so that about one finding in twenty is false
(Benjamini and Hochberg). A class of length has a threshold of its own, since short strings
are many and mostly words, and long ones few and mostly keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earworm.llm.tables import saved

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [("assign", ASSIGNED, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]{16,}", 0, 16)]
KINDS = [*(p[0] for p in PATTERNS), "random"]

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from narrow to wide.
ENCODINGS = [DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER, DIGITS + UPPER + LOWER, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_",
             UPPER + LOWER + DIGITS + "+/-_"]

# Chance that two letters of a text are the same: 0.065 in English, more in other languages.
# With few signs to choose from, ordinary strings repeat them at least 1.7 times as often as chance.
SAME_LETTER, SAME_SIGN = 0.065, 1.7
LEAST_P = 0.01
FALSE_SHARE = 0.05
STEPS, LAST_STEP = 10, 200
SUM_BLOCK = 256


def running_sums(values: Column) -> Column:
    """The sums of an array of longs up to each element; in blocks, so that long arrays are not copied per element."""
    none = F.array().cast("array<bigint>")

    def sums(numbers: Column) -> Column:
        return F.aggregate(numbers, none, lambda acc, x: F.concat(acc, F.array(F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / SUM_BLOCK)),
                         lambda b: sums(F.slice(values, (b * SUM_BLOCK + 1).cast("int"), F.lit(SUM_BLOCK))))
    before = F.concat(F.array(F.lit(0).cast("long")), sums(F.transform(blocks, lambda b: F.element_at(b, -1))))
    return F.when(F.size(values) == 0, none).otherwise(
        F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + F.get(before, i)))))


def matches(docs: DataFrame, column: str, pattern: str, group: int = 0, least: int = 1) -> DataFrame:
    """Adds ``column``: start, end and text of every match whose ``group`` has ``least`` characters.

    Matches are taken from left to right and don't overlap; start and end count characters.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.when(F.size("_found") > 0, F.split("text", pattern, -1))
    # What lies before a match, and the match itself, in turn: its start and its end are sums of these.
    ends = running_sums(F.transform("_found", lambda m, i: (F.length(F.get("_gaps", i)) + F.length(m)).cast("long")))
    spans = F.transform("_found", lambda m, i: F.struct((F.get("_ends", i) - F.length(m)).alias("start"),
                                                        F.get("_ends", i).alias("end"), m.alias("text")))
    long_enough = F.filter(spans, lambda s: F.length(F.regexp_extract(s["text"], pattern, group)) >= least)
    return (docs.withColumn("_found", found).withColumn("_gaps", gaps)
            .withColumn("_ends", F.when(F.size("_found") > 0, ends))
            .withColumn(column, long_enough).drop("_found", "_gaps", "_ends"))


def normal_tail(z: Column) -> Column:
    """The chance that a standard normal value lies below ``z``, to seven digits (a published polynomial)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    terms = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    above = F.exp(-z * z / 2) / 2.5066282746 * t * reduce(lambda rest, c: c + t * rest, reversed(terms), F.lit(0.0))
    return F.when(z < 0, above).otherwise(1 - above)


def _judged(token: Column) -> Column:
    """The chance that ordinary writing looks as random as ``token``, which has its sign counts; 1 if its order is not random."""
    n, k = token["n"].cast("double"), token["k"].cast("double")
    even = k / n * token["squares"] - n
    excess = n * (F.greatest(k * SAME_LETTER, F.lit(SAME_SIGN)) - 1)
    mean, free = k - 1 + excess, (k - 1 + excess) ** 2 / (k - 1 + 2 * excess)
    evenness = normal_tail((F.cbrt(even / mean) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))

    high, low = token["high"].cast("double"), n - token["high"]
    runs_mean = 2 * high * low / n + 1
    runs_spread = F.sqrt((runs_mean - 1) * (runs_mean - 2) / (n - 1))
    runs = F.when(runs_spread > 0, 2 * normal_tail(-F.abs((token["changes"] + 1 - runs_mean) / runs_spread))).otherwise(0.0)

    s = token["sums"]
    spread = s["squares"] - s["total"] ** 2 / n
    lagged = s["products"] - (s["total"] - s["first"]) * (s["total"] - s["last"]) / (n - 1)
    serial = F.when(spread > 0, 2 * normal_tail(-F.abs((lagged / spread + 1 / n) * F.sqrt(n)))).otherwise(0.0)
    return F.when((runs >= LEAST_P) & (serial >= LEAST_P), evenness).otherwise(1.0)


def with_chances(tokens: Column) -> Column:
    """``tokens`` (start, end, text) as start, end, a key of the text, its class of length, and how clearly it is random.

    ``step`` is -10 log10 of the p-value, rounded down, from 0 to 200.
    """
    def encoding(text: Column) -> Column:
        fits = F.lit(ENCODINGS[-1])
        for signs in reversed(ENCODINGS[:-1]):
            fits = F.when(text.rlike(f"^[{signs.replace('-', chr(92) + '-')}]+$"), F.lit(signs)).otherwise(fits)
        return fits

    def counted(t: Column) -> Column:
        text, signs = t["text"], t["signs"]
        half = F.floor(F.length(signs) / 2).cast("int")
        sides = F.call_function("translate", text, signs, F.concat(
            F.repeat(F.lit("l"), half), F.repeat(F.lit("h"), F.length(signs) - half)))
        squares = F.aggregate(F.split(signs, ""), F.lit(0).cast("double"), lambda acc, c: acc + F.pow(
            F.length(text) - F.length(F.replace(text, c, F.lit(""))), F.lit(2)))
        values = F.transform(F.split(text, ""), lambda c: F.position(c, signs).cast("double"))
        zero = F.lit(0.0)
        sums = F.aggregate(values, F.struct(zero.alias("first"), zero.alias("last"), zero.alias("total"),
                                            zero.alias("squares"), zero.alias("products")),
                           lambda a, v: F.struct(F.when(a["last"] == 0, v).otherwise(a["first"]).alias("first"),
                                                 v.alias("last"), (a["total"] + v).alias("total"),
                                                 (a["squares"] + v * v).alias("squares"),
                                                 (a["products"] + a["last"] * v).alias("products")))
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), F.xxhash64(text).alias("key"),
                        F.length(text).alias("n"), F.length(signs).alias("k"), squares.alias("squares"), sums.alias("sums"),
                        F.length(F.replace(sides, F.lit("l"), F.lit(""))).alias("high"),
                        sum((F.length(text) - F.length(F.replace(sides, F.lit(pair), F.lit("l"))) for pair in ("lh", "hl")),
                            F.lit(0)).alias("changes"))

    def judged(t: Column) -> Column:
        step = F.floor(-STEPS * F.log10(F.greatest(_judged(t), F.lit(1e-30)))).cast("int")
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), t["key"].alias("key"),
                        F.floor(F.log2(t["n"])).cast("int").alias("length_class"),
                        F.greatest(F.lit(0), F.least(step, F.lit(LAST_STEP))).alias("step"))

    encoded = F.transform(tokens, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["text"].alias("text"),
                                                     encoding(t["text"]).alias("signs")))
    return F.transform(F.transform(encoded, counted), judged)


def random_thresholds(tokens: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Per class of length the least step at which at most ``false_share`` of the findings are false.

    ``tokens`` has key, length_class and step; repeats of a string count once. The counts are at
    most one row for each class and step, whatever the size of the table.
    """
    counts = tokens.distinct().groupBy("length_class", "step").count().collect()
    thresholds = {}
    for length_class in {r["length_class"] for r in counts}:
        steps = {r["step"]: r["count"] for r in counts if r["length_class"] == length_class}
        total, above = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            above += steps[step]
            if total * 10 ** (-step / STEPS) <= false_share * above:
                thresholds[length_class] = step
    return thresholds


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), false_share: float = FALSE_SHARE) -> DataFrame:
    """``keep`` of every row of ``docs`` and ``secrets``: kind, start and end of what was found in its text.

    Start and end count characters, end exclusive. Secrets are sorted by start, then kind as in
    KINDS; one place may be found under several kinds. A null or empty text has none.
    """
    rows = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern, group, least in PATTERNS:
        rows = matches(rows, kind, pattern, group, least)
    rows = matches(rows, "random", CANDIDATE)
    plain = [F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind)
             for kind in KINDS[:-1]]
    found = saved(rows.select(*[f"k{i}" for i in range(len(keep))], *plain, with_chances(F.col("random")).alias("random")), "secrets")
    tokens = found.select(F.explode("random").alias("t")).select("t.key", "t.length_class", "t.step")
    least_steps = F.create_map(*[F.lit(x).cast("int") for pair in random_thresholds(tokens, false_share).items() for x in pair],
                               F.lit(-1), F.lit(0))
    random = F.filter("random", lambda t: t["step"] >= F.coalesce(F.try_element_at(least_steps, t["length_class"]), F.lit(LAST_STEP + 1)))

    def ordered(number: int, spans: Column | str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    every = F.array_sort(F.concat(*[ordered(*pair) for pair in enumerate([*KINDS[:-1], random])]))
    names = F.array(*map(F.lit, KINDS))
    return found.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], F.transform(every, lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
