"""Find credentials in texts: known forms, and strings that look random.

Known forms are assignments to a secret's name, access key ids and long
hexadecimal strings.  Beside them, every long string of letters and digits is
tested for randomness: its encoding is inferred from its characters, and three
tests (chi-squared uniformity over the encoding's alphabet, runs above and below
its middle, serial correlation) give one p-value by Fisher's method.  Within each
length class, Benjamini-Hochberg decides for which strings randomness is
rejected; the others are reported.  Classes matter because short strings can't
give small p-values.

All of it is DataFrame expressions, and positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RANDOM = r"[A-Za-z0-9+/_-]{20,}={0,2}"
ASSIGNED_LENGTH = 12
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings by their characters, the first that fits is taken: pattern and alphabet in order of value.
ENCODINGS = (
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Z]+$", DIGITS + UPPER),
    (r"^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS),
    (r"", UPPER + LOWER + DIGITS + "+/"),
)
#: Bins of p-values for each factor of ten, and the smallest power told apart.
BINS, LOWEST = 10, 30
#: Matches whose positions are added up in one go.
RUN = 64
SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string,p:double,length_class:int>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spans(text: Column, pattern: str, kind: str, keep=None, p=None) -> Column:
    """Spans of leftmost non-overlapping matches, as an array of structs.

    ``keep`` tests a match, ``p`` gives its p-value.  The text between matches
    and the matches' own lengths give the positions.  They are added up for ``RUN``
    matches at a time, since every step of a sum copies what it has collected.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN})").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["match"])
        one = F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
            (p(pair["match"]) if p else F.lit(None).cast("double")).alias("p"),
            F.floor(F.log2(F.length(pair["match"]))).cast("int").alias("length_class"),
        )
        wanted = keep(pair["match"]) if keep else F.lit(True)
        added = F.when(wanted, F.concat(state["found"], F.array(one))).otherwise(state["found"])
        return F.struct(end.alias("at"), added.cast(SPAN).alias("found"))

    def in_runs(pairs: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / RUN).cast("int"))
        return F.transform(runs, lambda run: F.aggregate(F.slice(pairs, run * RUN + 1, F.lit(RUN)), start, step))

    def joined(runs: Column) -> Column:
        begins = F.aggregate(
            runs, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("all")),
            lambda s, run: F.struct((s["at"] + run["at"]).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")), lambda s: s["all"],
        )
        moved = lambda s, by: s.withField("start", s["start"] + by).withField("end", s["end"] + by)
        return F.flatten(F.zip_with(runs, begins, lambda run, by: F.transform(run["found"], lambda s: moved(s, by))))

    pairs = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))
    )
    found = let(let(pairs, in_runs), joined).cast(SPAN)
    return F.when(text.rlike(pattern), found).otherwise(F.expr(f"cast(array() as {SPAN})"))


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value is above ``z`` (logistic approximation)."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(z * 1.5976 + z * z * z * 0.070566))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + x)


def randomness(match: Column) -> Column:
    """P-value of a string under "every character is drawn evenly from its alphabet"."""
    plain = F.translate(F.regexp_replace(match, "=+$", ""), "-_", "+/")
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(plain.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    values = let(alphabet, lambda a: F.transform(F.split(plain, ""), lambda c: F.position(c, a).cast("double")))
    return let(F.struct(values.alias("v"), F.length(alphabet).alias("k")), lambda x: battery(x["v"], x["k"]))


def battery(v: Column, k: Column) -> Column:
    """The three tests on character values 1 to ``k``, combined."""
    n = F.size(v)
    squares = F.transform(F.array_distinct(v), lambda x: F.pow(F.size(F.filter(v, lambda y: y == x)), F.lit(2)))
    chi, df = total(squares) * k / n - n, k - 1
    uniform = upper_tail((F.cbrt(chi / df) - 1 + 2 / (9 * df)) / F.sqrt(2 / (9 * df)))

    def neighbours(f: Callable[[Column, Column], Column]) -> Column:
        return total(F.zip_with(F.slice(v, F.lit(1), n - 1), F.slice(v, F.lit(2), n - 1), f))

    both = lambda z: F.least(F.lit(1.0), 2 * upper_tail(F.abs(z)))
    one_sided = F.pow(F.lit(0.5), n - 1)
    high = total(F.transform(v, lambda x: (2 * x > k).cast("double")))
    runs = 1 + neighbours(lambda x, y: ((2 * x > k) != (2 * y > k)).cast("double"))
    expected = 2 * high * (n - high) / n + 1
    spread = (expected - 1) * (expected - 2) / (n - 1)
    by_runs = F.when(spread > 0, both((runs - expected) / F.sqrt(spread))).otherwise(one_sided)
    mean = total(v) / n
    square = let(mean, lambda m: total(F.transform(v, lambda x: (x - m) * (x - m))))
    product = let(mean, lambda m: neighbours(lambda x, y: (x - m) * (y - m)))
    serial = F.when(square > 0, both(product / square * F.sqrt(n))).otherwise(one_sided)
    tests = -sum(F.log(F.greatest(p, F.lit(1e-12))) for p in (uniform, by_runs, serial))
    return let(tests, lambda t: F.exp(-t) * (1 + t + t * t / 2))


def long_enough(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 1)) >= ASSIGNED_LENGTH


def base_spans(text: Column) -> Column:
    """Spans of the known forms."""
    return F.concat(spans(text, ASSIGN, "assign", long_enough), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))


def blanked(text: Column, pattern: str, keep=None) -> Column:
    """The text with a space for every character of the matches that ``keep`` takes."""
    matches = F.concat(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array(F.lit("")))
    blank = lambda match: F.repeat(F.lit(" "), F.length(match))
    instead = lambda match: F.when(keep(match), blank(match)).otherwise(match) if keep else blank(match)
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda between, match: F.concat(between, instead(match)))
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def random_candidates(text: Column) -> Column:
    """Long strings with letters and digits in what the known forms leave over, with p-values."""
    mixed = lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    without_hex = lambda left: let(blanked(left, HEX), lambda rest: spans(rest, RANDOM, "random", mixed, randomness))
    without_access = lambda left: let(blanked(left, ACCESS), without_hex)
    return let(blanked(text, ASSIGN, long_enough), without_access)


def rejection_levels(candidates: DataFrame, alpha: float) -> dict[int, float]:
    """For each length class the p-value up to which randomness is rejected.

    Benjamini-Hochberg over counts of binned p-values, each bin at its upper end:
    a table of as many rows as there are bins and length classes, however many
    candidates there are.
    """
    power = F.least(F.lit(LOWEST * BINS), F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * BINS))
    counted = candidates.groupBy("length_class", power.alias("bin")).count().collect()
    levels = {}
    for length_class in {r["length_class"] for r in counted}:
        own = sorted(((r["bin"], r["count"]) for r in counted if r["length_class"] == length_class), reverse=True)
        everything, up_to = sum(n for _, n in own), 0
        for bin_, n in own:
            up_to += n
            if (upper := 10 ** (-bin_ / BINS)) <= alpha * up_to / everything:
                levels[length_class] = upper
    return levels


def find_secrets(docs: DataFrame, text_col: str = "text", alpha: float = 0.05) -> DataFrame:
    """One row per input row: ``(row, spans)``.

    ``row`` holds the input's columns, ``spans`` the secrets by start and then in
    the order of ``KINDS``, as structs with ``start``, ``end`` (exclusive) and
    ``kind``.  Spans of different kinds can overlap.  Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text.alias("text"))
    possible = rows.where(F.col("text").rlike(RANDOM)).select("text")
    tested = possible.select(F.explode(random_candidates(F.col("text"))).alias("s"))
    levels = rejection_levels(tested.select("s.p", "s.length_class"), alpha)

    def level_of(s: Column) -> Column:
        level = F.lit(0.0)
        for length_class, value in levels.items():
            level = F.when(s["length_class"] == length_class, F.lit(value)).otherwise(level)
        return level

    found = rows.withColumn("base", base_spans(F.col("text")))
    random = F.filter(random_candidates(F.col("text")), lambda s: s["p"] > level_of(s))
    return found.select("row", F.array_sort(F.concat("base", random)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by ``mark``.

    The text is first cut into parts that hold ``RUN`` spans, so that a span is looked
    up in a short part and not in the whole text.
    """

    def marked(part: Column, run: Column, begin: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            between = F.substring(part, state["at"] + 1, s["start"] - begin - state["at"])
            new = s["start"] - begin >= state["at"]
            added = F.when(new, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
            return F.struct(F.greatest(state["at"], s["end"] - begin).alias("at"), added.alias("out"))

        return F.aggregate(run, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: s["out"])

    def joined(runs: Column, ends: Column) -> Column:
        def one(i: Column) -> Column:
            begin, end = F.get(ends, i), F.get(ends, i + 1)
            return let(F.substring(text, begin + 1, end - begin), lambda part: marked(part, F.get(runs, i), begin))

        parts = F.transform(F.sequence(F.lit(0), F.size(runs) - 1), one)
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    numbers = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / RUN).cast("int"))
    runs = F.transform(numbers, lambda i: F.slice(spans, i * RUN + 1, F.lit(RUN)))
    last = lambda run: F.array_max(F.transform(run, lambda s: s["end"]))
    ends = lambda runs: F.aggregate(
        runs, F.array(F.lit(0)), lambda found, run: F.concat(found, F.array(F.greatest(F.element_at(found, -1), last(run))))
    )
    return F.when(F.size(spans) > 0, let(runs, lambda r: let(ends(r), lambda e: joined(r, e)))).otherwise(text)
