"""Secrets in documents, found by form and by how random they look.

Keys in a known form are found by pattern. Other long strings are tested for
randomness against ordinary text written in the same encoding: how evenly they
use its characters, how often they run on within one half of the alphabet, and
whether a character follows from the one before. Longer strings can prove more,
and the share of false finds among all strings of the corpus is controlled.

Everything here is a Spark SQL expression or a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.texts import stored

@dataclass(frozen=True)
class Form:
    """Secrets of a known form: a pattern, and the least length of its group that holds the secret."""

    pattern: str
    group: int = 0
    least: int = 0


# In the order in which they are listed where they begin together.
FORMS = {
    "assign": Form(
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6
    ),
    "access": Form(r"AKIA[A-Z0-9]{16,}"),
    "hex": Form(r"[0-9a-f]{24,}"),
}
RANDOM = "random"


@dataclass(frozen=True)
class Encoding:
    """A way to write random bytes.

    `form` tells it from the encodings after it. `repeat` is how often two
    characters of ordinary text in this encoding are the same.
    """

    alphabet: str
    form: str
    repeat: float


DIGITS, SMALL, LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Letters of prose coincide about 1 time in 15, digits alone 1 time in 10.
ENCODINGS = {
    "hex": Encoding(DIGITS + "abcdef", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", 0.10),
    "large_hex": Encoding(DIGITS + "ABCDEF", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", 0.10),
    "base32": Encoding(LARGE + "234567", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", 0.065),
    "base36": Encoding(DIGITS + SMALL, r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", 0.065),
    "base64": Encoding(
        LARGE + SMALL + DIGITS + "+/", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$", 0.065
    ),
}

# Strings that are tested, and the share of finds that may be false.
CANDIDATE = Form(r"[A-Za-z0-9+/_-]{20,}")
FALSE_SHARE = 0.01
# The runs and the serial test turn down what lies so many standard errors off.
TEST_LIMIT = 3.3
# Strengths of evidence are told apart in hundredths of a power of ten, up to this.
MOST_EVIDENCE = 30_000

REDACTED = "[secret]"


def spans(text: Column, form: Form) -> Column:
    """`start`, `end` and `value` of a form's matches, from the left without overlap.

    Positions count code points from 0; the end is exclusive. The lengths of the
    matches and of the text between them add up to the positions.
    """
    pattern = F.lit(form.pattern)
    parts = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(form.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        kept = F.coalesce(F.length(part["value"]) >= max(form.least, 1), F.lit(False))
        found = F.when(kept, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    located = F.aggregate(parts, start, step, lambda state: state["found"])
    return F.when(text.rlike(form.pattern), located).otherwise(none)


def _times(text: Column, part: Column) -> Column:
    """How often `part`, which cannot overlap itself, occurs in `text`."""
    return (F.length(text) - F.length(F.replace(text, part, F.lit("")))) / F.length(part)


def randomness(value: Column, encoding: Encoding) -> Column:
    """Evidence that a string is random and not ordinary text, in hundredths of a power of ten.

    The chi-squared statistic of even use of the alphabet is compared with what
    text of that length would show. 0 if the runs or the serial test fails.
    """
    size = len(encoding.alphabet)
    plain = F.translate(value, "-_", "+/") if size == 64 else value
    n = F.length(plain).cast("double")
    letters = F.split(F.lit(encoding.alphabet), "")
    squares = F.aggregate(
        letters, F.lit(0.0), lambda total, c: total + F.pow(_times(plain, c), F.lit(2.0))
    )
    uneven = size / n * squares - n
    drift = (n - 1) * (size * encoding.repeat - 1)
    evenness = (size - 1 + drift - uneven) / F.sqrt(2 * (size - 1 + 2 * drift))
    # The normal tail beyond z is close to exp(-0.717 z - 0.416 z^2).
    tail = F.when(evenness > 0, 0.717 * evenness + 0.416 * evenness * evenness).otherwise(0.0)

    halves = F.translate(plain, encoding.alphabet, "0" * (size // 2) + "1" * (size - size // 2))
    ones = _times(halves, F.lit("1"))
    runs = 1 + _times(halves, F.lit("01")) + _times(halves, F.lit("10"))
    expected = 2 * ones * (n - ones) / n
    runs_off = F.abs(runs - 1 - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))

    place = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(encoding.alphabet), c) - (size + 1) / 2)
    both = F.zip_with(F.slice(place, 2, F.size(place)), place, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    total = F.aggregate(both, F.lit(0.0), lambda t, x: t + x)
    # Places that are evenly spread have the variance (size^2 - 1) / 12.
    serial_off = F.abs(total) / F.sqrt(n - 1) / ((size * size - 1) / 12)

    passed = (runs_off <= TEST_LIMIT) & (serial_off <= TEST_LIMIT)
    evidence = F.least(F.lit(MOST_EVIDENCE), F.floor(100 * tail / 2.302585).cast("int"))
    return F.when(passed, evidence).otherwise(0)


def evidence_of(value: Column) -> Column:
    """`randomness` in the first encoding that the string has the form of; null if none."""
    found = F.lit(None).cast("int")
    for encoding in reversed(ENCODINGS.values()):
        found = F.when(value.rlike(encoding.form), randomness(value, encoding)).otherwise(found)
    return found


def least_evidence(evidence: DataFrame, false_share: float = FALSE_SHARE) -> int:
    """The evidence from which on at most `false_share` of all finds are false.

    The Benjamini-Hochberg rule over the whole column `evidence`, on counts of
    its values, of which there is a fixed number.
    """
    counts = evidence.groupBy("evidence").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    ranked = counts.withColumn(
        "at_least", F.sum("count").over(Window.orderBy(F.desc("evidence")))
    )
    chance = F.pow(F.lit(10.0), -F.col("evidence") / 100)
    cut = ranked.where(chance <= false_share * F.col("at_least") / max(total, 1)).agg(F.min("evidence")).first()[0]
    return MOST_EVIDENCE + 1 if cut is None else cut


def _as_kind(kind: str) -> Callable[[Column], Column]:
    """A span with its kind; `place` puts kinds that begin together in order."""
    place = [*FORMS, RANDOM].index(kind)
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end")
    )


def scanned(docs: DataFrame, false_share: float = FALSE_SHARE, keep: tuple[str, ...] | None = None) -> DataFrame:
    """`doc`, the row of `docs` (its columns `keep`, or all), with `known` and `random` spans.

    Both are arrays of `start`, `kind` and `end`, sorted. Random strings that
    touch a known secret are left out. A null text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(F.transform(spans(text, form), _as_kind(kind)) for kind, form in FORMS.items()))
    strings = F.filter(
        F.transform(
            spans(text, CANDIDATE),
            lambda s: _as_kind(RANDOM)(s).withField("evidence", evidence_of(s["value"])),
        ),
        lambda s: s["evidence"].isNotNull(),
    )
    doc = F.struct(*(keep or docs.columns))
    found = stored(
        docs.select(doc.alias("doc"), F.array_sort(known).alias("known"), strings.alias("strings")), "strings"
    )
    cut = least_evidence(found.select(F.explode("strings.evidence").alias("evidence")), false_share)
    apart = F.filter(
        "strings",
        lambda s: (s["evidence"] >= cut)
        & ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return found.select("doc", "known", F.transform(apart, lambda s: s.dropFields("evidence")).alias("random"))


def count_of(kind: str) -> Column:
    """How many of the `known` spans are of a kind."""
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """`docs` with every secret in `text` replaced by a mark; all else stays."""
    found = scanned(docs, false_share)
    text = F.col("doc.text")

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(before, F.lit(REDACTED))).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], mark).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        F.array_sort(F.concat("known", "random")), start, step,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    touched = F.size("known") + F.size("random") > 0
    return found.select(
        *(
            F.when(touched, clean).otherwise(text).alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
            for c in docs.columns
        )
    )
