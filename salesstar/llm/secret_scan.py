"""Find secrets in texts: fixed patterns, and strings that pass a battery of randomness tests.

Three patterns give the base spans: assignments to a password-like name, access
key ids and long hexadecimal strings.  Other long strings of encoded characters
are tested for randomness under the encoding that their characters suggest:
chi-squared uniformity over three parts of its alphabet, the number of runs
above and below the alphabet's middle, and the correlation of neighbours.
Truly random strings have evenly spread p-values while names, paths and words
pile up near zero.  Per length class, the share of such non-random strings above
a p-value is estimated from the upper half, and strings above the lowest p-value
that keeps this share of false discoveries small are added as secrets.  A share
counts as too large only beyond what chance explains, so a lone random string is
found as well as one of thousands.

Everything is DataFrame expressions.  Positions count code points, ends are
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import checkpointed

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"
LEAST_LENGTH = {"assign": 6, "access": 20, "hex": 24, "random": 20}
# A string of encoded characters with at least one digit and one letter.
ENCODED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"
FALSE_SHARE = 0.05
# Standard deviations by which counts may miss their expectation.
DEVIATIONS = 3
BINS = 50
SPAN = "struct<start:int,kind:int,end:int>"
# Spans gathered at once.
CHUNK = 256


def _spans(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Array of ``(start, kind, end)`` of the pattern's leftmost non-overlapping matches of enough length."""
    order, least = KINDS.index(kind), LEAST_LENGTH[kind]
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x))
    judged = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x)) if group else found
    none = F.expr("array()").cast(f"array<{SPAN}>")

    def step(so_far: Column, match: Column) -> Column:
        begin = so_far["at"] + match["gap"]
        end = begin + match["length"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["judged"] >= least, F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    def in_chunks(matches: Column) -> Column:
        """Every step copies what has been gathered, so spans are gathered a chunk at a time."""
        def chunk(so_far: Column, i: Column) -> Column:
            found_here = F.aggregate(F.slice(matches, i * CHUNK + 1, CHUNK), F.struct(so_far["at"].alias("at"), none.alias("spans")), step)
            # As a list of one, the chunk is worked out once.
            return F.get(F.transform(F.array(found_here), lambda part: F.struct(
                part["at"].alias("at"), F.concat(so_far["done"], F.array(part["spans"])).alias("done"))), F.lit(0))

        chunks = F.sequence(F.lit(0), F.floor(F.size(matches) / CHUNK).cast("int"))
        return F.flatten(F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array(none).alias("done")), chunk)["done"])

    matches = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("length"), judged.alias("judged"))
    spans = F.flatten(F.transform(F.array(matches), in_chunks))
    return F.when(text.rlike(pattern if kind != "hex" else "[0-9a-f]{24}"), spans).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def base_spans(text: Column) -> Column:
    """All base spans of a text by start, then kind."""
    # A maximal run of hexadecimal digits that is long enough is also the leftmost match of this pattern.
    return F.array_sort(F.concat(_spans(text, ASSIGN, "assign", 1), _spans(text, ACCESS, "access"),
                                 _spans(text, "[0-9a-f]{24,}", "hex")))


def randomness(strings: DataFrame) -> DataFrame:
    """Add ``p``, the combined p-value of the tests, to rows with a ``value`` of at least two encoded characters."""
    value = F.col("value")
    # First and last place of each encoding's alphabet within ALPHABET, smallest alphabet first.
    encodings = [("^[0-9A-F]+$", 0, 16, 0), ("^[0-9a-f]+$", 0, 16, 20), ("^[0-9A-Z]+$", 0, 36, 0),
                 ("^[0-9a-z]+$", 0, 36, 26), ("^[0-9A-Za-z]+$", 0, 62, 0)]

    def by_encoding(pick, other) -> Column:
        chosen = F.lit(other)
        for encoding in reversed(encodings):
            chosen = F.when(value.rlike(encoding[0]), F.lit(pick(encoding))).otherwise(chosen)
        return chosen

    rows = (strings.withColumn("base", by_encoding(lambda e: e[2], 64))
            .withColumn("gap", by_encoding(lambda e: e[3], 0))
            .withColumn("codes", F.transform(F.split("value", ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)))
    # Letters follow the digits in one stretch; '-' and '_' stand for the places of '+' and '/'.
    codes = F.transform("codes", lambda c: F.when(c >= 64, c - 2).when((F.col("gap") == 20) & (c >= 10), c - 26)
                        .when((F.col("gap") == 26) & (c >= 10), c - 26).otherwise(c).cast("double"))
    rows = rows.withColumn("codes", F.filter(codes, lambda c: c >= 0)).withColumn("n", F.size("codes").cast("double")).where("n > 1")

    def count(low: Column, high: Column) -> Column:
        return F.size(F.filter("codes", lambda c: (c >= low) & (c < high))).cast("double")

    digits = F.when(F.col("base") == 16, F.lit(5)).otherwise(F.lit(10))
    middle = digits + F.floor((F.col("base") - digits) / 2)
    chi = F.lit(0.0)
    for low, high in ((F.lit(0), digits), (digits, middle), (middle, F.col("base"))):
        expected = F.col("n") * (high - low) / F.col("base")
        chi = chi + F.pow(count(low, high) - expected, F.lit(2.0)) / expected
    rows = rows.withColumn("ln_uniform", -chi / 2)

    half, n = F.col("base") / 2, F.col("n")
    above = F.transform("codes", lambda c: (c >= half).cast("int"))
    neighbours = F.zip_with(F.slice("above", F.lit(1), F.size("above") - 1), F.slice("above", F.lit(2), F.size("above") - 1),
                            lambda a, b: (a != b).cast("int"))
    rows = (rows.withColumn("above", above).withColumn("runs", F.aggregate(neighbours, F.lit(1), lambda a, b: a + b))
            .withColumn("z_runs", (F.col("runs") - 1 - (n - 1) / 2) / (F.sqrt(n - 1) / 2)))
    # Codes centred on the alphabet's middle have mean 0 and a known variance if they are random.
    centre, variance = (F.col("base") - 1) / 2, (F.col("base") * F.col("base") - 1) / 12
    products = F.zip_with(F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes") - 1),
                          lambda a, b: (a - centre) * (b - centre))
    rows = rows.withColumn("z_serial", F.aggregate(products, F.lit(0.0), lambda a, b: a + b) / variance / F.sqrt(n - 1))

    def ln_two_sided(z: Column) -> Column:
        """Logarithm of the normal tail probability on both sides, within a few per cent."""
        return -(F.lit(0.717) * F.abs(z) + F.lit(0.416) * z * z)

    total = -(F.col("ln_uniform") + ln_two_sided(F.col("z_runs")) + ln_two_sided(F.col("z_serial")))
    combined = F.exp(-F.col("total")) * (1 + F.col("total") + F.col("total") * F.col("total") / 2)
    return (rows.withColumn("total", total).withColumn("p", F.least(F.lit(1.0), combined))
            .select(*strings.columns, "p"))


def random_strings(strings: DataFrame) -> DataFrame:
    """The rows of ``strings(value, ...)`` that are random, false discoveries being controlled per length class."""
    tested = checkpointed(randomness(strings).withColumn("class", F.floor(F.log2(F.length("value")) * 2))
                          .withColumn("bin", F.least(F.lit(BINS - 1), F.floor(F.col("p") * BINS))))
    bins = tested.groupBy("class", "bin").count()
    upward = Window.partitionBy("class").orderBy(F.col("bin").desc())
    upper = F.sum(F.when(F.col("bin") >= BINS // 2, F.col("count")).otherwise(0)).over(Window.partitionBy("class"))
    # Random strings above this bin's lower end, judged by the upper half, where hardly any other string lies.
    truly = 2 * upper * (1 - F.col("bin") / BINS)
    found = F.sum("count").over(upward)
    # One more than estimated, as an empty upper half does not prove that no random string is there.
    chance = DEVIATIONS * F.sqrt(truly + 1)
    limits = (bins.withColumn("fine", (found - truly <= FALSE_SHARE * found + chance) & (F.col("bin") > 0))
              .where("fine").groupBy("class").agg(F.min("bin").alias("lowest")))
    return tested.join(limits, "class").where("bin >= lowest").select(*strings.columns, "p")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``base`` and ``spans``, arrays of ``(start, kind, end)``.

    ``kind`` is a place in :data:`KINDS`; ``base`` holds the pattern matches and
    ``spans`` also the random strings that overlap none of them, both by start,
    then kind.  A NULL text is empty and has no spans.  Ids may be NULL or repeat:
    a row is known by its id and the hash of its text.  Extra columns are
    ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    others = F.when(text.rlike(ENCODED), F.transform(
        F.arrays_zip(_spans(text, ENCODED, "random").alias("span"), F.regexp_extract_all(text, F.lit(ENCODED), F.lit(0)).alias("value")),
        lambda x: F.struct(x["span"]["start"].alias("start"), x["span"]["kind"].alias("kind"), x["span"]["end"].alias("end"),
                           x["value"].alias("value"))))
    scanned = checkpointed(documents.select("doc_id", F.xxhash64(text).alias("text_hash"), base_spans(text).alias("base"), others.alias("others")))
    strings = (scanned.where("size(others) > 0").select("doc_id", "text_hash", "base", F.explode("others").alias("x"))
               .where(~F.exists("base", lambda b: (b["start"] < F.col("x.end")) & (b["end"] > F.col("x.start"))))
               .select("doc_id", "text_hash", "x.start", "x.kind", "x.end", "x.value"))
    added = (random_strings(strings).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
             .agg(F.collect_set(F.struct("start", "kind", "end")).alias("added")))
    return (scanned.join(added, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")
            .select("doc_id", "text_hash", "base", F.when(F.col("added").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", "added"))).alias("spans")))


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; texts without secrets stay as they are.

    ``n_chars``, if there is such a column, is the length of the new text.
    """
    found = (scan_secrets(documents).where("size(spans) > 0")
             .groupBy(F.col("doc_id").alias("of"), "text_hash").agg(F.first("spans").alias("spans")))
    text = F.col("document.text")
    joined = documents.select(F.struct("*").alias("document")).join(
        found, F.col("document.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_hash")), "left")
    # Overlapping spans leave one mark: text is copied only from beyond the furthest end so far.
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    cut = F.aggregate("spans", state, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] >= s["at"], F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)))
        .otherwise(s["done"]).alias("done")))
    tail = F.concat(cut["done"], F.substring(text, cut["at"] + 1, F.length(text)))
    clean = {"text": F.when(F.col("spans").isNull(), text).otherwise(F.col("clean")),
             "n_chars": F.when(F.col("spans").isNull(), F.col("document")["n_chars"]).otherwise(F.length("clean")).cast("long")
             if "n_chars" in documents.columns else None}
    return (joined.withColumn("clean", F.when(F.col("spans").isNotNull(), tail))
            .select(*[clean.get(c, F.col("document")[c]).alias(c) for c in documents.columns]))
